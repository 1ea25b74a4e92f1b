"""Loading landed records into the seven storage tables.

``Galaxy`` writes each table on first use, after the tables it depends on:
species, moves, types and stats need only records; creatures needs species,
creature_moves needs moves, and type_history needs types, creatures and
species. Each load reads its dependencies back from storage, so every write
starts from materialised inputs instead of recomputing the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.plans import loads
from menagerie.plans.staging import RecordSets


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/storage/{table}"


def batch_path(root: str, table: str, batch_id: int) -> str:
    """Storage tables hold one ``batch_id=<n>`` folder per load batch."""
    return f"{table_path(root, table)}/batch_id={batch_id}"


def read_table(spark: SparkSession, root: str, table: str, before_batch: int | None = None) -> DataFrame:
    """A storage table over all its batches, or only those before ``before_batch``."""
    path = table_path(root, table)
    df = spark.read.option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df.drop("batch_id")


def read_storage(spark: SparkSession, root: str, before_batch: int | None = None) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t, before_batch) for t in schemas.STORAGE_TABLES}


class Galaxy:
    """Writes the storage tables of one batch of records under ``root``."""

    def __init__(self, spark: SparkSession, sets: RecordSets, root: str, mode: str = "overwrite"):
        self.spark, self.sets, self.root, self.mode = spark, sets, root.rstrip("/"), mode
        self._done: dict[str, DataFrame] = {}

    def _write(self, table: str, build) -> DataFrame:
        if table not in self._done:
            path = batch_path(self.root, table, 0)
            build().write.mode(self.mode).parquet(path)
            self._done[table] = self.spark.read.parquet(path)
        return self._done[table]

    def kept(self) -> DataFrame:
        return self._write("kept_creatures", lambda: loads.kept_creature_records(self.sets.creature))

    def species(self) -> DataFrame:
        return self._write("species", lambda: loads.load_species(self.sets.generation))

    def moves(self) -> DataFrame:
        return self._write("moves", lambda: loads.load_moves(self.kept()))

    def types(self) -> DataFrame:
        return self._write("types", lambda: loads.load_types(self.sets.type))

    def stats(self) -> DataFrame:
        return self._write("stats", lambda: loads.load_stats(self.kept()))

    def creatures(self) -> DataFrame:
        return self._write("creatures", lambda: loads.load_creatures(self.kept(), self.species()))

    def creature_moves(self) -> DataFrame:
        return self._write("creature_moves", lambda: loads.load_creature_moves(self.kept(), self.moves()))

    def type_history(self) -> DataFrame:
        return self._write(
            "type_history",
            lambda: loads.load_type_history(self.kept(), self.types(), self.creatures(), self.species()),
        )

    def all(self) -> dict[str, DataFrame]:
        """Write all seven tables in dependency order."""
        return {t: getattr(self, t)() for t in schemas.STORAGE_TABLES}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], column: str = "row_count") -> DataFrame:
    """One row per storage table with its number of rows, counted in one job."""
    parts = [tables[t].select(F.lit(t).alias("table_name")) for t in schemas.STORAGE_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias(column))
    names = spark.createDataFrame([(t,) for t in schemas.STORAGE_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col(column), F.lit(0).cast("bigint")).alias(column)
    )
