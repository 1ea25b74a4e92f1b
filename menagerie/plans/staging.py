"""Landing staged files and reading their records once per run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.sources import landed


@dataclass
class RecordSets:
    """Typed landed records of the three collections."""

    creature: DataFrame
    generation: DataFrame
    type: DataFrame


def record_sets(records: DataFrame) -> RecordSets:
    """Typed creature, generation and type records from landed records."""
    return RecordSets(
        creature=landed.creature_fields(records),
        generation=landed.generation_fields(records),
        type=landed.type_fields(records),
    )


def materialize_records(spark: SparkSession, staged: DataFrame, path: str) -> RecordSets:
    """Parse every staged payload once, write the records, and read them back typed."""
    records = landed.landed_records(staged)
    records.write.mode("overwrite").partitionBy("collection").parquet(path)
    return record_sets(spark.read.schema(records.schema).parquet(path))


def stage(staged: DataFrame, loaded_by=None, loaded_at=None) -> DataFrame:
    """Routed, first-landed staged rows with payload and audit columns."""
    rows = landed.landed_once(staged)
    return rows.select(
        "collection", "load_id", "file_name", F.col("json_data").alias("payload"),
        (F.lit(loaded_by) if loaded_by is not None else F.current_user()).alias("loaded_by"),
        (F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


STAGING_TABLES = {"creature": "stg_creatures", "generation": "stg_generations", "type": "stg_types"}


def write_staging(staged_rows: DataFrame, root: str, mode: str = "append") -> dict[str, str]:
    """Write staged rows in one pass into three append-only staging tables.

    The tables are the ``collection=<name>`` folders under ``<root>/staging``.
    Returns the folder of each collection's table.
    """
    base = f"{root.rstrip('/')}/staging"
    staged_rows.write.mode(mode).partitionBy("collection").parquet(base)
    return {c: f"{base}/collection={c}" for c in STAGING_TABLES}
