"""One current normalised document per creature from a streaming fetch log.

The latest valid document per id is kept by a streaming aggregation
(``max_by`` over (fetched_at, fetch_id)) whose state lives in the
checkpoint's state store, distributed by id. Each micro-batch writes the ids
it touched to the table folder ``batch_id=<n>`` with overwrite; reading the
table merges those folders by the same order, so replays and late, older
arrivals never replace a newer document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.operators import latest_by
from menagerie.plans.normalize import normalize_creature, valid_creature_documents
from menagerie.streaming.sources import run_until_caught_up, stream_table

DOCUMENT_FIELDS = ["fetch_id", "fetched_at", "name", "species", "stats", "moves", "types_by_generation"]


def _write_changes(batch: DataFrame, batch_id: int, table: str) -> None:
    batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: per id, the newest document over all written batches."""
    rows = spark.read.option("basePath", table).parquet(table).drop("batch_id")
    return latest_by(rows, ["id"], ["fetched_at", "fetch_id"], DOCUMENT_FIELDS).select("id", *DOCUMENT_FIELDS)


def upsert_documents(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current document per id from the fetch log stream; return the table."""
    docs = normalize_creature(valid_creature_documents(stream_table(spark, source, max_files_per_trigger)))
    order = F.struct("fetched_at", "fetch_id")
    newest = docs.groupBy("id").agg(F.max_by(F.struct(*DOCUMENT_FIELDS), order).alias("_doc"))
    changes = newest.select("id", *[F.col("_doc")[c].alias(c) for c in DOCUMENT_FIELDS])
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda df, i: _write_changes(df, i, table))
    run_until_caught_up(writer, checkpoint)
    return read_current(spark, table)
