"""Streaming form of the galaxy load.

Each micro-batch of staged rows is parsed once and loaded with the
incremental rules into storage batch ``batch_id + 1`` (batch 0 holds the
empty typed tables). Every write overwrites its own batch folder and reads
only earlier batches, so a replayed micro-batch changes nothing; an empty
micro-batch does no work. Optionally the count-by-type mart is republished
after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menagerie.plans import marts
from menagerie.plans.galaxy import read_storage, row_counts
from menagerie.plans.incremental import ensure_tables, load_batch
from menagerie.plans.staging import materialize_records
from menagerie.sources.snapshots import latest_version
from menagerie.streaming.sources import run_until_caught_up, stream_table


def load_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                     publish_count_by_type: bool = False) -> None:
    if batch.isEmpty():
        return
    sets = materialize_records(spark, batch, f"{root}/work/records/batch_id={batch_id + 1}")
    load_batch(spark, sets, root, batch_id + 1)
    if publish_count_by_type:
        tables = read_storage(spark, root, before_batch=batch_id + 2)
        mart = marts.count_by_type(tables["types"], tables["type_history"])
        # a version of its own: readers keep the one before until this is complete
        mart.write.mode("overwrite").parquet(f"{root}/marts/count_by_type/v={batch_id:012d}")


def stream_load(spark: SparkSession, source: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None, publish_count_by_type: bool = False) -> DataFrame:
    """Load every staged row not consumed yet; return row counts of the storage tables."""
    ensure_tables(spark, root)
    stream = stream_table(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, i: load_micro_batch(spark, df, i, root, publish_count_by_type))
    run_until_caught_up(writer, checkpoint)
    return row_counts(spark, read_storage(spark, root))


def published_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The count-by-type mart as last published by ``stream_load``; empty before the first batch."""
    version = latest_version(spark, f"{root}/marts", "count_by_type")
    if version is None:
        tables = read_storage(spark, root)
        return marts.count_by_type(tables["types"], tables["type_history"])
    return spark.read.parquet(version).orderBy(*marts._mart_order("creature_amount", "type_name"))
