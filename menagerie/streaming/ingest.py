"""Continuous landing of snapshot files into the staging tables.

Each micro-batch routes its rows, keeps the first landing of each
(collection, file name) in the batch, drops names already landed with an
earlier or equal (amnd_date, load_id), and writes the rest to the staging
folder ``batch_id=<n>`` with overwrite, so a replayed batch rewrites the same
rows. Reading the staging layer keeps the earliest landing of each name, so
the result is the same whatever the arrival order or batching.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.operators import first_by
from menagerie.sources import landed
from menagerie.streaming.sources import path_exists, run_until_caught_up, stream_table

STAGED_COLUMNS = ["collection", "load_id", "file_name", "amnd_date", "payload", "loaded_by", "loaded_at"]


def read_staging(spark: SparkSession, staging: str, before_batch: int | None = None) -> DataFrame:
    """All landed staging rows (earliest landing per collection and file name)."""
    rows = spark.read.option("basePath", staging).parquet(staging)
    if before_batch is not None:
        rows = rows.where(F.col("batch_id") < before_batch)
    return first_by(rows, ["collection", "file_name"], ["amnd_date", "load_id"],
                    ["load_id", "amnd_date", "payload", "loaded_by", "loaded_at"])


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, staging: str) -> None:
    """Land one micro-batch of staged rows; a no-op when nothing new arrives."""
    arriving = landed.landed_once(batch)
    if path_exists(spark, staging):
        before = spark.read.option("basePath", staging).parquet(staging).where(F.col("batch_id") < batch_id)
        earlier = before.select("collection", "file_name", F.col("amnd_date").alias("_d"), F.col("load_id").alias("_l"))
        cond = [
            arriving["collection"] == earlier["collection"], arriving["file_name"] == earlier["file_name"],
            F.struct(earlier["_d"], earlier["_l"]) <= F.struct(arriving["amnd_date"], arriving["load_id"]),
        ]
        arriving = arriving.join(earlier, cond, "left_anti")
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = arriving.select(
        "collection", "load_id", "file_name", "amnd_date", F.col("json_data").alias("payload"),
        F.current_user().alias("loaded_by"), F.lit(now).cast("timestamp").alias("loaded_at"),
    )
    if rows.isEmpty():
        return
    rows.write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")


def auto_ingest(spark: SparkSession, source: str, staging: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every file of ``source`` not landed yet; return the staging layer."""
    stream = stream_table(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, i: land_batch(spark, df, i, staging))
    run_until_caught_up(writer, checkpoint)
    if not path_exists(spark, staging):
        return spark.createDataFrame([], "collection string, load_id bigint, file_name string, payload string, "
                                         "loaded_by string, loaded_at timestamp")
    return read_staging(spark, staging).select("collection", "load_id", "file_name", "payload", "loaded_by", "loaded_at")
