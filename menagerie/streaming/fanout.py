"""Independent consumers of the staging change feed.

Each consumer is its own stream with its own checkpoint, so it sees every
routed row of its collection exactly once, whenever it runs and however
often it restarts. The file sink commits each batch atomically with its
progress, which makes the delivery exactly-once per consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.sources import landed
from menagerie.streaming.sources import run_until_caught_up, stream_table

# The collection each storage load consumes.
CONSUMERS = {
    "species": "generation",
    "types": "type",
    "moves": "creature",
    "stats": "creature",
    "creatures": "creature",
    "creature_moves": "creature",
    "type_history": "creature",
}


def consume(spark: SparkSession, source: str, consumer: str, out: str, checkpoint: str) -> None:
    """Run one consumer until caught up, appending (consumer, load_id) rows to ``out``."""
    rows = landed.routed(stream_table(spark, source)).where(F.col("collection") == CONSUMERS[consumer])
    writer = rows.select(F.lit(consumer).alias("consumer"), "load_id").writeStream.format("parquet").option("path", out)
    run_until_caught_up(writer, checkpoint)


def fan_out(spark: SparkSession, source: str, root: str, consumers=None) -> DataFrame:
    """Run each consumer independently and return everything they consumed."""
    names = list(consumers or CONSUMERS)
    for name in names:
        consume(spark, source, name, f"{root}/consumed/{name}", f"{root}/checkpoints/{name}")
    parts = [spark.read.schema("consumer string, load_id bigint").parquet(f"{root}/consumed/{n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
