"""New creatures, appended to a snapshot once they are listed and their document is there.

The listing and the fetch log are followed as one stream; its checkpoint holds the
position in both. A url is remembered with its first listing and its first valid
document, whichever comes first, and the batch that brings the second of the two
appends the creature. As each url has one of either, it is appended once.

    <root>/listed/batch_id=<n>      first listings that batch n brought
    <root>/documents/batch_id=<n>   first valid documents that batch n brought
    <root>/snapshot/batch_id=<n>    creatures that became complete with batch n

A batch writes its own folders with overwrite and reads earlier ones only, so a
repeated batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.operators import first_by
from menagerie.plans.extract import RECORD_FIELDS
from menagerie.plans.normalize import normalize_creature, valid_creature_documents
from menagerie.sources.catalog import listing_entries
from menagerie.streaming.sources import path_exists, run_until_caught_up

_RECORD = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CREATURE_RECORD)
LISTED_DDL = "url string, first_listed_at timestamp"
DOCUMENT_DDL = f"url string, fetched_at timestamp, fetch_id bigint, {_RECORD}"
SNAPSHOT_DDL = f"url string, first_listed_at timestamp, ready_at timestamp, fetch_id bigint, {_RECORD}"


def _stored(spark: SparkSession, path: str, ddl: str, before_batch: int | None = None) -> DataFrame:
    """Rows of all batches, or of those before one; none where nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    rows = spark.read.schema(f"{ddl}, batch_id bigint").parquet(path)
    return (rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)).drop("batch_id")


def take_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store what is new in one batch of events and append the creatures that it completes."""
    tables = {"listed": LISTED_DDL, "documents": DOCUMENT_DDL}
    earlier = {t: _stored(spark, f"{root}/{t}", ddl, batch_id) for t, ddl in tables.items()}
    batch = batch.persist()
    first = {
        "listed": batch.where(F.col("listed_at").isNotNull()).groupBy("url").agg(F.min("listed_at").alias("first_listed_at")),
        "documents": first_by(batch.where(F.col("fetch_id").isNotNull()), ["url"], ["fetched_at", "fetch_id"], ["fetched_at", "fetch_id", *RECORD_FIELDS]),
    }
    new = {}
    for table, rows in first.items():
        path = f"{root}/{table}/batch_id={batch_id}"
        rows.join(earlier[table].select("url"), "url", "left_anti").write.mode("overwrite").parquet(path)
        new[table] = spark.read.schema(tables[table]).parquet(path)
    batch.unpersist()
    pairs = [(new["listed"], earlier["documents"]), (new["listed"], new["documents"]), (earlier["listed"], new["documents"])]
    ready = reduce(DataFrame.unionByName, [listed.join(documents, "url") for listed, documents in pairs])
    ready.select("url", "first_listed_at", F.greatest("first_listed_at", "fetched_at").alias("ready_at"), "fetch_id", *RECORD_FIELDS).write.mode(
        "overwrite").parquet(f"{root}/snapshot/batch_id={batch_id}")


def follow_new_creatures(spark: SparkSession, pages: DataFrame, log: DataFrame, root: str) -> DataFrame:
    """Take what the streams of listing responses and fetches have new; return the whole snapshot."""
    listed = listing_entries(pages.where(F.col("collection") == "creature")).where(F.col("url").isNotNull())
    documents = normalize_creature(valid_creature_documents(log)).where(F.col("url").isNotNull())
    events = listed.select("url", F.col("fetched_at").alias("listed_at")).unionByName(documents, allowMissingColumns=True)
    run_until_caught_up(events.writeStream.foreachBatch(lambda df, i: take_batch(spark, df, i, root)), f"{root}/checkpoint")
    return _stored(spark, f"{root}/snapshot", SNAPSHOT_DDL)
