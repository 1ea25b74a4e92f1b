"""Extraction from the catalog: full snapshots, tails past the saved count,
freshness and reconciliation.

The listing gives positioned entries; detail documents come from the fetch
log, reduced to the latest valid document per url before any join, so
retried or polled urls never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.functions import url_id
from menagerie.operators import latest_by
from menagerie.plans.normalize import normalize_creature, normalize_generation, valid_creature_documents
from menagerie.sources.catalog import latest_reported_counts

RECORD_FIELDS = ["id", "name", "species", "stats", "moves", "types_by_generation"]


def listing_of(listing: DataFrame, collection: str) -> DataFrame:
    return listing.where(F.col("collection") == collection).select("position", "name", "url")


def log_of(log: DataFrame, entries: DataFrame) -> DataFrame:
    """The fetch log's rows for the URLs of ``entries``, so that only these bodies are parsed."""
    return log.join(entries.select("url").distinct(), "url", "left_semi")


def latest_valid_creatures(creature_log: DataFrame) -> DataFrame:
    """url -> the latest valid normalised document (fetched_at, then fetch_id)."""
    normalised = normalize_creature(valid_creature_documents(creature_log))
    return latest_by(normalised, ["url"], ["fetched_at", "fetch_id"], RECORD_FIELDS)


def creature_snapshot(entries: DataFrame, creature_log: DataFrame) -> DataFrame:
    """Listed positions resolved to their latest valid creature document."""
    docs = latest_valid_creatures(creature_log)
    return entries.select("position", "url").join(docs, "url").select("position", *RECORD_FIELDS)


def generation_snapshot(entries: DataFrame, generation_log: DataFrame) -> DataFrame:
    """Listed generations with a document, and the distinct species names over all its documents."""
    listed = entries.select("position", url_id(F.col("url")).alias("id"))
    docs = normalize_generation(generation_log).select("id", F.explode_outer("species").alias("name")).distinct()
    species = docs.groupBy("id").agg(F.array_sort(F.collect_list("name")).alias("species"))
    return listed.join(species, "id").select("position", F.col("id").cast("int").alias("id"), "species")


def type_snapshot(entries: DataFrame) -> DataFrame:
    """Listed types straight from the listing: position, id from the url, name."""
    return entries.select("position", url_id(F.col("url")).cast("int").alias("id"), "name")


def saved_ids(creature_or_any_records: DataFrame) -> DataFrame:
    """collection, id for the distinct non-null ids of landed records."""
    return creature_or_any_records.where(F.col("id").isNotNull()).select("collection", "id").distinct()


def collection_count(records: DataFrame) -> DataFrame:
    """Landed records per collection: all of them, and distinct non-null ids."""
    return records.groupBy("collection").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("distinct_ids")
    )


def saved_offsets(records: DataFrame) -> DataFrame:
    """collection, saved_offset = distinct non-null saved ids, 0 when none."""
    counts = records.where(F.col("id").isNotNull()).groupBy("collection").agg(
        F.count_distinct("id").alias("saved_offset")
    )
    names = records.sparkSession.createDataFrame([(c,) for c in schemas.COLLECTIONS], "collection string")
    return names.join(counts, "collection", "left").select(
        "collection", F.coalesce("saved_offset", F.lit(0).cast("bigint")).alias("saved_offset")
    )


def offset_incremental_extract(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Listed entries at or past each collection's saved record count."""
    offsets = saved_offsets(records)
    return listing.join(F.broadcast(offsets), "collection").where(F.col("position") >= F.col("saved_offset")).select(
        "collection", "saved_offset", "position", "name", "url"
    )


def freshness_check(records: DataFrame, routed_collections: DataFrame, pages: DataFrame) -> DataFrame:
    """Per collection: saved and source counts, status missing/stale/current, needs_load."""
    names = records.sparkSession.createDataFrame([(c,) for c in schemas.COLLECTIONS], "collection string")
    saved = records.where(F.col("id").isNotNull()).groupBy("collection").agg(
        F.count_distinct("id").alias("_ids")
    )
    present = routed_collections.select("collection").distinct().withColumn("_present", F.lit(True))
    source = latest_reported_counts(pages)
    joined = names.join(present, "collection", "left").join(saved, "collection", "left").join(source, "collection", "left")
    saved_count = F.when(F.col("_present"), F.coalesce("_ids", F.lit(0).cast("bigint")))
    status = (
        F.when(saved_count.isNull(), F.lit("missing"))
        .when(F.col("source_count").isNull() | (F.col("source_count") != saved_count), F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    return joined.select(
        "collection", saved_count.alias("saved_count"), "source_count", status.alias("status"),
    ).withColumn("needs_load", F.col("status") != "current")


def snapshot_listing_diff(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Ids listed but not saved ('unsaved') and saved but not listed ('unlisted')."""
    listed = listing.select("collection", url_id(F.col("url")).alias("id")).where(F.col("id").isNotNull()).distinct()
    saved = saved_ids(records).select("collection", F.col("id").cast("bigint").alias("id"))
    both = listed.withColumn("_l", F.lit(True)).join(saved.withColumn("_s", F.lit(True)), ["collection", "id"], "full")
    return both.where(F.col("_l").isNull() | F.col("_s").isNull()).select(
        "collection", "id", F.when(F.col("_l"), F.lit("unsaved")).otherwise(F.lit("unlisted")).alias("side")
    )
