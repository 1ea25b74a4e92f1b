"""The paged catalog listing, as positioned entries.

Every listing response row is read on its own: its entries are exploded with
their index, so a listing is never gathered on one machine. For each
collection and position the latest successful response covering it wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.functions import url_id
from menagerie.operators import latest_by


def listing_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of every successful response: page columns plus position."""
    ok = pages.where((F.col("status") == 200) & F.col("results").isNotNull())
    return ok.select(
        "page_id", "collection", "fetched_at", "total_count", "req_offset",
        F.posexplode("results").alias("entry_index", "entry"),
    ).select(
        "page_id", "collection", "fetched_at", "total_count",
        F.col("entry_index").cast("int").alias("entry_index"),
        (F.col("req_offset") + F.col("entry_index")).alias("position"),
        F.col("entry.name").alias("name"), F.col("entry.url").alias("url"),
    )


def paged_catalog_scan(pages: DataFrame) -> DataFrame:
    """(collection, position) -> name, url, total_count of the latest covering response."""
    entries = listing_entries(pages)
    return latest_by(
        entries, ["collection", "position"], ["fetched_at", "page_id"],
        ["name", "url", "total_count"],
    ).select("collection", "position", "name", "url", "total_count")


def latest_reported_counts(pages: DataFrame) -> DataFrame:
    """Per collection, ``total_count`` of its latest successful response (probes included)."""
    ok = pages.where(F.col("status") == 200)
    return latest_by(ok, ["collection"], ["fetched_at", "page_id"], ["total_count"]).select(
        "collection", F.col("total_count").alias("source_count")
    )


def offset_limit_slice(listing: DataFrame, offset: int = 0, limit: int = 1000) -> DataFrame:
    """Entries whose rank in position order is in ``[offset, offset + limit)``.

    Positions are ranks when the listing has no holes; in general the rank is
    computed with a distributed global numbering, never in one partition.
    """
    from menagerie.operators import global_row_numbers

    if limit <= 0:
        return listing.select("position", "name", "url").limit(0)
    ranked = global_row_numbers(listing.select("position", "name", "url"), [F.col("position")], "_rank", start=0)
    return ranked.where((F.col("_rank") >= offset) & (F.col("_rank") < offset + limit)).select(
        "position", "name", "url"
    )


def type_records_from_listing(pages: DataFrame) -> DataFrame:
    """Every type listing entry as a type record; the id comes from the entry URL."""
    entries = listing_entries(pages.where(F.col("collection") == "type"))
    return entries.select("page_id", "entry_index", url_id(F.col("url")).alias("id"), "name")
