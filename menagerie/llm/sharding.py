"""Split a table into shards under a byte limit, by extendible hashing.

A directory indexed by the leading bits of each row's hash says which shard a row
belongs to. A shard over the limit splits on the next bit, and only that shard, so
shards have prefixes of different lengths. The directory comes from one aggregate
over fine buckets: sums for every shorter prefix follow from theirs.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie.llm.common import settled

# Fine buckets hold this power of two less than the limit on average.
SPARE_BITS = 7
MAX_BITS = 40


def _leading_bits(code: Column, bits: int | Column) -> Column:
    """The first ``bits`` bits of a 64-bit hash as text of 0 and 1."""
    return F.substring(F.lpad(F.bin(code), 64, "0"), F.lit(1), bits if isinstance(bits, Column) else F.lit(bits))


def _split(rows: DataFrame, code: str, limit: int, total: int) -> DataFrame:
    """``rows`` with ``leaf``: within each ``shard``, the shortest hash prefix whose rows fit the limit.

    ``fits`` is false where even the longest prefix looked at is over the limit.
    """
    bits = min(MAX_BITS, ceil(log2(max(total / limit, 1))) + SPARE_BITS)
    fine = rows.withColumn("fine", _leading_bits(F.col(code), bits))
    sums = fine.groupBy("shard", "fine").agg(F.sum("size").alias("size"))
    levels = sums.select("shard", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"), "fine", "size")
    prefixes = levels.groupBy("shard", F.substring("fine", F.lit(1), F.col("depth")).alias("prefix")).agg(F.sum("size").alias("size"))
    fitting = prefixes.where((F.col("size") <= limit) | (F.length("prefix") == bits))
    # A fitting prefix is a leaf unless a shorter one fits as well.
    parent = F.substring("prefix", F.lit(1), F.length("prefix") - 1)
    over = prefixes.where(F.col("size") > limit).select("shard", F.col("prefix").alias("parent"))
    leaves = fitting.withColumn("parent", parent).where("prefix <> ''").join(over, ["shard", "parent"], "left_semi")
    roots = fitting.where("prefix = ''")
    directory = leaves.select("shard", "prefix", "size").unionByName(roots.select("shard", "prefix", "size"))
    # The directory as one entry per fine bucket.
    entries = levels.select("shard", "fine", F.substring("fine", F.lit(1), F.col("depth")).alias("prefix")).join(directory, ["shard", "prefix"])
    found = entries.select("shard", "fine", F.col("prefix").alias("leaf"), (F.col("size") <= limit).alias("fits"))
    return fine.join(found, ["shard", "fine"]).drop("fine")


def assign_shards(rows: DataFrame, key_col: str, size_col: str, limit: int) -> DataFrame:
    """One row per input row: ``key_col``, ``size_bytes`` and its ``shard``.

    Every shard's sizes add up to at most ``limit``, except that a row larger than the
    limit gets a shard of its own. Shards are named by their hash prefix. Rows go by
    the hash of the key; only where rows of one key, or of keys with nearly equal
    hashes, are over the limit do bits of a row number follow, after a dash. NULL
    keys hash like any other value, NULL sizes count as 0, and an empty table gives
    an empty result. Reruns agree wherever keys are unique.
    """
    numbered = settled(
        rows.select(F.col(key_col).alias("key"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumns({"by_key": F.xxhash64("key"), "by_row": F.xxhash64("row")})
    )
    large = numbered.where(F.col("size") > limit).withColumn("shard", F.concat(F.lit("row-"), F.lpad(F.hex("by_key"), 16, "0"), F.lit("-"), F.col("row")))
    small = numbered.where(F.col("size") <= limit).withColumn("shard", F.lit(""))
    total = small.agg(F.sum("size")).first()[0] or 0
    by_key = settled(_split(small, "by_key", limit, total))
    done = by_key.where("fits").withColumn("shard", F.col("leaf")).select("key", "size", "shard")
    parts = [done, large.select("key", "size", "shard")]
    rest = by_key.where("not fits").withColumn("shard", F.col("leaf")).drop("leaf", "fits")
    heavy = rest.agg(F.sum("size")).first()[0]
    while heavy:
        split = settled(_split(rest, "by_row", limit, heavy))
        parts.append(split.where("fits").select("key", "size", F.concat("shard", F.lit("-"), "leaf").alias("shard")))
        rest = split.where("not fits").select("key", "size", "row", "by_key", F.xxhash64("by_row").alias("by_row"), F.concat("shard", F.lit("-"), "leaf").alias("shard"))
        heavy = rest.agg(F.sum("size")).first()[0]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.select(F.col("key").alias(key_col), F.col("size").alias("size_bytes"), "shard")
