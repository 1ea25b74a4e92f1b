"""Distributed numbering of rows.

``bucketed_ids`` gives distinct dense ids to a set of keys without any
single-partition step: keys are hashed into a fixed number of buckets, ranked
inside each bucket and shifted by the sizes of the buckets before them. The
result depends only on the key set, so a recomputed task reproduces it.

``global_row_numbers`` numbers rows 1..n in a total order. Rows are range
partitioned and sorted, the result is checkpointed to the shared folder (so
the partition boundaries cannot change on recomputation), and each row gets
its partition's offset plus its index inside the partition. Only one row per
partition reaches the offset step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menagerie.config import shuffle_partitions, work_dir

_LOCAL_BITS = 33


def _offsets(counts: DataFrame, part: str, size: str) -> DataFrame:
    ordered = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum(size).over(ordered), F.lit(0)).alias("_offset"))


def bucketed_ids(keys: DataFrame, key: str, id_col: str, start=1, buckets: int = 256) -> DataFrame:
    """Give each distinct non-null ``key`` a distinct id from ``start`` upward, without gaps.

    ``start`` is the next free id (an int or a literal column). Ids are
    stable for a given key set.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    tagged = distinct.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    )
    counts = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # one row per bucket: a bounded table of at most ``buckets`` rows
    offsets = F.broadcast(_offsets(counts, "_bucket", "_size"))
    return ranked.join(offsets, "_bucket").select(
        key, (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_rank") - 1).alias(id_col)
    )


def global_row_numbers(df: DataFrame, order, number_col: str, start: int = 1,
                       partitions: int | None = None) -> DataFrame:
    """Append ``number_col`` = 1-based place of each row in ``order`` (plus ``start`` - 1).

    ``order`` is a list of sort columns that must make the order total.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_part", F.shiftrightunsigned(mid, _LOCAL_BITS)).withColumn(
        "_local", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # one row per range partition: bounded by ``n``
    offsets = F.broadcast(_offsets(counts, "_part", "_size"))
    return tagged.join(offsets, "_part").withColumn(
        number_col, F.lit(start).cast("bigint") + F.col("_offset") + F.col("_local")
    ).drop("_part", "_local", "_offset")
