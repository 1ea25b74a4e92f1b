"""Mix sources to target weights that change during training.

Every source has a weight that changes linearly from the start of training to
its end. The integral of the weight is the source's share of the mix, and the
source's cumulative demand, inverted, tells when each document is due. Documents
of a source line up in hash order; their running word counts come from bucket
sums, so no task handles a whole source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menagerie.llm.common import settled, words_of
from menagerie.operators import global_row_numbers

BUCKET_ROWS = 2_000


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training, linear between."""

    start: float
    end: float

    @property
    def integral(self) -> float:
        return (self.start + self.end) / 2


def source_targets(sizes: DataFrame, schedules: list[Schedule], budget: float, max_repeats: int) -> DataFrame:
    """Words to take of each source: shares by weight, capped at ``max_repeats`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, NULL
    last, take the schedules in turn. What a capped source leaves is shared again by
    weight; as sources reach the cap in order of size per weight, one pass over them
    in that order finds the level at which no other source is above its cap.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(schedules)))
    table = F.array(*[F.struct(F.lit(float(s.start)).alias("start"), F.lit(float(s.end)).alias("end"), F.lit(float(s.integral)).alias("weight")) for s in schedules])
    rows = sizes.withColumn("schedule", F.get(table, turn)).withColumn("cap", F.col("source_size") * float(max_repeats))
    weight = F.col("schedule.weight")
    by_ratio = Window.orderBy(F.col("cap") / weight, F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(0))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = rows.withColumn("level", left / F.sum(weight).over(after))
    fits = F.min(F.when(F.col("level") * weight <= F.col("cap"), F.struct(F.col("cap") / weight, "level"))).over(everything)
    return level.withColumn("fit", fits["level"]).select(
        "source", "source_size", "schedule", F.least("cap", F.coalesce(F.col("fit") * weight, "cap")).alias("target")
    )


def due_time(schedule: Column, share: Column) -> Column:
    """Training time in [0, 1] at which ``share`` of a source's demand is used up."""
    start, end = schedule["start"], schedule["end"]
    demand = share * (start + end) / 2
    slope = end - start
    root = F.sqrt(F.greatest(start * start + 2 * slope * demand, F.lit(0.0)))
    return F.coalesce(F.try_divide(root - start, slope), share)


def plan_mix(
    docs: DataFrame,
    schedules: list[Schedule],
    budget: float = 1.5,
    max_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
    hash_cols: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document with the words that the mix takes of it and when.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its
    source), ``taken`` and ``uses``: an array of (``position``, ``words``), one for
    each pass over the source that reaches the document. ``budget`` is the size of
    the mix as a share of all words. Only the last document of a source's last pass
    can be taken in part, so a source's total is its target rounded down. Documents
    without words are never taken. NULL is a source of its own. Repeated rows line
    up one after the other, each counted. An empty table gives an empty result.
    Documents line up by a hash of ``hash_cols``, by default of the id.
    """
    rows = settled(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.size(words_of(F.col(text_col))).cast("long").alias("size"),
            F.xxhash64(*(hash_cols or (id_col,)), F.lit(seed)).alias("h"),
        )
    )
    totals = settled(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")))
    targets = source_targets(totals.select("source", "source_size"), schedules, budget, max_repeats).withColumnRenamed("source", "of")
    buckets = totals.select(F.col("source").alias("from"), F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets"))
    unit = F.shiftrightunsigned("h", 11) / F.lit(float(1 << 53))
    dealt = (
        rows.join(buckets, rows.source.eqNullSafe(F.col("from")))
        .withColumn("bucket", F.floor(unit * F.col("buckets")))
        .withColumn("unit", unit)
        .select("id", "source", "size", "bucket", "unit")
    )
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"), F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("unit", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = (
        dealt.withColumn("through", F.sum("size").over(inside))
        .join(offsets, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket")))
        .withColumn("begin", F.col("offset") + F.col("through") - F.col("size"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
    )

    def use(turn: Column) -> Column:
        demand = F.floor("target") - turn * F.col("source_size")
        words = F.greatest(F.least(demand - F.col("begin"), F.col("size")), F.lit(0))
        share = (turn * F.col("source_size") + F.col("begin")) / F.greatest(F.col("target"), F.lit(1.0))
        return F.struct(due_time(F.col("schedule"), share).alias("position"), words.cast("long").alias("words"))

    uses = F.filter(F.array(*[use(F.lit(k)) for k in range(max_repeats)]), lambda u: u["words"] > 0)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    return lined.withColumn("uses", uses).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), "uses")


def training_places(plan: DataFrame, id_col: str = "doc_id", places_col: str = "places") -> DataFrame:
    """``plan`` with ``places_col``: where each of a document's uses stands in training, counted from 1.

    All uses are sorted by position in one distributed range sort, equal positions by id.
    Ids may be NULL or repeated.
    """
    # The checkpoint fixes the row numbers, by which the sorted uses find back to their rows.
    rows = settled(plan.withColumn("_row", F.monotonically_increasing_id()))
    uses = rows.select("_row", F.col(id_col).alias("_id"), F.explode("uses.position").alias("_position"))
    sorted_uses = global_row_numbers(uses, [F.col("_position"), F.col("_id"), F.col("_row")], "_place")
    places = sorted_uses.groupBy("_row").agg(F.sort_array(F.collect_list("_place")).alias("_places"))
    found = F.coalesce("_places", F.array().cast("array<bigint>"))
    return rows.join(places, "_row", "left").select(*plan.columns, found.alias(places_col))


def training_stream(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", position_col: str = "position", use_col: str = "use") -> DataFrame:
    """The documents in training order, each as often as the mix uses it.

    Files do not keep the order of rows, so each row carries its place in training,
    ``position_col`` from 0 to 1, and ``use_col``, which counts a document's uses from 1.
    Columns of ``docs`` with these names are replaced, all others stay. A document that
    is taken in part appears whole. ``id_col`` must be unique; one id may be NULL.
    """
    uses = plan.select(F.col(id_col).alias("_used_id"), F.posexplode("uses.position").alias("_turn", "_position"))
    due = docs.join(uses, F.col(id_col).eqNullSafe(F.col("_used_id")))
    kept = [docs[c] for c in docs.columns if c.lower() not in (position_col.lower(), use_col.lower())]
    added = [F.col("_position").alias(position_col), (F.col("_turn") + 1).alias(use_col)]
    return due.orderBy("_position", id_col).select(*kept, *added)
