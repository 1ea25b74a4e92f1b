"""The four marts and the aggregates they are built from.

Every mart aggregates before it joins to its dimension, so the join sees one
row per category; the dimension side is kept whole with an outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.functions import null_to_zero, row_total
from menagerie.operators import latest_version_rows, neighbour_gaps

DEFAULT_GENERATIONS = list(range(1, 9))


def latest_history(history: DataFrame) -> DataFrame:
    return latest_version_rows(history, "creature_id", "first_generation")


def group_count(latest: DataFrame) -> DataFrame:
    """type_id, members = non-null creature rows per type (repeats count)."""
    return latest.groupBy("type_id").agg(F.count("creature_id").alias("members"))


def null_to_zero_counts(types: DataFrame, counts: DataFrame) -> DataFrame:
    """Every type row with its member count, 0 when it has none."""
    return types.join(counts, "type_id", "left").select(
        "type_id", "type_name", null_to_zero(F.col("members")).alias("creature_amount")
    )


def dimension_preserving_join(types: DataFrame, history: DataFrame) -> DataFrame:
    """Every type row with its number of history rows, NULL when it has none."""
    counts = history.groupBy("type_id").agg(F.count(F.lit(1)).alias("history_rows"))
    return types.join(counts, "type_id", "left").select("type_id", "type_name", "history_rows")


def _mart_order(amount: str, name: str) -> list:
    return [
        F.col(amount).desc_nulls_first(), F.col("diff_previous").asc_nulls_last(),
        F.col("diff_next").asc_nulls_last(), F.col(name).asc(),
    ]


def count_by_type(types: DataFrame, history: DataFrame) -> DataFrame:
    """Creatures per current type with gaps to the neighbouring counts; unused types show 0."""
    amounts = null_to_zero_counts(types, group_count(latest_history(history)))
    gapped = neighbour_gaps(amounts, "creature_amount", ["type_name", "type_id"])
    return gapped.select("type_name", "creature_amount", "diff_previous", "diff_next").orderBy(
        *_mart_order("creature_amount", "type_name")
    )


def move_counts(creature_moves: DataFrame) -> DataFrame:
    return creature_moves.groupBy("move_id").agg(F.count(F.lit(1)).alias("creature_amount"))


def count_by_move(moves: DataFrame, creature_moves: DataFrame) -> DataFrame:
    """Bridge rows per move with neighbour gaps; a move without rows shows NULL."""
    amounts = moves.join(move_counts(creature_moves), "move_id", "left").select("move_id", "move_name", "creature_amount")
    gapped = neighbour_gaps(amounts, "creature_amount", ["move_name", "move_id"])
    return gapped.select("move_name", "creature_amount", "diff_previous", "diff_next").orderBy(
        *_mart_order("creature_amount", "move_name")
    )


def lag_lead_by_move_id(creature_moves: DataFrame) -> DataFrame:
    """move_id, creature_amount and both gaps in (amount, move_id) order."""
    return neighbour_gaps(move_counts(creature_moves), "creature_amount", ["move_id"])


def stat_totals(stats: DataFrame) -> DataFrame:
    """creature_id, total_stats; any NULL stat makes the total NULL."""
    return stats.select("creature_id", row_total(schemas.STAT_COLUMNS).alias("total_stats"))


def total_stats_rating(creatures: DataFrame, stats: DataFrame) -> DataFrame:
    """Every stored creature by stat total, highest first, NULL totals first."""
    rated = creatures.join(stat_totals(stats), "creature_id", "left").select("creature_name", "total_stats")
    return rated.orderBy(F.col("total_stats").desc_nulls_first(), F.col("creature_name").asc())


def pivot_count(history: DataFrame, generations=DEFAULT_GENERATIONS) -> DataFrame:
    """type_id and gen_k = rows of the type starting in generation k, NULL when none."""
    gens = list(generations)
    cells = history.groupBy("type_id").pivot("first_generation", gens).agg(F.count("creature_id"))
    return cells.select("type_id", *[F.col(str(g)).alias(f"gen_{g}") for g in gens])


def type_by_generation(types: DataFrame, history: DataFrame, generations=DEFAULT_GENERATIONS) -> DataFrame:
    """Each type against the generations in which its versions start, zero-filled."""
    gens = list(generations)
    wanted = history.where(F.col("first_generation").isin(gens))
    cells = wanted.groupBy("type_id").pivot("first_generation", gens).agg(F.count(F.lit(1)))
    return types.join(cells, "type_id", "left").select(
        "type_name", *[null_to_zero(F.col(str(g))).alias(f"gen_{g}") for g in gens]
    )
