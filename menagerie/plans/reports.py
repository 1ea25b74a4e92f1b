"""Further reports over the storage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.functions import row_total
from menagerie.operators import unbeaten_rows
from menagerie.plans.marts import latest_history, stat_totals


def current_type_names(history: DataFrame, types: DataFrame) -> DataFrame:
    """creature_id, type_name for the distinct types of each creature's latest version."""
    return latest_history(history).join(types.select("type_id", "type_name"), "type_id").select(
        "creature_id", "type_name"
    ).where(F.col("type_name").isNotNull()).distinct()


def creature_profile(creatures, species, types, history, stats, creature_moves) -> DataFrame:
    """One wide row per stored creature: species, generation, current types, total, moves."""
    current = current_type_names(history, types).groupBy("creature_id").agg(
        F.array_sort(F.collect_list("type_name")).alias("current_types")
    )
    move_count = creature_moves.groupBy("creature_id").agg(F.count(F.lit(1)).alias("move_count"))
    return (
        creatures.join(species.select("species_id", "species_name", "first_generation"), "species_id", "left")
        .join(current, "creature_id", "left")
        .join(stat_totals(stats), "creature_id", "left")
        .join(move_count, "creature_id", "left")
        .select(
            "creature_id", "creature_name", "species_name", "first_generation",
            F.coalesce("current_types", F.array().cast("array<string>")).alias("current_types"),
            "total_stats", F.coalesce("move_count", F.lit(0).cast("bigint")).alias("move_count"),
        )
    )


def dual_type_counts(history: DataFrame, types: DataFrame) -> DataFrame:
    """Creatures per pair of exactly two current types, type_a < type_b."""
    per_creature = current_type_names(history, types).groupBy("creature_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("type_name").alias("type_a"), F.max("type_name").alias("type_b")
    )
    return per_creature.where(F.col("_n") == 2).groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("creatures")
    )


def species_form_counts(species: DataFrame, creatures: DataFrame) -> DataFrame:
    """Creature rows per species row, 0 when none; counted before the join so a
    species holding a large share of creatures is reduced map-side."""
    counts = creatures.groupBy("species_id").agg(F.count(F.lit(1)).alias("creatures"))
    return species.join(counts, "species_id", "left").select(
        "species_name", "first_generation", F.coalesce("creatures", F.lit(0).cast("bigint")).alias("creatures")
    )


def generation_species_counts(species: DataFrame, creatures: DataFrame) -> DataFrame:
    """Species introduced, and creatures of those species, per first generation."""
    per_species = species_form_counts(species, creatures)
    return per_species.groupBy("first_generation").agg(
        F.count(F.lit(1)).alias("species"), F.sum("creatures").cast("bigint").alias("creatures")
    )


def approx_move_reach(kept: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct creatures per move name, estimated with a mergeable HLL sketch.

    The sketch keeps exact coupon lists while a move has few creatures and
    switches to 2^lg_config_k registers beyond that (about 0.8% standard
    error at the default), so every estimate stays well inside 5% error.
    Sketches merge map-side, so a popular move costs one fixed-size sketch.
    """
    listed = kept.select(F.col("id"), F.explode("moves").alias("move_name")).where(F.col("move_name").isNotNull())
    return listed.groupBy("move_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).cast("double").alias("creatures_est")
    )


def approx_total_stats_quantiles(history: DataFrame, types: DataFrame, stats: DataFrame,
                                 accuracy: int = 100000) -> DataFrame:
    """Median and 90th percentile of stat totals per current type (Greenwald-Khanna sketch)."""
    totals = current_type_names(history, types).join(stat_totals(stats), "creature_id").where(
        F.col("total_stats").isNotNull()
    )
    q = F.percentile_approx("total_stats", [0.5, 0.9], accuracy)
    return totals.groupBy("type_name").agg(q.alias("_q")).select(
        "type_name", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def move_pair_affinity(kept: DataFrame) -> DataFrame:
    """Pairs of moves that some record lists together, with their count and lift.

    Lift compares the count with what chance would give: 1 means chance. Pairs are
    counted before the shuffle, and each move's own count is joined afterwards.
    """
    names = F.array_sort(F.array_distinct(F.filter("moves", lambda m: m.isNotNull())))
    listed = kept.select(names.alias("names")).where(F.size("names") > 0)
    reach = listed.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    firsts = listed.select("names", F.posexplode("names").alias("place", "move_a"))
    later = F.slice("names", F.col("place") + 2, F.size("names"))
    pairs = firsts.select("move_a", F.explode(later).alias("move_b")).groupBy("move_a", "move_b").agg(
        F.count(F.lit(1)).alias("creatures"))
    records = listed.count()
    lift = F.col("creatures") * F.lit(float(records)) / (F.col("a").cast("double") * F.col("b"))
    return (
        pairs.join(reach.select(F.col("name").alias("move_a"), F.col("records").alias("a")), "move_a")
        .join(reach.select(F.col("name").alias("move_b"), F.col("records").alias("b")), "move_b")
        .select("move_a", "move_b", "creatures", lift.alias("lift"))
    )


def unbeaten_creatures(creatures: DataFrame, stats: DataFrame, folder: str) -> DataFrame:
    """Stored creatures that no other one beats across all six stats; ``folder`` takes the passes."""
    rated = creatures.select("creature_id", "creature_name").join(stats, "creature_id")
    total = row_total(schemas.STAT_COLUMNS).cast("bigint").alias("total_stats")
    return unbeaten_rows(rated, schemas.STAT_COLUMNS, folder).select(
        "creature_id", "creature_name", *schemas.STAT_COLUMNS, total)
