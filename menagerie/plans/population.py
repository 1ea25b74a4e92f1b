"""How many creatures hold each type in each generation.

A creature's type version holds from the generation it starts in until the next
one starts. Instead of repeating every creature for every generation, each version
adds one holder where it begins and takes one away where it ends; the running sum
of these changes over the generations is the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_changes(history: DataFrame, creatures: DataFrame, species: DataFrame) -> DataFrame:
    """type_id, generation and change: holders gained less holders lost in that generation.

    A creature exists from its species' first generation on, so versions that ended
    before do not count and earlier starts count from there.
    """
    born = creatures.join(species, "species_id").select("creature_id", F.col("first_generation").alias("_born"))
    starts = history.select("creature_id", F.col("first_generation").alias("_from")).distinct()
    following = Window.partitionBy("creature_id").orderBy("_from")
    spans = starts.withColumn("_until", F.lead("_from").over(following)).join(born, "creature_id").select(
        "creature_id", "_from", F.greatest("_from", "_born").alias("_begin"), "_until"
    ).where(F.col("_until").isNull() | (F.col("_begin") < F.col("_until")))
    held = history.select("type_id", "creature_id", F.col("first_generation").alias("_from")).distinct().join(spans, ["creature_id", "_from"])
    ends = F.array(F.struct(F.col("_begin").alias("generation"), F.lit(1).alias("change")),
                   F.struct(F.col("_until").alias("generation"), F.lit(-1).alias("change")))
    return held.select("type_id", F.inline(ends)).where(F.col("generation").isNotNull()).groupBy("type_id", "generation").agg(
        F.sum("change").alias("change"))


def type_population(generations: DataFrame, types: DataFrame, history: DataFrame, creatures: DataFrame, species: DataFrame) -> DataFrame:
    """generation, type_id, type_name and creatures, for every generation ``id`` and every type; 0 when none."""
    # the result's own rows: one per generation and type, both short lists
    grid = types.select("type_id").join(F.broadcast(generations.select(F.col("id").alias("generation")).distinct()))
    changes = version_changes(history, creatures, species)
    steps = grid.withColumn("change", F.lit(0).cast("bigint")).withColumn("listed", F.lit(True)).unionByName(
        changes.withColumn("listed", F.lit(False)))
    so_far = Window.partitionBy("type_id").orderBy("generation").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = steps.withColumn("creatures", F.sum("change").over(so_far)).where("listed")
    return counted.join(types, "type_id").select("generation", "type_id", "type_name", "creatures")
