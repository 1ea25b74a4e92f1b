"""The seven loads of the galaxy schema.

Inputs are record DataFrames, whether they come from landed snapshot files
or straight from a fresh extract:

* creature records: id, name, species, stats, moves, types_by_generation and
  the landing order columns amnd_date, file_name, position, load_id;
* generation records: id, species;
* type records: id, name and the landing order columns.

Each load takes the tables it depends on as arguments, so the caller runs
them in dependency order: species, moves, types and stats first, then
creatures and creature_moves, then type_history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.functions import positional_columns, sentinel_fallback
from menagerie.operators import global_row_numbers
from menagerie.sources.landed import kept_first

CREATURE_FIELDS = ["id", "name", "species", "stats", "moves", "types_by_generation"]


def kept_creature_records(creature_records: DataFrame) -> DataFrame:
    """The first landed record of every creature id."""
    return kept_first(creature_records, CREATURE_FIELDS)


def first_type_records(type_records: DataFrame) -> DataFrame:
    """The first landed record of every type id."""
    return kept_first(type_records, ["id", "name"])


def number_by_name(rows: DataFrame, name: str, id_col: str, next_id: int = 1) -> DataFrame:
    """Number rows with distinct names from ``next_id`` in code-point order of the name.

    The numbering is distributed (range partitions plus offsets), so a
    growing dimension never funnels through one task.
    """
    return global_row_numbers(rows, [F.col(name)], id_col, start=next_id)


def species_first_generation(generation_records: DataFrame) -> DataFrame:
    """species_name -> smallest id of a generation record listing it."""
    listed = generation_records.where(F.col("id").isNotNull()).select(
        "id", F.explode("species").alias("species_name")
    ).where(F.col("species_name").isNotNull())
    return listed.groupBy("species_name").agg(F.min("id").cast("int").alias("first_generation"))


def load_species(generation_records: DataFrame, next_id: int = 1) -> DataFrame:
    """Species dimension: species_id, species_name, first_generation."""
    firsts = species_first_generation(generation_records)
    return number_by_name(firsts, "species_name", "species_id", next_id).select(
        "species_id", "species_name", "first_generation"
    )


def move_names(kept: DataFrame) -> DataFrame:
    return kept.select(F.explode("moves").alias("move_name")).where(F.col("move_name").isNotNull())


def load_moves(kept: DataFrame, next_id: int = 1) -> DataFrame:
    """Move dimension: move_id, move_name over the distinct names of kept records."""
    names = move_names(kept).distinct()
    return number_by_name(names, "move_name", "move_id", next_id).select("move_id", "move_name")


def load_types(type_records: DataFrame) -> DataFrame:
    """Type dimension: type_id, type_name, the first landed record per id."""
    return first_type_records(type_records).select(
        F.col("id").alias("type_id"), F.col("name").alias("type_name")
    )


def load_stats(kept: DataFrame) -> DataFrame:
    """One row per kept record with its six positional stats; no join, orphans stay."""
    return kept.select(F.col("id").alias("creature_id"), *positional_columns(F.col("stats"), schemas.STAT_COLUMNS))


def dimension_key_lookup(kept: DataFrame, species: DataFrame) -> DataFrame:
    """creature_id, species_name, species_id for records whose species is a known name."""
    return kept.select(F.col("id").alias("creature_id"), F.col("species").alias("species_name")).join(
        species.select("species_name", "species_id"), "species_name"
    ).select("creature_id", "species_name", "species_id")


def load_creatures(kept: DataFrame, species: DataFrame) -> DataFrame:
    """Kept records of a known species: creature_id, creature_name, species_id."""
    return kept.select(
        F.col("id").alias("creature_id"), F.col("name").alias("creature_name"),
        F.col("species").alias("species_name"),
    ).join(species.select("species_name", "species_id"), "species_name").select(
        "creature_id", "creature_name", "species_id"
    )


def flatten_nested_array(kept: DataFrame) -> DataFrame:
    """creature_id, move_position, move_name for every non-null listed move."""
    return kept.select(
        F.col("id").alias("creature_id"), F.posexplode("moves").alias("move_position", "move_name")
    ).where(F.col("move_name").isNotNull()).select(
        "creature_id", F.col("move_position").cast("int").alias("move_position"), "move_name"
    )


def load_creature_moves(kept: DataFrame, moves: DataFrame) -> DataFrame:
    """Bridge rows move_id, creature_id; repeats kept, orphans included.

    Move popularity is heavily skewed; adaptive execution broadcasts the
    move dimension when its measured size allows and splits skewed join
    partitions otherwise.
    """
    listed = flatten_nested_array(kept)
    return listed.join(moves.select("move_name", "move_id"), "move_name").select("move_id", "creature_id")


def flatten_map_of_arrays(kept: DataFrame) -> DataFrame:
    """creature_id, generation_key, type_position, type_name for each listed type."""
    keyed = kept.select(
        F.col("id").alias("creature_id"),
        F.explode("types_by_generation").alias("_key", "_names"),
    )
    return keyed.select(
        "creature_id", F.col("_key").cast("string").try_cast("int").alias("generation_key"),
        F.posexplode("_names").alias("type_position", "type_name"),
    ).where(F.col("type_name").isNotNull()).select(
        "creature_id", "generation_key", F.col("type_position").cast("int").alias("type_position"), "type_name"
    )


def multiway_lookup_join(entries: DataFrame, types: DataFrame, creatures: DataFrame, species: DataFrame) -> DataFrame:
    """Type name to id, creature to its stored row, and that row's species generation."""
    return (
        entries.join(types.select("type_name", "type_id"), "type_name")
        .join(creatures.select("creature_id", "species_id"), "creature_id")
        .join(species.select("species_id", F.col("first_generation").alias("species_first_generation")), "species_id")
        .select("creature_id", "generation_key", "type_id", "species_id", "species_first_generation")
    )


def sentinel_resolved(joined: DataFrame) -> DataFrame:
    return joined.select(
        "creature_id", "type_id", "generation_key",
        sentinel_fallback(F.col("generation_key"), F.col("species_first_generation")).alias("resolved_generation"),
    )


def load_type_history(kept: DataFrame, types: DataFrame, creatures: DataFrame, species: DataFrame) -> DataFrame:
    """type_id, creature_id, first_generation: one row per type version of a stored creature."""
    resolved = sentinel_resolved(multiway_lookup_join(flatten_map_of_arrays(kept), types, creatures, species))
    return resolved.where(F.col("resolved_generation").isNotNull()).select(
        "type_id", "creature_id", F.col("resolved_generation").alias("first_generation")
    ).distinct()
