"""Species that no generation lists, resolved from their own documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.functions import is_json_object, json_string, parse_whole_json, url_id, url_resource
from menagerie.operators import latest_by
from menagerie.plans.catalog import publish_marts
from menagerie.plans.warehouse import Warehouse


def species_generations(log: DataFrame) -> DataFrame:
    """species_name and first_generation, by the latest document of each name, whatever its url.

    A document counts when its name is text and its generation's url ends in a number.
    """
    document = log.where(F.col("status") == 200).withColumn("_doc", parse_whole_json(F.col("body"))).where(is_json_object(F.col("_doc")))
    generation = json_string(F.col("_doc"), "$.generation.url")
    named = document.select(
        "fetched_at", "fetch_id", json_string(F.col("_doc"), "$.name").alias("species_name"),
        F.when(url_resource(generation) == "generation", url_id(generation).try_cast("int")).alias("first_generation"),
    ).where(F.col("species_name").isNotNull() & F.col("first_generation").isNotNull())
    return latest_by(named, ["species_name"], ["fetched_at", "fetch_id"], ["first_generation"])


def unlisted_species(kept: DataFrame, species: DataFrame, log: DataFrame) -> DataFrame:
    """Species names of kept creature records that ``species`` lacks: first_generation (NULL if unresolved), creatures."""
    named = kept.where(F.col("species").isNotNull()).groupBy(F.col("species").alias("species_name")).agg(F.count(F.lit(1)).alias("creatures"))
    unlisted = named.join(species.select("species_name"), "species_name", "left_anti")
    return unlisted.join(species_generations(log), "species_name", "left").select("species_name", "first_generation", "creatures")


def backfill_species(spark: SparkSession, store: Warehouse, log: DataFrame) -> DataFrame:
    """Add all species that documents can resolve, with the creatures and type history that waited for them.

    Returns what was found missing. Marts are published over the completed tables.
    """
    missing = unlisted_species(store.kept_creatures(), store.tables()["species"], log)
    path = f"{store.version()}/unlisted_species/load={store.next_load()}"
    missing.write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path)
    resolved = found.where(F.col("first_generation").isNotNull())
    if not resolved.isEmpty():
        store.add_species(resolved)
    publish_marts(store.tables())
    return found
