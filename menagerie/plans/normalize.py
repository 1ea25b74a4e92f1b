"""Raw detail documents to normalised records.

A creature document is valid when it is a JSON object whose ``id`` is an
integer and whose name, species.name, stats, moves, types and past_types are
present and not null. A valid document becomes ``(id, name, species, stats,
moves, types_by_generation)``; every other successful response is set aside
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie import schemas
from menagerie.functions import pluck_present, positional_columns, valid_from_entries
from menagerie.sources.fetch_log import parse_documents

_REQUIRED = ["doc.name", "doc.species.name", "doc.stats", "doc.moves", "doc.types", "doc.past_types"]


def _has_required() -> F.Column:
    cond = None
    for path in _REQUIRED:
        c = F.col(path).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def parsed_creature_documents(log: DataFrame) -> DataFrame:
    """Successful creature fetches with the parsed document and its quarantine reason."""
    parsed = parse_documents(log, schemas.CREATURE_DOCUMENT)
    reason = (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(F.col("doc.id").isNull(), F.lit("bad_id"))
        .when(~_has_required(), F.lit("missing_field"))
    )
    return parsed.withColumn("reason", reason)


def valid_creature_documents(log: DataFrame) -> DataFrame:
    """fetch_id, url, fetched_at and the parsed document of every valid creature document."""
    return parsed_creature_documents(log).where(F.col("reason").isNull()).select(
        "fetch_id", "url", "fetched_at", "doc"
    )


def quarantine_bad_documents(log: DataFrame, keep_body: bool = False) -> DataFrame:
    """Successful responses that cannot be normalised: fetch_id, url, reason (and body)."""
    bad = parsed_creature_documents(log).where(F.col("reason").isNotNull())
    cols = ["fetch_id", "url", "reason"] + (["body"] if keep_body else [])
    return bad.select(*cols)


def nested_field_project(valid: DataFrame) -> DataFrame:
    return valid.select(
        "fetch_id", F.col("doc.id").alias("id"), F.col("doc.name").alias("name"),
        F.col("doc.species.name").alias("species_name"),
    )


def _plucked() -> list:
    return [
        pluck_present(F.col("doc.stats"), lambda s: s["base_stat"]).alias("stats"),
        pluck_present(F.col("doc.moves"), lambda m: m["move"]["name"]).alias("moves"),
        pluck_present(F.col("doc.types"), lambda t: t["type"]["name"]).alias("types"),
    ]


def array_pluck_present(valid: DataFrame) -> DataFrame:
    return valid.select("fetch_id", *_plucked())


def array_to_columns(valid: DataFrame) -> DataFrame:
    stats = pluck_present(F.col("doc.stats"), lambda s: s["base_stat"])
    return valid.select("fetch_id", *positional_columns(stats, schemas.STAT_COLUMNS))


def _history_entries() -> F.Column:
    current = pluck_present(F.col("doc.types"), lambda t: t["type"]["name"])
    return valid_from_entries(F.col("doc.past_types"), current)


def history_to_valid_from(valid: DataFrame) -> DataFrame:
    return valid.select("fetch_id", F.inline(_history_entries())).select(
        "fetch_id", F.col("valid_from").cast("int").alias("valid_from"), "types"
    )


def normalize_creature(valid: DataFrame) -> DataFrame:
    """One normalised record per valid document, keyed by fetch_id."""
    entries = _history_entries()
    return valid.select(
        "fetch_id", "url", "fetched_at",
        F.col("doc.id").alias("id"), F.col("doc.name").alias("name"),
        F.col("doc.species.name").alias("species"),
        *_plucked()[:2],
        F.map_from_entries(entries).cast(schemas.HISTORY_MAP).alias("types_by_generation"),
    )


def normalize_generation(log: DataFrame) -> DataFrame:
    """fetch_id, id, species names of every generation document with an id and a species array."""
    parsed = parse_documents(log, schemas.GENERATION_DOCUMENT)
    ok = parsed.where(F.col("is_object") & F.col("doc.id").isNotNull() & F.col("doc.member_species").isNotNull())
    return ok.select(
        "fetch_id", "url", "fetched_at", F.col("doc.id").alias("id"),
        pluck_present(F.col("doc.member_species"), lambda s: s["name"]).alias("species"),
    )
