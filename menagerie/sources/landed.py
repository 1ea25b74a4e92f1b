"""Snapshot files landed in staging, and the records they hold.

A staged row is one object of the landing zone: its path, the loading
account, the landing time and the whole file text. A snapshot file is one
JSON array of records. Files route to a collection by name; the payload is
parsed once, as ``VARIANT``, and exploded into one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.functions import json_int, json_string, json_typed, parse_whole_json
from menagerie.operators import first_by

# A snapshot's last path segment is "<collection>-<anything>.json", case-sensitive.
ROUTE_PATTERN = r"(?s)^.*/(creature|generation|type)-[^/]*\.json\z"

# Order in which landed records count as "first landed".
LANDING_ORDER = ["amnd_date", "file_name", "position"]


def route(staged: DataFrame) -> DataFrame:
    """Add ``collection``: the routed collection word, or NULL for other objects."""
    return staged.withColumn("collection", F.nullif(F.regexp_extract("file_name", ROUTE_PATTERN, 1), F.lit("")))


def routed(staged: DataFrame) -> DataFrame:
    """Only the staged rows that route to a collection."""
    return route(staged).where(F.col("collection").isNotNull())


def parsed_arrays(staged: DataFrame) -> DataFrame:
    """Routed rows with ``items`` = the payload's elements, NULL unless it is a JSON array."""
    items = F.try_variant_get(parse_whole_json(F.col("json_data")), "$", "array<variant>")
    return routed(staged).withColumn("items", items)


def landed_records(staged: DataFrame) -> DataFrame:
    """One row per element of each routed file's JSON array, with its variant value.

    Columns: collection, load_id, file_name, amnd_date, position, id, value.
    A NULL, unparsable or non-array payload gives no rows.
    """
    arrays = parsed_arrays(staged)
    exploded = arrays.select(
        "collection", "load_id", "file_name", "amnd_date",
        F.posexplode("items").alias("position", "value"),
    )
    return exploded.withColumn("id", json_int(F.col("value"), "$.id")).select(
        "collection", "load_id", "file_name", "amnd_date",
        F.col("position").cast("int").alias("position"), "id", "value",
    )


def json_array_scan(staged: DataFrame) -> DataFrame:
    """Landed records with the element as JSON text."""
    return landed_records(staged).select(
        "collection", "load_id", "file_name", "amnd_date", "position", "id",
        F.to_json("value").alias("record"),
    )


def creature_fields(records: DataFrame) -> DataFrame:
    """Typed fields of creature records (collection creature)."""
    v = F.col("value")
    return records.where(F.col("collection") == "creature").select(
        "load_id", "file_name", "amnd_date", "position", "id",
        json_string(v, "$.name").alias("name"),
        json_string(v, "$.species").alias("species"),
        json_typed(v, "$.stats", "array<variant>").alias("_stats"),
        json_typed(v, "$.moves", "array<string>").alias("moves"),
        json_typed(v, "$.types_by_generation", "map<string,array<string>>").alias("types_by_generation"),
    ).withColumn(
        "stats", F.transform("_stats", lambda s: json_int(s, "$"))
    ).drop("_stats")


def generation_fields(records: DataFrame) -> DataFrame:
    """Typed fields of generation records."""
    return records.where(F.col("collection") == "generation").select(
        "load_id", "file_name", "amnd_date", "position", "id",
        json_typed(F.col("value"), "$.species", "array<string>").alias("species"),
    )


def type_fields(records: DataFrame) -> DataFrame:
    """Typed fields of type records."""
    return records.where(F.col("collection") == "type").select(
        "load_id", "file_name", "amnd_date", "position", "id",
        json_string(F.col("value"), "$.name").alias("name"),
    )


def kept_first(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records with a non-null id, the first landed per id (amnd_date, file_name, position)."""
    with_id = records.where(F.col("id").isNotNull())
    return first_by(with_id, ["id"], LANDING_ORDER + ["load_id"], columns)


def landed_once(staged: DataFrame) -> DataFrame:
    """Routed rows whose file name was not landed before in the same collection.

    Among rows with the same collection and file name, the earliest
    ``amnd_date`` (ties: smallest ``load_id``) is the one that lands.
    """
    rows = routed(staged)
    return first_by(
        rows, ["collection", "file_name"], ["amnd_date", "load_id"],
        ["load_id", "amnd_date", "amnd_user", "json_data"],
    )


def duplicate_landed_files(staged: DataFrame) -> DataFrame:
    """Routed files whose exact content was landed earlier under another row.

    Copies are grouped by a SHA-256 digest of (collection, content), so the
    shuffle carries fixed-size keys instead of whole files.
    """
    rows = routed(staged).where(F.col("json_data").isNotNull()).select(
        "load_id", "file_name", "amnd_date",
        F.sha2(F.concat_ws("\u0000", "collection", "json_data"), 256).alias("_digest"),
    )
    originals = first_by(rows, ["_digest"], ["amnd_date", "load_id"], ["load_id"]).select(
        "_digest", F.col("load_id").alias("original_load_id")
    )
    return rows.join(originals, "_digest").where(F.col("load_id") != F.col("original_load_id")).select(
        "load_id", "file_name", "original_load_id"
    )
