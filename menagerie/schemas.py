"""Explicit schemas for every input and output of the workload."""

from __future__ import annotations

from pyspark.sql import types as T

NAME_URL = T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
NAMED = T.StructType([T.StructField("name", T.StringType())])
TYPE_SLOT = T.StructType([T.StructField("type", NAMED)])

# Columns of the raw input tables that the jobs read.
CATALOG_PAGE_COLUMNS = [
    "page_id", "collection", "req_offset", "req_limit", "fetched_at", "status",
    "total_count", "results",
]
FETCH_LOG_COLUMNS = ["fetch_id", "url", "fetched_at", "status", "body"]
STAGED_FILE_COLUMNS = ["load_id", "file_name", "amnd_user", "amnd_date", "json_data"]
STAGED_FILE_DDL = "load_id bigint, file_name string, amnd_user string, amnd_date timestamp, json_data string"

# The parts of a creature detail document that the workload reads; every
# other field of the (large) document is skipped by the parser.
CREATURE_DOCUMENT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("species", NAMED),
    T.StructField("stats", T.ArrayType(T.StructType([T.StructField("base_stat", T.IntegerType())]))),
    T.StructField("moves", T.ArrayType(T.StructType([T.StructField("move", NAMED)]))),
    T.StructField("types", T.ArrayType(TYPE_SLOT)),
    T.StructField("past_types", T.ArrayType(T.StructType([
        T.StructField("generation", T.StructType([T.StructField("url", T.StringType())])),
        T.StructField("types", T.ArrayType(TYPE_SLOT)),
    ]))),
])

GENERATION_DOCUMENT = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("member_species", T.ArrayType(NAMED)),
])

HISTORY_MAP = T.MapType(T.IntegerType(), T.ArrayType(T.StringType()))

# A normalised creature record, as held in a snapshot.
CREATURE_RECORD = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("stats", T.ArrayType(T.IntegerType())),
    T.StructField("moves", T.ArrayType(T.StringType())),
    T.StructField("types_by_generation", HISTORY_MAP),
])

CREATURE_SNAPSHOT = T.StructType([T.StructField("position", T.LongType())] + CREATURE_RECORD.fields)

GENERATION_SNAPSHOT = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("species", T.ArrayType(T.StringType())),
])

TYPE_SNAPSHOT = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

STAT_COLUMNS = ["hp", "attack", "defense", "special_attack", "special_defense", "speed"]

# Storage tables of the galaxy schema, in load order.
STORAGE_TABLES = ["species", "moves", "types", "stats", "creatures", "creature_moves", "type_history"]
COLLECTIONS = ["creature", "generation", "type"]
