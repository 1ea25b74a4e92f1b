"""Runnable jobs: each takes a session and the folder holding the input tables
(``catalog_pages``, ``creature_docs``, ``generation_docs``, ``staged_files``
as Parquet) and returns its result as a DataFrame.

Jobs that write (staging, storage, snapshots, quarantine) write under a new
run folder inside the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie import config, schemas
from menagerie.functions import (
    is_json_object, json_string, object_bucket, object_key, object_stem, strict_json_int, url_id, url_resource,
)
from menagerie.operators import first_by, global_row_numbers
from menagerie.plans import constraints, extract, loads, marts, normalize, population, refresh, reports
from menagerie.plans.document_history import document_history
from menagerie.plans.galaxy import Galaxy, batch_path, row_counts
from menagerie.plans.species_backfill import backfill_species
from menagerie.plans.trace import trace_creatures
from menagerie.plans.staging import STAGING_TABLES, materialize_records, stage, write_staging
from menagerie.plans.warehouse import Warehouse
from menagerie.sources import catalog, crawl, fetch_log, landed, snapshots, tables


# ---------------------------------------------------------------- inputs

def _records(spark: SparkSession, root: str) -> DataFrame:
    return landed.landed_records(tables.staged_files(spark, root))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return loads.kept_creature_records(landed.creature_fields(_records(spark, root)))


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return catalog.paged_catalog_scan(tables.catalog_pages(spark, root))


def _galaxy(spark: SparkSession, root: str, label: str) -> Galaxy:
    run = config.run_dir(spark, label)
    sets = materialize_records(spark, tables.staged_files(spark, root), f"{run}/records")
    return Galaxy(spark, sets, run)


# ---------------------------------------------------------------- sources

def paged_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Positioned listing entries, each from the latest successful response covering it."""
    return _listing(spark, root)


def offset_limit_slice(spark: SparkSession, root: str, offset: int = 0, limit: int = 1000) -> DataFrame:
    """A slice of the creature listing by rank, as one paged request would return."""
    return catalog.offset_limit_slice(extract.listing_of(_listing(spark, root), "creature"), offset, limit)


def detail_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Each listed creature position with its latest successful detail response."""
    entries = extract.listing_of(_listing(spark, root), "creature")
    return fetch_log.latest_success(tables.creature_docs(spark, root), entries)


def crawl_catalog(spark: SparkSession, root: str, request: crawl.Requester | None = None, folder: str | None = None,
                  listing_url: str = "catalog:/creature/") -> DataFrame:
    """Every listed creature document, requested until it is there or known to be gone.

    ``request`` answers the requests (see ``crawl.live_answers``); without it the stored
    listing and fetch log answer them. Start again on the same ``folder`` after a stop.
    """
    folder = folder or config.run_dir(spark, "crawl")
    if request is None:
        entries = extract.listing_of(_listing(spark, root), "creature")
        request = crawl.recorded_answers(entries, tables.creature_docs(spark, root), f"{folder}/log")
    return crawl.crawl(spark, listing_url, request, folder)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested url: attempts, successes, throttling, errors and latest status."""
    return fetch_log.fetch_outcomes(tables.creature_docs(spark, root))


def file_pattern_routing(spark: SparkSession, root: str) -> DataFrame:
    """Each staged object with the collection its name routes to, or NULL."""
    return landed.route(tables.staged_files(spark, root)).select("load_id", "file_name", "collection")


def path_parts(spark: SparkSession, root: str) -> DataFrame:
    """Bucket, object key and file stem of each staged object's path."""
    path = F.col("file_name")
    return tables.staged_files(spark, root).select(
        "load_id", object_bucket(path).alias("bucket"), object_key(path).alias("object_key"),
        object_stem(path).alias("stem"),
    )


def json_array_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each routed snapshot file's JSON array."""
    return landed.json_array_scan(tables.staged_files(spark, root))


def url_id_extract(spark: SparkSession, root: str) -> DataFrame:
    """Resource word and integer id of every distinct catalog url."""
    listed = _listing(spark, root).select("url")
    urls = listed.unionByName(tables.creature_docs(spark, root).select("url")).unionByName(
        tables.generation_docs(spark, root).select("url")
    ).where(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_resource(F.col("url")).alias("resource"), url_id(F.col("url")).alias("id"))


# ---------------------------------------------------------------- normalisation

def _valid(spark, root):
    return normalize.valid_creature_documents(tables.creature_docs(spark, root))


def nested_field_project(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of each valid creature document, species name unwrapped."""
    return normalize.nested_field_project(_valid(spark, root))


def array_pluck_present(spark: SparkSession, root: str) -> DataFrame:
    """Stats, move names and type names plucked from each valid document."""
    return normalize.array_pluck_present(_valid(spark, root))


def array_to_columns(spark: SparkSession, root: str) -> DataFrame:
    """The six positional stats of each valid document as named columns."""
    return normalize.array_to_columns(_valid(spark, root))


def history_to_valid_from(spark: SparkSession, root: str) -> DataFrame:
    """Type history of each valid document as valid-from rows."""
    return normalize.history_to_valid_from(_valid(spark, root))


def normalize_creature(spark: SparkSession, root: str) -> DataFrame:
    """Normalised creature record of every valid document."""
    return normalize.normalize_creature(_valid(spark, root)).select("fetch_id", *extract.RECORD_FIELDS)


def normalize_generation(spark: SparkSession, root: str) -> DataFrame:
    """Id and species names of every successful generation document."""
    return normalize.normalize_generation(tables.generation_docs(spark, root)).select("fetch_id", "id", "species")


def normalize_type(spark: SparkSession, root: str) -> DataFrame:
    """Type records straight from type listing entries."""
    return catalog.type_records_from_listing(tables.catalog_pages(spark, root))


def creature_document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every creature document, with its content and the time it was valid."""
    return document_history(tables.creature_docs(spark, root))


def quarantine_bad_documents(spark: SparkSession, root: str) -> DataFrame:
    """Successful creature responses that cannot be normalised, with a reason.

    The rejected rows are written with their raw body to a quarantine table.
    """
    bad = normalize.quarantine_bad_documents(tables.creature_docs(spark, root), keep_body=True)
    path = f"{config.run_dir(spark, 'quarantine_documents')}/quarantine"
    bad.write.parquet(path)
    return spark.read.parquet(path).select("fetch_id", "url", "reason")


# ---------------------------------------------------------------- landing

def stage_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Land routed snapshot files into three append-only staging tables."""
    run = config.run_dir(spark, "staging")
    write_staging(stage(tables.staged_files(spark, root)), run)
    return spark.read.parquet(f"{run}/staging").select(
        "collection", "load_id", "file_name", "payload", "loaded_by", "loaded_at"
    )


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """File name, loading account and landing time of every routed staged row."""
    rows = landed.routed(tables.staged_files(spark, root))
    return rows.select("load_id", "file_name", F.current_user().alias("loaded_by"),
                       F.current_timestamp().alias("loaded_at"))


def insert_change_filter(spark: SparkSession, root: str) -> DataFrame:
    """The staging change feed's inserts: every routed staged row."""
    feed = landed.routed(tables.staged_files(spark, root)).select(
        "load_id", "collection", F.lit("INSERT").alias("action")
    )
    return feed.where(F.col("action") == "INSERT")


def duplicate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files landed again with identical content, with the load id of the original."""
    return landed.duplicate_landed_files(tables.staged_files(spark, root))


def quarantine_bad_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Broken files, creature records without usable ids and superseded repeats."""
    staged = tables.staged_files(spark, root)
    arrays = landed.parsed_arrays(staged)
    broken = arrays.where(F.col("items").isNull()).select(
        "load_id", F.lit(None).cast("int").alias("position"), F.lit("unparsable").alias("reason")
    )
    creatures = landed.landed_records(staged).where(F.col("collection") == "creature")
    kept = first_by(creatures.where(F.col("id").isNotNull()), ["id"], landed.LANDING_ORDER + ["load_id"],
                    ["load_id", "position"]).select("load_id", "position", F.lit(True).alias("_kept"))
    records = creatures.join(kept, ["load_id", "position"], "left").select(
        "load_id", "position",
        F.when(F.col("id").isNull(), F.lit("bad_id")).when(F.col("_kept").isNull(), F.lit("repeated_id")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    path = f"{config.run_dir(spark, 'quarantine_landed')}/quarantine"
    broken.unionByName(records).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- record blocks

def flatten_root_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per creature record object with its top-level scalar fields."""
    recs = _records(spark, root).where((F.col("collection") == "creature") & is_json_object(F.col("value")))
    v = F.col("value")
    return recs.select("load_id", "position", "id", json_string(v, "$.name").alias("name"),
                       json_string(v, "$.species").alias("species"))


def flatten_nested_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed move of each kept creature record."""
    return loads.flatten_nested_array(_kept(spark, root))


def flatten_map_of_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One row per generation key and listed type of each kept creature record."""
    return loads.flatten_map_of_arrays(_kept(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct move names per landed creature file."""
    recs = landed.creature_fields(_records(spark, root))
    return recs.select("load_id", F.explode("moves").alias("move_name")).where(
        F.col("move_name").isNotNull()
    ).distinct()


def json_path_cast(spark: SparkSession, root: str) -> DataFrame:
    """Type records read by path and cast to integer id and text name."""
    from menagerie.functions import json_text

    recs = _records(spark, root).where(F.col("collection") == "type")
    v = F.col("value")
    return recs.select("load_id", "position", strict_json_int(v, "$.id").alias("type_id"),
                       json_text(v, "$.name").alias("type_name"))


def record_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each kept creature record as a JSON object with explicit nulls."""
    kept = _kept(spark, root)
    body = F.to_json(F.struct(*extract.RECORD_FIELDS), {"ignoreNullFields": "false"})
    return kept.select(F.col("id").alias("creature_id"), body.alias("json"))


def collection_count(spark: SparkSession, root: str) -> DataFrame:
    """Landed records and distinct ids per collection."""
    return extract.collection_count(_records(spark, root))


def surrogate_key_assign(spark: SparkSession, root: str) -> DataFrame:
    """Species ids from 1, numbered file by file in landing order."""
    gens = landed.generation_fields(_records(spark, root)).where(F.col("id").isNotNull())
    names = gens.select("load_id", "file_name", "amnd_date", F.explode("species").alias("species_name")).where(
        F.col("species_name").isNotNull()
    )
    firsts = first_by(names, ["species_name"], ["amnd_date", "file_name", "load_id"],
                      ["amnd_date", "file_name", "load_id"])
    order = [F.col("amnd_date"), F.col("file_name"), F.col("load_id"), F.col("species_name")]
    numbered = global_row_numbers(firsts, order, "species_id", start=1)
    return numbered.select("species_name", "species_id", F.col("load_id").alias("first_load_id"))


# ---------------------------------------------------------------- loads

def load_species(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write and return the species dimension; species already in ``warehouse`` keep their ids."""
    if warehouse:
        return Warehouse(spark, warehouse).load_landed(tables.staged_files(spark, root))["species"]
    return _galaxy(spark, root, "load_species").species()


def load_moves(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write and return the move dimension; moves already in ``warehouse`` keep their ids."""
    if warehouse:
        return Warehouse(spark, warehouse).load_landed(tables.staged_files(spark, root))["moves"]
    return _galaxy(spark, root, "load_moves").moves()


def load_types(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the type dimension."""
    return _galaxy(spark, root, "load_types").types()


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the stats table."""
    return _galaxy(spark, root, "load_stats").stats()


def load_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Write species, then write and return the creatures table."""
    return _galaxy(spark, root, "load_creatures").creatures()


def load_creature_moves(spark: SparkSession, root: str) -> DataFrame:
    """Write moves, then write and return the creature-to-move bridge."""
    return _galaxy(spark, root, "load_creature_moves").creature_moves()


def load_type_history(spark: SparkSession, root: str) -> DataFrame:
    """Write its dependencies, then write and return the type history."""
    return _galaxy(spark, root, "load_type_history").type_history()


def load_galaxy_schema(spark: SparkSession, root: str) -> DataFrame:
    """Load all staged files into the seven storage tables; return their row counts."""
    return row_counts(spark, _galaxy(spark, root, "galaxy").all())


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break each declared primary and foreign key of the storage tables."""
    return constraints.constraint_audit(_galaxy(spark, root, "constraint_audit").all())


def backfill_unlisted_species(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Species missing from storage, resolved from their own documents and loaded with their creatures.

    Loads the landed files into ``warehouse`` first if it is empty; without it a new one is made.
    """
    store = Warehouse(spark, warehouse or config.run_dir(spark, "species_backfill"))
    if store.version() is None:
        store.load_landed(tables.staged_files(spark, root))
    return backfill_species(spark, store, tables.species_docs(spark, root))


def dimension_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Kept creature records with their species surrogate id."""
    g = _galaxy(spark, root, "key_lookup")
    return loads.dimension_key_lookup(g.kept(), g.species())


def multiway_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Type entries looked up to type id, stored creature and species generation."""
    g = _galaxy(spark, root, "multiway_lookup")
    return loads.multiway_lookup_join(loads.flatten_map_of_arrays(g.kept()), g.types(), g.creatures(), g.species())


def sentinel_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Generation key 0 resolved to the species' first generation."""
    g = _galaxy(spark, root, "sentinel")
    joined = loads.multiway_lookup_join(loads.flatten_map_of_arrays(g.kept()), g.types(), g.creatures(), g.species())
    return loads.sentinel_resolved(joined)


# ---------------------------------------------------------------- marts and blocks over storage

def _history_tables(spark, root, label):
    g = _galaxy(spark, root, label)
    return g, g.types(), g.type_history()


def latest_version_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows of each creature's latest version."""
    _, _, history = _history_tables(spark, root, "latest_version")
    return marts.latest_history(history)


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Members per type in the latest versions."""
    _, _, history = _history_tables(spark, root, "group_count")
    return marts.group_count(marts.latest_history(history))


def null_to_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every type row with its current member count, 0 when none."""
    _, types, history = _history_tables(spark, root, "null_to_zero")
    return marts.null_to_zero_counts(types, marts.group_count(marts.latest_history(history)))


def dimension_preserving_join(spark: SparkSession, root: str) -> DataFrame:
    """Every type row with its history row count, NULL when none."""
    _, types, history = _history_tables(spark, root, "preserving_join")
    return marts.dimension_preserving_join(types, history)


def pivot_count(spark: SparkSession, root: str) -> DataFrame:
    """History counts per type over generations 1 to 8, NULL cells kept."""
    _, _, history = _history_tables(spark, root, "pivot_count")
    return marts.pivot_count(history)


def lag_difference(spark: SparkSession, root: str) -> DataFrame:
    """Each move's count minus the previous count in ascending order."""
    cm = _galaxy(spark, root, "lag_difference").creature_moves()
    return marts.lag_lead_by_move_id(cm).select("move_id", "creature_amount", "diff_previous")


def lead_difference(spark: SparkSession, root: str) -> DataFrame:
    """Each move's count minus the next count in ascending order."""
    cm = _galaxy(spark, root, "lead_difference").creature_moves()
    return marts.lag_lead_by_move_id(cm).select("move_id", "creature_amount", "diff_next")


def row_wise_total(spark: SparkSession, root: str) -> DataFrame:
    """Stat total of every stats row."""
    return marts.stat_totals(_galaxy(spark, root, "row_total").stats())


def multi_key_sort(spark: SparkSession, root: str) -> DataFrame:
    """Stats rows numbered by speed desc, hp asc, creature_id asc, NULL highest."""
    stats = _galaxy(spark, root, "multi_key_sort").stats().select("creature_id", "speed", "hp")
    order = [F.col("speed").desc_nulls_first(), F.col("hp").asc_nulls_last(), F.col("creature_id").asc_nulls_last()]
    return global_row_numbers(stats, order, "sort_rank").select("creature_id", "speed", "hp", "sort_rank")


def mart_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per current type with neighbour gaps, published as a view."""
    _, types, history = _history_tables(spark, root, "count_by_type")
    marts.count_by_type(types, history).createOrReplaceTempView("count_by_type")
    return spark.table("count_by_type")


def mart_count_by_move(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows per move with neighbour gaps, published as a view."""
    g = _galaxy(spark, root, "count_by_move")
    marts.count_by_move(g.moves(), g.creature_moves()).createOrReplaceTempView("count_by_move")
    return spark.table("count_by_move")


def mart_total_stats_rating(spark: SparkSession, root: str) -> DataFrame:
    """Stored creatures by stat total, published as a view."""
    g = _galaxy(spark, root, "total_stats_rating")
    marts.total_stats_rating(g.creatures(), g.stats()).createOrReplaceTempView("total_stats_rating")
    return spark.table("total_stats_rating")


def mart_type_by_generation(spark: SparkSession, root: str) -> DataFrame:
    """Types against the generations their versions start in, published as a view."""
    _, types, history = _history_tables(spark, root, "type_by_generation")
    marts.type_by_generation(types, history).createOrReplaceTempView("type_by_generation")
    return spark.table("type_by_generation")


def type_population_by_generation(spark: SparkSession, root: str) -> DataFrame:
    """Creatures that hold each type in each landed generation."""
    g = _galaxy(spark, root, "type_population")
    generations = g.sets.generation.where(F.col("id").isNotNull())
    return population.type_population(generations, g.types(), g.type_history(), g.creatures(), g.species())


def creature_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per stored creature."""
    g = _galaxy(spark, root, "creature_profile")
    return reports.creature_profile(g.creatures(), g.species(), g.types(), g.type_history(), g.stats(),
                                    g.creature_moves())


def dual_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per pair of exactly two current types."""
    _, types, history = _history_tables(spark, root, "dual_type")
    return reports.dual_type_counts(history, types)


def species_form_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored creatures per species."""
    g = _galaxy(spark, root, "species_forms")
    return reports.species_form_counts(g.species(), g.creatures())


def generation_species_counts(spark: SparkSession, root: str) -> DataFrame:
    """Species and their creatures per first generation."""
    g = _galaxy(spark, root, "generation_species")
    return reports.generation_species_counts(g.species(), g.creatures())


def approx_move_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct creatures per move."""
    return reports.approx_move_reach(_kept(spark, root))


def approx_total_stats_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of stat totals per current type."""
    g, types, history = _history_tables(spark, root, "stat_quantiles")
    return reports.approx_total_stats_quantiles(history, types, g.stats())


def move_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of moves that creatures learn together, and how far that exceeds chance."""
    return reports.move_pair_affinity(_galaxy(spark, root, "move_pairs").kept())


def unbeaten_creatures(spark: SparkSession, root: str) -> DataFrame:
    """Stored creatures that no other one beats across all six stats."""
    g = _galaxy(spark, root, "unbeaten")
    return reports.unbeaten_creatures(g.creatures(), g.stats(), f"{g.root}/passes")


def trace_listed_creatures(spark: SparkSession, root: str) -> DataFrame:
    """How far each listed creature got on its way to the marts."""
    g = _galaxy(spark, root, "trace")
    return trace_creatures(_listing(spark, root), tables.creature_docs(spark, root), _valid(spark, root),
                           g.kept(), g.creatures(), g.type_history())


def table_append_sink(spark: SparkSession, root: str) -> DataFrame:
    """Append each creature file's stats rows to a typed table, one batch per file."""
    recs = landed.creature_fields(_records(spark, root)).where(F.col("id").isNotNull())
    rows = recs.select("load_id", F.col("id").alias("creature_id"),
                       *[F.get("stats", i).alias(c) for i, c in enumerate(schemas.STAT_COLUMNS)])
    path = f"{config.run_dir(spark, 'stats_append')}/stats_by_file"
    typed = "load_id bigint, creature_id int, " + ", ".join(f"{c} int" for c in schemas.STAT_COLUMNS)
    spark.createDataFrame([], typed).write.parquet(path)
    rows.write.mode("append").partitionBy("load_id").parquet(path)
    return spark.read.schema(typed).parquet(path).select(
        F.col("load_id").cast("bigint").alias("load_id"), "creature_id", *schemas.STAT_COLUMNS
    )


# ---------------------------------------------------------------- extraction and snapshots

def _snapshot_job(spark, rows: DataFrame, collection: str, label: str) -> DataFrame:
    root = f"{config.run_dir(spark, label)}/snapshots"
    path = snapshots.write_snapshot(rows, root, collection)
    return snapshots.read_snapshot_version(spark, path, refresh.SNAPSHOT_SCHEMAS[collection])


def _creature_rows(spark, root, entries=None):
    log = tables.creature_docs(spark, root)
    if entries is None:
        return extract.creature_snapshot(extract.listing_of(_listing(spark, root), "creature"), log)
    return extract.creature_snapshot(extract.listing_of(entries, "creature"), extract.log_of(log, entries))


def _generation_rows(spark, root, entries=None):
    listing = entries if entries is not None else _listing(spark, root)
    return extract.generation_snapshot(extract.listing_of(listing, "generation"), tables.generation_docs(spark, root))


def _type_rows(spark, root, entries=None):
    listing = entries if entries is not None else _listing(spark, root)
    return extract.type_snapshot(extract.listing_of(listing, "type"))


def copy_creature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Full creature extract written as a new snapshot version."""
    return _snapshot_job(spark, _creature_rows(spark, root), "creature", "copy_creature")


def copy_generation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Full generation extract written as a new snapshot version."""
    return _snapshot_job(spark, _generation_rows(spark, root), "generation", "copy_generation")


def copy_type_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Full type extract from the listing written as a new snapshot version."""
    return _snapshot_job(spark, _type_rows(spark, root), "type", "copy_type")


def json_snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the creature snapshot as bounded JSON files under a new version; read it back."""
    return _snapshot_job(spark, _creature_rows(spark, root), "creature", "snapshot_sink")


def offset_incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Listing entries past each collection's saved record count."""
    return extract.offset_incremental_extract(_listing(spark, root), _records(spark, root))


def _tail(spark, root):
    return extract.offset_incremental_extract(_listing(spark, root), _records(spark, root))


def _append_job(spark, root, collection: str, rows_of, folder: str | None) -> DataFrame:
    """Write the tail past all saved records as one more increment in ``folder``, or nothing.

    Saved are the landed records and the increments that ``folder`` already has.
    """
    folder, schema = folder or config.run_dir(spark, f"append_{collection}"), refresh.SNAPSHOT_SCHEMAS[collection]
    added = spark.createDataFrame([], schema)
    for increment in snapshots.committed_children(spark, f"{folder}/{collection}", "v="):
        added = added.unionByName(snapshots.read_snapshot_version(spark, increment, schema))
    saved = _records(spark, root).select("collection", "id").unionByName(added.select(F.lit(collection).alias("collection"), "id"))
    tail = rows_of(spark, root, extract.offset_incremental_extract(_listing(spark, root), saved))
    # a position without a document leaves the count behind, so the tail can begin with rows of an earlier increment
    rows = tail.join(added.select("position").distinct(), "position", "left_anti").select(schema.names)
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    return snapshots.read_snapshot_version(spark, snapshots.write_snapshot(rows, folder, collection), schema)


def append_creature_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Creature tail past the saved count, written next to the increments in ``folder``."""
    return _append_job(spark, root, "creature", _creature_rows, folder)


def append_generation_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Generation tail past the saved count, written next to the increments in ``folder``."""
    return _append_job(spark, root, "generation", _generation_rows, folder)


def append_type_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Type tail past the saved count, written next to the increments in ``folder``."""
    return _append_job(spark, root, "type", _type_rows, folder)


def snapshot_union_all(spark: SparkSession, root: str) -> DataFrame:
    """Saved creature records plus newly extracted ones, without deduplication."""
    saved = flatten_root_array(spark, root).select("id", "name", F.lit("saved").alias("origin"))
    new = _creature_rows(spark, root, _tail(spark, root)).select("id", "name", F.lit("new").alias("origin"))
    return saved.unionByName(new)


def freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, stale or current status of each collection's saved snapshot."""
    staged = tables.staged_files(spark, root)
    return extract.freshness_check(landed.landed_records(staged), landed.routed(staged),
                                   tables.catalog_pages(spark, root))


def snapshot_listing_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed but not saved, and saved but no longer listed."""
    return extract.snapshot_listing_diff(_listing(spark, root), _records(spark, root))


# ---------------------------------------------------------------- refreshes and catalog

def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.catalog_pages(spark, root), tables.creature_docs(spark, root), tables.generation_docs(spark, root)


def full_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Re-extract everything, write new snapshot versions and rebuild storage.

    Without ``warehouse``, here and in the next two jobs, a new one is made.
    """
    return refresh.full_refresh(spark, *_sources(spark, root), warehouse or config.run_dir(spark, "full_refresh"))


def incremental_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Daily run: freshness check, tail extract, landing and loading of new rows."""
    staged = tables.staged_files(spark, root)
    return refresh.incremental_refresh(
        spark, staged, *_sources(spark, root), warehouse or config.run_dir(spark, "incremental_refresh"))


def warehouse_lifecycle(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """What a first load, two daily runs and a full copy do to each table of one warehouse."""
    staged = tables.staged_files(spark, root)
    return refresh.warehouse_lifecycle(
        spark, staged, *_sources(spark, root), warehouse or config.run_dir(spark, "warehouse_lifecycle"))


def publish_layered_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Load storage, then publish staging tables, storage tables and mart views for all sessions."""
    from menagerie.plans.catalog import publish_layers

    g = _galaxy(spark, root, "catalog")
    loaded = g.all()
    rows = stage(tables.staged_files(spark, root))
    folder = f"{g.root}/published"
    rows.withColumn("_of", F.col("collection")).write.partitionBy("_of").parquet(folder)
    staging = {name: (f"{folder}/_of={c}", rows.schema) for c, name in STAGING_TABLES.items()}
    return publish_layers(spark, staging, {t: (batch_path(g.root, t, 0), loaded[t].schema) for t in loaded})


# ---------------------------------------------------------------- streaming

def _table_file(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def auto_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land staged files as they arrive, keeping progress in a checkpoint."""
    from menagerie.streaming.ingest import auto_ingest

    run = config.run_dir(spark, "auto_ingest")
    return auto_ingest(spark, _table_file(root, "staged_files"), f"{run}/staging", f"{run}/checkpoint")


def change_stream_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Seven independent consumers of the staged rows, one cursor each."""
    from menagerie.streaming.fanout import fan_out

    return fan_out(spark, _table_file(root, "staged_files"), config.run_dir(spark, "fanout"))


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream staged rows into the storage tables; return their row counts."""
    from menagerie.streaming.batch_load import stream_load

    run = config.run_dir(spark, "stream_load")
    return stream_load(spark, _table_file(root, "staged_files"), run, f"{run}/checkpoint")


def streaming_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Keep the count-by-type mart current while staged files stream in."""
    from menagerie.streaming.batch_load import published_count_by_type, stream_load

    run = config.run_dir(spark, "stream_count_by_type")
    stream_load(spark, _table_file(root, "staged_files"), run, f"{run}/checkpoint", publish_count_by_type=True)
    return published_count_by_type(spark, run)


def current_document_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current normalised document per creature from the streaming fetch log."""
    from menagerie.streaming.upsert import upsert_documents

    run = config.run_dir(spark, "document_upsert")
    return upsert_documents(spark, _table_file(root, "creature_docs"), f"{run}/current", f"{run}/checkpoint")


def continuous_creature_extract(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each creature once it is listed and fetched, from both tables as streams; goes on in the same ``folder``."""
    from menagerie.streaming.new_creatures import follow_new_creatures
    from menagerie.streaming.sources import stream_table

    pages, log = (stream_table(spark, _table_file(root, name)) for name in ("catalog_pages", "creature_docs"))
    return follow_new_creatures(spark, pages, log, folder or config.run_dir(spark, "new_creatures"))
