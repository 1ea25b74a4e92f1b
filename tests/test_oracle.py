"""Jobs against independent DuckDB SQL over the same tables."""

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from menagerie import jobs
from menagerie.plans import galaxy_sql
from menagerie.sources import sources_sql

CASES = {
    "load_species": galaxy_sql.LOAD_SPECIES_SQL,
    "load_moves": galaxy_sql.LOAD_MOVES_SQL,
    "load_types": galaxy_sql.LOAD_TYPES_SQL,
    "load_stats": galaxy_sql.LOAD_STATS_SQL,
    "load_creatures": galaxy_sql.LOAD_CREATURES_SQL,
    "load_creature_moves": galaxy_sql.LOAD_CREATURE_MOVES_SQL,
    "load_type_history": galaxy_sql.LOAD_TYPE_HISTORY_SQL,
    "load_galaxy_schema": galaxy_sql.TABLE_ROW_COUNTS_SQL,
    "mart_count_by_type": galaxy_sql.COUNT_BY_TYPE_SQL,
    "mart_count_by_move": galaxy_sql.COUNT_BY_MOVE_SQL,
    "mart_total_stats_rating": galaxy_sql.TOTAL_STATS_RATING_SQL,
    "mart_type_by_generation": galaxy_sql.TYPE_BY_GENERATION_SQL,
    "lag_difference": galaxy_sql.LAG_DIFFERENCE_SQL,
    "multi_key_sort": galaxy_sql.MULTI_KEY_SORT_SQL,
    "flatten_map_of_arrays": galaxy_sql.FLATTEN_MAP_OF_ARRAYS_SQL,
    "pivot_count": galaxy_sql.PIVOT_COUNT_SQL,
    "dual_type_counts": galaxy_sql.DUAL_TYPE_COUNTS_SQL,
    "move_pair_affinity": galaxy_sql.MOVE_PAIR_AFFINITY_SQL,
    "unbeaten_creatures": galaxy_sql.UNBEATEN_CREATURES_SQL,
    "paged_catalog_scan": sources_sql.PAGED_CATALOG_SCAN_SQL,
    "duplicate_landed_files": sources_sql.DUPLICATE_LANDED_FILES_SQL,
    "url_id_extract": sources_sql.URL_ID_EXTRACT_SQL,
    "offset_incremental_extract": sources_sql.OFFSET_INCREMENTAL_EXTRACT_SQL,
    "snapshot_listing_diff": sources_sql.SNAPSHOT_LISTING_DIFF_SQL,
    "collection_count": sources_sql.COLLECTION_COUNT_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["catalog_pages", "creature_docs", "generation_docs", "staged_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    got = collections.Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in _duck(folder).execute(CASES[name]).fetchall())
    assert got == want
