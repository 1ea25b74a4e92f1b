"""Loads and marts over the invented catalog, with exact expected rows and order."""

import pytest

from menagerie import jobs

from fixture_tables import write_tables


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(spark, tables_dir):
    assert sorted(rows(jobs.load_species(spark, tables_dir))) == [
        (1, "alpha", 1), (2, "beta", 1), (3, "delta", 9), (4, "gamma", 2)]
    assert sorted(rows(jobs.load_moves(spark, tables_dir))) == [(1, "dig"), (2, "ember"), (3, "splash"), (4, "tackle")]
    assert len(rows(jobs.load_types(spark, tables_dir))) == 5


def test_facts(spark, tables_dir):
    creatures = rows(jobs.load_creatures(spark, tables_dir))
    assert sorted(c[0] for c in creatures) == [1, 2, 3, 4, 10001]
    stats = dict((r[0], r[1:]) for r in rows(jobs.load_stats(spark, tables_dir)))
    assert len(stats) == 6 and stats[4] == (1, 3, 4, 5, 6, None) and stats[2] == (50,) * 6
    assert len(rows(jobs.load_creature_moves(spark, tables_dir))) == 8


def test_type_history(spark, tables_dir):
    named = {1: "normal", 2: "fire", 3: "water", 4: "fairy"}
    got = sorted((named[t], c, g) for t, c, g in rows(jobs.load_type_history(spark, tables_dir)))
    assert got == sorted([
        ("normal", 1, 1), ("fire", 1, 1), ("normal", 2, 1), ("fairy", 2, 6), ("fire", 3, 2),
        ("water", 3, 3), ("water", 3, 6), ("fairy", 3, 6), ("fire", 4, 9), ("fire", 10001, 1)])


def test_count_by_type_values_and_order(spark, tables_dir):
    assert rows(jobs.mart_count_by_type(spark, tables_dir)) == [
        ("fire", 3, 1, None), ("fairy", 2, 1, -1), ("water", 1, 0, -1), ("normal", 1, 1, 0),
        ("unknown", 0, None, -1)]


def test_count_by_move_values_and_order(spark, tables_dir):
    assert rows(jobs.mart_count_by_move(spark, tables_dir)) == [
        ("tackle", 3, 0, None), ("ember", 3, 2, 0), ("splash", 1, 0, -2), ("dig", 1, None, 0)]


def test_total_stats_rating_order(spark, tables_dir):
    assert rows(jobs.mart_total_stats_rating(spark, tables_dir)) == [
        ("delta", None), ("alpha-mega", 600), ("beta", 300), ("alpha", 210), ("gamma", 210)]


def test_type_by_generation(spark, tables_dir):
    got = {r[0]: r[1:] for r in rows(jobs.mart_type_by_generation(spark, tables_dir))}
    assert got == {
        "normal": (2, 0, 0, 0, 0, 0, 0, 0), "fire": (2, 1, 0, 0, 0, 0, 0, 0),
        "water": (0, 0, 1, 0, 0, 1, 0, 0), "fairy": (0, 0, 0, 0, 0, 2, 0, 0),
        "unknown": (0, 0, 0, 0, 0, 0, 0, 0)}


def test_landing_quality(spark, tables_dir):
    routed = {r[0]: r[2] for r in rows(jobs.file_pattern_routing(spark, tables_dir))}
    assert routed[19] is None and routed[20] is None and routed[13] == "creature"
    dups = rows(jobs.duplicate_landed_files(spark, tables_dir))
    assert dups == [(14, "objstore://raw-zone/snapshots/creature/creature-000-copy.json", 13)]
    bad = sorted(rows(jobs.quarantine_bad_landed_records(spark, tables_dir)), key=lambda r: (r[0], r[1] or -1))
    assert (17, None, "unparsable") in bad
    assert (16, 0, "repeated_id") in bad
    assert sum(1 for r in bad if r[0] == 14) == 3


def test_galaxy_counts_and_rerun(spark, tables_dir):
    first = dict(rows(jobs.load_galaxy_schema(spark, tables_dir)))
    second = dict(rows(jobs.load_galaxy_schema(spark, tables_dir)))
    assert first == second == {
        "species": 4, "moves": 4, "types": 5, "stats": 6, "creatures": 5, "creature_moves": 8, "type_history": 10}
