"""Storage that lasts between runs, on small tables made up for the tests."""

import datetime as dt
import json

from menagerie import jobs, schemas
from menagerie.plans import marts
from menagerie.plans.galaxy import read_storage
from menagerie.streaming.batch_load import stream_load

from fixture_tables import STAGED_DDL, write_tables

BASE = "objstore://raw-zone/snapshots"
T0 = dt.datetime(2026, 2, 1)


def staged(spark, *files):
    rows = [(i, f"{BASE}/{c}/{c}-9{i:02d}.json", "LOADER", T0 + dt.timedelta(hours=i), json.dumps(records)) for i, (c, records) in enumerate(files)]
    return spark.createDataFrame(rows, STAGED_DDL)


def ids(tables, table, name, key):
    return {r[name]: r[key] for r in tables[table].collect()}


def test_creature_before_its_species_and_type(spark, scratch):
    creature = {"id": 1, "name": "early", "species": "s", "stats": [1] * 6, "moves": ["m"], "types_by_generation": {"0": ["a", "b"]}}
    arrivals = [("type", [{"id": 1, "name": "a"}]), ("creature", [creature]), ("generation", [{"id": 3, "species": ["s"]}]), ("type", [{"id": 2, "name": "b"}])]
    rows = staged(spark, *arrivals).orderBy("load_id").collect()
    for row in rows:
        spark.createDataFrame([row], STAGED_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream_load(spark, f"{scratch}/landing", f"{scratch}/db", f"{scratch}/cp")
    tables = read_storage(spark, f"{scratch}/db")
    assert [tuple(r) for r in tables["creatures"].collect()] == [(1, "early", 1)]
    assert sorted(tuple(r) for r in tables["type_history"].collect()) == [(1, 1, 3), (2, 1, 3)]
    assert tables["stats"].count() == 1 and tables["creature_moves"].count() == 1


def test_published_objects_answer_in_other_sessions(spark, scratch):
    folder = write_tables(spark, scratch)
    spark.range(1).createOrReplaceTempView("species")
    for _ in range(2):
        objects = jobs.publish_layered_catalog(spark, folder).collect()
    assert len(objects) == 14 and {r.object_name: r.object_kind for r in objects}["species"] == "table"
    other = spark.newSession()
    assert [tuple(r) for r in other.sql("SELECT collection, load_id FROM stg_generations").collect()] == [("generation", 12)]
    tables = {t: other.table(t) for t in schemas.STORAGE_TABLES}
    assert [tables[t].count() for t in tables] == [4, 4, 5, 6, 5, 8, 10]
    assert spark.table("species").columns == ["species_id", "species_name", "first_generation"]
    expected = {
        "count_by_type": marts.count_by_type(tables["types"], tables["type_history"]),
        "count_by_move": marts.count_by_move(tables["moves"], tables["creature_moves"]),
        "total_stats_rating": marts.total_stats_rating(tables["creatures"], tables["stats"]),
        "type_by_generation": marts.type_by_generation(tables["types"], tables["type_history"]).orderBy("type_name"),
    }
    for name, rows in expected.items():
        got = other.table(name).orderBy("type_name") if name == "type_by_generation" else other.table(name)
        assert got.dtypes == rows.dtypes and got.collect() == rows.collect()


def test_daily_runs_on_one_warehouse(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {r.table_name: r.rows_added for r in jobs.incremental_refresh(spark, folder, f"{scratch}/wh").collect()}
    again = {r.table_name: r.rows_added for r in jobs.incremental_refresh(spark, folder, f"{scratch}/wh").collect()}
    assert first["stats"] > 0 and set(again.values()) == {0}
