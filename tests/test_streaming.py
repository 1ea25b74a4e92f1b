"""Streaming jobs fed in several arrivals, replayed and restarted."""

import os
import time

from pyspark.sql import functions as F

from menagerie import jobs
from menagerie.plans.galaxy import read_storage
from menagerie.streaming.batch_load import stream_load
from menagerie.streaming.fanout import fan_out
from menagerie.streaming.ingest import auto_ingest

from fixture_tables import STAGED_DDL, staged_rows


def arrive(spark, folder, rows, name):
    """Append one arriving file of staged rows to the landing folder."""
    spark.createDataFrame(rows, STAGED_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_split_arrivals_equal_one_batch(spark, scratch):
    rows = sorted(staged_rows(), key=lambda r: r[3])
    landing = os.path.join(scratch, "landing")
    for i in range(0, len(rows), 3):
        arrive(spark, landing, rows[i:i + 3], f"part-{i:03d}")
    counts = dict(tuple(r) for r in stream_load(spark, landing, f"{scratch}/db", f"{scratch}/cp",
                                                max_files_per_trigger=1).collect())
    assert counts == {"species": 4, "moves": 4, "types": 5, "stats": 6, "creatures": 5,
                      "creature_moves": 8, "type_history": 10}
    # a restart with nothing new changes nothing
    again = dict(tuple(r) for r in stream_load(spark, landing, f"{scratch}/db", f"{scratch}/cp").collect())
    assert again == counts
    # ids of earlier batches never change when a later batch arrives
    before = {r.species_name: r.species_id for r in read_storage(spark, f"{scratch}/db")["species"].collect()}
    arrive(spark, landing, [(99, "objstore://raw-zone/snapshots/generation/generation-009.json", "LOADER",
                             rows[-1][3], '[{"id": 4, "species": ["aardvark", "alpha"]}]')], "part-999")
    stream_load(spark, landing, f"{scratch}/db", f"{scratch}/cp")
    after = {r.species_name: r.species_id for r in read_storage(spark, f"{scratch}/db")["species"].collect()}
    assert all(after[k] == v for k, v in before.items()) and after["aardvark"] == 5


def test_ingest_any_order_matches_batch(spark, scratch):
    rows = staged_rows()
    landing = os.path.join(scratch, "landing")
    for i, r in enumerate(reversed(rows)):
        arrive(spark, landing, [r], f"part-{i:03d}")
    got = auto_ingest(spark, landing, f"{scratch}/stg", f"{scratch}/cp", max_files_per_trigger=2)
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, STAGED_DDL).write.parquet(os.path.join(folder, "staged_files.parquet"))
    want = jobs.stage_landed_files(spark, folder)
    cols = ["collection", "load_id", "file_name", "payload"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)


def test_fanout_each_consumer_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = staged_rows()
    arrive(spark, landing, rows[:5], "a")
    fan_out(spark, landing, f"{scratch}/fan", ["species"])
    arrive(spark, landing, rows[5:], "b")
    out = fan_out(spark, landing, f"{scratch}/fan")
    pairs = out.groupBy("consumer", "load_id").count()
    assert pairs.where(F.col("count") != 1).count() == 0
    per = dict(tuple(r) for r in out.groupBy("consumer").count().collect())
    assert per["species"] == 1 and per["types"] == 1 and per["moves"] == 6


def drop(folder, name, text):
    path = os.path.join(folder, "in", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def test_empty_source_publishes_an_empty_mart(spark, scratch):
    spark.createDataFrame([], STAGED_DDL).write.parquet(f"{scratch}/staged_files.parquet")
    assert jobs.streaming_count_by_type(spark, scratch).collect() == []


def test_landing_time_ignores_the_time_zone(spark, scratch, monkeypatch):
    arrive(spark, f"{scratch}/landing", staged_rows()[:1], "a")
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        row = auto_ingest(spark, f"{scratch}/landing", f"{scratch}/stg", f"{scratch}/cp").select(F.unix_seconds("loaded_at")).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(row[0] - time.time()) < 600
