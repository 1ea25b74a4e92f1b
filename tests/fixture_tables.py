"""A small invented catalog, written as the four input tables.

Every name, URL and document here is made up for the tests. The rows cover
history changes, a kept type across versions, malformed list elements,
short stats, an unknown species, a shared species, an unused type, a
repeated file, a broken file and marker objects.
"""

from __future__ import annotations

import datetime as dt
import json

API = "https://example.invalid/v2"

TYPES = [(1, "normal"), (2, "fire"), (3, "water"), (4, "fairy"), (10001, "unknown")]
GENERATIONS = [(1, ["alpha", "beta"]), (2, ["gamma"]), (3, []), (9, ["delta"])]
# id, name, species, stats, moves, types_by_generation
CREATURES = [
    (1, "alpha", "alpha", [10, 20, 30, 40, 50, 60], ["tackle", "ember"], {"0": ["normal", "fire"]}),
    (2, "beta", "beta", [50] * 6, ["tackle"], {"0": ["normal"], "6": ["fairy"]}),
    (3, "gamma", "gamma", [35] * 6, ["tackle", "splash", None], {"0": ["fire"], "3": ["water"], "6": ["water", "fairy"]}),
    (4, "delta", "delta", [1, 3, 4, 5, 6], [], {"0": ["fire"]}),
    (5, "orphan", "nowhere", [20] * 6, ["ember", "dig"], {"0": ["water"]}),
    (10001, "alpha-mega", "alpha", [100] * 6, ["ember"], {"0": ["fire"]}),
]


def creature_json(rows):
    return json.dumps([
        {"id": i, "name": n, "species": s, "stats": st, "moves": mv, "types_by_generation": tg}
        for i, n, s, st, mv, tg in rows
    ])


def staged_rows():
    t0 = dt.datetime(2026, 1, 1)
    base = "objstore://raw-zone/snapshots"
    types = json.dumps([{"id": i, "name": n} for i, n in TYPES])
    gens = json.dumps([{"id": i, "species": s} for i, s in GENERATIONS])
    first, second = CREATURES[:3], CREATURES[3:]
    return [
        (11, f"{base}/type/type-000.json", "LOADER", t0, types),
        (12, f"{base}/generation/generation-000.json", "LOADER", t0 + dt.timedelta(hours=1), gens),
        (13, f"{base}/creature/creature-000.json", "LOADER", t0 + dt.timedelta(hours=2), creature_json(first)),
        # the same content again under another name: loads must not double it
        (14, f"{base}/creature/creature-000-copy.json", "LOADER", t0 + dt.timedelta(hours=3), creature_json(first)),
        (15, f"{base}/creature/creature-001.json", "LOADER", t0 + dt.timedelta(hours=4), creature_json(second)),
        # a later save of id 2 with another type set: the first landed record wins
        (16, f"{base}/creature/creature-002.json", "LOADER", t0 + dt.timedelta(hours=5),
         creature_json([(2, "beta", "beta", [1] * 6, ["dig"], {"0": ["water"]})])),
        (17, f"{base}/creature/creature-003.json", "LOADER", t0 + dt.timedelta(hours=6), '[{"id": 7, "name": "tr'),
        (18, f"{base}/creature/creature-004.json", "LOADER", t0 + dt.timedelta(hours=7), "[]"),
        (19, f"{base}/_SUCCESS", "LOADER", t0 + dt.timedelta(hours=8), None),
        (20, f"{base}/Creature/CREATURE-005.JSON", "ANALYST", t0 + dt.timedelta(hours=9), creature_json(first)),
    ]


STAGED_DDL = "load_id bigint, file_name string, amnd_user string, amnd_date timestamp, json_data string"


def write_tables(spark, folder: str) -> str:
    """Write staged_files (and empty fetch tables) as Parquet files under ``folder``."""
    spark.createDataFrame(staged_rows(), STAGED_DDL).coalesce(1).write.parquet(f"{folder}/staged_files.parquet")
    return folder
