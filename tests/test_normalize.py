"""Raw documents to normalised records; every document here is made up for the tests."""

import datetime as dt
import json

from menagerie.plans.normalize import normalize_creature, parsed_creature_documents, valid_creature_documents


def doc(i, past=None, types=("normal",), **drop):
    d = {
        "id": i, "name": f"c{i}", "species": {"name": f"s{i}"},
        "stats": [{"base_stat": 10}, {}, {"base_stat": 30}],
        "moves": [{"move": {"name": "tackle"}}, {}, {"move": {}}, {"move": {"name": "tackle"}}],
        "types": [{"type": {"name": t}} for t in types] + [{"slot": 9}],
        "past_types": past or [],
    }
    for k in drop:
        d.pop(k)
    return json.dumps(d)


def past(g, *types):
    return {"generation": {"url": f"https://x.invalid/v2/generation/{g}"}, "types": [{"type": {"name": t}} for t in types]}


def test_history_and_validation(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "u1", t, 200, doc(1, [past(5, "a"), past(5, "b")], ("c",))),
        (2, "u2", t, 200, doc(2, [past(2, "fire"), past(5, "water")], ("water", "fairy"))),
        (3, "u3", t, 200, doc(3)),
        (4, "u4", t, 200, '{"id": 4, "name": "trunc'),
        (5, "u5", t, 200, doc(5).replace('"id": 5', '"id": "5"')),
        (6, "u6", t, 200, doc(6, past_types=True)),
        (7, "u7", t, 429, None),
        (8, "u8", t, 200, doc(8) + " trailing"),
        (9, "u9", t, 200, doc(9) + "}"),
    ]
    log = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, body string")
    reasons = {r.fetch_id: r.reason for r in parsed_creature_documents(log).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "unparsable", 5: "bad_id", 6: "missing_field", 8: "unparsable", 9: "unparsable"}
    recs = {r.fetch_id: r for r in normalize_creature(valid_creature_documents(log)).collect()}
    assert recs[1].types_by_generation == {0: ["a"], 6: ["c"]}
    assert recs[2].types_by_generation == {0: ["fire"], 3: ["water"], 6: ["water", "fairy"]}
    assert recs[3].types_by_generation == {0: ["normal"]}
    assert recs[3].stats == [10, 30] and recs[3].moves == ["tackle", "tackle"]
