"""Reports over storage, on small invented rows."""

import itertools
import random

from menagerie.operators import unbeaten_rows
from menagerie.plans.trace import trace_creatures


def test_unbeaten_rows_equal_brute_force(spark, scratch):
    rng = random.Random(3)
    # few distinct values, so that ties, equal rows and equal totals are common
    rows = [(i, *(rng.randint(0, 6) for _ in range(3)), "x") for i in range(400)] + [(900, None, 9, 9, "x"), (901, 6, 6, 0, "x"), (902, 6, 6, 0, "x")]
    df = spark.createDataFrame(rows, "id int, a int, b int, c int, v0 string").repartition(5)
    full = [r for r in rows if None not in r]
    beats = lambda p, q: all(x >= y for x, y in zip(p[1:4], q[1:4])) and p[1:4] != q[1:4]
    want = {r[0] for r in full if not any(beats(o, r) for o in full)}
    for k, block in enumerate((1, 3, 2000)):
        found = unbeaten_rows(df, ["a", "b", "c"], f"{scratch}/{k}", block_rows=block)
        assert found.columns == df.columns and sorted(r.id for r in found.collect()) == sorted(want)
    assert unbeaten_rows(df.limit(0), ["a", "b"], f"{scratch}/none").count() == 0


def test_trace_names_the_last_step_reached(spark):
    url = lambda i, end="/": f"cat://x/creature/{i}{end}"
    listing = spark.createDataFrame([(url(i, "/" if i % 2 else ""),) for i in range(1, 8)] + [(url(1),), ("cat://x/type/9/",), (None,)], "url string")
    log = [(url(i, end), status) for i, end, status in [(2, "/", 404), (2, "", 500), (3, "/", 200), (4, "/", 200), (4, "/", 429), (7, "/", 503), (99, "/", 200)]]
    ids = lambda values, name: spark.createDataFrame([(i,) for i in values], f"{name} int")
    found = trace_creatures(
        listing, spark.createDataFrame(log, "url string, status int"), spark.createDataFrame([(url(4),)], "url string"),
        ids([5, 6, 7, 50], "id"), ids([6, 7], "creature_id"), ids(itertools.repeat(7, 3), "creature_id"))
    assert {r.id: (r.fetches, r.outcome) for r in found.collect()} == {
        1: (0, "not_requested"), 2: (2, "fetch_failed"), 3: (1, "bad_document"), 4: (2, "not_saved"),
        5: (0, "unknown_species"), 6: (0, "no_type"), 7: (1, "in_marts")}
