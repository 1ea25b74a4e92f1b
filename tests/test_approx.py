"""Approximate aggregates against exact brute-force values."""

import math
import os

from pyspark.sql import functions as F

from menagerie import jobs
from menagerie.plans.reports import approx_move_reach

from fixture_tables import write_tables


def test_move_reach_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kept = jobs._kept(spark, folder)
    listed = kept.select("id", F.explode("moves").alias("m")).where("m is not null").collect()
    exact = {}
    for r in listed:
        exact.setdefault(r.m, set()).add(r.id)
    est = {r.move_name: r.creatures_est for r in approx_move_reach(kept).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - len(ids)) <= 0.05 * len(ids) for m, ids in exact.items())


def test_quantiles_match_exact(spark, scratch):
    folder = write_tables(spark, scratch)
    got = {r.type_name: (r.p50, r.p90) for r in jobs.approx_total_stats_quantiles(spark, folder).collect()}
    # current types and totals of the invented catalog: fire {210, 600}, fairy {300, 210},
    # water {210}, normal {210}; delta has a NULL total and does not count
    totals = {"fire": [210, 600], "fairy": [210, 300], "water": [210], "normal": [210]}

    def q(v, p):
        v = sorted(v)
        return v[max(1, math.ceil(p * len(v))) - 1]
    assert got == {t: (q(v, 0.5), q(v, 0.9)) for t, v in totals.items()}
