"""Operators against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F

from menagerie.functions import last_integer, object_bucket, object_key, object_stem, url_id, url_resource
from menagerie.operators import bucketed_ids, first_by, global_row_numbers, latest_by


def test_global_row_numbers_total_order(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice([None, 1, 2, 3]), rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(data, "k int, a int, b int")
    order = [F.col("a").desc_nulls_first(), F.col("b").asc_nulls_last(), F.col("k").asc()]
    got = {r.k: r.n for r in global_row_numbers(df, order, "n", partitions=7).collect()}

    def key(r):
        return (0 if r[1] is None else 1, -(r[1] or 0), r[2], r[0])
    want = {r[0]: i + 1 for i, r in enumerate(sorted(data, key=key))}
    assert got == want


def test_bucketed_ids_dense_and_distinct(spark):
    names = [f"n{i % 97}" for i in range(500)] + [None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    ids = dict(bucketed_ids(df, "name", "id", start=5, buckets=8).collect())
    assert sorted(ids.values()) == list(range(5, 5 + 97))


def test_first_and_latest_by_hot_key(spark):
    # one key holds most rows; ties on the first order column break on the second
    data = [("hot", i % 5, i) for i in range(300)] + [("cold", 1, 1)]
    df = spark.createDataFrame(data, "k string, t int, id int")
    assert dict((r.k, r.id) for r in latest_by(df, ["k"], ["t", "id"], ["id"]).collect()) == {"hot": 299, "cold": 1}
    assert dict((r.k, r.id) for r in first_by(df, ["k"], ["t", "id"], ["id"]).collect()) == {"hot": 0, "cold": 1}


def test_url_and_path_functions(spark):
    urls = ["https://x.invalid/v2/type/12/", "https://x.invalid/v2/creature/345", "https://x.invalid/v2/move/3/",
            "https://x.invalid/v2/generation/7/extra", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [(r[0], r[1], r[2]) for r in df.select(url_resource(F.col("u")), url_id(F.col("u")),
                                                 last_integer(F.col("u"))).collect()]
    assert got == [("type", 12, 12), ("creature", 345, 345), (None, None, 3), (None, None, 7), (None, None, None)]
    paths = ["objstore://raw/snap/creature-1.json", "objstore://raw/snap/x.json.tmp", "local/file", "objstore://bucketonly"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [tuple(r) for r in df.select(object_bucket(F.col("p")), object_key(F.col("p")), object_stem(F.col("p"))).collect()]
    assert got == [("raw", "snap/creature-1.json", "creature-1"), ("raw", "snap/x.json.tmp", "x.json"),
                   (None, None, "file"), ("bucketonly", None, "bucketonly")]
