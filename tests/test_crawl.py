"""The crawl, from stored tables and from a live source that throttles and fails. All answers are made up."""

import json
import os
import sys
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from menagerie import jobs
from menagerie.sources import crawl

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recorded_crawl_equals_request_by_request(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    log = defaultdict(list)
    for url, *answer in duckdb.sql(f"SELECT url, status, fetch_id, body FROM '{folder}/creature_docs.parquet' ORDER BY fetched_at, fetch_id").fetchall():
        log[url].append(answer)
    expected = {}
    for url in {r.url for r in jobs.paged_catalog_scan(spark, folder).where("collection = 'creature' AND url IS NOT NULL").collect()}:
        answers = log[url] + [[404, None, None]]
        attempts = next(i for i, a in enumerate(answers, 1) if a[0] in (200, 404))
        expected[url] = (attempts, *answers[attempts - 1])
    rows = jobs.crawl_catalog(spark, folder).collect()
    assert {r.url: tuple(r[1:]) for r in rows} == expected and len(rows) == len(expected)


class Source:
    """A catalog of 60 documents that notes each request in a file and can break down."""

    def __init__(self, notes, breaks_after=None):
        self.notes, self.breaks_after = notes, breaks_after

    def requests(self):
        return open(self.notes).read().split("\n")[:-1] if os.path.exists(self.notes) else []

    def __call__(self, url):
        before = self.requests()
        if self.breaks_after is not None and len(before) >= self.breaks_after:
            raise ConnectionError("the source is down")
        with open(self.notes, "a") as out:
            out.write(url + "\n")
        if "?" in url:
            offset, limit = (int(part.split("=")[1]) for part in url.split("?")[1].split("&"))
            names = range(offset, min(offset + limit, 60))
            return 200, json.dumps({"count": 60, "results": [{"name": str(i), "url": f"live:/{i}/"} for i in names]})
        number, earlier = int(url.split("/")[1]), before.count(url)
        if number == 7:
            return 404, '{"detail": "gone"}'
        return (429, None) if earlier < number % 4 else (200, json.dumps({"id": number, "name": "é\n"}))


def test_stopped_live_crawl_goes_on_without_repeating_a_request(spark, scratch):
    source = Source(f"{scratch}/requests")
    for stop in (20, 75):
        broken = crawl.live_answers(Source(source.notes, stop), per_second=400)
        with pytest.raises(Exception, match="the source is down"):
            crawl.crawl(spark, "live:/", broken, f"{scratch}/crawl").collect()
    whole = crawl.live_answers(source, per_second=400)
    found = {r.url: r for r in crawl.crawl(spark, "live:/", whole, f"{scratch}/crawl").collect()}
    assert len(found) == 60 and found["live:/7/"].status == 404
    assert {u: r.attempts for u, r in found.items()} == {f"live:/{i}/": 1 if i == 7 else i % 4 + 1 for i in range(60)}
    assert json.loads(found["live:/3/"].body) == {"id": 3, "name": "é\n"}
    made = Counter(source.requests())
    assert all(made[u] == r.attempts for u, r in found.items())
    assert {made[u] for u in made if "?" in u} == {1}
    again = crawl.crawl(spark, "live:/", whole, f"{scratch}/crawl")
    assert again.count() == 60 and Counter(source.requests()) == made


def test_rounds_can_be_limited(spark, scratch):
    request = crawl.live_answers(Source(f"{scratch}/requests"), per_second=400)
    urls = spark.createDataFrame([("live:/4/",), ("live:/3/",), (None,), ("live:/4/",)], "url string")
    first = crawl.request_all(urls, request, f"{scratch}/crawl", rounds=1)
    assert sorted((r.url, r.attempts, r.status) for r in first.collect()) == [("live:/3/", 1, 429), ("live:/4/", 1, 200)]
    assert {r.attempts for r in crawl.request_all(urls, request, f"{scratch}/crawl").collect()} == {1, 4}


def test_recorded_answers_stay_spread_over_tasks(spark, scratch):
    urls = spark.range(4000).select("id", F.format_string("made-up:/%d/", "id").alias("url"))
    log = urls.where("id % 2 = 0").selectExpr("id AS fetch_id", "url", "timestamp_seconds(id) AS fetched_at", "if(id % 4 = 0, 200, 429) AS status", "'{}' AS body")
    entries = urls.selectExpr("id AS position", "url AS name", "url")
    request = crawl.recorded_answers(entries, log, f"{scratch}/log")
    answers = request(urls.selectExpr("url", "0L AS asked", "2L AS tries"), f"{scratch}/notes")
    parts = answers.groupBy(F.spark_partition_id().alias("part"), "status").count().collect()
    assert {s: sum(r["count"] for r in parts if r.status == s) for s in (200, 404, 429)} == {200: 1000, 404: 3000, 429: 1000}
    assert max(r["count"] for r in parts) < 1000


def test_tasks_share_one_budget(monkeypatch):
    now = [1000.0]
    monkeypatch.setattr(crawl.time, "time", lambda: now[0])
    monkeypatch.setattr(crawl.time, "sleep", lambda s: now.__setitem__(0, now[0] + s))
    slots = []
    for task in range(3):
        now[0], last = 1000.0, 0
        for _ in range(10):
            last = crawl.wait_for_turn(task, 3, 5.0, last)
            slots.append(last)
    assert len(set(slots)) == 30 and max(slots) - min(slots) < 31
