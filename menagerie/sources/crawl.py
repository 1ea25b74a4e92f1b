"""Crawling a paged catalog: list it page by page, then request every listed document.

The caller supplies the function that answers requests. It takes a DataFrame of
``url``, ``asked`` (requests made before) and ``tries`` (requests it may make now),
and a folder where it may note answers until the round is complete. It returns one row per request made: ``url``, ``attempt`` (counted on from
``asked``), ``status``, ``fetch_id`` and ``body``. It stops asking for a url after
a final answer (status 200 or 404). ``live_answers`` makes such a function from a
plain HTTP getter, ``recorded_answers`` from a stored fetch log.

The crawl goes in rounds. Each one writes its answers to the crawl's folder before
anything uses them, so a crawl that stopped goes on with the unfinished urls when it
is started again on the same folder.

    <folder>/pages/round=<n>       answers to listing requests
    <folder>/documents/round=<n>   answers to document requests
    .../notes/round=<n>            answers of a round that is not complete yet
"""

from __future__ import annotations

import io
import json
import posixpath
import sys
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.config import shuffle_partitions, work_dir
from menagerie.operators import global_row_numbers
from menagerie.sources.snapshots import committed_children

# Requests run in Python tasks, whose executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Requester = Callable[[DataFrame, str], DataFrame]

FINAL_STATUSES = [200, 404]
PAGE_SIZE = 50
REQUESTS_PER_SECOND = 5.0
ANSWER_DDL = "url string, attempt bigint, status int, fetch_id bigint, body string"
PAGE_DDL = "count bigint, results array<struct<name string, url string>>"


# ---------------------------------------------------------------- the crawl

def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df``, to be joined on ``keys``, in a fixed number of partitions.

    Urls and numbers compress so well that Spark, which goes by compressed size, would
    merge partitions until one task sorts millions of rows, or broadcast as many.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).hint("merge")


def _answers(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The stored answers of all complete rounds, and the number of the next round."""
    rounds = committed_children(spark, folder, "round=")
    if not rounds:
        return spark.createDataFrame([], ANSWER_DDL), 0
    return spark.read.schema(ANSWER_DDL).parquet(*rounds), len(rounds)


def request_all(urls: DataFrame, request: Requester, folder: str, rounds: int | None = None) -> DataFrame:
    """Request each distinct non-null ``url`` until its answer is final.

    Returns url, attempts, and status, fetch_id and body of the last answer. A round
    may ask twice as often for one url as the round before, so that even a url that is
    throttled a thousand times takes ten rounds. ``rounds`` limits those of this call;
    what is then unfinished has its last answer, or none if it was never asked for.
    """
    spark = urls.sparkSession
    work_dir(spark)
    # every round reads these urls again, but not the listing that they come from
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct().checkpoint()
    while True:
        answers, number = _answers(spark, folder)
        asked = answers.groupBy("url").agg(
            F.max("attempt").alias("attempts"), F.bool_or(F.col("status").isin(FINAL_STATUSES)).alias("done"))
        known = _spread(wanted, "url").join(asked, "url", "left")
        if rounds == 0:
            break
        open_urls = known.where(~F.coalesce("done", F.lit(False)))
        requests = open_urls.select("url", F.coalesce("attempts", F.lit(0)).alias("asked"), F.lit(2**number).alias("tries"))
        if requests.isEmpty():
            break
        answered = request(requests, f"{folder}/notes/round={number}").select("url", "attempt", "status", "fetch_id", "body")
        answered.write.mode("overwrite").parquet(f"{folder}/round={number}")
        rounds = rounds and rounds - 1
    last = answers.select("url", F.col("attempt").alias("attempts"), "status", "fetch_id", "body")
    return _spread(known.select("url", "attempts"), "url", "attempts").join(last, ["url", "attempts"], "left").select(
        "url", F.coalesce("attempts", F.lit(0)).alias("attempts"), "status", "fetch_id", "body")


def listed_urls(spark: SparkSession, listing_url: str, request: Requester, folder: str) -> DataFrame:
    """position, name and url of every entry that ``listing_url`` lists, requested page by page.

    The first request only asks for the number of entries.
    """
    def pages(addresses: DataFrame, name: str) -> DataFrame:
        answered = request_all(addresses, request, f"{folder}/pages/{name}")
        return answered.select("url", F.from_json("body", PAGE_DDL).alias("page"))

    def address(offset, limit) -> F.Column:
        return F.format_string(f"{listing_url}?offset=%d&limit=%d", offset, limit)

    probe = pages(spark.range(1).select(address("id", F.lit(1)).alias("url")), "count")
    count = probe.select("page.count").first()[0] or 0
    offsets = spark.range(0, count, PAGE_SIZE)
    entries = pages(offsets.select(address("id", F.lit(PAGE_SIZE)).alias("url")), "entries")
    offset = F.regexp_extract("url", r"offset=([0-9]+)", 1).cast("bigint")
    return entries.select(offset.alias("_offset"), F.posexplode("page.results").alias("_i", "_entry")).select(
        (F.col("_offset") + F.col("_i")).alias("position"), F.col("_entry.name").alias("name"), F.col("_entry.url").alias("url"))


def crawl(spark: SparkSession, listing_url: str, request: Requester, folder: str, rounds: int | None = None) -> DataFrame:
    """List a collection and request all its documents; one row per distinct listed url.

    Columns as of ``request_all``. Start it again on the same ``folder`` to go on after a stop.
    """
    return request_all(listed_urls(spark, listing_url, request, folder), request, f"{folder}/documents", rounds)


# ---------------------------------------------------------------- live answers

class AnswerNotes:
    """Answers that one task has received, on shared storage as soon as each arrives.

    Every run of the task adds a file of JSON lines; a repeated run reads the earlier ones.
    """

    def __init__(self, folder: str):
        self.fs, self.folder = fs.FileSystem.from_uri(folder)
        self.fs.create_dir(self.folder)
        self.earlier = [f.path for f in self.fs.get_file_info(fs.FileSelector(self.folder))]
        self.out = self.fs.open_output_stream(posixpath.join(self.folder, uuid.uuid4().hex))

    def read(self) -> Iterator[tuple]:
        """url, attempt, status and body of every answer noted by earlier runs."""
        for path in self.earlier:
            with self.fs.open_input_file(path) as file:
                # a run that was stopped while it wrote leaves half a line at the end
                yield from (json.loads(line) for line in io.BufferedReader(file) if line.endswith(b"\n"))

    def add(self, *answer) -> None:
        self.out.write(json.dumps(answer).encode() + b"\n")
        self.out.flush()


def wait_for_turn(task: int, tasks: int, per_second: float, last: int) -> int:
    """Sleep until the task's next request slot begins, and return the slot's number.

    Slots are numbered by the clock, ``per_second`` of them each second, and dealt to the
    tasks in turn. So all tasks share one budget, whenever they start or start again.
    """
    slot = max(int(time.time() * per_second) + 1, last + 1)
    slot += (task - slot) % tasks
    time.sleep(max(slot / per_second - time.time(), 0))
    return slot


def live_answers(get: Callable[[str], tuple[int, str | None]], per_second: float = REQUESTS_PER_SECOND, tasks: int = 2) -> Requester:
    """Answer requests with ``get(url) -> (status, body)``, run in ``tasks`` tasks that share ``per_second``.

    Every answer is noted on shared storage before the next request, so a repeated task,
    or a new crawl after a stop, repeats none. Keep ``tasks`` as it is to resume a crawl,
    and speculative execution off.
    """

    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["url", "attempt", "status", "body"])
        return found.assign(fetch_id=pd.Series(pd.NA, found.index, "Int64"))

    def request(requests: DataFrame, notes: str) -> DataFrame:
        def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            task, last = TaskContext.get().partitionId(), 0
            noted, made = AnswerNotes(f"{notes}/task={task}"), {}
            for url, attempt, status, body in noted.read():
                made[url] = (attempt, status)
                yield table([(url, attempt, status, body)])
            for batch in batches:
                for url, asked, tries in batch[["url", "asked", "tries"]].itertuples(index=False):
                    attempt, status = made.get(url, (asked, None))
                    while status not in FINAL_STATUSES and attempt < asked + tries:
                        last = wait_for_turn(task, tasks, per_second, last)
                        attempt, (status, body) = attempt + 1, get(url)
                        noted.add(url, attempt, status, body)
                        yield table([(url, attempt, status, body)])

        return requests.repartition(tasks, "url").mapInPandas(answer, ANSWER_DDL)

    return request


# ---------------------------------------------------------------- recorded answers

def recorded_answers(entries: DataFrame, log: DataFrame, folder: str) -> Requester:
    """Answer requests from stored tables: listing entries (position, name, url) and a fetch log.

    A listing request gets the entries at its positions. The n-th request for any other url
    gets the log's n-th row of exactly that url, by time, then fetch id, and status 404
    when no row is left. The rows are numbered once, in a distributed sort without bodies,
    because one url may hold a large share of the log.
    """
    spark = log.sparkSession
    order = [F.col("url"), F.col("fetched_at"), F.col("fetch_id")]
    numbered = global_row_numbers(log.where(F.col("url").isNotNull()).select("url", "fetched_at", "fetch_id", "status"), order, "_n")
    final = F.min(F.when(F.col("status").isin(FINAL_STATUSES), F.col("_n")))
    spans = numbered.groupBy("url").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"), final.alias("_final"))
    attempt = F.col("_n") - F.col("_first") + 1
    logged = numbered.join(spans, "url").where(F.col("_n") <= F.coalesce("_final", "_last")).select(
        "url", attempt.alias("attempt"), "status", "fetch_id", F.lit(False).alias("gone"))
    # a url without a final answer is gone after its last row
    after = spans.where(F.col("_final").isNull()).select(
        "url", (F.col("_last") - F.col("_first") + 2).alias("attempt"), F.lit(404).alias("status"),
        F.lit(None).cast("bigint").alias("fetch_id"), F.lit(True).alias("gone"))
    logged.unionByName(after).write.parquet(f"{folder}/numbered")
    turns = spark.read.parquet(f"{folder}/numbered")
    entries = entries.checkpoint()
    count = (entries.agg(F.max("position")).first()[0] or -1) + 1

    def page(requests: DataFrame) -> DataFrame:
        number = lambda name: F.regexp_extract("url", rf"[?&]{name}=([0-9]+)", 1).cast("bigint")
        wanted = requests.select(F.col("url").alias("page"), (F.col("asked") + 1).alias("attempt"), number("offset").alias("o"), number("limit").alias("l"))
        places = wanted.select("page", "attempt", F.explode(F.sequence("o", F.col("o") + F.col("l") - 1)).alias("position")).where(F.col("position") < count)
        placed = _spread(places, "position").join(entries, "position", "left")
        found = placed.repartition(shuffle_partitions(spark), "page", "attempt").groupBy("page", "attempt").agg(
            F.array_sort(F.collect_list(F.struct("position", F.struct("name", "url").alias("entry")))).alias("found"))
        body = F.to_json(F.struct(F.lit(count).alias("count"), F.col("found.entry").alias("results")))
        return found.select(
            F.col("page").alias("url"), "attempt", F.lit(200).alias("status"), F.lit(None).cast("bigint").alias("fetch_id"), body.alias("body"))

    def document(requests: DataFrame) -> DataFrame:
        requests, through = _spread(requests, "url"), F.col("asked") + F.col("tries")
        rows = requests.join(turns.where("not gone"), "url").where((F.col("attempt") > F.col("asked")) & (F.col("attempt") <= through))
        answered = _spread(rows.select("url", "attempt", "status", "fetch_id"), "fetch_id").join(log.select("fetch_id", "body"), "fetch_id")
        # urls that the log lacks have no turn at all
        missing = requests.join(turns, "url", "left").where(F.coalesce("gone", F.lit(True)))
        missing = missing.withColumn("attempt", F.greatest("attempt", F.col("asked") + 1)).where(F.col("attempt") <= through)
        gone = missing.select("url", "attempt", F.lit(404).alias("status"), F.lit(None).cast("bigint").alias("fetch_id"), F.lit(None).cast("string").alias("body"))
        return answered.unionByName(gone)

    is_page = F.col("url").rlike(r"\?offset=[0-9]+&limit=[0-9]+$")
    return lambda requests, notes: page(requests.where(is_page)).unionByName(document(requests.where(~is_page)))
