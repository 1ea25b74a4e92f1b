"""Detail documents from the fetch log.

The log holds every request: retries, throttled polls, repeats and
re-fetches with changed bodies. Only the parts of a body that the workload
uses are parsed; a body that is not one JSON object is recorded as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.functions import is_json_object, parse_whole_json
from menagerie.operators import latest_by

# A field of the wrong JSON type becomes NULL while the rest of the document
# is kept (partial results), so a type error never hides the other fields.
_PARSE = {"mode": "PERMISSIVE"}


def parse_documents(log: DataFrame, schema) -> DataFrame:
    """Successful rows with ``doc`` = parsed body and ``is_object`` = body is a JSON object."""
    ok = log.where(F.col("status") == 200)
    # unlike from_json, this rejects text that goes on after the object
    is_object = is_json_object(parse_whole_json(F.col("body")))
    # The parse runs inside a generator so that later filters on its fields
    # cannot be pushed below it, which would parse every body once per filter.
    parsed = F.struct(F.from_json("body", schema, _PARSE).alias("doc"), is_object.alias("is_object"))
    return ok.select(*log.columns, F.inline(F.array(parsed)))


def latest_success(log: DataFrame, urls: DataFrame) -> DataFrame:
    """For each row of ``urls`` (position, url), the latest status-200 fetch of that url.

    The log is reduced to one row per url before the join, so repeated polls
    of one url never reach the join. Bodies are read for the winners only.
    """
    ok = log.where(F.col("status") == 200).select("url", "fetch_id", "fetched_at")
    winners = latest_by(ok, ["url"], ["fetched_at", "fetch_id"], ["fetch_id", "fetched_at"])
    bodies = log.where(F.col("status") == 200).select("fetch_id", "body")
    found = urls.join(winners, "url", "left").join(bodies, "fetch_id", "left")
    return found.select("position", "url", "fetch_id", "fetched_at", "body")


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """Per requested url: attempts, outcome counts, first/last time and the latest status."""
    status = F.col("status")

    def counted(cond):
        return F.count(F.when(cond, F.lit(1)))

    last = F.max_by(status, F.struct("fetched_at", "fetch_id"))
    return log.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        counted(status == 200).alias("successes"),
        counted(status == 429).alias("throttled"),
        counted(status.between(500, 599)).alias("server_errors"),
        counted(status == 404).alias("not_found"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        last.alias("last_status"),
    )
