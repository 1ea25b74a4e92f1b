"""A growing catalog listing as a stream of new entries.

The stream's offset is the number of entries taken so far. Each batch asks the catalog
for its present count and reads only the positions from the offset up to it, one page
per task. Spark keeps the offset in the query's checkpoint, so every entry comes once
over restarts. When a listing shrank, its positions no longer fit the saved ones: the
stream stops with an error, and the collection needs a full copy and a new checkpoint.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from menagerie.sources.crawl import PAGE_SIZE

# Pages are read in Python tasks, whose executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_DDL = "position bigint, name string, url string"


class Page(InputPartition):
    """The positions from ``begin`` up to ``end``, read in one request."""

    def __init__(self, begin: int, end: int):
        self.begin, self.end = begin, end


class ListingReader(DataSourceStreamReader):
    """Reads the listing at ``address`` with ``get(url) -> (status, body)``."""

    def __init__(self, get: Callable[[str], tuple[int, str | None]], address: str, start: int):
        self.get, self.address, self.start = get, address, start

    def _request(self, begin: int, size: int) -> dict:
        status, body = self.get(f"{self.address}?offset={begin}&limit={size}")
        if status != 200:
            raise ConnectionError(f"{self.address} answered with status {status} at offset {begin}")
        return json.loads(body)

    def initialOffset(self) -> dict:
        return {"count": self.start}

    def latestOffset(self) -> dict:
        return {"count": self._request(0, 1)["count"]}

    def partitions(self, start: dict, end: dict) -> list[Page]:
        if end["count"] < start["count"]:
            raise ValueError(f"{self.address} shrank from {start['count']} to {end['count']} entries: make a full copy")
        return [Page(i, min(i + PAGE_SIZE, end["count"])) for i in range(start["count"], end["count"], PAGE_SIZE)]

    def read(self, page: Page) -> Iterator[tuple]:
        entries = self._request(page.begin, page.end - page.begin)["results"]
        yield from ((page.begin + i, e.get("name"), e.get("url")) for i, e in enumerate(entries))


def stream_listing(spark: SparkSession, get: Callable[[str], tuple[int, str | None]], address: str, saved: int = 0) -> DataFrame:
    """position, name and url of the entries past the first ``saved`` ones, as a streaming DataFrame."""

    class Listing(DataSource):
        @classmethod
        def name(cls) -> str:
            return "catalog_listing"

        def schema(self) -> str:
            return ENTRY_DDL

        def streamReader(self, schema) -> ListingReader:
            return ListingReader(get, address, saved)

    spark.dataSource.register(Listing)
    return spark.readStream.format("catalog_listing").load()
