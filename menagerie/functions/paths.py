"""Parts of an object-store path such as ``objstore://bucket/key/name.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKET_KEY = r"(?s)^[^:]*://([^/]*)/(.*)\z"


def object_bucket(path: Column) -> Column:
    """Text between ``://`` and the next slash; NULL without ``://``."""
    return F.when(path.contains("://"), F.regexp_extract(path, r"(?s)^.*?://([^/]*)", 1))


def object_key(path: Column) -> Column:
    """Text after the bucket's slash; NULL without ``://``."""
    return F.when(
        path.contains("://"),
        F.when(F.regexp_extract(path, r"(?s)^.*?://[^/]*(/)", 1) == "/",
               F.regexp_extract(path, r"(?s)^.*?://[^/]*/(.*)\z", 1)),
    )


def object_stem(path: Column) -> Column:
    """Last path segment without its final extension; the whole segment without a dot."""
    segment = F.regexp_extract(path, r"(?s)([^/]*)\z", 1)
    return F.when(segment.contains("."), F.regexp_extract(segment, r"(?s)^(.*)\.[^.]*\z", 1)).otherwise(segment)
