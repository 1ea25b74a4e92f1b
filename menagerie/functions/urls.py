"""Identifiers read from catalog URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A detail URL ends in /<collection>/<digits> with an optional trailing slash.
RESOURCE_URL = r"(?s)^.*/(creature|generation|type)/([0-9]+)/?\z"
# The last run of digits in a URL, followed only by non-digits.
LAST_INTEGER = r"(?s)^.*?([0-9]+)[^0-9]*\z"


def _group(url: Column, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(url, pattern, index), F.lit(""))


def url_resource(url: Column) -> Column:
    """The collection word of a detail URL, or NULL when it is not one."""
    return _group(url, RESOURCE_URL, 1)


def url_id(url: Column) -> Column:
    """The integer id after the collection segment of a detail URL, or NULL."""
    return _group(url, RESOURCE_URL, 2).try_cast("bigint")


def last_integer(url: Column) -> Column:
    """The last integer in a URL (a trailing slash is optional), or NULL."""
    return _group(url, LAST_INTEGER, 1).try_cast("int")
