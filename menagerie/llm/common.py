"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie import config

# ASCII white space: a word is a run of anything else.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so later steps survive lost executors.

    Used for narrow intermediate tables that several later steps read.
    """
    config.work_dir(df.sparkSession)
    return df.checkpoint()


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, compared without case."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name


def words_of(text: Column) -> Column:
    """The text's words, split at ASCII white space; an empty array for NULL."""
    pieces = F.split(F.coalesce(text, F.lit("")), f"{SPACE_CLASS}+")
    return F.array_remove(pieces, "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
