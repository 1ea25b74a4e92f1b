"""Quality rules for documents, applied as a short-circuit cascade.

A document is dropped as soon as one rule rejects it. Each rule's cost and
share of rejections are measured on a sample, and the rules that reject most
per second go first. The order decides the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie.llm.common import SPACE_CLASS, bind, fresh_name, words_of

WINDOW = 5
SAMPLE_ROWS = 500
SAMPLE_CHARS = 20_000
SYMBOLS = "#*$%&|<>"


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.size(words_of(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.length(F.translate(_text(text), " \t\n\x0b\x0c\r", "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters of markup and tables: ``# * $ % & | < >``."""
    return (F.length(_text(text)) - F.length(F.translate(_text(text), SYMBOLS, ""))).cast("long")


def worded_lines(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(_text(text), "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)


def duplicate_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _covered(windows: Column) -> Column:
    """Words in windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        def repeated(row: Column, k: Column) -> Column:
            before, after = F.get(rows, k - 1), F.get(rows, k + 1)
            return F.coalesce(row["h"] == before["h"], F.lit(False)) | F.coalesce(row["h"] == after["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(rows, repeated), lambda row: row["i"]))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        bind(ordered, starts),
        start,
        lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc["total"] + i + WINDOW - F.greatest(i, acc["end"])).alias("total")),
        lambda acc: acc["total"],
    )


def repeated_word_count(text: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text.

    The first occurrence counts too; a word in several such windows counts once.
    Windows are compared by 64-bit hashes.
    """

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def count(hashes: Column) -> Column:
        repeats = bind(windows(hashes), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(repeats)

    return bind(F.transform(words_of(text), lambda w: F.xxhash64(w)), count).cast("long")


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the text column to a boolean column."""

    name: str
    rejects: Callable[[Column], Column]


# What ordinary prose never looks like; boilerplate lines are no ground for rejection.
STYLE_RULES = (
    Rule("symbols", lambda t: 25 * symbol_count(t) > word_chars(t)),
    Rule("exclamations", lambda t: 25 * (F.length(_text(t)) - F.length(F.replace(_text(t), F.lit("!"), F.lit("")))) > word_chars(t)),
    Rule("long_words", lambda t: word_chars(t) > 40 * word_count(t)),
    Rule("few_letters", lambda t: 2 * F.length(F.regexp_replace(_text(t), r"[^\p{L}]+", "")) < word_chars(t)),
)
CONTENT_RULES = (
    Rule("few_words", lambda t: word_count(t) < 10),
    Rule("repeated_passages", lambda t: 100 * repeated_word_count(t) > 20 * word_count(t)),
)
DEFAULT_RULES = CONTENT_RULES + STYLE_RULES


@dataclass(frozen=True)
class Measured:
    """What a sample shows of a rule: seconds for the sample and share of rows rejected."""

    rule: Rule
    seconds: float
    rejected: float

    @property
    def gain(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def measure(sample: DataFrame, text_col: str, rules: tuple[Rule, ...]) -> list[Measured]:
    """Time each rule on its own over ``sample`` and count what it rejects."""

    def timed(test: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(test.cast("int"))).first()[0]
        return time.perf_counter() - began, share or 0.0

    idle, _ = timed(F.length(text_col) < 0)
    found = [(rule, *timed(rule.rejects(F.col(text_col)))) for rule in rules]
    return [Measured(rule, max(seconds - idle, 1e-3), share) for rule, seconds, share in found]


def sample_texts(docs: DataFrame, text_col: str) -> DataFrame:
    """``SAMPLE_ROWS`` texts of at most ``SAMPLE_CHARS`` characters, read from as few partitions as hold them.

    These pass through the driver, so their number and length are bounded. Only the
    order of the rules rests on them.
    """
    short = F.coalesce(F.length(text_col), F.lit(0)) <= SAMPLE_CHARS
    rows = docs.where(short).select(text_col).take(SAMPLE_ROWS)
    return docs.sparkSession.createDataFrame([tuple(r) for r in rows], docs.select(text_col).schema)


def cascade(docs: DataFrame, text_col: str, rules: tuple[Rule, ...]) -> Column:
    """True for texts that no rule rejects; rules run in order of rejections per second."""
    sample = sample_texts(docs, text_col).persist()
    try:
        ordered = sorted(measure(sample, text_col, rules), key=lambda m: -m.gain)
    finally:
        sample.unpersist()
    tests = [m.rule.rejects(F.col(text_col)) for m in ordered]
    return reduce(lambda rest, test: F.when(test, False).otherwise(rest), reversed(tests), F.lit(True))


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = DEFAULT_RULES, verdict_col: str = "kept") -> DataFrame:
    """``docs`` with a boolean ``verdict_col``: whether the text passes every rule.

    NULL and empty texts have no words, so the word-count rule rejects them.
    Repeated rows get equal verdicts. A column that already has the verdict's
    name is replaced; all others stay. An empty table stays empty.
    """
    return docs.withColumn(verdict_col, cascade(docs, text_col, rules))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules rest on, one column each."""
    text = F.col(text_col)
    return docs.withColumns(
        {
            "n_words": word_count(text),
            "word_chars": word_chars(text),
            "n_symbols": symbol_count(text),
            "n_dup_lines": duplicate_line_count(text),
            "n_repeat_words": repeated_word_count(text),
        }
    )
