"""Block or allow URLs by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
GRAM_SIZES = (3, 4, 5)
STEPS = 400
RATE = 2.0
PENALTY = 1e-3
MAX_RULES = 1_000
MAX_LABELLED = 100_000

# Invented URLs of the kinds that a filter should tell apart.
BLOCKED_EXAMPLES = """
casino-royal.example.com/en/1 www.casino-bonus.example.net/win/20 m.big-casino.example.org/fr/7.html
free-bets-now.example.com/en/51 sports-bets.example.net/odds/3 blog.bets-today.example.org/de/4
cheap-pills-shop.example.com/en/9 www.pills-online.example.net/es/18/ cheap-meds.example.org/order/2
adult-cams.example.com/en/77 www.adult-video.example.net/fr/6 m.xxx-adult.example.org/de/8.html
spam-links.example.com/en/13 www.link-farm.example.net/en/90 spam-seo.example.org/es/5
ads-click.example.com/en/31 m.track-ads.example.net/pixel/1 ads-tracker.example.org/fr/44
jackpot-win.example.com/slots/1 win-prizes.example.net/en/3 free-spins.example.org/en/70
""".split()
ALLOWED_EXAMPLES = """
www.city-library.example.com/en/1 blog.gardening.example.net/es/20 m.weather.example.org/fr/7.html
physics.example.com/en/51 www.history-museum.example.net/en/3 blog.the-kitchen.example.org/de/4
newspaper.example.com/en/9 www.university.example.net/es/18/ travel-notes.example.org/en/2
opensource.example.com/en/77 www.mathematics.example.net/fr/6 m.thesis.example.org/de/8.html
station.example.com/en/13 www.otherwise.example.net/en/90 nation-news.example.org/es/5
thermal.example.com/en/31 m.together.example.net/en/1 blog.northern.example.org/fr/44
shopping.example.com/fr/8 www.there.example.com/de/825 m.inter.example.com/es/6.html
theatre.example.com/tickets/1 parliament.example.net/en/3 hospital.example.org/en/70
""".split()


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks ``pattern``: a host, its subdomains, and the start of a path, as ``host/path``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def best_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (pattern, verdict) of the longest rule that fits, else NULL."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    found = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        fits = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        named = F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & F.startswith(path, F.lit(rule.path)), named).otherwise(found)
    return found


def grams(host: str, path: str) -> np.ndarray:
    """Distinct feature numbers of the character n-grams of host and path."""
    found = set()
    for mark, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in GRAM_SIZES:
            found.update(crc32(f"{mark}{text[i : i + n]}".encode()) % FEATURES for i in range(len(text) - n + 1))
    return np.fromiter(found, np.int64, len(found))


@dataclass(frozen=True)
class UrlModel:
    """Weights by feature, and an intercept."""

    weights: np.ndarray
    intercept: float

    def block_chance(self, host: str, path: str) -> float:
        """Estimated chance that the URL should be blocked; 0 without host and path."""
        if not host and not path:
            return 0.0
        features = grams(host, path)
        score = self.intercept + self.weights[features].sum() / np.sqrt(max(len(features), 1))
        return float(1 / (1 + np.exp(-score)))


def train(labelled: list[tuple[str, str, bool]]) -> UrlModel:
    """Fit the regression by gradient descent on (host, path, blocked) rows."""
    if len(labelled) > MAX_LABELLED:
        raise ValueError(f"more than {MAX_LABELLED} labelled URLs")
    rows = [grams(host, path) for host, path, _ in labelled]
    used, columns = np.unique(np.concatenate(rows), return_inverse=True)
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = 1 / np.sqrt([max(len(rows[i]), 1) for i in row_of])
    target = np.array([blocked for _, _, blocked in labelled], float)
    weights, intercept = np.zeros(len(used)), 0.0
    for _ in range(STEPS):
        score = intercept + np.bincount(row_of, weights[columns] * value, len(rows))
        miss = 1 / (1 + np.exp(-score)) - target
        weights -= RATE * (np.bincount(columns, miss[row_of] * value, len(used)) / len(rows) + PENALTY * weights)
        intercept -= RATE * miss.mean()
    full = np.zeros(FEATURES)
    full[used] = weights
    return UrlModel(full, intercept)


def example_labels() -> list[tuple[str, str, bool]]:
    """The labelled example URLs as (host, path, blocked)."""
    cut = lambda url: (url.partition("/")[0], "/" + url.partition("/")[2])
    return [(*cut(u), True) for u in BLOCKED_EXAMPLES] + [(*cut(u), False) for u in ALLOWED_EXAMPLES]


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``.

    The longest rule that fits decides; without one the model blocks at a chance of a
    half or more. NULL and malformed URLs have an empty host and path and are
    allowed. Repeated rows get equal verdicts.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = model.block_chance
        for batch in source:
            found = [chance(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["id", "host", "path", "block_chance"])

    scored = rows.mapInArrow(batches, f"id {kind}, host string, path string, block_chance double")
    rule = best_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("fit", rule).select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.pattern").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "block_chance"
    )
