"""How far the sources of each language differ in their words.

Every language has a vocabulary of the terms found in enough of its documents. A
document becomes an exact sparse vector of term counts, and the vectors of a source
are summed. Two sources are then compared over the whole vocabulary by smoothed
shares, in whole billionths so that results are exact. Only terms that occur cost
work: a pair's terms that both sources lack all differ by the same amount.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menagerie.llm.common import settled

# What lies between terms in lower case: ASCII characters other than a to z.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
SCALE, SMOOTHING = 1_000_000_000, 5
MIN_DOCS, TOP_TERMS = 30, 50
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Contains a character that no term has.
_NO_TERM = "\x00"


def terms_of(text: Column) -> Column:
    """The text's runs of letters and non-ASCII characters, A-Z in lower case.

    There may be an empty string at either end.
    """
    # The much faster lower() changes nothing but A-Z where all characters are ASCII.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.split(folded, BETWEEN)


def group_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: occurrences of each kept term in each group, zeros left out.

    One vocabulary serves all languages: it has every term found in ``min_docs``
    documents, hence all that one language has in so many. The vectors' entries also
    count each language's documents, and these counts decide what the language keeps.
    """
    named = docs.select("lang", "source", terms_of(F.col("text")).alias("terms"))
    # A vocabulary cannot be empty: these rows put a string into it that no document has.
    filler = docs.sparkSession.range(min_docs).select(F.array(F.lit(_NO_TERM)).alias("terms"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=2**31 - 1)
    model = vectorizer.fit(named.select("terms").unionByName(filler))
    counts = F.unwrap_udt("counts")
    entries = F.arrays_zip(counts["indices"].alias("index"), counts["values"].alias("n"))
    found = model.transform(named).select("lang", "source", F.inline(entries)).groupBy("lang", "source", "index")
    sums = found.agg(F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "index"))
    kept = sums.withColumn("docs", in_lang).where(F.col("docs") >= min_docs)
    vocabulary = docs.sparkSession.createDataFrame(pd.DataFrame({"term": model.vocabulary}).reset_index(), "index int, term string")
    return kept.join(vocabulary.where("term <> ''"), "index").select("lang", "source", "term", "n")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exactly; NULL without terms."""
    wide = lambda c: c.cast("decimal(38,0)")
    above = wide(n + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, wide(total + SMOOTHING * terms)))


def _gap(a: Column, b: Column) -> Column:
    return F.abs(a - b)


def pair_distances(groups: DataFrame, by_term: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``: their shares' gaps, summed over the vocabulary.

    ``groups`` has ``total``, ``terms`` (of the language) and ``none`` (the share of an
    absent term); ``by_term`` has an array of ``source``, ``p``, ``none`` per term. The sum
    starts as if both sources lacked every term. Terms that one of them has correct it,
    grouped by their count, and then terms that both have.
    """
    other = groups.select(F.col("lang").alias("in_lang"), F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = groups.join(other, (F.col("lang") == F.col("in_lang")) & (F.col("source") != F.col("item"))).drop("in_lang")
    base = _gap(F.col("none"), F.col("item_none"))
    entries = by_term.select("lang", F.inline("entries"))
    levels = entries.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    one_has = pairs.join(levels, ["lang", "source"]).groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (_gap(F.col("p"), F.col("item_none")) - base)).alias("change")
    )
    first = by_term.where(F.size("entries") > 1).select("lang", "entries", F.explode("entries").alias("a"))
    both = first.select("lang", "a", F.explode("entries").alias("b")).where(F.col("a.source") < F.col("b.source"))
    a, b = F.col("a"), F.col("b")
    twice = _gap(a["p"], b["none"]) + _gap(b["p"], a["none"]) - _gap(a["none"], b["none"])
    both_have = both.groupBy("lang", a["source"].alias("source"), b["source"].alias("item")).agg(F.sum(_gap(a["p"], b["p"]) - twice).alias("change"))
    flip = lambda rows: rows.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "change")
    start = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * base, F.lit(0)).alias("change"))
    every = start.unionByName(one_has).unionByName(flip(one_has)).unionByName(both_have).unionByName(flip(both_have))
    return every.groupBy("lang", "source", "item").agg(F.sum("change").alias("value"))


def audit_sources(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Distances between each language's sources, and the terms that each source overuses.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has every other source of the language, with the sum of absolute gaps between both
    sources' term shares; part ``term`` has the ``top_terms`` terms whose share most exceeds
    the language's. Ranks start at 1 per source and part, by falling value, then by item.
    NULL texts, languages and sources count as empty ones. A source without kept terms
    still has its pairs; in a language without any, their value is 0. Repeated rows
    count each time, other columns are left out, and an empty table has no result.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = settled(group_counts(named, min_docs))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = settled(
        named.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("lang_total", F.lit(0)).alias("lang_total"))
        .withColumn("none", share(F.lit(0), F.col("total"), F.col("terms")))
    )
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    by_term = settled(
        shares.groupBy("lang", "term").agg(
            share(F.sum("n"), F.first("lang_total"), F.first("terms")).alias("q"), F.collect_list(F.struct("source", "p", "none")).alias("entries")
        )
    )
    overused = by_term.select("lang", "term", "q", F.inline("entries")).where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pair_distances(groups, by_term), "pair").unionByName(ranked(overused, "term").where(F.col("rank") <= top_terms))
