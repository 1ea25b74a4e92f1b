"""How far each listed creature got on its way to the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menagerie.functions import url_id, url_resource

# From the start of the way to its end; a creature's outcome is the last step it reached.
STEPS = ["not_requested", "fetch_failed", "bad_document", "not_saved", "unknown_species", "no_type", "in_marts"]


def trace_creatures(listing: DataFrame, log: DataFrame, valid: DataFrame, kept: DataFrame,
                    creatures: DataFrame, history: DataFrame) -> DataFrame:
    """One row per listed creature: id, fetches and outcome.

    Every source says which step it proves for which id. One aggregation takes the last
    step, so a url that was polled millions of times shrinks before the shuffle.
    """

    def proof(df: DataFrame, number: Column, step: Column, listed: bool = False, fetches: int = 0) -> DataFrame:
        return df.select(number.cast("bigint").alias("id"), step.alias("step"), F.lit(listed).alias("listed"),
                         F.lit(fetches).cast("bigint").alias("fetches"))

    def at(name: str) -> Column:
        return F.lit(STEPS.index(name))

    number = F.when(url_resource(F.col("url")) == "creature", url_id(F.col("url")))
    answered = F.when(F.col("status") == 200, at("bad_document")).otherwise(at("fetch_failed"))
    proofs = [
        proof(listing, number, at("not_requested"), listed=True),
        proof(log, number, answered, fetches=1),
        proof(valid, number, at("not_saved")),
        proof(kept, F.col("id"), at("unknown_species")),
        proof(creatures, F.col("creature_id"), at("no_type")),
        proof(history, F.col("creature_id"), at("in_marts")),
    ]
    reached = reduce(DataFrame.unionByName, proofs).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("step").alias("step"), F.max("listed").alias("listed"), F.sum("fetches").alias("fetches"))
    outcome = F.get(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))
    return reached.where("listed").select("id", "fetches", outcome.alias("outcome"))
