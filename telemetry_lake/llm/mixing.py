"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Documents are counted into cells of equal source, language and topic. Iterative proportional fitting rakes
the cells' token weights to each marginal in turn; a cell's weight never exceeds its tokens, as no document is
taken twice. A document is then kept with the probability weight / tokens of its cell.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.session import read_table

MARGINS = ("source", "lang", "topic")

#: Share of all tokens that the sample is to hold.
BUDGET = 0.7

#: Target shares are the present shares to this power: below 1, small sources and languages gain.
TEMPER = 0.8

ROUNDS = 10


def text_topic(text: str = "text") -> Column:
    """What a text mostly consists of: tables, capitals, other symbols, or long or short prose."""
    body = F.coalesce(text, F.lit(""))
    n = F.length(body)
    cells = n - F.length(F.replace(body, F.lit("|"), F.lit("")))
    capitals = n - F.length(F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    marks = n - F.length(F.translate(body, "#$%&*!<>{}[]=", ""))
    return (
        F.when(cells * 50 > n, "table")
        .when(capitals * 3 > n, "capitals")
        .when(marks * 20 > n, "symbols")
        .when(n > 2000, "long prose")
        .otherwise("short prose")
    )


def token_count(text: str = "text") -> Column:
    """Words between spaces, tabs and line breaks, and one end of text, so no document weighs nothing."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(body == "", 1).otherwise(F.size(F.split(body, r"[\x20\x09-\x0D]+")) + 1).cast("long")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
         budget: float = BUDGET, temper: float = TEMPER, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``, the tokens to take from each cell.

    ``targets`` may give shares for values of a margin; a margin without any has its tempered present shares,
    and so have values not named, before all are scaled to sum to 1.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for margin in MARGINS:
        own = F.pow(F.sum("tokens").over(W.partitionBy(margin)) / F.lit(float(total or 1)), F.lit(temper))
        given = (targets or {}).get(margin)
        if given:
            named = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
            own = F.coalesce(F.try_element_at(named, F.col(margin)), own)
        cells = cells.withColumn(f"{margin}_share", own)
    cells = written(cells, "cells")
    sums = [cells.groupBy(m).agg(F.first(f"{m}_share").alias("s")).agg(F.sum("s")).first()[0] or 1.0 for m in MARGINS]
    out = cells.withColumn("weight", F.col("tokens") * F.lit(float(budget)))
    for step in range(rounds * len(MARGINS)):
        margin, scale = MARGINS[step % len(MARGINS)], budget * total / sums[step % len(MARGINS)]
        now = F.sum("weight").over(W.partitionBy(margin))
        out = out.withColumn("weight", F.least(F.col("weight") * F.col(f"{margin}_share") * scale / now, F.col("tokens").cast("double")))
    return out.select(*MARGINS, "tokens", "weight")


def sample_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
                      budget: float = BUDGET, temper: float = TEMPER, rounds: int = ROUNDS, seed: int = 17) -> DataFrame:
    """``row`` (all columns of ``docs`` as one struct), source, lang, topic, tokens, probability and sampled.

    A null source or language is a value of its own. The draw depends on doc_id, text and ``seed`` alone, so
    repeated rows share their fate, and rows without doc_id are drawn by their texts. An empty table gives an empty result.
    """
    known = docs.select(F.struct("*").alias("row"), "source", "lang", text_topic().alias("topic"), token_count().alias("tokens"))
    sizes = written(known.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "sizes")
    rates = rake(sizes, targets, budget, temper, rounds).select(
        *[F.col(m).alias(f"cell_{m}") for m in MARGINS], (F.col("weight") / F.col("tokens")).alias("probability")
    )
    rates = written(rates, "rates")
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS])
    draw = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return known.join(rates, same).select("row", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its sampling probability and whether the mix takes it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return sample_to_targets(docs).select("row.doc_id", *MARGINS, "tokens", "probability", "sampled")
