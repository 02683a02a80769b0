"""Episodes: the longest runs of successive moments at which something is active.

A series may hold a large share of all rows, so it is never ordered as a whole. Each (series, period) is ordered on its
own, which settles every episode that begins and ends inside. What touches a period's edges, at most three rows per
period, is then joined up along the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86_400


def _stretches(items: DataFrame, by: list[str]) -> DataFrame:
    """Cut each group of ``items`` before every inactive one. Stretch 0 is what comes before the first of them."""
    upto = Window.partitionBy(*by).orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = items.withColumn("stretch", F.count_if(~F.col("active")).over(upto))
    active = lambda name: F.when(F.col("active"), F.col(name))
    found = cut.groupBy(*by, "stretch").agg(
        F.min(F.when(~F.col("active"), F.col("first"))).alias("clear"),
        F.min(active("first")).alias("started"),
        F.max(active("last")).alias("ended"),
        F.sum(active("moments")).alias("moments"),
    )
    return found.withColumn("cleared", F.lead("clear").over(Window.partitionBy(*by).orderBy("stretch")))


def episodes(rows: DataFrame, keys: list[str], active: str, ts: str = "ts", period_s: int = DAY_S, parts: int | None = None) -> DataFrame:
    """``keys, started, ended, cleared, moments`` of every episode of a series.

    Rows of a series with equal times are one moment, active if any of them is. ``cleared`` is the next moment after the
    episode, null if there is none. Neither the order of rows nor repeated rows change the result. ``parts`` is the number of
    tasks that order the rows; without it, it is the session's.
    """
    many = [parts] if parts else []
    rows = rows.select(*keys, F.col(ts).alias("first"), F.col(active).alias("active"))
    rows = rows.withColumn("period", F.floor(F.unix_seconds("first") / period_s)).repartition(*many, *keys, "period")
    moments = rows.groupBy(*keys, "period", "first").agg(F.max("active").alias("active"))
    found = _stretches(moments.select("*", F.col("first").alias("last"), F.lit(1).alias("moments")), [*keys, "period"])
    inside = (F.col("stretch") > 0) & F.col("cleared").isNotNull()
    result = [*keys, "started", "ended", "cleared", "moments"]

    item = lambda first, last, moments, on: F.struct(
        F.col(first).alias("first"), F.col(last).alias("last"), F.lit(moments).cast("long").alias("moments"), F.lit(on).alias("active")
    )
    edges = F.array_compact(F.array(
        F.when(F.col("stretch") == 1, item("clear", "clear", 0, False)),
        F.when(F.col("started").isNotNull() & ~inside, item("started", "ended", F.col("moments"), True)),
    ))
    across = _stretches(found.select(*keys, F.inline(edges)).repartition(*many, *keys), keys)
    return found.where(inside).select(result).union(across.select(result)).where("started is not null")
