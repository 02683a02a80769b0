"""Per-series summaries: reductions, variability ranking, pie shares and outlier ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.operators.metrics import dedupe_samples, series_text
from telemetry_lake.session import shared_root


def series_values(samples: DataFrame, metric: str) -> DataFrame:
    """One metric's samples, NaN skipped, one value per series and time (the greater)."""
    return dedupe_samples(samples.where(F.col("metric") == metric), "max").withColumn("series", series_text("labels"))


def reduce_series(samples: DataFrame, metric: str) -> DataFrame:
    """One row per series: n, min, max, avg, current (value at the newest time) and total."""
    v = series_values(samples, metric)
    return v.groupBy("_e").agg(
        F.first("series").alias("series"),
        F.count("*").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("avg"),
        F.max_by("value", "ts").alias("current"),
        F.sum("value").alias("total"),
    ).drop("_e")


def global_rank(df: DataFrame, value: str, tie: str, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... by ``value`` (not negative, greatest first, null last), ties by ``tie``.

    Rows are numbered within slices of similar value, after the counts of the slices above. A slice is an eighth of
    a power of two, so there are some 16,000 at most, however many rows there are. The rows are checkpointed first:
    a value computed anew could differ in its last digit and change slices.
    """
    shared_root(df.sparkSession)
    rows = df.withColumn("_slice", F.rint(F.log2(value) * 8)).checkpoint()
    above = Window.orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("_slice").count().select(
        F.col("_slice").alias("_of"), F.coalesce(F.sum("count").over(above), F.lit(0)).alias("_above")
    )
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(F.col(value).desc(), tie))
    ranked = rows.withColumn("_within", within).join(slices, F.col("_slice").eqNullSafe(F.col("_of")))
    return ranked.select(*df.columns, (F.col("_above") + F.col("_within")).cast("int").alias(name))


def rank_series(samples: DataFrame, metric: str) -> DataFrame:
    """Series ordered by population standard deviation, most variable first (ties by series)."""
    v = series_values(samples, metric)
    stats = v.groupBy("_e").agg(
        F.first("series").alias("series"), F.count("*").alias("n"), F.stddev_pop("value").alias("stddev")
    ).drop("_e")
    return global_rank(stats, "stddev", "series")


def share_of_total(samples: DataFrame, metric: str, threshold: float = 0.0, other_label: str = "Other") -> DataFrame:
    """Each series' current value as a percentage of the total; at least two shares at or under
    ``threshold`` (a fraction of the total) merge into one ``other_label`` row."""
    current = reduce_series(samples, metric).select(F.col("series").alias("label"), F.col("current").alias("value"))
    total = F.nullif(current.agg(F.sum("value")).scalar(), F.lit(0.0))
    rated = current.withColumn("total", total)
    small = F.coalesce(F.col("value") / F.col("total") <= threshold, F.lit(False))
    slices = rated.groupBy(small.alias("small"), F.when(~small, F.col("label")).alias("own"), "total").agg(
        F.sum("value").alias("value"), F.count("*").alias("n"), F.first("label").alias("label")
    )
    label = F.when(F.col("small") & (F.col("n") > 1), other_label).otherwise(F.col("label"))
    return slices.select(label.alias("label"), "value", (F.col("value") * 100.0 / F.col("total")).alias("percent"))


def outlier_series(samples: DataFrame, metric: str) -> DataFrame:
    """Series ordered by how far their typical level lies from the other series.

    Each series is summarised by its median value; its score is the distance from the median of
    all series' medians in units of their median absolute deviation (a robust z-score), so one
    wild series cannot hide itself by inflating the spread.
    """
    v = series_values(samples, metric)
    per = v.groupBy("_e").agg(
        F.first("series").alias("series"),
        F.count("*").alias("n"),
        F.percentile_approx("value", 0.5, 10_000).alias("level"),
        F.stddev_pop("value").alias("stddev"),
    ).drop("_e")
    shared_root(samples.sparkSession)
    per = per.checkpoint()
    centre = per.agg(F.percentile_approx("level", 0.5, 10_000)).scalar()
    far = per.withColumn("distance", F.abs(F.col("level") - centre))
    spread = far.agg(F.percentile_approx("distance", 0.5, 10_000)).scalar()
    score = F.col("distance") / F.coalesce(F.nullif(spread, F.lit(0.0)), F.lit(1.0))
    return global_rank(far.withColumn("score", score).drop("distance"), "score", "series")
