"""Labelled metric series: label handling, dashboard grid reads, sums, label values, time ranges.

A series is a metric with its whole label map. Maps cannot be grouped on, so a series is keyed by
its label entries sorted by name (``array<struct<key, value>>``), which Spark groups and sorts.
An absent label reads as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000


def entries(labels: Column | str = "labels") -> Column:
    """The series key: label entries sorted by name."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_sort(F.map_entries(col))


def series_text(labels: Column | str = "labels") -> Column:
    """Labels sorted by name as ``name=value`` joined by ','."""
    return F.array_join(F.transform(entries(labels), lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def label(name: str, labels: Column | str = "labels") -> Column:
    """A label's value, '' when absent."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.coalesce(F.try_element_at(col, F.lit(name)), F.lit(""))


def legend_format(template: str, labels: Column | str = "labels") -> Column:
    """Name a series by substituting ``{{label}}`` placeholders in ``template``."""
    import re

    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(label(m.group(1), labels))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def select_series(samples: DataFrame, metric: str, equals: dict | None = None, matches: dict | None = None) -> DataFrame:
    """Keep one metric by exact and regular-expression label matchers (a regex matches the whole value)."""
    cond = F.col("metric") == metric
    for k, v in (equals or {}).items():
        cond = cond & (label(k) == v)
    for k, pattern in (matches or {}).items():
        cond = cond & label(k).rlike(f"^(?:{pattern})$")
    return samples.where(cond)


def time_range(samples: DataFrame, end=None, span_s: int = 15 * 60) -> DataFrame:
    """Samples with ``end - span < ts <= end``; ``end`` defaults to the newest sample time, never the clock."""
    if end is None:
        end = samples.agg(F.max("ts")).first()[0]
    if end is None:
        return samples.limit(0)
    end_col = F.lit(end).cast("timestamp")
    return samples.where((F.col("ts") <= end_col) & (F.col("ts") > F.timestamp_add("SECOND", F.lit(-span_s), end_col)))


def merge_series(*samples: DataFrame) -> DataFrame:
    """Stack series from several sources, keeping duplicates and tolerating different columns."""
    out = samples[0]
    for s in samples[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- target labels


def target_index(targets: DataFrame) -> DataFrame:
    """One target per instance (the smallest job name), with the labels it contributes."""
    best = targets.groupBy("instance").agg(F.min_by(F.struct("job", "labels"), "job").alias("t"))
    static = F.map_filter(F.col("t.labels"), lambda k, v: k != "job")
    return best.select(
        F.col("instance").alias("_target_instance"),
        F.map_concat(F.create_map(F.lit("job"), F.col("t.job")), static).alias("_target_labels"),
    )


def attach_target_labels(samples: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the scrape target's ``job`` and static labels to each sample, only for label names the
    sample lacks. The sample's ``instance`` label (absent = '') picks the target."""
    index = target_index(targets)
    joined = samples.join(index, label("instance") == F.col("_target_instance"), "left")
    extra = F.map_filter(
        F.coalesce(F.col("_target_labels"), F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(F.map_keys(F.col("labels")), k),
    )
    return joined.withColumn("labels", F.map_concat(F.col("labels"), extra)).drop("_target_instance", "_target_labels")


def attach_scrape_labels(scraped: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the scraped ``instance``, and its target's ``job`` and static labels, to labels that lack them."""
    joined = scraped.join(target_index(targets), F.col("instance") == F.col("_target_instance"), "left")
    of_target = F.coalesce(F.col("_target_labels"), F.create_map().cast("map<string,string>"))
    of_target = F.map_filter(of_target, lambda k, v: k != "instance")
    extra = F.map_filter(
        F.map_concat(F.create_map(F.lit("instance"), F.col("instance")), of_target),
        lambda k, v: ~F.array_contains(F.map_keys(F.col("labels")), k),
    )
    return joined.withColumn("labels", F.map_concat("labels", extra)).drop("_target_instance", "_target_labels")


# ---------------------------------------------------------------- grid reads


def dedupe_samples(samples: DataFrame, tie: str = "max") -> DataFrame:
    """Drop NaN values and keep one sample per series and time (the greater, or smaller, value)."""
    pick = F.max if tie == "max" else F.min
    keyed = samples.where(~F.isnan("value")).withColumn("_e", entries("labels"))
    return keyed.groupBy("metric", "_e", "ts").agg(pick("value").alias("value")).withColumn(
        "labels", F.map_from_entries("_e")
    )


def sample_gauges(samples: DataFrame, step_s: int = 10, lookback_s: int = 300, tie: str = "max") -> DataFrame:
    """Read every series on grid instants ``g`` (multiples of ``step_s`` since the epoch).

    At ``g`` a series holds the value of its latest sample with ``ts <= g`` and ``g - ts <
    lookback``. Each sample is valid until the next one, which ``lead`` finds inside the sample's
    lookback-sized time bucket or as the first sample of the next bucket, so window partitions stay
    bounded by time rather than by the size of a series.
    """
    step, look = step_s * US, lookback_s * US
    d = dedupe_samples(samples, tie).withColumn("_t", F.unix_micros("ts"))
    d = d.withColumn("_b", F.floor(F.col("_t") / F.lit(look)))
    firsts = d.groupBy("metric", "_e", "_b").agg(F.min("_t").alias("_next_bucket_first"))
    firsts = firsts.withColumn("_b", F.col("_b") - 1)
    w = Window.partitionBy("metric", "_e", "_b").orderBy("_t")
    nxt = F.coalesce(F.lead("_t").over(w), F.col("_next_bucket_first"))
    valid = d.join(firsts, ["metric", "_e", "_b"], "left").withColumn(
        "_until", F.least(F.coalesce(nxt, F.col("_t") + F.lit(look)), F.col("_t") + F.lit(look))
    )
    first_g = F.ceil(F.col("_t") / F.lit(step)) * F.lit(step)
    last_g = F.floor((F.col("_until") - 1) / F.lit(step)) * F.lit(step)
    grid = valid.where(first_g <= last_g).withColumn("_g", F.explode(F.sequence(first_g, last_g, F.lit(step))))
    return grid.select("metric", "labels", "_e", F.timestamp_micros("_g").alias("ts"), "value")


def sum_by(grid: DataFrame, labels: list[str]) -> DataFrame:
    """Sum series values at each instant by the given labels (absent = ''), counting the series."""
    keyed = grid.select("ts", "value", *[label(k).alias(k) for k in labels])
    return keyed.groupBy("ts", *labels).agg(F.sum("value").alias("value"), F.count("*").alias("series"))


def label_values(samples: DataFrame, names: list[str]) -> DataFrame:
    """Distinct present, non-empty values of each label name."""
    pairs = samples.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("label"), F.try_element_at("labels", F.lit(n)).alias("value")) for n in names])).alias("p")
    ).select("p.label", "p.value")
    return pairs.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


# ---------------------------------------------------------------- counters


def window_rates(df: DataFrame, series: list[str], window_s: int = 300, ts: str = "ts", value: str = "value") -> DataFrame:
    """Per series and aligned window: per-second increase over consecutive in-window pairs.

    A fall is a reset (the new value is the increase); there is no extrapolation to window edges.
    Windows with fewer than two samples of a series give no row. Duplicate ``(series, ts)`` rows
    must already be merged.
    """
    width = window_s * US
    t = df.withColumn("_t", F.unix_micros(ts)).withColumn("_w", F.floor(F.col("_t") / F.lit(width)))
    w = Window.partitionBy(*series, "_w").orderBy("_t")
    prev_v, prev_t = F.lag(value).over(w), F.lag("_t").over(w)
    pairs = t.select(
        *series,
        "_w",
        F.when(F.col(value) < prev_v, F.col(value)).otherwise(F.col(value) - prev_v).alias("_inc"),
        ((F.col("_t") - prev_t) / F.lit(float(US))).alias("_el"),
    )
    agg = pairs.groupBy(*series, "_w").agg(
        F.sum("_inc").alias("_inc"), F.sum("_el").alias("_el"), F.count("*").alias("_n")
    )
    return agg.where(F.col("_n") >= 2).select(
        *series,
        F.timestamp_micros(F.col("_w") * F.lit(width)).alias("window_start"),
        (F.col("_inc") / F.col("_el")).alias("rate"),
    )


def series_window_rates(samples: DataFrame, metric: str, window_s: int = 300) -> DataFrame:
    """Window rates of every series of one counter metric (NaN skipped, repeated times merged, greater kept)."""
    d = dedupe_samples(samples.where(F.col("metric") == metric), "max")
    return window_rates(d.select("metric", "_e", "ts", "value"), ["metric", "_e"], window_s).withColumn(
        "labels", F.map_from_entries("_e")
    )


def counter_rate(samples: DataFrame, metric: str, window_s: int = 300, by: list[str] = ("topic",)) -> DataFrame:
    """Per-second increase of a counter per window, summed over series by labels."""
    rates = series_window_rates(samples, metric, window_s)
    keyed = rates.select("window_start", "rate", *[label(k).alias(k) for k in by])
    return keyed.groupBy("window_start", *by).agg(F.sum("rate").alias("rate"), F.count("*").alias("series"))


def le_order(le: Column) -> Column:
    """Numeric order of a histogram bound; '+Inf' is the largest."""
    return F.when(le == "+Inf", F.lit(float("inf"))).otherwise(le.try_cast("double"))


def bucket_rates(samples: DataFrame, base: str, window_s: int = 300) -> DataFrame:
    """Per window and ``le``: the summed rate of the cumulative bucket series."""
    rates = series_window_rates(samples, f"{base}_bucket", window_s)
    return rates.groupBy("window_start", label("le").alias("le")).agg(F.sum("rate").alias("cumulative"))


def histogram_heatmap(samples: DataFrame, base: str, window_s: int = 300) -> DataFrame:
    """Rate per bucket range: each cumulative bucket minus the next smaller one present."""
    cum = bucket_rates(samples, base, window_s).withColumn("_le", le_order(F.col("le"))).where(F.col("_le").isNotNull())
    w = Window.partitionBy("window_start").orderBy("_le")
    return cum.select(
        "window_start",
        "le",
        "cumulative",
        (F.col("cumulative") - F.coalesce(F.lag("cumulative").over(w), F.lit(0.0))).alias("rate"),
    )


def histogram_quantile(samples: DataFrame, base: str, qs=(0.5, 0.9, 0.99), window_s: int = 300) -> DataFrame:
    """Quantiles per window by linear interpolation inside the bucket holding the rank.

    Cumulative rates are made non-decreasing first; a rank in '+Inf' gives the greatest finite
    bound; the value is null when the total is 0 or there is no '+Inf' bucket.
    """
    cum = bucket_rates(samples, base, window_s).withColumn("_le", le_order(F.col("le"))).where(F.col("_le").isNotNull())
    w = Window.partitionBy("window_start").orderBy("_le")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    b = cum.select(
        "window_start",
        "_le",
        F.max("cumulative").over(run).alias("cum"),
    ).select(
        "window_start",
        "_le",
        "cum",
        F.coalesce(F.lag("cum").over(w), F.lit(0.0)).alias("cum_below"),
        F.coalesce(F.lag("_le").over(w), F.lit(0.0)).alias("lower"),
    )
    totals = b.groupBy("window_start").agg(
        F.max(F.when(F.isnan("_le") | (F.col("_le") == float("inf")), F.col("cum"))).alias("total"),
        F.max(F.when(F.col("_le") != float("inf"), F.col("_le"))).alias("top_finite"),
    )
    per_q = totals.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    ranked = per_q.withColumn("rank", F.col("q") * F.col("total"))
    hits = (
        b.join(ranked.select("window_start", "q", "rank"), "window_start")
        .where(F.col("cum") >= F.col("rank"))
        .groupBy("window_start", "q")
        .agg(F.min_by(F.struct("_le", "cum", "cum_below", "lower"), "_le").alias("h"))
    )
    interp = F.col("lower_") + (F.col("upper_") - F.col("lower_")) * (F.col("rank") - F.col("below_")) / (
        F.col("cum_") - F.col("below_")
    )
    out = ranked.join(hits, ["window_start", "q"], "left").select(
        "window_start",
        "q",
        "rank",
        "total",
        "top_finite",
        F.col("h._le").alias("upper_"),
        F.col("h.cum").alias("cum_"),
        F.col("h.cum_below").alias("below_"),
        F.col("h.lower").alias("lower_"),
    )
    value = (
        F.when(F.col("total").isNull() | (F.col("total") == 0), F.lit(None).cast("double"))
        .when(F.col("upper_") == float("inf"), F.col("top_finite"))
        .otherwise(interp)
    )
    return out.select("window_start", "q", value.alias("value"))


def summary_mean(samples: DataFrame, base: str, window_s: int = 300, by: list[str] = ("topic",)) -> DataFrame:
    """Rate of ``<base>_sum`` over rate of ``<base>_count`` per window and labels."""
    def summed(metric: str, name: str) -> DataFrame:
        r = series_window_rates(samples, metric, window_s)
        return r.groupBy("window_start", *[label(k).alias(k) for k in by]).agg(F.sum("rate").alias(name))

    counts = summed(f"{base}_count", "_count_rate")
    sums = summed(f"{base}_sum", "_sum_rate")
    joined = counts.join(sums, ["window_start", *by], "left")
    return joined.select(
        "window_start",
        *by,
        F.when(F.col("_count_rate") != 0, F.col("_sum_rate") / F.col("_count_rate")).alias("mean_delay"),
    )
