"""The metrics text exposition format: scanning archived scrape bodies and rendering samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
# Possessive loops: a label value of any length is matched without recursion.
QUOTED = r"[^\"\\]*+(?:\\.[^\"\\]*+)*+"
LABEL = rf"[a-zA-Z_][a-zA-Z0-9_]*+=\"{QUOTED}\""
LABELS = rf"\{{\s*+(?:{LABEL}\s*+(?:,\s*+{LABEL}\s*+)*+,?+\s*+)?+\}}"
VALUE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]Inf"
SAMPLE_LINE = rf"^({NAME})({LABELS})?[ \t]+({VALUE})(?:[ \t]+(-?[0-9]{{1,15}}))?[ \t]*$"
LABEL_PAIR = rf"([a-zA-Z_][a-zA-Z0-9_]*+)=\"({QUOTED})\""


def _unescape(text: Column) -> Column:
    held = F.regexp_replace(text, r"\\\\", "\u0000")
    held = F.regexp_replace(held, r"\\\"", '"')
    held = F.regexp_replace(held, r"\\n", "\n")
    return F.regexp_replace(held, "\u0000", r"\\")


def _value(text: Column) -> Column:
    return (
        F.when(text == "NaN", F.lit(float("nan")))
        .when(text == "+Inf", F.lit(float("inf")))
        .when(text == "-Inf", F.lit(float("-inf")))
        .otherwise(text.try_cast("double"))
    )


def metrics_text_scan(scrapes: DataFrame) -> DataFrame:
    """One sample per sample line of each archived body: ``instance, metric, labels, ts, value``.

    Lines split at LF with a trailing CR dropped; blank, '#' and malformed lines are skipped. The
    line's own millisecond timestamp wins over the scrape time. Of labels with one name, the first counts.
    """
    lines = scrapes.select(
        "instance", F.col("ts").alias("scrape_ts"), F.explode(F.split("body", "\n")).alias("line")
    ).select("instance", "scrape_ts", F.regexp_replace("line", "\r$", "").alias("line"))
    samples = lines.where(F.col("line").rlike(SAMPLE_LINE))
    block = F.regexp_extract("line", SAMPLE_LINE, 2)
    names = F.regexp_extract_all(block, F.lit(LABEL_PAIR), 1)
    values = F.transform(F.regexp_extract_all(block, F.lit(LABEL_PAIR), 2), _unescape)
    pairs = F.zip_with(
        F.transform(names, lambda n, i: F.struct(n.alias("k"), (i + 1).alias("at"))),
        values,
        lambda n, v: F.struct(n["k"].alias("k"), n["at"].alias("at"), v.alias("v")),
    )
    line_ms = F.regexp_extract("line", SAMPLE_LINE, 4)
    return samples.select(
        "instance",
        F.regexp_extract("line", SAMPLE_LINE, 1).alias("metric"),
        F.map_from_entries(F.transform(F.filter(pairs, lambda p: F.array_position(names, p["k"]) == p["at"]), lambda p: F.struct(p["k"], p["v"]))).alias("labels"),
        F.when(line_ms != "", F.timestamp_millis(line_ms.cast("long"))).otherwise(F.col("scrape_ts")).alias("ts"),
        _value(F.regexp_extract("line", SAMPLE_LINE, 3)).alias("value"),
    )


def _escape(text: Column) -> Column:
    out = F.regexp_replace(text, r"\\", r"\\\\")
    out = F.regexp_replace(out, '"', r'\\"')
    return F.regexp_replace(out, "\n", r"\\n")


def value_text(value: Column) -> Column:
    """NaN, +Inf, -Inf, or a decimal that reads back as exactly the same double."""
    return (
        F.when(F.isnan(value), F.lit("NaN"))
        .when(value == float("inf"), F.lit("+Inf"))
        .when(value == float("-inf"), F.lit("-Inf"))
        .otherwise(value.cast("string"))
    )


def metrics_text_export(samples: DataFrame) -> DataFrame:
    """The latest value of every series as one exposition line (newest ts; among ties the greatest
    value, NaN lowest)."""
    keyed = samples.withColumn("_e", F.array_sort(F.map_entries("labels")))
    latest = keyed.groupBy("metric", "_e").agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"),
                F.when(F.isnan("value"), 0).otherwise(1).alias("not_nan"),
                F.col("value").alias("value"),
            )
        ).alias("m")
    )
    pairs = F.transform("_e", lambda e: F.concat(e["key"], F.lit('="'), _escape(e["value"]), F.lit('"')))
    labels_text = F.when(F.size("_e") == 0, F.lit("")).otherwise(F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")))
    out = latest.select(
        "metric",
        labels_text.alias("labels_text"),
        F.col("m.ts").alias("ts"),
        F.col("m.value").alias("value"),
    )
    return out.withColumn("line", F.concat("metric", "labels_text", F.lit(" "), value_text(F.col("value"))))
