"""Column expressions for topic payloads: decoding, parsing, time keys and encoding.

All time handling is independent of the session time zone: payload text is split by a regular
expression, built into a wall-clock ``timestamp_ntz`` and converted between explicit zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_lake.schemas import READING

LANDING_ZONE = "America/Chicago"

# ISO-8601 payload time: date, 'T' or space, time, optional fraction, optional 'Z' or +hh:mm / -hh:mm.
ISO_TIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_c(binary).cast("string"))


def decode_envelope(envelopes: DataFrame, with_key: bool = True) -> DataFrame:
    """Key and value as text, with the record time (the console job's projection)."""
    cols = [utf8_text("value").alias("value"), F.col("timestamp")]
    if with_key:
        cols.insert(0, utf8_text("key").alias("key"))
    return envelopes.select(*cols)


def parse_payload(envelopes: DataFrame, schema=READING, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` against a fixed schema, keeping every row.

    A mistyped field becomes null while the others survive; an unreadable value gives a struct of
    nulls (or a null struct for null and empty values), never a dropped row.
    """
    return envelopes.select(
        *[F.col(k) for k in keep],
        F.from_json(F.col("value").cast("string"), schema, {"mode": "PERMISSIVE"}).alias("data"),
    )


def flatten_payload(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Promote the parsed struct's fields to columns and discard the envelope."""
    return parsed.select(*[F.col(k) for k in keep], "data.*")


def _iso_pieces(iso: Column) -> dict[str, Column]:
    """Wall-clock time and zone of text already known to be ISO-8601 (null otherwise).

    The layout is fixed up to the seconds, so fields are taken by position; only the fraction
    needs a (cheap) pattern, and an offset is recognised by its sign six characters from the end.
    """
    frac = F.regexp_extract(iso, r"\.([0-9]+)", 1)
    secs = F.concat(F.substring(iso, 18, 2), F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"))
    tail = F.substring(iso, -6, 6)
    sign = F.substring(tail, 1, 1)
    offset_minutes = F.substring(tail, 2, 2).cast("int") * 60 + F.substring(tail, 5, 2).cast("int")
    zone = (
        F.when(iso.endswith("Z"), F.lit("UTC"))
        .when(sign.isin("+", "-"), F.when((offset_minutes <= 18 * 60) & (F.substring(tail, 5, 2).cast("int") < 60), tail))
        .when(iso.isNotNull(), F.lit(LANDING_ZONE))
    )
    local = F.try_make_timestamp_ntz(
        F.substring(iso, 1, 4).cast("int"),
        F.substring(iso, 6, 2).cast("int"),
        F.substring(iso, 9, 2).cast("int"),
        F.substring(iso, 12, 2).cast("int"),
        F.substring(iso, 15, 2).cast("int"),
        secs.try_cast("decimal(16,6)"),
    )
    return {"local": F.when(zone.isNotNull(), local), "zone": zone}


def iso_text(text: Column | str) -> Column:
    """The text when it is an ISO-8601 payload time, else null."""
    t = _c(text)
    return F.when(t.rlike(ISO_TIME), t)


def iso_parts(text: Column | str) -> dict[str, Column]:
    """Wall-clock time (``timestamp_ntz``) and zone of an ISO-8601 payload time; null otherwise."""
    return _iso_pieces(iso_text(text))


def with_payload_time(df: DataFrame, text: str, prefix: str = "_pt") -> DataFrame:
    """Add ``<prefix>_local`` (wall-clock time written in ``text``) and ``<prefix>_zone``.

    Each step is its own projection, so the pattern test and the field extraction run once per
    row however many keys are derived from them afterwards.
    """
    staged = df.withColumn(f"{prefix}_iso", iso_text(text))
    pieces = _iso_pieces(F.col(f"{prefix}_iso"))
    return staged.withColumn(f"{prefix}_zone", pieces["zone"]).withColumn(f"{prefix}_local", pieces["local"]).drop(
        f"{prefix}_iso"
    )


def local_to_zone(local: Column, zone: Column, tz: str = LANDING_ZONE) -> Column:
    """Wall-clock time in ``zone`` converted to wall-clock time in ``tz``."""
    return F.convert_timezone(zone, F.lit(tz), local)


def local_to_instant(local: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` as an instant (``timestamp``)."""
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), local)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc_wall)
    return F.timestamp_micros(micros)


def payload_local_time(text: Column | str) -> Column:
    """The wall-clock time written in the payload text (``timestamp_ntz``), null unless ISO-8601."""
    return iso_parts(text)["local"]


def payload_zone_time(text: Column | str, tz: str = LANDING_ZONE) -> Column:
    """The payload instant as wall-clock time in ``tz``; text without an offset is wall-clock in the landing zone."""
    p = iso_parts(text)
    return local_to_zone(p["local"], p["zone"], tz)


def payload_instant(text: Column | str) -> Column:
    """The payload time as an instant (``timestamp``), honouring 'Z' and offsets."""
    p = iso_parts(text)
    return local_to_instant(p["local"], p["zone"])


def partition_date(text: Column | str, basis: str = "literal", tz: str = LANDING_ZONE) -> Column:
    """The ``date`` partition key.

    ``basis="literal"`` is the calendar date written in the text (what the landing jobs store);
    ``basis="zone"`` is the date of the instant in ``tz``.
    """
    if basis == "literal":
        return F.to_date(payload_local_time(text))
    if basis == "zone":
        return F.to_date(payload_zone_time(text, tz))
    raise ValueError(f"unknown date basis {basis!r}")


def partition_hour(text: Column | str, tz: str = LANDING_ZONE) -> Column:
    """The ``hour`` partition key (0-23): the hour of the payload instant in ``tz``."""
    return F.hour(payload_zone_time(text, tz))


def with_partition_keys(readings: DataFrame, tz: str = LANDING_ZONE) -> DataFrame:
    """Add ``date`` (literal) and ``hour`` (in ``tz``) derived from the reading's ``timestamp`` text."""
    timed = with_payload_time(readings, "timestamp")
    keyed = timed.withColumn("date", F.to_date("_pt_local")).withColumn(
        "hour", F.hour(local_to_zone(F.col("_pt_local"), F.col("_pt_zone"), tz))
    )
    return keyed.drop("_pt_local", "_pt_zone")


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as UTC text 'yyyy-MM-ddTHH:mm:ss.ffffffZ', the fraction left out when it is zero.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    us = F.unix_micros(_c(ts))
    day = F.floor(us / F.lit(86_400_000_000)).cast("int")
    tod = us - day.cast("long") * F.lit(86_400_000_000)
    hh = F.lpad((tod / 3_600_000_000).cast("long").cast("string"), 2, "0")
    mi = F.lpad(((tod % 3_600_000_000) / 60_000_000).cast("long").cast("string"), 2, "0")
    ss = F.lpad(((tod % 60_000_000) / 1_000_000).cast("long").cast("string"), 2, "0")
    frac = tod % 1_000_000
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    return F.concat(
        F.date_from_unix_date(day).cast("string"), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, frac_text, F.lit("Z")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialise each reading to a UTF-8 JSON payload in ``value`` (binary)."""
    payload = F.to_json(
        F.struct(
            F.col("device_id").alias("device_id"),
            F.col("battery_level").alias("battery_level"),
            F.col("motion_detected").alias("motion_detected"),
            F.col("timestamp").alias("timestamp"),
        )
    )
    return readings.withColumn("value", F.encode(payload, "UTF-8"))
