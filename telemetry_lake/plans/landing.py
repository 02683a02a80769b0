"""Landing jobs and reports over the topic envelopes.

Each function takes the session and the folder holding the lake's tables and returns one DataFrame.
Jobs that write (landing, archiving, compaction, publishing) write under a new run folder in the
session's shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.functions.payload import encode_readings
from telemetry_lake.operators import landing_audit as audit
from telemetry_lake.operators import validation
from telemetry_lake.operators.episodes import episodes
from telemetry_lake.operators.landing_delay import landing_delays
from telemetry_lake.operators.monitor import end_offsets as end_offsets_op
from telemetry_lake.schemas import ENVELOPE, LANDED, READING
from telemetry_lake.session import read_table, run_folder, table_path
from telemetry_lake.sources.topics import decoded_view, topic_publish, topic_source
from telemetry_lake.streaming import dead_letters, device_state, ingest
from telemetry_lake.streaming.compaction import compact_partitions
from telemetry_lake.streaming.live_compaction import compact_live_table

AVAILABLE_NOW = {"availableNow": True}

# Readings that one task puts in order, about. More of them take more tasks, not more memory.
TASK_READINGS = 250_000

# The deployed landing routes: topic, sink format and query name.
LANDING_ROUTES = [
    ("topic-parq", "parquet", "topic-parq_sink"),
    ("topic-json", "json", "topic-json_sink"),
]


def _envelope_stream(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return topic_source(spark, topic, path=table_path(folder, "envelopes"))


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ENVELOPE).parquet(table_path(folder, "envelopes"))


def land_topic(spark: SparkSession, folder: str, topic: str, fmt: str, name: str, root: str | None = None) -> str:
    """Run one landing job to completion over what the topic holds; return the sink path."""
    root = root or run_folder(spark, name)
    path, checkpoint = f"{root}/{fmt}", f"{root}/checkpoints/{fmt}-checkpoint"
    query = ingest.resumable_ingest(
        ingest.landing_readings(_envelope_stream(spark, folder, topic)), fmt, path, checkpoint, name, AVAILABLE_NOW
    )
    query.awaitTermination()
    return path


def land_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream topic-parq, parse readings, derive date and hour, append Parquet partitioned by both."""
    path = land_topic(spark, folder, "topic-parq", "parquet", "topic-parq_sink")
    return ingest.read_landed(spark, path, "parquet")


def land_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same landing for topic-json, appended as JSON lines partitioned by date and hour."""
    path = land_topic(spark, folder, "topic-json", "json", "topic-json_sink")
    return ingest.read_landed(spark, path, "json")


def land_both(spark: SparkSession, folder: str) -> dict[str, str]:
    """Start both landing queries side by side, wait for them, and return each sink's path by format."""
    root = run_folder(spark, "landing")
    routes = [
        ingest.Route(topic, fmt, f"{root}/{fmt}", f"{root}/checkpoints/{fmt}-checkpoint", name)
        for topic, fmt, name in LANDING_ROUTES
    ]
    queries = ingest.route_topics(spark, routes, lambda t: _envelope_stream(spark, folder, t), AVAILABLE_NOW)
    ingest.await_all(spark, queries)
    return {r.fmt: r.path for r in routes}


def run_both_landing_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Both sinks read back and stacked, tagged with the sink they came from."""
    paths = land_both(spark, folder)
    return ingest.read_landed(spark, paths["parquet"], "parquet").select(
        F.lit("parquet").alias("sink"), "*"
    ).unionByName(ingest.read_landed(spark, paths["json"], "json").select(F.lit("json").alias("sink"), "*"))


def hourly_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and readings with motion per topic, date and hour, counted from the landed tables."""
    paths = land_both(spark, folder)
    landed = (
        ingest.read_landed(spark, paths["parquet"], "parquet")
        .select(F.lit("topic-parq").alias("topic"), "motion_detected", "date", "hour")
        .unionByName(
            ingest.read_landed(spark, paths["json"], "json").select(
                F.lit("topic-json").alias("topic"), "motion_detected", "date", "hour"
            )
        )
    )
    return landed.groupBy("topic", "date", "hour").agg(
        F.count("*").alias("readings"), F.count_if(F.col("motion_detected")).alias("with_motion")
    )


def flat_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """The older job: topic-parq readings appended to one unpartitioned Parquet table."""
    root = run_folder(spark, "flat-parquet")
    q = ingest.flat_parquet_sink(
        ingest.flat_readings(_envelope_stream(spark, folder, "topic-parq")),
        f"{root}/parquet-flat",
        f"{root}/checkpoints/parquet-flat",
        "topic-parq_flat_sink",
        AVAILABLE_NOW,
    )
    q.awaitTermination()
    return ingest.read_flat(spark, f"{root}/parquet-flat")


def raw_json_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The older job: topic-json payloads archived unparsed with the record time."""
    root = run_folder(spark, "raw-archive")
    q = ingest.raw_json_sink(
        _envelope_stream(spark, folder, "topic-json"),
        f"{root}/json-raw",
        f"{root}/checkpoints/json-raw",
        "topic-json_raw_sink",
        AVAILABLE_NOW,
    )
    q.awaitTermination()
    return ingest.read_raw_archive(spark, f"{root}/json-raw")


def console_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    """The console job over test-topic: every row of every micro-batch is printed untruncated and
    kept, so the rows that went through are returned."""
    root = run_folder(spark, "console")
    messages = decoded_view(_envelope_stream(spark, folder, "test-topic"))
    q = ingest.console_sink(messages, "test-topic_console", AVAILABLE_NOW, root)
    q.awaitTermination()
    return spark.read.schema("key string, value string, timestamp timestamp").parquet(f"{root}/view")


def compact_landed_partitions(spark: SparkSession, folder: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Land topic-parq, then rewrite each date and hour partition into few large files; return the
    compacted table read back (same rows, same partitions)."""
    root = run_folder(spark, "compaction")
    path = land_topic(spark, folder, "topic-parq", "parquet", "topic-parq_sink", root)
    dest = f"{root}/parquet-compacted"
    compact_partitions(ingest.read_landed(spark, path, "parquet"), dest, rows_per_file=rows_per_file)
    return ingest.read_landed(spark, dest, "parquet")


def compaction_with_log_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Land half of topic-parq, compact the live table in place, land the rest on the same checkpoint, and read the table back.

    The topic is copied to a folder of its own in two steps, as records that arrive before and after the compaction.
    """
    root = run_folder(spark, "live-compaction")
    topic, path, checkpoint = f"{root}/topic", f"{root}/parquet", f"{root}/checkpoints/parquet-checkpoint"
    envelopes = _envelopes(spark, folder).where(F.col("topic") == "topic-parq")
    for half in (0, 1):
        arrived = envelopes.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == half)
        arrived.repartition(4).write.mode("append").parquet(topic)
        source = ingest.landing_readings(topic_source(spark, "topic-parq", path=topic))
        ingest.resumable_ingest(source, "parquet", path, checkpoint, "topic-parq_sink", AVAILABLE_NOW).awaitTermination()
        if half == 0:
            compact_live_table(spark, path, checkpoint, LANDED)
    return ingest.read_landed(spark, path, "parquet")


def reading_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope's payload time text with its literal date, zone date and Chicago hour."""
    return validation.reading_partition_keys(_envelopes(spark, folder))


def payload_defect_report(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Per topic, how many envelopes show each defect and how many are clean.

    Unreadable envelopes are also written, with topic, partition and offset, to a quarantine table.
    """
    envelopes = _envelopes(spark, folder)
    dest = quarantine_path or f"{run_folder(spark, 'quarantine')}/unreadable"
    validation.quarantine(envelopes).write.mode("append").parquet(dest)
    return validation.defect_counts(envelopes)


def _landed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return _envelopes(spark, folder).where(F.col("topic").isin([topic for topic, _, _ in LANDING_ROUTES]))


def curated_readings_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every valid reading of both landed topics once to ``<root>/readings``, and all other envelopes with their defects
    to ``<root>/quarantine``; return the readings."""
    root = root or run_folder(spark, "curated")
    checked = validation.checked_readings(_landed_envelopes(spark, folder))
    validation.rejected_envelopes(checked).write.parquet(f"{root}/quarantine")
    readings = validation.curated_readings(checked)
    readings.write.parquet(f"{root}/readings")
    return spark.read.schema(readings.schema).parquet(f"{root}/readings")


def motion_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each device began to see motion, when it last did, and when it was clear again, from the valid readings of both topics."""
    envelopes = _landed_envelopes(spark, folder)
    readings = validation.curated_readings(validation.checked_readings(envelopes))
    parts = -(-envelopes.count() // TASK_READINGS)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return episodes(readings, ["device_id"], "motion_detected", parts=parts if parts > usual else None)


def device_state_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep each device's current state from both landed topics, read as streams, and return the state after all readings.

    With the ``root`` of an earlier run, the query goes on from the state kept there.
    """
    root = root or run_folder(spark, "device-state")
    parquet, json = (_envelope_stream(spark, folder, topic) for topic, _, _ in LANDING_ROUTES)
    device_state.keep_device_state(parquet.unionByName(json), root, trigger=AVAILABLE_NOW).awaitTermination()
    return device_state.read_device_state(spark, root)


def landing_audit_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count, per landing query and topic partition, the records taken once, repeatedly or never.

    Missed envelopes are written unchanged to ``<root>/query=<name>``, where a topic source can read them again.
    """
    root = root or f"{run_folder(spark, 'audit')}/replay"
    followed, records = audit.audited_records(_envelopes(spark, folder), read_table(spark, folder, "progress"))
    missed = records.where("fate = 'missed'").select("query", *ENVELOPE.names)
    missed.write.partitionBy("query").parquet(root)
    return audit.landing_audit(followed, records)


def landing_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """How fresh the lake is: how long records of each landing query, topic and hour waited until a batch had landed them."""
    return landing_delays(_envelopes(spark, folder), read_table(spark, folder, "progress"))


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and types the payloads of each topic really hold, so that those the reading schema drops are noticed."""
    return validation.payload_fields(_envelopes(spark, folder))


def dead_letter_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every record of both landed topics once, to a topic of clean readings or one of rejected records; return both.

    With the ``root`` of an earlier run, only records that came since are published.
    """
    root = root or run_folder(spark, "dead-letters")
    parquet, json = (_envelope_stream(spark, folder, topic) for topic, _, _ in LANDING_ROUTES)
    ingest.await_all(spark, dead_letters.split_records(parquet.unionByName(json), root, trigger=AVAILABLE_NOW))
    return dead_letters.read_split(spark, root)


def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and landing date, readings arriving over an hour late or stamped over an hour ahead."""
    return validation.late_readings(_envelopes(spark, folder))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: first offset, next offset to be written, and records held."""
    return end_offsets_op(read_table(spark, folder, "envelopes"))


def publish_readings(spark: SparkSession, folder: str, topic: str = "replay") -> DataFrame:
    """Encode complete topic-parq readings as JSON payloads, publish them with a null key, and
    return each published value with the reading parsed back from it."""
    readings = ingest.flat_readings(_envelopes(spark, folder).where(F.col("topic") == "topic-parq")).dropna(
        how="any"
    )
    path = f"{run_folder(spark, 'publish')}/topics/{topic}"
    topic_publish(encode_readings(readings).select("value"), topic, path=path)
    published = spark.read.schema(ENVELOPE).parquet(path).where(F.col("topic") == topic)
    text = F.col("value").cast("string")
    return published.select(text.alias("value"), F.from_json(text, READING).alias("r")).select("value", "r.*")


# Reference SQL (DuckDB) for the queries above whose result SQL states exactly. Tables are views
# under their own names.

END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset, count(*) AS records
FROM envelopes
GROUP BY topic, "partition"
"""

# Payload fields as the fixed reading schema takes them, and the landing partition keys.
_READINGS_SQL = """
WITH decoded AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, TRY(decode(value)) AS txt
  FROM envelopes
), objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS readable FROM decoded
), fields AS (
  SELECT topic, "partition", "offset", record_ts, readable,
         CASE WHEN readable THEN CASE WHEN json_type(txt, '$.motion_detected') = 'BOOLEAN'
              THEN CAST(json_extract(txt, '$.motion_detected') AS BOOLEAN) END END AS motion_detected,
         CASE WHEN readable THEN CASE WHEN json_type(txt, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(txt, '$.timestamp') END END AS ts_text
  FROM objects
), parts AS (
  SELECT *, regexp_extract(ts_text,
    '^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
    ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS p
  FROM fields
), local AS (
  SELECT *, TRY_CAST(p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s
                     || '.' || rpad(substr(coalesce(nullif(p.f, ''), '.0'), 2, 6), 6, '0') AS TIMESTAMP) AS local_ts,
            p.z AS zone
  FROM parts WHERE TRUE
), instants AS (
  SELECT *, CASE
      WHEN local_ts IS NULL THEN NULL
      WHEN zone = 'Z' THEN timezone('UTC', local_ts)
      WHEN zone = '' THEN timezone('America/Chicago', local_ts)
      ELSE timezone('UTC', local_ts - to_minutes(
             (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(zone, 2, 2) AS INTEGER) * 60 + CAST(substr(zone, 5, 2) AS INTEGER))))
    END AS instant
  FROM local
)
SELECT topic, "partition", "offset", record_ts, readable, motion_detected, ts_text, instant,
       CAST(CASE WHEN instant IS NOT NULL THEN local_ts END AS DATE) AS date_literal,
       CAST(timezone('America/Chicago', instant) AS DATE) AS date_zone,
       CAST(hour(timezone('America/Chicago', instant)) AS INTEGER) AS hour
FROM instants
"""

HOURLY_LANDING_COUNTS_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT topic, date_literal AS date, hour, count(*) AS readings, count(*) FILTER (WHERE motion_detected) AS with_motion
FROM r WHERE topic IN ('topic-parq', 'topic-json')
GROUP BY ALL
"""

READING_PARTITION_KEYS_TIME_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT topic, "partition", "offset", date_literal, date_zone, hour FROM r
"""

LATE_READING_REPORT_SQL = f"""
WITH r AS ({_READINGS_SQL})
SELECT topic, date_literal AS date, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(record_ts) - epoch_us(instant) > 3600000000) AS late,
       count(*) FILTER (WHERE epoch_us(record_ts) - epoch_us(instant) < -3600000000) AS ahead
FROM r WHERE instant IS NOT NULL
GROUP BY ALL
"""
