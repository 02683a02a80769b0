"""Topic sources and sinks.

A topic is read with Spark's Kafka source when a bootstrap address is given, or, with ``path``, as
a file stream of envelope records that has the Kafka source's schema. File sinks append through
Spark's file sink, whose commit log gives exactly-once output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.functions.payload import utf8_text
from telemetry_lake.schemas import ENVELOPE
from telemetry_lake.session import _fs
from telemetry_lake.streaming.publish import next_offsets, numbered, publish_stream


def kafka_source_options(
    topic: str,
    bootstrap: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return opts


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder as is, a single file as a one-element glob."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def topic_source(
    spark: SparkSession,
    topic: str,
    bootstrap: str | None = None,
    path: str | None = None,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Envelopes of one topic, as a stream (default) or a batch.

    With ``bootstrap`` this subscribes through the Kafka source and passes client options through;
    with ``path`` it reads envelope files (Parquet) of the same schema, keeping the topic's records.
    The file form has no "latest" offset: it reads from the start.
    """
    if bootstrap:
        reader = spark.readStream if streaming else spark.read
        opts = kafka_source_options(topic, bootstrap, group_id, starting_offsets, options)
        if not streaming:
            opts.pop("startingOffsets", None)
        return reader.format("kafka").options(**opts).load()
    if not path:
        raise ValueError("topic_source needs a bootstrap address or an envelope path")
    if streaming:
        reader = spark.readStream.schema(ENVELOPE).options(**{k: str(v) for k, v in (options or {}).items()})
        df = reader.parquet(stream_path(spark, path))
    else:
        df = spark.read.schema(ENVELOPE).parquet(path)
    return df.where(F.col("topic") == topic)


def publish_options(
    topic: str,
    bootstrap: str,
    acks: str = "all",
    idempotence: bool = True,
    compression: str = "zstd",
    options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Producer options for the Kafka sink; idempotence forces ``acks=all``."""
    if idempotence:
        acks = "all"
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.enable.idempotence": "true" if idempotence else "false",
        "kafka.compression.type": compression,
    }
    for k, v in (options or {}).items():
        opts[k if k.startswith("kafka.") or k in ("topic",) else f"kafka.{k}"] = str(v)
    return opts


def as_records(payloads: DataFrame, topic: str) -> DataFrame:
    """Rows to publish: a null key, the binary ``value`` and the topic."""
    return payloads.select(F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic"))


def topic_publish(
    df: DataFrame,
    topic: str,
    bootstrap: str | None = None,
    path: str | None = None,
    acks: str = "all",
    idempotence: bool = True,
    compression: str = "zstd",
    options: Mapping[str, str] | None = None,
    checkpoint: str | None = None,
):
    """Publish rows with a ``value`` column to a topic with a null key.

    Returns the ``StreamingQuery`` for a streaming input, else ``None`` once the batch is written.
    Without a bootstrap address the records are appended as envelope files under ``path``, with
    the write time as record time. Each task of a batch writes to the topic partition of its number,
    whose offsets go on from those already there. A micro-batch that is repeated after a failure keeps its offsets.
    """
    records = as_records(df, topic)
    if bootstrap:
        opts = publish_options(topic, bootstrap, acks, idempotence, compression, options)
        if df.isStreaming:
            return (
                records.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
            )
        records.write.format("kafka").options(**opts).save()
        return None
    if not path:
        raise ValueError("topic_publish needs a bootstrap address or an envelope path")
    files = records.select(
        "key",
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    if df.isStreaming:
        return publish_stream(files, topic, path, checkpoint, compression)
    files = numbered(files, next_offsets(df.sparkSession, path, topic))
    files.write.mode("append").option("compression", "zstd").parquet(path)
    return None


def object_store_target(bucket: str, prefix: str, endpoint: str, path_style: bool = True) -> tuple[str, dict[str, str]]:
    """An ``s3a://`` path and the per-bucket Hadoop settings that point a file sink or source at it.

    Credentials are read from the environment by the credentials provider, never from code.
    """
    base = f"fs.s3a.bucket.{bucket}"
    conf = {
        f"{base}.endpoint": endpoint,
        f"{base}.path.style.access": "true" if path_style else "false",
        f"{base}.aws.credentials.provider": "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider",
        f"{base}.connection.ssl.enabled": "true" if endpoint.startswith("https") else "false",
    }
    return f"s3a://{bucket}/{prefix.strip('/')}", conf


def apply_hadoop_conf(spark: SparkSession, conf: Mapping[str, str]) -> None:
    """Set Hadoop file-system settings on the running session."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in conf.items():
        hconf.set(k, v)


def decoded_view(envelopes: DataFrame) -> DataFrame:
    """The console job's rows: key and value as text with the record time."""
    return envelopes.select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), F.col("timestamp")
    )
