"""Fixed schemas of the lake's records and tables.

Payloads are parsed against a fixed schema with no inference, so a mistyped field becomes null
instead of widening a column.
"""

from pyspark.sql import types as T

# The record shape a topic source delivers.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One device reading; the payload time stays text.
READING = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("battery_level", T.IntegerType()),
        T.StructField("motion_detected", T.BooleanType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A reading as landed, with its directory partitions.
LANDED = T.StructType(
    READING.fields
    + [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# The unparsed archive of the older JSON job.
RAW_ARCHIVE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The producers' send log.
SEND_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("impl", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("delay_us", T.LongType()),
    ]
)

# Column order of a producer run log (header text of its CSV files).
RUN_LOG_COLUMNS = ["elapsed_seconds", "rate", "msg_count", "error_count", "dropped_count", "avg_delay"]

LANDED_DDL = (
    "device_id string, battery_level int, motion_detected boolean, timestamp string, date date, hour int"
)
