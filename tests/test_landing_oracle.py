"""Landing jobs and payload reports against reference SQL over the same tables."""

from conftest import assert_same, duck

from telemetry_lake.plans import landing


def test_hourly_landing_counts(spark, medium):
    assert_same(landing.hourly_landing_counts(spark, medium), duck(medium), landing.HOURLY_LANDING_COUNTS_SQL)


def test_reading_partition_keys(spark, medium):
    got = landing.reading_partition_keys(spark, medium)
    assert_same(
        got, duck(medium), landing.READING_PARTITION_KEYS_TIME_SQL,
        ["topic", "partition", "offset", "date_literal", "date_zone", "hour"],
    )


def test_late_reading_report(spark, medium):
    assert_same(landing.late_reading_report(spark, medium), duck(medium), landing.LATE_READING_REPORT_SQL)


def test_end_offsets(spark, medium):
    assert_same(landing.end_offsets(spark, medium), duck(medium), landing.END_OFFSETS_SQL)
