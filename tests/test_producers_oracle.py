"""Aligned producer statistics, batch and streaming, against reference SQL."""

from conftest import assert_same, duck

from telemetry_lake.plans import producers as p


def test_topic_send_stats(spark, medium):
    assert_same(p.topic_send_stats(spark, medium), duck(medium), p.TOPIC_SEND_STATS_SQL)


def test_client_send_stats(spark, medium):
    assert_same(p.client_send_stats(spark, medium), duck(medium), p.CLIENT_SEND_STATS_SQL)


def test_streaming_topic_send_stats(spark, medium):
    assert_same(p.streaming_topic_send_stats(spark, medium), duck(medium), p.TOPIC_SEND_STATS_SQL)


def test_streaming_client_send_stats(spark, medium):
    assert_same(p.streaming_client_send_stats(spark, medium), duck(medium), p.CLIENT_SEND_STATS_SQL)
