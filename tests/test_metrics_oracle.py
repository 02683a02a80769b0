"""Broker, dashboard and workload queries against reference SQL over the same tables."""

import pytest
from conftest import assert_same, duck

from telemetry_lake.plans import brokers, dashboards, workloads

CASES = [
    (brokers.broker_topic_message_rate, brokers.BROKER_TOPIC_MESSAGE_RATE_SQL),
    (brokers.broker_gc_rate, brokers.BROKER_GC_RATE_SQL),
    (brokers.broker_partition_sizes, brokers.BROKER_PARTITION_SIZES_SQL),
    (dashboards.gauge_grid, dashboards.GAUGE_GRID_SQL),
    (dashboards.topic_rate_panel, dashboards.TOPIC_RATE_PANEL_SQL),
    (dashboards.gauge_breakdown, dashboards.GAUGE_BREAKDOWN_SQL),
    (dashboards.target_up_breakdown, dashboards.TARGET_UP_BREAKDOWN_SQL),
    (dashboards.labelled_samples, dashboards.LABELLED_SAMPLES_SQL),
    (dashboards.dual_stack_dashboard, dashboards.DUAL_STACK_DASHBOARD_SQL),
    (dashboards.reduce_series, dashboards.REDUCE_SERIES_SQL),
    (dashboards.counter_rate, dashboards.COUNTER_RATE_SQL),
    (workloads.ramp_schedule, workloads.RAMP_SCHEDULE_SQL),
    (workloads.tuning_comparison_job, workloads.TUNING_COMPARISON_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_against_sql(spark, medium, query, sql):
    assert_same(query(spark, medium), duck(medium), sql)
