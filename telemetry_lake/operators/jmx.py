"""Rewrite JMX attribute readings into named, labelled metric samples with ordered rules.

Rules are user input and are applied as given: the first rule whose pattern is found in the
attribute path wins (unanchored), ``$n`` in a template is the pattern's n-th group, names are
lower-cased with every run of characters other than ASCII letters, digits and '_' collapsed to one
'_', label names are lower-cased, and a rule without a name keeps the sanitised path. Unmatched
readings are dropped. The whole rule list compiles to one ``CASE WHEN`` chain evaluated JVM-side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_lake.operators.metrics import target_index


@dataclass(frozen=True)
class Rule:
    pattern: str
    name: str | None = None
    labels: dict = field(default_factory=dict)
    type: str | None = None


# The broker exporter's rules (JMX port 7071), in the order the exporter config lists them.
BROKER_RULES = [
    Rule(r"kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2", {}, "GAUGE"),
    Rule(r"kafka.server<type=(.+), name=(.+), topic=(.+)><>Value", "kafka_server_$1_$2", {"topic": "$3"}, "GAUGE"),
    Rule(r"kafka.server<type=(.+), name=(.+), client-id=(.+)><>Value", "kafka_server_$1_$2", {"client_id": "$3"}, "GAUGE"),
    Rule(r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2", {}, "GAUGE"),
    Rule(r"kafka.network<type=(.+), name=(.+), networkProcessor=(.+)><>Value", "kafka_network_$1_$2", {"network_processor": "$3"}, "GAUGE"),
    Rule(r"kafka.request<type=RequestMetrics, name=(.+), request=(.+)><>Value", "kafka_request_$1", {"request": "$2"}, "GAUGE"),
    Rule(r"kafka.controller<type=(.+), name=(.+)><>Value", "kafka_controller_$1_$2", {}, "GAUGE"),
    Rule(r"kafka.log<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value", "kafka_log_$1_$2", {"topic": "$3", "partition": "$4"}, "GAUGE"),
    Rule(r"kafka.log<type=(.+), name=(.+), topic=(.+)><>Value", "kafka_log_$1_$2", {"topic": "$3"}, "GAUGE"),
    Rule(r"kafka.cluster<type=(.+), name=(.+)><>Value", "kafka_cluster_$1_$2", {}, "GAUGE"),
    Rule(r"kafka.coordinator<type=(.+), name=(.+)><>Value", "kafka_coordinator_$1_$2", {}, "GAUGE"),
    Rule(r"kafka.replica<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value", "kafka_replica_$1_$2", {"topic": "$3", "partition": "$4"}, "GAUGE"),
    Rule(r"kafka.server<type=FetcherLagMetrics, client-id=(.+), topic=(.+), partition=(.+), name=(.+)><>Value", "kafka_fetcher_lag_metrics_$4", {"client_id": "$1", "topic": "$2", "partition": "$3"}, "GAUGE"),
    Rule(r"kafka.server<type=BrokerTopicMetrics, name=(.+), topic=(.+)><>Value", "kafka_broker_topic_metrics_$1", {"topic": "$2"}, "GAUGE"),
    Rule(r"kafka.server<type=BrokerTopicMetrics, name=(.+)><>Value", "kafka_broker_topic_metrics_$1", {}, "GAUGE"),
    Rule(r"java.lang<type=Memory><>(HeapMemoryUsage|NonHeapMemoryUsage)", "jvm_memory_$1", {}, "GAUGE"),
    Rule(r"java.lang<type=GarbageCollector, name=(.+)><>CollectionCount", "jvm_gc_collection_count", {"gc_collector": "$1"}, "COUNTER"),
    Rule(r"java.lang<type=GarbageCollector, name=(.+)><>CollectionTime", "jvm_gc_collection_time", {"gc_collector": "$1"}, "COUNTER"),
    Rule(r"java.lang<type=Threading><>(.+)", "jvm_thread_$1", {}, "GAUGE"),
    Rule(r"java.lang<type=OperatingSystem><>(.+)", "jvm_os_$1", {}, "GAUGE"),
]

# The coordinator exporter's rules (JMX port 7072), in the order the exporter config lists them.
COORDINATOR_RULES = [
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:AvgRequestLatency", "zookeeper_avg_request_latency", {}, "GAUGE"),
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:MaxRequestLatency", "zookeeper_max_request_latency", {}, "GAUGE"),
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:OutstandingRequests", "zookeeper_outstanding_requests", {}, "GAUGE"),
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:NumAliveConnections", "zookeeper_num_alive_connections", {}, "GAUGE"),
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:WatchCount", "zookeeper_watch_count", {}, "GAUGE"),
    Rule(r"org.apache.ZooKeeperService<name0=ReplicatedServer_id[0-9]+,name1=replica.[0-9]+,name2=Leader>:DataTreeSize", "zookeeper_data_tree_size", {}, "GAUGE"),
    Rule(r".*"),
]

# Which rule list applies to a reading, by the JMX port of its instance.
RULES_BY_PORT = {"7071": BROKER_RULES, "7072": COORDINATOR_RULES}


def _template(path: Column, pattern: str, template: str) -> Column:
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(r"\$(\d+)", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.regexp_extract(path, pattern, int(m.group(1))))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def sanitise(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"[^a-z0-9_]+", "_")


def _rule_result(path: Column, rule: Rule) -> Column:
    name = sanitise(_template(path, rule.pattern, rule.name) if rule.name else path)
    keys = [F.lit(k.lower()) for k in rule.labels]
    vals = [_template(path, rule.pattern, v) for v in rule.labels.values()]
    labels = F.map_from_arrays(F.array(*keys), F.array(*vals)) if keys else F.create_map().cast("map<string,string>")
    return F.struct(name.alias("metric"), labels.alias("rule_labels"), F.lit(rule.type or "UNTYPED").alias("type"))


def rewrite_chain(path: Column, rules: list[Rule]) -> Column:
    """The first matching rule's (metric, rule_labels, type), null when no rule matches."""
    chain = None
    for rule in rules:
        cond = path.rlike(rule.pattern)
        chain = F.when(cond, _rule_result(path, rule)) if chain is None else chain.when(cond, _rule_result(path, rule))
    return chain


def rewrite_metric_names(beans: DataFrame, rules_by_port: dict = RULES_BY_PORT) -> DataFrame:
    """Matched readings as ``metric, rule_labels, type, instance, ts, value``."""
    port = F.regexp_extract("instance", r":([0-9]+)$", 1)
    result = None
    for p, rules in rules_by_port.items():
        chain = rewrite_chain(F.col("path"), rules)
        result = F.when(port == p, chain) if result is None else result.when(port == p, chain)
    out = beans.select("instance", "ts", "value", result.alias("r")).where(F.col("r").isNotNull())
    return out.select("instance", "ts", "value", "r.metric", "r.rule_labels", "r.type")


def jmx_samples(beans: DataFrame, targets: DataFrame, rules_by_port: dict = RULES_BY_PORT) -> DataFrame:
    """Named, labelled samples: rule labels, then ``instance``, then the target's job and static
    labels for names the rule did not set."""
    rewritten = rewrite_metric_names(beans, rules_by_port)
    index = target_index(targets)
    joined = rewritten.join(index, F.col("instance") == F.col("_target_instance"), "left")
    own = F.map_concat(
        F.col("rule_labels"),
        F.map_filter(F.create_map(F.lit("instance"), F.col("instance")), lambda k, v: ~F.array_contains(F.map_keys("rule_labels"), k)),
    )
    extra = F.map_filter(
        F.coalesce(F.col("_target_labels"), F.create_map().cast("map<string,string>")),
        lambda k, v: ~F.array_contains(F.map_keys(own), k),
    )
    return joined.select("metric", F.map_concat(own, extra).alias("labels"), "type", "ts", "value")
