"""Telemetry lake: land device telemetry with Spark and analyse how the ingestion performs.

The package is organised by role:

* ``functions``  column expressions (payload parsing, time keys, labels, numbers, seeded randomness)
* ``sources``    readers and writers (topic envelopes, file sinks, lake listings, exposition text, progress)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (send statistics, metric series, monitoring, workloads)
* ``streaming``  Structured Streaming jobs (landing, continuous statistics, stateful flush windows)
* ``plans``      named end-to-end jobs that read the lake's tables and return one DataFrame each
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

# Task code defined in this package (pandas batch functions) is shipped to executors by value,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
