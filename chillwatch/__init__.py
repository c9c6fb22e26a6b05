"""chillwatch: cold-chain shipment analytics on Apache Spark.

Refrigerated containers report temperature, humidity and vibration while
carrying produce between markets. This package turns that telemetry into
spoilage risk, reroute recommendations, data-quality verdicts and alert
digests, as Spark DataFrame jobs that run the same way on a laptop and on a
large cluster.

Layout:

* ``sources``   – reading the input tables and message streams, writing sinks.
* ``functions`` – column expressions: the risk rules, JSON checks, formatting.
* ``operators`` – DataFrame -> DataFrame building blocks (models, joins,
  rankings, checks, aggregates).
* ``plans``     – complete jobs over a folder of tables, one per report.
* ``streaming`` – Structured Streaming jobs with restart-safe sinks.
"""

__version__ = "0.1.0"
