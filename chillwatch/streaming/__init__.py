"""Structured Streaming jobs: continuous ingestion, routing, summaries and scoring.

Offsets live in each query's checkpoint folder. Sinks are restart-safe:
single-output jobs use the parquet file sink (exactly-once through its commit
log); multi-output jobs use ``foreachBatch`` and write every output of batch
``n`` to its own partition, replacing it if the batch is replayed.
"""
