"""An alert digest after each day of new readings, whenever the data checks pass and the alerts changed.

:func:`start_filing` streams raw readings into a table by load day, wherever a
day's readings lie in the source. :func:`send_due_digests` then handles the
days that are complete, in order, all in one pass however many there are: a
container's best option after each day is a running minimum, so past readings
are never read again.

What one call leaves to the next is a folder for each day it got to: the best
options so far, the signature of the last digest, and whether a check failed.
It is written after the outbox. A call that was interrupted is repeated from
the same state and replaces its own outbox rows, so no digest is lost or sent twice.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from chillwatch.functions import rules
from chillwatch.operators import alerts as A
from chillwatch.operators import quality as Q
from chillwatch.operators import transit as T
from chillwatch.schemas import RAW_READINGS
from chillwatch.session import work_root
from chillwatch.sources import sinks

DAY = "loaded_on"
OUTBOX = StructType([StructField(DAY, DateType()), StructField("subject", StringType()), StructField("body", StringType()),
                     StructField("alerts", LongType()), StructField("urgent", LongType()), StructField("signature", StringType())])
_START = "0001-01-01"


class State(NamedTuple):
    """What is known after a day: the stored signature (None before the first digest), and whether a check has failed."""

    through: str
    signature: str | None
    closed: bool


def start_filing(raw: DataFrame, day_table: str, checkpoint: str, trigger: dict | None = None, name: str = "file-by-day") -> StreamingQuery:
    """File each reading under the day it was loaded on, in partitions of ``day_table`` by micro-batch and day."""
    feed = sinks.feed_id(raw.sparkSession, checkpoint)

    def file(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn(DAY, F.to_date("ingested_at"))
        # Few files for a quiet day, several for a busy one.
        (days.hint("rebalance", F.col(DAY)).write.mode("overwrite").partitionBy(DAY)
         .parquet(sinks.load_partition(day_table, f"{name}-{feed}-{batch_id:012d}")))

    return (raw.writeStream.foreachBatch(file).option("checkpointLocation", checkpoint).queryName(name)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_state(spark: SparkSession, state: str) -> State:
    days = sinks.committed_values(spark, f"{state}/sent", "through")
    if not days:
        return State(_START, None, False)
    row = spark.read.parquet(f"{state}/sent/through={days[-1]}").first()
    return State(days[-1], row["signature"], row["closed"])


def _write_state(spark: SparkSession, folder: str, state: State) -> None:
    row = spark.createDataFrame([(state.signature, state.closed)], "signature string, closed boolean")
    row.coalesce(1).write.mode("overwrite").parquet(f"{folder}/sent/through={state.through}")


def best_by_day(readings: DataFrame, prices: DataFrame, routes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Each container's best option after every day on which it changed, with ``until``, the day of its next change.

    ``earlier`` holds the best options before (same columns, with the day they are known since).
    """
    transit = T.transit_arbitrage(readings, prices, routes, carry=(DAY,))
    daily = T.best_option(T.reading_best_options(transit, prices, routes, carry=(DAY,)), by=("container_id", DAY))
    if earlier is not None:
        daily = daily.unionByName(earlier)
    in_order = Window.partitionBy("container_id").orderBy(DAY)  # at most one row for each day
    running = daily.select("container_id", DAY, F.min(T.rank_struct()).over(in_order).alias("best"))
    changed = running.withColumn("before", F.lag("best").over(in_order)).where(F.col("before").isNull() | (F.col("before") != F.col("best")))
    return changed.select("container_id", DAY, *[F.col(f"best.{c}").alias(c) for c in T.OPTION_COLUMNS if c != "container_id"],
                          F.lead(DAY).over(in_order).alias("until"))


def send_due_digests(spark: SparkSession, day_table: str, prices: DataFrame, routes: DataFrame, outbox_table: str, state_folder: str,
                     before: dt.date | None = None, title: str = A.DEFAULT_TITLE) -> int:
    """Handle the days since the last call and before ``before`` (default: all); returns how many digests were sent.

    After each day the transit checks run over all readings so far. From the
    first failure on nothing is sent and the state stays.
    """
    state = read_state(spark, state_folder)
    new = (sinks.read_loads(spark, day_table, StructType([*RAW_READINGS.fields, StructField("load_id", StringType()), StructField(DAY, DateType())]))
           .where(F.col(DAY) > F.lit(state.through).cast("date")))
    if before is not None:
        new = new.where(F.col(DAY) < F.lit(before))
    checked = new.withColumn("environmental_risk", rules.environmental_risk())
    failures = sum(check.failures() for check in Q.TRANSIT_CHECKS)
    days = checked.groupBy(DAY).agg((failures > 0).alias("failed")).orderBy(DAY).collect()  # one row for each day
    if not days:
        return 0
    failed = [row[DAY] for row in days if row["failed"]]
    good = [] if state.closed else [row[DAY] for row in days if not failed or row[DAY] < failed[0]]
    through, signature, digests = str(days[-1][DAY]), state.signature, {}
    if good:
        work_root(spark)
        known = None if state.through == _START else spark.read.parquet(f"{state_folder}/best/through={state.through}")
        best = best_by_day(new.where(F.col(DAY) <= good[-1]), prices, routes, known).checkpoint()
        # The alerts in force after each day on which any container's best option changed.
        changes = sorted(row[DAY] for row in best.select(DAY).distinct().collect() if row[DAY] >= good[0])
        in_force = F.filter(F.array(*[F.lit(day) for day in changes]).cast("array<date>"),
                            lambda day: (day >= F.col(DAY)) & (F.col("until").isNull() | (day < F.col("until"))))
        alerts = A.actionable_alerts(best.withColumn("reroute_recommendation", rules.reroute_label())).withColumn(DAY, F.explode(in_force))
        found = {row[DAY]: row["signature"] for row in A.fingerprint(alerts, DAY).collect()}  # one row for each day
        for day in changes:
            if found.get(day, "") not in ("", signature):
                digests[day] = found[day]
            signature = found.get(day, "")
        if not changes and signature is None:
            signature = ""
        if digests:
            due = A.digest(A.prioritise(alerts.where(F.col(DAY).isin(list(digests))), DAY), title, (DAY,))
            signatures = spark.createDataFrame(list(digests.items()), f"{DAY} date, signature string")
            sinks.write_load(due.join(F.broadcast(signatures), DAY).select(*OUTBOX.names), outbox_table, f"after-{state.through}")
        (best.where("until IS NULL").drop("until").write.mode("overwrite").parquet(f"{state_folder}/best/through={through}"))
    _write_state(spark, state_folder, State(through, signature, state.closed or bool(failed)))
    return len(digests)


def read_outbox(spark: SparkSession, outbox_table: str) -> DataFrame:
    """All digests sent so far."""
    if not sinks.committed_values(spark, outbox_table, "load_id"):
        return spark.createDataFrame([], OUTBOX)
    return sinks.read_loads(spark, outbox_table).select(*OUTBOX.names)
