"""Fleet summaries over raw readings: per-container aggregates and dashboards.

Every aggregate here is a hash aggregate with a map-side partial step, so a
container that reports a large share of all readings is combined inside each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.schemas import READING_COLUMNS


def exact_mean(c: str) -> Column:
    """Arithmetic mean of the non-null values, the same for any partitioning and for a running sum in a stream.

    Values are summed as decimals, which is exact, and what a decimal of 12
    places leaves of a value (all of a very large one, an infinity or NaN) is
    summed as doubles beside it. That rest is zero for values as sensors send them.
    """
    x = F.col(c)
    fits = F.coalesce(F.expr(f"try_cast(`{c}` AS DECIMAL(28, 12))"), F.lit(0).cast("decimal(28,12)"))
    return (F.sum(F.when(x.isNotNull(), fits)).cast("double") + F.sum(x - fits.cast("double"))) / F.count(x)


def fold_repeats(raw: DataFrame) -> DataFrame:
    """One row per reading, however often it was loaded, with its first load time."""
    return raw.groupBy(*READING_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


def container_summary(raw: DataFrame) -> DataFrame:
    """Per raw container id and commodity: last reading time, mean temperature and humidity."""
    return raw.groupBy("container_id", "commodity").agg(
        F.max("event_timestamp").alias("last_telemetry_at"),
        exact_mean("temperature_c").alias("avg_temp_c"),
        exact_mean("humidity_pct").alias("avg_humidity_pct"))


def container_latest_reading(raw: DataFrame) -> DataFrame:
    """The latest reading of each container (latest load time breaks a tie)."""
    live = raw.where(F.col("container_id").isNotNull() & F.col("event_timestamp").isNotNull())
    payload = [c for c in READING_COLUMNS if c not in ("container_id", "event_timestamp")] + ["ingested_at"]
    latest = live.groupBy("container_id").agg(
        F.max(F.struct(F.col("event_timestamp").alias("_t"), F.col("ingested_at").alias("_l"),
                       *[F.col(c) for c in payload])).alias("_r"))
    return latest.select("container_id", F.col("_r._t").alias("event_timestamp"),
                         *[F.col(f"_r.{c}").alias(c) for c in payload])


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Readings loaded more than once: same eight fields, several load times."""
    return (raw.groupBy(*READING_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") >= 2))


def hourly_conditions(raw: DataFrame) -> DataFrame:
    """Per container and hour: readings, mean and max temperature, mean humidity, max vibration."""
    live = raw.where(F.col("container_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return live.groupBy("container_id", F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_mean("temperature_c").alias("avg_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        exact_mean("humidity_pct").alias("avg_humidity_pct"),
        F.max("vibration_g").alias("max_vibration_g"))


def approx_active_containers(raw: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per day and commodity: exact readings and an HyperLogLog++ estimate of distinct containers."""
    live = raw.where(F.col("container_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return live.groupBy(F.to_date("event_timestamp").alias("day"), "commodity").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.upper("container_id"), relative_sd).alias("containers"))


def ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per load day: readings and approximate 50th, 95th and 99th percentile of load lag in seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("ingested_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (raw.where(F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("day", "readings", F.col("_q")[0].alias("p50_lag_s"),
                    F.col("_q")[1].alias("p95_lag_s"), F.col("_q")[2].alias("p99_lag_s")))
