"""Fleet summary and dashboard jobs over a folder holding raw_readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chillwatch.operators import summary as S
from chillwatch.session import new_work_dir
from chillwatch.sources import sinks
from chillwatch.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_readings")


def container_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.container_summary(_raw(spark, data_dir))


def container_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.container_latest_reading(_raw(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.duplicate_readings(_raw(spark, data_dir))


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_conditions(_raw(spark, data_dir))


def approx_active_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_active_containers(_raw(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ingest_lag_quantiles(_raw(spark, data_dir))


def daily_temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-chain compliance: per container and day, readings above each temperature tier.

    Rows with a container id and event time. One row per (container_id, day)
    with at least one reading above 10 C: readings that day, readings above
    10, 12 and 15 C (the tiers of the transit risk rules), and the lowest and
    highest temperature (nulls ignored; NaN counts as the highest).
    """
    from pyspark.sql import functions as F
    raw = _raw(spark, data_dir).where(F.col("container_id").isNotNull() & F.col("event_timestamp").isNotNull())
    t = F.col("temperature_c")
    daily = raw.groupBy("container_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(t > 10).alias("above_10c"),
        F.count_if(t > 12).alias("above_12c"),
        F.count_if(t > 15).alias("above_15c"),
        F.min(t).alias("min_temp_c"),
        F.max(t).alias("max_temp_c"))
    return daily.where(F.col("above_10c") > 0)


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reading once, in few files, and return what the compacted table holds.

    :func:`chillwatch.streaming.jobs.compact_raw` does the same for a table of many loads.
    """
    folder = f"{new_work_dir(spark, 'compacted')}/raw_readings"
    sinks.write_few_files(S.fold_repeats(read_table(spark, data_dir, "raw_readings")), folder)
    return spark.read.parquet(folder)
