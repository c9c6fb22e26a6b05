"""Rate-family jobs over a folder holding raw_readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.operators import rate as R
from chillwatch.sources.tables import read_table


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_telemetry(read_table(spark, data_dir, "raw_readings"))


def spoilage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.spoilage_risk(clean_telemetry(spark, data_dir))


def rate_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_arbitrage(spoilage_risk(spark, data_dir), R.price_list(spark), len(R.DEFAULT_PRICES))


def arbitrage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.arbitrage_alerts(rate_arbitrage(spark, data_dir))


def daily_health_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, commodity and health status: readings and distinct (upper-cased) containers."""
    risk = spoilage_risk(spark, data_dir)
    return risk.groupBy(F.to_date("telemetry_at").alias("day"), "commodity", "container_health_status").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("container_id").alias("containers"))


def container_reroute_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: priced readings, reroute recommendations, margin they would secure, last one."""
    arb = rate_arbitrage(spark, data_dir)
    reroute = F.col("decision_action") == rules.DECISION_REROUTE
    return arb.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(reroute).alias("reroute_readings"),
        F.coalesce(F.sum(F.when(reroute, F.col("arbitrage_margin_usd"))), F.lit(0))
        .cast("decimal(20,2)").alias("total_margin_usd"),
        F.max(F.when(reroute, F.col("telemetry_at"))).alias("last_reroute_at"))


def family_tier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two families label the same readings: rounded-rule health vs raw-rule risk."""
    raw = read_table(spark, data_dir, "raw_readings")
    health = rules.health_status(F.round("temperature_c", 2), F.round("humidity_pct", 2))
    risk = rules.environmental_risk("temperature_c", "humidity_pct")
    return (raw.groupBy(health.alias("container_health_status"), risk.alias("environmental_risk"))
            .agg(F.count(F.lit(1)).alias("readings")))
