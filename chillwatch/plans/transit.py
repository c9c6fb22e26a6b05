"""Transit-family jobs over a folder holding raw_readings, market_prices and route_distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.operators import dated as D
from chillwatch.operators import transit as T
from chillwatch.sources.tables import read_inputs, read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "raw_readings"),
            read_table(spark, data_dir, "market_prices"),
            read_table(spark, data_dir, "route_distances"))


def risk_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.risk_telemetry(read_table(spark, data_dir, "raw_readings"))


def transit_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prices, routes = _inputs(spark, data_dir)
    return T.transit_arbitrage(raw, prices, routes)


def alternative_market_options(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prices, routes = _inputs(spark, data_dir)
    return T.alternative_market_options(T.transit_arbitrage(raw, prices, routes), prices, routes)


def ranked_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prices, routes = _inputs(spark, data_dir)
    transit = T.transit_arbitrage(raw, prices, routes)
    return T.ranked_alternatives(T.options_to_rank(transit, prices, routes, raw.count()), T.counted_options(transit, prices, routes))


def reroute_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prices, routes = _inputs(spark, data_dir)
    transit = T.transit_arbitrage(raw, prices, routes)
    return T.reroute_recommendations(T.reading_best_options(transit, prices, routes))


def latest_reroute_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, prices, routes = _inputs(spark, data_dir)
    transit = T.transit_arbitrage(raw, prices, routes)
    return T.latest_reroute_recommendations(transit, T.reading_best_options(transit, prices, routes))


def route_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current route: readings, readings at risk or in warning, and premium at stake."""
    transit = transit_arbitrage(spark, data_dir)
    return (transit.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("container_status") == "AT RISK").alias("at_risk_readings"),
        F.count_if(F.col("container_status") == "WARNING").alias("warning_readings"),
        F.coalesce(F.sum("spoilage_arbitrage_value"), F.lit(0)).cast("decimal(22,2)")
        .alias("total_arbitrage_value")))


def at_risk_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers ever AT RISK: how often, first and last time, and the largest premium at stake."""
    transit = transit_arbitrage(spark, data_dir)
    return (transit.where(F.col("container_status") == "AT RISK").groupBy("container_id").agg(
        F.count(F.lit(1)).alias("at_risk_readings"),
        F.min("event_timestamp").alias("first_at_risk_at"),
        F.max("event_timestamp").alias("last_at_risk_at"),
        F.max("spoilage_arbitrage_value").alias("max_arbitrage_value")))


def vanished_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Containers that report readings but get no recommendation (no alternative market)."""
    raw, prices, routes = _inputs(spark, data_dir)
    transit = T.transit_arbitrage(raw, prices, routes)
    recs = T.reroute_recommendations(T.reading_best_options(transit, prices, routes))
    readings = (raw.where(F.col("container_id").isNotNull())
                .groupBy("container_id").agg(F.count(F.lit(1)).alias("readings")))
    at_risk = (transit.where(F.col("container_id").isNotNull())
               .groupBy("container_id")
               .agg(F.count_if(F.col("container_status") == "AT RISK").alias("at_risk_readings")))
    missing = readings.join(recs.select("container_id"), "container_id", "left_anti")
    return (missing.join(at_risk, "container_id", "left")
            .select("container_id", "readings",
                    F.coalesce("at_risk_readings", F.lit(0)).cast("bigint").alias("at_risk_readings")))


def dimension_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose route or destination price is missing from the dimension tables."""
    raw, prices, routes = _inputs(spark, data_dir)
    from chillwatch.operators.joins import bounded_broadcast
    trips = raw.groupBy("origin", "destination", "commodity").agg(F.count(F.lit(1)).alias("readings"))
    route_keys = bounded_broadcast(routes.select(F.col("origin").alias("_ro"), F.col("market").alias("_rm"))
                                   .where(F.col("_ro").isNotNull() & F.col("_rm").isNotNull())
                                   .distinct().withColumn("_has_route", F.lit(True)), source=routes)
    price_keys = bounded_broadcast(prices.select(F.col("commodity").alias("_pc"), F.col("market").alias("_pm"))
                                   .where(F.col("_pc").isNotNull() & F.col("_pm").isNotNull())
                                   .distinct().withColumn("_has_price", F.lit(True)), source=prices)
    flagged = (trips
               .join(route_keys, (trips["origin"] == route_keys["_ro"]) & (trips["destination"] == route_keys["_rm"]), "left")
               .join(price_keys, (trips["commodity"] == price_keys["_pc"]) & (trips["destination"] == price_keys["_pm"]), "left")
               .select("origin", "destination", "commodity",
                       F.coalesce("_has_route", F.lit(False)).alias("has_route"),
                       F.coalesce("_has_price", F.lit(False)).alias("has_price"), "readings"))
    return flagged.where(~F.col("has_route") | ~F.col("has_price"))


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and route keys that occur more than once, with how many distinct rows they hold."""
    prices = read_table(spark, data_dir, "market_prices")
    routes = read_table(spark, data_dir, "route_distances")

    def dupes(df: DataFrame, name: str, k1: str, k2: str) -> DataFrame:
        whole = F.struct(*[F.col(c) for c in df.columns])
        return (df.groupBy(F.col(k1).alias("key_1"), F.col(k2).alias("key_2"))
                .agg(F.count(F.lit(1)).alias("key_rows"),
                     F.count_distinct(whole).alias("distinct_rows"))
                .where(F.col("key_rows") >= 2)
                .select(F.lit(name).alias("table_name"), "key_1", "key_2", "key_rows", "distinct_rows"))

    return (dupes(prices, "market_prices", "commodity", "market")
            .unionByName(dupes(routes, "route_distances", "origin", "market")))


def commodity_market_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and destination market: how much cargo arrives at risk, and the premium at stake.

    Over transit_arbitrage rows (duplicated dimension keys count each time).
    One row per (commodity, destination), nulls forming their own groups:
    readings, priced_readings (a price row matched), at_risk_readings and the
    summed spoilage_arbitrage_value of at-risk rows (nulls ignored, 0 if none).
    """
    transit = transit_arbitrage(spark, data_dir)
    at_risk = F.col("container_status") == "AT RISK"
    return transit.groupBy("commodity", "destination").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("price_per_kg").isNotNull()).alias("priced_readings"),
        F.count_if(at_risk).alias("at_risk_readings"),
        F.coalesce(F.sum(F.when(at_risk, F.col("spoilage_arbitrage_value"))), F.lit(0))
        .cast("decimal(22,2)").alias("at_risk_value"))


def dated_transit_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and premium at stake of every reading, by the price and route in force when it was taken."""
    return D.dated_transit_arbitrage(*read_inputs(spark, data_dir, "raw_readings", "price_changes", "route_changes"))


def late_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and lanes whose risk or premium was reported wrongly because a change was recorded late."""
    return D.late_change_impact(*read_inputs(spark, data_dir, "raw_readings", "price_changes", "route_changes"))
