"""Trip jobs over a folder holding raw_readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chillwatch.operators import forecast, reach
from chillwatch.operators import rate as R
from chillwatch.operators import trips as T
from chillwatch.operators.forecast import DEFAULT_CUTOFF
from chillwatch.sources.tables import read_inputs, read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.label_trips(T.trip_readings(read_table(spark, data_dir, "raw_readings")))


def container_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of every container: how its cargo and route changed over time."""
    return T.trip_history(_labelled(spark, data_dir))


def trip_spoilage_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each trip's cargo is still worth after all its hours, and since when the secondary market pays more."""
    return T.spoilage_loss(_labelled(spark, data_dir), R.price_list(spark), len(R.DEFAULT_PRICES))


def early_risk_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Which trips since ``cutoff`` were likely to reach high risk, judged by their first reading."""
    return forecast.early_risk_forecast(_labelled(spark, data_dir), cutoff)


def best_reachable_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market that pays most for each trip's cargo among all it can reach, through other markets too, before it spoils."""
    return reach.best_reachable_market(_labelled(spark, data_dir), *read_inputs(spark, data_dir, "market_prices", "route_distances"))
