"""Transit family: will the cargo spoil before it arrives, and where should it go instead?

Models, each a function of DataFrames:

* :func:`risk_telemetry` – raw readings plus an environmental risk tier.
* :func:`transit_arbitrage` – each reading priced at its destination and
  routed from its origin, with shelf life, status and premium at stake.
* :func:`alternative_market_options` – every other market reachable from the
  reading's origin, with its price there.
* :func:`ranked_alternatives` – those options numbered per container over its
  whole history (fastest first when at risk, nearest first otherwise).
* :func:`reroute_recommendations` – the best option of each container.
* :func:`latest_reroute_recommendations` – the same from each container's
  latest readings only.

All joins are equi-joins of the (large) readings to small dimension tables on
exact, case-sensitive strings; duplicated dimension keys multiply rows, as a
plain SQL join does. The dimensions are broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.functions.ordering import asc_nulls_last, desc_nulls_last_ts
from chillwatch.operators.joins import bounded_broadcast
from chillwatch.operators.ranking import PLACE, place_by_group, row_number_by_groups
from chillwatch.schemas import RAW_COLUMNS, READING_COLUMNS

TRANSIT_COLUMNS = READING_COLUMNS + [
    "environmental_risk", "market", "price_per_kg", "quality_premium", "distance_km",
    "travel_time_hours", "time_to_spoilage_hours", "container_status", "spoilage_arbitrage_value",
]

OPTION_COLUMNS = [
    "container_id", "commodity", "origin", "current_destination", "alternative_market",
    "temperature_c", "humidity_pct", "container_status", "distance_km", "travel_time_hours",
    "price_per_kg", "quality_premium", "event_timestamp",
]

RECOMMENDATION_COLUMNS = [c for c in OPTION_COLUMNS if c != "event_timestamp"] + ["reroute_recommendation"]

# Tie-break of the ranking after the sort value, event time and market name.
_REMAINING_RANK_COLUMNS = ["commodity", "origin", "current_destination", "temperature_c",
                           "humidity_pct", "container_status", "distance_km",
                           "travel_time_hours", "price_per_kg", "quality_premium"]

READINGS_PER_TASK = 200_000


def risk_telemetry(raw: DataFrame) -> DataFrame:
    """Every raw reading unchanged, plus ``environmental_risk`` from its raw values."""
    return raw.select(*RAW_COLUMNS, rules.environmental_risk().alias("environmental_risk"))


def transit_arbitrage(raw: DataFrame, prices: DataFrame, routes: DataFrame,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Price and route each reading's current trip and value the premium at stake.

    Left joins: price on (commodity, destination = market), route on
    (origin, destination = market). ``market`` comes from the price row and is
    null on a miss; an unknown route never makes a trip AT RISK.
    """
    risk = raw.select(*RAW_COLUMNS, *carry, rules.environmental_risk().alias("environmental_risk")).drop("ingested_at")
    p = bounded_broadcast(prices.select(
        F.col("commodity").alias("_p_commodity"), "market", "price_per_kg", "quality_premium"), source=prices)
    r = bounded_broadcast(routes.select(
        F.col("origin").alias("_r_origin"), F.col("market").alias("_r_market"),
        "distance_km", "travel_time_hours"), source=routes)
    joined = (risk
              .join(p, (risk["commodity"] == p["_p_commodity"]) & (risk["destination"] == p["market"]), "left")
              .join(r, (risk["origin"] == r["_r_origin"]) & (risk["destination"] == r["_r_market"]), "left"))
    hours = rules.time_to_spoilage()
    return (joined
            .select(*READING_COLUMNS, "environmental_risk", "market", "price_per_kg", "quality_premium",
                    "distance_km", "travel_time_hours", hours.alias("time_to_spoilage_hours"), *carry)
            .select("*", rules.container_status().alias("container_status"),
                    rules.arbitrage_value().alias("spoilage_arbitrage_value")))


def alternative_market_options(transit: DataFrame, prices: DataFrame, routes: DataFrame,
                               carry: tuple[str, ...] = ()) -> DataFrame:
    """Every route from the reading's origin to a market other than its destination, priced.

    Inner join on origin with ``market <> destination`` (a null on either side
    yields no row), then a left join to the price of the commodity there.
    """
    r = bounded_broadcast(routes.select(
        F.col("origin").alias("_r_origin"), F.col("market").alias("alternative_market"),
        F.col("distance_km").alias("_alt_distance_km"),
        F.col("travel_time_hours").alias("_alt_travel_time_hours")), source=routes)
    p = bounded_broadcast(prices.select(
        F.col("commodity").alias("_p_commodity"), F.col("market").alias("_p_market"),
        F.col("price_per_kg").alias("_alt_price_per_kg"),
        F.col("quality_premium").alias("_alt_quality_premium")), source=prices)
    readings = transit.select("container_id", "commodity", "origin",
                              F.col("destination").alias("current_destination"),
                              "temperature_c", "humidity_pct", "container_status", "event_timestamp", *carry)
    options = readings.join(r, (readings["origin"] == r["_r_origin"])
                            & (r["alternative_market"] != readings["current_destination"]), "inner")
    priced = options.join(p, (options["commodity"] == p["_p_commodity"])
                          & (options["alternative_market"] == p["_p_market"]), "left")
    return priced.select(
        "container_id", "commodity", "origin", "current_destination", "alternative_market",
        "temperature_c", "humidity_pct", "container_status",
        F.col("_alt_distance_km").alias("distance_km"),
        F.col("_alt_travel_time_hours").alias("travel_time_hours"),
        F.col("_alt_price_per_kg").alias("price_per_kg"),
        F.col("_alt_quality_premium").alias("quality_premium"),
        "event_timestamp", *carry)


def _rank_keys(event_first: bool = False) -> list:
    """Total order of a container's options: sort value, event time (newest), market, the rest."""
    keys = asc_nulls_last(rules.route_sort_value())
    event = desc_nulls_last_ts("event_timestamp")
    keys = (event + keys) if event_first else (keys + event)
    keys += asc_nulls_last("alternative_market")
    for c in _REMAINING_RANK_COLUMNS:
        keys += asc_nulls_last(c)
    return keys


def _rank_order() -> list:
    """The ranking order as native sort orders (for sorts, where null placement is built in)."""
    order = [rules.route_sort_value().asc_nulls_last(), F.col("event_timestamp").desc_nulls_last(),
             F.col("alternative_market").asc_nulls_last()]
    return order + [F.col(c).asc_nulls_last() for c in _REMAINING_RANK_COLUMNS]


def counted_options(transit: DataFrame, prices: DataFrame, routes: DataFrame) -> DataFrame:
    """All options by trip, status and day, with ``copies``: how many readings have each."""
    day = F.date_trunc("day", "event_timestamp")
    trips = transit.groupBy("container_id", "commodity", "origin", "destination", "container_status", day.alias("event_timestamp")).agg(
        F.count("*").alias("copies"))
    unknown = F.lit(None).cast("double")
    return alternative_market_options(trips.withColumns({"temperature_c": unknown, "humidity_pct": unknown}), prices, routes, ("copies",))


def options_to_rank(transit: DataFrame, prices: DataFrame, routes: DataFrame, readings: int) -> DataFrame:
    """All options, for :func:`ranked_alternatives`: the readings are shuffled by container and day before they are fanned out.

    ``readings`` is how many there are; a task gets about ``READINGS_PER_TASK``, whose options it can sort in memory.
    """
    tasks = max(int(transit.sparkSession.conf.get("spark.sql.shuffle.partitions")), readings // READINGS_PER_TASK)
    placed = place_by_group(transit, "container_id", F.to_date("event_timestamp"), tasks)
    return alternative_market_options(placed, prices, routes, tuple(PLACE))


def ranked_alternatives(options: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Number every option of each container 1, 2, ... over its whole history.

    Order: travel hours if the reading is AT RISK, else kilometres (nulls
    last); then newest event first; then market name; then the remaining
    columns. A container's options are numbered by sort value and event day, so
    a hot container is spread over many tasks. With ``options`` from
    :func:`options_to_rank` and ``counted`` from :func:`counted_options`, only
    readings are shuffled, not their options.
    """
    groups = [(rules.route_sort_value() + F.lit(0.0), False), (F.to_date("event_timestamp"), True)]
    return row_number_by_groups(options, "container_id", groups, _rank_order(), "route_rank", counted)


def rank_struct(event_first: bool = False):
    """A struct whose ordering is the ranking order, carrying the option's columns."""
    keys = _rank_keys(event_first)
    payload = [c for c in OPTION_COLUMNS if c != "container_id"]
    return F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c) for c in payload])


def two_best_markets(routes: DataFrame) -> DataFrame:
    """Per origin its two best distinct markets: ``hours_1`` and ``hours_2`` by travel time, ``km_1`` and ``km_2`` by distance.

    A trip goes to one market at most, so one of the two is an alternative to it.
    Each is a struct that ends in market, distance_km and travel_time_hours.
    """
    details = ["market", "distance_km", "travel_time_hours"]

    def best(value: str) -> Column:
        keys = [k for c in (value, *details) for k in asc_nulls_last(c)]
        return F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], *details))

    markets = (routes.where(F.col("origin").isNotNull() & F.col("market").isNotNull()).groupBy("origin", "market")
               .agg(best("travel_time_hours").alias("hours"), best("distance_km").alias("km")))
    for c in ("hours", "km"):
        markets = markets.withColumn(f"{c}_no", F.row_number().over(Window.partitionBy("origin").orderBy(c)))
    return markets.groupBy(F.col("origin").alias("_r_origin")).agg(*[
        F.max(F.when(F.col(f"{c}_no") == n, F.col(c))).alias(f"{c}_{n}") for c in ("hours", "km") for n in (1, 2)])


def lowest_prices(prices: DataFrame) -> DataFrame:
    """Per commodity and market the lowest price with its lowest premium (nulls last)."""
    keys = asc_nulls_last("price_per_kg") + asc_nulls_last("quality_premium")
    lowest = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], "price_per_kg", "quality_premium"))
    return (prices.groupBy(F.col("commodity").alias("_p_commodity"), F.col("market").alias("_p_market"))
            .agg(lowest.alias("_price")))


def reading_best_options(transit: DataFrame, prices: DataFrame, routes: DataFrame,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Each reading with its single best alternative (readings without one are dropped).

    Same columns as :func:`alternative_market_options`, one row per reading
    (or per copy of a reading multiplied by a duplicated dimension key).

    Within one reading every ranking key that comes from the reading is the
    same for all its options, so the alternative alone decides: the lowest sort
    value, then market name, distance, time, price and premium. Routes and
    prices give that without a look at the readings.
    """
    markets = bounded_broadcast(two_best_markets(routes), source=routes)
    lowest = bounded_broadcast(lowest_prices(prices), source=prices)
    readings = transit.select("container_id", "commodity", "origin",
                              F.col("destination").alias("current_destination"),
                              "temperature_c", "humidity_pct", "container_status", "event_timestamp", *carry)

    def other(measure: str) -> Column:
        first = F.col(f"{measure}_1")
        return F.when(first["market"] != F.col("current_destination"), first).otherwise(F.col(f"{measure}_2"))

    best = F.when(F.col("container_status") == rules.STATUS_AT_RISK, other("hours")).otherwise(other("km"))
    routed = (readings.where(F.col("current_destination").isNotNull())
              .join(markets, F.col("origin") == F.col("_r_origin"))
              .select(*readings.columns, best["market"].alias("alternative_market"), best["distance_km"].alias("distance_km"),
                      best["travel_time_hours"].alias("travel_time_hours"))
              .where(F.col("alternative_market").isNotNull()))
    priced = routed.join(lowest, (F.col("commodity") == F.col("_p_commodity"))
                         & (F.col("alternative_market") == F.col("_p_market")), "left")
    return priced.select("*", "_price.price_per_kg", "_price.quality_premium").select(*OPTION_COLUMNS, *carry)


def best_option(options: DataFrame, event_first: bool = False, by: tuple[str, ...] = ("container_id",)) -> DataFrame:
    """The first option of each group (default: each container) under the ranking order.

    A ``min`` over a struct of (ordering keys, payload) is a partial aggregate:
    each map task keeps one row per group before the shuffle, so the hot
    container ships one row per task instead of its whole history.
    """
    payload = [c for c in OPTION_COLUMNS if c not in by]
    best = options.groupBy(*by).agg(F.min(rank_struct(event_first)).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in payload])


def reroute_recommendations(options: DataFrame) -> DataFrame:
    """One recommendation per container: its rank-1 alternative and the action label.

    ``options`` may be all options (:func:`alternative_market_options`) or
    just each reading's best one (:func:`reading_best_options`); the winner
    is the same, the second is far cheaper.
    """
    best = best_option(options)
    return best.select(*[c for c in RECOMMENDATION_COLUMNS if c != "reroute_recommendation"],
                       rules.reroute_label().alias("reroute_recommendation"))


def latest_reroute_recommendations(transit: DataFrame, options: DataFrame) -> DataFrame:
    """Recommendations ranked from each container's latest readings only.

    Ordering the options newest-first and taking the first gives the rank-1
    option among the latest readings that have options; it is kept only when
    its event time equals the container's latest event time over all readings,
    so a container whose latest readings have no option gets no row.
    """
    live = options.where(F.col("container_id").isNotNull() & F.col("event_timestamp").isNotNull())
    best = best_option(live, event_first=True)
    latest = (transit.where(F.col("container_id").isNotNull())
              .groupBy("container_id").agg(F.max("event_timestamp").alias("_latest")))
    kept = best.join(latest, "container_id").where(F.col("event_timestamp") == F.col("_latest"))
    return kept.select(*[c for c in RECOMMENDATION_COLUMNS if c != "reroute_recommendation"],
                       rules.reroute_label().alias("reroute_recommendation"))
