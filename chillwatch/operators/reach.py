"""Where a trip's cargo can still be sold: markets within its shelf life, directly or through other markets.

Ways and prices are worked out between markets, of which there are few; trips
only look up their origin, commodity and shelf life, so readings are grouped
once and never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.operators.joins import bounded_broadcast
from chillwatch.operators.trips import CARGO, TRIP_KEY
from chillwatch.session import work_root

SHELF_LIVES = sorted({rules.SHELF_LIFE_DEFAULT_HOURS, *(hours for *_, hours in rules.SHELF_LIFE_TIERS)})
REACH_COLUMNS = [*TRIP_KEY, *CARGO, "shelf_life_hours", "destination_pay", "best_market", "best_pay", "best_hours", "route"]


def fastest_ways(routes: DataFrame, within: float) -> DataFrame:
    """(origin, market, hours, route) of the fastest chain of roads between two markets, if it takes under ``within`` hours.

    ``route`` lists the chain's markets from origin to market. Roads with a
    null, NaN or negative time don't count. Each round lengthens the ways that
    the last one found by one road, until none is faster than those known.
    """
    work_root(routes.sparkSession)
    time = F.col("travel_time_hours")
    roads = (routes.where(F.col("origin").isNotNull() & F.col("market").isNotNull() & (time >= 0) & (time < within))
             .groupBy("origin", "market").agg(F.min(time).alias("hours")).checkpoint())
    onward = bounded_broadcast(roads.select(F.col("origin").alias("_from"), F.col("market").alias("_to"), F.col("hours").alias("_more")))
    ways = roads.where("origin <> market").select("origin", "market", "hours", F.lit(1).alias("roads"), F.array("origin", "market").alias("route"))
    length = 1
    while not (newest := ways.where(F.col("roads") == length)).isEmpty():
        length += 1
        longer = (newest.join(onward, F.col("market") == F.col("_from")).where((F.col("_to") != F.col("origin")) & (F.col("hours") + F.col("_more") < within))
                  .select("origin", F.col("_to").alias("market"), (F.col("hours") + F.col("_more")).alias("hours"), F.lit(length).alias("roads"),
                          F.concat("route", F.array("_to")).alias("route")))
        # Of equally fast ways the one with fewer roads stays, so a round without a faster way is the last.
        ways = (ways.union(longer).groupBy("origin", "market").agg(F.min(F.struct("hours", "roads", "route")).alias("best"))
                .select("origin", "market", "best.*").checkpoint())
    return ways.drop("roads")


def best_reachable_market(labelled: DataFrame, prices: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per trip with the best paying market that it can reach within its shelf life.

    The shelf life is the shortest of the trip's readings. A market pays the
    highest price times premium listed for the commodity; the fastest way, then
    the name, settles equal pay. Columns of the best market are null if no
    market is in reach, ``destination_pay`` if the destination isn't.
    """
    trips = labelled.groupBy(*TRIP_KEY, *CARGO).agg(F.min(rules.time_to_spoilage()).alias("shelf_life_hours"))
    pay = (F.col("price_per_kg") * F.col("quality_premium")).cast("decimal(15,4)")
    pays = prices.groupBy("commodity", "market").agg(F.max(pay).alias("pay")).where("pay IS NOT NULL")
    options = fastest_ways(routes, SHELF_LIVES[-1]).join(pays, "market").checkpoint()

    lives = F.explode(F.array(*[F.lit(h) for h in SHELF_LIVES])).alias("shelf_life_hours")
    best = (options.select("*", lives).where("hours < shelf_life_hours").groupBy("origin", "commodity", "shelf_life_hours")
            .agg(F.min(F.struct((-F.col("pay")).alias("_cost"), "hours", "market", "pay", "route")).alias("_best")))
    ends = options.select("origin", "commodity", F.col("market").alias("destination"), F.col("hours").alias("_hours"), F.col("pay").alias("_pay"))
    return (trips.join(bounded_broadcast(best), ["origin", "commodity", "shelf_life_hours"], "left")
            .join(bounded_broadcast(ends), ["origin", "commodity", "destination"], "left")
            .withColumn("destination_pay", F.when(F.col("_hours") < F.col("shelf_life_hours"), F.col("_pay")))
            .select("*", F.col("_best.market").alias("best_market"), F.col("_best.pay").alias("best_pay"),
                    F.col("_best.hours").alias("best_hours"), F.col("_best.route").alias("route")).select(*REACH_COLUMNS))
