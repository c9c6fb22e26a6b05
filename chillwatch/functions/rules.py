"""The risk rules of both model families, as Spark column expressions.

The *rate* family scores a reading from its temperature and humidity rounded
to two places; the *transit* family scores the raw values and compares the
shelf life left with the travel time of the route. Their thresholds differ on
purpose and are kept apart. In every rule the first matching branch wins, a
null value never satisfies a comparison (so it falls through to the mildest
branch unless the other sensor trips one), and NaN compares above every number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Rate family: hourly spoilage rate and health label per tier.
RATE_HIGH_TEMP_C = 12.0
RATE_HIGH_HUMIDITY_PCT = 85.0
RATE_MEDIUM_TEMP_C = 8.0
RATE_HIGH = Decimal("0.18")
RATE_MEDIUM = Decimal("0.08")
RATE_LOW = Decimal("0.02")
HEALTH_LABELS = ("HIGH_RISK", "MEDIUM_RISK", "OPTIMAL")

# Transit family: environmental risk tiers on raw values.
RISK_HIGH_TEMP_C, RISK_HIGH_HUMIDITY_PCT = 12.0, 90.0
RISK_MEDIUM_TEMP_C, RISK_MEDIUM_HUMIDITY_PCT = 10.0, 85.0
RISK_LABELS = ("LOW", "MEDIUM", "HIGH")

# Transit family: hours of shelf life left, (temperature above, humidity above, hours).
SHELF_LIFE_TIERS = ((15.0, 95.0, 8), (12.0, 90.0, 16), (10.0, 85.0, 24))
SHELF_LIFE_DEFAULT_HOURS = 48

STATUS_AT_RISK, STATUS_WARNING, STATUS_SAFE = "AT RISK", "WARNING", "SAFE"
REROUTE_NOW, REROUTE_CONSIDER, NO_ACTION = "REROUTE RECOMMENDED", "CONSIDER REROUTE", "NO ACTION"
ACTIONABLE = (REROUTE_NOW, REROUTE_CONSIDER)

DECISION_REROUTE, DECISION_KEEP = "RECOMMEND_REROUTE", "MAINTAIN_ROUTE"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: Decimal, precision: int, scale: int) -> Column:
    return F.lit(value).cast(DecimalType(precision, scale))


# ---------------------------------------------------------------- rate family

def spoilage_rate(t: str | Column = "temperature_c", h: str | Column = "humidity_pct") -> Column:
    """Hourly share of value lost: 0.18 hot or humid, 0.08 warm, else 0.02 (decimal(3,2))."""
    t, h = _col(t), _col(h)
    return (F.when((t > RATE_HIGH_TEMP_C) | (h > RATE_HIGH_HUMIDITY_PCT), _dec(RATE_HIGH, 3, 2))
            .when(t > RATE_MEDIUM_TEMP_C, _dec(RATE_MEDIUM, 3, 2))
            .otherwise(_dec(RATE_LOW, 3, 2)))


def health_status(t: str | Column = "temperature_c", h: str | Column = "humidity_pct") -> Column:
    """HIGH_RISK, MEDIUM_RISK or OPTIMAL, on the same tiers as :func:`spoilage_rate`."""
    t, h = _col(t), _col(h)
    return (F.when((t > RATE_HIGH_TEMP_C) | (h > RATE_HIGH_HUMIDITY_PCT), F.lit(HEALTH_LABELS[0]))
            .when(t > RATE_MEDIUM_TEMP_C, F.lit(HEALTH_LABELS[1]))
            .otherwise(F.lit(HEALTH_LABELS[2])))


# ------------------------------------------------------------- transit family

def environmental_risk(t: str | Column = "temperature_c", h: str | Column = "humidity_pct") -> Column:
    """HIGH, MEDIUM or LOW from the unrounded temperature and humidity."""
    t, h = _col(t), _col(h)
    return (F.when((t > RISK_HIGH_TEMP_C) | (h > RISK_HIGH_HUMIDITY_PCT), F.lit("HIGH"))
            .when((t > RISK_MEDIUM_TEMP_C) | (h > RISK_MEDIUM_HUMIDITY_PCT), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def time_to_spoilage(t: str | Column = "temperature_c", h: str | Column = "humidity_pct") -> Column:
    """Hours of shelf life left: 8, 16, 24 or 48 (int)."""
    t, h = _col(t), _col(h)
    expr = None
    for temp_above, humidity_above, hours in SHELF_LIFE_TIERS:
        cond = (t > temp_above) | (h > humidity_above)
        expr = F.when(cond, F.lit(hours)) if expr is None else expr.when(cond, F.lit(hours))
    return expr.otherwise(F.lit(SHELF_LIFE_DEFAULT_HOURS)).cast("int")


def container_status(hours: str | Column = "time_to_spoilage_hours",
                     travel: str | Column = "travel_time_hours",
                     risk: str | Column = "environmental_risk") -> Column:
    """AT RISK when the cargo spoils before arrival; WARNING when the air is bad; else SAFE.

    An unknown route (null travel time) is never AT RISK.
    """
    hours, travel, risk = _col(hours), _col(travel), _col(risk)
    return (F.when(hours <= travel, F.lit(STATUS_AT_RISK))
            .when(risk == "HIGH", F.lit(STATUS_WARNING))
            .otherwise(F.lit(STATUS_SAFE)))


def arbitrage_value(hours: str | Column = "time_to_spoilage_hours",
                    travel: str | Column = "travel_time_hours",
                    price: str | Column = "price_per_kg",
                    premium: str | Column = "quality_premium") -> Column:
    """Premium per kg at stake on a trip that will spoil: ``round(price * (premium - 1), 2)``.

    Zero when the trip is not at risk or the premium does not exceed 1; null
    when it is at risk with a premium above 1 but the price is unknown.
    Decimal arithmetic throughout, rounded half away from zero (decimal(12,2)).
    """
    hours, travel, price, premium = _col(hours), _col(travel), _col(price), _col(premium)
    value = (F.when((hours <= travel) & (premium > 1), price * (premium - _dec(Decimal(1), 4, 2)))
             .otherwise(_dec(Decimal(0), 4, 2)))
    return F.round(value, 2).cast(DecimalType(12, 2))


def reroute_label(status: str | Column = "container_status") -> Column:
    """Label of a best-ranked option: reroute now, consider it, or no action."""
    status = _col(status)
    return (F.when(status == STATUS_AT_RISK, F.lit(REROUTE_NOW))
            .when(status == STATUS_WARNING, F.lit(REROUTE_CONSIDER))
            .otherwise(F.lit(NO_ACTION)))


def route_sort_value(status: str | Column = "container_status",
                     travel: str | Column = "travel_time_hours",
                     distance: str | Column = "distance_km") -> Column:
    """Ranking key of an alternative: travel hours when at risk, else kilometres.

    The two units are compared as plain numbers, as the ranking always has.
    """
    return F.when(_col(status) == STATUS_AT_RISK, _col(travel)).otherwise(_col(distance))
