"""Model builds with their data checks, and the quality gate in front of the alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillwatch.operators import quality as Q
from chillwatch.operators import rate as R
from chillwatch.operators import transit as T
from chillwatch.operators.outage import FILLED, repair_readings
from chillwatch.session import new_work_dir
from chillwatch.sources import sinks
from chillwatch.sources.tables import read_table


@dataclass
class Build:
    """Models of one build, published under their names, and their check report."""
    models: dict[str, DataFrame]
    report: DataFrame

    def passed(self) -> bool:
        return Q.all_passed(self.report)


def publish(models: dict[str, DataFrame], table_dir: str | None = None) -> dict[str, DataFrame]:
    """Expose each model to SQL clients.

    Without ``table_dir`` each model becomes a temporary view (computed when
    read, like a SQL view). With it, each model is written as a parquet table
    ``<table_dir>/<name>`` and the view reads that table.
    """
    published = {}
    for name, df in models.items():
        if table_dir:
            path = f"{table_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            df = df.sparkSession.read.parquet(path)
        df.createOrReplaceTempView(name)
        published[name] = df
    return published


def build_transit(raw: DataFrame, prices: DataFrame, routes: DataFrame,
                  table_dir: str | None = None) -> Build:
    """Build risk_telemetry, transit_arbitrage and reroute_recommendations; check risk_telemetry."""
    transit = T.transit_arbitrage(raw, prices, routes)
    models = {
        "risk_telemetry": T.risk_telemetry(raw),
        "transit_arbitrage": transit,
        "reroute_recommendations": T.reroute_recommendations(
            T.reading_best_options(transit, prices, routes)),
    }
    models = publish(models, table_dir)
    return Build(models, Q.run_checks(models, Q.TRANSIT_CHECKS))


def build_rate(raw: DataFrame, prices: DataFrame, table_dir: str | None = None) -> Build:
    """Build clean_telemetry, spoilage_risk and rate_arbitrage and check them."""
    clean = R.clean_telemetry(raw)
    risk = R.spoilage_risk(clean)
    models = {"clean_telemetry": clean, "spoilage_risk": risk, "rate_arbitrage": R.rate_arbitrage(risk, prices)}
    models = publish(models, table_dir)
    return Build(models, Q.run_checks(models, Q.RATE_CHECKS))


def _transit_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "raw_readings"), read_table(spark, data_dir, "market_prices"),
            read_table(spark, data_dir, "route_distances"))


def transit_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven check rows of a transit build (models published as views)."""
    return build_transit(*_transit_inputs(spark, data_dir)).report


def rate_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four check rows of a rate build (models published as views)."""
    return build_rate(read_table(spark, data_dir, "raw_readings"), R.price_list(spark)).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine not-null checks of the staging and mart models."""
    raw = read_table(spark, data_dir, "raw_readings")
    risk = R.spoilage_risk(R.clean_telemetry(raw))
    models = {"risk_telemetry": T.risk_telemetry(raw), "spoilage_risk": risk,
              "rate_arbitrage": R.rate_arbitrage(risk, R.price_list(spark), len(R.DEFAULT_PRICES))}
    checks = [c for c in Q.TRANSIT_CHECKS + Q.RATE_CHECKS if c.kind == "not_null"]
    return Q.run_checks(models, checks).select("model", "column_name", "failures", "passed")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two accepted-values checks on the risk label columns."""
    raw = read_table(spark, data_dir, "raw_readings")
    models = {"risk_telemetry": T.risk_telemetry(raw),
              "spoilage_risk": R.spoilage_risk(R.clean_telemetry(raw))}
    checks = [c for c in Q.TRANSIT_CHECKS + Q.RATE_CHECKS if c.kind == "accepted_values"]
    return Q.run_checks(models, checks).select("model", "column_name", "failures", "passed")


def gated(alerts: DataFrame, build: Build) -> DataFrame:
    """``alerts`` when every check of ``build`` passed, else no rows."""
    return alerts if build.passed() else alerts.where(F.lit(False))


def recover_sensor_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable readings, repaired, and the others with a reason to a quarantine table; return the usable ones.

    The transit checks run on what was written and have to pass.
    """
    work = new_work_dir(spark, "outage")
    repaired = sinks.materialize(repair_readings(read_table(spark, data_dir, "raw_readings")), f"{work}/repaired")
    repaired.where("reason IS NOT NULL").drop(*FILLED.values()).write.parquet(f"{work}/quarantine")
    usable = repaired.where("reason IS NULL").drop("reason")
    Q.require_all_passed(Q.run_checks({"risk_telemetry": T.risk_telemetry(usable)}, Q.TRANSIT_CHECKS))
    return usable
