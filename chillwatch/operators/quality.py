"""Declarative data checks: not-null and accepted-values, reported one row per check.

All checks on one model are evaluated in a single aggregate pass over it
(``count_if`` per check), then unpivoted into report rows, so a model is
scanned once however many checks it has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "check", "failures", "passed"]


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # "not_null" or "accepted_values"
    values: tuple[str, ...] = ()

    def failures(self):
        c = F.col(self.column)
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        return F.count_if(c.isNotNull() & ~c.isin(*self.values))


class DataCheckFailed(RuntimeError):
    """Raised when a build's data checks do not all pass."""


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Report ``(model, column_name, check, failures, passed)`` for every check."""
    reports = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        counts = df.agg(*[c.failures().alias(f"_f{i}") for i, c in enumerate(mine)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                     F.lit(c.kind).alias("check"), F.col(f"_f{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(mine)]))
        reports.append(counts.select(stack.alias("_r")).select("_r.*"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report.withColumn("passed", F.col("failures") == 0)


def all_passed(report: DataFrame) -> bool:
    """Whether every check in ``report`` passed (one tiny aggregate reaches the driver)."""
    row = report.agg(F.count_if(~F.col("passed")).alias("failed")).first()
    return row["failed"] == 0


def require_all_passed(report: DataFrame) -> None:
    """Fail the build when any check failed."""
    failed = report.where(~F.col("passed")).select("model", "column_name", "check", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.model}.{r.column_name} {r.check} ({r.failures})" for r in failed)
        raise DataCheckFailed(f"data checks failed: {detail}")


# The checks declared on each model family.
TRANSIT_CHECKS = [
    *[Check("risk_telemetry", c, "not_null") for c in
      ("container_id", "commodity", "temperature_c", "humidity_pct", "event_timestamp", "environmental_risk")],
    Check("risk_telemetry", "environmental_risk", "accepted_values", ("LOW", "MEDIUM", "HIGH")),
]

RATE_CHECKS = [
    Check("spoilage_risk", "container_id", "not_null"),
    Check("spoilage_risk", "telemetry_at", "not_null"),
    Check("spoilage_risk", "container_health_status", "accepted_values", ("OPTIMAL", "MEDIUM_RISK", "HIGH_RISK")),
    Check("rate_arbitrage", "container_id", "not_null"),
]
