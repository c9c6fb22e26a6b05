"""Alerts: from reroute recommendations to a prioritised, fingerprinted digest.

* :func:`actionable_alerts` – recommendations that call for action.
* :func:`prioritise` – alert numbers in digest order (urgent first, then by id).
* :func:`alert_blocks` – each alert as its text block.
* :func:`alert_counts` – urgent and total counts and the subject line.
* :func:`fingerprint` – one SHA-256 signature of the whole alert set.
* :func:`digest` – subject and body covering every alert.
* :func:`change_decision` – whether to send, and what state to keep.

Nothing here gathers the alert set on the driver or in one task except the
digest body itself, which is by definition one string: its blocks are joined
per range of alert numbers first, then the ranges are joined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.functions import rules
from chillwatch.functions.text import canonical, display
from chillwatch.operators.ranking import distributed_row_number
from chillwatch.operators.transit import RECOMMENDATION_COLUMNS

DEFAULT_TITLE = "Reroute Alert"
RULE_WIDTH = 45
BLOCKS_PER_RANGE = 1000
FINGERPRINT_BUCKETS_HEX = 3  # 16**3 buckets of row hashes

# Label and column of each line of an alert block, in print order (with a unit suffix).
BLOCK_LINES = (
    ("Container: ", "container_id", ""),
    ("Commodity: ", "commodity", ""),
    ("Origin: ", "origin", ""),
    ("Current Destination: ", "current_destination", ""),
    ("Recommended Market: ", "alternative_market", ""),
    ("Temperature: ", "temperature_c", " C"),
    ("Humidity: ", "humidity_pct", " %"),
    ("Container Status: ", "container_status", ""),
    ("Distance: ", "distance_km", " km"),
    ("Travel Time: ", "travel_time_hours", " hours"),
    ("Price/kg: ", "price_per_kg", ""),
    ("Quality Premium: ", "quality_premium", ""),
    ("Recommendation: ", "reroute_recommendation", ""),
)


def actionable_alerts(recommendations: DataFrame) -> DataFrame:
    """Recommendations labelled reroute now or consider rerouting (filtered after ranking)."""
    return recommendations.where(F.col("reroute_recommendation").isin(*rules.ACTIONABLE))


def prioritise(alerts: DataFrame, by: str | None = None) -> DataFrame:
    """Number alerts 1..n: urgent reroutes first, then by container id (code-point order, null last).

    With ``by`` there is a set of alerts for each value of that column, and each is numbered by itself.
    """
    order = [F.when(F.col("reroute_recommendation") == rules.REROUTE_NOW, 1).otherwise(2).asc(),
             F.col("container_id").asc_nulls_last()]
    numbered = distributed_row_number(alerts.withColumn("_all", F.lit(0)), by or "_all", order, "alert_no")
    return numbered.select(*[by] if by else [], "alert_no", *RECOMMENDATION_COLUMNS)


def block_text(prioritised: DataFrame) -> Column:
    """The 16-line text block of one alert, ending with a newline."""
    types = {f.name: f.dataType for f in prioritised.schema.fields}
    lines = [F.concat(F.lit("Alert #"), F.col("alert_no").cast("string"))]
    for label, col, suffix in BLOCK_LINES:
        lines.append(F.concat(F.lit(label), display(F.col(col), types[col]), F.lit(suffix)))
    lines += [F.lit("-" * RULE_WIDTH), F.lit("")]
    return F.concat_ws("\n", *lines)


def alert_blocks(prioritised: DataFrame) -> DataFrame:
    """Each alert as its text block."""
    return prioritised.select("alert_no", block_text(prioritised).alias("block"))


def subject(urgent: Column, total: Column, title: str = DEFAULT_TITLE) -> Column:
    return F.concat(F.lit(f"[{title}] "), urgent.cast("string"), F.lit(" urgent reroute(s) - "),
                    total.cast("string"), F.lit(" total recommendation(s)"))


def alert_counts(alerts: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Exactly one row: urgent and total alerts and the subject line."""
    counts = alerts.agg(F.count_if(F.col("reroute_recommendation") == rules.REROUTE_NOW).alias("urgent"),
                        F.count(F.lit(1)).alias("total"))
    return counts.select("urgent", "total", subject(F.col("urgent"), F.col("total"), title).alias("subject"))


def row_hash(alerts: DataFrame) -> Column:
    """SHA-256 of one alert's 13 values (numbers canonical, nulls kept as JSON null)."""
    types = {f.name: f.dataType for f in alerts.schema.fields}
    body = F.struct(*[canonical(F.col(c), types[c]).alias(c) for c in RECOMMENDATION_COLUMNS])
    return F.sha2(F.to_json(body, {"ignoreNullFields": "false"}), 256)


def fingerprint(alerts: DataFrame, *by: str) -> DataFrame:
    """Exactly one row: the alert count and a signature of the set ('' when empty); with ``by`` one for each set.

    Row hashes are grouped by their leading hex digits; each group's sorted
    hashes are hashed, then the sorted group hashes are hashed. The result
    depends only on the set of rows, not on order or partitioning, and no
    step holds more than one bucket of hashes.
    """
    hashed = alerts.select(*by, row_hash(alerts).alias("_h"))
    buckets = (hashed.groupBy(*by, F.substring("_h", 1, FINGERPRINT_BUCKETS_HEX).alias("_b"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sha2(F.array_join(F.array_sort(F.collect_list("_h")), ""), 256).alias("_bh")))
    top = buckets.groupBy(*by).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("alerts"),
                      F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat("_b", F.lit(":"), "_bh"))), ";"),
                             256).alias("_sig"))
    return top.select(*by, "alerts", F.when(F.col("alerts") == 0, F.lit("")).otherwise(F.col("_sig")).alias("signature"))


def digest(prioritised: DataFrame, title: str = DEFAULT_TITLE, by: tuple[str, ...] = ()) -> DataFrame:
    """Zero rows without alerts; else one row with subject, body, alerts and urgent; with ``by`` one for each set."""
    blocks = prioritised.select(*by, "alert_no", block_text(prioritised).alias("block"),
                                (F.col("reroute_recommendation") == rules.REROUTE_NOW).alias("_urgent"))
    ranges = (blocks.groupBy(*by, ((F.col("alert_no") - 1) / BLOCKS_PER_RANGE).cast("bigint").alias("_r"))
              .agg(F.array_join(F.array_sort(F.collect_list(F.struct("alert_no", "block"))).getField("block"),
                                "\n").alias("_text"),
                   F.count(F.lit(1)).alias("_n"), F.count_if("_urgent").alias("_u")))
    header = f"{title.upper()}\n{'=' * RULE_WIDTH}\n\n"
    whole = ranges.groupBy(*by).agg(
        F.concat(F.lit(header), F.array_join(
            F.array_sort(F.collect_list(F.struct("_r", "_text"))).getField("_text"), "\n")).alias("body"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("urgent"))
    return (whole.where(F.col("alerts") > 0)
            .select(*by, subject(F.col("urgent"), F.col("alerts"), title).alias("subject"), "body", "alerts", "urgent"))


def change_decision(fp: DataFrame, previous: str | None, send_ok: bool = True) -> DataFrame:
    """Send or not, given the stored signature: one row of alerts, signature, attempted, sent, state_after."""
    prev = F.lit(previous).cast("string")
    empty = F.col("alerts") == 0
    same = F.coalesce(F.col("signature") == prev, F.lit(False))
    attempted = ~empty & ~same
    sent = attempted & F.lit(bool(send_ok))
    state_after = (F.when(empty, F.lit("")).when(same, prev)
                   .when(sent, F.col("signature")).otherwise(prev))
    return fp.select("alerts", "signature", attempted.alias("attempted"), sent.alias("sent"),
                     state_after.alias("state_after"))


# ------------------------------------------------------------ run-log replay

def _hash_parts(h: Column) -> tuple[Column, Column]:
    """Two 60-bit integers from a hex SHA-256, as decimals that sum without overflow."""
    part = lambda start: F.conv(F.substring(h, start, 15), 16, 10).cast("decimal(38,0)")
    return part(1), part(16)


def replay_runs(raw: DataFrame, prices: DataFrame, routes: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay a log of alert runs over the data each run saw (readings loaded by its start).

    Per run: whether the seven transit checks pass, the actionable alert and
    urgent counts, whether the alert set changed since the stored signature
    and whether the digest was sent. The stored signature is carried from run
    to run: a passing run stores '' when it has no alerts and its own set when
    it sends; otherwise the state is kept.

    The work is incremental rather than one pipeline per run: each reading
    counts from the first run that sees it, each container's best option is
    a running minimum over runs (one row per container and run with new data,
    so a hot container holds at most one row per run), and the counts and the
    set signature of every run are running sums of per-run changes. Only the
    run log itself (one row per run) is ordered in a single partition.
    """
    from pyspark.sql import Window
    from chillwatch.operators import transit as T
    from chillwatch.operators.joins import bounded_broadcast

    spark = raw.sparkSession
    log = runs.dropDuplicates(["run_id"])
    order = Window.orderBy("started_at", "run_id")
    log = log.withColumn("run_no", F.row_number().over(order))
    first = log.where(F.col("run_no") == 1).select("started_at").first()
    if first is None:
        return log.select("run_id", "started_at", F.lit(None).cast("boolean").alias("gate_passed"),
                          F.lit(0).cast("bigint").alias("alerts"), F.lit(0).cast("bigint").alias("urgent"),
                          F.lit(False).alias("changed"), F.lit(False).alias("sent"))
    first_start = first["started_at"]

    # Run intervals (previous start, start], cut into hour buckets for an equi-join.
    intervals = (log.withColumn("_prev", F.lag("started_at").over(order)).where(F.col("_prev").isNotNull())
                 .select("run_no", "_prev", "started_at",
                         F.explode(F.sequence(F.date_trunc("hour", "_prev"), F.date_trunc("hour", "started_at"),
                                              F.expr("INTERVAL 1 HOUR"))).alias("_bucket")))
    iv = bounded_broadcast(intervals.select(F.col("_bucket").alias("_ib"), F.col("run_no").alias("_irun"),
                                            F.col("_prev").alias("_iprev"), F.col("started_at").alias("_istart")))
    t = F.col("ingested_at")
    timed = raw.withColumn("_b", F.date_trunc("hour", t))
    timed = timed.join(iv, (timed["_b"] == iv["_ib"]) & (t > iv["_iprev"]) & (t <= iv["_istart"]), "left")
    seen = timed.withColumn("run_first", F.when(t <= F.lit(first_start), F.lit(1)).otherwise(F.col("_irun")))
    seen = seen.where(F.col("run_first").isNotNull()).drop("_b", "_ib", "_irun", "_iprev", "_istart")

    # Gate: the first load time of a reading that fails a not-null check.
    failing = (F.col("container_id").isNull() | F.col("commodity").isNull() | F.col("temperature_c").isNull()
               | F.col("humidity_pct").isNull() | F.col("event_timestamp").isNull())
    first_fail = raw.where(failing).agg(F.min("ingested_at").alias("f")).first()["f"]

    transit = T.transit_arbitrage(seen, prices, routes, carry=("run_first",))
    options = T.reading_best_options(transit, prices, routes, carry=("run_first",))
    per_run = options.groupBy("container_id", "run_first").agg(F.min(T.rank_struct()).alias("_best"))
    running = Window.partitionBy("container_id").orderBy("run_first")
    cum = per_run.withColumn("_cum", F.min("_best").over(running.rowsBetween(Window.unboundedPreceding, 0)))
    best = cum.select("container_id", "run_first", *[F.col(f"_cum.{c}").alias(c) for c in T.OPTION_COLUMNS
                                                     if c != "container_id"])
    labelled = best.withColumn("reroute_recommendation", rules.reroute_label())
    actionable = F.col("reroute_recommendation").isin(*rules.ACTIONABLE)
    h1, h2 = _hash_parts(row_hash(labelled))
    state = labelled.select(
        "container_id", "run_first",
        actionable.cast("int").alias("_a"),
        (F.col("reroute_recommendation") == rules.REROUTE_NOW).cast("int").alias("_u"),
        F.when(actionable, h1).otherwise(F.lit(0).cast("decimal(38,0)")).alias("_h1"),
        F.when(actionable, h2).otherwise(F.lit(0).cast("decimal(38,0)")).alias("_h2"))
    deltas = state.select("run_first", *[
        (F.col(c) - F.coalesce(F.lag(c).over(running), F.lit(0))).alias(c) for c in ("_a", "_u", "_h1", "_h2")])
    changes = deltas.groupBy("run_first").agg(*[F.sum(c).alias(c) for c in ("_a", "_u", "_h1", "_h2")])

    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    timeline = log.join(changes, log["run_no"] == changes["run_first"], "left")
    timeline = timeline.select(
        "run_id", "started_at", "send_ok", "run_no",
        *[F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c) for c in ("_a", "_u", "_h1", "_h2")])
    gate = F.lit(True) if first_fail is None else (F.col("started_at") < F.lit(first_fail))
    sig = F.concat_ws(":", F.col("_a").cast("string"), F.col("_h1").cast("string"), F.col("_h2").cast("string"))
    stored = (F.when(gate & (F.col("_a") == 0), F.lit(""))
              .when(gate & F.col("send_ok"), sig))
    before = F.last(stored, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    result = timeline.select("run_id", "started_at", "send_ok", gate.alias("gate_passed"),
                             F.col("_a").cast("bigint").alias("alerts"), F.col("_u").cast("bigint").alias("urgent"),
                             sig.alias("_sig"), before.alias("_before"))
    changed = (F.col("gate_passed") & (F.col("alerts") > 0)
               & (F.col("_before").isNull() | (F.col("_before") == "") | (F.col("_before") != F.col("_sig"))))
    return result.select("run_id", "started_at", "gate_passed", "alerts", "urgent", changed.alias("changed"),
                         (changed & F.col("send_ok")).alias("sent"))
