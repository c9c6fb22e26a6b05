"""Telemetry message handling: validate, route, decode, check loadability, encode.

A message goes through three stages, each a column-wise step over a
DataFrame of ``(partition, offset, published_at, value)`` rows:

1. :func:`validate` – is it a JSON object with the eight keys and a
   temperature within bounds? First failure wins; the error text says why.
2. :func:`decode` – typed reading columns from a valid message.
3. :func:`load_reason` – would the raw table accept it (parsable event time,
   text within the column lengths, numbers where numbers belong)?

Everything runs inside whole-stage code generation; no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.functions import messages as M
from chillwatch.schemas import READING_COLUMNS

MALFORMED, MISSING_FIELDS, TEMPERATURE_OUT_OF_BOUNDS = "malformed", "missing_fields", "temperature_out_of_bounds"
BAD_TIMESTAMP, VALUE_TOO_LONG, BAD_NUMBER = "bad_timestamp", "value_too_long", "bad_number"
LOADED = "loaded"
OUTCOMES = (LOADED, MALFORMED, MISSING_FIELDS, TEMPERATURE_OUT_OF_BOUNDS, BAD_TIMESTAMP, VALUE_TOO_LONG, BAD_NUMBER)
OUTCOME_METRICS = "message_outcomes"

VALIDATION_COLUMNS = ["partition", "offset", "is_valid", "error_kind", "error", "missing_fields"]
DECODED_COLUMNS = ["partition", "offset", "container_id", "commodity", "origin", "destination",
                   "temperature_c", "humidity_pct", "vibration_g", "timestamp_text", "event_timestamp"]


def with_parsed(messages: DataFrame) -> DataFrame:
    """Attach the parsed message (``_v``) and its key list (``_keys``)."""
    # A repeated key is legal JSON; its last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = M.with_parsed(messages, "value", "_v")
    return parsed.withColumn("_keys", M.object_keys(F.col("_v")))


def _validation(parsed: DataFrame) -> DataFrame:
    # What several verdicts need is a column of its own, so that it is worked out once per message.
    required = F.array(*[F.lit(k) for k in M.REQUIRED_KEYS])
    missing = F.sort_array(F.array_except(required, F.coalesce(F.col("_keys"), F.array().cast("array<string>"))))
    read = (parsed.withColumns({"_missing": missing, "_temperature": M.field(F.col("_v"), "temperature_c")})
            .withColumn("_degrees", M.as_double(F.col("_temperature"))))
    missing, t = F.col("_missing"), F.col("_degrees")
    in_bounds = F.coalesce(~F.isnan(t) & (t >= M.TEMPERATURE_MIN_C) & (t <= M.TEMPERATURE_MAX_C), F.lit(False))
    kind = (F.when(F.col("_v").isNull() | F.col("_keys").isNull(), F.lit(MALFORMED))
            .when(F.size(missing) > 0, F.lit(MISSING_FIELDS))
            .when(~in_bounds, F.lit(TEMPERATURE_OUT_OF_BOUNDS)))
    is_kind = lambda k: F.col("error_kind") == k
    error = (F.when(is_kind(MALFORMED), F.lit("Malformed message: not a JSON object"))
             .when(is_kind(MISSING_FIELDS), F.concat(F.lit("Missing mandatory fields: "), M.missing_keys_text(missing)))
             .when(is_kind(TEMPERATURE_OUT_OF_BOUNDS),
                   F.concat(F.lit("Temperature value out of bounds: "), M.json_text(F.col("_temperature")))))
    return read.withColumn("error_kind", kind).select(
        *parsed.columns, "error_kind", error.alias("error"),
        F.when(is_kind(MALFORMED), F.array().cast("array<string>")).otherwise(missing).alias("missing_fields"),
        F.col("error_kind").isNull().alias("is_valid"))


def validate(messages: DataFrame) -> DataFrame:
    """One row per message: whether it is valid, the error kind and text, and the missing keys."""
    return _validation(with_parsed(messages)).select(*VALIDATION_COLUMNS)


def _decoded_columns(v: Column) -> list[Column]:
    cols = [M.as_text(M.field(v, k)).alias(k) for k in M.STRING_KEYS]
    cols += [M.as_double(M.field(v, k)).alias(k) for k in M.NUMBER_KEYS]
    ts_text = M.as_text(M.field(v, "timestamp"))
    cols += [ts_text.alias("timestamp_text"), M.read_event_time(ts_text).alias("event_timestamp")]
    return cols


def _load_reason(decoded: DataFrame) -> Column:
    v = F.col("_v")
    too_long = ((F.length("container_id") > M.MAX_ID_CHARS) | (F.length("commodity") > M.MAX_ID_CHARS)
                | (F.length("origin") > M.MAX_PLACE_CHARS) | (F.length("destination") > M.MAX_PLACE_CHARS))

    def not_number(k):
        # Only a field that holds no number is looked at again.
        f = M.field(v, k)
        return F.col(k).isNull() & f.isNotNull() & ~F.coalesce(F.is_variant_null(f), F.lit(False))

    return (F.when(F.col("timestamp_text").isNotNull() & F.col("event_timestamp").isNull(), F.lit(BAD_TIMESTAMP))
            .when(F.coalesce(too_long, F.lit(False)), F.lit(VALUE_TOO_LONG))
            .when(not_number("humidity_pct") | not_number("vibration_g"), F.lit(BAD_NUMBER)))


def classify(messages: DataFrame) -> DataFrame:
    """Every message with its validation verdict, decoded fields and load verdict.

    Columns: the input columns, ``error_kind``, ``error``, ``missing_fields``,
    ``is_valid``, the decoded fields, ``load_reason`` (null when loadable) and
    ``outcome`` (``loaded``, an error kind or a load reason).
    """
    checked = _validation(with_parsed(messages))
    decoded = checked.select("*", *_decoded_columns(F.col("_v")))
    reason = F.when(F.col("is_valid"), _load_reason(decoded))
    out = decoded.withColumn("load_reason", reason)
    classified = (out.withColumn("outcome", F.coalesce("error_kind", "load_reason", F.lit(LOADED)))
                  .drop("_v", "_keys"))
    # Per-outcome message counts, reported with every action on the result. Filters on
    # the outcome stay above this point, so each message is parsed and checked once.
    return classified.observe(OUTCOME_METRICS, *[
        F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])


def decode(messages: DataFrame) -> DataFrame:
    """Typed reading columns of every valid message."""
    return classify(messages).where(F.col("is_valid")).select(*DECODED_COLUMNS)


def dead_letters(classified: DataFrame) -> DataFrame:
    """Rejected messages with their original text and the validation error."""
    return classified.where(~F.col("is_valid")).select(
        "partition", "offset", F.col("value").alias("corrupted_event"), "error_kind", "error")


def load_rejects(classified: DataFrame) -> DataFrame:
    """Valid messages the raw table cannot accept, with the reason."""
    return classified.where(F.col("load_reason").isNotNull()).select(
        "partition", "offset", F.col("load_reason").alias("reason"), "value")


def loadable_readings(classified: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Raw-table rows of valid, loadable messages, stamped with the load time and their place in the topic."""
    stamp = load_time if load_time is not None else F.localtimestamp()
    return classified.where(F.col("outcome") == LOADED).select(*READING_COLUMNS, stamp.alias("ingested_at"),
                                                            "partition", "offset")


def route(classified: DataFrame) -> DataFrame:
    """Producer-side routing: valid messages to ``telemetry`` unchanged, others to ``dead_letter``.

    A dead letter's payload is a JSON object ``{corrupted_event, error}``.
    """
    wrapped = F.to_json(F.struct(F.col("value").alias("corrupted_event"), F.col("error").alias("error")),
                        {"ignoreNullFields": "false"})
    return classified.select(
        "partition", "offset",
        F.when(F.col("is_valid"), F.lit("telemetry")).otherwise(F.lit("dead_letter")).alias("sink"),
        F.when(F.col("is_valid"), F.col("value")).otherwise(wrapped).alias("payload"))


def encode(readings: DataFrame) -> DataFrame:
    """Readings as eight-key JSON messages; nulls written as JSON null, time as ISO-8601 with +00:00."""
    ts = F.when(F.col("event_timestamp").isNotNull(),
                F.concat(F.date_format("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")))
    body = F.struct(*[F.col(c) for c in READING_COLUMNS if c != "event_timestamp"], ts.alias("timestamp"))
    return readings.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def redeliveries(messages: DataFrame) -> DataFrame:
    """Message texts published at two or more positions."""
    return (messages.groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                                          F.min("published_at").alias("first_published_at"),
                                          F.max("published_at").alias("last_published_at"))
            .where(F.col("copies") >= 2))


def quality_summary(classified: DataFrame) -> DataFrame:
    """Messages per publish day and outcome."""
    return (classified.groupBy(F.to_date("published_at").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))
