"""Column expressions over telemetry messages (UTF-8 JSON text).

A message is parsed once into a VARIANT. Producers may write NaN and Infinity
as bare tokens; the JSON reader takes them as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight keys every telemetry message must carry.
REQUIRED_KEYS = ("container_id", "commodity", "origin", "destination",
                 "temperature_c", "humidity_pct", "vibration_g", "timestamp")
STRING_KEYS = ("container_id", "commodity", "origin", "destination")
NUMBER_KEYS = ("temperature_c", "humidity_pct", "vibration_g")

TEMPERATURE_MIN_C, TEMPERATURE_MAX_C = -20.0, 50.0
MAX_ID_CHARS, MAX_PLACE_CHARS = 50, 100

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# ISO-8601 date and time, optional seconds, fraction and zone; checked before the cast so
# that words the timestamp cast would accept (today, yesterday) are rejected.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def with_parsed(messages: DataFrame, value: str, parsed: str) -> DataFrame:
    """``messages`` with ``parsed``: the text ``value`` as a VARIANT, or null when it is not JSON from end to end."""
    # The reader stops behind the first value it can read. A hash behind the text shows that it got to the end: as the
    # second of two elements of one array, which no text can bring about by closing the array itself.
    seal, read = F.xxhash64(value), f"_{parsed}"
    sealed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(","), seal, F.lit("]")), "variant")
    whole = (F.try_variant_get(read, "$[1]", "long") == seal) & F.try_variant_get(read, "$[2]", "variant").isNull()
    return messages.withColumn(read, sealed).withColumn(parsed, F.when(whole, F.try_variant_get(read, "$[0]", "variant"))).drop(read)


def object_keys(parsed: Column) -> Column:
    """Top-level keys of a JSON object; null when the message is not an object."""
    return F.map_keys(F.try_variant_get(parsed, "$", "map<string,variant>"))


def field(parsed: Column, key: str) -> Column:
    """One top-level field as a VARIANT (null when absent, a variant null when JSON null)."""
    return F.variant_get(parsed, f"$.{key}", "variant")


def is_number(f: Column) -> Column:
    """True when a field holds a JSON number (non-finite tokens included)."""
    t = F.schema_of_variant(f)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def as_double(f: Column) -> Column:
    """The field as a double when it is a JSON number, else null."""
    return F.when(is_number(f), F.try_variant_get(f, "$", "double"))


def as_text(f: Column) -> Column:
    """The field as text: a JSON string unchanged, another scalar as its JSON text, null as null."""
    return F.try_variant_get(f, "$", "string")


def json_text(f: Column) -> Column:
    """The field as it would print in an error message."""
    return (F.when(f.isNull(), F.lit("None"))
            .when(is_number(f), F.regexp_replace(F.to_json(f), '"', ""))
            .otherwise(F.to_json(f)))


def missing_keys_text(missing: Column) -> Column:
    """``{'a', 'b'}`` from a sorted array of one or more key names."""
    return F.concat(F.lit("{'"), F.array_join(missing, "', '"), F.lit("'}"))


def read_event_time(text: Column) -> Column:
    """ISO-8601 date-time text to a zone-less timestamp, keeping the written wall-clock time."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))
