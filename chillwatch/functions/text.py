"""Text rendering of alert values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType


def plain_double(c: Column) -> Column:
    """A double as the shortest plain decimal that reads back exactly, at least one fractional digit.

    13.0, 12.345, 0.0001 and 12345678.0 (never exponent notation); NaN and
    infinities print as ``nan``, ``inf`` and ``-inf``.
    """
    shortest = c.cast("string")
    # An exponent form such as -1.25E-7: move the point through the digits.
    part = lambda k: F.regexp_extract(shortest, r"^(-?)(\d)\.(\d+)E(-?\d+)$", k)
    sign, digits, power = part(1), F.concat(part(2), F.regexp_replace(part(3), "^0$", "")), part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    after = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(after == "", F.lit("0")).otherwise(after))
    moved = F.concat(sign, F.when(power < 0, small).otherwise(large))
    plain = F.when(shortest.contains("E"), moved).otherwise(shortest)
    return (F.when(F.isnan(c), F.lit("nan"))
            .when(c == float("inf"), F.lit("inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .otherwise(plain))


def display(c: Column, data_type: DataType) -> Column:
    """A value as it prints in a digest: doubles plain, decimals with their scale, null as None."""
    if isinstance(data_type, (DoubleType, FloatType)):
        text = plain_double(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def canonical(c: Column, data_type: DataType) -> Column:
    """A value in a form where numbers equal as numbers print the same (1.1 and 1.10)."""
    if isinstance(data_type, (DecimalType, DoubleType, FloatType)):
        return c.cast("double") + F.lit(0.0)  # -0.0 becomes 0.0
    return c
