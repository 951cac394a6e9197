"""SAS day numbers, numeric narrowing and text dates as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS counts days from this date.
SAS_EPOCH = "1960-01-01"

_INT_MIN = -2147483648.0
_INT_LIMIT = 2147483648.0

_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_int(c: Column | str) -> Column:
    """Double to int, truncated toward zero; NaN, null or out of range give null."""
    return _col(c).try_cast("int")


def floor_to_int(c: Column | str) -> Column:
    """Double to int rounded down (a half day falls to the earlier day).

    ``floor(NaN)`` is 0 in Spark, so NaN is mapped to null first; values outside
    the int range give null instead of overflowing.
    """
    x = _col(c)
    in_range = (~F.isnan(x)) & (x >= F.lit(_INT_MIN)) & (x < F.lit(_INT_LIMIT))
    return F.when(in_range, F.floor(x).cast("int"))


def numeric_code_to_text(c: Column | str) -> Column:
    """A numeric code as decimal text without a fraction: 582.0 gives '582'."""
    return truncate_to_int(c).cast("string")


def sas_days_to_date(c: Column | str, zero_is_null: bool = False) -> Column:
    """SAS day number (days since 1960-01-01) to a date; fractions round down.

    ``zero_is_null`` restores the behaviour of treating day 0 as missing.
    """
    days = floor_to_int(c)
    result = F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    if zero_is_null:
        result = F.when(days != 0, result)
    return result


def date_to_sas_days(c: Column | str) -> Column:
    """Date to SAS day number."""
    return F.datediff(_col(c), F.lit(SAS_EPOCH).cast("date"))


def text_date_to_sas_days(c: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """Compact text date to a SAS day number.

    Everything from the first '.' is dropped (a number printed as ``20160401.0``
    still reads).  The remaining text must be exactly the pattern's digits;
    empty, short, non-digit or impossible dates (20160431, year 0000) give
    null.
    """
    text = F.substring_index(_col(c), ".", 1)
    digits = len(pattern)
    readable = text.rlike(f"^[0-9]{{{digits}}}$")
    # Calendar years start at 1: a year of 0000 is not a date.
    year_at = pattern.find("yyyy")
    if year_at >= 0:
        readable = readable & (F.substring(text, year_at + 1, 4) != F.lit("0000"))
    return F.when(readable, date_to_sas_days(F.try_to_date(text, pattern)))


def parse_decimal_text(c: Column | str) -> Column:
    """Text to double: trimmed decimal number, or 'nan' in any case for NaN.

    Null, empty or anything else (including Java-style suffixes like ``1.0d``)
    gives null.
    """
    text = F.trim(_col(c))
    is_nan = F.lower(text) == F.lit("nan")
    is_number = text.rlike(_DECIMAL_TEXT)
    return (
        F.when(is_nan, F.lit(float("nan")))
        .when(is_number, text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def date_parts(c: Column | str, prefix: str = "") -> list[Column]:
    """Calendar parts of a date: hour (always 0 for a date), dayofmonth, ISO
    weekofyear, month, year and dayofweek (1 Sunday .. 7 Saturday)."""
    d = _col(c)
    return [
        F.hour(d.cast("timestamp")).alias(f"{prefix}hour"),
        F.dayofmonth(d).alias(f"{prefix}dayofmonth"),
        F.weekofyear(d).alias(f"{prefix}weekofyear"),
        F.month(d).alias(f"{prefix}month"),
        F.year(d).alias(f"{prefix}year"),
        F.dayofweek(d).alias(f"{prefix}dayofweek"),
    ]
