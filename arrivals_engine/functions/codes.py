"""Code decoders, age bands and seasons as Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_INFO = "No Info"

# Travel mode codes and their labels.
MODE_LABELS: dict[float, str] = {1.0: "Air", 2.0: "Sea", 3.0: "Land"}

# Visa category codes and their labels.
VISA_LABELS: dict[float, str] = {1.0: "Business", 2.0: "Pleasure", 3.0: "Student"}

# Age bands: (label, lowest age, highest age or None for open-ended), inclusive.
AGE_BANDS: list[tuple[str, int, int | None]] = [
    ("0-17", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
]

CATCH_ALL_STATE = "99"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_code(c: Column | str, mapping: Mapping[float, str], default: str = NO_INFO) -> Column:
    """Numeric code to its label; anything else, null and NaN included, is ``default``.

    Comparison is on doubles, so 1.5 matches no code.
    """
    x = _col(c).cast("double")
    out = None
    for code, label in mapping.items():
        cond = x == F.lit(float(code))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def age_group(age: Column | str, bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS) -> Column:
    """Integer age to its band label; null, negative or unbanded age is 'unknown'."""
    a = _col(age)
    out = None
    for label, low, high in bands:
        cond = a >= low if high is None else a.between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("unknown"))


def normalize_address_code(c: Column | str, valid_codes: Column) -> Column:
    """Keep a code found (exactly) among ``valid_codes``; any other non-null
    code becomes the catch-all '99'; null stays null.

    ``valid_codes`` is a column that is non-null when the code matched, usually
    the key of a left-joined list of valid codes.
    """
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        valid_codes.isNotNull(), x
    ).otherwise(F.lit(CATCH_ALL_STATE))


def season_of_month(month: Column | str) -> Column:
    """Meteorological season of a month number."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Autumn"))
    )


def season_year(year: Column | str, month: Column | str) -> Column:
    """Year a season belongs to: December counts to the next year's winter."""
    return F.when(_col(month) == 12, _col(year) + 1).otherwise(_col(year))
