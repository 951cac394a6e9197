"""Column expressions: SAS day numbers, typed casts, code decoders and bands.

All are native Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from arrivals_engine.functions.codes import (
    AGE_BANDS,
    MODE_LABELS,
    VISA_LABELS,
    age_group,
    decode_code,
    normalize_address_code,
    season_of_month,
    season_year,
)
from arrivals_engine.functions.dates import (
    SAS_EPOCH,
    date_parts,
    date_to_sas_days,
    floor_to_int,
    numeric_code_to_text,
    parse_decimal_text,
    sas_days_to_date,
    text_date_to_sas_days,
    truncate_to_int,
)

__all__ = [
    "AGE_BANDS",
    "MODE_LABELS",
    "SAS_EPOCH",
    "VISA_LABELS",
    "age_group",
    "date_parts",
    "date_to_sas_days",
    "decode_code",
    "floor_to_int",
    "normalize_address_code",
    "numeric_code_to_text",
    "parse_decimal_text",
    "sas_days_to_date",
    "season_of_month",
    "season_year",
    "text_date_to_sas_days",
    "truncate_to_int",
]
