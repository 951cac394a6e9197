"""Readers for the delivered inputs: Parquet, CSV, JSON, SAS label text and
loaded catalog tables."""

from arrivals_engine.sources.files import (
    read_airport_codes,
    read_airports_csv,
    read_arrival_text,
    read_arrivals,
    read_arrivals_csv_files,
    read_cities_csv,
    read_city_demographics,
    read_json_by_name,
    read_label_files,
    read_loaded_table,
    read_parquet,
    cast_arrival_text,
)
from arrivals_engine.sources.labels import (
    classify_codes,
    parse_format_labels,
    resolve_port_successors,
)

__all__ = [
    "cast_arrival_text",
    "classify_codes",
    "parse_format_labels",
    "read_airport_codes",
    "read_airports_csv",
    "read_arrival_text",
    "read_arrivals",
    "read_arrivals_csv_files",
    "read_cities_csv",
    "read_city_demographics",
    "read_json_by_name",
    "read_label_files",
    "read_loaded_table",
    "read_parquet",
    "resolve_port_successors",
]
