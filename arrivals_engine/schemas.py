"""Schemas of the raw inputs, the built star-schema tables and the warehouse.

Raw schemas are declared so that readers never infer types (inference costs an
extra pass and turns codes such as ``007`` into numbers).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw arrival records as converted from the source dataset: SAS numerics are
# doubles, SAS character fields are strings.  Column order is the delivered one.
RAW_ARRIVAL_COLUMNS: list[tuple[str, str]] = [
    ("cicid", "double"),
    ("i94yr", "double"),
    ("i94mon", "double"),
    ("i94cit", "double"),
    ("i94res", "double"),
    ("i94port", "string"),
    ("arrdate", "double"),
    ("i94mode", "double"),
    ("i94addr", "string"),
    ("depdate", "double"),
    ("i94bir", "double"),
    ("i94visa", "double"),
    ("count", "double"),
    ("dtadfile", "string"),
    ("visapost", "string"),
    ("occup", "string"),
    ("entdepa", "string"),
    ("entdepd", "string"),
    ("entdepu", "string"),
    ("matflag", "string"),
    ("biryear", "double"),
    ("dtaddto", "string"),
    ("gender", "string"),
    ("insnum", "string"),
    ("airline", "string"),
    ("admnum", "double"),
    ("fltno", "string"),
    ("visatype", "string"),
]

AIRPORT_CODE_COLUMNS: list[tuple[str, str]] = [
    ("ident", "string"),
    ("type", "string"),
    ("name", "string"),
    ("elevation_ft", "int"),
    ("continent", "string"),
    ("iso_country", "string"),
    ("iso_region", "string"),
    ("municipality", "string"),
    ("gps_code", "string"),
    ("iata_code", "string"),
    ("local_code", "string"),
    ("coordinates", "string"),
]

CITY_DEMOGRAPHIC_COLUMNS: list[tuple[str, str]] = [
    ("city", "string"),
    ("state", "string"),
    ("median_age", "double"),
    ("male_population", "int"),
    ("female_population", "int"),
    ("total_population", "int"),
    ("number_of_veterans", "int"),
    ("foreign_born", "int"),
    ("average_household_size", "double"),
    ("state_code", "string"),
    ("race", "string"),
    ("count", "int"),
]

LABEL_FILE_COLUMNS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("body", "string"),
]

# Delivered CSV headers of the city file and the SQL-safe names they get.
CITY_HEADER_RENAMES: dict[str, str] = {
    "City": "city",
    "State": "state",
    "Median Age": "median_age",
    "Male Population": "male_population",
    "Female Population": "female_population",
    "Total Population": "total_population",
    "Number of Veterans": "no_of_veterans",
    "Foreign-born": "foreign_born",
    "Average Household Size": "avg_house_hold_size",
    "State Code": "state_code",
    "Race": "race",
    "Count": "count",
}

# Renames applied by the city dimension to the parquet-delivered names.
CITY_DIM_RENAMES: dict[str, str] = {
    "number_of_veterans": "no_of_veterans",
    "average_household_size": "avg_house_hold_size",
}

FACT_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"),
    ("month", "int"),
    ("age", "int"),
    ("country_code", "string"),
    ("port_code", "string"),
    ("mode", "string"),
    ("visa_category", "string"),
    ("visa_type", "string"),
    ("gender", "string"),
    ("birth_year", "int"),
    ("arrival_date", "int"),
    ("departure_date", "int"),
    ("address_code", "string"),
]

CALENDAR_COLUMNS: list[tuple[str, str]] = [
    ("datetime", "int"),
    ("hour", "int"),
    ("dayofmonth", "int"),
    ("weekofyear", "int"),
    ("month", "int"),
    ("year", "int"),
    ("dayofweek", "int"),
]

AIRPORT_DIM_COLUMNS = AIRPORT_CODE_COLUMNS

CITY_DIM_COLUMNS: list[tuple[str, str]] = [
    (CITY_DIM_RENAMES.get(name, name), kind) for name, kind in CITY_DEMOGRAPHIC_COLUMNS
]

FACT_PARTITION_COLUMNS = ["year", "month", "arrival_date"]
CALENDAR_PARTITION_COLUMNS = ["year", "month"]


_SIMPLE_TYPES = {
    "string": T.StringType,
    "double": T.DoubleType,
    "int": T.IntegerType,
    "bigint": T.LongType,
    "boolean": T.BooleanType,
    "date": T.DateType,
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """Build a nullable ``StructType`` from ``(name, simple type)`` pairs."""
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t](), True) for n, t in columns])


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in columns]


RAW_ARRIVALS = struct_of(RAW_ARRIVAL_COLUMNS)
AIRPORT_CODES = struct_of(AIRPORT_CODE_COLUMNS)
CITY_DEMOGRAPHICS = struct_of(CITY_DEMOGRAPHIC_COLUMNS)
LABEL_FILES = struct_of(LABEL_FILE_COLUMNS)
FACT = struct_of(FACT_COLUMNS)
CALENDAR = struct_of(CALENDAR_COLUMNS)
CITY_DIM = struct_of(CITY_DIM_COLUMNS)


@dataclass(frozen=True)
class WarehouseColumn:
    """One declared column of a warehouse table.

    ``kind`` is ``int``, ``bigint``, ``varchar`` or ``decimal``; ``length`` is the
    varchar length and ``scale`` the decimal scale (precision is always 18).
    """

    name: str
    kind: str
    length: int | None = None
    scale: int | None = None

    @property
    def ddl_type(self) -> str:
        if self.kind == "varchar":
            return f"VARCHAR({self.length})"
        if self.kind == "decimal":
            return f"DECIMAL(18,{self.scale})"
        return self.kind.upper()


@dataclass(frozen=True)
class WarehouseTable:
    name: str
    key: str
    columns: tuple[WarehouseColumn, ...]
    surrogate_id: bool

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def all_column_names(self) -> list[str]:
        return (["id"] if self.surrogate_id else []) + self.column_names


def _v(name: str, length: int) -> WarehouseColumn:
    return WarehouseColumn(name, "varchar", length=length)


def _i(name: str) -> WarehouseColumn:
    return WarehouseColumn(name, "int")


def _d(name: str, scale: int) -> WarehouseColumn:
    return WarehouseColumn(name, "decimal", scale=scale)


# Declared warehouse types.  String lengths and numeric kinds must match the
# warehouse definition of the star schema; varchar lengths count characters.
WAREHOUSE_TABLES: dict[str, WarehouseTable] = {
    "immigration": WarehouseTable(
        "immigration",
        "id",
        (
            _i("year"), _i("month"), _i("age"),
            _v("country_code", 5), _v("port_code", 6),
            _v("mode", 10), _v("visa_category", 10), _v("visa_type", 10), _v("gender", 10),
            _i("birth_year"), _i("arrival_date"), _i("departure_date"),
            _v("address_code", 10),
        ),
        surrogate_id=True,
    ),
    "calendar": WarehouseTable(
        "calendar",
        "datetime",
        tuple(_i(n) for n in names(CALENDAR_COLUMNS)),
        surrogate_id=False,
    ),
    "airport": WarehouseTable(
        "airport",
        "id",
        (
            _v("ident", 10), _v("type", 50), _v("name", 255), _i("elevation_ft"),
            _v("continent", 255), _v("iso_country", 255), _v("iso_region", 255),
            _v("municipality", 255), _v("gps_code", 255), _v("iata_code", 255),
            _v("local_code", 255), _v("coordinates", 255),
        ),
        surrogate_id=True,
    ),
    "city": WarehouseTable(
        "city",
        "id",
        (
            _v("city", 255), _v("state", 255), _d("median_age", 2),
            _d("male_population", 0), _d("female_population", 0), _d("total_population", 0),
            _d("no_of_veterans", 0), _d("foreign_born", 0), _d("avg_house_hold_size", 2),
            _v("state_code", 255), _v("race", 255), _i("count"),
        ),
        surrogate_id=True,
    ),
}

STAR_TABLES = ["immigration", "calendar", "airport", "city"]
