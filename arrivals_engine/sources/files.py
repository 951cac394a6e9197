"""File and catalog readers with declared schemas.

Schemas are always passed, so no reader spends a pass on inference and codes
keep their text form.  Readers return lazy DataFrames: Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivals_engine import schemas
from arrivals_engine.functions.dates import parse_decimal_text
from arrivals_engine.workspace import table_path

# Stands for a field without text while CSV is parsed, so that only such fields
# become null and a quoted empty text stays.
EMPTY_FIELD = "\u0001"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder (any Hadoop URI), with a declared schema
    when given; columns of the files that are not in the schema are not read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw arrival records of a source folder."""
    return read_parquet(spark, table_path(source_dir, "arrivals"), schemas.RAW_ARRIVALS)


def read_arrival_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records delivered as text (every column a string)."""
    text_schema = schemas.struct_of([(n, "string") for n, _ in schemas.RAW_ARRIVAL_COLUMNS])
    return read_parquet(spark, table_path(source_dir, "arrival_text"), text_schema)


def read_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "airport_codes"), schemas.AIRPORT_CODES)


def read_city_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "city_demographics"), schemas.CITY_DEMOGRAPHICS)


def read_label_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(source_dir, "label_files"), schemas.LABEL_FILES)


def cast_arrival_text(text: DataFrame) -> DataFrame:
    """Cast arrival records held as text, by column name, to the raw schema.

    Numeric columns are read as trimmed decimal numbers ('nan' in any case is
    NaN; empty or unreadable text is null); text columns stay exactly as
    delivered, spaces included.
    """
    cols = []
    for name, kind in schemas.RAW_ARRIVAL_COLUMNS:
        if name not in text.columns:
            cols.append(F.lit(None).cast(kind).alias(name))
        elif kind == "double":
            cols.append(parse_decimal_text(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return text.select(*cols)


def read_arrivals_csv_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read arrival CSV exports with a header, every field as text, then cast
    by name to the raw schema."""
    text_schema = schemas.struct_of([(n, "string") for n, _ in schemas.RAW_ARRIVAL_COLUMNS])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    return cast_arrival_text(raw)


def read_airports_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the airport list as comma CSV with a header and a declared schema."""
    return (
        spark.read.schema(schemas.AIRPORT_CODES)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", EMPTY_FIELD)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_cities_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read city demographics as ';' CSV with the delivered headers, renamed to
    SQL-safe names (header matching ignores case)."""
    delivered = T.StructType(
        [
            T.StructField(header, schemas.CITY_DIM[name].dataType, True)
            for header, name in schemas.CITY_HEADER_RENAMES.items()
        ]
    )
    raw = (
        spark.read.schema(delivered)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", EMPTY_FIELD)
        .option("enforceSchema", False)
        .csv(path)
    )
    return raw.withColumnsRenamed(schemas.CITY_HEADER_RENAMES)


def read_json_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines into ``schema`` by key name.

    Extra keys are ignored, missing keys give null and keys match
    case-sensitively.  Integer fields are read as doubles and then narrowed, so
    a whole number written as ``4.0`` still reads as 4 (a direct int read would
    give null).
    """
    wide = T.StructType(
        [
            T.StructField(
                f.name,
                T.DoubleType() if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)) else f.dataType,
                True,
            )
            for f in schema.fields
        ]
    )
    raw = spark.read.schema(wide).option("mode", "PERMISSIVE").json(path)
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            c = c.try_cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(*out)


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """A loaded catalog table, for on-demand DataFrame or SQL queries."""
    return spark.table(table)
