"""Code audits: labels for country, port and state codes, their status and
how much traffic carries invalid or unknown codes.

Label lists are small (one row per listed code), so they are broadcast after a
size check and the fact is aggregated before it meets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.functions import normalize_address_code
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.operators.dimensions import choose_airport_per_code
from arrivals_engine.operators.enrich import label_lookup
from arrivals_engine.plans import model
from arrivals_engine.plans.model import airport_dim_of, fact_of
from arrivals_engine.sources import (
    classify_codes,
    parse_format_labels,
    read_airport_codes,
    read_arrivals,
    read_label_files,
    resolve_port_successors,
)
from arrivals_engine.sources.labels import (
    CLASSIFIED_CODES_SQL,
    FORMAT_COUNTRY,
    FORMAT_LABELS_SQL,
    FORMAT_PORT,
    FORMAT_STATE,
    PORT_SUCCESSORS_SQL,
)
from arrivals_engine.workspace import job_dir

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"

# Plausibility rules of validate_arrival_records, in report order.
VALIDATION_RULES = [
    "missing_arrival",
    "departure_before_arrival",
    "bad_age",
    "birth_year_mismatch",
    "file_month_mismatch",
    "unknown_port",
    "invalid_state",
    "bad_mode",
    "bad_visa",
]


def labels_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_format_labels(read_label_files(spark, source_dir))


def valid_state_codes(labels: DataFrame) -> DataFrame:
    """State codes of the label list, the catch-all '99' excluded."""
    return (
        labels.where((F.col("format_name") == FORMAT_STATE) & (F.col("code") != "99"))
        .select(F.col("code").alias("_valid"))
        .distinct()
    )


def arrivals_by_country(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Arrivals per traveller country with its name, status and share."""
    counts = fact.groupBy("country_code").agg(F.count(F.lit(1)).alias("arrivals"))
    # One row per country code: the total over them needs no second scan.
    total = F.sum("arrivals").over(Window.partitionBy())
    countries = bounded_broadcast(
        classified.where(F.col("format_name") == FORMAT_COUNTRY).select(
            F.col("code").alias("_c"), F.col("label").alias("country_name"), F.col("status").alias("_status")
        )
    )
    joined = counts.join(countries, counts["country_code"] == countries["_c"], "left")
    return joined.select(
        "country_code",
        "country_name",
        F.coalesce(F.col("_status"), F.lit("missing")).alias("status"),
        "arrivals",
        (F.col("arrivals") / total).alias("share"),
    )


def arrivals_by_state(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals per normalised state of address, with the state's name."""
    valid = bounded_broadcast(valid_state_codes(labels))
    raw_counts = fact.groupBy("address_code").agg(F.count(F.lit(1)).alias("arrivals"))
    norm = raw_counts.join(valid, raw_counts["address_code"] == valid["_valid"], "left").select(
        normalize_address_code("address_code", F.col("_valid")).alias("address_code"), "arrivals"
    )
    per_state = norm.groupBy("address_code").agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    names = bounded_broadcast(label_lookup(labels, FORMAT_STATE, "_k", "state_name"))
    return per_state.join(names, per_state["address_code"] == names["_k"], "left").select(
        "address_code", "state_name", "arrivals"
    )


def normalize_address_codes(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Each raw state code, what it normalises to, and its arrivals."""
    valid = bounded_broadcast(valid_state_codes(labels))
    counts = raw.groupBy(F.col("i94addr").alias("raw_code")).agg(F.count(F.lit(1)).alias("arrivals"))
    joined = counts.join(valid, counts["raw_code"] == valid["_valid"], "left")
    return joined.select("raw_code", normalize_address_code("raw_code", F.col("_valid")).alias("address_code"), "arrivals")


def unmatched_port_codes(fact: DataFrame, airport_dim: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact port codes with no airport of that local code, their arrivals and
    whether the label list knows them."""
    counts = fact.where(F.col("port_code").isNotNull()).groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    codes = airport_dim.select(F.col("local_code").alias("port_code")).distinct()
    missing = counts.join(codes, "port_code", "left_anti")
    ports = bounded_broadcast(
        labels.where(F.col("format_name") == FORMAT_PORT).select(F.col("code").alias("_p")).distinct()
    )
    return missing.join(ports, missing["port_code"] == ports["_p"], "left").select(
        "port_code", "arrivals", F.col("_p").isNotNull().alias("in_labels")
    )


def shared_local_codes(airport_dim: DataFrame) -> DataFrame:
    """Local codes held by several airports, and the airport joins choose."""
    key = F.struct((F.col("iso_country") != F.lit("US")).alias("not_us"), F.col("ident"))
    agg = airport_dim.groupBy("local_code").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count(F.when(F.col("iso_country") == "US", 1)).alias("us_airports"),
        F.min(key).alias("_chosen"),
    )
    return agg.where(F.col("airports") > 1).select(
        "local_code", "airports", F.col("us_airports").cast("bigint"), F.col("_chosen.ident").alias("chosen_ident")
    )


def invalid_code_usage(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Arrivals and distinct codes per (code kind, status); a code missing
    from the labels, or null, has status 'missing'.

    One scan counts arrivals per (country, port) pair, a table bounded by the
    code lists; both code kinds are then summarised from it.
    """
    pairs = fact.groupBy("country_code", "port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    parts = []
    for kind, col, fmt in [("country", "country_code", FORMAT_COUNTRY), ("port", "port_code", FORMAT_PORT)]:
        counts = pairs.groupBy(F.col(col).alias("code")).agg(F.sum("arrivals").alias("arrivals"))
        status = bounded_broadcast(
            classified.where(F.col("format_name") == fmt).select(F.col("code").alias("_c"), F.col("status").alias("_s"))
        )
        parts.append(
            counts.join(status, counts["code"] == status["_c"], "left").select(
                F.lit(kind).alias("code_kind"), F.coalesce(F.col("_s"), F.lit("missing")).alias("status"), "code", "arrivals"
            )
        )
    both = parts[0].unionByName(parts[1])
    return both.groupBy("code_kind", "status").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"), F.count(F.lit(1)).cast("bigint").alias("codes")
    )


def arrivals_by_current_port(fact: DataFrame, classified: DataFrame) -> DataFrame:
    """Arrivals counted under the port code that replaces each collapsed code
    (chains followed to their end), so traffic under retired codes is added to
    the port now serving it.

    One row per current port code: its label, status ('missing' when the
    label list lacks it), arrivals, and how many distinct fact codes were
    merged into it.  Codes that are not collapsed, not listed, or in a cycle
    count under themselves.
    """
    counts = fact.where(F.col("port_code").isNotNull()).groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))
    final = bounded_broadcast(
        resolve_port_successors(classified).select(F.col("code").alias("_code"), F.col("final_code").alias("_final"))
    )
    mapped = counts.join(final, counts["port_code"] == final["_code"], "left").select(
        F.coalesce(F.col("_final"), F.col("port_code")).alias("current_port"), "port_code", "arrivals"
    )
    per_port = mapped.groupBy("current_port").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"), F.count(F.lit(1)).cast("bigint").alias("merged_codes")
    )
    ports = bounded_broadcast(
        classified.where(F.col("format_name") == FORMAT_PORT).select(
            F.col("code").alias("_p"), F.col("label").alias("port_name"), F.col("status").alias("_s")
        )
    )
    return per_port.join(ports, per_port["current_port"] == ports["_p"], "left").select(
        "current_port", "port_name", F.coalesce(F.col("_s"), F.lit("missing")).alias("status"), "arrivals", "merged_codes"
    )


def arrivals_by_resolved_airport(fact: DataFrame, classified: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Air arrivals per airport after moving retired (collapsed) port codes to
    the code now serving them; the airport for a code is chosen as in the
    other airport joins (US first, then smallest ident).

    One row per chosen airport, plus one row with null airport columns for
    arrivals whose resolved code matches no airport; ``port_codes`` counts the
    distinct fact port codes that land on the airport.
    """
    counts = (
        fact.where((F.col("mode") == "Air") & F.col("port_code").isNotNull())
        .groupBy("port_code")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    final = bounded_broadcast(
        resolve_port_successors(classified).select(F.col("code").alias("_code"), F.col("final_code").alias("_final"))
    )
    resolved = counts.join(final, counts["port_code"] == final["_code"], "left").select(
        "port_code", F.coalesce(F.col("_final"), F.col("port_code")).alias("current_port"), "arrivals"
    )
    chosen = bounded_broadcast(
        choose_airport_per_code(airport_dim).select(
            F.col("local_code").alias("_lc"),
            F.col("ident").alias("airport_ident"),
            F.col("name").alias("airport_name"),
            F.col("type").alias("airport_type"),
        )
    )
    joined = resolved.join(chosen, resolved["current_port"] == chosen["_lc"], "left")
    return joined.groupBy("airport_ident", "airport_name", "airport_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("port_codes"), F.sum("arrivals").cast("bigint").alias("arrivals")
    )


def parse_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Longitude and latitude parsed from 'longitude, latitude' text."""
    parts = F.split(F.col("coordinates"), ",", -1)
    two = F.col("coordinates").isNotNull() & (F.size(parts) == 2)
    lon_t, lat_t = F.element_at(parts, 1), F.element_at(parts, 2)
    lon = F.when(two & lon_t.rlike(_NUMBER), F.trim(lon_t).try_cast("double"))
    lat = F.when(two & lat_t.rlike(_NUMBER), F.trim(lat_t).try_cast("double"))
    ok = lon.isNotNull() & lat.isNotNull() & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return airports.select(
        "ident",
        F.when(ok, lon).alias("longitude"),
        F.when(ok, lat).alias("latitude"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def validate_arrival_records(raw: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plausibility rules over raw records.

    Returns ``(report, failing)``: the report has one row per rule with its
    failures and the total; ``failing`` holds each failing record with the
    names of the rules it breaks.  Null passes every rule except
    missing_arrival and bad_visa; NaN fails every rule that reads it.
    """
    ports = bounded_broadcast(
        labels.where(F.col("format_name") == FORMAT_PORT).select(F.col("code").alias("_port")).distinct()
    )
    states = bounded_broadcast(
        labels.where(F.col("format_name") == FORMAT_STATE).select(F.col("code").alias("_state")).distinct()
    )
    rows = raw.join(ports, raw["i94port"] == ports["_port"], "left").join(
        states, raw["i94addr"] == states["_state"], "left"
    )
    nan = F.isnan
    arr, dep, bir, by, yr, mon = (F.col(c) for c in ["arrdate", "depdate", "i94bir", "biryear", "i94yr", "i94mon"])
    arr_day = F.date_add(F.lit("1960-01-01").cast("date"), F.floor(arr).try_cast("int"))
    def reads(*cols):
        return F.greatest(*[F.coalesce(nan(c), F.lit(False)) for c in cols]) if len(cols) > 1 else F.coalesce(nan(cols[0]), F.lit(False))

    rules = {
        "missing_arrival": arr.isNull() | nan(arr),
        "departure_before_arrival": reads(dep, arr) | (F.floor(dep) < F.floor(arr)),
        "bad_age": nan(bir) | (bir < 0) | (bir > 120),
        "birth_year_mismatch": reads(bir, by, yr) | (F.abs(yr - bir - by) > 1),
        "file_month_mismatch": reads(arr, yr, mon) | (F.year(arr_day) != yr) | (F.month(arr_day) != mon),
        "unknown_port": F.col("i94port").isNotNull() & F.col("_port").isNull(),
        "invalid_state": F.col("i94addr").isNotNull() & F.col("_state").isNull(),
        "bad_mode": nan(F.col("i94mode")) | (F.col("i94mode").isNotNull() & ~F.col("i94mode").isin(1.0, 2.0, 3.0, 9.0)),
        "bad_visa": F.col("i94visa").isNull() | nan(F.col("i94visa")) | ~F.col("i94visa").isin(1.0, 2.0, 3.0),
    }
    flags = [F.coalesce(cond, F.lit(False)).alias(name) for name, cond in rules.items()]
    flagged = rows.select(*raw.columns, *flags)
    report_rows = flagged.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.when(F.col(n), 1)).alias(n) for n in rules]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    report = report_rows.selectExpr(f"stack({len(rules)}, {stack}) as (rule, failed_rows)", "_total as total_rows").select(
        "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint")
    )
    failed_names = F.filter(
        F.array(*[F.when(F.col(n), F.lit(n)) for n in rules]), lambda x: x.isNotNull()
    )
    failing = flagged.select(*raw.columns, failed_names.alias("failed_rules")).where(F.size("failed_rules") > 0)
    return report, failing


def run_arrivals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_country(fact_of(spark, source_dir), classify_codes(labels_of(spark, source_dir)))


def run_arrivals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_state(fact_of(spark, source_dir), labels_of(spark, source_dir))


def run_normalize_address_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_address_codes(read_arrivals(spark, source_dir), labels_of(spark, source_dir))


def run_unmatched_port_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_port_codes(fact_of(spark, source_dir), airport_dim_of(spark, source_dir), labels_of(spark, source_dir))


def run_shared_local_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_local_codes(airport_dim_of(spark, source_dir))


def run_invalid_code_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_code_usage(fact_of(spark, source_dir), classify_codes(labels_of(spark, source_dir)))


def run_arrivals_by_current_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_current_port(fact_of(spark, source_dir), classify_codes(labels_of(spark, source_dir)))


def run_arrivals_by_resolved_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_resolved_airport(
        fact_of(spark, source_dir), classify_codes(labels_of(spark, source_dir)), airport_dim_of(spark, source_dir)
    )


def run_parse_airport_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_airport_coordinates(read_airport_codes(spark, source_dir))


def run_parse_format_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels_of(spark, source_dir)


def run_classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_codes(labels_of(spark, source_dir))


def run_resolve_port_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_port_successors(classify_codes(labels_of(spark, source_dir)))


# Reference SQL (DuckDB dialect) for the jobs above.

_FACT = f"fact AS ({model.IMMIGRATION_FACT_SQL})"
_LABELS = f"labels AS ({FORMAT_LABELS_SQL})"
_CLASSIFIED = f"classified AS ({CLASSIFIED_CODES_SQL})"

ARRIVALS_BY_COUNTRY_SQL = f"""
WITH {_FACT}, {_CLASSIFIED},
c AS (SELECT country_code, count(*) AS arrivals FROM fact GROUP BY 1)
SELECT c.country_code, k.label AS country_name, coalesce(k.status, 'missing') AS status, c.arrivals,
  c.arrivals / (SELECT count(*) FROM fact) AS share
FROM c LEFT JOIN classified k ON k.format_name = 'i94cntyl' AND k.code = c.country_code
"""

ARRIVALS_BY_STATE_SQL = f"""
WITH {_FACT}, {_LABELS},
valid AS (SELECT DISTINCT code FROM labels WHERE format_name = 'i94addrl' AND code <> '99'),
n AS (
  SELECT CASE WHEN address_code IS NULL THEN NULL
              WHEN address_code IN (SELECT code FROM valid) THEN address_code ELSE '99' END AS address_code
  FROM fact
)
SELECT n.address_code, l.label AS state_name, count(*) AS arrivals
FROM n LEFT JOIN labels l ON l.format_name = 'i94addrl' AND l.code = n.address_code
GROUP BY 1, 2
"""

NORMALIZE_ADDRESS_CODES_SQL = f"""
WITH {_LABELS},
valid AS (SELECT DISTINCT code FROM labels WHERE format_name = 'i94addrl' AND code <> '99')
SELECT i94addr AS raw_code,
  CASE WHEN i94addr IS NULL THEN NULL WHEN i94addr IN (SELECT code FROM valid) THEN i94addr ELSE '99' END AS address_code,
  count(*) AS arrivals
FROM arrivals GROUP BY 1, 2
"""

UNMATCHED_PORT_CODES_SQL = f"""
WITH {_FACT}, {_LABELS}
SELECT port_code, count(*) AS arrivals,
  port_code IN (SELECT code FROM labels WHERE format_name = 'i94prtl') AS in_labels
FROM fact
WHERE port_code IS NOT NULL AND port_code NOT IN (SELECT local_code FROM airport_codes WHERE local_code IS NOT NULL)
GROUP BY 1
"""

SHARED_LOCAL_CODES_SQL = f"""
WITH a AS ({model.AIRPORT_DIM_SQL}),
r AS (SELECT local_code, ident, row_number() OVER (
        PARTITION BY local_code ORDER BY CASE WHEN iso_country = 'US' THEN 0 ELSE 1 END, ident) AS rn FROM a)
SELECT a.local_code, count(*) AS airports, count(*) FILTER (WHERE iso_country = 'US') AS us_airports,
  (SELECT ident FROM r WHERE r.local_code = a.local_code AND rn = 1) AS chosen_ident
FROM a GROUP BY a.local_code HAVING count(*) > 1
"""

INVALID_CODE_USAGE_SQL = f"""
WITH {_FACT}, {_CLASSIFIED},
k AS (
  SELECT 'country' AS code_kind, f.country_code AS code, coalesce(c.status, 'missing') AS status
  FROM fact f LEFT JOIN classified c ON c.format_name = 'i94cntyl' AND c.code = f.country_code
  UNION ALL
  SELECT 'port', f.port_code, coalesce(c.status, 'missing')
  FROM fact f LEFT JOIN classified c ON c.format_name = 'i94prtl' AND c.code = f.port_code
)
SELECT code_kind, status, count(*) AS arrivals,
  count(DISTINCT code) + CASE WHEN count(*) FILTER (WHERE code IS NULL) > 0 THEN 1 ELSE 0 END AS codes
FROM k GROUP BY 1, 2
"""

PARSE_AIRPORT_COORDINATES_SQL = r"""
WITH p AS (
  SELECT ident, str_split(coordinates, ',') AS parts, coordinates FROM airport_codes
),
v AS (
  SELECT ident,
    CASE WHEN coordinates IS NOT NULL AND len(parts) = 2
          AND regexp_full_match(parts[1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
         THEN TRY_CAST(regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon,
    CASE WHEN coordinates IS NOT NULL AND len(parts) = 2
          AND regexp_full_match(parts[2], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*')
         THEN TRY_CAST(regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat
  FROM p
),
o AS (SELECT *, coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS ok FROM v)
SELECT ident, CASE WHEN ok THEN lon END AS longitude, CASE WHEN ok THEN lat END AS latitude, ok AS valid FROM o
"""

VALIDATE_ARRIVAL_RECORDS_SQL = f"""
WITH {_LABELS},
r AS (
  SELECT a.*,
    coalesce(isnan(arrdate), false) AS n_arr, coalesce(isnan(depdate), false) AS n_dep,
    coalesce(isnan(i94bir), false) AS n_bir, coalesce(isnan(biryear), false) AS n_by,
    coalesce(isnan(i94yr), false) AS n_yr, coalesce(isnan(i94mon), false) AS n_mon,
    DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arr_day
  FROM arrivals a
),
f AS (
  SELECT
    (arrdate IS NULL OR n_arr) AS missing_arrival,
    coalesce(n_dep OR n_arr OR floor(depdate) < floor(arrdate), false) AS departure_before_arrival,
    coalesce(n_bir OR i94bir < 0 OR i94bir > 120, false) AS bad_age,
    coalesce(n_bir OR n_by OR n_yr OR abs(i94yr - i94bir - biryear) > 1, false) AS birth_year_mismatch,
    coalesce(n_arr OR n_yr OR n_mon OR year(arr_day) <> i94yr OR month(arr_day) <> i94mon, false) AS file_month_mismatch,
    coalesce(i94port IS NOT NULL AND i94port NOT IN (SELECT code FROM labels WHERE format_name = 'i94prtl'), false) AS unknown_port,
    coalesce(i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM labels WHERE format_name = 'i94addrl'), false) AS invalid_state,
    coalesce(isnan(i94mode) OR (i94mode IS NOT NULL AND i94mode NOT IN (1, 2, 3, 9)), false) AS bad_mode,
    coalesce(i94visa IS NULL OR isnan(i94visa) OR i94visa NOT IN (1, 2, 3), true) AS bad_visa
  FROM r
)
SELECT rule, failed_rows, (SELECT count(*) FROM arrivals) AS total_rows FROM (
  SELECT 'missing_arrival' AS rule, count(*) FILTER (WHERE missing_arrival) AS failed_rows FROM f
  UNION ALL SELECT 'departure_before_arrival', count(*) FILTER (WHERE departure_before_arrival) FROM f
  UNION ALL SELECT 'bad_age', count(*) FILTER (WHERE bad_age) FROM f
  UNION ALL SELECT 'birth_year_mismatch', count(*) FILTER (WHERE birth_year_mismatch) FROM f
  UNION ALL SELECT 'file_month_mismatch', count(*) FILTER (WHERE file_month_mismatch) FROM f
  UNION ALL SELECT 'unknown_port', count(*) FILTER (WHERE unknown_port) FROM f
  UNION ALL SELECT 'invalid_state', count(*) FILTER (WHERE invalid_state) FROM f
  UNION ALL SELECT 'bad_mode', count(*) FILTER (WHERE bad_mode) FROM f
  UNION ALL SELECT 'bad_visa', count(*) FILTER (WHERE bad_visa) FROM f
)
"""

ARRIVALS_WITH_CODE_LABELS_SQL = f"""
WITH {_FACT}, {_LABELS}
SELECT f.*, c.label AS country_name, p.label AS port_name, s.label AS state_name
FROM fact f
LEFT JOIN labels c ON c.format_name = 'i94cntyl' AND c.code = f.country_code
LEFT JOIN labels p ON p.format_name = 'i94prtl' AND p.code = f.port_code
LEFT JOIN labels s ON s.format_name = 'i94addrl' AND s.code = f.address_code
"""


def rule_report(failing: DataFrame, total_rows: int, rules: list[str]) -> DataFrame:
    """Failures per rule from the quarantined rows alone (each names the
    rules it breaks), with every rule listed even when nothing failed."""
    spark = failing.sparkSession
    all_rules = spark.createDataFrame([(r,) for r in rules], "rule string")
    failed = failing.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("failed_rows")
    )
    return all_rules.join(failed, "rule", "left").select(
        "rule",
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )


def run_validate_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule report over raw records.  Failing records (with their rule names)
    are written to a quarantine folder first; the report is then counted from
    that quarantine, so the records are scanned once."""
    raw = read_arrivals(spark, source_dir)
    _, failing = validate_arrival_records(raw, labels_of(spark, source_dir))
    work = job_dir(spark, "validate_arrivals", source_dir)
    failing.write.mode("overwrite").parquet(f"{work}/quarantine")
    summary = rule_report(spark.read.parquet(f"{work}/quarantine"), raw.count(), VALIDATION_RULES)
    summary.write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")

ARRIVALS_BY_CURRENT_PORT_SQL = f"""
WITH {_FACT}, {_CLASSIFIED}, succ AS ({PORT_SUCCESSORS_SQL}),
m AS (
  SELECT coalesce(s.final_code, f.port_code) AS current_port, f.port_code
  FROM fact f LEFT JOIN succ s ON s.code = f.port_code WHERE f.port_code IS NOT NULL
),
g AS (SELECT current_port, count(*) AS arrivals, count(DISTINCT port_code) AS merged_codes FROM m GROUP BY 1)
SELECT g.current_port, c.label AS port_name, coalesce(c.status, 'missing') AS status, g.arrivals, g.merged_codes
FROM g LEFT JOIN classified c ON c.format_name = 'i94prtl' AND c.code = g.current_port
"""

ARRIVALS_BY_RESOLVED_AIRPORT_SQL = f"""
WITH {_FACT}, succ AS ({PORT_SUCCESSORS_SQL}),
chosen AS (
  SELECT local_code, ident, name, type FROM (
    SELECT *, row_number() OVER (
      PARTITION BY local_code ORDER BY CASE WHEN iso_country = 'US' THEN 0 ELSE 1 END, ident) AS rn
    FROM ({model.AIRPORT_DIM_SQL})
  ) WHERE rn = 1
),
r AS (
  SELECT f.port_code, coalesce(s.final_code, f.port_code) AS current_port
  FROM fact f LEFT JOIN succ s ON s.code = f.port_code
  WHERE f.mode = 'Air' AND f.port_code IS NOT NULL
)
SELECT c.ident AS airport_ident, c.name AS airport_name, c.type AS airport_type,
  count(DISTINCT r.port_code) AS port_codes, count(*) AS arrivals
FROM r LEFT JOIN chosen c ON c.local_code = r.current_port
GROUP BY 1, 2, 3
"""
