"""Grouped breakdowns of arrivals: by port, country, age, gender, carrier,
flight and file month, plus the city demographic rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.functions import (
    VISA_LABELS,
    age_group,
    date_to_sas_days,
    decode_code,
    floor_to_int,
    numeric_code_to_text,
    text_date_to_sas_days,
    truncate_to_int,
)
from arrivals_engine.operators.dimensions import state_demographics
from arrivals_engine.plans import model
from arrivals_engine.plans.model import city_dim_of, fact_of
from arrivals_engine.sources import read_arrivals


def missing_departure_rate_by_port(fact: DataFrame) -> DataFrame:
    """Share of each port's arrivals with no recorded departure."""
    agg = fact.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("departure_date").isNull(), 1)).alias("no_departure"),
    )
    return agg.select(
        "port_code", "arrivals", F.col("no_departure").cast("bigint"), (F.col("no_departure") / F.col("arrivals")).alias("rate")
    )


def visa_mix_by_country(fact: DataFrame) -> DataFrame:
    """Visa categories among each traveller country's arrivals, with shares
    that sum to 1 per country (a null country is its own group)."""
    agg = fact.groupBy("country_code", "visa_category").agg(F.count(F.lit(1)).alias("arrivals"))
    total = F.sum("arrivals").over(Window.partitionBy("country_code"))
    return agg.select("country_code", "visa_category", "arrivals", (F.col("arrivals") / total).alias("share"))


def gender_mix_by_age_group(fact: DataFrame) -> DataFrame:
    """Arrivals per age band and gender as stored (null is 'unknown')."""
    return fact.groupBy(
        age_group("age").alias("age_group"), F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender")
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_airline(raw: DataFrame) -> DataFrame:
    """Air arrivals (mode 1) per carrier as delivered, with each one's share."""
    air = raw.where(F.col("i94mode") == 1.0)
    agg = air.groupBy("airline").agg(F.count(F.lit(1)).alias("arrivals"))
    # One row per carrier: the total over them needs no second scan.
    total = F.sum("arrivals").over(Window.partitionBy())
    return agg.select("airline", "arrivals", (F.col("arrivals") / total).alias("share"))


def busiest_flights(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k flights (carrier, flight number, arrival day) with most travellers."""
    day = floor_to_int("arrdate")
    flights = raw.where(
        F.col("airline").isNotNull() & F.col("fltno").isNotNull() & (F.col("fltno") != "") & day.isNotNull()
    ).groupBy("airline", "fltno", day.alias("arrival_date")).agg(F.count(F.lit(1)).alias("travellers"))
    order = [F.col("travellers").desc(), F.col("arrival_date").asc(), F.col("airline").asc(), F.col("fltno").asc()]
    top = flights.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "airline", "fltno", "arrival_date", "travellers"
    )


def file_dates(raw: DataFrame) -> DataFrame:
    """Day each record was added to the files and its delay after arrival."""
    added = text_date_to_sas_days("dtadfile")
    return raw.select(
        "cicid",
        "dtadfile",
        added.alias("added_day"),
        (added - floor_to_int("arrdate")).alias("delay_days"),
        "i94yr",
        "i94mon",
    )


def parse_file_dates(raw: DataFrame) -> DataFrame:
    return file_dates(raw).select("cicid", "dtadfile", "added_day", "delay_days")


def late_arriving_records(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per file month, records describing arrivals more than a week older."""
    dated = file_dates(raw)
    return dated.groupBy(
        truncate_to_int("i94yr").alias("file_year"), truncate_to_int("i94mon").alias("file_month")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay_days") > late_after_days, 1)).alias("late_records"),
        F.count(F.when(F.col("delay_days").isNull(), 1)).alias("unknown_delay"),
        F.max("delay_days").cast("int").alias("max_delay"),
    )


def stay_overruns(raw: DataFrame) -> DataFrame:
    """Travellers who stayed past their admitted-until date, per port and visa
    type.

    ``dtaddto`` is the admitted-until date as MMddyyyy, or 'D/S' (admitted for
    the duration of a status, with no fixed end).  A record with a readable
    date overstays when its departure day is after that date, or when it has
    no departure and the date lies before the last arrival day of the data.
    Records count as delivered.  ``overstay_rate`` is overstays over records
    with a fixed term (null when there are none).
    """
    text = F.col("dtaddto")
    until = F.when(text.rlike("^[0-9]{8}$"), date_to_sas_days(F.try_to_date(text, "MMddyyyy")))
    data_end = raw.agg(F.max(floor_to_int("arrdate"))).scalar()
    dep = floor_to_int("depdate")
    rows = raw.select(
        F.col("i94port").alias("port_code"),
        F.coalesce(F.col("visatype"), F.lit("No Info")).alias("visa_type"),
        until.alias("until"),
        (text == "D/S").alias("status_term"),
        dep.alias("dep"),
    )
    late_departure = F.col("until").isNotNull() & F.col("dep").isNotNull() & (F.col("dep") > F.col("until"))
    still_here = F.col("until").isNotNull() & F.col("dep").isNull() & (F.col("until") < data_end)
    agg = rows.groupBy("port_code", "visa_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("until")).alias("fixed_term"),
        F.count(F.when(F.col("status_term"), 1)).alias("duration_of_status"),
        F.count(F.when(late_departure, 1)).alias("departed_late"),
        F.count(F.when(still_here, 1)).alias("not_departed"),
    )
    overstays = F.col("departed_late") + F.col("not_departed")
    return agg.select(
        "port_code",
        "visa_type",
        "records",
        "fixed_term",
        "duration_of_status",
        "departed_late",
        "not_departed",
        overstays.alias("overstays"),
        F.when(F.col("fixed_term") > 0, overstays / F.col("fixed_term")).alias("overstay_rate"),
    )


def stay_length_by_port(fact: DataFrame) -> DataFrame:
    """Stay lengths (departure minus arrival day) per port of entry: count,
    mean, lower median, lower 90th percentile and maximum.

    Quantiles are exact: stays are counted per (port, length) first, a table
    bounded by ports times distinct lengths, and the cumulative count runs per
    port over those rows, so no port's records are sorted.
    """
    stays = fact.where(
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & (F.col("departure_date") >= F.col("arrival_date"))
    ).select("port_code", (F.col("departure_date") - F.col("arrival_date")).alias("stay"))
    per_len = stays.groupBy("port_code", "stay").agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy("port_code").orderBy("stay").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_len.withColumn("cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(Window.partitionBy("port_code")))
    return cum.groupBy("port_code").agg(
        F.first("total").cast("bigint").alias("stays"),
        (F.sum(F.col("stay") * F.col("n")) / F.first("total")).alias("avg_stay"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("stay"))).cast("int").alias("median_stay"),
        F.min(F.when(F.col("cum") * 10 >= F.col("total") * 9, F.col("stay"))).cast("int").alias("p90_stay"),
        F.max("stay").cast("int").alias("max_stay"),
    )


def overstays_by_country(raw: DataFrame) -> DataFrame:
    """Overstay rate per traveller country and visa category.

    A record with a readable admitted-until date (``dtaddto``, MMddyyyy)
    overstays when it departed after that date, or has no departure and the
    date lies before the last arrival day of the data.  country_code and
    visa_category are decoded as in the fact; records count as delivered.
    """
    text = F.col("dtaddto")
    until = F.when(text.rlike("^[0-9]{8}$"), date_to_sas_days(F.try_to_date(text, "MMddyyyy")))
    data_end = raw.agg(F.max(floor_to_int("arrdate"))).scalar()
    rows = raw.select(
        numeric_code_to_text("i94cit").alias("country_code"),
        decode_code("i94visa", VISA_LABELS).alias("visa_category"),
        until.alias("until"),
        floor_to_int("depdate").alias("dep"),
    )
    over = F.col("until").isNotNull() & (
        (F.col("dep").isNotNull() & (F.col("dep") > F.col("until")))
        | (F.col("dep").isNull() & (F.col("until") < data_end))
    )
    agg = rows.groupBy("country_code", "visa_category").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("until")).alias("fixed_term"),
        F.count(F.when(over, 1)).alias("overstays"),
    )
    return agg.select(
        "country_code",
        "visa_category",
        "records",
        "fixed_term",
        "overstays",
        F.when(F.col("fixed_term") > 0, F.col("overstays") / F.col("fixed_term")).alias("overstay_rate"),
    )


def city_race_shares(city_dim: DataFrame) -> DataFrame:
    """Share of each race group in its city's population; exact repeated rows
    count once.  Shares are not capped."""
    rows = city_dim.distinct()
    agg = rows.groupBy("state_code", "city", "race").agg(
        F.sum(F.col("count").cast("bigint")).alias("head_count"), F.max("total_population").alias("total_population")
    )
    tp = F.col("total_population")
    return agg.select(
        "state_code",
        "city",
        "race",
        "head_count",
        tp.cast("int").alias("total_population"),
        F.when(tp.isNotNull() & (tp != 0), F.col("head_count") / tp).alias("share"),
    )


def run_missing_departure_rate_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_departure_rate_by_port(fact_of(spark, source_dir))


def run_visa_mix_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return visa_mix_by_country(fact_of(spark, source_dir))


def run_gender_mix_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_mix_by_age_group(fact_of(spark, source_dir))


def run_arrivals_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_airline(read_arrivals(spark, source_dir))


def run_busiest_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_flights(read_arrivals(spark, source_dir))


def run_parse_file_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's added-to-file day and its delay after arrival."""
    return parse_file_dates(read_arrivals(spark, source_dir))


def run_late_arriving_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arriving_records(read_arrivals(spark, source_dir))


def run_stay_overruns(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_overruns(read_arrivals(spark, source_dir))


def run_stay_length_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_length_by_port(fact_of(spark, source_dir))


def run_overstays_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return overstays_by_country(read_arrivals(spark, source_dir))


def run_state_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_demographics(city_dim_of(spark, source_dir))


def run_city_race_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_race_shares(city_dim_of(spark, source_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

_FACT = f"fact AS ({model.IMMIGRATION_FACT_SQL})"
_ADDED_DAY = (
    "CASE WHEN regexp_full_match(split_part(dtadfile, '.', 1), '[0-9]{8}') "
    "THEN CAST(try_strptime(split_part(dtadfile, '.', 1), '%Y%m%d') AS DATE) - DATE '1960-01-01' END"
)

MISSING_DEPARTURE_RATE_BY_PORT_SQL = f"""
WITH {_FACT}
SELECT port_code, count(*) AS arrivals, count(*) FILTER (WHERE departure_date IS NULL) AS no_departure,
  count(*) FILTER (WHERE departure_date IS NULL) / count(*) AS rate
FROM fact GROUP BY 1
"""

VISA_MIX_BY_COUNTRY_SQL = f"""
WITH {_FACT}, c AS (SELECT country_code, visa_category, count(*) AS arrivals FROM fact GROUP BY 1, 2)
SELECT country_code, visa_category, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY country_code) AS share FROM c
"""

GENDER_MIX_BY_AGE_GROUP_SQL = f"""
WITH {_FACT}
SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 24 THEN '18-24'
  WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44'
  WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64'
  WHEN age >= 65 THEN '65+' ELSE 'unknown' END AS age_group,
  coalesce(gender, 'unknown') AS gender, count(*) AS arrivals
FROM fact GROUP BY 1, 2
"""

ARRIVALS_BY_AIRLINE_SQL = """
WITH air AS (SELECT airline FROM arrivals WHERE i94mode = 1)
SELECT airline, count(*) AS arrivals, count(*) / (SELECT count(*) FROM air) AS share FROM air GROUP BY 1
"""

BUSIEST_FLIGHTS_SQL = """
WITH f AS (
  SELECT airline, fltno, CAST(floor(arrdate) AS INTEGER) AS arrival_date, count(*) AS travellers
  FROM arrivals
  WHERE airline IS NOT NULL AND fltno IS NOT NULL AND fltno <> '' AND arrdate IS NOT NULL AND NOT isnan(arrdate)
  GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY travellers DESC, arrival_date, airline, fltno) AS INTEGER) AS rank,
  airline, fltno, arrival_date, travellers
FROM f ORDER BY travellers DESC, arrival_date, airline, fltno LIMIT 100
"""

PARSE_FILE_DATES_SQL = f"""
SELECT cicid, dtadfile, CAST({_ADDED_DAY} AS INTEGER) AS added_day,
  CAST({_ADDED_DAY} - TRY_CAST(floor(arrdate) AS INTEGER) AS INTEGER) AS delay_days
FROM arrivals
"""

LATE_ARRIVING_RECORDS_SQL = f"""
WITH d AS (
  SELECT TRY_CAST(trunc(i94yr) AS INTEGER) AS file_year, TRY_CAST(trunc(i94mon) AS INTEGER) AS file_month,
    {_ADDED_DAY} - TRY_CAST(floor(arrdate) AS INTEGER) AS delay
  FROM arrivals
)
SELECT file_year, file_month, count(*) AS records, count(*) FILTER (WHERE delay > 7) AS late_records,
  count(*) FILTER (WHERE delay IS NULL) AS unknown_delay, CAST(max(delay) AS INTEGER) AS max_delay
FROM d GROUP BY 1, 2
"""

STATE_DEMOGRAPHICS_SQL = f"""
WITH c AS (
  SELECT state_code, city, max(total_population) AS tp, max(foreign_born) AS fb, max(no_of_veterans) AS vet
  FROM ({model.CITY_DIM_SQL}) GROUP BY 1, 2
),
s AS (SELECT state_code, count(*) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
             CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(vet) AS BIGINT) AS veterans FROM c GROUP BY 1)
SELECT *, CASE WHEN total_population <> 0 THEN foreign_born / total_population END AS foreign_born_share FROM s
"""

CITY_RACE_SHARES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({model.CITY_DIM_SQL})),
g AS (SELECT state_code, city, race, CAST(sum(count) AS BIGINT) AS head_count, max(total_population) AS total_population
      FROM d GROUP BY 1, 2, 3)
SELECT state_code, city, race, head_count, total_population,
  CASE WHEN total_population <> 0 THEN head_count / total_population END AS share
FROM g
"""

STAY_OVERRUNS_SQL = """
WITH r AS (
  SELECT i94port AS port_code, coalesce(visatype, 'No Info') AS visa_type,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
         THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) - DATE '1960-01-01' END AS until,
    coalesce(dtaddto = 'D/S', false) AS status_term,
    TRY_CAST(floor(depdate) AS INTEGER) AS dep
  FROM arrivals
),
e AS (SELECT max(TRY_CAST(floor(arrdate) AS INTEGER)) AS data_end FROM arrivals),
a AS (
  SELECT port_code, visa_type, count(*) AS records, count(until) AS fixed_term,
    count(*) FILTER (WHERE status_term) AS duration_of_status,
    count(*) FILTER (WHERE until IS NOT NULL AND dep IS NOT NULL AND dep > until) AS departed_late,
    count(*) FILTER (WHERE until IS NOT NULL AND dep IS NULL AND until < (SELECT data_end FROM e)) AS not_departed
  FROM r GROUP BY 1, 2
)
SELECT *, departed_late + not_departed AS overstays,
  CASE WHEN fixed_term > 0 THEN (departed_late + not_departed) / fixed_term END AS overstay_rate
FROM a
"""

STAY_LENGTH_BY_PORT_SQL = f"""
WITH {_FACT},
s AS (SELECT port_code, departure_date - arrival_date AS stay FROM fact
      WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date),
o AS (SELECT port_code, stay, row_number() OVER (PARTITION BY port_code ORDER BY stay) AS rn,
             count(*) OVER (PARTITION BY port_code) AS n FROM s)
SELECT port_code, n AS stays, avg(stay) AS avg_stay,
  CAST(min(CASE WHEN rn * 2 >= n THEN stay END) AS INTEGER) AS median_stay,
  CAST(min(CASE WHEN rn * 10 >= n * 9 THEN stay END) AS INTEGER) AS p90_stay,
  CAST(max(stay) AS INTEGER) AS max_stay
FROM o GROUP BY port_code, n
"""

OVERSTAYS_BY_COUNTRY_SQL = """
WITH r AS (
  SELECT CAST(TRY_CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) AS country_code,
    CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure' WHEN i94visa = 3 THEN 'Student'
         ELSE 'No Info' END AS visa_category,
    CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
         THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) - DATE '1960-01-01' END AS until,
    TRY_CAST(floor(depdate) AS INTEGER) AS dep
  FROM arrivals
),
e AS (SELECT max(TRY_CAST(floor(arrdate) AS INTEGER)) AS data_end FROM arrivals),
a AS (
  SELECT country_code, visa_category, count(*) AS records, count(until) AS fixed_term,
    count(*) FILTER (WHERE until IS NOT NULL AND ((dep IS NOT NULL AND dep > until)
                                             OR (dep IS NULL AND until < (SELECT data_end FROM e)))) AS overstays
  FROM r GROUP BY 1, 2
)
SELECT *, CASE WHEN fixed_term > 0 THEN overstays / fixed_term END AS overstay_rate FROM a
"""
