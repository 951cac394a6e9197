"""The five stated KPIs and the destination-city estimate.

Every KPI aggregates the fact first (partial aggregation on each task) and
joins dimensions only to the aggregated rows, so a port holding a third of all
arrivals shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.functions import age_group
from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.operators.dimensions import choose_airport_per_code, cities_of
from arrivals_engine.plans import model
from arrivals_engine.plans.model import airport_dim_of, city_dim_of, fact_of


def _air_counts_by_port(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("mode") == "Air").groupBy("port_code").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_airport(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Air arrivals per port code with the name of the airport chosen for it."""
    counts = _air_counts_by_port(fact)
    chosen = bounded_broadcast(choose_airport_per_code(airport_dim).select(F.col("local_code").alias("_c"), F.col("name").alias("airport_name")))
    return counts.join(chosen, counts["port_code"] == chosen["_c"], "left").select(
        "port_code", "airport_name", F.col("arrivals").cast("bigint")
    )


def airports_by_city_type(airport_dim: DataFrame) -> DataFrame:
    """Airports per (iso_region, municipality, type); a null town is a group."""
    return airport_dim.groupBy("iso_region", "municipality", "type").agg(F.count(F.lit(1)).alias("airports"))


def arrivals_by_age_group(fact: DataFrame) -> DataFrame:
    """Arrivals per age band; null or negative age is 'unknown'."""
    return fact.groupBy(age_group("age").alias("age_group")).agg(F.count(F.lit(1)).alias("arrivals"))


def peak_arrival_days(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest arrival days, a tie going to the earlier day.

    ``orderBy().limit()`` plans as a per-task top-k merged once, never a full
    sort.
    """
    counts = fact.where(F.col("arrival_date").isNotNull()).groupBy("arrival_date").agg(F.count(F.lit(1)).alias("arrivals"))
    top = counts.orderBy(F.col("arrivals").desc(), F.col("arrival_date").asc()).limit(k)
    w = Window.orderBy(F.col("arrivals").desc(), F.col("arrival_date").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "arrival_date",
        F.dayofweek(F.date_add(F.lit("1960-01-01").cast("date"), F.col("arrival_date"))).alias("dayofweek"),
        "arrivals",
    )


def arrivals_by_airport_type(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Air arrivals per type of the airport chosen for the port ('unknown'
    when no airport has the code)."""
    counts = _air_counts_by_port(fact)
    chosen = bounded_broadcast(choose_airport_per_code(airport_dim).select(F.col("local_code").alias("_c"), "type"))
    joined = counts.join(chosen, counts["port_code"] == chosen["_c"], "left")
    return joined.groupBy(F.coalesce(F.col("type"), F.lit("unknown")).alias("type")).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )


def likely_destination_cities(fact: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Each state's arrivals split over its cities by their share of the
    state's foreign-born residents (an estimate: the fact has no city)."""
    cities = cities_of(city_dim).select("state_code", "city", "foreign_born")
    state_counts = fact.where(F.col("address_code").isNotNull()).groupBy(F.col("address_code").alias("_s")).agg(
        F.count(F.lit(1)).alias("state_arrivals")
    )
    state_counts = bounded_broadcast(state_counts)
    joined = cities.join(state_counts, cities["state_code"] == state_counts["_s"], "left")
    w = Window.partitionBy("state_code")
    total_fb = F.sum(F.col("foreign_born").cast("bigint")).over(w)
    arrivals = F.coalesce(F.col("state_arrivals"), F.lit(0)).cast("bigint")
    est = F.when(
        F.col("foreign_born").isNotNull() & (total_fb != 0),
        arrivals.cast("double") * F.col("foreign_born").cast("double") / total_fb.cast("double"),
    )
    return joined.select(
        "state_code",
        "city",
        F.col("foreign_born").cast("int"),
        arrivals.alias("state_arrivals"),
        est.alias("estimated_arrivals"),
    )


def run_arrivals_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_airport(fact_of(spark, source_dir), airport_dim_of(spark, source_dir))


def run_airports_by_city_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports_by_city_type(airport_dim_of(spark, source_dir))


def run_arrivals_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_age_group(fact_of(spark, source_dir))


def run_peak_arrival_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_arrival_days(fact_of(spark, source_dir))


def run_arrivals_by_airport_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_airport_type(fact_of(spark, source_dir), airport_dim_of(spark, source_dir))


def run_likely_destination_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return likely_destination_cities(fact_of(spark, source_dir), city_dim_of(spark, source_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

CHOSEN_AIRPORT_SQL = f"""
SELECT local_code, ident, name, type, iso_region FROM (
  SELECT *, row_number() OVER (
    PARTITION BY local_code ORDER BY CASE WHEN iso_country = 'US' THEN 0 ELSE 1 END, ident) AS rn
  FROM ({model.AIRPORT_DIM_SQL})
) WHERE rn = 1
"""

ARRIVALS_BY_AIRPORT_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}), chosen AS ({CHOSEN_AIRPORT_SQL})
SELECT f.port_code, c.name AS airport_name, count(*) AS arrivals
FROM fact f LEFT JOIN chosen c ON f.port_code = c.local_code
WHERE f.mode = 'Air' GROUP BY f.port_code, c.name
"""

AIRPORTS_BY_CITY_TYPE_SQL = f"""
SELECT iso_region, municipality, type, count(*) AS airports FROM ({model.AIRPORT_DIM_SQL})
GROUP BY iso_region, municipality, type
"""

AGE_GROUP_SQL_EXPR = """CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 24 THEN '18-24'
  WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 44 THEN '35-44'
  WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64'
  WHEN age >= 65 THEN '65+' ELSE 'unknown' END"""

ARRIVALS_BY_AGE_GROUP_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL})
SELECT {AGE_GROUP_SQL_EXPR} AS age_group, count(*) AS arrivals FROM fact GROUP BY 1
"""

PEAK_ARRIVAL_DAYS_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}),
days AS (SELECT arrival_date, count(*) AS arrivals FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, arrival_date) AS INTEGER) AS rank, arrival_date,
       CAST(dayofweek(DATE '1960-01-01' + arrival_date) + 1 AS INTEGER) AS dayofweek, arrivals
FROM days ORDER BY arrivals DESC, arrival_date LIMIT 10
"""

ARRIVALS_BY_AIRPORT_TYPE_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}), chosen AS ({CHOSEN_AIRPORT_SQL})
SELECT coalesce(c.type, 'unknown') AS type, count(*) AS arrivals
FROM fact f LEFT JOIN chosen c ON f.port_code = c.local_code
WHERE f.mode = 'Air' GROUP BY 1
"""

LIKELY_DESTINATION_CITIES_SQL = f"""
WITH fact AS ({model.IMMIGRATION_FACT_SQL}),
cities AS (SELECT state_code, city, max(foreign_born) AS foreign_born FROM ({model.CITY_DIM_SQL}) GROUP BY 1, 2),
states AS (SELECT address_code, count(*) AS n FROM fact WHERE address_code IS NOT NULL GROUP BY 1),
j AS (
  SELECT c.state_code, c.city, c.foreign_born, coalesce(s.n, 0) AS state_arrivals,
         sum(c.foreign_born) OVER (PARTITION BY c.state_code) AS fb_total
  FROM cities c LEFT JOIN states s ON s.address_code = c.state_code
)
SELECT state_code, city, CAST(foreign_born AS INTEGER) AS foreign_born, CAST(state_arrivals AS BIGINT) AS state_arrivals,
  CASE WHEN foreign_born IS NOT NULL AND fb_total <> 0
       THEN CAST(state_arrivals AS DOUBLE) * foreign_born / CAST(fb_total AS DOUBLE) END AS estimated_arrivals
FROM j
"""
