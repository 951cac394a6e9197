"""Day-, month- and season-level views of arrivals: anomalies, trends,
rolling sums, presence in the country and gaps in the files.

All of them aggregate the fact to one row per day (or per port and day) with a
partial aggregation before any window runs, so window partitions hold days,
not records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.functions import SAS_EPOCH, season_of_month, season_year
from arrivals_engine.operators.timeseries import daily_counts, day_range, dense_daily, trailing_zscore
from arrivals_engine.plans import model
from arrivals_engine.plans.model import fact_of

from arrivals_engine.workspace import checkpointed



def _season_order():
    s = F.col("season")
    return F.when(s == "Winter", 0).when(s == "Spring", 1).when(s == "Summer", 2).otherwise(3)


def _date(day_col: str = "day"):
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), F.col(day_col))


def arrival_anomalies(fact: DataFrame, days: int = 28, z: float = 3.0) -> DataFrame:
    """Each day's arrivals against the ``days`` days before it (empty days 0)."""
    series = dense_daily(daily_counts(fact, "arrival_date", materialize=True))
    first = series.agg(F.min("day")).scalar()
    scored = trailing_zscore(series, "arrivals", first, days)
    return scored.select(
        F.col("day").alias("arrival_date"),
        F.col("arrivals").cast("bigint"),
        "baseline",
        "zscore",
        F.coalesce(F.abs(F.col("zscore")) > z, F.lit(False)).alias("is_anomaly"),
    )


def port_arrival_anomalies(fact: DataFrame, days: int = 28, z: float = 3.0) -> DataFrame:
    """(port, day) pairs whose arrivals depart sharply from the port's own
    previous ``days`` days, over every day of the fact's whole range.

    Each port's series runs from its first arrival day to ``days`` days after
    its last one (capped at the fact's last day): before its first arrival and
    long after its last, a day has a flat zero history and no score.  The
    series holds one row per port and day, whatever the number of records,
    and the window runs per port.
    """
    counts = daily_counts(fact, "arrival_date", ["port_code"], materialize=True)
    overall = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    first, last = overall.select("lo").scalar(), overall.select("hi").scalar()
    spans = counts.groupBy("port_code").agg(F.min("day").alias("p_lo"), F.max("day").alias("p_hi"))
    port_days = spans.select(
        "port_code", F.explode(F.sequence("p_lo", F.least(F.col("p_hi") + days, last))).alias("day")
    )
    series = port_days.join(counts, ["port_code", "day"], "left").select(
        "port_code", "day", F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals")
    )
    scored = trailing_zscore(series, "arrivals", first, days, keys=["port_code"])
    return scored.where(F.abs(F.col("zscore")) > z).select(
        "port_code", F.col("day").alias("arrival_date"), F.col("arrivals").cast("bigint"), "baseline", "zscore"
    )


def seasonal_trend(fact: DataFrame) -> DataFrame:
    """Totals and average daily arrivals per season, with the change from the
    previous season present.  Winter is December to February; December counts
    to the next year."""
    per_day = daily_counts(fact, "arrival_date")
    d = _date()
    seasons = per_day.select(
        season_year(F.year(d), F.month(d)).alias("season_year"),
        season_of_month(F.month(d)).alias("season"),
        "arrivals",
    )
    agg = seasons.groupBy("season_year", "season").agg(
        F.sum("arrivals").cast("bigint").alias("arrivals"), F.count(F.lit(1)).cast("int").alias("active_days")
    )
    agg = agg.withColumn("avg_daily", F.col("arrivals") / F.col("active_days"))
    w = Window.orderBy("season_year", _season_order())
    return agg.select(
        F.col("season_year").cast("int"),
        "season",
        "arrivals",
        "active_days",
        "avg_daily",
        (F.col("avg_daily") - F.lag("avg_daily").over(w)).alias("change"),
    )


def monthly_port_arrivals(fact: DataFrame) -> DataFrame:
    """Arrivals per port and calendar month of the arrival day."""
    per_day = daily_counts(fact, "arrival_date", ["port_code"])
    d = _date()
    return per_day.groupBy("port_code", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )


def top_ports_by_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest ports of each month; ties by port code."""
    monthly = monthly_port_arrivals(fact)
    w = Window.partitionBy("year", "month").orderBy(F.col("arrivals").desc(), F.col("port_code").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "month", "rank", "port_code", "arrivals")


def rolling_port_arrivals(fact: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day arrivals per port on each day it has arrivals."""
    per_day = daily_counts(fact, "arrival_date", ["port_code"])
    w = Window.partitionBy("port_code").orderBy("day").rangeBetween(-(days - 1), 0)
    rolling = F.sum("arrivals").over(w)
    return per_day.select(
        "port_code",
        F.col("day").alias("arrival_date"),
        F.col("arrivals").cast("bigint"),
        rolling.cast("bigint").alias(f"rolling_{days}d"),
        (rolling / float(days)).alias(f"avg_{days}d"),
    )


def year_over_year_monthly(fact: DataFrame) -> DataFrame:
    """Monthly arrivals against the same month a year earlier."""
    per_day = daily_counts(fact, "arrival_date", materialize=True)
    d = _date()
    monthly = per_day.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("arrivals").alias("prior_year_arrivals")
    )
    out = monthly.join(prior, ["year", "month"], "left")
    return out.select(
        "year",
        "month",
        "arrivals",
        "prior_year_arrivals",
        F.when(F.col("prior_year_arrivals").isNotNull(), F.col("arrivals") / F.col("prior_year_arrivals") - 1.0).alias(
            "yoy_change"
        ),
    )


def arrivals_by_weekday(fact: DataFrame) -> DataFrame:
    """Arrivals per weekday, in total and per calendar day of that weekday in
    the covered range (empty days included)."""
    per_day = daily_counts(fact, "arrival_date", materialize=True)
    days = day_range(per_day).groupBy(F.dayofweek(_date()).alias("dayofweek")).agg(
        F.count(F.lit(1)).cast("int").alias("days")
    )
    totals = per_day.groupBy(F.dayofweek(_date()).alias("dayofweek")).agg(F.sum("arrivals").cast("bigint").alias("arrivals"))
    out = totals.join(days, "dayofweek", "inner")
    return out.select("dayofweek", "arrivals", "days", (F.col("arrivals") / F.col("days")).alias("avg_per_day"))


def departures_by_day(fact: DataFrame) -> DataFrame:
    """Departures per recorded departure day."""
    per_day = daily_counts(fact, "departure_date", name="departures")
    return per_day.select(
        F.col("day").alias("departure_date"), F.dayofweek(_date()).alias("dayofweek"), F.col("departures").cast("bigint")
    )


def travellers_in_country_by_day(fact: DataFrame) -> DataFrame:
    """Admitted travellers present on each day of the arrival range.

    A stay adds one on its arrival day and removes one on its departure day.
    One scan yields, per day, the net change and whether any record arrived
    that day (for the range); a cumulative sum over one row per day follows.
    """
    stay = (
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & (F.col("departure_date") >= F.col("arrival_date"))
    )
    events = fact.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("arrival_date").alias("day"),
                    F.when(stay, 1).otherwise(0).alias("delta"),
                    F.lit(1).alias("arrived"),
                ),
                F.struct(
                    F.col("departure_date").alias("day"),
                    F.when(stay, -1).otherwise(0).alias("delta"),
                    F.lit(0).alias("arrived"),
                ),
            )
        )
    )
    per_day = checkpointed(
        events.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("delta").cast("bigint").alias("delta"), F.max("arrived").alias("arrived"))
    )
    all_days = day_range(per_day.where(F.col("arrived") == 1))
    lo = all_days.agg(F.min("day")).scalar()
    hi = all_days.agg(F.max("day")).scalar()
    # Stays never start before the first arrival day, so the running sum from
    # the earliest change is the level on each day of the range.
    timeline = all_days.join(per_day.select("day", "delta"), "day", "full").where(F.col("day") <= hi)
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = timeline.withColumn("present", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w))
    return running.where(F.col("day") >= lo).select(F.col("day").cast("int"), F.col("present").cast("bigint"))


def missing_arrival_days(fact: DataFrame) -> DataFrame:
    """Days inside the covered range with no arrival at all."""
    present = daily_counts(fact, "arrival_date", materialize=True).select("day")
    gaps = day_range(present).join(present, "day", "left_anti")
    return gaps.select(F.col("day").cast("int"), _date().alias("date"))


def arrivals_rollup(fact: DataFrame) -> DataFrame:
    """Totals by (year, month, mode) of the arrival day with subtotals per
    month, per year and overall; ``level`` tells subtotals from null groups."""
    d = F.date_add(F.lit(SAS_EPOCH).cast("date"), F.col("arrival_date"))
    # Counted per day first, so only that small table is expanded for subtotals.
    counts = fact.groupBy("arrival_date", "mode").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(F.year(d).alias("year"), F.month(d).alias("month"), "mode", "n")
    rolled = rows.rollup("year", "month", "mode").agg(
        F.sum("n").cast("bigint").alias("arrivals"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "year", "month", "mode", "arrivals")


def length_of_stay_by_visa(fact: DataFrame) -> DataFrame:
    """Stays (departure minus arrival day) per visa category: count, mean,
    lower median and maximum.  The median comes from counts per distinct stay
    length, so no category's records are sorted."""
    stays = fact.where(
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & (F.col("departure_date") >= F.col("arrival_date"))
    ).select("visa_category", (F.col("departure_date") - F.col("arrival_date")).alias("stay"))
    per_len = stays.groupBy("visa_category", "stay").agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy("visa_category").orderBy("stay").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("visa_category")
    cum = per_len.withColumn("cum", F.sum("n").over(w_cum)).withColumn("total", F.sum("n").over(w_all))
    return cum.groupBy("visa_category").agg(
        F.first("total").cast("bigint").alias("stays"),
        (F.sum(F.col("stay") * F.col("n")) / F.first("total")).alias("avg_stay"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("stay"))).cast("int").alias("median_stay"),
        F.max("stay").cast("int").alias("max_stay"),
    )


def daily_port_capacity_alerts(fact: DataFrame, horizon: int = 91, peak_days: int = 28, level_days: int = 56) -> DataFrame:
    """Expected arrivals per port and day after the data ends, next to the
    port's recent peak; ``exceeds_peak`` marks days that may need more staff.

    A port's level is its mean over the last ``level_days`` days.  The course of
    the season and of the week comes from all ports together, which is steadier
    than a single port: the same three weeks a year ago against the level then,
    and each weekday's share of the last weeks.
    """
    counts = daily_counts(fact, "arrival_date", ["port_code"], materialize=True)
    bounds = counts.agg(F.min("day"), F.max("day")).first()
    first, last = bounds if bounds[0] is not None else (0, 0)
    known = F.least(F.lit(level_days), F.lit(last + 1) - F.min("day"))
    ports = counts.groupBy("port_code").agg(
        (F.coalesce(F.sum(F.when(F.col("day") > last - level_days, F.col("arrivals"))), F.lit(0)) / known).alias("level"),
        F.coalesce(F.max(F.when(F.col("day") > last - peak_days, F.col("arrivals"))), F.lit(0)).alias("recent_peak"),
    )
    # One row per day from here on: at most a few thousand.
    totals = {r["day"]: r["n"] for r in counts.groupBy("day").agg(F.sum("arrivals").alias("n")).collect()}

    def mean(days: list[int]) -> float:
        return sum(totals.get(d, 0) for d in days) / max(1, len(days))

    recent = list(range(max(first, last - level_days + 1), last + 1))
    year_ago = mean([d - 364 for d in recent])
    factors = []
    for day in range(last + 1, last + horizon + 1):
        week = mean([d for d in recent if (day - d) % 7 == 0] or recent) / (mean(recent) or 1)
        then = range(day - 364 - 10, day - 364 + 11)
        season = mean(list(then)) / year_ago if year_ago and recent[0] - 364 >= first else 1.0
        factors.append((day, week * season))
    days = F.broadcast(fact.sparkSession.createDataFrame(factors, "arrival_date int, factor double"))
    ahead = ports.withColumn("arrival_date", F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon)))).join(days, "arrival_date")
    forecast = F.round(F.col("level") * F.col("factor")).cast("bigint")
    return ahead.select("port_code", "arrival_date", forecast.alias("forecast_arrivals"), "recent_peak").withColumn(
        "exceeds_peak", F.col("forecast_arrivals") > F.col("recent_peak")
    )


def run_daily_port_capacity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the coming season on which a port may exceed its recent peak."""
    return daily_port_capacity_alerts(fact_of(spark, source_dir))


def forecast_daily_arrivals(
    fact: DataFrame, horizon: int = 28, history_weeks: int = 8, history_end: int | None = None
) -> DataFrame:
    """Daily arrivals per port for ``horizon`` days after the data ends.

    Seasonal-naive forecast with a yearly adjustment: the level is the mean of
    the same weekday over the last ``history_weeks`` weeks (empty days 0); it is
    scaled by how the port's traffic grew, one year earlier, from that history
    window to the forecast window (factor 1 without a year of history).

    ``history_end`` (a day number) forecasts from an earlier day, using only
    arrivals up to it, which allows back-testing against known days.
    """
    if history_end is not None:
        fact = fact.where(F.col("arrival_date") <= history_end)
    counts = daily_counts(fact, "arrival_date", ["port_code"], materialize=True)
    last = counts.agg(F.max("day")).scalar()
    span = history_weeks * 7
    recent = counts.where(F.col("day") > last - span)
    level = recent.groupBy("port_code", F.dayofweek(_date()).alias("dow")).agg(
        (F.sum("arrivals") / float(history_weeks)).alias("level")
    )
    ly_hist = counts.where((F.col("day") > last - span - 365) & (F.col("day") <= last - 365)).groupBy("port_code").agg(
        (F.sum("arrivals") / float(span)).alias("ly_hist")
    )
    ly_next = counts.where((F.col("day") > last - 365) & (F.col("day") <= last - 365 + horizon)).groupBy("port_code").agg(
        (F.sum("arrivals") / float(horizon)).alias("ly_next")
    )
    ports = counts.groupBy("port_code").agg(F.max("day").alias("_last_seen"))
    factor = ports.join(ly_hist, "port_code", "left").join(ly_next, "port_code", "left").select(
        "port_code",
        F.when(F.col("ly_hist") > 0, F.coalesce(F.col("ly_next"), F.lit(0.0)) / F.col("ly_hist")).otherwise(1.0).alias("season_factor"),
    )
    horizon_days = factor.select(
        "port_code", "season_factor", F.explode(F.sequence(F.lit(last) + 1, F.lit(last) + horizon)).alias("day")
    )
    out = horizon_days.withColumn("dow", F.dayofweek(_date())).join(level, ["port_code", "dow"], "left")
    base = F.coalesce(F.col("level"), F.lit(0.0))
    return out.select(
        "port_code",
        F.col("day").cast("int").alias("forecast_date"),
        (F.col("day") - F.lit(last)).cast("int").alias("days_ahead"),
        base.alias("weekday_level"),
        F.col("season_factor"),
        (base * F.col("season_factor")).alias("forecast_arrivals"),
    )


def run_arrival_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrival_anomalies(fact_of(spark, source_dir))


def run_port_arrival_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return port_arrival_anomalies(fact_of(spark, source_dir))


def run_seasonal_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal_trend(fact_of(spark, source_dir))


def run_monthly_port_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_port_arrivals(fact_of(spark, source_dir))


def run_top_ports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_ports_by_month(fact_of(spark, source_dir))


def run_rolling_port_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_port_arrivals(fact_of(spark, source_dir))


def run_year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_over_year_monthly(fact_of(spark, source_dir))


def run_arrivals_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_by_weekday(fact_of(spark, source_dir))


def run_departures_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return departures_by_day(fact_of(spark, source_dir))


def run_travellers_in_country_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return travellers_in_country_by_day(fact_of(spark, source_dir))


def run_missing_arrival_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return missing_arrival_days(fact_of(spark, source_dir))


def run_arrivals_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals_rollup(fact_of(spark, source_dir))


def run_length_of_stay_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return length_of_stay_by_visa(fact_of(spark, source_dir))


def run_forecast_daily_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_daily_arrivals(fact_of(spark, source_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

_FACT = f"fact AS ({model.IMMIGRATION_FACT_SQL})"
_DAILY = "daily AS (SELECT arrival_date AS day, count(*) AS n FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1)"

ARRIVAL_ANOMALIES_SQL = f"""
WITH {_FACT}, {_DAILY},
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
series AS (
  SELECT CAST(g.day AS INTEGER) AS day, coalesce(d.n, 0) AS n
  FROM (SELECT unnest(generate_series(lo, hi)) AS day FROM bounds) g LEFT JOIN daily d ON d.day = g.day
),
w AS (
  SELECT day, n,
    avg(n) OVER (ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
    stddev_samp(n) OVER (ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd,
    (SELECT lo FROM bounds) AS lo
  FROM series
)
SELECT day AS arrival_date, CAST(n AS BIGINT) AS arrivals,
  CASE WHEN day - 28 >= lo THEN m END AS baseline,
  CASE WHEN day - 28 >= lo AND sd > 0 THEN (n - m) / sd END AS zscore,
  coalesce(CASE WHEN day - 28 >= lo AND sd > 0 THEN abs((n - m) / sd) > 3 END, false) AS is_anomaly
FROM w
"""

PORT_ARRIVAL_ANOMALIES_SQL = f"""
WITH {_FACT},
counts AS (SELECT port_code, arrival_date AS day, count(*) AS n FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM counts),
grid AS (
  SELECT p.port_code, CAST(g.day AS INTEGER) AS day
  FROM (SELECT DISTINCT port_code FROM counts) p,
       (SELECT unnest(generate_series(lo, hi)) AS day FROM bounds) g
),
series AS (SELECT g.port_code, g.day, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (port_code, day)),
w AS (
  SELECT port_code, day, n,
    avg(n) OVER (PARTITION BY port_code ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
    stddev_samp(n) OVER (PARTITION BY port_code ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd
  FROM series
)
SELECT port_code, day AS arrival_date, CAST(n AS BIGINT) AS arrivals, m AS baseline, (n - m) / sd AS zscore
FROM w WHERE day - 28 >= (SELECT lo FROM bounds) AND sd > 0 AND abs((n - m) / sd) > 3
"""

SEASONAL_TREND_SQL = f"""
WITH {_FACT}, {_DAILY},
s AS (
  SELECT CAST(CASE WHEN month(DATE '1960-01-01' + day) = 12 THEN year(DATE '1960-01-01' + day) + 1
              ELSE year(DATE '1960-01-01' + day) END AS INTEGER) AS season_year,
    CASE WHEN month(DATE '1960-01-01' + day) IN (12, 1, 2) THEN 'Winter'
         WHEN month(DATE '1960-01-01' + day) IN (3, 4, 5) THEN 'Spring'
         WHEN month(DATE '1960-01-01' + day) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
    n
  FROM daily
),
a AS (
  SELECT season_year, season, CAST(sum(n) AS BIGINT) AS arrivals, CAST(count(*) AS INTEGER) AS active_days,
    sum(n) / count(*) AS avg_daily,
    CASE season WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 ELSE 3 END AS o
  FROM s GROUP BY 1, 2
)
SELECT season_year, season, arrivals, active_days, avg_daily,
  avg_daily - lag(avg_daily) OVER (ORDER BY season_year, o) AS change
FROM a
"""

MONTHLY_PORT_ARRIVALS_SQL = f"""
WITH {_FACT}
SELECT port_code, CAST(year(DATE '1960-01-01' + arrival_date) AS INTEGER) AS year,
  CAST(month(DATE '1960-01-01' + arrival_date) AS INTEGER) AS month, count(*) AS arrivals
FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PORTS_BY_MONTH_SQL = f"""
WITH m AS ({MONTHLY_PORT_ARRIVALS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, port_code) AS INTEGER) AS rank FROM m)
SELECT year, month, rank, port_code, arrivals FROM r WHERE rank <= 5
"""

ROLLING_PORT_ARRIVALS_SQL = f"""
WITH {_FACT},
c AS (SELECT port_code, arrival_date, count(*) AS arrivals FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2)
SELECT port_code, arrival_date, arrivals,
  CAST(sum(arrivals) OVER (PARTITION BY port_code ORDER BY arrival_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d,
  sum(arrivals) OVER (PARTITION BY port_code ORDER BY arrival_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM c
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {_FACT},
m AS (
  SELECT CAST(year(DATE '1960-01-01' + arrival_date) AS INTEGER) AS year,
    CAST(month(DATE '1960-01-01' + arrival_date) AS INTEGER) AS month, count(*) AS arrivals
  FROM fact WHERE arrival_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.year, a.month, a.arrivals, p.arrivals AS prior_year_arrivals,
  CASE WHEN p.arrivals IS NOT NULL THEN a.arrivals / p.arrivals - 1 END AS yoy_change
FROM m a LEFT JOIN m p ON p.year = a.year - 1 AND p.month = a.month
"""

ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH {_FACT}, {_DAILY},
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
cal AS (
  SELECT CAST(dayofweek(DATE '1960-01-01' + CAST(day AS INTEGER)) + 1 AS INTEGER) AS dayofweek, count(*) AS days
  FROM (SELECT unnest(generate_series(lo, hi)) AS day FROM bounds) GROUP BY 1
),
tot AS (SELECT CAST(dayofweek(DATE '1960-01-01' + day) + 1 AS INTEGER) AS dayofweek, sum(n) AS arrivals FROM daily GROUP BY 1)
SELECT t.dayofweek, CAST(t.arrivals AS BIGINT) AS arrivals, CAST(c.days AS INTEGER) AS days, t.arrivals / c.days AS avg_per_day
FROM tot t JOIN cal c USING (dayofweek)
"""

DEPARTURES_BY_DAY_SQL = f"""
WITH {_FACT}
SELECT departure_date, CAST(dayofweek(DATE '1960-01-01' + departure_date) + 1 AS INTEGER) AS dayofweek, count(*) AS departures
FROM fact WHERE departure_date IS NOT NULL GROUP BY 1, 2
"""

TRAVELLERS_IN_COUNTRY_BY_DAY_SQL = f"""
WITH {_FACT},
bounds AS (SELECT min(arrival_date) AS lo, max(arrival_date) AS hi FROM fact),
stays AS (SELECT arrival_date AS a, departure_date AS d FROM fact
          WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date),
days AS (SELECT CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS day FROM bounds),
ev AS (SELECT a AS day, 1 AS delta FROM stays UNION ALL SELECT d AS day, -1 AS delta FROM stays),
net AS (SELECT day, sum(delta) AS delta FROM ev GROUP BY 1),
run AS (SELECT day, sum(delta) OVER (ORDER BY day) AS present FROM net)
SELECT days.day, CAST(coalesce((SELECT present FROM run WHERE run.day <= days.day ORDER BY run.day DESC LIMIT 1), 0) AS BIGINT) AS present
FROM days
"""

MISSING_ARRIVAL_DAYS_SQL = f"""
WITH {_FACT},
bounds AS (SELECT min(arrival_date) AS lo, max(arrival_date) AS hi FROM fact),
days AS (SELECT CAST(unnest(generate_series(lo, hi)) AS INTEGER) AS day FROM bounds)
SELECT day, DATE '1960-01-01' + day AS date FROM days
WHERE day NOT IN (SELECT arrival_date FROM fact WHERE arrival_date IS NOT NULL)
"""

ARRIVALS_ROLLUP_SQL = f"""
WITH {_FACT},
r AS (SELECT CAST(year(DATE '1960-01-01' + arrival_date) AS INTEGER) AS year,
             CAST(month(DATE '1960-01-01' + arrival_date) AS INTEGER) AS month, mode FROM fact)
SELECT CAST(CASE grouping(year, month, mode) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  year, month, mode, count(*) AS arrivals
FROM r GROUP BY ROLLUP (year, month, mode)
"""

LENGTH_OF_STAY_BY_VISA_SQL = f"""
WITH {_FACT},
s AS (SELECT visa_category, departure_date - arrival_date AS stay FROM fact
      WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date),
o AS (SELECT visa_category, stay, row_number() OVER (PARTITION BY visa_category ORDER BY stay) AS rn,
             count(*) OVER (PARTITION BY visa_category) AS n FROM s)
SELECT visa_category, n AS stays, avg(stay) AS avg_stay,
  CAST(min(CASE WHEN rn * 2 >= n THEN stay END) AS INTEGER) AS median_stay, CAST(max(stay) AS INTEGER) AS max_stay
FROM o GROUP BY visa_category, n
"""
