"""Lasting changes and regular patterns in each port's daily arrivals.

A port's history is one number per day, so each port fits in one task however
many records its counts stand for, and ports are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.sources import read_parquet
from arrivals_engine.workspace import table_path

WINDOW = 28  # days on either side over which levels are compared
LASTING = 90  # days that a level holds at least
LEAST_CHANGE = np.log(1.8)  # found changes; a little below 2, as levels are estimates
CLEAR_CHANGE = np.log(1.6)  # left of it in the four weeks on either side, cycles included
HARMONICS = 3  # waves a year in the yearly pattern
TREND_DAYS = 91  # days over which the usual level is taken

SHIFT_SCHEMA = "port_code string, shift_date int, level_before double, level_after double"
COMPONENT_SCHEMA = (
    "port_code string, arrival_date int, arrivals long, trend double, weekly_factor double, season_factor double, remainder double"
)


def _every_day(counts: pd.DataFrame) -> tuple[int, np.ndarray]:
    """First day, and the arrivals of every day from it to the last (0 where none)."""
    first = int(counts["day"].min())
    days = np.zeros(int(counts["day"].max()) - first + 1)
    np.maximum.at(days, counts["day"].to_numpy() - first, counts["arrivals"].to_numpy(float))
    return first, days


def find_shifts(days: np.ndarray) -> list[int]:
    """Places at which the usual level of ``days`` at least doubles or halves for good.

    Medians of four weeks before and after each day are compared.  What the
    weeks around them grow or shrink anyway does not count, so cycles and slow
    growth give no shift.
    """
    n, w = len(days), WINDOW
    if n < 2 * LASTING:
        return []
    level = np.log(pd.Series(days).rolling(w).median().to_numpy() + 0.5)
    at = np.arange(LASTING, n - LASTING + 1)
    before, earlier, after, later = (level[at + k * w - 1] for k in (0, -1, 1, 2))
    jump = np.full(n + 1, np.nan)
    jump[w : n - w + 1] = np.abs(level[2 * w - 1 :] - level[w - 1 : n - w])
    change = np.abs(after - before - (before - earlier + later - after) / 2)
    # With few arrivals a day, chance alone moves the medians.
    chance = 4 * np.sqrt((np.exp(-before) + np.exp(-after)) / w)
    change[change < np.maximum(LEAST_CHANGE, chance)] = 0
    shifts = []
    while change.any():
        peak = at[change.argmax()]
        change[np.abs(at - peak) < LASTING // 2] = 0
        # The day from which on days fit the new level better than the old one.
        near = np.log(days[peak - w : peak + w] + 0.5)
        old, new = np.median(near[: w // 2]), np.median(near[-(w // 2) :])
        gain = np.abs(near - new) - np.abs(near - old)
        place = int(peak) - w + int(np.argmax(np.concatenate([[0], np.cumsum(gain)])))
        if place < LASTING or place > n - LASTING:
            continue
        old, new = (np.median(np.log(side + 0.5)) for side in (days[place - w : place], days[place : place + w]))
        # Another jump nearby means that one of the two levels did not last.
        nearby = np.abs(np.arange(n + 1) - place)
        other = np.nanmax(jump[(nearby > w * 2 // 3) & (nearby < LASTING - w // 2)])
        if abs(new - old) >= max(CLEAR_CHANGE, other * 1.5):
            shifts.append(place)
    return sorted(shifts)


def _weekly(days: np.ndarray, weekday: np.ndarray) -> np.ndarray:
    """How each weekday compares with the three weeks around it; averages 1."""
    around = pd.Series(days).rolling(21, center=True, min_periods=7).median().to_numpy()
    ratio, used = days / np.where(around > 0, around, 1), around > 0
    factors = np.ones(7)
    for d in range(7):
        values = np.sort(ratio[used & (weekday == d)])
        cut = len(values) // 20  # single odd days at both ends
        if len(values):
            factors[d] = values[cut : len(values) - cut].mean()
    return factors / factors.mean() if factors.sum() > 0 else np.ones(7)


def _yearly(days: np.ndarray, year_part: np.ndarray, shifts: list[int]) -> np.ndarray:
    """Coefficients of a smooth yearly wave in the logarithm of ``days``.

    Fitted together with a level that bends once a year and jumps at each shift.
    Days far off the fit weigh little.
    """
    n = len(days)
    t = np.arange(n)
    knots = np.linspace(0, n - 1, max(2, round(n / 365) + 1))
    level = [np.interp(t, knots, row) for row in np.eye(len(knots))] + [(t >= s).astype(float) for s in shifts]
    basis = np.column_stack([*_waves(year_part).T, *level])
    y, weight = np.log(days + 0.5), np.ones(n)
    for _ in range(20):
        fit = np.linalg.lstsq(basis * weight[:, None], y * weight, rcond=None)[0]
        off = np.abs(y - basis @ fit)
        weight = 1 / np.sqrt(np.maximum(off, np.median(off) / 2 + 1e-3))
    return fit[: 2 * HARMONICS]


def _waves(year_part: np.ndarray) -> np.ndarray:
    angles = 2 * np.pi * np.outer(year_part, np.arange(1, HARMONICS + 1))
    return np.hstack([np.sin(angles), np.cos(angles)])


def split_series(first: int, days: np.ndarray) -> pd.DataFrame:
    """Trend, weekly and yearly pattern of one series that starts on day ``first``."""
    dates = pd.Timestamp("1960-01-01") + pd.to_timedelta(first + np.arange(len(days)), unit="D")
    # The place in a leap year, so that a calendar day has the same factor every year.
    place = lambda d: (pd.to_datetime({"year": 2000, "month": d.month, "day": d.day}).dt.dayofyear.to_numpy() - 1) / 366
    weekly = _weekly(days, dates.dayofweek.to_numpy())[dates.dayofweek]
    season = np.ones(len(days))
    if len(days) >= 2 * 365:  # a shorter series cannot tell a yearly pattern from growth
        plain = np.where(weekly > 0, days / np.where(weekly > 0, weekly, 1), 0)
        wave = _yearly(plain, place(dates), find_shifts(days))
        year = np.exp(_waves(place(pd.date_range("2001-01-01", "2001-12-31"))) @ wave)
        season = np.exp(_waves(place(dates)) @ wave) / year.mean()
    pattern = weekly * season
    usual = pd.Series(np.where(pattern > 0, days / np.where(pattern > 0, pattern, 1), np.nan))
    trend = usual.rolling(TREND_DAYS, center=True, min_periods=1).median().fillna(0).to_numpy()
    return pd.DataFrame({
        "arrival_date": first + np.arange(len(days)),
        "arrivals": days.astype(np.int64),
        "trend": trend,
        "weekly_factor": weekly,
        "season_factor": season,
        "remainder": days - trend * pattern,
    })


def _per_port(port_days: DataFrame):
    # Repeated rows go first, so a port's group holds about one row per day.
    return port_days.groupBy("port_code", "day").agg(F.max("arrivals").alias("arrivals")).groupBy("port_code")


def port_level_shifts(port_days: DataFrame) -> DataFrame:
    """Days on which a port's usual arrivals changed lastingly by a factor of two or more.

    ``port_days`` has ``port_code``, ``day`` and ``arrivals``; days without a row
    count 0, and of several rows for a day the largest counts.
    """

    def shifts(counts: pd.DataFrame) -> pd.DataFrame:
        first, days = _every_day(counts)
        found = [(counts["port_code"].iloc[0], first + s, days[s - WINDOW : s].mean(), days[s : s + WINDOW].mean()) for s in find_shifts(days)]
        return pd.DataFrame(found, columns=["port_code", "shift_date", "level_before", "level_after"])

    return _per_port(port_days).applyInPandas(shifts, SHIFT_SCHEMA)


def port_season_components(port_days: DataFrame) -> DataFrame:
    """Every day of each port's series, split into ``trend`` times
    ``weekly_factor`` times ``season_factor`` plus ``remainder``."""

    def components(counts: pd.DataFrame) -> pd.DataFrame:
        return split_series(*_every_day(counts)).assign(port_code=counts["port_code"].iloc[0])

    return _per_port(port_days).applyInPandas(components, COMPONENT_SCHEMA)


def run_port_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return port_level_shifts(read_parquet(spark, table_path(source_dir, "port_day_counts")))


def run_port_season_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return port_season_components(read_parquet(spark, table_path(source_dir, "port_day_counts")))
