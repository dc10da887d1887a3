"""Peak and quiet periods: the fleet's and each meter's extreme windows.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a
distributed take-ordered (each task keeps its own top k). Per-meter top-1
is a ``row_number`` filter, which Spark plans with a per-partition group
limit before the shuffle. Ties are broken explicitly so that the result
does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked_daily(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("avg_power").isNotNull() & ~F.isnan("avg_power")).withColumn(
        "_avg6", F.round("avg_power", 6))


def fleet_peak_window(daily: DataFrame) -> DataFrame:
    """The one (meter, 24-hour window) with the highest average power.

    Ranks on the average rounded to 6 decimals, since overlapping windows
    often hold the same readings; ties go to the earliest window, then the
    smallest meter id.
    """
    top = _ranked_daily(daily).orderBy(F.desc("_avg6"), "window_start", "meter_id").limit(1)
    return top.select("meter_id", F.col("window_start").alias("peak_hour_start"),
                      F.col("window_end").alias("peak_hour_end"), "total_power", "max_power", "avg_power")


def fleet_trough_window(daily: DataFrame) -> DataFrame:
    """The one (meter, 24-hour window) with the lowest average power."""
    top = _ranked_daily(daily).orderBy("_avg6", "window_start", "meter_id").limit(1)
    return top.select("meter_id", F.col("window_start").alias("min_hour_start"),
                      F.col("window_end").alias("min_hour_end"), "total_power", "min_power", "avg_power")


def _first_per_meter(daily: DataFrame, highest: bool) -> DataFrame:
    order = F.desc("_avg6") if highest else F.asc("_avg6")
    w = Window.partitionBy("meter_id").orderBy(order, F.asc("window_start"))
    return _ranked_daily(daily).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)


def meter_peak_window(daily: DataFrame) -> DataFrame:
    """Each meter's 24-hour window with the highest average power."""
    return _first_per_meter(daily, True).select(
        "meter_id", F.col("window_start").alias("peak_hour_start"), F.col("window_end").alias("peak_hour_end"),
        "total_power", "max_power", "avg_power")


def meter_trough_window(daily: DataFrame) -> DataFrame:
    """Each meter's 24-hour window with the lowest average power."""
    return _first_per_meter(daily, False).select(
        "meter_id", F.col("window_start").alias("min_hour_start"), F.col("window_end").alias("min_hour_end"),
        "total_power", "min_power", "avg_power")


def _top_hours(extremes: DataFrame, k: int, highest: bool) -> DataFrame:
    order = [F.desc("max_power_kw") if highest else F.asc("max_power_kw"), F.asc("window_start")]
    ranked = extremes.filter(F.col("max_power_kw").isNotNull() & ~F.isnan("max_power_kw"))
    top = ranked.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("rank", "window_start", "window_end", "max_power_kw", "min_power_kw")


def fleet_peak_hour(extremes: DataFrame, k: int = 1) -> DataFrame:
    """The k hours whose highest single reading is largest."""
    return _top_hours(extremes, k, True)


def fleet_quietest_hour(extremes: DataFrame, k: int = 1) -> DataFrame:
    """The k hours whose highest single reading is smallest.

    Ranked by the hourly maximum, not the minimum, so the lowest single
    reading may lie in another hour.
    """
    return _top_hours(extremes, k, False)


# Reference SQL (DuckDB): the rankings over the rollups' reference SQL.
def _daily_sql() -> str:
    from wattline.operators.rollups import METER_SLIDING_DAILY_POWER_SQL
    return METER_SLIDING_DAILY_POWER_SQL


def _hours_sql() -> str:
    from wattline.operators.rollups import FLEET_HOURLY_POWER_EXTREMES_SQL
    return FLEET_HOURLY_POWER_EXTREMES_SQL


FLEET_PEAK_WINDOW_SQL = (
    f"WITH d AS ({_daily_sql()}) SELECT meter_id, window_start AS peak_hour_start, window_end AS peak_hour_end, "
    "total_power, max_power, avg_power FROM d WHERE avg_power IS NOT NULL AND NOT isnan(avg_power) "
    "ORDER BY round(avg_power, 6) DESC, window_start, meter_id LIMIT 1")
FLEET_TROUGH_WINDOW_SQL = (
    f"WITH d AS ({_daily_sql()}) SELECT meter_id, window_start AS min_hour_start, window_end AS min_hour_end, "
    "total_power, min_power, avg_power FROM d WHERE avg_power IS NOT NULL AND NOT isnan(avg_power) "
    "ORDER BY round(avg_power, 6), window_start, meter_id LIMIT 1")
METER_PEAK_WINDOW_SQL = (
    f"WITH d AS ({_daily_sql()}), r AS (SELECT *, row_number() OVER (PARTITION BY meter_id "
    "ORDER BY round(avg_power, 6) DESC, window_start) AS rn FROM d WHERE avg_power IS NOT NULL AND NOT isnan(avg_power)) "
    "SELECT meter_id, window_start AS peak_hour_start, window_end AS peak_hour_end, total_power, max_power, avg_power "
    "FROM r WHERE rn = 1")
METER_TROUGH_WINDOW_SQL = (
    f"WITH d AS ({_daily_sql()}), r AS (SELECT *, row_number() OVER (PARTITION BY meter_id "
    "ORDER BY round(avg_power, 6), window_start) AS rn FROM d WHERE avg_power IS NOT NULL AND NOT isnan(avg_power)) "
    "SELECT meter_id, window_start AS min_hour_start, window_end AS min_hour_end, total_power, min_power, avg_power "
    "FROM r WHERE rn = 1")
FLEET_PEAK_HOUR_SQL = (
    f"WITH h AS ({_hours_sql()}) SELECT CAST(row_number() OVER (ORDER BY max_power_kw DESC, window_start) AS INTEGER) "
    "AS rank, window_start, window_end, max_power_kw, min_power_kw FROM h "
    "WHERE max_power_kw IS NOT NULL AND NOT isnan(max_power_kw) ORDER BY max_power_kw DESC, window_start LIMIT 1")
FLEET_QUIETEST_HOUR_SQL = (
    f"WITH h AS ({_hours_sql()}) SELECT CAST(row_number() OVER (ORDER BY max_power_kw, window_start) AS INTEGER) "
    "AS rank, window_start, window_end, max_power_kw, min_power_kw FROM h "
    "WHERE max_power_kw IS NOT NULL AND NOT isnan(max_power_kw) ORDER BY max_power_kw, window_start LIMIT 1")
