"""Event-time rollups of readings per meter, building or fleet.

Every rollup is described once as data (keys, window width, streaming delay,
measures, stored partition period) and run through one function that serves
both batch and streaming inputs. Windows are tumbling, aligned to the epoch
and half-open ``[window_start, window_end)``; a window without readings gives
no row, and readings with a NULL time are ignored. Measures are computed in
double precision; NaN compares larger than every number and makes sums and
means NaN, as in Spark SQL.

Scale notes: each rollup is one hash aggregation with map-side partial
aggregation, so a hot key (a building holding a large share of the readings)
only produces one partial row per task before the shuffle. Grouping keys are
fleet-unique meter ids or building ids; no rollup collects a group's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.status import flag_columns
from wattline.schema import FLAG_NAMES


@dataclass(frozen=True)
class RollupSpec:
    """One rollup table: grouping keys, window, delay and measures."""

    name: str
    keys: tuple[str, ...]
    width: str
    delay: str
    measures: Callable[[], list[Column]]
    finish: Callable[[], list[Column]] = field(default=lambda: [])
    measure_names: tuple[str, ...] = ()
    period: str = "month"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, "window_start", "window_end", *self.measure_names)


def _power_stats() -> list[Column]:
    p = F.col("power_kw")
    return [F.avg(p).alias("avg_power"), F.max(p).alias("max_power"),
            F.min(p).alias("min_power"), F.sum(p).alias("total_power")]


def _voltage_stats(total_name: str) -> Callable[[], list[Column]]:
    def measures() -> list[Column]:
        v = F.col("voltage_v")
        return [F.avg(v).alias("avg_voltage"), F.max(v).alias("max_voltage"),
                F.min(v).alias("min_voltage"), F.sum(v).alias(total_name)]
    return measures


def _minute_trend() -> list[Column]:
    return [F.avg("power_kw").alias("avg_power_min"), F.avg("voltage_v").alias("avg_voltage_min"),
            F.count(F.lit(1)).alias("event_count")]


def _power_extent() -> list[Column]:
    p = F.col("power_kw")
    return [F.avg(p).alias("avg_power"), F.max(p).alias("max_power"), F.min(p).alias("min_power")]


def _anomaly_window() -> list[Column]:
    return [*_power_extent(), F.bit_or("status").alias("window_status")]


def _feature_stats() -> list[Column]:
    return [
        F.avg("power_kw").alias("power_5m_avg"), F.stddev_samp("power_kw").alias("power_5m_std"),
        F.avg("voltage_v").alias("voltage_5m_avg"), F.stddev_samp("voltage_v").alias("voltage_5m_std"),
    ]


def _feature_window() -> list[Column]:
    return [*_feature_stats(), F.bit_or("status").alias("window_status")]


def _feature_window_max_status() -> list[Column]:
    return [*_feature_stats(), F.max("status").alias("max_status")]


def _window_flags() -> list[Column]:
    return flag_columns(F.col("window_status"))


def _status_or() -> list[Column]:
    return [F.bit_or("status").alias("window_status")]


def _presence_counts() -> list[Column]:
    # One OR of the masks per group; each flag is then present (1) or not (0).
    return [
        F.coalesce(F.getbit(F.col("window_status"), F.lit(bit)).cast("bigint"), F.lit(0).cast("bigint")).alias(
            f"{name}_count"
        )
        for bit, name in enumerate(FLAG_NAMES)
    ]


def _flag_counts() -> list[Column]:
    return [F.count_if(F.getbit(F.col("status"), F.lit(bit)) == 1).alias(f"{name}_count")
            for bit, name in enumerate(FLAG_NAMES)]


def _peak_ratio_flag() -> list[Column]:
    return [(F.col("max_power") > F.col("avg_power") * F.lit(1.8)).alias("is_anomaly")]


def _fleet_extremes() -> list[Column]:
    return [F.max("power_kw").alias("max_power_kw"), F.min("power_kw").alias("min_power_kw")]


POWER = ("avg_power", "max_power", "min_power", "total_power")
FEATURES = ("power_5m_avg", "power_5m_std", "voltage_5m_avg", "voltage_5m_std")
COUNTS = tuple(f"{name}_count" for name in FLAG_NAMES)

METER_HOURLY_POWER = RollupSpec(
    "meter_hourly_power", ("meter_id",), "1 hour", "15 minutes", _power_stats, measure_names=POWER)
BUILDING_HOURLY_POWER = RollupSpec(
    "building_hourly_power", ("building_id",), "1 hour", "15 minutes", _power_stats, measure_names=POWER)
METER_HOURLY_VOLTAGE = RollupSpec(
    "meter_hourly_voltage", ("meter_id",), "1 hour", "15 minutes", _voltage_stats("total_voltage"),
    measure_names=("avg_voltage", "max_voltage", "min_voltage", "total_voltage"))
BUILDING_HOURLY_VOLTAGE = RollupSpec(
    "building_hourly_voltage", ("building_id",), "1 hour", "15 minutes", _voltage_stats("sum_voltage"),
    measure_names=("avg_voltage", "max_voltage", "min_voltage", "sum_voltage"))
METER_MINUTE_TREND = RollupSpec(
    "meter_minute_trend", ("meter_id",), "1 minute", "5 minutes", _minute_trend,
    measure_names=("avg_power_min", "avg_voltage_min", "event_count"), period="day")
METER_ANOMALY_WINDOWS = RollupSpec(
    "meter_anomaly_windows", ("meter_id",), "30 seconds", "1 minute", _anomaly_window, _window_flags,
    measure_names=("avg_power", "max_power", "min_power", "window_status", *FLAG_NAMES))
METER_FEATURE_WINDOWS = RollupSpec(
    "meter_feature_windows", ("meter_id",), "5 minutes", "10 minutes", _feature_window, _window_flags,
    measure_names=(*FEATURES, "window_status", *FLAG_NAMES))
SCORING_WINDOWS = RollupSpec(
    "scoring_windows", ("meter_id",), "5 minutes", "10 minutes", _feature_window,
    measure_names=(*FEATURES, "window_status"))
METER_FEATURE_WINDOWS_MAX_STATUS = RollupSpec(
    "meter_feature_windows_max_status", ("meter_id",), "5 minutes", "10 minutes", _feature_window_max_status,
    measure_names=(*FEATURES, "max_status"))
BUILDING_HOURLY_ANOMALY_PRESENCE = RollupSpec(
    "building_hourly_anomaly_presence", ("building_id",), "1 hour", "15 minutes", _status_or, _presence_counts,
    measure_names=COUNTS)
BUILDING_HOURLY_ANOMALY_COUNTS = RollupSpec(
    "building_hourly_anomaly_counts", ("building_id",), "1 hour", "15 minutes", _flag_counts,
    measure_names=COUNTS)
PEAK_RATIO_ANOMALIES = RollupSpec(
    "peak_ratio_anomalies", ("meter_id",), "30 seconds", "1 minute", _power_extent, _peak_ratio_flag,
    measure_names=("avg_power", "max_power", "min_power", "is_anomaly"))
FLEET_HOURLY_POWER_EXTREMES = RollupSpec(
    "fleet_hourly_power_extremes", (), "1 hour", "2 hours", _fleet_extremes,
    measure_names=("max_power_kw", "min_power_kw"))

# The seven tables the ingestion service keeps current.
SERVICE_ROLLUPS = (
    METER_HOURLY_POWER, BUILDING_HOURLY_POWER, METER_HOURLY_VOLTAGE, METER_MINUTE_TREND,
    METER_ANOMALY_WINDOWS, METER_FEATURE_WINDOWS, BUILDING_HOURLY_ANOMALY_PRESENCE,
)


def rollup(readings: DataFrame, spec: RollupSpec, delay: str | None = None, watermark: bool = True) -> DataFrame:
    """Aggregate ``readings`` as ``spec`` describes, batch or stream.

    A streaming input gets a watermark of ``delay`` (default: the spec's),
    so that in append mode each window is emitted once, after the watermark
    passes its end, and its state is then dropped. ``watermark=False``
    leaves a stream without one (update-mode previews only).
    """
    df = readings
    if df.isStreaming and watermark:
        df = df.withWatermark("event_ts", delay or spec.delay)
    grouped = df.groupBy(*spec.keys, F.window("event_ts", spec.width).alias("window")).agg(*spec.measures())
    flat = grouped.select(
        *spec.keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in grouped.columns if c not in (*spec.keys, "window")],
    )
    extra = spec.finish()
    if extra:
        flat = flat.select("*", *extra)
    return flat.select(*spec.columns)


def meter_hourly_power(readings: DataFrame) -> DataFrame:
    """Per meter and hour: average, maximum, minimum and sum of power.

    ``total_power`` is a sum of kW samples, not energy in kWh.
    """
    return rollup(readings, METER_HOURLY_POWER)


def building_hourly_power(readings: DataFrame) -> DataFrame:
    """Per building and hour, over individual readings (not the building's load)."""
    return rollup(readings, BUILDING_HOURLY_POWER)


def meter_hourly_voltage(readings: DataFrame) -> DataFrame:
    return rollup(readings, METER_HOURLY_VOLTAGE)


def building_hourly_voltage(readings: DataFrame) -> DataFrame:
    return rollup(readings, BUILDING_HOURLY_VOLTAGE)


def meter_minute_trend(readings: DataFrame) -> DataFrame:
    """Per meter and minute: mean power, mean voltage and the reading count."""
    return rollup(readings, METER_MINUTE_TREND)


def meter_anomaly_windows(readings: DataFrame) -> DataFrame:
    """Per meter and 30 s: power extent, the OR of the masks and its flags."""
    return rollup(readings, METER_ANOMALY_WINDOWS)


def meter_feature_windows(readings: DataFrame) -> DataFrame:
    """Per meter and 5 min: means and sample deviations, OR of masks, flags."""
    return rollup(readings, METER_FEATURE_WINDOWS)


def meter_feature_windows_max_status(readings: DataFrame) -> DataFrame:
    """The 5-minute statistics with the largest mask value, not the OR."""
    return rollup(readings, METER_FEATURE_WINDOWS_MAX_STATUS)


def building_hourly_anomaly_presence(readings: DataFrame) -> DataFrame:
    """Per building and hour, 1 when any reading carries a flag, else 0."""
    return rollup(readings, BUILDING_HOURLY_ANOMALY_PRESENCE)


def building_hourly_anomaly_counts(readings: DataFrame) -> DataFrame:
    """Per building and hour, how many readings carry each flag."""
    return rollup(readings, BUILDING_HOURLY_ANOMALY_COUNTS)


def peak_ratio_anomalies(readings: DataFrame) -> DataFrame:
    """Per meter and 30 s, flagged when the maximum exceeds 1.8 times the mean."""
    return rollup(readings, PEAK_RATIO_ANOMALIES)


def fleet_hourly_power_extremes(readings: DataFrame) -> DataFrame:
    """Per hour over all meters, the highest and lowest single reading."""
    return rollup(readings, FLEET_HOURLY_POWER_EXTREMES)


def fleet_anomaly_totals(readings: DataFrame) -> DataFrame:
    """One row: how many (meter, 5-minute) windows carry each flag.

    The per-window OR is a partial-aggregated shuffle; the totals are a
    global aggregation of one partial row per task.
    """
    windows = readings.groupBy("meter_id", F.window("event_ts", "5 minutes")).agg(
        F.bit_or("status").alias("window_status"))
    return windows.agg(*[
        F.count_if(F.getbit(F.col("window_status"), F.lit(bit)) == 1).alias(f"{name}_count")
        for bit, name in enumerate(FLAG_NAMES)
    ])


def meter_anomaly_totals(readings: DataFrame) -> DataFrame:
    """Per meter over all time (NULL times included), readings per flag."""
    return readings.groupBy("meter_id").agg(*[
        F.count_if(F.getbit(F.col("status"), F.lit(bit)) == 1).alias(f"{name}_count")
        for bit, name in enumerate(FLAG_NAMES)
    ])


def meter_sliding_daily_power(readings: DataFrame, delay: str = "25 hours") -> DataFrame:
    """Per meter, power over 24-hour windows that slide by one hour.

    Each reading lies in 24 windows. Instead of copying every reading 24
    times, readings are first reduced to one partial row per meter and hour
    (sum, count, max, min), and those partials are copied into the 24
    windows that contain the hour and merged. Partial windows at the edges
    of the data are kept.

    A stream keeps one partial row per open hour and window. It emits a
    window once, when the latest reading is ``delay`` past its end.
    """
    if readings.isStreaming:
        readings = readings.withWatermark("event_ts", delay)
    p = F.col("power_kw")
    hourly = readings.groupBy("meter_id", F.window("event_ts", "1 hour").alias("hour")).agg(
        F.sum(p).alias("s"), F.count(p).alias("n"), F.max(p).alias("mx"), F.min(p).alias("mn"))
    if readings.isStreaming:  # event time, by which windows close, is only kept by window()
        copies, day = hourly, F.window("hour", "24 hours", "1 hour")
    else:
        first = F.col("hour.start") - F.expr("INTERVAL 23 HOURS")
        copies = hourly.select("*", F.explode(F.sequence(first, F.col("hour.start"), F.expr("INTERVAL 1 HOUR"))).alias("start"))
        day = F.struct("start", (F.col("start") + F.expr("INTERVAL 24 HOURS")).alias("end"))
    daily = copies.groupBy("meter_id", day.alias("w")).agg(
        F.sum("s").alias("total_power"), F.sum("n").alias("n"),
        F.max("mx").alias("max_power"), F.min("mn").alias("min_power"))
    return daily.select(
        "meter_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.when(F.col("n") > 0, F.col("total_power") / F.col("n")).alias("avg_power"),
        "max_power", "min_power", "total_power",
    )


# Reference SQL (DuckDB, over the stored ``readings`` table) stating what the
# rollups above return; the test suite compares each rollup with it.

def _bucketed_sql(key: str, seconds: int, measures: str, where: str = "event_ts IS NOT NULL") -> str:
    return (
        f"SELECT {key + ', ' if key else ''}"
        f"to_timestamp(floor(epoch(event_ts) / {seconds}) * {seconds}) AS window_start, "
        f"to_timestamp(floor(epoch(event_ts) / {seconds}) * {seconds} + {seconds}) AS window_end, "
        f"{measures} FROM readings WHERE {where} GROUP BY ALL"
    )


_POWER_SQL = ("avg(CAST(power_kw AS DOUBLE)) AS avg_power, max(CAST(power_kw AS DOUBLE)) AS max_power, "
              "min(CAST(power_kw AS DOUBLE)) AS min_power, sum(CAST(power_kw AS DOUBLE)) AS total_power")
_VOLTAGE_SQL = ("avg(CAST(voltage_v AS DOUBLE)) AS avg_voltage, max(CAST(voltage_v AS DOUBLE)) AS max_voltage, "
                "min(CAST(voltage_v AS DOUBLE)) AS min_voltage, sum(CAST(voltage_v AS DOUBLE)) AS {total}")
_FLAGS_SQL = ", ".join(
    f"(bit_or(status) & {1 << bit}) <> 0 AS {name}" for bit, name in enumerate(FLAG_NAMES))
_FEATURES_SQL = ("avg(CAST(power_kw AS DOUBLE)) AS power_5m_avg, stddev_samp(CAST(power_kw AS DOUBLE)) AS power_5m_std, "
                 "avg(CAST(voltage_v AS DOUBLE)) AS voltage_5m_avg, "
                 "stddev_samp(CAST(voltage_v AS DOUBLE)) AS voltage_5m_std")

METER_HOURLY_POWER_SQL = _bucketed_sql("meter_id", 3600, _POWER_SQL)
BUILDING_HOURLY_POWER_SQL = _bucketed_sql("building_id", 3600, _POWER_SQL)
METER_HOURLY_VOLTAGE_SQL = _bucketed_sql("meter_id", 3600, _VOLTAGE_SQL.format(total="total_voltage"))
BUILDING_HOURLY_VOLTAGE_SQL = _bucketed_sql("building_id", 3600, _VOLTAGE_SQL.format(total="sum_voltage"))
METER_MINUTE_TREND_SQL = _bucketed_sql(
    "meter_id", 60,
    "avg(CAST(power_kw AS DOUBLE)) AS avg_power_min, avg(CAST(voltage_v AS DOUBLE)) AS avg_voltage_min, "
    "CAST(count(*) AS BIGINT) AS event_count")
METER_ANOMALY_WINDOWS_SQL = _bucketed_sql(
    "meter_id", 30,
    "avg(CAST(power_kw AS DOUBLE)) AS avg_power, max(CAST(power_kw AS DOUBLE)) AS max_power, "
    "min(CAST(power_kw AS DOUBLE)) AS min_power, bit_or(status) AS window_status, " + _FLAGS_SQL)
METER_FEATURE_WINDOWS_SQL = _bucketed_sql(
    "meter_id", 300, _FEATURES_SQL + ", bit_or(status) AS window_status, " + _FLAGS_SQL)
METER_FEATURE_WINDOWS_MAX_STATUS_SQL = _bucketed_sql(
    "meter_id", 300, _FEATURES_SQL + ", max(status) AS max_status")
BUILDING_HOURLY_ANOMALY_PRESENCE_SQL = _bucketed_sql("building_id", 3600, ", ".join(
    f"CAST(coalesce((bit_or(status) >> {bit}) & 1, 0) AS BIGINT) AS {name}_count"
    for bit, name in enumerate(FLAG_NAMES)))
BUILDING_HOURLY_ANOMALY_COUNTS_SQL = _bucketed_sql("building_id", 3600, ", ".join(
    f"CAST(count_if(((status >> {bit}) & 1) = 1) AS BIGINT) AS {name}_count"
    for bit, name in enumerate(FLAG_NAMES)))
PEAK_RATIO_ANOMALIES_SQL = _bucketed_sql(
    "meter_id", 30,
    "avg(CAST(power_kw AS DOUBLE)) AS avg_power, max(CAST(power_kw AS DOUBLE)) AS max_power, "
    "min(CAST(power_kw AS DOUBLE)) AS min_power, "
    "max(CAST(power_kw AS DOUBLE)) > avg(CAST(power_kw AS DOUBLE)) * 1.8 AS is_anomaly")
FLEET_HOURLY_POWER_EXTREMES_SQL = _bucketed_sql(
    "", 3600, "max(CAST(power_kw AS DOUBLE)) AS max_power_kw, min(CAST(power_kw AS DOUBLE)) AS min_power_kw")
FLEET_ANOMALY_TOTALS_SQL = (
    "WITH w AS (SELECT meter_id, floor(epoch(event_ts) / 300) AS b, bit_or(status) AS ws "
    "FROM readings WHERE event_ts IS NOT NULL GROUP BY ALL) SELECT " + ", ".join(
        f"CAST(count_if(((ws >> {bit}) & 1) = 1) AS BIGINT) AS {name}_count"
        for bit, name in enumerate(FLAG_NAMES)) + " FROM w")
METER_ANOMALY_TOTALS_SQL = "SELECT meter_id, " + ", ".join(
    f"CAST(count_if(((status >> {bit}) & 1) = 1) AS BIGINT) AS {name}_count"
    for bit, name in enumerate(FLAG_NAMES)) + " FROM readings GROUP BY meter_id"
METER_SLIDING_DAILY_POWER_SQL = (
    "WITH r AS (SELECT meter_id, floor(epoch(event_ts) / 3600) * 3600 AS h, CAST(power_kw AS DOUBLE) AS p "
    "FROM readings WHERE event_ts IS NOT NULL), "
    "w AS (SELECT meter_id, h - 3600 * unnest(range(24)) AS ws, p FROM r) "
    "SELECT meter_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 86400) AS window_end, "
    "avg(p) AS avg_power, max(p) AS max_power, min(p) AS min_power, sum(p) AS total_power "
    "FROM w GROUP BY meter_id, ws")
