"""Series behind the six dashboard panels, for one meter and one building."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import rollups
from wattline.sources import tables

# Panel name, rollup, and the rollup columns it shows.
PANELS = (
    ("power_trend", rollups.METER_MINUTE_TREND, ("avg_power_min",)),
    ("voltage_trend", rollups.METER_MINUTE_TREND, ("avg_voltage_min",)),
    ("hourly_power", rollups.METER_HOURLY_POWER, rollups.POWER),
    ("meter_anomalies", rollups.METER_ANOMALY_WINDOWS, ("window_status",)),
    ("building_anomalies", rollups.BUILDING_HOURLY_ANOMALY_PRESENCE, rollups.COUNTS),
    ("hourly_voltage", rollups.METER_HOURLY_VOLTAGE, ("avg_voltage", "max_voltage", "min_voltage", "total_voltage")),
)


def panel_series(readings: DataFrame, meter_id: int, building_id: int, start: Column, end: Column) -> DataFrame:
    """Long-form rows (panel, window_start, measure, value) for windows in [start, end).

    Readings are filtered to the chosen meter or building and to the time
    range (widened by the longest window) before aggregating, so the scan
    pushes both filters down.
    """
    near = (F.col("event_ts") >= start - F.expr("INTERVAL 1 HOUR")) & (F.col("event_ts") < end + F.expr("INTERVAL 1 HOUR"))
    parts = []
    for panel, spec, measures in PANELS:
        key, value = ("building_id", building_id) if spec.keys == ("building_id",) else ("meter_id", meter_id)
        rows = rollups.rollup(readings.filter((F.col(key) == F.lit(value)) & near), spec)
        rows = rows.filter((F.col("window_start") >= start) & (F.col("window_start") < end))
        stacked = rows.select("window_start", F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
        ])).alias("m"))
        parts.append(stacked.select(F.lit(panel).alias("panel"), "window_start", "m.measure", "m.value"))
    return reduce(DataFrame.unionByName, parts)


def dashboard_panel_series(spark: SparkSession, tables_dir: str, meter_id: int | None = None,
                           building_id: int | None = None, start=None, end=None) -> DataFrame:
    """Panel series; by default for the lowest meter id, its building and the whole span.

    The default range starts at the hour of the first reading and ends just
    after the last one.
    """
    readings = tables.read_readings(spark, tables_dir)
    if meter_id is None or start is None or end is None:
        first = readings.filter(F.col("event_ts").isNotNull()).agg(
            F.min("meter_id").alias("m"), F.min(F.unix_micros("event_ts")).alias("t0"),
            F.max(F.unix_micros("event_ts")).alias("t1")).first()
        meter_id = first["m"] if meter_id is None else meter_id
        hour = 3_600_000_000
        # Without readings there is no range, and no panel has rows.
        start = F.timestamp_micros(F.lit((first["t0"] or 0) // hour * hour)) if start is None else start
        end = F.timestamp_micros(F.lit((first["t1"] or 0) + 1)) if end is None else end
    if building_id is None:
        building_id = readings.filter(F.col("meter_id") == meter_id).agg(F.min("building_id")).first()[0]
    as_ts = (lambda v: v if isinstance(v, Column) else F.lit(v).cast("timestamp"))
    return panel_series(readings, meter_id, building_id, as_ts(start), as_ts(end))
