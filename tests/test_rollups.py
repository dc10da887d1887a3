"""Rollups and rankings against reference SQL, and hand-worked cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, spark_rows
from wattline.operators import ranking, rollups
from wattline.plans import rollup_jobs
from wattline.schema import READING_SCHEMA

ROLLUP_CASES = [
    ("meter_hourly_power", rollups.METER_HOURLY_POWER_SQL),
    ("building_hourly_power", rollups.BUILDING_HOURLY_POWER_SQL),
    ("meter_hourly_voltage", rollups.METER_HOURLY_VOLTAGE_SQL),
    ("building_hourly_voltage", rollups.BUILDING_HOURLY_VOLTAGE_SQL),
    ("meter_minute_trend", rollups.METER_MINUTE_TREND_SQL),
    ("meter_anomaly_windows", rollups.METER_ANOMALY_WINDOWS_SQL),
    ("meter_feature_windows", rollups.METER_FEATURE_WINDOWS_SQL),
    ("meter_feature_windows_max_status", rollups.METER_FEATURE_WINDOWS_MAX_STATUS_SQL),
    ("building_hourly_anomaly_presence", rollups.BUILDING_HOURLY_ANOMALY_PRESENCE_SQL),
    ("building_hourly_anomaly_counts", rollups.BUILDING_HOURLY_ANOMALY_COUNTS_SQL),
    ("peak_ratio_anomalies", rollups.PEAK_RATIO_ANOMALIES_SQL),
    ("fleet_hourly_power_extremes", rollups.FLEET_HOURLY_POWER_EXTREMES_SQL),
    ("fleet_anomaly_totals", rollups.FLEET_ANOMALY_TOTALS_SQL),
    ("meter_anomaly_totals", rollups.METER_ANOMALY_TOTALS_SQL),
    ("meter_sliding_daily_power", rollups.METER_SLIDING_DAILY_POWER_SQL),
    ("fleet_peak_window", ranking.FLEET_PEAK_WINDOW_SQL),
    ("fleet_trough_window", ranking.FLEET_TROUGH_WINDOW_SQL),
    ("meter_peak_window", ranking.METER_PEAK_WINDOW_SQL),
    ("meter_trough_window", ranking.METER_TROUGH_WINDOW_SQL),
    ("fleet_peak_hour", ranking.FLEET_PEAK_HOUR_SQL),
    ("fleet_quietest_hour", ranking.FLEET_QUIETEST_HOUR_SQL),
]


@pytest.mark.parametrize("name,sql", ROLLUP_CASES, ids=[c[0] for c in ROLLUP_CASES])
def test_rollup_matches_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(rollup_jobs, name)(spark, tables_dir), sql, tables_dir)


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    from wattline.sources.tables import read_readings

    readings = read_readings(spark, tables_dir)
    one = rollups.meter_feature_windows(readings.coalesce(1))
    many = rollups.meter_feature_windows(readings.repartition(13))
    assert_same_rows(spark_rows(one), spark_rows(many))


def test_presence_is_counts_capped_at_one(spark, tables_dir):
    presence = rollup_jobs.building_hourly_anomaly_presence(spark, tables_dir)
    counts = rollup_jobs.building_hourly_anomaly_counts(spark, tables_dir)
    capped = counts.select("building_id", "window_start", "window_end",
                           *[F.least(F.col(c), F.lit(1)).alias(c) for c in rollups.COUNTS])
    assert presence.exceptAll(capped).count() == 0
    assert capped.exceptAll(presence).count() == 0


def _six_readings(spark):
    rows = [
        (1, 1, datetime(2024, 1, 1, 0, 0, 5), 0.25, 230.0, 0),
        (1, 1, datetime(2024, 1, 1, 0, 0, 10), 0.25, 232.0, 1),
        (1, 1, datetime(2024, 1, 1, 0, 0, 29), 1.00, 252.0, 10),
        (1, 1, datetime(2024, 1, 1, 0, 0, 30), 0.50, 230.0, 2),
        (2, 1, datetime(2024, 1, 1, 0, 59, 59), 0.01, 210.0, 6),
        (11, 2, datetime(2024, 1, 1, 1, 0, 0), 0.30, 209.5, 8),
    ]
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_hand_worked_six_readings(spark):
    r = _six_readings(spark)
    hourly = {x.meter_id: x for x in rollups.meter_hourly_power(r).collect()}
    assert (hourly[1].avg_power, hourly[1].max_power, hourly[1].min_power, hourly[1].total_power) == (
        0.5, 1.0, 0.25, 2.0)
    b1 = [x for x in rollups.building_hourly_power(r).collect() if x.building_id == 1][0]
    assert round(b1.avg_power, 6) == 0.402 and round(b1.total_power, 6) == 2.01
    trend = [x for x in rollups.meter_minute_trend(r).collect() if x.meter_id == 1][0]
    assert (trend.avg_power_min, trend.avg_voltage_min, trend.event_count) == (0.5, 236.0, 4)
    masks = [x.window_status for x in rollups.meter_anomaly_windows(r).orderBy("meter_id", "window_start").collect()
             if x.meter_id == 1]
    assert masks == [11, 2]
    feats = {x.meter_id: x for x in rollups.meter_feature_windows(r).collect()}
    assert round(feats[1].power_5m_std, 6) == 0.353553 and feats[1].window_status == 11
    assert feats[2].power_5m_std is None and feats[11].power_5m_std is None
    presence = {x.building_id: tuple(x[c] for c in rollups.COUNTS)
                for x in rollups.building_hourly_anomaly_presence(r).collect()}
    assert presence == {1: (1, 1, 1, 1), 2: (0, 0, 0, 1)}
    counts = {x.building_id: tuple(x[c] for c in rollups.COUNTS)
              for x in rollups.building_hourly_anomaly_counts(r).collect()}
    assert counts == {1: (1, 3, 1, 1), 2: (0, 0, 0, 1)}
    totals = rollups.fleet_anomaly_totals(r).first()
    assert tuple(totals) == (1, 2, 1, 2)
    ratio = rollups.peak_ratio_anomalies(r).orderBy("meter_id", "window_start").collect()
    assert [x.is_anomaly for x in ratio] == [True, False, False, False]
    max_status = [x.max_status for x in rollups.meter_feature_windows_max_status(r).collect() if x.meter_id == 1]
    assert max_status == [10]
    daily = rollups.meter_sliding_daily_power(r)
    assert daily.count() == 72
    extremes = rollups.fleet_hourly_power_extremes(r)
    peak = ranking.fleet_peak_hour(extremes).first()
    quiet = ranking.fleet_quietest_hour(extremes).first()
    assert peak.window_start == datetime(2024, 1, 1, 0) and quiet.window_start == datetime(2024, 1, 1, 1)


def test_meter_peak_ties_resolve_to_earliest_window(spark):
    daily = rollups.meter_sliding_daily_power(_six_readings(spark))
    peaks = {x.meter_id: x for x in ranking.meter_peak_window(daily).collect()}
    # Each meter's 24 windows hold the same readings and tie; the earliest wins.
    assert peaks[1].peak_hour_start == datetime(2023, 12, 31, 1)
    assert peaks[11].peak_hour_start == datetime(2023, 12, 31, 2)


def test_empty_input_gives_zero_fleet_totals(spark):
    empty = spark.createDataFrame([], READING_SCHEMA)
    assert tuple(rollups.fleet_anomaly_totals(empty).first()) == (0, 0, 0, 0)
    assert rollups.meter_hourly_power(empty).count() == 0
