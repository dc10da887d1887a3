"""Rollup jobs over a folder of stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import energy, ranking, rollups
from wattline.sources.tables import read_readings


def meter_hourly_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_hourly_power(read_readings(spark, tables_dir))


def building_hourly_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.building_hourly_power(read_readings(spark, tables_dir))


def meter_hourly_voltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_hourly_voltage(read_readings(spark, tables_dir))


def building_hourly_voltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.building_hourly_voltage(read_readings(spark, tables_dir))


def meter_minute_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_minute_trend(read_readings(spark, tables_dir))


def meter_anomaly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_anomaly_windows(read_readings(spark, tables_dir))


def meter_feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_feature_windows(read_readings(spark, tables_dir))


def meter_feature_windows_max_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_feature_windows_max_status(read_readings(spark, tables_dir))


def building_hourly_anomaly_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.building_hourly_anomaly_presence(read_readings(spark, tables_dir))


def building_hourly_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.building_hourly_anomaly_counts(read_readings(spark, tables_dir))


def peak_ratio_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.peak_ratio_anomalies(read_readings(spark, tables_dir))


def fleet_hourly_power_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.fleet_hourly_power_extremes(read_readings(spark, tables_dir))


def fleet_anomaly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.fleet_anomaly_totals(read_readings(spark, tables_dir))


def meter_anomaly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_anomaly_totals(read_readings(spark, tables_dir))


def meter_sliding_daily_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.meter_sliding_daily_power(read_readings(spark, tables_dir))


def fleet_peak_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.fleet_peak_window(meter_sliding_daily_power(spark, tables_dir))


def fleet_trough_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.fleet_trough_window(meter_sliding_daily_power(spark, tables_dir))


def meter_peak_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.meter_peak_window(meter_sliding_daily_power(spark, tables_dir))


def meter_trough_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.meter_trough_window(meter_sliding_daily_power(spark, tables_dir))


def fleet_peak_hour(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return ranking.fleet_peak_hour(fleet_hourly_power_extremes(spark, tables_dir), k)


def fleet_quietest_hour(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return ranking.fleet_quietest_hour(fleet_hourly_power_extremes(spark, tables_dir), k)


def building_hourly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.building_hourly_energy(read_readings(spark, tables_dir))


def building_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.building_peak_load(read_readings(spark, tables_dir))
