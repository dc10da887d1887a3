"""Feature jobs over the stored feature windows and the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import features
from wattline.sources import tables


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_feature_windows(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(_windows(spark, tables_dir))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.lag_features(_windows(spark, tables_dir))


def delta_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.delta_features(_windows(spark, tables_dir))


def next_window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.next_window_labels(_windows(spark, tables_dir))


def complete_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.complete_feature_rows(_windows(spark, tables_dir))


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.training_features(_windows(spark, tables_dir))


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.scoring_features(tables.read_readings(spark, tables_dir))


def training_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.training_projection(training_features(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_vectors(training_features(spark, tables_dir))


def meter_feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.meter_feature_history(_windows(spark, tables_dir))


def meter_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.meter_reporting_gaps(_windows(spark, tables_dir))


def feature_lookback_scan(spark: SparkSession, tables_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Windows of the ``days`` before ``as_of`` (default: the latest stored window end)."""
    windows = _windows(spark, tables_dir)
    return tables.feature_lookback_scan(windows, as_of if as_of is not None else tables.latest_window_end(windows),
                                        days)


def _split_output(df: DataFrame) -> DataFrame:
    return df.select("meter_id", "window_start", "split")


def train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return _split_output(features.train_test_split(training_features(spark, tables_dir), test_fraction, seed))


def train_test_split_key_hash(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                              seed: int = 42) -> DataFrame:
    return _split_output(features.train_test_split_key_hash(training_features(spark, tables_dir), test_fraction,
                                                            seed))


def train_test_split_chronological(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2) -> DataFrame:
    return _split_output(features.train_test_split_chronological(training_features(spark, tables_dir),
                                                                 test_fraction))
