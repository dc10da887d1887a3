"""Evaluation jobs over stored held-out predictions (``scored_windows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import drift, evaluation, outcomes
from wattline.sources import tables


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_scored_windows(spark, tables_dir)


def area_under_pr(spark: SparkSession, tables_dir: str, score: str = "prediction") -> DataFrame:
    return evaluation.area_under_pr(_scored(spark, tables_dir), score)


def area_under_roc(spark: SparkSession, tables_dir: str, score: str = "probability") -> DataFrame:
    return evaluation.area_under_roc(_scored(spark, tables_dir), score)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_scored(spark, tables_dir))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.class_metrics(_scored(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve(_scored(spark, tables_dir))


def roc_curve_binned(spark: SparkSession, tables_dir: str, max_points: int = 1000) -> DataFrame:
    return evaluation.roc_curve_binned(_scored(spark, tables_dir), max_points)


def model_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.model_evaluation_report(_scored(spark, tables_dir))


def prediction_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored predictions held against what each meter's next stored window was like, per day."""
    return outcomes.prediction_outcomes(_scored(spark, tables_dir), tables.read_table(spark, tables_dir, "feature_windows"))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's model inputs and spikes are from those of the 90 days before, which its model knows."""
    return drift.feature_drift(tables.read_feature_windows(spark, tables_dir))
