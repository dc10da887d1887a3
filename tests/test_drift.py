"""Drift of model inputs between a month and the 90 days before it."""

from __future__ import annotations

from datetime import date, datetime

from conftest import assert_matches_sql
from wattline.operators.drift import FEATURE_DRIFT_SQL, feature_drift
from wattline.plans.evaluation_jobs import feature_drift_report

SCHEMA = ("meter_id int, window_start timestamp, power_5m_avg double, power_5m_std double, voltage_5m_avg double, voltage_5m_std double, spike_anomaly boolean")


def test_report_matches_reference_sql(spark, tables_dir):
    assert_matches_sql(feature_drift_report(spark, tables_dir), FEATURE_DRIFT_SQL, tables_dir)


def test_months_without_values_and_far_apart_months(spark):
    # Made-up windows: May looks back on 31 January's first instant, but not on the instant before; September on nothing.
    nan = float("nan")
    rows = [(1, datetime(2025, 1, 30, 23, 55), 9.0, 1.0, 230.0, None, True), (1, datetime(2025, 1, 31), 1.0, 1.0, nan, None, True),
            (1, datetime(2025, 5, 1), 1.0, 2.0, 230.0, 1.0, True), (1, datetime(2025, 5, 1), 1.0, 2.0, 230.0, 1.0, True),
            (2, datetime(2025, 5, 1), 3.0, 2.0, 230.0, nan, False), (1, datetime(2025, 9, 1), 1.0, 2.0, 230.0, 1.0, False)]
    found = {(r.month_start, r.measure): tuple(r)[2:] for r in feature_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    may, september = date(2025, 5, 1), date(2025, 9, 1)
    assert found == {
        (may, "power_5m_avg"): (2, 1, 0.5), (may, "power_5m_std"): (2, 1, 1.0), (may, "voltage_5m_avg"): (2, 0, None),
        (may, "voltage_5m_std"): (1, 0, None), (may, "spike_anomaly"): (2, 1, 0.5),
        **{(september, m): (1, 0, None) for m in ("power_5m_avg", "power_5m_std", "voltage_5m_avg", "voltage_5m_std", "spike_anomaly")}}


def test_no_windows_no_rows(spark):
    assert feature_drift(spark.createDataFrame([], SCHEMA)).collect() == []
