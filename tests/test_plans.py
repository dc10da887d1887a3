"""Physical plans: no Python evaluation, pushed filters, pruned columns, shared exchanges."""

from __future__ import annotations

from datetime import datetime

import pytest

from wattline.operators import features, rollups
from wattline.plans import feature_jobs, rollup_jobs
from wattline.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", [
    "meter_hourly_power", "meter_feature_windows", "meter_sliding_daily_power", "fleet_peak_window",
    "meter_peak_window", "fleet_anomaly_totals"])
def test_rollups_stay_in_the_jvm(spark, sf, name):
    plan = plan_of(getattr(rollup_jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cursor_filter_reaches_the_scan(spark, sf):
    df = tables.incremental_reading_scan(tables.read_readings(spark, sf), datetime(2025, 4, 10))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThan(event_ts," in plan


def test_rollup_reads_only_the_columns_it_needs(spark, sf):
    plan = plan_of(rollup_jobs.meter_hourly_power(spark, sf))
    assert "ReadSchema: struct<meter_id:int,event_ts:timestamp,power_kw:float>" in plan


def test_lags_and_leads_share_one_exchange(spark, sf):
    plan = plan_of(features.training_features(tables.read_feature_windows(spark, sf)))
    # One scan, one exchange folding copies, one exchange by meter for every lag and lead.
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning(meter_id") == 1
    assert plan.count("Exchange") == 2


def test_scoring_shuffles_once_for_windows_and_once_for_lags(spark, sf):
    assert plan_of(feature_jobs.scoring_features(spark, sf)).count("Exchange") == 2


def test_sliding_windows_copy_hourly_partials_not_readings(spark, sf):
    plan = plan_of(rollups.meter_sliding_daily_power(tables.read_readings(spark, sf)))
    assert "Expand" not in plan
    assert plan.index("Generate") < plan.rindex("HashAggregate")


def test_lookback_filter_reaches_the_scan(spark, sf):
    windows = tables.read_feature_windows(spark, sf)
    plan = plan_of(tables.feature_lookback_scan(windows, tables.latest_window_end(windows)))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start," in plan


def test_per_meter_top_rows_are_limited_before_the_shuffle(spark, sf):
    for df in (feature_jobs.meter_feature_history(spark, sf), rollup_jobs.meter_peak_window(spark, sf)):
        plan = plan_of(df)
        assert "row_number(), 3, Partial" in plan or "row_number(), 1, Partial" in plan


def test_filters_on_parsed_columns_parse_each_message_once(spark, sf):
    from pyspark.sql import functions as F

    from wattline.sources import messages

    parsed = messages.parse_readings(tables.read_messages(spark, sf)).filter(F.col("event_ts").isNotNull())
    assert plan_of(parsed).count("from_json(") == 1
