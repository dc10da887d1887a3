"""Energy, peak load and prediction outcomes: reference SQL and hand-worked cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from wattline.operators import energy, outcomes
from wattline.plans import evaluation_jobs, rollup_jobs
from wattline.schema import READING_SCHEMA
from wattline.sources.tables import read_readings

T0 = datetime(2024, 1, 1, 10)


def _readings(spark, rows):
    """Readings made up for the test, of (meter, building, seconds after ten, power)."""
    return spark.createDataFrame([(m, b, None if s is None else T0 + timedelta(seconds=s), p, 230.0, 0) for m, b, s, p in rows], READING_SCHEMA)


@pytest.mark.parametrize("name,sql", [("building_hourly_energy", energy.BUILDING_HOURLY_ENERGY_SQL), ("building_peak_load", energy.BUILDING_PEAK_LOAD_SQL)])
def test_buildings_match_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(rollup_jobs, name)(spark, tables_dir), sql, tables_dir)


def test_outcomes_match_reference_sql(spark, tables_dir):
    found = evaluation_jobs.prediction_outcome_report(spark, tables_dir)
    assert_matches_sql(found, outcomes.PREDICTION_OUTCOMES_SQL, tables_dir)
    assert found.filter("resolved != true_positives + false_positives + false_negatives + true_negatives").count() == 0


def test_energy_is_held_until_the_next_reading(spark):
    rows = [
        (1, 1, 0, 6.0), (1, 1, 300, 3.0), (1, 1, 300, 2.0), (1, 1, 601, 9.0),  # 5 minutes at 6 kW, then an outage
        (2, 1, 3540, 60.0), (2, 2, 3660, 5.0), (2, 2, 3661, 5.0),              # 60 kW over the hour's end, then another building
        (3, None, 0, 36.0), (3, 7, 100, 1.0), (3, 7, None, 1.0), (3, 7, 50, float("nan")), (3, 7, 60, None),
    ]
    found = {(r.building_id, (r.window_start - T0).seconds // 3600): (round(r.energy_kwh, 9), round(r.metered_hours * 3600, 6))
             for r in energy.building_hourly_energy(_readings(spark, [*rows, rows[0], rows[4]])).collect()}
    assert found == {(1, 0): (1.5, 360.0), (1, 1): (1.0, 60.0), (2, 1): (round(5 / 3600, 9), 1.0), (None, 0): (1.0, 100.0)}


def test_hours_add_up_to_the_undivided_total(spark, data_root):
    readings = read_readings(spark, f"{data_root}/sf0.01")
    one = readings.filter("event_ts is not null and power_kw is not null and not isnan(power_kw)").groupBy("meter_id", "event_ts").agg(F.max("power_kw").alias("p"))
    one.createOrReplaceTempView("one_reading")
    whole = spark.sql("""SELECT sum(p * s / 3600) FROM (SELECT p, unix_seconds(lead(event_ts) OVER (PARTITION BY meter_id ORDER BY event_ts))
                         - unix_seconds(event_ts) AS s FROM one_reading) WHERE s <= 300""").first()[0]
    assert energy.building_hourly_energy(readings).agg(F.sum("energy_kwh")).first()[0] == pytest.approx(whole)


def test_equal_peaks_go_to_the_earliest_window(spark):
    # 0.1 + 0.2 and 0.3 differ in the last digit only. The second meter reports twice in the first window.
    rows = [(1, 1, 300, 0.1), (2, 1, 301, 0.1), (2, 1, 302, 0.3), (3, 1, 600, 0.3), (1, 1, 900, 0.2), (4, None, 0, 9.0), (1, 2, 0, 0.0)]
    for parts in (1, 7):
        found = energy.building_peak_load(_readings(spark, rows).repartition(parts)).collect()
        assert {(r.building_id, r.day, r.peak_start, round(r.peak_kw, 9), r.meter_count) for r in found} == {
            (1, date(2024, 1, 1), T0 + timedelta(minutes=5), 0.3, 2), (2, date(2024, 1, 1), T0, 0.0, 1)}


def test_a_prediction_is_resolved_by_the_next_stored_window(spark):
    at = lambda h: T0 + timedelta(hours=h)
    windows = spark.createDataFrame([(1, at(0), False), (1, at(5), True), (1, at(5), True), (1, at(20), False), (2, at(0), True)], "meter_id int, window_start timestamp, spike_anomaly boolean")
    # Hits twice, misses once; at(1) isn't stored, and at(20) and meter 2 have no later window.
    predictions = [(1, at(0), 1.0), (1, at(0), 1.0), (1, at(0), 0.0), (1, at(1), 1.0), (1, at(5), 0.0), (1, at(20), 1.0), (2, at(0), 1.0), (3, at(0), 0.0)]
    found = outcomes.prediction_outcomes(spark.createDataFrame(predictions, "meter_id int, window_start timestamp, prediction double"), windows)
    assert sorted(map(tuple, found.collect())) == [(date(2024, 1, 1), 7, 4, 2, 0, 1, 1, 1.0, 2 / 3), (date(2024, 1, 2), 1, 0, 0, 0, 0, 0, 0.0, 0.0)]
