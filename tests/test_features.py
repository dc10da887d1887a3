"""Feature windows: labels, calendar, lags, deltas, completeness, history, splits."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from wattline.operators import features, rollups
from wattline.plans import feature_jobs
from wattline.schema import READING_SCHEMA
from wattline.sources import tables

SQL_CASES = [
    ("calendar_features", features.CALENDAR_FEATURES_SQL),
    ("lag_features", features.LAG_FEATURES_SQL),
    ("delta_features", features.DELTA_FEATURES_SQL),
    ("next_window_labels", features.NEXT_WINDOW_LABELS_SQL),
    ("complete_feature_rows", features.COMPLETE_FEATURE_ROWS_SQL),
    ("training_features", features.TRAINING_FEATURES_SQL),
    ("scoring_features", features.SCORING_FEATURES_SQL),
    ("training_projection", features.TRAINING_PROJECTION_SQL),
    ("meter_feature_history", features.METER_FEATURE_HISTORY_SQL),
    ("feature_lookback_scan", tables.FEATURE_LOOKBACK_SCAN_SQL),
    ("meter_reporting_gaps", features.METER_REPORTING_GAPS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(feature_jobs, name)(spark, tables_dir), sql, tables_dir)


def _meter_windows(spark, readings_per_window, missing=()):
    """One meter, consecutive 5-minute windows numbered from 1 (made-up readings)."""
    start = datetime(2024, 1, 1)
    rows = []
    for w, n in enumerate(readings_per_window, start=1):
        if w in missing:
            continue
        for i in range(n):
            t = start + timedelta(minutes=5 * (w - 1), seconds=10 + 60 * i)
            rows.append((1, 1, t, 0.3 + 0.01 * w + 0.001 * i, 230.0 + i, 2 if w % 3 == 0 else 0))
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    return readings, rollups.meter_feature_windows(readings)


def _numbers(df):
    start = datetime(2024, 1, 1)
    return sorted(int((r.window_start - start).total_seconds() // 300) + 1 for r in df.collect())


def test_history_rules_hand_worked(spark):
    readings, windows = _meter_windows(spark, [2] * 10)
    assert _numbers(features.scoring_features(readings)) == [4, 5, 6, 7, 8, 9, 10]
    assert _numbers(features.training_features(windows)) == [4, 5, 6, 7, 8, 9]
    readings, _ = _meter_windows(spark, [2, 2, 2, 2, 1, 2, 2, 2, 2, 2])
    assert _numbers(features.scoring_features(readings)) == [4, 9, 10]
    readings, _ = _meter_windows(spark, [2] * 10, missing=(5,))
    scored = features.scoring_features(readings)
    assert _numbers(scored) == [4, 6, 7, 8, 9, 10]
    w6 = [r for r in scored.collect() if r.window_start == datetime(2024, 1, 1, 0, 25)][0]
    w4 = [r for r in scored.collect() if r.window_start == datetime(2024, 1, 1, 0, 15)][0]
    assert w6.lag1_power_avg == w4.power_5m_avg


def test_last_window_label_is_unknown(spark):
    _, windows = _meter_windows(spark, [2] * 4)
    labels = features.next_window_labels(windows).orderBy("window_start").collect()
    assert labels[-1].label_spike is None
    assert [r.label_spike for r in labels[:-1]] == [0, 1, 0]


def test_feature_vectors_pack_inputs_in_order(spark, tables_dir):
    training = feature_jobs.training_features(spark, tables_dir)
    row = training.first()
    vec = features.feature_vectors(training.limit(1)).first().features
    assert len(vec) == 16
    from wattline.schema import MODEL_INPUTS
    assert all(math.isclose(v, float(row[c])) for v, c in zip(vec, MODEL_INPUTS))


def test_feature_vectors_reject_incomplete_rows(spark):
    _, windows = _meter_windows(spark, [2] * 5)
    full = features.with_model_columns(windows, labelled=True).select(
        "meter_id", "window_start", *features.MODEL_INPUTS, "label_spike")
    with pytest.raises(Exception):
        features.feature_vectors(full).collect()


def test_random_split_share_and_repeatability(spark, tables_dir):
    training = feature_jobs.training_features(spark, tables_dir)
    a = feature_jobs.train_test_split(spark, tables_dir)
    n = a.count()
    test_share = a.filter(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n)
    b = feature_jobs.train_test_split(spark, tables_dir)
    assert a.exceptAll(b).count() == 0
    assert n == training.count()


def test_key_hash_split_is_layout_independent(spark, tables_dir):
    training = feature_jobs.training_features(spark, tables_dir)
    one = features.train_test_split_key_hash(training.coalesce(1)).select("meter_id", "window_start", "split")
    many = features.train_test_split_key_hash(training.repartition(7)).select("meter_id", "window_start", "split")
    assert one.exceptAll(many).count() == 0
    keys = one.dropDuplicates(["meter_id", "window_start"])
    k = keys.count()
    share = keys.filter(F.col("split") == "test").count() / k
    assert abs(share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / k)


def test_chronological_split_cutoff(spark, tables_dir):
    training = feature_jobs.training_features(spark, tables_dir)
    split = feature_jobs.train_test_split_chronological(spark, tables_dir)
    n = split.count()
    test = split.filter(F.col("split") == "test")
    assert test.count() <= 0.2 * n
    # Brute force: the smallest window_start whose suffix holds at most 20% of rows.
    counts = sorted(((r.window_start, r["count"]) for r in training.groupBy("window_start").count().collect()),
                    reverse=True)
    suffix, cutoff = 0, None
    for ws, c in counts:
        suffix += c
        if suffix <= 0.2 * n:
            cutoff = ws
        else:
            break
    first_test = test.agg(F.min("window_start")).first()[0]
    assert first_test == cutoff
    assert split.filter((F.col("split") == "train") & (F.col("window_start") >= cutoff)).count() == 0


def test_reporting_gaps_hand_worked(spark):
    _, windows = _meter_windows(spark, [2] * 10, missing=(4, 5, 8))
    gaps = features.meter_reporting_gaps(windows).orderBy("gap_start").collect()
    assert [(g.gap_start, g.gap_end, g.missing_windows) for g in gaps] == [
        (datetime(2024, 1, 1, 0, 15), datetime(2024, 1, 1, 0, 25), 2),
        (datetime(2024, 1, 1, 0, 35), datetime(2024, 1, 1, 0, 40), 1),
    ]


def test_many_copies_across_partitions_match_brute_force(spark):
    from wattline.schema import FEATURE_WINDOW_COLUMNS

    # Made-up windows of one meter; the third window is repeated 40 times.
    start = datetime(2024, 1, 1)
    rows = []
    for w in range(8):
        copies = 40 if w == 2 else (2 if w == 5 else 1)
        for _ in range(copies):
            ts = start + timedelta(minutes=5 * w)
            rows.append((ts, ts + timedelta(minutes=5), 7, 0.1 * w, 0.01 * w, 230.0 + w, 1.0 + w, 2 * (w % 2),
                         False, w % 2 == 1, False, False))
    schema = ("window_start timestamp, window_end timestamp, meter_id int, power_5m_avg double, "
              "power_5m_std double, voltage_5m_avg double, voltage_5m_std double, window_status int, "
              "rare_failure boolean, spike_anomaly boolean, low_consumption boolean, voltage_anomaly boolean")
    df = spark.createDataFrame(rows, schema).repartition(5)
    assert list(df.columns) == list(FEATURE_WINDOW_COLUMNS)
    got = sorted((r.window_start, r.lag1_power_avg, r.lag2_power_avg, r.lag3_power_avg, r.delta_power, r.label_spike)
                 for r in features.with_model_columns(df, labelled=True).collect())
    ordered = sorted(rows)
    expected = []
    for i, r in enumerate(ordered):
        lag = [ordered[i - n][3] if i - n >= 0 else None for n in (1, 2, 3)]
        nxt = ordered[i + 1] if i + 1 < len(ordered) else None
        expected.append((r[0], *lag, r[3] - lag[0] if lag[0] is not None else None,
                         (1 if nxt[9] else 0) if nxt else None))
    assert sorted(got, key=str) == sorted(expected, key=str)
