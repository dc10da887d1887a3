"""Anomaly episodes of a readings stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from conftest import assert_matches_sql
from wattline.operators.episodes import FINISHED_EPISODES_SQL, anomaly_episodes
from wattline.plans import stream_jobs
from wattline.schema import READING_SCHEMA
from wattline.streaming.runner import AVAILABLE_NOW, await_all, start_file_sink

T0 = datetime(2024, 1, 1)


def test_finished_episodes_match_reference_sql(spark, tables_dir):
    assert_matches_sql(stream_jobs.stream_anomaly_episodes(spark, tables_dir), FINISHED_EPISODES_SQL, tables_dir)


def test_each_episode_is_appended_once_across_restarts(spark, tmp_path):
    # Made-up readings of one meter, (seconds, power, status), in three arrivals with a restart between them.
    arrivals = [
        [(0, 1.0, 2), (30, None, 3), (31, 5.0, 0), (60, 3.0, 2), (61, 9.0, 0)],   # a spike of a minute, one failure in it
        [(91, 2.0, 2), (300, 1.0, 0)],                                            # a second too late to go on with it
        [(400, 1.0, 8), (1000, 1.0, 0)],
    ]
    seen = []
    for arrival in arrivals:
        rows = [(1, 1, T0 + timedelta(seconds=s), p, 230.0, status) for s, p, status in arrival]
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        found = anomaly_episodes(spark.readStream.schema(READING_SCHEMA).parquet(str(tmp_path / "in")))
        await_all([start_file_sink(found, str(tmp_path / "out"), str(tmp_path / "checkpoint"), AVAILABLE_NOW)])
        stored = spark.read.schema(found.schema).parquet(str(tmp_path / "out")).collect()
        seen.append(sorted((r.anomaly, (r.episode_start - T0).seconds, (r.episode_end - T0).seconds, r.reading_count, r.max_power, r.min_power) for r in stored))
    first = [("rare_failure", 30, 30, 1, None, None), ("spike_anomaly", 0, 60, 3, 3.0, 1.0), ("spike_anomaly", 91, 91, 1, 2.0, 2.0)]
    assert seen == [[], first, sorted([*first, ("voltage_anomaly", 400, 400, 1, 1.0, 1.0)])]
