"""24-hour windows of a readings stream, which are built from hourly partial rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from wattline.operators.rollups import meter_sliding_daily_power
from wattline.plans import stream_jobs
from wattline.schema import READING_SCHEMA
from wattline.sources import tables
from wattline.streaming.runner import AVAILABLE_NOW, await_all, start_file_sink

T0 = datetime(2024, 1, 1)


def _closed(readings):
    last = readings.agg(F.max("event_ts")).first()[0]
    return meter_sliding_daily_power(readings).filter(F.col("window_end") <= F.lit(last - timedelta(hours=25)))


def test_stream_emits_what_the_batch_holds_of_closed_windows(spark, tables_dir):
    expected = spark_rows(_closed(tables.read_readings(spark, tables_dir)))
    assert expected
    assert_same_rows(spark_rows(stream_jobs.stream_meter_sliding_daily_power(spark, tables_dir)), expected)


def test_late_readings_within_the_delay_count_in_all_windows_across_restarts(spark, tmp_path):
    # Made-up readings of one meter, (hours, power), in arrivals with a restart between them; some come 25 hours late.
    arrivals = [[(0.5, 1.0), (30, 2.0)], [(5, 7.0), (31, None), (60, 3.0)], [(35, 9.0), (35.5, 4.0), (90, 1.0)], [(65, 8.0), (200, 1.0)]]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for arrival in arrivals:
        rows = [(1, 1, T0 + timedelta(hours=h), p, 230.0, 0) for h, p in arrival]
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        windows = meter_sliding_daily_power(spark.readStream.schema(READING_SCHEMA).parquet(source))
        await_all([start_file_sink(windows, out, str(tmp_path / "checkpoint"), AVAILABLE_NOW)])
        stored = spark.read.schema(windows.schema).parquet(out)
        assert_same_rows(spark_rows(stored), spark_rows(_closed(spark.read.parquet(source))))
