"""Stored layouts, idempotent backfills and dashboard panel series."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from wattline.operators import rollups
from wattline.plans import dashboard, table_jobs
from wattline.schema import READING_SCHEMA
from wattline.sources import tables


def test_layout_round_trip_partitions_and_order(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    path = str(tmp_path / "raw_data")
    back = table_jobs.partitioned_table_layout(spark, tables_dir, path)
    readings = tables.read_readings(spark, tables_dir)
    assert_same_rows(spark_rows(back.drop("event_day")), spark_rows(readings))
    assert back.filter(F.col("event_ts").isNotNull() & (F.col("event_day") != F.to_date("event_ts"))).count() == 0
    days = [d for d in os.listdir(path) if d.startswith("event_day=")]
    assert len(days) > 1
    # Each file is sorted by meter, then time.
    files = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    rows = files.select("_file", "meter_id", F.unix_micros("event_ts").alias("t")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r._file, []).append((r.meter_id if r.meter_id is not None else -1,
                                                r.t if r.t is not None else -1))
    assert all(v == sorted(v) for v in by_file.values())


def test_backfill_twice_leaves_the_same_tables(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    root = str(tmp_path / "rollups")
    first = {r.table_name: r.row_count for r in table_jobs.rollup_backfill(spark, tables_dir, root).collect()}
    second = {r.table_name: r.row_count for r in table_jobs.rollup_backfill(spark, tables_dir, root).collect()}
    assert first == second and len(first) == 7
    readings = tables.read_readings(spark, tables_dir)
    for spec in rollups.SERVICE_ROLLUPS:
        stored = spark.read.parquet(f"{root}/{spec.name}").select(*spec.columns)
        assert first[spec.name] == rollups.rollup(readings, spec).count()
        assert_same_rows(spark_rows(stored), spark_rows(rollups.rollup(readings, spec)))
    assert any(d.startswith("period=") and len(d) == len("period=2025-04-01")
               for d in os.listdir(f"{root}/meter_minute_trend"))
    assert any(d == "period=2025-04" for d in os.listdir(f"{root}/meter_hourly_power"))


def test_dashboard_panels_equal_the_rollups(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    readings = tables.read_readings(spark, tables_dir)
    t0, t1 = datetime(2025, 4, 3), datetime(2025, 4, 5)
    meter, building = 2, 1
    got = dashboard.dashboard_panel_series(spark, tables_dir, meter, building, t0, t1)
    expected = []
    for panel, spec, measures in dashboard.PANELS:
        key, value = ("building_id", building) if spec.keys == ("building_id",) else ("meter_id", meter)
        for r in rollups.rollup(readings, spec).filter(
                (F.col(key) == value) & (F.col("window_start") >= t0) & (F.col("window_start") < t1)).collect():
            for m in measures:
                expected.append((panel, r.window_start, m, None if r[m] is None else float(r[m])))
    assert len(expected) > 0
    assert_same_rows(spark_rows(got), expected)


def test_panels_of_no_readings_are_empty(spark, tmp_path):
    spark.createDataFrame([], READING_SCHEMA).write.parquet(str(tmp_path / "readings.parquet"))
    assert dashboard.dashboard_panel_series(spark, str(tmp_path)).count() == 0
