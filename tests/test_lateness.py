"""Readings that streaming rollups drop as late."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import _norm, assert_same_rows, duck_for, spark_rows
from wattline.operators import rollups
from wattline.operators.lateness import LATE_DROPS_SQL
from wattline.plans import stream_jobs
from wattline.sources import messages, tables

T0 = datetime(2024, 1, 1)


def _write_log(path, arrivals):
    """A message log made up for the tests, of (time of arrival, time of reading or None)."""
    rows = []
    for offset, (arrived, read) in enumerate(arrivals):
        payload = json.dumps({"meter_id": offset, "building_id": offset, "timestamp": read and read.isoformat() + "Z",
                              "power_kw": 1.0, "voltage_v": 230.0, "status": 0})
        rows.append((b"building_1", payload.encode(), "meter-readings", 0, offset, arrived.replace(tzinfo=timezone.utc)))
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])
    columns = [pa.array(list(c), type=f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema]
    pq.write_table(pa.Table.from_arrays(columns, schema=schema), f"{path}/meter_messages.parquet")


def _hours(h: float) -> datetime:
    return T0 + timedelta(hours=h)


def test_drops_follow_the_watermark_of_the_slice_before_last(spark, tmp_path):
    # One reading an hour. At 4:40 come readings of 2:44 and 2:45 and one without a time. The watermark rests on the
    # reading of 2:59:45 then, as the hour before doesn't count yet.
    on_time = [(_hours(h + 0.5), _hours(h + 0.5)) for h in range(5)]
    latest = _hours(3) - timedelta(seconds=15)
    late = [latest - timedelta(minutes=15, seconds=45), latest - timedelta(minutes=14, seconds=45)]
    _write_log(tmp_path, [*on_time, (latest, latest), *((_hours(4) + timedelta(minutes=40), t) for t in [*late, None])])
    found = {(r.rollup, r.offset, r.rollup_drops) for r in stream_jobs.stream_late_drop_report(spark, str(tmp_path)).collect()}
    # The window of five minutes from 2:40 ended ten minutes before 2:59:45, that from 2:45 didn't.
    assert found == {("meter_minute_trend", 6, 2), ("meter_minute_trend", 7, 2), ("meter_anomaly_windows", 6, 2),
                     ("meter_anomaly_windows", 7, 2), ("meter_feature_windows", 6, 1)}
    report = stream_jobs.stream_finalized_windows(spark, str(tmp_path))
    counts = {(r.rollup, r.delay, r.rollup_drops) for r in report.collect()}
    drops = {"meter_minute_trend": 2, "meter_anomaly_windows": 2, "meter_feature_windows": 1}
    assert counts == {(s.name, s.delay, drops.get(s.name, 0)) for s in rollups.SERVICE_ROLLUPS}
    assert report.filter("rollup_drops = 0 and offset is null").count() == 4


def test_an_empty_log_drops_nothing(spark, tmp_path):
    _write_log(tmp_path, [])
    assert stream_jobs.stream_late_drop_report(spark, str(tmp_path)).count() == 0
    assert stream_jobs.stream_finalized_windows(spark, str(tmp_path)).count() == len(rollups.SERVICE_ROLLUPS)


def test_drops_equal_the_reference_sql(spark, tables_dir, tmp_path):
    log = messages.parse_readings(tables.read_messages(spark, tables_dir), keep=("topic", "partition", "offset", "timestamp"))
    log.write.parquet(str(tmp_path / "arrived"))
    duck = duck_for(tables_dir)
    duck.execute(f"CREATE VIEW arrived AS SELECT * FROM read_parquet('{tmp_path}/arrived/*.parquet')")
    expected = [tuple(_norm(v) for v in r) for r in duck.execute(LATE_DROPS_SQL).fetchall()]
    assert expected
    assert_same_rows(spark_rows(stream_jobs.stream_late_drop_report(spark, tables_dir)), expected)
