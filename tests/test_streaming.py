"""Streams equal batch on closed windows; late data, restarts and replays."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from wattline.operators import features, rollups
from wattline.plans import stream_jobs
from wattline.schema import READING_SCHEMA
from wattline.sources import tables
from wattline.streaming import services
from wattline.streaming.runner import (
    AVAILABLE_NOW, await_all, batch_keyed_writer, read_batch_keyed, start_foreach_batch)

STREAM_CASES = [
    ("stream_meter_hourly_power", rollups.METER_HOURLY_POWER, 15),
    ("stream_building_hourly_power", rollups.BUILDING_HOURLY_POWER, 15),
    ("stream_meter_hourly_voltage", rollups.METER_HOURLY_VOLTAGE, 15),
    ("stream_minute_trend", rollups.METER_MINUTE_TREND, 5),
    ("stream_meter_anomaly_windows", rollups.METER_ANOMALY_WINDOWS, 1),
    ("stream_meter_feature_windows", rollups.METER_FEATURE_WINDOWS, 10),
    ("stream_building_anomaly_presence", rollups.BUILDING_HOURLY_ANOMALY_PRESENCE, 15),
    ("stream_checkpoint_resume", rollups.METER_HOURLY_POWER, 15),
]


def _closed(readings, spec, delay_minutes):
    latest = readings.agg(F.max("event_ts")).first()[0]
    cutoff = latest - timedelta(minutes=delay_minutes)
    return rollups.rollup(readings, spec).filter(F.col("window_end") <= F.lit(cutoff))


@pytest.mark.parametrize("name,spec,delay", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_equals_batch_on_closed_windows(spark, data_root, name, spec, delay):
    tables_dir = f"{data_root}/sf0.01"
    streamed = getattr(stream_jobs, name)(spark, tables_dir)
    expected = _closed(tables.read_readings(spark, tables_dir), spec, delay)
    assert expected.count() > 0
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def _write_files(folder, batches):
    """Writes each batch of reading tuples as its own Parquet file, in order."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("meter_id", pa.int32()), ("building_id", pa.int32()), ("event_ts", pa.timestamp("us", tz="UTC")),
                        ("power_kw", pa.float64()), ("voltage_v", pa.float64()), ("status", pa.int32())])
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        cols = list(zip(*rows)) if rows else [[] for _ in range(6)]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def _stream(spark, folder, max_files=1):
    return spark.readStream.schema(READING_SCHEMA).option("maxFilesPerTrigger", str(max_files)).parquet(folder)


def test_late_reading_dropped_after_watermark(spark, tmp_path):
    t0 = datetime(2024, 1, 1)
    # One made-up reading per micro-batch, two late ones among them.
    times = [timedelta(seconds=10), timedelta(minutes=10), timedelta(seconds=20), timedelta(minutes=11),
             timedelta(seconds=25)]
    _write_files(str(tmp_path / "in"), [[(1, 1, t0 + d, 1.0, 230.0, 0)] for d in times])
    out = str(tmp_path / "out")
    q = services.start_rollup(_stream(spark, str(tmp_path / "in")), rollups.METER_MINUTE_TREND, out, AVAILABLE_NOW,
                              delay="2 minutes")
    await_all([q])
    rows = spark.read.parquet(f"{out}/meter_minute_trend").collect()
    assert [(r.window_start, r.event_count) for r in rows] == [(t0, 2)]


def _chronological_batches(readings, n):
    rows = sorted((tuple(r) for r in readings.filter(F.col("event_ts").isNotNull()).collect()),
                  key=lambda r: r[2])
    size = len(rows) // n + 1
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_restart_from_checkpoint_equals_one_run(spark, data_root, tmp_path):
    readings = tables.read_readings(spark, f"{data_root}/sf0.01")
    batches = _chronological_batches(readings, 4)
    _write_files(str(tmp_path / "all"), batches)
    one = str(tmp_path / "one")
    await_all([services.start_rollup(_stream(spark, str(tmp_path / "all")), rollups.METER_HOURLY_POWER, one,
                                     AVAILABLE_NOW)])
    staged, many = str(tmp_path / "staged"), str(tmp_path / "many")
    for i in range(len(batches)):
        _write_files(str(tmp_path / "staged"), batches[: i + 1])
        await_all([services.start_rollup(_stream(spark, staged), rollups.METER_HOURLY_POWER, many, AVAILABLE_NOW)])
    a = spark.read.parquet(f"{one}/meter_hourly_power")
    b = spark.read.parquet(f"{many}/meter_hourly_power")
    assert a.count() > 0
    assert_same_rows(spark_rows(a), spark_rows(b))
    assert_same_rows(spark_rows(a), spark_rows(_closed(readings.filter(F.col("event_ts").isNotNull()),
                                                       rollups.METER_HOURLY_POWER, 15)))


def test_replayed_batch_replaces_its_output(spark, data_root, tmp_path):
    readings = tables.read_readings(spark, f"{data_root}/odd")
    path = str(tmp_path / "table")
    write = batch_keyed_writer(path)
    write(readings, 0)
    write(readings, 0)
    write(readings.limit(0), 1)
    stored = read_batch_keyed(spark, path, READING_SCHEMA)
    assert_same_rows(spark_rows(stored), spark_rows(readings))
    again = stream_jobs.stream_exactly_once_append(spark, f"{data_root}/odd")
    assert_same_rows(spark_rows(again), spark_rows(readings))


def test_live_preview_keeps_every_reading(spark, data_root):
    tables_dir = f"{data_root}/odd"
    preview = stream_jobs.stream_live_preview(spark, tables_dir)
    expected = rollups.meter_minute_trend(tables.read_readings(spark, tables_dir))
    assert_same_rows(spark_rows(preview), spark_rows(expected))


def test_validated_ingest_accounts_for_every_message(spark, data_root):
    tables_dir = f"{data_root}/odd"
    landed = stream_jobs.stream_validated_ingest(spark, tables_dir)
    from wattline.sources import messages

    judged = messages.validate_messages(tables.read_messages(spark, tables_dir))
    assert_same_rows(spark_rows(landed), spark_rows(messages.valid_readings(judged)))


def test_validated_landing_caches_payloads_of_rejected_messages_only(spark, tmp_path, monkeypatch):
    # Messages made up for the test; the second one is cut short on purpose.
    good = b'{"meter_id":1,"building_id":2,"timestamp":"2025-04-01T10:00:00Z","power_kw":1.5,"voltage_v":230.0,"status":0}'
    sent = spark.createDataFrame([(b"building_2", value, "meter-readings", 0, i, datetime(2025, 4, 1)) for i, value in enumerate([good, good[:-9]])],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    cached, valid = [], services.messages.valid_readings
    monkeypatch.setattr(services.messages, "valid_readings", lambda judged: cached.extend(judged.collect()) or valid(judged))
    services.validated_landing_writer(f"{tmp_path}/landed", f"{tmp_path}/quarantine")(sent, 0)
    assert sorted((r.is_valid, r.value and bytes(r.value), r.offset) for r in cached) == [(False, good[:-9], 1), (True, None, None)]
    rejected, = spark.read.parquet(f"{tmp_path}/quarantine/batch_id=0").collect()
    assert (rejected.offset, rejected.reason, bytes(rejected.key), bytes(rejected.value)) == (1, "not_json", b"building_2", good[:-9])
    assert spark.read.parquet(f"{tmp_path}/landed/batch_id=0").count() == 1


def test_ingest_service_lands_every_message(spark, data_root):
    tables_dir = f"{data_root}/odd"
    raw = stream_jobs.meter_stream_ingest(spark, tables_dir)
    from wattline.sources import messages

    assert_same_rows(spark_rows(raw), spark_rows(messages.parse_readings(tables.read_messages(spark, tables_dir))))
    folder = os.path.dirname(os.path.dirname(raw.inputFiles()[0].removeprefix("file://")))
    for spec in rollups.SERVICE_ROLLUPS:
        stored = spark.read.parquet(f"{folder}/{spec.name}")
        expected = _closed(raw, spec, int(spec.delay.split()[0]))
        assert_same_rows(spark_rows(stored), spark_rows(expected))


def test_one_failing_query_stops_the_service(spark, tmp_path):
    _write_files(str(tmp_path / "in"), [[(1, 1, datetime(2024, 1, 1), 1.0, 230.0, 0)]])
    source = _stream(spark, str(tmp_path / "in"))

    def fail(batch, batch_id):
        raise RuntimeError("made up for the test")

    service = services.IngestService(spark, str(tmp_path / "out"))
    service.queries = {"sound": start_foreach_batch(source, lambda batch, i: None, str(tmp_path / "a")),
                       "failing": start_foreach_batch(source, fail, str(tmp_path / "b"))}
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        service.wait()
    assert not service.queries["sound"].isActive
