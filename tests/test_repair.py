"""Streamed rollup tables equal the batch rollups after each repair, however the log is cut."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from wattline.operators import rollups
from wattline.plans import stream_jobs
from wattline.schema import MESSAGE_SCHEMA
from wattline.sources import messages, tables
from wattline.streaming.repair import RepairedRollups
from wattline.streaming.runner import AVAILABLE_NOW, await_all

SPECS = (rollups.BUILDING_HOURLY_POWER, rollups.METER_MINUTE_TREND, rollups.METER_FEATURE_WINDOWS)


def _log() -> list[tuple]:
    """Messages made up for the test over the turn of a month: some hours late, some without a building, a few broken."""
    pick, rows = random.Random(3), []
    for i in range(400):
        arrived = datetime(2024, 1, 31, 18, tzinfo=timezone.utc) + timedelta(minutes=2 * i)
        read = arrived - timedelta(seconds=pick.choice([5, 5, 5, 5, 400, 4000, 30000]))
        payload = {"meter_id": pick.randrange(4), "building_id": pick.choice([1, 2, None]), "timestamp": read.isoformat(),
                   "power_kw": pick.randrange(100) / 64, "voltage_v": 230.0, "status": pick.randrange(16)}
        rows.append((b"k", json.dumps(payload).encode()[:None if i % 50 else 20], "t", 0, i, arrived))
    return rows


def _files(folder) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("cuts", [[130, 135, 400], [399, 400]])
def test_repaired_tables_equal_batch_rollups(spark, tmp_path, cuts):
    rows, before = _log(), 0
    for cut in cuts:
        spark.createDataFrame(rows[before:cut], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        # Each part meets the service anew, as after a restart.
        service = RepairedRollups(spark, str(tmp_path / "out"), SPECS)
        source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "in"))
        if before:
            # Stopped after landing: the tables are repaired while their streams lag behind.
            await_all([service.start_landing(source, AVAILABLE_NOW)])
            service.repair()
        service.run(source, AVAILABLE_NOW)
        service.repair()
        read = messages.parse_readings(spark.createDataFrame(rows[:cut], MESSAGE_SCHEMA)).cache()
        for spec in SPECS:
            assert_same_rows(spark_rows(service.table(spec.name)), spark_rows(rollups.rollup(read, spec)))
        stored = _files(tmp_path / "out")
        assert service.repair() == {}
        assert _files(tmp_path / "out") == stored
        before = cut


def test_only_periods_with_gaps_are_rewritten(spark, tmp_path):
    day = lambda d, minutes=0: datetime(2024, 3, d, 12, minutes, tzinfo=timezone.utc)
    service = RepairedRollups(spark, str(tmp_path / "out"), (rollups.METER_MINUTE_TREND,))

    def arrive(*times):
        payloads = [json.dumps({"meter_id": 1, "building_id": 1, "timestamp": t.isoformat(), "power_kw": 1.0, "voltage_v": 230.0, "status": 0}) for t in times]
        spark.createDataFrame([(b"k", p.encode(), "t", 0, i, times[0]) for i, p in enumerate(payloads)], MESSAGE_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        service.run(spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / "in")), AVAILABLE_NOW)
        return service.repair()

    # Only the last day has a window that is still open.
    assert arrive(day(1), day(2), day(3)) == {"meter_minute_trend": ["2024-03-03"]}
    assert arrive(day(4), day(2, 30), day(5)) == {"meter_minute_trend": ["2024-03-02", "2024-03-05"]}
    assert service.table("meter_minute_trend").count() == 6
    # A batch that is written again changes nothing.
    table = service._stored(rollups.METER_MINUTE_TREND)
    table.append(table.read().drop("_open"), 0)
    assert service.table("meter_minute_trend").count() == 6


def test_the_message_log_is_rolled_up_and_repaired(spark, data_root):
    tables_dir = f"{data_root}/odd"
    found = stream_jobs.rollup_late_repair(spark, tables_dir)
    read = messages.parse_readings(tables.read_messages(spark, tables_dir))
    assert_same_rows(spark_rows(found), spark_rows(rollups.meter_feature_windows(read.filter(F.col("event_ts").isNotNull()))))
