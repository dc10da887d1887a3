"""Message parsing, validation, encoding and de-duplication."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, assert_same_rows, spark_rows
from wattline.functions import status
from wattline.plans import message_jobs
from wattline.schema import MESSAGE_SCHEMA
from wattline.sources import messages, tables

SQL_CASES = [
    ("parse_readings", messages.PARSE_READINGS_SQL),
    ("reading_validation_split", messages.READING_VALIDATION_SPLIT_SQL),
    ("replayed_message_dedup", messages.REPLAYED_MESSAGE_DEDUP_SQL),
    ("classify_readings", status.CLASSIFY_READINGS_SQL),
    ("status_mismatch_report", status.STATUS_MISMATCH_REPORT_SQL),
    ("decode_status_flags", status.DECODE_STATUS_FLAGS_SQL),
    ("status_range_filter", status.STATUS_RANGE_FILTER_SQL),
    ("incremental_reading_scan", tables.INCREMENTAL_READING_SCAN_SQL),
    ("reading_high_water_mark", tables.READING_HIGH_WATER_MARK_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    assert_matches_sql(getattr(message_jobs, name)(spark, tables_dir), sql, tables_dir)


# The example message and its variants are made up for the test.
GOOD = {"meter_id": 11, "building_id": 2, "timestamp": "2024-01-01T01:00:00.250000Z",
        "power_kw": 0.3, "voltage_v": 209.5, "status": 8}


def _variant(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (json.dumps(GOOD), None),
    (json.dumps(GOOD)[:40], "not_json"),
    ("", "empty_value"),
    (None, "empty_value"),
    (_variant(voltage_v=KeyError), "missing_field"),
    (_variant(power_kw=None), "missing_field"),
    (_variant(timestamp="yesterday"), "bad_timestamp"),
    (_variant(timestamp="2025-02-30T10:00:00Z"), "bad_timestamp"),
    (_variant(timestamp="2025-04-01"), "bad_timestamp"),
    (_variant(meter_id="7"), "bad_type"),
    (_variant(power_kw="0.3"), "bad_type"),
    (_variant(status=-1), "status_out_of_range"),
    (_variant(status=16), "status_out_of_range"),
    (_variant(status=0), None),
    (_variant(status=15), None),
    (_variant(note="контроль 電力"), None),
    (_variant(timestamp=1743534974), None),
    (_variant(timestamp="2025-04-01T20:53:08.973278+02:00"), None),
    (_variant(power_kw=1), None),
    ("[1, 2]", "not_json"),
]


def _messages(spark, values):
    rows = [(b"building_2", v.encode("utf-8") if v is not None else None, "meter-readings", 0, i, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_each_bad_message_gets_its_reason(spark):
    df = _messages(spark, [v for v, _ in CASES])
    got = {r.offset: r.reason for r in messages.validation_split(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]
    parsed = messages.parse_readings(df)
    assert parsed.count() == len(CASES)


def test_parse_keeps_other_fields_and_converts_offsets(spark):
    df = _messages(spark, [_variant(meter_id="7"), _variant(timestamp="2025-04-01T20:53:08.973278+02:00"),
                           _variant(timestamp=1743534974)])
    rows = messages.parse_readings(df).collect()
    assert rows[0].meter_id is None and rows[0].building_id == 2 and rows[0].power_kw == 0.3
    assert rows[1].event_ts.isoformat() == "2025-04-01T18:53:08"
    assert rows[2].event_ts.isoformat() == "2025-04-01T19:16:14"


def test_encode_then_parse_is_identity(spark, tables_dir):
    readings = tables.read_readings(spark, tables_dir)
    encoded = messages.encode_messages(readings)
    as_messages = encoded.select("key", "value", F.lit("meter-readings").alias("topic"),
                                 F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                 F.current_timestamp().alias("timestamp"))
    parsed = messages.parse_readings(as_messages)
    complete = readings.dropna().filter(~F.isnan("power_kw") & ~F.isnan("voltage_v"))
    assert complete.count() > 0
    assert_same_rows(spark_rows(parsed), spark_rows(complete))
    keys = {r.key for r in encoded.select("key").distinct().collect()}
    assert all(k.startswith(b"building_") for k in keys)


def test_validated_readings_have_no_nulls(spark, tables_dir):
    judged = messages.validate_messages(tables.read_messages(spark, tables_dir)).cache()
    valid = messages.valid_readings(judged)
    n_valid = valid.count()
    assert n_valid > 0
    assert valid.dropna().count() == n_valid
    assert valid.filter(~F.col("status").between(0, 15)).count() == 0
    assert judged.count() == n_valid + messages.quarantined_messages(judged).count()
    judged.unpersist()
