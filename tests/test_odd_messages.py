"""Messages that no sender should write: each gets a reason or a value, and none stops the job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.schema import READING_SCHEMA
from wattline.sources import messages

GOOD = '"meter_id":1,"building_id":2,"power_kw":1.5,"voltage_v":230.0'


def _payload(timestamp='"2025-04-01T10:00:00Z"', status="0"):
    return f'{{{GOOD},"timestamp":{timestamp},"status":{status}}}'


# Deliberately odd or corrupt payloads, made up for the test.
CASES = [
    (_payload().encode(), None),
    (_payload("1743465600.1234567").encode(), None),
    (_payload("1743465600123456789").encode(), "bad_timestamp"),
    (_payload("1e30").encode(), "bad_timestamp"),
    (_payload('"2025-04-01T10:00Z"').encode(), None),
    (_payload('"2025-04-01T12:00:00+0200"').encode(), None),
    (_payload('"2025-04-01T12:00:00+02"').encode(), None),
    (_payload('"2025-13-01T12:00:00Z"').encode(), "bad_timestamp"),
    (_payload(status="3000000000").encode(), "status_out_of_range"),
    (_payload(status="12345678901234567890").encode(), "status_out_of_range"),
    (_payload().encode() + b" tail", "not_json"),
    (_payload().encode() + b"] x", "not_json"),
    (_payload().encode() + b"],[1", "not_json"),
    (_payload().encode() + b"] x}", "not_json"),
    ((_payload() + _payload()).encode(), "not_json"),
    ((_payload() + "," + _payload()).encode(), "not_json"),
    (_payload().replace('"', "'").encode(), "not_json"),
    (_payload(status="NaN").encode(), "not_json"),
    (_payload().encode()[:-1] + b',"note":"\xff"}', "not_json"),
    (b"[]", "not_json"),
    (b"", "empty_value"),
    (None, "empty_value"),
]


def test_each_odd_message_has_its_reason(spark):
    start = dt.datetime(2025, 4, 1)
    rows = [(None, value, "meter-readings", 0, i, start) for i, (value, _) in enumerate(CASES)]
    sent = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    found = {r["offset"]: r for r in messages.validate_messages(sent).collect()}
    assert [found[i]["reason"] for i in range(len(CASES))] == [reason for _, reason in CASES]
    seconds = messages.validate_messages(sent).select("offset", F.unix_timestamp("event_ts").alias("s")).collect()
    at = {r["offset"]: r["s"] for r in seconds}
    assert at[1] == 1743465600
    assert at[4] == at[5] == at[6] == at[0]


def test_infinite_measures_come_back(spark):
    readings = spark.createDataFrame([(1, 2, dt.datetime(2025, 4, 1), float("inf"), float("-inf"), 3)], READING_SCHEMA)
    assert messages.parse_readings(messages.encode_messages(readings)).collect() == readings.collect()


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_instants_are_written_in_utc_across_the_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = spark.sql("select timestamp_seconds(s) as t from (select explode(array(1761438600L, 1761442200L)) as s)")
        written = [r[0] for r in instants.select(messages.iso_utc(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert written == ["2025-10-26T00:30:00.000000Z", "2025-10-26T01:30:00.000000Z"]
