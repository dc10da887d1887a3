"""Readings topic messages: parsing, validation, encoding and de-duplication.

A message carries the key ``building_<id>`` and a UTF-8 JSON object with
``meter_id, building_id, timestamp, power_kw, voltage_v, status``. Values are
parsed once with ``from_json`` into VARIANT fields, which keep each field's
JSON type, so one pass both extracts typed columns and tells a quoted number
from a number; unknown fields are skipped without being materialized.
Everything stays in JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.schema import READINGS_TOPIC


def iso_utc(ts: Column) -> Column:
    """``ts`` as ISO-8601 text in UTC with microseconds and a Z, whatever the session zone."""
    # Counted from the epoch: wall-clock time of the session zone is ambiguous when clocks go back.
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

INT_FIELDS = ("meter_id", "building_id", "status")
NUMBER_FIELDS = ("power_kw", "voltage_v")
PAYLOAD_FIELDS = ("meter_id", "building_id", "timestamp", "power_kw", "voltage_v", "status")

# An ISO-8601 instant: date, 'T', time with optional seconds and fraction, then Z or an offset
# (+02:00, +0200 or +02).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# The first and last whole second of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

REASONS = ("empty_value", "not_json", "missing_field", "bad_type", "bad_timestamp", "status_out_of_range")


# Each payload field is read as VARIANT, which keeps its JSON type. The payload
# is read as the first of two elements of an array; the second holds a hash of
# the text. Text after the object, a second object, or a bracket that ends the
# array early keep the hash from its place.
PAYLOAD_VARIANT_SCHEMA = "array<struct<" + ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS) + ", text_hash: bigint>>"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_type(field: Column) -> Column:
    """The JSON type of a field as Spark names it (BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID...)."""
    return F.schema_of_variant(field)


def _is_integer(t: Column) -> Column:
    return t == "BIGINT"


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL") | (t == "FLOAT")


def _payload(df: DataFrame) -> DataFrame:
    """Adds the parsed payload ``_j``, ``_obj`` and each field's JSON type ``_t_<field>``."""
    text = F.col("value").cast("string")
    is_text = F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{")
    sealed = F.concat(F.lit("["), text, F.lit(',{"text_hash":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    parsed = F.from_json(F.when(is_text, sealed), PAYLOAD_VARIANT_SCHEMA, STRICT_JSON)
    guarded = F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))["text_hash"] == F.xxhash64(text)))
    # Produced by a one-row generator rather than a projection: the optimizer
    # would otherwise inline the parse into every later filter on a parsed
    # column and push it below, parsing each message twice.
    with_j = df.select("*", F.inline(F.array(F.struct(F.get(F.get(guarded, F.lit(0)), F.lit(0)).alias("_j")))))
    return with_j.withColumn("_obj", F.col("_j").isNotNull()).withColumns(
        {f"_t_{name}": F.when(F.col("_obj"), _json_type(F.col(f"_j.{name}"))) for name in PAYLOAD_FIELDS}
    )


def _timestamp_value(t: Column) -> Column:
    """The instant of the timestamp field, cut to whole seconds.

    A string must be an ISO-8601 instant with Z or an offset; a JSON number
    is seconds since the epoch. Anything else gives NULL.
    """
    raw = F.col("_j.timestamp")
    as_text = F.try_variant_get(raw, "$", "string")
    full = F.regexp_replace(as_text, r"(T\d{2}:\d{2})([Z+-])", "$1:00$2")
    full = F.regexp_replace(F.regexp_replace(full, r"(T.*[+-]\d{2})$", "$1:00"), r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    from_text = F.when(as_text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(full))
    seconds = F.floor(F.try_variant_get(raw, "$", "decimal(38,9)"))
    from_epoch = F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds.try_cast("long")))
    ts = F.when(t == "STRING", from_text).when(_is_number(t), from_epoch)
    return F.date_trunc("second", ts)


def _typed_columns() -> list[Column]:
    cols = []
    for name in PAYLOAD_FIELDS:
        t = F.col(f"_t_{name}")
        field = F.col(f"_j.{name}")
        if name in INT_FIELDS:
            cols.append(F.when(_is_integer(t), F.try_variant_get(field, "$", "int")).alias(name))
        elif name in NUMBER_FIELDS:
            cols.append(F.when(_is_number(t), F.try_variant_get(field, "$", "double")).alias(name))
        else:
            cols.append(_timestamp_value(t).alias("event_ts"))
    return cols


def parse_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reading row per message, filtering nothing, after the message's own columns named in ``keep``.

    A field is NULL when the value is NULL, empty or not a JSON object, or
    when the field is absent, JSON null or of the wrong JSON type (a quoted
    number is wrong; an integer is fine for a double); the other fields keep
    their values. Status is not range-checked here: apply
    :func:`validate_messages` to reject bad messages.
    """
    typed = _payload(messages).select(*keep, *_typed_columns())
    return typed.select(*keep, "meter_id", "building_id", "event_ts", "power_kw", "voltage_v", "status")


def _reason() -> Column:
    missing = [F.col(f"_t_{n}").isNull() | (F.col(f"_t_{n}") == "VOID") for n in PAYLOAD_FIELDS]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    bad_type = F.lit(False)
    for n in INT_FIELDS:
        # A longer integer than fits a BIGINT has no fraction digits; for a status it is out of range.
        bad_type = bad_type | ~(_is_integer(F.col(f"_t_{n}")) | F.col(f"_t_{n}").rlike(r"^DECIMAL\(\d+,0\)$"))
    for n in NUMBER_FIELDS:
        bad_type = bad_type | ~_is_number(F.col(f"_t_{n}"))
    t_ts = F.col("_t_timestamp")
    bad_type = bad_type | ~((t_ts == "STRING") | _is_number(t_ts))
    status = F.try_variant_get(F.col("_j.status"), "$", "decimal(38,0)")
    unconvertible = F.lit(False)
    for n in ("meter_id", "building_id", *NUMBER_FIELDS):
        unconvertible = unconvertible | F.col(n).isNull()
    return (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty_value"))
        .when(~F.col("_obj"), F.lit("not_json"))
        .when(any_missing, F.lit("missing_field"))
        .when(bad_type | unconvertible | status.isNull(), F.lit("bad_type"))
        .when(F.col("event_ts").isNull(), F.lit("bad_timestamp"))
        .when(~status.between(0, 15), F.lit("status_out_of_range"))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed reading columns, ``reason`` and ``is_valid``.

    ``reason`` is NULL for a valid message, else the first that applies of
    empty_value, not_json, missing_field, bad_type, bad_timestamp and
    status_out_of_range.
    """
    parsed = _payload(messages).select("*", *_typed_columns())
    judged = parsed.withColumn("reason", _reason())
    keep = [c for c in messages.columns] + [
        "meter_id", "building_id", "event_ts", "power_kw", "voltage_v", "status", "reason"]
    # The payload's own field names overlap the envelope's "timestamp"; the
    # typed reading uses event_ts, so the envelope column is kept as is.
    out = judged.select(*[F.col(c) for c in dict.fromkeys(keep)])
    return out.withColumn("is_valid", F.col("reason").isNull())


def validation_split(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, is_valid and reason of each message."""
    return validate_messages(messages).select("topic", "partition", "offset", "is_valid", "reason")


def valid_readings(judged: DataFrame) -> DataFrame:
    """The typed readings of valid messages (no column NULL, status 0..15)."""
    return judged.filter(F.col("is_valid")).select(
        "meter_id", "building_id", "event_ts", "power_kw", "voltage_v", "status")


def quarantined_messages(judged: DataFrame) -> DataFrame:
    """Rejected messages with their reason and the original payload."""
    return judged.filter(~F.col("is_valid")).select(
        "topic", "partition", "offset", "timestamp", "reason", "key", "value")


def encode_messages(readings: DataFrame) -> DataFrame:
    """Readings as topic messages: key ``building_<id>``, JSON payload value.

    Rows with a NULL column or a NaN measure produce no message. Measures are
    written as doubles, so parsing the payload gives back the stored values
    widened to double; the timestamp is ISO-8601 in UTC. JSON has no infinity:
    it is written as a number too large for a double, which is read as infinite.
    """
    complete = readings.filter(
        F.col("meter_id").isNotNull() & F.col("building_id").isNotNull() & F.col("event_ts").isNotNull()
        & F.col("power_kw").isNotNull() & F.col("voltage_v").isNotNull() & F.col("status").isNotNull()
        & ~F.isnan("power_kw") & ~F.isnan("voltage_v")
    )
    payload = F.to_json(F.struct(
        F.col("meter_id"), F.col("building_id"),
        iso_utc(F.col("event_ts")).alias("timestamp"),
        F.col("power_kw").cast("double").alias("power_kw"),
        F.col("voltage_v").cast("double").alias("voltage_v"),
        F.col("status"),
    ))
    return complete.select(
        F.concat(F.lit("building_"), F.col("building_id").cast("string")).cast("binary").alias("key"),
        F.regexp_replace(payload, '"(?<sign>-?)Infinity"', "${sign}9e999").cast("binary").alias("value"),
    )


def with_envelope(encoded: DataFrame, topic: str = READINGS_TOPIC, partitions: int | None = None) -> DataFrame:
    """Adds the topic, and optionally a partition chosen by key, for a Kafka sink or a file log.

    With ``partitions`` a key always maps to the same partition, so one
    building's readings stay in order; without it the broker chooses.
    """
    out = encoded.withColumn("topic", F.lit(topic))
    if partitions:
        out = out.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    return out


def replayed_message_dedup(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): drops rows landed twice.

    Rows sharing those three columns are identical copies, so any one is
    kept; a message sent again under a new offset is a different row.
    """
    return messages.dropDuplicates(["topic", "partition", "offset"])


# Reference SQL (DuckDB, over ``meter_messages``): the same parsing and
# judgement written with DuckDB's JSON functions.
_INT_TYPES = "('BIGINT', 'UBIGINT')"
_NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_TS_SQL = f"""CASE json_type(s, '$.timestamp')
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(s, '$.timestamp'), '{ISO_INSTANT_PATTERN[1:-1]}')
                               THEN date_trunc('second', TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) END
      WHEN 'BIGINT' THEN date_trunc('second', to_timestamp(CAST(json_extract(s, '$.timestamp') AS DOUBLE)))
      WHEN 'UBIGINT' THEN date_trunc('second', to_timestamp(CAST(json_extract(s, '$.timestamp') AS DOUBLE)))
      WHEN 'DOUBLE' THEN date_trunc('second', to_timestamp(CAST(json_extract(s, '$.timestamp') AS DOUBLE))) END"""
_PARSED_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS raw FROM meter_messages),
j AS (
  SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS s FROM m),
p AS (
  SELECT *,
    CASE WHEN json_type(s, '$.meter_id') IN {_INT_TYPES} THEN TRY_CAST(json_extract(s, '$.meter_id') AS INTEGER) END AS meter_id,
    CASE WHEN json_type(s, '$.building_id') IN {_INT_TYPES} THEN TRY_CAST(json_extract(s, '$.building_id') AS INTEGER) END AS building_id,
    {_TS_SQL} AS event_ts,
    CASE WHEN json_type(s, '$.power_kw') IN {_NUM_TYPES} THEN CAST(json_extract(s, '$.power_kw') AS DOUBLE) END AS power_kw,
    CASE WHEN json_type(s, '$.voltage_v') IN {_NUM_TYPES} THEN CAST(json_extract(s, '$.voltage_v') AS DOUBLE) END AS voltage_v,
    CASE WHEN json_type(s, '$.status') IN {_INT_TYPES} THEN TRY_CAST(json_extract(s, '$.status') AS INTEGER) END AS status
  FROM j)
"""
PARSE_READINGS_SQL = _PARSED_SQL + "SELECT meter_id, building_id, event_ts, power_kw, voltage_v, status FROM p"

_MISSING_SQL = " OR ".join(
    f"coalesce(json_type(s, '$.{f}'), 'NULL') = 'NULL'" for f in PAYLOAD_FIELDS)
_BAD_TYPE_SQL = " OR ".join(
    [f"json_type(s, '$.{f}') NOT IN {_INT_TYPES}" for f in INT_FIELDS]
    + [f"json_type(s, '$.{f}') NOT IN {_NUM_TYPES}" for f in NUMBER_FIELDS]
    + ["json_type(s, '$.timestamp') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"]
    + [f"{f} IS NULL" for f in (*INT_FIELDS, *NUMBER_FIELDS)])
READING_VALIDATION_SPLIT_SQL = _PARSED_SQL + f"""
, r AS (
  SELECT *, CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty_value'
      WHEN s IS NULL THEN 'not_json'
      WHEN {_MISSING_SQL} THEN 'missing_field'
      WHEN {_BAD_TYPE_SQL} THEN 'bad_type'
      WHEN event_ts IS NULL THEN 'bad_timestamp'
      WHEN status NOT BETWEEN 0 AND 15 THEN 'status_out_of_range' END AS reason
  FROM p)
SELECT topic, "partition", "offset", reason IS NULL AS is_valid, reason FROM r
"""

REPLAYED_MESSAGE_DEDUP_SQL = (
    'SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp" '
    "FROM meter_messages")
