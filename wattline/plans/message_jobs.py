"""Jobs over the message log and the raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions import status
from wattline.session import run_folder
from wattline.sources import messages, tables


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_readings(tables.read_messages(spark, tables_dir))


def reading_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges every message and writes it to its side of one table; returns the verdicts.

    The table is partitioned by ``is_valid``: one side holds typed readings,
    the other is the quarantine, with reasons and original payloads.
    ``valid_readings`` and ``quarantined_messages`` read just their side.
    """
    folder = run_folder(spark, "reading_validation_split")
    judged = messages.validate_messages(tables.read_messages(spark, tables_dir))
    judged.write.partitionBy("is_valid").parquet(f"{folder}/judged")
    stored = spark.read.schema(judged.schema).parquet(f"{folder}/judged")
    return stored.select("topic", "partition", "offset", "is_valid", "reason")


def replayed_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.replayed_message_dedup(tables.read_messages(spark, tables_dir))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings encoded as topic messages, written to a file log of the topic."""
    folder = run_folder(spark, "encode_messages")
    encoded = messages.with_envelope(messages.encode_messages(tables.read_readings(spark, tables_dir)), partitions=16)
    encoded.write.parquet(f"{folder}/topic")
    return spark.read.parquet(f"{folder}/topic").select("key", "value")


def status_range_filter(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 4) -> DataFrame:
    return status.status_range_filter(tables.read_readings(spark, tables_dir), lo, hi)


def decode_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.decode_status_flags(tables.read_readings(spark, tables_dir))


def classify_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.classify_readings(tables.read_readings(spark, tables_dir))


def status_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.status_mismatch_report(tables.read_readings(spark, tables_dir))


def incremental_reading_scan(spark: SparkSession, tables_dir: str, last_ts=None) -> DataFrame:
    return tables.incremental_reading_scan(tables.read_readings(spark, tables_dir), last_ts)


def reading_high_water_mark(spark: SparkSession, tables_dir: str, last_ts=None) -> DataFrame:
    """Row count and latest event time of the increment after ``last_ts``."""
    increment = tables.incremental_reading_scan(tables.read_readings(spark, tables_dir), last_ts)
    return increment.agg(F.count(F.lit(1)).alias("row_count"), F.max("event_ts").alias("max_event_ts"))
