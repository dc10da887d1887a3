"""Readers for the stored tables, batch and streaming.

Tables live as Parquet under a folder given by the caller, one
``<name>.parquet`` per table (a file or a folder of part files). Readers
widen 32-bit float measures exactly to double, so every rollup computes in
double precision; filters given as Column expressions reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.schema import FEATURE_MEASURES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def widen_readings(df: DataFrame, *more: Column) -> DataFrame:
    """The six reading columns with power and voltage as doubles, and ``more`` columns."""
    return df.select(
        F.col("meter_id").cast("int").alias("meter_id"),
        F.col("building_id").cast("int").alias("building_id"),
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        F.col("power_kw").cast("double").alias("power_kw"),
        F.col("voltage_v").cast("double").alias("voltage_v"),
        F.col("status").cast("int").alias("status"),
        *more,
    )


def widen_feature_windows(df: DataFrame) -> DataFrame:
    """Stored feature windows with the four float measures as doubles."""
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in FEATURE_MEASURES else F.col(c) for c in df.columns]
    )


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return widen_readings(read_table(spark, tables_dir, "readings"))


def read_feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return widen_feature_windows(read_table(spark, tables_dir, "feature_windows"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_messages")


def read_scored_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_windows")


def incremental_reading_scan(readings: DataFrame, last_ts=None) -> DataFrame:
    """Rows with ``event_ts > last_ts``; every row when there is no cursor.

    The comparison is strict, so a row exactly at the cursor is not read
    again. Given a Parquet-backed frame the predicate is pushed to the scan.
    """
    if last_ts is None:
        return readings
    cursor = last_ts if isinstance(last_ts, Column) else F.lit(last_ts).cast("timestamp")
    return readings.filter(F.col("event_ts") > cursor)


def recent_windows(feature_windows: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Feature windows with ``window_start >= as_of - days``, in no order."""
    start = (as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")) - F.expr(
        f"INTERVAL {days * 24} HOURS"
    )
    return feature_windows.filter(F.col("window_start") >= start)


def feature_lookback_scan(feature_windows: DataFrame, as_of, days: int = 90) -> DataFrame:
    """The :func:`recent_windows` by meter and time, for readers that need the order."""
    return recent_windows(feature_windows, as_of, days).orderBy("meter_id", "window_start")


def latest_window_end(feature_windows: DataFrame) -> Column:
    """The latest stored window end, the default "current time" of a lookback.

    Computed by one aggregation and returned as a timestamp literal (exact
    to the microsecond, independent of the Python process's time zone).
    """
    micros = feature_windows.agg(F.max(F.unix_micros("window_end")).alias("m")).first()["m"]
    return F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table read as a stream of the Parquet files that arrive in it.

    A table stored as a single file is streamed from its folder with a name
    filter, since a file stream source watches folders.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def stream_readings(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return widen_readings(stream_table(spark, tables_dir, "readings", max_files_per_trigger))


# Reference SQL (DuckDB) of the scans without a cursor, and of the lookback
# from the latest stored window end.
INCREMENTAL_READING_SCAN_SQL = (
    "SELECT meter_id, building_id, event_ts, CAST(power_kw AS DOUBLE) AS power_kw, "
    "CAST(voltage_v AS DOUBLE) AS voltage_v, status FROM readings")
READING_HIGH_WATER_MARK_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, max(event_ts) AS max_event_ts FROM readings")
FEATURE_LOOKBACK_SCAN_SQL = (
    "SELECT window_start, window_end, meter_id, CAST(power_5m_avg AS DOUBLE) AS power_5m_avg, "
    "CAST(power_5m_std AS DOUBLE) AS power_5m_std, CAST(voltage_5m_avg AS DOUBLE) AS voltage_5m_avg, "
    "CAST(voltage_5m_std AS DOUBLE) AS voltage_5m_std, window_status, rare_failure, spike_anomaly, "
    "low_consumption, voltage_anomaly FROM feature_windows "
    "WHERE window_start >= (SELECT max(window_end) FROM feature_windows) - INTERVAL 2160 HOURS")
