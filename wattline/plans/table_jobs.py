"""Landing and backfill jobs that write the stored tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import rollups, summaries
from wattline.session import run_folder
from wattline.sources import sinks, tables


def partitioned_table_layout(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Lands raw readings as a day-partitioned table and reads it back."""
    path = out_path or f"{run_folder(spark, 'partitioned_table_layout')}/raw_data"
    # A row's place in its file doesn't depend on the task that reads it.
    place = F.col("_metadata.row_index").alias("place")
    sinks.land_raw_readings(tables.widen_readings(tables.read_table(spark, tables_dir, "readings"), place), path, "place")
    return sinks.read_raw_readings(spark, path)


def write_summaries(readings: DataFrame, out_root: str) -> DataFrame:
    """Condenses readings to the table ``reading_summaries``, by day, and reads it back."""
    path, found = f"{out_root}/reading_summaries", summaries.reading_summaries(readings)
    sinks.write_partitioned(found, path, "window_start", ("meter_id", "building_id"), "day", "period")
    return readings.sparkSession.read.parquet(path).select(*found.columns)


def backfill_rollups(readings: DataFrame, out_root: str,
                     specs: tuple[rollups.RollupSpec, ...] = rollups.SERVICE_ROLLUPS) -> dict[str, str]:
    """Rebuilds each rollup table from landed readings, replacing only recomputed periods.

    The minute trend is partitioned by day, the others by month of
    window_start; files are sorted by key then window_start. Readings are read
    once, for a table of summaries, which all others are built from. ``readings``
    must hold the whole of each period that it touches.
    """
    condensed, paths = write_summaries(readings, f"{out_root}/_summaries/{uuid.uuid4().hex}"), {}
    for spec in specs:
        path = f"{out_root}/{spec.name}"
        sinks.write_partitioned(summaries.rollup_summaries(condensed, spec), path, "window_start", spec.keys, spec.period,
                                "period")
        paths[spec.name] = path
    return paths


def reading_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condenses the stored readings, builds the seven rollup tables from that alone, and returns the summaries."""
    root = run_folder(spark, "reading_summaries")
    condensed = write_summaries(tables.read_readings(spark, tables_dir), root)
    for spec in rollups.SERVICE_ROLLUPS:
        sinks.write_partitioned(summaries.rollup_summaries(condensed, spec), f"{root}/{spec.name}", "window_start", spec.keys, spec.period, "period")
    return condensed


def rollup_backfill(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Backfills the seven rollup tables; one row per table with its row count."""
    root = out_root or run_folder(spark, "rollup_backfill")
    paths = backfill_rollups(tables.read_readings(spark, tables_dir), root)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)
