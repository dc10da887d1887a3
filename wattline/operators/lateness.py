"""Which readings streaming rollups drop as late.

A rollup that streams over the message log drops a reading when its window
ended at or before the watermark. The watermark follows from what arrived
before, so all drops can be told from the log in one pass: the latest event
time of each slice of arrivals, a running maximum over the slices, and a
comparison for each reading. No stream has to run for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.rollups import SERVICE_ROLLUPS, RollupSpec

SECONDS = {"second": 1, "minute": 60, "hour": 3600}


def seconds(interval: str) -> int:
    """The length of an interval such as ``15 minutes``."""
    number, unit = interval.split()
    return int(number) * SECONDS[unit.rstrip("s")]


def _slices(arrived: DataFrame, slice_seconds: int) -> DataFrame:
    """Each slice of arrivals with the latest event time that its watermark rests on.

    A batch is held against the watermark that the one before it set out with,
    so the previous slice doesn't count yet. There is one row per hour of the log.
    """
    latest = arrived.groupBy("slice").agg(F.max("event_ts").alias("latest"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -2)
    return latest.select("slice", F.max("latest").over(earlier).alias("seen"))


def late_drops(arrived: DataFrame, specs: tuple[RollupSpec, ...] = SERVICE_ROLLUPS, slice_seconds: int = 3600) -> DataFrame:
    """One row per rollup and reading that it drops, when ``arrived`` streams in slices of arrival time.

    ``arrived`` has topic, partition, offset, timestamp (of arrival) and
    event_ts; it is read twice. Slices without rows don't exist. Readings
    without an event time are never dropped, and repeats count each time.
    Returns rollup, topic, partition, offset, event_ts, window_end and watermark.
    """
    arrived = arrived.withColumn("slice", F.floor(F.unix_seconds("timestamp") / slice_seconds))
    # A row of two numbers per slice of time, however many messages it holds.
    placed = arrived.join(F.broadcast(_slices(arrived, slice_seconds)), "slice")
    of = lambda ts: F.unix_micros(ts)
    rules = F.array(*[F.struct(F.lit(s.name).alias("rollup"), F.lit(seconds(s.width) * 1_000_000).alias("width"),
                               F.lit(seconds(s.delay) * 1_000_000).alias("delay")) for s in specs])
    # Most readings are newer than anything a rollup could have closed, and leave here.
    late = placed.filter(of("event_ts") < of("seen")).select("*", F.explode(rules).alias("rule")).select("*", "rule.*")
    end = (F.floor(of("event_ts") / F.col("width")) + 1) * F.col("width")
    dropped = late.withColumns({"_end": end, "_mark": of("seen") - F.col("delay")}).filter("_end <= _mark")
    return dropped.select("rollup", "topic", "partition", "offset", "event_ts", F.timestamp_micros("_end").alias("window_end"),
                          F.timestamp_micros("_mark").alias("watermark"))


def drop_counts(drops: DataFrame, specs: tuple[RollupSpec, ...] = SERVICE_ROLLUPS) -> DataFrame:
    """rollup, its delay and rollup_drops, the number of its rows in ``drops``: a row for each of ``specs``, zero included."""
    counted = drops.groupBy("rollup").agg(F.count(F.lit(1)).alias("rollup_drops"))
    names = drops.sparkSession.createDataFrame([(s.name, s.delay) for s in specs], "rollup string, delay string")
    return names.join(F.broadcast(counted), "rollup", "left").select("rollup", "delay", F.coalesce("rollup_drops", F.lit(0)).alias("rollup_drops"))


# Reference SQL (DuckDB): the drops of ``arrived``, a table of parsed messages with their arrival times.
_RULES_SQL = ", ".join(f"('{s.name}', {seconds(s.width)}, {seconds(s.delay)})" for s in SERVICE_ROLLUPS)
LATE_DROPS_SQL = f"""
WITH slices AS (
  SELECT floor(epoch("timestamp") / 3600) AS slice, max(event_ts) AS latest FROM arrived GROUP BY 1),
marks AS (
  SELECT slice, max(latest) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS seen FROM slices),
rules(rollup, width, delay) AS (VALUES {_RULES_SQL}),
judged AS (
  SELECT rollup, topic, "partition", "offset", event_ts, to_timestamp((floor(epoch(event_ts) / width) + 1) * width) AS window_end,
    seen - to_seconds(delay) AS watermark
  FROM arrived JOIN marks ON marks.slice = floor(epoch("timestamp") / 3600) CROSS JOIN rules)
SELECT *, count(*) OVER (PARTITION BY rollup) AS rollup_drops FROM judged WHERE window_end <= watermark"""
