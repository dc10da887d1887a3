"""Anomaly episodes: one alarm per meter and continuous anomaly, instead of a flag on every window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.schema import FLAG_NAMES

#: Flagged readings at most this far apart belong to one episode.
PAUSE = "30 seconds"

COLUMNS = ("meter_id", "anomaly", "episode_start", "episode_end", "reading_count", "max_power", "min_power")


def anomaly_episodes(readings: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per meter and anomaly, runs of readings that carry its flag, each at most 30 seconds after the one before.

    Readings without the flag don't end a run. Returns the first and last time,
    the number of readings (repeats count each time) and the extent of their
    power. A stream emits an episode once, when ``delay`` has passed after the
    last reading that could have continued it; its state is a row per open episode.
    """
    timed = readings.filter("event_ts is not null")
    if timed.isStreaming:
        timed = timed.withWatermark("event_ts", delay)
    # All readings move the watermark on, so flags are unfolded before any are left out.
    flags = F.array(*[F.struct(F.lit(name).alias("anomaly"), (F.getbit("status", F.lit(bit)) == 1).alias("set")) for bit, name in enumerate(FLAG_NAMES)])
    flagged = timed.select("meter_id", "event_ts", "power_kw", F.explode(flags).alias("flag")).filter("flag.set")
    return flagged.groupBy("meter_id", F.col("flag.anomaly").alias("anomaly"), F.session_window("event_ts", PAUSE).alias("session")).agg(
        F.min("event_ts").alias("episode_start"), F.max("event_ts").alias("episode_end"), F.count(F.lit(1)).alias("reading_count"),
        F.max("power_kw").alias("max_power"), F.min("power_kw").alias("min_power")).select(*COLUMNS)


# Reference SQL (DuckDB, over ``readings``): episodes that are over 90 seconds before the latest reading.
_FLAGGED_SQL = " UNION ALL ".join(
    f"SELECT meter_id, '{name}' AS anomaly, event_ts, CAST(power_kw AS DOUBLE) AS p FROM readings WHERE event_ts IS NOT NULL AND (status >> {bit}) & 1 = 1"
    for bit, name in enumerate(FLAG_NAMES))
FINISHED_EPISODES_SQL = f"""
WITH f AS ({_FLAGGED_SQL}),
g AS (SELECT *, coalesce(event_ts > lag(event_ts) OVER o + INTERVAL 30 SECONDS, true) AS fresh FROM f WINDOW o AS (PARTITION BY meter_id, anomaly ORDER BY event_ts)),
e AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY meter_id, anomaly ORDER BY event_ts) AS episode FROM g)
SELECT meter_id, anomaly, min(event_ts) AS episode_start, max(event_ts) AS episode_end, count(*) AS reading_count, max(p) AS max_power, min(p) AS min_power
FROM e GROUP BY meter_id, anomaly, episode HAVING max(event_ts) <= (SELECT max(event_ts) FROM readings) - INTERVAL 90 SECONDS"""
