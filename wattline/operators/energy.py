"""Energy and load of buildings, from the power readings of their meters.

Readings are samples of power in kW. Energy needs the time that each one holds
for, and a building's load the readings of all its meters at once; sums of
samples, as in the hourly tables, give neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import utc_date

HOUR = 3_600_000_000

#: A longer interval between two readings of a meter is an outage (microseconds).
OUTAGE = 300_000_000

#: Loads that differ by less than this share are equal: they may come from sums in another order.
EQUAL_LOADS = 1e-9


def _measured(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("event_ts").isNotNull() & F.col("power_kw").isNotNull() & ~F.isnan("power_kw"))


def building_hourly_energy(readings: DataFrame) -> DataFrame:
    """Per building and UTC hour: energy_kwh, and metered_hours over all meters.

    A reading's power holds until its meter's next reading. Intervals over five
    minutes are outages and count nothing, and so does a meter's last reading.
    Of several readings of a meter at one instant the one with the largest
    power counts, then that with the largest building_id. An interval belongs
    to the building of its first reading and is divided where hours meet.

    A meter's readings are put in order an hour at a time. Those of the first
    minutes of an hour are also given to the hour before, to end its last
    interval, so no task gets a meter's whole history.
    """
    at = F.unix_micros("event_ts")
    hour = F.floor(at / HOUR)
    hours = F.when(F.pmod(at, F.lit(HOUR)) < OUTAGE, F.array(hour, hour - 1)).otherwise(F.array(hour))
    dealt = _measured(readings).select("meter_id", "building_id", "power_kw", at.alias("at"), F.explode(hours).alias("hour"))
    single = dealt.groupBy("meter_id", "hour", "at").agg(F.max(F.struct("power_kw", "building_id")).alias("reading"))
    following = F.lead("at").over(Window.partitionBy("meter_id", "hour").orderBy("at"))
    held = single.withColumn("until", following).filter((F.floor(F.col("at") / HOUR) == F.col("hour")) & (F.col("until") - F.col("at") <= OUTAGE))

    edge = (F.col("hour") + 1) * HOUR
    part = lambda number, start, end: F.struct(number.alias("hour"), (end - start).alias("micros"))
    parts = F.array(part(F.col("hour"), F.col("at"), F.least("until", edge)), part(F.col("hour") + 1, edge, F.greatest("until", edge)))
    divided = held.select("reading.*", F.explode(parts).alias("part")).filter("part.micros > 0")
    hours_held = F.col("part.micros") / F.lit(float(HOUR))
    return divided.groupBy("building_id", "part.hour").agg(
        F.sum(F.col("power_kw") * hours_held).alias("energy_kwh"), F.sum("part.micros").alias("micros")).select(
        "building_id", F.timestamp_micros(F.col("hour") * HOUR).alias("window_start"), F.timestamp_micros((F.col("hour") + 1) * HOUR).alias("window_end"),
        "energy_kwh", (F.col("micros") / F.lit(float(HOUR))).alias("metered_hours"))


def building_peak_load(readings: DataFrame) -> DataFrame:
    """Per building and UTC day, the 5-minute window in which its meters drew most together.

    A meter's load is the mean of its readings in the window; a meter without
    any adds nothing. Returns day, peak_start (the earliest window, where loads
    are equal), peak_kw and meter_count, the meters with readings in it.
    Readings without a building are left out.
    """
    window = F.window("event_ts", "5 minutes").alias("window")
    meters = _measured(readings).filter("building_id is not null").groupBy("building_id", "meter_id", window).agg(F.avg("power_kw").alias("kw"))
    loads = meters.groupBy("building_id", F.col("window.start").alias("start")).agg(F.sum("kw").alias("kw"), F.count(F.lit(1)).alias("meters"))
    # A day has 288 windows.
    top = F.max("kw").over(Window.partitionBy("building_id", "day"))
    ranked = loads.withColumn("day", utc_date(F.col("start"))).withColumn("top", top)
    peaks = ranked.filter((F.col("kw") == F.col("top")) | (F.col("kw") >= F.col("top") - F.abs("top") * EQUAL_LOADS))
    first = F.min(F.struct("start", "kw", "meters")).alias("peak")
    return peaks.groupBy("building_id", "day").agg(first).select(
        "building_id", "day", F.col("peak.start").alias("peak_start"), F.col("peak.kw").alias("peak_kw"), F.col("peak.meters").alias("meter_count"))


# Reference SQL (DuckDB, over ``readings``).
_MEASURED_SQL = """m AS (SELECT meter_id, building_id, epoch_us(event_ts) AS t, CAST(power_kw AS DOUBLE) AS p
  FROM readings WHERE event_ts IS NOT NULL AND power_kw IS NOT NULL AND NOT isnan(power_kw))"""
BUILDING_HOURLY_ENERGY_SQL = f"""
WITH {_MEASURED_SQL},
one AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY meter_id, t ORDER BY p DESC, building_id DESC NULLS LAST) = 1),
held AS (SELECT *, lead(t) OVER (PARTITION BY meter_id ORDER BY t) AS u FROM one),
parts AS (
  SELECT building_id, p, t // {HOUR} + k AS h, least(u, (t // {HOUR} + k + 1) * {HOUR}) - greatest(t, (t // {HOUR} + k) * {HOUR}) AS us
  FROM held CROSS JOIN (VALUES (0), (1)) AS ks(k) WHERE u - t <= {OUTAGE})
SELECT building_id, to_timestamp(h * 3600) AS window_start, to_timestamp((h + 1) * 3600) AS window_end,
  sum(p * (us / {HOUR}.0)) AS energy_kwh, CAST(sum(us) AS DOUBLE) / {HOUR} AS metered_hours
FROM parts WHERE us > 0 GROUP BY building_id, h"""
BUILDING_PEAK_LOAD_SQL = f"""
WITH {_MEASURED_SQL},
meters AS (SELECT building_id, meter_id, t // 300000000 AS w, avg(p) AS kw FROM m WHERE building_id IS NOT NULL GROUP BY ALL),
loads AS (SELECT building_id, w, w // 288 AS d, sum(kw) AS kw, count(*) AS n FROM meters GROUP BY ALL),
tops AS (SELECT *, max(kw) OVER (PARTITION BY building_id, d) AS top FROM loads)
SELECT building_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, to_timestamp(w * 300) AS peak_start, kw AS peak_kw, n AS meter_count
FROM tops WHERE kw >= top - abs(top) * {EQUAL_LOADS} QUALIFY row_number() OVER (PARTITION BY building_id, d ORDER BY w) = 1"""
