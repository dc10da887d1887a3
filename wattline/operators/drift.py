"""How far the spike model's inputs and target have moved since it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import utc_date
from wattline.functions.prefix import cumulative_desc
from wattline.schema import FEATURE_MEASURES

MEASURES = (*FEATURE_MEASURES, "spike_anomaly")


def feature_drift(windows: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Per UTC month with windows, except the first, and per measure: the month against the ``lookback_days`` before it.

    ``drift`` is the Kolmogorov-Smirnov distance, the largest difference between
    the shares of values up to any number: 0 for equal distributions, 1 for
    distributions that don't overlap, NULL when either side has no values.
    Repeated windows count once; NULL and NaN are left out.

    Equal values of a comparison are counted before they are ordered, and one
    distributed running sum over (month, measure, value) serves all
    comparisons. Only a row per month and measure is ever gathered.
    """
    starts = F.col("window_start")
    own = F.trunc(utc_date(starts), "month")
    known_from = F.unix_date("month_start").cast("long") * 86_400 - lookback_days * 86_400
    months = F.transform(F.sequence(F.lit(0), F.lit(lookback_days // 28 + 1)), lambda i: F.add_months(own, i))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])
    compared = windows.filter(starts.isNotNull()).dropDuplicates(["meter_id", "window_start"]).select(
        own.alias("own"), F.unix_seconds(starts).alias("at"), values.alias("values"), F.explode(months).alias("month_start"),
    ).filter((F.col("own") == F.col("month_start")) | (F.col("at") >= known_from))
    value, in_month = F.nullif(F.col("v.value"), F.lit(float("nan"))), F.col("own") == F.col("month_start")
    counts = compared.select("month_start", "own", F.explode("values").alias("v")).groupBy(
        F.struct("month_start", F.col("v.measure").alias("measure"), value.alias("value")).alias("place")).agg(
        F.count_if(in_month).alias("windows"), F.count_if(in_month & value.isNotNull()).alias("month"),
        F.count_if(~in_month & value.isNotNull()).alias("reference"))
    summed = cumulative_desc(counts, "place", ["month", "reference"]).select("place.month_start", "place.measure", "windows", "month", "reference", "cum_month", "cum_reference")
    totals = summed.groupBy("month_start", "measure").agg(F.sum("windows").alias("windows"), F.sum("month").alias("month_count"), F.sum("reference").alias("reference_count"))
    later = Window.orderBy(F.desc("month_start"), F.desc("measure")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("*", *[F.coalesce(F.sum(f"{side}_count").over(later), F.lit(0)).alias(f"{side}_later") for side in ("month", "reference")],
                           F.min(F.when(F.col("windows") > 0, F.col("month_start"))).over(Window.partitionBy()).alias("first_month"))
    share = lambda side: F.try_divide(F.col(f"cum_{side}") - F.col(f"{side}_later"), F.col(f"{side}_count"))
    return summed.select("month_start", "measure", "cum_month", "cum_reference").join(
        F.broadcast(totals.filter((F.col("windows") > 0) & (F.col("month_start") > F.col("first_month")))), ["month_start", "measure"],
    ).groupBy("month_start", "measure", "month_count", "reference_count").agg(F.max(F.abs(share("month") - share("reference"))).alias("drift"))


# Reference SQL (DuckDB, over ``feature_windows``).
_STACKED_SQL = " UNION ALL ".join(f"SELECT window_start, m, '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM w" for c in MEASURES)
FEATURE_DRIFT_SQL = f"""
WITH w AS (SELECT DISTINCT ON (meter_id, window_start) *, CAST(date_trunc('month', timezone('UTC', window_start)) AS DATE) AS m FROM feature_windows),
s AS ({_STACKED_SQL}),
g AS (SELECT DISTINCT m AS month_start, measure FROM s WHERE m > (SELECT min(m) FROM w)),
p AS (SELECT g.*, v, CAST(m = month_start AS INTEGER) AS own FROM g JOIN s ON s.measure = g.measure AND v IS NOT NULL AND NOT isnan(v) AND (
  m = month_start OR timezone('UTC', window_start) < month_start AND timezone('UTC', window_start) >= month_start - INTERVAL 90 DAYS)),
c AS (SELECT month_start, measure, v, sum(own) AS a, sum(1 - own) AS b FROM p GROUP BY ALL),
r AS (SELECT *, sum(a) OVER o AS ca, sum(b) OVER o AS cb, sum(a) OVER t AS na, sum(b) OVER t AS nb FROM c
  WINDOW o AS (PARTITION BY month_start, measure ORDER BY v), t AS (PARTITION BY month_start, measure))
SELECT g.month_start, g.measure, CAST(coalesce(max(na), 0) AS BIGINT) AS month_count, CAST(coalesce(max(nb), 0) AS BIGINT) AS reference_count,
  CASE WHEN max(na) > 0 AND max(nb) > 0 THEN max(abs(ca / na - cb / nb)) END AS drift
FROM g LEFT JOIN r ON r.month_start = g.month_start AND r.measure = g.measure GROUP BY ALL"""
