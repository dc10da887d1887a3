"""What became of spike predictions: each one held against the window that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import utc_date


def prediction_outcomes(predictions: DataFrame, windows: DataFrame) -> DataFrame:
    """Per UTC day of ``predictions`` (meter_id, window_start, prediction), how many came true.

    The outcome is spike_anomaly of the meter's next stored window in
    ``windows``, however far ahead; it is known only where the predicted window
    itself is stored too. Returns day, predictions, resolved, the four counts
    that divide the resolved ones, precision and recall (0 where nothing
    divides). Repeated predictions count each time, repeated windows once.

    Predictions and windows are stacked and folded by meter and start, so the
    match needs no join: one pass over each meter's windows, latest first,
    carries the outcome back. A meter has 288 windows a day.
    """
    positive = F.when(F.col("prediction") == 1.0, 1).otherwise(0)
    stacked = predictions.select("meter_id", "window_start", positive.alias("yes"), (1 - positive).alias("no"), F.lit(None).cast("boolean").alias("spike")).union(
        windows.select("meter_id", "window_start", F.lit(0), F.lit(0), F.coalesce("spike_anomaly", F.lit(False))))
    folded = stacked.groupBy("meter_id", "window_start").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.bool_or("spike").alias("spike"))
    later = Window.partitionBy("meter_id").orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    outcome = F.when(F.col("spike").isNotNull(), F.last("spike", ignorenulls=True).over(later))
    matched = folded.withColumn("outcome", outcome).filter(F.col("yes") + F.col("no") > 0)
    total = lambda count, when=None: F.coalesce(F.sum(count if when is None else F.when(when, count)), F.lit(0))
    yes, no, came = F.col("yes"), F.col("no"), F.col("outcome")
    days = matched.groupBy(utc_date(F.col("window_start")).alias("day")).agg(
        total(yes + no).alias("predictions"), total(yes + no, came.isNotNull()).alias("resolved"),
        total(yes, came).alias("true_positives"), total(yes, ~came).alias("false_positives"),
        total(no, came).alias("false_negatives"), total(no, ~came).alias("true_negatives"))
    share = lambda other: F.coalesce(F.try_divide(F.col("true_positives"), F.col("true_positives") + F.col(other)), F.lit(0.0))
    return days.select("*", share("false_positives").alias("precision"), share("false_negatives").alias("recall"))


# Reference SQL (DuckDB, over ``scored_windows`` and ``feature_windows``).
PREDICTION_OUTCOMES_SQL = """
WITH w AS (SELECT DISTINCT meter_id, window_start, spike_anomaly FROM feature_windows),
n AS (SELECT meter_id, window_start, lead(spike_anomaly) OVER (PARTITION BY meter_id ORDER BY window_start) AS outcome FROM w),
j AS (
  SELECT s.window_start, s.prediction = 1.0 AS yes, n.outcome
  FROM scored_windows s LEFT JOIN n ON n.meter_id = s.meter_id AND n.window_start = s.window_start),
c AS (
  SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, count(*) AS predictions, count(outcome) AS resolved,
    count(*) FILTER (WHERE yes AND outcome) AS tp, count(*) FILTER (WHERE yes AND NOT outcome) AS fp, count(*) FILTER (WHERE NOT yes AND outcome) AS fn, count(*) FILTER (WHERE NOT yes AND NOT outcome) AS tn
  FROM j GROUP BY 1)
SELECT day, predictions, resolved, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM c"""
