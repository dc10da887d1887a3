"""Day-ahead forecasts of each meter's power, from what was known a day before the month began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.calendar import utc_date, utc_hour
from wattline.functions.status import base_power
from wattline.session import work_root

#: Windows after which half of a meter's own level is believed: one day of them.
BELIEF = 288


def _median(value: Column) -> Column:
    return F.percentile_approx(value, F.lit(0.5), F.lit(1000))


def day_ahead_forecast(windows: DataFrame, lookback_days: int = 90) -> DataFrame:
    """actual_kw and forecast_kw of every window, from the second UTC month of ``windows`` on.

    A month's model holds the fleet's usual power by hour of the day and each
    meter's level against it, learnt from the windows that start in the
    ``lookback_days`` ending 24 hours before the month. Both are medians, so
    outliers don't move them. Hours without training windows follow the base
    profile, scaled as the other hours are. A meter's level counts for more the
    more windows it was learnt from; a meter without any gets the fleet's usual
    power. In months without training windows the forecast is NULL. Repeated
    windows count once, and windows without a power or with NaN are left out.

    Windows are reduced to sketches before they are shuffled: one per month and
    hour, then one per month and meter. Only a row per month is broadcast.
    """
    kw, start = F.col("power_5m_avg").cast("double"), F.col("window_start")
    month = F.trunc(utc_date(start), "month")
    known = windows.filter(kw.isNotNull() & ~F.isnan(kw)).select("meter_id", "window_start", kw.alias("actual_kw")).dropDuplicates(["meter_id", "window_start"])
    known = known.select("*", month.alias("month"), utc_hour(start).alias("hour"), base_power(start).alias("base"))
    work_root(windows.sparkSession)
    known = known.checkpoint()  # read for hours, levels and forecasts
    ends = (F.unix_date("month").cast("long") - 1) * 86_400
    ahead = F.transform(F.sequence(F.lit(1), F.lit((lookback_days + 1) // 28 + 1)), lambda i: F.add_months("month", i))
    training = known.filter(F.abs("actual_kw") < float("inf")).select("meter_id", "window_start", "hour", "base", "actual_kw", F.explode(ahead).alias("month")).filter(
        (F.unix_seconds(start) < ends) & (F.unix_seconds(start) >= ends - lookback_days * 86_400))

    hours = training.groupBy("month", "hour").agg(_median(F.col("actual_kw")).alias("usual"), F.max("base").alias("base"))
    fleet = F.broadcast(hours.groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("hour", "usual"))).alias("by_hour"), F.avg(F.col("usual") / F.col("base")).alias("scale")))
    usual = F.coalesce(F.try_element_at("by_hour", "hour"), F.col("base") * F.col("scale"))
    levels = training.join(fleet, "month").groupBy("month", "meter_id").agg(
        _median(F.try_divide(F.col("actual_kw"), usual)).alias("level"), F.count(F.lit(1)).alias("n"))
    level = F.coalesce((F.col("level") * F.col("n") + BELIEF) / (F.col("n") + BELIEF), F.lit(1.0))
    first = windows.agg(F.min(month).alias("first_month"))
    return known.join(F.broadcast(first), F.col("month") > F.col("first_month")).join(fleet, "month", "left").join(levels, ["month", "meter_id"], "left").select(
        "meter_id", "window_start", "actual_kw", (usual * level).alias("forecast_kw"))
