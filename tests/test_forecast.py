"""Day-ahead forecasts: how good they are, and that they know nothing of the day before."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from wattline.operators.forecast import day_ahead_forecast

SCHEMA = "meter_id int, window_start timestamp, power_5m_avg double"


def test_levels_gaps_and_what_a_month_may_know(spark):
    # Made-up windows: in January meter 2 draws twice as much as the others. The last day of January is not known in February.
    at = lambda day, i: datetime(2024, 1, 1) + timedelta(days=day, minutes=5 * i)
    rows = [(m, at(d, i), (2.0 if m == 2 else 1.0)) for d in range(30) for i in range(0, 288, 6) for m in (1, 2, 3)]
    late = [(m, at(30, i), 99.0) for i in range(288) for m in (1, 2, 3)]
    asked = [(1, at(31, 0), 5.0), (1, at(31, 0), 5.0), (2, at(31, 6), 5.0), (4, at(31, 0), 5.0), (4, at(31, 1), math.nan), (1, at(366, 0), 1.0)]
    found = {(r.meter_id, r.window_start): r.forecast_kw for r in day_ahead_forecast(spark.createDataFrame(rows + late + asked, SCHEMA)).collect()}
    n = 30 * 48
    assert found == {(1, at(31, 0)): 1.0, (2, at(31, 6)): pytest.approx((2 * n + 288) / (n + 288)), (4, at(31, 0)): 1.0, (1, at(366, 0)): None}


def test_no_windows_no_forecasts(spark):
    assert day_ahead_forecast(spark.createDataFrame([], SCHEMA)).collect() == []
