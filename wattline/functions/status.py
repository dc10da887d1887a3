"""Status mask expressions: decoding the four flags and recomputing the mask.

Bit 0 (1) is a device failure, bit 1 (2) a consumption spike, bit 2 (4) low
consumption and bit 3 (8) a voltage outside 210-250 V.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.calendar import utc_hour
from wattline.schema import (
    BASE_PROFILE_KW,
    FLAG_NAMES,
    LOW_CONSUMPTION_RATIO,
    SPIKE_RELATIVE_SIGMA,
    SPIKE_SIGMAS,
    VOLTAGE_HIGH_V,
    VOLTAGE_LOW_V,
)


def flag(mask: Column, bit: int) -> Column:
    """True when ``bit`` of ``mask`` is set; NULL when the mask is NULL."""
    return F.getbit(mask, F.lit(bit)) == 1


def flag_columns(mask: Column) -> list[Column]:
    return [flag(mask, bit).alias(name) for bit, name in enumerate(FLAG_NAMES)]


def decode_status_flags(readings: DataFrame, mask: str = "status") -> DataFrame:
    """Each reading with its mask expanded into four Boolean flags."""
    return readings.select("meter_id", "event_ts", mask, *flag_columns(F.col(mask)))


def status_range_filter(readings: DataFrame, lo: int = 0, hi: int = 4) -> DataFrame:
    """Readings with ``lo <= status <= hi``; NULL status is dropped.

    The default bounds keep masks 0 to 4 only, which drops valid masks 5 to
    15 (every voltage anomaly among them).
    """
    return readings.filter(F.col("status").between(lo, hi))


def base_power(ts: Column) -> Column:
    """The profile value in kW for the UTC hour of ``ts``."""
    profile = F.array(*[F.lit(v) for v in BASE_PROFILE_KW])
    return F.element_at(profile, (utc_hour(ts) + 1).cast("int"))


def computed_status(
    ts: Column, power: Column, voltage: Column, reported: Column,
    spike_sigmas: float = SPIKE_SIGMAS, relative_sigma: float = SPIKE_RELATIVE_SIGMA,
    low_ratio: float = LOW_CONSUMPTION_RATIO, v_low: float = VOLTAGE_LOW_V, v_high: float = VOLTAGE_HIGH_V,
) -> Column:
    """The mask the device rules give for one reading.

    Bit 0 cannot be derived from measurements and is carried over from the
    reported mask. Comparisons are strict and multiply in doubles left to
    right (``3 * 0.1`` is not ``0.3``). NULL when time, power or voltage is
    NULL; NaN compares larger than every number.
    """
    base = base_power(ts)
    spike = F.abs(power - base) > F.lit(spike_sigmas) * F.lit(relative_sigma) * base
    low = power < F.lit(low_ratio) * base
    volt = (voltage < F.lit(v_low)) | (voltage > F.lit(v_high))
    mask = (
        F.coalesce(reported.bitwiseAND(F.lit(1)), F.lit(0))
        + F.when(spike, 2).otherwise(0)
        + F.when(low, 4).otherwise(0)
        + F.when(volt, 8).otherwise(0)
    )
    return F.when(ts.isNull() | power.isNull() | voltage.isNull(), F.lit(None)).otherwise(mask).cast("int")


def classify_readings(readings: DataFrame) -> DataFrame:
    """Each reading with the mask recomputed from the device rules."""
    return readings.select(
        "meter_id", "building_id", "event_ts", "status",
        computed_status(F.col("event_ts"), F.col("power_kw"), F.col("voltage_v"), F.col("status")).alias(
            "computed_status"
        ),
    )


def status_mismatch_report(readings: DataFrame) -> DataFrame:
    """Per meter, readings whose reported mask differs from the rules.

    A reading is checked when both masks are known; bit 0 is copied, so only
    bits 1 to 3 can differ.
    """
    checked = classify_readings(readings).filter(
        F.col("status").isNotNull() & F.col("computed_status").isNotNull()
    )
    diff = F.col("status").bitwiseXOR(F.col("computed_status"))
    return checked.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("status") != F.col("computed_status")).alias("mismatched"),
        F.count_if(F.getbit(diff, F.lit(1)) == 1).alias("spike_diff"),
        F.count_if(F.getbit(diff, F.lit(2)) == 1).alias("low_diff"),
        F.count_if(F.getbit(diff, F.lit(3)) == 1).alias("voltage_diff"),
    )


# Reference SQL (DuckDB, over ``readings``). Constants are doubles multiplied
# left to right, as in the rule above.
_PROFILE_SQL = "[" + ", ".join(f"{v}::DOUBLE" for v in BASE_PROFILE_KW) + "]"
_COMPUTED_SQL = f"""
WITH r AS (
  SELECT *, CAST(power_kw AS DOUBLE) AS p, CAST(voltage_v AS DOUBLE) AS v,
         list_extract({_PROFILE_SQL}, CAST(floor(epoch(event_ts) / 3600) AS BIGINT) % 24 + 1) AS base
  FROM readings),
c AS (
  SELECT *, CASE WHEN event_ts IS NULL OR power_kw IS NULL OR voltage_v IS NULL THEN NULL ELSE CAST(
      coalesce(status & 1, 0)
      + CASE WHEN abs(p - base) > 3::DOUBLE * 0.1::DOUBLE * base THEN 2 ELSE 0 END
      + CASE WHEN p < 0.05::DOUBLE * base THEN 4 ELSE 0 END
      + CASE WHEN v < 210::DOUBLE OR v > 250::DOUBLE THEN 8 ELSE 0 END AS INTEGER) END AS computed_status
  FROM r)
"""
CLASSIFY_READINGS_SQL = _COMPUTED_SQL + "SELECT meter_id, building_id, event_ts, status, computed_status FROM c"
STATUS_MISMATCH_REPORT_SQL = _COMPUTED_SQL + """
SELECT meter_id, CAST(count(*) AS BIGINT) AS checked,
       CAST(count_if(status <> computed_status) AS BIGINT) AS mismatched,
       CAST(count_if((xor(status, computed_status) >> 1) & 1 = 1) AS BIGINT) AS spike_diff,
       CAST(count_if((xor(status, computed_status) >> 2) & 1 = 1) AS BIGINT) AS low_diff,
       CAST(count_if((xor(status, computed_status) >> 3) & 1 = 1) AS BIGINT) AS voltage_diff
FROM c WHERE status IS NOT NULL AND computed_status IS NOT NULL GROUP BY meter_id
"""
DECODE_STATUS_FLAGS_SQL = "SELECT meter_id, event_ts, status, " + ", ".join(
    f"(status & {1 << bit}) <> 0 AS {name}" for bit, name in enumerate(FLAG_NAMES)) + " FROM readings"
STATUS_RANGE_FILTER_SQL = (
    "SELECT meter_id, building_id, event_ts, CAST(power_kw AS DOUBLE) AS power_kw, "
    "CAST(voltage_v AS DOUBLE) AS voltage_v, status FROM readings WHERE status BETWEEN 0 AND 4")
