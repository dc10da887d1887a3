"""Schemas, column lists and fixed values shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw reading as landed from the readings topic. Measures are widened to
# double on read so that every rollup computes in double precision.
READING_COLUMNS = ("meter_id", "building_id", "event_ts", "power_kw", "voltage_v", "status")

READING_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.IntegerType()),
        T.StructField("building_id", T.IntegerType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("power_kw", T.DoubleType()),
        T.StructField("voltage_v", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
    ]
)

# Broker envelope of one message on the readings topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

READINGS_TOPIC = "meter-readings"

# Status mask bits, in bit order 0..3 (values 1, 2, 4, 8).
FLAG_NAMES = ("rare_failure", "spike_anomaly", "low_consumption", "voltage_anomaly")

# Hourly base consumption profile in kW for UTC hours 0 to 23; the device
# compares each reading against the value for its hour.
BASE_PROFILE_KW = (
    0.3, 0.3, 0.3, 0.3, 0.4, 0.7, 0.8, 0.6, 0.5, 0.5, 0.5, 0.5,
    0.6, 0.6, 0.7, 0.8, 1.0, 1.2, 1.1, 0.9, 0.7, 0.5, 0.4, 0.3,
)

# Device rule constants: spike when |p - base| > 3 * 0.1 * base, low when
# p < 0.05 * base, voltage anomaly outside 210..250 V.
SPIKE_SIGMAS = 3
SPIKE_RELATIVE_SIGMA = 0.1
LOW_CONSUMPTION_RATIO = 0.05
VOLTAGE_LOW_V = 210.0
VOLTAGE_HIGH_V = 250.0

FEATURE_MEASURES = ("power_5m_avg", "power_5m_std", "voltage_5m_avg", "voltage_5m_std")

FEATURE_WINDOW_COLUMNS = (
    "window_start", "window_end", "meter_id", *FEATURE_MEASURES, "window_status", *FLAG_NAMES,
)

CALENDAR_COLUMNS = ("hour", "day", "month", "year")

LAG_COLUMNS = tuple(
    f"lag{n}_{measure}_{stat}"
    for measure in ("power", "voltage")
    for stat in ("avg", "std")
    for n in (1, 2, 3)
)

DELTA_COLUMNS = ("delta_power", "delta_voltage")

# The 16 model inputs, in the order the feature vector packs them.
MODEL_INPUTS = (
    "power_5m_avg", "power_5m_std", "voltage_5m_avg", "voltage_5m_std",
    "hour", "day", "month", "year",
    "lag1_power_avg", "lag2_power_avg", "lag3_power_avg",
    "lag1_voltage_avg", "lag2_voltage_avg", "lag3_voltage_avg",
    "delta_power", "delta_voltage",
)

# Next-window labels and the flag each one is read from.
LABELS = (
    ("label_spike", "spike_anomaly"),
    ("label_low", "low_consumption"),
    ("label_voltage", "voltage_anomaly"),
    ("label_rare", "rare_failure"),
)
LABEL_COLUMNS = tuple(name for name, _ in LABELS)
