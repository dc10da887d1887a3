"""Model features over 5-minute windows: labels, calendar, lags and deltas.

All lags and leads run over one window specification (per meter, ordered by
window start), so they share one exchange and one sort. They step over rows,
not time, so they jump gaps. A meter's rows are bounded by its time span
(288 windows a day), which keeps each window partition small however large
the fleet grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.calendar import calendar_columns
from wattline.operators import rollups
from wattline.session import work_root
from wattline.schema import (
    CALENDAR_COLUMNS,
    DELTA_COLUMNS,
    FEATURE_MEASURES,
    LABEL_COLUMNS,
    LABELS,
    LAG_COLUMNS,
    MODEL_INPUTS,
)

def by_meter() -> Window:
    """Rows of one meter in window order: the one spec all lags and leads share."""
    return Window.partitionBy("meter_id").orderBy("window_start")

_MEASURE_OF = {("power", "avg"): "power_5m_avg", ("power", "std"): "power_5m_std",
               ("voltage", "avg"): "voltage_5m_avg", ("voltage", "std"): "voltage_5m_std"}


_LAG_SOURCES = tuple(dict.fromkeys(_MEASURE_OF.values()))
_LABEL_SOURCES = tuple(flag_name for _, flag_name in LABELS)
DEPTH = 3


def _collapse(windows: DataFrame) -> DataFrame:
    """Identical rows of one input partition folded into one row with ``_copies``.

    Grouping also by the input partition keeps every group within one input
    split, so even a row repeated across a large share of the table becomes
    many bounded groups; consecutive groups with equal values are handled
    like any other rows by the lag arithmetic.
    """
    tagged = windows.withColumn("_part", F.spark_partition_id())
    return tagged.groupBy(*windows.columns, "_part").agg(F.count(F.lit(1)).alias("_copies"))


def _neighbour_columns(labelled: bool) -> list[Column]:
    """Per distinct row: the previous three distinct rows' values and copies, and the next row's flags."""
    w = Window.partitionBy("meter_id").orderBy("window_start", "_tie", "_part")
    cols = []
    for j in range(1, DEPTH + 1):
        cols.append(F.lag("_copies", j).over(w).alias(f"_c{j}"))
        cols += [F.lag(c, j).over(w).alias(f"_p{j}_{c}") for c in _LAG_SOURCES]
    if labelled:
        cols += [F.lead(c, 1).over(w).alias(f"_n_{c}") for c in _LABEL_SOURCES]
    return cols


def _back(col: str, j: int, k: int | None) -> str:
    """SQL for ``col`` in the j-th row before copy ``k`` of a row (None: a copy past the third)."""
    if k is None or j < k:
        return f"`{col}`"
    r = j - k + 1
    return (f"CASE WHEN {r} <= _c1 THEN `_p1_{col}` WHEN {r} <= _c1 + _c2 THEN `_p2_{col}` "
            f"ELSE `_p3_{col}` END")


# Kinds of copies of one folded row: copies 1 to 3 each see a different
# mix of twins and earlier rows; LAST is the last copy when there are more
# than three; MIDDLE stands for every copy between the third and the last,
# which all have their twins as lags and as next row.
LAST, MIDDLE = DEPTH + 1, DEPTH + 2


def _kind_value(per_copy, past_third: str) -> str:
    """SQL choosing ``per_copy(k)`` for copies 1 to 3 and ``past_third`` for the later kinds."""
    branches = " ".join(f"WHEN {k} THEN {per_copy(k)}" for k in range(1, DEPTH + 1))
    return f"CASE _kind {branches} ELSE {past_third} END"


def with_model_columns(windows: DataFrame, labelled: bool) -> DataFrame:
    """Adds (labels,) calendar, lag and delta columns; one output row per input row.

    Rows of one meter are ordered by window start; lags step over rows, so
    they jump gaps, and a repeated row's previous row is its twin. Identical
    rows are first folded, per input partition, into one row with a copy
    count (a partial aggregation), so the window over each meter sees at
    most one row per distinct window and input split, however many copies a
    row has. Copies are then unfolded in place: copies 1 to 3 and the last
    copy get their own lags and labels, the copies in between are identical.
    """
    base = list(windows.columns)
    collapsed = _collapse(windows).withColumn("_tie", F.xxhash64(*[F.col(c) for c in base]))
    neighbours = collapsed.select("*", *_neighbour_columns(labelled))
    kinds = F.expr(f"filter(sequence(1, {MIDDLE}), k -> CASE WHEN k <= {DEPTH} THEN k <= _copies "
                   f"WHEN k = {LAST} THEN _copies >= {LAST} ELSE _copies >= {MIDDLE} END)")
    unfolded = neighbours.select("*", F.explode(kinds).alias("_kind"))
    values = [F.col(c) for c in base]
    for name in LAG_COLUMNS:
        j = int(name[3])
        source = _MEASURE_OF[(name.split("_")[1], name.split("_")[2])]
        values.append(F.expr(_kind_value(lambda k: _back(source, j, k), f"`{source}`")).alias(name))
    for name, source in (("delta_power", "power_5m_avg"), ("delta_voltage", "voltage_5m_avg")):
        prev = _kind_value(lambda k: _back(source, 1, k), f"`{source}`")
        values.append(F.expr(f"`{source}` - ({prev})").alias(name))
    if labelled:
        for label, flag_name in LABELS:
            per_copy = (lambda k, f=flag_name: f"CASE WHEN {k} < _copies THEN `{f}` ELSE `_n_{f}` END")
            past = f"CASE WHEN _kind = {LAST} THEN `_n_{flag_name}` ELSE `{flag_name}` END"
            values.append(F.expr(f"CAST({_kind_value(per_copy, past)} AS INT)").alias(label))
    copies = F.expr(f"CASE WHEN _kind = {MIDDLE} THEN _copies - {DEPTH + 1} ELSE CAST(1 AS BIGINT) END")
    rows = unfolded.select(*values, F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("_i")).drop("_i")
    return rows.select("*", *calendar_columns(F.col("window_start")))


def next_window_labels(windows: DataFrame) -> DataFrame:
    """Each window with the next row's flags as 0/1; NULL for a meter's last row (unknown future)."""
    return with_model_columns(windows, labelled=True).select("meter_id", "window_start", *LABEL_COLUMNS)


def calendar_features(windows: DataFrame) -> DataFrame:
    """hour, day of week (Sunday = 1), month and year of window_start in UTC."""
    return windows.select("meter_id", "window_start", *calendar_columns(F.col("window_start")))


def lag_features(windows: DataFrame) -> DataFrame:
    return with_model_columns(windows, labelled=False).select("meter_id", "window_start", *LAG_COLUMNS)


def delta_features(windows: DataFrame) -> DataFrame:
    """Change of mean power and voltage from the meter's previous row."""
    return with_model_columns(windows, labelled=False).select("meter_id", "window_start", *DELTA_COLUMNS)


def _no_null_or_nan(df: DataFrame, columns) -> Column:
    ok = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        ok = ok & cond
    return ok


def complete_rows(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no NULL and no NaN in ``columns`` (default: every column)."""
    return df.filter(_no_null_or_nan(df, columns or df.columns))


def complete_feature_rows(windows: DataFrame) -> DataFrame:
    """Stored windows without NULL or NaN in any column, including unused ones."""
    return complete_rows(windows)


def training_features(windows: DataFrame) -> DataFrame:
    """Labelled training rows from stored feature windows.

    Labels are attached before any row is dropped; then every row with a
    NULL or NaN in the window, label, calendar, lag or delta columns goes.
    So a meter's first three rows and last row go, and so do the three rows
    after a window with a NULL deviation.
    """
    full = with_model_columns(windows, labelled=True)
    checked = [*windows.columns, *LABEL_COLUMNS, *CALENDAR_COLUMNS, *LAG_COLUMNS, *DELTA_COLUMNS]
    return complete_rows(full, checked).select("meter_id", "window_start", *MODEL_INPUTS, *LABEL_COLUMNS)


def with_plain_lags(windows: DataFrame) -> DataFrame:
    """Calendar, lag and delta columns of windows that hold each meter and start once."""
    lags = [F.lag(_MEASURE_OF[(c.split("_")[1], c.split("_")[2])], int(c[3])).over(by_meter()).alias(c)
            for c in LAG_COLUMNS]
    deltas = [(F.col(source) - F.lag(source, 1).over(by_meter())).alias(name)
              for name, source in (("delta_power", "power_5m_avg"), ("delta_voltage", "voltage_5m_avg"))]
    return windows.select("*", *lags, *deltas, *calendar_columns(F.col("window_start")))


def scorable(windows: DataFrame) -> Column:
    """Whether a row of ``windows`` with lags has no NULL or NaN among its own columns, calendar, lags and deltas."""
    measures = [*LAG_COLUMNS, *DELTA_COLUMNS]
    derived = [F.col(c).isNotNull() & ~F.isnan(c) for c in measures] + [F.col(c).isNotNull() for c in CALENDAR_COLUMNS]
    return reduce(Column.__and__, derived, _no_null_or_nan(windows, windows.columns))


def scoring_rows(windows: DataFrame, carry: tuple[str, ...] = (), unique: bool = False) -> DataFrame:
    """Unlabelled model inputs over feature windows (stored or computed).

    ``carry`` names extra columns of ``windows`` to keep in the output.
    ``unique`` says that no meter has two rows with one start, as in the
    output of a rollup; copies then needn't be folded, which saves a shuffle.
    """
    full = with_plain_lags(windows) if unique else with_model_columns(windows, labelled=False)
    checked = [*windows.columns, *CALENDAR_COLUMNS, *LAG_COLUMNS, *DELTA_COLUMNS]
    return complete_rows(full, checked).select("meter_id", "window_start", *MODEL_INPUTS, *carry)


def scoring_features(readings: DataFrame) -> DataFrame:
    """Model inputs from raw readings: 5-minute windows, calendar, lags, deltas."""
    return scoring_rows(rollups.rollup(readings, rollups.SCORING_WINDOWS), unique=True)


def training_projection(training: DataFrame) -> DataFrame:
    """The 16 inputs in order and the integer spike label, nothing else."""
    return training.select(*MODEL_INPUTS, F.col("label_spike").cast("int").alias("label_spike"))


def meter_feature_history(windows: DataFrame, depth: int = 3) -> DataFrame:
    """Each meter's ``depth`` latest windows, complete or not, latest first.

    This is the state incremental scoring keeps to compute lags of new
    windows. Spark plans the rank filter as a per-partition group limit
    before the sort, so at most ``depth`` rows per meter and task move.
    """
    latest = Window.partitionBy("meter_id").orderBy(F.desc("window_start"))
    ranked = windows.select("meter_id", "window_start", *FEATURE_MEASURES,
                            F.row_number().over(latest).alias("recency"))
    return ranked.filter(F.col("recency") <= depth).select(
        "meter_id", "recency", "window_start", *FEATURE_MEASURES)


def meter_reporting_gaps(windows: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Per meter, each run of missing windows between two stored windows.

    One row per pair of consecutive stored windows of a meter that are more
    than one window apart: gap_start (end of the window before the outage),
    gap_end (start of the next stored window) and missing_windows, the
    number of whole windows in between. Repeated windows are no gap.
    """
    prev_start = F.lag("window_start", 1).over(by_meter())
    step = F.unix_micros("window_start") - F.unix_micros(prev_start)
    width_us = width_minutes * 60_000_000
    distinct = windows.select("meter_id", "window_start").distinct()
    gaps = distinct.select("meter_id", "window_start", prev_start.alias("_prev"), step.alias("_step"))
    return gaps.filter(F.col("_step") > width_us).select(
        "meter_id",
        (F.col("_prev") + F.expr(f"INTERVAL {width_minutes} MINUTES")).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        (F.col("_step") / F.lit(width_us) - 1).cast("bigint").alias("missing_windows"),
    )


def feature_vectors(training: DataFrame) -> DataFrame:
    """The 16 inputs of each row packed, in order, into an array of doubles.

    Uses Spark ML's VectorAssembler with ``handleInvalid='error'``, so an
    incomplete row is an error, not a silent drop.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembler = VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="_features", handleInvalid="error")
    packed = assembler.transform(training)
    return packed.select("meter_id", "window_start", F.col("label_spike").cast("int").alias("label_spike"),
                         vector_to_array(F.col("_features"), "float64").alias("features"))


def train_test_split(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each row on one side at random: ``rand(seed) < test_fraction`` is test.

    The draw is per row, independent of its values, and repeatable for the
    same input read the same way.
    """
    side = F.when(F.rand(seed) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))
    return training.withColumn("split", side)


def key_hash_side(seed: int, test_fraction: float) -> Column:
    """Test when the key's seeded 64-bit hash falls in the lowest fraction."""
    h = F.xxhash64(F.lit(seed), F.col("meter_id"), F.col("window_start"))
    unit = F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)
    return F.when(unit < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def train_test_split_key_hash(training: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Side chosen by a hash of (meter_id, window_start) and the seed only."""
    return training.withColumn("split", key_hash_side(seed, test_fraction))


def chronological_cutoff(training: DataFrame, test_fraction: float = 0.2):
    """Smallest window_start ``c`` with at most ``f * n`` rows at or after it.

    Returns a one-row frame with ``cutoff`` in epoch microseconds (NULL if no
    value qualifies);
    the suffix counts come from a distributed cumulative sum over the
    distinct window starts.
    """
    from wattline.functions.prefix import cumulative_desc

    per_start = training.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "_key", F.unix_micros("window_start").cast("double"))
    cum = cumulative_desc(per_start, "_key", ["rows"])
    return cum.filter(F.col("cum_rows") <= F.col("total_rows") * F.lit(test_fraction)).agg(
        F.min(F.unix_micros("window_start")).alias("cutoff"))


def train_test_split_chronological(training: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """The latest windows, about ``test_fraction`` of rows, are the test side.

    The training rows are written once to the checkpoint directory, since
    both the cutoff and the split read them.
    """
    work_root(training.sparkSession)
    training = training.checkpoint(eager=True)
    cutoff = chronological_cutoff(training, test_fraction).first()["cutoff"]
    if cutoff is None:
        return training.withColumn("split", F.lit("train"))
    side = F.when(F.unix_micros("window_start") >= F.lit(cutoff), F.lit("test")).otherwise(F.lit("train"))
    return training.withColumn("split", side)


# Reference SQL (DuckDB, over ``feature_windows``; scoring over ``readings``).
_MEASURES_SQL = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in FEATURE_MEASURES)
_WIDE_WINDOWS_SQL = (f"SELECT window_start, window_end, meter_id, {_MEASURES_SQL}, window_status, rare_failure, "
                     "spike_anomaly, low_consumption, voltage_anomaly FROM feature_windows")
_CALENDAR_SQL = ("CAST(CAST(floor(epoch(window_start) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour, "
                 "CAST((CAST(floor(epoch(window_start) / 86400) AS BIGINT) + 4) % 7 + 1 AS INTEGER) AS day, "
                 "CAST(month(timezone('UTC', window_start)) AS INTEGER) AS month, "
                 "CAST(year(timezone('UTC', window_start)) AS INTEGER) AS year")
_LAGS_SQL = ", ".join(
    f"lag({_MEASURE_OF[(c.split('_')[1], c.split('_')[2])]}, {c[3]}) OVER w AS {c}" for c in LAG_COLUMNS)
_DELTAS_SQL = ("power_5m_avg - lag(power_5m_avg, 1) OVER w AS delta_power, "
               "voltage_5m_avg - lag(voltage_5m_avg, 1) OVER w AS delta_voltage")
_LABELS_SQL = ", ".join(f"CAST(lead({flag}, 1) OVER w AS INTEGER) AS {label}" for label, flag in LABELS)
_WINDOW_SQL = " WINDOW w AS (PARTITION BY meter_id ORDER BY window_start)"


def _complete_sql(columns, doubles) -> str:
    parts = [f"{c} IS NOT NULL" for c in columns] + [f"NOT isnan({c})" for c in doubles]
    return " AND ".join(parts)


_DOUBLES = (*FEATURE_MEASURES, *LAG_COLUMNS, *DELTA_COLUMNS)

CALENDAR_FEATURES_SQL = f"SELECT meter_id, window_start, {_CALENDAR_SQL} FROM feature_windows"
LAG_FEATURES_SQL = f"SELECT meter_id, window_start, {_LAGS_SQL} FROM ({_WIDE_WINDOWS_SQL}){_WINDOW_SQL}"
DELTA_FEATURES_SQL = f"SELECT meter_id, window_start, {_DELTAS_SQL} FROM ({_WIDE_WINDOWS_SQL}){_WINDOW_SQL}"
NEXT_WINDOW_LABELS_SQL = f"SELECT meter_id, window_start, {_LABELS_SQL} FROM feature_windows{_WINDOW_SQL}"
COMPLETE_FEATURE_ROWS_SQL = (
    f"SELECT * FROM ({_WIDE_WINDOWS_SQL}) WHERE " + _complete_sql(
        ["window_start", "window_end", "meter_id", *FEATURE_MEASURES, "window_status", "rare_failure",
         "spike_anomaly", "low_consumption", "voltage_anomaly"], FEATURE_MEASURES))
_ALL_WINDOW_COLUMNS = ("window_start", "window_end", "meter_id", *FEATURE_MEASURES, "window_status",
                       "rare_failure", "spike_anomaly", "low_consumption", "voltage_anomaly")
TRAINING_FEATURES_SQL = (
    f"WITH f AS (SELECT *, {_LABELS_SQL}, {_CALENDAR_SQL}, {_LAGS_SQL}, {_DELTAS_SQL} "
    f"FROM ({_WIDE_WINDOWS_SQL}){_WINDOW_SQL}) "
    f"SELECT meter_id, window_start, {', '.join(MODEL_INPUTS)}, {', '.join(LABEL_COLUMNS)} FROM f WHERE "
    + _complete_sql([*_ALL_WINDOW_COLUMNS, *LABEL_COLUMNS, *CALENDAR_COLUMNS, *LAG_COLUMNS, *DELTA_COLUMNS],
                    _DOUBLES))
SCORING_FEATURES_SQL = (
    "WITH r AS (SELECT meter_id, floor(epoch(event_ts) / 300) * 300 AS b, CAST(power_kw AS DOUBLE) AS p, "
    "CAST(voltage_v AS DOUBLE) AS v, status FROM readings WHERE event_ts IS NOT NULL), "
    "fw AS (SELECT meter_id, to_timestamp(b) AS window_start, to_timestamp(b + 300) AS window_end, "
    "avg(p) AS power_5m_avg, stddev_samp(p) AS power_5m_std, avg(v) AS voltage_5m_avg, "
    "stddev_samp(v) AS voltage_5m_std, bit_or(status) AS window_status FROM r GROUP BY meter_id, b), "
    f"f AS (SELECT *, {_CALENDAR_SQL}, {_LAGS_SQL}, {_DELTAS_SQL} FROM fw{_WINDOW_SQL}) "
    f"SELECT meter_id, window_start, {', '.join(MODEL_INPUTS)} FROM f WHERE "
    + _complete_sql(["meter_id", "window_start", "window_end", *FEATURE_MEASURES, "window_status",
                     *CALENDAR_COLUMNS, *LAG_COLUMNS, *DELTA_COLUMNS], _DOUBLES))
TRAINING_PROJECTION_SQL = (
    f"SELECT {', '.join(MODEL_INPUTS)}, label_spike FROM ({TRAINING_FEATURES_SQL})")
METER_FEATURE_HISTORY_SQL = (
    f"SELECT meter_id, recency, window_start, {', '.join(FEATURE_MEASURES)} FROM ("
    f"SELECT *, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY window_start DESC) AS INTEGER) AS recency "
    f"FROM ({_WIDE_WINDOWS_SQL})) WHERE recency <= 3")
METER_REPORTING_GAPS_SQL = (
    "SELECT meter_id, p + INTERVAL 5 MINUTES AS gap_start, window_start AS gap_end, "
    "CAST((epoch_us(window_start) - epoch_us(p)) // 300000000 - 1 AS BIGINT) AS missing_windows FROM ("
    "SELECT meter_id, window_start, lag(window_start) OVER (PARTITION BY meter_id ORDER BY window_start) AS p "
    "FROM feature_windows) WHERE epoch_us(window_start) - epoch_us(p) > 300000000")
