"""Streaming jobs over stored tables, run until caught up.

Each job streams a stored table (all of it arrives in the first
micro-batch), runs with the ``availableNow`` trigger until the input is
processed, and returns what its sink holds. Sinks and checkpoints are
created in a new folder under the session's shared work folder for every
run. In production the same ``start_*`` functions run with a processing-time
trigger over a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import episodes, lateness, rollups
from wattline.operators.rollups import RollupSpec
from wattline.plans.model_jobs import ensure_spike_model
from wattline.schema import READING_SCHEMA
from wattline.session import run_folder
from wattline.sources import messages, tables
from wattline.streaming import scoring, services
from wattline.streaming.refresh import PredictionRefresher, start_prediction_refresh
from wattline.streaming.repair import RepairedRollups
from wattline.streaming.runner import AVAILABLE_NOW, await_all, read_batch_keyed, start_file_sink


def _stream_rollup(spark: SparkSession, tables_dir: str, spec: RollupSpec) -> DataFrame:
    folder = run_folder(spark, f"stream_{spec.name}")
    q = services.start_rollup(tables.stream_readings(spark, tables_dir), spec, folder, AVAILABLE_NOW)
    await_all([q])
    return spark.read.parquet(f"{folder}/{spec.name}").select(*spec.columns)


def stream_meter_hourly_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.METER_HOURLY_POWER)


def stream_building_hourly_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.BUILDING_HOURLY_POWER)


def stream_meter_hourly_voltage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.METER_HOURLY_VOLTAGE)


def stream_minute_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.METER_MINUTE_TREND)


def stream_meter_anomaly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.METER_ANOMALY_WINDOWS)


def stream_meter_feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.METER_FEATURE_WINDOWS)


def stream_building_anomaly_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stream_rollup(spark, tables_dir, rollups.BUILDING_HOURLY_ANOMALY_PRESENCE)


def stream_meter_sliding_daily_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power over 24-hour windows, each appended once, 25 hours after its end."""
    folder = run_folder(spark, "stream_meter_sliding_daily_power")
    windows = rollups.meter_sliding_daily_power(tables.stream_readings(spark, tables_dir))
    await_all([start_file_sink(windows, f"{folder}/windows", f"{folder}/_checkpoints/windows", AVAILABLE_NOW)])
    return spark.read.schema(windows.schema).parquet(f"{folder}/windows")


def stream_checkpoint_resume(spark: SparkSession, tables_dir: str, restarts: int = 2) -> DataFrame:
    """Hourly power per meter, stopped and restarted from its checkpoint.

    After the first run catches up, the query is started again ``restarts``
    times from the same checkpoint; offsets and window state are restored,
    so the sink ends as after one uninterrupted run.
    """
    folder = run_folder(spark, "stream_checkpoint_resume")
    spec = rollups.METER_HOURLY_POWER
    for _ in range(restarts + 1):
        q = services.start_rollup(tables.stream_readings(spark, tables_dir), spec, folder, AVAILABLE_NOW)
        await_all([q])
    return spark.read.parquet(f"{folder}/{spec.name}").select(*spec.columns)


def stream_exactly_once_append(spark: SparkSession, tables_dir: str, restarts: int = 1) -> DataFrame:
    """Readings appended batch by batch under their batch ids, across restarts."""
    folder = run_folder(spark, "stream_exactly_once_append")
    for _ in range(restarts + 1):
        q = services.start_exactly_once_append(
            tables.stream_readings(spark, tables_dir), f"{folder}/readings", f"{folder}/_checkpoints/readings",
            AVAILABLE_NOW)
        await_all([q])
    return read_batch_keyed(spark, f"{folder}/readings", READING_SCHEMA)


def stream_live_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest value of every minute window of an update-mode preview."""
    folder = run_folder(spark, "stream_live_preview")
    q = services.start_live_preview(tables.stream_readings(spark, tables_dir), folder, "log", AVAILABLE_NOW)
    await_all([q])
    return services.latest_preview(spark, folder)


def meter_stream_ingest(spark: SparkSession, tables_dir: str, share_landing: bool = True) -> DataFrame:
    """The ingestion service over the message log: raw table plus seven rollups.

    Returns the landed raw table; the rollups are written beside it. When
    messages are parsed once (``share_landing``), the landing catches up
    first and the seven rollups then stream from the landed table.
    """
    folder = run_folder(spark, "meter_stream_ingest")
    service = services.IngestService(spark, folder, AVAILABLE_NOW, share_landing)
    source = tables.stream_table(spark, tables_dir, "meter_messages")
    if share_landing:
        await_all([service.start_landing(source)])
        await_all(service.start_rollups().values())
    else:
        await_all(service.start(source).values())
    return service.table("raw_data")


def stream_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings landed from the message log; rejects go to quarantine."""
    folder = run_folder(spark, "stream_validated_ingest")
    q = services.start_validated_ingest(tables.stream_table(spark, tables_dir, "meter_messages"), folder,
                                        AVAILABLE_NOW)
    await_all([q])
    return read_batch_keyed(spark, f"{folder}/raw_data", READING_SCHEMA)


def spike_incremental_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions for every finalized window of the readings stream."""
    path = model_path or ensure_spike_model(spark, tables_dir)
    folder = run_folder(spark, "spike_incremental_scoring")
    q = scoring.start_incremental_scoring(spark, tables.stream_readings(spark, tables_dir), path, folder,
                                          AVAILABLE_NOW)
    await_all([q])
    return scoring.scored_results(spark, folder)


def spike_prediction_refresh(spark: SparkSession, tables_dir: str, model_path: str | None = None, parts: int = 2) -> DataFrame:
    """Predictions for all readings, which arrive in ``parts`` in the order of the table, corrected after each arrival."""
    folder = run_folder(spark, "spike_prediction_refresh")
    refresher = PredictionRefresher(spark, model_path or ensure_spike_model(spark, tables_dir), folder)
    place = F.col("_metadata.row_index").alias("place")
    readings = tables.widen_readings(tables.read_table(spark, tables_dir, "readings"), place)
    rows = (readings.agg(F.max("place")).first()[0] or 0) + 1
    for i in range(parts):
        part = readings.filter((F.col("place") >= rows * i // parts) & (F.col("place") < rows * (i + 1) // parts))
        part.drop("place").write.mode("append").parquet(f"{folder}/arrived")
        arrived = spark.readStream.schema(READING_SCHEMA).parquet(f"{folder}/arrived")
        await_all([start_prediction_refresh(arrived, refresher, f"{folder}/_checkpoints/refresh", AVAILABLE_NOW)])
    return refresher.predictions()


def stream_anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alarm log of the readings stream: each episode of an anomaly, appended once it is over."""
    folder = run_folder(spark, "stream_anomaly_episodes")
    found = episodes.anomaly_episodes(tables.stream_readings(spark, tables_dir))
    await_all([start_file_sink(found, f"{folder}/episodes", f"{folder}/_checkpoints/episodes", AVAILABLE_NOW)])
    return spark.read.schema(found.schema).parquet(f"{folder}/episodes")


def rollup_late_repair(spark: SparkSession, tables_dir: str, parts: int = 2) -> DataFrame:
    """Streams the message log into the seven rollup tables in ``parts``, and repairs the tables after each.

    The log arrives in order of broker time, each part covering an equal share
    of it. Returns the repaired 5-minute feature windows.
    """
    folder = run_folder(spark, "rollup_late_repair")
    service, log = RepairedRollups(spark, f"{folder}/tables"), tables.read_messages(spark, tables_dir)
    first, last = log.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    bounds = [(first or 0) + ((last or 0) - (first or 0)) * i // parts for i in range(1, parts)]
    part = sum((F.when(F.unix_micros("timestamp") > b, 1).otherwise(0) for b in bounds), F.lit(0))
    for i in range(parts):
        log.filter(part == i).write.mode("append").parquet(f"{folder}/arrived")
        service.run(spark.readStream.schema(log.schema).parquet(f"{folder}/arrived"), AVAILABLE_NOW)
        service.repair()
    return service.table(rollups.METER_FEATURE_WINDOWS.name)


def _late_drops(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """What each service rollup drops of the message log, and how many; both are stored, so messages are parsed once."""
    folder = run_folder(spark, "late_drops")
    log = messages.parse_readings(tables.read_messages(spark, tables_dir), keep=("topic", "partition", "offset", "timestamp"))
    log.select("topic", "partition", "offset", "timestamp", "event_ts").write.parquet(f"{folder}/arrived")
    lateness.late_drops(spark.read.parquet(f"{folder}/arrived")).write.parquet(f"{folder}/drops")
    drops = spark.read.parquet(f"{folder}/drops")
    lateness.drop_counts(drops).write.parquet(f"{folder}/drop_counts")
    return drops, spark.read.parquet(f"{folder}/drop_counts")


def stream_late_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of the message log that a service rollup drops as late, were the log to arrive hour by hour.

    ``rollup_drops`` is the number of the rollup's drops. Rollups without any
    have no row here, but a zero in the table of counts written beside it.
    """
    drops, counts = _late_drops(spark, tables_dir)
    return drops.join(F.broadcast(counts), "rollup").select(*drops.columns, "rollup_drops")


def stream_finalized_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late data by rollup: its delay, how many readings it drops, and which.

    One row per rollup and dropped reading; a rollup that drops none has one
    row with a count of zero and no reading.
    """
    drops, counts = _late_drops(spark, tables_dir)
    return drops.join(F.broadcast(counts), "rollup", "right").select(
        "rollup", "delay", "rollup_drops", *[c for c in drops.columns if c != "rollup"])
