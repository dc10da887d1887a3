"""Streaming services: ingestion fan-out, validated landing, exact appends, previews.

Sources are streaming DataFrames: ``spark.readStream.format("kafka")`` on a
cluster (see :func:`message_stream`), or a folder of Parquet files with the
same message envelope for offline runs and tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import rollups
from wattline.operators.rollups import RollupSpec
from wattline.schema import MESSAGE_SCHEMA, READING_SCHEMA, READINGS_TOPIC
from wattline.sources import messages
from wattline.streaming.runner import (
    await_all,
    batch_keyed_writer,
    start_file_sink,
    start_foreach_batch,
)


def message_stream(spark: SparkSession, bootstrap_servers: str, topic: str = READINGS_TOPIC,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The readings topic from its earliest offset, with the broker envelope.

    Needs Spark's Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])


def message_batch(spark: SparkSession, bootstrap_servers: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """The whole topic as a bounded table (earliest to latest offsets)."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load().select(*[f.name for f in MESSAGE_SCHEMA.fields]))


def start_rollup(readings_stream: DataFrame, spec: RollupSpec, out_root: str, trigger: dict | None = None,
                 delay: str | None = None) -> StreamingQuery:
    """Appends each finalized window of ``spec`` once to ``out_root/<name>``."""
    return start_file_sink(
        rollups.rollup(readings_stream, spec, delay), f"{out_root}/{spec.name}",
        f"{out_root}/_checkpoints/{spec.name}", trigger, name=None)


@dataclass
class IngestService:
    """Lands parsed raw readings and keeps the seven rollup tables current.

    With ``share_landing`` (the default) messages are parsed once: the raw
    table is landed with the exactly-once file sink, and the rollups stream
    from the landed table. Otherwise each rollup reads and parses the source
    itself, as eight independent queries. ``spread_partitions`` spreads each
    micro-batch over that many tasks before parsing, for file sources with
    few large files; a Kafka source is already split by topic partition.
    """

    spark: SparkSession
    out_root: str
    trigger: dict | None = None
    share_landing: bool = True
    specs: tuple[RollupSpec, ...] = rollups.SERVICE_ROLLUPS
    spread_partitions: int | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    @property
    def raw_path(self) -> str:
        return f"{self.out_root}/raw_data"

    def start_landing(self, message_stream_df: DataFrame) -> StreamingQuery:
        source = message_stream_df
        if self.spread_partitions:
            # A file source with few large files yields few partitions per batch.
            source = source.repartition(self.spread_partitions)
        raw = messages.parse_readings(source)
        q = start_file_sink(raw, self.raw_path, f"{self.out_root}/_checkpoints/raw_data", self.trigger)
        self.queries["raw_data"] = q
        return q

    def landed_stream(self) -> DataFrame:
        return self.spark.readStream.schema(READING_SCHEMA).parquet(self.raw_path)

    def start_rollups(self, source: DataFrame | None = None) -> dict[str, StreamingQuery]:
        readings = source if source is not None else self.landed_stream()
        for spec in self.specs:
            self.queries[spec.name] = start_rollup(readings, spec, self.out_root, self.trigger)
        return self.queries

    def start(self, message_stream_df: DataFrame) -> dict[str, StreamingQuery]:
        self.start_landing(message_stream_df)
        if self.share_landing:
            return self.start_rollups()
        return self.start_rollups(messages.parse_readings(message_stream_df))

    def wait(self) -> None:
        """Waits as long as the queries run; when one fails, stops the others and raises its error."""
        await_all(self.queries.values())

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path if name == "raw_data" else f"{self.out_root}/{name}")


VALIDATED_SCHEMA = READING_SCHEMA
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "reason", "key", "value")


def _without_valid_payloads(judged: DataFrame) -> DataFrame:
    """``judged`` with the message's own columns for rejected messages only: of valid ones just the reading is stored."""
    own = [c for c in QUARANTINE_COLUMNS if c != "reason"]
    return judged.withColumns({c: F.when(~F.col("is_valid"), F.col(c)) for c in own})


def validated_landing_writer(landed_path: str, quarantine_path: str):
    """A ``foreachBatch`` function that judges each message once and writes
    valid readings and rejected messages under the batch id, so a replayed
    batch replaces its own output in both tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = _without_valid_payloads(messages.validate_messages(batch)).persist()
        try:
            messages.valid_readings(judged).write.mode("overwrite").parquet(f"{landed_path}/batch_id={batch_id}")
            messages.quarantined_messages(judged).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")
        finally:
            judged.unpersist()
    return write


def start_validated_ingest(message_stream_df: DataFrame, out_root: str, trigger: dict | None = None,
                           spread_partitions: int | None = None) -> StreamingQuery:
    source = message_stream_df.repartition(spread_partitions) if spread_partitions else message_stream_df
    fn = validated_landing_writer(f"{out_root}/raw_data", f"{out_root}/quarantine")
    return start_foreach_batch(source, fn, f"{out_root}/_checkpoints/validated", trigger)


def start_exactly_once_append(readings_stream: DataFrame, table_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Appends readings so that replays and restarts neither lose nor repeat rows."""
    return start_foreach_batch(readings_stream, batch_keyed_writer(table_path), checkpoint, trigger)


def start_live_preview(readings_stream: DataFrame, out_root: str | None = None, sink: str = "log",
                       trigger: dict | None = None, name: str = "minute_trend_preview") -> StreamingQuery:
    """Still-open minute windows per meter, re-emitted whenever they change.

    Runs without a watermark in update mode, so no reading is dropped as
    late and state grows with the data: a preview, not a service. ``sink``
    is ``'console'``, ``'memory'`` (a table named ``name``) or ``'log'``,
    which writes every update under its batch id to ``out_root`` so the
    latest value of each window can be read back.
    """
    trend = rollups.rollup(readings_stream, rollups.METER_MINUTE_TREND, watermark=False)
    if sink in ("console", "memory"):
        writer = trend.writeStream.outputMode("update").format(sink)
        if sink == "memory":
            writer = writer.queryName(name)
        if out_root:
            writer = writer.option("checkpointLocation", f"{out_root}/_checkpoints/preview")
        return (writer.trigger(**trigger) if trigger else writer).start()
    return start_foreach_batch(trend, batch_keyed_writer(f"{out_root}/preview"),
                               f"{out_root}/_checkpoints/preview", trigger, output_mode="update")


def latest_preview(spark: SparkSession, out_root: str) -> DataFrame:
    """For each (meter_id, window_start), the row written by the latest batch."""
    log = spark.read.parquet(f"{out_root}/preview")
    w = Window.partitionBy("meter_id", "window_start").orderBy(F.desc("batch_id"))
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        *rollups.METER_MINUTE_TREND.columns)
