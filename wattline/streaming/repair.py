"""Rollup tables kept by streams and repaired where late readings left gaps.

Messages are parsed once into a landed table, from which a stream per rollup
appends each window when it closes. Readings that come too late for that are in
the landed table only. A repair compares, for each period of each table, the
readings that its windows hold with those landed, and works out just the periods
that differ, from all readings landed so far. The streams then go on from their
checkpoints into the same tables.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline.operators import rollups
from wattline.operators.lateness import seconds
from wattline.operators.rollups import RollupSpec
from wattline.schema import READING_SCHEMA
from wattline.sources import messages
from wattline.sources.period_tables import PeriodTable
from wattline.sources.sinks import period_column
from wattline.streaming.runner import await_all, start_file_sink, start_foreach_batch

#: How many readings a stored window holds; readers of the tables don't see it.
HELD = "reading_count"


def _counted(spec: RollupSpec) -> RollupSpec:
    """``spec`` with the number of readings in each window."""
    return replace(spec, measures=lambda: [*spec.measures(), F.count(F.lit(1)).alias(HELD)], measure_names=(*spec.measure_names, HELD))


@dataclass
class RepairedRollups:
    """The rollup tables of ``specs`` under ``root``, with their landed readings and checkpoints."""

    spark: SparkSession
    root: str
    specs: tuple[RollupSpec, ...] = rollups.SERVICE_ROLLUPS

    def _stored(self, spec: RollupSpec) -> PeriodTable:
        empty = rollups.rollup(self.spark.createDataFrame([], READING_SCHEMA), _counted(spec))
        return PeriodTable(self.spark, f"{self.root}/{spec.name}", empty.schema, spec.keys, spec.period)

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(f"{_ddl()}, event_day date").parquet(f"{self.root}/raw_data")

    def table(self, name: str) -> DataFrame:
        """The current rows of a rollup table."""
        spec = next(s for s in self.specs if s.name == name)
        return self._stored(spec).read().select(*spec.columns)

    def start_landing(self, message_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Lands parsed readings by the day of their event time."""
        readings = messages.parse_readings(message_stream).withColumn("event_day", period_column(F.col("event_ts"), "day"))
        return start_file_sink(readings, f"{self.root}/raw_data", f"{self.root}/_checkpoints/raw_data", trigger, partition_by=("event_day",))

    def start_rollups(self, trigger: dict | None = None) -> list[StreamingQuery]:
        """Streams landed readings into the tables; each window is appended when its rollup's delay has passed."""
        landed = self.spark.readStream.schema(f"{_ddl()}, event_day date").parquet(f"{self.root}/raw_data")
        return [start_foreach_batch(rollups.rollup(landed, _counted(spec)), self._stored(spec).append,
                                    f"{self.root}/_checkpoints/{spec.name}", trigger) for spec in self.specs]

    def run(self, message_stream: DataFrame, trigger: dict) -> None:
        """Takes up what has arrived: first lands it, then rolls it up."""
        await_all([self.start_landing(message_stream, trigger)])
        await_all(self.start_rollups(trigger))

    def repair(self) -> dict[str, list[str]]:
        """Brings every table up to date with all landed readings; the streams must be stopped.

        Returns the periods that were rewritten, by table. Tables that lack
        nothing are left alone, so a second repair changes nothing.
        """
        landed = self._landed()
        # One row per calendar day.
        days = landed.filter("event_ts is not null").groupBy(F.col("event_day").cast("string").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("event_ts")).alias("latest")).collect()
        return {spec.name: periods for spec in self.specs if (periods := self._repair(spec, landed, days))}

    def _repair(self, spec: RollupSpec, landed: DataFrame, days: list) -> list[str]:
        table, there = self._stored(spec), Counter()
        for day in days:
            there[day.day[:7] if spec.period == "month" else day.day] += day.n
        closed = max((d.latest for d in days), default=0) - seconds(spec.delay) * 1_000_000
        period = period_column(F.col("window_start"), spec.period).cast("string").alias("period")
        held = {r.period: r for r in table.read().groupBy(period).agg(F.sum(HELD).alias("n"), F.bool_or("_open").alias("open")).collect()}
        # Windows that were open at the last repair and have closed since are now due, whatever the stream does with them.
        moved = closed != table.state()["closed"]
        stale = sorted(p for p, n in there.items() if p not in held or held[p].n != n or (held[p].open and moved))
        if stale:
            wanted = [d.day for d in days if (d.day[:7] if spec.period == "month" else d.day) in stale]
            rows = landed.filter(F.col("event_day").cast("string").isin(wanted) if len(wanted) < len(days) else F.col("event_day").isNotNull())
            table.rewrite(rollups.rollup(rows, _counted(spec)), stale, closed)
        return stale


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING_SCHEMA.fields)
