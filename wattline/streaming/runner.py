"""Starting, waiting for and stopping streaming queries.

Every query gets its own checkpoint folder, so offsets and open-window state
survive a stop or a lost driver. Sinks are either Spark's exactly-once file
sink, or a ``foreachBatch`` writer that writes each micro-batch under its
batch id, so that a replayed batch replaces its own output instead of adding
to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def apply_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments of ``DataStreamWriter.trigger``; None keeps Spark's default."""
    return writer.trigger(**trigger) if trigger else writer


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Appends the stream to a Parquet table with Spark's exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def batch_keyed_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``.

    The batch's folder is overwritten, so a replay of the same batch id
    replaces what an earlier attempt wrote.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def start_foreach_batch(df: DataFrame, fn, checkpoint: str, trigger: dict | None = None,
                        output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def await_all(queries: Iterable[StreamingQuery], poll_seconds: int = 1) -> None:
    """Waits until every query ends; when any fails, stops all and raises its error."""
    queries = list(queries)
    active = list(queries)
    try:
        while active:
            for q in list(active):
                if q.awaitTermination(poll_seconds):
                    active.remove(q)
    except Exception:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def read_batch_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a :func:`batch_keyed_writer` table holds, without the batch id."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def remove_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Removes what a running query wrote under ``batch_id``; only the writer of the batch may call this."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id={batch_id}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids written under ``path`` (a listing of folder names only)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)
