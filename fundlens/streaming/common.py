"""Stream sources and the batch-keyed table sink shared by the streaming jobs.

A maintained table is stored as the rows each micro-batch changed, under
``batch=<id>/attempt=<uuid>``. The current table is the row of the highest
batch per key. A micro-batch replayed after a failure carries the same input
and the same restored state, so a second attempt writes the same rows and the
current table neither loses nor double counts anything.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators.dedup import latest_by
from fundlens.sources.files import _fs_path, list_dirs, path_exists
from fundlens.sources.tables import SCHEMAS, table_path

#: Stream jobs snapshot their table after this many new batches, so reads stay short.
SNAPSHOT_BATCHES = 16

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def read_stream(spark: SparkSession, root: str, name: str, max_bytes: int = 64 << 30) -> DataFrame:
    """One extract as a stream of its files, oldest first, with the declared schema.

    A micro-batch takes files up to ``max_bytes``, so many small files share one.
    """
    path = table_path(root, name)
    fs, p = _fs_path(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def batch_log_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending the batch's changed rows to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table, f"batch={batch_id}", f"attempt=a{uuid.uuid4().hex}")
        batch.write.parquet(target)

    return write


def _batches(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, table) if d.startswith("batch="))


def _snapshot(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The newest complete snapshot of a batch-keyed table: (last batch it covers, folder)."""
    folder = table + ".snapshots"
    covered = sorted((int(d.split("=", 1)[1]) for d in list_dirs(spark, folder) if d.startswith("through=")),
                     reverse=True)
    for through in covered:
        base = os.path.join(folder, f"through={through}")
        for attempt in list_dirs(spark, base):
            if path_exists(spark, os.path.join(base, attempt, "_SUCCESS")):
                return through, os.path.join(base, attempt)
    return None


def current_rows(spark: SparkSession, table: str, key: str, schema: T.StructType) -> DataFrame:
    """The latest row per key of a batch-keyed table (empty when nothing was written).

    Starts from the newest snapshot, when there is one, and reads only the
    batches after it; the batch filter prunes older folders at planning time.
    """
    names = schema.fieldNames()
    snap = _snapshot(spark, table)
    parts = []
    if snap is not None:
        through, folder = snap
        parts.append(spark.read.schema(schema).parquet(folder).withColumn("batch", F.lit(through).cast("int")))
    if _batches(spark, table):
        log = spark.read.parquet(table)
        if snap is not None:
            log = log.filter(F.col("batch") > snap[0])
        parts.append(log.select(*names, F.col("batch").cast("int")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_by(rows, key, "batch", names).select(*names)


def compact(spark: SparkSession, table: str, key: str, schema: T.StructType, least_batches: int = 1) -> str | None:
    """Write the current rows as a snapshot through the last batch; returns its folder.

    Nothing is written while fewer than ``least_batches`` batches are newer than the last snapshot.

    Later reads start from the snapshot and skip the batches it covers. Run it
    while the stream is stopped or between triggers; nothing is deleted.
    """
    snap = _snapshot(spark, table)
    batches = [b for b in _batches(spark, table) if snap is None or b > snap[0]]
    if len(batches) < max(1, least_batches):
        return None
    through = batches[-1]
    out = os.path.join(table + ".snapshots", f"through={through}", f"attempt=a{uuid.uuid4().hex}")
    log = spark.read.parquet(table).filter(F.col("batch") <= through)
    parts = [log.select(*schema.fieldNames(), F.col("batch").cast("int"))]
    if snap is not None:
        parts.append(spark.read.schema(schema).parquet(snap[1]).withColumn("batch", F.lit(snap[0]).cast("int")))
        parts[0] = parts[0].filter(F.col("batch") > snap[0])
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest_by(rows, key, "batch", schema.fieldNames()).select(*schema.fieldNames()).write.parquet(out)
    return out


def run_to_end(frame: DataFrame, table: str, checkpoint: str, mode: str = "update",
               write: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available now, in order, then stop.

    Each batch's rows go to ``write``, or are appended to ``table`` without it.

    New streams keep their state in RocksDB, outside the executors' heap; a
    started stream stays with the store named in its checkpoint. The store does
    not count its keys: for that it would look up each key once more on writing.
    """
    conf = frame.sparkSession.conf
    settings = {_STATE_STORE: _ROCKSDB, _COUNT_KEYS: "false"}
    before = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        query = (frame.writeStream.outputMode(mode).foreachBatch(write or batch_log_writer(table))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()


def append_to_end(frame: DataFrame, path: str, checkpoint: str) -> None:
    """Append rows to a Parquet folder with the exactly-once file sink, until caught up."""
    query = (frame.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "decimal(28,2)": T.DecimalType(28, 2), "decimal(18,2)": T.DecimalType(18, 2)}


def schema_of(fields: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in fields])


def money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(18,2)"))
