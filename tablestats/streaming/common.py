"""Building blocks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tablestats.sources.text import lines_with_position

BATCH_COLUMN = "batch"
# Files are never skipped for being old: a year's late file may land years later.
MAX_FILE_AGE = "36500d"
# Every micro-batch has costs of its own, so their number follows the size of what landed, not the number of files.
BATCH_BYTES = 4 << 30
# State in RocksDB, whose memory is bounded for all partitions of an executor together.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting a store's keys would cost one more look-up for each row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamFolders:
    """Folders of one streaming job: its checkpoint and its output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamFolders":
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/output")


def file_reader(spark: SparkSession, files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader of landing files, whose micro-batches take so many files, or else files of `BATCH_BYTES` in all."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def landed_line_stream(spark: SparkSession, landing: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing under `landing`, oldest file first.

    Columns: `file_name` (relative to `landing`), `_block` (the split offset),
    `arrived_at` (file modification time) and `value`. A file is always read
    whole within one micro-batch.
    """
    reader = file_reader(spark, files_per_trigger).format("text").option("lineSep", "\n")
    return lines_with_position(reader.load(landing), landing, with_row=False)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A `foreachBatch` function writing each batch (optionally transformed) under its id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)

    return run


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state on the executors' disks, not in their heaps.

    This is for state that grows with the rows. A stream that resumes keeps
    the kind of state that its checkpoint was begun with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed so far, then stop; progress stays in `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything the batches wrote, with the `batch` id column."""
    return spark.read.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """For each key, the values written by the latest batch that updated it.

    Update-mode batches hold only the keys they changed; the newest row of a
    key is its current value. `max_by` is an algebraic aggregate, combined
    map-side.
    """
    df = read_batches(spark, path)
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
