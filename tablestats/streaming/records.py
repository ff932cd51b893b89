"""Streaming jobs over appended typed flight rows: deduplication and running summaries.

Rows may arrive in any order and long after their flight date; none is dropped
for being late, so these jobs use no watermark. Their state is bounded by the
number of distinct keys (days x airports, flight dates x airports), not by rows,
except deduplication, which must remember one fingerprint per distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablestats.functions.keys import row_fingerprint
from tablestats.schema import ontime_schema
from tablestats.streaming.common import (
    StreamFolders,
    file_reader,
    latest_per_key,
    run_available,
    state_on_disk,
    write_batch,
)


def record_stream(spark: SparkSession, source: str, schema: StructType | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Typed flight rows appended as Parquet files under `source`."""
    return file_reader(spark, files_per_trigger).schema(schema or ontime_schema()).parquet(source)


def dedup_stream(spark: SparkSession, source: str, out_dir: str,
                 files_per_trigger: int | None = None) -> None:
    """Append each distinct row once to `<out_dir>/output` (Parquet, exactly once).

    The fingerprints of rows already passed are state kept in the checkpoint,
    so a repeat arriving after a restart is still dropped. They are kept on disk,
    since there is one for each distinct row.
    """
    folders = StreamFolders.under(out_dir)
    rows = record_stream(spark, source, files_per_trigger=files_per_trigger)
    cols = rows.columns
    keyed = rows.withColumn("_fingerprint", row_fingerprint(cols))
    distinct = keyed.dropDuplicates(["_fingerprint"]).select(*cols)
    writer = distinct.writeStream.format("parquet").option("path", folders.output).outputMode("append")
    with state_on_disk(spark):
        run_available(writer, folders.checkpoint)


def deduplicated_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct rows passed so far by `dedup_stream`."""
    return spark.read.parquet(StreamFolders.under(out_dir).output)


def daily_load_counts_stream(spark: SparkSession, source: str, out_dir: str,
                             files_per_trigger: int | None = None) -> None:
    """Keep flights per origin in whole UTC days of load time, as stateful updates."""
    folders = StreamFolders.under(out_dir)
    rows = record_stream(spark, source, files_per_trigger=files_per_trigger)
    counts = rows.groupBy(F.window("loaded_at", "1 day").alias("w"), "Origin").agg(
        F.count(F.lit(1)).alias("flights"))
    out = counts.select(F.col("w.start").alias("window_start"), "Origin", "flights")
    writer = out.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, folders.output, i))
    run_available(writer, folders.checkpoint)


def current_daily_load_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flights per load day and origin as of the last committed batch."""
    return latest_per_key(spark, StreamFolders.under(out_dir).output,
                          ["window_start", "Origin"], ["flights"])


def flight_day_delays_stream(spark: SparkSession, source: str, out_dir: str,
                             files_per_trigger: int | None = None) -> None:
    """Keep per flight date and origin the flights, delayed arrivals and their delay total."""
    folders = StreamFolders.under(out_dir)
    rows = record_stream(spark, source, files_per_trigger=files_per_trigger)
    agg = rows.groupBy("Year", "Month", "DayOfMonth", "Origin").agg(
        F.count(F.lit(1)).alias("flights"), F.count("ArrDelay").alias("arr_n"),
        F.sum("ArrDelay").alias("arr_total"))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, folders.output, i))
    run_available(writer, folders.checkpoint)


def current_flight_day_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per flight date and origin: flights, recorded arrival delays and their mean."""
    cur = latest_per_key(spark, StreamFolders.under(out_dir).output,
                         ["Year", "Month", "DayOfMonth", "Origin"], ["flights", "arr_n", "arr_total"])
    return cur.select("Year", "Month", "DayOfMonth", "Origin", "flights", "arr_n",
                      F.try_divide("arr_total", "arr_n").cast("double").alias("arr_mean"))
