"""Streaming jobs over landed text files: loading, per-origin counts, route medians and refits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestats.functions.design import design_columns, screen_condition
from tablestats.functions.keys import route_key_from_text
from tablestats.functions.lines import field_at
from tablestats.operators import clean, regression
from tablestats.schema import FLIGHT_FIELDS, position
from tablestats.streaming.common import (
    BATCH_COLUMN,
    StreamFolders,
    landed_line_stream,
    latest_per_key,
    read_batches,
    run_available,
    state_on_disk,
    write_batch,
)


def _data_lines(stream: DataFrame) -> DataFrame:
    return clean.data_lines(stream)


def _text_or_null(parts, name):
    f = field_at(F.col(parts), position(name))
    return F.when(f == F.lit("NA"), F.lit(None).cast("string")).otherwise(f)


def ingest_stream(spark: SparkSession, landing: str, out_dir: str,
                  files_per_trigger: int | None = None) -> None:
    """Load newly landed files into `<out_dir>/output/flights` and `/quarantine`.

    Each micro-batch types the well-formed data lines and quarantines the
    malformed ones (with file name and line number), writing
    both under its batch id. Progress is in `<out_dir>/checkpoint`, so a rerun
    loads only files it has not committed, and a replayed batch overwrites
    its own output: no file is lost or loaded twice.
    """
    folders = StreamFolders.under(out_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_row", F.monotonically_increasing_id()).persist()
        try:
            write_batch(clean.parse_lines(lines), f"{folders.output}/flights", batch_id)
            write_batch(clean.quarantine_lines(lines), f"{folders.output}/quarantine", batch_id)
        finally:
            lines.unpersist()

    stream = landed_line_stream(spark, landing, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(load), folders.checkpoint)


def ingested_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed flight table loaded so far by `ingest_stream`."""
    return read_batches(spark, f"{StreamFolders.under(out_dir).output}/flights").select(*FLIGHT_FIELDS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines `ingest_stream` set aside, with file name, line number and reason."""
    return read_batches(spark, f"{StreamFolders.under(out_dir).output}/quarantine").drop(BATCH_COLUMN)


def origin_counts_stream(spark: SparkSession, landing: str, out_dir: str,
                         files_per_trigger: int | None = None) -> None:
    """Keep flights per origin text up to date: a stateful count, emitted as updates."""
    folders = StreamFolders.under(out_dir)
    data = _data_lines(landed_line_stream(spark, landing, files_per_trigger))
    counts = data.groupBy(_text_or_null("_parts", "Origin").alias("Origin")).agg(
        F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, folders.output, i))
    run_available(writer, folders.checkpoint)


def current_origin_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-origin counts as of the last committed batch."""
    return latest_per_key(spark, StreamFolders.under(out_dir).output, ["Origin"], ["n"])


def route_histogram_stream(spark: SparkSession, landing: str, out_dir: str,
                           files_per_trigger: int | None = None) -> None:
    """Keep, per route label and delay kind, the count of every delay value.

    The state is one counter per distinct (route, kind, value), so exact
    medians can be read at any time without keeping rows. A missing value is
    counted too, so routes with no delay still appear. The counters are kept
    on disk: with many thin routes there is nearly one for each delay.
    """
    folders = StreamFolders.under(out_dir)
    data = _data_lines(landed_line_stream(spark, landing, files_per_trigger))
    parts = F.col("_parts")
    values = data.select(
        route_key_from_text(parts).alias("route_key"),
        F.explode(F.array(
            F.struct(F.lit("arr").alias("kind"), _int_field("ArrDelay").alias("value")),
            F.struct(F.lit("dep").alias("kind"), _int_field("DepDelay").alias("value")),
        )).alias("_m"))
    hist = values.groupBy("route_key", F.col("_m.kind").alias("kind"),
                          F.col("_m.value").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    writer = hist.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, folders.output, i))
    with state_on_disk(spark):
        run_available(writer, folders.checkpoint)


def _int_field(name):
    f = field_at(F.col("_parts"), position(name))
    return F.when(f == F.lit("NA"), F.lit(None).cast("int")).otherwise(f.try_cast("int"))


def current_route_medians(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exact median arrival and departure delay per route label from the value counts."""
    hist = latest_per_key(spark, StreamFolders.under(out_dir).output,
                          ["route_key", "kind", "value"], ["n"])
    return hist.groupBy("route_key").agg(_weighted_median("arr").alias("median_arr"),
                                         _weighted_median("dep").alias("median_dep"))


def _weighted_median(kind: str):
    """Exact median of one kind's values, each counted its number of times."""
    present = (F.col("kind") == F.lit(kind)) & F.col("value").isNotNull()
    return F.percentile(F.when(present, F.col("value")), F.lit(0.5),
                        F.when(present, F.col("n")).otherwise(F.lit(1)))


def ols_refit_stream(spark: SparkSession, landing: str, out_dir: str,
                     files_per_trigger: int | None = None) -> None:
    """Keep the regression's sums up to date and refit after every landed file.

    A micro-batch may take many files. It writes the sums of each under its batch id,
    adds them up in the order of arrival, and writes the coefficients solved after
    each file (null while the design is still singular).
    """
    folders = StreamFolders.under(out_dir)
    file = ["arrived_at", "file_name"]

    def refit(batch: DataFrame, batch_id: int) -> None:
        typed = clean.parse_lines(batch, keep=file).where(screen_condition())
        sums = regression.gram_sums(typed.select(*file, *design_columns()), keys=file)
        names = [c for c in sums.columns if c not in file]
        # A file without usable rows is followed by a refit, too.
        files = batch.select(*file).distinct().withColumn("files", F.lit(1))
        write_batch(files.join(sums, file, "left").na.fill(0), f"{folders.output}/sums", batch_id)

        stored = read_batches(spark, f"{folders.output}/sums")
        totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["files", *names]]
        before = stored.where(F.col(BATCH_COLUMN) < batch_id).agg(*totals)
        here = stored.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        # One row for each file, after one for all earlier batches.
        so_far = Window.orderBy(F.col("arrived_at").asc_nulls_first(), "file_name").rowsBetween(Window.unboundedPreceding, 0)
        running = (before.unionByName(here, allowMissingColumns=True)
                   .select("file_name", *[F.sum(c).over(so_far).alias(c) for c in ["files", *names]]).where("file_name is not null"))
        write_batch(regression.ols_from_sums(running, ["files", "file_name"]), f"{folders.output}/fits", batch_id)

    stream = landed_line_stream(spark, landing, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(refit), folders.checkpoint)


def refits(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every refit so far: `batch, files, file_name, term, n, estimate`, where `files` had landed up to `file_name`."""
    return read_batches(spark, f"{StreamFolders.under(out_dir).output}/fits")


def current_fit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The coefficients of the latest refit."""
    fits = refits(spark, out_dir)
    last = fits.agg(F.max("files")).scalar()
    return fits.where(F.col("files") == last).select("term", "estimate")
