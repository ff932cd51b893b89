"""Landed text files: reading them as numbered lines, and writing text exports.

Landed files are comma-separated yearly files, plain or compressed (the codec
follows the file extension; bzip2 files are splittable). Lines are separated by
a newline only, so a trailing carriage return stays part of its line.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestats.schema import FLIGHT_FIELDS, MISSING_TOKEN


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else root
    return path.rstrip("/")


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Every line of every file under a folder, as `value`, headers included."""
    return (spark.read.option("lineSep", line_sep).option("recursiveFileLookup", "true")
            .text(path))


def lines_with_position(reader_df: DataFrame, root: str, with_row: bool = True) -> DataFrame:
    """Lines with their file (relative to `root`), split offset, landing time and,
    with `with_row`, a row id that grows by one per line within a split."""
    root_pattern = re.escape(_root_path(root)) + "/(.*)$"
    # Spark reports the path percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(path, root_pattern, 1)
    cols = [
        F.when(rel == F.lit(""), path).otherwise(rel).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    ]
    if with_row:
        cols.append(F.monotonically_increasing_id().alias("_row"))
    return reader_df.select(*cols, F.col("value"))


def number_lines(raw: DataFrame, some: DataFrame | None = None) -> DataFrame:
    """Give each line its 1-based number within its file.

    With `some`, rows taken from `raw` with the same position columns, only those
    are numbered and joined; the others are just counted.

    `raw` holds `file_name`, `_block` (byte offset of the split the line was read
    from), `_row` (a row id that grows by one per line within a split) and the
    line. A split is read whole by one task, so a line's place in its split is
    its row id minus the split's first row id. The lines before a split are the
    counts of the file's earlier splits: a table with one row per split, summed
    in order. Nothing per line leaves its task except through one join.
    """
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    some = raw if some is None else some
    numbered = some.join(offsets, ["file_name", "_block"])
    rest = [c for c in some.columns if c not in ("file_name", "_block", "_row", "value")]
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).alias("line_no"),
        *rest,
        "value",
    )


def read_landed_lines(spark: SparkSession, root: str, line_sep: str = "\n") -> DataFrame:
    """Landed files under `root` as `file_name, line_no, arrived_at, value`.

    `file_name` is the path relative to `root`; `arrived_at` is the file's
    modification time, when it landed.
    """
    raw = lines_with_position(read_lines(spark, root, line_sep), root)
    return number_lines(raw)


def format_typed_lines(df: DataFrame, columns=FLIGHT_FIELDS, missing: str = MISSING_TOKEN,
                       sep: str = ",") -> DataFrame:
    """Render typed rows as delimited text: plain integers, text unchanged, null as `NA`."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_lines(df: DataFrame, path: str, single_file: bool = False,
                mode: str = "errorifexists", compression: str | None = None) -> str:
    """Write the `value` column as text, one part file per partition.

    `single_file` writes exactly one part file. It shuffles the rows into one
    partition instead of coalescing, so everything before the write keeps its
    parallelism and only the final write is a single task.
    """
    out = df.select("value")
    if single_file:
        out = out.repartition(1)
    writer = out.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path
