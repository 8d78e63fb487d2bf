"""Folders of capture text files read as one row per line.

Files are read with Spark's splittable line reader, so a large file spreads
over many tasks. Where line numbers are asked for, the lines are stored once. Line numbers within a file are then exact without reading
any file whole: a small aggregation counts the lines of every (file, split),
a window over that small table gives each split the number of lines before
it, and a broadcast join (size-checked) adds that offset to each line's
position within its split.

Line rules: a leading byte-order mark is removed; ``\\n``, ``\\r\\n`` and a lone
``\\r`` end lines and are not part of them; a final line ending does not start
another line; an empty file has no lines; blank lines and trailing spaces stay.
Files whose path, relative to the folder, has any part starting with ``_`` or
``.`` (checksums, success markers, ``_temporary`` attempts) are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

# Split tables (one row per file split) up to this size are broadcast.
MAX_BROADCAST_SPLITS = 2_000_000

LINE_END = "\r\n|\r|\n"
FINAL_LINE_END = "(?:\r\n|\r|\n)\\z"
LEADING_BOM = "^\ufeff"


def _path_without_scheme(folder: str) -> str:
    path = folder
    if "://" in path:
        rest = path.split("://", 1)[1]
        path = "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return "/" + path.strip("/") + "/"


def relative_name(file_path: Column, folder: str) -> Column:
    """The part of a scanned file's path below ``folder``."""
    marker = _path_without_scheme(folder)
    # URL decoding turns a plus sign into a space; file paths hold it as it is.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(decoded, marker, -1) if marker != "/" else decoded


def visible(name: Column) -> Column:
    """False when any part of a relative path starts with '_' or '.'."""
    return ~F.exists(F.split(name, "/"), lambda p: p.startswith("_") | p.startswith("."))


def split_lines(body: Column) -> Column:
    """The lines of a whole file body as an array, by the line rules above."""
    text = F.regexp_replace(body, LEADING_BOM, "")
    trimmed = F.regexp_replace(text, FINAL_LINE_END, "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(trimmed, LINE_END, -1))


def lines_of_files(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """(file_name, line_no, line) from a table holding whole file bodies, by the same rules."""
    return (files
            .select(F.col(name_col).alias("file_name"),
                    F.posexplode(split_lines(F.col(body_col))).alias("_pos", "line"))
            .select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"))


def split_lines_of(raw: DataFrame, folder: str) -> DataFrame:
    """(file_name, _split, _id, line) of visible files from a line-reader DataFrame.

    ``_id`` increases by one from line to line within a split.
    """
    lines = raw.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.col("value").alias("line"))
    return lines.where(visible(F.col("file_name"))).withColumn("_id", F.monotonically_increasing_id())


def split_offsets(lines: DataFrame) -> DataFrame:
    """(file_name, _split, _first, _before): first id and lines before each split."""
    splits = lines.groupBy("file_name", "_split").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("file_name", "_split", "_first",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))


def number_lines(lines: DataFrame, offsets: DataFrame, broadcast_offsets: bool = True) -> DataFrame:
    """(file_name, line_no, line) from split lines and their split offsets."""
    side = F.broadcast(offsets) if broadcast_offsets else offsets
    numbered = lines.join(side, ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every visible file in a folder, without their numbers: file_name, line."""
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    return raw.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
                      F.col("value").alias("line")).where(visible(F.col("file_name")))


def scan_text_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One row per line of every visible file in a folder: file_name, line_no, line.

    File names are relative to ``root``, by default the folder itself.

    The folder is read once and its lines are stored with their split: how files
    are split depends on the executors at hand, so a second read could split them
    differently. ``read_text_lines`` is cheaper where line numbers aren't needed.
    """
    lines = materialize(split_lines_of(spark.read.option("recursiveFileLookup", "true").text(folder), root or folder),
                        new_folder(spark, "text-lines"))
    offsets = materialize(split_offsets(lines), new_folder(spark, "line-splits"))
    small = offsets.limit(MAX_BROADCAST_SPLITS + 1).count() <= MAX_BROADCAST_SPLITS
    return number_lines(lines, offsets, broadcast_offsets=small)
