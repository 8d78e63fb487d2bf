"""Writing results: key-and-count text lines and lineage-cutting tables.

Count outputs use the classic MapReduce text format: one line per key,
``key<TAB>count``, with composite keys joined by ``-`` (``Some Region-positive``).
A NULL key part is written as ``\\N``. Writing fails if the folder exists.
Keys holding tabs or line breaks cannot be told apart in this format; the jobs
therefore store every published count table as parquet too, which keeps them
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_KEY = "\\N"
KEY_JOIN = "-"
# Spark removes the shuffle files of a statement when it ends, not when the driver happens to collect garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_count_lines(counts: DataFrame, key_cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """One ``line`` per row: key parts joined by '-', a tab, then the count."""
    key = F.concat_ws(KEY_JOIN, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_KEY)) for c in key_cols])
    return counts.select(F.concat(key, F.lit("\t"), F.col(count_col).cast("string")).alias("line"))


def write_key_count_lines(counts: DataFrame, key_cols: Sequence[str], path: str,
                          count_col: str = "n") -> None:
    """Writes ``key<TAB>count`` lines to a new folder; fails if it exists."""
    (key_count_lines(counts, key_cols, count_col)
     .sortWithinPartitions("line")
     .write.mode("errorifexists").text(path))


def require_new(spark: SparkSession, path: str) -> None:
    """Fails if ``path`` exists, before a job spends time on results that it couldn't write there."""
    try:
        spark.read.text(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text folder as ``line`` rows."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Writes ``df`` as parquet under ``path`` and returns the stored table.

    Downstream actions then read the stored result instead of recomputing the
    whole plan, and a lost executor costs no recomputation of it. What the write
    shuffled is not needed any more and leaves the executors' disks at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.mode("errorifexists")
        (writer.option("compression", compression) if compression else writer).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)
