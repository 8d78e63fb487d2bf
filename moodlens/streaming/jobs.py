"""Streaming jobs: counts, models and reports kept current as tweets arrive.

Captured tweets arrive as files in a watched folder (Spark's file source
remembers which files it has read in the checkpoint). Every job is a
Structured Streaming aggregation whose state lives in the checkpoint, so a
stopped job restarts where it left off: no row is counted twice and none is
missed. After each micro-batch the job commits the current result as a new
version of its output table (``moodlens.sources.versioned``).

Aggregating jobs use complete output mode: their state is bounded by the
number of result keys (labels, days, regions, lexicon words), not by the
number of tweets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlens.functions.text import emoticon_label, utc_date
from moodlens.operators import reports, scoring, training
from moodlens.sources.lexicon import Lexicon
from moodlens.sources.text_lines import number_lines, relative_name, split_offsets, visible
from moodlens.sources.versioned import VersionedTable

TWEET_SCHEMA = ("tweet_id BIGINT, user_id BIGINT, created_at TIMESTAMP, captured_at TIMESTAMP, "
                "lang STRING, region STRING, text STRING")
HOURS_AFTER_DAY_CLOSE = 24
# Files are read however much older they are than the newest one; Spark's default skips them after a week.
MAX_FILE_AGE = "36500d"
# Text files are small and come in large numbers, so their batches are bounded by size: each batch has a fixed cost.
BATCH_BYTES = 256 << 20


def tweet_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Captured tweets arriving as parquet files in ``folder``, oldest first."""
    return (spark.readStream.schema(TWEET_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(folder))


def capture_file_stream(spark: SparkSession, folder: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Lines of capture text files as they appear in ``folder``: file_name, _split, line.

    Each new file is read once, with the line rules of ``scan_text_lines``;
    hidden files are skipped. ``capture_lines`` numbers the lines per batch.
    """
    raw = (spark.readStream.option("recursiveFileLookup", "true")
           .option("maxBytesPerTrigger", bytes_per_batch)
           .option("maxFileAge", MAX_FILE_AGE)
           .text(folder))
    return (raw.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.col("value").alias("line"))
            .where(visible(F.col("file_name"))))


def _start(result: DataFrame, out: VersionedTable, checkpoint: str,
           finish: Callable[[DataFrame], DataFrame] | None = None,
           available_now: bool = True, mode: str = "complete") -> StreamingQuery:
    """Starts a query that commits ``finish(batch)`` to ``out`` after each batch."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        out.commit(finish(batch) if finish else batch, batch_id)

    writer = (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(commit))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sentiment_counts(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running tweets per sign-rule label: (label, n)."""
    counts = scoring.sign_labels(stream, lexicon).groupBy("label").agg(F.count("*").alias("n"))
    return _start(counts, out, checkpoint, available_now=available_now)


def daily_sentiment(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running tweets per UTC posting day and label; late rows update their own day."""
    labelled = reports.with_day(scoring.sign_labels(stream, lexicon))
    counts = labelled.groupBy("day", "label").agg(F.count("*").alias("n"))
    return _start(counts, out, checkpoint, available_now=available_now)


def day_close_micros(created_at: Column) -> Column:
    """Microseconds since the epoch of the UTC midnight that closes the row's day."""
    return (F.floor(F.unix_micros(created_at) / F.lit(86_400_000_000)) + 1) * F.lit(86_400_000_000)


def late_flag(created_at: Column, captured_at: Column, hours: int = HOURS_AFTER_DAY_CLOSE) -> Column:
    return F.unix_micros(captured_at) > day_close_micros(created_at) + F.lit(hours * 3_600_000_000)


def daily_sentiment_late_cutoff(stream: DataFrame, lexicon: Lexicon, out: VersionedTable,
                                late_out: VersionedTable, checkpoint: str,
                                hours: int = HOURS_AFTER_DAY_CLOSE,
                                available_now: bool = True) -> StreamingQuery:
    """Per (day, label) counts of rows captured in time; late rows counted per day aside.

    A row is late when it was captured more than ``hours`` after its UTC
    posting day closed. The rule looks at the row alone, so the result does
    not depend on how rows fall into micro-batches.
    """
    labelled = reports.with_day(scoring.sign_labels(stream, lexicon)).withColumn(
        "late", late_flag(F.col("created_at"), F.col("captured_at"), hours))
    counts = labelled.groupBy("day", "label", "late").agg(F.count("*").alias("n"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        out.commit(batch.where(~F.col("late")).select("day", "label", "n"), batch_id)
        late_out.commit(batch.where(F.col("late")).groupBy("day").agg(F.sum("n").cast("bigint").alias("n")),
                        batch_id)
        batch.unpersist()

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(commit))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def watermark_daily_sentiment(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str,
                              delay: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Final per (day, label) counts, emitted once the event-time watermark closes a day.

    The watermark trails the latest posting time seen by ``delay``; a UTC day
    is emitted once, in append mode, when the watermark passes its end, and
    its state is then dropped. Rows arriving for a closed day are ignored.
    """
    labelled = scoring.sign_labels(stream.withWatermark("created_at", delay), lexicon)
    counts = (labelled.groupBy(F.window("created_at", "1 day"), "label").agg(F.count("*").alias("n"))
              .select(utc_date(F.col("window.start")).alias("day"), "label", "n"))
    return _start(counts, out, checkpoint, available_now=available_now, mode="append")


def sentiment_by_region(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running tweets per author region (as stored) and label."""
    counts = scoring.sign_labels(stream, lexicon).groupBy("region", "label").agg(F.count("*").alias("n"))
    return _start(counts, out, checkpoint, available_now=available_now)


def learn_word_freq(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running word frequencies of the training hits: (word, freq)."""
    return _start(training.learn_word_freq(stream, lexicon), out, checkpoint, available_now=available_now)


def class_priors(stream: DataFrame, out: VersionedTable, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Running class counts and priors from the emoticon labels."""
    counts = stream.select(emoticon_label("text").alias("label")).groupBy("label").agg(F.count("*").alias("n"))
    return _start(counts, out, checkpoint, training.class_priors, available_now=available_now)


def top_keywords(stream: DataFrame, lexicon: Lexicon, out: VersionedTable, checkpoint: str, k: int = 10,
                 available_now: bool = True) -> StreamingQuery:
    """The keyword report over all arrived rows, re-ranked after each batch."""
    counts = reports.keyword_counts(stream, lexicon)

    def finish(batch: DataFrame) -> DataFrame:
        return reports.rank_top(batch, ["label"], k).select("label", "word", "n", "rank")
    return _start(counts, out, checkpoint, finish, available_now=available_now)


def capture_lines(stream_lines: DataFrame, out: VersionedTable, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Appends the numbered lines of each new capture file to ``out``.

    A file arrives whole in one micro-batch, so its lines are numbered within
    the batch from the split offsets of that batch's files.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_id", F.monotonically_increasing_id()).persist()
        out.commit(number_lines(lines, split_offsets(lines)), batch_id)
        lines.unpersist()

    writer = (stream_lines.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(commit))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
