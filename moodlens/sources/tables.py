"""Reading the stored tables of a capture warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEETS = "tweets_raw"
CAPTURE_FILES = "capture_files"
LEXICON_LINES = "lexicon_lines"
MODEL_LINES = "model_lines"
MODEL_RUNS = "model_runs"
REGION_SLOTS = "region_slots"
MARKET_SHARES = "market_shares"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, read lazily; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TWEETS)
