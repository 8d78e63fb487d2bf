"""A stored table of tweets, one row per tweet and split by posting day.

Each merged batch adds one part, whose files lie in a folder per posting day. Nothing is rewritten:
a day's rows are the latest capture of each tweet among the parts of that day. If a later capture
gives a tweet another posting day, the merge leaves a marker in the day that the tweet left, so every
day can be read alone. A marker holds the tweet's id and the time of the capture that counts instead.

To find tweets that moved, a merge looks up its ids in the earlier parts. It reads only id, time and
day there, and only where ids lie between the batch's smallest and largest, which skips the files of
long past days since ids grow with time.

A part counts once its commit record is written. A merge that stops part-way leaves nothing that is
read, a batch with a record is skipped, and batches may come in any order and in any split.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlens.functions.text import utc_date
from moodlens.sources.versioned import read_records

COMMIT_SCHEMA = "batch string, part string, columns string"
GONE = "_gone"


class TweetStore:
    """The store in the folder ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # One short row per merged batch.
        records = read_records(spark, f"{self.root}/commits", COMMIT_SCHEMA)
        self._parts = {r.batch: r.part for r in records}
        self._schema = StructType.fromJson(json.loads(records[0].columns)) if records else None

    @property
    def batches(self) -> set[str]:
        """Names of the batches merged so far."""
        return set(self._parts)

    def _rows(self) -> DataFrame | None:
        """All stored rows and markers, with their posting day."""
        if not self._parts:
            return None
        return self._read([self._path(part, kind) for part in sorted(self._parts.values()) for kind in ("tweets", "moved")])

    def _path(self, part: str, kind: str) -> str:
        return f"{self.root}/parts/part={part}/kind={kind}"

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option("basePath", f"{self.root}/parts")
        return reader.parquet(*paths).select(*self._schema.names)

    def read(self, day: dt.date | None = None) -> DataFrame | None:
        """The tweets of one posting day, or of all days; None before the first batch."""
        rows = self._rows()
        if rows is None:
            return None
        if day is not None:
            rows = rows.where(F.col("day") == F.lit(day))
        others = [c for c in rows.columns if c not in ("tweet_id", "day")]
        latest = rows.groupBy("tweet_id", "day").agg(F.max_by(F.struct(*others), F.struct("captured_at", GONE)).alias("_row"))
        columns = [c for c in rows.columns if c not in ("day", GONE)]
        return latest.select("tweet_id", "day", "_row.*").where(~F.col(GONE)).select(*columns, "day")

    def merge(self, batch: str, tweets: DataFrame) -> bool:
        """Merges captured tweets (tweet_id, captured_at, created_at, ...); False if ``batch`` was merged before."""
        if batch in self._parts:
            return False
        part = uuid.uuid4().hex
        others = [c for c in tweets.columns if c != "tweet_id"]
        latest = tweets.groupBy("tweet_id").agg(F.max_by(F.struct(*others), "captured_at").alias("_row"))
        fresh = latest.select("tweet_id", "_row.*").select(*tweets.columns, F.lit(False).alias(GONE),
                                                           utc_date("created_at").alias("day"))
        self._schema = self._schema or fresh.schema
        self._write(fresh, self._path(part, "tweets"))
        self._write(self._moved(self._read([self._path(part, "tweets")])), self._path(part, "moved"))
        record = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(part).alias("part"),
                                            F.lit(self._schema.json()).alias("columns"))
        record.write.parquet(f"{self.root}/commits/{uuid.uuid4().hex}")
        self._parts[batch] = part
        return True

    def _write(self, rows: DataFrame, path: str) -> None:
        # Few files for each day: Spark splits a day with many tweets and joins days with few in a task.
        rows.hint("rebalance", "day").sortWithinPartitions("day", "tweet_id").write.partitionBy("day").parquet(path)

    def _moved(self, fresh: DataFrame) -> DataFrame:
        """Markers for tweets that stand in another day of an earlier part, in the day that lost them."""
        known = self._rows()
        if known is None:
            return fresh.limit(0)
        low, high = fresh.agg(F.min("tweet_id"), F.max("tweet_id")).first()
        earlier = known.where(F.col("tweet_id").between(F.lit(low), F.lit(high)) & ~F.col(GONE)).select(
            "tweet_id", F.col("captured_at").alias("_captured"), F.col("day").alias("_day"))
        pairs = fresh.select("tweet_id", "captured_at", "day").join(earlier, "tweet_id").where("day != _day")
        newer = F.col("captured_at") > F.col("_captured")
        found = {"tweet_id": F.col("tweet_id"), "captured_at": F.greatest("captured_at", "_captured"), GONE: F.lit(True),
                 "day": F.when(newer, F.col("_day")).otherwise(F.col("day"))}
        return pairs.select(*[found.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in fresh.schema]).distinct()
