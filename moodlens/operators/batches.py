"""A stored count table kept up to date by merging batches into it.

The store is a folder on shared storage:

* ``versions/<id>/`` holds complete versions of the table as parquet;
* ``applied/<batch>/`` holds one commit record per applied batch, naming the
  version it produced.

Applying a batch computes the batch's counts, merges them with the current
version by a full outer join on the key, writes a new version and then the
commit record. A batch that already has a record is skipped, so re-applying
it changes nothing, and a job that stops part-way resumes at the first batch
without a record; a version written without its record is never read.
The merge joins two small tables (one row per key); the batch's rows are
only scanned and aggregated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import utc_date
from moodlens.sources.versioned import read_records

EPOCH = dt.date(1970, 1, 1)
COMMIT_SCHEMA = "batch date, seq int, version string"
MICROS_PER_DAY = 86_400_000_000


def day_range(ts_col: str, first: dt.date, last: dt.date | None = None):
    """``ts_col`` within the UTC days from ``first`` to ``last``, as a range the parquet scan can prune on."""
    start, stop = ((day - EPOCH).days * MICROS_PER_DAY for day in (first, (last or first) + dt.timedelta(days=1)))
    return ((F.col(ts_col) >= F.timestamp_micros(F.lit(start)))
            & (F.col(ts_col) < F.timestamp_micros(F.lit(stop))))


def pending_days(rows: DataFrame, ts_col: str, done: Iterable[dt.date]) -> list[dt.date]:
    """The UTC days of ``ts_col`` that are not done yet, in order. Only that column is read."""
    return sorted({r[0] for r in rows.select(utc_date(ts_col)).distinct().collect()} - set(done))


class CountStore:
    """A stored count table on shared storage, merged one batch at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], count_col: str = "n"):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.count_col = count_col
        self._commits = [tuple(r) for r in read_records(spark, f"{path}/applied", COMMIT_SCHEMA)]

    @property
    def applied(self) -> set[dt.date]:
        return {batch for batch, _, _ in self._commits}

    def table(self) -> DataFrame | None:
        """The latest committed version, or None before the first batch."""
        if not self._commits:
            return None
        _, _, version = max(self._commits, key=lambda c: (c[1], c[0]))
        return self.spark.read.parquet(version)

    def apply(self, batch: dt.date, counts: DataFrame) -> bool:
        """Merges one batch's counts; False if the batch was applied before."""
        if batch in self.applied:
            return False
        keys, n = self.keys, self.count_col
        seq = max((c[1] for c in self._commits), default=0) + 1
        current = self.table()
        fresh = counts.select(*keys, F.col(n).alias("_add"))
        if current is None:
            merged = fresh.select(*keys, F.col("_add").cast("bigint").alias(n), F.lit(batch).alias("last_batch"))
        else:
            joined = current.join(fresh, keys, "full_outer")
            merged = joined.select(
                *keys,
                (F.coalesce(F.col(n), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias(n),
                F.when(F.col("_add").isNotNull(), F.greatest("last_batch", F.lit(batch))).otherwise(F.col("last_batch")).alias("last_batch"))
        version = f"{self.path}/versions/{seq:06d}-{uuid.uuid4().hex[:8]}"
        merged.where(F.col(n) > 0).coalesce(1).write.parquet(version)
        record = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(seq).alias("seq"),
                                            F.lit(version).alias("version"))
        record.write.parquet(f"{self.path}/applied/{batch.isoformat()}-{uuid.uuid4().hex[:8]}")
        self._commits.append((batch, seq, version))
        return True
