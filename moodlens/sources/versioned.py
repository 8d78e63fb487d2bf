"""Output tables that streaming jobs update batch by batch without deleting.

Every update writes a complete new version (or, for append tables, one more
part) under ``data/`` and then a small commit record under ``commits/``.
Readers only see committed data, so a job stopped mid-write leaves no partial
table behind, and nothing ever has to be removed: a retried micro-batch simply
commits again under the same batch id, and readers take one commit per id.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version bigint, path string"


def read_records(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The commit records under ``path``; none if it does not exist yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


class VersionedTable:
    """A table folder of committed versions on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[tuple[int, str]]:
        rows = read_records(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)
        latest: dict[int, str] = {}
        for version, path in sorted((int(r.version), r.path) for r in rows):
            latest[version] = path
        return sorted(latest.items())

    def commit(self, df: DataFrame, version: int) -> str:
        """Writes ``df`` as ``version`` and records it; returns the data path."""
        tag = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/{tag}"
        df.write.parquet(path)
        record = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"),
                                            F.lit(path).alias("path"))
        record.write.parquet(f"{self.root}/commits/{tag}")
        return path

    def _read(self, paths: list[str], schema) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def latest(self, schema=None) -> DataFrame | None:
        """The most recent committed version, or None before the first commit.

        Pass the table's schema to read versions that hold no rows.
        """
        commits = self._commits()
        return self._read([commits[-1][1]], schema) if commits else None

    def appended(self, schema=None) -> DataFrame | None:
        """All committed parts of an append table, one per version."""
        commits = self._commits()
        return self._read([path for _, path in commits], schema) if commits else None
