"""The batch-merged count store: resume, idempotence and the daily upsert job."""

import datetime as dt

from pyspark.sql import functions as F

from moodlens.operators.batches import CountStore
from moodlens.plans import jobs
from moodlens.session import new_folder


def counts(spark, rows):
    return spark.createDataFrame(rows, "day STRING, label STRING, n BIGINT")


def table(store):
    return sorted(tuple(r) for r in store.table().select("day", "label", "n", "last_batch").collect())


def test_merge_resume_and_reapply(spark):
    path = new_folder(spark, "store-test")
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    store = CountStore(spark, path, ["day", "label"])
    assert store.apply(first, counts(spark, [("d1", "positive", 2), ("d1", "neutral", 1)]))
    # A new process sees the applied batch and skips it when it comes again.
    again = CountStore(spark, path, ["day", "label"])
    assert again.applied == {first}
    assert not again.apply(first, counts(spark, [("d1", "positive", 99)]))
    assert again.apply(second, counts(spark, [("d1", "positive", 3), ("d2", "negative", 4)]))
    assert table(CountStore(spark, path, ["day", "label"])) == [
        ("d1", "neutral", 1, first), ("d1", "positive", 5, second), ("d2", "negative", 4, second)]


def test_upsert_job_resumes_without_double_counting(spark, tiny_dir):
    path = new_folder(spark, "daily-store")
    full = sorted(tuple(r) for r in jobs.upsert_daily_counts(spark, tiny_dir, store=path).collect())
    rerun = sorted(tuple(r) for r in jobs.upsert_daily_counts(spark, tiny_dir, store=path).collect())
    assert rerun == full
    total = sum(r[2] for r in full)
    assert total == spark.read.parquet(f"{tiny_dir}/tweets_raw.parquet").count()
    last = max(r[3] for r in full)
    assert last == spark.read.parquet(f"{tiny_dir}/tweets_raw.parquet").select(
        F.max(F.to_date("captured_at"))).first()[0]


def test_upsert_of_an_empty_table(spark, tiny_dir, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    for name in ("lexicon_lines", "model_lines", "model_runs", "region_slots"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    spark.read.parquet(f"{tiny_dir}/tweets_raw.parquet").limit(0).write.parquet(str(folder / "tweets_raw.parquet"))
    result = jobs.upsert_daily_counts(spark, str(folder))
    assert result.count() == 0 and result.columns == ["day", "label", "n", "last_batch"]
