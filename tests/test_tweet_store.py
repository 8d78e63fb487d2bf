"""The stored tweets: any split into batches, tweets that change their day, and repeated merges."""

import datetime as dt
import random

import pytest

from moodlens.plans import insights
from moodlens.session import new_folder
from moodlens.sources.tweet_store import TweetStore

SCHEMA = "tweet_id bigint, created_at timestamp, captured_at timestamp, text string"


def at(day: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def captures(seed: int) -> list[tuple]:
    """Made-up captures: tweets come again later, some with another posting day or a text that is gone."""
    rng = random.Random(seed)
    rows = [(rng.randrange(25), at(rng.randrange(1, 5)), at(10, i), rng.choice([None, "a", "b"])) for i in range(90)]
    return rows + rng.choices(rows, k=10)


def latest(rows: list[tuple]) -> list[tuple]:
    newest = {}
    for row in sorted(rows, key=lambda r: r[2]):
        newest[row[0]] = row
    return sorted(newest.values())


def stored(frame) -> list[tuple]:
    rows = frame.selectExpr("tweet_id", "unix_seconds(created_at) a", "unix_seconds(captured_at) b", "text", "day").collect()
    return sorted((r.tweet_id, dt.datetime.fromtimestamp(r.a, dt.timezone.utc), dt.datetime.fromtimestamp(r.b, dt.timezone.utc),
                   r.text) for r in rows)


@pytest.mark.parametrize("n_batches", [1, 4])
def test_any_split_and_order_gives_the_latest_captures(spark, n_batches):
    rows = captures(n_batches)
    store = TweetStore(spark, new_folder(spark, "store"))
    for i in range(n_batches):
        assert store.merge(f"b{i}", spark.createDataFrame(rows[i::n_batches], SCHEMA))
    again = TweetStore(spark, store.root)
    assert not again.merge("b0", spark.createDataFrame(rows[:5], SCHEMA))
    assert stored(again.read()) == latest(rows)
    for day in range(1, 5):
        assert stored(again.read(dt.date(2026, 3, day))) == [r for r in latest(rows) if r[1].day == day]


def test_a_day_is_read_from_its_own_files(spark):
    store = TweetStore(spark, new_folder(spark, "store"))
    store.merge("b", spark.createDataFrame(captures(3), SCHEMA))
    plan = store.read(dt.date(2026, 3, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_the_job_resumes(spark, tiny_dir):
    folder = new_folder(spark, "store")
    first = insights.store_tweets_by_day(spark, tiny_dir, folder)
    n, batches = first.count(), TweetStore(spark, folder).batches
    assert insights.store_tweets_by_day(spark, tiny_dir, folder).count() == n and TweetStore(spark, folder).batches == batches


def test_an_empty_batch(spark):
    store = TweetStore(spark, new_folder(spark, "store"))
    assert store.read() is None
    store.merge("none", spark.createDataFrame([], SCHEMA))
    store.merge("one", spark.createDataFrame([(1, at(1), at(2), "x")], SCHEMA))
    assert stored(store.read()) == [(1, at(1), at(2), "x")]
