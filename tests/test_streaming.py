"""Streaming jobs over small made-up capture files, stopped and restarted half-way."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moodlens.operators import scoring
from moodlens.operators.counts import count_by
from moodlens.sources.lexicon import load_lexicon
from moodlens.sources.versioned import VersionedTable
from moodlens.streaming import jobs as streams

UTC = dt.timezone.utc


def made_up_tweets():
    """Invented tweets: (id, created, captured, region, text), arriving in captured order."""
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    texts = ["good day :)", "bad bad :(", "plain words", "good but bad", None, "good good", "awful :("]
    rows = []
    for i in range(70):
        created = base + dt.timedelta(hours=7 * (i % 10))
        delay = dt.timedelta(hours=60) if i % 9 == 0 else dt.timedelta(seconds=30)
        rows.append((i, 100 + i % 3, created, created + delay, "en", ["North", None, "South"][i % 3],
                     texts[i % len(texts)]))
    return sorted(rows, key=lambda r: r[3])


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Four parquet files written in arrival order."""
    root = tmp_path_factory.mktemp("arrivals")
    rows = made_up_tweets()
    schema = streams.TWEET_SCHEMA
    files = []
    for k in range(4):
        part = rows[k * len(rows) // 4:(k + 1) * len(rows) // 4]
        out = str(root / f"part{k}")
        spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in part], schema) \
            .coalesce(1).write.parquet(out)
        files.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return files, spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def lexicon(spark):
    lines = [("positive", "good"), ("negative", "bad"), ("negative", "awful")]
    return load_lexicon(spark.createDataFrame(lines, "list_name STRING, line STRING"))


def run_twice(tmp_path, files, start):
    watched = tmp_path / "watched"
    watched.mkdir()
    checkpoint = str(tmp_path / "checkpoint")
    for lo, hi in ((0, 2), (2, 4)):
        for i in range(lo, hi):
            target = watched / f"arrival-{i}.parquet"
            target.write_bytes(open(files[i], "rb").read())
            os.utime(target, (1_000_000 + i, 1_000_000 + i))
        start(str(watched), checkpoint).awaitTermination()


def test_counts_survive_restart(spark, staged, lexicon, tmp_path):
    files, batch = staged
    out = VersionedTable(spark, str(tmp_path / "out"))
    run_twice(tmp_path, files, lambda w, c: streams.sentiment_counts(
        streams.tweet_stream(spark, w), lexicon, out, c))
    got = {r.label: r.n for r in out.latest().collect()}
    expected = {r.label: r.n for r in count_by(scoring.sign_labels(batch, lexicon), ["label"]).collect()}
    assert got == expected and sum(got.values()) == 70


def test_late_rows_go_to_the_side_output(spark, staged, lexicon, tmp_path):
    files, batch = staged
    out = VersionedTable(spark, str(tmp_path / "kept"))
    late = VersionedTable(spark, str(tmp_path / "late"))
    run_twice(tmp_path, files, lambda w, c: streams.daily_sentiment_late_cutoff(
        streams.tweet_stream(spark, w), lexicon, out, late, c))
    kept = sum(r.n for r in out.latest().collect())
    dropped = sum(r.n for r in late.latest().collect())
    is_late = streams.late_flag(F.col("created_at"), F.col("captured_at"))
    assert dropped == batch.where(is_late).count() > 0
    assert kept + dropped == 70


def test_watermark_emits_closed_days_once(spark, staged, lexicon, tmp_path):
    files, batch = staged
    out = VersionedTable(spark, str(tmp_path / "days"))
    run_twice(tmp_path, files, lambda w, c: streams.watermark_daily_sentiment(
        streams.tweet_stream(spark, w), lexicon, out, c))
    emitted = out.appended("day DATE, label STRING, n BIGINT").collect()
    keys = [(r.day, r.label) for r in emitted]
    assert keys and len(keys) == len(set(keys))
    last_day = batch.agg(F.max(F.to_date("created_at"))).first()[0]
    assert all(day < last_day for day, _ in keys)


def test_continuous_trigger_keeps_output_current(spark, staged, lexicon, tmp_path):
    files, batch = staged
    watched = tmp_path / "watched"
    watched.mkdir()
    for i, path in enumerate(files):
        (watched / f"arrival-{i}.parquet").write_bytes(open(path, "rb").read())
    out = VersionedTable(spark, str(tmp_path / "out"))
    query = streams.sentiment_by_region(streams.tweet_stream(spark, str(watched), files_per_batch=2), lexicon,
                                        out, str(tmp_path / "checkpoint"), available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((tuple(r) for r in out.latest().collect()), key=str)
    expected = sorted((tuple(r) for r in count_by(scoring.sign_labels(batch, lexicon), ["region", "label"])
                       .collect()), key=str)
    assert got == expected


def test_retried_batch_is_read_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "append"))
    part = spark.createDataFrame([("d1", "positive", 2)], "day STRING, label STRING, n BIGINT")
    table.commit(part, 0)
    table.commit(part, 1)
    table.commit(part, 1)
    assert table.appended().count() == 2
    latest = VersionedTable(spark, str(tmp_path / "append")).latest().collect()
    assert [tuple(r) for r in latest] == [("d1", "positive", 2)]


def test_many_small_capture_files_share_a_batch(spark, tmp_path):
    watched, out = tmp_path / "watched", VersionedTable(spark, str(tmp_path / "lines"))
    for part in range(2):
        (watched / f"day{part}").mkdir(parents=True)
        for i in range(30):
            (watched / f"day{part}" / f"{i}.txt").write_text(f"first {i}\nsecond {part}\n")
        streams.capture_lines(streams.capture_file_stream(spark, str(watched)), out, str(tmp_path / "checkpoint")).awaitTermination()
    got = sorted(map(tuple, out.appended().collect()))
    assert got == sorted((f"day{p}/{i}.txt", n, line) for p in range(2) for i in range(30) for n, line in ((1, f"first {i}"), (2, f"second {p}")))
    assert len(list((tmp_path / "lines" / "data").iterdir())) == 2
