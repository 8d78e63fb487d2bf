"""Properties that must hold between jobs on the stored tables."""

import pytest
from pyspark.sql import functions as F

from moodlens.operators import reports, scoring
from moodlens.operators.counts import count_by, sum_counts
from moodlens.plans import jobs
from moodlens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return Warehouse(spark, small_dir)


def as_dict(df, key="label", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_add_up_and_all_labels_occur(spark, wh, small_dir):
    counts = as_dict(jobs.sentiment_counts(spark, small_dir))
    assert set(counts) == {"positive", "negative", "neutral"}
    assert sum(counts.values()) == wh.tweets.count()


def test_swapping_lists_swaps_counts(wh):
    tweets = wh.tweets.select("text")
    normal = as_dict(count_by(scoring.sign_labels(tweets, wh.lexicon), ["label"]))
    swapped = as_dict(count_by(scoring.sign_labels(tweets, wh.lexicon.swapped()), ["label"]))
    assert (normal["positive"], normal["negative"], normal["neutral"]) == (
        swapped["negative"], swapped["positive"], swapped["neutral"])


def test_rules_are_consistent(wh):
    model, inline = wh.inline_model()
    hybrid = scoring.classify_hybrid(wh.tweets.select("tweet_id", "text"), wh.lexicon, model, inline=inline)
    signs = scoring.classify_lexicon(wh.tweets.select("tweet_id", "text"), wh.lexicon)
    assert hybrid.select("label").exceptAll(signs.select("label")).count() == 0
    bad = hybrid.where((F.col("label") == "neutral") & F.col("bayes_agrees")).count()
    assert bad == 0
    agreement = scoring.agreement_label(F.col("label"), F.col("bayes_agrees"))
    assert hybrid.where((agreement != F.col("label")) & (agreement != "neutral")).count() == 0


def test_rollups_sum_to_totals(spark, small_dir):
    total = as_dict(jobs.sentiment_counts(spark, small_dir))
    by_region = jobs.sentiment_by_region(spark, small_dir)
    assert as_dict(sum_counts(by_region, ["label"])) == total
    daily = jobs.daily_sentiment(spark, small_dir).agg(*[F.sum(c).alias(c) for c in
                                                        ("positive", "negative", "neutral")]).first()
    assert daily.asDict() == total
    slots = jobs.sentiment_by_region_slot(spark, small_dir)
    assert as_dict(sum_counts(slots, ["label"])) == total
    assert sorted(map(tuple, jobs.sum_counts(spark, small_dir).collect())) == sorted(map(tuple, slots.collect()))


def test_partitioning_changes_nothing(wh):
    tweets = wh.tweets.select("text")
    base = as_dict(count_by(scoring.sign_labels(tweets, wh.lexicon), ["label"]))
    shuffled = as_dict(count_by(scoring.sign_labels(tweets.repartition(13), wh.lexicon), ["label"]))
    assert base == shuffled


def test_join_plan_matches_inline_plan(spark, small_dir, wh):
    from moodlens.sources.lexicon import load_lexicon
    big = load_lexicon(wh.table("lexicon_lines"), max_inline=0)
    model = wh.model()
    tweets = wh.tweets.select("tweet_id", "captured_at", "text")
    inline = scoring.classify_hybrid(tweets, wh.lexicon, model).select(
        "tweet_id", "captured_at", "score", "log_pos", "log_neg", "label")
    joined = scoring.classify_hybrid(tweets, big, model).select(
        "tweet_id", "captured_at", "score", "log_pos", "log_neg", "label")
    from tests.helpers import assert_same_rows, rows
    assert_same_rows(rows(inline), rows(joined))


def test_report_gap_on_nine_days(spark):
    # Daily label counts of a nine-day capture with known gaps.
    data = [("2014-09-08", 7663, 500, 842), ("2014-09-09", 1705878, 62043, 203004),
            ("2014-09-10", 740936, 21842, 67418), ("2014-09-12", 780455, 29700, 49297),
            ("2014-09-13", 99771, 3499, 4744), ("2014-09-18", 2518490, 347924, 342623),
            ("2014-09-19", 1606683, 112927, 125224), ("2014-09-20", 1059099, 38039, 74383),
            ("2014-09-21", 294910, 10537, 26667)]
    daily = spark.createDataFrame(data, "d STRING, neutral BIGINT, negative BIGINT, positive BIGINT") \
        .select(F.to_date("d").alias("day"), "neutral", "negative", "positive")
    got = reports.sentiment_trend(reports.sentiment_gap(daily)).orderBy("day").collect()
    assert [round(r.gap_pct, 2) for r in got] == [25.48, 53.18, 51.06, 24.81, 15.10, -0.77, 5.16, 32.33, 43.36]
    assert [r.abs_gap_pct for r in got] == [25, 53, 51, 25, 15, 1, 5, 32, 43]
    assert got[0].gap_change is None and got[5].leader == "negative"


def test_approximate_reports_within_bounds(spark, small_dir):
    exact = {r.label: r.n for r in jobs.sentiment_counts(spark, small_dir).collect()}
    assert set(exact)
    authors = jobs.approx_distinct_authors_by_label(spark, small_dir).collect()
    wh = Warehouse(spark, small_dir)
    labelled = scoring.sign_labels(wh.tweets.select("user_id", "text"), wh.lexicon)
    truth = {r.label: r.n for r in labelled.groupBy("label").agg(F.countDistinct("user_id").alias("n")).collect()}
    for row in authors:
        assert abs(row.authors_est - truth[row.label]) <= 0.05 * truth[row.label]
    top = {(r.label, r.rank): (r.word, r.n_est) for r in jobs.approx_top_keywords(spark, small_dir).collect()}
    exact_top = {(r.label, r.rank): (r.word, r.n) for r in jobs.top_keywords(spark, small_dir).collect()}
    counts = reports.keyword_counts(wh.tweets.select("text"), wh.lexicon)
    totals = {r.label: r.t for r in counts.groupBy("label").agg(F.sum("n").alias("t")).collect()}
    exact_n = {(r.label, r.word): r.n for r in counts.collect()}
    for (label, _), (word, n_est) in top.items():
        assert abs(n_est - exact_n.get((label, word), 0)) <= 0.001 * totals[label]
    assert len(top) == len(exact_top)


def test_capture_delays_against_brute_force(spark, tiny_dir):
    got = {r.day: r for r in jobs.capture_delay_by_day(spark, tiny_dir).collect()}
    import datetime as dt
    raw = spark.read.parquet(f"{tiny_dir}/tweets_raw.parquet").select("created_at", "captured_at").collect()
    per_day = {}
    for r in raw:
        c, k = r.created_at.replace(tzinfo=dt.timezone.utc), r.captured_at.replace(tzinfo=dt.timezone.utc)
        day = c.date()
        close = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        per_day.setdefault(day, []).append(((k - c).total_seconds(), k > close + dt.timedelta(hours=24)))
    assert set(got) == set(per_day)
    for day, items in per_day.items():
        delays = sorted(d for d, _ in items)
        row = got[day]
        assert row.n == len(items)
        assert row.late_rows == sum(1 for _, late in items if late)
        assert abs(row.max_delay_s - delays[-1]) < 1e-6
        assert row.p50_delay_s in delays and row.p50_delay_s <= row.p95_delay_s <= row.p99_delay_s <= delays[-1]


def test_days_do_not_depend_on_session_time_zone(spark, tiny_dir):
    before = sorted(map(tuple, jobs.daily_sentiment(spark, tiny_dir).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(map(tuple, jobs.daily_sentiment(spark, tiny_dir).collect()))
        delays = sorted(map(tuple, jobs.capture_delay_by_day(spark, tiny_dir).select("day", "n", "late_rows")
                            .collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
    assert delays == sorted(map(tuple, jobs.capture_delay_by_day(spark, tiny_dir).select("day", "n", "late_rows")
                                .collect()))


def test_equal_tweets_get_equal_scores_past_the_inline_bound(spark, tiny_dir, monkeypatch):
    from moodlens.functions import constants
    from moodlens.operators.scoring import bayes_scores
    from moodlens.plans.warehouse import Warehouse
    monkeypatch.setattr(constants, "MAX_INLINE_ENTRIES", 0)
    wh = Warehouse(spark, tiny_dir)
    long = wh.tweets.orderBy(F.desc(F.length("text"))).select("text").limit(40)
    copies = long.join(spark.range(9).withColumnRenamed("id", "copy")).repartition(7, "copy").select("text")
    found = bayes_scores(copies, wh.lexicon, wh.model()).groupBy("text").agg(F.count_distinct("log_pos", "log_neg").alias("n"))
    assert {r.n for r in found.collect()} == {1}
