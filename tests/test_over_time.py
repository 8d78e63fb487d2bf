"""Sessions of one very busy author, shift points and share forecasts against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from moodlens.operators import authors, market, shifts
from tests.helpers import assert_same_rows, rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


# ---------------------------------------------------------------- sessions


def plain_sessions(tweets: list[tuple]) -> list[tuple]:
    out, before = [], None
    for user, tweet_id, created, label in sorted(tweets, key=lambda t: (t[0], t[2], t[1])):
        if before is None or before[0] != user or created - before[1] >= dt.timedelta(minutes=30):
            out.append([user, created, created, 0, 0, 0, label, label, 0])
            before = None
        session = out[-1]
        session[2], session[3], session[7] = created, session[3] + 1, label
        session[4] += label == "positive"
        session[5] += label == "negative"
        session[8] += before is not None and before[2] != label
        before = (user, created, label)
    return [tuple(s) for s in out]


def test_sessions_of_an_author_spread_over_many_tasks(spark):
    rng = random.Random(1)
    minute, tweets = 0.0, []
    for i in range(400):
        minute += rng.choice([0, 1, 2, 29.99, 30, 400]) if i > 150 else 1
        tweets.append((7, i, at(minute), rng.choice(["positive", "negative", "neutral"])))
    tweets += [(rng.randrange(5), 1000 + i, at(rng.randrange(300)), "neutral") for i in range(40)]
    conf = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(tweets, "user_id bigint, tweet_id bigint, created_at timestamp, label string")
        got = rows(authors.author_sessions(frame.repartition(8)))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", conf)
    # The order of tasks puts this author's one long session into several of them.
    want = plain_sessions(tweets)
    assert_same_rows([tuple(str(v) if isinstance(v, dt.datetime) else v for v in r) for r in got],
                     [tuple(str(v.replace(tzinfo=None)) if isinstance(v, dt.datetime) else v for v in r) for r in want])


# ---------------------------------------------------------------- shift points


def plain_shifts(tweets: list[tuple[int, bool]]) -> list[tuple]:
    """Cuts of (hour, is positive) rows, searched by counting anew for every hour."""
    def g(cut: int) -> float:
        cells = [[sum(1 for h, p in tweets if (h >= cut) == side and p == sign) for sign in (True, False)] for side in (False, True)]
        n = len(tweets)
        return 2 * sum(o * math.log(o * n / (sum(row) * sum(r[j] for r in cells)))
                       for row in cells for j, o in enumerate(row) if o)
    cuts = sorted({h for h, _ in tweets})[1:]
    if not cuts:
        return []
    values = [g(c) for c in cuts]
    best = next(i for i, v in enumerate(values) if v >= max(values) - 1e-6)
    if values[best] < 20:
        return []
    before, after = [t for t in tweets if t[0] < cuts[best]], [t for t in tweets if t[0] >= cuts[best]]
    share = [100 * sum(p for _, p in side) / len(side) for side in (before, after)]
    return sorted([*plain_shifts(before), (cuts[best], *share, values[best]), *plain_shifts(after)])


@pytest.mark.parametrize("shares", [[0.5] * 20, [0.2] * 8 + [0.8] * 12, [0.9] * 5 + [0.1] * 5 + [0.6] * 10, [1.0] * 9])
def test_shift_points_equal_a_plain_search(shares):
    rng = random.Random(len(set(shares)))
    tweets = [(hour * 2, rng.random() < share) for hour, share in enumerate(shares) for _ in range(rng.randrange(1, 40))]
    hours = sorted({h for h, _ in tweets})
    sums = [np.array([sum(1 for h, p in tweets if h == hour and p == sign) for hour in hours]) for sign in (True, False)]
    got = [(hours[i], *rest) for i, *rest in shifts.shift_points(*sums)]
    want = plain_shifts(tweets)
    assert np.allclose(got, want) if want else got == []
    assert bool(want) == (len(set(shares)) > 1)


def test_shifts_per_region(spark):
    data = [(at(60 * h), region, "positive" if (h < 10) == (region == "a") else "negative")
            for h in range(20) for region in ("a", "b", None) for _ in range(5)] + [(at(0), "a", "neutral")]
    found = {(r.scope, r.region): (r.before_pct, r.after_pct) for r in shifts.sentiment_shift_points(
        spark.createDataFrame(data, "created_at timestamp, region string, label string")).collect()}
    assert found == {("region", "a"): (100, 0), ("region", "b"): (0, 100), ("region", None): (0, 100),
                     ("all", None): (100 / 3, 200 / 3)}


# ---------------------------------------------------------------- forecasts


def test_shares_follow_the_gap(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(12)]
    gaps = [10.0, 30.0, 20.0, 5.0, 25.0, 40.0, 15.0, 35.0, 10.0, 20.0, 30.0, None]
    shares = [(1, d, 5 * math.exp(0.01 * g) if g is not None else None) for d, g in zip(days, gaps)]
    shares[10] = (1, days[10], None)
    shares += [(2, days[0], None), (3, days[0], 4.0), (3, days[1], float("nan")), (4, days[0], 0.0), (4, days[1], None)]
    found = {(r.firm_id, r.day): r for r in market.predict_shares(
        spark.createDataFrame(shares, "firm_id bigint, day date, share_pct double"),
        spark.createDataFrame(list(zip(days, gaps)), "day date, gap_pct double")).collect()}
    assert set(found) == {(1, days[10]), (1, days[11]), (2, days[0]), (3, days[1]), (4, days[1])}
    assert all(0 < r.predicted_pct <= 100 for r in found.values())
    first = found[1, days[10]]
    assert abs(first.predicted_pct - 5 * math.exp(0.3)) < 0.1 and first.test_error < first.last_value_error / 5
    # Without a gap on the day, or with a single share, the last share stands.
    assert math.isclose(found[1, days[11]].predicted_pct, 5 * math.exp(0.2)) and math.isclose(found[3, days[1]].predicted_pct, 4)
    assert found[3, days[1]].test_error is None


def test_forecasts_without_any_share(spark):
    shares = spark.createDataFrame([(1, dt.date(2026, 3, 1), None)], "firm_id bigint, day date, share_pct double")
    gaps = spark.createDataFrame([], "day date, gap_pct double")
    assert [r.predicted_pct for r in market.predict_shares(shares, gaps).collect()] == [None]
    assert market.predict_shares(shares.limit(0), gaps).count() == 0


def test_share_correlation_of_equal_and_of_tiny_shares(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    gaps = spark.createDataFrame(list(zip(days, [1.0, 4.0, 2.0, 8.0, 5.0])), "day date, gap_pct double")
    moving = [3.0, 5.0, 4.0, 9.0, 5.0]
    firms = {1: [2.5] * 5, 2: moving, 3: [v * 1e-200 for v in moving], 4: [0.0] * 5}
    shares = spark.createDataFrame([(f, *r) for f, v in firms.items() for r in zip(days, v)], "firm_id bigint, day date, share_pct double")
    found = {r.firm_id: r for r in market.share_correlation(shares, gaps, lags=(0,)).collect()}
    assert [(found[f].correlation, found[f].slope) for f in (1, 4)] == [(None, 0.0)] * 2
    want, slope = np.corrcoef([1, 4, 2, 8, 5], moving)[0, 1], np.polyfit([1, 4, 2, 8, 5], moving, 1)[0]
    assert math.isclose(found[2].correlation, want) and math.isclose(found[2].slope, slope)
    assert math.isclose(found[3].correlation, want) and math.isclose(found[3].slope, slope * 1e-200, rel_tol=1e-9)
