"""Plan shape: scoring is map-only, joins to small tables broadcast, no Python."""

import pytest

from moodlens.operators import scoring
from moodlens.operators.counts import count_by
from moodlens.operators.tokens import lexicon_hits
from moodlens.plans.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, tiny_dir):
    return Warehouse(spark, tiny_dir)


def test_label_counts_shuffle_only_the_partial_counts(wh):
    plan = plan_of(count_by(scoring.sign_labels(wh.tweets, wh.lexicon), ["label"]))
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_bayes_scoring_is_map_only(wh):
    model, inline = wh.inline_model()
    assert inline is not None
    df = scoring.classify_hybrid(wh.tweets.select("tweet_id", "captured_at", "text"), wh.lexicon, model,
                                 inline=inline)
    plan = plan_of(df)
    assert "Exchange" not in plan and "Join" not in plan
    assert "EvalPython" not in plan


def test_lexicon_join_is_broadcast(wh):
    plan = plan_of(lexicon_hits(wh.tweets, wh.lexicon))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_each_tweet_is_split_once(wh):
    from moodlens.operators import reports
    model, inline = wh.inline_model()
    for df in (reports.top_keywords(wh.tweets, wh.lexicon),
               scoring.classify_hybrid(wh.tweets.select("text"), wh.lexicon, model, inline=inline)):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("split(") == 1, "the token array is computed more than once"


def test_model_choice_reaches_the_scan(wh):
    plan = plan_of(wh.model(502).freq)
    assert "PushedFilters: [IsNotNull(model_id), EqualTo(model_id,502)]" in plan


def test_line_numbering_broadcasts_the_split_offsets(spark, tmp_path):
    from moodlens.sources.text_lines import scan_text_lines
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.txt").write_text("one\ntwo\n")
    plan = plan_of(scan_text_lines(spark, str(tmp_path)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
