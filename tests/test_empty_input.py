"""Jobs over a warehouse whose tweet and capture tables hold no rows."""

import pytest

from moodlens.plans import insights, jobs

JOBS = ["sentiment_counts", "classify_hybrid", "agreement_counts_by_model", "learn_word_freq", "class_priors",
        "train_and_classify", "daily_sentiment_report", "top_keywords", "approx_top_keywords",
        "approx_distinct_authors_by_label", "sum_counts", "upsert_daily_counts", "capture_delay_by_day",
        "word_influence", "origin_region_counts"]


@pytest.fixture(scope="module")
def empty_folder(spark, tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-warehouse")
    for name in ("lexicon_lines", "model_lines", "model_runs", "region_slots"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    for name in ("tweets_raw", "capture_files", "market_shares"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").limit(0).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_folder, name):
    result = getattr(jobs, name)(spark, empty_folder).collect()
    if name == "class_priors":
        assert [tuple(r) for r in result] == [(0, 0, 0, None, None)]
    else:
        assert result == []


@pytest.mark.parametrize("name", [
    "naive_bayes_sentiment", "tweet_word_influence", "lexicon_candidates", "store_tweets_by_day", "author_sessions",
    "author_opinion_change", "keyword_phrases", "sentiment_shift_points", "market_share_correlation", "market_share_prediction"])
def test_insight_over_empty_tables(spark, empty_folder, name):
    assert getattr(insights, name)(spark, empty_folder).collect() == []


def test_empty_tables_leave_all_entries_and_rules(spark, empty_folder):
    impact = insights.lexicon_entry_impact(spark, empty_folder)
    assert impact.count() == jobs.load_lexicon(spark, empty_folder).count() and impact.where("n_rows > 0").count() == 0
    found = insights.held_out_evaluation(spark, empty_folder).collect()
    assert len(found) == 6 and all(r.n_actual == 0 and r.precision is None for r in found)
