"""The command line runs a job and stores its result."""

import os

import pytest

from moodlens import score_text
from moodlens.__main__ import all_jobs, main


def test_command_line_runs_a_job(spark, tiny_dir, tmp_path, capsys):
    assert {"sentiment_counts", "daily_sentiment_report", "naive_bayes_sentiment"} <= set(all_jobs())
    out = str(tmp_path / "counts")
    main(["sentiment_counts", tiny_dir, "--show", "5", "--out", out])
    assert "label" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 3


@pytest.fixture
def files(tmp_path):
    """Made-up tweet files, word lists and frequencies, with every kind of line end."""
    texts = {"tweets/a.txt": "good day\r\n\r\nbad bad good\rgood", "tweets/b/c.txt": "\ufeffgood\nugly\nnothing",
             "tweets/_SUCCESS": "good", "positive.txt": "good\r\nfine\r\n", "negative.txt": "bad\nugly\n\n",
             "words.txt": "good 1\nbad\t500\nugly 2 x\ngood 90\n"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(tmp_path / name), exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    return tmp_path


def score(files, **changed) -> list[str]:
    args = {"tweets": files / "tweets", "positive": files / "positive.txt", "negative": files / "negative.txt",
            "frequencies": files / "words.txt", "out": files / "counts"} | changed
    return [x for k, v in args.items() for x in (f"--{k}", str(v))] + ["--class-counts", "40", "50", "1000"]


def test_plain_files_to_label_counts(spark, files):
    counts = {(r.label, r.bayes_agrees): r.n for r in score_text.main(score(files)).collect()}
    # Tweets with 'good' and the one with 'bad' twice have frequent words of their side; 'ugly' is rare.
    assert counts == {("positive", True): 3, ("neutral", False): 2, ("negative", False): 1, ("negative", True): 1}
    assert sorted(r.value for r in spark.read.text(str(files / "counts")).collect()) == ["negative\t2", "neutral\t2", "positive\t3"]


def test_an_output_folder_that_exists_stops_the_command(spark, files):
    os.makedirs(files / "counts")
    with pytest.raises(FileExistsError):
        score_text.main(score(files))


@pytest.mark.parametrize("missing", ["tweets", "positive", "negative", "frequencies"])
def test_a_missing_file_stops_the_command(spark, files, missing):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        score_text.main(score(files, **{missing: files / "none"}))
    assert not os.path.exists(files / "counts")


def test_a_job_over_capture_files(spark, files, tiny_dir, capsys):
    main(["sentiment_counts_from_files", tiny_dir, "--capture-folder", str(files / "tweets")])
    assert "neutral" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["sentiment_counts_from_files", tiny_dir])
