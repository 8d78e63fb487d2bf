"""Command line: score a folder of plain tweet files with word lists and a frequency file.

    python -m moodlens.score_text --tweets /data/capture --positive positive.txt --negative negative.txt \\
        --frequencies words.txt --class-counts 43957 16853 11912679 --out /data/results/counts

Each line of the tweet files is a tweet. The word lists hold an entry a line, the frequency file a word
and its count. The class counts are the positive, negative and all tweets that the frequencies were
learned from. The output folder, which must not exist, gets a ``label<TAB>count`` line for each label. The
counts per label, and per whether the Bayes scores agree with it, are printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.counts import count_by, sum_counts
from moodlens.operators.scoring import BayesModel, classify_hybrid
from moodlens.session import build_session, new_folder
from moodlens.sources.lexicon import load_lexicon_files
from moodlens.sources.sinks import materialize, require_new, write_key_count_lines
from moodlens.sources.text_lines import read_text_lines
from moodlens.sources.word_freq import read_word_freq_file


def score_text_folder(spark: SparkSession, tweets: str, positive: str, negative: str, frequencies: str,
                      class_counts: Sequence[int], out: str) -> DataFrame:
    """(label, bayes_agrees, n) of all lines below ``tweets``; writes ``label<TAB>n`` lines to ``out``.

    Fails before any work if ``out`` exists or a file is missing.
    """
    require_new(spark, out)
    lexicon = load_lexicon_files(spark, positive, negative)
    model = BayesModel(read_word_freq_file(spark, frequencies), *class_counts)
    lines = read_text_lines(spark, tweets).select(F.col("line").alias("text"))
    counts = materialize(count_by(classify_hybrid(lines, lexicon, model), ["label", "bayes_agrees"]),
                         new_folder(spark, "text-counts"))
    write_key_count_lines(sum_counts(counts, ["label"]), ["label"], out)
    return counts


def main(argv: list[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="moodlens.score_text", description=__doc__.splitlines()[0])
    for name, text in (("tweets", "folder of tweet files"), ("positive", "file of positive words"),
                       ("negative", "file of negative words"), ("frequencies", "file of word counts"),
                       ("out", "new folder for the label counts")):
        parser.add_argument(f"--{name}", required=True, help=text)
    parser.add_argument("--class-counts", required=True, nargs=3, type=int, metavar=("POSITIVE", "NEGATIVE", "ALL"))
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = vars(parser.parse_args(argv))
    counts = score_text_folder(build_session(master=args.pop("master")), **args)
    counts.orderBy("label", "bayes_agrees").show()
    return counts


if __name__ == "__main__":
    main()
