"""Whole jobs over a warehouse folder, each a function of (spark, folder).

Each job reads the stored tables, builds one declarative plan from the
operators and returns its result as a DataFrame. Jobs that publish counts
also write them in the ``key<TAB>count`` text format to a new folder under the
shared working folder (or to ``out`` when given); those jobs first store the
counts as a table, so returning them does not recompute the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.text import emoticon_label as emoticon_label_col
from moodlens.functions.text import utc_date, utc_hour
from moodlens.operators import counts as cnt
from moodlens.operators import batches, reports, scoring, sketches, training
from moodlens.operators.regions import assign_region as allocate
from moodlens.operators.regions import origin_region_counts as origin_counts
from moodlens.operators.tokens import attach_word_freq as attach_freq
from moodlens.operators.tokens import lexicon_hits as hits_of
from moodlens.operators.tokens import tokenize as tokens_of
from moodlens.operators.tokens import training_hits as training_hits_of
from moodlens.plans.warehouse import DEFAULT_MODEL_ID, DEFAULT_SEED, Warehouse
from moodlens.sources import sinks, tables
from moodlens.sources.text_lines import read_text_lines
from moodlens.sources.word_freq import model_priors as priors_of
from moodlens.sources.word_freq import rejected_word_freq_lines

KEYS = ["tweet_id", "captured_at"]


def _publish(wh: Warehouse, counts: DataFrame, key_cols: list[str], purpose: str,
             out: str | None = None) -> DataFrame:
    """Stores counts as a table, writes them as text lines, returns the table."""
    stored = sinks.materialize(counts, wh.output(purpose + "-table"))
    sinks.write_key_count_lines(stored, key_cols, out or wh.output(purpose))
    return stored


def _labelled(wh: Warehouse) -> DataFrame:
    """Every stored tweet with its sign-rule label."""
    return scoring.sign_labels(wh.tweets, wh.lexicon)


def _agreement(wh: Warehouse, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    model, inline = wh.inline_model(model_id)
    return scoring.classify_agreement(wh.tweets, wh.lexicon, model, inline=inline)


# ---------------------------------------------------------------- per-tweet tables


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured tweet split on single spaces, with 0-based positions."""
    return tokens_of(tables.tweets(spark, folder), KEYS)


def emoticon_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured tweet with its emoticon training label."""
    return tables.tweets(spark, folder).select(*KEYS, emoticon_label_col("text").alias("emoticon_label"))


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every token that equals a lexicon entry, with the entry's polarity."""
    wh = Warehouse(spark, folder)
    return hits_of(wh.tweets, wh.lexicon, KEYS)


def training_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon hits whose polarity equals the tweet's emoticon label."""
    wh = Warehouse(spark, folder)
    return training_hits_of(wh.tweets, wh.lexicon, KEYS)


def lexicon_score(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative hit counts and their difference per tweet."""
    wh = Warehouse(spark, folder)
    return scoring.lexicon_score(wh.tweets.select(*KEYS, "text"), wh.lexicon).select(
        *KEYS, "pos_hits", "neg_hits", "score")


def attach_word_freq(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every lexicon hit with the stored model's trained frequency (or NULL)."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    freq = model.freq
    if inline is not None:
        # Only list words can meet a hit; this reduced table passed the size check.
        freq = freq.where(F.expr(wh.lexicon.any_member_sql("word")))
    return attach_freq(hits_of(wh.tweets, wh.lexicon, KEYS), freq, broadcast_freq=inline is not None)


def bayes_scores(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each tweet's Bayes-style log scores under a stored model."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    return scoring.bayes_scores(wh.tweets.select(*KEYS, "text"), wh.lexicon, model, inline=inline).select(
        *KEYS, "log_pos", "log_neg")


def classify_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Each tweet's lexicon score and sign-rule label."""
    wh = Warehouse(spark, folder)
    return scoring.classify_lexicon(wh.tweets.select(*KEYS, "text"), wh.lexicon).select(*KEYS, "score", "label")


def classify_hybrid(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each tweet's score, Bayes scores, whether they agree, and its label."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    return scoring.classify_hybrid(wh.tweets.select(*KEYS, "text"), wh.lexicon, model, inline=inline).select(
        *KEYS, "score", "log_pos", "log_neg", "bayes_agrees", "label")


def classify_agreement(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each tweet's agreement-rule label."""
    return _agreement(Warehouse(spark, folder), model_id).select(*KEYS, "label")


def assign_region(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each tweet's region slot and region by a seeded hash of its id."""
    wh = Warehouse(spark, folder)
    return allocate(wh.tweets.select(*KEYS), wh.slots, seed).select(*KEYS, "slot", "region")


# ---------------------------------------------------------------- loaders


def load_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (word, polarity) entries of both word lists."""
    return Warehouse(spark, folder).lexicon.entries


def load_word_freq(spark: SparkSession, folder: str, rejected_out: str | None = None) -> DataFrame:
    """Every stored model's word frequencies; rejected lines go to a side table."""
    wh = Warehouse(spark, folder)
    lines = wh.table(tables.MODEL_LINES)
    rejected_word_freq_lines(lines).write.mode("errorifexists").parquet(
        rejected_out or wh.output("rejected-model-lines"))
    return wh.word_freq


def model_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model's class counts, priors and number of words."""
    wh = Warehouse(spark, folder)
    return priors_of(wh.table(tables.MODEL_RUNS), wh.word_freq)


# ---------------------------------------------------------------- training jobs


def emoticon_class_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tweets per emoticon label: the class counts behind the priors."""
    wh = Warehouse(spark, folder)
    return _publish(wh, training.emoticon_class_counts(wh.tweets), ["label"], "emoticon-class-counts", out)


def class_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and priors learned from the emoticon labels."""
    return training.class_priors(training.emoticon_class_counts(tables.tweets(spark, folder)))


def learn_word_freq(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word frequencies learned from emoticon-labelled tweets, saved as a frequency file.

    Returns the stored table of all words. The saved folder holds ``word<TAB>freq``
    lines, which load back through the frequency-file reader; words with a tab or a
    line break cannot be written that way and stand in the table alone.
    """
    wh = Warehouse(spark, folder)
    freq = sinks.materialize(training.learn_word_freq(wh.tweets, wh.lexicon), wh.output("word-freq-table"))
    path = out or wh.output("word-freq")
    sinks.write_key_count_lines(freq.where(~F.col("word").rlike("[\t\n\r]")), ["word"], path, count_col="freq")
    return freq


def train_and_classify(spark: SparkSession, folder: str, model_out: str | None = None) -> DataFrame:
    """Learns a model from all tweets, saves it, and scores every tweet with it."""
    wh = Warehouse(spark, folder)
    tweets = wh.tweets.select(*KEYS, "text")
    return training.train_and_classify(tweets, tweets, wh.lexicon, model_path=model_out).select(
        *KEYS, "score", "log_pos", "log_neg", "bayes_agrees", "label")


def train_and_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Learns a model from all tweets and counts tweets per agreement-rule label."""
    wh = Warehouse(spark, folder)
    classified = train_and_classify(spark, folder)
    labels = classified.select(scoring.agreement_label(F.col("label"), F.col("bayes_agrees")).alias("label"))
    return _publish(wh, cnt.count_by(labels, ["label"]), ["label"], "train-and-count", out)


def train_on_lines_classify(spark: SparkSession, folder: str, lines: DataFrame,
                            model_out: str | None = None) -> DataFrame:
    """Learns a model from text lines (``line`` column) and scores the stored tweets."""
    wh = Warehouse(spark, folder)
    corpus = lines.select(F.col("line").alias("text"))
    return training.train_and_classify(corpus, wh.tweets.select(*KEYS, "text"), wh.lexicon,
                                       model_path=model_out).select(
        *KEYS, "score", "log_pos", "log_neg", "bayes_agrees", "label")


def train_on_files_classify(spark: SparkSession, folder: str, capture_folder: str) -> DataFrame:
    """Learns the model from a folder of capture files and scores the stored tweets."""
    return train_on_lines_classify(spark, folder, read_text_lines(spark, capture_folder))


# ---------------------------------------------------------------- scoring jobs


def sentiment_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tweets per sign-rule label, written as ``label<TAB>n`` lines."""
    wh = Warehouse(spark, folder)
    return _publish(wh, cnt.count_by(_labelled(wh), ["label"]), ["label"], "sentiment-counts", out)


def sentiment_counts_from_files(spark: SparkSession, folder: str, capture_folder: str,
                                out: str | None = None) -> DataFrame:
    """Tweets per sign-rule label over a folder of capture text files."""
    wh = Warehouse(spark, folder)
    lines = read_text_lines(spark, capture_folder).select(F.col("line").alias("text"))
    return _publish(wh, cnt.count_by(scoring.sign_labels(lines, wh.lexicon), ["label"]), ["label"],
                    "sentiment-counts-from-files", out)


def hybrid_sentiment_counts(spark: SparkSession, folder: str, out: str | None = None,
                            model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tweets per (label, bayes_agrees) under the rule as coded; label lines written."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    hybrid = scoring.classify_hybrid(wh.tweets.select("text"), wh.lexicon, model, inline=inline)
    stored = sinks.materialize(cnt.count_by(hybrid, ["label", "bayes_agrees"]), wh.output("hybrid-counts-table"))
    sinks.write_key_count_lines(cnt.sum_counts(stored, ["label"]), ["label"], out or wh.output("hybrid-counts"))
    return stored


def agreement_counts(spark: SparkSession, folder: str, out: str | None = None,
                     model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tweets per agreement-rule label under a stored model."""
    wh = Warehouse(spark, folder)
    return _publish(wh, cnt.count_by(_agreement(wh, model_id), ["label"]), ["label"], "agreement-counts", out)


def agreement_counts_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per agreement-rule label under each stored model, from one scan."""
    wh = Warehouse(spark, folder)
    tweets = wh.tweets.select("text")
    inlined, joined = {}, []
    for model_id, (model, inline) in sorted(wh.all_models().items()):
        if inline is not None:
            inlined[model_id] = inline
        else:
            joined.append(scoring.classify_agreement(tweets, wh.lexicon, model).select(
                F.lit(model_id).cast("bigint").alias("model_id"), "label"))
    parts = joined
    if not parts and not inlined:
        return spark.createDataFrame([], "model_id bigint, label string, n bigint")
    if inlined:
        parts = [scoring.agreement_labels_by_model(tweets, wh.lexicon, inlined)] + joined
    labels = parts[0]
    for part in parts[1:]:
        labels = labels.unionByName(part)
    return cnt.count_by(labels, ["model_id", "label"])


def sentiment_by_region(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tweets per author-given region (exactly as stored) and label."""
    wh = Warehouse(spark, folder)
    labelled = scoring.sign_labels(wh.tweets.select("region", "text"), wh.lexicon)
    return _publish(wh, cnt.count_by(labelled, ["region", "label"]), ["region", "label"],
                    "sentiment-by-region", out)


def _slot_labelled(wh: Warehouse, seed: int) -> DataFrame:
    tweets = wh.tweets.select("tweet_id", "captured_at", "text")
    return allocate(scoring.sign_labels(tweets, wh.lexicon), wh.slots, seed)


def sentiment_by_region_slot(spark: SparkSession, folder: str, out: str | None = None,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Tweets per hash-allocated region and label."""
    wh = Warehouse(spark, folder)
    return _publish(wh, cnt.count_by(_slot_labelled(wh, seed), ["region", "label"]), ["region", "label"],
                    "sentiment-by-region-slot", out)


def write_region_counts(spark: SparkSession, folder: str, out: str | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Region and label counts written as ``region-label<TAB>n`` lines, read back."""
    wh = Warehouse(spark, folder)
    path = out or wh.output("region-counts")
    counts = sinks.materialize(cnt.count_by(_slot_labelled(wh, seed), ["region", "label"]),
                               wh.output("region-counts-table"))
    sinks.write_key_count_lines(counts, ["region", "label"], path)
    return sinks.read_lines(spark, path)


def agreement_by_region_slot(spark: SparkSession, folder: str, out: str | None = None,
                             seed: int = DEFAULT_SEED, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tweets per hash-allocated region and agreement-rule label."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    labelled = scoring.classify_agreement(wh.tweets.select("tweet_id", "text"), wh.lexicon, model, inline=inline)
    counts = cnt.count_by(allocate(labelled, wh.slots, seed), ["region", "label"])
    return _publish(wh, counts, ["region", "label"], "agreement-by-region-slot", out)


def sum_counts(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-capture-day (region, label) counts merged into one count per key.

    Each capture day's rows form one batch; the batch tables come from one
    aggregation keyed by capture day and are then summed over the batches.
    """
    wh = Warehouse(spark, folder)
    batched = _slot_labelled(wh, seed).withColumn("batch", utc_date("captured_at"))
    per_batch = cnt.count_by(batched, ["batch", "region", "label"])
    return cnt.sum_counts(per_batch, ["region", "label"])


# ---------------------------------------------------------------- reports


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per UTC posting day with one count column per label."""
    return reports.daily_sentiment(_labelled(Warehouse(spark, folder)))


def sentiment_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's signed and absolute positive-negative gap."""
    gap = reports.sentiment_gap(daily_sentiment(spark, folder))
    return gap.select("day", POSITIVE, NEGATIVE, "gap_pct", "abs_gap_pct")


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's gap change since the previous observed day and the leading side."""
    trend = reports.sentiment_trend(reports.sentiment_gap(daily_sentiment(spark, folder)))
    return trend.select("day", "gap_pct", "gap_change", "leader")


def daily_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published daily table: counts, gap, its change and the leader."""
    return reports.daily_sentiment_report(_labelled(Warehouse(spark, folder)))


def daily_sentiment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per UTC posting day, author region and label."""
    labelled = reports.with_day(_labelled(Warehouse(spark, folder)))
    return cnt.count_by(labelled, ["day", "region", "label"])


def region_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per author region: label counts, gap and leading side."""
    return reports.region_gap(_labelled(Warehouse(spark, folder)))


def daily_agreement_sentiment(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tweets per UTC posting day under the agreement rule."""
    return reports.daily_sentiment(_agreement(Warehouse(spark, folder), model_id))


def daily_emoticon_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per UTC posting day and emoticon label."""
    labelled = tables.tweets(spark, folder).select(
        utc_date("created_at").alias("day"), emoticon_label_col("text").alias("label"))
    return cnt.label_columns(labelled, ["day"], labels=(POSITIVE, NEGATIVE, NEUTRAL))


def top_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent own-polarity lexicon words in positive and negative tweets."""
    wh = Warehouse(spark, folder)
    return reports.top_keywords(wh.tweets.select("text"), wh.lexicon, k)


def top_keywords_by_day(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The keyword report per UTC posting day."""
    wh = Warehouse(spark, folder)
    return reports.top_keywords_by_day(wh.tweets.select("created_at", "text"), wh.lexicon, k)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per lexicon score value."""
    wh = Warehouse(spark, folder)
    return reports.score_histogram(scoring.lexicon_score(wh.tweets.select("text"), wh.lexicon))


def lexicon_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lexicon entry and the tweets containing it."""
    wh = Warehouse(spark, folder)
    return reports.lexicon_word_counts(wh.tweets.select("text"), wh.lexicon)


def word_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word: positive and negative emoticon tweets containing it."""
    wh = Warehouse(spark, folder)
    return reports.word_influence(wh.tweets.select("text"), wh.lexicon)


def emoticon_lexicon_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per (emoticon label, sign-rule label) pair."""
    wh = Warehouse(spark, folder)
    labelled = scoring.sign_labels(wh.tweets.select("text"), wh.lexicon).withColumn(
        "emoticon_label", emoticon_label_col("text"))
    return cnt.count_by(labelled, ["emoticon_label", "label"])


def rule_crosstab(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Tweets per (sign-rule label, agreement-rule label) pair under a stored model."""
    wh = Warehouse(spark, folder)
    model, inline = wh.inline_model(model_id)
    hybrid = scoring.classify_hybrid(wh.tweets.select("text"), wh.lexicon, model, inline=inline)
    pairs = hybrid.select(F.col("label").alias("lexicon_label"),
                          scoring.agreement_label(F.col("label"), F.col("bayes_agrees")).alias("agreement_label"))
    return cnt.count_by(pairs, ["lexicon_label", "agreement_label"])


def approx_top_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top keywords per label estimated from a fixed-size count-min sketch."""
    wh = Warehouse(spark, folder)
    return sketches.approx_top_keywords(wh.tweets.select("text"), wh.lexicon, k)


def approx_distinct_authors_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per sign-rule label (HyperLogLog++)."""
    wh = Warehouse(spark, folder)
    labelled = scoring.sign_labels(wh.tweets.select("user_id", "text"), wh.lexicon)
    return sketches.approx_distinct_by(labelled, ["label"], "user_id", "authors_est")


def origin_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per region of origin, matched from the author's place text, and label."""
    wh = Warehouse(spark, folder)
    labelled = scoring.sign_labels(wh.tweets.select("region", "text"), wh.lexicon)
    return origin_counts(labelled, wh.slots)



def upsert_daily_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Keeps a stored (day, label) count table current, one capture day at a time.

    Batches are the UTC capture days in date order; each batch's rows are
    labelled, counted per posting day and label, and merged into the store.
    Batches already recorded in the store are skipped, so re-running resumes
    after the last applied batch. The counts of all pending batches come from
    one scan and one aggregation; only the small per-batch merges run in order.
    """
    wh = Warehouse(spark, folder)
    counts_store = batches.CountStore(spark, store or wh.output("daily-counts-store"), ["day", "label"])
    days = batches.pending_days(wh.tweets, "captured_at", counts_store.applied)
    # Days that are in the store already are not read: the range reaches the scan.
    tweets = wh.tweets.select("created_at", "captured_at", "text").where(
        batches.day_range("captured_at", days[0], days[-1]) if days else F.lit(False))
    labelled = reports.with_day(scoring.sign_labels(tweets, wh.lexicon)).withColumn(
        "batch", utc_date("captured_at"))
    pending = labelled.where(F.col("batch").isin(*days)) if days else labelled
    per_batch = sinks.materialize(cnt.count_by(pending, ["batch", "day", "label"]),
                                  wh.output("daily-counts-batches"))
    for day in days:
        counts_store.apply(day, per_batch.where(F.col("batch") == F.lit(day)))
    stored = counts_store.table()
    if stored is None:
        return spark.createDataFrame([], "day DATE, label STRING, n BIGINT, last_batch DATE")
    return stored.select("day", "label", "n", "last_batch")


def unique_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tweets per sign-rule label: re-captures and repeated rows count once."""
    wh = Warehouse(spark, folder)
    # Label first (map-side), so the de-duplicating shuffle carries only id, time and label.
    labelled = scoring.sign_labels(wh.tweets.select("tweet_id", "captured_at", "text"), wh.lexicon)
    unique = reports.latest_captures(labelled.select("tweet_id", "captured_at", "label"))
    return cnt.count_by(unique, ["label"])


def sentiment_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per language tag (NULL as one group) and sign-rule label."""
    wh = Warehouse(spark, folder)
    return cnt.count_by(scoring.sign_labels(wh.tweets.select("lang", "text"), wh.lexicon), ["lang", "label"])


def capture_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting day: rows, capture-delay percentiles, the maximum and rows past the late cutoff."""
    return reports.capture_delays(tables.tweets(spark, folder))


def author_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: rows per sign-rule label, the total and the dominant label.

    The dominant label is the most frequent one, ties broken in the order
    positive, negative, neutral. Partial aggregation keeps a high-volume
    account to one partial row per task.
    """
    wh = Warehouse(spark, folder)
    per_author = cnt.label_columns(scoring.sign_labels(wh.tweets.select("user_id", "text"), wh.lexicon),
                                   ["user_id"])
    total = F.col(POSITIVE) + F.col(NEGATIVE) + F.col(NEUTRAL)
    dominant = (F.when((F.col(POSITIVE) >= F.col(NEGATIVE)) & (F.col(POSITIVE) >= F.col(NEUTRAL)), F.lit(POSITIVE))
                .when(F.col(NEGATIVE) >= F.col(NEUTRAL), F.lit(NEGATIVE))
                .otherwise(F.lit(NEUTRAL)))
    return per_author.select("user_id", POSITIVE, NEGATIVE, NEUTRAL, total.alias("n"), dominant.alias("dominant"))


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per UTC posting hour with one count column per label, for intraday trends."""
    labelled = _labelled(Warehouse(spark, folder)).withColumn("hour", utc_hour("created_at"))
    return cnt.label_columns(labelled, ["hour"])
