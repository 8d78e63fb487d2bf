"""Per-tweet scores and labels: lexicon score, Bayes-style scores, three rules.

Lexicon score: +1 for every token equal to a positive entry, -1 for every
token equal to a negative entry (a word on both lists adds both).

Bayes-style scores, for class c in {pos, neg}::

    log_c = ln(n_c / n_total) + sum over hits of list c with a trained
            frequency of ln(freq / n_c)

Hits whose word the model lacks are skipped; a zero frequency, or a class
with no training tweets, makes ``log_c`` -Infinity. There is no smoothing.
Working in logs keeps long tweets from underflowing to zero.

Rules: the sign rule labels by the sign of the score; the hybrid rule keeps
that label and records whether the Bayes scores agree (``bayes_agrees``);
the agreement rule labels a side only when they agree, else neutral.

When the lexicon and model passed their size checks, every expression here
is a built-in higher-order function over the tweet's token array with the
word tables inlined as constants (see ``moodlens.functions.constants``):
scoring is then a map-only stage with no shuffle. Larger tables fall back to
an explode, join and per-row aggregation plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.constants import MAX_INLINE_ENTRIES, bucket_count, lookup_sql, raw_literals
from moodlens.functions.labels import BAYES_MARGIN, NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.sums import from_units, in_units
from moodlens.functions.text import pieces, sign_label
from moodlens.session import new_folder
from moodlens.sources.lexicon import Lexicon
from moodlens.sources.sinks import materialize

NEG_INF_SQL = "CAST('-Infinity' AS DOUBLE)"


@dataclass(frozen=True)
class BayesModel:
    """Word frequencies (word, freq) and the class counts behind the priors."""

    freq: DataFrame
    n_pos: int
    n_neg: int
    n_total: int


@dataclass(frozen=True)
class InlineModel:
    """A model's frequencies for lexicon words, ready to inline into a plan."""

    model: BayesModel
    rows: tuple[tuple[str, int, int], ...]
    n_buckets: int


def prepare_model(model: BayesModel, lexicon: Lexicon,
                  max_inline: int = MAX_INLINE_ENTRIES) -> InlineModel | None:
    """Collects the model's frequencies of lexicon words if they fit the bound.

    Only words on a list are ever looked up, so the model is first reduced
    to them; at most ``max_inline + 1`` rows reach the driver.
    """
    if not lexicon.inline:
        return None
    relevant = (model.freq.select("word", "freq").where(F.expr(lexicon.any_member_sql("word")))
                .withColumn("_hash", F.xxhash64("word")))
    rows = relevant.limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        return None
    return InlineModel(model, tuple((r.word, int(r.freq), int(r._hash)) for r in rows), bucket_count(len(rows)))


def prepare_models(freq: DataFrame, runs: DataFrame, lexicon: Lexicon,
                   max_inline: int = MAX_INLINE_ENTRIES) -> dict[int, tuple[BayesModel, InlineModel | None]]:
    """Every model of (model_id, word, freq) and (model_id, n_pos, n_neg, n_total) tables.

    Two small jobs collect all run rows and all models' frequencies of list
    words (at most ``max_inline + 1`` rows); a model gets no inline form when
    the total exceeds the bound.
    """
    run_rows = runs.select("model_id", "n_pos", "n_neg", "n_total").collect()
    models = {int(r.model_id): BayesModel(freq.where(F.col("model_id") == F.lit(int(r.model_id)))
                                          .select("word", "freq"), int(r.n_pos), int(r.n_neg), int(r.n_total))
              for r in run_rows}
    if not lexicon.inline or not models:
        return {k: (m, None) for k, m in models.items()}
    relevant = (freq.where(F.expr(lexicon.any_member_sql("word")))
                .select("model_id", "word", "freq", F.xxhash64("word").alias("_hash")))
    rows = relevant.limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        return {k: (m, None) for k, m in models.items()}
    per_model: dict[int, list[tuple[str, int, int]]] = {k: [] for k in models}
    for r in rows:
        if int(r.model_id) in per_model:
            per_model[int(r.model_id)].append((r.word, int(r.freq), int(r._hash)))
    return {k: (m, InlineModel(m, tuple(per_model[k]), bucket_count(len(per_model[k]))))
            for k, m in models.items()}


# ---------------------------------------------------------------- expressions


def _pieces_sql(text_col: str) -> str:
    """All space-separated pieces, empty ones included: lists hold no empty entry."""
    return f"split(coalesce(`{text_col}`, ''), ' ', -1)"


def score_sql(lexicon: Lexicon, text_col: str = "text") -> str:
    """SQL for the lexicon score alone, in one pass over the pieces.

    Each piece is tested once against both lists together; only hits are
    then tested per list.
    """
    return (f"aggregate(filter({_pieces_sql(text_col)}, t -> {lexicon.any_member_sql('t')}), CAST(0 AS BIGINT), "
            f"(acc, t) -> acc + IF({lexicon.member_sql('t', POSITIVE)}, 1L, 0L) "
            f"- IF({lexicon.member_sql('t', NEGATIVE)}, 1L, 0L))")


def hits_sql(lexicon: Lexicon, text_col: str = "text", inline: InlineModel | None = None) -> str:
    """SQL for the array of a tweet's lexicon hits, in token order.

    Each element is (w, p, n): the token and whether it is a positive and a
    negative entry; with a model, also f, the token's trained frequency or
    NULL. Every token is tested once against both lists together; only the
    hits are then tested per list and looked up in the model.
    """
    hits = f"filter({_pieces_sql(text_col)}, t -> {lexicon.any_member_sql('t')})"
    flagged = (f"transform({hits}, t -> named_struct('w', t, "
               f"'p', {lexicon.member_sql('t', POSITIVE)}, 'n', {lexicon.member_sql('t', NEGATIVE)}))")
    if inline is None:
        return flagged
    lookup = lookup_sql("h.w", inline.rows, inline.n_buckets, raw=raw_literals(lexicon.spark))
    return f"transform({flagged}, h -> named_struct('w', h.w, 'p', h.p, 'n', h.n, 'f', {lookup}))"


def hit_words(lexicon: Lexicon, polarity: str, text_col: str = "text") -> Column:
    """The tokens equal to entries of one list, in order, as an array."""
    return F.expr(f"filter({_pieces_sql(text_col)}, t -> {lexicon.member_sql('t', polarity)})")


def _count_hits(hits: str, flag: str) -> Column:
    return F.expr(f"CAST(size(filter({hits}, x -> x.{flag})) AS BIGINT)")


def _log_score(hits: str, model: BayesModel, polarity: str) -> Column:
    n_c = model.n_pos if polarity == POSITIVE else model.n_neg
    if n_c <= 0 or model.n_total <= 0:
        return F.expr(NEG_INF_SQL)
    flag = "p" if polarity == POSITIVE else "n"
    factors = (f"aggregate(filter({hits}, x -> x.{flag} AND x.f IS NOT NULL), CAST(0 AS DOUBLE), "
               f"(acc, x) -> acc + CASE WHEN x.f = 0 THEN {NEG_INF_SQL} "
               f"ELSE ln(x.f / CAST({n_c} AS DOUBLE)) END)")
    prior = f"ln(CAST({n_c} AS DOUBLE) / CAST({model.n_total} AS DOUBLE))"
    return F.expr(f"{prior} + {factors}")


def own_polarity_hits(label: str, hits: str = "_hits") -> Column:
    """Hit words whose list matches the label: positive entries of positive rows, and so on."""
    return F.expr(f"transform(filter({hits}, x -> CASE {label} WHEN 'positive' THEN x.p "
                  f"WHEN 'negative' THEN x.n ELSE false END), x -> x.w)")


def with_hits(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds the hit array ``_hits``, the score and the sign-rule label."""
    out = tweets.withColumn("_hits", F.expr(hits_sql(lexicon, text_col)))
    out = out.withColumn("score", _count_hits("_hits", "p") - _count_hits("_hits", "n"))
    return out.withColumn("label", sign_label("score"))


def inline_scores(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text",
                  inline: InlineModel | None = None, prefix: str = "") -> DataFrame:
    """Adds pos_hits, neg_hits and, with a model, log_pos and log_neg.

    The hit array is computed once per row in its own projection, and the
    counts and sums are read from it.
    """
    hits_col = f"_hits{prefix}"
    out = tweets.withColumn(hits_col, F.expr(hits_sql(lexicon, text_col, inline)))
    cols = {f"{prefix}pos_hits": _count_hits(hits_col, "p"), f"{prefix}neg_hits": _count_hits(hits_col, "n")}
    if inline is not None:
        cols[f"{prefix}log_pos"] = _log_score(hits_col, inline.model, POSITIVE)
        cols[f"{prefix}log_neg"] = _log_score(hits_col, inline.model, NEGATIVE)
    return out.withColumns(cols).drop(hits_col)


def agrees(score: Column, log_pos: Column, log_neg: Column) -> Column:
    """True when the Bayes scores favour the side the lexicon score picks."""
    return (((score > 0) & (log_pos > log_neg + F.lit(BAYES_MARGIN)))
            | ((score < 0) & (log_neg > log_pos + F.lit(BAYES_MARGIN))))


# ---------------------------------------------------------------- join plan


def _scores_by_join(tweets: DataFrame, lexicon: Lexicon, model: BayesModel | None,
                    text_col: str) -> DataFrame:
    """Fallback for tables too large to inline: explode, join, regroup per row.

    The rows are stored with their numbers first. Two branches of the plan use them,
    and rows that come from a shuffle could be numbered differently in each.
    """
    keyed = materialize(tweets.withColumn("_row", F.monotonically_increasing_id()),
                        new_folder(tweets.sparkSession, "keyed-tweets"))
    hits = (keyed.select("_row", F.explode(pieces(text_col)).alias("word"))
            .where(F.col("word") != F.lit(""))
            .join(lexicon.entries, "word"))
    aggs = [F.count_if(F.col("polarity") == POSITIVE).alias("pos_hits"),
            F.count_if(F.col("polarity") == NEGATIVE).alias("neg_hits")]
    if model is not None:
        hits = hits.join(model.freq.select("word", "freq"), "word", "left")
        for pol, n_c, name in ((POSITIVE, model.n_pos, "_sum_pos"), (NEGATIVE, model.n_neg, "_sum_neg")):
            mine = (F.col("polarity") == pol) & F.col("freq").isNotNull()
            factor = F.log(F.col("freq") / F.lit(float(max(n_c, 1))))
            aggs.append(from_units(F.sum(F.when(mine & (F.col("freq") > 0), in_units(factor)))).alias(name))
            aggs.append(F.max(mine & (F.col("freq") == 0)).alias(name + "_zero"))
    per_row = hits.groupBy("_row").agg(*aggs)
    out = keyed.join(per_row, "_row", "left")
    out = out.withColumn("pos_hits", F.coalesce("pos_hits", F.lit(0)).cast("bigint")) \
             .withColumn("neg_hits", F.coalesce("neg_hits", F.lit(0)).cast("bigint"))
    if model is not None:
        for n_c, name, col in ((model.n_pos, "_sum_pos", "log_pos"), (model.n_neg, "_sum_neg", "log_neg")):
            if n_c <= 0 or model.n_total <= 0:
                value = F.lit(float("-inf"))
            else:
                value = F.when(F.coalesce(F.col(name + "_zero"), F.lit(False)), F.lit(float("-inf"))) \
                    .otherwise(F.lit(math.log(n_c / model.n_total))
                               + F.coalesce(F.col(name), F.lit(0.0)))
            out = out.withColumn(col, value)
        out = out.drop("_sum_pos", "_sum_neg", "_sum_pos_zero", "_sum_neg_zero")
    return out.drop("_row")


# ---------------------------------------------------------------- operators


def lexicon_score(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds pos_hits, neg_hits and score = pos_hits - neg_hits to every row."""
    if lexicon.inline:
        out = inline_scores(tweets, lexicon, text_col)
    else:
        out = _scores_by_join(tweets, lexicon, None, text_col)
    return out.withColumn("score", F.col("pos_hits") - F.col("neg_hits"))


def bayes_scores(tweets: DataFrame, lexicon: Lexicon, model: BayesModel, text_col: str = "text",
                 inline: InlineModel | None = None) -> DataFrame:
    """Adds log_pos and log_neg under the model to every row."""
    inline = inline or prepare_model(model, lexicon)
    if inline is not None:
        return inline_scores(tweets, lexicon, text_col, inline).drop("pos_hits", "neg_hits")
    return _scores_by_join(tweets, lexicon, model, text_col).drop("pos_hits", "neg_hits")


def classify_lexicon(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds pos_hits, neg_hits, score and the sign-rule label."""
    return lexicon_score(tweets, lexicon, text_col).withColumn("label", sign_label("score"))


def sign_labels(tweets: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Adds only the sign-rule label, from a single pass over each tweet's pieces."""
    if not lexicon.inline:
        return classify_lexicon(tweets, lexicon, text_col).drop("pos_hits", "neg_hits", "score")
    return tweets.withColumn("label", sign_label(F.expr(score_sql(lexicon, text_col))))


def classify_hybrid(tweets: DataFrame, lexicon: Lexicon, model: BayesModel, text_col: str = "text",
                    inline: InlineModel | None = None) -> DataFrame:
    """Adds score, log_pos, log_neg, bayes_agrees and the sign-rule label.

    The label is written from the score alone, so plans that do not read the
    Bayes columns never compute them.
    """
    inline = inline or prepare_model(model, lexicon)
    if inline is not None and lexicon.inline:
        scored = inline_scores(tweets, lexicon, text_col, inline)
    else:
        scored = _scores_by_join(tweets, lexicon, model, text_col)
    scored = scored.withColumn("score", F.col("pos_hits") - F.col("neg_hits")).drop("pos_hits", "neg_hits")
    return scored.withColumns({
        "bayes_agrees": agrees(F.col("score"), F.col("log_pos"), F.col("log_neg")),
        "label": sign_label("score")})


def agreement_label(label: Column, bayes_agrees: Column) -> Column:
    return F.when(bayes_agrees, label).otherwise(F.lit(NEUTRAL))


def classify_agreement(tweets: DataFrame, lexicon: Lexicon, model: BayesModel, text_col: str = "text",
                       inline: InlineModel | None = None) -> DataFrame:
    """Adds the agreement-rule label: a side only when score and Bayes agree."""
    hybrid = classify_hybrid(tweets, lexicon, model, text_col, inline)
    return (hybrid.withColumn("label", agreement_label(F.col("label"), F.col("bayes_agrees")))
            .drop("score", "log_pos", "log_neg", "bayes_agrees"))


def agreement_labels_by_model(tweets: DataFrame, lexicon: Lexicon, models: dict[int, InlineModel],
                              text_col: str = "text") -> DataFrame:
    """One (model_id, label) row per tweet and model, from a single pass.

    The lexicon hits are found once; each model only adds its frequency
    lookup over the hits and its own pair of log scores.
    """
    out = tweets.withColumn("_hits", F.expr(hits_sql(lexicon, text_col)))
    out = out.withColumn("score", _count_hits("_hits", "p") - _count_hits("_hits", "n"))
    labels = []
    for i, (model_id, inline) in enumerate(sorted(models.items())):
        lookup = lookup_sql("h.w", inline.rows, inline.n_buckets, raw=raw_literals(lexicon.spark))
        name = f"_hits_{i}"
        out = out.withColumn(name, F.expr(
            f"transform(_hits, h -> named_struct('w', h.w, 'p', h.p, 'n', h.n, 'f', {lookup}))"))
        bayes_ok = agrees(F.col("score"), _log_score(name, inline.model, POSITIVE),
                          _log_score(name, inline.model, NEGATIVE))
        labels.append(F.struct(F.lit(model_id).cast("bigint").alias("model_id"),
                               agreement_label(sign_label("score"), bayes_ok).alias("label")))
    return out.select(F.explode(F.array(*labels)).alias("m")).select("m.*")


RULES = ("lexicon", "hybrid", "agreement")


def classify(tweets: DataFrame, lexicon: Lexicon, rule: str = "lexicon", model: BayesModel | None = None,
             text_col: str = "text") -> DataFrame:
    """Adds ``label`` under one of the three rules: 'lexicon', 'hybrid' or 'agreement'.

    The hybrid rule gives the same labels as the lexicon rule and also adds
    its Bayes columns; the other two need a model.
    """
    if rule == "lexicon":
        return classify_lexicon(tweets, lexicon, text_col)
    if model is None:
        raise ValueError(f"the {rule} rule needs a model")
    if rule == "hybrid":
        return classify_hybrid(tweets, lexicon, model, text_col)
    if rule == "agreement":
        return classify_agreement(tweets, lexicon, model, text_col)
    raise ValueError(f"unknown rule {rule!r}; expected one of {', '.join(RULES)}")
