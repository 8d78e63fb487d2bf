"""Brute-force SQL statements of what the jobs compute, for checking them.

Each constant is one SQL query over the warehouse tables registered as views
under their table names (``tweets_raw``, ``lexicon_lines``, ...), written in
the DuckDB dialect. They compute the same results as the Spark jobs by the
most direct route (explode every tweet, join, group back per row) and serve
as an independent statement of the semantics in the tests.
"""

from __future__ import annotations

_LEXICON = """lexicon AS (
  SELECT DISTINCT line AS word, list_name AS polarity FROM lexicon_lines
  WHERE list_name IN ('positive', 'negative') AND NOT regexp_matches(line, '^\\s*$'))"""

_TWEETS = """tw AS (SELECT *, row_number() OVER () AS rid FROM tweets_raw)"""

_TOKENS = """toks AS (
  SELECT rid, unnest(string_split(coalesce(text, ''), ' ')) AS word FROM tw)"""

_SCORED = """hitsum AS (
  SELECT rid, count_if(polarity = 'positive') AS p, count_if(polarity = 'negative') AS n
  FROM toks JOIN lexicon USING (word) GROUP BY rid),
scored AS (
  SELECT tw.*, CAST(coalesce(p, 0) AS BIGINT) AS pos_hits, CAST(coalesce(n, 0) AS BIGINT) AS neg_hits,
         CAST(coalesce(p, 0) - coalesce(n, 0) AS BIGINT) AS score,
         CASE WHEN coalesce(p, 0) > coalesce(n, 0) THEN 'positive'
              WHEN coalesce(p, 0) < coalesce(n, 0) THEN 'negative' ELSE 'neutral' END AS label
  FROM tw LEFT JOIN hitsum USING (rid))"""

_EMOTICON = """CASE WHEN contains(text, ':)') OR contains(text, ':-)') OR contains(text, ':D') THEN 'positive'
     WHEN contains(text, ':(') OR contains(text, ':-(') THEN 'negative' ELSE 'neutral' END"""

_FREQ = """fields AS (
  SELECT model_id, line_no, line, regexp_extract_all(line, '[^ \\t]+') AS f FROM model_lines),
accepted AS (
  SELECT model_id, line_no, f[1] AS word,
         CASE WHEN len(f) >= 2 THEN CAST(f[2] AS BIGINT) ELSE 0 END AS freq
  FROM fields WHERE len(f) >= 1 AND (len(f) < 2 OR regexp_full_match(f[2], '[0-9]{1,18}'))),
freq AS (
  SELECT model_id, word, arg_max(freq, line_no) AS freq FROM accepted GROUP BY model_id, word)"""

_UTC_DAY = "CAST(timezone('UTC', {col}) AS DATE)"


def _bayes(model_filter: str, runs_source: str = "model_runs") -> str:
    """CTEs ``runs`` and ``bayes`` (rid, model_id, log_pos, log_neg) for the chosen models."""
    return f"""runs AS (SELECT model_id, n_pos, n_neg, n_total FROM {runs_source} WHERE {model_filter}),
bhits AS (
  SELECT toks.rid, runs.model_id, lexicon.polarity, freq.freq
  FROM toks JOIN lexicon USING (word) CROSS JOIN runs
  JOIN freq ON freq.model_id = runs.model_id AND freq.word = toks.word),
bsum AS (
  SELECT b.rid, b.model_id,
    sum(CASE WHEN polarity = 'positive' AND freq > 0 THEN ln(freq / CAST(r.n_pos AS DOUBLE)) END) AS sp,
    bool_or(polarity = 'positive' AND freq = 0) AS zp,
    sum(CASE WHEN polarity = 'negative' AND freq > 0 THEN ln(freq / CAST(r.n_neg AS DOUBLE)) END) AS sn,
    bool_or(polarity = 'negative' AND freq = 0) AS zn
  FROM bhits b JOIN runs r USING (model_id) GROUP BY b.rid, b.model_id),
bayes AS (
  SELECT s.rid, r.model_id,
    CASE WHEN r.n_pos = 0 OR coalesce(b.zp, false) THEN CAST('-inf' AS DOUBLE)
         ELSE ln(r.n_pos / CAST(r.n_total AS DOUBLE)) + coalesce(b.sp, 0) END AS log_pos,
    CASE WHEN r.n_neg = 0 OR coalesce(b.zn, false) THEN CAST('-inf' AS DOUBLE)
         ELSE ln(r.n_neg / CAST(r.n_total AS DOUBLE)) + coalesce(b.sn, 0) END AS log_neg
  FROM scored s CROSS JOIN runs r LEFT JOIN bsum b ON b.rid = s.rid AND b.model_id = r.model_id),
hybrid AS (
  SELECT s.*, bayes.model_id, bayes.log_pos, bayes.log_neg,
    (s.score > 0 AND bayes.log_pos > bayes.log_neg + 1e-9)
      OR (s.score < 0 AND bayes.log_neg > bayes.log_pos + 1e-9) AS bayes_agrees
  FROM scored s JOIN bayes USING (rid)),
agreement AS (
  SELECT *, CASE WHEN bayes_agrees THEN label ELSE 'neutral' END AS agreement_label FROM hybrid)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (_LEXICON, _TWEETS, _TOKENS, _SCORED)
_M502 = _bayes("model_id = 502")
_SLOT = "CAST(('0x' || substr(md5('42:' || CAST(tweet_id AS VARCHAR)), 1, 8)) AS BIGINT) % (SELECT count(*) FROM region_slots)"

TOKENS = """SELECT tweet_id, captured_at, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT tweet_id, captured_at, unnest(string_split(text, ' ')) AS word,
         generate_subscripts(string_split(text, ' '), 1) AS pos
  FROM tweets_raw WHERE text IS NOT NULL) WHERE word <> ''"""

EMOTICON_LABELS = f"SELECT tweet_id, captured_at, {_EMOTICON} AS emoticon_label FROM tweets_raw"

LEXICON_ENTRIES = _with(_LEXICON) + "SELECT word, polarity FROM lexicon"

LEXICON_HITS = _with(_LEXICON) + f"""SELECT t.tweet_id, t.captured_at, t.pos, t.word, lexicon.polarity
FROM ({TOKENS}) t JOIN lexicon USING (word)"""

_LABELLED_TOKENS = f"""SELECT tweet_id, captured_at, CAST(pos - 1 AS INTEGER) AS pos, word, emo FROM (
  SELECT tweet_id, captured_at, {_EMOTICON} AS emo, unnest(string_split(text, ' ')) AS word,
         generate_subscripts(string_split(text, ' '), 1) AS pos
  FROM tweets_raw WHERE text IS NOT NULL) WHERE word <> ''"""

TRAINING_HITS = _with(_LEXICON) + f"""SELECT t.tweet_id, t.captured_at, t.pos, t.word, lexicon.polarity
FROM ({_LABELLED_TOKENS}) t JOIN lexicon ON lexicon.word = t.word AND lexicon.polarity = t.emo"""

LEXICON_SCORES = _with(*_BASE) + "SELECT tweet_id, captured_at, pos_hits, neg_hits, score FROM scored"

SIGN_LABELS = _with(*_BASE) + "SELECT tweet_id, captured_at, score, label FROM scored"

SENTIMENT_COUNTS = _with(*_BASE) + "SELECT label, count(*) AS n FROM scored GROUP BY label"

WORD_FREQUENCIES = _with(_FREQ) + "SELECT model_id, word, freq FROM freq"

MODEL_PRIORS = _with(_FREQ) + """SELECT r.model_id, r.n_pos, r.n_neg, r.n_total,
  CASE WHEN r.n_total = 0 THEN NULL ELSE r.n_pos / CAST(r.n_total AS DOUBLE) END AS prior_pos,
  CASE WHEN r.n_total = 0 THEN NULL ELSE r.n_neg / CAST(r.n_total AS DOUBLE) END AS prior_neg,
  CAST(coalesce(w.n, 0) AS BIGINT) AS n_words
FROM model_runs r LEFT JOIN (SELECT model_id, count(*) AS n FROM freq GROUP BY model_id) w USING (model_id)"""

ATTACHED_FREQUENCIES = _with(_LEXICON, _FREQ) + f"""SELECT t.tweet_id, t.captured_at, t.pos, t.word, lexicon.polarity, f.freq
FROM ({TOKENS}) t JOIN lexicon USING (word)
LEFT JOIN (SELECT word, freq FROM freq WHERE model_id = 502) f USING (word)"""

BAYES_SCORES = _with(*_BASE, _FREQ, _M502) + "SELECT tweet_id, captured_at, log_pos, log_neg FROM hybrid"

HYBRID_LABELS = _with(*_BASE, _FREQ, _M502) + \
    "SELECT tweet_id, captured_at, score, log_pos, log_neg, bayes_agrees, label FROM hybrid"

AGREEMENT_LABELS = _with(*_BASE, _FREQ, _M502) + \
    "SELECT tweet_id, captured_at, agreement_label AS label FROM agreement"

AGREEMENT_COUNTS = _with(*_BASE, _FREQ, _M502) + \
    "SELECT agreement_label AS label, count(*) AS n FROM agreement GROUP BY 1"

AGREEMENT_COUNTS_BY_MODEL = _with(*_BASE, _FREQ, _bayes("TRUE")) + \
    "SELECT CAST(model_id AS BIGINT) AS model_id, agreement_label AS label, count(*) AS n FROM agreement GROUP BY 1, 2"

HYBRID_COUNTS = _with(*_BASE, _FREQ, _M502) + \
    "SELECT label, bayes_agrees, count(*) AS n FROM hybrid GROUP BY 1, 2"

RULE_CROSSTAB = _with(*_BASE, _FREQ, _M502) + \
    "SELECT label AS lexicon_label, agreement_label, count(*) AS n FROM agreement GROUP BY 1, 2"

DAILY_AGREEMENT = _with(*_BASE, _FREQ, _M502) + f"""SELECT {_UTC_DAY.format(col='created_at')} AS day,
  count_if(agreement_label = 'neutral') AS neutral, count_if(agreement_label = 'negative') AS negative,
  count_if(agreement_label = 'positive') AS positive
FROM agreement GROUP BY 1"""

AGREEMENT_BY_REGION_SLOT = _with(*_BASE, _FREQ, _M502) + f"""SELECT s.region, a.agreement_label AS label, count(*) AS n
FROM agreement a JOIN region_slots s ON s.slot = {_SLOT.replace('tweet_id', 'a.tweet_id')} GROUP BY 1, 2"""

REGION_SLOTS = f"""SELECT t.tweet_id, t.captured_at, CAST(s.slot AS INTEGER) AS slot, s.region
FROM tweets_raw t JOIN region_slots s ON s.slot = {_SLOT.replace('tweet_id', 't.tweet_id')}"""

EMOTICON_CLASS_COUNTS = f"SELECT {_EMOTICON} AS label, count(*) AS n FROM tweets_raw GROUP BY 1"

CLASS_PRIORS = f"""SELECT count_if(l = 'positive') AS n_pos, count_if(l = 'negative') AS n_neg, count(*) AS n_total,
  count_if(l = 'positive') / CAST(count(*) AS DOUBLE) AS prior_pos,
  count_if(l = 'negative') / CAST(count(*) AS DOUBLE) AS prior_neg
FROM (SELECT {_EMOTICON} AS l FROM tweets_raw)"""

LEARNED_FREQUENCIES = _with(_LEXICON) + f"""SELECT t.word, count(*) AS freq
FROM ({_LABELLED_TOKENS}) t JOIN lexicon ON lexicon.word = t.word AND lexicon.polarity = t.emo
GROUP BY t.word"""

SENTIMENT_BY_REGION = _with(*_BASE) + "SELECT region, label, count(*) AS n FROM scored GROUP BY 1, 2"

SENTIMENT_BY_REGION_SLOT = _with(*_BASE) + f"""SELECT s.region, c.label, count(*) AS n
FROM scored c JOIN region_slots s ON s.slot = {_SLOT.replace('tweet_id', 'c.tweet_id')} GROUP BY 1, 2"""

REGION_COUNT_LINES = f"SELECT region || '-' || label || chr(9) || CAST(n AS VARCHAR) AS line FROM ({SENTIMENT_BY_REGION_SLOT})"

DAILY_SENTIMENT = _with(*_BASE) + f"""SELECT {_UTC_DAY.format(col='created_at')} AS day,
  count_if(label = 'neutral') AS neutral, count_if(label = 'negative') AS negative,
  count_if(label = 'positive') AS positive
FROM scored GROUP BY 1"""

SENTIMENT_GAP = f"""SELECT day, positive, negative,
  CASE WHEN positive + negative = 0 THEN NULL ELSE 100.0 * (positive - negative) / (positive + negative) END AS gap_pct,
  CAST(round(abs(CASE WHEN positive + negative = 0 THEN NULL
                      ELSE 100.0 * (positive - negative) / (positive + negative) END)) AS BIGINT) AS abs_gap_pct
FROM ({DAILY_SENTIMENT})"""

SENTIMENT_TREND = f"""SELECT day, gap_pct, gap_pct - lag(gap_pct) OVER (ORDER BY day) AS gap_change,
  CASE WHEN positive > negative THEN 'positive' WHEN positive < negative THEN 'negative' ELSE 'tie' END AS leader
FROM ({SENTIMENT_GAP})"""

DAILY_SENTIMENT_REPORT = f"""SELECT d.day, d.neutral, d.negative, d.positive, g.gap_pct, g.abs_gap_pct, t.gap_change, t.leader
FROM ({DAILY_SENTIMENT}) d JOIN ({SENTIMENT_GAP}) g USING (day) JOIN ({SENTIMENT_TREND}) t USING (day)"""

DAILY_SENTIMENT_BY_REGION = _with(*_BASE) + \
    f"SELECT {_UTC_DAY.format(col='created_at')} AS day, region, label, count(*) AS n FROM scored GROUP BY 1, 2, 3"

REGION_GAP = _with(*_BASE) + """SELECT region, count_if(label = 'neutral') AS neutral,
  count_if(label = 'negative') AS negative, count_if(label = 'positive') AS positive,
  CASE WHEN count_if(label <> 'neutral') = 0 THEN NULL
       ELSE 100.0 * (count_if(label = 'positive') - count_if(label = 'negative')) / count_if(label <> 'neutral') END AS gap_pct,
  CASE WHEN count_if(label = 'positive') > count_if(label = 'negative') THEN 'positive'
       WHEN count_if(label = 'positive') < count_if(label = 'negative') THEN 'negative' ELSE 'tie' END AS leader
FROM scored GROUP BY region"""

DAILY_EMOTICON_CLASS_COUNTS = f"""SELECT {_UTC_DAY.format(col='created_at')} AS day,
  count_if(l = 'positive') AS positive, count_if(l = 'negative') AS negative, count_if(l = 'neutral') AS neutral
FROM (SELECT created_at, {_EMOTICON} AS l FROM tweets_raw) GROUP BY 1"""

_OWN_HITS = """own AS (
  SELECT s.rid, s.created_at, s.label, toks.word FROM scored s JOIN toks USING (rid)
  JOIN lexicon ON lexicon.word = toks.word AND lexicon.polarity = s.label)"""

TOP_KEYWORDS = _with(*_BASE, _OWN_HITS) + """SELECT label, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT label, word, count(*) AS n,
         row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, word COLLATE "binary") AS rank
  FROM own GROUP BY label, word) WHERE rank <= 10"""

TOP_KEYWORDS_BY_DAY = _with(*_BASE, _OWN_HITS) + f"""SELECT day, label, word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {_UTC_DAY.format(col='created_at')} AS day, label, word, count(*) AS n,
         row_number() OVER (PARTITION BY {_UTC_DAY.format(col='created_at')}, label
                            ORDER BY count(*) DESC, word COLLATE "binary") AS rank
  FROM own GROUP BY 1, 2, 3) WHERE rank <= 5"""

SCORE_HISTOGRAM = _with(*_BASE) + "SELECT score, count(*) AS n FROM scored GROUP BY score"

LEXICON_WORD_COUNTS = _with(_LEXICON, _TWEETS, _TOKENS) + """SELECT word, polarity, count(*) AS n,
  count(DISTINCT rid) AS tweets FROM toks JOIN lexicon USING (word) GROUP BY word, polarity"""

WORD_INFLUENCE = _with(_LEXICON, _TWEETS, _TOKENS) + f"""SELECT word, count_if(l = 'positive') AS pos_tweets,
  count_if(l = 'negative') AS neg_tweets,
  count_if(l = 'positive') / CAST(count(*) AS DOUBLE) AS pos_share
FROM (SELECT DISTINCT toks.rid, toks.word, e.l FROM toks
      JOIN (SELECT DISTINCT word FROM lexicon) USING (word)
      JOIN (SELECT rid, {_EMOTICON} AS l FROM tw) e USING (rid)
      WHERE e.l <> 'neutral') GROUP BY word"""

EMOTICON_LEXICON_CROSSTAB = _with(*_BASE) + \
    f"SELECT {_EMOTICON} AS emoticon_label, label, count(*) AS n FROM scored GROUP BY 1, 2"

UPSERTED_DAILY_COUNTS = _with(*_BASE) + f"""SELECT {_UTC_DAY.format(col='created_at')} AS day, label, count(*) AS n,
  max({_UTC_DAY.format(col='captured_at')}) AS last_batch
FROM scored GROUP BY 1, 2"""

STREAMED_DAILY_LABEL_COUNTS = _with(*_BASE) + \
    f"SELECT {_UTC_DAY.format(col='created_at')} AS day, label, count(*) AS n FROM scored GROUP BY 1, 2"

LATE_CUTOFF_DAILY_COUNTS = _with(*_BASE) + f"""SELECT {_UTC_DAY.format(col='created_at')} AS day, label, count(*) AS n
FROM scored
WHERE timezone('UTC', captured_at) <= CAST({_UTC_DAY.format(col='created_at')} AS TIMESTAMP) + INTERVAL 2 DAY
GROUP BY 1, 2"""


def trained_hybrid(corpus: str) -> str:
    """Hybrid labels of every stored tweet under a model learned from ``corpus``.

    ``corpus`` is a query returning one ``text`` column: the training tweets.
    """
    learned = f"""corpus AS ({corpus}),
corpus_labels AS (SELECT text, {_EMOTICON} AS emo FROM corpus),
learned_runs AS (
  SELECT 0 AS model_id, count_if(emo = 'positive') AS n_pos, count_if(emo = 'negative') AS n_neg,
         count(*) AS n_total FROM corpus_labels),
corpus_tokens AS (SELECT emo, unnest(string_split(coalesce(text, ''), ' ')) AS word FROM corpus_labels),
freq AS (
  SELECT 0 AS model_id, t.word, count(*) AS freq
  FROM corpus_tokens t JOIN lexicon ON lexicon.word = t.word AND lexicon.polarity = t.emo GROUP BY t.word)"""
    return _with(*_BASE, learned, _bayes("TRUE", "learned_runs"))


TRAINED_HYBRID_LABELS = trained_hybrid("SELECT text FROM tweets_raw") + \
    "SELECT tweet_id, captured_at, score, log_pos, log_neg, bayes_agrees, label FROM hybrid"

TRAINED_AGREEMENT_COUNTS = trained_hybrid("SELECT text FROM tweets_raw") + \
    "SELECT agreement_label AS label, count(*) AS n FROM agreement GROUP BY 1"

UNIQUE_SENTIMENT_COUNTS = _with(_LEXICON, """tw AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT DISTINCT ON (tweet_id) tweet_id, text FROM tweets_raw ORDER BY tweet_id, captured_at DESC))""",
  _TOKENS, _SCORED) + "SELECT label, count(*) AS n FROM scored GROUP BY label"

SENTIMENT_BY_LANGUAGE = _with(*_BASE) + "SELECT lang, label, count(*) AS n FROM scored GROUP BY 1, 2"

AUTHOR_SENTIMENT_SUMMARY = _with(*_BASE) + """SELECT user_id, positive, negative, neutral,
  positive + negative + neutral AS n,
  CASE WHEN positive >= negative AND positive >= neutral THEN 'positive'
       WHEN negative >= neutral THEN 'negative' ELSE 'neutral' END AS dominant
FROM (SELECT user_id, count_if(label = 'positive') AS positive, count_if(label = 'negative') AS negative,
             count_if(label = 'neutral') AS neutral FROM scored GROUP BY user_id)"""

HOURLY_SENTIMENT = _with(*_BASE) + """SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour,
  count_if(label = 'neutral') AS neutral, count_if(label = 'negative') AS negative,
  count_if(label = 'positive') AS positive
FROM scored GROUP BY 1"""


def hybrid_lines(lines: str) -> str:
    """Hybrid-rule counts of text lines under model 502, with carriage returns at the end of list entries dropped.

    ``lines`` is a query with a ``line`` column.
    """
    plain = _LEXICON.replace("line AS word", "regexp_replace(line, '\\r$', '') AS word")
    return _with(plain, f"tw AS (SELECT row_number() OVER () AS rid, line AS text FROM ({lines}))", _TOKENS, _SCORED,
                 _FREQ, _M502) + "SELECT label, bayes_agrees, count(*) AS n FROM hybrid GROUP BY ALL"
