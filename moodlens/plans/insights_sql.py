"""Brute-force SQL statements of what the jobs in ``moodlens.plans.insights`` compute, for checking them.

They are written in the DuckDB dialect over the warehouse tables, like ``moodlens.plans.reference_sql``.
"""

from __future__ import annotations

from moodlens.plans.reference_sql import SENTIMENT_GAP, _BASE, _EMOTICON, _LEXICON, _TOKENS, _TWEETS, _UTC_DAY, _with, trained_hybrid


def _naive_bayes(training: str = "TRUE") -> str:
    """CTEs ``words`` (rid, word), ``nb`` (word, weight) and ``prior`` over tweets ``tw`` and tokens ``toks``."""
    marks = " OR ".join(f"contains(word, '{e}')" for e in (":)", ":-)", ":D", ":(", ":-("))
    return f"""words AS (SELECT rid, word FROM toks WHERE word <> '' AND NOT ({marks})),
classes AS (SELECT rid, {_EMOTICON} AS emo FROM tw WHERE {training}),
seen AS (SELECT word, count_if(emo = 'positive') AS p, count_if(emo = 'negative') AS n
  FROM words JOIN classes USING (rid) WHERE emo <> 'neutral' GROUP BY word),
size AS (SELECT sum(p) AS tp, sum(n) AS tn, count(*) AS v FROM seen),
nb AS (SELECT word, ln(((p + 1) / (tp + v)) / ((n + 1) / (tn + v))) AS weight FROM seen CROSS JOIN size),
prior AS (SELECT CASE WHEN count_if(emo = 'positive') > 0 AND count_if(emo = 'negative') > 0
  THEN ln(count_if(emo = 'positive') / count_if(emo = 'negative')) END AS prior FROM classes),
odds AS (SELECT rid, sum(weight) AS w FROM words JOIN nb USING (word) GROUP BY rid),
judged AS (SELECT scored.*, prior + coalesce(w, 0) AS log_odds,
  CASE WHEN score > 0 AND prior + coalesce(w, 0) > 1e-9 THEN 'positive'
       WHEN score < 0 AND prior + coalesce(w, 0) < -1e-9 THEN 'negative' ELSE 'neutral' END AS nb_label
  FROM scored CROSS JOIN prior LEFT JOIN odds USING (rid))"""


NAIVE_BAYES_LABELS = _with(*_BASE, _naive_bayes()) + \
    "SELECT tweet_id, captured_at, score, log_odds, nb_label AS label FROM judged"

TWEET_WORD_INFLUENCE = _with(*_BASE, _naive_bayes()) + """SELECT tweet_id, captured_at, word, n, weight,
  CASE WHEN total > 0 THEN 100 * abs(weight) / total END AS influence_pct FROM (
  SELECT *, sum(abs(weight)) OVER (PARTITION BY rid) AS total FROM (
    SELECT rid, word, count(*) AS n, count(*) * any_value(weight) AS weight FROM words JOIN nb USING (word) GROUP BY rid, word))
JOIN tw USING (rid)"""

LEXICON_CANDIDATES = _with(*_BASE, _naive_bayes()) + """SELECT polarity, CAST(rank AS INTEGER) AS rank, word, p, n, z FROM (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY abs(z) DESC, word) AS rank FROM (
    SELECT *, CASE WHEN z > 0 THEN 'positive' ELSE 'negative' END AS polarity FROM (
      SELECT word, p, n, (p / np - n / nn) / nullif(sqrt(((p + n) / (np + nn)) * (1 - (p + n) / (np + nn)) * (1 / np + 1 / nn)), 0) AS z
      FROM (SELECT word, count(DISTINCT CASE WHEN emo = 'positive' THEN rid END) AS p,
                   count(DISTINCT CASE WHEN emo = 'negative' THEN rid END) AS n
            FROM words JOIN classes USING (rid) WHERE emo <> 'neutral' GROUP BY word)
      CROSS JOIN (SELECT nullif(count_if(emo = 'positive'), 0) AS np, nullif(count_if(emo = 'negative'), 0) AS nn FROM classes)
      WHERE word NOT IN (SELECT word FROM lexicon)) WHERE z <> 0)) WHERE rank <= 100"""

_RELEASE = "TIMESTAMPTZ '2026-03-12 00:00:00+00'"

HELD_OUT_EVALUATION = trained_hybrid(f"SELECT text FROM tweets_raw WHERE created_at < {_RELEASE}") + f""",
{_naive_bayes(f"created_at < {_RELEASE}")},
test AS (SELECT {_EMOTICON.replace('text', 'h.text')} AS truth, h.label AS lexicon,
    CASE WHEN h.bayes_agrees THEN h.label ELSE 'neutral' END AS agreement, j.nb_label AS naive_bayes
  FROM hybrid h JOIN judged j USING (rid) WHERE h.created_at >= {_RELEASE}),
long AS (UNPIVOT (SELECT * FROM test WHERE truth <> 'neutral') ON lexicon, agreement, naive_bayes INTO NAME rule VALUE found),
kinds AS (SELECT * FROM (VALUES ('lexicon'), ('agreement'), ('naive_bayes')) r(rule), (VALUES ('positive'), ('negative')) l(label)),
counts AS (SELECT rule, label, count_if(truth = label) AS a, count_if(found = label) AS p,
    count_if(truth = label AND found = label) AS c FROM kinds LEFT JOIN long USING (rule) GROUP BY rule, label)
SELECT rule, label, a, p, c, c / nullif(p, 0), c / nullif(a, 0), 2 * c / nullif(a + p, 0) FROM counts"""

STORED_TWEETS = f"""SELECT tweet_id, user_id, created_at, captured_at, lang, region, text,
  {_UTC_DAY.format(col='created_at')} AS day
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY captured_at DESC) AS age FROM tweets_raw) WHERE age = 1"""

_UNIQUE = """uniq AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY captured_at DESC) AS age FROM scored) WHERE age = 1)"""

AUTHOR_SESSIONS = _with(*_BASE, _UNIQUE) + """SELECT user_id, min(created_at), max(created_at), count(*),
  count_if(label = 'positive'), count_if(label = 'negative'), first(label ORDER BY created_at, tweet_id),
  last(label ORDER BY created_at, tweet_id), count_if(NOT starts AND label <> before) FROM (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS session FROM (
    SELECT *, lag(label) OVER w AS before, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE, TRUE) AS starts
    FROM uniq WINDOW w AS (PARTITION BY user_id ORDER BY created_at, tweet_id)))
GROUP BY user_id, session"""

_OPINION = """CASE WHEN count_if({p}) = 0 THEN 'none'
  WHEN count_if({p} AND label = 'positive') > count_if({p} AND label = 'negative') THEN 'positive'
  WHEN count_if({p} AND label = 'positive') < count_if({p} AND label = 'negative') THEN 'negative' ELSE 'neutral' END"""

AUTHOR_OPINION_CHANGE = _with(*_BASE, _UNIQUE) + f"""SELECT a, b, count(*) FROM (
  SELECT user_id, {_OPINION.format(p=f'created_at < {_RELEASE}')} AS a, {_OPINION.format(p=f'created_at >= {_RELEASE}')} AS b
  FROM uniq GROUP BY user_id) GROUP BY a, b"""

KEYWORD_PHRASES = _with(*_BASE) + """, clean AS (
  SELECT rid, label, list_filter(string_split(coalesce(text, ''), ' '), lambda t: t <> '') AS w FROM scored WHERE label <> 'neutral'),
each_pair AS (SELECT DISTINCT rid, label, w[i] AS a, w[i + 1] AS b FROM (SELECT *, unnest(range(1, len(w))) AS i FROM clean)),
pairs AS (SELECT label, a, b, count(*) AS n FROM each_pair GROUP BY ALL),
cells AS (SELECT *, sum(n) OVER (PARTITION BY label, a) AS ra, sum(n) OVER (PARTITION BY label, b) AS cb,
  sum(n) OVER (PARTITION BY label) AS t FROM pairs),
observed AS (SELECT *, unnest([n, ra - n, cb - n, t - ra - cb + n]) AS o,
  unnest([ra * cb / t, ra * (t - cb) / t, (t - ra) * cb / t, (t - ra) * (t - cb) / t]) AS e FROM cells WHERE n * t > ra * cb),
tested AS (SELECT label, a, b, n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS g FROM observed GROUP BY ALL)
SELECT label, CAST(rank AS INTEGER), a, b, n, g FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(g, 3) DESC, a, b) AS rank FROM tested
  WHERE EXISTS (SELECT 1 FROM lexicon WHERE polarity = label AND word IN (a, b))) WHERE rank <= 100"""

LEXICON_ENTRY_IMPACT = _with(*_BASE) + """, occurring AS (SELECT rid, word, count(*) AS k FROM toks GROUP BY ALL),
without AS (SELECT l.word, l.polarity, s.score, s.score - CASE WHEN l.polarity = 'positive' THEN k ELSE -k END AS rest
  FROM lexicon l JOIN occurring USING (word) JOIN scored s USING (rid))
SELECT word, polarity, count(score), count_if(coalesce(sign(score) <> sign(rest), FALSE)),
  count_if(coalesce(sign(score) * sign(rest) < 0, FALSE)) FROM lexicon LEFT JOIN without USING (word, polarity) GROUP BY ALL"""

MARKET_SHARE_CORRELATION = f"""WITH gap AS ({SENTIMENT_GAP}),
used AS (SELECT firm_id, lag, CASE WHEN gap_pct IS NOT NULL THEN s END AS y, CASE WHEN s IS NOT NULL THEN gap_pct END AS x
  FROM (SELECT firm_id, day, CASE WHEN NOT isnan(share_pct) THEN share_pct END AS s, unnest([0, 1, 2, 3]) AS lag FROM market_shares) m
  LEFT JOIN gap ON gap.day = m.day - m.lag)
SELECT firm_id, lag, count(y), CASE WHEN count(y) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END,
  CASE WHEN count(y) >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END FROM used GROUP BY ALL"""
