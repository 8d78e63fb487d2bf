"""Column expressions over tweet text and timestamps.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE

# The separator of tokens: the space character U+0020 only. Tabs, line breaks
# and other white space stay inside tokens.
TOKEN_SEPARATOR = " "

# Emoticons that mark training tweets; case-sensitive substrings, matched also
# inside words (``re:D``). A tweet with both kinds counts as positive.
POSITIVE_EMOTICONS = (":)", ":-)", ":D")
NEGATIVE_EMOTICONS = (":(", ":-(")

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text: str | Column) -> Column:
    """All pieces of the text split on single spaces, empty pieces included.

    NULL text is treated as the empty string. Joining the pieces with single
    spaces gives the text back.
    """
    return F.split(F.coalesce(col_of(text), F.lit("")), TOKEN_SEPARATOR, -1)


def tokens(text: str | Column) -> Column:
    """The non-empty pieces of the text, in order."""
    return F.filter(pieces(text), lambda t: t != F.lit(""))


def emoticon_label(text: str | Column) -> Column:
    """'positive', 'negative' or 'neutral' from the emoticons in the text."""
    t = col_of(text)
    has_pos = None
    for e in POSITIVE_EMOTICONS:
        cond = t.contains(e)
        has_pos = cond if has_pos is None else (has_pos | cond)
    has_neg = None
    for e in NEGATIVE_EMOTICONS:
        cond = t.contains(e)
        has_neg = cond if has_neg is None else (has_neg | cond)
    return (F.when(has_pos, F.lit(POSITIVE))
            .when(has_neg, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def sign_label(score: str | Column) -> Column:
    """'positive' above zero, 'negative' below, 'neutral' at zero."""
    s = col_of(score)
    return (F.when(s > 0, F.lit(POSITIVE))
            .when(s < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
