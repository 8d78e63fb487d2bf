"""Small tables compiled into the query plan as constants.

Word lists and word-frequency models are tiny next to the tweets they score:
a few thousand entries against billions of rows. Rather than exploding every
tweet into tokens, joining and grouping the tokens back per tweet (a shuffle
of one row per tweet), the jobs inline such a table as a constant:

* word membership becomes ``t IN (...)``, which Spark's optimizer turns into a
  hash-set ``INSET`` test;
* a word-to-value lookup becomes an array of small constant maps indexed by
  ``xxhash64(word)``, so each lookup scans a bucket of about eight keys.

Both run inside whole-stage code generation, and scoring stays a map-only
stage. Callers check the table size first (see ``MAX_INLINE_ENTRIES``) and use
a join plan beyond it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

# Largest table inlined into a plan. Beyond it the jobs use joins instead.
MAX_INLINE_ENTRIES = 50_000

_ESCAPED_LITERALS_KEY = "spark.sql.parser.escapedStringLiterals"


def _escape_char(ch: str) -> str:
    if ch == "\\":
        return "\\\\"
    if ch == "'":
        return "\\'"
    code = ord(ch)
    if code < 0x20 or code == 0x7F:
        return "\\u%04x" % code
    return ch


def sql_string(value: str, raw_literals: bool = False) -> str:
    """A SQL expression that evaluates to exactly ``value``.

    With the default parser, backslash escapes cover quotes, backslashes and
    control characters. When the session parses string literals raw
    (``spark.sql.parser.escapedStringLiterals``), the UTF-8 bytes are given
    as a binary literal and cast back to a string instead.
    """
    if raw_literals:
        return "CAST(X'%s' AS STRING)" % value.encode("utf-8").hex()
    return "'" + "".join(_escape_char(c) for c in value) + "'"


def raw_literals(spark: SparkSession) -> bool:
    return str(spark.conf.get(_ESCAPED_LITERALS_KEY, "false")).lower() == "true"


def in_set_sql(var: str, words: Iterable[str], raw: bool = False) -> str:
    """``var IN (...)`` over the given words; FALSE for an empty list."""
    items = sorted(set(words))
    if not items:
        return "FALSE"
    return f"{var} IN (" + ",".join(sql_string(w, raw) for w in items) + ")"


def bucket_count(n_keys: int, keys_per_bucket: int = 8) -> int:
    """Number of hash buckets for a constant lookup: about 8 keys per bucket."""
    buckets = 1
    while buckets * keys_per_bucket < n_keys:
        buckets *= 2
    return buckets


def bucket_expr(key_sql: str, n_buckets: int) -> str:
    return f"CAST(pmod(xxhash64({key_sql}), {n_buckets}) AS INT)"


def bucket_of(key_hash: int, n_buckets: int) -> int:
    """The bucket of a key from its ``xxhash64`` value (same as Spark's pmod)."""
    return key_hash % n_buckets


# Separators of the packed constant maps; keys holding them use map literals.
PAIR_SEPARATOR = "\u0001"
VALUE_SEPARATOR = "\u0002"


def _packed_map(items: list[tuple[str, int]], raw: bool) -> str:
    """A constant map<string,string> from one string literal via ``str_to_map``.

    The optimizer folds it into a map value once, at planning time.
    """
    text = PAIR_SEPARATOR.join(f"{k}{VALUE_SEPARATOR}{int(v)}" for k, v in items)
    return (f"str_to_map({sql_string(text, raw)}, {sql_string(PAIR_SEPARATOR, raw)}, "
            f"{sql_string(VALUE_SEPARATOR, raw)})")


def _literal_map(items: list[tuple[str, int]], raw: bool) -> str:
    keys = ",".join(sql_string(k, raw) for k, _ in items)
    values = ",".join(sql_string(str(int(v)), raw) for _, v in items)
    return f"map_from_arrays(array({keys}), array({values}))"


def lookup_sql(key_sql: str, rows: Sequence[tuple[str, int, int]], n_buckets: int, raw: bool = False) -> str:
    """SQL for the BIGINT value stored under ``key_sql``, or NULL when absent.

    ``rows`` holds (key, integer value, xxhash64 of the key). Keys are grouped
    into ``n_buckets`` constant maps by hash, so a lookup hashes the key once
    and scans only its bucket.
    """
    if not rows:
        return "CAST(NULL AS BIGINT)"
    per_bucket: list[list[tuple[str, int]]] = [[] for _ in range(n_buckets)]
    for key, value, key_hash in rows:
        per_bucket[bucket_of(key_hash, n_buckets)].append((key, value))
    packable = not any(PAIR_SEPARATOR in k or VALUE_SEPARATOR in k or k == "" for k, _, _ in rows)
    build = _packed_map if packable else _literal_map

    def one_map(items: list[tuple[str, int]]) -> str:
        return build(items, raw) if items else "CAST(NULL AS MAP<STRING, STRING>)"

    if n_buckets == 1:
        return f"CAST(try_element_at({one_map(per_bucket[0])}, {key_sql}) AS BIGINT)"
    maps = ",".join(one_map(items) for items in per_bucket)
    return (f"CAST(try_element_at(element_at(array({maps}), {bucket_expr(key_sql, n_buckets)} + 1), "
            f"{key_sql}) AS BIGINT)")
