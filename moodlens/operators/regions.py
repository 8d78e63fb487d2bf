"""Repeatable allocation of tweets to region slots.

Each tweet is allocated to one slot of a slot table by a seeded hash of its
id: the first 8 hex digits of MD5('<seed>:<id>') read as an unsigned number,
modulo the number of slots. Equal ids always get the same slot, on any
cluster and in any engine. A name that fills several slots gets
proportionally more tweets. This is a synthetic allocation for spreading and
sampling work by region, not a location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slot tables up to this many rows are broadcast to the join.
MAX_BROADCAST_SLOTS = 1_000_000


def slot_hash(id_col: str | Column, seed: int) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of MD5('<seed>:<id>')."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def region_slot(id_col: str | Column, seed: int, n_slots: int) -> Column:
    return F.pmod(slot_hash(id_col, seed), F.lit(n_slots)).cast("int")


def assign_region(tweets: DataFrame, slots: DataFrame, seed: int = 42, id_col: str = "tweet_id",
                  slot_col: str = "slot", region_col: str = "region") -> DataFrame:
    """Adds ``slot`` and ``region`` from a (slot, region) table with slots 0..n-1."""
    n_slots = slots.count()
    if n_slots == 0:
        raise ValueError("the slot table is empty")
    side = slots.select(F.col(slot_col).cast("int").alias("slot"), F.col(region_col).alias("_slot_region"))
    if n_slots <= MAX_BROADCAST_SLOTS:
        side = F.broadcast(side)
    base = tweets.drop("slot") if "slot" in tweets.columns else tweets
    allocated = base.withColumn("slot", region_slot(id_col, seed, n_slots)).join(side, "slot", "left")
    if region_col in base.columns:
        allocated = allocated.drop(region_col)
    return allocated.withColumnRenamed("_slot_region", region_col)


# Place text often carries this country suffix after the region name.
COUNTRY_SUFFIX = r"(?i),\s*usa\s*$"


def normalized_place(place: Column) -> Column:
    """Case-folded place text without padding, repeated spaces or country suffix."""
    no_suffix = F.regexp_replace(place, COUNTRY_SUFFIX, "")
    return F.lower(F.trim(F.regexp_replace(no_suffix, r"\s+", " ")))


def origin_region_counts(labelled: DataFrame, slots: DataFrame, place_col: str = "region") -> DataFrame:
    """(region, label, n): tweets per region of origin matched from place text.

    The author's free-text place is normalised and matched to the names of
    the slot table; places that match no name (and NULL places) form the
    NULL region. The name table is small and broadcast after a size check.
    """
    # Spellings of one name are one region, so a tweet never matches twice.
    names = slots.groupBy(normalized_place(F.col("region")).alias("_key")).agg(F.min("region").alias("origin"))
    if names.limit(MAX_BROADCAST_SLOTS + 1).count() <= MAX_BROADCAST_SLOTS:
        names = F.broadcast(names)
    keyed = labelled.withColumn("_key", normalized_place(F.col(place_col)))
    matched = keyed.join(names, "_key", "left")
    return matched.groupBy(F.col("origin").alias("region"), "label").agg(F.count("*").alias("n"))
