"""Region allocation and matching of place text to region names."""

from pyspark.sql import functions as F

from moodlens.operators.regions import assign_region, origin_region_counts, slot_hash


def test_slot_hash_is_md5_prefix(spark):
    import hashlib
    ids = [0, 1, 42, 2027173997484965888, -5]
    df = spark.createDataFrame([(i,) for i in ids], "tweet_id BIGINT")
    got = [r.h for r in df.select(slot_hash("tweet_id", 42).alias("h")).collect()]
    assert got == [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) for i in ids]


def test_equal_ids_share_a_slot_and_names_on_two_slots_get_both(spark):
    slots = spark.createDataFrame([(0, "A"), (1, "B"), (2, "A")], "slot INT, region STRING")
    tweets = spark.range(3000).select(F.col("id").alias("tweet_id"))
    allocated = assign_region(tweets.unionByName(tweets), slots)
    per_id = allocated.groupBy("tweet_id").agg(F.countDistinct("slot").alias("k"))
    assert per_id.where("k > 1").count() == 0
    shares = {r.region: r["count"] for r in allocated.groupBy("region").count().collect()}
    assert 1.6 < shares["A"] / shares["B"] < 2.4


def test_place_text_matches_region_names(spark):
    # Made-up place names for the test.
    slots = spark.createDataFrame([(0, "Upper Name"), (1, "Other")], "slot INT, region STRING")
    labelled = spark.createDataFrame(
        [("Upper Name", "positive"), ("  upper name ", "positive"), ("UPPER NAME, USA", "negative"),
         ("Upper  Name", "neutral"), ("somewhere else", "neutral"), (None, "neutral"), ("", "neutral")],
        "region STRING, label STRING")
    got = {(r.region, r.label): r.n for r in origin_region_counts(labelled, slots).collect()}
    assert got == {("Upper Name", "positive"): 2, ("Upper Name", "negative"): 1,
                   ("Upper Name", "neutral"): 1, (None, "neutral"): 3}


def test_origin_counts_match_brute_force(spark, tiny_dir):
    import re
    from collections import Counter

    from moodlens.plans import jobs
    from moodlens.plans.warehouse import Warehouse
    from moodlens.operators import scoring

    def norm(place):
        if place is None:
            return None
        # ASCII white space, as in Spark's regular expressions.
        space = "[ \t\n\x0b\f\r]"
        place = re.sub(rf"(?i),{space}*usa{space}*$", "", place)
        return re.sub(rf"{space}+", " ", place).strip(" ").lower()

    wh = Warehouse(spark, tiny_dir)
    names = {norm(r.region): r.region for r in wh.slots.select("region").distinct().collect()}
    labelled = scoring.sign_labels(wh.tweets.select("region", "text"), wh.lexicon).collect()
    expected = Counter((names.get(norm(r.region)), r.label) for r in labelled)
    got = {(r.region, r.label): r.n for r in jobs.origin_region_counts(spark, tiny_dir).collect()}
    assert got == dict(expected)
