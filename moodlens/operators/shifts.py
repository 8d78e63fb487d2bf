"""Hours at which sentiment shifts lastingly, by binary segmentation.

A span of labelled tweets is cut at the hour that parts it most clearly, by the G-test of label against
side. If that is clear enough, both sides are searched in the same way. Tweets are first counted per hour,
so a series of any number of tweets is as long as the hours it spans, and each series is one small group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodlens.functions.text import utc_hour

LEAST_G = 20.0
# Statistics this close are equal, and the earlier hour wins.
TOLERANCE = 1e-6
SHIFT_SCHEMA = "scope string, region string, hour bigint, before_pct double, after_pct double, g double"


def _entropy(*counts: np.ndarray) -> np.ndarray:
    return sum(np.where(c > 0, c * np.log(np.maximum(c, 1)), 0.0) for c in counts)


def shift_points(positive: np.ndarray, negative: np.ndarray, least: float = LEAST_G) -> list[tuple[int, float, float, float]]:
    """(index, percentage before, percentage after, g) of every shift in a series of hourly counts above 0."""
    before = np.concatenate([[0], np.cumsum(positive)]), np.concatenate([[0], np.cumsum(negative)])
    found, spans = [], [(0, len(positive))]
    while spans:
        low, high = spans.pop()
        if high - low < 2:
            continue
        cuts = np.arange(low + 1, high)
        left = [(b[cuts] - b[low]).astype(float) for b in before]
        right = [(b[high] - b[cuts]).astype(float) for b in before]
        both = [float(b[high] - b[low]) for b in before]
        g = 2 * (_entropy(*left, *right) + _entropy(np.array(sum(both))) - _entropy(*map(np.array, both))
                 - _entropy(left[0] + left[1], right[0] + right[1]))
        at = int(np.flatnonzero(g >= g.max() - TOLERANCE)[0])
        if g[at] < least:
            continue
        found.append((int(cuts[at]), *(100 * side[0][at] / (side[0][at] + side[1][at]) for side in (left, right)), float(g[at])))
        spans += [(low, int(cuts[at])), (int(cuts[at]), high)]
    return sorted(found)


def _shifts_of_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("hour")
    found = shift_points(series[POSITIVE].to_numpy(), series[NEGATIVE].to_numpy())
    return pd.DataFrame([(series["scope"].iloc[0], series["region"].iloc[0], series["hour"].iloc[i], *rest) for i, *rest in found],
                        columns=["scope", "region", "hour", "before_pct", "after_pct", "g"])


def sentiment_shift_points(labelled: DataFrame, time_col: str = "created_at", region_col: str = "region") -> DataFrame:
    """(scope, region, hour, before_pct, after_pct, g) from rows with a ``label``; neutral rows are left out.

    The scope ``all`` holds all rows, and each region, NULL included, has a series of the scope ``region``.
    """
    sums = [F.count_if(F.col("label") == label).alias(label) for label in (POSITIVE, NEGATIVE)]
    hourly = (labelled.where(F.col("label") != NEUTRAL)
              .groupBy(F.col(region_col).alias("region"), F.unix_micros(utc_hour(time_col)).alias("hour")).agg(*sums))
    regions = hourly.select(F.lit("region").alias("scope"), "*")
    overall = (hourly.groupBy("hour").agg(*[F.sum(c).alias(c) for c in (POSITIVE, NEGATIVE)])
               .select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("region"), "hour", POSITIVE, NEGATIVE))
    return (regions.unionByName(overall).groupBy("scope", "region").applyInPandas(_shifts_of_series, SHIFT_SCHEMA)
            .withColumn("hour", F.timestamp_micros("hour")))
