"""Market shares of firms set against the daily sentiment gap.

``shares`` has the columns firm_id, day and share_pct, which is NULL or NaN while unreported. ``gaps``
has one row per posting day with its gap_pct, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = (0, 1, 2, 3)
# Fewer days than this give no trend.
LEAST_DAYS = 3
# Slopes are damped as if so much squared gap had been seen without an effect.
DAMPING = 50.0
# What a firm's last deviation from its trend is worth on later days.
CARRIED = 0.7
# Shares are compared as logarithms; smaller ones count as this, in percent.
LEAST_SHARE = 0.005


def reported(share: Column) -> Column:
    return share.isNotNull() & ~F.isnan(share)


def share_correlation(shares: DataFrame, gaps: DataFrame, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """(firm_id, lag, n_days, correlation, slope): how closely each firm's share follows the gap ``lag`` days before.

    Every firm has a row per lag. Both measures are NULL with fewer than three days or where all gaps are
    equal; where only the shares are, the correlation is NULL and the slope 0.
    """
    days = gaps.where("gap_pct IS NOT NULL").select(F.col("day").alias("_day"), F.col("gap_pct").alias("x"))
    share = F.when(reported(F.col("share_pct")), F.col("share_pct"))
    # Scaled by a power of two, very small shares keep a variance above zero and no digit is lost.
    largest = F.max(F.abs(share)).over(Window.partitionBy("firm_id"))
    each = (shares.select("firm_id", "day", share.alias("_share"), F.coalesce(F.pow(F.lit(2.0), F.floor(F.log2(largest))), F.lit(1.0)).alias("_unit"))
            .select("firm_id", "_unit", (F.col("_share") / F.col("_unit")).alias("_share"), "day", F.explode(F.array(*map(F.lit, lags))).alias("lag"))
            .withColumn("_day", F.date_sub("day", F.col("lag")))
            .join(F.broadcast(days), "_day", "left")
            .withColumn("y", F.when(F.col("x").isNotNull(), F.col("_share"))))
    x = F.when(F.col("y").isNotNull(), F.col("x"))
    # ``corr`` itself divides by zero where all values are equal.
    found = each.groupBy("firm_id", "lag").agg(
        F.count("y").alias("n_days"), F.covar_pop(x, "y").alias("_cov"), F.var_pop(x).alias("_var"), F.var_pop("y").alias("_share_var"),
        (F.min(x) < F.max(x)).alias("_gaps_vary"), (F.min("y") < F.max("y")).alias("_shares_vary"), F.first("_unit").alias("_unit"))
    known = (F.col("n_days") >= LEAST_DAYS) & F.col("_gaps_vary")
    return found.select(
        "firm_id", "lag", "n_days",
        F.when(known & F.col("_shares_vary"), F.col("_cov") / F.sqrt(F.col("_var") * F.col("_share_var"))).alias("correlation"),
        F.when(known, F.when(F.col("_shares_vary"), F.col("_cov") / F.col("_var") * F.col("_unit")).otherwise(0.0)).alias("slope"))


def _forecast(history: DataFrame, targets: DataFrame, gaps: DataFrame) -> DataFrame:
    """(firm_id, day, predicted_pct, last_pct) for the (firm_id, day) rows of ``targets``.

    The logarithm of a firm's share is fitted to the gap of the same day, which is known before
    shares are reported. The last day's distance from the fit fades. Without a gap on the day, or with
    too few days, the last share stands. A firm without any gets the typical share of all firms.
    """
    gaps = F.broadcast(gaps.where("gap_pct IS NOT NULL").select("day", F.col("gap_pct").alias("x")))
    seen = (history.select("firm_id", "day", F.log(F.greatest("share_pct", F.lit(LEAST_SHARE))).alias("y"))
            .join(gaps, "day", "left"))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    fits = seen.groupBy("firm_id").agg(
        F.count("x").alias("_n"), F.avg("x").alias("_mx"), F.avg(y).alias("_my"),
        (F.covar_pop("x", y) * F.count("x") / (F.var_pop("x") * F.count("x") + DAMPING)).alias("_slope"),
        F.max_by(F.struct("x", "y"), "day").alias("_last"))

    def fitted(gap: str) -> Column:
        return F.col("_my") + F.col("_slope") * (F.coalesce(F.col(gap), F.col("_mx")) - F.col("_mx"))

    trend = fitted("x") + CARRIED * (F.col("_last.y") - fitted("_last.x"))
    typical = F.broadcast(seen.agg(F.avg("y").alias("_typical")))
    log_share = (F.when((F.col("_n") >= LEAST_DAYS) & F.col("x").isNotNull(), trend)
                 .otherwise(F.coalesce("_last.y", "_typical")))
    return (targets.select("firm_id", "day").join(gaps, "day", "left").join(fits, "firm_id", "left").join(typical, how="left")
            .select("firm_id", "day", F.when(F.exp(log_share) > 100, 100.0).otherwise(F.exp(log_share)).alias("predicted_pct"),
                    F.exp("_last.y").alias("last_pct")))


def predict_shares(shares: DataFrame, gaps: DataFrame) -> DataFrame:
    """(firm_id, day, predicted_pct, last_pct, test_error, last_value_error) of every unreported share.

    The two errors tell what the forecast is worth for the firm: its last reported share is held back and
    predicted from the days before it, once by this method and once by repeating the last share. Both are
    absolute errors in percentage points, NULL for firms with fewer than two reported shares. Shares are
    predicted from days before and after them. NULL is predicted only where no firm has any share.
    """
    known = shares.where(reported(F.col("share_pct")))
    last = known.groupBy("firm_id").agg(F.max("day").alias("_held"))
    marked = known.join(last, "firm_id")
    held = marked.where("day = _held")
    tested = (_forecast(marked.where("day < _held"), held, gaps).where("last_pct IS NOT NULL")
              .join(held.select("firm_id", "share_pct"), "firm_id")
              .select("firm_id", F.abs(F.col("predicted_pct") - F.col("share_pct")).alias("test_error"),
                      F.abs(F.col("last_pct") - F.col("share_pct")).alias("last_value_error")))
    unreported = shares.where(~F.coalesce(reported(F.col("share_pct")), F.lit(False)))
    return _forecast(known, unreported, gaps).join(tested, "firm_id", "left")
