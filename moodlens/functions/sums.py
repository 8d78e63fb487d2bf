"""Sums of weights that do not depend on the order in which a shuffle delivers them.

Adding doubles in another order can change the last digits, so equal rows could get different scores.
Weights are therefore rounded to whole numbers of 2^-40, about 12 decimals, which add exactly. A sum
holds up to 300,000 weights of the size that word probabilities have.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = float(1 << 40)


def in_units(weight: Column) -> Column:
    """A weight as a whole number of units, to be summed."""
    return F.round(weight * UNITS).cast("bigint")


def from_units(total: Column) -> Column:
    return total / F.lit(UNITS)
