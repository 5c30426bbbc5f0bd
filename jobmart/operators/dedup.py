"""Keep one row per key.

``row_number() == 1`` over a window is planned by Catalyst as a partial
top-1 per key before the shuffle and a final one after it
(``WindowGroupLimit``), so a key that holds a large share of the rows still
sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .where(F.col("__rank") == 1)
              .drop("__rank"))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """The most recently landed row per key.

    A NULL timestamp counts as the latest; remaining ties go to the smallest
    ``tiebreak`` value. NULL keys form one group.
    """
    return top_one_per_key(df, keys, [F.col(ts).desc_nulls_first(), F.col(tiebreak).asc_nulls_last()])


def first_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """The earliest landed row per key; NULL timestamps come after all others."""
    return top_one_per_key(df, keys, [F.col(ts).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()])


def first_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ascending order of the given columns."""
    return top_one_per_key(df, keys, [F.col(c).asc_nulls_last() for c in order])
