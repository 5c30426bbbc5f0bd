"""When the daily number of postings shifted, and from what level to what."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.analytics import place_of

#: Days in the shortest stretch, and how many times the noise a cut must save.
SHORTEST, PENALTY = 7, 3.0


def level_shifts(x: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of constant level in ``x`` start, and its length.

    The squared deviations from each stretch's mean plus a charge for each cut are least; the charge
    follows the noise from one value to the next. On equal sums there are as few stretches as can be.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0, n]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x ** p, dtype=float)]) for p in (1, 2))
    charge = penalty * np.log(n) * (np.diff(x) ** 2).sum() / (2 * (n - 1))
    least, pieces, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    least[0] = -charge
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        deviation = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = least[start] + deviation + charge
        best = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + squares[end]))
        cut[end] = best[np.argmin(pieces[best])]
        least[end], pieces[end] = cost[cut[end]], pieces[cut[end]] + 1
    bounds = [n]
    while bounds[-1]:
        bounds.append(int(cut[bounds[-1]]))
    return bounds[::-1]


def posting_rate_breaks(jobs: DataFrame) -> DataFrame:
    """(place, first_day, last_day, mean_per_day) for each stretch of a place's days with one level of postings.

    Postings are counted by place and day first, so a place is a series of as many numbers as there are days.
    """
    daily = (jobs.where(F.col("posted_date").isNotNull()).groupBy(place_of().alias("place"), "posted_date")
                 .agg(F.count(F.lit(1)).alias("n")))
    first, last = daily.agg(F.min("posted_date"), F.max("posted_date")).first()

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((last - first).days + 1)
        x[[(day - first).days for day in days["posted_date"]]] = days["n"]
        return pd.DataFrame([(days["place"].iat[0], first + timedelta(a), first + timedelta(b - 1), x[a:b].mean())
                             for a, b in pairwise(level_shifts(x))], columns=["place", "first_day", "last_day", "mean_per_day"])

    return daily.groupBy("place").applyInPandas(stretches, "place string, first_day date, last_day date, mean_per_day double")
