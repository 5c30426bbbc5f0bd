"""As-of join: to each row, the last one of another table before its time.

Both tables are sorted together by key and time. A key's rows are cut into chunks of
time, and what was current at the end of a chunk is carried to the next through a
small table, so a very frequent key is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, states: DataFrame, key: str, ts: str, value: Column, order: Column, *,
                bucket: str = "day") -> DataFrame:
    """``rows`` with ``current``: the ``value`` of the last row of ``states`` with the same key and an earlier ``ts``.

    States of equal time follow ``order``. ``current`` is null without an earlier state; so it is
    for rows with a null key or time.
    """
    left = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(ts).alias("ts"))
    right = states.select(F.col(key).alias("key"), F.col(ts).alias("ts"), order.alias("order"), value.alias("state"))
    both = left.unionByName(right.where(F.col("key").isNotNull() & F.col("ts").isNotNull()), allowMissingColumns=True)
    both = both.withColumn("chunk", F.date_trunc(bucket, "ts"))
    # at equal times rows come before states, as nothing is current before it begins
    within = (Window.partitionBy("key", "chunk").orderBy("ts", F.col("row").isNull(), "order")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("here", F.last("state", ignorenulls=True).over(within)).where(F.col("row").isNotNull())
    ends = both.groupBy("key", "chunk").agg(F.max_by("state", F.when(F.col("row").isNull(), F.struct("ts", "order"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "chunk", F.last("end", ignorenulls=True).over(earlier).alias("before"))
    return found.join(carried, ["key", "chunk"], "left").select("row.*", F.coalesce("here", "before").alias("current"))
