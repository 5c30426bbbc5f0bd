"""Ordered per-key sequences that stay parallel when one key is huge.

A window partitioned by the key alone sends all of a key's rows to one task,
which fails when a single key (for example every posting without an id)
holds a large share of the data. Here each key's rows are cut into chunks
by a time bucket; windows run per (key, chunk), and what crosses a chunk
boundary (the previous row, a running count, the next start) is carried by
a small table with one row per (key, chunk). Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "__chunk"


def _chunked(df: DataFrame, ts: str, bucket: str) -> DataFrame:
    return df.withColumn(CHUNK, F.date_trunc(bucket, F.col(ts)))


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, cols: Sequence[str], *,
                  bucket: str = "day") -> DataFrame:
    """Add ``prev_<c>`` for each column and ``has_prev``: the previous row of
    the same key in (ts, tiebreak) order. NULL keys form one group.

    Output keeps ``__chunk`` for callers that continue per chunk.
    """
    rows = _chunked(df, ts, bucket)
    w = Window.partitionBy(key, CHUNK).orderBy(ts, tiebreak)
    lagged = rows.select("*", F.lag(ts).over(w).alias("__lag_ts"),
                         *[F.lag(c).over(w).alias(f"__lag_{c}") for c in cols])
    last = (rows.groupBy(key, CHUNK)
                .agg(F.max_by(F.struct(*cols), F.struct(ts, tiebreak)).alias("__last")))
    wc = Window.partitionBy(key).orderBy(CHUNK)
    carried = last.select(F.col(key).alias("__k"), F.col(CHUNK).alias("__c"),
                          F.lag("__last").over(wc).alias("__carried"))
    joined = lagged.join(carried, lagged[key].eqNullSafe(carried["__k"]) & (lagged[CHUNK] == carried["__c"]))
    first_in_chunk = F.col("__lag_ts").isNull()
    out = joined.select(
        *[lagged[c] for c in rows.columns],
        (~first_in_chunk | F.col("__carried").isNotNull()).alias("has_prev"),
        *[F.when(first_in_chunk, F.col("__carried").getField(c)).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}")
          for c in cols])
    return out


def numbered_starts(flagged: DataFrame, key: str, ts: str, tiebreak: str, flag: str) -> DataFrame:
    """Rows where ``flag`` is true, numbered 1.. per key in (ts, tiebreak)
    order (``seq``), with ``next_<ts>``: the ``ts`` of the following start.

    ``flagged`` must carry ``__chunk`` (as returned by ``with_previous``).
    """
    starts = flagged.where(F.col(flag))
    w = Window.partitionBy(key, CHUNK).orderBy(ts, tiebreak)
    local = starts.select("*", F.row_number().over(w).alias("__local"),
                          F.lead(ts).over(w).alias("__lead_ts"))
    per_chunk = starts.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("__n"),
                                               F.min_by(ts, F.struct(ts, tiebreak)).alias("__first_ts"))
    wc = Window.partitionBy(key).orderBy(CHUNK)
    offsets = per_chunk.select(
        F.col(key).alias("__k"), F.col(CHUNK).alias("__c"),
        F.coalesce(F.sum("__n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lead("__first_ts").over(wc).alias("__next_chunk_ts"))
    joined = local.join(offsets, local[key].eqNullSafe(offsets["__k"]) & (local[CHUNK] == offsets["__c"]))
    return joined.select(
        *[local[c] for c in starts.columns],
        (F.col("__offset") + F.col("__local")).cast("int").alias("seq"),
        F.coalesce(F.col("__lead_ts"), F.col("__next_chunk_ts")).alias(f"next_{ts}"))
