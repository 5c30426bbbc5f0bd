"""Moves closed postings out of the live raw store into a monthly archive.

One marker commits a move. The archived rows are written first, into a folder
named after the live store's next version, and they count only once that
version is committed. A run that stops before then leaves the store and the
archive as they were, and the next run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.functions.payload import job_key_text, parse_day_first
from jobmart.operators.dedup import latest_per_key
from jobmart.schemas import RAW_POSTINGS
from jobmart.sinks.warehouse import Warehouse

LIVE, ARCHIVE = ("raw", "raw_postings"), ("raw", "archived_postings")


def _with_posting(raw: DataFrame) -> DataFrame:
    """``raw`` with the id in each payload as text, null where there is none."""
    return raw.withColumn("posting", job_key_text(F.from_json("job_data", "jobId string").getField("jobId")))


def closed_postings(raw: DataFrame, as_of: str) -> DataFrame:
    """(posting, month) of every posting whose latest version expired before ``as_of``.

    An expiration date that cannot be read fails the job if it is in a latest version.
    """
    rows = _with_posting(raw).where(F.col("posting").isNotNull())
    kept = latest_per_key(rows, ["posting"], "ingested_at", "job_data")
    expires = parse_day_first(F.from_json("job_data", "expirationDate string").getField("expirationDate"))
    return (kept.select("posting", expires.alias("expires"))
                .where(F.col("expires") < F.lit(as_of).cast("date"))
                .select("posting", F.trunc("expires", "month").alias("month")))


def archived_rows(wh: Warehouse) -> DataFrame:
    """All archived rows with their month."""
    schema = T.StructType([*RAW_POSTINGS.fields, T.StructField("month", T.DateType())])
    root = wh.table_dir(*ARCHIVE)
    committed = set(wh.committed_versions(*LIVE))
    folders = [f"{root}/{name}" for name in wh.partitions(*ARCHIVE) if name.removeprefix("moved=") in committed]
    if not folders:
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.fieldNames())


def archive_closed(wh: Warehouse, raw: DataFrame, as_of: str) -> DataFrame:
    """Archives the closed postings of ``raw``, the live rows; the others become the live store.

    Every row of a closed posting moves, unchanged, to the month in which it expired.
    Returns (month, n_postings, n_rows) of the whole archive, and with a null month of the live store.
    """
    closed = wh.replace("staging", "closed_postings", closed_postings(raw, as_of))
    if not wh.exists(*LIVE) or not closed.isEmpty():
        rows, version = _with_posting(raw), wh.next_version()
        # rebalancing keeps a month's rows together, but splits a month that is large
        moved = rows.join(closed, "posting").drop("posting").hint("rebalance", "month")
        moved.write.partitionBy("month").parquet(f"{wh.table_dir(*ARCHIVE)}/moved={version}")
        wh.replace(*LIVE, rows.join(closed, "posting", "left_anti").drop("posting"), version=version)
    counts = F.count_distinct("posting").alias("n_postings"), F.count(F.lit(1)).alias("n_rows")
    by_month = _with_posting(archived_rows(wh)).groupBy("month").agg(*counts)
    live = _with_posting(wh.read_raw()).agg(*counts)
    return by_month.unionByName(live.select(F.lit(None).cast("date").alias("month"), "n_postings", "n_rows"))
