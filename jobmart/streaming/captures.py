"""Captured result pages read as a stream.

``stream_request_failures`` counts page requests per ten-minute window of
request time. Every row counts however late it arrives, so no watermark
drops data; repeated capture rows are removed by request id against ids
kept on disk, partitioned by window day, rather than in streaming state.

``stream_land_pages`` lands postings as pages arrive. A page may only be
used once no lower page of its search attempt failed, and a lower page may
still be on its way, so a page is landed as soon as every lower planned
page has been seen with status 200; ``flush_pending_pages`` lands the
pages left waiting on pages that never arrived once the input is complete.
Every micro-batch writes its page index, landed rows, handled request ids
and pending pages under its own batch id (overwritten on replay), and reads
the store without its own output, so a restart never lands a posting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.plans.captures import ATTEMPT, explode_bodies, page_plan
from jobmart.plans.ingest import landed_rows
from jobmart.schemas import RAW_POSTINGS, RESULT_PAGES
from jobmart.sinks import fs
from jobmart.streaming.common import FILES_PER_BATCH, file_stream, merge_counts, read_latest, run_to_end, version_path

WINDOW = "10 minutes"
FAILURES = "window_start timestamp_ntz, n_requests long, n_failed long"


def pages_stream(spark: SparkSession, pages_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return file_stream(spark, RESULT_PAGES, pages_path, files_per_batch)


SEEN_IDS = "request_id long, day date, b long"


def stream_request_failures(spark: SparkSession, pages_path: str, work_dir: str,
                            window: str = WINDOW, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(window_start, n_requests, n_failed) per tumbling window of request time.

    Request ids already counted are kept on disk, partitioned by the day of
    their window and by micro-batch, instead of in streaming state: a batch
    reads only the days it touches, counts its requests not seen before,
    and adds them to the batch-versioned window totals. Late rows count,
    memory stays bounded, and a replayed batch ignores its own earlier
    output, so nothing is counted twice.
    """
    table = f"{work_dir}/request_failures"
    seen_dir = f"{work_dir}/seen_requests"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select("request_id", "status",
                             F.window("requested_at", window).getField("start")
                              .cast("timestamp_ntz").alias("window_start"))
                     .dropDuplicates(["request_id"])
                     .withColumn("day", F.to_date("window_start")))
        # the few distinct days of this batch, to read only those partitions of seen ids
        days = [r.day for r in rows.select("day").distinct().collect()]
        if fs.exists(spark, seen_dir) and days:
            seen = (spark.read.schema(SEEN_IDS).parquet(seen_dir)
                         .where(F.col("day").isin(days) & (F.col("b") != batch_id))
                         .select("request_id"))
            rows = rows.join(seen, "request_id", "left_anti")
        rows = rows.cache()
        (rows.select("request_id", "day", F.lit(batch_id).cast("long").alias("b"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "b").parquet(seen_dir))
        counts = rows.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") != 200).alias("n_failed"))
        merge_counts(counts, batch_id, table, ["window_start"], ["n_requests", "n_failed"], FAILURES)
        rows.unpersist()

    run_to_end(pages_stream(spark, pages_path, files_per_batch).writeStream.foreachBatch(sink),
               f"{work_dir}/checkpoint")
    return read_latest(spark, table, FAILURES)


def _read_dir(spark: SparkSession, path: str, schema, exclude_batch: int | None = None) -> DataFrame:
    """All batch folders under ``path`` (optionally without one batch)."""
    batches = [b for b in fs.children(spark, path) if b.startswith("b=")
               and fs.exists(spark, f"{path}/{b}/_SUCCESS")]
    if exclude_batch is not None:
        batches = [b for b in batches if b != f"b={exclude_batch:012d}"]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{b}" for b in batches])


# Flushes are numbered from here, above any micro-batch id.
FLUSH_BATCH_BASE = 10**11


class PageLander:
    """Lands captured pages into a raw store folder, batch by batch.

    Kept in the work folder: a narrow index of every page seen (no bodies),
    the request ids already handled, the landed rows, and a batch-versioned
    set of *pending* pages (bodies of usable pages still waiting on lower
    pages). Bodies of handled or never-usable pages are not kept.
    """

    HANDLED = "request_id long"
    INDEX = ("request_id long, run_id long, keyword_ord long, page int, "
             "requested_at timestamp_ntz, status int")

    def __init__(self, spark: SparkSession, discovery: DataFrame, store_seed: str | None, work_dir: str):
        self.spark = spark
        self.discovery = discovery
        self.store_seed = store_seed
        self.index = f"{work_dir}/seen_pages"
        self.pending = f"{work_dir}/pending_pages"
        self.landed = f"{work_dir}/landed"
        self.handled = f"{work_dir}/handled_pages"

    def _store_ids(self, exclude_batch: int | None) -> DataFrame:
        ids = _read_dir(self.spark, self.landed, RAW_POSTINGS, exclude_batch).select("job_id")
        if self.store_seed:
            ids = ids.unionByName(self.spark.read.parquet(self.store_seed).select("job_id"))
        return ids

    def _usable(self, index: DataFrame, *, complete: bool) -> DataFrame:
        """Used pages (cutoff rule) among the pages seen so far.

        Unless the input is ``complete``, a page also needs every lower
        planned page of its attempt captured, so a later-arriving failure
        cannot invalidate it.
        """
        plan = page_plan(self.discovery)
        seen = (index.dropDuplicates(["request_id"])
                     .join(plan.select(*ATTEMPT, "page"), [*ATTEMPT, "page"], "left_semi"))
        per_page = seen.groupBy(*ATTEMPT, "page").agg(
            F.max((F.col("status") != 200).cast("int")).alias("__failed"))
        stats = per_page.groupBy(*ATTEMPT).agg(
            F.min(F.when(F.col("__failed") == 1, F.col("page"))).alias("__first_failed"),
            F.collect_list(F.when(F.col("__failed") == 0, F.col("page"))).alias("__ok_pages"))
        usable = seen.join(stats, ATTEMPT).where(
            F.col("__first_failed").isNull() | (F.col("page") < F.col("__first_failed")))
        if not complete:
            # every lower page present with status 200: count of ok pages below p is p - 1
            below = F.size(F.filter("__ok_pages", lambda q: q < F.col("page")))
            usable = usable.where(below == F.col("page") - 1)
        return usable.select("request_id", *ATTEMPT, "page", "status", "requested_at")

    def _land(self, index: DataFrame, candidates: DataFrame, batch_id: int, *, complete: bool) -> None:
        handled = _read_dir(self.spark, self.handled, self.HANDLED, batch_id)
        todo = self._usable(index, complete=complete).join(handled, "request_id", "left_anti")
        bodies = (todo.join(candidates.select("request_id", "body").dropDuplicates(["request_id"]), "request_id")
                      .withColumn("__status", F.col("status")))
        rows = landed_rows(explode_bodies(bodies), self._store_ids(batch_id))
        rows.write.mode("overwrite").parquet(f"{self.landed}/b={batch_id:012d}")
        todo.select("request_id").write.mode("overwrite").parquet(f"{self.handled}/b={batch_id:012d}")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select("request_id", *ATTEMPT, "page", "requested_at", "status")
              .write.mode("overwrite").parquet(f"{self.index}/b={batch_id:012d}"))
        index = _read_dir(self.spark, self.index, self.INDEX)
        earlier = read_latest(self.spark, self.pending, RESULT_PAGES, before=batch_id)
        candidates = batch.select(*RESULT_PAGES.fieldNames()).unionByName(earlier)
        self._land(index, candidates, batch_id, complete=False)
        handled = _read_dir(self.spark, self.handled, self.HANDLED)
        waiting = (candidates.dropDuplicates(["request_id"])
                             .join(self._usable(index, complete=True).select("request_id"), "request_id", "left_semi")
                             .join(handled, "request_id", "left_anti"))
        waiting.write.mode("overwrite").parquet(version_path(self.pending, batch_id))

    def flush_pending_pages(self) -> None:
        """Land pages still waiting on lower pages that never arrived.

        Each flush writes under a new id above every micro-batch id; pages
        already handled and postings already stored are skipped, so a
        repeated flush lands nothing.
        """
        done = [int(b[2:]) for b in fs.children(self.spark, self.handled)
                if b.startswith("b=") and int(b[2:]) >= FLUSH_BATCH_BASE]
        flush_id = max(done) + 1 if done else FLUSH_BATCH_BASE
        index = _read_dir(self.spark, self.index, self.INDEX)
        pending = read_latest(self.spark, self.pending, RESULT_PAGES)
        self._land(index, pending, flush_id, complete=True)

    def landed_rows(self) -> DataFrame:
        return _read_dir(self.spark, self.landed, RAW_POSTINGS)


def stream_land_pages(spark: SparkSession, pages_path: str, discovery: DataFrame,
                      store_seed: str | None, work_dir: str, *, complete: bool = False,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Land every captured page as it arrives; returns all rows landed so far.

    Pages that wait for lower ones stay waiting for the next run, since a lower page may
    still turn out to have failed. ``complete`` says that no page will arrive any more:
    what waits is landed then.
    """
    lander = PageLander(spark, discovery, store_seed, work_dir)
    run_to_end(pages_stream(spark, pages_path, files_per_batch).writeStream.foreachBatch(lander.on_batch),
               f"{work_dir}/checkpoint")
    if complete:
        lander.flush_pending_pages()
    return lander.landed_rows()
