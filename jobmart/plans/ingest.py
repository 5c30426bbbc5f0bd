"""Landing captured postings into the raw posting store.

Postings are taken in order of run_id, keyword_ord, page and position. A
posting lands when its jobId is neither already in the store nor landed
earlier in that order, so the first version of each posting wins.

Plan shape: the store contributes only its ``job_id`` column (pruned scan),
the captured postings are anti-joined against it on ``job_id`` and the first
remaining posting per id is kept with a partial-then-final top-1, which
reuses the join's hash partitioning on ``job_id``. Landing counts are
computed on page-level rows, never on posting text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.dedup import first_in_order
from jobmart.plans.captures import ATTEMPT, page_cutoff, page_plan, used_page_bodies, explode_bodies

LANDING_ORDER = ["run_id", "keyword_ord", "page", "pos"]
API_SOURCE = "jobboard_api"


def captured_postings(discovery: DataFrame, pages: DataFrame, *, dedupe: bool = False) -> DataFrame:
    """Postings on used pages with their landing-order columns."""
    used = page_cutoff(page_plan(discovery), pages)
    return explode_bodies(used_page_bodies(used, pages, dedupe=dedupe))


def raw_envelope(postings: DataFrame, source: str = API_SOURCE, ingested_at=None) -> DataFrame:
    """Postings (``job_id``, ``job_data``) in raw-store columns.

    Adds the source label and the landing time (the query's local time
    unless given). A posting without a key has already failed when its
    ``job_id`` was read.
    """
    ts = F.localtimestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp_ntz")
    return postings.select("job_id", F.lit(source).alias("source"), "job_data", ts.alias("ingested_at"))


def landed_rows(postings: DataFrame, store_ids: DataFrame | None, *,
                source: str = API_SOURCE, order: list[str] | None = None) -> DataFrame:
    """Rows that land: first version per new jobId, in raw-store columns.

    ``store_ids`` holds the ``job_id`` values already in the store (or None
    for an empty store). ``ingested_at`` is the landing time.
    """
    fresh = postings if store_ids is None else postings.join(
        store_ids.select("job_id"), "job_id", "left_anti")
    first = first_in_order(fresh, ["job_id"], order or LANDING_ORDER)
    return raw_envelope(first, source)


def first_landing_keys(postings: DataFrame, store_ids: DataFrame | None) -> DataFrame:
    """Per landing jobId, the (run_id, keyword_ord, page) where it lands."""
    narrow = postings.select("job_id", *LANDING_ORDER)
    fresh = narrow if store_ids is None else narrow.join(
        store_ids.select("job_id"), "job_id", "left_anti")
    return first_in_order(fresh, ["job_id"], LANDING_ORDER).select("job_id", *ATTEMPT, "page")


def ingest_counts(discovery: DataFrame, pages: DataFrame, store_ids: DataFrame) -> DataFrame:
    """Per used page: postings on it and running landed / skipped counts.

    Running totals restart for each run attempt and follow keyword_ord then
    page. They are computed in two levels so that no single window holds a
    whole run: totals per search attempt are prefix-summed over the run's
    searches, then each attempt's pages are prefix-summed and offset.
    """
    plan = page_plan(discovery)
    used = page_cutoff(plan, pages)
    postings = explode_bodies(used_page_bodies(used, pages, dedupe=True))
    per_page_jobs = postings.groupBy(*ATTEMPT, "page").agg(F.count(F.lit(1)).alias("n_jobs"))
    landed = (first_landing_keys(postings, store_ids)
              .groupBy(*ATTEMPT, "page").agg(F.count(F.lit(1)).alias("n_landed")))
    pages_rows = (used.select(*ATTEMPT, "page")
                      .join(per_page_jobs, [*ATTEMPT, "page"], "left")
                      .join(landed, [*ATTEMPT, "page"], "left")
                      .select(*ATTEMPT, "page",
                              F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"),
                              F.coalesce("n_landed", F.lit(0)).alias("n_landed")))
    per_attempt = pages_rows.groupBy(*ATTEMPT).agg(
        F.sum("n_jobs").alias("__a_jobs"), F.sum("n_landed").alias("__a_landed"))
    run_w = (Window.partitionBy("run_id").orderBy("keyword_ord")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_attempt.select(
        *ATTEMPT,
        F.coalesce(F.sum("__a_jobs").over(run_w), F.lit(0)).alias("__off_jobs"),
        F.coalesce(F.sum("__a_landed").over(run_w), F.lit(0)).alias("__off_landed"))
    page_w = (Window.partitionBy(*ATTEMPT).orderBy("page")
              .rowsBetween(Window.unboundedPreceding, 0))
    running = pages_rows.select(
        *ATTEMPT, "page", "n_jobs",
        F.sum("n_jobs").over(page_w).alias("__cum_jobs"),
        F.sum("n_landed").over(page_w).alias("__cum_landed"))
    out = running.join(offsets, ATTEMPT)
    inserted = F.col("__off_landed") + F.col("__cum_landed")
    seen = F.col("__off_jobs") + F.col("__cum_jobs")
    return out.select(*ATTEMPT, "page", F.col("n_jobs").cast("long").alias("n_jobs"),
                      inserted.cast("long").alias("inserted"),
                      (seen - inserted).cast("long").alias("skipped"))


def keyword_yield(discovery: DataFrame, pages: DataFrame, store_ids: DataFrame) -> DataFrame:
    """Per search: postings seen on its used pages, distinct ids, landed, skipped."""
    plan = page_plan(discovery)
    used = page_cutoff(plan, pages)
    postings = explode_bodies(used_page_bodies(used, pages, dedupe=True))
    seen = postings.groupBy("keyword_ord").agg(
        F.count(F.lit(1)).alias("seen"), F.countDistinct("job_id").alias("distinct_seen"))
    landed = (first_landing_keys(postings, store_ids)
              .groupBy("keyword_ord").agg(F.count(F.lit(1)).alias("landed")))
    keywords = discovery.groupBy("keyword_ord").agg(F.min("keyword").alias("keyword"))
    searches = used.select("keyword_ord").distinct()
    out = (searches.join(keywords, "keyword_ord", "left")
                   .join(seen, "keyword_ord", "left")
                   .join(landed, "keyword_ord", "left"))
    seen_c = F.coalesce("seen", F.lit(0)).cast("long")
    landed_c = F.coalesce("landed", F.lit(0)).cast("long")
    return out.select("keyword_ord", "keyword", seen_c.alias("seen"),
                      F.coalesce("distinct_seen", F.lit(0)).cast("long").alias("distinct_seen"),
                      landed_c.alias("landed"), (seen_c - landed_c).alias("skipped"))


def restart_landing(discovery: DataFrame, pages: DataFrame, store_ids: DataFrame,
                    stopped_run_id: int, restart_run_id: int) -> DataFrame:
    """Rows a restarted run lands after a stopped attempt.

    Every attempt up to and including the stopped one is landed first; the
    restart then lands only postings that neither the store nor those
    attempts hold, first version in order of keyword_ord, page and position.
    """
    postings = captured_postings(discovery, pages)
    earlier = postings.where(F.col("run_id") <= stopped_run_id).select("job_id")
    known = earlier if store_ids is None else store_ids.select("job_id").unionByName(earlier)
    restart = postings.where(F.col("run_id") == restart_run_id)
    return landed_rows(restart, known, order=["keyword_ord", "page", "pos"])
