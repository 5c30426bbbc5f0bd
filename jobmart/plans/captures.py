"""Captured search traffic: which result pages a run planned, which it may
use, and the postings found on them.

A search attempt is one (run_id, keyword_ord). Its discovery request
announces a total; the attempt plans pages 1..ceil(total / page_size). Of its
captured planned pages, those before the first failed (non-200) page are
used. Repeated capture rows (same request_id) are copies and count once.

Page bodies are the bulk of the captured data, so the page-level decisions
(plan, cutoff, coverage) are taken on a narrow index of the pages without
their bodies; bodies are only read for the pages that are finally used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.payload import discovery_total, job_key_long, page_body

PAGE_SIZE = 100
ATTEMPT = ["run_id", "keyword_ord"]


def page_plan(discovery: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(run_id, keyword_ord, keyword, page) for each page a discovery calls for.

    Only discoveries with status 200 and a total above 0 plan pages; a 200
    body without an integer ``totalResults`` fails the job.
    """
    ok = (discovery.where(F.col("status") == 200)
                   .select(*ATTEMPT, "keyword", discovery_total("body", "status").alias("total")))
    return (ok.where(F.col("total") > 0)
              .select(*ATTEMPT, "keyword",
                      F.explode(F.sequence(F.lit(1), F.ceil(F.col("total") / F.lit(page_size)).cast("int")))
                       .alias("page")))


def page_index(pages: DataFrame) -> DataFrame:
    """One row per captured request, without its body."""
    return (pages.select("request_id", *ATTEMPT, "page", "status", "requested_at")
                 .dropDuplicates(["request_id"]))


def planned_captures(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Captured requests of planned pages (narrow, one row per request)."""
    return page_index(pages).join(plan.select(*ATTEMPT, "page"), [*ATTEMPT, "page"], "left_semi")


def page_cutoff(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Captured planned pages before each attempt's first failed page.

    A page that was never captured is not a failure. Columns: request_id,
    run_id, keyword_ord, page, status (and requested_at).
    """
    captured = planned_captures(plan, pages)
    first_failed = (captured.where(F.col("status") != 200)
                            .groupBy(*ATTEMPT)
                            .agg(F.min("page").alias("__first_failed")))
    return (captured.join(first_failed, ATTEMPT, "left")
                    .where(F.col("__first_failed").isNull() | (F.col("page") < F.col("__first_failed")))
                    .drop("__first_failed"))


def used_page_bodies(used: DataFrame, pages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Bodies of the used pages, joined by request id.

    ``used`` carries each page's ``status``; parsing is guarded by that
    status, which comes from the narrow side of the join, so the filters
    Catalyst derives from the parse stay above the join and every body is
    parsed once. With ``dedupe=False`` repeated capture rows are kept;
    callers that keep one posting per id anyway (landing) skip the extra
    shuffle of bodies.
    """
    bodies = pages.select("request_id", "body")
    joined = used.join(bodies, "request_id").withColumn("__status", F.col("status"))
    return joined.dropDuplicates(["request_id"]) if dedupe else joined


def explode_bodies(bodies: DataFrame) -> DataFrame:
    """One row per element of each page's ``results``, with its position.

    A page without ``results`` gives no rows; a malformed body fails the
    job. ``job_id`` is the element's ``jobId`` as bigint (a posting without
    one fails the job); ``job_data`` the element's JSON text.
    """
    parsed = bodies.select("request_id", *ATTEMPT, "page", "requested_at",
                           page_body("body", "__status").getField("results").alias("__results"))
    exploded = parsed.select("request_id", *ATTEMPT, "page", "requested_at",
                             F.posexplode("__results").alias("pos", "job_data"))
    return exploded.withColumn(
        "job_id", job_key_long(F.get_json_object("job_data", "$.jobId")))


def page_explode(discovery: DataFrame, pages: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Postings found on the used result pages, one row per array element."""
    used = page_cutoff(page_plan(discovery), pages)
    return explode_bodies(used_page_bodies(used, pages, dedupe=dedupe))


def page_coverage(discovery: DataFrame, pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per discovery row: pages planned, captured, failed, missing, used, postings."""
    plan = page_plan(discovery, page_size)
    planned = plan.groupBy(*ATTEMPT).agg(F.count(F.lit(1)).cast("int").alias("planned"))
    captured = planned_captures(plan, pages)
    per_page = (captured.groupBy(*ATTEMPT, "page")
                        .agg(F.max((F.col("status") != 200).cast("int")).alias("__failed")))
    cap = per_page.groupBy(*ATTEMPT).agg(
        F.count(F.lit(1)).cast("int").alias("captured"),
        F.sum("__failed").cast("int").alias("failed"))
    used = page_cutoff(plan, pages)
    used_counts = used.groupBy(*ATTEMPT).agg(F.count(F.lit(1)).cast("int").alias("used"))
    sizes = (used_page_bodies(used, pages)
             .select(*ATTEMPT, F.coalesce(F.size(page_body("body", "__status").getField("results")), F.lit(0))
                     .cast("long").alias("n")))
    sizes = sizes.select(*ATTEMPT, F.when(F.col("n") < 0, 0).otherwise(F.col("n")).alias("n"))
    postings = sizes.groupBy(*ATTEMPT).agg(F.sum("n").alias("postings"))
    base = discovery.select(*ATTEMPT, F.col("status").alias("discovery_status"))
    out = (base.join(planned, ATTEMPT, "left")
               .join(cap, ATTEMPT, "left")
               .join(used_counts, ATTEMPT, "left")
               .join(postings, ATTEMPT, "left"))
    planned_c = F.coalesce("planned", F.lit(0))
    captured_c = F.coalesce("captured", F.lit(0))
    return out.select(
        *ATTEMPT, "discovery_status",
        planned_c.alias("planned"),
        captured_c.alias("captured"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        (planned_c - captured_c).alias("missing"),
        F.coalesce("used", F.lit(0)).alias("used"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
    )


def search_total_drift(discovery: DataFrame, pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Attempts fully captured with status 200 whose postings differ from the total."""
    ok = (discovery.where(F.col("status") == 200)
                   .select(*ATTEMPT, discovery_total("body", "status").alias("total")))
    plan = page_plan(discovery, page_size)
    planned = plan.groupBy(*ATTEMPT).agg(F.count(F.lit(1)).alias("__planned"))
    good_pages = page_index(pages).where(F.col("status") == 200)
    covered = (good_pages.join(plan.select(*ATTEMPT, "page"), [*ATTEMPT, "page"], "left_semi")
                         .groupBy(*ATTEMPT).agg(F.countDistinct("page").alias("__covered")))
    delivered = (used_page_bodies(good_pages, pages)
                 .select(*ATTEMPT, F.coalesce(F.size(page_body("body", "__status").getField("results")), F.lit(0)).alias("n"))
                 .select(*ATTEMPT, F.when(F.col("n") < 0, 0).otherwise(F.col("n")).alias("n"))
                 .groupBy(*ATTEMPT).agg(F.sum("n").cast("long").alias("delivered")))
    out = (ok.join(planned, ATTEMPT, "left")
             .join(covered, ATTEMPT, "left")
             .join(delivered, ATTEMPT, "left")
             .select(*ATTEMPT, "total",
                     F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                     F.coalesce("__planned", F.lit(0)).alias("__planned"),
                     F.coalesce("__covered", F.lit(0)).alias("__covered")))
    return (out.where((F.col("__planned") == F.col("__covered")) & (F.col("delivered") != F.col("total")))
               .select(*ATTEMPT, "total", "delivered", (F.col("delivered") - F.col("total")).alias("drift")))


def request_failure_summary(discovery: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct captured requests per run attempt, request kind and status."""
    reqs = (discovery.select("request_id", "run_id", "status", F.lit("discovery").alias("kind"))
            .unionByName(pages.select("request_id", "run_id", "status", F.lit("page").alias("kind")))
            .dropDuplicates(["kind", "request_id"]))
    counts = reqs.groupBy("run_id", "kind", "status").agg(F.count(F.lit(1)).alias("n_requests"))
    totals = counts.groupBy("run_id", "kind").agg(F.sum("n_requests").alias("__total"))
    return (counts.join(totals, ["run_id", "kind"])
                  .select("run_id", "kind", "status", "n_requests",
                          (F.col("n_requests") / F.col("__total")).alias("share")))
