"""How postings change over time, and merging captured versions into staging.

Observations of a posting come from raw landings (timed by ``ingested_at``)
and from captured listings (timed by the page's ``requested_at``). Each is
read into the staged fields; consecutive observations of one posting are
compared field by field, NULL equal to NULL. Sequences are processed in
day chunks (see :mod:`jobmart.operators.sequences`) so a posting id with a
very large number of observations does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.payload import payload
from jobmart.operators.asof import last_before
from jobmart.operators.dedup import first_in_order, top_one_per_key
from jobmart.operators.sequences import numbered_starts, with_previous
from jobmart.plans.ingest import API_SOURCE, LANDING_ORDER
from jobmart.plans.staging import payload_rows, typed_fields
from jobmart.schemas import STAGED_COLUMNS

# Staged fields compared between observations, in ascending name order.
COMPARED_FIELDS = ["company_name", "description", "job_url", "location",
                   "posted_date", "salary_max", "salary_min", "title"]


def _compact(df: DataFrame) -> DataFrame:
    """Replace the description by its SHA-256 digest: observations are only
    compared, so the window shuffle carries 32 bytes instead of the text."""
    return df.withColumn("description", F.unhex(F.sha2("description", 256)))


def raw_observations(raw: DataFrame) -> DataFrame:
    """Raw rows with a landing time, typed: job_id (text), fields, observed_at, job_data."""
    return _compact(payload_rows(raw).where(F.col("ingested_at").isNotNull())
                    .select(*typed_fields(), F.col("ingested_at").alias("observed_at"), "job_data"))


def listing_observations(postings: DataFrame) -> DataFrame:
    """Captured listings typed the same way, timed by the page request."""
    return typed_listings(postings).select("job_id", *COMPARED_FIELDS, "observed_at", "job_data")


def typed_listings(postings: DataFrame) -> DataFrame:
    """``listing_observations`` with their place in the captures and the id there, ``page_job_id``."""
    place = [*LANDING_ORDER, "page_job_id"]
    return _compact(postings.withColumnRenamed("job_id", "page_job_id").select(
        payload("job_data").alias("p"), "job_data", F.col("requested_at").alias("observed_at"), *place)
        .select(*typed_fields(), "observed_at", "job_data", *place))


def _previous(observations: DataFrame) -> DataFrame:
    return with_previous(observations, "job_id", "observed_at", "job_data", COMPARED_FIELDS)


def _differs(c: str):
    return ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))


def change_log(observations: DataFrame) -> DataFrame:
    """One row per observation whose fields differ from the previous one."""
    changed = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in COMPARED_FIELDS]))
    marked = _previous(observations).select("job_id", "observed_at", "has_prev",
                                            changed.alias("changed_fields"))
    return (marked.where(F.col("has_prev") & (F.size("changed_fields") > 0))
                  .select(F.col("job_id").try_cast("bigint").alias("job_id"), "observed_at", "changed_fields"))


def _version_starts(observations: DataFrame) -> DataFrame:
    """The first observation of each version, numbered in ``seq``."""
    any_change = F.lit(False)
    for c in COMPARED_FIELDS:
        any_change = any_change | _differs(c)
    flagged = _previous(observations).withColumn("__new", ~F.col("has_prev") | any_change)
    return numbered_starts(flagged, "job_id", "observed_at", "job_data", "__new")


def history_versions(observations: DataFrame) -> DataFrame:
    """Versions of each posting: runs of consecutive equal observations."""
    return _version_starts(observations).select(
        "job_id", F.col("seq").alias("version_no"),
        F.col("observed_at").alias("valid_from"),
        F.col("next_observed_at").alias("valid_to"),
        "title", "location", "salary_max", "posted_date")


def listings_as_of(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """For each listing, the stored version that was current when the board showed it, and whether they differ.

    ``listings`` are captured postings with their typed fields. The store holds ``raw`` and the
    first listing of each posting that ``raw`` lacks.
    """
    fresh = listings.join(raw.select(F.col("job_id").alias("page_job_id")), "page_job_id", "left_anti")
    landed = first_in_order(fresh, ["page_job_id"], LANDING_ORDER)
    columns = ["job_id", *COMPARED_FIELDS, "observed_at", "job_data"]
    starts = _version_starts(raw_observations(raw).select(*columns).unionByName(landed.select(*columns)))
    version = F.struct(F.col("seq").alias("version_no"), *COMPARED_FIELDS)
    found = last_before(listings.drop("job_data"), starts, "job_id", "observed_at", version, F.col("seq"))
    same = F.lit(True)
    for c in COMPARED_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col("current").getField(c))
    return found.select(*LANDING_ORDER, F.col("page_job_id").alias("job_id"), "current.version_no",
                        F.when(F.col("current").isNotNull(), ~same).alias("differs"))


def newest_listing_per_posting(postings: DataFrame) -> DataFrame:
    """Per jobId the captured listing from the latest request, typed for staging."""
    typed = (postings.select(payload("job_data").alias("p"), "job_data", "requested_at")
                     .select(*typed_fields(), "requested_at", "job_data"))
    newest = top_one_per_key(typed, ["job_id"],
                             [F.col("requested_at").desc_nulls_last(), F.col("job_data").asc()])
    return newest.withColumn("source", F.lit(API_SOURCE)).select(*STAGED_COLUMNS)


def upsert_staged(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows without an incoming version, plus every incoming row."""
    kept = existing.join(incoming.select("job_id"), "job_id", "left_anti")
    return kept.select(*STAGED_COLUMNS).unionByName(incoming.select(*STAGED_COLUMNS))
