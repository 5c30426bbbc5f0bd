"""Runnable jobs: each takes a session and the folder holding the input
tables (``raw_postings``, ``skill_terms``, ``search_discovery``,
``result_pages`` as ``<name>.parquet``) and returns its result DataFrame.

Jobs that write do so into a fresh warehouse under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back; the input
raw store is used as a read-only seed of the warehouse's raw table, so it is
extended, never copied or modified.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators import marts
from jobmart.operators import quality, similarity
from jobmart.operators.quality import retype_column
from jobmart.plans import (analytics, archive, breaks, bundles, captures, dashboard, dictionary, employers, forecast,
                           history, identity, ingest, match_audit, models, pay, refresh, relevance, reposts, staging, vacancies, withdraw)
from jobmart.plans import mart_history as mart_versions
from jobmart.session import new_work_dir
from jobmart.streaming import captures as stream_captures
from jobmart.streaming import latest
from jobmart.sinks.warehouse import Warehouse
from jobmart.sources.tables import Inputs

log = logging.getLogger(__name__)

ACCEPTED_LOCATIONS = ("Remote", "Ashbury", "Kelmford")
REQUIRED_COLUMNS = ("job_id", "title", "company_name", "location", "description", "posted_date")
OPEN_AS_OF = "2025-06-29"
STOPPED_RUN_ID = 202506271
RESTART_RUN_ID = 202506272


def _inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return Inputs(spark, tables_dir)


def _warehouse(spark: SparkSession, inputs: Inputs) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"), raw_seed=inputs.raw_postings_path)


def _staged(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return staging.stage(_inputs(spark, tables_dir).raw_postings, **kw)


def _bridge(spark: SparkSession, tables_dir: str, *, store: bool = False
            ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged postings, their skill bridge and the dictionary.

    With ``store`` staging and the bridge are written once and read back, so
    reports that use them on several branches or in several actions scan
    stored tables instead of re-parsing the raw store and re-running the
    match each time. Single-pass reports keep them as one plan.
    """
    inputs = _inputs(spark, tables_dir)
    jobs = staging.stage(inputs.raw_postings)
    if not store:
        return jobs, staging.job_skills(jobs, inputs.skill_terms), inputs.skill_terms
    wh = _warehouse(spark, inputs)
    jobs = wh.replace("staging", "stg_jobs", jobs)
    bridge = wh.replace("staging", "stg_job_skills", staging.job_skills(jobs, inputs.skill_terms))
    return jobs, bridge, inputs.skill_terms


# ------------------------------------------------------------ captures

def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.page_plan(_inputs(spark, tables_dir).search_discovery)


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    used = captures.page_cutoff(captures.page_plan(i.search_discovery), i.result_pages)
    return used.select("request_id", "run_id", "keyword_ord", "page", "status")


def page_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return (captures.page_explode(i.search_discovery, i.result_pages)
            .select("run_id", "keyword_ord", "page", "pos", "job_id", "job_data"))


def page_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return captures.page_coverage(i.search_discovery, i.result_pages)


def search_total_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return captures.search_total_drift(i.search_discovery, i.result_pages)


def request_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return captures.request_failure_summary(i.search_discovery, i.result_pages)


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return captures.page_explode(i.search_discovery, i.result_pages)


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.listing_lifetime(_postings(spark, tables_dir))


def expired_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.expired_listings(_postings(spark, tables_dir))


def keyword_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.keyword_overlap(_postings(spark, tables_dir))


def search_cover_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches by what each adds to those before it; ones that are absent could be dropped."""
    wh = _warehouse(spark, _inputs(spark, tables_dir))
    sets = wh.replace("staging", "search_sets", analytics.search_sets(_postings(spark, tables_dir)))
    return analytics.search_cover_order(sets)


def search_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the postings that searches list match their words better than all others do."""
    i = _inputs(spark, tables_dir)
    postings, wh = _postings(spark, tables_dir), _warehouse(spark, i)
    text = F.concat_ws(" ", *(F.coalesce(c, F.lit("")) for c in ("title", "location", "description")))
    texts = wh.replace("staging", "listed_texts", history.newest_listing_per_posting(postings).select(
        F.col("job_id").alias("id"), text.alias("text")))
    listed = wh.replace("staging", "listed", postings.select(
        "keyword_ord", F.col("job_id").cast("string").alias("id")).distinct())
    return relevance.search_relevance(wh, listed, texts, i.search_discovery.select("keyword_ord", "keyword"))


def approx_distinct_postings_per_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_postings_per_run_date(_postings(spark, tables_dir))


# ------------------------------------------------------------ landing

def ingest_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land captured postings into the raw store; returns the landed rows."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    wh.bootstrap()
    return refresh.land(wh, ingest.captured_postings(i.search_discovery, i.result_pages))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return ingest.ingest_counts(i.search_discovery, i.result_pages, i.raw_postings)


def keyword_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return ingest.keyword_yield(i.search_discovery, i.result_pages, i.raw_postings)


def backfill_raw_from_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a raw store from captures alone, replacing it only on success."""
    i = _inputs(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    rows = ingest.landed_rows(ingest.captured_postings(i.search_discovery, i.result_pages), None)
    return wh.replace("raw", "raw_postings", rows)


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    wh.bootstrap()
    earlier = ingest.captured_postings(i.search_discovery, i.result_pages).where(F.col("run_id") <= STOPPED_RUN_ID)
    refresh.land(wh, earlier)
    rows = ingest.restart_landing(i.search_discovery, i.result_pages, wh.read_raw(),
                                  STOPPED_RUN_ID, RESTART_RUN_ID)
    return wh.append("raw", "raw_postings", rows)


def withdraw_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Lands all captures, then undoes one run (the first unless given)."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    captured = wh.replace("staging", "captured", ingest.captured_postings(i.search_discovery, i.result_pages))
    refresh.land(wh, captured)
    if run_id is None:
        run_id = i.search_discovery.agg(F.min("run_id")).first()[0]
    return withdraw.withdraw_run(wh, captured, i.skill_terms, run_id)


# ------------------------------------------------------------ staging

def posting_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.posting_fields(_inputs(spark, tables_dir).raw_postings)


def build_staging_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    return wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))


def lenient_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, strict=False)


def first_wins_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir, keep="first")


def quarantine_bad_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    return wh.replace("staging", "quarantined_postings", analytics.quarantine(i.raw_postings))


def retype_staged_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the staged table with a bigint key, replacing it only on success."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    staged = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    retyped = retype_column(staged, "job_id", "bigint")
    return wh.replace("staging", "stg_jobs", retyped)


# ------------------------------------------------------------ skills and marts

def build_job_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    jobs = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    return wh.replace("staging", "stg_job_skills", staging.job_skills(jobs, i.skill_terms))


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs, bridge, terms = _bridge(spark, tables_dir)
    wh = _warehouse(spark, _inputs(spark, tables_dir))
    return wh.replace("analytics", "skill_demand", marts.skill_demand(bridge, terms))


def skill_demand_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill demand with the position a reader sees it at (most demanded first)."""
    jobs, bridge, terms = _bridge(spark, tables_dir)
    return marts.ranked_skill_demand(marts.skill_demand(bridge, terms))


def salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, _inputs(spark, tables_dir))
    return wh.replace("analytics", "salary_by_location", marts.salary_by_location(_staged(spark, tables_dir)))


def salary_by_location_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.salary_by_location(_staged(spark, tables_dir, keep="first"))


def jobs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, _inputs(spark, tables_dir))
    return wh.replace("analytics", "jobs_per_day", marts.jobs_per_day(_staged(spark, tables_dir)))


def salary_by_place_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_by_place_annual(_staged(spark, tables_dir))


def skill_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each skill's share of postings."""
    return analytics.skill_demand_trend(*_bridge(spark, tables_dir, store=True))


def skill_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each skill's demand comes from inside longer words."""
    return match_audit.skill_match_audit(_staged(spark, tables_dir), _inputs(spark, tables_dir).skill_terms)


def skill_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per skill in the last four weeks and the coming four; the model and its errors are stored."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    jobs = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    bridge = wh.replace("staging", "stg_job_skills", staging.job_skills(jobs, i.skill_terms))
    weeks = forecast.full_weeks(*jobs.agg(F.min("posted_date"), F.max("posted_date")).first())
    if len(weeks) < 2 * forecast.AHEAD:
        return spark.createDataFrame([], "week_start date, skill_name string, predicted double, actual bigint")
    weekly = analytics.skill_demand_weekly(jobs, bridge, i.skill_terms)
    series = wh.replace("analytics", "skill_weekly_counts", forecast.weekly_series(weekly, weeks))
    model = wh.replace("models", "skill_demand_forecast", forecast.forecast_model(series, weeks))
    errors = wh.replace("analytics", "skill_forecast_errors", forecast.forecast_errors(model, weeks)).first()
    log.info("skill forecast: error in the last %d weeks %.1f, by repeating the last count %.1f",
             forecast.AHEAD, errors.model_error, errors.repeat_error)
    return forecast.forecasts(model, weeks)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged postings that lack a value in a column that must be filled."""
    return quality.check_not_null(_staged(spark, tables_dir), REQUIRED_COLUMNS, "job_id")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, employers and pay for every combination of month, place and skill, totals included."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    jobs = wh.replace("staging", "stg_jobs", staging.stage_with_extras(i.raw_postings))
    return wh.replace("analytics", "dashboard_cube", dashboard.dashboard_cube(
        jobs, staging.job_skills(jobs, i.skill_terms), i.skill_terms))


def jobs_per_day_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.jobs_per_day_rolling(marts.jobs_per_day(_staged(spark, tables_dir)))


def check_accepted_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.check_accepted_values(_staged(spark, tables_dir), "location", ACCEPTED_LOCATIONS)


def remote_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.remote_share_by_day(_staged(spark, tables_dir))


def salary_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_anomalies(_staged(spark, tables_dir))


def location_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.location_variants(_staged(spark, tables_dir))


def top_employers_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_employers_per_location(_staged(spark, tables_dir))


def top_skills_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_skills_per_location(*_bridge(spark, tables_dir))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_by_skill(*_bridge(spark, tables_dir))


def skill_demand_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skill_demand_weekly(*_bridge(spark, tables_dir))


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skill_cooccurrence(*_bridge(spark, tables_dir, store=True))


def skill_bundles(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Three or more skills that are asked for together."""
    return bundles.skill_bundles(*_bridge(spark, tables_dir, store=True), min_share)


def skill_demand_by_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs, bridge, terms = _bridge(spark, tables_dir)
    return analytics.skill_demand_by_search(jobs, bridge, terms, _postings(spark, tables_dir))


def approx_distinct_employers_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_by_group(_staged(spark, tables_dir), "location", "company_name",
                                              "n_employers")


def approx_salary_quantiles_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_salary_quantiles(_staged(spark, tables_dir))


def open_postings_on_date(spark: SparkSession, tables_dir: str, as_of: str = OPEN_AS_OF) -> DataFrame:
    kept = staging.stage_with_extras(_inputs(spark, tables_dir).raw_postings)
    return analytics.open_postings_on(kept, as_of)


def employer_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = staging.stage_with_extras(_inputs(spark, tables_dir).raw_postings)
    return analytics.employer_posting_counts(kept)


# ------------------------------------------------------------ raw store reports

def raw_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.raw_duplicate_report(_inputs(spark, tables_dir).raw_postings)


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payload_key_profile(_inputs(spark, tables_dir).raw_postings)


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.landing_latency(_inputs(spark, tables_dir).raw_postings)


# ------------------------------------------------------------ dictionary and quality

def dictionary_lint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dictionary.dictionary_lint(_inputs(spark, tables_dir).skill_terms)


def seed_skill_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the dictionary and store it as the dictionary table."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    return wh.replace("staging", "skills", dictionary.validated_dictionary(i.skill_terms))


def load_dictionary_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Replace the dictionary table by a comma-separated file; one that is not valid leaves it as it was."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return wh.replace("staging", "skills", dictionary.validated_dictionary(dictionary.load_seed_csv(spark, csv_path)))


def dictionary_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that postings use as set terms and the dictionary lacks."""
    i = _inputs(spark, tables_dir)
    jobs = _warehouse(spark, i).replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    return analytics.dictionary_candidates(jobs, i.skill_terms)


def run_quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    jobs = staging.stage(i.raw_postings)
    bridge = staging.job_skills(jobs, i.skill_terms)
    return refresh.quality_report(i.raw_postings, jobs, bridge, marts.jobs_per_day(jobs))


# ------------------------------------------------------------ whole runs and storage

def bootstrap_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare storage around the existing raw store before a first run.

    Creates the three layers where absent and leaves the existing raw table
    (the given raw store) untouched; returns, per object, whether this call
    created it and, for tables, their row count.
    """
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    report = wh.bootstrap()
    raw_rows = wh.read_raw().count()
    return report.withColumn("row_count", F.when(F.col("kind") == "table", F.lit(raw_rows)).cast("bigint"))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return refresh.daily_refresh(_warehouse(spark, i), i.search_discovery, i.result_pages, i.skill_terms)


def export_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts from the raw store and write them out as CSV folders."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    jobs = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    bridge = wh.replace("staging", "stg_job_skills", staging.job_skills(jobs, i.skill_terms))
    wh.replace("analytics", "skill_demand", marts.skill_demand(bridge, i.skill_terms))
    wh.replace("analytics", "salary_by_location", marts.salary_by_location(jobs))
    wh.replace("analytics", "jobs_per_day", marts.jobs_per_day(jobs))
    return refresh.export_marts(wh, new_work_dir(spark, "export"))


def _legacy(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, Inputs]:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    refresh.legacy_staging_append(wh, i.raw_postings)
    return wh, i


def legacy_staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _legacy(spark, tables_dir)[0].read("staging", "legacy_jobs")


def legacy_job_skills_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, i = _legacy(spark, tables_dir)
    return refresh.legacy_job_skills_append(wh, i.skill_terms)


def legacy_salary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.legacy_salary_by_location(_legacy(spark, tables_dir)[0])


def legacy_jobs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.legacy_jobs_per_day(_legacy(spark, tables_dir)[0])


def legacy_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, i = _legacy(spark, tables_dir)
    refresh.legacy_job_skills_append(wh, i.skill_terms)
    return refresh.legacy_skill_demand(wh, i.skill_terms)


def legacy_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return refresh.legacy_refresh(_warehouse(spark, i), i.raw_postings, i.skill_terms)


# ------------------------------------------------------------ history

def posting_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    observations = history.raw_observations(i.raw_postings).unionByName(
        history.listing_observations(captures.page_explode(i.search_discovery, i.result_pages)))
    return history.change_log(observations)


def posting_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    return wh.replace("staging", "posting_history",
                      history.history_versions(history.raw_observations(i.raw_postings)))


def listing_version_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored version of a posting was current at each of its listings, and whether the listing differed."""
    i = _inputs(spark, tables_dir)
    listings = _warehouse(spark, i).replace("staging", "listings", history.typed_listings(_postings(spark, tables_dir)))
    return history.listings_as_of(listings, i.raw_postings)


def staging_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest captured version of each posting into staged postings."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    existing = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    incoming = history.newest_listing_per_posting(captures.page_explode(i.search_discovery, i.result_pages))
    return wh.replace("staging", "stg_jobs", history.upsert_staged(existing, incoming))


# ------------------------------------------------------------ graphs, similarity, models

def employer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.employer_groups(_inputs(spark, tables_dir).raw_postings)


def skill_graph_components(spark: SparkSession, tables_dir: str, min_jobs: int = 20) -> DataFrame:
    jobs, bridge, terms = _bridge(spark, tables_dir, store=True)
    return identity.skill_components(jobs, bridge, terms, min_jobs)


def skill_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs, bridge, terms = _bridge(spark, tables_dir, store=True)
    return identity.skill_rank(jobs, bridge, terms)


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy descriptions; staging is stored once and both passes scan it."""
    i = _inputs(spark, tables_dir)
    jobs = _warehouse(spark, i).replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    docs = jobs.where(F.col("job_id").isNotNull()).select(F.col("job_id").alias("id"),
                                                          F.col("description").alias("text"))
    return (similarity.near_duplicate_pairs(docs)
            .select(F.col("id_a").alias("job_a"), F.col("id_b").alias("job_b"), "similarity"))


def employer_repost_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each employer's postings that are near copies of its own earlier ones."""
    i = _inputs(spark, tables_dir)
    kept = staging.stage_with_extras(i.raw_postings.unionByName(i.agency_feed))
    adverts = _warehouse(spark, i).replace("staging", "employer_adverts", reposts.employer_adverts(kept))
    return reposts.repost_rate(adverts)


def employer_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer names that differ by a single typing error."""
    i = _inputs(spark, tables_dir)
    return employers.name_typos(staging.stage(i.raw_postings.unionByName(i.agency_feed)))


def employers_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many different employers posted from one week to another, for all weeks."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    employers.file_day_sketches(wh, staging.stage_with_extras(i.raw_postings))
    return employers.employers_by_weeks(wh)


def merge_agency_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies of the raw store and the agency feed; one advertised again under a new id counts once."""
    i = _inputs(spark, tables_dir)
    kept = staging.stage_with_extras(i.raw_postings.unionByName(i.agency_feed))
    return vacancies.merged_vacancies(_warehouse(spark, i), kept)


def posting_rate_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the daily number of postings shifted in each place."""
    return breaks.posting_rate_breaks(_staged(spark, tables_dir))


def skill_pay_premium(spark: SparkSession, tables_dir: str, min_jobs: int = 20) -> DataFrame:
    """What each skill adds to yearly pay, place and other skills being equal."""
    return pay.skill_pay_premium(_warehouse(spark, _inputs(spark, tables_dir)),
                                 *_bridge(spark, tables_dir, store=True), min_jobs)


def salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, report held-out error beside the baseline, store the model, fill gaps."""
    i = _inputs(spark, tables_dir)
    wh = _warehouse(spark, i)
    jobs = wh.replace("staging", "stg_jobs", staging.stage(i.raw_postings))
    bridge = wh.replace("staging", "stg_job_skills", staging.job_skills(jobs, i.skill_terms))
    model, metrics, predictions = models.salary_model(jobs, bridge, i.skill_terms)
    model.write().save(f"{wh.root}/models/salary_model")
    stored = wh.replace("analytics", "salary_model_metrics", metrics).first()
    log.info("salary model held-out MAE %.1f vs location-mean baseline %.1f (ratio %.3f)",
             stored.model_mae, stored.baseline_mae, stored.ratio)
    return wh.replace("analytics", "predicted_salaries", predictions)


def mart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the three marts would have held after each captured run."""
    i = _inputs(spark, tables_dir)
    return mart_versions.mart_history(_warehouse(spark, i), i.search_discovery, i.result_pages, i.raw_postings,
                                      i.skill_terms)


def archive_closed_postings(spark: SparkSession, tables_dir: str, as_of: str = OPEN_AS_OF) -> DataFrame:
    """Move postings that expired before a day into a monthly archive; counts per month and of the live store."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    return archive.archive_closed(wh, _inputs(spark, tables_dir).raw_postings, as_of)


def posting_skill_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.skill_clusters(*_bridge(spark, tables_dir, store=True))


# ------------------------------------------------------------ streaming

def stream_jobs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return latest.stream_jobs_per_day(spark, i.raw_postings_path, new_work_dir(spark, "stream-jobs-per-day"))


def stream_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return latest.stream_skill_demand(spark, i.raw_postings_path, i.skill_terms,
                                      new_work_dir(spark, "stream-skill-demand"))


def stream_request_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return stream_captures.stream_request_failures(spark, i.result_pages_path,
                                                   new_work_dir(spark, "stream-request-failures"))


def stream_land_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = _inputs(spark, tables_dir)
    return stream_captures.stream_land_pages(spark, i.result_pages_path, i.search_discovery,
                                             i.raw_postings_path, new_work_dir(spark, "stream-land-pages"),
                                             complete=True)
