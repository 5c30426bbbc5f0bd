"""Values that only look like salaries, dates, bodies or plain names. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobmart.functions.payload import page_body
from jobmart.operators.matching import match_skills
from jobmart.plans import analytics, staging

RAW = "job_id long, source string, job_data string, ingested_at timestamp_ntz"


def posting(job_id: int, **fields) -> tuple:
    return job_id, "api", json.dumps({"jobId": job_id, **fields}), dt.datetime(2025, 6, 1)


@pytest.mark.parametrize("field, value, reason", [
    ("maximumSalary", "500d", "bad_salary"), ("maximumSalary", "NaN", "bad_salary"),
    ("minimumSalary", "Infinity", "bad_salary"), ("minimumSalary", "0x1p3", "bad_salary"),
    ("date", "001/2/2025", "bad_date")])
def test_values_that_cannot_be_read(spark, field, value, reason):
    raw = spark.createDataFrame([posting(1, **{field: value})], RAW)
    with pytest.raises(Exception, match="unreadable"):
        staging.stage(raw).collect()
    row = staging.stage(raw, strict=False).first()
    assert (row["salary_min"], row["salary_max"], row["posted_date"]) == (None, None, None)
    assert [r["reason"] for r in analytics.quarantine(raw).collect()] == [reason]


def test_values_that_can_be_read(spark):
    raw = spark.createDataFrame([posting(1, minimumSalary="1e4", maximumSalary=20500.5, date="2/3/2025")], RAW)
    row = staging.stage(raw).first()
    assert (row["salary_min"], row["salary_max"], row["posted_date"]) == (10000.0, 20500.5, dt.date(2025, 3, 2))


def test_blank_body_fails_and_null_body_has_no_postings(spark):
    pages = spark.createDataFrame([(200, None), (500, ""), (200, " ")], "status int, body string")
    read = pages.select("body", page_body("body").alias("p"))
    assert [r["p"] for r in read.where("body is null or body = ''").collect()] == [None, None]
    with pytest.raises(Exception, match="blank body"):
        read.collect()


@pytest.mark.parametrize("inline", [0, 1000])
def test_backslash_in_a_skill_name(spark, inline):
    postings = spark.createDataFrame([("1", r"uses c:\new_x daily"), ("2", "uses c:new")],
                                     "job_id string, search_text string")
    terms = spark.createDataFrame([(7, r"c:\n_w")], "skill_id long, skill_name string")
    assert [tuple(r) for r in match_skills(postings, terms, max_inline_terms=inline).collect()] == [("1", 7)]


def test_annual_salary_per_place(spark):
    jobs = spark.createDataFrame(
        [("Ashbury, Kent", 30000.0), (" ashbury\u00a0", 30001.0), ("Ashbury", 450.0), (None, 0.0), ("X", None)],
        "location string, salary_max double")
    found = {tuple(r) for r in analytics.salary_by_place_annual(jobs).collect()}
    assert found == {("ashbury", 2, 30000), (None, 0, None), ("x", 0, None)}


def test_trend_falls_to_zero_and_skips_gaps(spark):
    days = [("1", "2025-06-02"), ("2", "2025-06-09"), ("3", "2025-06-23"), ("4", None)]
    jobs = spark.createDataFrame(days, "job_id string, day string").select(
        "job_id", F.to_date("day").alias("posted_date"))
    bridge = spark.createDataFrame([("1", 1), ("3", 1), ("4", 2)], "job_id string, skill_id long")
    terms = spark.createDataFrame([(1, "vexa"), (2, "other")], "skill_id long, skill_name string")
    found = sorted((str(r["week_start"]), r["share"], r["change"]) for r in
                   analytics.skill_demand_trend(jobs, bridge, terms).collect())
    assert found == [("2025-06-02", 1.0, None), ("2025-06-09", 0.0, -1.0), ("2025-06-23", 1.0, None)]
