"""Staging, skill matching and marts on hand-written postings that hit the
edge cases: repeated postings, NULL landing times, numeric-string keys,
empty and string salaries, unpadded dates, NULL groups, substring matches
inside words, nested and wildcard terms, and half-way means."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from jobmart.operators.matching import match_skills
from jobmart.plans import staging
from jobmart.plans.analytics import quarantine
from jobmart.schemas import RAW_POSTINGS

# Made-up postings for the test, in arrival order.
POSTINGS = [
    '{"jobId":1,"jobTitle":"Baker","employerName":"Acme","locationName":"London","minimumSalary":40000,"maximumSalary":50000,"jobDescription":"Baking and grill work","date":"01/03/2024","expirationDate":"13/04/2024","jobUrl":"https://example.com/jobs/1"}',
    '{"jobId":1,"jobTitle":"Senior Baker","employerName":"Acme","locationName":"London","minimumSalary":50000,"maximumSalary":60000,"jobDescription":"Baking, baking and ChargriLL","date":"01/03/2024"}',
    '{"jobId":2,"jobTitle":"Sandwich Maker","locationName":"London","minimumSalary":"","maximumSalary":"60001","jobDescription":"Pleasant seaside canteen","date":"01/03/2024"}',
    '{"jobId":3,"jobTitle":"Cook, Cold","locationName":"Leeds","minimumSalary":25000.5,"maximumSalary":30001,"jobDescription":"Store duties in a bar","date":"2/3/2024"}',
    '{"jobId":4,"jobTitle":null,"locationName":"Leeds","minimumSalary":25001.5,"maximumSalary":30002,"jobDescription":"Breadth of STEWS","date":"29/02/2024"}',
    '{"jobId":5,"jobTitle":"GRILL Apprentice","locationName":"Remote","minimumSalary":null,"maximumSalary":"","date":null}',
    '{"jobId":6,"maximumSalary":20000,"extra":{"kept":true}}',
    '{"jobId":"10","jobTitle":"Flavour testing lead","locationName":"london","maximumSalary":0,"jobDescription":"Wine-tasting, ColdStore","date":"02/03/2024"}',
]

# Short terms, one within another, within a word, from title to description, and spelt differently.
TERMS = list(enumerate(["baking", "grill", "a", "bread", "sand", "sandwich", "in", "ant", "cold store", "chargrill",
                        "tee", "stew", "flavor testing", "wine tasting"], 1))


@pytest.fixture(scope="module")
def raw(spark):
    day = dt.datetime(2024, 3, 3, 6, 0)
    rows = [(None, "board_a", j, dt.datetime(2024, 3, 4, 6, 0) if i == 1 else day)
            for i, j in enumerate(POSTINGS)]
    return spark.createDataFrame(rows, RAW_POSTINGS)


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "skill_id bigint, skill_name string")


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_latest_version_wins_and_fields_are_typed(raw):
    jobs = staging.stage(raw)
    assert jobs.count() == 7
    one = jobs.where("job_id = '1'").first()
    assert one.title == "Senior Baker" and one.salary_max == 60000.0
    two = jobs.where("job_id = '2'").first()
    assert two.salary_min is None and two.salary_max == 60001.0
    assert jobs.where("job_id = '3'").first().posted_date == dt.date(2024, 3, 2)
    assert jobs.where("job_id = '10'").first().salary_max == 0.0


def test_first_version_wins(raw):
    one = staging.stage(raw, keep="first").where("job_id = '1'").first()
    assert one.title == "Baker" and one.salary_max == 50000.0


def test_substring_matching_keeps_every_trap(raw, terms):
    jobs = staging.stage(raw)
    bridge = staging.job_skills(jobs, terms)
    names = bridge.join(terms, "skill_id").select("job_id", "skill_name")
    assert _rows(names, "job_id", "skill_name") == [
        ("1", "baking"), ("1", "chargrill"), ("1", "grill"), ("2", "ant"), ("2", "sand"), ("2", "sandwich"),
        ("2", "tee"), ("3", "cold store"), ("4", "bread"), ("4", "stew"), ("5", "grill")]


def test_wildcard_and_case_rules(spark):
    texts = spark.createDataFrame(
        [("a", "uses data-ops daily"), ("b", "uses dataxops"), ("c", "mentions vexa"), ("d", "x")],
        "job_id string, search_text string")
    terms = spark.createDataFrame([(1, "data_ops"), (2, "Vexa"), (3, "a%s"), (4, "x")],
                                  "skill_id bigint, skill_name string")
    for inline in (1000, 0):
        got = _rows(match_skills(texts, terms, max_inline_terms=inline), "job_id", "skill_id")
        assert got == [("a", 1), ("a", 3), ("b", 1), ("b", 3)]


def test_indexed_dictionary_gives_the_same_bridge(raw, terms):
    jobs = staging.stage(raw)
    texts = jobs.select("job_id", F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")),
                                                      F.coalesce("description", F.lit("")))).alias("search_text"))
    inline = _rows(match_skills(texts, terms), "job_id", "skill_id")
    indexed = _rows(match_skills(texts, terms, max_inline_terms=0), "job_id", "skill_id")
    in_parts = _rows(match_skills(texts, terms, max_inline_terms=0, max_index_bytes=40), "job_id", "skill_id")
    assert inline == indexed == in_parts and inline


def test_index_finds_names_of_every_kind(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab %_é😀\\\n", k=rng.randint(0, 60))) for _ in range(80)]
    names = {"".join(rng.choices("ab_%é😀\\ ", k=rng.randint(3, 6))) for _ in range(300)} | {"___", "%%%", "_" * 50, "zzz"}
    postings = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "job_id string, search_text string")
    terms = spark.createDataFrame(list(enumerate(sorted(names))), "skill_id bigint, skill_name string")

    def occurs(name, text):
        pattern = "".join({"_": ".", "%": ".*"}.get(c, re.escape(c)) for c in name)
        return re.search(pattern, text, re.S) is not None

    expected = [(str(k), i) for k, t in enumerate(texts) for i, name in enumerate(sorted(names)) if occurs(name, t)]
    for inline in (0, 1000):
        assert _rows(match_skills(postings, terms, max_inline_terms=inline), "job_id", "skill_id") == sorted(expected)


def test_matching_plans_never_shuffle_text_or_use_python(raw, terms):
    jobs = staging.stage(raw)
    texts = jobs.select("job_id", F.lower(F.coalesce("description", F.lit(""))).alias("search_text"))
    for df, join in ((match_skills(texts, terms), "BroadcastHashJoin"),
                     (match_skills(texts, terms, max_inline_terms=0), "BroadcastHashJoin")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert join in plan
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_strict_staging_fails_on_unreadable_values(spark):
    # made-up postings with an unreadable salary and an impossible date
    bad_salary = spark.createDataFrame(
        [(1, "s", '{"jobId":1,"maximumSalary":"competitive"}', None)], RAW_POSTINGS)
    bad_date = spark.createDataFrame([(1, "s", '{"jobId":1,"date":"31/02/2024"}', None)], RAW_POSTINGS)
    for df in (bad_salary, bad_date):
        with pytest.raises(Exception):
            staging.stage(df).collect()
        lenient = staging.stage(df, strict=False).first()
        assert lenient.salary_max is None and lenient.posted_date is None


def test_quarantine_reasons(spark):
    # made-up raw rows, each breaking one rule
    rows = [(1, "s", "not json", None), (2, "s", '{"jobTitle":"x"}', None),
            (3, "s", '{"jobId":4}', None), (5, "s", '{"jobId":5,"minimumSalary":"lots"}', None),
            (6, "s", '{"jobId":6,"expirationDate":"2025-01-01"}', None), (7, "s", '{"jobId":"7"}', None)]
    got = _rows(quarantine(spark.createDataFrame(rows, RAW_POSTINGS)), "job_id", "reason")
    assert got == [(1, "not_json"), (2, "no_job_id"), (3, "key_mismatch"), (5, "bad_salary"), (6, "bad_date")]
