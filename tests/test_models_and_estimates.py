"""Learned models beat their baselines; estimates stay within their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobmart import jobs
from jobmart.plans import analytics, models, staging
from jobmart.sources.tables import Inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def staged(spark):
    i = Inputs(spark, data_dir("sf0.01"))
    s = staging.stage(i.raw_postings).cache()
    return s, staging.job_skills(s, i.skill_terms).cache(), i.skill_terms


def test_salary_model_beats_location_mean(staged):
    s, bridge, terms = staged
    _, metrics, predictions = models.salary_model(s, bridge, terms)
    m = metrics.first()
    assert m.n_holdout > 0 and m.ratio <= 0.9, m
    missing = s.where(F.col("salary_max").isNull() & F.col("job_id").isNotNull()).count()
    assert predictions.count() == missing
    assert predictions.where(F.col("predicted_salary") <= 0).count() == 0


def test_skill_clusters_label_every_posting(staged):
    s, bridge, terms = staged
    clusters = models.skill_clusters(s, bridge, terms)
    assert clusters.count() == s.where(F.col("job_id").isNotNull()).count()
    assert clusters.select("job_id").distinct().count() == clusters.count()


def test_approx_distinct_employers_within_bounds(spark, staged):
    s, _, _ = staged
    got = {r.location: r.n_employers for r in
           analytics.approx_distinct_by_group(s, "location", "company_name", "n_employers").collect()}
    exact = {r.location: r.n for r in
             s.groupBy("location").agg(F.countDistinct("company_name").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for loc, n in exact.items():
        if n < 100:
            assert got[loc] == n
        else:
            assert abs(got[loc] - n) <= 0.05 * n


def test_salary_quantiles_within_rank_bounds(staged):
    s, _, _ = staged
    got = {r.location: r for r in analytics.approx_salary_quantiles(s).collect()}
    values = {}
    for r in s.where(F.col("salary_max").isNotNull()).select("location", "salary_max").collect():
        values.setdefault(r.location, []).append(r.salary_max)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[loc]
        assert row.n_salaried == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)


def test_approx_distinct_postings_per_run_date(spark):
    folder = data_dir("sf0.01")
    got = {r.run_date: r.n_postings for r in jobs.approx_distinct_postings_per_run_date(spark, folder).collect()}
    postings = jobs.page_explode(spark, folder)
    exact = {r.d: r.n for r in postings.groupBy(
        F.to_date(F.substring(F.col("run_id").cast("string"), 1, 8), "yyyyMMdd").alias("d")).agg(
        F.countDistinct("job_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_salary_training_rows_are_dealt_to_tasks_by_their_number(staged, monkeypatch):
    class Seen(Exception):
        pass

    def fit(pipeline, rows):
        raise Seen(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0], rows.count())

    s, bridge, terms = staged
    monkeypatch.setattr(models, "TASK_ROWS", 50)
    monkeypatch.setattr(models.Pipeline, "fit", fit)
    with pytest.raises(Seen) as seen:
        models.salary_model(s, bridge, terms)
    most, n = seen.value.args
    assert n > 500 and most < 100
