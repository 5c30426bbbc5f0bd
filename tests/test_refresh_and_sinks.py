"""Warehouse writes, whole refreshes and the older append-only scripts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmart.plans import history, staging
from jobmart.session import new_work_dir
from jobmart.sinks.warehouse import Warehouse
from jobmart.sources.tables import Inputs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return Inputs(spark, data_dir("odd"))


def test_replace_keeps_previous_version_when_the_job_fails(spark):
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    wh.replace("staging", "t", spark.range(3))
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace("staging", "t", failing)
    assert sorted(r.id for r in wh.read("staging", "t").collect()) == [0, 1, 2]


def test_bootstrap_is_idempotent(spark):
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    first = {r.object: r.created for r in wh.bootstrap().collect()}
    second = {r.object: r.created for r in wh.bootstrap().collect()}
    assert all(first.values()) and not any(second.values())
    assert wh.read_raw().count() == 0


def test_change_log_and_versions_match_a_direct_scan(spark, odd):
    obs = history.raw_observations(odd.raw_postings)
    rows = sorted(obs.collect(), key=lambda r: ((r.job_id is None, r.job_id), r.observed_at, r.job_data))
    fields = history.COMPARED_FIELDS
    expected_log, expected_versions, prev = [], {}, None
    for r in rows:
        same_key = prev is not None and prev.job_id == r.job_id
        changed = [f for f in fields if same_key and getattr(prev, f) != getattr(r, f)]
        if same_key and changed:
            expected_log.append((int(r.job_id), r.observed_at, changed))
        if not same_key or changed:
            expected_versions[r.job_id] = expected_versions.get(r.job_id, 0) + 1 if same_key else 1
        prev = r
    got_log = sorted((r.job_id, r.observed_at, list(r.changed_fields))
                     for r in history.change_log(obs).collect())
    assert got_log == sorted(expected_log)
    got_versions = {}
    for r in history.history_versions(obs).collect():
        got_versions[r.job_id] = max(got_versions.get(r.job_id, 0), r.version_no)
    assert got_versions == expected_versions
