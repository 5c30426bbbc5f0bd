"""Invariants on generated postings and captures (hypothesis)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from jobmart.plans import captures, ingest, staging
from jobmart.schemas import RAW_POSTINGS, RESULT_PAGES, SEARCH_DISCOVERY

T0 = dt.datetime(2025, 6, 1, 6, 0)

# made-up postings: small ids so that repeats and versions are frequent
posting = st.fixed_dictionaries({
    "jobId": st.one_of(st.integers(1, 12), st.integers(1, 12).map(str)),
    "jobTitle": st.one_of(st.none(), st.sampled_from(["Data Engineer", "Analyst", "REMOTE lead"])),
    "locationName": st.one_of(st.none(), st.sampled_from(["Ashbury", "ashbury", "Ashbury ", "Remote"])),
    "maximumSalary": st.one_of(st.none(), st.just(""), st.integers(0, 90000), st.integers(0, 90000).map(str)),
    "date": st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2025, 1, 20)).map(
        lambda d: f"{d.day}/{d.month}/{d.year}")),
})
raw_rows = st.lists(st.tuples(posting, st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=30)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _raw(spark, rows):
    data = [(int(p["jobId"]), "board", json.dumps(p), None if h is None else T0 + dt.timedelta(hours=h))
            for p, h in rows]
    return spark.createDataFrame(data, RAW_POSTINGS)


@SETTINGS
@given(rows=raw_rows)
def test_staging_ignores_input_partitioning(spark, rows):
    raw = _raw(spark, rows)
    one = sorted(map(tuple, staging.stage(raw.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, staging.stage(raw.repartition(7)).collect()), key=repr)
    assert one == many


pages = st.lists(st.lists(st.integers(1, 15), max_size=6), min_size=1, max_size=5)


@SETTINGS
@given(page_ids=pages, known=st.sets(st.integers(1, 15), max_size=5), fail_at=st.integers(0, 6))
def test_landing_counts_add_up_and_replay_lands_nothing(spark, page_ids, known, fail_at):
    n_pages = len(page_ids)
    discovery = spark.createDataFrame([(1, 1, 1, "k", T0, 200, json.dumps({"totalResults": n_pages * 100}))],
                                      SEARCH_DISCOVERY)
    rows = []
    for i, ids in enumerate(page_ids, start=1):
        status = 500 if i == fail_at else 200
        body = json.dumps({"results": [{"jobId": j} for j in ids]}) if status == 200 else "error"
        rows.append((100 + i, 1, 1, i, T0, status, body))
    result_pages = spark.createDataFrame(rows, RESULT_PAGES)
    store = spark.createDataFrame([(k, "s", json.dumps({"jobId": k}), T0) for k in sorted(known)] or [],
                                  RAW_POSTINGS)
    counts = ingest.ingest_counts(discovery, result_pages, store).orderBy("page").collect()
    used = [ids for i, ids in enumerate(page_ids, start=1) if fail_at == 0 or i < fail_at]
    assert [r.n_jobs for r in counts] == [len(ids) for ids in used]
    seen, landed_ids, running = set(known), [], 0
    for r, ids in zip(counts, used):
        running += len(ids)
        for j in ids:
            if j not in seen:
                seen.add(j)
                landed_ids.append(j)
        assert r.inserted + r.skipped == running
        assert r.inserted == len(landed_ids)
    postings = ingest.captured_postings(discovery, result_pages)
    landed = ingest.landed_rows(postings, store)
    assert sorted(r.job_id for r in landed.collect()) == sorted(landed_ids)
    replay = ingest.landed_rows(postings, store.unionByName(landed))
    assert replay.count() == 0
    assert captures.page_plan(discovery).count() == n_pages
