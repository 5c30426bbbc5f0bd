"""Page plan, cut-off, landing and landing counts on hand-written captures.

The raw store already holds posting 4. Search 1 plans three pages and its
page 2 failed, so page 3 is not used although it was captured; search 2's
discovery failed; search 3 found nothing; search 4's page 2 has no
results key; search 6 repeats postings 1 and 4.
"""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.plans import captures, ingest
from jobmart.schemas import RAW_POSTINGS, RESULT_PAGES, SEARCH_DISCOVERY
from jobmart.sinks.warehouse import Warehouse
from jobmart.session import new_work_dir

T = dt.datetime(2025, 6, 24, 6, 0)


def _body(*ids, results=True):
    if not results:
        return '{"totalResults": 5}'
    items = ",".join(f'{{"jobId": {i}, "jobTitle": "t{i}"}}' for i in ids)
    return f'{{"totalResults": 5, "results": [{items}]}}'


@pytest.fixture(scope="module")
def inputs(spark):
    discovery = spark.createDataFrame([
        (1, 1, 1, "k1", T, 200, '{"totalResults": 250}'),
        (2, 1, 2, "k2", T, 500, "<html>Internal error</html>"),
        (3, 1, 3, "k3", T, 200, '{"totalResults": 0}'),
        (4, 1, 4, "k4", T, 200, '{"totalResults": 101}'),
        (6, 1, 6, "k6", T, 200, '{"totalResults": 100}'),
    ], SEARCH_DISCOVERY)
    pages = spark.createDataFrame([
        (11, 1, 1, 1, T, 200, _body(1, 2)),
        (12, 1, 1, 2, T, 429, "Too Many Requests"),
        (13, 1, 1, 3, T, 200, _body(9)),
        (41, 1, 4, 1, T, 200, _body(2, 3, 3)),
        (41, 1, 4, 1, T, 200, _body(2, 3, 3)),
        (42, 1, 4, 2, T, 200, _body(results=False)),
        (61, 1, 6, 1, T, 200, _body(1, 4)),
    ], RESULT_PAGES)
    store = spark.createDataFrame([(4, "jobboard_api", '{"jobId": 4}', T)], RAW_POSTINGS)
    return discovery, pages, store


def _tuples(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_page_plan_and_cutoff(inputs):
    discovery, pages, _ = inputs
    plan = captures.page_plan(discovery)
    assert _tuples(plan, "keyword_ord", "page") == [(1, 1), (1, 2), (1, 3), (4, 1), (4, 2), (6, 1)]
    used = captures.page_cutoff(plan, pages)
    assert _tuples(used, "keyword_ord", "page") == [(1, 1), (4, 1), (4, 2), (6, 1)]


def test_landing_and_counts(inputs):
    discovery, pages, store = inputs
    postings = ingest.captured_postings(discovery, pages)
    landed = ingest.landed_rows(postings, store)
    assert _tuples(landed, "job_id") == [(1,), (2,), (3,)]
    counts = ingest.ingest_counts(discovery, pages, store)
    assert _tuples(counts, "keyword_ord", "page", "n_jobs", "inserted", "skipped") == [
        (1, 1, 2, 2, 0), (4, 1, 3, 3, 2), (4, 2, 0, 3, 2), (6, 1, 2, 3, 4)]


def test_replay_lands_nothing(spark, inputs):
    discovery, pages, store = inputs
    seed = new_work_dir(spark, "seed")
    store.write.parquet(seed)
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), raw_seed=seed)
    wh.bootstrap()
    first = wh.append("raw", "raw_postings",
                      ingest.landed_rows(ingest.captured_postings(discovery, pages), wh.read_raw()))
    assert first.count() == 3
    again = ingest.landed_rows(ingest.captured_postings(discovery, pages), wh.read_raw())
    assert again.count() == 0


def test_failed_discovery_body_with_status_200_fails(spark):
    bad = spark.createDataFrame([(1, 1, 1, "k", T, 200, "<html>oops</html>")], SEARCH_DISCOVERY)
    with pytest.raises(Exception):
        captures.page_plan(bad).collect()


def test_posting_without_job_id_fails(spark):
    discovery = spark.createDataFrame([(1, 1, 1, "k", T, 200, '{"totalResults": 1}')], SEARCH_DISCOVERY)
    pages = spark.createDataFrame([(11, 1, 1, 1, T, 200, '{"results": [{"jobTitle": "x"}]}')], RESULT_PAGES)
    with pytest.raises(Exception):
        ingest.captured_postings(discovery, pages).collect()


def test_restart_lands_only_new_postings(spark, inputs):
    discovery, pages, store = inputs
    restart_discovery = discovery.unionByName(spark.createDataFrame(
        [(7, 2, 1, "k1", T, 200, '{"totalResults": 50}')], SEARCH_DISCOVERY))
    restart_pages = pages.unionByName(spark.createDataFrame(
        [(71, 2, 1, 1, T, 200, _body(1, 5, 9, 5))], RESULT_PAGES))
    got = ingest.restart_landing(restart_discovery, restart_pages, store, 1, 2)
    assert _tuples(got, "job_id") == [(5,), (9,)]
