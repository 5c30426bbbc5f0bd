"""Streaming jobs end equal to their batch counterparts, over several
micro-batches, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from jobmart.plans import ingest
from jobmart.session import new_work_dir
from jobmart.sources.tables import Inputs
from jobmart.streaming import captures as stream_captures
from tests.conftest import assert_same_rows, data_dir


def _split(spark, source: str, parts: int) -> str:
    """Copy a Parquet file into ``parts`` files in stored row order."""
    folder = new_work_dir(spark, "split").removeprefix("file:")
    import os
    os.makedirs(folder)
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark):
    return Inputs(spark, data_dir("odd"))


def test_stream_request_failures_counts_each_request_once(spark, odd):
    pages_dir = _split(spark, odd.result_pages_path, 4)
    work = new_work_dir(spark, "stream")
    got = stream_captures.stream_request_failures(spark, pages_dir, work, files_per_batch=1).collect()
    distinct = odd.result_pages.dropDuplicates(["request_id"])
    expected = (distinct.groupBy(F.window("requested_at", "10 minutes").getField("start").alias("w"))
                        .agg(F.count(F.lit(1)), F.count_if(F.col("status") != 200))).collect()
    assert_same_rows(got, expected, "stream_request_failures")


def test_stream_land_pages_lands_the_batch_ids(spark, odd):
    pages_dir = _split(spark, odd.result_pages_path, 4)
    work = new_work_dir(spark, "stream")
    got = stream_captures.stream_land_pages(spark, pages_dir, odd.search_discovery,
                                            odd.raw_postings_path, work, complete=True, files_per_batch=1)
    batch = ingest.landed_rows(ingest.captured_postings(odd.search_discovery, odd.result_pages),
                               odd.raw_postings)
    landed = got.select("job_id", "source").collect()
    assert_same_rows(landed, batch.select("job_id", "source").collect(), "stream_land_pages")
    again = stream_captures.stream_land_pages(spark, pages_dir, odd.search_discovery,
                                              odd.raw_postings_path, work, complete=True, files_per_batch=1)
    assert again.count() == len(landed)


def test_stream_land_pages_with_out_of_order_pages(spark):
    import datetime as dt
    import json
    import os
    import time

    import pyarrow as pa

    from jobmart.schemas import RESULT_PAGES, SEARCH_DISCOVERY

    t = dt.datetime(2025, 6, 24, 6, 0)

    def page(rid, kw, n, status, ids):
        body = json.dumps({"results": [{"jobId": i} for i in ids]}) if status == 200 else "busy"
        return (rid, 1, kw, n, t, status, body)

    # made-up captures: search 1 sees page 3 before page 1 and then a failed page 2;
    # search 2's page 2 never arrives, so its page 3 can only land once the input is complete
    arrivals = [[page(13, 1, 3, 200, [30, 31])], [page(11, 1, 1, 200, [10, 11]), page(21, 2, 1, 200, [20])],
                [page(12, 1, 2, 500, [])], [page(23, 2, 3, 200, [22, 10])]]
    folder = new_work_dir(spark, "pages").removeprefix("file:")
    os.makedirs(folder)
    names = [f.name for f in RESULT_PAGES.fields]
    for i, rows in enumerate(arrivals):
        cols = list(zip(*rows))
        table = pa.table({n: list(c) for n, c in zip(names, cols)})
        pq.write_table(table.cast(pa.schema([
            ("request_id", pa.int64()), ("run_id", pa.int64()), ("keyword_ord", pa.int64()), ("page", pa.int32()),
            ("requested_at", pa.timestamp("us")), ("status", pa.int32()), ("body", pa.string())])),
            f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.05)
    discovery = spark.createDataFrame([(1, 1, 1, "a", t, 200, '{"totalResults": 300}'),
                                       (2, 1, 2, "b", t, 200, '{"totalResults": 300}')], SEARCH_DISCOVERY)
    work = new_work_dir(spark, "stream")
    # while pages may still come, one above a missing page waits: a failed one may follow
    waiting = stream_captures.stream_land_pages(spark, folder, discovery, None, work, files_per_batch=1)
    assert sorted(r.job_id for r in waiting.collect()) == [10, 11, 20]
    got = stream_captures.stream_land_pages(spark, folder, discovery, None, work, complete=True)
    all_pages = spark.read.schema(RESULT_PAGES).parquet(folder)
    batch = ingest.landed_rows(ingest.captured_postings(discovery, all_pages), None)
    assert sorted(r.job_id for r in got.collect()) == sorted(r.job_id for r in batch.collect()) == [10, 11, 20, 22]
