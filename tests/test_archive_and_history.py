"""The archive of closed postings neither loses nor doubles a row; mart history equals rebuilding after each run."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from jobmart.plans import archive
from jobmart.schemas import RAW_POSTINGS
from jobmart.session import new_work_dir
from jobmart.sinks.warehouse import Warehouse
from tests.conftest import assert_same_rows

AS_OF = "2025-06-10"


def raw_rows(spark, postings):
    rows = [(k, "jobboard_api", json.dumps({"jobId": job, "expirationDate": expires}), landed and dt.datetime(2025, 1, landed))
            for k, (job, expires, landed) in enumerate(postings)]
    return spark.createDataFrame(rows, RAW_POSTINGS)


POSTINGS = [
    (1, "9/6/2025", 2), (1, "30/12/2025", 1), (1, "9/6/2025", 2),  # the latest version has expired
    (2, "10/06/2025", 1),                                          # expires on the day itself
    (3, "31/05/2025", 5), ("3", "01/01/2026", None),               # a row without landing time is the latest
    (4, "not a date", 1), (4, "02/05/2025", 3),
    (5, None, 1), (None, "01/01/2025", 1),
]


def test_closed_postings_move_once(spark):
    raw = raw_rows(spark, POSTINGS)
    wh = Warehouse(spark, new_work_dir(spark, "archive"))
    expected = [(dt.date(2025, 5, 1), 1, 2), (dt.date(2025, 6, 1), 1, 3), (None, 3, 5)]
    assert_same_rows(archive.archive_closed(wh, raw, AS_OF).collect(), expected)
    both = archive.archived_rows(wh).drop("month").unionByName(wh.read_raw())
    assert_same_rows(both.collect(), raw.collect())
    before = wh.current_version(*archive.LIVE)
    assert_same_rows(archive.archive_closed(wh, wh.read_raw(), AS_OF).collect(), expected)
    assert wh.current_version(*archive.LIVE) == before
    later = archive.archive_closed(wh, wh.read_raw(), "2025-06-11").collect()
    assert_same_rows(later, [(dt.date(2025, 5, 1), 1, 2), (dt.date(2025, 6, 1), 2, 4), (None, 2, 4)])


def test_a_stop_between_archive_and_store_moves_nothing(spark, monkeypatch):
    raw = raw_rows(spark, POSTINGS)
    wh = Warehouse(spark, new_work_dir(spark, "archive"))
    wh.replace(*archive.LIVE, raw)
    with monkeypatch.context() as patched:
        patched.setattr(wh, "_touch", lambda path: (_ for _ in ()).throw(OSError("stopped"))
                        if "raw_postings" in path else Warehouse._touch(wh, path))
        with pytest.raises(OSError):
            archive.archive_closed(wh, wh.read_raw(), AS_OF)
    assert archive.archived_rows(wh).count() == 0 and wh.read_raw().count() == len(POSTINGS)
    archive.archive_closed(wh, wh.read_raw(), AS_OF)
    assert (archive.archived_rows(wh).count(), wh.read_raw().count()) == (5, 5)


def test_unreadable_expiry_of_a_latest_version_fails(spark):
    older = raw_rows(spark, [(1, "soon", 1), (1, "01/01/2025", 2)])
    assert archive.closed_postings(older, AS_OF).count() == 1
    with pytest.raises(Exception, match="unreadable date"):
        archive.closed_postings(raw_rows(spark, [(1, "soon", 2), (1, "01/01/2025", 1)]), AS_OF).collect()


def test_no_postings(spark):
    wh = Warehouse(spark, new_work_dir(spark, "archive"))
    assert_same_rows(archive.archive_closed(wh, raw_rows(spark, POSTINGS).limit(0), AS_OF).collect(), [(None, 0, 0)])
