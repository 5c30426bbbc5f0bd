"""Reposted adverts, candidate terms, search order and the dictionary file, against small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from jobmart.operators.similarity import near_duplicate_pairs
from jobmart.plans import analytics, reposts
from jobmart.session import new_work_dir


def text(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def test_reposts_are_counted_within_an_employer(spark):
    day = lambda n: dt.date(2025, 1, n)
    changed = text(1) + " now"
    rows = [
        (1, day(1), text(1)), (1, day(1), text(1)), (1, day(2), text(1).upper()), (1, day(3), changed),
        (1, None, text(1)), (1, day(9), "too short"), (1, day(10), "too short"), (1, day(4), None),
        (2, day(5), text(1)), (2, day(6), text(2)), (None, day(7), text(1)),
    ]
    kept = spark.createDataFrame(rows, "employer_id bigint, posted_date date, description string")
    found = {r.employer_id: (r.n_jobs, r.n_reposts, r.repost_share)
             for r in reposts.repost_rate(reposts.employer_adverts(kept)).collect()}
    assert found == {1: (8, 2, 0.25), 2: (2, 0, 0.0)}


def test_equal_texts_give_all_their_pairs(spark):
    docs = [(1, text(1)), (2, text(1)), (3, text(1) + " more"), (4, text(2)), (5, None), (6, "few"), (7, "few")]
    found = near_duplicate_pairs(spark.createDataFrame(docs, "id bigint, text string")).collect()
    assert {(r.id_a, r.id_b): r.similarity == 1 for r in found} == {(1, 2): True, (1, 3): False, (2, 3): False}


def test_word_pairs_the_dictionary_lacks(spark):
    rows = [("Data engineer", "data engineer, data engineer")] * 3 + [("Event-sourcing lead", None)] * 3 + [
        ("data", "lead"), (None, None)]
    jobs = spark.createDataFrame(rows, "title string, description string")
    terms = spark.createDataFrame([(1, "EVENT sourcing/x"), (2, "lone")], "skill_id bigint, skill_name string")
    found = analytics.dictionary_candidates(jobs, terms, min_jobs=2).collect()
    assert {(r.word_a, r.word_b): (r.n_jobs, round(r.lift, 6)) for r in found} == {
        ("data", "engineer"): (3, 2.0), ("engineer", "data"): (3, 2.0), ("sourcing", "lead"): (3, 2.0)}


def test_searches_by_what_they_add(spark):
    listed = {7: {1, 2, 3, 4}, 3: {3, 4, 5, 6}, 5: {5, 6}, 9: {9}, 2: {1, 4}}
    rows = [(search, job) for search, jobs in listed.items() for job in jobs for _ in range(2)]
    postings = spark.createDataFrame(rows, "keyword_ord bigint, job_id bigint")
    found = [tuple(r) for r in analytics.search_cover_order(analytics.search_sets(postings)).collect()]
    assert found == [(1, 3, 4, 4 / 7), (2, 7, 2, 6 / 7), (3, 9, 1, 1.0)]
    assert analytics.search_cover_order(analytics.search_sets(postings.limit(0))).count() == 0


@pytest.mark.parametrize("compared, combinations", [(1024, 1 << 16), (8, 1 << 16), (8, 10)])
def test_one_pass_settles_many_picks(spark, monkeypatch, compared, combinations):
    monkeypatch.setattr(analytics, "COMPARED", compared)
    monkeypatch.setattr(analytics, "COMBINATIONS", combinations)
    rng = random.Random(5)
    listed = {search: {rng.randrange(120) for _ in range(rng.randrange(1, 25))} for search in range(24)}
    rows = [(search, job) for search, jobs in listed.items() for job in jobs]
    sets = analytics.search_sets(spark.createDataFrame(rows, "keyword_ord bigint, job_id bigint"))
    expected, seen = [], set()
    while any(jobs - seen for jobs in listed.values()):
        search = max(listed, key=lambda k: (len(listed[k] - seen), -k))
        expected.append((len(expected) + 1, search, len(listed[search] - seen)))
        seen |= listed[search]
    passes, collect = [], type(sets).collect
    monkeypatch.setattr(type(sets), "collect", lambda df: passes.append(df) or collect(df))
    assert [tuple(r)[:3] for r in analytics.search_cover_order(sets).collect()] == expected
    assert compared < 1024 or len(passes) < 6 < len(expected)


def dictionary_file(spark, body: str) -> str:
    path = new_work_dir(spark, "terms") + "/terms"
    spark.createDataFrame([("skill_id,skill_name\n" + body,)], "value string").coalesce(1).write.text(path)
    return path
