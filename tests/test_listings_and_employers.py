"""As-of join, skill bundles, employer sketches, run withdrawal: against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from jobmart.operators.asof import last_before
from jobmart.plans import employers
from jobmart.plans.bundles import skill_bundles
from jobmart.session import new_work_dir
from jobmart.sinks import fs
from jobmart.sinks.warehouse import Warehouse


def test_last_state_before_each_row(spark):
    rng, start = random.Random(4), dt.datetime(2025, 1, 1)
    key = lambda: rng.choice((1, 1, 1, 1, 2, 3, None))  # one key holds most rows
    time = lambda: rng.choice((None, *(start + dt.timedelta(hours=h) for h in range(0, 240, 5))))
    rows = [(n, key(), time(), "x") for n in range(300)]
    states = [(key(), time(), n) for n in range(200)]
    found = last_before(spark.createDataFrame(rows, "n int, key int, ts timestamp_ntz, state string"),
                        spark.createDataFrame(states, "key int, at timestamp_ntz, no int").withColumnRenamed("at", "ts"),
                        "key", "ts", F.struct("no"), F.col("no"))
    expected = {n: max(((t, no) for k, t, no in states if None not in (k, t, at) and k == of and t < at), default=(0, None))[1]
                for n, of, at, _ in rows}
    assert {r["n"]: r["current"] and r["current"]["no"] for r in found.collect()} == expected


def test_bundles_equal_counting_every_set(spark):
    rng = random.Random(3)
    names = ["tql", "stql", "ant", "cel", "ops", "lumen", "rare"]
    terms = spark.createDataFrame(list(enumerate(names)), "skill_id bigint, skill_name string")
    sets = {n: {s for s in names if rng.random() < (0.02 if s == "rare" else 0.6)} for n in range(100)}
    for found in sets.values():
        found |= {"tql"} if "stql" in found else set()
    jobs = spark.createDataFrame([(str(n),) for n in sets] + [(None,)], "job_id string")
    bridge = spark.createDataFrame([(str(n), names.index(s)) for n, found in sets.items() for s in found],
                                   "job_id string, skill_id bigint")
    count = lambda some: sum(found.issuperset(some) for found in sets.values())
    expected = {}
    for size in range(3, len(names) + 1):
        for some in itertools.combinations(sorted(names), size):
            if count(some) / 101 >= 0.1 and not any(a != b and a in b for a in some for b in some):
                chance = 1.0
                for name in some:
                    chance *= count([name]) / 101
                expected[some] = (count(some), pytest.approx(count(some) / 101 / chance))
    found = {tuple(r["skills"]): (r["n_jobs"], r["lift"]) for r in skill_bundles(jobs, bridge, terms, 0.1).collect()}
    assert found == expected and expected
    assert skill_bundles(jobs.limit(0), bridge.limit(0), terms).count() == 0


def test_periods_from_day_sketches(spark):
    rng, monday = random.Random(6), dt.date(2025, 3, 3)
    rows = [(monday + dt.timedelta(days=rng.randrange(28)), rng.choice((rng.randrange(3000), 7, None))) for _ in range(9000)]
    rows.append((None, 1))
    kept = spark.createDataFrame(rows, "posted_date date, employer_id bigint")
    wh = Warehouse(spark, new_work_dir(spark, "sketches"))
    last = F.col("posted_date") == monday + dt.timedelta(days=27)
    employers.file_day_sketches(wh, kept.where(~last))
    first_batch = set(wh.batches(*employers.SKETCHES))
    employers.file_day_sketches(wh, kept.where(last))  # a new day is a file of its own
    assert first_batch < set(wh.batches(*employers.SKETCHES))

    def exact(first, days):
        return len({e for d, e in rows if d and e is not None and 0 <= (d - first).days < days})

    found = employers.employers_by_weeks(wh).collect()
    assert len(found) == 10
    for r in found:
        assert r["n_employers"] == pytest.approx(exact(r["from_week"], (r["to_week"] - r["from_week"]).days + 7), rel=0.05)
    assert employers.employers_between(wh, "2025-03-05", "2025-03-07") == pytest.approx(
        exact(dt.date(2025, 3, 5), 3), rel=0.05)
