"""Pay premiums, level shifts and merged vacancies against plain versions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from functools import cache

import numpy as np
import pytest

from jobmart.plans.breaks import level_shifts, posting_rate_breaks
from jobmart.plans.pay import skill_pay_premium
from jobmart.plans.vacancies import merged_vacancies
from jobmart.session import new_work_dir
from jobmart.sinks.warehouse import Warehouse


def least_cost(x, shortest):
    """(cost, stretches) of the best cuts, by trying all."""
    charge = 3 * math.log(len(x)) * sum((b - a) ** 2 for a, b in itertools.pairwise(x)) / (2 * (len(x) - 1))

    @cache
    def best(start):
        found = []
        for end in [*range(start + shortest, len(x) - shortest + 1), len(x)]:
            if end > start:
                mean = sum(x[start:end]) / (end - start)
                rest = (0.0, 0) if end == len(x) else best(end)
                found.append((sum((v - mean) ** 2 for v in x[start:end]) + rest[0] + charge * (end < len(x)), rest[1] + 1))
        least = min(found)[0]
        return min((n, c) for c, n in found if c <= least + 1e-7)[::-1]

    return best(0)


def test_level_shifts_are_the_best_cuts():
    rng = random.Random(3)
    for n in (1, 2, 5, 6, 9, 14, 25, 40):
        for steps in range(4):
            x = [rng.randint(0, 3) + 9 * (k * (steps + 1) // n) for k in range(n)]
            starts = level_shifts(np.array(x, float), shortest=3)
            assert starts[0] == 0 and starts[-1] == n
            if n >= 6:
                assert all(b - a >= 3 for a, b in itertools.pairwise(starts))
                charge = 3 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(x)) / (2 * (n - 1))
                cost = sum(np.var(x[a:b]) * (b - a) for a, b in itertools.pairwise(starts)) + charge * (len(starts) - 2)
                assert (cost, len(starts) - 1) == (pytest.approx(least_cost(tuple(x), 3)[0]), least_cost(tuple(x), 3)[1])
    assert level_shifts(np.full(100, 4.0)) == [0, 100]


def test_shift_of_one_place(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    rows = [("Ashbury, Kent", day(n)) for n in range(60) for _ in range(2 if n < 30 else 9)] + [(None, day(3)), ("X", None)]
    found = posting_rate_breaks(spark.createDataFrame(rows, "location string, posted_date date")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("ashbury", day(0), day(29), 2.0), ("ashbury", day(30), day(59), 9.0), (None, day(0), day(59), 1 / 60)], key=str)


def test_premiums_equal_least_squares(spark):
    rng = random.Random(9)
    names = ["ant", "cel", "ops", "twin a", "twin b", "seldom"]
    jobs, bridge = [], []
    for n in range(300):
        place = rng.choice(("Ashbury", " ashbury", "Wexley", "Remote", None))
        found = [s for s in names[:3] if rng.random() < 0.4] + (names[3:5] if rng.random() < 0.3 else [])
        found += ["seldom"] if n < 3 else []
        pay = 30000 + 5000 * (place == "Remote") + 4000 * ("ant" in found) - 1000 * ("ops" in found) + rng.gauss(0, 900)
        jobs.append((str(n) if n else None, place, pay if n % 20 else 300.0))
        bridge += [(jobs[-1][0], names.index(s)) for s in found]
    frames = (spark.createDataFrame(jobs, "job_id string, location string, salary_max double"),
              spark.createDataFrame(bridge, "job_id string, skill_id bigint"),
              spark.createDataFrame(list(enumerate(names)), "skill_id bigint, skill_name string"))
    found = {r[0]: tuple(r)[1:] for r in skill_pay_premium(Warehouse(spark, new_work_dir(spark, "pay")), *frames).collect()}

    paid = [j for j in jobs if j[2] >= 2000]
    places = sorted({(p or "").strip().lower() for _, p, _ in paid})
    has = set(bridge)
    columns = names[:4]  # the twins always come together, so one stands for both
    x = np.array([[(p or "").strip().lower() == q for q in places] + [(i, names.index(s)) in has for s in columns]
                  for i, p, _ in paid], float)
    y = np.array([pay for *_, pay in paid])
    fit, rest, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(rest[0] / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    assert set(found) == set(names[:5])
    for k, name in enumerate(columns[:3], len(places)):
        assert found[name] == (int(x[:, k].sum()), pytest.approx(fit[k], rel=1e-6), pytest.approx(errors[k], rel=1e-6))
    assert found["twin a"] == found["twin b"] == (int(x[:, -1].sum()), None, None)


def test_vacancies_equal_comparing_all_postings(spark):
    rng = random.Random(12)
    common = [f"passage{k}" for k in range(30)]  # shared by all adverts of an employer
    texts = [[*common, *(f"w{rng.randrange(5000)}" for _ in range(60))] for _ in range(12)]
    rows = []
    for n in range(90):
        text = list(rng.choice(texts))
        for _ in range(rng.choice((0, 0, 1, 2, 4))):
            text[rng.randrange(30, 90)] = f"new{rng.randrange(9999)}"
        words = " ".join(text[:rng.choice((90, 90, 90, 40))])
        rows.append((str(n), rng.choice((1, 1, 1, 2, None)), rng.choice((None, dt.date(2025, 1, 1 + n % 20))), f"T{n}",
                     "L", float(n), words.upper() if n % 5 == 0 else words))
    rows += [(None, 1, None, "none", None, None, " ".join(texts[0])), ("x", 1, None, "empty", None, None, None)]

    def runs(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 50 else set()

    group = {n: n for n in range(len(rows))}
    sets = [runs(r[-1]) if r[0] and r[1] else set() for r in rows]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if rows[a][1] == rows[b][1] and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.75:
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    expected = set()
    for g in set(group.values()):
        members = [r for n, r in enumerate(rows) if group[n] == g]
        newest = max(members, key=lambda r: (r[2] or dt.date.min, r[0] or ""))
        dates = [r[2] for r in members if r[2]]
        expected.add((min((r[0] for r in members if r[0]), default=None), members[0][1], len(members),
                      min(dates, default=None), max(dates, default=None), *newest[3:6]))
    kept = spark.createDataFrame(rows, "job_id string, employer_id bigint, posted_date date, title string, location string, "
                                       "salary_max double, description string")
    wh = Warehouse(spark, new_work_dir(spark, "vacancies"))
    assert set(map(tuple, merged_vacancies(wh, kept).collect())) == expected
    assert wh.read("analytics", "vacancy_adverts").count() == len(rows)
