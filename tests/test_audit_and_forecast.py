"""False matches inside words, and forecasts of skill demand; all postings are made up."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from jobmart import jobs as queries
from jobmart.plans.match_audit import hosts_of, skill_match_audit


def plain_audit(texts, names):
    found = {}
    for name in {n for n in names if n and len(n) >= 3 and "%" not in n}:
        pattern = "".join("." if c == "_" else re.escape(c) for c in name)
        n_jobs = n_whole = 0
        hosts = Counter()
        for text in texts:
            places = [m.start() for m in re.finditer(f"(?s)(?={pattern})", text)]
            spans = set()
            for start in places:
                end = start + len(name)
                left, right = re.search(r"[^\W_]*\Z", text[:start])[0], re.match(r"[^\W_]*", text[end:])[0]
                spans.add((left + text[start:end] + right, not left and not right))
            n_jobs += bool(places)
            if any(whole for _, whole in spans):
                n_whole += 1
            else:
                hosts.update({host for host, _ in spans})
        if n_jobs:
            top = min(hosts, key=lambda h: (-hosts[h], h)) if hosts else None
            found[name] = (n_jobs, n_whole, 1 - n_whole / n_jobs, top)
    return found


def test_audit_against_a_plain_search(spark):
    texts = ["Important ant", "important plant, giant", "an important plant", "plant", "C++ and c++17", "xc++", "",
             "caféant", "ant-ant", "a.t art5 xaxt", "sql_sql", "PostgreSQL", "mysql postgresql", "aaaaa", "\U0001F600ant\n"]
    names = ["ant", "c++", "a_t", "sql", "aaa", "a%t", "an", "ant", "none such", r"x\q", None]
    rows = spark.createDataFrame([(t, None if k % 3 else "") for k, t in enumerate(texts)],
                                 "title string, description string")
    terms = spark.createDataFrame(list(enumerate(names)), "skill_id int, skill_name string")
    found = {r[0]: tuple(r)[1:] for r in skill_match_audit(rows, terms).collect()}
    assert found == plain_audit([t.lower() + " " for t in texts], names)
    assert skill_match_audit(rows.limit(0), terms).count() == 0


def test_hosts_of_overlapping_occurrences():
    assert hosts_of("xa ba bz", "a b") == ["ba bz", "xa ba"]
    assert hosts_of("important", "ant") == ["important"]


def test_forecast_of_the_tables_beats_repeating_the_last_count(spark):
    rows = queries.skill_demand_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    tested = [r for r in rows if r["actual"] is not None]
    assert len(rows) == 2 * len(tested) > 0 and min(r["predicted"] for r in rows) >= 0
    start = min(r["week_start"] for r in tested)
    weekly = queries.skill_demand_weekly(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    last = {r["skill_name"]: r["job_count"] for r in weekly if r["week_start"] == start - dt.timedelta(weeks=1)}
    assert (sum(abs(r["predicted"] - r["actual"]) for r in tested)
            <= sum(abs(last.get(r["skill_name"], 0) - r["actual"]) for r in tested))
