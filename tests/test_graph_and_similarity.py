"""Graph algorithms and near-duplicate detection against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components, pagerank
from jobmart.operators.similarity import near_duplicate_pairs, shingle_sets, signatures


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 120))
    # a long chain plus random edges, so several rounds are needed
    edges = [(i, i + 1) for i in range(40, 80)] + [(rng.choice(nodes), rng.choice(nodes)) for _ in range(50)]
    df = spark.createDataFrame(edges, "src long, dst long")
    isolated = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in connected_components(df, isolated).collect()}
    assert got == _union_find(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    names = [f"s{i}" for i in range(12)]
    pairs = {tuple(sorted(rng.sample(names, 2))): rng.randint(1, 9) for _ in range(30)}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()], "src string, dst string, weight long")
    got = {r.node: r.score for r in pagerank(df).collect()}
    nodes = sorted({n for p in pairs for n in p})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), v in pairs.items():
        w[idx[a], idx[b]] += v
        w[idx[b], idx[a]] += v
    trans = w / w.sum(axis=1, keepdims=True)
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        score = 0.15 / len(nodes) + 0.85 * trans.T @ score
    for n in nodes:
        assert abs(got[n] - score[idx[n]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def _words(text):
    return [w for w in re.split(r"[^\w]+|_", text.lower()) if w]


def _jaccard(a, b, k=5):
    sa = {" ".join(a[i:i + k]) for i in range(len(a) - k + 1)}
    sb = {" ".join(b[i:i + k]) for i in range(len(b) - k + 1)}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicates_against_brute_force(spark):
    # made-up vocabulary and documents: originals, light edits and heavy edits
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    docs = {}
    for d in range(25):
        base = [rng.choice(vocab) for _ in range(rng.randint(60, 160))]
        docs[f"{d:03d}a"] = base
        light = list(base)
        for _ in range(rng.randint(0, 2)):
            light[rng.randrange(len(light))] = rng.choice(vocab)
        docs[f"{d:03d}b"] = light
        heavy = list(base)
        for _ in range(len(base) // 6):
            heavy[rng.randrange(len(heavy))] = rng.choice(vocab)
        docs[f"{d:03d}c"] = heavy
    docs["short"] = ["tiny"] * 10
    df = spark.createDataFrame([(k, " ".join(v).upper()) for k, v in docs.items()], "id string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_pairs(df).collect()}
    exact = {}
    for a, b in itertools.combinations(sorted(k for k, v in docs.items() if len(v) >= 50), 2):
        exact[(a, b)] = _jaccard(docs[a], docs[b])
    for pair, sim in got.items():
        assert exact[pair] >= 0.75 and abs(sim - exact[pair]) <= 0.05
    high = [p for p, s in exact.items() if s >= 0.9]
    assert high and sum(p in got for p in high) >= 0.95 * len(high)


def test_shingle_sets_are_made_within_each_row(spark):
    docs = spark.createDataFrame([(1, "A b, c a B c a"), (2, "a b"), (3, None)], "id bigint, text string")
    made = signatures(shingle_sets(docs, k=3, min_words=1), 4)
    assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()
    expected = spark.range(1).select(F.array(*[F.xxhash64(F.lit(run)) for run in ("a b c", "b c a", "c a b")])).first()[0]
    [row] = made.collect()
    assert row.id == 1 and sorted(row.shingles) == sorted(expected) and len(row.sig) == 4
