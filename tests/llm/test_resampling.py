"""Importance resampling against a plain Python version that hashes each run of words anew."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

from jobmart.llm import resampling
from jobmart.llm.common import numbered
from jobmart.sources.tables import read_table
from pyspark.sql import functions as F


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_resample(docs, target):
    """{doc_id: (n_features, weight, score, rank)}"""
    found = {i: features(t) for i, t in docs}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    rows = {}
    for i, (_, f) in found.items():
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[:25 * len(able) // 100])}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


def test_crcs_of_runs_follow_from_those_of_prefixes():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aB3 é-\n", k=n)) for n in (0, 1, 5, 40, 300)] + ["x" * 70_000 + " y"]
    n_words, text_of, crcs = resampling.runs([t.encode() for t in texts], 3)
    for k, text in enumerate(texts):
        words = [w.encode() for w in re.findall("[^- \n]+", text.lower())]
        expected = [zlib.crc32(b" ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        assert n_words[k] == len(words) and sorted(crcs[text_of == k]) == sorted(expected)


def test_whole_table_equals_the_plain_version(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    target = [r["text"] for r in read_table(spark, folder, "benchmark").collect()]
    rows = resampling.resampled_documents(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == plain_resample(docs, target) and len(rows) == len(docs)


def test_odd_rows(spark, odd, odd_rows):
    rows = resampling.resample(odd, odd.limit(3), percent=100).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, *_ in odd_rows)
    for r in rows:
        assert r["n_features"] in {len(features(t)[1]) for i, t, _ in odd_rows if i == r["doc_id"]}
    ranks = sorted(r["rank"] for r in rows if r["rank"])
    assert ranks == list(range(1, 1 + sum(features(t)[0] >= 20 for _, t, _ in odd_rows)))
    assert resampling.resample(odd.limit(0), odd.limit(0)).count() == 0


def test_places_run_over_all_ranges(spark):
    df = spark.range(1000).withColumn("half", F.col("id") % 500).repartition(7)
    rows = numbered(df, [F.desc("half"), F.asc("id")], "place").collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["place"])] == sorted(range(1000), key=lambda i: (-(i % 500), i))
    assert sorted(r["place"] for r in rows) == list(range(1, 1001))
