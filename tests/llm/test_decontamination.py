"""Benchmark passages in made-up documents: exact, edited, and absent."""

from __future__ import annotations

import random

import numpy as np

from jobmart.llm import decontamination
from tests.llm.conftest import prose


def plain_alignment(item, passage) -> float:
    rows = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    best = 0
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (2 if a == b else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
            best = max(best, rows[i][j])
    return best / (2 * len(item))


def test_alignment_against_cell_by_cell():
    rng = np.random.default_rng(1)
    for _ in range(50):
        item, passages = rng.integers(1, 5, 12), rng.integers(0, 5, (4, 25))
        assert np.allclose(decontamination.align(item, passages), [plain_alignment(item, p) for p in passages])


def edited(text: str, share: float, seed: int) -> str:
    rng, out = random.Random(seed), []
    for word in text.split():
        kind = rng.random() / share
        out += [word] if kind >= 1 else ["new"] if kind < 0.5 else [] if kind < 0.75 else [word, "more"]
    return " ".join(out)


def test_exact_and_edited_copies_are_found(spark):
    items = [(k, prose(100 + k, 40)) for k in range(30)] + [(90, None), (91, "of the"), (None, prose(7, 40))]
    docs, expected = [], set()
    for k in range(30):
        for n, text in enumerate((items[k][1], items[k][1].upper().replace(" ", ",\n"), edited(items[k][1], 0.15, k))):
            docs.append((10 * k + n, f"{prose(k, 150 * n)} {text} {prose(k + 50, 90)}"))
            expected.add((10 * k + n, k))
    docs += [(1000 + k, prose(1000 + k, 300)) for k in range(60)] + [(2000, None), (2001, ""), (None, items[0][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_leaks(df, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected | {(None, 0)}
    kept = {r["doc_id"] for r in decontamination.clean_documents(df, benchmark).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in expected} - {None}
    assert decontamination.find_leaks(df, benchmark.limit(0)).count() == 0


def test_many_copies_of_one_edited_version_are_found(spark):
    """Also where most trigrams of the item are broken and others occur by themselves elsewhere."""
    item = prose(500, 40).split()
    version = " ".join("new" if k % 4 == 3 and k < 32 else word for k, word in enumerate(item))
    docs = [(k, f"{prose(k, 60)} {version} {prose(k + 70, 60)}") for k in range(50)]
    docs += [(100 + k, f"{prose(k, 60)} {' '.join(item[k:k + 3])} {prose(k + 70, 60)}") for k in range(30)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(50))


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    items = [(f"q{k}", prose(100 + k, 30)) for k in range(9)]
    df = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(decontamination, "ITEMS", 4)
    found = decontamination.find_leaks(df, benchmark).collect()
    assert {(f"q{r['doc_id']}", r["item_id"]) for r in found} == {(i, i) for i, _ in items}


def test_odd_documents(odd, spark):
    benchmark = spark.createDataFrame([(1, prose(3, 60))], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(odd, benchmark).collect()] == [12]
    assert decontamination.clean_documents(odd, benchmark).count() == odd.count() - 1
