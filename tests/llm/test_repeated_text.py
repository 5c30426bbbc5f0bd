"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from jobmart.llm import repeated_text
from jobmart.sources.tables import read_table
from tests.llm.conftest import prose


def plain(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen = Counter(hash(t[i:i + 200]) for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        spans: list[list[int]] = []
        for i in range(len(t) - 199):
            if seen[hash(t[i:i + 200])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + 200
                else:
                    spans.append([i, i + 200])
        kept, past = b"", 0
        for a, b in spans:
            kept, past = kept + t[past:a], b
        out.append(([tuple(s) for s in spans], kept + t[past:]))
    return out


def compare(df, rows):
    expected = sorted(str((r[0], s, k)) for r, (s, k) in zip(rows, plain([(r[1] or "").encode() for r in rows])))
    found = repeated_text.cut_repeats(df).collect()
    assert sorted(str((r["doc_id"], [tuple(s) for s in r["removed"]], bytes(r["kept"]))) for r in found) == expected


def passages(n: int) -> list[tuple[int, str]]:
    """Texts that share passages, with words changed here and there, and periodic ones."""
    rng = random.Random(2)
    shared = [prose(k, 70) for k in range(6)]
    rows = []
    for k in range(n):
        parts = [prose(100 + k, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(shared).split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = f"new{k}"
            parts += [" ".join(words[rng.randint(0, 9):]), prose(rng.randint(0, 10**6), rng.randint(0, 5))]
        rows.append((k, " ".join(parts)))
    odd = ["ab" * 400, "ab" * 150, "é" * 99, "é" * 101, shared[0][:200]]
    return rows + [(n + k, text) for k, text in enumerate(odd)]


@pytest.mark.parametrize(("most", "longest"), [(20_000, 100_000), (3, 100)])
def test_shared_passages(spark, monkeypatch, most, longest):
    monkeypatch.setattr(repeated_text, "SORTED", most)
    monkeypatch.setattr(repeated_text, "LONGEST", longest)
    monkeypatch.setattr(repeated_text, "BATCH", 10)
    rows = passages(80)
    compare(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_odd_documents(odd, odd_rows):
    compare(odd, odd_rows)
    assert repeated_text.cut_repeats(odd.limit(0)).count() == 0


def test_documents_of_the_table(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    compare(docs, [(r["doc_id"], r["text"]) for r in docs.collect()])


def test_suffixes_are_sorted():
    data = np.frombuffer(random.Random(1).randbytes(30) * 40 + b"b" * 500 + b"a" * 300, np.uint8)
    suffix = np.random.default_rng(1).permutation(len(data) - 200)[:700]
    group = np.sort(np.arange(700) % 3)
    found = repeated_text.sort_suffixes(data, repeated_text.PrefixHashes(data), suffix, group)
    content = lambda s: data[s:s + 200].tobytes()
    for g in range(3):
        assert [content(s) for s in found[group == g]] == sorted(content(s) for s in suffix[group == g])
