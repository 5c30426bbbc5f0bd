"""Mixing of sources: targets against a plain version, and how close the words taken come to them."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobmart.llm.source_mix import mix, mixed_documents
from jobmart.sources.tables import read_table


def plain_targets(sizes):
    """Target of each source: shares by weight, cut at twice the source's size, the excess shared anew."""
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, targets, open_ = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= 2 * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return targets


def checked(rows, texts, near):
    """``rows`` are (id, size, source_size, target, taken), ``texts`` {id: (source, text)}."""
    sizes, taken = Counter(), Counter()
    for i, size, _, _, got in rows:
        source, text = texts[i]
        assert size == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and got in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += got
    targets = plain_targets(sizes)
    for i, _, source_size, target, _ in rows:
        assert source_size == sizes[texts[i][0]] and target == pytest.approx(targets[texts[i][0]])
    for source in sizes:
        assert taken[source] == pytest.approx(targets[source], rel=near, abs=1), source


@pytest.mark.parametrize("scale,near", [("sf0.001", 0.15), ("sf0.01", 0.1), ("sf0.1", 0.01)])
def test_sources_come_near_their_targets(spark, scale, near):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r[0]: tuple(r)[1:] for r in
             read_table(spark, folder, "documents").select("doc_id", "source", "text").collect()}
    rows = [tuple(r) for r in mixed_documents(spark, folder).collect()]
    assert len(rows) == len(texts)
    checked(rows, texts, near)
    assert sorted(rows) == sorted(map(tuple, mixed_documents(spark, folder).collect()))


def test_skewed_sources_with_a_huge_document(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "tiny").alias("source"),
        F.repeat(F.lit("word "), F.when(F.col("id") == 1, 100_000).otherwise(F.col("id") % 97).cast("int")).alias("text"))
    texts = {r[0]: tuple(r)[1:] for r in docs.collect()}
    rows = mix(docs).select("row.doc_id", "size", "source_size", "target", F.col("size") * F.col("copies")).collect()
    checked([tuple(r) for r in rows], texts, 0.01)


def test_documents_are_drawn_alike_whatever_their_length(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 4 * 40 + 5).cast("int")).alias("text"))
    copies = defaultdict(list)
    for r in mix(docs).collect():
        copies[r["size"]].append(r["copies"])
    for drawn in copies.values():
        assert set(drawn) == {1, 2} and sum(drawn) / len(drawn) == pytest.approx(1.5, abs=0.06)


def test_odd_rows(spark, odd, odd_rows):
    rows = mix(odd, source_col="lang").collect()
    assert Counter(r["row"]["doc_id"] for r in rows) == Counter(i for i, *_ in odd_rows)
    assert all(0 <= r["copies"] <= 2 for r in rows)
    assert mix(odd.limit(0), source_col="lang").count() == 0
