"""SimHash fingerprints and groups against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from jobmart.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def plain_groups(codes: list[int], limit: int) -> dict[int, int]:
    """Smallest code reachable from each code."""
    label = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in label:
            low = min(label[b] for b in label if ((a ^ b) & simhash.WHOLE).bit_count() <= limit)
            changed |= low < label[a]
            label[a] = min(low, label[a])
    return label


def test_documents_against_all_pairs(odd, odd_rows):
    found = simhash.near_duplicates(odd).collect()
    code = {r: plain_fingerprint(r[1]) for r in odd_rows}
    group = plain_groups(list(set(code.values())), 3)
    first = {}
    for r in odd_rows:
        if r[0] is not None:
            first[group[code[r]]] = min(r[0], first.get(group[code[r]], r[0]))
    expected = [(r[0], code[r], first.get(group[code[r]])) for r in odd_rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_links_over_several_shards(spark, monkeypatch):
    """Clusters of near fingerprints among random ones, dealt to many small shards."""
    monkeypatch.setattr(simhash, "SHARD", 64)
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(600)}
    for centre in list(codes)[:40]:
        for _ in range(12):
            codes.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    upper = rng.getrandbits(32) << 32  # many codes that share a half
    codes |= {upper | rng.getrandbits(32) for _ in range(200)}
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    df = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    expected = plain_groups(signed, 3)
    found = {r["node"]: r["component"] for r in simhash.connected_components(simhash.links(df, 3)).collect()}
    assert {c: found.get(c, c) for c in signed} == expected


def test_one_document_of_each_group_stays(odd, spark):
    kept = simhash.one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 4, 7, 8, 9, 10, 11, 12]
    assert ids.count(None) == 1  # the other one without an id has no words, like document 4
    assert simhash.one_of_each(odd.limit(0)).count() == 0
