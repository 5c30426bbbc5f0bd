"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; bit b is set if it is set in more than half of the
hashes of the document's word shingles. Documents are linked if their
fingerprints differ in at most ``max_distance`` bits, and near duplicates are
the connected components of these links.

Pairs are found without comparing all fingerprints. If two fingerprints differ
in at most 3 bits, one of their halves differs in at most 1. For each half, a
vantage-point tree splits the fingerprints by the distance of that half to a
vantage point. By the triangle inequality, the distances of two close halves to
any vantage point differ by at most 1 too, so a pair can only be separated at
the boundary; fingerprints on the boundary go to both sides. The upper levels of
the tree, fitted on a bounded sample, deal the fingerprints to shards; each
shard continues the tree and compares what is left pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobmart.llm.common import saved, text_bytes
from jobmart.operators.graph import connected_components
from jobmart.sources.tables import read_table

HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
WHOLE = 0xFFFFFFFFFFFFFFFF
#: Fingerprints that a shard should hold, and that are compared pair by pair.
SHARD, LEAF = 8192, 512
#: Fingerprints that the upper levels of the trees are fitted on, at most.
SAMPLE = 65536


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                           for i in range(start, min(n, start + (1 << 16)))], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def split(codes: np.ndarray, mask: int, radius: int) -> tuple[np.uint64, int, int] | None:
    """(vantage point, last distance of the near side, first of the far side), or
    None if no vantage point tried leaves both sides clearly smaller.

    Codes within ``radius`` of each other (in the bits of ``mask``) always share a side.
    """
    best = (0.9 * len(codes), None)
    for point in codes[np.linspace(0, len(codes) - 1, 8).astype(int)]:
        distance = np.bitwise_count((codes ^ point) & np.uint64(mask))
        far = int(np.median(distance)) - (radius - 1) // 2
        near = far + radius - 1
        larger = max(np.count_nonzero(distance <= near), np.count_nonzero(distance >= far))
        if larger < best[0]:
            best = (larger, (point, near, far))
    return best[1]


def plant(sample: np.ndarray, mask: int, radius: int, depth: int) -> tuple | None:
    """The upper levels of a vantage-point tree: (point, near, far, near side, far side)."""
    cut = split(sample, mask, radius) if depth and len(sample) >= 16 else None
    if not cut:
        return None
    distance = np.bitwise_count((sample ^ cut[0]) & np.uint64(mask))
    return (*cut, plant(sample[distance <= cut[1]], mask, radius, depth - 1),
            plant(sample[distance >= cut[2]], mask, radius, depth - 1))


def shards(codes: np.ndarray, tree: tuple | None, mask: int, name: str) -> Iterator[tuple[str, np.ndarray]]:
    """The codes of each shard that a planted tree deals them to, by the shard's name."""
    if tree is None or not len(codes):
        yield name, codes
        return
    distance = np.bitwise_count((codes ^ tree[0]) & np.uint64(mask))
    yield from shards(codes[distance <= tree[1]], tree[3], mask, name + "n")
    yield from shards(codes[distance >= tree[2]], tree[4], mask, name + "f")


def leaves(codes: np.ndarray, mask: int, radius: int, max_distance: int) -> Iterator[np.ndarray]:
    """Sets of codes in which every close pair is together at least once."""
    waiting = [(codes, mask, radius)]
    while waiting:
        codes, mask, radius = waiting.pop()
        cut = split(codes, mask, radius) if len(codes) > LEAF else None
        if cut:
            distance = np.bitwise_count((codes ^ cut[0]) & np.uint64(mask))
            waiting += [(codes[distance <= cut[1]], mask, radius), (codes[distance >= cut[2]], mask, radius)]
        elif len(codes) > LEAF and mask != WHOLE:  # the half hardly differs: go on by all bits
            waiting.append((codes, WHOLE, max_distance))
        else:
            yield codes


def reach(codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code the position of one that it is linked to, the same for all of a group."""
    label = np.arange(len(codes))
    while True:
        before = label.copy()
        for start in range(0, len(codes), LEAF):
            close = np.bitwise_count(codes[start:start + LEAF, None] ^ codes) <= max_distance
            if np.count_nonzero(close) > len(close):
                label[start:start + LEAF] = np.where(close, label, len(codes)).min(axis=1)
        label = label[label]
        if np.array_equal(label, before):
            return label


def links(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints of ``codes`` (column
    ``fingerprint``) within ``max_distance`` bits, directly or over others.

    A group of n close fingerprints gives some n links, not all its pairs.
    """
    radius = max_distance // 2
    total = codes.count()
    rows = codes.sample(min(1.0, SAMPLE / max(1, total)), seed=1).limit(SAMPLE).collect()
    sample = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    depth = max(0, total // SHARD).bit_length()
    trees = [plant(sample, mask, radius, depth) for mask in HALVES]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for half, (mask, tree) in enumerate(zip(HALVES, trees)):
                for name, part in shards(values, tree, mask, str(half)):
                    yield pd.DataFrame({"shard": name, "fingerprint": part.view(np.int64)})

    def compare(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        for leaf in leaves(values, HALVES[int(key[0][0])], radius, max_distance):
            label = reach(leaf, max_distance)
            linked = np.flatnonzero(label != np.arange(len(leaf)))
            found.append(np.stack([leaf[linked], leaf[label[linked]]]))
        src, dst = np.concatenate(found, axis=1).view(np.int64)
        return pd.DataFrame({"src": src, "dst": dst}).drop_duplicates()

    return (codes.select("fingerprint").mapInPandas(deal, "shard string, fingerprint long")
                 .groupBy("shard").applyInPandas(compare, "src long, dst long"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that a document reaches over links, itself
    included. Texts without words have fingerprint 0 and link like any other; a
    repeated row gives a repeated result; a row without an id is linked too, but
    lends no name to its component. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    codes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    component = connected_components(links(codes, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = codes.join(component, "fingerprint")
    name = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    renamed = linked.join(name, "component").select("fingerprint", "component_id")
    names = (codes.join(renamed, "fingerprint", "left")
                  .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the smallest id.

    Rows equal in id and text are one document, of which one row stays; different texts under one id
    are judged apart. Documents without an id are judged too, and come last.
    """
    key = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.md5(text_col).alias("text"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), key.alias("key"))
    found = near_duplicates(keyed, id_col="key")
    kept = found.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return keyed.drop("text").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
