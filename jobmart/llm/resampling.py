"""Draws documents that resemble a target collection, by importance resampling.

Runs of words are hashed into buckets. A document's weight is the mean, over its runs, of
how much likelier their buckets are in the target than in all documents; random noise of
Gumbel's distribution is added, and the highest sums are drawn, which is a sample without
replacement in proportion to the weights' exponentials.

The hash of a run is its CRC-32. A text is scanned once, and the CRC of all up to each word
is kept. That of any run follows from two of these: the earlier one is shifted by the run's
length, which is a product in GF(2), and cancels out of the later one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from jobmart.llm.common import kept_in_worker, numbered, text_bytes
from jobmart.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Bytes of text whose runs are worked out at once; a longer text is a block of its own.
BLOCK = 1 << 21
#: A-Z become a-z; digits, letters and all beyond ASCII stay; the rest separates words.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def shift_tables() -> list[np.ndarray]:
    """For each k, what 2**k zero bytes make of each byte of a CRC: 4 x 256 parts to be added in GF(2)."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> 1) ^ np.where(values & 1, np.uint32(0xEDB88320), np.uint32(0))
    one = np.zeros((4, 256), np.uint32)
    one[0] = values
    for place in (1, 2, 3):
        one[place] = np.arange(256, dtype=np.uint32) << (8 * (place - 1))
    tables = [one]
    while len(tables) < 31:
        tables.append(_applied(tables[-1], tables[-1]))
    return tables


def _applied(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of the same text with so many more bytes."""
    out = crcs.copy()
    for k, table in enumerate(kept_in_worker("crc shifts", shift_tables)[:int(lengths.max(initial=0)).bit_length()]):
        longer = np.flatnonzero(lengths >> k & 1)
        out[longer] = _applied(table, out[longer])
    return out


def runs(texts: list[bytes], longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and the text's number and the CRC of each run of 1 to ``longest`` words in it."""
    split = [text.translate(FOLD).split() for text in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    words = [word for text in split for word in text]
    # the scanned text is all words, each after one space
    upto = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    text_of = np.repeat(np.arange(len(split)), n_words)
    starts = shifted(upto[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    start_at = np.concatenate([[0], ends[:-1]]) + 1 if len(words) else ends
    found = [], []
    for n in range(1, longest + 1):
        first = np.arange(len(words) - n + 1)
        first = first[text_of[first] == text_of[first + n - 1]]
        last = first + n - 1
        found[0].append(text_of[first])
        found[1].append(upto[last + 1] ^ shifted(starts[first], ends[last] - start_at[first]))
    return n_words, np.concatenate(found[0]), np.concatenate(found[1])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows and their texts, from the last column, in blocks of about BLOCK bytes."""
    for batch in batches:
        texts, start, size = batch.columns[-1], 0, 0
        for k, length in enumerate(pa.compute.binary_length(texts).to_pylist()):
            size += length
            if size >= BLOCK or k == len(texts) - 1:
                yield batch.slice(start, k + 1 - start), texts.slice(start, k + 1 - start).to_pylist()
                start, size = k + 1, 0


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, texts in blocks(batches):
            total += np.bincount(runs(texts)[2] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, one run added to each."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(t) + 1) * s_all / ((int(s) + 1) * t_all)))
                     for s, t in zip(source, target)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of a document's runs, 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            n_words, text_of, crcs = runs(texts)
            n = np.bincount(text_of, minlength=len(texts))
            total = np.bincount(text_of, gains[crcs % BUCKETS], len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(weigh, StructType([rows.schema["id"], *(
        StructField(c, LongType()) for c in ("n_words", "n_features", "weight"))]))


@F.pandas_udf(LongType())
def gumbel(h: pd.Series) -> pd.Series:
    """Thousandths of Gumbel noise from a number below 2**32."""
    return h.map(lambda x: math.floor(-1000 * math.log(-math.log((x + 0.5) / 4294967296)))).astype("int64")


def resample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document's (id, n_features, weight, score, rank); ``rank`` is null unless it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest
    scores, ties to the smaller id. Null texts have no words. The noise depends on the id and ``seed``
    alone, so rows that repeat an id get the same, as do those without one, which come last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256),
                           1, 8), 16, 10).cast("long")
    scored = weights(docs, gains, id_col=id_col, text_col=text_col).select(
        "id", "n_features", "weight", (F.col("weight") + gumbel(h)).alias("score"),
        (F.col("n_words") >= least_words).alias("long_enough"))
    ranked = numbered(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("id")], "rank")
    drawn = ranked.where("long_enough").count() * percent // 100
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
