"""Training documents that hold passages of benchmark items, also edited ones.

All word trigrams of the items are seeds, however many documents hold them, so a
document is judged the same in a small and in a large corpus. Where a document holds
a seed, the words around it are aligned with the item by the Smith-Waterman algorithm;
the score tells how much of the item the document repeats, in order, with words
changed, added or left out. Passages that share too few words with the item to reach
the wanted score, such as those that only share a turn of phrase, are not aligned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from jobmart.llm.common import text_bytes
from jobmart.sources.tables import read_table

SEED_WORDS = 3
#: Share of the best possible alignment score from which a document counts as contaminated.
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Items whose seeds are sent to the executors at once; a larger benchmark takes several passes.
ITEMS = 20_000
#: Words of an item are marked in a row of this many places; passages whose shared words are counted at once.
PLACES, PASSAGES = 4096, 20_000
MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.lower().translate(None, MARKS).split()


class Items:
    """Benchmark items as word numbers from 1, and the places of their seeds."""

    def __init__(self, texts: dict, seed_words: int = SEED_WORDS):
        self.number: dict[bytes, int] = {}
        self.seed_words = seed_words
        self.words = {item: np.array([self.number.setdefault(w, len(self.number) + 1) for w in plain_words(text)],
                                     np.int64) for item, text in texts.items()}
        self.names = list(self.words)
        self.length = np.array([len(words) for words in self.words.values()], np.int64)
        self.holds = np.zeros((len(self.names), PLACES), bool)
        for k, words in enumerate(self.words.values()):
            self.holds[k, self.mark(words)] = True
        seeds = [self.seeds(words) for words in self.words.values()]
        all_seeds = np.concatenate([np.zeros(0, np.int64), *seeds])
        order = np.argsort(all_seeds, kind="stable")
        self.item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in seeds)])[order]
        self.wanted, self.first, self.times = np.unique(all_seeds[order], return_index=True, return_counts=True)

    @staticmethod
    def mark(words: np.ndarray) -> np.ndarray:
        """The place of each word in an item's row of marks; 0 only for words that no item has."""
        return np.where(words > 0, words % (PLACES - 1) + 1, 0)

    def seeds(self, words: np.ndarray) -> np.ndarray:
        """The trigram at each place as one number; 0 if it holds a word that no item has."""
        n, base = max(0, len(words) - self.seed_words + 1), len(self.number) + 1
        total, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(self.seed_words):
            total = total * base + words[k:k + n]
            known &= words[k:k + n] > 0
        return total * known

    def read(self, text: bytes) -> np.ndarray:
        words = plain_words(text)
        return np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, number of the seed) of the items' seeds in a document."""
        seeds = self.seeds(words)
        at = np.flatnonzero(seeds)
        if not len(at) or not len(self.wanted):
            return at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.wanted, seeds[at]), len(self.wanted) - 1)
        same = self.wanted[seed] == seeds[at]
        return at[same], seed[same]

    def passages(self, words: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the item, words around a seed) wherever enough words are shared for ``similarity``."""
        at, seed = self.found(words)
        if not len(at):
            return
        times = self.times[seed]
        entry = np.repeat(self.first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        # passages start at multiples of half an item, so that neighbouring seeds share one
        step = np.maximum(1, self.length[item] // 2)
        start = (np.repeat(at, times) - self.place[entry]) // step * step - step
        most = 3 * int(self.length.max())  # more than a passage can start before the text
        item, start = np.divmod(np.unique(item * (len(words) + most) + start + most), len(words) + most)
        start -= most
        length = self.length[item]
        stop = start + length + 3 * np.maximum(1, length // 2)
        marks = self.mark(words)
        for k in range(0, len(item), PASSAGES):
            part = slice(k, k + PASSAGES)
            begin = np.maximum(start[part], 0)
            size = np.minimum(stop[part], len(words)) - begin
            ends = np.cumsum(size)
            shared = self.holds[np.repeat(item[part], size),
                                marks[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]]
            enough = np.add.reduceat(shared, ends - size, dtype=np.int64) >= similarity * length[part]
            for n in (k + np.flatnonzero(enough)).tolist():
                passage = np.zeros(stop[n] - start[n], np.int64)
                held = words[max(0, start[n]):stop[n]]
                passage[max(0, -start[n]):][:len(held)] = held
                yield int(item[n]), passage


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of ``item`` with each row of ``passages``, from 0 to 1 for all of it in order."""
    steps = np.arange(passages.shape[1] + 1) * -GAP
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(passages == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # gaps in the item
        best = np.maximum(best, row.max(axis=1))
    return best / (MATCH * len(item))


def leaked(items: Items, texts: Iterator[bytes], similarity: float) -> Iterator[tuple[int, object, float]]:
    """(position of the text, item, similarity) for every item that a text repeats at least so far."""
    passages = defaultdict(list)
    for k, text in enumerate(texts):
        for item, passage in items.passages(items.read(text), similarity):
            passages[item].append((k, passage))
    for item, found in passages.items():
        name, best = items.names[item], {}
        for at in range(0, len(found), 4096):
            texts_of, rows = zip(*found[at:at + 4096])
            for k, score in zip(texts_of, align(items.words[name], np.stack(rows)).tolist()):
                best[k] = max(best.get(k, 0.0), score)
        yield from ((k, name, score) for k, score in best.items() if score >= similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, item, similarity) for every document and benchmark item whose alignment reaches ``similarity``.

    Null texts count as empty. An item of fewer than three words is no evidence and is never
    found. Rows that repeat an id give repeated results; rows of the benchmark that repeat an
    item count as one, with the text that comes last in order.
    """
    texts = (benchmark.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item"))
                      .agg(F.max(F.coalesce(item_text_col, F.lit(""))).alias("text")))
    passes = 1 + texts.count() // ITEMS
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    item_type = StructField("item", benchmark.schema[item_col].dataType)
    found = [_leaks_of(rows, Items({r["item"]: r["text"].encode() for r in texts.where(
        F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect()}), item_type, similarity) for k in range(passes)]
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    return union.withColumnsRenamed({"id": id_col, "item": item_col})


def _leaks_of(rows: DataFrame, items: Items, item_type: StructField, similarity: float) -> DataFrame:
    item_arrow = to_arrow_type(item_type.dataType)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(leaked(items, (t.as_py() for t in batch.column(1)), similarity))
            if found:
                places, names, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places)), pa.array(names, item_arrow),
                     pa.array(scores, pa.float64())], ["id", "item", "similarity"])

    return rows.mapInArrow(compare, StructType([rows.schema["id"], item_type, StructField("similarity", DoubleType())]))


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their id."""
    key = F.md5(text_col)
    leaks = find_leaks(docs.select(key.alias("key"), text_col), benchmark, id_col="key", text_col=text_col)
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of each they repeat."""
    return find_leaks(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
