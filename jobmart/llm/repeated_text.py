"""Removal of passages that occur more than once in a corpus, by suffix sorting.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts anywhere
else, in the same document or another. The suffixes to compare are dealt out so
that equal ones meet:

1. Every window of 200 bytes is named after an anchor, the 40-byte string in it
   with the least hash. Equal windows have equal anchors. Neighbouring windows
   mostly share theirs, so a text falls into segments of some 80 windows.
2. A segment whose anchor occurs once is unique, unless its own text is periodic. If
   all segments of an anchor are equal, they repeat as a whole. Nearly all text is
   settled here, by counts that Spark adds up before it shuffles.
3. The others are sorted: a mergesort of the suffixes of an anchor's distinct
   segments. Two suffixes are compared by their longest common extension, which a
   binary search over prefix polynomial hashes finds in 8 steps. Neighbours in the
   sorted order that share 200 bytes are checked byte by byte.

An anchor with more than ``SORTED`` segments, or a very long periodic one, is not
sorted in one task; its windows are counted one by one instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from jobmart.llm.common import kept_in_worker, saved, text_bytes
from jobmart.sources.tables import read_table

WINDOW, ANCHOR = 200, 40
#: Segments of one anchor that a task sorts, windows of one segment, and bytes sorted at once.
SORTED, LONGEST, BATCH = 20_000, 100_000, 1_500_000
BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of all parts of ``data``."""

    def __init__(self, data: np.ndarray):
        table, up, down = kept_in_worker("byte values and powers", lambda: [
            np.random.default_rng(7).integers(0, 2**64, 256, np.uint64) | np.uint64(1), *_powers(1 << 16)])
        if len(up) <= len(data):
            up, down = _powers(2 * len(data))
            kept_in_worker("byte values and powers", list)[1:] = up, down
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * up[:len(data)], out=self.sums[1:])
        self.down = down

    def of(self, start, length) -> np.ndarray:
        """Hashes of the parts that begin at ``start`` (places, or a slice of them)."""
        return (self.sums[start + length] - self.sums[start]) * self.down[start]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
                 for base in (BASE, pow(BASE, -1, 2**64)))


def mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """(start, windows, periodic, anchor, digest) of each segment; none for a text shorter than a window.

    A segment can only hold equal windows if its anchor enters again while it lasts: it is periodic then.
    """
    if len(text) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = PrefixHashes(np.frombuffer(text, np.uint8))
    strings = mixed(hashes.of(np.arange(len(text) - ANCHOR + 1), ANCHOR))
    least, size, over = strings, 1, WINDOW - ANCHOR + 1
    while size < over:  # the least of twice as many in each step
        by = min(size, over - size)
        least, size = np.minimum(least[:-by], least[by:]), size + by
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[start, len(least)])
    enters = strings[over - 1:] == least
    enters[start] = False
    return (start, windows, np.maximum.reduceat(enters, start).astype(np.int64), least[start],
            hashes.of(start, windows + WINDOW - 1))


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on are equal, up to a window."""
    shared = np.full(len(a), WINDOW, np.int64)
    differ = np.flatnonzero(hashes.of(a, WINDOW) != hashes.of(b, WINDOW))
    a, b = a[differ], b[differ]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), WINDOW - 1, np.int64)
    for _ in range(WINDOW.bit_length() if len(a) else 0):
        middle = (low + high + 1) // 2
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        high = np.maximum(low, high)
    shared[differ] = low
    return shared


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
    """``suffix`` sorted by content within each group; ``group`` is in order.

    A mergesort from the bottom up that merges the runs of all groups at once: each suffix
    finds its place in the neighbouring run by binary search.
    """
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - first
    place, width = np.arange(len(suffix)) - first, 1
    while len(size) and size.max() > width:
        run = place // width
        begin = first + np.minimum((run ^ 1) * width, size)
        low, high = begin.copy(), first + np.minimum(((run ^ 1) + 1) * width, size)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other, own = suffix[middle], suffix[open_]
            shared = common_extension(hashes, other, own)
            at = np.minimum(shared, WINDOW - 1)
            before = np.where(shared == WINDOW, run[open_] % 2 == 1, data[other + at] < data[own + at])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        new = first + run // 2 * 2 * width + place % width + low - begin
        suffix = suffix[np.argsort(new)]
        width *= 2
    return suffix


def repeated_windows(contents: list[bytes], group: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its windows occur again in the same group."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    hashes = PrefixHashes(data)
    lengths = np.array([len(c) for c in contents])
    begin, windows = np.cumsum(lengths) - lengths, lengths - WINDOW + 1
    suffix = np.arange(windows.sum()) + np.repeat(begin - (np.cumsum(windows) - windows), windows)
    of_group = np.repeat(group, windows)
    # a window whose hash is alone has no equal: only the others need sorting
    names = hashes.of(suffix, WINDOW) + mixed(of_group.astype(np.uint64) + np.uint64(1))
    order = np.argsort(names)
    equal = names[order[1:]] == names[order[:-1]]
    again = np.zeros(len(names), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    # the mergesort starts from groups of suffixes with the same first 8 bytes
    suffix, of_group = suffix[again], of_group[again]
    first = np.zeros(len(suffix), np.uint64)
    for k in range(8):
        first = first << np.uint64(8) | data[suffix + k]
    order = np.lexsort((first, of_group))
    changed = (np.diff(of_group[order]) != 0) | (first[order[1:]] != first[order[:-1]])
    in_group = np.cumsum(np.r_[False, changed])[:len(order)]
    ordered = sort_suffixes(data, hashes, suffix[order], in_group)
    a, b = ordered[:-1], ordered[1:]
    near = np.flatnonzero((in_group[1:] == in_group[:-1]) & (hashes.of(a, WINDOW) == hashes.of(b, WINDOW)))
    found = np.zeros(len(data), bool)
    view = np.lib.stride_tricks.sliding_window_view(data, WINDOW) if len(data) >= WINDOW else data
    for at in range(0, len(near), 1 << 16):
        pair = near[at:at + (1 << 16)]
        pair = pair[(view[a[pair]] == view[b[pair]]).all(axis=1)]
        found[a[pair]] = found[b[pair]] = True
    return [found[s:s + n] for s, n in zip(begin.tolist(), windows.tolist())]


def runs(marks: np.ndarray) -> list[dict]:
    """The stretches of bytes that the marked windows cover, as (start, end) from the first window on."""
    edges = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8))).reshape(-1, 2)
    return [{"start": int(s), "end": int(e) + WINDOW - 1} for s, e in edges]


def _sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, digest, spans) for segments (anchor, digest, copies, content) in the order of their anchors."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        anchors, digests, copies, contents = zip(*rows)
        group = np.cumsum(np.r_[0, np.diff(np.array(anchors)) != 0])
        marks = repeated_windows(list(contents), group)
        spans = [runs(m | (n > 1)) for m, n in zip(marks, copies)]
        return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(digests), pa.array(spans, SPANS)],
                                          ["anchor", "digest", "spans"])

    waiting: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= BATCH and row[0] != waiting[-1][0]:
                yield settle(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield settle(waiting)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
SPANS_TYPE = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
SEGMENT = (("start", IntegerType()), ("windows", IntegerType()), ("periodic", IntegerType()),
           ("anchor", LongType()), ("digest", LongType()))


def _segment_rows(batches: Iterator[pa.RecordBatch], single: bool = False) -> Iterator[pa.RecordBatch]:
    """Segments of whole texts or, if ``single``, every window of the listed segments on its own."""
    for batch in batches:
        which, parts = [], []
        for k, text in enumerate(batch.column(2)):
            text = text.as_py()
            if single:
                listed = batch.column(3)[k].as_py()
                start = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in listed]))
                hashes = PrefixHashes(np.frombuffer(text, np.uint8))
                one = np.ones(len(start), np.int64)
                found = start, one, 0 * one, hashes.of(start, WINDOW), hashes.of(start, WINDOW // 2)
            else:
                found = segments(text)
            which.append(np.full(len(found[0]), k))
            parts.append(found)
        if parts:
            columns = [np.concatenate(c) for c in zip(*parts)]
            which = pa.array(np.concatenate(which))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(which), batch.column(1).take(which),
                 *(pa.array(c.astype(np.int32)) for c in columns[:3]),
                 *(pa.array(c.view(np.int64)) for c in columns[3:])], ["id", "key", *(n for n, _ in SEGMENT)])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, digest, content) of the listed segments of each text."""
    for batch in batches:
        for text, listed in zip(batch.column(0), batch.column(1)):
            text, listed = text.as_py(), listed.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([s["anchor"] for s in listed]), pa.array([s["digest"] for s in listed]),
                 pa.array([text[s["start"]:s["start"] + s["windows"] + WINDOW - 1] for s in listed], pa.binary())],
                ["anchor", "digest", "content"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, removed, kept): spans that touch are joined, and the text without them."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, joined, rest, past = text.as_py(), [], [], 0
            for s in sorted(spans.as_py() or (), key=lambda s: s["start"]):
                if joined and s["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                else:
                    joined.append(s)
            for s in joined:
                rest.append(text[past:s["start"]])
                past = s["end"]
            removed.append(joined)
            kept.append(b"".join(rest) + text[past:])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(removed, SPANS),
                                          pa.array(kept, pa.binary())], ["id", "text", "removed", "kept"])


def cut_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, removed, kept) of every row: the UTF-8 text, the spans of bytes that occur again, and the rest.

    A null text counts as empty; nothing is removed from texts of fewer than 200 bytes. Rows that
    repeat, with or without an id, are copies of each other and lose all they share.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"),
                        text_bytes(text_col).alias("text"))
    id_field = texts.schema["id"]
    rows = texts.mapInArrow(_segment_rows, StructType(
        [id_field, StructField("key", LongType()), *(StructField(*f) for f in SEGMENT)]))
    anchors = rows.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
        F.max("periodic").alias("periodic"), F.max("windows").alias("longest")).where("n > 1 or periodic = 1")
    way = (F.when((F.col("n") > 1) & (F.col("low") == F.col("high")), "equal")
            .when((F.col("n") > SORTED) | (F.col("longest") > LONGEST), "many").otherwise("sort"))
    anchors = anchors.select("anchor", way.alias("way"))
    repeated = saved(rows.join(anchors, "anchor"))
    of_text = lambda table: (F.col("t.id").eqNullSafe(F.col(f"{table}.id"))) & (F.col("t.key") == F.col(f"{table}.key"))

    def listed(way: str, columns: list[str]) -> DataFrame:
        """Texts with the segments that are settled this way."""
        lists = repeated.where(F.col("way") == way).groupBy("id", "key").agg(
            F.collect_list(F.struct(*columns)).alias("segments"))
        return texts.alias("t").join(lists.alias("s"), of_text("s")).select("t.id", "t.key", "t.text", "s.segments")

    contents = (listed("sort", ["start", "windows", "anchor", "digest"]).select("text", "segments")
                .mapInArrow(_contents, "anchor long, digest long, content binary")
                .groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.first("content").alias("content")))
    settled = (contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_groups, StructType(
        [StructField("anchor", LongType()), StructField("digest", LongType()), StructField("spans", SPANS_TYPE)])))
    moved = F.transform("spans", lambda s: F.struct((s.start + F.col("start")).alias("start"),
                                                    (s.end + F.col("start")).alias("end")))
    whole = F.array(F.struct("start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end")))
    spans = (repeated.where("way = 'equal'").select("id", "key", whole.alias("spans"))
             .unionByName(repeated.where("way = 'sort'").join(settled, ["anchor", "digest"])
                                  .where(F.size("spans") > 0).select("id", "key", moved.alias("spans"))))
    if repeated.where("way = 'many'").limit(1).count():
        windows = listed("many", ["start", "windows"]).mapInArrow(
            lambda batches: _segment_rows(batches, single=True), rows.schema)
        again = windows.groupBy("anchor", "digest").count().where("count > 1")
        spans = spans.unionByName(windows.join(again, ["anchor", "digest"]).select("id", "key", whole.alias("spans")))
    spans = spans.groupBy("id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return (texts.alias("t").join(spans.alias("s"), of_text("s"), "left").select("t.id", "t.text", "s.spans")
            .mapInArrow(_cut, StructType([id_field, StructField("text", BinaryType()),
                                          StructField("removed", SPANS_TYPE), StructField("kept", BinaryType())]))
            .withColumnRenamed("id", id_col))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere too, with a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cut_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
