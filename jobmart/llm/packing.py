"""Packing of tokenized documents into training sequences, best fit decreasing.

Documents longer than a sequence are first cut into full ones. The rests are
taken from long to short, and each goes to the open sequence with the least room
that still holds it; a segment tree over the remaining room finds that sequence.
Rests are packed in groups of some ten thousand, so the job spreads over any
number of tasks, and the padding that the last sequences of a group leave stays
a small share.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from jobmart.llm.common import kept_in_worker, saved, text_bytes
from jobmart.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
#: Pieces that are packed together.
GROUP = 50_000
#: Words whose ids a worker remembers.
REMEMBERED = 800_000
#: Latin letters that stay single letters in lower case and normal form.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
PIECE = ("start", "length", "doc_tokens")


class WordIds:
    """Token ids of words, as little-endian unsigned numbers of 16 bits, or 32 for a larger vocabulary.

    The tokenizer never joins characters over white space, so the ids of a text are
    those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        vocabulary = self.tokenizer.get_vocab()
        self.type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[bytes]) -> None:
        new = words - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        plain, others, marked = set(), [], []
        for word in new:
            # a full stop or comma after a letter is a token of its own
            stem = word[:-1] if word[-1:] in b".," and word[-2:-1].isalpha() else word
            if stem.isalpha() or LETTERS.fullmatch(stem.decode(errors="replace")):
                plain.add(stem)
                marked += [word] if stem != word else []
            else:
                others.append(word)
        plain = [w for w in plain if w not in self.known]
        if plain:  # runs of letters are tokenized together, and told apart by the ids that end them
            ids = np.array(self._ids([b" ".join(plain)])[0], self.type)
            stops = (self.type.itemsize * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            for word, start, stop in zip(plain, [0, *stops], stops):
                self.known[word] = data[start:stop]
        others += [b".", b","]
        for word, ids in zip(others, self._ids(others)):
            self.known[word] = np.array(ids, self.type).tobytes()
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def _ids(self, texts: list[bytes]) -> list[list[int]]:
        found = self.tokenizer.encode_batch_fast([t.decode(errors="replace") for t in texts], add_special_tokens=False)
        return [encoding.ids for encoding in found]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        split = [text.split() for text in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def pieces(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
           sequence: int = SEQUENCE) -> DataFrame:
    """(id, ids, start, length, doc_tokens): each document's ids, with an end id, cut into full
    sequences and a rest. ``ids`` holds little-endian unsigned numbers of 16 bits, or of 32 if the
    vocabulary needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(f"ids {tokenizer}", lambda: WordIds(tokenizer))
        width = words.type.itemsize
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                rows, parts, which = [], [], []
                for k, ids in enumerate(words.encode(batch.column(1).to_pylist())):
                    ids += END_ID.to_bytes(width, "little")
                    n = len(ids) // width
                    for start in range(0, n, sequence):
                        part = ids[width * start:width * (start + sequence)]
                        rows.append((start, len(part) // width, n))
                        parts.append(part)
                        which.append(k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which)), pa.array(parts, pa.binary()),
                     *(pa.array(c, pa.int64()) for c in zip(*rows))], ["id", "ids", *PIECE])

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("ids", BinaryType()),
                                            *(StructField(c, LongType()) for c in PIECE)]))


class OpenSequences:
    """Sequences by their remaining room, in a segment tree of counts."""

    def __init__(self, room: int):
        self.size = 1 << room.bit_length()
        self.count = [0] * (2 * self.size)
        self.by_room = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) with the least room of at least ``need``."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.by_room[room].pop()


def best_fit(lengths: list[int], sequence: int = SEQUENCE) -> list[tuple[int, int]]:
    """(sequence number, offset in it) for each length, all between 1 and ``sequence``."""
    placed, used, rooms = [(0, 0)] * len(lengths), 0, OpenSequences(sequence)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, number = rooms.take(lengths[k]) or (sequence, used)
        used += number == used
        placed[k] = (number, sequence - room)
        if room > lengths[k]:
            rooms.add(room - lengths[k], number)
    return placed


def pack(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
         sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: (id, ids, start, length, doc_tokens, sequence_id, offset).

    The ``ids`` of a sequence's pieces, joined in the order of ``offset``, are the sequence.
    A null or empty text is one piece that holds only the end id. Rows that repeat an id, or
    have none, are packed as documents of their own.
    """
    cut = saved(pieces(docs, tokenizer, id_col=id_col, text_col=text_col, sequence=sequence)
                .withColumn("piece", F.monotonically_increasing_id()))
    groups = max(1, cut.count() // GROUP)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        placed = best_fit(group["length"].tolist(), sequence)
        return pd.DataFrame({"piece": group["piece"],
                             "sequence_id": [(int(group["pack"].iat[0]) << 32) + number for number, _ in placed],
                             "offset": [offset for _, offset in placed]})

    # only lengths are grouped; the ids join their places afterwards
    places = (cut.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("pack"))
                 .groupBy("pack").applyInPandas(fill, "piece long, sequence_id long, offset long"))
    return cut.join(places, "piece").drop("piece").withColumnRenamed("id", id_col)


@F.pandas_udf(LongType())
def wide_crc32(ids: pd.Series, lengths: pd.Series) -> pd.Series:
    """Checksum of a piece's ids as 32-bit numbers."""
    return pd.Series([crc32(np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes()) for i, n in zip(ids, lengths)])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack(read_table(spark, tables_dir, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", wide_crc32("ids", "length").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
