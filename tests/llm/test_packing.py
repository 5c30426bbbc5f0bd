"""Packing: ids as the tokenizer gives them, every id in one place, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from jobmart.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, sequence=2048):
    """``rows`` hold every id of ``texts`` (by id) once, without gaps or overlaps in any sequence."""
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            part = ids[at:at + r["length"]]
            assert (r["ids_crc32"] == zlib.crc32(part.tobytes()) if "ids_crc32" in r
                    else r["ids"] == part.astype("<u2").tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= sequence
    return len(by_sequence)


def test_odd_documents(odd, odd_rows):
    once = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    check(packing.pack(once, PATH).collect(), {r[0]: r[1] for r in odd_rows if r[0]})
    assert packing.pack(odd, PATH).select("doc_id").distinct().count() == len({r[0] for r in odd_rows})
    assert packing.pack(odd.limit(0), PATH).count() == 0


def test_words_with_marks(spark):
    texts = ["It's done. They're here, we'll see... <|endoftext|> <|ENDOFTEXT|> X.Y., a., É. 12.5, 3. é",
             "... , . .,",
             "Ündeŕ. don't. À. \x1c x\x85y z.", "a.b.c. 's. 's 'S. Σ. ΑΣ. İ. İstanbul,"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(packing.pack(df, PATH).collect(), dict(enumerate(texts)))


def test_sequences_can_be_built_from_the_pieces(spark):
    texts = ["one two three " * 30, "four", None, "five six " * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(bytes)
    for r in packing.pack(df, PATH, sequence=32).orderBy("sequence_id", "offset").collect():
        found[r["sequence_id"]] += r["ids"]
    ids = np.concatenate([np.frombuffer(sequence, "<u2") for sequence in found.values()])
    encode = Tokenizer.from_file(PATH).encode
    assert all(len(sequence) <= 2 * 32 for sequence in found.values())
    assert sorted(ids) == sorted(i for t in texts for i in [*encode(t or "", add_special_tokens=False).ids, 1])


def test_packing_of_the_document_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = packing.packed_documents(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sequences = check(rows, texts)
    assert sum(r["length"] for r in rows) > 0.98 * 2048 * sequences


def test_tightest_open_sequence_is_chosen():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    rooms, expected = [], []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        room = min(fits) if fits else 100
        if fits:
            rooms.remove(room)
        expected.append((n, room))
        rooms.append(room - n)
    placed = packing.best_fit(lengths, 100)
    assert sorted(expected) == sorted((n, 100 - offset) for n, (_, offset) in zip(lengths, placed))
