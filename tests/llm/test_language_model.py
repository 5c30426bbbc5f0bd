"""The attention model: gradient, causality, each subword scored once, and held-out texts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from jobmart.llm import language_model as lm
from jobmart.sources.tables import read_table


def test_gradient_against_differences():
    rng = np.random.default_rng(2)
    inputs, targets, _ = lm.windows([rng.integers(0, lm.OUTPUTS, n) for n in (3, 40)])
    before = rng.normal(size=(lm.SEEN + 2, lm.OUTPUTS))
    weights = lm.new_weights() + rng.normal(0, 0.1, lm.SIZE)
    loss, gradient, _ = lm.gradient(lm.named(weights), before, inputs, targets)
    for place in [*rng.choice(np.flatnonzero(gradient), 40), len(weights) - 1]:
        moved = weights.copy()
        moved[place] += 1e-5
        assert math.isclose((lm.gradient(lm.named(moved), before, inputs, targets)[0] - loss) / 1e-5, gradient[place],
                            rel_tol=1e-2, abs_tol=1e-5)


def test_each_subword_is_scored_once_from_those_before():
    texts = [np.arange(n) for n in (1, 16, 17, 50)]
    inputs, targets, text = lm.windows(texts)
    for k, expected in enumerate(texts):
        scored = targets[text == k].ravel()
        assert scored[scored >= 0].tolist() == expected.tolist()
    assert (inputs[:, lm.BLOCK + 1:][targets[:, :-1] >= 0] == targets[:, :-1][targets[:, :-1] >= 0]).all()
    w = lm.named(np.random.default_rng(1).normal(0, 0.3, lm.SIZE))
    changed = inputs.copy()
    changed[:, lm.BLOCK + 5:] = 7
    outputs = lambda i: lm.forward(w, np.zeros((lm.SEEN + 2, lm.OUTPUTS)), i)[0].reshape(len(i), lm.BLOCK, -1)
    assert np.allclose(outputs(inputs)[:, :5], outputs(changed)[:, :5])
    assert not np.allclose(outputs(inputs)[:, 5:], outputs(changed)[:, 5:])


def test_a_target_needs_few_chances():
    """Those of the first softmax and of one class, not those of all frequent subwords."""
    model = lm.Model({k: 1000 - k for k in range(1000)})
    inputs, targets, _ = lm.windows([np.arange(400)])
    weights, outputs = lm.named(model.weights[:lm.SIZE]), model.output[np.maximum(targets, 0)].ravel()
    logits, hidden, _ = lm.forward(weights, model.before, inputs)
    assert logits.shape == (targets.size, 64)
    places, _, members, _ = lm.within_classes(weights, model.before, inputs, outputs, hidden)
    assert members.shape == (len(places), 32)
    assert sorted(outputs[places]) == list(range(lm.FIRST, lm.OUTPUTS))


def trained_model() -> lm.Model:
    rng = np.random.default_rng(3)
    texts = [np.r_[rng.integers(0, 2000, 60), lm.END] for _ in range(40)]
    model = lm.Model(Counter(np.concatenate(texts).tolist()))
    model.follow(model.neighbours(texts, np.ones(len(texts), int)))
    model.learn(iter([texts[:20], texts[20:]]), len(texts), 0.01)
    return model


def test_chances_of_all_subwords_sum_to_one():
    model = trained_model()
    scores = model.score([np.array([7, 1999, subword]) for subword in range(lm.END + 1)]).reshape(-1, 3)
    assert math.isclose(np.exp(scores[:, 2].astype(float)).sum(), 1, rel_tol=1e-3)
    assert np.ptp(scores[:, :2], axis=0).max() < 1e-4


def test_neighbours_within_words():
    model = lm.Model({5: 9, 6: 8, 7: 7})  # their ranks are 0, 1 and 2
    found = model.neighbours([np.array([5, 6]), np.array([5]), np.array([7, 5, 6])], np.array([3, 2, 1]))
    cells = {(int(a), int(b)): int(found[a, b]) for a, b in zip(*np.nonzero(found))}
    after = lm.OUTPUTS
    assert cells == {(lm.START, 0): 5, (lm.START, 2): 1, (0, 1): 4, (2, 0): 1, (1, after): 4, (0, after): 2}


def test_attention_learns_what_the_subword_before_does_not_tell():
    """In made-up texts a subword depends on the first one, some places back."""
    rng = np.random.default_rng(4)
    texts = [np.array([10 + kind, *([1, 2, 3] + [20 + kind]) * 8]) for kind in rng.integers(0, 2, 400).tolist()]
    model = lm.Model(Counter(np.concatenate(texts).tolist()))
    model.follow(model.neighbours(texts, np.ones(len(texts), int)))
    last = lambda: model.score(texts[:50]).reshape(50, -1)[:, -1].mean()
    assert last() < math.log(0.6)
    for _ in range(3):
        model.learn((texts[k:k + 20] for k in range(0, 400, 20)), 400, 0.01)
    assert last() > math.log(0.9)


def test_words_read_together_have_the_ids_they_have_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    alone, reader = lm.subwords(path).encode_ordinary, lm.Reader(path)
    for words in (["data", "engineers", "data", "x-y2", "it's", "\u00e9t\u00e9", "!?"], ["a\u00a0", "\u00a0b", "\u2003"], []):
        found = reader.words([w.encode() for w in words])
        assert [np.frombuffer(ids, np.uint16).tolist() for ids in found] == [alone(" " + w) for w in words]


def test_work_at_once_is_bounded(monkeypatch):
    """Neither many distinct words nor long texts pile up in a task."""
    monkeypatch.setattr(lm, "KEPT", 10)
    monkeypatch.setattr(lm, "PORTION", 100)
    texts = [b" ".join(b"w%d" % (k * n % 50) for k in range(n)) for n in (0, 3, 40, 7, 7, 7, 7, 60, 0, 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    counts = Counter()
    for found in lm.count_words(iter([batch, batch])):
        assert len(found) <= 10 + 50
        counts.update(dict(zip(found["word"].to_pylist(), found["n"].to_pylist())))
    assert counts == Counter(w for text in texts * 2 for w in text.split())
    slices = [part["text"].to_pylist() for part in lm.portions(batch, 0)]
    assert [text for part in slices for text in part] == texts
    assert all(sum(map(len, part[:-1])) <= 100 for part in slices)
    assert not list(lm.portions(batch.slice(0, 0), 0))


def plain(rows):
    words = {k: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
             for k, (_, t) in enumerate(rows)}
    held = {k: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for k, (i, _) in enumerate(rows)}
    counts = Counter(w for k, ws in words.items() if not held[k] for w in ws)
    total = sum(counts.values())
    return sorted(str((rows[k][0], held[k], len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws), 4))) for k, ws in words.items())


def base(found):
    return sorted(str((*tuple(r)[:5], round(r["base_score"], 4))) for r in found)


def test_odd_documents(odd, odd_rows, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = lm.score_documents(odd, path).collect()
    assert base(found) == plain([r[:2] for r in odd_rows])
    monkeypatch.setattr(lm, "FREQUENT", 1 << 16)  # words at hand and joined words are scored alike
    scores = lambda rows: sorted(r["score"] for r in rows)
    assert np.allclose(scores(found), scores(lm.score_documents(odd, path).collect()), rtol=1e-4)
    assert lm.score_documents(odd.limit(0), path).count() == 0


def test_every_part_is_learned_from_once():
    for n in (0, 1, 2, 9, 10, 700):
        found = lm.rounds(n)
        assert [part for parts in found for part in parts] == list(range(n))
        assert all(found)


def test_words_at_hand_have_the_greatest_counts(spark, monkeypatch):
    words = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 1)], "word string, n long")
    for most, expected in ((0, 9), (1, 5), (2, 5), (3, 1), (4, 0)):
        monkeypatch.setattr(lm, "FREQUENT", most)
        assert lm.rare_count(words) == expected
    assert lm.rare_count(words.limit(0)) == 0


def test_held_out_documents_of_the_table(spark):
    """Held-out texts are more likely than by the frequency of their words."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = lm.document_scores(spark, folder).collect()
    assert base(found) == plain([(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").collect()])
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
