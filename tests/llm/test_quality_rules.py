"""Measures of the quality rules against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

from jobmart.llm import quality_rules
from jobmart.sources.tables import read_table


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measures_of_odd_documents(odd, odd_rows):
    rows = quality_rules.measured(odd).select("row.text", *COLUMNS).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert tuple(r)[1:] == plain(r["text"])


def test_measures_and_verdicts_of_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    report = quality_rules.quality_report(spark, folder).join(docs.select("doc_id", "text"), "doc_id").collect()
    for r in report:
        assert tuple(r[c] for c in COLUMNS) == plain(r["text"])
    quality = {r["doc_id"]: r["quality"] for r in labels.collect()}
    good = [r["kept"] for r in report if quality.get(r["doc_id"]) == 1 and not r["base_failed"]]
    bad = [r["kept"] for r in report if quality.get(r["doc_id"]) == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_good_documents_keep_their_columns(odd):
    kept = quality_rules.good_documents(odd)
    assert kept.schema == odd.schema
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(["1", "2", "2", "3", "9", "12", "None"])
    assert quality_rules.good_documents(odd.limit(0)).count() == 0
