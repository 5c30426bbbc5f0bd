"""Anchored parsers against the patterns that they stand for. All personal data here is made up."""

from __future__ import annotations

import os
import random
import re

from jobmart.llm import personal_data
from jobmart.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_spans_of_random_texts():
    rng, anchors = random.Random(5), personal_data.automaton()
    for alphabet in ("a.@-", "12.5", "0 -4", "+1 (.)-23", "a1.@+ -4é😀"):
        for _ in range(1500):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
            assert [s for s in personal_data.personal_spans(text, anchors)
                    if s[0] in personal_data.BASE] == plain(text), text


def test_cues_and_masks():
    anchors = personal_data.automaton()
    text = ("Pay to IBAN GB82 WEST 1234 5698 7654 32, not IBAN GB83 WEST 1234 5698 7654 32. "
            "Log in at https://ann:secret@host.example/x or write to ann@mail.example.")
    spans = personal_data.personal_spans(text, anchors)
    assert [text[a:b] for k, a, b in spans if k == "iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert [text[a:b] for k, a, b in spans if k == "login"] == ["ann:secret"]
    assert personal_data.masked(text, spans).endswith("https://[LOGIN]/x or write to [EMAIL].") or \
        "ann" not in personal_data.masked(text, spans)
    assert personal_data.masked("a@b.cd 1", [("email", 0, 6)]) == "[EMAIL] 1"


def test_documents_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}
    rows = personal_data.personal_data_report(spark, folder).collect()
    assert len(rows) == len(docs) and any(r["n_email"] for r in rows)
    for r in rows:
        spans = [s for s in r["spans"].split(",") if s.partition(":")[0] in PATTERNS]
        assert spans == [":".join(map(str, s)) for s in plain(docs[r["doc_id"]] or "")]
        assert r["n_card"] == sum(s.startswith("card") for s in spans)


def test_odd_documents(odd, odd_rows):
    assert personal_data.find_personal_data(odd).count() == len(odd_rows)
    clean = personal_data.without_personal_data(odd)
    assert sorted(map(str, clean.collect())) == sorted(map(str, odd.collect()))
    assert personal_data.without_personal_data(odd.limit(0)).count() == 0
