"""Secrets among made-up texts: none of the tokens here is a real credential."""

from __future__ import annotations

import random
import string

from jobmart.llm import secret_scan
from tests.llm.conftest import prose


def token(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40)))


def findings(rng: random.Random, n: int) -> list[tuple[str, str, str, int]]:
    """Secrets after a cue or alone; long words, paths and numbers are none."""
    rows = []
    for k in range(n):
        a, b = prose(rng.randint(0, 10**6), 2).split()
        long = "".join(prose(rng.randint(0, 10**6), 8).split())[:rng.randint(16, 40)]
        rows += [(rng.choice(("token", "password:", a)), token(rng), b, 1),
                 (a, rng.choice((long, f"/usr/{long}/x.txt", str(rng.randint(10**17, 10**18)))), b, 0)]
    return rows


def test_held_out_findings(spark):
    rng = random.Random(1)
    columns = "before string, token string, after string, secret int"
    labelled = spark.createDataFrame(findings(rng, 400), columns)
    fresh = findings(rng, 200)
    docs = spark.createDataFrame(
        [(k, f"{prose(k, 20)} {a} {t} {b} {prose(k + 999, 20)}") for k, (a, t, b, _) in enumerate(fresh)],
        "doc_id long, text string")
    found = {(r["doc_id"], r["token"]) for r in secret_scan.scan(docs, labelled).collect()}
    real = {(k, t) for k, (_, t, _, secret) in enumerate(fresh) if secret}
    assert len(found & real) >= 0.95 * len(real) and len(found - real) <= 0.05 * len(real)
    assert secret_scan.scan(docs.limit(0), labelled).count() == 0


def short_findings(rng: random.Random, n: int) -> list[tuple[str, str, str, int]]:
    """Made-up short passwords after a cue, and plain words after one."""
    rows = []
    for _ in range(n):
        a, b, c = prose(rng.randint(0, 10**6), 3).split()
        password = "".join(rng.choices(string.ascii_letters, k=5) + rng.choices(string.digits, k=rng.randint(2, 5)))
        rows += [("password:", password, b, 1), ("password", a, b, 0), (a, "password:", password, 0),
                 (a, "password", b, 0), (a, b, "password", 0), (c, b, "password:", 0)]
    return rows


def test_short_secrets_at_a_cue(spark):
    rng = random.Random(2)
    labelled = spark.createDataFrame(findings(rng, 200) + short_findings(rng, 200),
                                     "before string, token string, after string, secret int")
    fresh = [row for row in short_findings(rng, 100) if row[0].startswith("password")]
    docs = spark.createDataFrame([(k, f"{prose(k, 20)} {a} {t} {b} {prose(k + 999, 20)}")
                                  for k, (a, t, b, _) in enumerate(fresh)], "doc_id long, text string")
    found = {(r["doc_id"], r["token"]) for r in secret_scan.scan(docs, labelled).collect()}
    real = {(k, t) for k, (_, t, _, secret) in enumerate(fresh) if secret}
    assert len(found & real) >= 0.95 * len(real) and len(found - real) <= 0.05 * len(real)


def test_candidates_at_cues(spark):
    text = "my password: abc1 is password=x9 " + "k" * 16
    df = spark.createDataFrame([(1, text), (2, "no such word"), (3, "token")], "doc_id long, text string")
    found = sorted((r["id"], r["place"]) for r in secret_scan.candidates(df).collect())
    assert found == [(1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (3, 0)]


def test_candidates_of_odd_documents(odd, odd_rows):
    found = sorted((r["id"] or 0, r["place"], r["token"]) for r in secret_scan.candidates(odd).collect())
    assert found == sorted((r[0] or 0, k, w) for r in odd_rows for k, w in enumerate((r[1] or "").split())
                           if len(w) >= 16)
