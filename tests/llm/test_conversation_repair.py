"""Conversation repair against all possible edits of short conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from jobmart.llm.conversation_repair import FAULTS, cheapest_edits, repair, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def least_edits(turns):
    """(cost, initials) of the cheapest edits, the first in ASCII order, by trying edits from cheap to dear."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, k, roles = heapq.heappop(heap)
        if k == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if audit.count("I") < 2 * len(turns) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", k, roles + role))
        if k < len(turns):
            role, fault = turns[k]
            heapq.heappush(heap, (cost + 2, audit + "D", k + 1, roles))
            if FAULTS[fault] in ("none", "truncated"):
                more = 5 if FAULTS[fault] == "truncated" else 0
                heapq.heappush(heap, (cost + more, audit + "K", k + 1, roles + role))
                for other in "ua":
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", k + 1, roles + other))


def test_edits_are_the_cheapest_and_first():
    kinds = [(role, fault) for role in "sua" for fault in (0, 1, 3)] + [("x", 0)]
    cases = [c for n in range(4) for c in itertools.product(kinds, repeat=n)]
    rng = random.Random(2)
    cases += [tuple(rng.choices(kinds, k=5)) for _ in range(150)]
    for turns in cases:
        cost, steps = cheapest_edits(list(turns))
        audit = "".join(edit for layer in steps for edit, _ in layer)
        assert (cost, audit) == least_edits(turns), turns


def plain_report(rows):
    """The report of one conversation from its (turn, role, text) rows in order."""
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = 1 if not end else 2 if (role, text) in seen else 3 if end not in ".!?" else 0
        seen.add((role, text))
        turns.append((role[0], fault))
    cost, audit = least_edits(turns)
    kept, k, roles = [], 0, ""
    for edit in audit:
        after = "u" if roles[-1:] in ("", "s", "a") else "a"
        if edit == "K":
            kept.append(f"{rows[k][1]}:{rows[k][2]}")
            roles += rows[k][1][0]
        elif edit in "RI":
            kept.append(("user:" if after == "u" else "assistant:") + (rows[k][2] if edit == "R" else ""))
            roles += after
        k += edit != "I"
    numbers = {turn for turn, _, _ in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = "".join(role for role, _ in turns)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [sum(fault == n for _, fault in turns) for n in (1, 2, 3)]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_reports_match_a_plain_repair(spark):
    rng = random.Random(5)
    texts = ["Hello there.", "What is it?", "An answer", "", " \n ", None, "Yes!\t", "Café 😀.", "x" * 5000 + "."]
    conversations = {
        n: [(turn, rng.choice(("system", "user", "user", "assistant", "assistant", None)), rng.choice(texts))
            for turn in sorted(rng.sample(range(12), rng.randint(1, 6)))] for n in range(60)}
    conversations[60] = [(None, "user", "Hi."), (3, "assistant", "Yes."), (3, "assistant", "Yes."), (7, "user", "So")]
    conversations[None] = [(None, "user", "Hi.")]
    rows = [(n, *turn, "a", 1) for n, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, mark string, copy int")
    found = {r[0]: tuple(r)[1:] for r in repair_report(repair(df)).collect()}
    assert found == {n: plain_report(turns) for n, turns in conversations.items()}
    assert repair_report(repair(df.limit(0))).count() == 0


def test_a_long_conversation_is_repaired_in_one_pass(spark):
    turns = spark.range(40_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "concat('Turn ', id, if(id = 30001, '', '.')) text")
    row = repair_report(repair(turns)).collect()[0]
    assert (row["truncated"], row["cost"], len(row["audit"])) == (1, 4, 40_000)  # the truncated turn and a neighbour go
