"""Repairs the structure of conversations at the least cost.

A sound conversation is a system turn, if any, then user and assistant turns in pairs.
Turns can be kept, given the other role, deleted or inserted, each at a price. The
cheapest edits are a shortest path through a lattice: one layer for each turn, in it one
node for each role that the turns so far can end with. An auction finds it: a path grows
from a node towards the end and shrinks where no arc is worth the node's price, which
then rises. Once prices have converged, the arcs whose cost equals the fall in price are
exactly those of the cheapest edits, and the first of them in ASCII order is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\x0b\f\r"
#: What turns can end with: nothing yet, the system's turn, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that a user's or assistant's turn must have after each.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for a truncated turn that stays
FAULTS = ("none", "blank", "duplicate", "truncated")

Prices = tuple[int, int, int, int]
Steps = tuple[tuple[str, int], ...]


def auction(arcs: dict[int, list[tuple[int, str, int]]], ahead: Prices) -> dict[int, int]:
    """Price of each node of a layer: the least cost from there to the end.

    ``arcs`` lists (cost, edit, target) of each node; targets from 4 on are nodes of the next
    layer, whose prices ``ahead`` have converged. A path that reaches one of these ends.
    """
    prices = dict.fromkeys(arcs, 0) | {4 + node: price for node, price in enumerate(ahead)}
    for origin in arcs:
        path = [origin]
        while path[-1] < 4:
            node = path[-1]
            worth, target = min((cost + prices[target], target) for cost, _, target in arcs[node])
            if prices[node] < worth:
                prices[node] = worth
                if node != origin:
                    path.pop()
            else:
                path.append(target)
    return prices


@cache
def layer(initial: str, fault: int, ahead: Prices) -> tuple[int, Prices, tuple[Steps, ...]]:
    """Prices of the layer before a turn, and from each node the edits up to the next layer.

    Prices are returned as the least one and what each exceeds it by, and ``ahead`` is given
    in this form too, so few different layers occur and each is worked out once.
    """
    after = {"s": {NOTHING: SYSTEM}, "u": {n: USER for n in (NOTHING, SYSTEM, ASSISTANT)}, "a": {USER: ASSISTANT}}
    stays = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
    arcs = {}
    for node, following in NEXT.items():
        arcs[node] = [(COSTS[DELETE], DELETE, 4 + node), (COSTS[INSERT], INSERT, following)]
        if FAULTS[fault] not in ("blank", "duplicate"):
            arcs[node].append((COSTS[REROLE] + stays, REROLE, 4 + following))
            if node in after.get(initial, {}):
                arcs[node].append((COSTS[KEEP] + stays, KEEP, 4 + after[initial][node]))
    prices = auction(arcs, ahead)

    def edits(node: int) -> Steps:
        steps = []
        while node < 4:
            edit, node = min((edit, target) for cost, edit, target in arcs[node]
                             if prices[node] == cost + prices[target])
            steps.append((edit, node % 4))
        return tuple(steps)

    least = min(prices[node] for node in arcs)
    return least, tuple(prices[node] - least for node in arcs), tuple(edits(node) for node in arcs)


#: After the last turn: nothing and an assistant's turn are sound ends, the others need insertions.
END: Prices = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
END_STEPS: dict[int, Steps] = {NOTHING: (), SYSTEM: ((INSERT, USER), (INSERT, ASSISTANT)),
                               USER: ((INSERT, ASSISTANT),), ASSISTANT: ()}


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, Iterator[Steps]]:
    """Cost of repairing turns, given as (initial of the role, number of the fault); and the edits
    before and at each turn, then those after the last, each with the role that it leads to."""
    cost, ahead, chosen = 0, END, []
    for initial, fault in reversed(turns):
        least, ahead, steps = layer(initial, fault, ahead)
        cost += least
        chosen.append(steps)

    def steps_in_order() -> Iterator[Steps]:
        node = NOTHING
        while chosen:
            steps = chosen.pop()[node]
            node = steps[-1][1]
            yield steps
        yield END_STEPS[node]

    return cost + ahead[NOTHING], steps_in_order()


def in_arrow(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches."""
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def row_by_row(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """(conv_id, ``columns``) as ``work`` makes them of the rows of each partition, in order."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: in_arrow(work(_rows(batches)), arrow), schema)


def repair(conversations: DataFrame) -> DataFrame:
    """Every turn with its fault and its edit, and the turns to insert, in order.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Returns (conv_id, turn, old_role, role, text, fault, edit, cost): ``old_role`` is null for an
    inserted turn, ``role`` for a deleted one; ``cost`` is that of the whole conversation. The rows
    of a conversation lie in one partition, in order, and no other conversation's among them.

    A turn's fault is the first of: blank, duplicate (an earlier turn has its role and text),
    truncated (it doesn't end in a mark). Null roles and texts count as one space, null turns come
    first, and rows of equal turn follow a hash of role and text. Null ids form one conversation.
    A conversation's faults go through the task that repairs it before its texts do, so the task
    holds a few bytes for each of its turns and no texts.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
        "mark", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    copy = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
              .when(~F.col("last").isin(*".!?"), "truncated").otherwise("none"))
    faults = (rows.select("conv_id", "turn", "mark", F.substring("role", 1, 1).alias("role"), last.alias("last"))
                  .withColumn("copy", copy)
                  .select("conv_id", F.lit(False).alias("is_text"), "turn", "mark", "copy", "role", fault.alias("text")))
    texts = rows.select("conv_id", F.lit(True).alias("is_text"), "turn", "mark", F.lit(0).alias("copy"), "role", "text")
    ordered = faults.unionByName(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_text", F.asc_nulls_first("turn"), "mark", "copy").drop("mark", "copy")
    return row_by_row(ordered, repaired_turns, "turn long, old_role string, role string, text string, fault string, "
                                               "edit string, cost long")


def repaired_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits each conversation: its faults come first, then its texts, both in the order of turns."""
    conversation, turns, place, cost, steps = object(), [], 0, 0, iter(())
    kinds: dict[tuple[str, str], tuple[str, int]] = {}  # so that equal turns are one object
    for conv_id, is_text, turn, role, text in rows:
        if not is_text:
            if conv_id != conversation:
                conversation, turns, place = conv_id, [], 0
            turns.append(kinds.setdefault((role, text), (role, FAULTS.index(text))))
            continue
        if place == 0:
            cost, steps = cheapest_edits(turns)
        *inserted, (edit, node) = next(steps)
        for _, role_before in inserted:
            yield conv_id, None, None, ROLES[role_before], "", None, INSERT, cost
        new_role = {KEEP: role, DELETE: None}.get(edit, ROLES.get(node))
        yield conv_id, turn, role, new_role, text, FAULTS[turns[place][1]], edit, cost
        place += 1
        if place == len(turns):
            for _, role_after in next(steps):
                yield conv_id, None, None, ROLES[role_after], "", None, INSERT, cost


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, its edits, and a digest of what it became.

    ``gaps`` counts the turn numbers missing between the least and the greatest; ``illegal`` the
    neighbours that can't follow each other by their roles' initials; ``audit`` has the initials of the
    edits in order, and ``repaired_sha256`` is of the remaining turns as ``role:text`` lines.
    """
    return row_by_row(repaired, reports, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                         "cost long, audit string, repaired_sha256 string")


def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sums up conversations whose rows come one after the other."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        report = Report()
        for turn in turns:
            report.add(*turn[1:])
        yield conv_id, *report.row()


class Report:
    """Sums over the rows of one conversation."""

    def __init__(self) -> None:
        self.cost, self.faults, self.illegal = 0, dict.fromkeys(FAULTS[1:], 0), 0
        self.gaps, self.last_turn, self.last_role = 0, None, None
        self.audit, self.digest, self.joint = bytearray(), hashlib.sha256(), b""

    def add(self, turn: int | None, old_role: str | None, role: str | None, text: str, fault: str | None,
            edit: str, cost: int) -> None:
        self.cost = cost
        self.audit += edit.encode()
        if fault in self.faults:
            self.faults[fault] += 1
        if old_role is not None:
            if self.last_role is not None and self.last_role + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = old_role[:1]
            if self.last_turn is not None and turn > self.last_turn:
                self.gaps += turn - self.last_turn - 1
            self.last_turn = turn
        if role is not None:
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        return (self.gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(),
                self.digest.hexdigest())
