"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, schemes, plus
signs, digits and the cue "IBAN". From each anchor a small deterministic parser
goes out to the ends of the email address, network address or number, and checks
it. Positions are in code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobmart.llm.common import kept_in_worker
from jobmart.sources.tables import read_table

#: The first four are found by fixed patterns, the others by cues and check digits.
KINDS = ("email", "ip", "card", "phone", "iban", "login")
BASE = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]++")
IBAN = re.compile(r"[: ]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")

Span = tuple[str, int, int]


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", "IBAN", "iban", *"0123456789"):
        found.add_word(anchor, anchor)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_holds(account: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """(kind, start, end) in the order of ``KINDS``, then of starts.

    Matches of one kind never overlap: a parser starts where the match before ended,
    even if that one failed its check.
    """
    found: list[Span] = []
    past = dict.fromkeys(KINDS, 0)
    for at, anchor in anchors.iter(text):
        if anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                found.append(("email", start, m.end()))
                past["email"] = m.end()
        elif anchor == "+":
            if m := PHONE.match(text, at):
                if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    found.append(("phone", at, m.end()))
        elif anchor == "://":
            if m := LOGIN.match(text, at - 2):
                found.append(("login", *m.span(1)))
        elif len(anchor) == 4:
            if (m := IBAN.match(text, at + 1)) and iban_holds(m[1].replace(" ", "")):
                found.append(("iban", *m.span(1)))
        else:
            if at >= past["ip"]:
                if m := IP.match(text, at):
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                        found.append(("ip", at, m.end()))
                past["ip"] = (m or DIGITS.match(text, at)).end()
            if at >= past["card"]:
                if m := CARD.match(text, at):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", at, m.end()))
                past["card"] = m.end() if m else at + 1
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; ``spans`` is an array of (kind, start, end).

    A null or empty text has none; a repeated row gives a repeated result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = kept_in_worker("personal data anchors", automaton)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(text.as_py(), anchors)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    fields = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                         StructField("end", LongType())])
    return (rows.mapInArrow(run, StructType([rows.schema["id"], StructField("spans", ArrayType(fields))]))
                .withColumnRenamed("id", id_col))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind, such as [EMAIL]; of overlapping spans, the first counts."""
    parts, past = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= past:
            parts += [text[past:start], f"[{kind.upper()}]"]
        past = max(past, end)
    return "".join(parts) + text[past:]


def without_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; other columns, and null texts, stay as they are."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = kept_in_worker("personal data anchors", automaton)
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            texts = (t.as_py() for t in batch.column(place))
            clean = [t and masked(t, personal_spans(t, anchors)) for t in texts]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the places found by fixed patterns."""
    spans = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda col: F.array_join(F.transform(col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return spans.select(
        "doc_id", *map(count, BASE),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
