"""Document quality by a table of thresholds, in built-in Spark functions only.

``RULES`` states a range for each ratio of a text: its length, symbols, capitals,
stop words, repeated lines and repeated passages. The table is compiled into one
projection over the measures of a text; there are no user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.common import WORD_BREAK
from jobmart.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be but by for from has have he her his i in is it not of on or she that the they this to was we
were which with you
als auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nicht sich sie sind und von war wie zu
au avec ce dans de des du elle en est et il je la le les mais ne ou par pas pour que qui se son sur un une
al como con del el ella en es esta la las lo los más no para pero por que se si sin su un una y
""".split()

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words


@dataclass(frozen=True)
class Rule:
    """``measure`` per ``unit`` has to lie between ``low`` and ``high``."""

    name: str
    measure: str
    unit: str | None
    low: float
    high: float

    def met(self) -> Column:
        value = F.col(self.measure)
        if self.unit:
            value = value / F.greatest(F.col(self.unit), F.lit(1))
        return value.between(self.low, self.high)


RULES = (
    Rule("length", "n_words", None, 20, float("inf")),
    Rule("word_length", "word_chars", "n_words", 2, 14),
    Rule("symbols", "n_symbols", "n_words", 0, 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, 1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.4),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0, 0.3),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_stop_words", "n_lines", "n_dup_lines",
            "n_repeat_words")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, measures): each row of ``docs`` as one struct, beside the measures of its text.

    The struct keeps the names of ``docs`` apart from those of the measures.
    """
    text = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = text.select("row", "text", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = parts.select("*", F.size("words").cast("long").alias("n_words"), F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1),
                    lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"))
    # windows side by side in the order of their hashes: a window is repeated if a neighbour is equal
    ordered = hashed.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    starts = ordered.select("*", F.sort_array(F.transform(
        F.filter("ordered", lambda x, k: F.coalesce(x.h == F.get("ordered", k - 1).h, F.lit(False))
                 | F.coalesce(x.h == F.get("ordered", k + 1).h, F.lit(False))),
        lambda x: x.i)).alias("starts"))
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.coalesce(F.least(F.get("starts", k + 1) - s, F.lit(WINDOW)),
                                                      F.lit(WINDOW)).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return starts.select(
        "row", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(r"\p{Lu}").cast("long").alias("n_capitals"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judged(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``failed``, the names of the rules that a text does not meet."""
    failed = F.filter(F.array(*(F.when(~rule.met(), F.lit(rule.name)) for rule in rules)), lambda x: x.isNotNull())
    return measured(docs, text_col).select("*", failed.alias("failed"))


def good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text meets all rules.

    A null or empty text has no words and goes; repeated rows are judged alike.
    """
    # Spark moves a filter below the projections and then works their columns out anew
    # for it, but not past a column that depends on a row's place.
    found = judged(docs, text_col, rules).withColumn("place", F.monotonically_increasing_id())
    return found.where((F.size("failed") == 0) & (F.col("place") >= 0)).select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the basic limits, and whether it is kept."""
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed") == 0)).alias("kept"), "failed")
