"""Secrets in texts: long tokens, sorted out by a random forest trained on labelled findings.

Tokens of at least ``SHORTEST`` characters are candidates, and shorter ones that hold or
stand beside a word such as "password". The forest tells secrets from
long words, numbers, paths and digests by a token's length, changes between kinds of
characters, share that common words cover, likeness to a path, and neighbouring words.
Everything runs in built-in Spark functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.llm.common import WORD_BREAK

SHORTEST = 16
#: Labelled findings that the forest is fitted on, at most.
LABELLED = 50_000
#: Common words that count as covering a token, and their least length.
DICTIONARY, WORD_LENGTH = 300, 3
#: Words that tend to stand before a secret.
CUES = "(?i)(password|passwd|pwd|secret|token|api.?key|access.?key|auth|credential)"

FEATURES = ("length", "changes", "digits", "capitals", "marks", "covered", "path", "cue_inside",
            "cue_before", "cue_after")


def candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, place, before, token, after): every long word, and every word at a cue, with its neighbours.

    ``place`` counts words from 0. A word is at a cue if it or a neighbour matches ``CUES``. A null or empty text has none; a missing neighbour is empty.
    """
    words = docs.select(F.col(id_col).alias("id"), F.array_remove(
        F.split(F.coalesce(text_col, F.lit("")), WORD_BREAK), "").alias("words"))
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    chosen = lambda wanted: F.filter(F.transform("words", lambda w, i: F.when(wanted(w, i), i)), lambda i: i.isNotNull())
    long = chosen(lambda w, i: F.length(w) >= SHORTEST)
    cues = chosen(lambda w, i: w.rlike(CUES))
    beside = F.filter(F.flatten(F.transform("cues", lambda i: F.array(i - 1, i, i + 1))),
                      lambda i: (i >= 0) & (i < F.size("words")))
    found = F.transform("places", lambda i: F.struct(i.alias("place"), near(i - 1).alias("before"),
                                                     near(i).alias("token"), near(i + 1).alias("after")))
    return (words.select("*", long.alias("long"), cues.alias("cues"))
                 .select("id", "words", F.array_union("long", beside).alias("places")).select("id", F.inline(found)))


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The words of letters in most documents' texts, longest first."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+"))).alias("word"))
    top = (words.where(F.length("word") >= WORD_LENGTH).groupBy("word").count()
                .orderBy(F.desc("count"), "word").limit(DICTIONARY).collect())
    return sorted((r["word"] for r in top), key=lambda w: (-len(w), w))


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the features of every candidate."""
    token = F.col("token")
    share = lambda pattern: 1 - F.length(F.regexp_replace(token, pattern, "")) / F.length(token)
    kinds = token
    for pattern, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "B"), (r"[0-9]+", "1")):
        kinds = F.regexp_replace(kinds, pattern, sign)
    covered = 1 - F.length(F.regexp_replace(F.lower(token), "|".join(dictionary) or "$^", "")) / F.length(token)
    return found.select(
        "*", F.length(token).cast("double").alias("length"), (F.length(kinds) / F.length(token)).alias("changes"),
        share("[0-9]").alias("digits"), share(r"\p{Lu}").alias("capitals"), share(r"[^\p{L}0-9]").alias("marks"),
        covered.alias("covered"), token.rlike(r"://|^[./~]|/.*/|\.[a-z]{2,4}$").cast("double").alias("path"),
        *(F.col(c).rlike(CUES).cast("double").alias(name) for c, name in (
            ("token", "cue_inside"), ("before", "cue_before"), ("after", "cue_after"))))


def fit(labelled: DataFrame, dictionary: list[str]) -> PipelineModel:
    """A forest fitted on labelled findings (before, token, after, secret); ``secret`` is 0 or 1."""
    rows = described(labelled.dropna(subset=["secret", "token"]).limit(LABELLED), dictionary)
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=30, maxDepth=8, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
         least: float = 0.5) -> DataFrame:
    """(id, place, token, probability) of every candidate that is a secret with at least this probability."""
    dictionary = common_words(docs, text_col)
    found = described(candidates(docs, id_col=id_col, text_col=text_col), dictionary)
    scored = fit(labelled, dictionary).transform(found)
    return (scored.select(F.col("id").alias(id_col), "place", "token",
                          vector_to_array("probability")[1].alias("probability"))
                  .where(F.col("probability") >= least))
