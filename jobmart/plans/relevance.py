"""How well the postings that a search lists match its words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.similarity import words
from jobmart.sinks.warehouse import Warehouse

#: How soon repeats of a word stop counting, and how much a text's length matters.
K, B = 1.2, 0.75


def word_scores(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, word, score): BM25 of each ``wanted`` word in each text (id, text) that holds it.

    Words are lower-cased runs of letters and digits.
    """
    split = texts.select("id", words(F.col("text")).alias("words"))
    n_all, mean = split.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    counts = (split.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
                   .join(wanted.select("word").distinct(), "word")
                   .groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("f")))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_all - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("f") * (K + 1) / (F.col("f") + K * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    return counts.join(holders, "word").select("id", "word", (rarity * often).alias("score"))


def search_relevance(wh: Warehouse, listed: DataFrame, texts: DataFrame, searches: DataFrame) -> DataFrame:
    """For each search, the mean score of the postings it lists and of all others.

    ``listed`` has (keyword_ord, id), ``texts`` (id, text) and ``searches`` (keyword_ord, keyword). A search
    isn't scored against every posting: only postings that hold one of its words have a score, and
    the others' total is that of all postings less that of the listed ones.
    """
    wanted = searches.select("keyword_ord", F.explode(words(F.col("keyword"))).alias("word")).distinct()
    scores = wh.replace("staging", "word_scores", word_scores(texts, wanted))
    listed = listed.distinct()
    n_all = texts.count()
    of_all = (scores.groupBy("word").agg(F.sum("score").alias("total")).join(wanted, "word")
                    .groupBy("keyword_ord").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_held")))
    n_words = wanted.groupBy("keyword_ord").agg(F.count(F.lit(1)).alias("n_words"))
    found = (listed.join(wanted, "keyword_ord").join(scores, ["id", "word"])
                   .groupBy("keyword_ord", "id").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_found")))
    rows = listed.join(found, ["keyword_ord", "id"], "left").join(n_words, "keyword_ord", "left")
    zero = F.lit(0)
    sums = rows.groupBy("keyword_ord").agg(
        F.count(F.lit(1)).alias("n_listed"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("score"),
        F.count_if(F.coalesce("n_found", zero) == F.coalesce("n_words", zero)).alias("n_all_words"))
    others = F.greatest(F.coalesce("total", F.lit(0.0)) - F.col("score"), F.lit(0.0)) / (n_all - F.col("n_listed"))
    return sums.join(of_all, "keyword_ord", "left").select(
        "keyword_ord", "n_listed", "n_all_words", (F.col("score") / F.col("n_listed")).alias("avg_score"),
        F.when(F.col("n_listed") < n_all, others).alias("avg_score_others"))
