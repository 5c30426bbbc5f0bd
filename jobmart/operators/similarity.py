"""Near-duplicate text detection with MinHash and banded LSH.

Documents become sets of hashed word shingles with a MinHash signature, each
within its own row. Documents that agree on every value of at least
one band become candidate pairs through an equi-join on (band, band hash);
candidates are then scored with the exact Jaccard index of their
shingle-hash sets. The banding (``bands`` x ``rows``) sets the candidate
probability 1 - (1 - s^rows)^bands for a pair with similarity s.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import shared_root

WORD_SPLIT = r"[^\p{L}\p{N}]+"

# MinHash functions h(x) = (a * x + b) mod p over 31-bit shingle ids; with
# p = 2^31 - 1 and a, b < p every product fits in a signed 64-bit integer.
PRIME = (1 << 31) - 1


def words(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), WORD_SPLIT), "")


def shingle_sets(docs: DataFrame, *, k: int = 5, min_words: int = 50) -> DataFrame:
    """(id, shingles): the different runs of ``k`` consecutive words of each text, as 64-bit hashes.

    Each text is worked on in its own row, so nothing is sorted or shuffled.
    """
    w = docs.select("id", words(F.col("text")).alias("__w")).where(F.size("__w") >= max(k, min_words))
    run = lambda start: F.xxhash64(F.array_join(F.slice("__w", start, k), " "))
    starts = F.sequence(F.lit(1), F.size("__w") - (k - 1))
    return w.select("id", F.array_distinct(F.transform(starts, run)).alias("shingles"))


def signatures(sets: DataFrame, n_hashes: int, seed: int = 17) -> DataFrame:
    """(id, sig, shingles): each document's shingle set and its MinHash signature."""
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(n_hashes)]
    least = lambda a, b: F.array_min(F.transform(
        "shingles", lambda h: (h.bitwiseAND(F.lit(PRIME)) * F.lit(a) + F.lit(b)) % F.lit(PRIME)))
    return sets.select("id", F.array(*[least(a, b) for a, b in coeffs]).alias("sig"), "shingles")


def text_key(text: Column, min_words: int = 50) -> Column:
    """Digest of a text's words, NULL for a text with fewer than ``min_words``."""
    return F.when(F.size(words(text)) >= min_words, F.md5(F.array_join(words(text), " ")))


def near_duplicate_pairs(docs: DataFrame, *, k: int = 5, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """(id_a, id_b, similarity) for id_a < id_b with Jaccard >= threshold.

    ``docs`` has ``id`` and ``text``. Only texts with at least ``min_words``
    words take part. Texts with the same words are compared with others once,
    however many documents hold them.
    """
    keyed = docs.select("id", "text", text_key(F.col("text"), min_words).alias("key")).where(F.col("key").isNotNull())
    texts = keyed.select(F.col("key").alias("id"), "text").dropDuplicates(["id"])
    pairs = similar_texts(texts, k=k, min_words=min_words, threshold=threshold).toDF("key_a", "key_b", "similarity")
    repeated = keyed.groupBy("key").count().where(F.col("count") > 1)
    linked = (pairs.unionByName(pairs.select(F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"), "similarity"))
                   .unionByName(repeated.select(F.col("key").alias("key_a"), F.col("key").alias("key_b"),
                                                F.lit(1.0).alias("similarity"))))
    holders = lambda side: keyed.select(F.col("id").alias(f"id_{side}"), F.col("key").alias(f"key_{side}"))
    return (linked.join(holders("a"), "key_a").join(holders("b"), "key_b").where(F.col("id_a") < F.col("id_b"))
                  .select("id_a", "id_b", "similarity"))


def similar_texts(docs: DataFrame, *, within: str | None = None, k: int = 5, min_words: int = 50,
                  bands: int = 8, rows: int = 4, threshold: float = 0.8) -> DataFrame:
    """(id_a, id_b, similarity) for id_a < id_b with Jaccard >= threshold, for texts that mostly differ.

    With ``within``, ids are structs and only texts whose ids agree in this field are compared.
    """
    shared_root(docs.sparkSession)
    # stored, since both the search for candidates and their exact comparison read it
    sig = _numbered(signatures(shingle_sets(docs, k=k, min_words=min_words), bands * rows))
    block = [F.col("id").getField(within)] if within else []
    banded = sig.select("text", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows), *block) for b in range(bands)])).alias("bucket"))
    a, b = (banded.withColumnRenamed("text", f"text_{side}") for side in "ab")
    candidates = a.join(b, "bucket").where(F.col("text_a") < F.col("text_b")).select("text_a", "text_b").distinct()
    return _compared(candidates, sig, threshold).checkpoint()  # callers read pairs in both directions


def _numbered(texts: DataFrame) -> DataFrame:
    """``texts``, stored, with a number ``text`` for each, which is shorter to shuffle than its id."""
    return texts.withColumn("text", F.monotonically_increasing_id()).checkpoint()


def _compared(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(id_a, id_b, similarity) of the candidates (text_a, text_b) with Jaccard >= threshold.

    The shingle sets of all texts are shuffled once at most, those of candidates once more.
    """
    pairs = (candidates.withColumn("text", F.explode(F.array("text_a", "text_b")))
                       .join(sets.select("text", "id", "shingles"), "text").groupBy("text_a", "text_b")
                       .agg(F.sort_array(F.collect_list(F.struct("id", "shingles"))).alias("pair")))
    a, b = F.col("pair")[0], F.col("pair")[1]
    shared = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    similarity = shared / (F.size(a["shingles"]) + F.size(b["shingles"]) - shared)
    return (pairs.select(a["id"].alias("id_a"), b["id"].alias("id_b"), similarity.alias("similarity"))
                 .where(F.col("similarity") >= threshold))


def all_similar_texts(docs: DataFrame, *, within: str, k: int = 5, min_words: int = 50, threshold: float = 0.75) -> DataFrame:
    """(id_a, id_b, similarity) for id_a < id_b with Jaccard >= threshold: every such pair, not most of them.

    Ids are structs, and only texts whose ids agree in the field ``within`` are compared. Each text's
    shingles are put in order from rare to frequent. Two texts that are similar enough must share one
    among the first few, so only texts that do so are compared; common passages are never among these.
    Shingles that one text alone has come first and are only counted.
    """
    shared_root(docs.sparkSession)
    sets = _numbered(shingle_sets(docs, k=k, min_words=min_words))
    rows = (sets.select("text", F.size("shingles").alias("size"), F.col("id").getField(within).alias("block"),
                        F.explode("shingles").alias("h"))
                .select("text", "size", F.xxhash64("block", "h").alias("h")))
    held = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("h"))).where(F.col("n") > 1)
    ordered = held.groupBy("text", "size").agg(F.sort_array(F.collect_list(F.struct("n", "h"))).alias("held"))
    n_first = F.size("held") - F.ceil(F.col("size") * threshold - 1e-9).cast("int") + 1
    first = ordered.select("text", "size", F.explode(F.slice("held", F.lit(1), F.greatest(n_first, F.lit(0)))).alias("s"))
    side = lambda x: first.select(F.col("s.h").alias("h"), F.col("text").alias(f"text_{x}"), F.col("size").alias(f"size_{x}"))
    near = ((F.col("text_a") < F.col("text_b"))
            & (F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9))
    candidates = side("a").join(side("b"), "h").where(near).select("text_a", "text_b").distinct()
    return _compared(candidates, sets, threshold)
