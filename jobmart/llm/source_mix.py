"""Mixes sources of documents to target weights by Pareto order sampling.

Sources share the words of the mix by weight, none more than a multiple of its own size.
Each document of a source is due the same number of copies, say 1.7. The whole ones are
certain. For the rest, documents are ranked by the odds of a random number divided by the
odds of inclusion (here 0.7), and the lowest ranks are taken until the words are enough.
Long documents are drawn first, and what they leave or overdraw passes on to the shorter
ones, so that a source comes close to its target however much its longest documents hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.common import WORD_BREAK, numbered, saved
from jobmart.session import new_work_dir
from jobmart.sources.tables import read_table

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word there is, and the most for each word of a source.
SHARE, LIMIT = 1.5, 2
#: Classes of rank in which documents of a source and length are taken together.
RANKS = 512


def sized(docs: DataFrame, *, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """(row, source, size, length, random): each row as a struct, its words, their number of digits, and a
    number between 0 and 1 that follows from id and text."""
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK), ""))
    chance = (F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), words.cast("long").alias("size"),
                       chance.alias("random")).withColumn("length", F.length(F.col("size").cast("string")))


def source_targets(sizes: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   limit: int = LIMIT) -> DataFrame:
    """(source, source_size, target) from (source, size), a row for each source.

    A target is ``weight * level``, or ``limit`` times the source's size where that is less. Each
    round raises the level by what sources at their limit leave over, until no further one is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = numbered(sizes, [F.asc_nulls_last("source")], "place").select(
        "source", F.col("size").alias("source_size"), weight.alias("weight"), (limit * F.col("size")).alias("most"))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, above = -1.0, 0.0
    while above > level:
        level = above
        full = F.col("weight") * level >= F.col("most")
        held, left = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        above = (wanted - (held or 0)) / left if left else level
    target = F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return sources.select("source", "source_size", target.alias("target"))


def inclusion_rank(random: Column, due: Column) -> Column:
    """Class, from 0 to RANKS - 1, of the odds of ``random`` over those of inclusion; the last if nothing is due."""
    odds = random / (1 - random) / F.nullif(due / (1 - due), F.lit(0.0))
    return F.coalesce(F.least(F.floor(RANKS * odds / (1 + odds)), F.lit(RANKS - 1)), F.lit(RANKS - 1)).cast("int")


def taken_ranks(rows: DataFrame) -> DataFrame:
    """(source, length, below): documents of a source and length with ranks under ``below`` are taken.

    ``rows`` has (source, length, size, due, rank). No source has more than RANKS sums a length.
    """
    at_rank = rows.groupBy("source", "length", "rank", "due").agg(F.sum("size").alias("words"))
    of_length = at_rank.groupBy("source", "length", "due").agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("rank", "words"))).alias("ranks"))
    start = F.array(F.struct(F.lit(0).alias("below"), F.lit(0).cast("long").alias("words")))
    upto = F.aggregate("ranks", start, lambda sums, r: F.concat(sums, F.array(F.struct(
        (r["rank"] + 1).alias("below"), (F.element_at(sums, -1)["words"] + r["words"]).alias("words")))))
    lengths = of_length.select("source", "due", F.struct("length", "words", upto.alias("upto")).alias("of"))
    nearest = lambda of, wanted: F.array_min(F.transform(of["upto"], lambda x: F.struct(
        F.abs(x["words"] - wanted).alias("off"), x["below"].alias("below"), x["words"].alias("words"))))

    def draw(drawn: Column, of: Column) -> Column:
        wanted = of["words"] * F.col("due") + F.element_at(drawn, -1)["left"]
        best = nearest(of, wanted)
        return F.concat(drawn, F.array(F.struct(of["length"].alias("length"), best["below"].alias("below"),
                                                (wanted - best["words"]).alias("left"))))

    nothing = F.array(F.struct(F.lit(-1).alias("length"), F.lit(0).alias("below"), F.lit(0.0).alias("left")))
    return (lengths.groupBy("source", "due").agg(F.sort_array(F.collect_list("of"), asc=False).alias("lengths"))
                   .select("source", F.explode(F.aggregate("lengths", nothing, draw)).alias("drawn"))
                   .select("source", "drawn.length", "drawn.below").where("length >= 0"))


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, limit: int = LIMIT, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with (size, source_size, target, copies).

    ``copies`` is how often the mix holds the row. Null texts have no words; null sources are one
    source, the last. Rows equal in id and text are taken or left together, the same on each run.
    """
    rows = sized(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed)
    narrow = saved(rows.drop("row"))
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("size")),
                             weights=weights, share=share, limit=limit)
    per_word = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = targets.select(F.col("source").alias("of_source"), "source_size", "target",
                           F.floor(per_word).alias("whole"), (per_word - F.floor(per_word)).alias("due"))
    here = F.col("source").eqNullSafe(F.col("of_source"))
    drawn = taken_ranks(narrow.join(whole, here).select(
        "source", "length", "size", "due", inclusion_rank(F.col("random"), F.col("due")).alias("rank")))
    # a table of its own, so that its size is known before the documents are joined to it
    folder = new_work_dir(docs.sparkSession, "mix")
    (drawn.join(whole, here).select("of_source", F.col("length").alias("of_length"), "below", "source_size", "target",
                                    "whole", "due").write.parquet(folder))
    plan = docs.sparkSession.read.parquet(folder)
    extra = inclusion_rank(F.col("random"), F.col("due")) < F.col("below")
    return rows.join(plan, here & (F.col("length") == F.col("of_length"))).select(
        "row", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
