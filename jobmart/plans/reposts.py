"""Employers that post the same advert again under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.similarity import similar_texts, text_key


def employer_adverts(kept: DataFrame) -> DataFrame:
    """(employer_id, posted_date, description, key) of kept postings that name an employer.

    ``key`` tells descriptions with different words apart; short ones have none.
    """
    return kept.where(F.col("employer_id").isNotNull()).select(
        "employer_id", "posted_date", "description", text_key(F.col("description")).alias("key"))


def repost_rate(adverts: DataFrame) -> DataFrame:
    """Per employer: postings, those with a near copy among its earlier postings, and their share.

    Each different text of an employer is compared once. A posting is a repost if its own text
    or one close to it was first used on an earlier day.
    """
    texts = (adverts.where(F.col("key").isNotNull() & F.col("posted_date").isNotNull())
                    .groupBy(F.struct("employer_id", "key").alias("id"))
                    .agg(F.min("posted_date").alias("first_used"), F.min("description").alias("text")))
    pairs = similar_texts(texts.select("id", "text"), within="employer_id")
    links = (pairs.select(F.col("id_a").alias("id"), F.col("id_b").alias("other"))
                  .unionByName(pairs.select(F.col("id_b").alias("id"), F.col("id_a").alias("other"))))
    used = texts.select("id", "first_used")
    copies = (links.join(used.withColumnsRenamed({"id": "other", "first_used": "copy_used"}), "other")
                   .groupBy("id").agg(F.min("copy_used").alias("copy_used")))
    earliest = used.join(copies, "id", "left").select(
        "id.employer_id", "id.key", F.least("first_used", "copy_used").alias("earliest"))
    per_day = adverts.groupBy("employer_id", "key", "posted_date").agg(F.count(F.lit(1)).alias("n"))
    again = F.when(F.col("posted_date") > F.col("earliest"), F.col("n")).otherwise(0)
    return (per_day.join(earliest, ["employer_id", "key"], "left").groupBy("employer_id")
                   .agg(F.sum("n").alias("n_jobs"), F.sum(again).alias("n_reposts"))
                   .withColumn("repost_share", F.col("n_reposts") / F.col("n_jobs")))
