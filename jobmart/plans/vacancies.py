"""Vacancies: postings of one employer that advertise the same job, under whatever id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.operators.similarity import all_similar_texts, text_key
from jobmart.sinks.warehouse import Warehouse


def merged_vacancies(wh: Warehouse, kept: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One row for each vacancy; the table ``vacancy_adverts`` gives the vacancy of every posting.

    ``kept`` are staged postings with ``employer_id``. Two with descriptions whose word runs have a
    Jaccard index of at least ``threshold`` are one vacancy, and so are all that such pairs connect.
    Equal descriptions are compared once, however many postings have them.
    """
    key = F.when(F.col("job_id").isNotNull() & F.col("employer_id").isNotNull(), text_key(F.col("description")))
    adverts = wh.replace("staging", "adverts", kept.select(
        "job_id", "employer_id", "posted_date", "title", "location", "salary_max", "description",
        F.struct("employer_id", key.alias("key")).alias("id")))
    texts = adverts.where(F.col("id.key").isNotNull()).groupBy("id").agg(F.min("description").alias("text"))
    pairs = all_similar_texts(texts, within="employer_id", threshold=threshold)
    groups = connected_components(pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    alone = F.struct(F.lit(None).cast("bigint").alias("employer_id"), F.col("job_id").alias("key"))
    grouped = adverts.join(groups, F.col("id") == F.col("node"), "left").withColumn(
        "vacancy", F.coalesce("component", F.when(F.col("id.key").isNotNull(), F.col("id")), alone))
    newest = F.max_by(F.struct("title", "location", "salary_max"), F.struct("posted_date", "job_id"))
    merged = wh.replace("staging", "merged_vacancies", grouped.groupBy("vacancy").agg(
        F.min("job_id").alias("vacancy_id"), F.max("employer_id").alias("employer_id"),
        F.count(F.lit(1)).alias("n_adverts"), F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"), newest.alias("newest")))
    wh.replace("analytics", "vacancy_adverts", grouped.select("job_id", "vacancy").join(
        merged.select("vacancy", "vacancy_id"), "vacancy").select("job_id", "vacancy_id"))
    return wh.replace("analytics", "vacancies", merged.select(
        "vacancy_id", "employer_id", "n_adverts", "first_posted", "last_posted", "newest.*"))
