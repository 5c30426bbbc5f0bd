"""Employers by name and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.payload import monday_of
from jobmart.sinks.warehouse import Warehouse

#: Two to this power are a sketch's registers; the standard error is then 0.8%.
SKETCH_SIZE = 14
SKETCHES = ("analytics", "employer_sketches")


def without_a_character(text: Column) -> Column:
    """The text itself and each text that is left when one character is dropped."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def name_typos(jobs: DataFrame) -> DataFrame:
    """(name_a, name_b, n_jobs_a, n_jobs_b): names that one added, dropped or replaced character tells apart.

    Two such names agree once a character is dropped from one or both, so they meet in a join
    on these shorter forms; no name is compared with all others.
    """
    name = F.lower(F.regexp_replace("company_name", r"(?U)^\s+|\s+$", ""))
    names = (jobs.select(name.alias("name")).where(F.col("name") != "")
                 .groupBy("name").agg(F.count(F.lit(1)).alias("n_jobs")))
    forms = names.select("name", "n_jobs", F.explode(without_a_character(F.col("name"))).alias("form"))
    a, b = (forms.select(F.col("name").alias(f"name_{x}"), F.col("n_jobs").alias(f"n_jobs_{x}"), "form") for x in "ab")
    near = (F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b") == 1)
    return a.join(b, "form").where(near).select("name_a", "name_b", "n_jobs_a", "n_jobs_b").distinct()


def file_day_sketches(wh: Warehouse, kept: DataFrame) -> None:
    """Adds one summary for each posting day of ``kept`` to the stored ones: a sketch of its employers' ids.

    A day that is filed again is merged with what is stored; no other day is read or written.
    """
    days = (kept.where(F.col("posted_date").isNotNull() & F.col("employer_id").isNotNull())
                .groupBy("posted_date").agg(F.hll_sketch_agg("employer_id", SKETCH_SIZE).alias("employers")))
    wh.append(*SKETCHES, days)


def employers_between(wh: Warehouse, first_day: str, last_day: str) -> int:
    """About how many different employers posted in a period, both days included."""
    days = wh.read(*SKETCHES).where(F.col("posted_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("employers"))).first()[0] or 0


def employers_by_weeks(wh: Warehouse) -> DataFrame:
    """(from_week, to_week, n_employers) for every two weeks with postings, from the stored summaries alone.

    For each first week the later ones are merged one after the other, so a period needs one
    merge more than the one before it.
    """
    weekly = (wh.read(*SKETCHES).groupBy(monday_of("posted_date").alias("week"))
                .agg(F.hll_union_agg("employers").alias("employers")))
    weeks = F.array(*(F.lit(r["week"]) for r in weekly.select("week").collect())).cast("array<date>")  # calendar weeks
    periods = weekly.select(F.explode(F.filter(weeks, lambda w: w <= F.col("week"))).alias("from_week"),
                            F.col("week").alias("to_week"), "employers")
    upto = Window.partitionBy("from_week").orderBy("to_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select("from_week", "to_week", F.hll_sketch_estimate(
        F.hll_union_agg("employers").over(upto)).alias("n_employers"))
