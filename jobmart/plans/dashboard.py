"""One table with totals for every combination of month, place and skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.analytics import annual_salary, place_of


def dashboard_cube(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings, employers and mean annual pay; ``by_month``, ``by_place`` and ``by_skill`` say what a row is split by.

    ``jobs`` are kept postings with ``employer_id``. Where skills are totalled, rows come from the
    postings themselves, so one counts once however many skills it mentions.
    """
    facts = jobs.select("job_id", F.trunc("posted_date", "month").alias("month"), place_of().alias("place"),
                        "employer_id", annual_salary().alias("salary"))
    named = (bridge.join(terms.select("skill_id", "skill_name"), "skill_id")
                   .select(F.col("job_id").alias("skilled"), "skill_name").distinct())
    by_skill = facts.join(named, F.col("job_id").eqNullSafe(F.col("skilled"))).drop("skilled")

    def totals(rows: DataFrame, *skill: str) -> DataFrame:
        sums = (rows.groupingSets([[*dims, *skill] for dims in (["month", "place"], ["month"], ["place"], [])],
                                  "month", "place", *skill)
                    .agg((F.grouping("month") == 0).alias("by_month"), (F.grouping("place") == 0).alias("by_place"),
                         F.count(F.lit(1)).alias("n_jobs"), F.countDistinct("employer_id").alias("n_employers"),
                         F.avg("salary").alias("avg_salary")))
        return sums.select("by_month", "by_place", F.lit(bool(skill)).alias("by_skill"), "month", "place",
                           *(skill or [F.lit(None).cast("string").alias("skill_name")]),
                           "n_jobs", "n_employers", "avg_salary").where("n_jobs > 0")

    return totals(facts).unionByName(totals(by_skill, "skill_name"))
