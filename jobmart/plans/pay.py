"""What each skill adds to yearly pay, place and other skills being equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.analytics import annual_salary, jobs_with_skills, place_of
from jobmart.sinks.warehouse import Warehouse


def least_squares(cross: np.ndarray, with_pay: np.ndarray, pay: float, n_jobs: int, n_places: int
                  ) -> tuple[list[float | None], list[float | None]]:
    """Premiums and standard errors from sums of products of deviations from place means.

    ``cross`` is that of skills with each other, ``with_pay`` that of skills with pay. What the data
    don't determine is None: a skill with a part in a direction along which nothing varies.
    """
    values, vectors = np.linalg.eigh(cross)
    varies = values > 1e-9 * max(1.0, values.max(initial=0.0))
    inverse = (vectors[:, varies] / values[varies]) @ vectors[:, varies].T
    premium = inverse @ with_pay
    known = (vectors[:, ~varies] ** 2).sum(axis=1) < 1e-9
    freedom = n_jobs - n_places - int(varies.sum())
    error = np.sqrt(max(0.0, pay - premium @ with_pay) / freedom * np.diag(inverse)) if freedom > 0 else None
    return ([float(p) if k else None for p, k in zip(premium, known)],
            [float(error[i]) if k and error is not None else None for i, k in enumerate(known)])


def skill_pay_premium(wh: Warehouse, jobs: DataFrame, bridge: DataFrame, terms: DataFrame, min_jobs: int = 20) -> DataFrame:
    """(skill_name, n_jobs, premium, std_error) for skills that at least ``min_jobs`` postings with yearly pay mention.

    Pay is modelled as an effect of the place plus a premium for each skill. Spark sums the products;
    only a matrix of skills by skills comes to the driver, whose size follows the dictionary.
    """
    with_id = lambda df: df.withColumn("job_id", F.coalesce("job_id", F.lit("")))  # the one without an id counts too
    bridge = with_id(bridge)
    paid = wh.replace("staging", "paid_postings", with_id(jobs.where(annual_salary().isNotNull())).select(
        "job_id", F.coalesce(F.concat(F.lit("="), place_of()), F.lit("")).alias("place"), "salary_max"))
    n_paid, mean = paid.agg(F.count(F.lit(1)), F.avg("salary_max")).first()
    skilled = jobs_with_skills(paid.withColumn("pay", F.col("salary_max") - F.lit(mean)), bridge, terms).select(
        "job_id", "place", "pay", "skill_name").distinct()
    counts = {r["skill_name"]: r["n"] for r in skilled.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_jobs).collect()}  # dictionary terms at most
    schema = "skill_name string, n_jobs bigint, premium double, std_error double"
    if not counts:
        return wh.spark.createDataFrame([], schema)
    skilled = wh.replace("staging", "paid_skills", skilled.where(F.col("skill_name").isin(list(counts))))

    places = paid.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("salary_max") - F.lit(mean)).alias("pay"),
                                       F.sum((F.col("salary_max") - F.lit(mean)) ** 2).alias("squares"))
    n_places, pay = places.agg(F.count(F.lit(1)), F.sum(F.col("squares") - F.col("pay") ** 2 / F.col("n"))).first()
    in_place = skilled.groupBy("place", "skill_name").agg(F.count(F.lit(1)).alias("k"), F.sum("pay").alias("with_pay"))
    of_place = in_place.join(places.select("place", "n", "pay"), "place")
    with_pay = of_place.groupBy("skill_name").agg(F.sum(F.col("with_pay") - F.col("k") * F.col("pay") / F.col("n")).alias("s"))

    names = sorted(counts)
    number = {name: k for k, name in enumerate(names)}
    cross, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in with_pay.collect():
        right[number[r["skill_name"]]] = r["s"]
    other = lambda df: df.withColumnsRenamed({"skill_name": "other", "k": "l"})
    together = (skilled.select("job_id", "skill_name").join(other(skilled.select("job_id", "skill_name")), "job_id")
                       .groupBy("skill_name", "other").agg(F.count(F.lit(1)).cast("double").alias("s")))
    expected = (of_place.select("place", "skill_name", "k", "n").join(other(in_place.select("place", "skill_name", "k")), "place")
                        .groupBy("skill_name", "other").agg((-F.sum(F.col("k") * F.col("l") / F.col("n"))).alias("s")))
    for r in together.unionByName(expected).groupBy("skill_name", "other").agg(F.sum("s").alias("s")).collect():
        cross[number[r["skill_name"]], number[r["other"]]] = r["s"]
    premium, error = least_squares(cross, right, pay, n_paid, n_places)
    return wh.spark.createDataFrame([(n, counts[n], p, e) for n, p, e in zip(names, premium, error)], schema)
