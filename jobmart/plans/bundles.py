"""Sets of skills that postings ask for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.plans.analytics import jobs_with_skills


def skill_bundles(jobs: DataFrame, bridge: DataFrame, terms: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(skills, n_jobs, lift) of every three or more skills that at least ``min_share`` of all postings mention.

    Names within each other, which always come together, are never in one bundle. ``lift`` compares
    the bundle with what it would be if postings took skills independently.
    """
    n_all = jobs.count()
    sets = (jobs_with_skills(jobs.select("job_id"), bridge, terms).groupBy("job_id")
            .agg(F.collect_set("skill_name").alias("items")))
    # the search counts shares of the sets it is given, and rounds; what is too rare goes afterwards
    share = min_share * n_all / max(1, sets.count()) * (1 - 1e-9)
    found = FPGrowth(minSupport=min(1.0, share)).fit(sets).freqItemsets.where(F.col("freq") / n_all >= min_share)
    single = F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], F.col("freq"))))
    counts = found.where(F.size("items") == 1).agg(single.alias("counts")).first()["counts"]  # dictionary terms at most
    names = F.array_sort("items")
    nested = F.exists(names, lambda a: F.exists(names, lambda b: (a != b) & F.contains(b, a)))
    by_chance = F.aggregate(names, F.lit(1.0), lambda p, name: p * F.element_at(F.create_map(
        *(F.lit(x) for pair in counts.items() for x in pair)), name) / n_all) if counts else F.lit(1.0)
    return (found.where((F.size("items") >= 3) & ~nested)
                 .select(names.alias("skills"), F.col("freq").alias("n_jobs"), (F.col("freq") / n_all / by_chance).alias("lift")))
