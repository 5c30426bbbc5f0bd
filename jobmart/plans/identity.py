"""Graph views of the data: employer identities and the skill co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.payload import payload
from jobmart.operators.graph import connected_components, pagerank
from jobmart.plans.analytics import jobs_with_skills, skill_pairs


def employer_groups(raw: DataFrame) -> DataFrame:
    """Employer ids linked through shared (trimmed, lower-cased) names.

    Instead of linking every pair of ids that share a name, each id is
    linked to the smallest id of every name it appears with (a star per
    name), which keeps the same components with one edge per (id, name).
    """
    p = F.col("p")
    pairs = (raw.select(payload("job_data").alias("p"))
                .select(p.getField("employerId").try_cast("bigint").alias("employer_id"),
                        F.lower(F.trim(p.getField("employerName"))).alias("name_key"))
                .where(F.col("employer_id").isNotNull() & F.col("name_key").isNotNull())
                .distinct())
    hubs = pairs.groupBy("name_key").agg(F.min("employer_id").alias("__hub"))
    edges = (pairs.join(hubs, "name_key")
                  .select(F.col("employer_id").alias("src"), F.col("__hub").alias("dst")))
    ids = pairs.select(F.col("employer_id").alias("node")).distinct()
    comp = connected_components(edges, ids).select(F.col("node").alias("employer_id"),
                                                   F.col("component").alias("group_id"))
    n_ids = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_ids"))
    n_names = (pairs.join(comp, "employer_id").select("group_id", "name_key").distinct()
                    .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_name_keys")))
    return comp.join(n_ids, "group_id").join(n_names, "group_id").select(
        "employer_id", "group_id", "n_ids", "n_name_keys")


def skill_components(jobs: DataFrame, bridge: DataFrame, terms: DataFrame, min_jobs: int = 20) -> DataFrame:
    """Connected components of skills joined by >= min_jobs shared postings."""
    nodes = (jobs_with_skills(jobs.select("job_id"), bridge, terms)
             .select(F.col("skill_name").alias("node")).distinct())
    edges = (skill_pairs(jobs, bridge, terms).where(F.col("n_jobs") >= min_jobs)
             .select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst")))
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("skill_name"), "component",
                                                "component_size")


def skill_rank(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of skills in the weighted co-occurrence graph."""
    edges = skill_pairs(jobs, bridge, terms).select(
        F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("n_jobs").alias("weight"))
    return pagerank(edges).select(F.col("node").alias("skill_name"), "score")
