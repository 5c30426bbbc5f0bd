"""Learned models over staged postings, with Spark ML.

``salary_model`` predicts a posting's maximum salary from its title words,
place and matched skills with gradient-boosted trees; ``skill_clusters`` groups postings into role
families by the skills they mention. Features are sparse vectors built by
Spark ML transformers; training and scoring run on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (CountVectorizer, HashingTF, RegexTokenizer,
                                VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_MIN, TRAIN_MAX = 15_000.0, 250_000.0
#: Training rows in a task, about: trees keep every feature of a row, some 20 KB, and read them in each pass.
TASK_ROWS = 10_000


def posting_features(jobs: DataFrame, bridge: DataFrame, terms: DataFrame) -> DataFrame:
    """Staged postings with their matched skill names as an array.

    ``__location`` is the location as given (the baseline groups by it);
    ``__place`` is the text before the first comma, trimmed and lower-cased,
    which pools spellings of one place for the model.
    """
    names = terms.select("skill_id", "skill_name")
    skills = (bridge.where(F.col("job_id").isNotNull()).join(names, "skill_id")
                    .groupBy("job_id").agg(F.collect_list("skill_name").alias("skills")))
    return (jobs.join(skills, "job_id", "left")
                .select("job_id", "title", "location", "salary_max",
                        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
                        F.coalesce("title", F.lit("")).alias("__title"),
                        F.coalesce("location", F.lit("(none)")).alias("__location"),
                        F.array(F.coalesce(F.lower(F.trim(F.split("location", ",", 2).getItem(0))),
                                           F.lit("(none)"))).alias("__place")))


def _salary_pipeline(seed: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="__title", outputCol="__words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="__words", outputCol="__title_vec", numFeatures=1 << 10),
        HashingTF(inputCol="__place", outputCol="__loc_vec", numFeatures=1 << 10),
        CountVectorizer(inputCol="skills", outputCol="__skill_vec", binary=True),
        VectorAssembler(inputCols=["__title_vec", "__loc_vec", "__skill_vec"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="salary_max", lossType="absolute",
                     maxIter=25, maxDepth=4, stepSize=0.2, seed=seed),
    ])


def salary_model(jobs: DataFrame, bridge: DataFrame, terms: DataFrame, *, seed: int = 7
                 ) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Train on annual salaries, evaluate on held-out postings, fill missing ones.

    Training rows: salary_max within [15000, 250000] and a job_id not ending
    in 0; held out: the same range with a job_id ending in 0. The baseline
    predicts the training mean of the posting's location (overall mean for
    locations unseen in training). Returns the fitted model, a one-row
    metrics DataFrame (model_mae, baseline_mae, ratio, n_train, n_holdout)
    and predictions (job_id, predicted_salary) for postings without a salary.
    """
    feats = posting_features(jobs, bridge, terms)
    in_range = F.col("salary_max").between(TRAIN_MIN, TRAIN_MAX)
    held = F.col("job_id").endswith("0")
    train = feats.where(in_range & ~held)
    holdout = feats.where(in_range & held)
    n_train = train.count()
    model = _salary_pipeline(seed).fit(train.repartition(max(1, math.ceil(n_train / TASK_ROWS)), "job_id"))

    loc_means = train.groupBy("__location").agg(F.avg("salary_max").alias("__loc_mean"))
    overall = train.agg(F.avg("salary_max")).first()[0]
    scored = model.transform(holdout).join(loc_means, "__location", "left")
    baseline = F.coalesce(F.col("__loc_mean"), F.lit(overall))
    metrics = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("salary_max"))).alias("model_mae"),
        F.avg(F.abs(baseline - F.col("salary_max"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_holdout"))
    metrics = (metrics.withColumn("ratio", F.col("model_mae") / F.col("baseline_mae"))
                      .withColumn("n_train", F.lit(n_train)))
    missing = feats.where(F.col("salary_max").isNull())
    predictions = (model.transform(missing)
                        .select("job_id", F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_salary")))
    return model, metrics, predictions


def skill_clusters(jobs: DataFrame, bridge: DataFrame, terms: DataFrame, *, k: int = 8,
                   seed: int = 11, label_skills: int = 3) -> DataFrame:
    """(job_id, family_id, family_label) from k-means on binary skill vectors.

    A family's label joins its most frequent skills; postings with no skill
    form the family labelled ``no listed skills``.
    """
    feats = posting_features(jobs, bridge, terms)
    with_skills = feats.where(F.size("skills") > 0)
    vec = CountVectorizer(inputCol="skills", outputCol="features", binary=True).fit(with_skills)
    vectors = vec.transform(with_skills)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="family_id").fit(vectors)
    assigned = model.transform(vectors).select("job_id", "skills", "family_id")
    counts = (assigned.select("family_id", F.explode("skills").alias("skill"))
                      .groupBy("family_id", "skill").agg(F.count(F.lit(1)).alias("__n")))
    w = Window.partitionBy("family_id").orderBy(F.col("__n").desc(), F.col("skill"))
    labels = (counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= label_skills)
                    .groupBy("family_id")
                    .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("__r", "skill"))),
                                                  lambda s: s.getField("skill")), " / ").alias("family_label")))
    clustered = assigned.join(labels, "family_id").select("job_id", "family_id", "family_label")
    none = (feats.where(F.size("skills") == 0)
                 .select("job_id", F.lit(-1).alias("family_id"), F.lit("no listed skills").alias("family_label")))
    return clustered.unionByName(none)
