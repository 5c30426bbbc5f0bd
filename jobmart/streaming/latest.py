"""Marts kept current while the raw posting store is read as a stream.

A newer version of a posting must replace the older one's contribution. The
current version of every posting lies in a stored table, which gets one
folder per micro-batch with the versions that won in it. A batch picks its
best version per posting, compares it with the stored one, and counts the
difference: plus one for what the new version adds, minus one for what the
old one had counted. Everything runs in built-in Spark functions inside
``foreachBatch``; no payload is held in streaming state. A replayed batch
overwrites its own folder and its own version of the counts.

"Better" is the staging rule: latest ``ingested_at`` wins, a NULL landing
time counts as latest, and remaining ties go to the smaller payload text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.dedup import latest_per_key
from jobmart.plans.staging import job_skills, keyed_rows, payload_rows, typed_fields
from jobmart.schemas import RAW_POSTINGS
from jobmart.sinks import fs
from jobmart.streaming.common import FILES_PER_BATCH, file_stream, merge_counts, read_latest, run_to_end

VERSIONS = "job_id string, ingested_at timestamp_ntz, job_data string, old_data string"


def _earlier_versions(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Versions that won in the batches before ``batch_id``."""
    batches = [f"{folder}/{b}" for b in fs.children(spark, folder)
               if b.startswith("b=") and int(b[2:]) < batch_id and fs.exists(spark, f"{folder}/{b}/_SUCCESS")]
    if not batches:
        return spark.createDataFrame([], VERSIONS)
    return spark.read.schema(VERSIONS).parquet(*batches)


def _new_versions(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Stores and returns the postings whose version changes in this batch, with the payload it replaces."""
    spark = batch.sparkSession
    columns = ["job_id", "ingested_at", "job_data"]
    fresh = latest_per_key(keyed_rows(batch).select(*columns), ["job_id"], "ingested_at", "job_data")
    same = F.col("f.job_id").eqNullSafe(F.col("k.job_id"))
    known = _earlier_versions(spark, folder, batch_id).select(*columns).alias("k")
    known = latest_per_key(known.join(fresh.alias("f"), same, "left_semi"), ["job_id"], "ingested_at", "job_data")
    new, old = F.col("f.ingested_at"), F.col("k.ingested_at")
    better = (F.col("k.job_data").isNull() | (new.isNull() & old.isNotNull()) | (new > old)
              | (new.eqNullSafe(old) & (F.col("f.job_data") < F.col("k.job_data"))))
    won = (fresh.alias("f").join(known.alias("k"), same, "left").where(better)
                .select("f.*", F.col("k.job_data").alias("old_data")))
    path = f"{folder}/b={batch_id:012d}"
    won.write.mode("overwrite").parquet(path)
    return spark.read.schema(VERSIONS).parquet(path)


def _keep_counts(spark: SparkSession, raw_path: str, work_dir: str, name: str, columns: list[str], schema: str,
                 count: Callable[[DataFrame], DataFrame], files_per_batch: int) -> DataFrame:
    """Runs the stream to its end and returns the counts over all current versions.

    ``count`` turns typed postings into rows of ``columns``, the key first; its counts for replaced
    versions are taken off those for new ones.
    """
    table, versions = f"{work_dir}/{name}", f"{work_dir}/versions"
    key, *values = columns

    def sink(batch: DataFrame, batch_id: int) -> None:
        won = _new_versions(batch, batch_id, versions)
        typed = lambda column: payload_rows(won.where(F.col(column).isNotNull()).select(
            F.lit(None).cast("long").alias("job_id"), F.lit(None).cast("string").alias("source"), F.col(column).alias("job_data"),
            "ingested_at")).select(*typed_fields())
        gone = count(typed("old_data")).select(key, *((-F.col(v)).alias(v) for v in values))
        merge_counts(count(typed("job_data")).unionByName(gone), batch_id, table, [key], values, schema)

    stream = file_stream(spark, RAW_POSTINGS, raw_path, files_per_batch)
    run_to_end(stream.writeStream.foreachBatch(sink), f"{work_dir}/checkpoint")
    return read_latest(spark, table, schema)


def stream_jobs_per_day(spark: SparkSession, raw_path: str, work_dir: str, *,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Postings per posting date over the latest version of each posting.

    Returns the current table after processing all available input; the
    query restarts from ``work_dir``'s checkpoint without double counting.
    """
    count = lambda jobs: jobs.groupBy("posted_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("job_id").alias("job_count"))
    current = _keep_counts(spark, raw_path, work_dir, "jobs_per_day", ["posted_date", "n_rows", "job_count"],
                           "posted_date date, n_rows long, job_count long", count, files_per_batch)
    return current.where(F.col("n_rows") > 0).select("posted_date", "job_count")


def stream_skill_demand(spark: SparkSession, raw_path: str, terms: DataFrame, work_dir: str, *,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Postings per skill over the latest version of each posting.

    The dictionary is a fixed input of any size, matched as in the batch job.
    A posting whose newer version drops a skill takes its count away.
    """
    def count(jobs: DataFrame) -> DataFrame:
        bridge = job_skills(jobs.where(F.col("job_id").isNotNull()), terms)
        return (bridge.join(terms.select("skill_id", "skill_name"), "skill_id")
                      .groupBy("skill_name").agg(F.countDistinct("job_id").alias("job_count")))

    current = _keep_counts(spark, raw_path, work_dir, "skill_demand", ["skill_name", "job_count"],
                           "skill_name string, job_count long", count, files_per_batch)
    return current.where(F.col("job_count") > 0)
