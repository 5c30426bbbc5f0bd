"""Pieces shared by the streaming jobs.

Results are kept as *batch-versioned* tables: micro-batch ``n`` writes the
table's version ``n`` (overwriting it if the batch is replayed after a
failure), computed from the latest version before ``n``. Together with the
query's checkpoint this makes every sink exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jobmart.sinks import fs

VERSION_PREFIX = "v="
# A batch has a fixed cost and reads stored results, so it should hold many files.
FILES_PER_BATCH = 1000


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    versions = [v for v in fs.children(spark, table_dir) if v.startswith(VERSION_PREFIX)
                and fs.exists(spark, f"{table_dir}/{v}/_SUCCESS")]
    if before is not None:
        versions = [v for v in versions if int(v[len(VERSION_PREFIX):]) < before]
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    path = latest_version(spark, table_dir, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_counts(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str],
                 values: Sequence[str], schema: str) -> None:
    """Add a batch's count deltas to the previous version and write version ``batch_id``."""
    spark = batch.sparkSession
    prev = read_latest(spark, table_dir, schema, before=batch_id)
    merged = (prev.unionByName(batch.select(*keys, *values))
                  .groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]))
    merged.write.mode("overwrite").parquet(version_path(table_dir, batch_id))


def file_stream(spark: SparkSession, schema, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder read as a stream, ``files_per_batch`` files per micro-batch.

    A single file is streamed as its folder filtered to that file's name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

