"""Parquet tables in three layers (raw, staging, analytics) under one root.

A table is a folder of versions; a version is a folder of append batches.
``replace`` writes a new version and marks it committed only after every
file is written, so readers keep seeing the previous version if the job
fails (replace-on-success). ``append`` adds a batch to the current version.
Readers pick the greatest committed version.

This gives the two write patterns the pipeline needs on plain Parquet,
which has no MERGE, keys or atomic overwrite-while-reading. It is safe for
one writer per table at a time.

The raw posting table can be given a read-only *seed*: an existing Parquet
dataset read together with the table's own rows, so an existing store can
be extended without copying it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.schemas import RAW_POSTINGS
from jobmart.sinks import fs

LAYERS = ("raw", "staging", "analytics")
COMMIT_MARKER = "_COMMITTED"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, *, raw_seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_seed = raw_seed

    # -- file system helpers (Hadoop FileSystem, works on any cluster store)
    def _exists(self, path: str) -> bool:
        return fs.exists(self.spark, path)

    def _mkdirs(self, path: str) -> None:
        fs.mkdirs(self.spark, path)

    def _touch(self, path: str) -> None:
        fs.touch(self.spark, path)

    def _children(self, path: str) -> list[str]:
        return fs.children(self.spark, path)

    # -- layout
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_version(self, layer: str, name: str) -> str | None:
        table = self.table_dir(layer, name)
        versions = [v for v in self._children(table) if v.startswith("v")]
        for v in reversed(versions):
            if self._exists(f"{table}/{v}/{COMMIT_MARKER}"):
                return f"{table}/{v}"
        return None

    def committed_versions(self, layer: str, name: str) -> list[str]:
        """Names of all versions that were written to the end."""
        table = self.table_dir(layer, name)
        return [v for v in self._children(table) if self._exists(f"{table}/{v}/{COMMIT_MARKER}")]

    def partitions(self, layer: str, name: str) -> list[str]:
        """Names of the partition folders of a table that is stored in partitions."""
        return [name for name in self._children(self.table_dir(layer, name)) if "=" in name]

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    # -- reads
    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        version = self.current_version(layer, name)
        seed = self.raw_seed if (layer, name) == ("raw", "raw_postings") else None
        if version is None and seed is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        parts = []
        if seed is not None:
            parts.append(self.spark.read.parquet(seed))
        if version is not None:
            parts.append(self.read_own(layer, name, schema))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def seed(self, layer: str, name: str) -> DataFrame | None:
        """The read-only rows of a table that lie outside the warehouse, if any."""
        raw = (layer, name) == ("raw", "raw_postings")
        return self.spark.read.parquet(self.raw_seed) if raw and self.raw_seed is not None else None

    def read_own(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a table's current version, without its seed."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current_version(layer, name))

    def batches(self, layer: str, name: str) -> dict[str, DataFrame]:
        """Each batch of the current version by its name; the seed, if any, is one."""
        version = self.current_version(layer, name)
        out = {b: self.spark.read.parquet(f"{version}/{b}") for b in self._children(version)
               if b.startswith("b-") and self._exists(f"{version}/{b}/_SUCCESS")}
        if (seed := self.seed(layer, name)) is not None:
            out["seed"] = seed
        return out

    def read_raw(self) -> DataFrame:
        return self.read("raw", "raw_postings", RAW_POSTINGS)

    # -- writes
    def _new_batch(self, version_dir: str) -> str:
        return f"{version_dir}/b-{uuid.uuid4().hex[:12]}"

    def next_version(self) -> str:
        """A version name greater than all before it."""
        return f"v{time.time_ns():020d}"

    def replace(self, layer: str, name: str, df: DataFrame, *, version: str | None = None) -> DataFrame:
        """Write ``df`` as the table's new version; committed only on success."""
        version = f"{self.table_dir(layer, name)}/{version or self.next_version()}"
        batch = self._new_batch(version)
        df.write.mode("errorifexists").parquet(batch)
        self._commit(version)
        return self.spark.read.option("recursiveFileLookup", "true").parquet(version)

    def _commit(self, version: str) -> None:
        self._touch(f"{version}/{COMMIT_MARKER}")

    @contextmanager
    def together(self) -> Iterator[Warehouse]:
        """A view of the warehouse whose new versions are all committed at the end, or none if a step fails.

        Committing takes a moment for each table; one that stops in between leaves some committed.
        """
        view, written = Warehouse(self.spark, self.root, raw_seed=self.raw_seed), []
        view._commit = written.append
        yield view
        for version in written:
            self._commit(version)

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to the table as a new batch; returns the batch read back."""
        version = self.current_version(layer, name)
        if version is None:
            return self.replace(layer, name, df)
        batch = self._new_batch(version)
        df.write.mode("errorifexists").parquet(batch)
        return self.spark.read.parquet(batch)

    def truncate_reload(self, layer: str, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Replace the rows, keeping the declared column names and types.

        Columns are matched by position and cast to the declared types.
        """
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{layer}.{name} declares {len(schema.fields)} columns, got {len(df.columns)}")
        typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                            for c, f in zip(df.columns, schema.fields)])
        return self.replace(layer, name, typed)

    # -- setup
    def bootstrap(self, tables: Sequence[tuple[str, str, T.StructType]] = (("raw", "raw_postings", RAW_POSTINGS),)) -> DataFrame:
        """Create the layers and the given empty tables where absent.

        Existing layers and tables are left untouched. Returns one row per
        object with whether it was created by this call.
        """
        report = []
        for layer in LAYERS:
            path = f"{self.root}/{layer}"
            existed = self._exists(path)
            if not existed:
                self._mkdirs(path)
            report.append((f"{layer}", "layer", not existed, path))
        for layer, name, schema in tables:
            existed = self.exists(layer, name) or (
                (layer, name) == ("raw", "raw_postings") and self.raw_seed is not None)
            if not existed:
                self.replace(layer, name, self.spark.createDataFrame([], schema))
            report.append((f"{layer}.{name}", "table", not existed, self.table_dir(layer, name)))
        return self.spark.createDataFrame(
            report, "object string, kind string, created boolean, location string")
