"""Readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The tables of captured search traffic, the posting store and further postings sent in by agencies."""

    spark: SparkSession
    base_dir: str

    @property
    def raw_postings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "raw_postings")

    @property
    def agency_feed(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "agency_feed")

    @property
    def skill_terms(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "skill_terms")

    @property
    def search_discovery(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "search_discovery")

    @property
    def result_pages(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "result_pages")

    @property
    def raw_postings_path(self) -> str:
        return table_path(self.base_dir, "raw_postings")

    @property
    def result_pages_path(self) -> str:
        return table_path(self.base_dir, "result_pages")
