"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import shared_root

#: Words are runs of characters other than space, tab, line feed, vertical
#: tab, form feed and carriage return; ``bytes.split()`` cuts at the same ones.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def kept_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make()`` returned the first time in this Python process.

    Spark reuses its Python workers, so a tokenizer loaded by one task serves
    the next ones.
    """
    kept = sys.__dict__.setdefault("_jobmart_kept", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_bytes(column: str = "text"):
    """The column's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1.

    Rows are sorted in ranges, so no task sees them all; a row's place is the number of rows
    in earlier ranges and its place within its own. ``df`` is saved first, since the sort reads
    it twice, once to find the ranges.
    """
    at = F.monotonically_increasing_id()  # the range in the upper bits, the place in it in the lower 33
    rows = saved(saved(df).orderBy(*order)).withColumn("__at", at).withColumn("__range", F.shiftright("__at", 33))
    sizes = rows.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"))  # one row for each task
    earlier = F.sum("__rows").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("__range", F.coalesce(earlier, F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1
    return rows.join(F.broadcast(before), "__range").withColumn(name, place).drop("__at", "__range", "__before")
