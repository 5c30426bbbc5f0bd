"""Chunked per-key sequences equal a plain ordered scan, for a hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from jobmart.operators.sequences import numbered_starts, with_previous


def test_previous_rows_and_numbered_starts_match_a_scan(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for key, n in (("hot", 400), ("b", 30), (None, 50)):
        for i in range(n):
            ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 9))
            rows.append((key, ts, f"d{rng.randrange(1000):04d}", rng.choice(["x", "y", None])))
    # exact timestamp ties are broken by the payload text
    rows.append(("hot", rows[0][1], "a-first", "z"))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, data string, v string")

    got = with_previous(df, "k", "ts", "data", ["v"]).select("k", "ts", "data", "v", "has_prev", "prev_v")
    got = {(r.k, r.ts, r.data): (r.has_prev, r.prev_v) for r in got.collect()}

    flagged = with_previous(df, "k", "ts", "data", ["v"]).withColumn(
        "__new", ~F.col("has_prev") | ~F.col("v").eqNullSafe(F.col("prev_v")))
    starts = {(r.k, r.ts, r.data): (r.seq, r.next_ts)
              for r in numbered_starts(flagged, "k", "ts", "data", "__new").collect()}

    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected_prev, expected_starts = {}, {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        seq, key_starts = 0, []
        for i, r in enumerate(items):
            prev = items[i - 1] if i else None
            expected_prev[(key, r[1], r[2])] = (prev is not None, prev[3] if prev else None)
            if prev is None or prev[3] != r[3]:
                seq += 1
                key_starts.append((r, seq))
        for j, (r, s) in enumerate(key_starts):
            nxt = key_starts[j + 1][0][1] if j + 1 < len(key_starts) else None
            expected_starts[(key, r[1], r[2])] = (s, nxt)
    assert got == expected_prev
    assert starts == expected_starts
