"""Web archives: what is written is read back; the directory reader agrees with Python's own."""

from __future__ import annotations

import hashlib
import os
import zipfile

from pyarrow import fs

from jobmart.llm import warc
from jobmart.sources.tables import read_table


def plain(rows):
    largest = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= 1000 and i is not None:
            largest[html] = max(i, largest.get(html, i))
    out = []
    for i, _, html in rows:
        data, first = (html or "").encode(), largest.get(html)
        revisit = first is not None and first != i
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                    first if revisit else None))
    return sorted(map(str, out))


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a.example/", long), (2, None, long), (2, None, long), (3, "http://b.example/a b\r\nX: y", None),
            (4, "", ""), (5, "u", "x" * 999), (6, "u", "x" * 999), (None, "u", long), (None, None, None),
            (7, "u", "y" * 1000), (8, "u", "y" * 1000), (9, "u", "z" * 2_000_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(df, f"file:{tmp_path}/archives")
    found = warc.read_archives(archives).selectExpr(
        "cast(id as long)", "payload_bytes", "payload_digest", "record_type", "cast(refers_to as long)").collect()
    assert sorted(str(tuple(r)) for r in found) == plain(rows)
    assert warc.read_archives(warc.write_archives(df.limit(0), str(tmp_path))).count() == 0


def test_members_are_found_in_other_zip_files(tmp_path):
    path = str(tmp_path / "some.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a/é.txt", b"first" * 9)
        z.writestr("packed", b"0" * 999, zipfile.ZIP_DEFLATED)
        with z.open("wide", "w", force_zip64=True) as member:
            member.write(b"second")
        z.comment = b"a remark at the end"
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = warc.stored_members(file)
        assert {name: warc.read_range(file, *place) for name, place in members.items()} == {
            "a/é.txt": b"first" * 9, "wide": b"second"}


def test_pages_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = [(r["page_id"], r["url"], r["html"]) for r in read_table(spark, folder, "pages").collect()]
    assert sorted(str(tuple(r)) for r in warc.archived_pages(spark, folder).collect()) == plain(pages)
