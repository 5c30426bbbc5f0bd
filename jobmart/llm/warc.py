"""Web archives packaged as ZIP files: written from pages, and read by ranges without extraction.

An archive holds two stored (uncompressed) members: ``archive/data.warc.gz``, in
which every record is a gzip member of its own, and ``indexes/index.cdxj`` with the
place of each record. A reader finds the members through the central directory, also
that of a ZIP64 file, and then reads single records from their byte ranges.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.common import saved, text_bytes
from jobmart.session import new_work_dir
from jobmart.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads of at least this many bytes are stored once; smaller ones cost less than a reference.
SHARED_BYTES = 1000


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or URI, also one written as ``file:/path``."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record that leaves out the payload."""
    revisit = page["refers_to"] is not None
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(page["payload"])) + (b"" if revisit else page["payload"])
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page['id'] is None else page['id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if page["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of a record; checks a stored payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    name = lambda key: fields.get(key, "<urn:page:>")[len("<urn:page:"):-1] or None
    return {"id": name("WARC-Record-ID"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To")}


def write_archive(uri: str, pages: Iterator[dict], date: str) -> int:
    """Writes one archive and returns its number of records."""
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    places, at = [], 0
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
            for page in pages:
                data = gzip.compress(record(page, date), 6, mtime=0)
                member.write(data)
                places.append(json.dumps({"offset": at, "length": len(data)}))
                at += len(data)
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as member:
            member.write("\n".join(places).encode())
    return len(places)


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) != length:
        raise ValueError("archive ends too early")
    return data


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(start, length) in the file of every stored member, by the ZIP or ZIP64 central directory."""
    size = file.size()
    tail = read_range(file, max(0, size - 65_557), min(size, 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record64 = read_range(file, struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record64, 32)
    directory, at, members = read_range(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:  # 64-bit values stand in for those that are all ones, in this order
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == 0:
            local = read_range(file, header, 30)
            members[name] = header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
    return members


def read_archive(uri: str) -> Iterator[dict]:
    """All records of an archive, each read from its own range."""
    store, path = open_store(uri)
    with store.open_input_file(path) as file:
        members = stored_members(file)
        start = members[RECORDS][0]
        for line in read_range(file, *members[INDEX]).splitlines():
            place = json.loads(line)
            yield parsed(gzip.decompress(read_range(file, start + place["offset"], place["length"])))


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str | None = None) -> DataFrame:
    """(archive, records): the archives written below ``folder``, one per task.

    Of pages with equal payloads of at least ``SHARED_BYTES``, the one with the largest id holds the
    payload and the others refer to it. A null payload is empty. A page without an id refers to an
    equal one that has an id. A task that runs again writes a new file; only files in the
    returned table count.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_bytes(html_col).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
                 .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    linked = rows.join(first, "digest", "left").select("id", "url", "payload", "digest", F.when(
        ~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for whole in batches for k in range(0, len(whole), 200) for row in whole.slice(k, 200).to_pylist())
        archive = f"{folder}/{uuid.uuid4().hex}.wacz"
        n = write_archive(archive, pages, date)
        yield pa.RecordBatch.from_pydict({"archive": [archive], "records": pa.array([n], pa.int64())})

    return saved(linked.mapInArrow(write, "archive string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of all records; ids are text."""
    columns = pa.schema([("id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("record_type", pa.string()), ("refers_to", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                yield from pa.Table.from_pylist(list(read_archive(archive)), columns).to_batches(10_000)

    return archives.select("archive").mapInArrow(
        read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with what each record holds or refers to."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(archives).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
