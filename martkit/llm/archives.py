"""Web archives packaged as ZIP files, written and range-read by Spark tasks.

A package holds stored members under ``archive/``, in which every WARC record is a gzip member of its own, and
stored indexes of the records' places under ``indexes/``.  The writer makes one of each; the reader takes any number.  A reader needs a package's end, its central
directory and its index to know where each record lies; it then reads only the byte ranges it wants and never
unpacks the ZIP.  Directories of more than 4 GB or 65,535 members use the ZIP64 fields.

Files are reached through the file system that their URI names, so packages can lie in any store
that pyarrow reads.  Each attempt of a task writes files of its own, and readers take only those that the written manifest lists,
so a repeated task leaves no double records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import scratch_path

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = "data.warc.gz", "index.jsonl"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
#: Records with a shorter payload are never replaced by a reference.
MIN_REVISIT_BYTES = 100

RECORD = "id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"


class Member(NamedTuple):
    """Where a stored member's bytes lie in its package."""

    start: int
    size: int


def _open(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit fields that are full by those of the ZIP64 extra field, in their fixed order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def directory(file: pa.NativeFile) -> dict[str, Member]:
    """Members of a package by name, from its central directory."""
    total = file.size()
    tail_at = max(0, total - 65_557)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package, or cut off")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    entries, at, members = file.read(size), 0, {}
    for _ in range(count):
        method, packed, full = struct.unpack_from("<H8xII", entries, at + 10)[0:3]
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", entries, at + 28)
        local = struct.unpack_from("<I", entries, at + 42)[0]
        name = entries[at + 46 : at + 46 + name_size].decode()
        extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, local = _wide(extra, [full, packed, local])
        at += 46 + name_size + extra_size + comment_size
        if method:
            raise ValueError(f"{name} is compressed; records can only be range-read from stored members")
        file.seek(local + 26)
        members[name] = Member(local + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return members


def encode(row: dict) -> bytes:
    """One WARC record as a gzip member."""
    payload = b"" if row["refers_to"] is not None else row["payload"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    head = {
        "WARC-Type": "revisit" if row["refers_to"] is not None else "response",
        "WARC-Record-ID": f"<urn:page:{quote(row['id'] or '')}>",
        "WARC-Target-URI": quote(row["url"] or "", safe=";/?:@&=+$,#[]%!'()*~"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Payload-Length": str(row["bytes"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    if row["refers_to"] is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{quote(row['refers_to'])}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n", 5, mtime=0)


def decode(member: bytes) -> dict:
    """The fields of ``RECORD`` from a record's gzip member; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    named = {k: unquote(fields[h].removeprefix("<urn:page:").removesuffix(">")) if h in fields else None for k, h in (("id", "WARC-Record-ID"), ("refers_to", "WARC-Refers-To"))}
    return named | {
        "id": named["id"] or None,
        "url": unquote(fields["WARC-Target-URI"]),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
        "payload_digest": digest,
    }


def _write_package(uri: str, rows: Iterator[dict], most: int) -> tuple[int, int, bool]:
    """Write rows until the package holds ``most`` bytes; returns records, bytes, and whether rows are left."""
    system, path = fs.FileSystem.from_uri(uri)
    places, at, left = [], 0, False
    with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVES + ARCHIVE, "w", force_zip64=True) as archive:
            for row in rows:
                record = encode(row)
                archive.write(record)
                places.append([at, len(record)])
                at += len(record)
                if at >= most:
                    left = True
                    break
        package.writestr(INDEXES + INDEX, "\n".join(json.dumps({"filename": ARCHIVE, "offset": a, "length": n}) for a, n in places))
    return len(places), at, left


def _places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and length of every record in a package, in the order in which they lie there."""
    members = directory(file)
    archives = {name.removeprefix(ARCHIVES): m for name, m in members.items() if name.startswith(ARCHIVES) and m.size}
    places, named = set(), set()
    for name, index in members.items():
        if name.startswith(INDEXES) and index.size:
            file.seek(index.start)
            for entry in map(json.loads, file.read(index.size).splitlines()):
                named.add(entry["filename"])
                places.add((archives[entry["filename"]].start + int(entry["offset"]), int(entry["length"])))
    if missing := archives.keys() - named:
        raise ValueError(f"no index tells where the records of {', '.join(sorted(missing))} are")
    return sorted(places)


def write_packages(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for each page and return the manifest: (package, records, bytes).

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, that with the smallest id is stored in full; the others
    refer to it.  A null payload is empty.  Pages that share the smallest id are all stored in full.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    large = F.col("bytes") >= MIN_REVISIT_BYTES
    first = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    records = rows.join(first, "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", "bytes", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rest() -> Iterator[dict]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    yield from batch.slice(at, 256).to_pylist()

        source, left = rest(), True
        while left:
            first_row = next(source, None)
            if first_row is None:
                return
            name = f"{folder}/{uuid.uuid4().hex}.wacz"
            records, size, left = _write_package(name, chain([first_row], source), package_bytes)
            yield pa.RecordBatch.from_pylist([{"package": name, "records": records, "bytes": size}])

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    manifest = f"{folder}/manifest"
    records.mapInArrow(run, "package string, records long, bytes long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read_packages(packages: DataFrame, package: str = "package") -> DataFrame:
    """All records of the packages, one row each; fails when a package has an archive that no index describes.

    One pass reads directories and indexes and cuts the records' places into ranges of about ``RANGE_BYTES``; the ranges are
    dealt out evenly, so a large package is read by many tasks.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with _open(uri) as file:
                    places = _places(file)
                ranges, end = [], -1
                for start, length in places:
                    if start != end or end - ranges[-1]["start"] >= RANGE_BYTES:
                        ranges.append({"package": uri, "start": start, "lengths": []})
                    ranges[-1]["lengths"].append(length)
                    end = start + length
                if ranges:
                    yield pa.RecordBatch.from_pylist(ranges)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with _open(part["package"]) as file:
                    file.seek(part["start"])
                    data, at, records = file.read(sum(part["lengths"])), 0, []
                for length in part["lengths"]:
                    records.append(decode(data[at : at + length]))
                    at += length
                for at in range(0, len(records), 256):
                    yield pa.RecordBatch.from_pylist(records[at : at + 256], schema=kind)

    text = ("id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to")
    kind = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in text])
    ranges = packages.select(package).repartition(package).mapInArrow(locate, "package string, start long, lengths array<long>")
    # Ranges are tiny rows for much work: a fixed number of partitions keeps Spark from merging them.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "package", "start").mapInArrow(fetch, RECORD)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the packages back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_packages(write_packages(pages, scratch_path(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url"
    )
