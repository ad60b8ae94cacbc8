"""WARC archives with a two-level capture index.

Pages become WARC 1.1 records, each its own gzip member, in files that the
tasks write to shared storage.  Pages with equal payloads are stored once: the
one with the largest ``page_id`` is the response, the others revisit it.

The index sorts reversed-host URL keys (``com,example,www)/path``) into
compressed blocks of lines.  The sparse directory holds the first key of every
block.  Blocks grow with the number of records so that the directory never
exceeds ``DIRECTORY_ENTRIES``, and it can be broadcast.  A lookup binary-searches
the directory, then the one block, and reads only the record's own bytes.

A retried task writes new files, and the index names only files of tasks that
succeeded.

Defined results: null HTML is an empty payload; a null URL has an empty key;
repeated rows are stored and found as often as they occur, and a page is never
a revisit of a row with its own id.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.session import cut_lineage, read_table, scratch_path

BLOCK_LINES = 2_000
DIRECTORY_ENTRIES = 100_000
#: Stands in WARC-Date, which is mandatory, where no capture time is known.
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = "key string, file string, offset long, length long"
BLOCK_SCHEMA = "first_key string, lines binary"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def capture_key(page_id: Column, url: Column) -> Column:
    """The reversed-host key of a page, with its id behind it to tell captures of one URL apart.

    White space in the URL is percent-encoded, as tabs and line breaks part the lines of the index.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    place = F.concat(reversed_host, F.lit(")"), F.regexp_replace(rest, r"^[^/?#]*", ""))
    for blank in " \t\n\v\f\r":
        place = F.replace(place, F.lit(blank), F.lit(f"%{ord(blank):02X}"))
    return F.concat(place, F.lit(" "), F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def digest(payload: bytes) -> str:
    """The payload's SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = NO_DATE) -> bytes:
    """One WARC record, compressed; a revisit has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    body = http + (payload if refers_to is None else b"")
    head.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` from one compressed record; checks the digest of a payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, told = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or digest(payload) != told):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = {k: fields[k][len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    page_id, refers_to = number["WARC-Record-ID"], number.get("WARC-Refers-To")
    return int(page_id) if page_id != "None" else None, fields["WARC-Target-URI"], kind, size, told, refers_to and int(refers_to), payload


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as WARC files in ``folder``; returns an index entry for each row."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    shared = rows.groupBy("sha1").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    other = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    rows = rows.join(shared, "sha1", "left").select(
        capture_key(F.col("page_id"), F.col("url")).alias("key"), "page_id", "url", "payload", other.alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                keys, *columns = batch.columns
                places = []
                for fields in zip(*columns):
                    data = record(*(x.as_py() for x in fields))
                    out.write(data)
                    places.append((name, offset, len(data)))
                    offset += len(data)
                made = [pa.array(c, k) for c, k in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
                if places:
                    yield pa.RecordBatch.from_arrays([keys, *made], ["key", "file", "offset", "length"])

    return cut_lineage(rows.mapInArrow(write, ENTRY_SCHEMA))


def build_index(entries: DataFrame) -> DataFrame:
    """Sort index entries by key into compressed blocks, one row each."""
    size = max(BLOCK_LINES, entries.count() // (DIRECTORY_ENTRIES // 2))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []

        def block() -> pa.RecordBatch:
            part, lines[:] = lines[:size], lines[size:]
            return pa.RecordBatch.from_arrays([pa.array([part[0].split("\t")[0]]), pa.array([zlib.compress("\n".join(part).encode())])], ["first_key", "lines"])

        for batch in batches:
            lines += ["\t".join(map(str, row)) for row in zip(*batch.to_pydict().values())]
            while len(lines) > size:
                yield block()
        if lines:
            yield block()

    return entries.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(pack, BLOCK_SCHEMA)


def look_up(keys: DataFrame, index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The archived records of ``keys(key)``, read by their byte ranges; every record with a key is returned.

    ``index`` must be stored, as it is read twice.  Keys that a block's neighbour
    also holds are searched in both.
    """
    first_keys = sorted(row["first_key"] for row in index.select("first_key").collect())
    directory = keys.sparkSession.sparkContext.broadcast(first_keys)

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = directory.value
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                blocks = firsts[max(0, bisect_left(firsts, key) - 1) : bisect_right(firsts, key)]
                found += [(key, block) for block in dict.fromkeys(blocks)]
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["key", "first_key"])

    def read(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        system, root = open_folder(folder)
        files: dict[str, object] = {}
        records = []
        for data in blocks["lines"]:
            lines = [line.split("\t") for line in zlib.decompress(data).decode().split("\n")]
            for key in wanted["key"]:
                for at in range(bisect_left(lines, key, key=lambda x: x[0]), bisect_right(lines, key, key=lambda x: x[0])):
                    _, name, offset, length = lines[at]
                    if name not in files:
                        files[name] = system.open_input_file(f"{root}/{name}")
                    fields = parse_record(files[name].read_at(int(length), int(offset)))
                    records.append(fields if with_payload else (*fields[:-1], None))
        for file in files.values():
            file.close()
        out = pd.DataFrame(records, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    wanted = keys.select("key").distinct().mapInArrow(find_blocks, "key string, first_key string")
    return wanted.groupBy("first_key").cogroup(index.groupBy("first_key")).applyInPandas(read, RECORD_SCHEMA)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read each one back through the index and report how it is stored."""
    pages = read_table(spark, data_dir, "pages")
    folder, stored = scratch_path(spark, "warc"), scratch_path(spark, "capture-index")
    build_index(write_archives(pages, folder)).write.parquet(stored)
    keys = pages.select(capture_key(F.col("page_id"), F.col("url")).alias("key"))
    found = look_up(keys, spark.read.parquet(stored), folder, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
