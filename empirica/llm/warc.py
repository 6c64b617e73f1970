"""WARC archives: writing, normalising to one gzip member per record, and reading by offset."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from empirica.llm.common import python_stage, read, store
from empirica.session import checkpoint_root

PART = 1 << 20  # bytes read and inflated at once
INDEX = "archive string, offset long, size long, record_id string, record_type string, uri string"
RECORDS = ("record_id string, record_type string, uri string, refers_to string, payload binary, "
           "payload_bytes long, payload_sha1 string")


def open_stream(path: str, mode: str) -> BinaryIO:
    """Open a file of the shared store, whichever file system holds it."""
    from pyarrow import fs

    system, place = fs.FileSystem.from_uri(path)
    if mode == "seek":
        return system.open_input_file(place)
    if mode == "read":
        return system.open_input_stream(place, compression=None)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def record(page_id: object, uri: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone, with the length of what it leaves out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if uri:
        head.append("WARC-Target-URI: " + "".join(uri.split()))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """Content of a gzip file, in parts of bounded size, whatever number of members it has."""
    inflater = zlib.decompressobj(31)
    while data := stream.read(PART):
        while data:
            yield inflater.decompress(data, PART)
            data = inflater.unconsumed_tail or inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
    if part := inflater.flush():
        yield part


def split_records(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Cut an inflated WARC stream into its records, by their stated lengths."""
    held = bytearray()

    def more() -> bool:
        part = next(parts, None)
        held.extend(part or b"")
        return part is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record header")
                return
        size = end + 4 + int(fields(bytes(held[:end]))["content-length"]) + 4
        while len(held) < size:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield bytes(held[:size])
        del held[:size]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as one monolithic gzip archive per partition; returns their paths.

    ``pages`` has ``page_id``, ``url``, ``html`` (null: empty payload) and
    ``refers_to`` (null: a response).  Every attempt of a task writes a file of
    its own name, and only files of finished tasks are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, packer = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(6, wbits=31)
        for batch in batches:
            out = out or open_stream(path, "write")
            for name, url, html, other in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                payload = (html or "").encode("utf-8", "surrogatepass")
                out.write(packer.compress(record(name, url, payload, None if pd.isna(other) else int(other))))
        if out:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"archive": [path]})

    ids = [F.col(x).cast("string").alias(x) for x in ("page_id", "refers_to")]
    return store(python_stage(pages.select(ids[0], "url", "html", ids[1]), write, "archive string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own, and index them.

    A file that was compressed as a whole can only be read from its start.  Each
    is inflated once, as a stream; its records go to a new file in ``folder``,
    and their offsets to ``<file>.index`` beside it, one JSON object per line.
    The returned rows are the same index.  An archive without records gives no rows.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (x for batch in batches for x in batch["archive"]):
            path, offset, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
            with open_stream(archive, "read") as source, open_stream(path, "write") as out, \
                    open_stream(path + ".index", "write") as index:
                for one in split_records(inflated(source)):
                    packer = zlib.compressobj(6, wbits=31)
                    member = packer.compress(one) + packer.flush()
                    out.write(member)
                    head = fields(one[:one.find(b"\r\n\r\n")])
                    rows.append({"archive": path, "offset": offset, "size": len(member),
                                 "record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
                                 "uri": head.get("warc-target-uri")})
                    index.write(json.dumps(rows[-1]).encode() + b"\n")
                    offset += len(member)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows)
                        rows = []
            if rows:
                yield pd.DataFrame(rows)

    columns = [x.split()[0] for x in INDEX.split(", ")]
    tasks = max(1, archives.count())  # one row per archive, dealt out one by one
    spread = archives.repartitionByRange(tasks, "archive")
    return store(python_stage(spread, rewrite, INDEX).select(*columns))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the indexed records, each by its offset alone.

    The digest and length of a response are those of the payload that was read,
    those of a revisit are the stated ones.  A digest that does not fit its
    payload raises an error.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                rows = []
                with open_stream(archive, "seek") as source:
                    for offset, size in zip(members["offset"], members["size"], strict=True):
                        source.seek(offset)
                        one = zlib.decompress(source.read(size), 31)
                        start = one.find(b"\r\n\r\n") + 4
                        head, body = fields(one[:start - 4]), one.find(b"\r\n\r\n", start) + 4
                        payload, revisit = one[body:-4], head["warc-type"] == "revisit"
                        stated = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                        if not revisit and hashlib.sha1(payload).hexdigest() != stated:
                            raise ValueError(f"{head['warc-record-id']} in {archive} is damaged")
                        length = int(fields(one[start:body - 4])["content-length"]) if revisit else len(payload)
                        other = head.get("warc-refers-to")
                        rows.append((head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"),
                                     other and other.strip("<>"), None if revisit or not with_payload else payload,
                                     length, stated))
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORDS.split(", ")])

    return python_stage(index, fetch, RECORDS)


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of ``min_bytes`` or more, the largest ``page_id``.

    It is null for that page itself, for smaller payloads and for pages without
    an id.  The choice is made on digests, so no payload is shuffled for it, and
    only digests that occur twice are joined back.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.withColumn("_digest", F.when(F.octet_length(payload) >= min_bytes, F.sha1(payload)))
    latest = store(pages.where("_digest is not null").groupBy("_digest")
                   .agg(F.max("page_id").alias("_latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(latest, "_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("_latest"), F.col("_latest"))).drop("_digest", "_latest")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report what they hold for each page."""
    folder = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    pages = mark_revisits(read(spark, source_dir, "pages", "page_id", "url", "html"))
    index = normalise_archives(write_archives(pages, f"{folder}/whole"), f"{folder}/records")
    page = [F.substring_index(x, ":", -1).try_cast("long") for x in ("record_id", "refers_to")]
    return read_records(index, with_payload=False).select(
        page[0].alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type",
        page[1].alias("refers_to"))
