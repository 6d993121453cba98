"""Web archives in the WARC format, written and read by Spark tasks.

Each task writes one archive of records that are gzip members of their own,
and returns an index row with file, offset, length, URL and payload digest per
record. Readers select rows of the index first; the byte ranges are then read
in file order, near ones in one request.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import attach_groups, read_table, staged
from tessera.session import new_work_path, ship_package

MIN_REVISIT_BYTES = 1000
#: Ranges closer than this are read in one request, up to the largest request.
MAX_GAP, MAX_REQUEST = 64 << 10, 8 << 20
READ_TASK_BYTES = 16 << 20
INDEX = "id long, url string, file string, offset long, length long, payload_digest string, record_type string, refers_to long, payload_bytes long"
RECORD = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, also for local URIs with one slash as Hadoop writes them."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[6:7] != "/" else uri)


def record_bytes(number: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """A WARC record as one gzip member, and its payload's SHA-1 in hex.

    A record that refers to another is a revisit: it has the HTTP header only,
    and names the length of the payload that it leaves out.
    """
    digest = hashlib.sha1(payload).digest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "X-Page-ID": "" if number is None else number,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["X-Refers-To-Page-ID"] = refers_to
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush(), digest.hex()


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one gzip member; the digest is that of the bytes read, if there are any."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    named = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "id": int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["X-Refers-To-Page-ID"]) if revisit else None,
        "payload_digest": named if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _write_archive(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for number, url, html, refers_to in zip(*(column for column in batch.columns)):
                    payload = (html.as_py() or "").encode()
                    data, digest = record_bytes(number.as_py(), url.as_py(), payload, refers_to.as_py())
                    if out is None:
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    out.write(data)
                    index.append({
                        "id": number.as_py(), "url": url.as_py(), "file": name, "offset": offset, "length": len(data),
                        "payload_digest": digest, "record_type": "response" if refers_to.as_py() is None else "revisit",
                        "refers_to": refers_to.as_py(), "payload_bytes": len(payload),
                    })
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(index, _arrow_schema(INDEX))
        finally:
            if out is not None:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archive every page and return the index, a staged table.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one
    with the largest id has the payload and the others refer to it. Null html
    is an empty payload, a null URL an empty one; a page without an id always
    has its own payload. Ids are integers. The index names only the files of
    tasks that succeeded, so a repeated task leaves an unused file at worst.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = staged(
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("id", F.sha1(payload).alias("digest")), "page-digests"
    )
    groups = staged(
        large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1"),
        "page-copies",
    )
    revisits = staged(
        attach_groups(large, groups, "digest", "copies").where("id <> refers_to").select("id", "digest", "refers_to").distinct(),
        "page-revisits",
    )
    with_roles = pages.withColumn("digest", F.sha1(payload)).join(revisits, ["id", "digest"], "left")
    return staged(with_roles.select("id", "url", "html", "refers_to").mapInArrow(_write_archive(folder), INDEX), "archive-index")


def _read_ranges(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def requests():
            """Runs of neighbouring records: file and their (offset, length) pairs."""
            name, run = None, []
            for batch in batches:
                for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                    near = run and file == name and offset - sum(run[-1]) <= MAX_GAP
                    if run and not (near and offset + length - run[0][0] <= MAX_REQUEST):
                        yield name, run
                        run = []
                    name = file
                    run.append((offset, length))
            if run:
                yield name, run

        opened, source = None, None
        for name, run in requests():
            if name != opened:
                if source is not None:
                    source.close()
                opened, source = name, store.open_input_file(f"{path}/{name}")
            first = run[0][0]
            data = source.read_at(sum(run[-1]) - first, first)
            records = [parse_record(data[offset - first:offset - first + length]) for offset, length in run]
            yield pa.RecordBatch.from_pylist(records, _arrow_schema(RECORD))
        if source is not None:
            source.close()

    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the selected index rows, with payloads; revisits have none of their own."""
    ship_package(index.sparkSession)
    total = index.agg(F.sum("length")).first()[0] or 0
    ranges = index.select("file", "offset", "length").repartitionByRange(max(1, math.ceil(total / READ_TASK_BYTES)), "file", "offset")
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(_read_ranges(folder), RECORD)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record holds."""
    folder = new_work_path(spark, "archives")
    index = write_archives(read_table(spark, tables, "pages"), folder)
    return read_records(index, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
