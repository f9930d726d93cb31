"""Web archives (WARC): writing pages, and reading chosen records back by an index.

Every record is a gzip member of its own, so it can be read alone.  The writer leaves an index of
file, offset, length, URL and payload digest; a reader picks rows of that index and fetches just
those byte ranges, in file order, with near ones joined into one read.

A payload that another record already holds becomes a ``revisit`` record, which names that record
and keeps the HTTP headers but not the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored
from lodgeflow.session import intermediate_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_COLUMNS = "page_id long, file string, offset long, length long, url string, payload_digest string"
# A file is closed once it is this large.  Reads closer than GAP_BYTES are one read, up to READ_BYTES.
FILE_BYTES = 256 << 20
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

PAGE_URN = re.compile(rb"<urn:page:(-?\d+)>")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL, and the path within it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe="!#$%&'()*+,/:;=?@[]~")}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(member: bytes) -> dict:
    """The fields of a record; ``payload`` is None for a revisit."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = rest[:int(headers[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers[b"WARC-Type"] == b"revisit"
    digest = headers[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"payload of {headers[b'WARC-Record-ID'].decode()} does not match its digest")
    return {"page_id": int(PAGE_URN.match(headers[b"WARC-Record-ID"])[1]),
            "url": headers[b"WARC-Target-URI"].decode() if b"WARC-Target-URI" in headers else None,
            "record_type": headers[b"WARC-Type"].decode(), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "refers_to": int(PAGE_URN.match(headers[b"WARC-Refers-To"])[1]) if revisit else None,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   date: datetime.datetime | None = None) -> DataFrame:
    """Write one record per page below ``folder`` and return the stored index (``INDEX_COLUMNS``).

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest id
    is a response and the others revisit it.  A null payload is empty; a null URL is left out.  Ids
    are integers and must not repeat.  A task that is run again writes new files; the index names
    only those of the run that counted, so the others are never read.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{folder.rstrip('/')}/archives-{uuid.uuid4().hex}"
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    # short payloads get no digest, so that they find no partner
    digest = F.when(F.octet_length("payload") >= least_revisit_bytes, F.unhex(F.sha1("payload")))
    digests = rows.select("page_id", digest.alias("same")).filter("same is not null")
    repeated = digests.groupBy("same").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1")
    # stored, so that its size is known: while that is small, the payloads are joined where they lie
    repeated = stored(repeated.select("same", "kept_id"), "repeated-payloads")
    named = rows.withColumn("same", digest).join(repeated, "same", "left").select("page_id", "url", "payload", "kept_id")

    def run(batches):
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        stream, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, kept_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None:
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{root}/{name}", compression=None)
                payload = payload.encode("utf-8", "replace")
                digest = base32_sha1(payload)
                record = make_record(page_id, url, payload, digest, None if kept_id == page_id else kept_id, stamp)
                stream.write(record)
                index.append((page_id, f"{folder}/{name}", at, len(record), url, digest))
                at += len(record)
                if at >= file_bytes:
                    stream.close()
                    stream = None
            yield pa.RecordBatch.from_pylist([dict(zip(INDEX_NAMES, x, strict=True)) for x in index], schema=INDEX_ARROW)
        if stream is not None:
            stream.close()

    named.mapInArrow(run, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")


INDEX_NAMES = [c.split()[0] for c in INDEX_COLUMNS.split(", ")]
INDEX_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string())
                         for c in INDEX_COLUMNS.split(", ")])


def joined_ranges(offsets: list[int], lengths: list[int], gap: int = GAP_BYTES, most: int = READ_BYTES):
    """Slices [first, last) of sorted byte ranges that are near enough for one read."""
    first = 0
    for k in range(1, len(offsets) + 1):
        if (k == len(offsets) or offsets[k] - (offsets[k - 1] + lengths[k - 1]) > gap
                or offsets[k] + lengths[k] - offsets[first] > most):
            yield first, k
            first = k


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that these index rows name, digests checked: ``page_id``, ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and, if asked for, ``payload``.

    Sizes and digests are of the full payload for revisits too.  Files are dealt out in
    stretches, so that a large file is read by several tasks.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    fields = fields if with_payload else fields[:-1]
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long" + ", payload binary" * with_payload)

    def run(batches):
        system, opened, file = None, None, None
        for batch in batches:
            names, offsets, lengths = (batch.column(c).to_pylist() for c in range(3))
            at = 0
            while at < len(names):
                to = at
                while to < len(names) and names[to] == names[at]:
                    to += 1
                if opened != names[at]:
                    system, path = open_folder(names[at])
                    opened, file = names[at], system.open_input_file(path)
                for a, b in joined_ranges(offsets[at:to], lengths[at:to]):
                    base = offsets[at + a]
                    data = file.read_at(offsets[at + b - 1] + lengths[at + b - 1] - base, base)
                    records = [parse_record(data[offsets[k] - base:offsets[k] - base + lengths[k]])
                               for k in range(at + a, at + b)]
                    yield pa.RecordBatch.from_pylist(records, schema=pa.schema(fields))
                at = to

    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    dealt = selected.repartition("file", stretch).sortWithinPartitions("file", "offset").select("file", "offset", "length")
    return dealt.mapInArrow(run, schema)


def archive_folder(spark) -> str:
    return intermediate_folder(spark, "warc")
