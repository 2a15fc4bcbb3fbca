"""Web pages as WARC archives with an index, and reads of selected records by byte range.

Writing yields the index first: file, offset, length, URL and payload digest of
every record.  Reading starts from any selection of index rows, sorts them by
file and offset, and fetches neighbours with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import small_batches
from barwise.session import materialize

INDEX_SCHEMA = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"
)
#: Header of a stored page's response, with the length of its body.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
#: A task starts a new archive once its current one has this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are fetched together, up to this much at a time.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Archive bytes that a task reads, about.
TASK_BYTES = 1 << 25


def store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI or local path."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri)


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One compressed WARC record; with ``first``, a revisit of that page's payload.

    For a web address the block is an HTTP response with the payload as its body, as
    archive readers expect; a revisit has its header only.  Other pages are stored bare.
    """
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": name(page), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url)
    fields["WARC-Payload-Digest"] = f"sha256:{digest}"
    http = b""
    if url is not None and url.lower().startswith(("http://", "https://")):
        fields["Content-Type"] = "application/http; msgtype=response"
        http = HTTP_HEAD % len(payload)
    if first is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": name(first),
            "WARC-Payload-Length": str(len(payload)),
        }
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 1, mtime=0)


def parse(data: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA`` from one compressed record; a revisit has no payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda field: int(x) if (x := fields.get(field, "").removeprefix("<urn:page:").rstrip(">")) else None
    payload = rest[: int(fields["Content-Length"])]
    if fields.get("Content-Type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        int(fields["WARC-Payload-Length"]) if revisit else len(payload), None if revisit else payload,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Writes one record for each page to WARC files under ``folder``; returns the index, already stored.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is stored and the others refer to it.  A null page is
    an empty payload; pages are written whole, however long.  Rows that repeat an id and payload are written alike; a
    row without an id is stored whole.  Control characters in URLs are
    percent-encoded.  A task that is run again writes files of new names, and
    the index lists those of the run that counted.
    """
    page = F.col(id_col).cast("long")
    body = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    digest = F.sha2(body, 256)
    firsts = materialize(
        pages.where(F.octet_length(body) >= min_revisit_bytes)
        .groupBy(digest.alias("seen"))
        .agg(F.min(page).alias("first"), F.count(page).alias("n"))
        .where("n > 1")
        .select("seen", "first"),
        "web-archives",
    )
    rows = (
        pages.select(page.alias("page"), F.col(url_col).alias("url"), body.alias("body"), digest.alias("digest"))
        .join(firsts, F.col("digest") == F.col("seen"), "left")
        .select("page", "url", "body", "digest", F.when(F.col("page") > F.col("first"), F.col("first")).alias("first"))
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(folder)
        files.create_dir(root, recursive=True)
        sink, name, offset = None, "", 0
        try:
            for batch in small_batches(batches):
                index = []
                for page_id, url, payload, sha, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if sink is None or offset >= ARCHIVE_BYTES:
                        if sink is not None:
                            sink.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        sink = files.open_output_stream(f"{root}/{name}", compression=None)
                    data = record(page_id, url, payload, sha, first, date)
                    sink.write(data)
                    kind = "response" if first is None else "revisit"
                    index.append((f"{folder}/{name}", offset, len(data), url, sha, page_id, kind))
                    offset += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX_ARROW.names, row)) for row in index], INDEX_ARROW)
        finally:
            if sink is not None:
                sink.close()

    return materialize(rows.mapInArrow(run, INDEX_SCHEMA), "web-archives")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, with columns of ``RECORD_SCHEMA``.

    A revisit comes with its digest and length but without the payload, which
    is that of the page in ``refers_to``.  Index rows without a file are
    skipped; a row given twice yields its record twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in small_batches(batches, 4096):
            spans = list(zip(*(c.to_pylist() for c in batch.columns)))
            at = 0
            while at < len(spans):
                file, start, length = spans[at]
                end, stop = start + length, at + 1
                while stop < len(spans) and spans[stop][0] == file and spans[stop][1] <= end + GAP_BYTES:
                    if spans[stop][1] + spans[stop][2] - start > READ_BYTES:
                        break
                    end = max(end, spans[stop][1] + spans[stop][2])
                    stop += 1
                if file != name:
                    files, path = store(file)
                    name, source = file, files.open_input_file(path)
                data = source.read_at(end - start, start)
                found = [parse(data[a - start : a - start + n]) for _, a, n in spans[at:stop]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), RECORD_ARROW.types)], schema=RECORD_ARROW
                )
                at = stop

    spans = index.select("file", "offset", "length").where("file is not null")
    tasks = 1 + (spans.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return (
        spans.repartitionByRange(tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(run, RECORD_SCHEMA)
    )


INDEX_ARROW = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
     ("digest", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string())]
)
RECORD_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
