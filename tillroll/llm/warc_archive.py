"""Web archives: writing WARC files, normalising their compression, reading them by index.

Some crawlers compress a whole archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, rewrites
every record as a gzip member of its own, and notes each member's offset, so
that any record can then be read alone.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.files import FolderReader, by_file, new_file
from tillroll.sources.workspace import new_run_dir

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"
_CHUNK = 1 << 20


def mark_revisits(pages: DataFrame, least_bytes: int = 0, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Adds ``digest`` (SHA-1, hex) and ``refers_to`` to the pages' key, url and payload in UTF-8.

    Of pages whose payloads are equal and have ``least_bytes`` or more, those
    with the smallest key are responses and the others refer to it.  A null
    payload is empty; a page with a null key never is the smallest unless all
    are null.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    full = pages.select(F.col(key).alias("page_id"), "url", body.alias("payload")).withColumn("digest", F.sha1("payload"))
    slim = pages.select(F.col(key).alias("first"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    firsts = (
        slim.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Written first, so that Spark knows its size: payloads are only shuffled if it is too large to broadcast.
    run = new_run_dir(pages.sparkSession, "repeated_payloads")
    firsts.select(F.unhex("digest").alias("sha1"), "first").write.parquet(run)
    firsts = pages.sparkSession.read.parquet(run)
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return full.join(firsts, F.unhex("digest") == F.col("sha1"), "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """A WARC 1.1 response record, or a revisit record that holds the HTTP head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_RECORD}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[2:2] = [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<{_RECORD}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages from :func:`mark_revisits` to WARC files, each one gzip stream; returns their names.

    ``date`` goes into the records (now, by default).  The names are also
    stored under ``<folder>/files``; archives of failed tasks are not in them.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, packer = "", None, zlib.compressobj(level=1, wbits=31)
        for batch in batches:
            for row in zip(*(column for column in batch.columns), strict=True):
                if out is None:
                    name, out = new_file(folder, ".warc.gz")
                out.write(packer.compress(_record(*(value.as_py() for value in row), date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    columns = ("page_id", "url", "payload", "digest", "refers_to")
    pages.select(*columns).mapInArrow(write, "file string").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]] | None:
    """The next record's head, as bytes and as fields with lower-case names; None at the end."""
    lines = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            break
    if not lines:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join(lines) + b"\r\n", {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_members(source: io.BufferedIOBase, target: io.BufferedIOBase) -> Iterator[tuple[int, int]]:
    """Rewrite a gzip stream of WARC records with one member per record: (offset, length) of each.

    The source may hold any number of members and is inflated once, front to
    back; a record's content passes through in pieces.
    """
    stream, offset = gzip.GzipFile(fileobj=source), 0
    while head := read_head(stream):
        packer = zlib.compressobj(wbits=31)
        written = target.write(packer.compress(head[0]))
        left = int(head[1]["content-length"])
        while left:
            piece = stream.read(min(left, _CHUNK))
            if not piece:
                raise EOFError("the archive ends within a record")
            left -= len(piece)
            written += target.write(packer.compress(piece))
        written += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield offset, written
        offset += written


def normalise_archives(files: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite the archives named in ``files`` from folder ``source`` to ``target``; returns the index.

    The index has file, offset and length of every record's member, and is
    stored under ``<target>/index``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FolderReader(source)
        for batch in batches:
            for number, old in enumerate(batch.column(0).to_pylist()):
                name, out = new_file(target, f"-{number}.warc.gz")
                spans = list(split_members(reader.open(old), out))
                out.close()
                columns = [pa.array(column, pa.int64()) for column in zip(*spans, strict=True)] or [pa.array([], pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(spans), pa.string()), *columns], names=["file", "offset", "length"])

    spread = by_file(files.select("file", F.lit(0).alias("offset"))).select("file")
    spread.mapInArrow(rewrite, "file string, offset bigint, length bigint").write.parquet(f"{target}/index")
    return files.sparkSession.read.parquet(f"{target}/index")


def read_archives(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The records that ``index`` names (all by default), each read alone.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (base-32 SHA-1) and payload.  A revisit has no payload of its own: size
    and digest are those of the payload it refers to.  A response whose
    payload does not have its stated digest stops the read.
    """
    index = spark.read.parquet(f"{folder}/index") if index is None else index

    def number(urn: str) -> int | None:
        digits = urn.strip("<>").removeprefix(_RECORD)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FolderReader(folder)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = []
                for name, offset, length in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns), strict=True):
                    stream = io.BytesIO(gzip.decompress(reader.piece(name, offset, length)))
                    _, fields = read_head(stream)
                    http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{fields['warc-record-id']} does not have its stated digest")
                    rows.append({
                        "page_id": number(fields["warc-record-id"]),
                        "url": fields["warc-target-uri"],
                        "record_type": fields["warc-type"],
                        "refers_to": number(fields["warc-refers-to"]) if revisit else None,
                        "payload_bytes": int(http.lower().rpartition(b"content-length:")[2]),
                        "payload_digest": digest,
                        "payload": None if revisit else payload,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=layout)

    layout = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    columns = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    return by_file(index.select("file", "offset", "length")).mapInArrow(read, columns)
