"""WARC archives written and read by parallel tasks.

The reader splits archives into byte ranges. A task looks for gzip magic in
its range, accepts a place as a record only if it decodes to a WARC header,
and owns the records that start inside the range, wherever they end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import encoded, join_keys, pinned

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ = 1 << 15  # bytes given to the decoder at once
SPLIT_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member holding a response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + encoded(head) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes another file; only files of finished tasks are listed.
        store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    size += out.write(warc_record(row["id"], row["url"], encoded(row["body"]), row["first"], row["revisit"]))
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "size": [size]})

    return run


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page below ``folder`` (a URI that all tasks reach)
    and return the archives (``path``, ``size``).

    Of equal payloads of at least ``revisit_bytes`` bytes the smallest id is a
    response and the others revisit it; smaller payloads are all responses.
    Null payloads are empty, null URLs too; pages without an id are responses
    unless a page with an id has their payload. Other columns are ignored.
    """
    body = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("body"),
        F.sha1(body).alias("digest"), F.octet_length(body).alias("bytes"),
    )
    shared = (
        rows.where(F.col("bytes") >= revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1 and first is not null").select("digest", "first")
    )
    rows = join_keys(rows, pinned(shared), "digest", "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("id")) & F.col("first").isNotNull(), F.lit(False))
    return pinned(rows.select("id", "url", "body", "first", revisit.alias("revisit")).mapInArrow(_write(folder), "path string, size long"))


def _member(read: Callable[[int, int], bytes], at: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``at`` and its length, if it is a WARC record."""
    decoder = zlib.decompressobj(31)
    parts, used, begun = [], 0, b""
    while not decoder.eof:
        data = read(at + used, READ)
        try:
            parts.append(decoder.decompress(data))
        except zlib.error:
            return None
        begun += parts[-1][: len(VERSION) - len(begun)]
        if not data or not VERSION.startswith(begun):
            return None
        used += len(data) - len(decoder.unused_data)
    return b"".join(parts), used


def parse_record(data: bytes) -> dict:
    """Type, ids, digest, size and payload of a decoded record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(text) if (text := fields.get(name, "<>")[1:-1].removeprefix(RECORD_ID)) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Records that start in ``[start, end)`` of an archive."""
    file.seek(start)
    data = file.read(end - start + len(MAGIC) - 1)

    def read(at: int, size: int) -> bytes:
        inside = data[at - start : at - start + size]
        if inside:
            return inside
        file.seek(at)
        return file.read(size)

    at = data.find(MAGIC)
    while 0 <= at < end - start:
        member = _member(read, start + at)
        if member:
            yield parse_record(member[0])
        at = data.find(MAGIC, at + (member[1] if member else 1))


RECORDS = (
    "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """The records of ``archives`` (``path``, ``size``), read in ranges of ``split_bytes``.

    ``payloads=False`` checks payloads but leaves them out. A payload that does
    not match its digest raises an error.
    """
    ranges = archives.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))))
    schema = pa.schema([
        ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for row in records_in(file, part["start"], min(part["size"], part["start"] + split_bytes)):
                        held += len(row["payload"] or b"")
                        rows.append(row if payloads else row | {"payload": None})
                        if len(rows) == 5000 or payloads and held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORDS)
