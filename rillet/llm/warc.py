"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own. The reader cuts files into byte
ranges; the task of a range looks for gzip magic, decodes the header behind it
to tell a record from chance bytes, and owns the records that start inside its
range, reading on past the end to finish the last one. So one large archive is
read by many tasks, and no index is needed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import cut, shared_dir
from rillet.llm.files import attempt_name, dealt_out, open_storage

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
#: Bytes per task when reading, and payload bytes gathered before they are handed on.
SPLIT_BYTES = 16 << 20
READ_BYTES = 32 << 10
#: Payloads below this are stored again rather than referred to.
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
RECORD_COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_member(record_id: str, uri: str | None, payload: bytes | None, digest: str, size: int, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + (payload or b"")
    clean = lambda value: value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if uri is None else clean(uri),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields and payload of an unpacked record; a revisit's size comes from the HTTP header it keeps."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    uri = fields.get("WARC-Target-URI")
    stated = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n")[1:])
    return {
        "record_id": bare("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "target_uri": None if uri is None else uri.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "refers_to": bare("WARC-Refers-To"),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(stated[b"content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _unpack(source, at: int, size: int) -> tuple[bytes, int] | None:
    """The record whose member starts at ``at`` and where the member ends, or None if there is none."""
    unpacker, parts, seen = zlib.decompressobj(31), [], b""
    while not unpacker.eof:
        packed = source.read_at(min(READ_BYTES, size - at), at) if at < size else b""
        if not packed:
            return None
        try:
            parts.append(unpacker.decompress(packed))
        except zlib.error:
            return None
        seen = (seen + parts[-1])[:5]
        if not b"WARC/".startswith(seen):
            return None
        at += len(packed)
    return b"".join(parts), at - len(unpacker.unused_data)


def records_in_range(source, start: int, end: int) -> Iterator[dict]:
    """The records whose members start in bytes ``start`` to ``end`` of a random-access file."""
    size = source.size()
    window_at, window = start, source.read_at(min(end + len(GZIP_MAGIC) - 1, size) - start, start)
    at = start
    while at < end and (found := window.find(GZIP_MAGIC, at - window_at)) >= 0:
        at = window_at + found
        if at >= end:
            return
        record = _unpack(source, at, size)
        if record is None:
            at += 1
        else:
            yield parse_record(record[0])
            at = record[1]


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``(record_id, target_uri, payload, payload_digest, refers_to)`` to new archives in ``folder``.

    Rows with ``refers_to`` become revisits and need ``payload_bytes`` but no payload. Returns the archives' ``path, size``.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        name, out, size = attempt_name(".warc.gz"), None, 0
        for batch in batches:
            out = out or storage.open_output_stream(f"{base}/{name}", compression=None)
            for row in zip(*(batch.column(c) for c in ("record_id", "target_uri", "payload", "payload_digest", "payload_bytes", "refers_to")), strict=True):
                size += out.write(record_member(*(value.as_py() for value in row)))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    storage, base = open_storage(folder)
    storage.create_dir(base, recursive=True)
    return cut(records.mapInArrow(written, "path string, size long"))


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the listed archives ``(path, size)``, read by byte ranges of ``split_bytes``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string())) for n, k in (c.split() for c in RECORD_COLUMNS.split(", "))])
        for batch in batches:
            for split in batch.to_pylist():
                storage, name = open_storage(split["path"])
                with storage.open_input_file(name) as source:
                    rows, held = [], 0
                    for record in records_in_range(source, split["start"], split["end"]):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    starts = archives.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    splits = cut(starts.select("path", "start", F.least(F.col("start") + split_bytes, "size").alias("end")))
    return dealt_out(splits, "path", "start").mapInArrow(read, RECORD_COLUMNS)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html)`` as archive records, of equal payloads only the newest with its content.

    A payload of at least ``REVISIT_BYTES`` is stored with the largest page_id that
    has it; the others refer to that page. A null html is an empty payload. Pages
    without an id hold their content. Only hashes and ids are grouped; the html is
    moved once, by page.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload")).select(
        "*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    large = cut(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "payload_digest"))
    newest = large.groupBy("payload_digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("pages")).where("pages > 1")
    revisits = large.join(newest, "payload_digest").where("page_id < newest").select(
        "page_id", "payload_digest", F.concat(F.lit("urn:page:"), "newest").alias("refers_to")
    ).distinct()
    return rows.join(revisits, ["page_id", "payload_digest"], "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.col("url").alias("target_uri"), F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        "payload_digest", "payload_bytes", "refers_to",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from archives written to the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(mark_revisits(pages), folder)).select(
        F.substring_index("record_id", ":", -1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.substring_index("refers_to", ":", -1).try_cast("long").alias("refers_to"),
    )
