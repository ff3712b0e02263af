"""Write pages to WARC archives and read them back.

A record is one gzip member, so a reader can start at any record. Pages with equal
payloads are stored once: the page with the smallest id is a ``response``, the others are
``revisit`` records that refer to it. An archive ends with an empty gzip member, and holds
about ``ARCHIVE_BYTES``, so that a task never holds more than one archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.binary_files import read_binary_files, write_binary_files
from ledgerline.operators.joins import join_spread

ARCHIVE_BYTES = 16 << 20
READ_BYTES = 64 << 10
DATE = "2024-01-01T00:00:00Z"

GZIP = 16 + zlib.MAX_WBITS
RECORD = "record_id string, record_type string, refers_to string, url string, payload_digest string, " \
         "payload_bytes long, payload binary"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(data) + packer.flush()


END_MEMBER = _member(b"")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: object) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def warc_record(page_id: object, url: str | None, payload: bytes, first_id: object = None) -> bytes:
    """The record of one page; with ``first_id`` a revisit without the payload."""
    revisit = not pd.isna(first_id)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _page_uri(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
        ("WARC-Payload-Length", str(len(payload))),
    ]
    if revisit:
        fields += [("WARC-Refers-To", _page_uri(first_id)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = b"" if revisit else payload
    fields += [("Content-Type", "text/html"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """The records of one archive, from its bytes in order.

    Each gzip member is decompressed piece by piece and must hold exactly one record of
    the announced length whose payload matches its digest; otherwise ``ValueError``.
    """
    unpacker, record = zlib.decompressobj(GZIP), bytearray()
    for chunk in chunks:
        while chunk:
            record += unpacker.decompress(chunk)
            chunk = unpacker.unused_data
            if unpacker.eof:
                if record:
                    yield _parse(record)
                unpacker, record = zlib.decompressobj(GZIP), bytearray()
    if record:
        raise ValueError("the archive ends within a record")


def _parse(record: bytearray) -> dict:
    head, found, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not found or not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} does not have the announced length")
    payload, digest = rest[:length], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest_of(payload) != digest:
        raise ValueError(f"payload of record {fields['WARC-Record-ID']} does not match its digest")
    return {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"],
            "refers_to": fields.get("WARC-Refers-To"), "url": fields["WARC-Target-URI"], "payload_digest": digest,
            "payload_bytes": int(fields["WARC-Payload-Length"]), "payload": payload}


def with_first_page(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add ``first_id`` to pages whose payload an earlier page has; NULL for the others.

    Copies of one payload may be a large part of all pages, so they are spread out for the join.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.withColumns({"_digest": F.sha1(payload), "_bytes": F.length(payload)})
    firsts = (keyed.where(F.col("_bytes") >= min_payload_bytes).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
              .select("_digest", "_first"))
    return (join_spread(keyed, firsts, "_digest", "page_id", "left")
            .withColumn("first_id", F.when(F.col("page_id") != F.col("_first"), F.col("_first"))))


def _archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    archive = bytearray()
    for pages in batches:
        for page_id, url, html, first_id in pages.itertuples(index=False):
            archive += _member(warc_record(page_id, url, (html or "").encode(), first_id))
            if len(archive) >= ARCHIVE_BYTES:
                yield pd.DataFrame({"content": [bytes(archive)]})
                archive.clear()
    if archive:
        yield pd.DataFrame({"content": [bytes(archive)]})


def write_archives(pages: DataFrame, path: str, min_payload_bytes: int = 0) -> None:
    """Store every row of ``pages`` (``page_id``, ``url``, ``html``) in archives under ``path``.

    NULL html is an empty payload. Rows that repeat the smallest id of their payload are
    all responses, and so are pages without an id. No rows make no archive.
    """
    rows = with_first_page(pages.select("page_id", "url", "html"), min_payload_bytes)
    write_binary_files(rows.select("page_id", "url", "html", "first_id").mapInPandas(_archives, "content binary"),
                       path, END_MEMBER)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for content in files["content"]:
            view, rows, held = memoryview(content), [], 0
            for record in read_records(bytes(view[i:i + READ_BYTES]) for i in range(0, len(view), READ_BYTES)):
                rows.append(record)
                held += len(record["payload"])
                if held >= ARCHIVE_BYTES:
                    yield pd.DataFrame(rows)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``: its ids, type, url, verified digest, length and payload.

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also for revisits,
    whose own ``payload`` is empty.
    """
    records = read_binary_files(spark, path).select("content").mapInPandas(_records, RECORD)
    page = lambda uri: F.expr(f"try_cast(substring({uri}, 11, length({uri}) - 11) AS BIGINT)")
    return records.select(page("record_id").alias("page_id"), "url", "record_type",
                          page("refers_to").alias("refers_to"), "payload_digest", "payload_bytes", "payload")
