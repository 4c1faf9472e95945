"""Web archives (WARC 1.1): writing pages, and reading archives in sequence.

Every record is a gzip member of its own.  The reader takes an archive from
front to back in small pieces, inflates one member at a time, cuts it by its
content length and checks its digests, so its memory holds one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from contextlib import ExitStack
from datetime import datetime, timezone
from typing import BinaryIO, Iterator, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrials.session import fresh_folder, stored
from fieldtrials.sources.shared_files import open_input, open_output

READ_BYTES = 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        return self.block.partition(b"\r\n\r\n")[2]


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of page ``refers_to``,
    which keeps the payload's length and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or "about:blank"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order.

    Raises ValueError for a cut-off file, a length that does not fit and a
    digest that does not match."""
    raw = source.read(READ_BYTES)
    while raw:
        member, data = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not raw:
                raise ValueError("the archive ends within a record")
            data += member.decompress(raw)
            raw = member.unused_data if member.eof else source.read(READ_BYTES)
        raw = raw or source.read(READ_BYTES)
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        version, *lines = head.decode("utf-8").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} does not fit its content length")
        record = Record(headers, rest[:length])
        parts = {"warc-block-digest": record.block}
        if headers["warc-type"] == "response":
            parts["warc-payload-digest"] = record.payload
        for name, part in parts.items():
            if name in headers and headers[name] != f"sha1:{digest(part)}":
                raise ValueError(f"{name} of record {headers.get('warc-record-id')} does not match")
        yield record


def write_archives(pages: DataFrame, folder: str | None = None, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives; returns their ``file`` names.

    Of pages with equal payloads (the html in UTF-8; null counts as empty) of at
    least ``least_revisit_bytes``, the one with the smallest id is a response
    and the others revisit it.  Rows that repeat that id are responses too, and
    so are pages without an id if no other has the payload.
    """
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.sha1("html").alias("key")
    repeated = (pages.where(F.octet_length("html") >= least_revisit_bytes).groupBy(key)
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = pages.withColumn("key", key).join(repeated, "key", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with ExitStack() as files:
            out = None
            for batch in batches:
                out = out or files.enter_context(open_output(name))
                for page_id, url, html, first in batch.itertuples(index=False):
                    out.write(record_bytes(None if page_id is None else int(page_id), url, html.encode("utf-8", "replace"),
                                           None if first is None else int(first), date))
        if out:
            yield pd.DataFrame({"file": [name]})

    return stored(rows.mapInPandas(write, "file string"), "archive-names")


def read_archives(files: DataFrame) -> DataFrame:
    """Per record of the archives: page, length and digest of the full payload,
    record type, and for revisits the page that has the payload."""

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def row(record: Record) -> tuple:
        headers = record.headers
        length = re.search(rb"(?im)^content-length: *(\d+)", record.block.partition(b"\r\n\r\n")[0])
        return (page(headers["warc-record-id"]), int(length[1]), headers["warc-payload-digest"].removeprefix("sha1:"),
                headers["warc-type"], page(headers.get("warc-refers-to")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                with open_input(name) as source:
                    rows = [row(record) for record in read_records(source)]
                out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                                   dtype=object)
                yield out.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    return files.repartition(max(1, files.count()), "file").mapInPandas(read, RECORDS)
