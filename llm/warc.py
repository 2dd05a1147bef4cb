"""Web archives (WARC): writing pages as records and reading the records back.

Every record is a gzip member of its own, so an archive can be read from any record on. The
reader goes through a file once: it decompresses piece by piece, takes each record's
length from its header, and checks the digest of what it got. Pages with equal content
are stored once; the others become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from courtcast.sources.storage import run_dir
from llm.tables import join_side, written

ship_by_value(__name__)

ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 20
RECORD_ID = "urn:page:"
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, intact boolean, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, is_revisit: bool, date: str) -> bytes:
    """One compressed record. A revisit holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="/:?#[]@!$&'()*+,;=%~", errors="replace"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if is_revisit:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to or ''}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(wbits=GZIP)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    unpack, parts, data = zlib.decompressobj(GZIP), [], stream.read(CHUNK_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(GZIP), []
        data = data or stream.read(CHUNK_BYTES)
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple:
    """Fields of a record as in ``RECORD``; ``intact`` tells whether lengths and digests agree."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    field = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    length = int(field["content-length"])
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(line.split(b":", 1)[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")))
    name = lambda key: field[key].strip("<>").removeprefix(RECORD_ID) or None if key in field else None
    stated, revisit = field["warc-payload-digest"].removeprefix("sha1:"), field["warc-type"] == "revisit"
    intact = len(block) == length and rest[length:] == b"\r\n\r\n" and digest(block) == field["warc-block-digest"].removeprefix("sha1:")
    intact = intact and (revisit or len(payload) == size and digest(payload) == stated)
    return name("warc-record-id"), size, stated, field["warc-type"], name("warc-refers-to"), intact, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as compressed archives below ``folder``; returns their paths.

    Of pages with equal content of at least ``least_bytes``, the one with the smallest page_id is stored and
    the others refer to it. Null html is empty content. Rows that repeat the stored page's id
    are stored as well. Each try of a task writes new files, and only those of the tries that
    succeeded are returned.
    """
    page = pages.select(F.col("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("sha", F.sha1("payload"))
    same = page.where(F.length("payload") >= least_bytes).groupBy("sha").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
    same = join_side(written(same.where("n > 1").drop("n"), "warc-same"), 64)
    page = page.join(same, "sha", "left")
    again = F.coalesce(F.col("first") != F.col("page_id"), F.col("page_id").isNull() & F.col("first").isNotNull())
    page = page.select(F.col("page_id").cast("string"), "url", "payload", F.col("first").cast("string").alias("first"), again.alias("again"))

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, paths, size = None, [], 0
        try:
            for b in batches:
                for row in b.itertuples(index=False):
                    if out is None or size >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{base}/{name}", compression=None)
                        paths.append(f"{folder.rstrip('/')}/{name}")
                    size += out.write(record(row.page_id, row.url, row.payload, row.first, row.again, date))
        finally:
            if out is not None:
                out.close()
        yield pd.DataFrame({"path": paths}, dtype=object)

    return written(page.mapInPandas(save, "path string"), "warc-archives")


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives in ``paths`` (path), in the columns of ``RECORD``. A revisit has no payload."""

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for b in batches:
            for path in b["path"]:
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for member in members(stream):
                        row = parse(member)
                        rows.append(row if with_payload else (*row[:-1], None))
                        size += len(member) if with_payload else 256
                        if size >= 16 * CHUNK_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    # Paths are tiny, so Spark would merge partitions until one task reads everything; a given number stays.
    return paths.select("path").repartition(max(1, paths.count())).mapInPandas(load, RECORD)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and describe the records read back from them."""
    paths = write_archives(pages, run_dir(pages.sparkSession, "warc"), least_bytes)
    as_id = pages.schema["page_id"].dataType
    checked = F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.lit("damaged record")))
    return read_archives(paths, with_payload=False).select(
        F.col("page_id").cast(as_id).alias("page_id"), "payload_bytes", checked.cast("string").alias("payload_digest"), "record_type", F.col("refers_to").cast(as_id).alias("refers_to")
    )
