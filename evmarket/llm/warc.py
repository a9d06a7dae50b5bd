"""Web archives (WARC 1.1): write pages as records, and read records back whole.

A page whose record would exceed the segment size is written as a first record and continuation
records, which may lie in any file of the archive. Reading groups the segments by their origin's
identifier, puts them in order, checks the total length, and decodes the chunked transfer framing.
Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.session import broadcast_if_small, new_run_dir

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
# Bounds an archive file, which one task reads at once: 4096 records of a segment each hold 64 MB at most.
RECORDS_PER_FILE = 4096
END = b"\r\n\r\n"
READ = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload in chunked framing. Chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = stop + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than its size")
        parts.append(body[stop + 2:at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": len(block)}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def _page_records(page: object, url: str | None, payload: bytes, refers_to: object, date: str,
                  segment_bytes: int) -> Iterator[bytes]:
    # Field values hold no line breaks.
    url = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Target-URI": url, "Page-ID": page,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", **fields, "Refers-To-Page-ID": refers_to,
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, head)
        return
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record({"WARC-Type": "response", **fields}, block)
        return
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield _record({"WARC-Type": "response", **fields, "WARC-Segment-Number": 1}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(block) if n == len(parts) else None,
        }, part)


def write_warc(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
               min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per page to ``path``, a folder of uncompressed archive files.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is a
    response and the others revisit it; rows that repeat that id are responses too. A null html is an
    empty payload, a null url is left out, and a row without an id is always a response. Other columns
    are not read.
    """
    rows = pages.select(F.col(id).alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(broadcast_if_small(shared), "digest", "left").select(
        "page", "url", "payload", F.when(F.octet_length("payload") >= min_bytes, F.nullif("first", "page")).alias("refers"))
    rows = rows.withColumn("refers", F.when(F.col("page").isNotNull(), F.col("refers")))

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                made = [record for row in batch.slice(start, 1000).to_pylist() for record in _page_records(
                    row["page"], row["url"], row["payload"], row["refers"], date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    # The text writer puts the bytes down as they are, with the record end after each.
    rows.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = 0
    while at < len(archive):
        stop = archive.index(END, at)
        lines = archive[at:stop].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at = stop + 4 + int(fields["content-length"])
        yield fields, archive[stop + 4:at]
        at += 4


def _page(fields: dict[str, str], block: bytes) -> tuple:
    """Row of a whole record, its payload checked against the digest."""
    head, _, body = block.partition(END)
    http = {name.lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    row = (fields.get("page-id"), fields.get("warc-target-uri"), fields["warc-type"], fields.get("refers-to-page-id"))
    if fields["warc-type"] == "revisit":
        return *row, digest, int(http[b"content-length"]), None
    payload = unchunked(body) if http.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    found = payload_digest(payload)
    if digest and digest != found:
        raise ValueError(f"record {fields['warc-record-id']}: its payload has another digest")
    return *row, found, len(payload), payload


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


_READ_NAMES = [part.split()[0] for part in READ.split(", ")]
_READ_TYPES = [pa.string()] * 5 + [pa.int64(), pa.binary()]


def _scan(row_of: Callable[[dict[str, str], bytes], tuple | None], names: list[str], types: list[pa.DataType]):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in _records(archive.as_py()):
                    if (row := row_of(*record)) is not None:
                        rows.append(row)
                    if len(rows) == 1000:
                        yield _table(rows, names, types)
                        rows = []
                yield _table(rows, names, types)

    return scan


def _whole(fields: dict[str, str], block: bytes) -> tuple | None:
    return None if "warc-segment-number" in fields or fields["warc-type"] not in ("response", "revisit") else _page(fields, block)


def _segment(fields: dict[str, str], block: bytes) -> tuple | None:
    if "warc-segment-number" not in fields:
        return None
    first = "warc-segment-origin-id" not in fields
    total = fields.get("warc-segment-total-length")
    return (fields["warc-record-id"] if first else fields["warc-segment-origin-id"], int(fields["warc-segment-number"]),
            total and int(total), list(fields.items()) if first else None, block)


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            rows = []
            for origin, parts in zip(*(batch.slice(start, 100).column(i).to_pylist() for i in range(2)), strict=True):
                block = b"".join(part["block"] for part in parts)
                if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
                    raise ValueError(f"record {origin}: its segments are not complete")
                rows.append(_page(dict(parts[0]["fields"]), block))
            yield _table(rows, _READ_NAMES, _READ_TYPES)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit record of the archive files in ``path``, with its whole payload.

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload, which is
    null for revisits. Fails, naming the record, when segments are missing or a payload does not match
    its digest. Only segmented records are shuffled.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    names = ["origin", "number", "total", "fields", "block"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    segments = files.mapInArrow(_scan(_segment, names, types),
                                "origin string, number long, total long, fields map<string,string>, block binary")
    parts = segments.groupBy("origin").agg(F.collect_list(F.struct("number", "total", "block", "fields")).alias("parts"))
    ordered = F.array_sort("parts", lambda a, b: F.sign(a["number"] - b["number"]).cast("int"))
    return files.mapInArrow(_scan(_whole, _READ_NAMES, _READ_TYPES), READ).union(
        parts.select("origin", ordered.alias("parts")).mapInArrow(_reassemble, READ))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back, and describe each page's record."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    path = new_run_dir(spark, "warc")
    write_warc(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_warc(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
