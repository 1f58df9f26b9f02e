"""Web archives (WARC) of pages, with a two-level capture index.

Records are written as WARC files: a page whose payload was stored before is a
revisit that refers to the page with the payload. The index sorts the captures
by their URL keys, host reversed, into compressed blocks. A sparse directory
holds the first key of each block: a search finds the block by binary search in
the directory, the capture by binary search in the block, and then reads only
the capture's range of the archive.

Reading everything back goes through the index too: tasks read each capture's range
and measure the payload as it is stored, so damage shows.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tables import written

#: Payloads below this size are always stored.
MIN_SHARED_BYTES = 100
#: Pages up to this size share archives by number, larger ones by the largest of them.
SMALL_BYTES = 64 << 10
#: What an archive may hold, apart from record heads.
ARCHIVE_BYTES = 256 << 20
BLOCK_CAPTURES = 1_000
CRAWL_DATE = "2026-01-01T00:00:00Z"

_END = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of page_id, url and html below `path`; nulls count as empty."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("size"),
        F.sha2(html, 256).alias("digest"),
    )
    shared = rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Written first, so that Spark knows its size and moves the pages only if the list is too large to send.
    shared = written(shared.where("n > 1").select("digest", "first"), "repeated-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    refers = F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise("")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {CRAWL_DATE}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), refers,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(_END),
    )
    records = rows.select("size", F.concat(head, block).alias("value"))
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    for name, fits, most in (("small", F.col("size") <= SMALL_BYTES, SMALL_BYTES), ("large", F.col("size") > SMALL_BYTES, largest)):
        if name == "small" or largest > SMALL_BYTES:
            # The blank lines that end a record are what the writer puts after each row.
            writer = records.where(fits).select("value").write.option("lineSep", _END)
            writer.option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // most)).text(f"{path}/{name}")


def url_key(url: str) -> str:
    """The URL with its host reversed and without scheme: com,example,www)/path?query."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").split(".")
    except ValueError:
        return url
    return ",".join(reversed(host)) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:] if ": " in line)


def _records(content: bytes) -> Iterator[tuple[int, int, dict[str, str]]]:
    """(offset, length, header fields) of each record of an archive."""
    at, end = 0, _END.encode()
    while at < len(content):
        head_end = content.index(end, at)
        fields = _fields(content[at:head_end])
        length = head_end + 4 + int(fields["Content-Length"]) - at
        yield at, length, fields
        at += length + 4


def read_capture(record: bytes) -> dict:
    """A record's page_id, record_type, refers_to, the digest it states, and its payload with size and digest as read."""
    head, _, block = record.partition(_END.encode())
    fields = _fields(head)
    page, first = (re.sub(r"\D", "", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    payload = block.partition(_END.encode())[2]
    return {
        "page_id": int(page) if page else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(first) if first else None,
        "stated_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": len(payload),
        "payload_digest": sha256(payload).hexdigest(),
        "payload": payload,
    }


def _archives(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    return files.where("length > 0").select("path", "content")


def write_index(spark: SparkSession, archives: str, path: str) -> None:
    """Index all archives: sorted blocks of captures, with first_key as their directory."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [(url_key(f["WARC-Target-URI"]), file, at, n) for at, n, f in _records(content.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["key", "file", "offset", "length"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK_CAPTURES):
                rows = list(zip(*(c.to_pylist() for c in whole.slice(at, BLOCK_CAPTURES).columns), strict=True))
                lines = "\n".join(" ".join(map(str, (key.replace(" ", "%20").replace("\n", ""), offset, length, file))) for key, file, offset, length in rows)
                yield pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([zlib.compress(lines.encode())])], names=["first_key", "block"])

    found = _archives(spark, archives).mapInArrow(captures, "key string, file string, offset long, length long")
    found.orderBy("key", "file", "offset").mapInArrow(blocks, "first_key string, block binary").write.parquet(path)


def _lines(block: bytes) -> list[list[str]]:
    return [line.split(" ", 3) for line in zlib.decompress(block).decode().split("\n")]


def read_all(spark: SparkSession, archives: str, index: str) -> DataFrame:
    """Every indexed capture, read back: page_id, payload_bytes, payload_digest, record_type, refers_to and intact.

    Size and digest are those of the payload as it is stored; a revisit has those of
    the response it refers to. `intact` says whether that is what was archived.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                lines = _lines(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[3] for x in lines]), pa.array([int(x[1]) for x in lines]), pa.array([int(x[2]) for x in lines])],
                    names=["file", "offset", "length"],
                )

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file, ranges in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), itemgetter(0)):
                with _opened(file) as archive:
                    for _, offset, length in ranges:
                        archive.seek(offset)
                        found.append(read_capture(archive.read(length)))
                        del found[-1]["payload"]
            yield pa.RecordBatch.from_pylist(found, schema)

    numbers = {"page_id", "refers_to", "payload_bytes"}
    names = ("page_id", "record_type", "refers_to", "stated_digest", "payload_bytes", "payload_digest")
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names])
    indexed = spark.read.parquet(index).select("block").mapInArrow(places, "file string, offset long, length long")
    # Neighbouring captures are read by one task, in their order in the archive.
    indexed = indexed.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    stored = indexed.mapInArrow(measures, ", ".join(f"{n} {'long' if n in numbers else 'string'}" for n in names))
    captures = written(stored, "captures")
    payloads = captures.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")
    )
    # Rows that repeat a page have one payload, and only pages that others refer to are needed.
    needed = captures.where("refers_to is not null").select("refers_to").distinct()
    payloads = payloads.join(needed, "refers_to", "left_semi").dropDuplicates(["refers_to"])
    return captures.join(payloads.hint("merge"), "refers_to", "left").select(
        "page_id",
        F.coalesce("bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        (F.coalesce("digest", "payload_digest") == F.col("stated_digest")).alias("intact"),
    )


def _opened(file: str) -> pa.NativeFile:
    """An archive opened in a task for reading ranges of it."""
    if file.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + file.removeprefix("file:").lstrip("/"))
    system, path = fs.FileSystem.from_uri(quote(file, safe=":/@"))
    return system.open_input_file(path)


def _read_range(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """A range of a file on any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def look_up(spark: SparkSession, index: str, url: str) -> list[dict]:
    """The captures of one URL, each as `read_capture` gives it.

    The directory, one key per thousand captures, is searched where it lies: only the
    last block that begins before the URL and those that begin with it are opened, and
    of the archives only the captures' ranges are read.
    """
    key, table = url_key(url).replace(" ", "%20"), spark.read.parquet(index)
    before = table.where(F.col("first_key") < key).agg(F.max("first_key")).first()[0]
    places = []
    for row in table.where(F.col("first_key").isin([k for k in (before, key) if k is not None])).select("block").collect():
        lines = _lines(row["block"])
        keys = [x[0] for x in lines]
        places += [(x[3], int(x[1]), int(x[2])) for x in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
    return [read_capture(_read_range(spark, *place)) for place in places]
