"""Deterministic sharded WARC archives of pages, and a reader for them.

Pages are sorted by id inside blocks of ids that hold about equal payload.  A
block's files depend only on the pages, so a task that runs again writes the same bytes under the same
names.  Files appear under temporary names first, and only files named in the
manifest count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm.words import join_small
from tasklake.session import cut_lineage, new_location

#: Payload bytes that a block of page ids aims at, and compressed bytes after which a file is closed.
BLOCK_BYTES = 16 << 20
FILE_BYTES = 8 << 20

#: Archives carry this date, because pages have none and the bytes must not depend on the clock.
RECORD_DATE = "2000-01-01T00:00:00Z"


def _with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first_id``: the smallest page id among equal payloads, NULL where it is the page's own."""
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    copied = cut_lineage(pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    marked = join_small(pages, copied, "digest", "left")
    return marked.withColumn("first_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))


def _with_blocks(marked: DataFrame, pages: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``block`` to ``marked`` pages: names of id ranges, in the order of ids.

    Ranges have equal widths at first.  Those that hold over twice
    ``block_bytes`` are cut again between their own smallest and largest id,
    so a far-off id does not crowd the others into one block.  A single heavy
    id, and pages without an id, are spread by their payload's digest.
    """
    sizes = cut_lineage(pages.where("page_id IS NOT NULL").groupBy("page_id").agg(
        F.sum(F.coalesce(F.octet_length("html"), F.lit(0))).alias("bytes")).withColumn("block", F.lit("id")))
    marked = marked.withColumn("block", F.when(F.col("page_id").isNotNull(), "id").otherwise("none"))
    number = F.floor((F.col("page_id").cast("double") - F.col("low")) / F.col("width"))
    finer = F.when(F.col("low").isNotNull(), F.concat("block", F.format_string("-%010d", number))).otherwise(F.col("block"))
    while True:
        ids = sizes.groupBy("block").agg(F.sum("bytes").alias("bytes"), F.min("page_id").cast("double").alias("low"),
                                         F.max("page_id").cast("double").alias("high"))
        heavy = cut_lineage(ids.where(F.col("bytes") > 2 * block_bytes))
        # At least two parts, each at least one id wide.
        parts = F.ceil(F.col("bytes") / block_bytes)
        ranges = heavy.where("high > low").select(
            "block", "low", F.greatest(F.lit(1.0), (F.col("high") - F.col("low") + 1) / parts).alias("width"))
        if ranges.isEmpty():
            break
        sizes, marked = (join_small(rows, ranges, "block", "left").withColumn("block", finer).drop("low", "width")
                         for rows in (sizes, marked))
        sizes = cut_lineage(sizes)
    single = heavy.select("block", F.lit(True).alias("spread"))
    by_digest = F.col("page_id").isNull() | F.col("spread").isNotNull()
    return join_small(marked, single, "block", "left").withColumn("block", F.when(
        by_digest, F.concat("block", F.lit("-"), F.substring("digest", 1, 2))).otherwise(F.col("block"))).drop("spread")


def _record(page) -> bytes:
    """One compressed WARC record: a response, or a revisit that names the page with the same payload."""
    revisit = not pd.isna(page.first_id)
    payload = bytes(page.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    name = lambda page_id: f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page.page_id),
        "WARC-Date": RECORD_DATE, "WARC-Block-Digest": digest(block), "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if page.url:
        head["WARC-Target-URI"] = quote(page.url, safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        head |= {"WARC-Refers-To": name(page.first_id),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class _Archive:
    """A file under a temporary name that gets its real name when it is complete."""

    def __init__(self, folder: str, name: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name, self.records, self.bytes = name, 0, 0
        self.temporary = f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary)

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)

    def close(self) -> tuple:
        self.out.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.records, self.bytes


def write_archives(pages: DataFrame, folder: str | None = None, block_bytes: int = BLOCK_BYTES,
                   file_bytes: int = FILE_BYTES) -> str:
    """Write every page as a WARC record and return the folder that holds the archives.

    ``pages`` has page_id, url and html; other columns are ignored.  A NULL
    html is an empty payload.  Of equal payloads, the page with the smallest
    id is a response and the others revisit it; rows that repeat an id are
    all written, and so are pages without an id.
    """
    spark = pages.sparkSession
    folder = folder or new_location(spark, "warc")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    ordered = (_with_blocks(_with_first_copies(pages), pages, block_bytes).repartitionByRange("block")
               .sortWithinPartitions("block", "page_id", "digest", "url"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, block, part = None, None, 0
        for batch in batches:
            done = []
            for page in batch.itertuples(index=False):
                if archive and (page.block != block or archive.bytes >= file_bytes):
                    done.append(archive.close())
                    archive, part = None, part + 1
                if page.block != block:
                    block, part = page.block, 0
                archive = archive or _Archive(folder, f"pages-{block}-{part:05d}.warc.gz")
                archive.add(_record(page))
            yield pd.DataFrame(done, columns=["file", "records", "bytes"])
        if archive:
            yield pd.DataFrame([archive.close()], columns=["file", "records", "bytes"])

    typed = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
    typed.mapInPandas(write, "file string, records long, bytes long").write.json(f"{folder}/manifest")
    return folder


def _read_file(path: str, folder: str, with_payload: bool) -> Iterator[tuple]:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
        head = lambda: {k.lower(): v.strip() for k, _, v in (
            line.decode().partition(":") for line in iter(data.readline, b"\r\n"))}
        while data.readline():  # the version line of the next record
            record = head()
            left = int(record["content-length"])
            block = data.read(left)
            data.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.lower().rpartition(b"content-length:")[2].split()[0])
            digest = record["warc-payload-digest"].removeprefix("sha1:")
            number = lambda name: int(x) if (x := record.get(name, "").removeprefix("<urn:page:")[:-1]) else None
            whole = record["warc-type"] == "response"
            if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{path}: the payload of record {record['warc-record-id']} is damaged")
            yield (number("warc-record-id"), size, digest, record["warc-type"], number("warc-refers-to"),
                   payload if whole and with_payload else None)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row for each record in the folder's manifest; payloads are checked against their digests."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["file"]:
                rows, held = [], 0
                for row in _read_file(path, folder, with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= 5000 or held > 16 << 20:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    files = spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")
    spread = files.select("file").repartition(max(1, min(files.count(), 10_000)))
    return spread.mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
