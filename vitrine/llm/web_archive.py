"""Web archives (WARC) written from pages, and read as a table of chunks.

A payload travels as rows of record and chunk number, so neither the writer
nor the reader holds more than a chunk of it.  Both carry a running digest:
the reader gives it with the last chunk of a record.  Of records with equal
payloads the first is a response, and the others are revisits that refer to it.

Null payloads are empty.  Repeated ids give records of their own with one name.
An empty table writes no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut
from vitrine.llm.storage import publish, resolve, scratch

CHUNK = 1 << 20
#: Compressed bytes after which the next record starts another file.
FILE_BYTES = 1 << 28
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = ("record_id string, chunk long, data binary, record_type string, target string, refers_to string, "
          "payload_bytes long, payload_digest string")


def chunked(payloads: DataFrame, payload: str, size: int = CHUNK) -> DataFrame:
    """Replaces the binary column ``payload`` by ``chunk`` and ``data``, at most ``size`` bytes a row."""
    parts = F.sequence(F.lit(0), F.greatest(F.octet_length(payload) - 1, F.lit(0)).cast("int"), F.lit(size))
    return (payloads.withColumn("_from", F.explode(parts))
            .withColumn("chunk", (F.col("_from") / size).cast("long"))
            .withColumn("data", F.substring(payload, F.col("_from") + 1, F.lit(size))).drop("_from", payload))


def assign_types(payloads: DataFrame, least: int = 0) -> DataFrame:
    """Adds payload_bytes, digest, and refers_to: the smallest record_id with an
    equal payload of at least ``least`` bytes, null for that record itself.
    Records that share an id are told apart by their payloads, and one without
    an id refers to none."""
    sized = payloads.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    firsts = sized.where(F.col("payload_bytes") >= least).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    named = sized.select("record_id", "digest").join(firsts.where("n > 1"), "digest").where("record_id > first")
    named = named.select("record_id", "digest", F.col("first").alias("refers_to")).distinct()
    return sized.join(named, ["record_id", "digest"], "left")


def _name(record_id: int | None) -> str:
    return f"<urn:record:{record_id}>"


def _head(row: dict) -> bytes:
    """Header lines of a record; a revisit states the length that its payload would have."""
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(row['record_id'])}",
             "WARC-Date: 1970-01-01T00:00:00Z", "WARC-Target-URI: " + " ".join((row["url"] or "").split()),
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Payload-Length: {row['payload_bytes']}",
             f"Content-Length: {len(HTTP) + (0 if revisit else row['payload_bytes'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: {_name(row['refers_to'])}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Writes chunk rows, in order within each partition, as one compressed
    member per record, and returns the names of the files."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 64) for row in batch.slice(start, 64).to_pylist())
        records = _by_record(rows)
        record, part, task = next(records, None), 0, TaskContext.get().partitionId()
        while record:
            name = f"part-{task:05d}-{part:05d}.warc.gz"
            with publish(f"{folder}/{name}") as out:
                while record and out.tell() < FILE_BYTES:
                    head, data = record
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(_head(head) + HTTP))
                    for chunk in data:
                        out.write(member.compress(chunk))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    record = next(records, None)
            part += 1
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return cut(chunks.mapInArrow(run, "file string"))


def _by_record(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Each record's first row with an iterator over the data of its chunks."""
    number = 0

    def numbered() -> Iterator[tuple[int, dict]]:
        nonlocal number
        for row in rows:
            number += row["chunk"] == 0
            yield number, row

    for _, group in groupby(numbered(), key=lambda x: x[0]):
        first = next(group)[1]
        own = first["refers_to"] is None
        yield first, (row["data"] for row in _chain(first, group) if own)


def _chain(first: dict, rest: Iterator[tuple[int, dict]]) -> Iterator[dict]:
    yield first
    yield from (row for _, row in rest)


def _records(file: gzip.GzipFile, size: int) -> Iterator[dict]:
    """Chunk rows of an archive, read in steps of at most ``size`` bytes."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        left = int(fields["content-length"])
        while left and (line := file.readline()):  # the head of the HTTP message
            left -= len(line)
            if not line.strip():
                break
        row = {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"], "target": fields["warc-target-uri"],
               "refers_to": fields.get("warc-refers-to"), "payload_bytes": None, "payload_digest": None}
        digest, number, total = hashlib.sha1(), 0, left
        while left > size:
            data = file.read(size)
            if not data:
                raise EOFError(f"{fields['warc-record-id']} ends early")
            digest.update(data)
            yield row | {"chunk": number, "data": data}
            left, number = left - len(data), number + 1
        data = file.read(left)
        digest.update(data)
        found = base64.b32encode(digest.digest()).decode()
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        if row["record_type"] == "revisit":
            found, total = stated, int(fields["warc-payload-length"])
        elif found != stated:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        yield row | {"chunk": number, "data": data, "payload_bytes": total, "payload_digest": found}


def read_archives(files: DataFrame, folder: str, size: int = CHUNK) -> DataFrame:
    """The table of chunks: payload_bytes and payload_digest stand in the last
    chunk of a record, and are those of the full payload for revisits too."""
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    kinds = {"chunk": pa.int64(), "payload_bytes": pa.int64(), "data": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            system, path = resolve(f"{folder}/{name}")
            with system.open_input_stream(path) as raw, gzip.GzipFile(fileobj=raw) as file:
                rows, held = [], 0
                for row in _records(file, size):
                    rows.append(row)
                    held += len(row["data"])
                    if held >= size or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(run, CHUNKS)


def archive_pages(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes a record per page (page_id, url, html) and returns the files."""
    payloads = pages.select(F.col("page_id").alias("record_id"), "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    return write_archives(chunked(assign_types(payloads, least), "payload"), folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages in the shared checkpoint folder, and lists the records read back."""
    folder = scratch(spark, "web-archive")
    chunks = read_archives(archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder), folder)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return chunks.where("payload_digest is not null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
