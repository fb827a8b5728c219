"""WARC archives of web pages in which a repeated payload is stored once.

The headers of all pages are grouped by payload digest: of equal payloads, the
page with the largest id keeps the response record, the others become revisit
records that refer to it.  Every record gets fresh headers.  Archives are
gzipped record by record, as WARC readers expect.

Writers never replace an archive: each attempt of a task takes a new name, and
only the archives that the manifest lists belong to the output.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadcdc.llm.common import open_store, written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, n_records long, n_bytes long"
HEADERS = "page_id long, url string, sha1 string, n_bytes long, pack string, at long, length long"
HEADER_COLUMNS = [column.split()[0] for column in HEADERS.split(", ")]
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, offset long, file string")


def set_payloads_aside(pages: DataFrame, folder: str) -> DataFrame:
    """Write every payload, compressed, into pack files under ``folder``; returns a header per page.

    Headers say where the payload lies: ``page_id, url, sha1, n_bytes, pack,
    at, length``.  They are written before they are returned, so every reader
    sees the same ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, out, at = uuid.uuid4().hex, None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            shas, sizes, starts, lengths = [], [], [], []
            for html in batch.column("html").to_pylist():
                payload = html.encode()
                data = zlib.compress(payload, 1)
                out.write(data)
                shas.append(hashlib.sha1(payload).hexdigest())
                sizes.append(len(payload))
                starts.append(at)
                lengths.append(len(data))
                at += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(shas, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array([name] * len(shas), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                HEADER_COLUMNS)
        if out is not None:
            out.close()

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return written(rows.mapInArrow(write, HEADERS), "payload-headers")


def mark_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers with ``original``, the page that keeps the response, and ``is_original``.

    Payloads shorter than ``min_bytes`` are all originals.  Of rows with the
    same id and payload one is the original; a null id counts as the smallest.
    """
    originals = headers.where(F.col("n_bytes") >= min_bytes).groupBy(F.col("sha1").alias("digest")).agg(
        F.max(F.struct("page_id", "pack", "at")).alias("kept"))
    is_original = (F.col("kept.pack") == F.col("pack")) & (F.col("kept.at") == F.col("at"))
    return headers.join(originals, headers.sha1 == originals.digest, "left").select(
        *HEADER_COLUMNS, F.col("kept.page_id").alias("original"), F.coalesce(is_original, F.lit(True)).alias("is_original"))


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def render_record(page_id: int | None, url: str | None, sha1: str, n_bytes: int, payload: bytes | None,
                  refers_to: int | None, date: str) -> bytes:
    """One record, not compressed.  A revisit, without a payload, keeps the response's HTTP headers."""
    is_original = payload is not None
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http + payload if is_original else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if is_original else 'revisit'}",
            f"WARC-Record-ID: {record_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if not is_original:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_uri(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per page (page_id, url, html) into archives under ``folder``; returns the manifest.

    A null payload counts as empty.  An empty table gives an empty manifest.
    Only headers are shuffled by digest: payloads wait in pack files, and each
    writer takes those of its responses from the packs it works through.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = open_store(folder)
    packs = f"payloads-{uuid.uuid4().hex}"
    store.create_dir(f"{path}/{packs}", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records, size = None, 0, 0
        pack, open_pack = None, None
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        target, base = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = target.open_output_stream(f"{base}/{name}", compression=None)
                payload = None
                if row["is_original"]:
                    if row["pack"] != open_pack:
                        if pack is not None:
                            pack.close()
                        pack, open_pack = target.open_input_file(f"{base}/{packs}/{row['pack']}"), row["pack"]
                    payload = zlib.decompress(pack.read_at(row["length"], row["at"]))
                record = render_record(row["page_id"], row["url"], row["sha1"], row["n_bytes"], payload, row["original"], stamp)
                gz = zlib.compressobj(6, wbits=31)
                data = gz.compress(record) + gz.flush()
                out.write(data)
                records += 1
                size += len(data)
        if pack is not None:
            pack.close()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([records]), pa.array([size])], ["file", "n_records", "n_bytes"])

    headers = set_payloads_aside(pages, f"{folder}/{packs}")
    n_packs = headers.select("pack").distinct().count()
    by_pack = mark_revisits(headers, min_bytes).repartition(max(1, n_packs), "pack").sortWithinPartitions("pack", "at")
    by_pack.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    store.delete_dir(f"{path}/{packs}")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records_of(stream, size: int = 1 << 20) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of a gzipped archive, read in pieces."""
    data, at = b"", 0
    while True:
        gz, parts = zlib.decompressobj(wbits=31), []
        used = 0
        while not gz.eof:
            data = data or stream.read(size)
            if not data:
                if parts or used:
                    raise ValueError("the archive ends inside a record")
                return
            parts.append(gz.decompress(data))
            used += len(data) - len(gz.unused_data)
            data = gz.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield at, headers, rest[:int(headers["Content-Length"])]
        at += used


def _page(uri: str | None) -> int | None:
    number = (uri or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in the archives, with what its headers say of the full payload.

    The payload of a response must match its digest, or the read fails.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("offset", pa.int64()), ("file", pa.string())])
        store, path = open_store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for at, head, block in records_of(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if head["WARC-Type"] == "response" and digest.encode() != base64.b32encode(
                                hashlib.sha1(payload).digest()):
                            raise ValueError(f"{name}: the payload at {at} doesn't match its digest")
                        rows.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"),
                                     int(re.search(rb"Content-Length: (\d+)", http)[1]), digest, head["WARC-Type"],
                                     _page(head.get("WARC-Refers-To")), at, name))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
                                schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
                        schema=schema)

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)
