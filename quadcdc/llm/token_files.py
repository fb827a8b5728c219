"""Binary token files: the ids of whole documents in document order, each document compressed by itself.

One zstandard dictionary, trained on id arrays of sampled documents, serves all
files, so that short documents compress well although each can be read alone.
A file holds, in this order:

* a header: ``MAGIC`` and the SHA-256 of the dictionary,
* one zstandard frame per document (ids as little-endian unsigned 32-bit integers),
* the index: per document its id, whether it has one, the frame's offset and the number of ids,
* a footer: the index's offset, the number of documents and ``MAGIC``.

Writers never replace a file: each attempt of a task takes a new name, and only
the files that the manifest lists belong to the output.  So a task may be lost
and run again at any time.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import open_store
from quadcdc.llm.words import in_slices, word_encoder

MAGIC = b"TOKIDS01"
HEADER = "<8s32s"
FOOTER = "<QQ8s"
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("offset", "<u8"), ("n_tokens", "<u4")])

#: Documents, at most, and bytes of ids of each that the compression dictionary is trained on, and its size.
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536

MANIFEST = "shard int, file string, n_documents long, n_tokens long, n_bytes long"


def train_dictionary(documents: DataFrame, tokenizer_path: str) -> bytes:
    """A compression dictionary from a bounded sample; it changes the files' size, never their ids.

    The sample holds the documents with the smallest hashes of their ids, from
    anywhere in the table, and of a long document a part that its content picks.
    Too few documents to train on give an empty dictionary.
    """
    place = F.xxhash64("doc_id")
    last = documents.select(place.alias("place")).orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    sample = documents.where((place <= F.lit(last)) & (F.col("text") != "")).select("text").limit(SAMPLE_DOCUMENTS)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for b in batches:
            for texts in in_slices(b.column(0).to_pylist()):
                coded = [_part(c) for c in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(coded, pa.binary())], ["ids"])

    arrays = sorted(bytes(r.ids) for r in sample.mapInArrow(ids, "ids binary").collect())
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, arrays, k=512, d=8).as_bytes()
    except zstd.ZstdError:
        return b""


def _part(ids: bytes) -> bytes:
    """At most ``SAMPLE_BYTES`` of a document's ids, from a place that depends on all of them."""
    spare = max(0, len(ids) - SAMPLE_BYTES) // 4
    start = zlib.crc32(ids) % (spare + 1) * 4
    return ids[start:start + SAMPLE_BYTES]


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstd.ZstdCompressionDict(data)} if data else {}


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into token files under ``folder``; returns the manifest.

    ``end_id`` is appended to every document.  A null text counts as empty;
    null ids come first; documents with equal ids are all kept, ordered by
    their texts' hashes.  An empty table gives no file and an empty manifest.
    """
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer_path)
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    header = struct.pack(HEADER, MAGIC, hashlib.sha256(dictionary).digest())
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(tokenizer_path)
        compress = zstd.ZstdCompressor(level=3, write_content_size=True, **_dictionary(dictionary)).compress
        out, index, at, tokens = None, [], len(header), 0
        name = f"tokens-{uuid.uuid4().hex}"
        target, base = open_store(folder)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            if texts and out is None:
                out = target.open_output_stream(f"{base}/{name}")
                out.write(header)
            done = 0
            for part in in_slices(texts):
                for coded in encoder.encode(part):
                    frame = compress(coded + end)
                    out.write(frame)
                    doc_id = ids[done]
                    index.append((doc_id or 0, doc_id is not None, at, len(coded) // 4 + 1))
                    at += len(frame)
                    tokens += len(coded) // 4 + 1
                    done += 1
        if out is None:
            return
        out.write(np.array(index, INDEX).tobytes())
        out.write(struct.pack(FOOTER, at, len(index), MAGIC))
        out.close()
        size = at + len(index) * INDEX.itemsize + struct.calcsize(FOOTER)
        yield pa.RecordBatch.from_pylist([{
            "shard": TaskContext.get().partitionId(), "file": name, "n_documents": len(index), "n_tokens": tokens,
            "n_bytes": size}], schema=pa.schema([("shard", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()),
                                                 ("n_tokens", pa.int64()), ("n_bytes", pa.int64())]))

    in_order = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .withColumn("text_hash", F.xxhash64("text"))
                .repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
                .drop("text_hash"))
    in_order.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenFile:
    """Random access to the documents of one token file: one small read each."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        store, path = open_store(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        magic, digest = struct.unpack(HEADER, self.file.read_at(struct.calcsize(HEADER), 0))
        size = self.file.size()
        self.index_at, n, last = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if (magic, last) != (MAGIC, MAGIC):
            raise ValueError(f"{name} is not a whole token file")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.index = np.frombuffer(self.file.read_at(n * INDEX.itemsize, self.index_at), INDEX)
        self.ends = np.append(self.index["offset"][1:], self.index_at)
        self.decompress = zstd.ZstdDecompressor(**_dictionary(dictionary)).decompress

    def ids(self, k: int) -> bytes:
        """The ids of the k-th document."""
        at = int(self.index["offset"][k])
        return self.decompress(self.file.read_at(int(self.ends[k]) - at, at))


def read_dictionary(folder: str) -> bytes:
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/dictionary") as f:
        return f.read()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as stored.  A damaged or foreign file raises an error.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    dictionary = read_dictionary(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                f = TokenFile(folder, row["file"], dictionary)
                n = f.index["n_tokens"].astype("i8")
                sums = np.fromiter((zlib.crc32(f.ids(k)) for k in range(len(n))), "i8", len(n))
                yield pa.RecordBatch.from_arrays([
                    pa.array(f.index["doc_id"], pa.int64(), mask=~f.index["has_id"]),
                    pa.array(row["start"] + np.cumsum(n) - n), pa.array(n), pa.array(sums),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (starts.repartition(max(1, manifest.count()), "file")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
