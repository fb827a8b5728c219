"""Ranked lexical search of a set of queries in all documents, as dense matrix products.

Each document is read once and leaves only its length and its counts of query
terms.  Blocks of documents then become matrices of term impacts, and blocks
of queries matrices of term weights over the terms that both hold.  Their
product in double precision gives all scores of a block.  Weights are cut so
that no partial sum reaches 2 ** 53; partial sums are exact and are added up as
64-bit integers.  Every block keeps its best documents, equal scores by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import written
from quadcdc.llm.wordarrays import by_size, split

#: ASCII letters and digits and all characters beyond ASCII form terms; A-Z become lower case.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
#: Characters of queries that are searched in one pass over the documents; their terms go to every task.
QUERY_CHARS = 20_000_000
QUERY_BLOCK, DOCUMENT_BLOCK, TERM_BLOCK = 256, 512, 4096
#: No impact of a term on a document reaches this.
TOP_IMPACT = 1_000_000
NO_ID = np.iinfo(np.int64).max


def terms_of(documents: DataFrame, vocabulary: pa.Array | None = None) -> DataFrame:
    """``row, n, terms, counts``: the number of terms of each text, and those of a vocabulary with their counts.

    ``terms`` holds places in the vocabulary; without one it holds the terms.
    """
    kind = "string" if vocabulary is None else "int"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch["text"].to_pylist()]
            for part in by_size([len(t) for t in texts]):
                words = split([t.translate(TERMS) for t in texts[part]])
                sizes = np.diff(words.first)
                text = np.repeat(np.arange(len(sizes)), sizes)
                ids = words.ids.astype(np.int64)
                if vocabulary is not None:
                    places = pc.index_in(words.distinct, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
                    ids = places[ids].astype(np.int64)
                    text, ids = text[ids >= 0], ids[ids >= 0]
                width = len(words.distinct) if vocabulary is None else len(vocabulary)
                pairs, counts = np.unique(text * max(width, 1) + ids, return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(len(sizes) + 1) * max(width, 1)).astype(np.int32)
                terms = pa.array((pairs % max(width, 1)).astype(np.int32))
                if vocabulary is None:
                    terms = words.distinct.take(terms).cast(pa.string())
                yield pa.record_batch({
                    "row": batch["row"][part], "n": sizes.astype(np.int64),
                    "terms": pa.ListArray.from_arrays(offsets, terms),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))})

    kept = documents.schema["row"].dataType.simpleString()
    return documents.select("row", F.col("text").cast("binary").alias("text")).mapInArrow(
        counted, f"row {kept}, n long, terms array<{kind}>, counts array<long>")


@dataclass(frozen=True)
class Queries:
    """Terms of queries, sorted by query: ``weights`` are the terms' own weights times their occurrences."""

    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    size: int


def impacts(counts: np.ndarray, n: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What one occurrence of a query term adds for its weight, by its count in a text of ``n`` terms."""
    damping = 25 + 75 * n * documents // length
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


def exact_product(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``weights @ values`` of whole numbers in 64-bit integers, by products of doubles below 2 ** 53."""
    total = np.zeros((weights.shape[0], values.shape[1]), np.int64)
    for a in range(0, weights.shape[1], TERM_BLOCK):
        rest, part = weights[:, a:a + TERM_BLOCK], values[a:a + TERM_BLOCK]
        most = 2**53 // (TOP_IMPACT * part.shape[0])
        while rest.any():
            now = np.minimum(rest, most)
            total += (now @ part).astype(np.int64)
            rest = rest - now
    return total


class Best:
    """The ``k`` highest scores of each query so far; equal scores by ascending document id."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # query, score, document

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.floor[first:first + len(scores), None])
        rows = np.hstack([self.rows, [query + first, scores[query, at], ids[at]]])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        full = rows[:, place == self.k - 1]
        self.floor[full[0]] = full[1]


def _best_of_tasks(found: DataFrame, queries: Queries, documents: int, length: int, k: int) -> DataFrame:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.size, k)
        for batch in batches:
            n, ids = batch["n"].to_numpy(), batch["row"].fill_null(NO_ID).to_numpy()
            sizes = pc.list_value_length(batch["terms"]).to_numpy()
            text = np.repeat(np.arange(len(n)), sizes)
            counts = pc.list_flatten(batch["counts"]).to_numpy()
            present, term = np.unique(pc.list_flatten(batch["terms"]).to_numpy(), return_inverse=True)
            impact = impacts(counts, n[text], documents, length)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            place = np.searchsorted(present, queries.term)
            shared = np.append(present, -1)[place] == queries.term
            for q in range(0, queries.size, QUERY_BLOCK):
                own = slice(*np.searchsorted(queries.query, [q, q + QUERY_BLOCK]))
                at = shared[own]
                used, column = np.unique(place[own][at], return_inverse=True)
                if not len(used):
                    continue
                weights = np.zeros((min(QUERY_BLOCK, queries.size - q), len(used)))
                weights[queries.query[own][at] - q, column] = queries.weight[own][at]
                row_of = np.full(len(present), -1)
                row_of[used] = np.arange(len(used))
                for d in range(0, len(n), DOCUMENT_BLOCK):
                    span = slice(ends[d], ends[min(d + DOCUMENT_BLOCK, len(n))])
                    row = row_of[term[span]]
                    values = np.zeros((len(used), min(DOCUMENT_BLOCK, len(n) - d)))
                    values[row[row >= 0], text[span][row >= 0] - d] = impact[span][row >= 0]
                    best.add(q, exact_product(weights, values), ids[d:d + DOCUMENT_BLOCK])
        query, score, document = best.rows
        yield pa.record_batch({"query": query, "score": score, "doc_id": pa.array(document, mask=document == NO_ID)})

    return found.where(F.size("terms") > 0).mapInArrow(searched, "query long, score long, doc_id long")


def _search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    own = [r for r in terms_of(queries).collect() if r["terms"]]
    ids = spark.createDataFrame([(i, r["row"]) for i, r in enumerate(own)], f"query long, item_id {_type_of(queries, 'row')}")
    vocabulary = sorted({t for r in own for t in r["terms"]})
    found = written(terms_of(documents, pa.array([t.encode() for t in vocabulary], pa.binary())), "query-terms")
    total = found.where("n > 0").agg(F.count("n").alias("n"), F.sum("n").alias("l")).first()
    texts = {r["term"]: r["n"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("term").alias("n")).collect()}
    place = {t: i for i, t in enumerate(vocabulary)}
    held = np.array([texts.get(i, 0) for i in range(len(vocabulary))], np.int64)
    weight = np.floor(1000 * np.log((2 * total["n"] + 2) / (2 * held + 1))).astype(np.int64)
    triples = pd.DataFrame([(i, place[t], c) for i, r in enumerate(own) for t, c in zip(r["terms"], r["counts"], strict=True)],
                           columns=["query", "term", "count"], dtype=np.int64)
    coded = Queries(triples["query"].to_numpy(), triples["term"].to_numpy(),
                    triples["count"].to_numpy() * weight[triples["term"]], len(own))
    best = _best_of_tasks(found, coded, total["n"], total["l"] or 1, k)
    by_score = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item's text: ``item_id, rank, doc_id, score``, scores above 0 only.

    ``documents`` holds ``doc_id, text``, ``items`` holds ``item_id, text``.  A
    term's weight grows with its rarity, its impact with its share of the
    document, and repeated terms of an item count each time.  Very many items
    are searched in several passes over the documents.

    A null text has no terms, and an item without terms no rows.  Repeated
    documents count and rank each time, a null ``doc_id`` after all others of
    its score.  Equal items count once; items that share an id but not a text
    are ranked each by itself.  Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("row"), "text")
    asked = items.select(F.col("item_id").alias("row"), "text").distinct()
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 1) // QUERY_CHARS)
    found = None
    for p in range(passes):
        part = _search(texts, asked.where(F.pmod(F.xxhash64("row", "text"), F.lit(passes)) == p), k)
        found = part if found is None else found.unionByName(part)
    return found
