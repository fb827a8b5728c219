"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

Two fingerprints that differ in few bits agree, but for a share of these bits,
on one of three blocks.  The words of the binary Golay code are the anchors of
each block: every block value lies within three bits of exactly one of them, its
home.  A fingerprint also visits every anchor within those three bits and the
share, so two near fingerprints always meet at the home of each.  Only meeting
fingerprints are compared, over all their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadcdc.llm.common import pack, written
from quadcdc.llm.links import connected, groups_between

SEED = 42
#: Bits of the three blocks of a fingerprint.
BLOCKS = (22, 21, 21)
#: Length, message bits and generator polynomial of the Golay code, and the distance that it covers.
CODE_BITS, MESSAGE_BITS, GENERATOR, COVERS = 23, 12, 0b101011100011, 3
#: Fingerprints compared with each other in one task, at most; more that meet at an anchor are split into parts.
PART_ROWS = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a whole text: a bit is set if it is in over half of the shingles' hashes.

    ASCII letters count as lower case, ASCII white space parts words.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        counts += np.unpackbits(hashes[at:at + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.uint16)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of binary polynomials by the code's generator."""
    words = words.copy()
    for i in range(CODE_BITS - 1, CODE_BITS - MESSAGE_BITS, -1):
        words ^= np.where(words >> i & 1, GENERATOR << (i - (CODE_BITS - MESSAGE_BITS)), 0)
    return np.where(words >> (CODE_BITS - MESSAGE_BITS) & 1, words ^ GENERATOR, words)


@lru_cache(maxsize=1)
def _corrections() -> np.ndarray:
    """By remainder, the only pattern of at most three bits that leaves it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(COVERS + 1) for bits in combinations(range(CODE_BITS), n)])
    table = np.zeros(len(patterns), np.int64)
    table[_remainder(patterns)] = patterns
    return table


def home(blocks: np.ndarray) -> np.ndarray:
    """The anchor within three bits of each block value, as a number under 2**12."""
    return (blocks ^ _corrections()[_remainder(blocks)]) >> (CODE_BITS - MESSAGE_BITS)


def anchors(prints: np.ndarray, share: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block and flip of up to ``share`` bits: the block, and the anchors that fingerprints reach; first the homes.

    An anchor within ``COVERS + share`` bits of a value is the home of a value within ``share`` bits.
    """
    at = 0
    for k, bits in enumerate(BLOCKS):
        block = (prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << bits) - 1)
        reached = [home(block ^ sum(1 << b for b in flips))
                   for n in range(share + 1) for flips in combinations(range(CODE_BITS), n)]
        yield k, reached[0], np.stack(reached, 1)
        at += bits


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all ``prints`` (print: long, distinct) at most ``distance`` bits apart.

    Of the links within a group at one anchor only as many are returned as hold it together.
    """
    share = distance // len(BLOCKS)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy()
            for k, at_home, reached in anchors(own, share):
                reached = np.sort(reached, 1)
                first = np.ones(reached.shape, bool)
                first[:, 1:] = reached[:, 1:] != reached[:, :-1]
                row, col = np.nonzero(first)
                anchor = reached[row, col]
                yield pd.DataFrame({"anchor": (k << MESSAGE_BITS) + anchor, "print": own[row],
                                    "is_home": anchor == at_home[row]})

    visits = written(prints.mapInPandas(visit, "anchor int, print long, is_home boolean"), "anchors")
    crowds = (visits.groupBy("anchor").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"),
                                           F.ceil(F.sum(F.col("is_home").cast("int")) / PART_ROWS).alias("homes")))
    crowds = F.broadcast(crowds.where("homes > 0"))  # a row for each of at most 3 * 4096 anchors
    spread = F.xxhash64("print")
    # All visitors, in parts, meet all residents, in parts.
    visitors = visits.join(crowds, "anchor").select(
        "anchor", F.pmod(spread, "parts").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1)).alias("home"),
        "print", F.lit(False).alias("resident"))
    residents = visits.where("is_home").join(crowds, "anchor").select(
        "anchor", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.pmod(spread, "homes").alias("home"), "print", F.lit(True).alias("resident"))

    def compare(meeting: pd.DataFrame) -> pd.DataFrame:
        own = meeting["print"].to_numpy()
        resident = meeting["resident"].to_numpy()
        a, b = own[resident], own[~resident]
        near = np.zeros((len(a), len(b)), bool)
        for i in range(0, len(a), 256):
            near[i:i + 256] = np.bitwise_count(a[i:i + 256, None].view(np.uint64) ^ b.view(np.uint64)) <= distance
        alone = near.sum(1) == 1  # a resident visits its own home
        near[alone] &= a[alone, None] != b
        of_a, of_b = groups_between(near)
        found = pd.DataFrame({"a": np.concatenate([a[of_a >= 0], b[of_b >= 0]]),
                              "b": a[np.concatenate([of_a[of_a >= 0], of_b[of_b >= 0]])]})
        return found[found.a != found.b]

    return visitors.union(residents).groupBy("anchor", "part", "home").applyInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document (doc_id, text).

    ``component_id`` is the smallest id that links reach; null ids count only
    where there is no other.  Documents without words share fingerprint 0.
    """
    return _grouped(documents.select(F.col("doc_id").alias("doc_id"), fingerprints(F.col("text"), shingle).alias("print")),
                    distance).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(marked: DataFrame, distance: int) -> DataFrame:
    """``marked`` (doc_id, print and more) with each document's group: its smallest print and its smallest doc_id."""
    marked = written(marked, "fingerprints")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected(near_links(prints.select("print"), distance))
    named = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(firsts, "component").select(F.col("print").alias("p"), "component", "component_id")
    return marked.join(names, F.col("print") == F.col("p")).drop("p")


def one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each group, one with the smallest id stays.

    Ids may be null or occur more than once; only fingerprints make a group.
    """
    rows = pack(documents).withColumn("print", fingerprints(F.col("row.text"), shingle))
    rows = written(rows.withColumn("place", F.monotonically_increasing_id()), "documents-fingerprints")
    marks = rows.select(F.col("row.doc_id").alias("doc_id"), "print", "place")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place"))
    kept = _grouped(marks, distance).groupBy("component").agg(first["place"].alias("kept"))
    return rows.join(kept.select("kept"), F.col("place") == F.col("kept"), "left_semi").select("row.*")
