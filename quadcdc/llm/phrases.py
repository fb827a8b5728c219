"""Phrases whose words occur together far more often than apart, by prefix-free parsing.

Every text is cut where its content says so: a window of words whose hash is
divisible by a period ends one chunk and begins the next, so copies of a
passage give the same chunks wherever they stand.  Neighbouring chunks share
that window.  The distinct chunks and their frequencies replace the corpus:
phrases are counted inside each chunk once and weighted by its frequency, and
a phrase that begins in the shared window counts only in the later chunk.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadcdc.llm.common import written
from quadcdc.llm.wordarrays import by_size, fold, split

UNDETERMINED = "und"
BREAK = b"."
#: A-Z become lower case, every character that ends a piece becomes a break, a tab becomes a space.
_LETTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ENDS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes.maketrans(_LETTERS[0] + _ENDS + b"\t", _LETTERS[1] + BREAK * len(_ENDS) + b" ")
#: A chunk ends at one in so many windows, on average.
PERIOD = 32
#: Bits of the filter that tells which phrases are frequent.  It only saves work: a full one lets rare phrases pass,
#: which their counts then remove.
FILTER_BITS = 27
BITS_PER_ROW = 32768


def with_breaks(text: bytes | None, window: int) -> bytes:
    """Lower-case words and breaks of a text, parted by single spaces, with ``window`` breaks at the end."""
    words = (text or b"").translate(PIECES).replace(BREAK, b" . ").split()
    return b" ".join([*words, *[BREAK] * window])


def chunks(texts: list[bytes], window: int, period: int = PERIOD) -> Counter:
    """The chunks of texts from :func:`with_breaks`, with their frequencies."""
    words = split(texts)
    inside = np.flatnonzero((fold(words.hashes(), window) >> np.uint64(20)) % np.uint64(period) == 0)
    last = words.first[1:][np.searchsorted(words.first[1:], inside, "right")]  # the end of the text of each window
    begin = np.union1d(inside[inside < last - window], words.first[:-1][np.diff(words.first) > window])
    after = np.append(begin[1:], len(words.ids))
    text_end = words.first[1:][np.searchsorted(words.first[1:], begin, "right")]
    return Counter(words.slices(begin, np.minimum(after + window, text_end)))


def parse(documents: DataFrame, window: int) -> DataFrame:
    """``lang, chunk, freq``: the distinct chunks of all texts of each language."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].to_pylist()})
            for lang, texts in frame.groupby("lang")["text"]:
                texts = texts.tolist()
                for part in by_size([len(t or b"") for t in texts]):
                    found = chunks([with_breaks(t, window) for t in texts[part]], window)
                    if found:
                        yield pa.record_batch({"lang": [lang] * len(found), "chunk": pa.array(found.keys(), pa.binary()),
                                               "freq": pa.array(found.values(), pa.int64())})

    texts = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parsed, "lang string, chunk binary, freq long").groupBy("lang", "chunk").agg(
        F.sum("freq").alias("freq"))


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counted(lang: str, texts: list[bytes], freq: np.ndarray, length: int, window: int, bits: np.ndarray | None) -> dict:
    """Phrases of ``length`` words in some chunks, weighted; the empty phrase stands for all words."""
    words = split(texts)
    hashes, seed = words.hashes(), xxhash.xxh64_intdigest(lang)
    starts = np.ones(len(words.ids), bool)
    for j in range(1, window + 1):
        starts[words.first[1:] - j] = False
    ids = words.ids.astype(np.int64)
    solid = ids != pc.index(words.distinct, pa.scalar(BREAK, pa.binary())).as_py()
    runs = len(ids) - length + 1
    starts = starts[:runs]
    for j in range(length):
        starts &= solid[j:j + runs]
    shift = np.uint64(64 - FILTER_BITS)
    if bits is not None:  # a frequent phrase holds two frequent shorter ones
        known = _has(bits, fold(hashes, length - 1, seed) >> shift)
        starts &= known[:runs] & known[1:runs + 1]
    at = np.flatnonzero(starts)
    codes = pd.factorize(ids[at])[0]
    for j in range(1, length):
        codes = pd.factorize(codes * len(words.distinct) + ids[at + j])[0]
    weights = np.repeat(freq, np.diff(words.first))[at]
    counts = np.bincount(codes, weights).astype(np.int64)
    example = np.zeros(len(counts), np.int64)
    example[codes] = at
    phrases = words.slices(example, example + length)
    places = (fold(hashes, length, seed) >> shift)[example].astype(np.int64)
    if length == 1:
        phrases.append(b"")
        places, counts = np.append(places, 0), np.append(counts, weights.sum())
    return {"lang": [lang] * len(phrases), "phrase": pa.array(phrases, pa.binary()), "place": places, "f": counts}


def frequent(parsed: DataFrame, length: int, least: int, window: int, bits: np.ndarray | None) -> DataFrame:
    """``lang, phrase, place, f``: phrases of ``length`` words that occur at least ``least`` times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = pd.DataFrame({"lang": batch["lang"].to_pylist(), "chunk": batch["chunk"].to_pylist(),
                                  "freq": batch["freq"].to_numpy()})
            for lang, own in frame.groupby("lang"):
                texts, freq = own["chunk"].tolist(), own["freq"].to_numpy()
                for part in by_size([len(t) for t in texts]):
                    yield pa.record_batch(_counted(lang, texts[part], freq[part], length, window, bits))

    partial = parsed.mapInArrow(counted, "lang string, phrase binary, place long, f long")
    return partial.groupBy("lang", "phrase", "place").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def frequency_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase: 2 ** FILTER_BITS bits, whatever the number of phrases."""
    rows = phrases.where(F.length("phrase") > 0).groupBy((F.col("place") / BITS_PER_ROW).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(F.col("place") % BITS_PER_ROW).alias("bits")).collect()
    bits = np.zeros((2**FILTER_BITS // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for r in rows:
        bits[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50,
                 best: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words of each language whose words are bound most closely.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; no phrase
    crosses a cut.  A phrase that occurs ``a`` times, at least ``least``, and
    whose parts occur ``l`` and ``r`` times scores ``1000000 * a * a / (l * r)``,
    rounded down, at the cut where that is lowest.  A phrase goes when a longer
    one around it has at least ``inside_percent`` percent of its occurrences.
    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the
    words of the language, for the first ``best`` phrases of each.

    A null text counts as empty and a null language as ``und``; repeated rows
    count each time; no rows give no rows.  Other columns are not read.
    """
    window = longest - 1
    parsed = written(parse(documents.select("lang", "text"), window), "chunks")
    levels, bits = [], None
    for length in range(1, longest + 1):
        levels.append(written(frequent(parsed, length, least, window, bits), f"phrases-{length}"))
        if length < longest:
            bits = frequency_filter(levels[-1])
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    counts = counts.select("lang", F.col("phrase").cast("string").alias("phrase"), "f")
    words = F.split("phrase", " ", -1)
    candidates = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
    return _best(_unabsorbed(_scored(candidates, counts), candidates, inside_percent), counts, best)


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with ``l``, ``r`` and ``score`` at their weakest cut, the first of equal ones."""
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
        cuts = cuts.join(part, ["lang", side])
    score = F.expr("(cast(a AS decimal(18, 0)) * cast(a AS decimal(18, 0)) * 1000000)"
                   " div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _unabsorbed(scored: DataFrame, candidates: DataFrame, inside_percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer candidate."""
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda m: F.transform(F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: F.array_join(F.slice("words", i, m), " "))))
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), "a")
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a"))
    return scored.join(around, ["lang", "phrase"], "left").where(kept).drop("around")


def _best(scored: DataFrame, counts: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    first = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
