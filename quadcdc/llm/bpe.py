"""BPE encoding and decoding of whole texts, with long texts encoded as a tree of halves.

A long text, which may hold no white space at all, is cut
in halves down to short pieces, which are encoded in one parallel batch.  Then
neighbours are joined from the leaves up: a window around the join is encoded
again and grown until its tokens agree with those of the left part on one side
and with those of the right part on the other.  Equal neighbouring tokens on
both sides of a cut make the joined ids those of the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadcdc.llm.words import WordEncoder, in_slices, load_tokenizer

#: Words that one worker remembers.
MEMO_WORDS = 200_000
#: Tokens that must agree on each side of a cut.
AGREE = 3

Tokens = list[tuple[int, int, int]]  # id, start and end in the text


def _tokens(encoding, offset: int) -> Tokens:
    return [(i, a + offset, b + offset) for i, (a, b) in zip(encoding.ids, encoding.offsets, strict=True)]


def _common_cut(ours: Tokens, window: Tokens, after: int, before: int) -> tuple[int, int] | None:
    """Positions in both lists of a token boundary with AGREE equal tokens on each side, between two text positions."""
    first = {}
    for k, token in enumerate(window):
        first.setdefault(token, k)
    for i in range(AGREE, len(ours) - AGREE + 1):
        k = first.get(ours[i])
        if (k is not None and k >= AGREE and after <= ours[i - AGREE][1] and ours[i + AGREE - 1][2] <= before
                and ours[i - 1][2] <= ours[i][1] and ours[i - AGREE:i + AGREE] == window[k - AGREE:k + AGREE]):
            return i, k
    return None


def join_parts(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, at: int, end: int,
               window: int = 64) -> Tokens:
    """Tokens of text[start:end] from those of text[start:at] and text[at:end]."""
    while True:
        a, b = max(start, at - window), min(end, at + window)
        again = _tokens(tokenizer.encode(text[a:b], add_special_tokens=False), a)
        near_left = next((i for i in range(len(left), 0, -1) if left[i - 1][1] < a), 0)
        near_right = next((i for i in range(len(right)) if right[i][2] > b), len(right))
        lower = (0, 0) if a == start else _common_cut(left[near_left:], again, a, at)
        upper = (len(right), len(again)) if b == end else _common_cut(right[:near_right], again, at, b)
        if lower and upper:
            i = lower[0] + (near_left if a > start else 0)
            return left[:i] + again[lower[1]:upper[1]] + right[upper[0]:]
        window *= 2


def encode_in_halves(tokenizer: Tokenizer, text: str, piece: int = 2048) -> list[int]:
    """Ids of a text encoded as a tree of halves; equal to encoding it in one go."""
    cuts = [0, len(text)]
    while cuts[1] - cuts[0] > piece:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:], strict=False))})
    parts = [(a, _tokens(e, a), b) for a, b, e in zip(cuts, cuts[1:], tokenizer.encode_batch(
        [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], add_special_tokens=False), strict=False)]
    while len(parts) > 1:
        parts = [(x[0], join_parts(tokenizer, text, x[1], y[1], x[0], y[0], y[2]), y[2])
                 for x, y in zip(parts[::2], parts[1::2], strict=False)] + parts[len(parts) - len(parts) % 2:]
    return [t[0] for t in parts[0][1]]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs in turn; its memo stays when other work follows."""
    return WordEncoder(path, encode_in_halves, memo_words=MEMO_WORDS)


@lru_cache(maxsize=2)
def text_decoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """Decodes ids (little-endian unsigned 32-bit integers) to UTF-8 texts, special tokens included.

    A tokenizer file without a decoder means the tokens with a space between
    them; they are then looked up in a table, at a fraction of the library's time.
    """
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        return lambda coded: [t.encode() for t in tokenizer.decode_batch(
            [np.frombuffer(c, "<u4").tolist() for c in coded], skip_special_tokens=False)]
    ids = [*tokenizer.get_vocab(with_added_tokens=True).values()]
    tokens = np.empty(max(ids) + 1, object)
    tokens[ids] = [tokenizer.id_to_token(i).encode() for i in ids]
    return lambda coded: [b" ".join(tokens[np.frombuffer(c, "<u4")].tolist()) for c in coded]


def round_trip(text: Column, tokenizer_path: str, keep_ids: bool) -> Column:
    """A struct of the text's token count, ids, their digest and the digest of the text decoded from them.

    A null text counts as empty.  ``ids`` holds little-endian unsigned 32-bit
    integers, ``ids_sha256`` is over them and ``decoded_sha256`` over UTF-8.
    """

    @F.pandas_udf("n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decode = _encoder(tokenizer_path), text_decoder(tokenizer_path)
        for batch in batches:
            rows = []
            for texts in in_slices(["" if t is None else t for t in batch], 1_000_000):
                coded = encoder.encode(texts)
                rows += [(len(c) // 4, c if keep_ids else None, hashlib.sha256(c).hexdigest(), hashlib.sha256(d).hexdigest())
                         for c, d in zip(coded, decode(coded), strict=True)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_and_decode(documents: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, and ``ids`` if asked for.

    Repeated rows give repeated results; a null id stays null.  Other columns
    of ``documents`` are not read.
    """
    coded = documents.select("doc_id", round_trip(F.col("text"), tokenizer_path, keep_ids).alias("coded"))
    columns = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]
    return coded.select("doc_id", *[f"coded.{c}" for c in columns])
