"""Encode whole texts with a `tokenizers` BPE file, remembering the words already encoded.

Byte-level and word-end BPE split a text before they merge, and no piece ever
joins a non-space character with a space that follows it.  So the ids of a
text are those of its words, each with the space before it, one after the
other.  Most words of a corpus repeat: a bounded memo answers them, and only
new words reach the tokenizer.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space, as the split patterns of the tokenizer files understand it.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
UNITS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
EDGES = re.compile(f"^$|^[{WHITE_SPACE}]|[{WHITE_SPACE}]$")

#: Words that one task's memo keeps (the frequent ones come first), and the longest word that it keeps.
MEMO_WORDS = 800_000
MEMO_CHARS = 64
#: Punctuation that may end a word; the split patterns part it from letters. Words encoded as one text.
TAILS = string.punctuation
GROUP = 50


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file; a truncation or padding stored there is switched off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _plain(word: str) -> bool:
    """Whether a word is letters only, in lower case too: ``İ`` becomes a letter and a mark, which joins punctuation."""
    return word.isalpha() and ("İ" not in word or word.lower().isalpha())


class WordEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    ``long_text`` encodes texts longer than ``long_chars`` characters; without
    it their words are looked up like those of any other text.
    """

    def __init__(self, path: str, long_text: Callable[[Tokenizer, str], list[int]] | None = None,
                 long_chars: int = 32_768, memo_words: int = MEMO_WORDS):
        self.tokenizer = load_tokenizer(path)
        self.memo_words = memo_words
        self.long_text, self.long_chars = long_text, long_chars
        self.memo: dict[str, bytes] = {}  # by unit, with the white space before it
        self.words: dict[str, bytes] = {}  # by word, for words after one space
        self.starts: dict[str, bytes] = {}  # by word, for words at the start of a line

    def _one(self, unit: str) -> bytes:
        return array("I", self.tokenizer.encode(unit, add_special_tokens=False).ids).tobytes()

    def _unit(self, unit: str) -> bytes:
        """Ids of a unit by itself."""
        ids = self.memo.get(unit)
        if ids is None:
            ids = self._one(unit)
            if len(unit) <= MEMO_CHARS and len(self.memo) < self.memo_words // 4:
                self.memo[unit] = ids
        return ids

    def _spell(self, words: list[str], before: str) -> dict[str, bytes]:
        """Ids of words of letters only, each with ``before`` in front of it when a space; many go in as one text."""
        found = {}
        groups = [words[i:i + GROUP] for i in range(0, len(words), GROUP)]
        texts = [" " + " ".join(g) if before else "\n".join(g) for g in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            ids, of = array("I", e.ids).tobytes(), np.array(e.word_ids, "f8")
            ends = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
            parts = [ids[4 * a:4 * b] for a, b in zip(ends, ends[1:], strict=False)]
            if not before and len(parts) == 2 * len(group) - 1:
                parts = parts[::2]  # between them stand the line ends
            if len(parts) == len(group):
                found.update(zip(group, parts, strict=True))
            else:  # a letter whose normal form isn't one
                found.update((w, self._one(before + w)) for w in group)
        return found

    def _new(self, missing: set[str]) -> dict[str, bytes | None]:
        """Ids of words after one space; None where white space at an edge needs its neighbours."""
        cores, lines, rest = {}, {}, []
        for w in missing:
            core = w.rstrip(TAILS)
            if _plain(core):
                cores[w] = core
            elif "\n" in core:
                lines[w] = [(x.rstrip(TAILS), x) for x in w.split("\n")]
                if not all(_plain(core) for core, _ in lines[w]):
                    del lines[w]
                    rest.append(w)
            else:
                rest.append(w)
        spaced = {*cores.values(), *(parts[0][0] for parts in lines.values())}
        started = {core for parts in lines.values() for core, _ in parts[1:]}
        learned = []
        for memo, needed, before in ((self.words, spaced, " "), (self.starts, started, "")):
            new = self._spell([c for c in needed if c not in memo], before)
            learned.append((memo, new, len(memo) >= self.memo_words))
            memo.update(new)
        ids, tails = self.words, {"": b""}
        for w, core in cores.items():
            tail = w[len(core):]
            if tail not in tails:
                tails[tail] = self._unit(tail)
            cores[w] = ids[core] + tails[tail]
        for w, ((core, first), *more) in lines.items():
            lines[w] = b"".join([ids[core], self._unit(first[len(core):]) if first != core else b"", *(
                self._unit("\n") + self.starts[c] + (self._unit(x[len(c):]) if x != c else b"") for c, x in more)])
        found: dict[str, bytes | None] = {**cores, **lines}
        for w in rest:
            found[w] = None if EDGES.search(w) else b"".join(map(self._unit, UNITS.findall(" " + w)))
        for memo, new, full in learned:
            for w in new if full else [w for w in new if len(w) > MEMO_CHARS]:
                del memo[w]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.long_text:
            return self._by_words(texts)
        short = iter(self._by_words([t for t in texts if len(t) <= self.long_chars]))
        return [next(short) if len(t) <= self.long_chars else array("I", self.long_text(self.tokenizer, t)).tobytes()
                for t in texts]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        words = [t.split(" ") for t in texts]
        coded = [list(map(self.words.get, w)) for w in words]
        gaps, missing = [], set()
        for ws, ids in zip(words, coded, strict=True):
            ids[0] = b""
            at, k = [], -1
            for _ in range(ids.count(None)):
                at.append(k := ids.index(None, k + 1))
            gaps.append(at)
            missing.update([ws[k] for k in at])
        new = self._new(missing)
        out = []
        for text, ws, ids, at in zip(texts, words, coded, gaps, strict=True):
            found = [new[ws[k]] for k in at]
            if None in found or EDGES.search(ws[0]):  # take each run of white space with the word behind it
                ids = map(self._unit, UNITS.findall(text))
            else:
                for k, i in zip(at, found, strict=True):
                    ids[k] = i
                ids[0] = b"".join(map(self._unit, UNITS.findall(ws[0])))
            out.append(b"".join(ids))
        if len(self.words) < self.memo_words:
            self.words.update((w, i) for w, i in new.items() if i is not None and "\n" not in w and len(w) <= MEMO_CHARS)
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, one for all tasks that a Python worker runs in turn: later tasks find its memo filled."""
    return WordEncoder(path)


def in_slices(values: list, weight: int = 4_000_000) -> Iterable[list]:
    """Consecutive slices of texts with about ``weight`` characters each, to bound what is in memory at once."""
    part: list = []
    size = 0
    for v in values:
        part.append(v)
        size += len(v)
        if size >= weight:
            yield part
            part, size = [], 0
    if part:
        yield part
