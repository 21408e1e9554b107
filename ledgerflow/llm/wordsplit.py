"""Word splitting and per-word token ids for whole text batches, with numpy.

A byte-pair tokenizer first splits a text into words by a fixed pattern and then encodes each word
on its own. Both steps repeat the same words over and over, so this module splits a whole batch
with array operations, gives equal words equal 64-bit keys, and encodes each distinct word once. A
key only finds a remembered word; every letter is then compared, so no two words are ever mixed up.

The patterns covered are the two in public use:

* ``spaced``: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
* ``bare``: ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+`` (white space dropped)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
_APOSTROPHE, _BLANK = ord("'"), ord(" ")
# Odd 64-bit constants of a multiplicative hash; the inverse of the base lets a word's key be
# taken from running sums without depending on where the word stands.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Distinct words remembered by one Python worker before it starts afresh (about 300 MB).
MAX_REMEMBERED_WORDS = 2_000_000
# Characters handled at once; a longer text is cut between words.
BATCH_CHARS = 1 << 19
# A place where every pattern above ends a word, whatever stands around it.
_WORD_END = regex.compile(r"\p{L}(?=\P{L})|\S(?=\s)")


def every_character() -> str:
    """All code points in order, made without a million small strings."""
    codes = np.arange(0x110000, dtype="<u4")
    return codes[(codes < 0xD800) | (codes >= 0xE000)].tobytes().decode("utf-32-le")


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    every = every_character()
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            start, end = ord(m[0][0]), ord(m[0][-1]) + 1
            table[start:end] = kind
    table[0xD800:0xE000] = OTHER
    return table


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def split_words(codes: np.ndarray, doc_starts: np.ndarray, spaced: bool, classes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in concatenated texts, given as code points.

    ``doc_starts`` holds the first position of each text that is not empty; no word crosses it.
    ``classes`` replaces :func:`character_classes` for a library that knows other Unicode versions.
    """
    n = len(codes)
    kind = (character_classes() if classes is None else classes)[codes]
    first = np.zeros(n + 1, bool)
    first[doc_starts] = True
    first[n] = True
    before = np.empty(n, np.uint8)  # class of the character before, SPACE at the start of a text
    before[0] = SPACE
    before[1:] = kind[:-1]
    before[first[:-1]] = SPACE
    space = kind == SPACE
    start = first[:-1] | (kind != before)
    blank_before = np.zeros(n, bool)
    if spaced:
        blank = codes == _BLANK
        blank_before[1:] = blank[:-1]
        blank_before &= ~first[:-1]
        # The last blank of a run joins the word after it, and any last white space stands alone.
        last = np.zeros(n, bool)
        last[:-1] = space[:-1] & ~space[1:] & ~first[1:-1]
        start |= last
        start &= ~(blank_before & ~space)
    elif (kind == NUMBER).any():
        start |= kind == NUMBER
    marks = np.flatnonzero(codes == _APOSTROPHE)
    if len(marks):
        _split_contractions(codes, kind, before, first, blank_before, marks, start)
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], n)
    if not spaced:
        keep = ~space[starts]
        starts, ends = starts[keep], ends[keep]
    return starts, ends


def _split_contractions(codes, kind, before, first, blank_before, marks, start) -> None:
    """'s 't 'm 'd and 're 've 'll are words of their own where a run of signs begins with the mark."""
    n = len(codes)
    opens = (before[marks] != OTHER) | first[marks]
    marks = marks[opens & ~blank_before[marks]]
    one = marks[(marks + 1 < n)]
    one = one[~first[one + 1]]
    two = one[one + 2 < n]
    two = two[~first[two + 2]]
    single = one[np.isin(codes[one + 1], [ord(c) for c in "stmd"])]
    a, b = codes[two + 1], codes[two + 2]
    double = two[((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))]
    for at, size in ((single, 2), (double, 3)):
        start[at + 1] = False
        after = at + size
        after = after[after < n]
        letters = after[(kind[after] == LETTER)]
        start[letters] = True


def pieces(text: str, size: int) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut only between words."""
    at = 0
    while len(text) - at > size and (cut := _WORD_END.search(text, at + size - 1)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    ``encode_words`` maps a list of distinct words to one id list per word. ``whole`` encodes one
    text by itself and is used for texts that hold one of the ``special`` strings, which the
    tokenizer takes out before it splits words. ``normalise`` is applied to each text first.
    """

    def __init__(self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
                 whole: Callable[[str], Sequence[int]], special: Sequence[str], spaced: bool,
                 normalise: Callable[[str], str] | None = None, classes: np.ndarray | None = None):
        self.encode_words, self.whole, self.special = encode_words, whole, tuple(special)
        self.spaced, self.normalise, self.classes = spaced, normalise, classes
        self._forget()

    def _forget(self) -> None:
        # Keys of the remembered words in ascending order, and their indexes: a tenth of what a dictionary would take.
        self.keys, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.clashing: dict[str, int] = {}  # words whose key belongs to another word
        self.count = self.used = self.spelled = 0
        self.flat, self.letters = np.empty(1 << 16, np.uint32), np.empty(1 << 16, np.uint32)
        # Per word: where its ids and its letters begin, and how many of each it has.
        self.offset, self.size, self.letter_at, self.length = (np.empty(1 << 14, np.int64) for _ in range(4))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """One uint32 array of ids per text; null and empty texts give no ids."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        batch, chars = [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if any(s in text for s in self.special):
                out[i].append(np.asarray(self.whole(text), np.uint32))
                continue
            if self.normalise:
                text = self.normalise(text)
            for piece in pieces(text, BATCH_CHARS):
                if piece:
                    batch.append((i, piece))
                    chars += len(piece)
                if chars >= BATCH_CHARS:
                    self._encode_batch(batch, out)
                    batch, chars = [], 0
        if batch:
            self._encode_batch(batch, out)
        return [np.concatenate(ids) if len(ids) > 1 else ids[0] if ids else np.empty(0, np.uint32) for ids in out]

    def _encode_batch(self, batch: list[tuple[int, str]], out: list[list[np.ndarray]]) -> None:
        text = "".join(t for _, t in batch)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.cumsum([0, *(len(t) for _, t in batch)])
        starts, ends = split_words(codes, begins[:-1], self.spaced, self.classes)
        if not len(starts):
            return
        word = self._lookup(text, codes, starts, ends)
        sizes = self.size[word]
        total = np.cumsum(sizes)
        at = np.repeat(self.offset[word] - (total - sizes), sizes)
        at += np.arange(len(at))
        ids = self.flat[at]
        cuts = np.append(0, total)[np.searchsorted(starts, begins)]
        for (i, _), a, b in zip(batch, cuts[:-1], cuts[1:]):
            out[i].append(ids[a:b])

    def _lookup(self, text: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Index of each word in the remembered ids; words not seen before are encoded."""
        up, down = _powers(1 << max(19, int(len(codes)).bit_length()))
        value = codes.astype(np.uint64)
        value += np.uint64(1)
        value *= _MIX_A
        value ^= value >> np.uint64(31)
        value *= _MIX_B
        value *= up[:len(codes)]
        sums = np.empty(len(codes) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(value, out=sums[1:])
        keys = (sums[ends] - sums[starts]) * down[starts]
        del value, sums  # as long as the texts, and not needed any more
        groups, distinct = pd.factorize(keys)
        if self.count + len(distinct) > MAX_REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        found = np.full(len(distinct), -1)
        held = np.flatnonzero(at < len(self.keys))
        held = held[self.keys[at[held]] == distinct[held]]
        found[held] = self.places[at[held]]
        new = np.flatnonzero(found < 0)
        if len(new):
            where = np.empty(len(distinct), np.int64)
            where[groups[::-1]] = np.arange(len(groups))[::-1]
            a, b = starts[where[new]].tolist(), ends[where[new]].tolist()
            found[new] = self._remember([text[i:j] for i, j in zip(a, b)])
            new = new[np.argsort(distinct[new])]
            self.keys, self.places = np.insert(self.keys, at[new], distinct[new]), np.insert(self.places, at[new], found[new])
        word = found[groups]
        for at in self._misread(word, codes, starts, ends).tolist():
            spelled = text[starts[at]:ends[at]]
            if spelled not in self.clashing:
                self.clashing[spelled] = int(self._remember([spelled])[0])
            word[at] = self.clashing[spelled]
        return word

    def _misread(self, word: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places where the remembered word is spelled unlike the text."""
        length = ends - starts
        total = np.cumsum(length)
        at = np.arange(total[-1])
        read = codes if self.spaced else codes[at + np.repeat(starts - (total - length), length)]
        at += np.repeat(self.letter_at[word] - (total - length), length)
        differs = self.length[word] != length
        differs[np.searchsorted(total, np.flatnonzero(self.letters.take(at, mode="clip") != read), "right")] = True
        return np.flatnonzero(differs)

    def _remember(self, words: list[str]) -> np.ndarray:
        """Encode words and keep their ids and letters; returns their indexes."""
        encoded, first, count = self.encode_words(words), self.count, len(words)
        sizes = np.fromiter(map(len, encoded), np.int64, count)
        lengths = np.fromiter(map(len, words), np.int64, count)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        for name, held, add in (("flat", self.used, ids), ("letters", self.spelled, letters), ("size", first, sizes), ("length", first, lengths),
                                ("offset", first, self.used + np.cumsum(sizes) - sizes), ("letter_at", first, self.spelled + np.cumsum(lengths) - lengths)):
            setattr(self, name, _extended(getattr(self, name), held, add))
        self.used, self.spelled, self.count = self.used + len(ids), self.spelled + len(letters), first + count
        return np.arange(first, first + count)


def _extended(store: np.ndarray, held: int, add: np.ndarray) -> np.ndarray:
    """``add`` written behind the first ``held`` items of ``store``, which doubles when it is full."""
    while held + len(add) > len(store):
        store = np.concatenate([store, np.empty_like(store)])
    store[held:held + len(add)] = add
    return store


@lru_cache(2)
def library_encoder(path: str) -> WordEncoder:
    """Encoder for a ``tokenizers`` file, its words encoded by that library; kept per Python worker.

    Reads the file's own description to choose the word pattern and the text normalisation.
    """
    import json
    import os
    import unicodedata

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the worker is one of many on its machine
    from tokenizers import Regex, Tokenizer, normalizers

    with open(path, encoding="utf-8") as f:
        described = json.load(f)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special = [t["content"] for t in described["added_tokens"]]

    def many(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def lowered(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    if described["normalizer"] is None:
        return WordEncoder(many, whole, special, spaced=True)
    # A pattern written in the file is matched by an engine with a Unicode version of its own.
    classes = np.zeros(0x110000, np.uint8)
    every = every_character()
    for kind, others in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
        found = normalizers.Replace(Regex(others), "").normalize_str(every)
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return WordEncoder(many, whole, special, spaced=False, normalise=lowered, classes=classes)
