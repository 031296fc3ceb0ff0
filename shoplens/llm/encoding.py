"""Token ids of whole texts, with repeated words encoded once.

A byte-pair tokenizer splits a text into words before it merges anything, so a
text's ids are those of its words in a row.  ``TextEncoder`` cuts texts at blanks
and behind letters with Arrow, looks the different words up among those it has
met, and sends only new ones to the tokenizer, many in one string.  The ids equal
those of encoding each text in one call.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property, as a character class.
SPACES = (
    r"\x09-\x0d\x20\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
LETTERS = r"A-Za-z\x{00c0}-\x{00d6}\x{00d8}-\x{00f6}\x{00f8}-\x{00ff}"
# ASCII characters that end a word of letters.
AFTER_LETTERS = r"\n!-@\[-`{-~"
CUT = "\x01"
KNOWN_WORDS = 1_200_000
SLICE_BYTES = 4 << 20
AT_ONCE = 4096


class TextEncoder:
    """Encodes Arrow string arrays with one tokenizer file.

    ``keeps_spaces`` tells that white space is part of the tokens (byte-level
    vocabularies), where a blank belongs to the word after it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        one, two = (self.tokenizer.encode(s, add_special_tokens=False).ids for s in ("a b", "a  b"))
        self.keeps_spaces = one != two
        # Stands between words of letters sent in one string; its id occurs in none of them.
        self._between = "\n" if self.keeps_spaces else " 0 "
        (self._mark,) = self.tokenizer.encode(self._between.strip(" "), add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _apart(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the strings in a row, and how many each has."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for i in range(0, len(strings), AT_ONCE):
            made = [e.ids for e in self.tokenizer.encode_batch_fast(strings[i : i + AT_ONCE].to_pylist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, made), np.int64, len(made)))
            ids.append(np.fromiter(chain.from_iterable(made), "<u4", sizes[-1].sum()))
        return np.concatenate(ids), np.concatenate(sizes)

    def _joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_apart``, for words of letters alone."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for i in range(0, len(words), AT_ONCE):
            text = self._between.join(words[i : i + AT_ONCE].to_pylist())
            made = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(made == self._mark)
            sizes.append(np.diff(np.concatenate([[-1], marks, [len(made)]])) - 1)
            ids.append(np.delete(made, marks))
        return np.concatenate(ids), np.concatenate(sizes)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of these different words stands among the known ones, to which new words are added."""
        found = pc.index_in(words, self._words)
        places = found.to_numpy(zero_copy_only=False).astype(np.float64)
        plain = pc.match_substring_regex(words, f"^ ?[{LETTERS}]+$")
        for kind, encode in ((plain, self._joined), (pc.invert(plain), self._apart)):
            new = pc.and_(found.is_null(), kind)
            part = words.filter(new)
            places[new.to_numpy(zero_copy_only=False)] = len(self._words) + np.arange(len(part))
            ids, sizes = encode(part)
            self._words = pa.concat_arrays([self._words, part])
            self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
        return places.astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (with the end); null is empty."""
        texts = pc.fill_null(texts, "")
        # A blank between other white space belongs to a longer run, which only the whole text shows.
        whole = pc.match_substring_regex(texts, f"[{SPACES}] [{SPACES}]|{CUT}" if self.keeps_spaces else CUT)
        cut = pc.replace_substring_regex(texts, f"([{LETTERS}])([{AFTER_LETTERS}])", rf"\1{CUT}\2")
        cut = pc.replace_substring(cut, " ", f"{CUT} " if self.keeps_spaces else CUT)
        split = pc.split_pattern(pc.if_else(whole, "", cut), CUT)
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        words = split.flatten().dictionary_encode()
        if len(self._words) > KNOWN_WORDS:
            self._forget()
        codes = self._places(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        table, sizes = self._ids, self._sizes
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rows):
            ids, counts = self._apart(texts.take(pa.array(rows)))
            codes[bounds[rows]] = len(sizes) + np.arange(len(rows))
            table, sizes = np.concatenate([table, ids]), np.concatenate([sizes, counts])
        starts = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return table[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])], ends[bounds]


@lru_cache(maxsize=1)
def _kept(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def encoder(path: str) -> Iterator[TextEncoder]:
    """The worker's encoder for a tokenizer file, for one task.

    Spark keeps Python workers for later tasks.  The encoder keeps the words it
    knows for these, and all memory it only worked with goes back to the system.
    """
    yield _kept(path)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES):
    """The batch in runs of rows whose ``column`` holds about ``limit`` bytes at most, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) // limit).astype(np.int64)
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)
