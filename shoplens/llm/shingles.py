"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
_RANDOM = np.random.default_rng(20240501)
# A number for each byte, with capitals A-Z as small letters and white space as 0.
BYTES = _RANDOM.integers(1, 2**64, 256, np.uint64)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
BYTES[[0x20, *range(0x09, 0x0E)]] = 0
PLACES = _RANDOM.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all others, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(size, 1)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """Each text's distinct shingles of five words, as ascending hashes.

    Words are runs of anything but ASCII white space; A-Z count as a-z.  A text
    of fewer words is one shingle; null and blank texts have none.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return []
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = texts.buffers()[2]
    octets = np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]) if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    values = BYTES[octets]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(octets)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    power, inverse = _powers(1 << max(21, int(len(octets)).bit_length()))
    words = mixed(np.add.reduceat(values * power[: len(octets)], starts) * inverse[starts])
    bounds = np.searchsorted(starts, offsets)
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    runs = mixed(sum(padded[k : k + len(words)] * PLACES[k] for k in range(WORDS)))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        elif b > a:
            sets.append(mixed(np.array([np.sum(words[a:b] * PLACES[: b - a]) + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set, as a signed 64-bit integer."""
    return int(mixed(np.add.reduce(mixed(shingles ^ np.uint64(BASE)), keepdims=True)).view(np.int64)[0])
