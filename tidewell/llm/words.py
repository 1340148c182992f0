"""Word hashes of many texts at once, computed with numpy on the Arrow buffers.

A word is a run of ASCII letters and digits and of bytes of non-ASCII characters; ASCII letters
count in lower case. Words are never made into Python strings: every word becomes a 64-bit hash
taken from the running polynomial sum of its bytes, so the cost is a few passes over the bytes.

Texts are handled in blocks of about a megabyte, which bounds memory whatever an Arrow batch
holds. A text longer than that forms a block of its own, so it is always seen whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Lower-cased byte for bytes that belong to a word, 0 for all others.
_WORD_BYTE = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _WORD_BYTE[_b] = _b
for _b in range(0x41, 0x5B):
    _WORD_BYTE[_b] = _b + 32

# The same for words that end only at white space. Byte 0 belongs to a word, so it takes the value
# of the space, which no word holds.
SPACED_WORD_BYTE = np.arange(256, dtype=np.uint8)
SPACED_WORD_BYTE[0x41:0x5B] += 32
SPACED_WORD_BYTE[0] = 0x20
SPACED_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[0] = 0
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others (splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class TextBlock:
    """Consecutive rows of a text column: row ``i`` holds ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole rows; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Hashes of all words of a block; row ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > size // 2 and n > 8 * BLOCK_BYTES:
            return tables[0], tables[1]  # a single huge text: do not keep its tables
        _powers[:] = tables
    return _powers[0], _powers[1]


def hash_words(block: TextBlock, word_byte: np.ndarray = _WORD_BYTE) -> Words:
    """Hash every word of a block; ``word_byte`` gives each byte's value in a word, 0 between words."""
    low = word_byte[block.data]
    n = len(low)
    if n == 0:
        none = np.zeros(0, np.uint64)
        return Words(none, np.zeros(len(block.offsets), np.int64), none.astype(np.int64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = low != 0
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    powers, inverses = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, block.offsets), ends - starts)


def hash_word_list(text: str) -> np.ndarray:
    """Word hashes of a single text."""
    return np.concatenate([hash_words(b).hashes for b in text_blocks(pa.array([text]))] or [np.zeros(0, np.uint64)])


class Vocabulary:
    """Finds the words of a fixed list among many word hashes."""

    BITS = 18

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.asarray(hashes, np.uint64)
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - self.BITS)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the listed words in ``hashes``, and which entry of the list each one is."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        if not len(at) or not len(self):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self) - 1)
        hit = self.sorted[slot] == hashes[at]
        return at[hit], self.order[slot[hit]]


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every run of ``size`` words; a shorter text is one shingle."""
    counts = words.counts
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += padded[j:j + n] * factors[j]
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(words.first[:-1], runs)
    for i in np.flatnonzero((counts > 0) & (counts < size)):  # texts of fewer words than a shingle
        own = words.hashes[words.first[i]:words.first[i + 1]]
        total[words.first[i]] = np.sum(own * factors[:len(own)], dtype=np.uint64)
    return row, mix(total[at])
