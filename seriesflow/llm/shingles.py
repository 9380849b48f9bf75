"""Word shingles of whole batches of texts, as 64-bit hashes in numpy.

A shingle is a run of `words` words; a text with fewer words is one shingle,
and a text without words has none.  A word is a run of characters other than
ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
ODD = U64(0x9E3779B97F4A7C15)
SLICE_BYTES = 4 << 20  # texts handled at once, besides a single longer one


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, ODD))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 bytes, and where each text's words begin.

    `bounds` has the first byte of each text, and the end of the last.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, U64), np.zeros(len(bounds), np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    place[~inside[starts[0]:]] = 0
    values = (data[starts[0]:].astype(U64) + U64(1)) * powers(int(place.max()) + 1)[place]
    values[~inside[starts[0]:]] = 0
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where each text's shingles begin (one more at the end)."""
    hashes, firsts = hash_words(data, bounds)
    counts = np.diff(firsts)
    n = len(hashes)
    factors = powers(words)
    padded = np.concatenate([hashes, np.zeros(words, U64)])
    room = np.repeat(firsts[1:], counts) - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, U64)
    for k in range(words):
        total += np.where(room > k, padded[k:k + n], U64(0)) * factors[k]
    whole = (room >= words) | (np.arange(n) == np.repeat(firsts[:-1], counts))
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    return mixed(total[whole]), np.concatenate([[0], np.cumsum(sizes)])


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) of parts of a string array of about SLICE_BYTES."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def min_hashes(hashes: np.ndarray, firsts: np.ndarray, n: int, bits: int = 32) -> np.ndarray:
    """An (texts, n) table of MinHash values of 32 or 64 bits; texts without shingles get the largest value."""
    out = np.full((len(firsts) - 1, n), (1 << bits) - 1, np.uint32 if bits == 32 else U64)
    filled = np.flatnonzero(np.diff(firsts))
    if len(filled):
        seeds = mixed(np.arange(1, 2 * n + 1, dtype=U64) * ODD)
        for k in range(n):
            values = hashes * (seeds[2 * k] | U64(1)) + seeds[2 * k + 1]
            out[filled, k] = np.minimum.reduceat(values, firsts[filled]) >> U64(64 - bits)
    return out


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a string array, and where each text's shingles begin (one more at the end)."""
    parts, counts = [np.zeros(0, U64)], [np.zeros(1, np.int64)]
    for _, _, data, bounds in text_slices(texts):
        hashes, firsts = shingle_hashes(data, bounds)
        parts.append(hashes)
        counts.append(np.diff(firsts))
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def shared_shingles(hashes: np.ndarray, firsts: np.ndarray, width: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each two texts share, as a table, and how many each text has."""
    n = len(firsts) - 1
    cells = np.unique(np.unique(hashes, return_inverse=True)[1] * n + np.repeat(np.arange(n), np.diff(firsts)))
    column, text = np.divmod(cells, n)
    sizes = np.bincount(text, minlength=n)
    often = np.bincount(column)[column] > 1
    column, text = column[often], text[often]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    shared = np.zeros((n, n))
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        first, end = np.searchsorted(column, [at, at + width])
        has = np.zeros((n, column[end - 1] + 1 - at), np.float32)
        has[text[first:end], column[first:end] - at] = 1
        shared += has @ has.T
    return shared, sizes
