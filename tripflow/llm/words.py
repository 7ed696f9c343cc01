"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  Everything works on
whole slices of a column at once, so the cost is a few machine operations per
byte and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Slices hold about this many bytes of text; one longer document makes a longer slice.
SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _ProcessCache(dict):
    """A cache that arrives empty when the functions using it go to another process."""

    def __reduce__(self):
        return _ProcessCache, ()


_powers = _ProcessCache()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``starts`` to ``ends`` in ``data``."""
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(BASE, len(data) + 1)[: len(data)], out=total[1:])
    sums = (total[ends] - total[starts]) * _power_table(INVERSE, len(data) + 1)[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def _word_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end offsets of the words in ``data``; ``first`` holds the documents' start offsets."""
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[first] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
    return span_hashes(_FOLD[data], starts, ends), starts, ends


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices: first row, bytes, and the rows' offsets in those bytes.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        last = min(last, n)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def text_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a text column in slices.

    Gives the first row, the bytes, the words' hashes, starts and ends in those
    bytes, and the rows' offsets in the words.
    """
    for row, data, offsets in text_slices(texts):
        hashes, starts, ends = _word_hashes(data, offsets[:-1])
        yield row, data, hashes, starts, ends, np.searchsorted(starts, offsets)


def column_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column in slices: first row, hashes, and the rows' offsets in those hashes."""
    for row, _, hashes, _, _, bounds in text_words(texts):
        yield row, hashes, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter non-empty sequence is one shingle."""
    n = len(words)
    if n == 0:
        return words
    count = max(1, n - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(min(size, n)):
        total = total * BASE + words[k : k + count]
    return mix(total + np.uint64(min(size, n)))


def document_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, its number and its distinct shingle hashes in ascending order."""
    for row, words, bounds in column_words(texts):
        # Shingles of the whole slice; those across a document's end are skipped below.
        rolled = shingles(words, size) if len(words) >= size else None
        for k in range(len(bounds) - 1):
            a, b = bounds[k], bounds[k + 1]
            own = rolled[a : b - size + 1] if b - a >= size else shingles(words[a:b], size)
            yield row + k, np.unique(own)
