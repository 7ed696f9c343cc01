"""Static range asymmetric numeral system (rANS) for blocks of token ids.

All blocks share one frequency table.  A block deals its tokens to interleaved
lanes that are coded side by side as array operations.  Every few steps it
records the lanes' states, a checkpoint, from which a reader can start without
the part before.  A checksum covers the tokens.

A block is, little-endian: magic ``TANS``; unsigned 32-bit numbers for tokens,
lanes, steps between checkpoints, words and the CRC-32 of the tokens; for each
checkpoint the 32-bit offset of its first word and a 64-bit state per lane; the
32-bit words.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

MAGIC = b"TANS"
HEADER = "<4s5I"
# Frequencies add up to 2 ** SCALE, so vocabularies may have up to that many tokens.
SCALE = 20
LANES = 1024
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)
_SLOT = np.uint64((1 << SCALE) - 1)


class Table(NamedTuple):
    """Frequency and first slot of each token, and the token of each slot."""

    frequency: np.ndarray
    first: np.ndarray
    token: np.ndarray


def frequency_table(counts: np.ndarray) -> Table:
    """Scale token counts to frequencies that add up to 2 ** SCALE, at least 1 for every token seen."""
    counts = np.asarray(counts, dtype=np.float64)
    seen = counts > 0
    if int(seen.sum()) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} different tokens")
    frequency = np.zeros(len(counts), dtype=np.int64)
    if seen.any():
        room = (1 << SCALE) - int(seen.sum())
        frequency[seen] = 1 + np.floor(counts[seen] / counts.sum() * room).astype(np.int64)
        frequency[int(np.argmax(counts))] += (1 << SCALE) - int(frequency.sum())
    first = np.concatenate([[0], np.cumsum(frequency)[:-1]]) if len(frequency) else frequency
    token = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)
    return Table(frequency.astype(np.uint64), first.astype(np.uint64), token)


def encode(tokens: np.ndarray, table: Table) -> bytes:
    """Code one block of token ids."""
    tokens = np.ascontiguousarray(tokens, dtype="<u4")
    lanes = int(np.clip(len(tokens) // 64, 1, LANES))
    steps = -(-len(tokens) // lanes)
    state = np.full(lanes, _LOW, dtype=np.uint64)
    words, written, checkpoints = [], 0, []
    for step in range(steps - 1, -1, -1):
        now = tokens[step * lanes : (step + 1) * lanes]
        f, x = table.frequency[now], state[: len(now)]
        full = x >= f << np.uint64(63 - SCALE)
        if full.any():
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(now)] = (quotient << _SCALE) + (x - quotient * f) + table.first[now]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    starts = b"".join(struct.pack("<I", written - at) + s.astype("<u8").tobytes() for at, s in reversed(checkpoints))
    header = struct.pack(HEADER, MAGIC, len(tokens), lanes, CHECKPOINT_STEPS, len(stream), zlib.crc32(tokens.tobytes()))
    return header + starts + stream.tobytes()


def decode(block: bytes, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Tokens ``first`` to ``last`` of a block, from the nearest checkpoint on.

    Reading a whole block checks its checksum.
    """
    magic, n, lanes, every, length, checksum = struct.unpack_from(HEADER, block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, dtype="<u4")
    steps = -(-n // lanes)
    size = 4 + 8 * lanes
    start = first // lanes // every
    at = struct.calcsize(HEADER) + start * size
    word = struct.unpack_from("<I", block, at)[0]
    state = np.frombuffer(block, "<u8", lanes, at + 4).astype(np.uint64)
    stream = np.frombuffer(block, "<u4", length, struct.calcsize(HEADER) + -(-steps // every) * size).astype(np.uint64)
    begin = start * every * lanes
    out = np.empty(last - begin, dtype="<u4")
    for place in range(begin, last, lanes):
        active = min(lanes, n - place)
        x = state[:active]
        slot = x & _SLOT
        tokens = table.token[slot]
        x = table.frequency[tokens] * (x >> _SCALE) + slot - table.first[tokens]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | stream[word : word + len(empty)]
        word += len(empty)
        state[:active] = x
        out[place - begin : place - begin + lanes] = tokens[: last - place]
    if first == 0 and last == n and zlib.crc32(out.tobytes()) != checksum:
        raise ValueError("token block is damaged")
    return out[first - begin :]
