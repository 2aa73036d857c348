"""Static range asymmetric numeral coding of token ids in independent interleaved blocks.

One frequency table serves all blocks. A block codes its ids in rows of `lanes` ids; lane j
codes every row's j-th id with its own 64-bit state, so numpy handles a row at a time. A
lane whose state grows too large gives its low 32 bits to the block's word stream. Encoding
runs backwards, decoding forwards; every `CHECKPOINT_ROWS` rows the encoder notes all lane
states and the place in the stream, and a decoder can start at any of these.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: States stay in [LOW, LOW * 2**32); frequencies add up to 2**SCALE_BITS.
LOW = np.uint64(1 << 31)
SCALE_BITS = 20
LANES = 2048
CHECKPOINT_ROWS = 32
WORD = np.uint64(32)


@dataclass
class Table:
    """Scaled frequencies of all ids, their running sums, and the id of every slot."""

    freq: np.ndarray
    start: np.ndarray
    slots: np.ndarray


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**SCALE_BITS, at least one for every id that occurs."""
    total, target = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.uint64)
    if np.count_nonzero(counts) > target:
        raise ValueError("more distinct ids than frequency slots")
    share = (target - np.count_nonzero(counts)) / total
    freq = np.where(counts > 0, 1 + np.floor(counts * share), 0).astype(np.uint64)
    freq[np.argmax(freq)] += np.uint64(target) - freq.sum()
    return freq


def table(freq: np.ndarray) -> Table:
    start = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64) if len(freq) else freq
    return Table(freq, start, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64)))


def encode(ids: np.ndarray, t: Table, lanes: int = LANES) -> dict:
    """A block of ids as its word stream, final states, checkpoints and checksum."""
    x = np.full(lanes, LOW, np.uint64)
    words: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    freq, start = t.freq[ids], t.start[ids]
    shift = np.uint64(63 - SCALE_BITS)
    rows, written = -(-len(ids) // lanes), 0
    for row in range(rows - 1, -1, -1):
        f, c = freq[row * lanes : (row + 1) * lanes], start[row * lanes : (row + 1) * lanes]
        s = x[: len(f)]
        full = s >= (f << shift)
        out = s[full]
        if len(out):
            words.append(out.astype(np.uint32)[::-1])
            written += len(out)
            s[full] = out >> WORD
        q = s // f
        s[:] = (q << np.uint64(SCALE_BITS)) + (s - q * f) + c
        if row and row % CHECKPOINT_ROWS == 0:
            marks.append((written, x.copy()))
    stream = np.concatenate(words)[::-1] if words else np.empty(0, np.uint32)
    payload = stream.astype("<u4").tobytes()
    places = np.array([written - w for w, _ in marks[::-1]], "<i8").tobytes()
    states = b"".join(s.astype("<u8").tobytes() for s in [x, *(m for _, m in marks[::-1])])
    return {
        "n_ids": len(ids), "lanes": lanes, "words": payload, "states": states, "places": places,
        "checksum": zlib.crc32(states, zlib.crc32(payload)),
    }


def decode(block: dict, t: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids `first` to `last` (exclusive) of a block, from the nearest checkpoint before them."""
    if zlib.crc32(block["states"], zlib.crc32(block["words"])) != block["checksum"]:
        raise ValueError("damaged block: checksum differs")
    lanes, n = block["lanes"], block["n_ids"]
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, np.uint32)
    stream = np.frombuffer(block["words"], "<u4")
    places = np.concatenate([[0], np.frombuffer(block["places"], "<i8")])
    mark = first // lanes // CHECKPOINT_ROWS
    x = np.frombuffer(block["states"], "<u8", lanes, mark * lanes * 8).copy()
    at, begin = int(places[mark]), mark * CHECKPOINT_ROWS * lanes
    out = np.empty(last - begin, np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for i in range(begin, last, lanes):
        s = x[: min(lanes, n - i)]
        slot = s & mask
        ids = t.slots[slot]
        out[i - begin : i - begin + lanes] = ids[: last - i]
        s[:] = t.freq[ids] * (s >> np.uint64(SCALE_BITS)) + slot - t.start[ids]
        low = s < LOW
        k = int(np.count_nonzero(low))
        if k:
            s[low] = (s[low] << WORD) | stream[at : at + k]
            at += k
    return out[first - begin :]
