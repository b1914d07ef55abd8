"""Words of many texts at once, hashed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Texts are handled in slices of about this many bytes, so that memory does not follow the batch.
SLICE_BYTES = 1 << 20

# Bytes that belong to a word: ASCII letters and digits, and all of any other script.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about SLICE_BYTES together; one long text is a range of its own."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= SLICE_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, each closed by a line feed, and the position where each begins."""
    encoded = [(t or "").encode() for t in texts]
    starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), starts


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


class SpanHashes:
    """64-bit hashes of any spans of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE)
        powers[0] = 1
        self.inverse = np.full(len(data) + 1, INVERSE)
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverse[starts] * BASE
        return mixed ^ (mixed >> np.uint64(29))
