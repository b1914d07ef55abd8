"""Text fingerprints that stay alike when part of a text changes: context-triggered piecewise hashing.

A hash rolls over the last bytes read.  Where its lowest bits are zero a piece ends, so pieces follow the content and
not its position, and an edit changes only the pieces it touches.  Each piece gives one symbol of the
signature.  The more bits must be zero, the longer the pieces: that number is the block size, chosen so that a
text has at most ``MOST_PIECES``.  A fingerprint has the signatures at this block size and at the next, so texts
whose block sizes differ by one can still be compared, by the edit distance of the signatures at the size both have.

Equal texts have equal fingerprints.  A null text counts as empty.  All of a text is read, at any length.  A text that
repeats one short phrase throughout has only a few contexts; it may share no block size with its edited copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.word_hashes import BASE

# Bytes the rolling hash sees.
WINDOW = 7
MOST_PIECES = 96
# With fewer pieces than this a longer block joins neighbours in pairs: a text of one repeated line has few different contexts.
FEWEST_PIECES = 8
# Two characters of this alphabet make a symbol.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def rolling_hashes(data: bytes) -> np.ndarray:
    """A well mixed 64-bit hash of the last WINDOW bytes at every byte; before the text stand zeros."""
    padded = np.frombuffer(bytes(WINDOW - 1) + data, np.uint8).astype(np.uint64)
    hashes = np.zeros(len(data), np.uint64)
    for i in range(WINDOW):
        hashes = (hashes + padded[i : i + len(data)] + np.uint64(1)) * BASE
    hashes ^= hashes >> np.uint64(32)
    hashes *= BASE
    return hashes ^ (hashes >> np.uint64(29))


def longer_blocks(ends: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Piece ends at the next block size."""
    rest = ends[(hashes[ends] >> np.uint64(min(size, 63))) & np.uint64(1) == 0]
    return rest if len(rest) >= FEWEST_PIECES else ends[1::2]


def signature(ends: np.ndarray, hashes: np.ndarray) -> str:
    """Two characters for each piece, the bytes after the last end included."""
    cuts = np.union1d(ends + 1, [0, len(hashes)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    symbols = ((sums[cuts[1:]] - sums[cuts[:-1]]) * BASE) >> np.uint64(52)
    return "".join(ALPHABET[s >> 6] + ALPHABET[s & 63] for s in symbols.tolist())


def fingerprint_of(data: bytes) -> str:
    """Block size and the signatures at it and at the next one, separated by colons."""
    hashes = rolling_hashes(data)
    ends, size = np.arange(len(data)), 0
    while len(ends) > MOST_PIECES:
        ends, size = longer_blocks(ends, hashes, size), size + 1
    return f"{size}:{signature(ends, hashes)}:{signature(longer_blocks(ends, hashes, size), hashes)}"


def common_symbols(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a row of the table at a time as the bits of one integer."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_places = full
    for symbol in b:
        match = open_places & places.get(symbol, 0)
        open_places = (open_places + match | open_places - match) & full
    return len(a) - open_places.bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 minus the edit distance of the signatures over their joint length; 0 if no block size is common.

    The distance counts inserted and deleted symbols, a replaced one as both.
    """
    if a == b:
        return 1.0
    signatures = []
    for text in (a, b):
        size, *both = text.split(":")
        signatures.append({int(size) + i: [s[k : k + 2] for k in range(0, len(s), 2)] for i, s in enumerate(both)})
    common = signatures[0].keys() & signatures[1].keys()
    if not common:
        return 0.0
    x, y = (s[min(common)] for s in signatures)
    return 2 * common_symbols(x, y) / max(len(x) + len(y), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text."""

    @F.pandas_udf("string")
    def take(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of((t or "").encode()) for t in texts], dtype=object)

    return take(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness_of(x, y) for x, y in zip(left, right)], dtype=float)

    return compare(a, b)
