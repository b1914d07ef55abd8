"""A compressed-index search for words that differ from a given one by a single letter.

The index holds a sorted vocabulary as one text with a delimiter around each word, and keeps for every suffix, in
sorted order, only the letter before it.  All suffixes that start with some pattern are an interval of ranks, and putting a letter
in front of the pattern narrows the interval by two look-ups.  So words are matched from their end to their start.
"""

from __future__ import annotations

import numpy as np

# Words searched for at once, which bounds the memory of a search.
BATCH = 20_000


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All words' code points behind one another, each closed by 0, and where each word ends."""
    codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.flatnonzero(codes == 0)


class WordIndex:
    """Suffix ranks over distinct words in code-point order; no word may hold the character 0."""

    def __init__(self, words: list[str]):
        codes, _ = code_points(["", *words])
        self.letters, symbols = np.unique(codes, return_inverse=True)
        self.words = len(words)
        self.size = len(codes)
        delimiter = symbols == 0
        # Delimiters are told apart by their order, which is that of the words behind them.
        rank = np.where(delimiter, np.cumsum(delimiter) - 1, symbols + self.words)
        step = 1
        while True:
            behind = np.zeros(self.size, np.int64)
            behind[:-step] = rank[step:] + 1
            pair = rank * (2 * self.size + 2) + behind
            order = np.argsort(pair, kind="stable")
            new = np.diff(pair[order], prepend=-1) != 0
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(new) - 1
            if new.all():
                break
            step *= 2
        # One sorted list of (letter before, rank of the suffix) answers every look-up; nothing stands before the first suffix.
        self.width = self.size + 1
        self.before = symbols[order - 1] * self.width + np.arange(self.size)
        self.before[0] = self.size
        self.before.sort()

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of letters in this index; a letter it lacks gets a number that matches nothing."""
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at, len(self.letters))

    def narrow(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals after putting ``symbol`` in front of each pattern; empty ones have low = high."""
        base = symbol * self.width
        return np.searchsorted(self.before, base + low), np.searchsorted(self.before, base + high)

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given word's number and a vocabulary word's, one inserted, deleted or replaced letter apart.

        The last ``exact`` letters of the given word must be the vocabulary word's last ones too; the edit lies before them.
        """
        parts = [self._search(words[i : i + BATCH], exact[i : i + BATCH], i) for i in range(0, len(words), BATCH)]
        none = [np.zeros(0, np.int64)]
        return np.concatenate(none + [p[0] for p in parts]), np.concatenate(none + [p[1] for p in parts])

    def _search(self, words: list[str], exact: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        codes, ends = code_points(words)
        letters = self.symbols(codes)
        length = np.diff(ends, prepend=-1) - 1
        others = np.arange(1, len(self.letters))
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def finish(word: np.ndarray, read: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Match what is left of words that have had their edit."""
            while len(word):
                # The character before a word's first letter is the delimiter of the word before it.
                left = read < length[word]
                symbol = np.where(left, letters[np.where(left, ends[word] - 1 - read, 0)], 0)
                low, high = self.narrow(low, high, symbol)
                some = low < high
                done = some & ~left
                found.append((word[done] + offset, low[done]))
                go = some & left
                word, read, low, high = word[go], read[go] + 1, low[go], high[go]

        word = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.words + 1)
        at = 0
        while len(word):
            left = at < length[word]
            own = np.where(left, letters[np.where(left, ends[word] - 1 - at, 0)], -1)
            may = at >= exact[word]
            # Of a letter's neighbouring copies only the first read is deleted, and none is inserted before one.
            last = letters[np.where(may & (at > exact[word]), ends[word] - at, 0)]
            delete = may & left & ((at == exact[word]) | (last != own))
            finish(word[delete], np.full(delete.sum(), at + 1), low[delete], high[delete])
            rows = np.repeat(np.flatnonzero(may), len(others))
            symbol = np.tile(others, may.sum())
            rows, symbol = rows[symbol != own[rows]], symbol[symbol != own[rows]]
            new_low, new_high = self.narrow(low[rows], high[rows], symbol)
            some = new_low < new_high
            rows, new_low, new_high = rows[some], new_low[some], new_high[some]
            finish(word[rows], np.full(len(rows), at), new_low, new_high)
            replace = left[rows]
            finish(word[rows[replace]], np.full(replace.sum(), at + 1), new_low[replace], new_high[replace])
            word, low, high, own = word[left], low[left], high[left], own[left]
            low, high = self.narrow(low, high, own)
            some = low < high
            word, low, high = word[some], low[some], high[some]
            at += 1
        return tuple(np.concatenate([np.zeros(0, np.int64)] + [f[i] for f in found]) for i in (0, 1))
