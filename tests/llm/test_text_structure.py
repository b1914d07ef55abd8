"""Periodic runs, fingerprints and spelling groups on small made-up rows, against plain searches."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripmart.llm import spelling
from tripmart.llm.fingerprints import fingerprint
from tripmart.llm.periodic_runs import find_runs, lyndon_lengths
from tripmart.llm.word_index import WordIndex


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                shorter = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
                if length >= max(6, 4 * period) and not shorter:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_match_their_definition():
    chance = random.Random(5)
    for _ in range(500):
        s = [chance.randrange(chance.randint(1, 3)) for _ in range(chance.randint(0, 14))]
        ends = [max(e for e in range(i + 1, len(s) + 1) if all(s[i:e] < s[k:e] for k in range(i + 1, e))) for i in range(len(s))]
        assert lyndon_lengths(s) == [e - i for i, e in enumerate(ends)]


def test_runs_match_a_plain_search():
    chance = random.Random(6)
    for _ in range(1000):
        edges = [[chance.choice([b"a", b"b"]) for _ in range(chance.randint(0, 12))] for _ in range(2)]
        unit = [chance.choice([b"a", b"b", b"c"]) for _ in range(chance.randint(1, 5))]
        words = edges[0] + unit * chance.randint(0, 7) + unit[: chance.randint(0, 3)] + edges[1]
        assert find_runs(words) == plain_runs(words)


def prints(docs):
    return docs.select("doc_id", fingerprint(F.col("text")).alias("print"))


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_word_index_finds_all_words_one_edit_away():
    chance = random.Random(7)
    for _ in range(100):
        words = sorted({"".join(chance.choices("abc"[: chance.randint(1, 3)], k=chance.randint(1, 7))) for _ in range(40)})
        for exact in range(3):
            asked = [w for w in [*words, "zab"] if len(w) >= exact]
            left, right = WordIndex(words).one_edit_away(asked, np.full(len(asked), exact))
            expected = [
                (w, v) for w in asked for v in words if v[len(v) - exact :] == w[len(w) - exact :] and len(v) >= exact and one_apart(w[: len(w) - exact], v[: len(v) - exact])
            ]
            assert sorted((asked[i], words[j]) for i, j in zip(left, right)) == sorted(expected)
