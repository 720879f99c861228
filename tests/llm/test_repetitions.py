"""Periodic runs against a plain search, on invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchside.llm import repetitions

SCHEMA = "doc_id long, text string, runs string, n_words int"


def plain_runs(text: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of 12 or more, by trying every period everywhere."""
    out = {}
    for q in range(1, len(text) // 2 + 1):
        i = 0
        while i < len(text) - q:
            j = i
            while j < len(text) - q and text[j] == text[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                out.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((a, b - a, q) for (a, b), q in out.items()), key=lambda r: (r[0], r[2]))


def texts():
    draw = random.Random(11)
    out = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 500, ["a", "b"] * 6, list("abcabcabcabcab"), list("aab" * 20 + "aac" * 20)]
    for _ in range(150):
        words = draw.choices("ab" if draw.random() < 0.3 else "abcdefghij", k=draw.randrange(200))
        for _ in range(draw.randrange(4)):
            at, size = draw.randrange(len(words) + 1), draw.choice([1, 2, 3, 5, 7, 8, 12, 16, 31, 40])
            words[at:at] = ([str(draw.randrange(9)) for _ in range(size)] * 8)[: draw.randrange(2 * size, 8 * size + 1)]
        out.append(words)
    return out


def test_runs_are_those_of_a_plain_search(spark):
    rows = [*enumerate(texts()), (900, None), (901, None), (5, ["a"] * 30), (None, ["b"] * 13)]
    frame = spark.createDataFrame([(i, None if t is None else " \n".join(t), "x", 1) for i, t in rows], SCHEMA).repartition(3)
    want = []
    for i, text in rows:
        found = plain_runs(text or [])
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        want.append((i, len(text or []), found, " ".join(w for k, w in enumerate(text or []) if k not in gone)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetitions.find_runs(frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repetitions.find_runs(frame.limit(0)).count() == 0


def test_long_text_with_long_periods():
    draw = np.random.default_rng(1)
    part = draw.integers(0, 2**63, 30_000, dtype=np.uint64)
    text = np.concatenate([np.arange(7, dtype=np.uint64), np.tile(part, 3), np.full(50_000, 5, np.uint64)])
    assert repetitions.runs(text, len(text)).tolist() == [[7, 90_007, 30_000], [90_007, 140_007, 1]]


@pytest.mark.parametrize(("size", "low", "high"), [(3, 1, 7), (8, 16, 31)])
def test_blocks_are_found_again_without_rounding(size, low, high):
    draw = np.random.default_rng(2)
    text = draw.choice([3, 5, repetitions.PRIME - 1], 400).astype(np.uint64)
    starts = np.arange(0, 300, size)
    want = [(t, d) for t in starts for d in range(low, high + 1) if (text[t: t + size] == text[t + d: t + d + size]).all()]
    assert list(zip(*(x.tolist() for x in repetitions.occurrences(text, starts, size, low, high)))) == want


def test_summary_names_the_longest_run(spark):
    rows = [(1, "x " + "a b " * 7 + "y " + "c " * 14), (2, "no runs"), (3, None)]
    got = {r.doc_id: r for r in repetitions.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 1, 14, 2, 7000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None)
    # SHA-256 of nothing.
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
