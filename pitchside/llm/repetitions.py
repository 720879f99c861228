"""Runs: stretches of a text in which a passage repeats itself back to back.

A stretch of words has period q if words q apart are equal. A run is such a stretch, at
least two periods long, that no neighbouring word can join. Comparing every pair of
words would find them, at a cost that grows with the square of a text. Instead the
text is cut into blocks, anew at each doubling of the block size. A run with a period of two
to four blocks holds a whole block that occurs again one period later. Where that is,
a convolution tells: the sum of squared differences between the block and every
stretch of the words behind it is zero exactly where they agree. It is computed in
integers modulo a prime by a number-theoretic transform, so nothing is rounded. Each
distance found is then extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm import substrings, words

#: A prime with roots of unity of every order up to 2 ** 27, and a generator of its units.
PRIME, _GENERATOR = 15 * 2**27 + 1, 31
#: Numbers that one batch of transforms holds.
_AT_ONCE = 1 << 20


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@cache
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * ``half``."""
    root = pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    step, out = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
    while len(out) < half:
        out = np.concatenate([out, _reduced(out * np.uint64(pow(step, len(out), PRIME)))])
    return out


def _forward(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pair = rows.reshape(len(rows), -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1]
        rows = np.stack([_reduced(a + b), _reduced((a + np.uint64(PRIME) - b) * _powers(half, False))], 2).reshape(rows.shape)
        half //= 2
    return rows


def _backward(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`_forward` turned into these."""
    half = 1
    while half < rows.shape[1]:
        pair = rows.reshape(len(rows), -1, 2, half)
        a, b = pair[:, :, 0], _reduced(pair[:, :, 1] * _powers(half, True))
        rows = np.stack([_reduced(a + b), _reduced(a + np.uint64(PRIME) - b)], 2).reshape(rows.shape)
        half *= 2
    return _reduced(rows * np.uint64(pow(rows.shape[1], -1, PRIME)))


def occurrences(text: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``size`` numbers and distances from ``low`` to ``high`` at which the
    block occurs again, by squared differences modulo the prime. About one in 2 * 10**9
    other distances is reported too. ``text`` needs ``high`` + ``size`` numbers behind the last block."""
    reach = high - low + size
    length = 1 << max(1, (reach - 1).bit_length())
    found, distance = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(starts), max(1, _AT_ONCE // length)):
        own = starts[at: at + max(1, _AT_ONCE // length)]
        block, window = np.zeros((2, len(own), length), np.uint64)
        block[:, :size] = text[own[:, None] + np.arange(size)[::-1]]
        window[:, :reach] = text[own[:, None] + low + np.arange(reach)]
        product = _backward(_reduced(_forward(block) * _forward(window)))[:, size - 1: reach]
        square = np.cumsum(np.pad(_reduced(window[:, :reach] ** 2), ((0, 0), (1, 0))), 1)
        squares = square[:, size:] - square[:, :-size] + _reduced(block ** 2).sum(1)[:, None]
        row, place = np.nonzero(_reduced(squares) == _reduced(2 * product))
        found.append(own[row])
        distance.append(place + low)
    return np.concatenate(found), np.concatenate(distance)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers from the start on are equal."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at: at + step] != b[at: at + step]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), step * 4
    return at


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Block size and periods (from, to) of each scale, for texts of up to ``longest`` words."""
    low = 1
    while 2 * low <= longest:
        yield max(3, low // 2), low, 2 * low - 1
        low *= 2


def runs(text: np.ndarray, longest: int, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` (12 or more) numbers, as rows of start, end and smallest period in
    order of start, then period. ``longest`` bounds their length."""
    n = len(text)
    # Distance to where the next three numbers occur again. A block with any that do not in its reach occurs nowhere.
    threes = words.window_hashes(text, 3)
    by = np.argsort(threes, kind="stable")
    again, same = np.zeros(n, np.int64), threes[by[1:]] == threes[by[:-1]]
    again[: len(threes)] = n
    again[by[:-1][same]] = (by[1:] - by[:-1])[same]
    small = _reduced(text)
    known: list[tuple[int, int, int]] = []
    for size, low, high in _scales(longest):
        starts = np.flatnonzero(again[: n // size * size].reshape(-1, size)[:, : size - 2].max(1, initial=0) <= high) * size
        if not len(starts):
            continue
        if len(small) < n + high + size:
            small = np.concatenate([small, np.zeros(2 * (high + size), np.uint64)])
        at, distance = occurrences(small, starts, size, low, high)
        # Two equal blocks within a run of a period that divides their distance tell nothing new.
        new = np.ones(len(at), bool)
        for start, end, period in known if len(at) else ():
            if end - start >= low + size:
                inside = slice(*np.searchsorted(at, [start, end]))
                new[inside] &= (distance[inside] % period > 0) | (at[inside] + distance[inside] + size > end)
        by = np.lexsort((at[new], distance[new]))
        at, distance = at[new][by], distance[new][by]
        i = 0
        while i < len(at):
            t, q = int(at[i]), int(distance[i])
            right = t + _agree(text[t: n - q], text[t + q:])
            i += 1
            if right < t + size:
                continue
            left = t - _agree(text[:t][::-1], text[q: t + q][::-1])
            if right + q - left >= max(shortest, 2 * q):
                known.append((left, right + q, q))
            # Later blocks of this stretch lead to it again.
            i += int(np.searchsorted(at[i: np.searchsorted(distance, q, "right")], right - size, "right"))
    # Of equal stretches the smallest period came first.
    first = {run[:2]: run for run in reversed(known)}
    return np.array(sorted(first.values(), key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 12) -> DataFrame:
    """The runs of every document and its text without their repetitions.

    Returns ``id_col`` (bigint), ``n_words``, ``runs`` (``start`` in words from 0, ``length`` and smallest
    ``period``, in order of start, then period) and ``collapsed``: of each run the first period
    stays, and single spaces separate the words that are left. Words are runs of anything but
    ASCII white space, compared unchanged. A run has at least ``shortest`` words and two periods.

    - A null or empty text has no words, no runs and an empty ``collapsed``.
    - Rows are judged one by one, so repeated rows and ids give repeated results.
    - Other columns of ``docs`` are ignored, whatever their names.
    - One text is held whole, at about 60 times its size.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", 4 << 20):
                found = words.split_words(part["text"], words.NOT_SPACE, lower=False)
                # A number of its own behind each text keeps runs from crossing into the next.
                ends = words.mix(np.arange(1, len(part) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                start, end, period = runs(np.insert(found.hashes, found.first[1:], ends), int(found.counts.max()), shortest).T
                owner = np.searchsorted(found.first[1:] + np.arange(1, len(part) + 1), start, "right")
                covered = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(covered, start - owner + period, 1)
                np.add.at(covered, end - owner, -1)
                flat = pa.StructArray.from_arrays([pa.array(start - owner - found.first[owner]), pa.array(end - start), pa.array(period)], fields=list(kind.value_type))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)), flat)
                kept = substrings.joined(found, np.cumsum(covered)[:-1] == 0)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found.counts), lists, kept], names=[id_col, "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest one (the first of equals, null without
    runs) and digests of all its runs and of the text without repetitions."""
    found = find_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.select("doc_id", "n_words", F.size("runs").cast("bigint").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.floor(1000 * F.col("most.length") / -F.col("most.period")).alias("exponent_milli"), F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
