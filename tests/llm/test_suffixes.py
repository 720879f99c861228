"""Removal of shared byte strings against a plain version, on invented texts."""

from __future__ import annotations

import random

import pytest

from pitchside.llm import suffixes

SCHEMA = "doc_id long, text string, block int, kept string"


def rows() -> list[tuple[int | None, str | None]]:
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefgh é中", k=n))
    shared, out = [letters(draw.choice([49, 50, 51, 60, 120, 400])) for _ in range(12)], []
    for _ in range(150):
        parts = [letters(draw.randrange(80))]
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            at = draw.randrange(0, 40)
            parts += [passage[at:] if draw.random() < 0.4 else passage, letters(draw.randrange(70))]
        out.append("".join(parts))
    out += draw.choices(out, k=20) + [None, "", "x", "y" * 49, "y" * 50, "y" * 3000, "y" * 51, shared[-1]]
    pairs = list(enumerate(out))
    # Rows that share an id or have none.
    return pairs + [(3, out[7]), (3, out[7]), (None, out[9]), (None, out[9] + letters(90)), (None, letters(70))]


def plain(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    order, first, out = (lambda i: 10**9 if i is None else i), {}, []
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            key = data[s: s + length]
            first[key] = min(first.get(key, 10**9), order(i))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s: s + length]] < order(i):
                gone[s: s + length] = b"\1" * length
        spans = bytes(gone).replace(b"\0", b" ").split()
        out.append((i, len(data), sum(gone), len(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize(("length", "block_bytes"), [(50, 3000), (50, 1 << 20), (64, 9000)])
def test_shared_strings_go(spark, length, block_bytes):
    made = rows()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in made], SCHEMA).repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_shared(frame, length=length, block_bytes=block_bytes).collect()]
    assert sorted(got, key=str) == sorted(plain(made, length), key=str)


def test_nothing_in_nothing_out(spark):
    assert suffixes.remove_shared(spark.createDataFrame([], SCHEMA)).count() == 0
