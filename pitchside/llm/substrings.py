"""Removal of passages that occur earlier in the corpus.

A passage of ``length`` words is repeated when the same words in the same order
also start earlier, in a document with a smaller id or further up in the same
one. Every word that a repeated passage covers goes.

Comparing all passages would mean hashing and shuffling one per word. A
difference cover avoids that: with the places {0, 1, 3, 9} modulo 13, any two
occurrences of a passage have a common offset below 13 at which both stand on
such a place. So only the shorter windows at these places (anchors) are compared
over the corpus. Passages around an anchor that occurs twice are then extended to
full length and traced to their first occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import blocks, words

#: Perfect difference sets by period: every remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_NO_ID = np.iinfo(np.int64).max


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The widest period that leaves anchors of at least a third of the passage."""
    period = max(p for p in COVERS if p == 1 or 3 * (length - p + 1) >= length)
    return period, COVERS[period]


def _read(rows: pa.Table) -> tuple[pa.Table, words.Words]:
    """The rows of a block in order of id (null last, then by text) and their words."""
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    return rows, words.split_words(rows["text"], words.NOT_SPACE, lower=False)


def _anchors(found: words.Words, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places and hashes of the anchors of all texts that hold a passage; the period."""
    period, cover = cover_for(length)
    size = length - period + 1
    place = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], found.counts)
    at = words.whole_windows(found.first, size)
    at &= np.isin(np.arange(period), cover)[place[: len(at)] % period]
    at &= np.repeat(found.counts >= length, found.counts)[: len(at)]
    at = np.flatnonzero(at)
    return at, words.window_hashes(found.hashes, size)[at] if len(at) else np.empty(0, np.uint64), period


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                   block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Every document without the words of passages that start earlier in the corpus.

    Returns ``id_col`` (bigint), ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces. Words are runs of anything but ASCII
    white space, compared unchanged. Passages are judged on the documents as given.

    - A null or empty text has no words and ``kept`` is empty.
    - A document shorter than ``length`` words keeps all its words.
    - Of equal documents the one with the smallest id stays whole. Rows that share
      an id count as separate documents, in order of text; a null id comes last.
    - Other columns of ``docs`` are ignored, whatever their names.
    """
    dealt, n = blocks.deal(docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col, block_bytes)

    def ask_anchors(block: int, rows: pa.Table) -> pa.Table:
        _, found = _read(rows)
        keys, count = np.unique(_anchors(found, length)[1], return_counts=True)
        return blocks.requests(block, keys, n, again=(count > 1).astype(np.uint8))

    def ask_passages(rows: pa.Table, given: pa.Table) -> pa.Table:
        if not len(rows):
            return blocks.requests(0, np.empty(0, np.uint64), n, owner=np.empty(0, np.int64), again=np.empty(0, np.uint8))
        block = rows["block"][0].as_py()
        rows, found = _read(rows)
        at, keys, period = _anchors(found, length)
        near = np.zeros(len(found.hashes) + period + 1, np.int64)
        near[at[blocks.member(keys, np.sort(blocks.unpacked(given["keys"], "<u8")))[0]] + 1] = 1
        near = np.cumsum(near)
        whole = words.whole_windows(found.first, length)
        start = np.flatnonzero(whole & (near[period: period + len(whole)] > near[: len(whole)]))
        passages = words.window_hashes(found.hashes, length)[start] if len(start) else np.empty(0, np.uint64)
        keys, first, count = np.unique(passages, return_index=True, return_counts=True)
        ids = rows["id"].fill_null(_NO_ID).to_numpy()
        return blocks.requests(block, keys, n, owner=ids[found.texts()[start[first]]], again=(count > 1).astype(np.uint8))

    def first_passages(rows: pa.Table, keys: np.ndarray, row: np.ndarray) -> pa.Table:
        block = rows["block"].to_numpy()[row]
        repeated, first = blocks.repeats(keys, blocks.from_planes(rows["again"], "u1"), block, blocks.from_planes(rows["owner"], "<i8"))
        keys, first = blocks.per_request(row[repeated], len(rows), keys[repeated], first[repeated])
        return pa.table({"block": rows["block"], "keys": pa.array(keys, pa.binary()), "first": pa.array(first, pa.binary())})

    def cut(rows: pa.Table, given: pa.Table) -> pa.Table:
        rows, found = _read(rows)
        known = blocks.unpacked(given["keys"], "<u8")
        by = np.argsort(known)
        known, ours = known[by], blocks.unpacked(given["first"], "?")[by]
        start = np.flatnonzero(words.whole_windows(found.first, length))
        passages = words.window_hashes(found.hashes, length)[start] if len(start) else np.empty(0, np.uint64)
        hit, at = blocks.member(passages, known)
        start, at = start[hit], at[hit]
        seen, first = np.unique(at, return_index=True)
        later = np.ones(len(start), bool)
        later[first[ours[seen]]] = False
        covered = np.zeros(len(found.hashes) + length + 1, np.int64)
        covered[start[later]] += 1
        covered[start[later] + length] -= 1
        keep = np.cumsum(covered)[: len(found.hashes)] == 0
        return pa.table({
            id_col: rows["id"], "n_words": found.counts,
            "n_removed": found.counts - _sums(keep, found.first), "kept": joined(found, keep),
        })

    anchors = blocks.repeated_keys(blocks.each_block(dealt, ask_anchors, blocks.COUNTED))
    asked = blocks.each_block_with(dealt, anchors, ask_passages, "bucket int, block int, keys binary, owner binary, again binary")
    passages = blocks.each_bucket(asked, first_passages, "block int, keys binary, first binary")
    return blocks.each_block_with(dealt, passages, cut, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string")


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of flagged words of each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[first[1:]] - total[first[:-1]]


def joined(found: words.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    kept = np.concatenate([[0], np.cumsum(keep)])[found.first]
    starts, stops = found.starts[keep], found.ends[keep].copy()
    # All but a text's last word take the byte behind them along, as the space.
    follows = np.ones(len(stops), bool)
    follows[kept[1:][np.diff(kept) > 0] - 1] = False
    raw = found.raw.copy()
    raw[stops[follows]] = 0x20
    stops[follows] += 1
    step = np.zeros(len(raw) + 1, np.int8)
    step[starts] = 1
    step[stops] -= 1
    sizes = np.concatenate([[0], np.cumsum(stops - starts)])[kept]
    data = raw[np.cumsum(step[:-1], dtype=np.int8).view(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(kept) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left, with a digest of the remaining text, when
    passages of 20 words that start earlier in the corpus are removed."""
    out = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
