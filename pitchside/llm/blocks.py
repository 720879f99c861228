"""Questions about keys that occur anywhere in a corpus, asked block by block.

Substring search, language modelling and set joins all need to know something
about a key (a hashed window, word pair or signature) that holds for the whole
corpus: does it occur elsewhere, how often, where first? A row per occurrence
would shuffle many times the size of the text. Instead the documents are dealt
into blocks of a few megabytes. Each block names every key once, however often
it holds it, in one sorted array per bucket of keys. A bucket then sees each key
at most once per block, so a key that a third of all documents share is no
larger there than any other, and the answers travel back to the blocks.

Spark deals out, sorts, spills and repeats the work; the functions given here
see one block or one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block. Its arrays take about twenty times as much memory.
BLOCK_BYTES = 8 << 20


def deal(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` cut to id and text (as ``id`` and ``text``) and dealt into blocks
    by hash, and the number of blocks. Equal rows share a block."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")
    return rows.select(block.alias("block"), "id", "text").repartition("block"), n


def each_block(dealt: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work(block, rows)`` for every block."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        return work(key[0].as_py(), rows)

    return dealt.groupBy("block").applyInArrow(run, schema)


def each_block_with(dealt: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table],
                    schema: str) -> DataFrame:
    """``work(rows, answers)`` for every block that has rows, with the answers given to it."""

    def run(rows: pa.Table, given: pa.Table) -> pa.Table:
        return work(rows, given)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def by_bucket(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted keys fall into, each with its range of keys."""
    bounds = (np.arange(1, n_buckets, dtype=object) * 2**64 // n_buckets).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), slice(int(cuts[b]), int(cuts[b + 1]))


def packed(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()


def unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All arrays of a binary column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def planes(array: np.ndarray) -> bytes:
    """An array's first bytes, then all second bytes and so on, compressed. Bytes that are mostly zero take little then."""
    data = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True) if data else b""


def from_planes(column: pa.ChunkedArray | list[bytes], kind: str) -> np.ndarray:
    """All arrays of a column of :func:`planes`, one after the other."""
    size = np.dtype(kind).itemsize
    data = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd") for x in (column if isinstance(column, list) else column.to_pylist()) if x]
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in data]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def requests(block: int, keys: np.ndarray, n_buckets: int, **more: np.ndarray) -> pa.Table:
    """One row per bucket with the block's sorted, distinct ``keys`` and the columns that belong to them."""
    parts = list(by_bucket(keys, n_buckets))
    columns = {"bucket": pa.array([b for b, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32())}
    for name, array in {"keys": keys, **more}.items():
        # Distances between sorted keys are shorter than the keys.
        columns[name] = pa.array([planes(np.diff(array[s], prepend=array.dtype.type(0)) if name == "keys" else array[s]) for _, s in parts], pa.binary())
    return pa.table(columns)


def each_bucket(asked: DataFrame, answer: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """``answer(rows, keys, row)`` for every bucket: its requests, all their keys
    one after the other, and the request that each key belongs to."""

    def run(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(rows["keys"].slice(i, 1), "<u8"), dtype=np.uint64) for i in range(len(rows))]
        return answer(rows, np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys]))

    return asked.groupBy("bucket").applyInArrow(run, schema)


def per_request(row: np.ndarray, n: int, *arrays: np.ndarray) -> list[list[bytes]]:
    """Arrays in the order of a bucket's keys, cut back into one piece per request."""
    cuts = np.searchsorted(row, np.arange(n + 1))
    return [[packed(a[cuts[i]: cuts[i + 1]]) for i in range(n)] for a in arrays]


def crc_mod(column: str | Column, n: int) -> Column:
    """Remainder of the CRC-32 of a column's text, for repeatable splits; null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("string").cast("binary")) % n


def sampled(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes in the column ``by``. A limit on the hash leaves about
    twice as many to choose from, however many partitions there are."""
    share = min(1.0, (2 * most + 100) / max(1, rows.count()))
    few = rows.where(F.pmod(F.xxhash64(by), F.lit(2**31)) < int(share * 2**31))
    return few.orderBy(F.xxhash64(by), *rows.columns).limit(most)


def member(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is among the sorted known ones, and where."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, at


def repeats(keys: np.ndarray, again: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a bucket's keys: which occur more than once in the corpus, and which request is first by ``order``."""
    by = np.lexsort((*order, keys))
    start = np.ones(len(keys), bool)
    start[1:] = keys[by[1:]] != keys[by[:-1]]
    group = np.cumsum(start) - 1
    many = (np.bincount(group) > 1) | (np.bincount(group, again[by]) > 0) if len(keys) else np.empty(0, bool)
    repeated, first = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[by], first[by] = many[group], start
    return repeated, first


#: Columns of requests that say which keys a block holds more than once.
COUNTED = "bucket int, block int, keys binary, again binary"


def repeated_keys(asked: DataFrame) -> DataFrame:
    """For every block (``block``, ``keys``) those of its keys that occur more than once in the corpus."""

    def answer(rows: pa.Table, keys: np.ndarray, row: np.ndarray) -> pa.Table:
        repeated, _ = repeats(keys, from_planes(rows["again"], "u1"))
        kept, = per_request(row[repeated], len(rows), keys[repeated])
        return pa.table({"block": rows["block"], "keys": pa.array(kept, pa.binary())})

    return each_bucket(asked, answer, "block int, keys binary")
