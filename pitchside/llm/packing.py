"""Packing of token sequences into training sequences of fixed capacity.

Best fit by minimum bin slack: each sequence takes the longest piece still left
and the combination of other pieces that fills the rest best, found by subset-sum
dynamic programming over bit sets. How pieces fit depends on their lengths only,
so the plan is made from the number of pieces of each length: at most ``capacity``
numbers, however large the corpus. A combination is used as often as its lengths
allow, then the pieces take their places in the plan by their rank within their
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm import tokens, words
from pitchside.session import fresh_path


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one sequence best, the longest piece among
    them. Equally full combinations prefer longer pieces."""
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, take = min(counts[size] - (size == longest), room // size), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((size, take, reach))
            reach |= reach << size * take & mask
            left, take = left - take, take * 2
    used, fill = {longest: 1}, reach.bit_length() - 1
    for size, take, before in reversed(steps):
        if not before >> fill & 1:
            used[size] = used.get(size, 0) + take
            fill -= size * take
    return used


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, as (length, first rank, end rank, pieces per sequence,
    first sequence, offset of the first piece in a sequence)."""
    left, rank, out, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        used = fullest(left, capacity)
        times, offset = min(left[size] // n for size, n in used.items()), 0
        for size, n in used.items():
            out.append((size, rank[size], rank[size] + times * n, n, sequence, offset))
            rank[size] += times * n
            offset += size * n
            left[size] -= times * n
            if not left[size]:
                del left[size]
        sequence += times
    return out


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """The token ids of every document with ``end_id`` behind them, in pieces of at most
    ``capacity``. Of a longer document only the first piece is shorter than that.

    Returns ``id_col`` (bigint), ``piece``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (null unless ``keep_ids``) and ``ids_crc32``, their
    checksum, and the place ``task``, ``nth``: the piece is the nth of its length
    (from 0) in the task that cut it. A null text counts as empty and gives one piece
    with the end id. Other columns are ignored; repeated rows are cut separately.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = tokens.encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, bounds = encoder.encode(part["text"])
                rows = []
                for doc, a, b in zip(part["id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        size, piece = stop - start, own[start:stop]
                        nth = seen[size] = seen.get(size, -1) + 1
                        rows.append((doc, n, start, size, piece.astype(np.int32) if keep_ids else None, tokens.checksum(piece), task, nth))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields, strict=True)], schema=fields)

    fields = pa.schema([(id_col, pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` bigint, piece int, start bigint, length bigint, ids array<int>, ids_crc32 bigint, task int, nth bigint")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each: no two overlap and no
    sequence has a gap. They need the columns ``length`` (1 to ``capacity``), ``task`` and
    ``nth`` of :func:`cut_documents`, and must be stored, since they are read three times.
    An empty table stays empty.
    """
    spark = pieces.sparkSession
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(sizes.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), ["length", "task"])
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # A few rows for each of at most ``capacity`` lengths, so it can be broadcast at any scale.
    places = spark.createDataFrame(plan(counts, capacity), "size bigint, low bigint, high bigint, per bigint, sequence bigint, base bigint")
    rank = F.col("earlier") + F.col("nth")
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & (rank >= F.col("low")) & (rank < F.col("high")))
    k = rank - F.col("low")
    return placed.select(*pieces.columns, (F.col("sequence") + F.floor(k / F.col("per"))).cast("bigint").alias("sequence_id"),
                         (F.col("base") + k % F.col("per") * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each training sequence, from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_texts(docs).drop("ids", "task", "nth")


def pack_texts(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Cut documents with the byte-level tokenizer, store the pieces and pack them."""
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "pieces")
    cut_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json"), capacity=capacity, keep_ids=False).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)
