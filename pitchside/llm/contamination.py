"""Benchmark passages in training documents.

Documents and benchmark items are winnowed: of every few consecutive word
k-grams only the smallest hash is kept. Two texts that share a whole window of
words share all its k-grams and thus its smallest one, so comparing these
fingerprints misses no shared window. Items that share a fingerprint with a
block of documents are then compared with them window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import blocks, words

#: Fingerprints of benchmark items that are broadcast at most, 16 bytes each. More are joined by a shuffle.
BROADCAST_FINGERPRINTS = 2_000_000


def _split(texts: pa.ChunkedArray | pa.Array) -> words.Words:
    return words.split_words(texts, words.ALPHANUMERIC, lower=True)


def fingerprints(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest k-gram hash of every window of words, and the text of each."""
    gram = (window + 1) // 2
    whole = words.whole_windows(found.first, window)
    hashes = words.window_hashes(found.hashes, gram)
    smallest = hashes[: len(whole)].copy()
    for i in range(1, window - gram + 1):
        np.minimum(smallest, hashes[i: i + len(whole)], out=smallest)
    return words.mix(smallest[whole] + np.uint64(window)), found.texts()[: len(whole)][whole]


def _windows(found: words.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every window of words that lies in one text."""
    start = np.flatnonzero(words.whole_windows(found.first, window))
    return start, words.window_hashes(found.hashes, window)[start] if len(start) else np.empty(0, np.uint64)


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", window: int = 10, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words that covers.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower
    case. A document repeats an item when it holds ``window`` consecutive words of it, or
    all words of a shorter item. Returns ``id_col`` (bigint), ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (ids as text, sorted, each once) and ``spans`` (first
    and last place, from 0, of every run of such words).

    A null or wordless text repeats nothing and a null or wordless item is never found. A
    null item id counts as empty text. Repeated rows are reported separately. Other columns
    of either table are ignored, whatever their names.
    """
    dealt, _ = blocks.deal(docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col, block_bytes)
    items = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("words")).where("words is not null").distinct()

    def item_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _split(batch["words"])
            for size in np.unique(np.minimum(found.counts, window)):
                if size:
                    keys, text = fingerprints(found, int(size))
                    own = np.minimum(found.counts, window)[text] == size
                    keys, text = keys[own], text[own]
                    yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(text)), pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int32))], names=["item", "key", "size"])

    known = items.mapInArrow(item_keys, "item string, key bigint, size int").distinct()
    sizes = {r["size"]: r["count"] for r in known.groupBy("size").count().collect()}  # at most ``window`` rows
    if sum(sizes.values()) <= BROADCAST_FINGERPRINTS:
        known = F.broadcast(known)

    def doc_keys(block: int, rows: pa.Table) -> pa.Table:
        found = _split(rows["text"])
        keys = np.unique(np.concatenate([np.empty(0, np.uint64), *(fingerprints(found, s)[0] for s in sizes)]))
        return pa.table({"block": pa.array([block], pa.int32()), "keys": pa.array([keys.view(np.int64)], pa.list_(pa.int64()))})

    asked = blocks.each_block(dealt, doc_keys, "block int, keys array<bigint>").select("block", F.explode("keys").alias("key"))
    near = asked.join(known, "key").select("block", "item").distinct().join(items, "item").select("block", "item", "words")

    def compare(rows: pa.Table, given: pa.Table) -> pa.Table:
        found, theirs = _split(rows["text"]), _split(given["words"])
        covered = np.zeros(len(found.hashes) + window + 1, np.int64)
        doc_of, pairs = found.texts(), [np.empty((0, 2), np.int64)]
        sizes_there = np.minimum(theirs.counts, window)
        for size in map(int, np.unique(sizes_there[sizes_there > 0])):
            place, keys = _windows(theirs, size)
            item = theirs.texts()[place]
            own = sizes_there[item] == size
            by = np.argsort(keys[own])
            keys, item = keys[own][by], item[own][by]
            start, ours = _windows(found, size)
            low, high = np.searchsorted(keys, ours), np.searchsorted(keys, ours, "right")
            hit = high > low
            start, low, high = start[hit], low[hit], high[hit]
            covered[start] += 1
            covered[start + size] -= 1
            # Each document and distinct window once, then all items that hold the window.
            seen = np.unique(np.stack([doc_of[start], low, high], 1), axis=0)
            count = seen[:, 2] - seen[:, 1]
            at = np.repeat(seen[:, 1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            pairs.append(np.unique(np.stack([np.repeat(seen[:, 0], count), item[at]], 1), axis=0))
        hit = np.cumsum(covered)[: len(found.hashes)] > 0
        names, lists = given["item"].to_pylist(), [set() for _ in range(len(rows))]
        for doc, item in np.concatenate(pairs).tolist():
            lists[doc].add(names[item])
        total, spans = np.concatenate([[0], np.cumsum(hit)]), []
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).tolist() if total[b] > total[a] else []
            spans.append([{"first": i, "last": j - 1} for i, j in zip(edges[::2], edges[1::2])])
        return pa.table({id_col: rows["id"], "n_words": found.counts, "n_hit": total[found.first[1:]] - total[found.first[:-1]],
                         "items": pa.array([sorted(x) for x in lists], pa.list_(pa.string())),
                         "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))})

    return blocks.each_block_with(dealt, near, compare, f"`{id_col}` bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<first: bigint, last: bigint>>")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of their ids."""
    out = find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                      F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
