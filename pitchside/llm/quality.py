"""Text quality from learned subword embeddings.

Every word, pair of words and run of three or five bytes has a learned vector, found
by hash. A document is the mean of its vectors, and a softmax over it gives the
quality. The vectors are trained on a sample of labelled documents by stochastic
gradient descent. Since mean and softmax input are linear, scoring needs one number
per vector, so whole documents are scored at the speed of reading them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from pitchside.llm import blocks, words

BUCKETS = 1 << 17
#: Most bytes of text that are looked at together. Their arrays take up to fifty times as much memory.
SLICE_BYTES = 2 << 20
_RUNS = (3, 5)
_REPEATED = np.uint64(77)


def features(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams, one array per kind, each with the offsets where texts begin."""
    raw, bounds = words.text_bytes(texts)
    found = words.split_words(texts, words.NOT_SPACE, lower=False)
    low = np.uint64(BUCKETS - 1)
    yield (found.hashes & low).astype(np.int64), found.first
    after = np.roll(found.hashes, -1)
    # Pairs of the same word share one vector, so that stuttering is one feature.
    pairs = np.where(after == found.hashes, _REPEATED, words.mix(found.hashes + after * np.uint64(3)))
    last = found.first[1:][found.counts > 0] - 1
    pairs[last] = 0
    yield (pairs & low).astype(np.int64), found.first
    eight = np.ndarray(len(raw) + 1, "<u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,))[:-1]
    for n in _RUNS:
        # Runs end with their text, so that a text scores the same whatever stands next to it.
        within = np.zeros(len(raw) + 1, np.int64)
        within[1: max(1, len(raw) - n + 2)] = words.whole_windows(bounds, n)
        run = (eight[: max(0, len(raw) - n + 1)][within[1: max(1, len(raw) - n + 2)] > 0] & np.uint64(2 ** (8 * n) - 1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
        yield (run >> np.uint64(64 - 17)).astype(np.int64), np.cumsum(within)[bounds]


def bucket_counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """How often each whole text has each of its buckets, compressed, for :func:`train`."""
    kinds = list(features(texts))
    for i in range(len(texts)):
        bucket, count = np.unique(np.concatenate([f[a[i]: a[i + 1]] for f, a in kinds]), return_counts=True)
        yield blocks.planes(np.stack([np.diff(bucket, prepend=0), count], 1).astype("<u4").view("<u8").ravel())


def _shares(counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of the text that each has."""
    gap, count = blocks.from_planes([counts], "<u8").view("<u4").reshape(-1, 2).T
    return np.cumsum(gap, dtype=np.int64), (count / max(1, count.sum())).astype(np.float32)


@dataclass
class QualityModel:
    """``weights``: what each bucket's vector adds to the difference between the two classes."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; a text without bytes gets that of no evidence."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for found, first in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(docs: list[bytes], labels: np.ndarray, size: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit vectors of ``size`` numbers and the softmax layer over their mean to the :func:`bucket_counts` of texts."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(docs)):
            bucket, share = _shares(docs[i])
            mean = share @ vectors[bucket]
            out = mean @ layer + bias
            out = np.exp(out - out.max())
            error = out / out.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A bucket moves by its share of the text, scaled up as shares are tiny.
            vectors[bucket] -= (step * 20 * share)[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample: int = 1500) -> QualityModel:
    """Train on the whole texts of at most ``sample`` labelled documents, chosen by a hash of their
    id. Rows without a text, or a label of 0 or 1, are passed over; without any labels every text
    scores 0.5."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(bucket_counts(part["text"]), pa.binary())], names=["id", "label", "counts"])

    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = blocks.sampled(chosen, "id", sample)  # bounded, so it is broadcast
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
    schema = StructType([texts.schema["id"], texts.schema["label"], StructField("counts", BinaryType())])
    rows = texts.mapInArrow(count, schema).toArrow().sort_by([("id", "ascending"), ("counts", "ascending")])
    if not len(rows):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return train(rows["counts"].to_pylist(), rows["label"].to_numpy())


def scored(model: QualityModel, batch: pa.RecordBatch, text_col: str, score_col: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices, with the score of each text."""
    for part in words.slices(batch, text_col, SLICE_BYTES):
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part[text_col]))], names=[*part.schema.names, score_col])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, 0 to 1, in ``score_col``, which replaces any
    column of that name. Null counts as empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scored(model, batch, text_col, score_col)

    docs = docs.drop(score_col)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(blocks.crc_mod("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (blocks.crc_mod("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
