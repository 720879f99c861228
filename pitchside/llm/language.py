"""Language of a text from its bytes, by a small convolutional network.

A text is read in windows of fixed length. Filters of several widths slide over the
learned vectors of its bytes, the strongest response of each filter in a window is
kept, and a softmax over these names the language. A text's probabilities are the
mean over all its windows. Training is plain numpy on a sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pitchside.llm import blocks, words

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"
_LETTERS = ((np.arange(256) | 0x20) >= 0x61) & ((np.arange(256) | 0x20) <= 0x7A)


def windows(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows, the last of each text filled up with zero bytes, and the text of each."""
    sizes = np.diff(bounds)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), count)
    start = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    out = np.concatenate([raw, np.zeros(WINDOW, np.uint8)])[at]
    out[at >= bounds[1:][owner][:, None]] = 0
    return out, owner


@dataclass
class LanguageModel:
    """``filters[i]``: responses to a byte by its place under filters of ``WIDTHS[i]``."""

    languages: list[str]
    filters: list[np.ndarray]
    shift: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def strongest(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each window."""
        best = []
        for table in self.filters:
            width = len(table)
            out = table[0][rows[:, : WINDOW - width + 1]]
            for i in range(1, width):
                out += table[i][rows[:, i: WINDOW - width + 1 + i]]
            best.append(out.max(1))
        return np.maximum(np.concatenate(best, 1) + self.shift, 0)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Of each language for each text; equal for a text without bytes."""
        rows, owner = windows(*words.text_bytes(texts))
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(rows), 256):
            out = self.strongest(rows[i: i + 256]) @ self.layer + self.bias
            out = np.exp(out - out.max(1, keepdims=True))
            np.add.at(total, owner[i: i + 256], out / out.sum(1, keepdims=True))
        total[total.sum(1) == 0] = 1
        return total / total.sum(1, keepdims=True)


def train(texts: pa.Array, labels: list[str], size: int = 8, filters: int = 12, epochs: int = 5, rate: float = 0.003, seed: int = 1) -> LanguageModel:
    """Fit byte vectors of ``size`` numbers, ``filters`` filters of each width and the softmax
    layer, by gradient descent with momentum on batches of windows (Adam)."""
    languages = sorted(set(labels))
    rows, owner = windows(*words.text_bytes(texts))
    truth = np.array([languages.index(x) for x in labels])[owner]
    random = np.random.default_rng(seed)
    n = filters * len(WIDTHS)
    values = {"byte": random.normal(0, 0.5, (256, size)), "shift": np.zeros(n), "layer": random.normal(0, 0.3, (n, len(languages))), "bias": np.zeros(len(languages))}
    values |= {w: random.normal(0, (w * size) ** -0.5, (w * size, filters)) for w in WIDTHS}
    values = {k: v.astype(np.float32) for k, v in values.items()}
    mean, square, step = {k: np.zeros_like(v) for k, v in values.items()}, {k: np.zeros_like(v) for k, v in values.items()}, 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for batch in (order[i: i + 64] for i in range(0, len(rows), 64)):
            seen, best, place = values["byte"][rows[batch]], [], {}
            for w in WIDTHS:
                spread = np.concatenate([seen[:, i: WINDOW - w + 1 + i] for i in range(w)], 2)
                out = spread @ values[w]
                at = out.argmax(1)
                place[w] = (at, np.take_along_axis(spread, at[:, :, None], 1))
                best.append(np.take_along_axis(out, at[:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(best, 1) + values["shift"], 0)
            out = hidden @ values["layer"] + values["bias"]
            out = np.exp(out - out.max(1, keepdims=True))
            error = out / out.sum(1, keepdims=True)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = (error @ values["layer"].T) * (hidden > 0)
            change = {"layer": hidden.T @ error, "bias": error.sum(0), "shift": back.sum(0), "byte": np.zeros_like(values["byte"])}
            for i, w in enumerate(WIDTHS):
                own, (at, under) = back[:, i * filters: (i + 1) * filters], place[w]
                change[w] = np.einsum("bfk,bf->kf", under, own)
                to_bytes = (own[:, :, None] * values[w].T).reshape(len(batch), filters, w, size)
                np.add.at(change["byte"], rows[batch][np.arange(len(batch))[:, None, None], at[:, :, None] + np.arange(w)], to_bytes)
            step += 1
            for k, g in change.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                values[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    tables = [np.stack([values["byte"] @ values[w][i * size: (i + 1) * size] for i in range(w)]) for w in WIDTHS]
    return LanguageModel(languages, tables, values["shift"], values["layer"], values["bias"])


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", sample: int = 1000) -> LanguageModel | None:
    """Train on the whole texts of at most ``sample`` documents with a language, chosen by a hash of
    their id. None if there are no such texts."""
    known = docs.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("by"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"))
    rows = blocks.sampled(known, "by", sample).toArrow()
    return train(rows["text"].combine_chunks(), rows["lang"].to_pylist()) if len(rows) else None


def predict_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, which replace columns of these
    names. A text that is null or holds no letter is ``und`` with score 0, and so is any text without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text_col, 4 << 20):
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                if model:
                    raw, bounds = words.text_bytes(part[text_col])
                    letters = np.concatenate([[0], np.cumsum(_LETTERS[raw])])[bounds]
                    some = np.diff(letters) > 0
                    for i in np.flatnonzero(~some):
                        some[i] = any(c.isalpha() for c in part[text_col][int(i)].as_py() or "")
                    chance = model.probabilities(part[text_col])
                    best = chance.argmax(1)
                    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), some.tolist(), strict=True)]
                    scores = np.where(some, chance.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(names, pa.string()), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kept = docs.columns
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_language(docs.where(blocks.crc_mod("doc_id", 4) != 2))
    out = predict_language(docs.select("doc_id", "text"), model)
    return out.select("doc_id", (blocks.crc_mod("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
