"""Katz backoff model of word n-grams, learned from a corpus and applied to it.

An n-gram that the training documents hold has its Good-Turing discounted share of
the count of the words before its last. What the discounts leave is spread over all
other words in proportion to their probability after one word less, with a weight for
each such context that makes all its probabilities sum to one. This goes on down to
words alone, which are discounted alike, for one unknown word.

Counts and weights live in tables partitioned by the hash of the n-gram. No task or
machine holds a whole table: blocks of documents ask for what they need. Words that stand
together in one block only are followed by the same words there as in the whole corpus, so the
block works out their weight by itself.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import blocks, words

#: Counts above this are not discounted.
RELIABLE = 5
_BEGIN, _END = words.mix(np.array([11, 13], np.uint64))
_PER_ORDER = RELIABLE + 3
#: The low bits of a key tell how many words stand before its last.
_LEVEL = np.uint64(7)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to RELIABLE + 1 (any higher), given how many n-grams have each
    count up to there. Where too few n-grams give a Good-Turing estimate, half a count goes."""
    out, common = np.ones(RELIABLE + 2), (RELIABLE + 1) * seen[RELIABLE + 1] / max(1, seen[1])
    for r in range(1, RELIABLE + 1):
        good = ((r + 1) * seen[r + 1] / (r * seen[r]) - common) / (1 - common) if seen[r] and common < 1 else 0
        out[r] = good if 0 < good < 1 else (r - 0.5) / r
    return out


@dataclass
class Counts:
    """What holds for the whole corpus: tokens, distinct tokens, and discount factors by order and count."""

    tokens: int
    distinct: int
    discount: list[np.ndarray]
    unseen: float
    spread: float

    @staticmethod
    def of(totals: list[int]) -> Counts:
        orders = np.array(totals, np.float64).reshape(-1, _PER_ORDER)
        one, discount = orders[0], [discounts(x) for x in orders]
        n, single = one[-1], discount[0]
        r = np.arange(1, RELIABLE + 1)
        kept = n - ((1 - single[r]) * r * one[r]).sum()
        unseen = max(one[1], 1) / (n + 1) if n else 1.0
        return Counts(int(n), int(one[0]), discount, unseen, (1 - unseen) / kept if kept > 0 else 0.0)

    def alone(self, count: np.ndarray) -> np.ndarray:
        """Probability of a word by its count, without regard to the word before."""
        return np.where(count > 0, self.discount[0][np.minimum(count, RELIABLE + 1)] * count * self.spread, self.unseen)


@dataclass
class Known:
    """What a block was told: how often the corpus has each key, whether this block adds it up, and whether no other block has it."""

    corpus: Counts
    count: np.ndarray
    ours: np.ndarray
    alone: np.ndarray
    given: pa.Table

    @staticmethod
    def of(given: pa.Table) -> Known:
        value = blocks.from_planes(_in_order(given, 0)["value"], "<u8")
        return Known(Counts.of(given["totals"][0].as_py()), (value >> np.uint64(2)).astype(np.int64), value & np.uint64(1) == 1, value & np.uint64(2) == 2, given)


def backoff(kept: np.ndarray, alone: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The backoff weight of contexts and the factor on their n-grams, from the discounted counts of these, the
    probabilities of their last words after one word less, and their counts."""
    # At least one part in count + 1 is left for n-grams that were not seen.
    share, most = kept / np.maximum(count, 1), count / (count + 1)
    factor = np.where(share > most, most / np.maximum(share, 1e-300), 1.0)
    return np.stack([np.where(count > 0, (1 - share * factor) / np.maximum(1 - alone, 1e-12), 1.0), factor])


class Text:
    """Tokens of a block: each text's words, then one end. ``context[k]`` is the hash of the k words
    before each, and ``place[k]`` where the key of these and the token is in ``keys``."""

    def __init__(self, rows: pa.Table, held_out: tuple[int, int], order: int, short: np.uint64) -> None:
        self.rows = rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        found = words.split_words(rows["text"], words.NOT_SPACE, lower=True)
        self.first = found.first + np.arange(len(found.first))
        self.token = np.insert(found.hashes, found.first[1:], _END)
        self.held_out = np.array([zlib.crc32(("" if i is None else str(i)).encode()) % held_out[0] == held_out[1] for i in rows["id"].to_pylist()], bool)
        grams, self.context = [self.token & ~_LEVEL], [np.zeros(len(self.token), np.uint64)]
        for k in range(1, order):
            context = np.roll(grams[-1], 1)
            context[self.first[:-1]] = _BEGIN
            grams.append(words.mix(context * np.uint64(0xD6E8FEB86659FD93) + self.token) & short & ~_LEVEL | np.uint64(k))
            self.context.append(context)
        self.keys, self.at, place = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
        self.place = place.reshape(order, -1)

    def counts(self) -> np.ndarray:
        """How often the training documents hold each key."""
        learn = np.repeat(~self.held_out, np.diff(self.first)).astype(np.float64)
        return np.bincount(self.place.ravel(), np.tile(learn, len(self.place)), len(self.keys)).astype(np.uint64)

    def contexts(self, k: int, known: Known, less: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """The distinct contexts of ``k`` words, that of every token, whether other blocks have them too, and the
        sums that :func:`backoff` needs over n-grams that this block adds up. ``less``: probabilities after one word less."""
        first, at, place = np.unique(self.context[k], return_index=True, return_inverse=True)
        alone = np.roll(known.alone[self.place[k - 1]], 1)
        alone[self.first[:-1]] = False
        # N-grams by their first occurrence in the block.
        ours = np.flatnonzero(known.ours & (self.keys & _LEVEL == k))
        token, count = self.at[ours] - k * len(self.token), known.count[ours]
        sums = {"kept": known.corpus.discount[k][np.minimum(count, RELIABLE + 1)] * count, "alone": less[token], "count": count}
        return first, place, ~alone[at], {name: np.bincount(place[token], v, len(first)) for name, v in sums.items()}

    def chance(self, k: int, known: Known) -> np.ndarray:
        """Probability of every token after the ``k`` words before it."""
        own = known.count[self.place[k]]
        if not k:
            return known.corpus.alone(own)
        # A text's first word follows its begin, which is as frequent as ends are.
        before = np.roll(known.count[self.place[k - 1]], 1)
        before[self.first[:-1]] = known.count[self.place[0][self.first[1:] - 1]]
        less = self.chance(k - 1, known)
        _, place, shared, sums = self.contexts(k, known, less)
        weights = backoff(**sums)
        weights[:, shared] = 10 ** blocks.from_planes(_in_order(known.given, k)["value"], "<u8").view("<f4").reshape(-1, 2).T.astype(np.float64)
        back, factor = weights[:, place]
        seen = known.corpus.discount[k][np.minimum(own, RELIABLE + 1)] * own / np.maximum(before, 1) * factor
        return np.where(own > 0, seen, back * less)


def _in_order(given: pa.Table, kind: int) -> pa.Table:
    """The answers of one kind in the order of the keys that were asked for."""
    return given.filter(pa.array(given["kind"].to_numpy() == kind)).sort_by("bucket")


def _count(rows: pa.Table, keys: np.ndarray, row: np.ndarray, order: int) -> pa.Table:
    """Corpus count of every key, times four, plus one for the one block that is to add up the key and two if no other block has it."""
    own = blocks.from_planes(rows["count"], "<u8")
    by = np.argsort(keys, kind="stable")
    start = np.ones(len(keys), bool)
    start[1:] = keys[by[1:]] != keys[by[:-1]]
    group = np.cumsum(start) - 1
    total = np.add.reduceat(own[by], np.flatnonzero(start))
    out = np.empty(len(keys), np.uint64)
    out[by] = total[group] * np.uint64(4) + np.uint64(2) * (np.bincount(group) == 1)[group].astype(np.uint64)
    learnt = np.flatnonzero(own[by] > 0)
    out[by[learnt[np.unique(group[learnt], return_index=True)[1]]]] += np.uint64(1)
    stats = []
    for k in range(order):
        seen = total[(keys[by][start] & _LEVEL == k) & (total > 0)]
        n = np.bincount(np.minimum(seen, RELIABLE + 2).astype(np.int64), minlength=RELIABLE + 3)[: RELIABLE + 2]
        stats += [len(seen), *n[1:].tolist(), int(seen.sum())]
    cuts = np.searchsorted(row, np.arange(len(rows) + 1))
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], "kind": pa.array(np.zeros(len(rows), np.int32)),
                     "value": pa.array([blocks.planes(out[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     "stats": pa.array([stats] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})


def _weigh(rows: pa.Table, keys: np.ndarray, row: np.ndarray, k: int) -> pa.Table:
    """For every context of ``k`` words the logarithms of its backoff weight and of the factor on its n-grams."""
    _, group = np.unique(keys, return_inverse=True)
    kept, alone, count = (np.bincount(group, blocks.from_planes(rows[c], kind)) for c, kind in (("kept", "<f4"), ("alone", "<f4"), ("count", "<u8")))
    value = np.log10(backoff(kept, alone, count)).T.astype(np.float32)[group]
    cuts = np.searchsorted(row, np.arange(len(rows) + 1))
    return pa.table({"bucket": rows["bucket"], "block": rows["block"], "kind": pa.array(np.full(len(rows), k, np.int32)),
                     "value": pa.array([blocks.planes(np.ascontiguousarray(value[a:b]).view("<u8").ravel()) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: tuple[int, int] = (7, 2), block_bytes: int = blocks.BLOCK_BYTES,
                order: int = 3) -> DataFrame:
    """The probability of every whole text under a model of the training documents, which looks at
    n-grams of up to ``order`` words (1 to 8).

    Documents with crc32(id as text) mod ``held_out[0]`` = ``held_out[1]`` are not learned from. Tokens
    are runs of anything but ASCII white space, with A-Z in lower case, and one end per text.
    Returns ``id_col`` (bigint), ``held_out``, ``n_tokens``, ``n_known`` (tokens that training
    documents hold), ``train_tokens``, ``base_score`` (log10 probability with one added to the count of
    every word, regardless of the word before) and ``score`` (that of the model).

    A null or empty text is one end. A null id counts as empty text. Rows that share an id are
    scored separately. Other columns are ignored.
    """
    if not 1 <= order <= 8:
        raise ValueError(f"order must be 1 to 8, not {order}")
    dealt, n = blocks.deal(docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col, block_bytes)
    # Keys of several words have as many bits as it takes to number the corpus's n-grams, and 20 more: about one in a
    # million shares its count with another. Single words keep all 64.
    short = ~np.uint64(2 ** max(0, 44 - (n * block_bytes).bit_length()) - 1)

    def ask_counts(block: int, rows: pa.Table) -> pa.Table:
        text = Text(rows, held_out, order, short)
        return blocks.requests(block, text.keys, n, count=text.counts())

    def ask_weights(rows: pa.Table, given: pa.Table, k: int) -> pa.Table:
        text, known = Text(rows, held_out, order, short), Known.of(given)
        first, _, shared, sums = text.contexts(k, known, text.chance(k - 1, known))
        return blocks.requests(rows["block"][0].as_py(), first[shared], n, **{c: v[shared].astype("<u8" if c == "count" else "<f4") for c, v in sums.items()})

    def score(rows: pa.Table, given: pa.Table) -> pa.Table:
        text, known = Text(rows, held_out, order, short), Known.of(given)
        corpus, alone = known.corpus, known.count[text.place[0]]
        base = np.log10((alone + 1) / (corpus.tokens + corpus.distinct + 1))
        value = np.log10(text.chance(order - 1, known))
        add = lambda x: np.add.reduceat(x, text.first[:-1])
        return pa.table({id_col: text.rows["id"], "held_out": text.held_out, "n_tokens": np.diff(text.first), "n_known": add((alone > 0).astype(np.int64)),
                         "train_tokens": np.full(len(rows), corpus.tokens), "base_score": add(base), "score": add(value)})

    asked = blocks.each_block(dealt, ask_counts, "bucket int, block int, keys binary, count binary")
    counted = blocks.each_bucket(asked, partial(_count, order=order), "bucket int, block int, kind int, value binary, stats array<bigint>")
    totals = counted.agg(F.array(*(F.sum(F.col("stats")[i]) for i in range(order * _PER_ORDER))).alias("totals"))  # one row
    # Answers go to their blocks once. Each later step takes them from there, so nothing stands between this shuffle and its use.
    known = counted.drop("stats").repartition("block").withColumn("totals", totals.scalar())
    for k in range(1, order):
        weights = blocks.each_block_with(dealt, known, partial(ask_weights, k=k), "bucket int, block int, keys binary, kept binary, alone binary, count binary")
        weighed = blocks.each_bucket(weights, partial(_weigh, k=k), "bucket int, block int, kind int, value binary")
        known = known.unionByName(weighed.repartition("block").withColumn("totals", totals.scalar()))
    return blocks.each_block_with(dealt, known, score,
                                  f"`{id_col}` bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable all documents are under a model of six sevenths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
