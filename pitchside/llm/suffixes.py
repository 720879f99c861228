"""Removal of byte strings that an earlier document holds, by sorted suffixes.

Strings of a given length occur twice where two suffixes of the corpus begin alike,
which shows when suffixes lie sorted: they are neighbours then. Sorting all of them
would take many times the space of the text, so it goes in steps, each on what the one
before has left:

1. Only suffixes at the places of a difference cover are sampled. Any two equal strings
   have a common offset at which both are sampled. A sampled suffix is named by a triple
   of letters of eight bytes each. Names are sorted, and a name that no other
   document has goes: its suffix begins like no other.
2. The sampled suffixes that are left get longer names, of twice the wanted length.
   Neighbours with equal ones settle most of what long copies share.
3. The remaining suffixes, sampled or not, are merged in wherever a name of step 1 recurs
   near by. Sorted by their first bytes of the wanted length, equal neighbours show the rest.

Names are 64-bit hashes, so suffixes are sorted by those and not by the alphabet.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import blocks, words
from pitchside.llm.substrings import COVERS

_PERIOD = 21
_LETTER = 8
_NO_ID = np.iinfo(np.int64).max
#: Names of step 1 keep so many bits more than it takes to number them. One in 2 ** 8 recurs by chance then, and step 3 sorts that out.
_SPARE_BITS = 8
_ANSWER = "block int, bucket int, step int, value binary"


class _Suffixes:
    """The suffixes of a block's texts, by the place of their first byte."""

    def __init__(self, rows: pa.Table, length: int, bits: int) -> None:
        self.rows = rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.raw, self.bounds = words.text_bytes(rows["text"])
        self.ids = rows["id"].fill_null(_NO_ID).to_numpy()
        self.length, self.bits = length, bits
        padded = np.concatenate([self.raw, np.zeros(_LETTER, np.uint8)])
        self.letters = np.ndarray(len(self.raw) + 1, "<u8", padded, strides=(1,))

    def text(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, at, "right") - 1

    def names(self, at: np.ndarray, offsets: list[int]) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for offset in offsets:
            out = (out ^ self.letters[at + offset]) * np.uint64(0x9E6C63D0676A9A99)
            out ^= out >> np.uint64(32)
        return words.mix(out)

    def prefixes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Names for the first ``size`` bytes."""
        return self.names(at, [*range(0, size - _LETTER, _LETTER), size - _LETTER])

    def sampled(self) -> np.ndarray:
        """Places of the difference cover in texts of at least the wanted length, as far as a triple fits in."""
        within = np.arange(len(self.raw), dtype=np.int64) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        left = np.repeat(np.diff(self.bounds), np.diff(self.bounds)) - within
        chosen = np.isin(np.arange(_PERIOD), COVERS[_PERIOD])[within % _PERIOD]
        return np.flatnonzero(chosen & (left >= self.length - _PERIOD + 1) & (left + within >= self.length))

    def triples(self, at: np.ndarray) -> np.ndarray:
        reach = self.length - _PERIOD + 1 - _LETTER
        return self.names(at, [0, reach // 2, reach]) >> np.uint64(64 - self.bits) << np.uint64(64 - self.bits)


class _Sorted:
    """Names in sorted order, each once, with the first and last text that has it."""

    def __init__(self, names: np.ndarray, text: np.ndarray) -> None:
        by = np.argsort(names, kind="stable")
        start = np.ones(len(by), bool)
        start[1:] = names[by[1:]] != names[by[:-1]]
        self.names, self.first = names[by[start]], text[by[start]]
        self.last = text[by[np.append(start[1:], True)]] if len(by) else self.first
        self.place = np.empty(len(by), np.int64)
        self.place[by] = np.cumsum(start) - 1


def _answers(given: pa.Table, step: int) -> np.ndarray:
    """One flag for each name that a block asked about in a step, in their order."""
    own = given.filter(pa.array(given["step"].to_numpy() == step)).sort_by("bucket")
    return blocks.from_planes(own["value"], "?") if len(own) else np.empty(0, bool)


def _marked(at: np.ndarray, size: int) -> np.ndarray:
    """Running number of marked places before each place."""
    out = np.zeros(size + 1, np.int32)
    out[at + 1] = 1
    return np.cumsum(out, dtype=np.int32)


class _Search:
    """The three steps for one block, as far as they have been answered."""

    def __init__(self, rows: pa.Table, given: pa.Table | None, length: int, bits: int, step: int) -> None:
        self.own = own = _Suffixes(rows, length, bits)
        self.removed = np.zeros(len(own.raw) + 1, np.int32)
        at = own.sampled()
        self.asked = _Sorted(own.triples(at), own.text(at))
        if not step:
            return
        near = at[_answers(given, 0)[self.asked.place]] if len(at) else at
        at = near[near + 2 * length <= own.bounds[own.text(near) + 1]] if len(near) else near
        self.asked = _Sorted(own.prefixes(at, 2 * length), own.text(at))
        if step == 1:
            return
        settled = self._remove(at, 2 * length, _answers(given, 1))
        n = len(own.raw)
        count, done = _marked(near, n + _PERIOD), _marked(settled, n)
        at = np.flatnonzero(count[_PERIOD: n + _PERIOD] > count[:n])
        at = at[at + length <= own.bounds[own.text(at) + 1]]
        at = at[done[at + 1] == done[np.maximum(at - length, 0)]]
        self.asked = _Sorted(own.prefixes(at, length), own.text(at))
        if step > 2:
            self._remove(at, length, _answers(given, 2))

    def _remove(self, at: np.ndarray, size: int, first: np.ndarray) -> np.ndarray:
        """Mark ``size`` bytes from each of these places on whose name a document with a smaller id has; return those places."""
        if not len(at):
            return at
        ids, place = self.own.ids, self.asked.place
        later = at[~first[place] | (ids[self.own.text(at)] > ids[self.asked.first[place]])]
        np.add.at(self.removed, later, 1)
        np.add.at(self.removed, later + size, -1)
        return later


def remove_shared(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes (50 or more) that a document with a smaller id holds.

    Returns ``id_col`` (bigint), ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept``, the remaining bytes
    (binary, as a cut may fall within a character). Strings are judged on the documents as given and never cross them.

    - A null or empty text has no bytes; one shorter than ``length`` stays whole.
    - Rows that share an id take nothing from each other. A null id counts as the greatest.
    - Other columns of ``docs`` are ignored, whatever their names. An empty table gives no rows.
    - A text is held whole, at about 60 times its size.
    """
    if length < 50:
        raise ValueError(f"length must be 50 or more, not {length}")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n, bits = int(total // block_bytes) + 1, min(64, int(total).bit_length() + _SPARE_BITS)
    row = F.xxhash64("id", F.xxhash64("text"))
    dealt = rows.withColumn("row", row).select(F.pmod("row", F.lit(n)).cast("int").alias("block"), "id", "text", "row").repartition("block")

    # Later copies of a whole text go without a search.
    texts = rows.select("id", row.alias("row"), F.xxhash64("text").alias("key"), F.octet_length("text").cast("bigint").alias("size")).where(f"size >= {length}")
    firsts = texts.groupBy("key", "size").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(firsts, ["key", "size"]).where("id > first or id is null and first is not null")
    gone = copies.groupBy(F.pmod("row", F.lit(n)).cast("int").alias("of")).agg(F.collect_set("row").alias("gone"))
    left = dealt.join(gone, (F.col("block") == F.col("of")) & F.array_contains("gone", F.col("row")), "left_anti").select("block", "id", "text")

    def ask(rows: pa.Table, given: pa.Table | None, step: int) -> pa.Table:
        if not len(rows):
            return blocks.requests(0, np.empty(0, np.uint64), n, owner=np.empty(0, np.int64))
        search = _Search(rows, given, length, bits, step)
        names = search.asked
        # Step 1 asks whether another document has the name, the others whether an earlier one has.
        owner = (names.first != names.last).astype(np.int64) if not step else search.own.ids[names.first]
        return blocks.requests(rows["block"][0].as_py(), names.names, n, owner=owner)

    def compare(rows: pa.Table, names: np.ndarray, request: np.ndarray, step: int) -> pa.Table:
        owner = blocks.from_planes(rows["owner"], "<i8")
        by = np.lexsort((owner, names))
        start = np.ones(len(by), bool)
        start[1:] = names[by[1:]] != names[by[:-1]]
        group = np.cumsum(start) - 1
        flag = np.empty(len(by), bool)
        if step:
            flag[by] = owner[by] == owner[by[start]][group]
        else:
            flag[by] = (np.bincount(group) + np.maximum.reduceat(owner[by], np.flatnonzero(start)) > 1)[group]
        cuts = np.searchsorted(request, np.arange(len(rows) + 1))
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "step": pa.array(np.full(len(rows), step, np.int32)),
                         "value": pa.array([blocks.planes(flag[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def cut(rows: pa.Table, given: pa.Table) -> pa.Table:
        search = _Search(rows, given, length, bits, 3)
        own, keep = search.own, np.cumsum(search.removed[:-1]) == 0
        edge = ~keep
        edge[1:] &= keep[:-1]
        begins = own.bounds[:-1][np.diff(own.bounds) > 0]
        edge[begins] = ~keep[begins]
        kept, spans = (np.concatenate([[0], np.cumsum(x)])[own.bounds] for x in (keep, edge))
        data = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(own.raw[keep])])
        size = np.diff(own.bounds)
        return pa.table({id_col: own.rows["id"], "n_bytes": size, "n_removed": size - np.diff(kept), "n_spans": np.diff(spans), "kept": data.cast(pa.binary())})

    asked = blocks.each_block(left, lambda _, rows: ask(rows, None, 0), "bucket int, block int, keys binary, owner binary")
    known = blocks.each_bucket(asked, partial(compare, step=0), _ANSWER)
    for step in (1, 2):
        asked = blocks.each_block_with(left, known, partial(ask, step=step), "bucket int, block int, keys binary, owner binary")
        known = known.unionByName(blocks.each_bucket(asked, partial(compare, step=step), _ANSWER))
    searched = blocks.each_block_with(left, known, cut, f"`{id_col}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    whole = copies.select(F.col("id").alias(id_col), F.col("size").alias("n_bytes"), F.col("size").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.lit(b"").alias("kept"))
    return searched.unionByName(whole)


def shared_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left, with a digest of the remaining bytes, when strings of 50 bytes
    that an earlier document holds are removed."""
    out = remove_shared(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
