"""Documents whose sets of word n-grams are similar, by PartEnum signatures.

Two sets of similarity t or more differ in few elements for their size. In every
band of sizes that gives a bound k on the differences. The domain of elements is
dealt into more than k / 2 groups, so at least one group holds at most one
difference, and each group into three parts, of which at least two are then free of
differences. The signatures of a set are all pairs of parts of all groups: sets that
are similar enough share one, whatever they hold.

Signatures of unrelated sets that agree only because both are empty there would link
everything. They are left out, and a set that fills too few groups for the bound
to hold is dealt out anew with other hash seeds until one works. Of two similar sets,
the one that needs fewer attempts then settles the match, so none is lost.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm import blocks, words
from pitchside.llm.components import components, store
from pitchside.outputs import remove_own
from pitchside.session import fresh_path

_SIZES = 2**40
#: Numbers in an outline, which has how many elements of a set fall into each of so many bins.
_BINS = 256
#: Most partners of a centre, and most elements of one, that are compared all with all by outline. Outlines of larger sets tell little.
_PARTNERS, _OUTLINED = 1000, 2000


def bands(threshold: Fraction) -> list[tuple[int, int]]:
    """(first size, bound k) of every band of set sizes. Similar sets lie in the same or
    in neighbouring bands; k holds for this band and the one below."""
    starts = [1]
    while starts[-1] < _SIZES:
        starts.append(int(starts[-1] / threshold) + 1)
    share = 2 * (1 - threshold) / (1 + threshold)
    return [(start, int(share * (end - 1))) for start, end in zip(starts, starts[1:])]


def shingle_sets(found: words.Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, text after text, and where each text's begin.
    A text of fewer words has one n-gram, the whole of it."""
    counts = found.counts
    hashes, owner = [], []
    for size in range(1, n + 1):
        at = np.flatnonzero(words.whole_windows(found.first, size))
        text = found.texts()[at]
        at, text = (at, text) if size == n else (at[counts[text] == size], text[counts[text] == size])
        if len(at):
            hashes.append(words.window_hashes(found.hashes, size)[at])
            owner.append(text)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    by = np.argsort(hashes)
    by = by[np.argsort(owner[by].astype(np.uint32), kind="stable")]
    hashes, owner = hashes[by], owner[by]
    new = np.ones(len(by), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signatures(elements: np.ndarray, first: np.ndarray, limits: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of each set, and the set that each belongs to."""
    sizes = np.diff(first)
    starts, bound = np.array(limits).T
    # Groups for each band: more than k / 2, and twice as many spare ones as will hold fewer than two filled parts.
    needed = bound // 2 + 2
    load = np.minimum(np.concatenate([starts[:1], starts[:-1]]) / needed, 100)
    wanted = np.where(bound == 0, 1, needed + (2 * needed * np.exp(-load) * (3 * np.exp(load / 3) - 2) + 0.5).astype(np.int64))
    own = np.searchsorted(starts, sizes, "right") - 1
    keys, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    hashed = words.mix(elements)
    for up in (0, 1):
        band, todo, seed = own + up, np.flatnonzero(sizes > 0), 0
        while len(todo):
            k = bound[band[todo]]
            groups = wanted[band[todo]]
            base = np.concatenate([[0], np.cumsum(groups)])
            count = sizes[todo]
            place = np.repeat(first[todo] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            draw = words.mix(hashed[place] + np.repeat(band[todo].astype(np.uint64) * np.uint64(1000) + np.uint64(seed), count))
            slot = (np.repeat(base[:-1], count) + ((draw >> np.uint64(40)) % np.repeat(groups, count).astype(np.uint64)).astype(np.int64)) * 3
            slot += np.where(np.repeat(k == 0, count), 0, (draw % np.uint64(3)).astype(np.int64))
            part = np.zeros(3 * base[-1], np.uint64)
            np.add.at(part, slot, hashed[place])
            filled = np.zeros(3 * base[-1], bool)
            filled[slot] = True
            part, filled = part.reshape(-1, 3), filled.reshape(-1, 3)
            text = np.repeat(np.arange(len(todo)), groups)
            tag = (np.arange(base[-1]) - base[text]).astype(np.uint64) * np.uint64(3) + band[todo][text].astype(np.uint64) * np.uint64(2**32) + np.uint64(seed * 2**48)
            for out in range(3):
                a, b = (out + 1) % 3, (out + 2) % 3
                # Without differences there is one part, the whole set.
                use = (filled[:, a] | filled[:, b]) & ((k[text] > 0) | (out == 1))
                keys.append(words.mix(words.mix(part[use, a] + tag[use] + np.uint64(out)) + part[use, b]))
                owner.append(todo[text[use]])
            full = np.bincount(text, filled.sum(1) > 1, minlength=len(todo))
            todo = todo[(k > 0) & (full <= k // 2)]
            seed += 1
    return np.concatenate(keys), np.concatenate(owner)


def outlines(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many elements of each set fall into each bin. Two sets differ in at least as many elements as their outlines do."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = (words.mix(elements) % np.uint64(_BINS)).astype(np.int64)
    return np.minimum(np.bincount(owner * _BINS + bins, minlength=(len(first) - 1) * _BINS), 2**15 - 1).astype(np.int16).reshape(-1, _BINS)


def _partners_alike(partners: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a ``centre``'s partners in different components whose outlines allow that they are similar."""

    def compare(rows: pa.Table) -> pa.Table:
        ids, component, size = (rows[c].to_numpy() for c in ("id", "component", "n_shingles"))
        outline = rows["outline"].combine_chunks().flatten().to_numpy().reshape(-1, _BINS)
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in range(len(ids) - 1):
            differ = np.abs(outline[i + 1:] - outline[i]).sum(1, dtype=np.int64)
            near = i + 1 + np.flatnonzero((component[i + 1:] != component[i]) & ((100 + percent) * differ <= (100 - percent) * (size[i + 1:] + size[i])))
            a.append(np.minimum(ids[near], ids[i]))
            b.append(np.maximum(ids[near], ids[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return partners.select("centre", "id", "component", "n_shingles", "outline").groupBy("centre").applyInArrow(compare, "a bigint, b bigint")


def _centres(members: DataFrame) -> DataFrame:
    """Each ``id`` with the ``centre`` of every key it has: the member that shares the most keys with others. ``key`` is
    null where these two are the only members, which leaves nobody else to compare."""
    most = members.groupBy("key").agg(F.max(F.struct("n_keys", (-F.col("id")).alias("first"))).alias("most"), F.count("*").alias("n"))
    return members.join(most, "key").select("id", (-F.col("most.first")).alias("centre"), F.when(F.col("n") > 2, F.col("key")).alias("key")).where("id <> centre").distinct()


def _off_centre_pairs(pairs: DataFrame, sets: DataFrame, percent: int, steps: str) -> DataFrame:
    """Pairs (a, b) of sets that may be similar although one of them is not similar to their centre.

    ``pairs`` has ``centre``, ``id`` and the ``component`` of ``id``. Sets A and B are similar if they differ
    in at most share * (|A| + |B|) elements, where share is (100 - percent) / (100 + percent). With dA and dB for what sets them apart from their centre, they
    differ in |dA| + |dB| - 2 |dA & dB|. So dA and dB must share at least half of w(A) + w(B), where
    w(X) = |dX| - share * |X|. That is more than nothing unless both are similar to the centre. Two sets
    that share so much also share one of their rarest elements, which is what the join goes by.
    """
    share = (100 - percent) / (100 + percent)
    middle = sets.select(F.col("id").alias("centre"), F.col("n_shingles").alias("n_centre"), F.col("elements").alias("middle"))
    off = F.concat(F.array_except("elements", "middle"), F.array_except("middle", "elements"))
    apart = store(pairs.join(sets, "id").join(middle, "centre").withColumn("off", off).select(
        F.monotonically_increasing_id().alias("slot"), "centre", "id", "component", "off", F.size("off").alias("n_off"), (F.size("off") - share * F.col("n_shingles")).alias("w"),
        ((100 + percent) * F.size("off") > (100 - percent) * (F.col("n_shingles") + F.col("n_centre"))).alias("outside")), "differences", steps)
    least = apart.groupBy("centre").agg(F.min("w").alias("least"), F.min(F.when(F.col("outside"), F.col("w"))).alias("least_outside")).where("least_outside is not null")
    # How many of its rarest elements a set must show to partners outside, and one outside to any. A little more, for rounding.
    shown = lambda other: F.col("n_off") - F.ceil((F.col("w") + F.col(other)) / 2 - 1e-6) + 1
    sized = apart.join(least, "centre").select("slot", "id", "component", "outside", "n_off", shown("least_outside").alias("few"), shown("least").alias("many"))
    # One row for each element, so nothing else goes along. Those that no other set has come first in every order, and their number is all that is needed of them.
    spread = apart.join(least, "centre", "left_semi").select("centre", "slot", F.explode("off").alias("element"))
    rare = spread.groupBy("centre", "element").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("slot")
    place = F.row_number().over(own.orderBy("n", "element")) - F.count("*").over(own)
    ranked = spread.join(rare, ["centre", "element"]).withColumn("place", place).join(sized, "slot").withColumn("rank", F.col("place") + F.col("n_off"))
    ranked = store(ranked.where("rank <= few or outside and rank <= many").select("centre", "element", "id", "component", "outside", "rank", "few", "many"), "rarest", steps)
    one = ranked.where("rank <= few").select("centre", "element", "id", "component")
    other = ranked.where("outside and rank <= many").select("centre", "element", F.col("id").alias("other"), F.col("component").alias("there"))
    return one.join(other, ["centre", "element"]).where("component <> there").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, percent: int = 90,
                   block_bytes: int = 4 << 20) -> DataFrame:
    """Every document with the group that it belongs to by links between documents whose
    n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Returns
    ``id_col`` (bigint), ``n_shingles``, the size of the set, and ``component_id``, the smallest
    id that links lead to. A text of fewer than ``shingle`` words has one n-gram, the whole of
    it. A null or wordless text has none and links with nothing. Ids must be distinct; rows that
    share one are treated as linked. A row without an id gets a null component. Other columns are ignored.
    ``percent`` is 80 or more: below that, small sets may differ in as many elements as they hold.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be 80 to 100, not {percent}")
    # The sets take more space than the text. They go with all other steps once the groups are known.
    steps = fresh_path(docs.sparkSession, "set-join")
    dealt, n = blocks.deal(docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col, block_bytes)
    limits = bands(Fraction(percent, 100))
    # As many bits as it takes to number the corpus's signatures, and 16 more. Few meet another by chance then, and comparing the sets sorts that out.
    short = ~np.uint64(2 ** max(0, 48 - (n * block_bytes).bit_length()) - 1)

    def read(rows: pa.Table) -> tuple:
        """The block in order of id, its sets, and for each the first document with an equal one."""
        rows = rows.sort_by("id")
        elements, first = shingle_sets(words.split_words(rows["text"], words.NOT_SPACE, lower=True), shingle)
        size, filled = np.diff(first), np.diff(first) > 0
        digest = np.zeros(len(size), np.uint64)
        if len(elements):
            digest[filled] = np.add.reduceat(words.mix(elements), first[:-1][filled])
        digest = words.mix(digest + size.astype(np.uint64))
        filled &= rows["id"].is_valid().to_numpy()
        same = np.arange(len(size))
        _, at, group = np.unique(digest[filled], return_index=True, return_inverse=True)
        same[filled] = np.flatnonzero(filled)[at[group]]
        use = np.flatnonzero(filled & (same == np.arange(len(size))))
        count = size[use]
        place = np.repeat(first[use] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return rows, elements[place], np.concatenate([[0], np.cumsum(count)]), use, same, size

    def ask(block: int, rows: pa.Table) -> pa.Table:
        _, elements, first, *_ = read(rows)
        keys, count = np.unique(signatures(elements, first, limits)[0] & short, return_counts=True)
        return blocks.requests(block, keys, n, again=(count > 1).astype(np.uint8))

    def describe(rows: pa.Table, given: pa.Table) -> pa.Table:
        rows, elements, first, use, same, size = read(rows)
        keys, owner = signatures(elements, first, limits)
        keys &= short
        hit, _ = blocks.member(keys, np.sort(blocks.unpacked(given["keys"], "<u8")))
        keys, owner = keys[hit], owner[hit]
        by = np.argsort(owner, kind="stable")
        cut = np.searchsorted(owner[by], np.arange(len(use) + 1))
        keys, shared, sets, outline = keys[by].view(np.int64), [None] * len(rows), [None] * len(rows), [None] * len(rows)
        counts = outlines(elements, first)
        for i, doc in enumerate(use.tolist()):
            if cut[i + 1] > cut[i]:
                shared[doc] = keys[cut[i]: cut[i + 1]]
                sets[doc] = elements[first[i]: first[i + 1]].view(np.int64)
                outline[doc] = counts[i]
        ids = rows["id"].combine_chunks()
        return pa.table({"id": ids, "n_shingles": size, "same": ids.take(pa.array(same)),
                         "keys": pa.array(shared, pa.list_(pa.int64())), "elements": pa.array(sets, pa.list_(pa.int64())),
                         "outline": pa.array(outline, pa.list_(pa.int16()))})

    asked = blocks.repeated_keys(blocks.each_block(dealt, ask, blocks.COUNTED))
    table = store(blocks.each_block_with(dealt, asked, describe, "id bigint, n_shingles bigint, same bigint, keys array<bigint>, elements array<bigint>, outline array<smallint>"), "sets", steps)
    sets = table.where("elements is not null").select("id", "n_shingles", "elements")
    outlined = table.where("outline is not null").select("id", "n_shingles", "outline")
    members = table.where("keys is not null").select("id", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs (a, b) that are similar enough. Whole sets move only for pairs whose sizes and outlines allow it."""
        sized = pairs.distinct()
        for end in ("a", "b"):
            sized = sized.join(outlined.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("outline").alias(f"outline_{end}")), end)
        differ = F.aggregate(F.zip_with("outline_a", "outline_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
        sized = store(sized.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b", "n_a", "n_b"), "candidates", steps)
        for end in ("a", "b"):
            sized = sized.join(sets.select(F.col("id").alias(end), F.col("elements").alias(f"set_{end}")), end)
        common = F.size(F.array_intersect("set_a", "set_b"))
        return sized.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")

    # A group of near copies shares many keys. Comparing all with one centre of each key links most
    # of it without all its pairs. Where a centre's partners are still in different groups, what sets
    # them apart from the centre tells which of them may be similar to one another.
    centred = store(_centres(members), "stars", steps)
    stars = centred.select("id", "centre").distinct()
    links = store(linked(stars.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))), "links", steps)
    groups = components(links)
    named = centred.where("key is not null").join(groups.select("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parted = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = store(named.join(parted, "key", "left_semi").select("centre", "id", "component").distinct(), "apart", steps)
    partners = apart.join(outlined, "id")
    large = store(partners.groupBy("centre").agg(F.count("*").alias("n"), F.max("n_shingles").alias("most")).where((F.col("n") > _PARTNERS) | (F.col("most") > _OUTLINED)).select("centre"), "large", steps)
    pairs = _partners_alike(partners.join(large, "centre", "left_anti"), percent)
    if not large.isEmpty():
        pairs = pairs.union(_off_centre_pairs(apart.join(large, "centre", "left_semi"), sets, percent, steps))
    more = store(linked(pairs), "links", steps)
    if not more.isEmpty():
        groups = components(links.union(more))
    found = store(table.join(groups.select(F.col("id").alias("same"), "component"), "same", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "same").alias("component_id")), "groups")
    remove_own(docs.sparkSession, steps)
    return found


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: sets of 3-word shingles with a similarity of 0.9 or more."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
