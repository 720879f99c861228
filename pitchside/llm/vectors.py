"""Near copies among vectors, by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), which are vectors
of the table itself. Vectors that point in nearly the same direction have most of
them in common. So an inverted list is kept for every pair of pivots, which retrieves
exactly the vectors that share at least two, and only these are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import components, store

#: Nearest pivots that describe a vector.
NEAREST = 5
#: Vectors of a list that are compared at once. Longer lists are dealt into chunks, and each pair of chunks is a task's work.
CHUNK = 2000


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component, so that neither tiny nor huge ones lose their square."""
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return _unit(column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def apart(pivots: np.ndarray) -> np.ndarray:
    """Pivots without those close to an earlier one. Pivots from one large group of near copies
    would otherwise be the nearest to all of it, in no stable order."""
    near, keep = pivots @ pivots.T > 0.7, np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if keep[i]:
            keep[i + 1:] &= ~near[i, i + 1:]
    return pivots[keep]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, in ascending order."""
    near = vectors @ pivots.T
    n = min(NEAREST, len(pivots))
    return np.sort(np.argpartition(-near, n - 1, axis=1)[:, :n], axis=1)


def _counted_here(sets: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    """Of two rows of pivots each: whether ``pair`` is the first that both have. Every pair of vectors is counted once, in that list."""
    shared = (sets[:, None, :, None] == sets[None, :, None, :]).any(3)
    low = np.where(shared, sets[:, None, :], np.iinfo(np.int64).max)
    low.sort(axis=2)
    return (low[:, :, 0] == pair[0]) & (low[:, :, 1] == pair[1])


def near_copies(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, pivots: int | None = None) -> DataFrame:
    """The links of every vector to others with a cosine of at least ``cosine``.

    Returns ``id_col`` (bigint), ``n_links`` (vectors linked directly), ``component_id`` (smallest
    id reachable by links, itself included) and ``kept`` (whether that is its own). A link is
    found if the vectors share two of their five nearest pivots; none is reported that
    is not one. The pivots are a sample of distinct vectors, chosen by hash: twice the root of
    their number, at most 4096, unless ``pivots`` is given, less those that lie close together.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, and
    neither do vectors of different lengths. Equal vectors are compared once. Rows that share an
    id are reported separately. Other columns are ignored.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    distinct = store(usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("v")), "vectors")
    n = distinct.count()
    wanted = pivots or max(8, min(4096, int(2 * n**0.5)))
    sample = distinct.orderBy(F.xxhash64("id")).limit(wanted).select("v").toArrow()["v"].to_pylist()

    by_size = {s: apart(_unit(np.array([v for v in sample if len(v) == s]))) for s in {len(v) for v in sample}}

    def describe(batches):
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = pa.table(batch).filter(pa.array(sizes == size))
                if size in by_size and len(by_size[size]) > 1:
                    near = nearest_pivots(_matrix(part["v"], size), by_size[size])
                else:
                    near = np.tile(np.arange(2), (len(part), 1))  # too few to tell vectors apart: one list for all
                yield from part.append_column("near", pa.array(list(near), pa.list_(pa.int64()))).to_batches()

    described = store(distinct.mapInArrow(describe, "v array<double>, id bigint, copies bigint, size int, near array<bigint>"), "described")
    pairs = F.flatten(F.transform("near", lambda a: F.transform(F.filter("near", lambda b: b > a), lambda b: F.struct(a.alias("low"), b.alias("high")))))
    listed = described.select("id", "copies", "size", "near", F.explode(pairs).alias("pair"))
    lengths = listed.groupBy("size", "pair").count().where("count > 1").withColumn("chunks", F.ceil(F.col("count") / CHUNK))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks"))
    work = listed.join(lengths, ["size", "pair"]).withColumn("own", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    work = work.select("size", "pair", "own", "id", "copies", "near", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    work = work.join(described.select("id", "v"), "id")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        size, low, high, one, two = (k.as_py() for k in key)
        rows = rows.sort_by("id")
        unit_rows = _matrix(rows["v"], size)
        sets, kind = np.unique(np.array(rows["near"].to_pylist()), axis=0, return_inverse=True)
        near = unit_rows @ unit_rows.T >= cosine
        np.fill_diagonal(near, False)
        if one != two:  # pairs within a chunk are compared on their own
            own = rows["own"].to_numpy()
            near &= own[:, None] != own[None, :]
        here = near & _counted_here(sets, (low, high))[kind.ravel()][:, kind.ravel()] if near.any() else near
        links = here @ rows["copies"].to_numpy().astype(np.float64)
        label, before = np.arange(len(rows)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(near, label[None, :], len(rows)).min(1))
        ids = rows["id"].to_numpy()
        some = (links > 0) | (label != np.arange(len(rows)))
        return pa.table({"a": ids[label[some]], "b": ids[some], "links": links[some].astype(np.int64)})

    keys = ["size", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"), "one", "two"]
    work = work.select(*keys, "own", "id", "copies", "near", "v")
    found = store(work.groupBy("size", "low", "high", "one", "two").applyInArrow(compare, "a bigint, b bigint, links bigint"), "links")
    groups = components(found.where("a <> b").select("a", "b"))
    counts = found.groupBy(F.col("b").alias("id")).agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = rows.join(known, "v", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings: a cosine of 0.95 or more."""
    return near_copies(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
