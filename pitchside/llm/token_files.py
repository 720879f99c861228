"""Tokenised documents as Parquet files that can be read selectively.

Documents lie in order of id, one row each, with their token ids as a list column.
Row groups and pages are small enough that a reader who wants a range of ids, or
only the lengths, fetches little else: Parquet's page index gives the range of ids
on each page.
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

#: Writer options by the way that ids are stored. A dictionary suits ids of a fixed
#: vocabulary; delta encoding suits ids that lie close together.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2, encoding: str = "dictionary", row_group_bytes: int = 64 << 20, page_bytes: int = 128 << 10) -> None:
    """Tokenise whole texts, put ``end_id`` behind each and write them to ``path``, a new folder.

    The files hold ``doc_id`` (bigint), ``file`` (their number, in order of id), ``start`` (ids in
    the file before the document), ``n_tokens`` and ``ids``. A null text counts as empty.
    Rows that share an id are kept, in any order; a null id comes first.
    """
    fields = pa.schema([("doc_id", pa.int64()), ("file", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, before = tokens.encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids, bounds = encoder.encode(part["text"])
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.full(len(part), file, np.int32)), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), lists], schema=fields)
                before += int(bounds[-1])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, "doc_id bigint, file int, start bigint, n_tokens bigint, ids array<int>")
     .write.options(**ENCODINGS[encoding], **{"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)}).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens` with ``start`` counted over all files. Spark reads
    only the columns and, with a filter on ``doc_id``, the pages that are used."""
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row per file.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored.join(sizes.select("file", earlier.alias("earlier")), "file").select(
        "doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids")


def with_checksum(stored: DataFrame) -> DataFrame:
    """``ids_crc32``, the checksum of the ids, in place of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            ids, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [tokens.checksum(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(sums, pa.int64())], names=[*others, "ids_crc32"])

    others = [c for c in stored.columns if c != "ids"]
    kept = ", ".join(f"`{n}` {t}" for n, t in stored.dtypes if n != "ids")
    return stored.mapInArrow(run, f"{kept}, ids_crc32 bigint")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each document's
    ids begin, how many there are and their checksum."""
    path = fresh_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokens.tokenizer_path("word_bpe_49k.json"))
    return with_checksum(read_tokens(spark, path))
