"""Token ids in Parquet files from which single columns and row ranges can be read.

A row is a document: ``doc_id``, ``n_tokens`` and the list ``ids``. Rows are in ascending order
of id across and within files. Ids of tokens repeat, so they are stored as indexes into a
dictionary; document ids and lengths are stored as differences. Small row groups and pages with
an index let a reader skip to a range of documents, and the lengths can be read without a token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitwatch.llm.vocabularies import lower_case_words
from visitwatch.llm.words import buffers, slices

# Where a row is stored, which tells rows with equal or missing ids apart.
_PLACE = ("_metadata.file_path AS file", "_metadata.row_index AS row")
_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, definition: bytes, end: int = 1,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), append the id ``end`` and write the
    files to the new folder ``path``.

    NULL and empty texts have the end id alone. Rows with a NULL id come first; rows with equal
    ids stand side by side, ordered by text. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    last = np.array([end], np.int32).tobytes()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lower_case_words(definition)
        for batch in batches:
            for part in slices(batch):
                data, offsets = buffers(part.column("text"))
                text = data.tobytes()
                ids = [encoder.encode(text[a:b]) + last
                       for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                sizes = np.array([len(i) // 4 for i in ids])
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "n_tokens": pa.array(sizes.astype(np.int64)),
                                       "ids": pa.ListArray.from_arrays(ends, values)})

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(local, f"doc_id {id_type}, n_tokens long, ids array<int>")
     .write.options(**_FORMAT, **{"parquet.block.size": str(row_group_bytes),
                                  "parquet.page.size": str(page_bytes)}).parquet(path))


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``row`` (place in the file), ``doc_id``, ``n_tokens`` and ``start`` (tokens of all
    documents before) of every row, read from the lengths alone: a sum per file, then a running
    sum within each file."""
    rows = spark.read.parquet(path).selectExpr(*_PLACE, "doc_id", "n_tokens")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.min("doc_id").alias("first"))
    # One row per file, so one task can add them up.
    before = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    earlier = (Window.partitionBy("file").orderBy("row")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(files, "file")
            .select("file", "row", "doc_id", "n_tokens", (F.col("base") + F.col("inside")).alias("start")))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``row``, ``doc_id``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    32-bit integers)."""
    rows = spark.read.parquet(path).selectExpr(*_PLACE, "doc_id", "ids")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            data = memoryview(lists.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch({**{c: batch.column(c) for c in ("file", "row", "doc_id")},
                                   "n_tokens": pa.array(np.diff(ends)),
                                   "ids_crc32": pa.array(crc, pa.int64())})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        local, f"file string, row long, doc_id {id_type}, n_tokens long, ids_crc32 long")
