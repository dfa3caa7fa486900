"""Byte-level byte-pair encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks that different tasks split into words. Two neighbours
agree from the first word boundary they have in common inside their overlap: what follows a
boundary does not depend on what precedes it. The text is cut at these places and its pieces are
encoded on their own. Decoding joins the raw bytes of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.llm.vocabularies import SPLIT_PATTERN, byte_pairs
from visitwatch.llm.words import slices

CHUNK, OVERLAP = 32_768, 1_024
_DECODED_ROWS = 256
# Matches this close to the end of a chunk may have been cut short.
_MARGIN = 3
_SPACED = regex.compile(r" \S")


def _boundaries(text: str, chunk: int, overlap: int) -> tuple[list[int], list[int], list[int]]:
    """Word boundaries of a chunk inside the overlap with the chunk before (from its start) and
    with the next one (from that one's start). Boundaries after white space are left out in the
    latter: how white space is split depends on what follows. Last come those of the latter at a
    single space, where a word starts whatever precedes it."""
    head, tail = [0], []
    for match in regex.finditer(SPLIT_PATTERN, text):
        end = match.end()
        if end <= overlap:
            head.append(end)
        if chunk <= end <= len(text) - _MARGIN and not text[end - 1].isspace():
            tail.append(end - chunk)
    return head, tail, [at for at in tail if _SPACED.match(text, at + chunk)]


def _pieces(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row``, ``piece`` and ``text``: each text cut where its chunks resynchronise. Neighbours
    without a boundary in common stay together; after them only cuts at single spaces count."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [_boundaries(t, chunk, overlap) for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.int32())
            yield pa.record_batch({
                "row": batch.column("row"), "piece": batch.column("piece"),
                "text": batch.column("text"), "head": pa.array([c[0] for c in cuts], kind),
                "tail": pa.array([c[1] for c in cuts], kind),
                "spaced": pa.array([c[2] for c in cuts], kind)})

    last = F.ceil(F.length("text") / chunk).cast("int") - 1
    chunks = (long_texts.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
              .select("row", "piece", F.substring(
                  F.col("text"), F.col("piece") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
              .repartition("row", "piece")
              .mapInArrow(local, "row long, piece int, text string, head array<int>, "
                                 "tail array<int>, spaced array<int>"))
    order = Window.partitionBy("row").orderBy("piece")
    following = F.lead("head").over(order)
    agreed = F.array_min(F.array_intersect("tail", following))
    spaced = F.array_min(F.array_intersect("spaced", following))
    chunks = (chunks.withColumn("is_last", following.isNull())
              .withColumn("agreed", agreed).withColumn("spaced", spaced)
              .withColumn("in_step", F.min(F.col("agreed").isNotNull()).over(order))
              .withColumn("end", F.when(F.col("in_step"), F.col("agreed")).otherwise(F.col("spaced")))
              .withColumn("start", F.coalesce(F.lag("end").over(order), F.lit(0)))
              .withColumn("cuts", F.count("end").over(order) - F.col("end").isNotNull().cast("int")))
    stop = F.when(F.col("is_last"), F.length("text")).otherwise(
        F.coalesce(F.col("end"), F.lit(0)) + chunk)
    part = F.substring(F.col("text"), F.col("start") + 1, stop - F.col("start"))
    parts = F.array_sort(F.collect_list(F.struct("chunk", "part")))
    return (chunks.select("row", F.col("cuts").cast("int").alias("piece"),
                          F.col("piece").alias("chunk"), part.alias("part"))
            .groupBy("row", "piece").agg(F.array_join(parts["part"], "").alias("text")))


def _encoded(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``texts`` with the list ``ids`` in place of ``text``."""
    others = [c for c in texts.columns if c != "text"]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                values = pa.array(np.concatenate(ids))
                yield pa.record_batch({**{c: part.column(c) for c in others},
                                       "ids": pa.ListArray.from_arrays(pa.array(ends), values)})

    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.select(*others, "text").mapInArrow(local, f"{schema}, ids array<int>")


def encode_texts(docs: DataFrame, ranks: bytes, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and token ``ids`` of every row of ``docs``, without special tokens.

    NULL and empty texts have no ids. Repeated rows are encoded one by one. Other columns are not
    read.
    """
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    # Numbers rows by partition and position, so a repeated task numbers its rows alike.
    long_texts = docs.where(is_long).withColumn("row", F.monotonically_increasing_id())
    pieces = _encoded(_pieces(long_texts, chunk, overlap), ranks)
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = pieces.groupBy("row").agg(F.flatten(in_order["ids"]).alias("ids"))
    return _encoded(docs.where(~is_long), ranks).unionByName(
        long_texts.select("row", "doc_id").join(joined, "row").drop("row"))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the bytes for which the list ``ids`` stands."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                yield part.append_column("decoded", pa.array(
                    [encoder.decode(ids.values.to_numpy()) for ids in part.column("ids")],
                    pa.binary()))

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        local, f"doc_id {id_type}, ids array<int>, decoded binary")


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
