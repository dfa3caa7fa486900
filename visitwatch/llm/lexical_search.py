"""Ranked lexical search: the best documents for every item of a set of queries.

A document is a vector of impacts, one per term. The score of an item is the sum of the impacts
of its terms, so it is at most the length of that vector times the square root of the number of
terms. Documents are put in buckets by falling length (Teflioudi and others, 2015):

1. A first pass over the longest bucket of every batch gives each item a tenth-best score.
2. The second pass leaves out buckets too short to reach it. In the others it drops documents
   whose terms cannot reach it by the highest impacts of the bucket, adds the impacts of the
   heaviest terms, bounds the rest by length, and scores what is left exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitwatch.llm.words import row_sums, slices, word_hashes
from visitwatch.session import new_run_dir, shared_work_dir

# Bytes between terms: ASCII characters that are neither letters nor digits.
_BETWEEN = np.zeros(256, bool)
_BETWEEN[:128] = [not chr(i).isalnum() for i in range(128)]
_BUCKET = 2_048
_BLOCK_TERMS = 200_000
_NO_ID = np.iinfo(np.int64).min

RANKED_DOCUMENTS_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
items AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT row, count(*) AS n FROM docs GROUP BY row),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
uses AS (SELECT row, doc_id, term, count(*) AS tf FROM docs GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM uses, corpus GROUP BY term),
scores AS (
    SELECT item_id, doc_id, row,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT
           AS score
    FROM items JOIN uses USING (term) JOIN weights USING (term) JOIN lengths USING (row), corpus
    GROUP BY item_id, doc_id, row HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""


@dataclass
class _Items:
    """A block of items: their ids, the hashes of all their terms in order, the places there of
    each item's terms, and the scores to reach."""
    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    least: np.ndarray


def _item_terms(items: DataFrame) -> DataFrame:
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column("text"), _BETWEEN)
            yield pa.record_batch({"item_id": batch.column("item_id"), "terms": pa.ListArray.from_arrays(
                pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))})

    id_type = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", "text")
            .mapInArrow(local, f"item_id {id_type}, terms array<long>").groupBy("item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")))


def _occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the ``terms`` of the vocabulary in every document
    with their ``uses``."""
    # Most terms of a text are in no item; a look at 16 bits of the hash finds most of these.
    likely = np.zeros(1 << 16, bool)
    likely[vocabulary >> np.uint64(48)] = True

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = word_hashes(part.column("text"), _BETWEEN)
                rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                some = np.flatnonzero(likely[hashes >> np.uint64(48)])
                at = np.searchsorted(vocabulary, hashes[some])
                found = np.append(vocabulary, 0)[at] == hashes[some]
                found &= at < len(vocabulary)
                keys, uses = np.unique(rows[some[found]] << 32 | at[found], return_counts=True)
                ends = pa.array(np.searchsorted(keys >> 32, np.arange(part.num_rows + 1))
                                .astype(np.int32))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()), "n": pa.array(np.diff(bounds)),
                    "terms": pa.ListArray.from_arrays(
                        ends, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                    "uses": pa.ListArray.from_arrays(ends, pa.array(uses.astype(np.int32)))})

    return docs.select("doc_id", "text").mapInArrow(
        local, "doc_id long, n long, terms array<int>, uses array<int>")


class _Best:
    """The best documents so far of every item of a block."""

    def __init__(self, items: _Items, top: int) -> None:
        self.items, self.top = items, top
        self.least = items.least.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.terms]

    def add(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[item]
        ids, scores = (np.concatenate(pair) for pair in
                       zip(self.found[item], (ids[good], scores[good]), strict=True))
        order = np.lexsort((ids, -scores))[:self.top]
        self.found[item] = ids[order], scores[order]
        if len(order) == self.top:
            self.least[item] = max(self.least[item], scores[order[-1]])

    def search(self, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, terms: np.ndarray,
               impacts: np.ndarray) -> None:
        """Add the documents of a bucket: ``impacts`` of ``terms`` in ``rows``, ordered by term
        and row."""
        size = len(self.items.vocabulary)
        starts = np.searchsorted(terms, np.arange(size + 1))
        highest = np.zeros(size, np.int64)
        used = np.flatnonzero(np.diff(starts))
        highest[used] = np.maximum.reduceat(impacts, starts[used]) if len(used) else 0
        keys = terms * len(ids) + rows
        # Bounds are computed in floating point and widened by more than its error.
        longest = float(lengths.max(initial=0)) * (1 + 1e-9)
        for item, own in enumerate(self.items.terms):
            least = self.least[item]
            if longest * math.sqrt(len(own)) < least:
                continue
            own = own[np.argsort(-highest[own], kind="stable")]
            own = own[highest[own] > 0]
            rest = np.append(np.cumsum(highest[own][::-1])[::-1], 0)
            # A document without any of the first terms cannot reach the least score.
            heavy = int(np.searchsorted(-rest, -least, "right"))
            if not heavy:
                continue
            at = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in own[:heavy]])
            part = np.bincount(rows[at], impacts[at], len(ids))
            square = np.bincount(rows[at], impacts[at].astype(float) ** 2, len(ids))
            others = np.sqrt(np.maximum(lengths ** 2 * (1 + 1e-9) - square, 0) * (len(own) - heavy))
            near = np.flatnonzero((part > 0)
                                  & ((part + np.minimum(others, rest[heavy])) * (1 + 1e-9) >= least))
            wanted = own[:, None] * len(ids) + near
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            self.add(item, ids[near], np.where(keys[place] == wanted, impacts[place], 0).sum(0))


def _best_documents(occurrences: DataFrame, items: _Items, weights: np.ndarray, n_docs: int,
                    n_terms: int, top: int, longest_only: bool) -> DataFrame:
    """``item`` (place in the block), ``doc_id`` and ``score`` of each task's best documents."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(items, top)
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy()
            spread = 10 + 90 * batch.column("n").to_numpy() * n_docs // n_terms
            bounds = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
            rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
            terms, uses = (batch.column(name).flatten().to_numpy().astype(np.int64)
                           for name in ("terms", "uses"))
            impacts = weights[terms] * (1_000_000_000 * uses // (1_000 * uses + 8 * spread[rows]))
            lengths = np.sqrt(row_sums(impacts.astype(float) ** 2, bounds))
            by_length = np.argsort(-lengths, kind="stable")
            place = np.empty_like(by_length)
            place[by_length] = np.arange(len(ids))
            order = np.lexsort((place[rows], terms, place[rows] // _BUCKET))
            place, terms, impacts = place[rows][order], terms[order], impacts[order]
            for start in range(0, _BUCKET if longest_only else len(ids), _BUCKET):
                own = slice(*np.searchsorted(place // _BUCKET, (start // _BUCKET,
                                                                start // _BUCKET + 1)))
                some = by_length[start:start + _BUCKET]
                if own.stop > own.start:
                    best.search(ids[some], lengths[some], place[own] - start, terms[own],
                                impacts[own])
        item = np.repeat(np.arange(len(best.found)), [len(ids) for ids, _ in best.found])
        ids, scores = (np.concatenate(part) for part in zip(*best.found, strict=True))
        yield pa.record_batch({"item": pa.array(item.astype(np.int32)),
                               "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(scores)})

    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (occurrences.where(F.size("terms") > 0)
            .mapInArrow(local, "item int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top))


def _search_block(docs: DataFrame, ids: list, terms: list[np.ndarray], top: int) -> DataFrame:
    """``item`` (place in ``ids``), ``rank``, ``doc_id`` and ``score`` for a block of items."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate(terms))
    path = new_run_dir(spark, "search")
    _occurrences(docs, vocabulary).write.parquet(path)
    occurrences = spark.read.parquet(path)
    n_docs, n_terms = occurrences.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in occurrences.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in holding.tolist()], np.int64)
    items = _Items(ids, vocabulary, [np.searchsorted(vocabulary, t) for t in terms],
                   np.ones(len(ids), np.int64))
    first = _best_documents(occurrences, items, weights, n_docs, n_terms, top, True)
    for item, score in first.where(F.col("rank") == top).select("item", "score").collect():
        items.least[item] = score
    return _best_documents(occurrences, items, weights, n_docs, n_terms, top, False)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (integer ``doc_id``, ``text``) for every item of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits of any script, A-Z read as a-z; each counts once per item.
    Only scores above 0 are returned. Equal scores are ordered by ``doc_id``, NULL first. Rows of
    ``items`` with equal ids are one item; repeated documents are ranked one by one. NULL and empty
    texts have no terms. Other columns are not read. Items are searched in blocks of about
    200,000 terms, each in its own pass over the documents.
    """
    spark = docs.sparkSession
    shared_work_dir(spark)
    wanted = _item_terms(items).where(F.size("terms") > 0).checkpoint()
    blocks = math.ceil((wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) / _BLOCK_TERMS)
    id_field = T.StructField("item_id", items.schema["item_id"].dataType)
    names = T.StructType([T.StructField("item", T.IntegerType()), id_field])
    out = spark.createDataFrame([], T.StructType([
        id_field, T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()),
        T.StructField("score", T.LongType())]))
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            ids = [row["item_id"] for row in rows]
            terms = [np.array(row["terms"], np.int64).view(np.uint64) for row in rows]
            found = _search_block(docs, ids, terms, top)
            own = spark.createDataFrame(list(enumerate(ids)), names)
            out = out.unionByName(found.join(own, "item").drop("item"))
    return out
