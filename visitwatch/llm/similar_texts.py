"""Near-duplicate join: documents whose sets of word shingles have a high Jaccard similarity.

1. Each text gets a signature of MinHash values. Texts with the same words are one node.
2. Nodes that agree on a band of values are candidates. Candidate pairs are compared a few
   values at a time and dropped as soon as the posterior probability (uniform prior) that
   they reach the threshold falls below ``TOLERANCE``.
3. Nodes connected by the remaining pairs are brought together with their shingles, and all
   remaining pairs among them are verified exactly.

A large group is cut into blocks and every pair of blocks is one unit of work, so no task holds
a group whole. Pairs exist only inside a unit: what leaves it is at most one row per document.
With 24 bands of 4 values, a pair at the default threshold is missed with probability 3e-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.llm.words import mix, row_sums, shingles, slices, word_hashes
from visitwatch.operators.graph import star_forest
from visitwatch.session import shared_work_dir

WIDTH, THRESHOLD = 5, 0.8
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
STEP = 8
TOLERANCE = 1e-5
BLOCK = 512
_PAIRS_AT_ONCE = 500_000
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def fewest_matches(threshold: float, values: int = VALUES, step: int = STEP,
                   tolerance: float = TOLERANCE) -> list[int]:
    """After each ``step`` compared values, the fewest matches with which the similarity still
    reaches ``threshold`` with a posterior probability of at least ``tolerance``."""
    out = []
    for n in range(step, values + 1, step):
        below, matches = 0.0, -1
        while below < tolerance:
            matches += 1
            below += (math.comb(n + 1, matches) * threshold ** matches
                      * (1 - threshold) ** (n + 1 - matches))
        out.append(matches)
    return out


def _signatures(table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Digest of the word sequence and MinHash values (0 without words) of every row."""
    hashes, bounds = word_hashes(table.column("text"))
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    digest = mix(row_sums(mix(hashes + place.astype(np.uint64) * _FACTORS[0]), bounds)
                 + np.diff(bounds).astype(np.uint64))
    values, edges = shingles(hashes, bounds, width)
    filled = np.flatnonzero(np.diff(edges))
    out = np.zeros((len(edges) - 1, VALUES), np.uint32)
    if len(filled):
        for i, factor in enumerate(_FACTORS):
            high = ((values * factor) >> np.uint64(32)).astype(np.uint32)
            out[filled, i] = np.minimum.reduceat(high, edges[filled])
    return digest.view(np.int64), out.view(np.int32)


def _fixed_lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                digest, values = _signatures(part, width)
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "text_key": part.column("text_key"),
                                       "node": pa.array(digest), "signature": _fixed_lists(values)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(local, f"doc_id {id_type}, text_key long, node long, signature array<int>")


def _units(members: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each group of ``key`` out to units of work: one for every pair of the
    group's blocks. ``side`` tells a unit's two blocks apart (both 0 within one block)."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (members.join(sizes, key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("unit", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("own", "other", "n"))


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete units with the edges of each unit, from rows sorted by ``unit``."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest else table
        unit = rest["unit"].to_numpy()
        if unit[0] != unit[-1]:
            cut = int(np.flatnonzero(unit != unit[-1])[-1]) + 1
            yield rest.slice(0, cut), _edges(unit[:cut])
            rest = rest.slice(cut)
    if rest:
        yield rest, np.array([0, rest.num_rows])


def _edges(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


def _pairs(edges: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of every unit, some hundred thousand at a time."""
    left, right, pending = [], [], 0
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        second = np.flatnonzero(side[low:high])
        if len(second):
            first = np.flatnonzero(side[low:high] == 0)
            i, j = np.repeat(first, len(second)), np.tile(second, len(first))
        else:
            i, j = np.triu_indices(high - low, 1)
        left.append(i + low)
        right.append(j + low)
        pending += len(i)
        if pending > _PAIRS_AT_ONCE:
            yield np.concatenate(left), np.concatenate(right)
            left, right, pending = [], [], 0
    if pending:
        yield np.concatenate(left), np.concatenate(right)


def _likely(signature: np.ndarray, i: np.ndarray, j: np.ndarray,
            fewest: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that survive the incremental comparison of their MinHash values."""
    matches = np.zeros(len(i), np.int16)
    for step, least in enumerate(fewest):
        part = signature[:, step * STEP:(step + 1) * STEP]
        matches += (part[i] == part[j]).sum(1, dtype=np.int16)
        keep = matches >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def _smallest_linked(node: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row, a node of its connected group that all rows of the group share."""
    label = np.arange(len(node))
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return node[label]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["signature"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, VALUES)


def _candidate_links(units: DataFrame, fewest: list[int]) -> DataFrame:
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_units(batches):
            signature, node = _matrix(table), table["node"].to_numpy()
            for i, j in _pairs(edges, table["side"].to_numpy()):
                i, j = _likely(signature, i, j, fewest)
                root = _smallest_linked(node, i, j)
                linked = np.flatnonzero(root != node)
                yield pa.record_batch({"a": pa.array(node[linked]), "b": pa.array(root[linked])})

    return units.mapInArrow(local, "a long, b long")


def _verified_links(units: DataFrame, fewest: list[int], threshold: float) -> DataFrame:
    """Per unit and node: documents linked to it, and a node of its connected group."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_units(batches):
            signature, node = _matrix(table), table["node"].to_numpy()
            copies = table["copies"].to_numpy()
            lists = table["shingles"].combine_chunks()
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            values = lists.flatten().to_numpy().view(np.uint64)
            for i, j in _pairs(edges, table["side"].to_numpy()):
                i, j = _likely(signature, i, j, fewest)
                similar = _overlaps(values, ends, i, j) >= threshold - 1e-12
                i, j = i[similar], j[similar]
                links = (np.bincount(i, copies[j], len(node))
                         + np.bincount(j, copies[i], len(node))).astype(np.int64)
                root = _smallest_linked(node, i, j)
                some = np.flatnonzero(links)
                yield pa.record_batch({"a": pa.array(node[some]), "b": pa.array(root[some]),
                                       "links": pa.array(links[some])})

    return units.mapInArrow(local, "a long, b long, links long")


def _overlaps(values: np.ndarray, ends: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact Jaccard similarity of the sorted sets ``values[ends[k]:ends[k + 1]]`` of each pair."""
    size = np.diff(ends)
    out = np.zeros(len(i))
    order = np.argsort(i, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(i[order])) + 1) if len(i) else []:
        own = values[ends[i[group[0]]]:ends[i[group[0]] + 1]]
        partners = j[group]
        length = size[partners]
        shift = np.append(0, np.cumsum(length))
        other = values[np.arange(shift[-1]) + np.repeat(ends[partners] - shift[:-1], length)]
        at = np.minimum(np.searchsorted(own, other), len(own) - 1)
        both = np.add.reduceat(own[at] == other, shift[:-1], dtype=np.int64)
        out[group] = both / (len(own) + length - both)
    return out


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, edges = shingles(*word_hashes(part.column("text")), width)
                sets = [np.unique(values[a:b]).view(np.int64)
                        for a, b in zip(edges[:-1], edges[1:], strict=True)]
                ends = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                yield pa.record_batch({
                    "text_key": part.column("text_key"),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends),
                                                         pa.array(np.concatenate(sets)))})

    return docs.select("text_key", "text").mapInArrow(local, "text_key long, shingles array<long>")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD,
                      width: int = WIDTH) -> DataFrame:
    """Class and links of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``text_key`` (hash of the text), ``class_id`` (smallest doc_id among
    the documents connected by links) and ``n_links``: how many other documents have shingle
    sets of ``width`` words with a Jaccard similarity of ``threshold`` or more, copies included.
    A text with fewer words has one shingle of all its words. Texts without words, NULL
    included, are copies of one another. Repeated rows count as copies. NULL ids count in
    links but name a class only if it has no other id. Other columns are not read.
    """
    shared_work_dir(docs.sparkSession)
    docs, fewest = _keyed(docs), fewest_matches(threshold)
    sketches = _sketches(docs, width).checkpoint()
    nodes = sketches.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("text_key").alias("text_key"),
        F.first("signature").alias("signature")).checkpoint()
    signatures, nodes = nodes.select("node", "signature"), nodes.drop("signature")
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.slice("signature", i * BAND_VALUES + 1, BAND_VALUES)))
    entries = signatures.select("node", F.explode(band).alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    units = (_units(entries, sizes, "band").join(signatures, "node")
             .select("unit", "side", "node", "signature")
             .repartition("unit").sortWithinPartitions("unit"))
    groups = _members(star_forest(_candidate_links(units, fewest))).checkpoint()

    chosen = groups.join(nodes, "node")
    texts = docs.join(chosen.select("text_key"), "text_key", "left_semi")
    sets = _shingle_sets(texts, width).dropDuplicates(["text_key"])
    sizes = groups.groupBy("centre").agg(F.count("*").alias("n")).checkpoint()
    units = (_units(chosen, sizes, "centre").join(signatures, "node").join(sets, "text_key")
             .select("unit", "side", "node", "signature", "copies", "shingles")
             .repartition("unit").sortWithinPartitions("unit"))
    links = _verified_links(units, fewest, threshold).checkpoint()
    classes = _members(star_forest(links.select("a", "b")))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.join(classes, "node", "left").join(linked, "node", "left")
             .select("node", F.coalesce("centre", "node").alias("centre"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    rows = sketches.select("doc_id", "text_key", "node").join(named, "node")
    names = rows.groupBy("centre").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "centre").select("doc_id", "text_key", "class_id", "n_links")


def _members(forest: DataFrame) -> DataFrame:
    """All nodes of a star forest, centres included."""
    centres = forest.select(F.col("b").alias("node")).distinct()
    return forest.select(F.col("a").alias("node"), F.col("b").alias("centre")).unionByName(
        centres.select("node", F.col("node").alias("centre")))


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD,
                      width: int = WIDTH) -> DataFrame:
    """``docs`` with one row of each class of similar documents, all columns kept: the one with
    the smallest doc_id, then the smallest text hash. Repeated rows are reduced to one."""
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    keepers = (similar_documents(docs, threshold, width).groupBy("class_id")
               .agg(F.min(F.struct("doc_id", "text_key")).alias("keep"))
               .select(F.col("keep.doc_id").alias("_id"), F.col("keep.text_key").alias("_key")))
    kept = docs.withColumn("_text_key", text_key).join(
        keepers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")),
        "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
