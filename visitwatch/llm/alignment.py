"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of A and a token of B end together, a
group of tokens ends, and the two tokens are linked. Most groups are a single token of each side
with the same bytes. These need no join: a table from A's ids to B's gives the partner, and their
links are counted in one vector of the vocabulary's length per task. Only the pairs of the other
groups are shuffled, once for every slice of text that has them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.llm.vocabularies import byte_pairs, sentence_pieces
from visitwatch.llm.words import row_sums, slices
from visitwatch.session import new_run_dir

_SLICE_BYTES = 1 << 20
_GROUP_ROWS = 8
_COUNTS = ("n_a", "n_b", "n_groups")


class _Vocabularies:
    """Both encoders with what the alignment looks up by token id."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        self.a, self.b = byte_pairs(ranks), sentence_pieces(model)
        self.size_a, self.size_b = len(self.a.tokens), len(self.b.tokens)
        self.length_a, self.length_b = (np.array([len(t) for t in v.tokens])
                                        for v in (self.a, self.b))
        # A piece of text is preferred to a single byte that spells the same.
        by_bytes = {self.b.tokens[i]: i for i in sorted(range(self.size_b), key=self.b.is_text)}
        self.partner = np.array([by_bytes.get(t, -1) for t in self.a.tokens])
        numbers_a, numbers_b = (["%d" % i for i in range(n)] for n in (self.size_a, self.size_b))
        self.written = [f"{n}{end}".encode() for numbers, ends in ((numbers_a, ",|"), (numbers_b, ",;"))
                        for end in ends for n in numbers]

    def encode(self, text: str | None, pieces: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where one of them does not spell the text."""
        whole = " " + (text or "")
        a, b = self.a.encode(whole), np.array(pieces, np.int32)
        spelled = whole.encode("utf-8")
        if text and all(b"".join(map(v.tokens.__getitem__, ids.tolist())) == spelled
                        for v, ids in ((self.a, a), (self.b, b))):
            return a, b
        return a[:0], b[:0]


@lru_cache(1)
def _vocabularies(ranks: bytes, model: bytes) -> _Vocabularies:
    return _Vocabularies(ranks, model)


def _ends(ids: list[np.ndarray]) -> np.ndarray:
    return np.append(0, np.cumsum([len(i) for i in ids]))


def _align(both: _Vocabularies, texts: list[str | None]) -> tuple[dict, np.ndarray]:
    """Counts and digest of every text, and the link of every group in order: A's id if the two
    tokens are partners alone in their group, otherwise -1 less the number of the pair."""
    pieces = both.b.library.encode([t or "" for t in texts], num_threads=1)
    encoded = [both.encode(t, p) for t, p in zip(texts, pieces, strict=True)]
    a, b = (np.concatenate(side) for side in zip(*encoded, strict=True))
    rows_a, rows_b = (_ends(side) for side in zip(*encoded, strict=True))
    end_a, end_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
    ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), bool)
    ends[0, end_a], ends[1, end_b] = True, True
    last_a, last_b = ends[1, end_a], ends[0, end_b]
    # In writing, B's tokens of a group follow A's tokens of the group.
    stop_a, stop_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + stop_b[np.cumsum(last_a) - last_a]] = a + both.size_a * last_a
    order[np.arange(len(b)) + stop_a[np.cumsum(last_b) - last_b]] = (
        b + 2 * both.size_a + both.size_b * last_b)
    digests = []
    for start, stop in zip((rows_a + rows_b)[:-1], (rows_a + rows_b)[1:], strict=True):
        written = b"".join(map(both.written.__getitem__, order[start:stop].tolist()))
        digests.append(hashlib.sha256(written[:-1]).hexdigest() if written else "")
    columns = {"n_a": np.diff(rows_a), "n_b": np.diff(rows_b),
               "n_groups": row_sums(last_a.astype(np.int64), rows_a), "groups_sha256": digests}
    alone = np.diff(stop_a, prepend=0) * np.diff(stop_b) == 1
    linked_a, linked_b = a[last_a].astype(np.int64), b[last_b].astype(np.int64)
    return columns, np.where(alone & (both.partner[linked_a] == linked_b), linked_a,
                             -1 - (linked_a * both.size_b + linked_b))


def _aligned(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """One row per slice of texts: its documents, the link of every group (A's id if plain, else
    -1 less the place in ``pairs``), and the distinct other pairs with their numbers of uses. One
    more row per task has the number of plain links by A's id."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies(ranks, model)
        plain, schema = np.zeros(both.size_a, np.int64), None
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            schema = pa.schema([
                ("slice", pa.int64()), ("doc_id", pa.list_(batch.schema.field("doc_id").type)),
                *((name, pa.list_(pa.int32())) for name in _COUNTS),
                ("groups_sha256", pa.list_(pa.string())), ("links", pa.list_(pa.int32())),
                *((name, pa.list_(pa.int64())) for name in ("pairs", "uses", "plain"))])
            for part in slices(batch, size=_SLICE_BYTES):
                columns, links = _align(both, part.column("text").to_pylist())
                other = links < 0
                plain += np.bincount(links[~other], minlength=both.size_a)
                pairs, at, uses = np.unique(-1 - links[other], return_inverse=True,
                                            return_counts=True)
                links[other] = -1 - at
                yield pa.RecordBatch.from_pylist([{
                    "slice": number, "doc_id": part.column("doc_id").to_pylist(), **columns,
                    "links": links, "pairs": pairs, "uses": uses}], schema)
                number += 1
        if schema is not None:
            yield pa.RecordBatch.from_pylist([{"plain": plain}], schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        local, f"slice long, doc_id array<{id_type}>, n_a array<int>, n_b array<int>, "
               "n_groups array<int>, groups_sha256 array<string>, links array<int>, "
               "pairs array<long>, uses array<long>, plain array<long>")


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A, ``ranks``) and a SentencePiece ``model`` (B)
    in every text of ``docs`` (``doc_id``, ``text``). Both read a space before the text.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links no rarer in
    the corpus than any other pair of their B token), ``count_sum`` (occurrences in the corpus of
    each link's pair, added up) and ``groups_sha256`` (of all groups, written as
    ``a1,a2|b1;a3|b2``). NULL and empty texts, and texts that B cannot spell, have zeros and an
    empty digest. Long texts are encoded whole. Repeated rows are aligned, and counted, one by one.
    Other columns are not read.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "alignment")
    # A reader holds the lists of a whole row group at once.
    (_aligned(docs, ranks, model).write.option("parquet.block.row.count.limit", _GROUP_ROWS)
     .parquet(path))
    aligned = spark.read.parquet(path)
    both = _vocabularies(ranks, model)
    # Each of the two results has at most one row per id of a vocabulary.
    plain, best = np.zeros(both.size_a, np.int64), np.zeros(both.size_b, np.int64)
    for token, n in (aligned.select(F.posexplode("plain")).where("col > 0")
                     .groupBy("pos").agg(F.sum("col")).collect()):
        plain[token] = n
    uses = (aligned.select(F.explode(F.arrays_zip("pairs", "uses")).alias("one"))
            .groupBy("one.pairs").agg(F.sum("one.uses").alias("n")))
    for token, n in (uses.groupBy((F.col("pairs") % both.size_b).cast("int").alias("b"))
                     .agg(F.max("n")).collect()):
        best[token] = n
    np.maximum.at(best, both.partner[plain > 0], plain[plain > 0])

    texts = aligned.where("slice is not null").drop("uses", "plain")
    counts = (texts.select(F.col("slice").alias("part"), F.explode("pairs").alias("pairs"))
              .join(uses, "pairs"))
    partner = both.partner

    def local(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """Results of one slice from its only row and the corpus counts of its pairs."""
        one = {name: texts[name][0].values for name in texts.column_names if name != "slice"}
        counts = counts.sort_by("pairs")["n"].to_numpy()
        # The last places of the joined tables belong to the pairs, in reverse.
        links = one["links"].to_numpy()
        count = np.concatenate((plain, counts[::-1]))[links]
        token = np.concatenate((partner, one["pairs"].to_numpy()[::-1] % len(best)))[links]
        bounds = np.append(0, np.cumsum(one["n_groups"].to_numpy()))
        return pa.table({
            "doc_id": one["doc_id"],
            **{name: one[name].cast(pa.int64()) for name in _COUNTS},
            "n_links": one["n_groups"].cast(pa.int64()),
            "n_best": pa.array(row_sums((count == best[token]).astype(np.int64), bounds)),
            "count_sum": pa.array(row_sums(count, bounds)),
            "groups_sha256": one["groups_sha256"]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Grouped by slice, a task hands over one slice at a time, however many it has.
    return texts.groupBy("slice").cogroup(counts.groupBy("part")).applyInArrow(
        local, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
               "count_sum long, groups_sha256 string")
