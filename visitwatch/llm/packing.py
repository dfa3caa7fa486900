"""Packing of tokenised documents into as few training sequences of a fixed length as possible.

Which lengths share a sequence depends only on how many pieces have each length, so the driver
decides it from one number per length, whatever the size of the corpus:

1. Long pieces are split by length into groups of equal cardinality, and every length is rounded
   up to the longest of its group. A linear program over the few sizes left chooses how often
   each combination of them is used (column generation; the new combinations solve a knapsack).
2. Pieces take the places of their group, the longest first. They are never longer than the
   rounded size, so every combination still fits.
3. Short pieces, and the few long ones that whole numbers of combinations leave over, go to the
   sequence with the least room that holds them.

The result is a list of intervals: the pieces of one length, numbered from 0, fill consecutive
sequences. Spark numbers the pieces and looks every number up, without gathering them anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitwatch.llm.vocabularies import lower_case_words
from visitwatch.llm.words import buffers, slices
from visitwatch.session import new_run_dir

LIMIT, GROUPS = 2048, 40
# Pieces longer than such a share of a sequence are combined by the linear program. Which share
# is best depends on the lengths, so each is tried until one plan wastes no sequence.
LONG_SHARES = (1 / 2, 1 / 3, 1 / 4, 1 / 8)
_MOST_STEPS = 2_000


@dataclass
class Layout:
    """Sequences in use and the intervals of pieces that they hold.

    An interval ``(length, rank, each, sequence, offset)`` puts ``each`` pieces side by side from
    ``offset`` in every sequence from ``sequence`` on, starting with the piece number ``rank`` of
    that length. It ends where the next interval of the length begins.
    """
    limit: int
    intervals: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def __post_init__(self) -> None:
        self.placed = [0] * (self.limit + 1)
        self.room: list[list[tuple[int, int]]] = [[] for _ in range(self.limit + 1)]

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        self.intervals.append((length, self.placed[length], each, sequence, offset))
        self.placed[length] += pieces

    def best_fit(self, length: int, pieces: int) -> None:
        """Place pieces where they leave the least room, then in new sequences."""
        room = length
        while pieces:
            while room < self.limit and not self.room[room]:
                room += 1
            if self.room[room]:
                sequence, count = self.room[room].pop()
            else:
                count = -(-pieces // (self.limit // length))
                sequence = self.open(count)
            each = min(room // length, pieces)
            used = min(count, pieces // each)
            self.put(length, used * each, each, sequence, self.limit - room)
            pieces -= used * each
            self.room[room - each * length].append((sequence, used))
            if count > used:
                self.room[room].append((sequence + used, count - used))


def _best_combination(sizes: np.ndarray, values: np.ndarray, limit: int) -> np.ndarray:
    """How many pieces of each size to put in one sequence for the highest total value."""
    best, last = np.zeros(limit + 1), np.full(limit + 1, -1)
    for room in range(int(sizes.min()), limit + 1):
        fits = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + values, 0.0)
        choice = int(fits.argmax())
        best[room], last[room] = max((best[room - 1], -1), (fits[choice], choice))
    out, room = np.zeros(len(sizes)), limit
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            out[last[room]] += 1
            room -= sizes[last[room]]
    return out


def combinations(sizes: np.ndarray, demand: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (one per column) and how often each is used, by a linear program
    that covers the demand with the fewest sequences."""
    basis = np.diag(limit // sizes).astype(float)
    for _ in range(_MOST_STEPS):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_combination(sizes, values, limit)
        if values @ new <= 1 + 1e-9:
            break
        used, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, new)
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = new
    return basis, np.maximum(np.linalg.solve(basis, demand), 0)


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> Layout:
    """Lay out ``counts[n]`` pieces of every length ``n`` in sequences of ``len(counts) - 1``:
    the plan with the fewest sequences among those for ``LONG_SHARES``."""
    least = -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    best = None
    for share in LONG_SHARES:
        plan = _plan(counts, groups, share)
        if best is None or plan.sequences < best.sequences:
            best = plan
        if best.sequences == least:
            break
    return best


def _plan(counts: np.ndarray, groups: int, long_share: float) -> Layout:
    limit = len(counts) - 1
    layout = Layout(limit)
    left = counts.astype(np.int64)
    if left[limit]:
        layout.put(limit, int(left[limit]), 1, layout.open(int(left[limit])), 0)
        left[limit] = 0
    long = np.flatnonzero(left)[::-1]
    long = long[long > limit * long_share]
    if len(long):
        before = np.cumsum(left[long]) - left[long]
        group = before * groups // left[long].sum()
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        stock = [list(part) for part in np.split(long, first[1:])]
        basis, used = combinations(long[first], np.add.reduceat(left[long], first), limit)
        for column, times in zip(basis.T.astype(int), np.floor(used + 1e-6).astype(int), strict=True):
            if times:
                _use_combination(layout, column, int(times), stock, left)
    for length in np.flatnonzero(left)[::-1]:
        layout.best_fit(int(length), int(left[length]))
    return layout


def _use_combination(layout: Layout, column: np.ndarray, times: int, stock: list[list[int]],
                     left: np.ndarray) -> None:
    """Fill ``times`` sequences with the longest pieces left of the groups in ``column``."""
    runs = [(layout.open(times), times, 0)]
    for group in np.repeat(np.arange(len(column)), column):
        filled = []
        for sequence, count, offset in runs:
            while count:
                while stock[group] and not left[stock[group][0]]:
                    stock[group].pop(0)
                if not stock[group]:
                    filled.append((sequence, count, offset))
                    break
                length = int(stock[group][0])
                some = min(count, int(left[length]))
                layout.put(length, some, 1, sequence, offset)
                left[length] -= some
                filled.append((sequence, some, offset + length))
                sequence, count = sequence + some, count - some
        runs = filled
    for sequence, count, offset in runs:
        layout.room[layout.limit - offset].append((sequence, count))


def cut_documents(docs: DataFrame, definition: bytes, limit: int = LIMIT, end: int = 0,
                  with_ids: bool = True) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``), append the id ``end``, and cut what is
    longer than ``limit``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``ids`` unless ``with_ids`` is
    false, and ``task`` and ``rank``, which number the pieces of each length within a task. NULL
    and empty texts have the end id alone; a text of any length is encoded whole; repeated rows
    are kept apart. Other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    last = np.array([end], np.int32).tobytes()

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lower_case_words(definition)
        task, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            for part in slices(batch):
                data, offsets = buffers(part.column("text"))
                text = data.tobytes()
                rows, pieces, lengths, crcs, ranks, ids = [], [], [], [], [], []
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    whole = encoder.encode(text[a:b]) + last
                    for piece, at in enumerate(range(0, len(whole), 4 * limit)):
                        some = whole[at:at + 4 * limit]
                        length = len(some) // 4
                        rows.append(row)
                        pieces.append(piece)
                        lengths.append(length)
                        crcs.append(zlib.crc32(some))
                        ranks.append(seen[length])
                        seen[length] += 1
                        if with_ids:
                            ids.append(np.frombuffer(some, np.int32))
                piece = np.array(pieces, np.int64)
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(rows, pa.int64())),
                    "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * limit),
                    "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(crcs, pa.int64()),
                    "task": pa.array([task] * len(rows), pa.int32()),
                    "rank": pa.array(ranks, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
                yield pa.record_batch(columns)

    return docs.select("doc_id", "text").mapInArrow(
        local, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, task int, "
               "rank long" + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, limit: int = LIMIT, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``cut_documents``.

    Every sequence is filled without gaps from offset 0. Pieces of equal length are
    interchangeable. Pieces are first written to the shared work folder, so that a lost executor
    cannot number them anew. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    path = new_run_dir(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(limit + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    intervals = np.array(sorted(plan_sequences(counts, groups).intervals),
                         np.int64).reshape(-1, 5)
    # One row per task and length: pieces of that length in all tasks before.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                           .alias("base"))
    starts = intervals[:, 0] << 48 | intervals[:, 1]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "number"))
            at = np.searchsorted(starts, length << 48 | rank, "right") - 1
            _, first, each, sequence, offset = intervals[at].T
            place = rank - first
            yield (batch.drop_columns(["number"])
                   .append_column("sequence_id", pa.array(sequence + place // each))
                   .append_column("offset", pa.array(offset + place % each * length)))

    kept = [name for name in pieces.columns if name not in ("task", "rank")]
    numbered = pieces.join(bases, ["length", "task"]).select(
        *kept, (F.col("rank") + F.col("base")).alias("number"))
    schema = numbered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(local, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the ``ids`` of every packed sequence; needs the column ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
