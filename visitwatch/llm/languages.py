"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three letters, word boundaries included. A
text belongs to the language whose profile its own ranking disagrees with least, measured by
how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitwatch.llm.words import buffers, row_sums, slices

PROFILE_SIZE = 300
UNKNOWN = "und"
# A text has up to a few hundred n-grams, so slices of short texts are bounded by their number.
_SLICE_BYTES, _ROWS = 1 << 20, 1 << 12
_GRAM_BITS, _BOUNDARY = 48, 1


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point, the 16-bit code of its lower-case letter, or the boundary code."""
    out = np.full(0x110000, _BOUNDARY, np.uint16)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = max(ord(c.lower()[0]) & 0xFFFF, 2)
    return out


def _letter_codes(column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all rows, each row preceded by a boundary and runs of other characters reduced
    to one; the row of each code; and which rows have a letter."""
    data, offsets = buffers(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    codes = np.insert(_letters()[points], starts[:-1], _BOUNDARY)
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts) + 1)
    other = codes == _BOUNDARY
    has_letter = np.bincount(rows, ~other, len(starts) - 1) > 0
    first = np.concatenate(([True], rows[1:] != rows[:-1])) if len(rows) else other
    keep = ~other | first | ~np.concatenate(([False], other[:-1]))
    return codes[keep].astype(np.int64), rows[keep], has_letter


def _gram_counts(codes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each owner (number above, n-gram below) and their counts."""
    codes = np.append(codes, [_BOUNDARY, _BOUNDARY])
    one, two, three = codes[:-2], codes[1:-1], codes[2:]
    owner = owners.astype(np.int64) << _GRAM_BITS
    pair = one << 16 | two
    inner = two != _BOUNDARY
    keys = np.concatenate(((owner | one)[one != _BOUNDARY],
                           (owner | pair)[inner | (one != _BOUNDARY)],
                           (owner | pair << 16 | three)[inner]))
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
    return keys[first], np.diff(np.append(first, len(keys)))


def _rankings(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The ``size`` most frequent n-grams of each owner: owner, n-gram and rank from 0. Equal
    counts are ordered by n-gram."""
    owner = keys >> _GRAM_BITS
    order = np.lexsort((-counts, owner))
    owner = owner[order]
    rank = np.arange(len(order)) - np.searchsorted(owner, owner)
    top = rank < size
    return owner[top], keys[order[top]] & ((1 << _GRAM_BITS) - 1), rank[top]


def _row_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, _ROWS):
        yield from slices(batch.slice(start, _ROWS), size=_SLICE_BYTES)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Ranked n-grams of each language, counted over all rows of ``docs`` (``text``, ``lang``)
    that have a language. The driver receives ``size`` numbers per language."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, list] = {}
            for part in _row_slices(batch):
                lang = part.column("lang").dictionary_encode()
                codes, rows, _ = _letter_codes(part.column("text"))
                keys, counts = _gram_counts(codes, lang.indices.to_numpy()[rows])
                edges = np.searchsorted(keys >> _GRAM_BITS, np.arange(len(lang.dictionary) + 1))
                for i, name in enumerate(lang.dictionary.to_pylist()):
                    own = slice(edges[i], edges[i + 1])
                    sums.setdefault(name, []).append((keys[own] & ((1 << _GRAM_BITS) - 1),
                                                      counts[own]))
            for name, parts in sums.items():
                grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams))
                yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()),
                                       "gram": pa.array(grams), "n": pa.array(n.astype(np.int64))})

    counts = (docs.where("lang is not null").select("text", "lang")
              .mapInArrow(local, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size)
            .collect())
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]],
                       size: int = PROFILE_SIZE, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` of every row of ``docs``, after the columns in ``keep``; only
    ``text`` is used to predict. Columns of ``docs`` named like the results are left out.

    ``score`` is 1 for a ranking equal to the profile and 0 for one that shares nothing with it.
    A NULL text, one without letters, or an empty set of profiles gives ``und`` and 0. Equal
    distances go to the first language in alphabetical order. Repeated rows are predicted one
    by one.
    """
    names = sorted(profiles)
    keep = [name for name in keep if name not in ("lang_pred", "score")]
    known = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    place = np.full((max(len(names), 1), len(known) + 1), -1)
    for i, name in enumerate(names):
        place[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _row_slices(batch):
                codes, rows, has_letter = _letter_codes(part.column("text"))
                owner, gram, rank = _rankings(*_gram_counts(codes, rows), size)
                at = np.searchsorted(known, gram)
                found = np.append(known, -1)[at] == gram
                at = np.where(found, at, len(known))
                edges = np.searchsorted(owner, np.arange(part.num_rows + 1))
                distance = np.empty((part.num_rows, len(place)), np.int64)
                for i, wanted in enumerate(place):
                    away = np.where(wanted[at] < 0, size, np.abs(wanted[at] - rank))
                    distance[:, i] = row_sums(away, edges)
                best = distance.argmin(1)
                score = 1 - distance.min(1) / np.maximum(size * np.diff(edges), 1)
                known_row = has_letter & bool(names)
                yield pa.record_batch({
                    **{name: part.column(name) for name in keep},
                    "lang_pred": pa.array([names[b] if ok else UNKNOWN for b, ok in
                                           zip(best, known_row, strict=True)], pa.string()),
                    "score": pa.array(np.where(known_row, score, 0.0))})

    schema = T.StructType([docs.schema[name] for name in keep]
                          + [T.StructField("lang_pred", T.StringType()),
                             T.StructField("score", T.DoubleType())])
    return docs.select("text", *(name for name in keep if name != "text")).mapInArrow(local, schema)
