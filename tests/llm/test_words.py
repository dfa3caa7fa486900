"""Vectorised words against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from visitwatch.llm.words import shingles, slices, word_hashes


def words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)})
            for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbÉ \n\t\x85.", max_size=30), max_size=8))
def test_equal_hashes_mean_equal_words(texts):
    hashes, bounds = word_hashes(pa.array(texts, pa.string()))
    expected = [words(t) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in expected]
    flat = [w for row in expected for w in row]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))


def test_words_longer_than_a_chunk_and_slices():
    long = "x" * 600_000
    table = pa.table({"text": [f"a {long} B", f"{long} b", None, ""]})
    hashes, _ = word_hashes(table["text"])
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4]
    assert [s.num_rows for s in slices(table, size=1000)] == [1, 1, 2]


def test_shingles_of_short_rows():
    hashes, bounds = word_hashes(pa.array(["a b c", "a b c", "a b c d e f", "", "a b"]))
    values, edges = shingles(hashes, bounds, 5)
    assert np.diff(edges).tolist() == [1, 1, 2, 0, 1]
    assert values[0] == values[1] != values[4]
