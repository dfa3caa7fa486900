"""Similar documents against all pairs of shingle sets."""

from __future__ import annotations

import random

from tests.llm.conftest import prose
from visitwatch.llm import similar_texts
from visitwatch.llm.similar_texts import fewest_matches, one_of_each_class, similar_documents


def edited(text, changes, seed):
    words, chosen = text.split(), random.Random(seed)
    for _ in range(changes):
        words[chosen.randrange(len(words))] = f"new{seed}"
    return " ".join(words)


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def test_classes_and_links_match_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 8)
    base = [prose(i, 150) for i in range(6)]
    texts = [edited(b, i % 5, i) for b in base for i in range(20)]
    texts += [base[0], base[0].upper(), None, "", "short text", "short text", *map(prose, range(50, 60),
                                                                                  [80] * 10)]
    sets = list(map(shingle_set, texts))
    similar = [[i != j and (a == b or len(a & b) / max(len(a | b), 1) >= 0.8)
                for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if j == i or similar[i][j])
                 for i in range(len(texts))]
    rows = similar_documents(documents(texts)).orderBy("doc_id").collect()
    assert [r["n_links"] for r in rows] == [sum(row) for row in similar]
    assert [r["class_id"] for r in rows] == label
    kept = one_of_each_class(documents(texts))
    assert {r["doc_id"] for r in kept.collect()} == set(label)


def test_empty_table_and_thresholds(documents):
    assert similar_documents(documents(["a"]).where("false")).count() == 0
    least = fewest_matches(0.8)
    assert least == sorted(least) and 0 <= least[0] < 6 and least[-1] < 77
