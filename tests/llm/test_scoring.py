"""Language-model scores: counts by brute force, held-out gain, proper probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from visitwatch.llm import pitman_yor as py
from visitwatch.session import shared_work_dir


def texts(n):
    """Made-up sentences in which each word limits the next one."""
    chosen = random.Random(3)
    out = []
    for _ in range(n):
        word, row = 0, []
        for _ in range(60):
            word = (word * 3 + chosen.choice([1, 1, 1, 2, 5])) % 97
            row.append(f"w{word}")
        out.append(" ".join(row))
    return out


def test_scores_match_counts_and_beat_the_unigram(documents):
    rows = [*texts(300), None, "", "never-seen words", *texts(2)]
    docs = documents(rows).withColumn("held_out", F.col("doc_id") % 5 == 0)
    got = {r["doc_id"]: r for r in py.language_model_scores(docs).collect()}
    assert len(got) == len(rows)
    tokens = [[*(t or "").split(), None] for t in rows]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert got[i]["n_tokens"] == len(t) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in t)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
    held_out = [got[i] for i in range(0, 300, 5)]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)


def test_sampled_probabilities_sum_to_one():
    chosen = np.random.default_rng(1)
    pairs = np.unique(chosen.integers(0, 50, 400) * 4 + chosen.integers(0, 4, 400))
    word, context = pairs // 4, pairs % 4
    count = chosen.integers(1, 40, len(pairs))

    def totals(tables):
        parent = np.bincount(word, tables)
        return py.Totals(count.sum(), 30, 20, parent.sum(), (parent > 0).sum(), 3, 4)

    start = np.ones(len(pairs))
    opened = np.bincount(context, start)[context[count > 1]]
    tables = py.sample_tables(word, count, opened, totals(start), 5)
    assert (tables >= 1).all() and (tables <= count).all()
    state = totals(tables)
    share = state.share(np.append(np.bincount(word, tables, 50), 0)[[*np.unique(word), 50]])
    for c in range(4):
        kept = np.zeros(51)
        kept[word[context == c]] = (count - state.discount * tables)[context == c]
        log = py._score(kept[[*np.unique(word), 50]], count[context == c].sum(),
                        tables[context == c].sum(), share, state)
        assert math.isclose((10 ** log).sum(), 1, rel_tol=1e-6)


def test_frequent_pairs_have_the_exact_mean_number_of_tables():
    for discount in (0.3, 0.75):
        seating = py.Seating(discount, 3000, 500.0)
        row = np.array([0.0])
        for n in range(1, 3001):
            if n in (2, 3, 24, 64, 67, 230, 3000):
                for odds in (0.01, 0.7, 4.0, 60.0, 400.0):
                    tables = np.arange(1, n + 1)
                    weight = row + tables * math.log(odds)
                    weight = np.exp(weight - weight.max())
                    weight /= weight.sum()
                    mean = weight @ tables
                    deviation = math.sqrt(weight @ (tables - mean) ** 2)
                    drawn = seating.draw(np.full(20_000, n), np.full(20_000, odds),
                                         np.random.default_rng(n))
                    case = (discount, n, odds, mean, drawn.mean(), deviation, drawn.std())
                    assert abs(drawn.mean() - mean) < 0.01 * mean + 0.03 * deviation, case
                    assert abs(drawn.std() - deviation) < 0.1 * deviation + 0.02, case
            tables = np.arange(1, n + 1)
            row = np.logaddexp(np.append(row + np.log(n - discount * tables), -np.inf),
                               np.append(-np.inf, row))


def test_rare_words_have_contexts_too(documents):
    """Made-up pairs: each of 1000 first words is always followed by its own second word."""
    rows = [" ".join(f"a{i} b{i}" for i in random.Random(n).sample(range(1000), 200))
            for n in range(40)]
    docs = documents(rows).withColumn("held_out", F.col("doc_id") % 4 == 0)
    for row in py.language_model_scores(docs).where("held_out").collect():
        assert row["score"] > 0.75 * row["base_score"]


def test_nothing_to_learn_from(documents):
    docs = documents(["a b", None]).withColumn("held_out", F.lit(True))
    assert [r["n_known"] for r in py.language_model_scores(docs).collect()] == [0, 0]
    assert py.language_model_scores(docs.where("false")).count() == 0


def test_the_model_is_stored_once_and_packed(spark, documents):
    rows = [prose(n, 3000) for n in range(40)]
    pairs = len({pair for t in rows for pair in zip(t.split(), t.split()[1:], strict=False)})
    folder = Path(shared_work_dir(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    before = stored()
    docs = documents(rows).withColumn("held_out", F.lit(False))
    assert py.language_model_scores(docs).count() == len(rows)
    assert stored() - before < 20 * pairs


def test_order_of_keys_that_differ_in_their_last_bits_only():
    keys = np.random.default_rng(2).integers(0, 50, 1000).astype(np.uint64) + np.uint64(1 << 63)
    assert (py._order(keys) == np.argsort(keys, kind="stable")).all()
    assert len(py._order(keys[:0])) == 0
