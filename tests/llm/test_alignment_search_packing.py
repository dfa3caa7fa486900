"""Token alignment, ranked search and packing against plain versions of the same rules."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.llm.conftest import prose
from visitwatch.llm import alignment
from visitwatch.llm.alignment import align_tokens
from visitwatch.llm.lexical_search import RANKED_DOCUMENTS_SQL, rank_documents
from visitwatch.llm.packing import cut_documents, pack_pieces, plan_sequences, sequences
from visitwatch.llm.vocabularies import byte_pairs, sentence_pieces, vocabulary_file

TEXTS = [None, "", " ", "a  b\n c ", "naïve café, 北京 👍🏽", "<|endoftext|> </s>", "x" * 3000,
         "a ▁ b", "same words here", "same words here", prose(1, 3000), prose(2, 40)]


def plain_alignment(texts, a, b):
    """Tokens, groups and links of every text, one token at a time."""
    out, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = a.encode(" " + (text or "")).tolist(), b.library.encode(text or "")
        spelled = [b"".join(v.tokens[i] for i in side) for v, side in zip((a, b), ids, strict=True)]
        groups, links, at = [], [], [0, 0]
        if text and spelled == [whole, whole]:
            ends = [np.cumsum([len(v.tokens[i]) for i in side]).tolist()
                    for v, side in zip((a, b), ids, strict=True)]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [e.index(end) + 1 for e in ends]
                parts = [side[i:j] for side, i, j in zip(ids, at, stop, strict=True)]
                groups.append("|".join(",".join(map(str, p)) for p in parts))
                links.append((parts[0][-1], parts[1][-1]))
                at = stop
        counts.update(links)
        out.append((*at, links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, token), n in counts.items():
        best[token] = max(best[token], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), digest) for n_a, n_b, links, digest in out]


def test_alignment_matches_a_plain_version(documents):
    ranks, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    got = {r[0]: tuple(r)[1:] for r in align_tokens(documents(TEXTS).repartition(3), ranks, model)
           .collect()}
    expected = plain_alignment(TEXTS, byte_pairs(ranks), sentence_pieces(model))
    assert [got[i] for i in range(len(TEXTS))] == expected
    assert expected[7][0] == 0 and expected[10][0] > 3000
    assert align_tokens(documents([]), ranks, model).count() == 0


def test_a_task_with_many_slices_reads_few_of_them_at_a_time(documents, monkeypatch, tmp_path):
    ranks, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    monkeypatch.setattr(alignment, "_SLICE_BYTES", 1)
    monkeypatch.setattr(alignment, "new_run_dir", lambda *_: f"{tmp_path}/aligned")
    texts = TEXTS * 3
    aligned = align_tokens(documents(texts).coalesce(1), ranks, model)
    got = {r[0]: tuple(r)[1:] for r in aligned.collect()}
    expected = plain_alignment(texts, byte_pairs(ranks), sentence_pieces(model))
    assert [got[i] for i in range(len(texts))] == expected
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "aligned").glob("*.parquet")]
    sizes = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) > 25 and max(sizes) <= 8
    # Whole partitions would go to Python in one batch.
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan.split()


def test_search_matches_sql(spark, documents):
    texts = [*TEXTS, *(prose(i, 30 + i % 7, 60) for i in range(400)), *[prose(5, 35, 60)] * 30,
             "ÉCOLE école W1A", None]
    items = [(1, prose(900, 12, 60)), (2, prose(901, 3, 60)), (2, "w1a W1A"), (3, None), (4, ""),
             (5, "nowhere-found"), (6, "École; same"), (None, "same")]
    docs = documents(texts)
    frame = spark.createDataFrame(items, "item_id long, text string").withColumn(
        "rank", docs.select("node").limit(1).scalar())
    db = duckdb.connect()
    db.register("documents", docs.select("doc_id", "text").toArrow())
    db.register("benchmark", frame.select("item_id", "text").toArrow())
    expected = db.execute(RANKED_DOCUMENTS_SQL).fetchall()

    def key(row):
        return row[0] is not None, row

    for parts in (1, 7):
        got = [tuple(r) for r in rank_documents(docs.repartition(parts), frame).collect()]
        assert sorted(got, key=key) == sorted(expected, key=key)
    assert rank_documents(docs.where("false"), frame).count() == 0
    assert rank_documents(docs, frame.where("false")).count() == 0


def test_packed_sequences_hold_every_token_once(documents):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    texts = [*TEXTS, *(prose(i, 1 + i * 7 % 60) for i in range(60))]
    docs = documents(texts).repartition(3)
    packed = pack_pieces(cut_documents(docs, vocabulary_file("word_bpe_49k.json"), limit=256),
                         limit=256)
    rows = sorted(packed.drop("ids").collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    own = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
           for i, t in enumerate(texts)}
    assert len(rows) == sum(-(-len(ids) // 256) for ids in own.values())
    ends: dict[int, int] = {}
    for r in rows:
        ids = own[r["doc_id"]][256 * r["piece"]:][:256]
        assert (r["start"], r["length"]) == (256 * r["piece"], len(ids))
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert {r["sequence_id"]: len(r["ids"]) for r in sequences(packed).collect()} == ends
    assert pack_pieces(cut_documents(docs.where("false"), vocabulary_file("word_bpe_49k.json"))
                       ).count() == 0


def test_plans_place_every_piece_and_waste_little():
    chosen = np.random.default_rng(2)
    for low, high, most in ((1, 2049, 1.01), (500, 1000, 1.06), (300, 1100, 1.03), (1, 60, 1.01)):
        counts = np.bincount(chosen.integers(low, high, 30_000), minlength=2049)
        plan = plan_sequences(counts)
        assert plan.placed == counts.tolist()
        assert plan.sequences <= most * (counts @ np.arange(2049)) / 2048 + 1
