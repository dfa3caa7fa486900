"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from visitwatch.llm.byte_pair_texts import decode_ids, encode_texts
from visitwatch.llm.token_files import token_checksums, token_starts, write_token_files
from visitwatch.llm.vocabularies import SPLIT_PATTERN, vocabulary_file
from visitwatch.session import new_run_dir

TEXTS = [None, "", " ", "a  b\n c ", "I'll go, don't. it's", "x" * 3000, "emoji 👍🏽 é",
         "tab\tand  \n\n  lines \r\n", "<|endoftext|>  y", "Don't. STOP., now. ok.\nEnd.",
         prose(1, 900), (prose(2, 60) + " \n  ") * 12, "1234567 " * 90, "ab " * 20 + "z" * 500 + " cd" * 200]


def test_byte_pairs_match_the_library_in_any_chunks(documents):
    import tiktoken
    data = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    for chunk, overlap in ((200, 40), (32_768, 1024)):
        rows = decode_ids(encode_texts(documents(TEXTS), data, chunk, overlap), data).collect()
        assert len(rows) == len(TEXTS)
        for row in rows:
            text = TEXTS[row["doc_id"]] or ""
            assert row["ids"] == library.encode_ordinary(text)
            assert bytes(row["decoded"]).decode() == text


def test_token_files_match_the_library(spark, documents):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    path = new_run_dir(spark, "tokens")
    write_token_files(documents(TEXTS), path, vocabulary_file("word_bpe_49k.json"))
    starts = {r["doc_id"]: r["start"] for r in token_starts(spark, path).collect()}
    sums = {r["doc_id"]: r for r in token_checksums(spark, path).collect()}
    before = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert starts[i] == before and sums[i]["n_tokens"] == len(ids)
        assert sums[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


def test_rows_with_equal_or_missing_ids_are_told_apart(spark):
    path = new_run_dir(spark, "tokens")
    rows = [(None, "b"), (3, "b c"), (3, "a"), (None, "b"), (1, prose(3, 5000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x"))
    write_token_files(docs, path, vocabulary_file("word_bpe_49k.json"))
    place = ["file", "row"]
    both = token_starts(spark, path).drop("doc_id", "n_tokens").join(token_checksums(spark, path), place)
    got = sorted(both.collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, 1, 3, 3]
    ends = np.cumsum([r["n_tokens"] for r in got]).tolist()
    assert [r["start"] for r in got] == [0, *ends[:-1]]
    empty = new_run_dir(spark, "tokens")
    write_token_files(docs.where("false"), empty, vocabulary_file("word_bpe_49k.json"))
    assert token_starts(spark, empty).count() == 0


def test_vocabulary_folder_is_required(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(KeyError):
        vocabulary_file("word_bpe_49k.json")
