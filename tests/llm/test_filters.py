"""Quality rules, languages and decontamination."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from visitwatch.llm.decontamination import contaminated_documents, without_contaminated
from visitwatch.llm.languages import identify_languages, learn_profiles
from visitwatch.llm.quality_rules import judge, learn_rules, rule_features, text_statistics


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
               for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_python(documents):
    texts = [None, "", " \n\t ", "a", "a b c d e a b c d e", "x " * 12, "é%&\n é%&\n\né%&",
             "one two three four five six one two three four five", prose(1, 4000, 7), "\x85 a"]
    rows = text_statistics(documents(texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            for r in rows] == [statistics(t) for t in texts]


def test_rules_find_bad_texts(documents):
    """Made-up junk: a symbol after every word."""
    texts = [prose(i, 60) if i % 4 else prose(i, 60).replace(" ", "%% ") for i in range(240)]
    features = rule_features(text_statistics(documents(texts))).withColumn(
        "quality", (F.col("doc_id") % 4 != 0).cast("int"))
    rules = learn_rules(features.where("doc_id < 160"))
    judged = judge(features.where("doc_id >= 160"), rules)
    assert rules and judged.where("kept != (quality = 1)").count() == 0
    assert learn_rules(features.where("quality = 1")) == []


def test_languages_are_told_apart(documents):
    """Two made-up languages with different letters."""
    second = str.maketrans("wa0123456789", "zoklmnpqrstu")
    texts = [prose(i, 40) if i % 2 else prose(i, 40).translate(second) for i in range(60)]
    docs = documents([*texts, None, "123 !", ""], [*("ab"[i % 2] for i in range(60)), "a", None, "b"])
    profiles = learn_profiles(docs.where("doc_id < 40"))
    rows = identify_languages(docs, profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == [*("ab"[i % 2] for i in range(60)), *["und"] * 3]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0
    assert identify_languages(docs, profiles, keep=docs.columns).columns == [
        "doc_id", "text", "lang", "source", "node", "lang_pred", "score"]


def test_passages_with_substituted_words_are_found(spark, documents):
    item = prose(100, 30)
    changed = item.split()
    changed[4] = changed[17] = changed[25] = "other"
    texts = [prose(1, 200), f"{prose(2, 101)} {item.upper()}, {prose(3, 50)}",
             f"{prose(4, 50)} {' '.join(changed)} {prose(5, 40)}", None, "", item,
             f"{prose(6, 90)} {' '.join(item.split()[:5])} {prose(7, 90)}"]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)],
                                      "item_id long, text string")
    docs = documents(texts)
    found = contaminated_documents(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (5, 1)]
    left = without_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in left.collect()} == {0, 3, 4, 6} and left.columns == docs.columns
    assert contaminated_documents(docs, benchmark.where("false")).count() == 0


def test_short_items_are_found_at_every_position(spark, documents):
    """Items of 1 to 8 words after an even and an odd number of words; from five words on, also
    with any one word substituted."""
    items = [prose(200 + n, n) for n in range(1, 9)]
    texts, expected = [], set()
    for n, item in enumerate(items, 1):
        words = item.split()
        changed = [[*words[:k], "other", *words[k + 1:]] for k in range(n)]
        for copy in [words, *(changed if n > 4 else [])]:
            for before in (10, 11):
                expected.add((len(texts), n))
                texts.append(" ".join(["filler"] * before + copy + ["filler"] * 9))
    texts.append(" ".join(["other", *items[3].split()[1:]]))
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    found = contaminated_documents(documents(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
