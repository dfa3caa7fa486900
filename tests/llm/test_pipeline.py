"""Every stage of the corpus pipeline on texts made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_clean_texts_and_their_columns(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    item = prose(77, 30)
    texts = [prose(i, 120) for i in range(40)]
    texts += [texts[0], f"{prose(90, 60)} {item} {prose(91, 60)}", "Yes", None, "", "12 34 56"]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], columns)
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(46)],
                                   "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, item), (2, "w1a")], "item_id long, text string")
    for name, frame in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        kept[name] = {r["doc_id"] for r in out.select("doc_id").collect()}
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
    clean = set(range(1, 40))
    assert clean <= kept["quality rules"] and not {42, 43, 44, 45} & kept["quality rules"]
    assert clean <= kept["language identification"]
    assert not {43, 44, 45} & kept["language identification"]
    assert clean <= kept["near copies"] and len({0, 40} & kept["near copies"]) == 1
    assert set(range(46)) - kept["benchmark decontamination"] == {41}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert clean <= {r["doc_id"] for r in result}
    assert all(r["n_bytes"] == len(texts[r["doc_id"]].encode()) for r in result)
