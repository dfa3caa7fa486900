"""Preparation of a training corpus from the table of documents.

Each stage reads what the one before it kept and returns the columns of documents; the last one
returns token ids. Stages are written as Parquet to the shared work folder, so a run does not
repeat finished stages when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwatch.llm.byte_pair_texts import decode_ids, encode_texts
from visitwatch.llm.decontamination import without_contaminated
from visitwatch.llm.languages import UNKNOWN, identify_languages, learn_profiles
from visitwatch.llm.quality_rules import judge, learn_rules, rule_features, text_statistics
from visitwatch.llm.similar_texts import one_of_each_class
from visitwatch.llm.tables import read
from visitwatch.llm.vocabularies import vocabulary_file
from visitwatch.session import new_run_dir

# A text whose n-gram ranking is further than this from every language is not prose.
LEAST_LANGUAGE_SCORE = 0.2


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the rules learned from the labelled documents accept."""
    # Both learning and judging need the statistics, which cost more than a copy of the texts.
    path = new_run_dir(spark, "quality")
    rule_features(text_statistics(docs)).write.parquet(path)
    features = spark.read.parquet(path)
    labels = read(spark, sf_dir, "labels").select("doc_id", "quality")
    rules = learn_rules(features.drop("text").join(labels, "doc_id"))
    return judge(features, rules).where("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language of the corpus; ``lang`` becomes the identified language."""
    found = identify_languages(docs, learn_profiles(docs), keep=docs.columns)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.col("lang_pred")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return one_of_each_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark passage."""
    return without_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text, with the number of bytes to which they decode."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
