"""Jobs over a folder of text tables: each applies one operator to its whole table and returns
the result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitwatch.llm.alignment import align_tokens
from visitwatch.llm.byte_pair_texts import decode_ids, encode_texts, ids_digest
from visitwatch.llm.decontamination import contaminated_documents
from visitwatch.llm.languages import identify_languages, learn_profiles
from visitwatch.llm.lexical_search import rank_documents
from visitwatch.llm.packing import cut_documents, pack_pieces
from visitwatch.llm.page_text import extract_text
from visitwatch.llm.pitman_yor import language_model_scores
from visitwatch.llm.quality_rules import (
    FEATURES,
    STATISTICS,
    judge,
    learn_rules,
    rule_features,
    text_statistics,
)
from visitwatch.llm.similar_texts import similar_documents
from visitwatch.llm.tables import fold, read
from visitwatch.llm.token_files import token_checksums, token_starts, write_token_files
from visitwatch.llm.vocabularies import vocabulary_file
from visitwatch.session import new_run_dir, shared_work_dir


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six of seven folds."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold(7) == 2)
    return language_model_scores(docs)


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return similar_documents(read(spark, folder, "documents")).drop("text_key")


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with profiles learned from three of four folds."""
    docs = read(spark, folder, "documents")
    profiles = learn_profiles(docs.where(fold(4) != 2))
    return (identify_languages(docs, profiles)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the rules learned from ``labels`` keep it."""
    shared_work_dir(spark)
    docs = read(spark, folder, "documents").select("doc_id", "text")
    features = (rule_features(text_statistics(docs)).select("doc_id", *STATISTICS, *FEATURES)
                .checkpoint())
    rules = learn_rules(features.join(read(spark, folder, "labels"), "doc_id"))
    return judge(features, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe every document from the files."""
    path = new_run_dir(spark, "tokens")
    write_token_files(read(spark, folder, "documents"), path,
                      vocabulary_file("word_bpe_49k.json"))
    return (token_starts(spark, path).select("file", "row", "start")
            .join(token_checksums(spark, path), ["file", "row"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids, and return digests of both."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read(spark, folder, "documents"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read(spark, folder, "pages"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between two tokenizations of every document."""
    return align_tokens(read(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"),
                        vocabulary_file("piece_bpe_32k.model"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = cut_documents(read(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"),
                           with_ids=False)
    return pack_pieces(pieces)
