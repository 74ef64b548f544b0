"""Corpus jobs over a folder of `<table>.parquet` tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixtape.llm.decontaminate import find_benchmark_passages
from mixtape.llm.language import fit_languages, identify_language
from mixtape.llm.minhash import minhash_groups
from mixtape.llm.packing import pack_documents
from mixtape.llm.repeated_passages import remove_repeated_passages
from mixtape.llm.resampling import resample_towards
from mixtape.llm.secrets import find_secrets, span_list
from mixtape.llm.simhash import simhash_groups
from mixtape.llm.similar_lines import remove_similar_lines
from mixtape.llm.syncmers import compare_with_edits
from mixtape.llm.token_store import read_token_shards, write_token_shards
from mixtape.llm.toxicity import fit_toxicity, score_toxicity
from mixtape.session import scratch_path


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone, so that every job holds out the same ones."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def _joined_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier one holds."""
    return remove_repeated_passages(_read(spark, tables_dir, "documents")).drop("kept")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known kind, and where they and random-looking strings lie."""
    found = find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), base, span_list(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation items that each document quotes, and how many of its words that touches."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _read(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(F.col("item_ids")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token shards, and read back where each one lies and what it holds."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(_read(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_shards(spark, path, with_ids=False)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints tell a half-rewritten document from an unrelated one."""
    return compare_with_edits(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens, alike ones side by side."""
    return pack_documents(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def documents_without_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that equal or resemble an earlier one."""
    return remove_similar_lines(_read(spark, tables_dir, "documents"))


def labels_to_learn_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the two thirds of the documents that toxicity is learnt from."""
    return _read(spark, tables_dir, "labels").where(_fold(3) != 1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels of two thirds of them."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, labels_to_learn_from(spark, tables_dir))
    return score_toxicity(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "passages")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_groups(_read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from four fifths of them."""
    docs = _read(spark, tables_dir, "documents")
    model = fit_languages(docs.where(_fold(5) != 0))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of 5 % of the documents that favours those worded like the evaluation items."""
    return resample_towards(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def documents_with_similar_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and which one of each to keep."""
    return minhash_groups(_read(spark, tables_dir, "documents"))
