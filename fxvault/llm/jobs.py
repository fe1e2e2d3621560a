"""The corpus jobs: each takes a session and the folder of the input tables and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxvault.llm import (bpe, collocations, decontamination, language, lines, near_duplicates, quality, quality_rules,
                         scoring, sharding, token_files)
from fxvault.llm.frames import fold, prepare
from fxvault.session import new_run_dir
from fxvault.sources.tables import read_table

KEPT_FROM_SCORE = 0.3
# The id after each document in token-id files.
END_OF_DOCUMENT = 1


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """JSON text of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "documents")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, named by its least doc_id."""
    found = near_duplicates.near_duplicate_components(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    network = language.fit(docs.where(~held_out))
    return language.languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = fold("doc_id", 7) == 2
    scored = scoring.score_documents(_documents(spark, folder), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def corpus_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return lines.without_repeated_lines(_documents(spark, folder)).select(
        "doc_id", "text", "n_lines", "n_removed")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    held_out = fold("doc_id", 5) == 0
    docs = _documents(spark, folder).select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= KEPT_FROM_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; a shard holds up to 128 MB of text."""
    return sharding.assign_shards(_documents(spark, folder).select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    found = decontamination.benchmark_hits(_documents(spark, folder),
                                           read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document; some failures are final, the rest is put to the vote."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.judged(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoding."""
    return bpe.encoding_digests(bpe.encode_documents(_documents(spark, folder), tokenizer_definition()))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token-id files and give what they hold of every document."""
    files = token_files.write_token_files(_documents(spark, folder), tokenizer_definition(name="word_bpe_49k.json"),
                                          END_OF_DOCUMENT, new_run_dir(spark, "tokens"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together, best first."""
    return collocations.collocations(_documents(spark, folder))
