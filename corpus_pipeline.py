"""Documents to training tokens: filter, remove repeats and benchmark passages, encode.

Each stage reads what the stage before it wrote and returns a DataFrame. All
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxvault.llm import bpe, decontamination, lines, near_duplicates, quality
from fxvault.llm.frames import prepare, spare_name
from fxvault.llm.jobs import KEPT_FROM_SCORE, tokenizer_definition
from fxvault.llm.quality_rules import SPACE_CHARACTERS
from fxvault.session import new_run_dir
from fxvault.sources.tables import read_table


def _nested(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one named row, so that no operator takes them for its own."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _as_before(nested: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_nested``: the columns of ``docs``, with the text that ``nested`` has now."""
    return nested.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't reject."""
    model = quality.fit(docs, read_table(prepare(spark), folder, "labels"))
    good = quality.quality_scores(_nested(docs), model).where(F.col("score") >= KEPT_FROM_SCORE)
    return _as_before(good, docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that lose all their text go."""
    prepare(spark)
    cleaned = lines.without_repeated_lines(_nested(docs))
    left = cleaned.where((F.col("n_removed") == 0) | (F.length(F.btrim("text", F.lit(SPACE_CHARACTERS))) > 0))
    result = _as_before(left, docs)
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else result


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group: the least doc_id, then the least text key; null ids come last."""
    prepare(spark)
    name, copies = spare_name(docs, "key"), spare_name(docs, "copies")
    rows = docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                          F.xxhash64("text").alias("text_key")))
    groups = near_duplicates.near_duplicate_components(rows.select(F.col(name).alias("doc_id"), "text"))
    first = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(name))
             .agg(F.count("*").alias(copies)))
    kept = rows.join(first, name)
    # Only rows equal in id and text need another shuffle.
    return (kept.where(F.col(copies) == 1).unionByName(kept.where(F.col(copies) > 1).dropDuplicates([name]))
            .select(*docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't made up of benchmark passages to a twentieth or more."""
    return decontamination.without_contaminated(docs, read_table(prepare(spark), folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoding."""
    prepare(spark)
    encoded = bpe.encode_documents(docs, tokenizer_definition())
    return bpe.encoding_digests(encoded)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", remove_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
