"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxvault import session


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs: those of the library, and small batches for long texts.

    A batch passes to Python whole, so its size bounds a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return session.prepare(spark)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    The written table cuts the lineage, so a lost executor costs no more than
    rereading a file, and gives Spark the true size for its join choices.
    """
    path = session.new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text and text_key, which together identify a document.

    ids may be null or repeated; rows equal in id and text are interchangeable,
    so results computed once per (doc_id, text_key) hold for each of them.
    """
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))


def spare_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """All columns of ``docs`` and the text key, under a name that none of them has."""
    name = spare_name(docs, "text_key")
    return docs.withColumn(name, F.xxhash64("text")), name


def without_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Rows of ``docs``, all columns, whose (doc_id, text_key) isn't in ``unwanted``."""
    rows, name = with_text_key(docs)
    out = unwanted.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return (rows.join(out, (rows[name] == out["_key"]) & rows["doc_id"].eqNullSafe(out["_id"]), "left_anti")
            .select(*docs.columns))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (doc_id, text_key) that also matches null ids."""
    return (left["text_key"] == right["text_key"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def per_row(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times, the number of input rows it stands for."""
    once = df.where(F.col(copies) == 1)
    more = (df.where(F.col(copies) > 1)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .drop("_copy"))
    return once.unionByName(more).drop(copies)


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key as text, modulo ``folds`` (null key: as '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most about ``per_label`` rows of each label, chosen by a hash of the row.

    The share to take comes from one count per label, so the choice needs no
    sort and no shuffle of the rows themselves. A final limit of 1.25 times the
    expected total bounds the result whatever the hash does.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), *rows.columns), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < share).limit(int(1.25 * per_label * len(counts)) + 16)


def covered(spans: str) -> Column:
    """Number of places in a sorted array of (start, end) ranges, each counted once; end isn't included."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto")),
        lambda a: a["n"].cast("long"))
