"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import spare_name, stored

HASH_BITS = 64
BITS_PER_PASS = 8
SHARD_BYTES = 128 << 20


def _prefix(bits: int, hashed: Column | str = "hash") -> Column:
    """The first ``bits`` of a hash as a string of 0s and 1s."""
    return F.substring(F.lpad(F.bin(hashed), HASH_BITS, "0"), 1, bits)


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """(shard, depth, shard_bytes, shard_rows) for rows given by (hash, bytes).

    A shard holds the hashes that start with its bits. Starting from one shard,
    only those over ``max_bytes`` are split on the next bit. One pass over the
    sizes settles eight bits: it adds them up by prefix, and takes the shortest
    prefix that fits. Only prefixes still too large go into the next pass. A
    shard of a single hash can't be split and stays over the limit.
    """
    settled, left, depth = None, sizes, 0
    while True:
        upto = min(depth + BITS_PER_PASS, HASH_BITS)
        cells = left.groupBy(_prefix(upto).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"), F.min("hash").alias("low"),
            F.max("hash").alias("high"))
        nodes = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(upto))))
                 .groupBy("depth", F.expr("substring(cell, 1, depth)").alias("shard"))
                 .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"),
                      (F.min("low") == F.max("high")).alias("single")))
        nodes = stored(nodes.withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("single")), "shards")
        # A prefix is a shard if it fits and the one before it doesn't.
        parents = nodes.where("not fits").select(F.col("shard").alias("parent"))
        shards = (nodes.where("fits").join(parents, F.expr("parent = substring(shard, 1, depth - 1)"), "left")
                  .where((F.col("depth") == depth) | F.col("parent").isNotNull())
                  .select("shard", "depth", "shard_bytes", "shard_rows"))
        if depth:
            shards = shards.where(F.col("depth") > depth)
        settled = shards if settled is None else settled.union(shards)
        large = nodes.where((F.col("depth") == upto) & ~F.col("fits")).select(F.col("shard").alias("large"))
        if upto == HASH_BITS or large.isEmpty():
            return settled
        left = left.join(large, _prefix(upto) == F.col("large")).select("hash", "bytes")
        depth = upto


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...) plus shard, depth, shard_bytes and shard_rows.

    Rows are dealt by a hash of doc_id and text, so a hot source or a group of
    copies spreads over all shards. Sizes are bytes of text, null as none. Rows
    equal in both columns stay together. Each shard holds at most ``max_bytes``
    unless it is one text, or copies of one row, that alone exceed it. Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    new = ["shard", "depth", "shard_bytes", "shard_rows"]
    kept = [c for c in docs.columns if c not in new]
    hashed = F.xxhash64("doc_id", "text")
    directory = stored(shard_directory(
        docs.select(hashed.alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")),
        max_bytes), "shards")
    least = directory.agg(F.min("depth")).first()[0] or 0
    # All shards below one prefix of the least depth are few, and a row starts with one of them.
    bits = spare_name(docs, "bits")
    return (docs.select(*kept, _prefix(HASH_BITS, hashed).alias(bits))
            .join(directory, (F.substring(bits, 1, least) == F.expr(f"substring(shard, 1, {least})"))
                  & F.col(bits).startswith(F.col("shard")))
            .select(*kept, *new))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard of ``assign_shards`` as one folder ``shard=<bits>`` with one Parquet file."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
