"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import stored
from fxvault.llm.graph import connected_components

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 15
# Groups up to this size are compared in one task; larger ones are split on further bits.
COMPARED_AT_ONCE = 4096


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 values have it set.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    ones, total = np.zeros(BITS, np.int64), 0
    while block := list(islice(shingles, SHINGLES_AT_ONCE)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, block, repeat(HASH_SEED)), "<u8", len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as signed long) of every document; null text counts as empty."""
    def run(batches):
        for batch in batches:
            values = np.fromiter((simhash(t, shingle_words) for t in batch.column(1).to_pylist()),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, fingerprint long"))


def covering_masks(radius: int, free: int = (1 << BITS) - 1) -> list[int]:
    """Bit masks such that two values differing in at most ``radius`` of the
    ``free`` bits, and in no other, agree on all bits of at least one mask.

    Every free bit gets a non-zero vector of radius + 1 bits. The mask of a
    non-zero vector v holds the free bits whose vector has odd parity with v.
    At most ``radius`` vectors cannot span the whole space, so some v is
    orthogonal to the vectors of all differing bits: its mask misses them.
    Bits outside ``free`` are in every mask.
    """
    vectors = (1 << (radius + 1)) - 1
    fixed = ((1 << BITS) - 1) & ~free
    places = [i for i in range(BITS) if free >> i & 1]
    return sorted({fixed | sum(1 << place for n, place in enumerate(places)
                               if ((n % vectors + 1) & v).bit_count() % 2)
                   for v in range(1, vectors + 1)})


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the signed values reachable by steps of at most ``radius`` bits."""
    # Of a signed number, NumPy counts the bits of the absolute value.
    links, left = [], values.view(np.uint64)
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            node, front = front[0], front[1:]
            near = np.bitwise_count(left ^ node) <= radius
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(node.view(np.int64)), int(x)) for x in found.view(np.int64)]
                front = np.concatenate([front, found])
    return links


def fingerprint_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` bits.

    Each value enters one hash table per covering mask, keyed by its masked
    bits. Buckets of moderate size are compared whole; of the pairs found, only
    links that connect new values are kept. The members of larger buckets agree
    on the masked bits, so they are dealt out again by covering masks of the
    bits that remain free; after four such steps no bucket can be large.
    """
    spark, found = values.sparkSession, None

    def compare(batches):
        for batch in batches:
            pairs = [p for group in batch.column(0).to_pylist()
                     for p in spanning_links(np.array(group, np.int64), radius)]
            yield pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)],
                                  names=["a", "b"])

    top = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    members = values.select("fingerprint", F.explode(top).alias("mask"))
    while True:
        members = members.withColumn("bits", F.expr("fingerprint & mask"))
        shared = stored(members.groupBy("mask", "bits").count().where("count > 1"), "buckets")
        pairs = (members.join(shared.where(F.col("count") <= COMPARED_AT_ONCE), ["mask", "bits"])
                 .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("group"))
                 .select("group").mapInArrow(compare, "a long, b long"))
        found = pairs if found is None else found.union(pairs)
        large = shared.where(F.col("count") > COMPARED_AT_ONCE)
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        if not masks:
            return found
        finer = spark.createDataFrame(
            [(m, [_signed(x) for x in covering_masks(radius, ~m & ((1 << BITS) - 1))]) for m in masks],
            "mask long, finer array<long>")
        members = (members.join(large.drop("count"), ["mask", "bits"]).join(finer, "mask")
                   .select("fingerprint", F.explode("finer").alias("mask")).distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their fingerprints differ in at most ``radius``
    bits; component_id is the least doc_id reachable over links. Texts without
    words share fingerprint zero and are linked like any other. Null ids are
    kept and take part, but are never the least unless a component has no
    other. The corpus is read once. Only distinct fingerprints are compared, so
    exact copies cost nothing, however many there are.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    roots = connected_components(fingerprint_links(values.select("fingerprint"), radius))
    placed = (values.join(roots, values["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = stored(placed.join(least, "root").select("fingerprint", "component_id"), "fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
