"""Quality scores from supervised word and character n-gram embeddings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import balanced_sample

BUCKETS = 1 << 18
GRAM_BYTES = (3, 4)
DIMENSIONS = 16
# Bounds of the training sample: documents of each label, and bytes of a document.
SAMPLE_PER_LABEL = 4000
SAMPLE_BYTES, SAMPLE_PIECES = 32_768, 4
READ_AT_ONCE = 1 << 20
SPACE = re.compile(rb"\s")


def _word_buckets(text: bytes) -> np.ndarray:
    words = text.split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(1)), np.uint64, len(words))
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _run_buckets(text: bytes, size: int) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    mixed = np.full(max(len(data) - size + 1, 0), size, np.uint32)
    for i in range(size if len(mixed) else 0):
        mixed = (mixed ^ data[i:i + len(mixed)]) * np.uint32(0x01000193)
    return ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int64)


def features(text: bytes, at_once: int = READ_AT_ONCE) -> Iterator[np.ndarray]:
    """Bucket of every word and of every run of 3 and of 4 bytes of a text, repeats included.

    They come in portions of about ``at_once`` bytes of text. No word or run is
    lost or cut where two portions meet.
    """
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + at_once)
        end = space.end() if space else len(text)
        yield _word_buckets(text[start:end])
        start = end
    for size in GRAM_BYTES:
        for start in range(0, len(text), at_once):
            yield _run_buckets(text[start:start + at_once + size - 1], size)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.5,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and a softmax layer; returns each bucket's share in the log odds of label 1, and the bias.

    A document is the mean of its features' vectors. As the layer above is
    linear, the log odds are the mean of one number per feature, so scoring
    needs no vectors.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    # All samples' features lie in two arrays, whose memory goes back to the system afterwards.
    room = sum(min(3 * len(text), BUCKETS) for text in texts)
    buckets, shares, ends = np.empty(room, np.int32), np.empty(room, np.float32), [0]
    for text in texts:
        ids, counts = np.unique(np.concatenate([np.empty(0, np.int64), *features(text)]), return_counts=True)
        ends.append(ends[-1] + len(ids))
        buckets[ends[-2]:ends[-1]] = ids
        shares[ends[-2]:ends[-1]] = counts / max(counts.sum(), 1)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            ids, share = buckets[ends[i]:ends[i + 1]], shares[ends[i]:ends[i + 1]]
            now = rate * (1 - step / steps)
            step += 1
            hidden = share @ vectors[ids]
            logits = layer @ hidden + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            pull = error @ layer
            layer -= now * np.outer(error, hidden)
            bias -= now * error
            # Shares sum to one, so common features move most; the factor lets single words learn too.
            vectors[ids] -= now * 20 * share[:, None] * pull
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[np.ndarray, float]:
    """Train on a bounded sample of the rows of ``labels`` (doc_id, quality 0 or 1).

    At most about ``per_label`` documents of each label are read. Of a text of
    over SAMPLE_BYTES bytes, SAMPLE_PIECES evenly spread pieces of that size
    together stand for the whole. Without any, every score is 0.5.
    """
    rated = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        "doc_id is not null and quality in (0, 1)")
    sample = balanced_sample(rated, "quality", per_label)
    text, size = F.col("text").cast("binary"), SAMPLE_BYTES // SAMPLE_PIECES
    step = (F.octet_length("text") - size) / (SAMPLE_PIECES - 1)
    pieces = F.concat(*(F.substring(text, F.floor(step * k).cast("int") + 1, F.lit(size)) for k in range(SAMPLE_PIECES)))
    rows = (docs.where(F.col("text").isNotNull())
            .select("doc_id", F.when(F.octet_length("text") <= SAMPLE_BYTES, text).otherwise(pieces).alias("text"))
            .join(F.broadcast(sample), "doc_id").select("doc_id", "text", "quality").toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return np.zeros(BUCKETS, np.float32), 0.0
    return train(rows.column("text").to_pylist(), rows.column("quality").to_numpy())


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """All columns of ``docs`` plus ``score``, the probability of label 1.

    Whole texts are read, long ones in portions. A null or empty text has no
    features, so the bias alone decides. A column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: bytes | None) -> float:
        weights, bias = shared.value
        total = count = 0
        for found in features(text or b""):
            total, count = total + float(weights[found].sum(dtype=np.float64)), count + len(found)
        return float(1 / (1 + np.exp(-(total / max(count, 1) + bias))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(t) for t in texts.to_pylist()], pa.float64())

    return docs.withColumn("score", scores(F.col("text").cast("binary")))
