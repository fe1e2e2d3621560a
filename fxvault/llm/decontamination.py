"""Finding benchmark passages in documents by winnowed word fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import covered, keyed, per_row, without_documents

WINDOW_WORDS = 13
GRAM_WORDS = 9
# The filter has one bit per value of a hash's lowest bits: 2 MB for any benchmark.
FILTER_BITS = 24
# Words hold ASCII letters and digits and all beyond ASCII. Letters are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
_MATCH = pa.struct([("hash", pa.int64()), ("gram", pa.binary()), ("place", pa.int32()), ("length", pa.int32()),
                    ("before", pa.list_(pa.binary())), ("after", pa.list_(pa.binary()))])
_MATCH_SQL = ("struct<hash:bigint,gram:binary,place:int,length:int,"
              "before:array<binary>,after:array<binary>>")


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, made from the words' own hashes."""
    count = max(len(words) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    for i in range(length if count else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
        total ^= total >> np.uint64(29)
    return total


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash, the last of equal ones, among every ``window`` hashes in a row."""
    if len(hashes) < window:
        return np.arange(0)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(views)) + window - 1 - views.argmin(axis=1))


class Fingerprints:
    """Fingerprints of word lists: winnowed runs of ``gram`` words, and all runs of some shorter lengths.

    Any two texts that share ``window`` words in a row share a winnowed run
    among them. Such a run carries the words beside it that a shared window can
    reach, nearest first. ``bits`` drops all runs whose hash the filter lacks.
    """

    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram

    def __call__(self, words: list[bytes], short: list[int], bits: np.ndarray | None = None) -> list[tuple]:
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = run_hashes(own, self.gram)
        found = self._rows(words, hashes, winnow(hashes, self.window - self.gram + 1),
                           self.gram, self.window - self.gram, bits)
        for length in short:
            hashes = ~run_hashes(own, length)
            found += self._rows(words, hashes, np.arange(len(hashes)), length, 0, bits)
        return found

    @staticmethod
    def _rows(words, hashes, places, length, reach, bits):
        if bits is not None:
            low = hashes[places] & np.uint64((1 << FILTER_BITS) - 1)
            places = places[bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1 == 1]
        return [(int(hashes[p].view(np.int64)), b" ".join(words[p:p + length]), p, length,
                 words[max(0, p - reach):p][::-1], words[p + length:p + length + reach])
                for p in places.tolist()]


def _matches(rows: list[tuple]) -> list[dict]:
    return [dict(zip(_MATCH.names, row)) for row in rows]


def benchmark_fingerprints(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint rows of benchmark items. An item below ``window`` words is one run by itself."""
    def run(batches):
        take = Fingerprints(window, gram)
        for batch in batches:
            ids, rows = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = normal_words(text)
                found = take(words, [len(words)] if 0 < len(words) < window else [])
                ids += [item] * len(found)
                rows += _matches(found)
            yield pa.record_batch([pa.array(ids, batch.column(0).type), pa.array(rows, _MATCH)],
                                  names=["item_id", "f"])

    kind = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, f"item_id {kind}, f {_MATCH_SQL}").select("item_id", "f.*").distinct())


def _agreeing(left: str, right: str, reach: int) -> Column:
    """Number of leading elements, up to ``reach``, in which two arrays agree."""
    count = F.lit(0)
    for i in reversed(range(reach)):
        count = F.when(F.get(left, F.lit(i)) == F.get(right, F.lit(i)), 1 + count).otherwise(0)
    return count


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   gram: int = GRAM_WORDS) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, item_ids) for every row of ``docs`` (doc_id, text).

    A benchmark window is ``window`` consecutive words of an item (item_id,
    text), or a whole item of fewer words. n_hit counts the document's words
    inside any occurrence of a window; item_ids holds the items that have one,
    as sorted strings. Null and empty texts have no words. An item without an
    id marks words but isn't listed.

    Documents are read once. A bit filter of fixed size over the benchmark's
    hashes keeps nearly all other fingerprints from leaving the reading task.
    The rest join the benchmark's by hash and words, and each match is extended
    to both sides as far as a shared window can reach.
    """
    marks = benchmark_fingerprints(items, window, gram)
    low = F.expr(f"hash & {(1 << FILTER_BITS) - 1}")
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[marks.select(low.cast("int").alias("low")).distinct().toArrow().column(0).to_numpy()] = 1
    short = [r["length"] for r in marks.where(F.size("before") + F.size("after") == 0)
             .select("length").distinct().collect() if r["length"] < window]
    shared = docs.sparkSession.sparkContext.broadcast((np.packbits(bits, bitorder="little"), sorted(short)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        take, (filter_bits, lengths) = Fingerprints(window, gram), shared.value
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = normal_words(text)
                counts.append(len(words))
                # The first element stands for the document itself and matches nothing.
                found.append([None, *_matches(take(words, lengths, filter_bits))])
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
                                   pa.array(found, pa.list_(_MATCH))],
                                  names=["doc_id", "text_key", "n_words", "found"])

    rows = (keyed(docs).withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(run, f"doc_id {kind}, text_key long, n_words long, found array<{_MATCH_SQL}>")
            .select("doc_id", "text_key", "n_words", F.explode("found").alias("d"))
            # Rows that match nothing still get a hash, so that they spread over all tasks.
            .select("doc_id", "text_key", "n_words", F.col("d").isNull().alias("itself"),
                    F.coalesce("d.hash", "text_key").alias("hash"), "d.gram", "d.place", "d.length",
                    "d.before", "d.after"))
    other = marks.select("hash", "gram", "item_id", F.col("before").alias("item_before"),
                         F.col("after").alias("item_after"))
    back, on = _agreeing("before", "item_before", window - gram), _agreeing("after", "item_after", window - gram)
    span = F.struct((F.col("place") - F.col("back")).alias("start"),
                    (F.col("place") + F.col("length") + F.col("on")).alias("end"))
    alone = F.size("before") + F.size("after") + F.size("item_before") + F.size("item_after") == 0
    hit = F.col("item_after").isNotNull() & (
        (F.col("back") + F.col("length") + F.col("on") >= window) | (F.col("length") < window) & alone)
    per_document = (rows.join(other, ["hash", "gram"], "left").withColumns({"back": back, "on": on})
                    .groupBy("doc_id", "text_key")
                    .agg(F.max("n_words").alias("n_words"), F.count_if("itself").alias("copies"),
                         F.array_sort(F.collect_set(F.when(hit, span))).alias("spans"),
                         F.array_sort(F.collect_set(F.when(hit, F.col("item_id").cast("string")))).alias("item_ids")))
    return per_row(per_document.select("doc_id", "text_key", "n_words", covered("spans").alias("n_hit"), "item_ids",
                                       "copies"), "copies")


def contaminated() -> Column:
    """True if benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs``, all columns, but for the contaminated ones."""
    return without_documents(docs, benchmark_hits(docs, items).where(contaminated()))
