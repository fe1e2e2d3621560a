"""Removing passages that repeat across a corpus, by windows of three sentences or lines."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxvault.llm.frames import spare_name, stored, with_text_key

WINDOW_LINES = 3
# A passage of more words counts even if it has fewer sentences or lines than a window.
LONG_WORDS = 50
# The last byte of a unit: a line feed, or the end of a sentence if its line goes on.
# The three byte triples are the full-width full stop, exclamation mark and question mark.
UNIT_END = re.compile(rb"[\n.!?\x81\x82\x9f](?:(?<=\n)|(?<=[.!?])(?=[ \t]+[^ \t\r\n])"
                      rb"|(?<=\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)(?=[^ \t\r\n]))")
# An odd factor, so that multiplying by it loses no bit of a hash.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_units(text: bytes) -> list[bytes]:
    """Lines of a UTF-8 text, cut at sentence ends. Joined, they give the text."""
    ends = [m.end() for m in UNIT_END.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]


def batch_windows(texts: list[bytes | None], window: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end and two hashes of every window of the texts."""
    hashes, places = [], []
    for number, text in enumerate(texts):
        for at, unit in enumerate(split_units(text or b"")):
            if words := unit.split():
                hashes.append(xxhash.xxh3_128_digest(unit.strip()))
                places.append((number, at, len(words)))
    units = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    number, at, words = np.array(places, np.int64).reshape(-1, 3).T
    found = []
    for size in range(1, window + 1):
        n = max(len(units) - size + 1, 0)
        mixed, n_words = np.full((n, 2), size, np.uint64), np.zeros(n, np.int64)
        for i in range(size if n else 0):
            mixed = mixed * FACTOR + units[i:i + n]
            n_words += words[i:i + n]
        last = slice(size - 1, size - 1 + n)
        taken = (number[:n] == number[last]) & ((n_words > LONG_WORDS) | (size == window))
        found.append((number[:n][taken], at[:n][taken], at[last][taken] + 1, *mixed[taken].view(np.int64).T))
    return tuple(map(np.concatenate, zip(*found)))


def line_windows(docs: DataFrame, key: str, window: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, start, end, hash_a, hash_b) of every ``window`` non-blank units in a row.

    Units are lines, cut at sentence ends, and are compared without the white
    space around them. Fewer units in a row are a window too if they have over
    LONG_WORDS words. start and end count all units, blank ones included; the
    unit at end is the first after the run.
    """
    names = ["doc_id", "text_key", "start", "end", "hash_a", "hash_b"]

    def run(batches):
        for batch in batches:
            number, start, end, *hashes = batch_windows(batch.column(2).to_pylist(), window)
            yield pa.record_batch([batch.column(0).take(pa.array(number)), batch.column(1).take(pa.array(number)),
                                   pa.array(start, pa.int32()), pa.array(end, pa.int32()), *map(pa.array, hashes)],
                                  names=names)

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)] + [
        T.StructField(name, T.IntegerType() if name in ("start", "end") else T.LongType()) for name in names[1:]])
    return docs.select("doc_id", key, F.col("text").cast("binary")).mapInArrow(run, schema)


def repeated_lines(docs: DataFrame, key: str, window: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_key, spans): unit ranges that repeat an earlier window, per document."""
    windows = line_windows(docs, key, window)
    # Most windows stand once. A plain count of half their hash leaves them behind, before anything is sorted.
    often = windows.groupBy("hash_a").agg(F.count("*").alias("n")).where("n > 1").select("hash_a")
    found = stored(windows.join(often, "hash_a", "left_semi"), "windows")
    first = (found.groupBy("hash_a", "hash_b")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "end")).alias("first"))
             .where("n > 1").drop("n"))
    here = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    # A window may overlap its own first occurrence; those units stay.
    start = F.when(here, F.greatest(F.col("start"), F.col("first.end"))).otherwise(F.col("start"))
    return (found.join(first, ["hash_a", "hash_b"])
            .where(~(here & (F.col("start") == F.col("first.start"))))
            .select("doc_id", "text_key", start.alias("start"), "end").where("start < end")
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))


def without_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...) plus n_lines and n_removed.

    Every run of ``window`` sentences or non-blank lines, and every shorter one
    of over LONG_WORDS words, is looked up in the whole corpus. Its first
    occurrence, by doc_id and place, stays; all later ones go, overlapping
    ranges merged. n_removed counts the lines that lost text. Null text stays
    null, and a text that loses everything becomes empty. Rows equal in doc_id
    and text count as one occurrence. A column of ``docs``
    named n_lines or n_removed is replaced.
    """
    rows, key = with_text_key(docs)
    ranges, found_id, found_key = (spare_name(rows, name) for name in ("spans", "found_id", "found_key"))
    spans = repeated_lines(rows, key, window).toDF(found_id, found_key, ranges)
    joined = rows.join(spans, (F.col(key) == F.col(found_key)) & F.col("doc_id").eqNullSafe(F.col(found_id)), "left")
    # Only texts that lose something travel to Python.
    touched = F.col(ranges).isNotNull()
    cleaned = spare_name(rows, "cleaned")
    joined = joined.withColumn(cleaned, _without_spans(F.when(touched, F.col("text").cast("binary")), F.col(ranges)))
    text = F.when(touched, F.col(cleaned)["text"]).otherwise(F.col("text"))
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines"),
        F.col(cleaned)["n_removed"].alias("n_removed"))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.IntegerType())]))
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the units in their sorted ranges, and how many lines lost text."""
    cleaned = [(None, 0) if text is None else _without(text, found)
               for text, found in zip(texts.to_pylist(), spans.to_pylist())]
    return pa.StructArray.from_arrays([pa.array([text for text, _ in cleaned], pa.string()),
                                       pa.array([n for _, n in cleaned], pa.int32())], names=["text", "n_removed"])


def _without(text: bytes, spans: list[dict]) -> tuple[str, int]:
    units, gone = split_units(text), set()
    for span in spans:
        gone.update(range(span["start"], span["end"]))
    kept, line, touched, broken = [], 0, set(), False
    for i, unit in enumerate(units):
        if i in gone:
            touched.add(line)
            broken |= unit.endswith(b"\n")
        else:
            # What is left of two lines stays on two lines.
            if broken and kept and not kept[-1].endswith(b"\n"):
                kept.append(b"\n")
            kept.append(unit)
            broken = False
        line += unit.endswith(b"\n")
    left = b"".join(kept)
    return (left.removesuffix(b"\n") if len(units) - 1 in gone else left).decode(), len(touched)
