"""Distinct-word tables: count each word of a corpus once, then bring per-word values back.

Frequent words are few and bounded in number, so their values travel to every
task. All other words are joined by a shuffle. No word is left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Their table takes some 200 MB in a Python worker.
FREQUENT_WORDS = 1 << 20
COUNTED_AT_ONCE = 1 << 19


def word_counts(docs: DataFrame, split: Callable, parts: int = 0, text_type: str = "binary",
                least: int = 1) -> DataFrame:
    """(word, n, counts): occurrences in all documents, and in each of ``parts`` parts of them.

    ``docs`` has the columns text and, with parts, part: a number from 0, or
    null for documents in none. ``split`` maps a text to its list of words.
    Words are counted per task first, in tables that are handed on whenever
    they grow large. With ``least`` above 1, a word is left out where such a
    table has it less often; that finds the common words at little cost.
    """
    def run(batches):
        def rows():
            for part, found in counts.items():
                if least > 1:
                    found = {word: n for word, n in found.items() if n >= least}
                words = pa.array(list(found), pa.binary() if text_type == "binary" else pa.string())
                yield pa.record_batch([words, pa.array([part] * len(found), pa.int32()),
                                       pa.array(list(found.values()), pa.int64())], names=["word", "part", "n"])

        counts = defaultdict(Counter)
        for batch in batches:
            for text, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[part].update(split(text))
                if len(counts[part]) > COUNTED_AT_ONCE:
                    yield from rows()
                    counts.clear()
        yield from rows()

    part = F.col("part").cast("int") if parts else F.lit(None).cast("int").alias("part")
    counted = (docs.select(F.col("text").cast(text_type).alias("text"), part)
               .mapInArrow(run, f"word {text_type}, part int, n long"))
    own = F.array(*(F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)) for k in range(parts)))
    return counted.groupBy("word").agg(F.sum("n").alias("n"), *([own.alias("counts")] if parts else []))


def frequency_floor(words: DataFrame, limit: int = FREQUENT_WORDS) -> int:
    """Least count such that at most ``limit`` words occur at least so often.

    Counts are grouped in steps of a quarter of an octave, so only some 250
    group sizes reach the caller.
    """
    step = F.floor(4 * F.log2("n")).cast("int")
    sizes = words.groupBy(step.alias("step")).agg(F.count("*").alias("size"), F.min("n").alias("least"))
    total, floor = 0, None
    for row in sorted(sizes.collect(), key=lambda r: -r["step"]):
        total += row["size"]
        if total > limit:
            break
        floor = row["least"]
    return floor if floor is not None else (1 << 62)


def to_workers(frame: DataFrame):
    """Broadcast a frame of bounded size; ``from_driver`` reads it, rows in the frame's order.

    The tasks compress their own rows, so the caller never holds them unpacked.
    """
    def pack(batches):
        table = pa.Table.from_batches(batches, schema).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["packed"])

    schema = frame.limit(0).toArrow().schema
    packed = [bytes(row["packed"]) for row in frame.mapInArrow(pack, "packed binary").collect()]
    return frame.sparkSession.sparkContext.broadcast((schema, packed))


def from_driver(broadcast) -> pa.Table:
    schema, packed = broadcast.value
    return pa.concat_tables([schema.empty_table(), *(pa.ipc.open_stream(part).read_all() for part in packed)])


def word_numbers(broadcast) -> dict:
    """Place of each word in a broadcast table. Tasks build it anew, so that no worker holds it between them."""
    return {w: i for i, w in enumerate(from_driver(broadcast).column("word").to_pylist())}
