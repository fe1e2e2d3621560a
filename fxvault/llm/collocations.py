"""Phrases whose words belong together, found with stripes.

A stripe belongs to a prefix of up to three words. It counts what follows that
prefix: each next word, and under REST all else, that is the end of a piece and
words too rare for a phrase. A stripe thus has the prefix's own count (its
total), those of its extensions (its entries) and the greatest of them.

Words travel as 64-bit codes and get their text back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxvault.llm.frames import stored

LONGEST = 4
# Upper case to lower case; what ends a piece to a full stop; a tab to a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
STOP = b"."
REST = 0
# Stripes are dealt out by their prefix in buckets: one for so many words of the corpus, and no fewer than the second.
WORDS_PER_BUCKET, LEAST_BUCKETS = 1 << 22, 64
# A prefix that makes up more than one word in so many has its stripe dealt out by next words.
HOT_SHARE = 4096
# The filter of frequent phrases has 2 ** FILTER_BITS bits, whatever the corpus: 16 MB.
FILTER_BITS = 27
# Words that a task holds before it hands its stripes on, and entries that it merges together.
WORDS_AT_ONCE, ENTRIES_AT_ONCE = 1 << 21, 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(dict):
    """Numbers words as they are looked up; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({STOP: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _numbered(batches, stops: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, vocabulary, word numbers) of a run of texts, with ``stops`` zeros after each text."""
    def runs():
        for language, (vocabulary, numbers) in held.items():
            yield language, list(vocabulary), np.concatenate(numbers)

    held, size, gap = {}, 0, np.zeros(stops, np.int32)
    for batch in batches:
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            vocabulary, numbers = held.setdefault(language, (Vocabulary(), []))
            words = text.translate(PLAIN).replace(STOP, b" . ").split()
            numbers += [np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)), gap]
            size += len(words)
        if size > WORDS_AT_ONCE:
            yield from runs()
            held, size = {}, 0
    yield from runs()


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, code, word, n): the stripe of the empty prefix, from (lang, text) without nulls."""
    def run(batches):
        for language, words, numbers in _numbered(batches, 1):
            n = np.bincount(numbers, minlength=len(words))[1:]
            codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[1:]
            yield pa.record_batch([pa.repeat(pa.scalar(language), len(n)), pa.array((codes | np.uint64(1)).view(np.int64)),
                                   pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(n)],
                                  names=["lang", "code", "word", "n"])

    return (docs.mapInArrow(run, "lang string, code long, word string, n long")
            .groupBy("lang", "word").agg(F.first("code").alias("code"), F.sum("n").alias("n")))


def _phrase_codes(words: list[np.ndarray]) -> np.ndarray:
    """One code per phrase, from the codes of its first words, of its second words, and so on."""
    found = words[0].astype(np.uint64)
    for more in words[1:]:
        found = (found ^ found >> np.uint64(29)) * MIX + more.astype(np.uint64)
    return found


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * MIX >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class PhraseFilter:
    """Tells frequent phrases of one length: all of them pass, and few others. Very frequent ones are known as hot."""

    def __init__(self, phrases: DataFrame, hot_from: float):
        """``phrases`` has phrase, the codes of its words, and n."""
        def run(batches):
            for batch in batches:
                slots = _slots(_codes_of(batch.column(0)))
                bits = np.uint64(1) << (slots & 63).astype(np.uint64)
                yield pa.record_batch([pa.array(slots >> 6), pa.array(bits.view(np.int64))], names=["place", "bits"])

        found = (phrases.select("phrase").mapInArrow(run, "place long, bits long")
                 .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[found.column("place").to_numpy()] = found.column("bits").to_numpy()
        hot = phrases.where(F.col("n") > hot_from).select("phrase").toArrow().column("phrase").combine_chunks()
        self.hot = np.sort(_codes_of(hot))

    def passes(self, codes: np.ndarray) -> np.ndarray:
        slots = _slots(codes)
        return (self.bits[slots >> 6] >> (slots & 63) & 1).astype(bool)


def _codes_of(phrases: pa.Array) -> np.ndarray:
    """Phrase codes of a column of equally long lists of word codes."""
    words = phrases.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return _phrase_codes(list(words.reshape(len(phrases), -1).T)) if len(phrases) else np.zeros(0, np.uint64)


def _summed(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns``, sorted by the first one first, and the sums of their ``n``."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    at = np.flatnonzero(_changes(columns))
    return [c[at] for c in columns], np.add.reduceat(n[order], at) if len(at) else n


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _stripes(codes: np.ndarray, numbers: np.ndarray, length: int, known: PhraseFilter, filtered: int, buckets: int):
    """(bucket, prefix, size of its stripe, next words, n) of all prefixes of ``length`` words in a run of texts.

    ``known`` tells which phrases of ``filtered`` words are frequent.
    """
    columns = [numbers[i:len(numbers) - length + i] for i in range(length + 1)]
    kept = np.logical_and.reduce([c > 0 for c in columns[:length]])
    columns = [c[kept] for c in columns]
    for start in range(length - filtered + 1):
        kept = known.passes(_phrase_codes([codes[c] for c in columns[start:start + filtered]]))
        columns = [c[kept] for c in columns]
    # An extension is frequent only if its last words are.
    last = known.passes(_phrase_codes([codes[c] for c in columns[length - filtered + 1:]]))
    columns[length] = np.where((columns[length] > 0) & last, columns[length], 0)
    columns, n = _summed(columns, np.ones(len(columns[0]), np.int64))
    words = [codes[c] for c in columns]
    prefix = _phrase_codes(words[:length])
    hot = np.isin(_phrase_codes(words[:filtered]), known.hot)
    dealt_by = np.where(hot, (prefix + words[length]) * MIX, prefix) >> np.uint64(20)
    bucket = dealt_by % np.uint64(buckets) + hot * np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return bucket[order].astype(np.int64), [c[order] for c in words[:length]], words[length][order], n[order]


def packed_stripes(docs: DataFrame, lengths: range, known, buckets: int) -> DataFrame:
    """The stripes of all prefixes of the given numbers of words, a row for each bucket of a run of texts.

    ``known`` is a broadcast filter of the frequent phrases of ``lengths[0]``
    words. Very frequent prefixes have as many buckets of their own.
    """
    def run(batches):
        for language, words, numbers in _numbered(batches, lengths[-1]):
            codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)
            codes[0] = REST
            for length in lengths:
                bucket, prefix, following, n = _stripes(codes, numbers, length, known.value, lengths[0], buckets)
                stripe = np.flatnonzero(_changes([bucket, *prefix]))
                first = np.flatnonzero(_changes([bucket]))
                in_stripes = np.append(np.searchsorted(stripe, first), len(stripe)).astype(np.int32)
                in_entries = np.append(first, len(n)).astype(np.int32)
                sizes = np.diff(np.append(stripe, len(n))).astype(np.int32)
                prefixes = np.column_stack([c[stripe] for c in prefix]).ravel().view(np.int64)
                yield pa.record_batch([
                    pa.repeat(pa.scalar(language), len(first)), pa.repeat(pa.scalar(length), len(first)), pa.array(bucket[first]),
                    pa.ListArray.from_arrays(in_stripes * np.int32(length), prefixes),
                    pa.ListArray.from_arrays(in_stripes, sizes),
                    pa.ListArray.from_arrays(in_entries, following.view(np.int64)),
                    pa.ListArray.from_arrays(in_entries, n.astype(np.int32))],
                    names=["lang", "length", "bucket", "prefix", "sizes", "next", "n"])

    return docs.mapInArrow(run, "lang string, length long, bucket long, prefix array<long>, sizes array<int>, "
                                "next array<long>, n array<int>")


def merged_stripes(docs: DataFrame, lengths: range, known, least: int, buckets: int) -> DataFrame:
    """(lang, prefix, next, n): the stripes of all prefixes of the given numbers of words, an entry a row.

    Tasks count into stripes of their own and ship these whole, in buckets (see
    ``packed_stripes``); where the buckets meet, they are merged entry by entry.
    Entries of fewer than ``least`` go to REST. Stripes of a smaller total are
    left out.
    """
    def merge(batches):
        def merged():
            return [_summed([np.concatenate(c) for c in zip(*(columns for columns, _ in held))],
                            np.concatenate([n for _, n in held]))]

        def finished():
            (columns, n), = merged()
            columns[-1] = np.where(n >= least, columns[-1], REST)
            columns, n = _summed(columns, n)
            stripe = _changes(columns[:-1])
            totals = np.add.reduceat(n, np.flatnonzero(stripe))
            # The parts of a hot stripe may be small.
            kept = (totals[np.cumsum(stripe) - 1] >= least) | group[2]
            prefix = np.column_stack(columns[:-1])[kept]
            ends = pa.array(np.arange(len(prefix) + 1, dtype=np.int32) * prefix.shape[1])
            return pa.record_batch([
                pa.repeat(pa.scalar(group[0]), len(prefix)), pa.ListArray.from_arrays(ends, prefix.ravel().view(np.int64)),
                pa.array(columns[-1][kept].view(np.int64)), pa.array(n[kept])], names=["lang", "prefix", "next", "n"])

        group, last, held, size = None, None, [], 0
        for batch in batches:
            for i, (language, length, bucket) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(3)))):
                own = language, length, bucket >= buckets
                if held and (own != group or size > ENTRIES_AT_ONCE and bucket != last):
                    yield finished()
                    held, size = [], 0
                elif size > ENTRIES_AT_ONCE:
                    held, size = merged(), 0
                group, last = own, bucket
                prefix, sizes, following, n = (batch.column(k)[i].values.to_numpy() for k in range(3, 7))
                prefix = np.repeat(prefix.view(np.uint64).reshape(-1, length), sizes, axis=0)
                held.append(([*prefix.T, following.view(np.uint64)], n.astype(np.int64)))
                size += len(n)
        if held:
            yield finished()

    keys = ["lang", "length", "bucket"]
    return (packed_stripes(docs, lengths, known, buckets).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(merge, "lang string, prefix array<long>, next long, n long"))


def _extensions(stripes: DataFrame) -> DataFrame:
    """(lang, phrase, n): each prefix with each of its frequent next words."""
    return stripes.where(F.col("next") != REST).select("lang", F.concat("prefix", F.array("next")).alias("phrase"), "n")


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with the text of their words in place of the codes."""
    others = [c for c in phrases.columns if c != "phrase"]
    spelled = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    return (phrases.select("*", F.posexplode("phrase").alias("place", "code"))
            .join(words.select("lang", "code", "word"), ["lang", "code"])
            .groupBy("phrase", *others).agg(F.array_join(spelled, " ").alias("text"))
            .select(F.col("text").alias("phrase"), *others))


def collocations(docs: DataFrame, least: int = 30, subsumed_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to LONGEST words per language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has the columns text and lang. Text is lower-cased (A to Z) and cut
    at punctuation and line ends; a phrase stands between two cuts. It counts
    with ``least`` or more occurrences, a. Cut in two parts that occur l and r
    times, it scores two million times a / (l + r), rounded down; its worst cut
    counts, the first of several. A phrase is left out where a longer one that
    holds it occurs at least ``subsumed_percent`` percent as often. n is the
    number of words of the language.

    Null text has no words. Documents without a language are taken together as
    "und". Equal scores are ordered by a, the greater first, then by phrase.

    The texts are read three times: for words, for pairs, and for longer
    phrases. A phrase is frequent only if its parts are, so a later pass counts
    only what the frequent phrases of the one before can make up.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).dropna()
    counts = stored(word_counts(docs), "phrases")
    sizes, words = counts.groupBy("lang").agg(F.sum("n").alias("n")), counts.where(F.col("n") >= least)
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    hot_from, buckets = n_words / HOT_SHARE, max(LEAST_BUCKETS, n_words // WORDS_PER_BUCKET)

    def filtered(phrases: DataFrame):
        return docs.sparkSession.sparkContext.broadcast(PhraseFilter(phrases, hot_from))

    def merged(lengths: range, phrases: DataFrame) -> DataFrame:
        return stored(merged_stripes(docs, lengths, filtered(phrases), least, buckets), "phrases")

    pairs = merged(range(1, 2), words.select(F.array("code").alias("phrase"), "n"))
    more = merged(range(2, LONGEST), _extensions(pairs))
    stripes = pairs.unionByName(more)
    totals = stored(stripes.groupBy("lang", "prefix").agg(
        F.sum("n").alias("total"), F.max(F.when(F.col("next") != REST, F.col("n"))).alias("after")), "phrases")
    phrases = _extensions(stripes).withColumnRenamed("n", "a").withColumn("words", F.size("phrase"))

    # A longer phrase is no more frequent than one with a single word more, which stands after or before.
    before = phrases.where("words > 2").groupBy("lang", F.expr("slice(phrase, 2, words - 1)").alias("phrase")).agg(
        F.max("a").alias("before"))
    most_often = F.greatest(F.coalesce("after", F.lit(0)), F.coalesce("before", F.lit(0))).cast("decimal(20,0)")
    alone = (phrases.join(totals.select("lang", F.col("prefix").alias("phrase"), "after"), ["lang", "phrase"], "left")
             .join(before, ["lang", "phrase"], "left")
             .where(100 * most_often < subsumed_percent * F.col("a").cast("decimal(20,0)")))

    def occurrences(part: str, name: str) -> DataFrame:
        return totals.select("lang", F.col("prefix").alias(part), F.col("total").alias(name))

    cuts = (alone.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
            .withColumns({"left": F.expr("slice(phrase, 1, cut)"), "right": F.expr("slice(phrase, cut + 1, words - cut)")})
            .join(occurrences("left", "l"), ["lang", "left"]).join(occurrences("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + r)")))
    scored = stored(_spelled(cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
                             .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score"), words), "phrases")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that the last ranking takes a bounded number of rows.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(32))).orderBy(*best)
    top = (scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
           .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
           .where(F.col("rank") <= most))
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
