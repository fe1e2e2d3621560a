"""Language-model scores by prediction by partial matching (PPM) over the bytes of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import keyed, per_row, stored
from fxvault.llm.words import FREQUENT_WORDS, frequency_floor, from_driver, to_workers, word_counts, word_numbers

ORDER = 5
GROUPS = 8
# A gram is a byte to predict, in the lowest 9 bits, and the up to ORDER bytes before it.
GRAM_BITS = 9 * (ORDER + 1)
# Rows of grams that a task predicts together.
TRIE_ROWS = 1 << 18
# Grams that a task counts before it hands them on, and texts and bytes that it takes apart together.
GRAMS_AT_ONCE = 1 << 21
TEXTS_AT_ONCE, BYTES_AT_ONCE = 500, 1 << 20
# Grams whose scores are gathered together, few enough for a processor's cache.
SCORES_AT_ONCE = 1 << 13
# No word has white space in it. These bytes stand for a word's edge and for the text's end.
EDGE, END = b" ", b"\n"


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text, then the end token."""
    return [*(text or b"").lower().split(), END]


def _positions(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbol, history, text number) of each byte to predict; history packs the bytes before it, last lowest.

    A text is its tokens with an edge before each; all bytes but the first edge
    are predicted. The history runs on across words. Bytes count from 1, so that
    a zero in a history means that it is shorter.
    """
    # The bytes in front of each text keep the one before it out of its histories.
    spelled = [b"\0" * ORDER + EDGE + EDGE.join(tokens(t)) for t in texts]
    grams = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + 1
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    front = (np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER + 1)
    grams[front[:, :-1]] = 0
    length = 1
    while length <= ORDER:
        # Two grams that touch or overlap make a longer one.
        step = min(length, ORDER + 1 - length)
        longer = grams.copy()
        longer[step:] |= grams[:-step] << 9 * step
        grams, length = longer, length + step
    inner = np.ones(len(grams), bool)
    inner[front] = False
    grams = grams[inner]
    return grams & 511, grams >> 9, np.repeat(np.arange(len(texts)), sizes - ORDER - 1)


def _portions(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, grams, their text's number from there) of a few texts at a time."""
    first, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= BYTES_AT_ONCE or end - first == TEXTS_AT_ONCE or end == len(texts):
            symbol, history, number = _positions(texts[first:end])
            yield first, history << 9 | symbol, number
            first, size = end, 0


def _context(history: np.ndarray, order: int) -> np.ndarray:
    return history & ((1 << 9 * order) - 1)


def _has(history: np.ndarray, order: int) -> np.ndarray:
    """Whether a history is at least ``order`` bytes long."""
    return (history >> 9 * (order - 1) > 0) if order else np.ones(len(history), bool)


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in counted])).astype(np.int64)


def gram_counts(docs: DataFrame, parts: int) -> DataFrame:
    """(gram, n, counts): occurrences in all texts and in each part, from (text, part) as in ``word_counts``."""
    def run(batches):
        def rows(keys, n):
            return pa.record_batch([pa.array(keys & ((1 << GRAM_BITS) - 1)), pa.array((keys >> GRAM_BITS) - 1),
                                    pa.array(n)], names=["gram", "part", "n"])

        held = []
        for batch in batches:
            part = np.array([-1 if p is None else p for p in batch.column(1).to_pylist()], np.int64)
            for first, grams, text in _portions(batch.column(0).to_pylist()):
                held.append(np.unique((part[first + text] + 1) << GRAM_BITS | grams, return_counts=True))
                if sum(len(keys) for keys, _ in held) > GRAMS_AT_ONCE:
                    held = [_summed(held)]
                    if len(held[0][0]) > GRAMS_AT_ONCE // 2:
                        yield rows(*held.pop())
        if held:
            yield rows(*_summed(held))

    counted = (docs.select(F.col("text").cast("binary").alias("text"), F.col("part").cast("int").alias("part"))
               .mapInArrow(run, "gram long, part long, n long"))
    own = F.array(*(F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)) for k in range(parts)))
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), own.alias("counts"))


class Predictor:
    """log10 probabilities of words under one part of a byte trie.

    A symbol that a context never had is escaped to the context's own suffix
    with the weight of its distinct symbols, and those symbols are excluded
    there. Below the empty context all 256 byte values are equally likely.
    """

    def __init__(self, trie: pa.Table):
        context, symbol, n = (trie.column(c).to_numpy().astype(np.int64) for c in ("context", "symbol", "n"))
        # Context and symbol as one sorted key; shorter contexts are smaller numbers.
        order = np.lexsort((symbol, context))
        self.context, self.symbol, self.n = context[order], symbol[order], n[order]
        first = np.flatnonzero(np.diff(self.context, prepend=-1))
        self.contexts = self.context[first]
        self.first = np.append(first, len(self.context))
        self.total = np.add.reduceat(self.n, first) if len(first) else self.n
        self.kinds = np.diff(self.first)
        self.key = self.context * 512 + self.symbol
        depth = sum((self.contexts >> 9 * k > 0).astype(np.int64) for k in range(ORDER))
        owner = np.repeat(np.arange(len(first)), self.kinds)
        shorter = self.context & ((1 << 9 * np.maximum(depth[owner] - 1, 0)) - 1)
        below = np.where(depth[owner] > 0, self._count(shorter, self.symbol), 0)
        # How often the next shorter context had the symbols that this one excludes there.
        self.excluded = np.add.reduceat(below, first) if len(first) else self.n

    def _count(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        key = context * 512 + symbol
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.n[at], 0)

    def __call__(self, symbol: np.ndarray, history: np.ndarray) -> np.ndarray:
        score, open_ = np.zeros(len(symbol)), np.arange(len(symbol))
        gone, kinds_gone = np.zeros(len(symbol), np.int64), np.zeros(len(symbol), np.int64)
        for order in range(ORDER, -1, -1):
            if not len(self.contexts) or not len(open_):
                break
            now = open_[_has(history[open_], order)]
            context = _context(history[now], order)
            at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
            known = self.contexts[at] == context
            now, at, context = now[known], at[known], context[known]
            kinds = self.kinds[at] - kinds_gone[now]
            weight = self.total[at] - gone[now] + kinds
            n = self._count(context, symbol[now])
            seen = n > 0
            score[now] += np.log10(np.where(seen, n, np.maximum(kinds, 1)) / np.where(seen | (kinds > 0), weight, 1))
            gone[now], kinds_gone[now] = self.excluded[at], self.kinds[at]
            done = np.zeros(len(symbol), bool)
            done[now[seen]] = True
            open_ = open_[~done[open_]]
        score[open_] -= np.log10(256 - np.minimum(kinds_gone[open_], 255))
        return score


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers, one row each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class GramScores:
    """Adds up the scores of known grams, text by text."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        self.grams = pd.Index(grams)
        # The last row stands for all other grams.
        self.scores = np.vstack([scores, np.zeros(scores.shape[1])])

    def __call__(self, grams: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sums of each text, whether each gram is unknown); ``text`` has each gram's text number, ascending from 0."""
        at = self.grams.get_indexer(grams)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        cuts = np.union1d(first, np.arange(0, len(at), SCORES_AT_ONCE))
        sums = np.array([np.einsum("ij->j", self.scores.take(at[a:b], axis=0)) for a, b in pairwise([*cuts, len(at)])])
        return np.add.reduceat(sums, np.searchsorted(cuts, first)), at < 0


def _predicted(grams: np.ndarray, counts: np.ndarray, given: np.ndarray, given_counts: np.ndarray) -> np.ndarray:
    """Scores of ``grams`` under each part and under all; ``given`` has the counts of contexts of up to two bytes."""
    codes, weights = [given], [given_counts]
    for order in range(3, ORDER + 1):
        used = grams >> 9 * order > 0
        codes.append(grams[used] & ((1 << 9 * (order + 1)) - 1))
        weights.append(counts[used])
    codes, place = np.unique(np.concatenate(codes), return_inverse=True)
    weights = np.concatenate(weights)
    scores = []
    for own in (*weights.T, weights.sum(axis=1)):
        n = np.bincount(place, own, len(codes)).astype(np.int64)
        trie = pa.table({"context": codes[n > 0] >> 9, "symbol": codes[n > 0] & 511, "n": n[n > 0]})
        scores.append(Predictor(trie)(grams & 511, grams >> 9))
    return np.column_stack(scores)


def gram_scores(grams: DataFrame, parts: int, rows: int = TRIE_ROWS) -> DataFrame:
    """(gram, n, scores): log10 probability of every gram's last byte under each part's trie and that of all parts.

    Grams are dealt out by the last three bytes of their history, so that a task
    has all the longer contexts that it needs. Counts after two bytes are joined
    to each three bytes that end with them, at most 256. Only those after one
    byte, at most 65,536 rows, are handed to every task.
    """
    def shorter(order: int) -> DataFrame:
        code = F.col("gram").bitwiseAND(F.lit((1 << 9 * (order + 1)) - 1))
        return grams.groupBy(code.alias("gram")).agg(
            F.array(*(F.sum(F.get("counts", F.lit(k))) for k in range(parts))).alias("counts"))

    single = to_workers(shorter(1))
    own = grams.select(F.shiftright("gram", 9).bitwiseAND(F.lit((1 << 27) - 1)).alias("ending"), "gram", "n", "counts")
    pairs = shorter(2).where(F.col("gram") >= 1 << 18).withColumn("pair", F.shiftright("gram", 9))
    endings = own.select("ending", F.col("ending").bitwiseAND(F.lit((1 << 18) - 1)).alias("pair")).distinct()
    given = endings.join(pairs, "pair").select("ending", "gram", F.lit(0).cast("long").alias("n"), "counts")

    def run(batches):
        table = from_driver(single)
        after_one, one_counts = table.column("gram").to_numpy(), _matrix(table.column("counts"), parts)

        def scored(held):
            gram, n = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in (1, 2))
            counts = np.concatenate([_matrix(b.column(3), parts) for b in held])
            # Only the joined counts of pairs have no n. Several endings can have the same ones.
            mine, (pair, at) = n > 0, np.unique(gram[n == 0], return_index=True)
            scores = _predicted(gram[mine], counts[mine], np.concatenate([after_one & 511, after_one, pair]),
                                np.concatenate([one_counts, one_counts, counts[~mine][at]]))
            return pa.record_batch([pa.array(gram[mine]), pa.array(n[mine]), pa.ListArray.from_arrays(
                np.arange(len(scores) + 1, dtype=np.int32) * (parts + 1), scores.ravel())], names=["gram", "n", "scores"])

        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ending = batch.column(0).to_numpy()
            # The last ending may go on in the next batch.
            cut = int(np.searchsorted(ending, ending[-1]))
            if held and held[-1].column(0)[-1].as_py() != ending[0] and not cut and size >= rows:
                yield scored(held)
                held, size = [], 0
            elif cut and size + cut >= rows:
                yield scored([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.num_rows
        if held:
            yield scored(held)

    return (own.unionByName(given).repartition("ending").sortWithinPartitions("ending")
            .mapInArrow(run, "gram long, n long, scores array<double>"))


def score_documents(docs: DataFrame, chosen: Column, groups: str = "lang", most_groups: int = GROUPS,
                    frequent: int = FREQUENT_WORDS // 2, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, groups) under models of the rows where ``chosen`` is true.

    Returns doc_id, text_key, n_tokens, n_known, train_tokens, base_score (a
    word model that adds one to each count) and score (PPM). Tokens are the
    lower-cased words and one end per text; null text counts as empty.

    PPM contexts are the up to ORDER bytes before a byte, across words. The corpus
    is counted into a table of distinct grams, a byte with its history; the tries
    are built from that table, and each distinct gram is scored once. There is
    a trie for each of the ``most_groups`` largest values of the column
    ``groups`` among the chosen rows, and one for all chosen rows. A text's
    probability is the mean of its probabilities under these models, so texts
    are scored without knowing their group. Documents add up the values of
    frequent words and grams as they are read; others are joined by a shuffle.
    """
    taken = F.coalesce(chosen, F.lit(False))
    sizes = docs.where(taken & F.col(groups).isNotNull()).groupBy(groups).count()
    names = [r[0] for r in sizes.orderBy(F.desc("count"), groups).limit(most_groups).collect()]
    part = F.lit(len(names))
    for k, name in enumerate(names):
        part = F.when(F.col(groups) == F.lit(name), k).otherwise(part)
    models = len(names) + 2
    given = docs.select("text", F.when(taken, part).alias("part"))
    words = stored(word_counts(given, tokens, models - 1)
                   .withColumn("n_chosen", F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c)), "words")
    grams = stored(gram_scores(stored(gram_counts(given, models - 1), "grams"), models - 1, trie_rows), "grams")
    size = words.agg(F.coalesce(F.sum("n_chosen"), F.lit(0)).alias("n"), F.count_if(F.col("n_chosen") > 0).alias("v")).first()
    base = F.log10((F.col("n_chosen") + 1) / F.lit(float(size["n"] + size["v"] + 1)))
    values = words.select("word", "n", F.array((F.col("n_chosen") > 0).cast("double"), base).alias("values"))
    floor, gram_floor = frequency_floor(words, frequent), frequency_floor(grams, frequent)
    near = to_workers(values.where(F.col("n") >= floor).drop("n"))
    near_grams = to_workers(grams.where(F.col("n") >= gram_floor).drop("n"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "word", "n", "itself", "n_tokens", "sums"]

    def run(batches):
        number, table = word_numbers(near), word_values(near, 2)
        for batch in batches:
            out = [[] for _ in names]
            for doc, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                found = tokens(text)
                at = np.fromiter(map(number.get, found, repeat(-1)), np.int64, len(found))
                # No text has this word, and each document has its own, so that these rows spread.
                rows = [(EDGE + b"%d" % key, 1, 1, len(found), table[at].sum(axis=0).tolist())]
                rows += [(w, n, 0, 0, None) for w, n in Counter(found[i] for i in np.flatnonzero(at < 0)).items()]
                for row in rows:
                    for column, value in zip(out, (doc, key, *row)):
                        column.append(value)
            types = [batch.column(0).type, pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.list_(pa.float64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types)], names=names)

    def run_grams(batches):
        table = from_driver(near_grams)
        known = GramScores(table.column("gram").to_numpy(), _matrix(table.column("scores"), models))
        for batch in batches:
            for first, found, text in _portions(batch.column(1).to_pylist()):
                sums, far = known(found, text)
                n_texts = len(sums)
                rest, n = np.unique(text[far] << GRAM_BITS | found[far], return_counts=True)
                # No gram is negative, and each document has its own number, so that these rows spread.
                key = batch.column(2).to_numpy()[first:first + n_texts]
                rows = np.concatenate([np.arange(n_texts), rest >> GRAM_BITS])
                yield pa.record_batch([
                    batch.column(0).take(pa.array(first + rows)), pa.array(key[rows]),
                    pa.array(np.concatenate([key | -1 << 63, rest & ((1 << GRAM_BITS) - 1)])),
                    pa.array(np.concatenate([np.ones(n_texts, np.int64), n])),
                    pa.array([*sums.tolist(), *[None] * len(n)], pa.list_(pa.float64()))],
                    names=["doc_id", "text_key", "gram", "n", "sums"])

    texts = keyed(docs).withColumn("text", F.col("text").cast("binary"))
    parts = texts.mapInArrow(
        run, f"doc_id {kind}, text_key long, word binary, n long, itself long, n_tokens long, sums array<double>")
    gram_parts = texts.mapInArrow(run_grams, f"doc_id {kind}, text_key long, gram long, n long, sums array<double>")

    def value(other: str, place: int) -> Column:
        """One of the values of a row: summed already, or that of a rare word or gram."""
        return F.coalesce(F.get("sums", F.lit(place)), F.col("n") * F.get(other, F.lit(place)))

    by_word = parts.join(values.where(F.col("n") < floor).select("word", "values"), "word", "left").select(
        "doc_id", "text_key", "itself", "n_tokens", F.array(value("values", 0), value("values", 1)).alias("base"),
        F.lit(None).cast("array<double>").alias("ppm"))
    by_gram = gram_parts.join(grams.where(F.col("n") < gram_floor).select("gram", "scores"), "gram", "left").select(
        "doc_id", "text_key", F.lit(0).cast("long").alias("itself"), F.lit(0).cast("long").alias("n_tokens"),
        F.lit(None).cast("array<double>").alias("base"), F.array(*(value("scores", m) for m in range(models))).alias("ppm"))

    def total(column: str, place: int) -> Column:
        """Sum over a document's words or grams of one of their values."""
        return F.sum(F.get(column, F.lit(place))) / F.sum("itself")

    summed = by_word.unionByName(by_gram).groupBy("doc_id", "text_key").agg(
        F.sum("itself").alias("copies"), (F.sum("n_tokens") / F.sum("itself")).cast("long").alias("n_tokens"),
        F.round(total("base", 0)).cast("long").alias("n_known"), total("base", 1).alias("base_score"),
        F.array(*(total("ppm", m) for m in range(models))).alias("scores"))
    best = F.array_max("scores")
    mean = best + F.log10(F.aggregate(F.transform("scores", lambda s: F.pow(F.lit(10.0), s - best)), F.lit(0.0),
                                      lambda a, x: a + x) / models)
    return per_row(summed.select("doc_id", "text_key", "copies", "n_tokens", "n_known",
                                 F.lit(size["n"]).cast("long").alias("train_tokens"), "base_score",
                                 mean.alias("score")), "copies")


def word_values(broadcast, width: int) -> np.ndarray:
    """Values of each broadcast word; a last row of zeros stands for all other words."""
    found = from_driver(broadcast).column("values").combine_chunks()
    return np.vstack([found.flatten().to_numpy().reshape(-1, width), np.zeros(width)])
