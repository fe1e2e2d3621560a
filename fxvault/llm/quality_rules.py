"""Quality rules that vote or abstain, weighed by rates estimated without labels."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import stored

SPACE_CHARACTERS = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]+"
RUN_WORDS = 3
# First guess of how often a rule votes each way, for good and for bad texts.
FIRST_RATES = {"good": {1: 0.6, -1: 0.02}, "bad": {1: 0.4, -1: 0.25}}
FIRST_SHARE_GOOD = 0.8


def _characters(pattern: str) -> Column:
    """Number of characters of a text that aren't in the given regular expression's matches."""
    return F.length(F.regexp_replace("text", pattern, ""))


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, counts...) over every whole text; a null text counts as empty.

    n_words, word_chars (their characters), n_symbols, n_capitals, n_letters, n_lines (with
    a word), n_dup_lines (equal to an earlier one), n_ends (words that end a
    sentence) and n_repeat_words (words inside any run of three words that the
    text has at least twice).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(SPACE_CHARACTERS))
    words = texts.select(
        "doc_id", F.when(F.length(trimmed) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACE)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARACTERS))) > 0).alias("lines"),
        _characters(SPACE).alias("word_chars"), _characters(r"[^#*$%&|<>]+").alias("n_symbols"),
        _characters(r"[^\p{Lu}]+").alias("n_capitals"), _characters(r"\P{L}+").alias("n_letters"), _characters(r"[^.!?]+").alias("n_ends"))
    # One hash per run of words. The last places have no full run and are cut off.
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    runs = words.select(
        "doc_id", F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals", "n_letters", "n_ends",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.slice(hashes, F.lit(1), F.greatest(F.size("words") - RUN_WORDS + 1, F.lit(0))).alias("runs"))
    repeated = F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(_repeated_words("runs"))
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_letters", "n_ends", "n_lines", "n_dup_lines"]
    return runs.select("doc_id", *(F.col(c).cast("long").alias(c) for c in counts),
                       repeated.cast("long").alias("n_repeat_words"))


def _repeated_words(runs: str) -> Column:
    """Words covered by the runs whose hash occurs more than once.

    Sorting by hash brings equal runs together. Their places, sorted again, each
    add three words, or fewer if the next such run starts before that.
    """
    none = F.lit(None)
    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    with_previous = F.zip_with(ordered, F.concat(F.array(none), F.transform(ordered, lambda x: x["h"])),
                               lambda x, h: F.struct(x["h"].alias("h"), x["at"].alias("at"),
                                                     (x["h"] == h).alias("again")))
    places = F.sort_array(F.filter(
        F.zip_with(with_previous, F.slice(F.transform(ordered, lambda x: x["h"]), F.lit(2), F.size(runs)),
                   lambda x, h: F.when(x["again"] | (x["h"] == h), x["at"])), lambda at: at.isNotNull()))
    steps = F.zip_with(places, F.slice(places, F.lit(2), F.size(runs)),
                       lambda at, after: F.least(F.lit(RUN_WORDS), F.coalesce(after - at, F.lit(RUN_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _vote(bad: str, good: str = "false") -> Column:
    return F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes over the measures: -1 for a bad text, 1 for a good one, 0 to abstain."""
    return {
        "length": _vote("n_words < 50"),
        "word_length": _vote("word_chars < 2.5 * n_words or word_chars > 12 * n_words"),
        "symbols": _vote("20 * n_symbols > n_words", "n_symbols = 0"),
        "letters": _vote("n_letters < 0.9 * word_chars", "n_letters > 0.95 * word_chars"),
        "capitals": _vote("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
        "repeated_lines": _vote("n_dup_lines > 0.3 * n_lines"),
        "repeated_words": _vote("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
        "sentences": _vote("n_ends = 0 or n_ends > 0.3 * n_words"),
    }


def _likelihood(rates: dict[str, dict[int, float]]) -> Column:
    """Probability of a row's votes in one class, the rules taken as independent."""
    return reduce(mul, (F.when(F.col(rule) == 1, rate[1]).when(F.col(rule) == -1, rate[-1])
                        .otherwise(max(1 - rate[1] - rate[-1], 1e-6)) for rule, rate in rates.items()))


def _good(model: dict) -> Column:
    """Posterior probability that a text with these votes is good."""
    good = model["share"] * _likelihood(model["good"])
    return good / (good + (1 - model["share"]) * _likelihood(model["bad"]))


def estimate(votes: DataFrame, names: list[str]) -> dict:
    """Voting rates of each rule for good and for bad texts, and the share of good texts.

    Expectation maximisation over the counts of distinct vote patterns, of which
    eight rules have at most 6,561. Each round is one aggregate; they end when the
    share of good texts settles.
    """
    patterns = stored(votes.groupBy(*names).count(), "votes")
    model = {"share": FIRST_SHARE_GOOD, **{side: {n: dict(rate) for n in names} for side, rate in FIRST_RATES.items()}}
    while True:
        weighed = patterns.withColumn("good", F.col("count") * _good(model)).withColumn(
            "bad", F.col("count") - F.col("good"))
        sums = weighed.agg(*(F.sum(side).alias(side) for side in FIRST_RATES), *(
            F.sum(F.when(F.col(n) == vote, F.col(side)).otherwise(0)).alias(f"{side} {n} {vote}")
            for side in FIRST_RATES for n in names for vote in (1, -1))).first()
        if not sums["good"] or not sums["bad"]:
            break
        before = model["share"]
        # One added vote each way keeps every rate above zero.
        model = {"share": sums["good"] / (sums["good"] + sums["bad"]), **{side: {n: {
            vote: (sums[f"{side} {n} {vote}"] + 1) / (sums[side] + 3) for vote in (1, -1)} for n in names}
            for side in FIRST_RATES}}
        if abs(model["share"] - before) < 1e-4:
            break
    return model


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, votes, quality) of every row of ``docs`` (doc_id, text).

    quality is the posterior probability that a text is good, given how the
    rules vote on it and how they vote over the whole corpus. Texts are read
    once; only their counts are kept. An empty table gives an empty result.
    """
    votes = rules()
    counted = stored(measures(docs), "measures").withColumns(votes)
    return counted.withColumn("quality", _good(estimate(counted, list(votes))))
