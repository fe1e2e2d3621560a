"""Each operator against a brute-force version over small made-up rows, odd ones included."""

import re
from collections import Counter
from math import log10
from pathlib import Path
from time import process_time
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fxvault.llm import (bpe, decontamination, language, lines, near_duplicates, quality, quality_rules, scoring,
                         sharding, token_trees)
from fxvault.llm.graph import connected_components

from .conftest import words

SPACE_WORD = re.compile("[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_covering_masks_catch_every_close_pair():
    draw = np.random.default_rng(1)
    masks = near_duplicates.covering_masks(3)
    for _ in range(3000):
        flips = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
        assert any(not flips & m for m in masks)
    inner = near_duplicates.covering_masks(3, 0xFFFF0000)
    assert all(m & ~0xFFFF0000 == (1 << 64) - 1 - 0xFFFF0000 for m in inner)


def test_components_of_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMPARED_AT_ONCE", 4)
    draw = np.random.default_rng(2)
    values = {0, *map(int, draw.integers(-2**62, 2**62, 40))}
    for base in list(values)[:5]:
        for _ in range(25):
            base ^= sum(near_duplicates._signed(1 << int(b)) for b in draw.choice(64, 2, replace=False))
            values.add(base)
    # Apart from the first value by the top bit and one more, and by the top four bits.
    values |= {5 << 40, 5 << 40 ^ -2**63 ^ 1, 3 << 50, 3 << 50 ^ -2**60}
    values = sorted(values)
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = {v: v for v in values}
    for _ in values:
        for a in values:
            near = [expected[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
            expected[a] = min(near)
    assert {v: roots.get(v, v) for v in values} == expected


def test_near_duplicates_of_odd_rows(odd_documents):
    rows = near_duplicates.near_duplicate_components(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].component_id == by_id[6].component_id == 1
    assert by_id[2].fingerprint == by_id[3].fingerprint == by_id[4].fingerprint == 0
    assert by_id[4].component_id == 2
    one = xxhash.xxh64_intdigest("a", 42)
    assert by_id[7].fingerprint % 2**64 == one


def test_one_of_each_group_stays(spark):
    a, b, c = (words(s, 50) for s in (70, 71, 72))
    docs = spark.createDataFrame([(None, a), (None, b), (1, b), (2, c), (2, c), (2, words(73, 50)), (3, c)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (1, b), (2, c), (2, words(73, 50))])


def test_token_trees_follow_edits(spark):
    count = token_trees.token_counter(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())
    draw = np.random.default_rng(3)
    for text in ("", "a", words(4, 900), "x" * 3000, words(5, 400).replace(" ", "  \n")):
        tree = token_trees.TokenTree.of_text(text, count)
        for new in ("", " ", "it's", " and\n\n", words(6, 500), "  "):
            start = int(draw.integers(0, len(text) + 1))
            end = min(len(text), start + int(draw.integers(0, 900)))
            text, encoded = tree.edit(text, start, end, new, count)
            assert tree.total == count(text) and tree.chars[1] == len(text)


def test_language_on_held_out_texts(spark):
    sets = {"aa": ["bra", "kor", "tils", "og"], "bb": ["ñei", "casa", "oro", "y"]}
    rows = [(i, words(i, 40, sets[lang]), lang) for i in range(120) for lang in sets]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    network = language.fit(docs.where("doc_id < 80"))
    found = language.languages(docs, network).where("doc_id >= 80").collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert language.languages(docs, None).where("lang_pred != 'und'").isEmpty()


@pytest.mark.parametrize("frequent, trie_rows", [(1 << 19, 1 << 23), (3, 50)])
def test_scores(odd_documents, frequent, trie_rows):
    """The word model is exact, and splitting the tables changes no score."""
    chosen = F.col("doc_id") != 9
    rows = scoring.score_documents(odd_documents, chosen, frequent=frequent, trie_rows=trie_rows).collect()
    given = [(r.doc_id, [*SPACE_WORD.findall(lowered(r.text)), None]) for r in odd_documents.collect()]
    counts = Counter(w for i, ws in given if i not in (9, None) for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter((i, len(ws), sum(w in counts for w in ws),
                        round(sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in ws), 4)) for i, ws in given)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
    test_scores.seen = getattr(test_scores, "seen", None) or sorted((r.doc_id or 0, round(r.score, 6)) for r in rows)
    assert test_scores.seen == sorted((r.doc_id or 0, round(r.score, 6)) for r in rows)


def test_scores_follow_the_order_of_words(spark):
    """Each score is that of one trie over the whole texts, and depends on which word follows which."""
    import pyarrow as pa

    texts = [words(s, 40) for s in range(60, 66)] + ["one two three four", "four two one three", "\u4e2d\u6587 x", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    raw = [t and t.encode() for t in texts]
    for trained in (7, 0):
        symbol, history, _ = scoring._positions(raw[:trained])
        counts = Counter((int(h) & ((1 << 9 * k) - 1), int(s)) for s, h in zip(symbol, history)
                         for k in range(scoring.ORDER + 1) if k == 0 or h >> 9 * (k - 1) > 0)
        predict = scoring.Predictor(pa.table({
            "context": pa.array([c for c, _ in counts], pa.int64()), "symbol": pa.array([s for _, s in counts], pa.int64()),
            "n": pa.array(counts.values(), pa.int64())}))
        for frequent, rows in ((1 << 19, 1 << 18), (20, 30)):
            found = scoring.score_documents(docs, F.col("doc_id") < trained, frequent=frequent, trie_rows=rows).collect()
            found = {r.doc_id: r.score for r in found}
            for i, text in enumerate(raw):
                symbol, history, _ = scoring._positions([text])
                # Without groups, both tries hold all chosen texts, so the mean is either score.
                assert found[i] == pytest.approx(predict(symbol, history).sum())
        assert (abs(found[6] - found[7]) > 0.1) == bool(trained)


def test_gram_scores_add_up_faster_than_a_search():
    """Sums are those of each gram's own scores, and take less time than a binary search for each gram."""
    def seconds(run):
        def once():
            start = process_time()
            run()
            return process_time() - start
        return min(once() for _ in range(4))

    draw = np.random.default_rng(0)
    grams = np.unique(draw.integers(0, 1 << 40, 1 << 19))
    scores = draw.random((len(grams), 6))
    at = draw.integers(0, len(grams), 1 << 20)
    found, text = grams[at], np.sort(draw.integers(0, 40, len(at)))
    found[::7] = -5
    add_up = scoring.GramScores(grams, scores)
    sums, unknown = add_up(found, text)
    assert (unknown == (found == -5)).all()
    expected = [scores[at[(text == t) & ~unknown]].sum(axis=0) for t in range(40)]
    assert sums == pytest.approx(np.array(expected))
    assert seconds(lambda: add_up(found, text)) < seconds(lambda: np.searchsorted(grams, found))


def test_predictions_sum_to_one():
    """Over all 256 byte values, the probabilities after any history add up to one."""
    import pyarrow as pa

    counts = Counter()
    symbol, history, _ = scoring._positions([b"banana", b"band", b"an", b"\n"])
    for order in range(scoring.ORDER + 1):
        for s, h in zip(symbol, history):
            if scoring._has(np.array([h]), order)[0]:
                counts[int(scoring._context(np.array([h]), order)[0]), int(s)] += 1
    predict = scoring.Predictor(pa.table({"context": [c for c, _ in counts], "symbol": [s for _, s in counts],
                                          "n": list(counts.values())}))
    for h in {int(x) for x in history}:
        assert 10 ** predict(np.arange(1, 257), np.full(256, h)) @ np.ones(256) == pytest.approx(1)


def test_repeated_lines(spark):
    shared = "\n".join(words(s, 9) for s in range(20, 25))
    docs = spark.createDataFrame([
        (1, f"first\n{shared}\nlast", 1), (2, f"other\n\n{shared}\nend", 2), (3, shared, 3), (4, "a\nb", 4),
        (5, "a\nb", 5), (6, None, 6), (7, "x\nx\nx\nx\nx", 7)], "doc_id long, text string, n_lines int")
    rows = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {
        1: f"first\n{shared}\nlast", 2: "other\n\nend", 3: "", 4: "a\nb", 5: "a\nb", 6: None, 7: "x\nx\nx"}
    assert {i: r.n_removed for i, r in rows.items()} == {1: 0, 2: 5, 3: 5, 4: 0, 5: 0, 6: 0, 7: 2}


def test_repeated_passages_within_lines(spark):
    """Long passages on one line go, as do three sentences inside lines; what is around them stays."""
    long, (a, b, c) = words(30, 59), (words(s, 6) + "." for s in (31, 32, 33))
    docs = spark.createDataFrame([
        (1, f"first\n{long}\nlast"), (2, f"other\n{long}\nend"), (3, long), (4, f"{a} {b} {c}"),
        (5, f"Mine. {a} {b} {c}\nnext"), (6, f"Mine! {a}\n{b} {c} Yours."), (7, f"{a} {b}"),
        (8, f"{words(34, 20)}.\n{words(35, 40)}"), (9, f"x\n{words(34, 20)}. {words(35, 40)}\ny\n")],
        "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(docs).collect()}
    assert [rows[i] for i in (2, 3, 5, 6, 9)] == [
        ("other\nend", 1), ("", 1), ("Mine.\nnext", 1), ("Mine!\n Yours.", 2), ("x\ny\n", 1)]
    assert all(rows[r.doc_id] == (r.text, 0) for r in docs.collect() if r.doc_id in (1, 4, 7, 8))


def test_repeated_lines_with_other_white_space(spark):
    shared = [words(s, 9) for s in range(20, 24)]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "own\r\n" + "\r\n\t\r\n".join(shared) + "\r\nend")],
                                 "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}[2] == "own\r\nend"


def test_quality_on_held_out_texts(spark):
    rows = [(i, words(i, 60) if i % 2 else words(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality.quality_scores(docs, quality.fit(docs, docs.where("doc_id < 200"))).where("doc_id >= 200")
    assert all((r.score >= 0.3) == bool(r.quality) for r in found.collect())
    nothing = quality.fit(docs, docs.limit(0))
    assert {r.score for r in quality.quality_scores(docs, nothing).collect()} == {0.5}


@pytest.mark.parametrize("limit", [200, 5000, 10_000_000])
def test_shards_fit(spark, odd_documents, limit):
    docs = odd_documents.select("doc_id", "text", "score").union(
        spark.createDataFrame([(i, words(i, i % 60), 0.0) for i in range(100, 400)], "doc_id long, text string, score double"))
    rows = sharding.assign_shards(docs, limit).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode())
    assert all(r.shard_bytes == sizes[r.shard] and len(r.shard) == r.depth for r in rows)
    alone = {r.shard for r in rows if r.shard_bytes > limit}
    assert all(len({r.text for r in rows if r.shard == s}) == 1 for s in alone)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_benchmark_hits(spark, odd_documents):
    items = [(1, words(50, 40)), (2, words(51, 13)), (3, "Rare, phrase"), (4, None), (5, words(50, 20)), (6, " ! ")]
    inside = words(50, 40).split()
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([
        (20, "start " + " ".join(inside[5:25]) + " end"), (21, " ".join(inside[5:17])), (22, "a RARE  phrase; rare"),
        (23, words(51, 13).upper() + "\n" + words(52, 800)), (24, " ".join(inside) * 1)], "doc_id long, text string"))
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        own = word.findall(lowered(text))
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    expected = Counter()
    for doc, text in docs.collect():
        own, hit, found = word.findall(lowered(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    found |= names
        expected[doc, len(own), len(hit), tuple(sorted(found))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_hits(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows) == expected
    kept = {r.doc_id for r in decontamination.without_contaminated(docs, table).collect()}
    assert not kept & {20, 22, 24} and {1, 21, 23} - kept == {23} - kept
    assert decontamination.benchmark_hits(docs, table.limit(0)).where("n_hit > 0").isEmpty()


def test_rule_measures(odd_documents):
    docs = odd_documents.select("doc_id", "text").union(odd_documents.select(
        (F.col("doc_id") + 100), F.concat("text", F.lit(" "), "text")))
    expected = Counter()
    for doc, text in docs.collect():
        own, text = SPACE_WORD.findall(text or ""), text or ""
        runs = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if SPACE_WORD.search(x)]
        expected[doc, len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)), len(full) - len(set(full)),
                 len(repeated)] += 1
    rows = quality_rules.judged(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                   for r in rows) == expected
    assert all(0 <= r.quality <= 1 for r in rows)
    assert quality_rules.judged(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("frequent", [1 << 19, 2])
def test_encoding_matches_the_tokenizer(odd_documents, frequent):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = bpe.load_tokenizer(definition)
    rows = bpe.encode_documents(odd_documents, definition, frequent).collect()
    expected = Counter()
    for r in odd_documents.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4")), r.text) for r in rows) == expected
