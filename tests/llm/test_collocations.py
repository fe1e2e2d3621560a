import re
from collections import Counter, defaultdict

import pytest

from fxvault.llm.collocations import collocations
from tests.llm.conftest import words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, least, most):
    """All phrases of every text counted one by one."""
    counts, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        own = counts[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        longer = Counter()
        for q, a in phrases.items():
            for part in {q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1)} - {q}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("most", [5, 2000])
def test_phrases_match_a_count_of_every_phrase(spark, odd_documents, most):
    few = ["New", "york", "city", "the", "of", "Été", "x\x1cy", "hall\t", "a.", "b,"]
    docs = [(words(seed, 400, few), ("en", None, "fr")[seed % 3]) for seed in range(9)]
    docs += [(r.text, r.lang) for r in odd_documents.collect()]
    found = collocations(spark.createDataFrame(docs, "text string, lang string"), least=6, most=most)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, 6, most))


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_shipped_rows_do_not_grow_with_the_partitions(spark, monkeypatch):
    """Each task ships a row per bucket; more shuffle partitions must not cut the same words into more rows."""
    docs = spark.createDataFrame([(words(seed, 3000), "en") for seed in range(4)], "text string, lang string").coalesce(1)
    sizes, repartition = [], type(docs).repartition

    def counted(frame, *keys):
        sizes[-1].append(frame.count())
        return repartition(frame, *keys)

    monkeypatch.setattr(type(docs), "repartition", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (8, 300):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            sizes.append([])
            collocations(docs, least=6)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(sizes[0]) == 2 and sizes[0] == sizes[1]
