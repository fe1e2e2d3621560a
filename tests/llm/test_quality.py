"""Quality scores of long texts."""

import numpy as np
import pytest

from fxvault.llm import quality
from tests.llm.conftest import words


@pytest.mark.parametrize("text", [words(1, 500), "x" * 3000, words(2, 40) + "\n\t " + "é" * 900, " ", ""])
def test_portions_lose_and_cut_nothing(text):
    def sorted_features(at_once):
        return np.sort(np.concatenate([np.empty(0, np.int64), *quality.features(text.encode(), at_once)])).tolist()

    assert sorted_features(64) == sorted_features(1 << 20)


def test_long_texts_are_learned_from(spark):
    """All made-up texts of label 0 are longer than a whole sample."""
    rows = [(i, words(i, 60) if i % 2 else words(i, 12_000).upper(), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality.quality_scores(docs, quality.fit(docs, docs.where("doc_id < 40"))).where("doc_id >= 40")
    assert all((r.score >= 0.3) == bool(r.quality) for r in found.collect())
