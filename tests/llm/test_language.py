import pytest

from fxvault.llm import language
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def network(spark):
    """Made-up languages; the texts of the second one are all long."""
    rows = [("x", words(seed, 60, ["aba", "ebe", "ibi"])) for seed in range(60)]
    rows += [("y", words(seed, 9000, ["zuk", "tork", "wump"])) for seed in range(60)]
    return language.fit(spark.createDataFrame(rows, "lang string, text string"))


def test_a_language_with_only_long_texts_is_learned(spark, network):
    docs = spark.createDataFrame([("wump zuk tork zuk",), ("ibi aba ebe aba",)], "text string")
    assert [r.lang_pred for r in language.languages(docs, network).collect()] == ["y", "x"]


def test_numbers_are_no_letters_and_other_columns_stay(spark, network):
    docs = spark.createDataFrame([("½ ² ③ 7 _ !", 1, 2), (None, 1, 2), ("", 1, 2)], "text string, predicted int, _predicted int")
    found = language.languages(docs, network).collect()
    assert {(r.lang_pred, r.score, r.predicted, r["_predicted"]) for r in found} == {("und", 0.0, 1, 2)}
