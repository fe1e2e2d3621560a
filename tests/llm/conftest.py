import random

import pytest

from fxvault.llm.frames import prepare

VOCABULARY = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ña") for b in ("n", "rt", "s", "th", "vé")]


@pytest.fixture(scope="session", autouse=True)
def settings(spark):
    prepare(spark)


def words(seed, n, vocabulary=VOCABULARY):
    """Made-up text: random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, repeats, empty and long texts, and columns named like results."""
    rows = [(1, "One two three.\n\nFour  five", "x"), (2, None, "x"), (3, "", None), (None, "No id here", "y"),
            (4, " \t\n ", "x"), (5, words(1, 30_000), "x"), (6, "One two three.\n\nFour  five", "x"),
            (6, "One two three.\n\nFour  five", "x"), (7, "a", "y"), (8, "…—😀 x²  y  <|endoftext|> it's 3rd,,", "y"),
            (9, words(2, 60) + "\n" + words(3, 40), "y"), (10, "#### $$ A|B\nA\nA\n", "y")]
    return spark.createDataFrame([(i, t, g, 0.5, i, "k") for i, t, g in rows],
                                 "doc_id long, text string, lang string, score double, n_words long, text_key string")
