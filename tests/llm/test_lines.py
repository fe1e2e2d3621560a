"""Repeated passages against a plain loop over all texts."""

import random
import re

from fxvault.llm import lines
from tests.llm.conftest import words

UNIT_ENDS = r"(?<=\n)|(?<=[.!?])(?=[ \t]+[^ \t\r\n])|(?<=[。！？])(?=[^ \t\r\n])"
BLANKS = " \t\n\x0b\f\r"


def runs(text):
    """(start, end, content) of every run that counts as a passage."""
    full = [(i, u.strip(BLANKS)) for i, u in enumerate(re.split(UNIT_ENDS, text)) if u.strip(BLANKS)]
    for size in (1, 2, 3):
        for i in range(len(full) - size + 1):
            run = full[i:i + size]
            if size == 3 or sum(len(re.split(r"[\x20\x09-\x0D]+", u)) for _, u in run) > 50:
                yield run[0][0], run[-1][0] + 1, tuple(u for _, u in run)


def units_left(texts):
    """Non-blank units of each text without those of later passages, in order of id."""
    first, left = {}, {}
    for key in sorted(texts):
        gone = set()
        for start, end, content in sorted(runs(texts[key])):
            home = first.setdefault(content, (key, start, end))
            if home != (key, start, end):
                gone.update(range(max(start, home[2]) if home[0] == key else start, end))
        units = re.split(UNIT_ENDS, texts[key])
        left[key] = [u.strip(BLANKS) for i, u in enumerate(units) if i not in gone and u.strip(BLANKS)]
    return left


def test_passages_match_a_plain_search(spark):
    """Made-up texts of few distinct lines and sentences, so that many passages repeat and overlap."""
    draw = random.Random(5)
    units = [f"line {i}{end}" for i in range(7) for end in ("\n", ". ", "。", "\r\n", "\n \n")] + [words(1, 55) + "\n", "\t\n"]
    texts = {i: "".join(draw.choice(units) for _ in range(draw.randrange(12))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    expected = units_left(texts)
    assert {k: [u.strip(BLANKS) for u in re.split(UNIT_ENDS, t) if u.strip(BLANKS)] for k, t in found.items()} == expected
    assert any(len(v) < len(list(filter(str.strip, re.split(UNIT_ENDS, texts[k])))) for k, v in expected.items())


def test_units_are_those_of_the_text():
    text = "One. Two!  Three?\r\nfour.five。六！ 七？八\n\n.\x81é. x"
    assert [u.decode() for u in lines.split_units(text.encode())] == re.split(UNIT_ENDS, text)


def test_odd_rows_and_column_names(spark, odd_documents):
    """Columns named like those that the operator makes for itself stay as they are."""
    docs = odd_documents.selectExpr("*", "1 as spans", "2 as _id", "3 as _key", "4 as cleaned", "5 as found_id")
    rows = lines.without_repeated_lines(docs)
    assert rows.columns == [*docs.columns, "n_lines", "n_removed"]
    assert rows.where("spans = 1 and _id = 2 and _key = 3 and cleaned = 4 and found_id = 5").count() == docs.count()
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0
