import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxvault.llm import token_files
from fxvault.llm.bpe import load_tokenizer
from fxvault.llm.elias_fano import SortedNumbers, packed
from fxvault.llm.jobs import tokenizer_definition
from fxvault.session import new_run_dir


@given(st.lists(st.integers(-2 ** 63, 2 ** 63 - 1) | st.integers(0, 500), max_size=300).map(sorted))
@settings(deadline=None)
def test_sorted_numbers_survive_packing(numbers):
    code = SortedNumbers(packed(np.array(numbers, np.int64)))
    assert code.all().tolist() == numbers
    assert [code[i] for i in range(len(code))] == numbers


def test_packing_takes_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(0, 2000, 10_000))
    assert 8 * len(packed(ends)) < 10_000 * (3 + np.log2(1000))


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(name="word_bpe_49k.json")


def test_words_are_encoded_as_in_the_whole_text(definition):
    texts = ["it's  They'LL ,'s ''d \x1c a\x1fb\x85c\xa0d", "<|endoftext|>x <|ENDOFTEXT|> y<|startoftext|>", None, "",
             "İSTANBUL ǅ é é ½ ² ª º µ ß ẞ", "—“quote”… Ünï\tcode\r\n 12,5 a_b", "\xad\xb7 ¿Qué? ÀÉ×÷", " \n ", "日本語 😀."]
    encoder, tokenizer = token_files.WordEncoder(definition), load_tokenizer(definition)
    for text in texts * 2:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.form).tolist() == ids


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises((ValueError, TypeError)):
        token_files.WordEncoder(tokenizer_definition())


@pytest.mark.parametrize("ids_per_file", [50, 1 << 25])
def test_files_give_the_documents_back(spark, odd_documents, definition, ids_per_file):
    files = token_files.write_token_files(odd_documents, definition, 1, new_run_dir(spark, "tokens"), ids_per_file)
    rows = token_files.read_token_files(files).collect()
    tokenizer = load_tokenizer(definition)
    expected = sorted((r.doc_id is not None, r.doc_id or 0, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1)
                      for r in odd_documents.collect())
    found = [(r.doc_id is not None, r.doc_id or 0, *np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(found) == expected
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    sizes = [len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [sum(sizes[:i]) for i in range(len(sizes))]
    # A single document can be read without the others.
    first = token_files.TokenFile.read(files.orderBy("start").first()["path"])
    assert first[0][0] is None and first[0][1].tolist() == np.frombuffer(rows[0].ids, "<u4").tolist()


def test_no_documents_give_no_files(spark, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(empty, definition, 1, new_run_dir(spark, "tokens"))
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0
