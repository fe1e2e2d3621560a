"""The whole chain from documents to tokens, on small made-up tables."""

import pytest

import corpus_pipeline
from tests.llm.conftest import words


def write_tables(spark, folder, docs):
    spark.createDataFrame(docs, "doc_id long, text string, score double, n_removed int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, 20)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", words(900, 30))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("n", [0, 20])
def test_whole_run(spark, tmp_path, n):
    # Good texts are in lower case, bad ones in capitals.
    docs = [(i, words(i, 100) if i % 2 else words(i, 100).upper(), 0.5, i) for i in range(n)]
    copy = [(100, docs[1][1], 0.5, 7), (101, words(900, 30), 0.5, 7), (102, None, None, None)] if n else []
    write_tables(spark, tmp_path, docs + copy)
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not kept & {100, 101}
    assert kept >= {i for i in range(n) if i % 2}


def test_stages_keep_columns_named_like_results(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    docs = spark.createDataFrame([(1, "a\nb\nc\nown", 0.1, 5), (2, "a\nb\nc\n\t", 0.2, 6), (3, "a\nb\nc\nmine", 0.3, 7)],
                                 "doc_id long, text string, score double, n_removed int")
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(map(tuple, cleaned.collect())) == [(1, "a\nb\nc\nown", 0.1, 5), (3, "mine", 0.3, 7)]
    good = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path))
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, docs.collect()))
