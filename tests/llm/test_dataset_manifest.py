from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fxvault.llm import dataset_manifest as manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_of(nodes):
    """The whole tree over a list of hex digests, lowest level first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        run = level[i // 8 * 8:i // 8 * 8 + 8]
        found.append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        i //= 8
    return found


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 73, 511, 512])
def test_places_in_the_log(n):
    nodes = [sha256(b"%d" % i).digest() for i in range(n)]
    levels = levels_of([node.hex() for node in nodes])
    log = manifest.append_log(nodes, len(levels) - 1)
    assert len(log) == 32 * sum(map(len, levels))
    for height, level in enumerate(levels):
        for i, node in enumerate(level):
            place = manifest.place_of(height, i, n)
            assert log[32 * place:32 * place + 32].hex() == node


def test_proofs_lead_to_the_root(spark, odd_documents):
    """One group spans several builders; the odd rows have null and repeated ids, and groups of their own."""
    more = spark.range(100, 1300).select(F.col("id").alias("doc_id"), F.lit("z").alias("lang"), F.lit("text").alias("text"))
    docs = odd_documents.select("doc_id", "lang", "text").unionByName(more)
    rows = docs.select("doc_id", "lang", manifest.leaf_digest(*map(F.col, docs.columns)).alias("leaf"),
                       F.lit(5).alias("root_of"), F.lit("kept").alias("tree"))
    found = manifest.with_proofs(rows, "lang", ["doc_id"]).withColumn(
        "folded", manifest.folded_root("leaf", "proof")).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, digest("".join(map(field, r)))))
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = {name: levels_of([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    top = levels_of([trees[name][-1][0] for name in names])
    expected = [(name, leaf, trees[name][-1][0], siblings(trees[name], i) + siblings(top, k))
                for k, name in enumerate(names) for i, leaf in enumerate(trees[name][0])]
    assert sorted((r.lang or "", r.leaf.hex(), r.subroot.hex(), [(p.left.hex(), p.right.hex()) for p in r.proof])
                  for r in found) == sorted((name or "", *rest) for name, *rest in expected)
    assert {r.root.hex() for r in found} == {r.folded.hex() for r in found} == {top[-1][0]}
    assert {r.tree for r in found} == {"kept"}


def test_a_changed_row_leads_elsewhere():
    nodes = [sha256(b"%d" % i).digest() for i in range(20)]
    log = manifest.append_log(nodes, 2)
    path = manifest.siblings(log, 20, 2, 11)
    assert manifest.folded(nodes[11], path) == log[-32:]
    assert manifest.folded(nodes[12], path) != log[-32:]


def test_no_rows_give_no_proofs(spark):
    assert manifest.with_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf binary"), "lang", ["doc_id"]).collect() == []
