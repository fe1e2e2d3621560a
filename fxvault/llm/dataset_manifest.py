"""A Merkle tree over a dataset: one root digest, and a proof for every row that it belongs to it.

Rows are hashed in the order of their ids, group by group. While a group has
several nodes, every ARITY in a row (the last few: fewer) are hashed into one.
The groups' last nodes, in the order of the group names, are hashed in the same
way, which gives the root. Digests are lowercase hex SHA-256, and a parent's
input is its children's digests one after the other.

The tree is built by independent builders, each over an aligned block of nodes.
A builder appends its nodes to a log in postorder, that is, in the order in
which they are completed. The place of any node then follows from the sizes of
the complete subtrees before it, so that proofs are read without an index.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxvault.llm.frames import stored

ARITY = 8
# Levels above a builder's first nodes: a builder has up to ARITY ** LEVELS of them.
LEVELS = 3
BLOCK = ARITY ** LEVELS
DIGEST = 32
PATH = T.ArrayType(T.StructType([T.StructField("left", T.BinaryType()), T.StructField("right", T.BinaryType())]))
PATH_IN_ARROW = pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())]))


def combined(nodes: list[bytes]) -> bytes:
    """The digest of a run of nodes; nodes are raw digests."""
    return sha256(b"".join(nodes).hex().encode()).digest()


def place_of(level: int, i: int, n: int) -> int:
    """Place in a postorder log of node ``i`` of a level, over ``n`` first nodes.

    Before first node j stand the j others and every run that ended with one of
    them: j // 8 runs, j // 64 runs of runs, and so on. A node of a higher level
    follows the last first node below it, after the lower levels that end there.
    """
    last = min((i + 1) * ARITY ** level, n) - 1
    return last + sum(last // ARITY ** k for k in range(1, LEVELS + 1)) + level


def append_log(nodes: list[bytes], levels: int) -> bytes:
    """Postorder log of the tree of ``levels`` levels over a block of nodes."""
    log, open_ = [], [[] for _ in range(levels + 1)]
    for j, node in enumerate(nodes, 1):
        log.append(node)
        open_[0].append(node)
        for level in range(levels):
            if j % ARITY ** (level + 1) and j < len(nodes):
                break
            open_[level + 1].append(combined(open_[level]))
            open_[level].clear()
            log.append(open_[level + 1][-1])
    return b"".join(log)


def siblings(log: bytes, n: int, levels: int, i: int) -> list[tuple[bytes, bytes]]:
    """Per level, the digests left and right of node ``i``'s ancestor in its run, joined."""
    path = []
    for level in range(levels):
        size = -(-n // ARITY ** level)
        run = range(i - i % ARITY, min(i - i % ARITY + ARITY, size))
        found = [log[DIGEST * p:DIGEST * (p + 1)] for p in (place_of(level, k, n) for k in run)]
        path.append((b"".join(found[:i % ARITY]), b"".join(found[i % ARITY + 1:])))
        i //= ARITY
    return path


def folded(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for left, right in path:
        leaf = combined([left, leaf, right])
    return leaf


def field_text(column: Column) -> Column:
    """A value as hashed: '-' for null, else its length in UTF-8 bytes, a colon and the value."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*map(field_text, columns)), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``place``, from 0 within their tree in the given order, and ``n``, the tree's size.

    The rows are dealt out by range and numbered where they lie. Only the
    number of rows per tree and task is summed up over tasks, so that no tree
    has to fit in one task.
    """
    row, tree = F.monotonically_increasing_id(), Window.partitionBy("tree")
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("row", row).withColumn("task", F.shiftright("row", 33)), "manifest")
    before = F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("tree", "task").agg(F.count("*").alias("size"), F.min("row").alias("first")).select(
        "tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return (dealt.join(stored(parts, "manifest"), ["tree", "task"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift"))


@F.arrow_udf(T.BinaryType())
def _logs(nodes: pa.Array, levels: pa.Array) -> pa.Array:
    return pa.array(map(append_log, nodes.to_pylist(), levels.to_pylist()), pa.binary())


def _blocks(nodes: DataFrame) -> DataFrame:
    """Build the log of every block of nodes: (tree, block, rows, total, levels, log, top).

    ``nodes`` has tree, place, node and total, the levels of its tree from here
    on up. Other columns are kept in rows. levels are those that the block's
    log covers, and top is its last node.
    """
    row = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place", "total")))
    return stored(
        nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(row)).alias("rows"), F.first("total").alias("total"))
        .withColumn("levels", F.least("total", F.lit(LEVELS)))
        .withColumn("log", _logs("rows.node", "levels"))
        .withColumn("top", F.expr(f"substring(log, -{DIGEST}, {DIGEST})")), "manifest")


def _rooted(blocks: DataFrame) -> DataFrame:
    """Blocks with their tree's root, and path, the siblings on the way from their top to it."""
    lower = blocks.where("total > levels")
    none = F.array().cast(PATH)
    if not lower.limit(1).count():
        return blocks.withColumns({"root": F.col("top"), "path": none})
    upper = _rooted(_blocks(lower.select("tree", F.col("block").alias("place"), F.col("top").alias("node"),
                                         (F.col("total") - F.col("levels")).alias("total"))))
    found = stored(_opened(upper).select("tree", F.col("place").alias("block"), "root", "path"), "manifest")
    return blocks.join(found, ["tree", "block"], "left").withColumns({
        "root": F.coalesce("root", "top"), "path": F.coalesce("path", none)})


def _opened(blocks: DataFrame) -> DataFrame:
    """The rows of all blocks, each with its tree, root and whole path."""
    row = blocks.schema["rows"].dataType.elementType
    schema = T.StructType([blocks.schema["tree"], *row.fields, T.StructField("root", T.BinaryType()),
                           T.StructField("path", PATH)])

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                tree, rows, levels, log, root, above = (batch.column(k)[i] for k in range(6))
                fields, n, log, above = rows.values.flatten(), len(rows), log.as_py(), above.as_py()
                paths = [[{"left": left, "right": right} for left, right in siblings(log, n, levels.as_py(), k)] + above
                         for k in range(n)]
                yield pa.record_batch([pa.repeat(tree, n), *fields, pa.repeat(root, n), pa.array(paths, PATH_IN_ARROW)],
                                      names=schema.names)

    return blocks.select("tree", "rows", "levels", "log", "root", "path").mapInArrow(run, schema)


def _proved(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows (tree, node, ...) with their tree's root and their path to it."""
    placed = _numbered(rows, order)
    # How often n nodes have to be grouped until one is left.
    total = F.size(F.filter(F.array(*(F.lit(ARITY ** level) for level in range(20))), lambda size: size < F.col("n")))
    return _opened(_rooted(_blocks(placed.withColumn("total", total).drop("n")))).drop("place")


def with_proofs(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """All columns of ``rows`` plus subroot, root and proof.

    ``rows`` has the column leaf, made by ``leaf_digest``; every further column
    is carried along, so leave long texts out. Each value of ``group`` has a
    tree of its own, whose leaves stand in the order of the columns ``order``,
    then of leaf; subroot is its last node. The subroots, null group first, make
    the tree above. proof lists, level by level, the digests left and right of
    the row's ancestors. All digests are raw bytes. Null counts as a value of
    its own in ``group`` and comes first in ``order``. Rows that are equal have
    a leaf each. An empty table gives no rows.
    """
    kept = F.struct(*rows.columns).alias("kept")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    keys = [F.col(c).alias(f"key_{i}") for i, c in enumerate(order)]
    proved = stored(_proved(rows.select(tree, F.col("leaf").alias("node"), *keys, kept),
                            [*(f"key_{i}" for i in range(len(keys))), "node"]), "manifest")
    tops = proved.groupBy("tree").agg(F.first("root").alias("node"))
    above = _proved(tops.select(F.lit("").alias("tree"), "node", F.col("tree").alias("name")), ["name"])
    return proved.withColumnRenamed("root", "subroot").join(
        above.select(F.col("name").alias("tree"), "root", F.col("path").alias("above")), "tree").select(
        "kept.*", "subroot", "root", F.concat("path", "above").alias("proof"))


def proof_text(proof: str) -> Column:
    """All siblings of a proof as hex text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.lower(F.hex(F.concat(level["left"], level["right"])))), "")


@F.arrow_udf(T.BinaryType())
def folded_root(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
    """The root that follows from a leaf and a proof; it equals the dataset's root if the row is unchanged."""
    return pa.array([folded(leaf, [(level["left"], level["right"]) for level in proof])
                     for leaf, proof in zip(leaves.to_pylist(), proofs.to_pylist())], pa.binary())
