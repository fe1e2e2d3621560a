"""Token counts that follow edits, by a tree of counts over the parts of each text."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.bpe import SPACES

# How byte-level vocabularies of this kind cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 512
# No piece of the pattern reaches across a space that a visible character follows.
CUT = re.compile(f" (?=[^{SPACES}])")

_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
_TREE_SQL = "struct<chars:array<int>,tokens:array<int>>"
_EDITED = pa.struct([("text", pa.string()), ("tree", _TREE), ("encoded", pa.int64())])
_EDITED_SQL = f"struct<text:string,tree:{_TREE_SQL},encoded:bigint>"


@cache
def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Function that counts a text's tokens under a vocabulary in ``.tiktoken`` form; no special tokens."""
    import tiktoken

    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def parts(text: str) -> list[str]:
    """Cut a text into parts of PART_CHARS characters or a little more, where tokens can't reach across."""
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


class TokenTree:
    """Characters and tokens of every part of a text, and their sums.

    Both trees are lists: node i has the children 2i and 2i + 1, node 1 is the
    root, and the second half holds the parts in order.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_parts(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * size + chars + [0] * (size - len(chars)), [0] * size + tokens + [0] * (size - len(tokens)))
        for node in range(size - 1, 0, -1):
            tree._add_up(node)
        return tree

    @classmethod
    def of_text(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        found = parts(text)
        return cls.of_parts([len(p) for p in found], [count(p) for p in found])

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _part_at(self, place: int) -> tuple[int, int]:
        """Node of the part that has a character, and where that part starts."""
        node, start, size = 1, 0, len(self.chars) // 2
        while node < size:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace text[start:end] by ``new``; returns the text and how many characters were encoded again.

        Only the parts that the edit touches are encoded. If it comes within two
        characters of a part's start, the cut there may no longer hold, so the
        part before is taken in too.
        """
        last_place = max(len(text) - 1, 0)
        first, left = self._part_at(min(max(start - 2, 0), last_place))
        last, right = self._part_at(min(max(end - 1, start, 0), last_place))
        right += self.chars[last]
        region = text[left:start] + new + text[end:right]
        found = parts(region)
        chars, tokens = [len(p) for p in found], [count(p) for p in found]
        size = len(self.chars) // 2
        room = last - first + 1
        if len(found) <= room:
            self.chars[first:last + 1] = chars + [0] * (room - len(found))
            self.tokens[first:last + 1] = tokens + [0] * (room - len(found))
            low, high = first, last
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    self._add_up(node)
        else:
            # More parts than there is room for: keep the others' counts and build the sums anew.
            grown = self.of_parts(
                [n for n in self.chars[size:first] + chars + self.chars[last + 1:]],
                [n for n in self.tokens[size:first] + tokens + self.tokens[last + 1:]])
            self.chars, self.tokens = grown.chars, grown.tokens
        return text[:start] + new + text[end:], len(region)


def with_token_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of ``docs`` plus ``tree``, the token tree of each whole text (null: of an empty text).

    ``ranks`` is the content of a ``.tiktoken`` vocabulary file. A column named
    tree is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(_TREE_SQL)
    def build(texts: pa.Array) -> pa.Array:
        count = token_counter(shared.value)
        trees = (TokenTree.of_text(t or "", count) for t in texts.to_pylist())
        return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE)

    return docs.withColumn("tree", build("text"))


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of ``docs`` (text, tree, edits, ...) after the edits, plus n_tokens and n_encoded.

    ``edits`` is an array of (start, end, text): each replaces the characters
    from start up to end of the text that the edits before it left. Places
    outside the text mean its nearest end; null places and texts mean 0 and an
    empty text; a null or empty array changes nothing. text and tree hold the
    new state, from which later edits can go on. n_encoded is the number of
    characters that had to be encoded. Columns n_tokens and n_encoded are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf(_EDITED_SQL)
    def change(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        count, rows = token_counter(shared.value), []
        for text, tree, changes in zip(texts.to_pylist(), trees.to_pylist(), edits.to_pylist()):
            state, encoded = TokenTree(tree["chars"], tree["tokens"]), 0
            for one in changes or ():
                if one is None:
                    continue
                text = text or ""
                start = min(max(one["start"] or 0, 0), len(text))
                end = min(max(one["end"] or 0, start), len(text))
                text, n = state.edit(text, start, end, one["text"] or "", count)
                encoded += n
            rows.append({"text": text, "tree": {"chars": state.chars, "tokens": state.tokens}, "encoded": encoded})
        return pa.array(rows, _EDITED)

    kept = [c for c in docs.columns if c not in ("n_tokens", "n_encoded")]
    edited = docs.select(*kept, change("text", "tree", "edits").alias("_edited"))
    return edited.select(*(F.col(f"_edited.{c}").alias(c) if c in ("text", "tree") else c for c in kept),
                         F.get("_edited.tree.tokens", F.lit(1)).cast("long").alias("n_tokens"),
                         F.col("_edited.encoded").alias("n_encoded"))
