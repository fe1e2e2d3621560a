"""Byte-pair encoding of a corpus through a table of its distinct words."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import keyed, stored
from fxvault.llm.words import FREQUENT_WORDS, frequency_floor, from_driver, to_workers, word_counts, word_numbers

# The characters with the Unicode property White_Space.
SPACES = "\t-\r \x85\xa0  -     　"
# Some characters that are all letters or digits, and the ASCII ones that are neither.
LATIN, SIGNS = "0-9A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
# A word takes one space before it, and leaves signs after it to the next word.
# White space before that one space is a word of its own.
WORD = re.compile(f" ?[{LATIN}]++(?=[{SPACES}{SIGNS}]|$)| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")


@cache
def load_tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_splitter(special: list[str]):
    """Function that cuts a text where byte-level BPE never merges across.

    Special tokens are words of their own. Joining the words gives the text.
    """
    marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def split(text: str | None) -> list[str]:
        if not text:
            return []
        if special and marks.search(text):
            parts = marks.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else WORD.findall(part))]
        return WORD.findall(text)

    return split


def special_tokens(definition: str) -> list[str]:
    return [t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()]


def id_type(definition: str) -> str:
    """Little-endian unsigned integers of the least size that holds all ids of a vocabulary."""
    return "<u2" if load_tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4"


def encoded_words(words: DataFrame, definition: str) -> DataFrame:
    """All columns of ``words`` plus ids, the word's ids in the form that ``id_type`` gives."""
    @F.arrow_udf("binary")
    def encode(words: pa.Array) -> pa.Array:
        found, form = load_tokenizer(definition), id_type(definition)
        return pa.array([np.array(e.ids, form).tobytes() for e in found.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False)], pa.binary())

    return words.withColumn("ids", encode("word"))


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    It writes printable Latin-1 bytes as themselves and the others from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def id_pieces(definition: str) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary, in id order."""
    tokenizer, byte_of = load_tokenizer(definition), byte_characters()
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [added.get(i) or bytes(byte_of[c] for c in name) for i, name in enumerate(names)]


def encode_documents(docs: DataFrame, definition: str, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """(doc_id, ids, text) of every row of ``docs`` (doc_id, text): its ids and their decoding.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. The corpus
    is split into words, and each distinct word is encoded once. Frequent words
    get their ids in the task that reads the document. All others are written
    out with their document and place; their distinct words are encoded, and a
    join brings the ids back to their places. Until then a document travels as
    compressed word numbers. ids are little-endian unsigned 32-bit integers;
    null text counts as empty.
    """
    split = word_splitter(special_tokens(definition))
    common = stored(word_counts(docs, split, text_type="string", least=2), "words")
    common = common.where(F.col("n") >= frequency_floor(common, frequent))
    # The most frequent words come first, so that most numbers are small.
    numbered = to_workers(encoded_words(common.orderBy(F.desc("n"), "word").select("word"), definition))
    form = id_type(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def others(batches):
        """Words without a number, each with its text and place."""
        number = word_numbers(numbered)
        for batch in batches:
            rows = [(key, place.to_bytes(4, "little"), word) for text, key in zip(*(c.to_pylist() for c in batch.columns))
                    for place, word in enumerate(split(text)) if word not in number]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.binary(), pa.string()))], names=["text_key", "place", "word"])

    def number_words(batches):
        """Each document's word numbers from 1, with 0 for words without one, as UTF-8: small numbers take few bytes."""
        number, pack = word_numbers(numbered), zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = []
            for text in batch.column(1).to_pylist():
                row = np.array([number.get(w, -1) for w in split(text)], "<i4") + 1
                packed.append(pack.compress(row.tobytes().decode("utf-32-le", "surrogatepass")
                                            .encode("utf-8", "surrogatepass")))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(packed, pa.binary())],
                                  names=["doc_id", "text_key", "packed"])

    texts = keyed(docs)
    rare = stored(texts.select("text", "text_key").mapInArrow(others, "text_key long, place binary, word string"), "words")
    found = (rare.join(encoded_words(rare.select("word").distinct(), definition), "word")
             .groupBy("text_key").agg(F.collect_set(F.concat("place", "ids")).alias("found")))
    rows = texts.select("doc_id", "text", "text_key").mapInArrow(
        number_words, f"doc_id {kind}, text_key long, packed binary")
    pieces = docs.sparkSession.sparkContext.broadcast(id_pieces(definition))

    def assemble(batches):
        ids_of = [None, *from_driver(numbered).column("ids").to_pylist()]
        piece, unpack = pieces.value, zstandard.ZstdDecompressor()
        for batch in batches:
            ids, texts = [], []
            for packed, others in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                row = unpack.decompress(packed).decode("utf-8", "surrogatepass")
                parts = [ids_of[i] for i in map(ord, row)]
                for other in others or ():
                    parts[int.from_bytes(other[:4], "little")] = other[4:]
                joined = np.frombuffer(b"".join(parts), form)
                ids.append(joined.astype("<u4").tobytes())
                texts.append(b"".join(map(piece.__getitem__, joined.tolist())).decode("utf-8", "replace"))
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                                  names=["doc_id", "ids", "text"])

    return (rows.join(found, "text_key", "left")
            .select("doc_id", "packed", "found").mapInArrow(assemble, f"doc_id {kind}, ids binary, text string"))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
