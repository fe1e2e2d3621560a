"""Token-id files for training: the ids of many documents in a row, with coded document boundaries.

A file holds, in this order and little-endian:

1. the ids of its documents, one after the other, as unsigned integers;
2. the place where each document ends, counted in ids, as an Elias-Fano code;
3. the ids of the documents that have one, in ascending order, as an Elias-Fano code;
4. a footer of fixed size (``FOOTER``).

A training job can map the file into memory and read any document by its
number. The list of files is a small table beside them; it names the files that
count. A task that Spark repeats writes a new file, and the old one isn't listed.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxvault.llm.bpe import byte_characters, id_type, load_tokenizer, special_tokens
from fxvault.llm.elias_fano import SortedNumbers, packed
from fxvault.llm.frames import stored

# Mark, bytes an id takes, documents, documents without an id, ids, and bytes of the two codes.
FOOTER = struct.Struct("<8sBQQQQQ")
MARK = b"TOKENS01"
# A file is closed after the document that brings it to this many ids.
IDS_PER_FILE = 1 << 25
# Words that a worker remembers with their ids, some 300 MB.
WORDS_KEPT = 1 << 20
# The lower-case letters and the numbers of Latin-1, as parts of a character class.
LETTERS, NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
# Ids that a task hands on together when it reads a file.
IDS_AT_ONCE = 1 << 21


class WordEncoder(dict):
    """Token ids of words, each encoded when it is first looked up.

    A word is what stands between two spaces or line feeds. The tokenizer must
    drop white space, and cut a text by a pattern before it merges. A word of
    Latin-1 characters is cut here by that same pattern, and each new piece
    goes to the tokenizer's merges. Any other word, and one that holds a
    special token, goes to the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer, self.form, self.pieces = load_tokenizer(definition), id_type(definition), {}
        rules = json.loads(definition)
        kinds = [rule["type"] for rule in rules["normalizer"]["normalizers"]]
        split, _ = rules["pre_tokenizer"]["pretokenizers"]
        if kinds != ["NFC", "Replace", "Lowercase"] or (split["behavior"], split["invert"]) != ("Removed", True):
            raise ValueError("texts can't be encoded word by word under this tokenizer's rules")
        self.pattern = re.compile(split["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS))
        self.odd = re.compile("|".join(["[^!-~\xa1-\xff]", *map(re.escape, special_tokens(definition))]))
        self.byte_names = {byte: name for name, byte in byte_characters().items()}

    def __missing__(self, word: str) -> bytes:
        if self.odd.search(word):
            ids = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            ids = b"".join(map(self._merged, self.pattern.findall(word.lower())))
        self[word] = ids
        return ids

    def _merged(self, piece: str) -> bytes:
        if piece not in self.pieces:
            spelled = piece.encode().decode("latin-1").translate(self.byte_names)
            self.pieces[piece] = self._packed([token.id for token in self.tokenizer.model.tokenize(spelled)])
        return self.pieces[piece]

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.form == "<u2" else "I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null counts as empty."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(definition)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes one file; documents must come in ascending order of their ids, those without one first."""

    def __init__(self, path: str, form: str):
        self.path, self.width = path, np.dtype(form).itemsize
        files, place = _opened(path)
        self.out, self.documents, self.sizes = files.open_output_stream(place), [], []

    def add(self, document: int | None, ids: bytes) -> None:
        self.out.write(ids)
        self.documents.append(document)
        self.sizes.append(len(ids) // self.width)

    def close(self) -> tuple[str, int, int]:
        """(path, documents, ids) of the finished file."""
        ends = np.cumsum(self.sizes, dtype=np.int64)
        named = np.array([d for d in self.documents if d is not None], np.int64)
        codes = packed(ends), packed(named)
        self.out.write(b"".join(codes) + FOOTER.pack(MARK, self.width, len(ends), len(ends) - len(named),
                                                     int(ends[-1]), *map(len, codes)))
        self.out.close()
        return self.path, len(ends), int(ends[-1])


class TokenFile:
    """A finished file: ``file[i]`` gives document ``i`` as (its id, its token ids)."""

    def __init__(self, data):
        mark, width, self.size, self.unnamed, n_ids, *codes = FOOTER.unpack_from(data, len(data) - FOOTER.size)
        if mark != MARK:
            raise ValueError("not a token-id file")
        self.ids = np.frombuffer(data, f"<u{width}", n_ids)
        place = n_ids * width
        self.ends = SortedNumbers(data[place:place + codes[0]])
        self.documents = SortedNumbers(data[place + codes[0]:place + sum(codes)])

    @classmethod
    def read(cls, path: str) -> TokenFile:
        files, place = _opened(path)
        with files.open_input_file(place) as found:
            return cls(memoryview(found.read()))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> tuple[int | None, np.ndarray]:
        ids = self.ids[self.ends[i - 1] if i else 0:self.ends[i]]
        return (None if i < self.unnamed else self.documents[i - self.unnamed]), ids


def write_token_files(docs: DataFrame, definition: str, end: int, folder: str,
                      ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Write the ids of all rows of ``docs`` (doc_id, text) to new files in ``folder``; returns the list of files.

    ``doc_id`` is an integer. Documents stand in its ascending order, those
    without one first; rows that share one are ordered by a hash of their text.
    Each document ends with the id ``end``, so that an empty or null text has
    that id alone. ``definition`` is the JSON text of a tokenizer that drops
    white space. ``folder`` must be one that all executors share.

    The list has a row per file: path, n_documents, n_ids, and start, the number
    of ids in all files before it. An empty table gives no file.
    """
    form = id_type(definition)
    files, place = _opened(folder)
    files.create_dir(place, recursive=True)

    def run(batches):
        task, encoder, writer, done = TaskContext.get().partitionId(), word_encoder(definition), None, []
        last = np.array([end], form).tobytes()
        for batch in batches:
            for document, ids in zip(batch.column(0).to_pylist(), map(encoder.encode, batch.column(1).to_pylist())):
                writer = writer or TokenFileWriter(f"{folder}/{task:06d}-{len(done):04d}-{uuid.uuid4().hex}.tokens", form)
                writer.add(document, ids + last)
                if writer.out.tell() >= ids_per_file * writer.width:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        path, n_documents, n_ids = zip(*done) if done else ([], [], [])
        yield pa.record_batch([pa.array([task * (1 << 32) + i for i in range(len(done))], pa.int64()), pa.array(path, pa.string()),
                               pa.array(n_documents, pa.int64()), pa.array(n_ids, pa.int64())],
                              names=["place", "path", "n_documents", "n_ids"])

    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    written = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(run, "place long, path string, n_documents long, n_ids long"), "token-files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", "n_documents", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in a list of files.

    start is the number of ids of all documents before it, and ids are its own,
    as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        def rows(found, start, documents, ends, first, last):
            begins = ends[first - 1] if first else 0
            places = np.concatenate([[begins], ends[first:last]])
            ids = found.ids[begins:places[-1]].astype("<u4")
            return pa.record_batch([
                pa.array(documents[first:last], pa.int64()), pa.array(start + places[:-1]), pa.Array.from_buffers(
                    pa.large_binary(), last - first, [None, pa.py_buffer(4 * (places - begins)), pa.py_buffer(ids)]
                ).cast(pa.binary())], names=["doc_id", "start", "ids"])

        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = TokenFile.read(path)
                ends, documents = found.ends.all(), [None] * found.unnamed + found.documents.all().tolist()
                first = 0
                while first < len(found):
                    upto = (ends[first - 1] if first else 0) + IDS_AT_ONCE
                    last = max(int(np.searchsorted(ends, upto)), first + 1)
                    yield rows(found, start, documents, ends, first, last)
                    first = last

    # One task per file: the list itself is too small for Spark to divide it by size.
    return (files.select("path", "start").repartition(max(files.count(), 1))
            .mapInArrow(run, "doc_id long, start long, ids binary"))
