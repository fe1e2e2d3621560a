"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxvault.llm.frames import balanced_sample, spare_name

WINDOW = 256
WIDTHS = (2, 3, 4)
EMBEDDING, FILTERS = 8, 16
# Bounds of the training sample: documents of each language, and windows of a document.
SAMPLE_PER_LANGUAGE = 1000
WINDOWS_PER_SAMPLE = 4
WINDOWS_AT_ONCE = 128


def windows(text: bytes) -> np.ndarray:
    """A text's bytes in rows of WINDOW; the last row is filled up with spaces."""
    data = np.frombuffer(text, np.uint8)
    rows = np.full((max(1, -(-len(data) // WINDOW)), WINDOW), 32, np.uint8)
    rows.reshape(-1)[:len(data)] = data
    return rows


class ByteNetwork:
    """Byte embedding, filters of several widths, maximum over the window, softmax."""

    def __init__(self, labels: list[str], seed: int = 3):
        random = np.random.default_rng(seed)
        self.labels = labels
        self.bytes = random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = [random.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS)).astype(np.float32)
                        for w in WIDTHS]
        self.layer = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of every filter in each window, and where it is."""
        flat = self.bytes[rows].reshape(len(rows), -1)
        best, places = [], []
        for width, filters in zip(WIDTHS, self.filters):
            spots = np.lib.stride_tricks.sliding_window_view(flat, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
            answers = (spots.reshape(-1, width * EMBEDDING) @ filters).reshape(len(rows), -1, FILTERS)
            places.append(answers.argmax(axis=1) if self.training else None)
            best.append(answers.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    training = False

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = self._pooled(rows)[0] @ self.layer + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.1,
            seed: int = 5) -> ByteNetwork:
        random = np.random.default_rng(seed)
        self.training = True
        for epoch in range(epochs):
            now = rate * (1 - epoch / epochs)
            for some in np.array_split(random.permutation(len(rows)), max(1, len(rows) // batch)):
                self._step(rows[some], labels[some], now)
        self.training = False
        return self

    def _step(self, rows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        hidden, places = self._pooled(rows)
        logits = hidden @ self.layer + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        pull = (error @ self.layer.T) * (hidden > 0)
        self.layer -= rate * hidden.T @ error
        self.bias -= rate * error.sum(axis=0)
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            # Only the place of the highest response takes part in the gradient.
            spots = rows[np.arange(len(rows))[:, None, None], places[k][:, :, None] + np.arange(width)]
            own = pull[:, k * FILTERS:(k + 1) * FILTERS]
            inputs = self.bytes[spots].reshape(len(rows), FILTERS, -1)
            back = own[:, :, None] * filters.T[None]
            filters -= rate * np.einsum("nfi,nf->if", inputs, own)
            np.subtract.at(self.bytes, spots.reshape(-1), rate * back.reshape(-1, EMBEDDING))


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on a bounded sample of ``docs`` (text, lang); rows without text or lang don't count.

    About ``per_language`` texts of each language are drawn, whatever their
    length, and up to WINDOWS_PER_SAMPLE evenly spread windows of each are read.
    None without any.
    """
    last = F.floor((F.octet_length("text") - 1) / WINDOW)
    places = F.array_distinct(F.array(*(F.floor(last * k / (WINDOWS_PER_SAMPLE - 1)) for k in range(WINDOWS_PER_SAMPLE))))
    taken = F.transform(places, lambda place: F.substring(
        F.col("text").cast("binary"), (place * WINDOW + 1).cast("int"), F.lit(WINDOW)))
    rows = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("lang", taken.alias("windows"))
    sample = sorted((r["lang"], *map(bytes, r["windows"])) for r in balanced_sample(rows, "lang", per_language).collect())
    if not sample:
        return None
    labels = sorted({lang for lang, *_ in sample})
    found = [windows(own) for _, *texts in sample for own in texts]
    names = [labels.index(lang) for lang, *texts in sample for _ in texts]
    return ByteNetwork(labels).fit(np.concatenate(found), np.array(names))


def languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """All columns of ``docs`` plus lang_pred and score, replacing columns of these names.

    Every window of a text is classified; the prediction is the language with
    the highest mean probability, which is the score. A null text, or one
    without a letter, is ``und`` with score 0, and so is any text if there was
    nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model, out = shared.value, [("und", 0.0)] * len(texts)
        rows, owners, sums = [], [], {}

        def classify():
            if rows:
                for i, odds in zip(np.concatenate(owners), model.probabilities(np.concatenate(rows))):
                    sums[i] = sums.get(i, 0) + odds
                rows.clear()
                owners.clear()

        waiting = 0
        for i, text in enumerate(texts.to_pylist()):
            if model is None or not text or not any(map(str.isalpha, text)):
                continue
            own = windows(text.encode())
            for start in range(0, len(own), WINDOWS_AT_ONCE):
                part = own[start:start + WINDOWS_AT_ONCE]
                rows.append(part)
                owners.append(np.full(len(part), i))
                waiting += len(part)
                if waiting >= WINDOWS_AT_ONCE:
                    classify()
                    waiting = 0
        classify()
        for i, total in sums.items():
            out[i] = (model.labels[int(total.argmax())], float(total.max() / total.sum()))
        return pa.array([{"lang": a, "score": b} for a, b in out],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    name = spare_name(docs, "predicted")
    found = docs.select(*kept, predict("text").alias(name))
    return found.select(*kept, F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"))
