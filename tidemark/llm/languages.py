"""Language identification: averaged hashed subword embeddings and a linear softmax.

Every group of three and of four neighbouring bytes of the lower-cased text
is hashed to a row of an embedding table.  A text is the average of its rows,
and a linear softmax reads the language from it.  Both tables are trained by
stochastic gradient descent in numpy.  At prediction the two are multiplied
into one table, so a text costs one lookup per byte and group length.

Scores are calibrated on labelled texts kept out of the training; a text
whose score is below the calibrated limit is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import hashed_sample
from tidemark.llm.words import chunks, text_bytes

UNKNOWN = "und"
BUCKET_BITS = 16
GROUPS = (3, 4)

#: Letters in lower case; digits, punctuation and white space all read as a space.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)


def _buckets(data: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the n bytes from each position."""
    if len(data) < n:
        return np.empty(0, np.int64)
    key = data[:len(data) - n + 1].astype(np.uint32)
    for i in range(1, n):
        key |= data[i:len(data) - n + 1 + i].astype(np.uint32) << np.uint32(8 * i)
    return ((key * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _row_sums(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the sum of the table's rows over all byte groups, and their number."""
    data, offsets = text_bytes(column)
    data = _PLAIN[data]
    weights = np.ascontiguousarray(table.T)
    sums, sizes = np.zeros((len(column), len(weights))), np.zeros(len(column), np.int64)
    for n in GROUPS:
        buckets = np.append(_buckets(data, n), 0)
        last = np.clip(offsets[1:] - n + 1, offsets[:-1], len(buckets) - 1)  # groups within the row
        first = np.minimum(offsets[:-1], last)
        between = np.stack([first, last], axis=1).reshape(-1)
        for k, weight in enumerate(weights):
            sums[:, k] += np.where(last > first, np.add.reduceat(weight[buckets], between)[::2], 0) if len(first) else 0
        sizes += last - first
    return sums, sizes


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray       # bucket -> one weight per language: embeddings times the softmax layer
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        sums, sizes = _row_sums(column, self.table)
        logits = (sums / np.maximum(sizes, 1)[:, None] + self.bias) / self.temperature
        logits -= logits.max(axis=1, keepdims=True, initial=-np.inf)
        e = np.exp(logits)
        return e / e.sum(axis=1, keepdims=True)


def _spans(text: str, rng: np.random.Generator) -> list[str]:
    """The whole text and two short spans of it, so that short texts are learnt too."""
    words = text.split()
    at = rng.integers(0, max(1, len(words) - 8), 2)
    return [text, *(" ".join(words[i:i + int(rng.integers(1, 9))]) for i in at)]


def train_language_model(texts: list[str], languages: list[str], dimensions: int = 8, epochs: int = 5,
                         rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fits the model on labelled texts; every fifth text only calibrates the scores."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    label = np.array([names.index(x) for x in languages])
    held = np.arange(len(texts)) % 5 == 4
    examples = []
    for i in np.flatnonzero(~held):
        for span in _spans(texts[i], rng):
            data = _PLAIN[np.frombuffer(span.encode("utf-8", "replace"), np.uint8)]
            ids, counts = np.unique(np.concatenate([_buckets(data, n) for n in GROUPS]), return_counts=True)
            if len(ids):
                examples.append((ids, counts / counts.sum(), label[i]))
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    layer, bias = rng.normal(0, 0.1, (dimensions, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(examples)):
            ids, share, y = examples[k]
            hidden = share @ embeddings[ids]
            logits = hidden @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[y] -= 1
            back = layer @ p
            layer -= step * np.outer(hidden, p)
            bias -= step * 0.1 * p
            embeddings[ids] -= (step * 20) * share[:, None] * back
    model = LanguageModel(names, (embeddings @ layer).astype(np.float32), bias)
    if held.any():
        _calibrate(model, [texts[i] for i in np.flatnonzero(held)], label[held])
    return model


def _calibrate(model: LanguageModel, texts: list[str], label: np.ndarray) -> None:
    """Sets the temperature that makes scores read as probabilities, and the rejection limit:
    half of what all but one in a thousand rightly named texts reach."""
    column, rows = pa.array(texts, pa.string()), np.arange(len(texts))
    loss = {}
    for t in np.geomspace(0.02, 4, 30):
        model.temperature = float(t)
        loss[model.temperature] = -np.log(model.probabilities(column)[rows, label] + 1e-9).mean()
    model.temperature = min(loss, key=loss.get)
    p = model.probabilities(column)
    right = p.argmax(axis=1) == label
    if right.any():
        model.least_score = float(np.quantile(p[right].max(axis=1), 0.001)) / 2


def fit_languages(documents: DataFrame, usable: Column, sample: int = 1500, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Trains on about ``sample`` labelled rows for which ``usable`` holds; only their text and language are read."""
    labelled = documents.where(usable & F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    rows = (hashed_sample(labelled, F.col(id_column), sample)
            .select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
            .orderBy("language", F.xxhash64("text")).collect())
    rows.sort(key=lambda r: hash_order(r["text"]))
    return train_language_model([r["text"] for r in rows], [r["language"] for r in rows])


def hash_order(text: str) -> int:
    """A fixed shuffling order, so that runs over the same rows train the same model."""
    return zlib.crc32(text.encode("utf-8", "replace"))


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """All columns of ``documents`` and ``lang_pred``, ``score`` and ``rejected``.

    A null text and a text without a letter have language ``und``, score 0
    and are rejected.  Columns of these three names are replaced.  The model
    (a few MB) is sent once to each executor.
    """
    new = ["lang_pred", "score", "rejected"]
    rows = documents.drop(*new)
    has_letter = "has_letter_"
    while has_letter in rows.columns:
        has_letter += "_"
    rows = rows.withColumn(has_letter, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    at, names = rows.columns.index(text_column), [*rows.columns[:-1], *new]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.probabilities(part) for _, part in chunks(batch.column(at).fill_null(""))]
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            languages, least = shared.value.languages, shared.value.least_score
            if languages and found:
                p = np.concatenate(found)
                best, score = p.argmax(axis=1), np.where(letters, p.max(axis=1), 0.0)
                called = pa.array(np.where(letters, np.array(languages, object)[best], UNKNOWN), pa.string())
            else:
                score, called = np.zeros(len(letters)), pa.array([UNKNOWN] * len(letters), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], called, pa.array(score), pa.array(~letters | (score < least))],
                names=names)

    schema = rows.drop(has_letter).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, schema)
