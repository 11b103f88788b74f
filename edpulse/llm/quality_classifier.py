"""Text quality as a probability: logistic regression on hashed word n-grams.

The model learns by follow-the-regularised-leader updates, which keep weights of rare
features at zero, from a bounded sample of labelled texts.  Scoring is a sparse dot product
inside each task; the weights are the only thing sent there.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of features, and distinct words that a task remembers.
BUCKETS, REMEMBERED = 1 << 18, 200_000

_RUN = re.compile(r"(.)\1+")


class _Codes(dict):
    """Hashes of a word and of its shape, computed when first seen; a shape spells letters as ``a`` or ``A``, digits as ``0``."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = "".join(["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word])
        word_hash = zlib.crc32(word.lower().encode("utf-8", "replace"))
        code = word_hash << 31 | zlib.crc32(_RUN.sub(r"\1", shape).encode("utf-8", "replace")) >> 1
        self[word] = code
        return code


def features(text: str, codes: _Codes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text's words, pairs of neighbouring words, word shapes and pairs of shapes.

    A word that repeats the one before has a shape of its own.  Values are square roots of shares,
    so that every text has the same length as a vector.
    """
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    shape = code & 0x7FFFFFFF
    shape[1:][code[1:] == code[:-1]] = 7
    pairs = shape[:-1] * 1_000_003 + shape[1:] * 97 + 1
    word = code >> 31
    grams = np.concatenate([word, word[:-1] * 1_000_003 + word[1:] * 89 + 3, shape * 31 + 5, pairs])
    buckets, counts = np.unique((grams ^ grams >> 17) % BUCKETS, return_counts=True)
    return buckets, np.sqrt(counts / len(grams))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after per-coordinate follow-the-regularised-leader updates; the last weight is the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for buckets, values, label in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    return weights(slice(None))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", most_chars: int = 50_000) -> np.ndarray:
    """Weights learned from ``labelled``, which the caller bounds; it should hold a few thousand rows.

    Rows without a label, and texts of over ``most_chars`` characters, are left out.  They are
    learned from in a fixed order, so a fit can be repeated.  Without rows all weights are zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in batches:
            found = [features(t, codes) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b.astype("<i4").tobytes() for b, _ in found], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())], names=["label", "buckets", "values"])

    rows = (labelled.filter(F.col(label_col).isNotNull() & (F.length(text_col) <= most_chars))
            .select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
            .mapInArrow(run, "label int, buckets binary, values binary").toArrow().to_pylist())
    rows.sort(key=lambda r: zlib.crc32(r["buckets"] + r["values"]))
    return train([(np.frombuffer(r["buckets"], "<i4").astype(np.int64), np.frombuffer(r["values"], "<f4").astype(float), r["label"])
                  for r in rows])


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, score``: the probability of label 1 for each row, whole texts.

    Null and empty texts get the score of the bias alone.  Repeated rows score alike; other columns
    are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, w = _Codes(), shared.value
        for batch in batches:
            sums = np.full(len(batch), float(w[BUCKETS]))
            for i, text in enumerate(batch.column(1)):
                buckets, values = features(text.as_py() or "", codes)
                sums[i] += w[buckets] @ values
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))
