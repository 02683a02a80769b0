"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of an n-gram in the lower-cased text. Its value is the n-gram's smoothed log ratio
between toxic and other texts, so n-grams that tell nothing vanish and logistic regression starts from what naive
Bayes knows. N-grams are hashed into a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import held_out, labelled_sample
from telemetry_lake.llm.texts import chunks, lower_ascii, mix, utf8
from telemetry_lake.session import read_table

LENGTHS = (4, 5)
BITS = 20

#: Labelled texts that training uses at most.
TRAINING_ROWS = 8000

#: An n-gram's log ratio must reach this, in this many texts, to become a feature.
LEAST_RATIO, LEAST_TEXTS = 0.5, 3

FOLDS, FOLD = 3, 1
THRESHOLD = 0.7


class Model(NamedTuple):
    """``weight`` of each hashed n-gram when present, and the ``bias``."""

    weight: np.ndarray
    bias: float


def present(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashed n-grams, once for each text and n-gram; only those ``wanted``, if given."""
    data, bounds = utf8(column)
    data = lower_ascii(data)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    found = [np.zeros(0, np.uint64)]
    for length in LENGTHS:
        n = max(len(data) - length + 1, 0)
        gram = np.zeros(n, np.uint64)
        for k in range(length):
            gram |= data[k : k + n].astype(np.uint64) << np.uint64(8 * k)
        slot = mix(gram + np.uint64(length)) >> np.uint64(64 - BITS)
        inside = owner[:n] == owner[length - 1 :]
        if wanted is not None:
            inside &= wanted[slot]
        found.append(owner[:n][inside].astype(np.uint64) << np.uint64(BITS) | slot[inside])
    both = np.unique(np.concatenate(found))
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64)


def fit(sample: pa.Table, rounds: int = 150, decay: float = 1.0) -> Model:
    """Logistic regression on scaled n-grams. Without both labels, every text gets the one label seen, or 0."""
    size, y = 1 << BITS, sample.column("label").to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(size, np.float32), 10.0 if len(y) and y[0] else -10.0)
    batches = [(start, part) for start, part in _numbered(sample)]
    counts = np.ones((2, size))
    for start, part in batches:
        text, slot = present(part.column("text"))
        toxic = y[start + text] == 1
        counts[1] += np.bincount(slot[toxic], minlength=size)
        counts[0] += np.bincount(slot[~toxic], minlength=size)
    ratio = np.log(counts[1] / (y.sum() + 2)) - np.log(counts[0] / ((1 - y).sum() + 2))
    ratio[(np.abs(ratio) < LEAST_RATIO) | (counts.sum(0) < LEAST_TEXTS + 2)] = 0
    features = np.flatnonzero(ratio)
    scale, place = ratio[features], np.zeros(size, np.int32)
    place[features] = np.arange(len(features))
    parts = []  # first text and number of texts, then text and feature of each n-gram in them
    for start, part in batches:
        text, slot = present(part.column("text"), ratio != 0)
        parts.append((start, part.num_rows, text.astype(np.int32), place[slot]))
    weight = np.zeros(len(features) + 1)
    weight[-1] = np.log(y.mean() / (1 - y.mean()))
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, rounds + 1):  # gradient steps with per-weight rates (Adam)
        scaled, slope = weight[:-1] * scale, np.zeros(len(features))
        error = np.zeros(len(y))
        for start, n, text, feature in parts:
            z = np.bincount(text, scaled[feature], minlength=n) + weight[-1]
            error[start : start + n] = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[start : start + n]
            slope += np.bincount(feature, error[start + text], minlength=len(features))
        slope = np.append(slope * scale + decay * weight[:-1], error.sum()) / len(y)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weight -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(size, np.float32)
    out[features] = weight[:-1] * scale
    return Model(out, float(weight[-1]))


def _numbered(sample: pa.Table) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Small parts of the sample with the number of their first text, to keep little in memory at once."""
    start = 0
    for batch in sample.to_batches():
        for part in chunks(batch, size=1 << 19):
            yield start, part
            start += part.num_rows


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` rows as doc_id, score (0 to 1) and predicted (1 from ``threshold``), and ``row``, all their columns.

    A null text counts as empty; an empty text has no n-grams and gets the score of the bias alone. An empty table
    gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value
        for batch in batches:
            for part in chunks(batch):
                text, slot = present(part.column("text"), weight != 0)
                z = np.bincount(text, weight[slot], minlength=part.num_rows) + bias
                score = pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*part.schema.names, "score"])

    kept = docs.select(F.struct("*").alias("row"), "text")
    scored = kept.mapInArrow(run, f"{_ddl(kept)}, score double")
    return scored.select("row", "row.doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from the labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "toxic", FOLDS, FOLD, rows))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity_scores(docs, train(docs, read_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", "predicted")
