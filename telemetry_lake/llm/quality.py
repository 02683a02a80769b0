"""Quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in cycles, one feature at a time, so each feature ends with one lookup table from its
bins to a score. The strongest pairs of features then get small two-way tables in the same way. A text's score is
the sum of its bins' entries, and every table can be read and plotted by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import held_out, labelled_sample
from telemetry_lake.llm.texts import Rolling, chunks, lower_ascii, utf8, words
from telemetry_lake.session import read_table

#: Labelled texts that training uses at most.
TRAINING_ROWS = 12000

BINS, PAIR_BINS = 32, 8
PAIRS = 8
CYCLES, RATE = 120, 0.15

FOLDS, FOLD = 5, 0
THRESHOLD = 0.3

FEATURES = (
    "bytes", "words", "lines", "word_length", "longest_word", "line_words", "capitals", "digits", "stops",
    "symbols", "bars", "non_ascii", "distinct_words", "distinct_lines", "distinct_pairs", "symbol_ends", "top_word",
)


def features(column: pa.Array, rolling: Rolling) -> np.ndarray:
    """One row of FEATURES a text: sizes, means and shares from its bytes, words and lines; 0 for an empty text."""
    data, bounds = utf8(column)
    n = len(column)
    size = np.diff(bounds)
    starts, ends, per_text = words(data, bounds)
    count = np.diff(per_text)
    sums = rolling.sums(lower_ascii(data))
    word = rolling.ranges(sums, starts, ends)
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((bounds[:-1][size > 0], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line = rolling.ranges(sums, line_starts, line_ends)
    per_line = np.searchsorted(line_starts, bounds)

    def share(chosen: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(chosen)))
        return (before[bounds[1:]] - before[bounds[:-1]]) / np.maximum(size, 1)

    symbol = np.zeros(256, bool)
    symbol[list(b"!\"#$%&*+/<=>@[\\]^_{}~")] = True
    capital = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    stop = np.isin(data, list(b".,;:?"))
    out = np.zeros((n, len(FEATURES)))
    out[:, 0], out[:, 1], out[:, 2] = np.log1p(size), np.log1p(count), np.log1p(np.diff(per_line))
    length = np.concatenate(([0], np.cumsum(ends - starts)))
    out[:, 3] = (length[per_text[1:]] - length[per_text[:-1]]) / np.maximum(count, 1)
    out[:, 5] = count / np.maximum(np.diff(per_line), 1)
    for at, chosen in enumerate((capital, digit, stop, symbol[data], data == 0x7C, data >= 0x80)):
        out[:, 6 + at] = share(chosen)
    closes = np.concatenate(([0], np.cumsum(symbol[data[ends - 1]] if len(ends) else [])))
    out[:, 15] = (closes[per_text[1:]] - closes[per_text[:-1]]) / np.maximum(count, 1)
    pair = word[:-1] * np.uint64(3) + word[1:] if len(word) else word
    for i in np.flatnonzero(count):
        own = word[per_text[i] : per_text[i + 1]]
        _, times = np.unique(own, return_counts=True)
        out[i, 4] = (ends - starts)[per_text[i] : per_text[i + 1]].max()
        out[i, 12], out[i, 16] = len(times) / len(own), times.max() / len(own)
        own = line[per_line[i] : per_line[i + 1]]
        out[i, 13] = len(np.unique(own)) / max(len(own), 1)
        own = pair[per_text[i] : per_text[i + 1] - 1]
        out[i, 14] = len(np.unique(own)) / max(len(own), 1)
    return out


class Model(NamedTuple):
    """Bin edges by feature, one table by feature, and (first, second, table) by pair."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)
        z = self.bias + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            z += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _steps(slope: np.ndarray, weight: np.ndarray, cuts: int) -> tuple[np.ndarray, float]:
    """The tree of at most ``cuts`` cuts along one axis: a value for each bin, and its gain."""
    edges, gain = [0, len(slope)], 0.0
    g, h = np.concatenate(([0], np.cumsum(slope))), np.concatenate(([0], np.cumsum(weight)))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    for _ in range(cuts):
        best = (1e-9, None)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            at = np.arange(a + 1, b)
            if len(at):
                more = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (float(more.max()), int(at[more.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        gain += best[0]
        edges = sorted([*edges, best[1]])
    leaf = [-(g[b] - g[a]) / (h[b] - h[a] + 1.0) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.repeat(leaf, np.diff(edges)), gain


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts a two-way table once along either axis: its values and gain."""
    g = np.pad(slope.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    n, best = len(slope), (0.0, None)
    for i in range(1, n):
        for j in range(1, n):
            parts = [(0, i, 0, j), (0, i, j, n), (i, n, 0, j), (i, n, j, n)]
            sums = [(g[b, d] - g[a, d] - g[b, c] + g[a, c], h[b, d] - h[a, d] - h[b, c] + h[a, c]) for a, b, c, d in parts]
            gain = sum(s * s / (w + 1.0) for s, w in sums)
            if gain > best[0]:
                best = (gain, (parts, sums))
    out = np.zeros((n, n))
    if best[1]:
        for (a, b, c, d), (s, w) in zip(*best[1], strict=True):
            out[a:b, c:d] = -s / (w + 1.0)
    return out, best[0]


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost the features' tables in cycles, then those of the strongest pairs. Without labels every score is 0.5."""
    k = x.shape[1]
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(k)]
    tables = np.zeros((k, BINS))
    if not len(y) or y.min() == y.max():
        return Model(edges, tables, [], 0.0 if not len(y) else float(np.where(y[0], 10.0, -10.0)))
    bins = np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)], axis=1)
    bias = float(np.log(y.mean() / (1 - y.mean())))
    z = np.full(len(y), bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return p - y, p * (1 - p)

    for _ in range(CYCLES):
        for j in range(k):
            g, h = slopes()
            step, _ = _steps(np.bincount(bins[:, j], g, BINS), np.bincount(bins[:, j], h, BINS), cuts=2)
            tables[j] += RATE * step
            z += RATE * step[bins[:, j]]
    coarse = bins * PAIR_BINS // BINS
    cell = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(k), 2)}
    square = lambda at, v: np.bincount(at, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    g, h = slopes()
    gains = {pair: _quarters(square(at, g), square(at, h))[1] for pair, at in cell.items()}
    pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(CYCLES // 4):
        for pair, table in pairs.items():
            g, h = slopes()
            step, _ = _quarters(square(cell[pair], g), square(cell[pair], h))
            table += RATE * step
            z += RATE * step.ravel()[cell[pair]]
    return Model(edges, tables, [(a, b, table) for (a, b), table in pairs.items()], bias)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from the labelled documents outside the held-out fold."""
    sample, rolling = labelled_sample(docs, labels, "quality", FOLDS, FOLD, rows), Rolling()
    parts = [features(part.column("text"), rolling) for batch in sample.to_batches() for part in chunks(batch)]
    return fit(np.concatenate([np.zeros((0, len(FEATURES))), *parts]), sample.column("label").to_numpy().astype(float))


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row. A null text counts as empty and is scored like other texts.

    An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            for part in chunks(batch):
                score = model.score(features(part.column("text"), rolling))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    scores = quality_scores(docs, train(docs, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select("doc_id", held_out("doc_id", FOLDS, FOLD).alias("held_out"), "score", predicted.alias("predicted"))
