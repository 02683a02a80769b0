"""Language-model scores by context-tree weighting over bytes.

A byte is eight yes-or-no decisions. For every decision and every context of 0 to DEPTH preceding bytes, a
Krichevsky-Trofimov estimate is learned from counts; weighting mixes the estimates of all depths, each by how well
it explained the corpus. The probability of a text is the product over its bytes and an end mark.

The model is a table, not an object: one row for each run of DEPTH + 1 bytes in the corpus. It is never held
whole. Documents are dealt into blocks of bounded size, and each block is joined with the rows of the runs and
words that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import held_out, written
from telemetry_lake.llm.texts import Rolling, chunks, lower_ascii, utf8, words
from telemetry_lake.session import read_table

#: Longest context in bytes; 6 at most, as a context and the byte after it share a 63-bit key.
DEPTH = 5

#: Runs that share this many last bytes of context are worked on together.
TOP = 2

#: Text that one task scores.
BLOCK_BYTES = 32 << 20

#: Stands before and after each text. UTF-8 never has this byte.
EDGE = 0xFF

FOLDS, FOLD = 7, 2

#: Counts that a task holds before it merges them.
MERGE = 1 << 19

#: Word keys are negative and run keys are not; the end of a text is the word of this key.
_WORD = np.uint64(1 << 63)
_END = -1


def runs(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each byte (and end mark) with its context, and the bounds of each text's keys.

    The byte is the lowest 8 bits and the byte before it the next, so a shorter context is a mask away.
    """
    n = len(bounds) - 1
    size = np.diff(bounds)
    wide = np.full(len(data) + n * (depth + 1), EDGE, np.uint8)
    wide[np.arange(len(data)) + np.repeat(np.arange(n) * (depth + 1) + depth, size)] = data
    key = np.zeros(len(wide) - depth, np.int64) if n else np.zeros(0, np.int64)
    for k in range(depth + 1):
        key |= wide[depth - k : len(wide) - k].astype(np.int64) << (8 * k)
    out = np.concatenate(([0], np.cumsum(size + 1)))
    return key[np.arange(out[-1]) + np.repeat(np.arange(n) * depth, size + 1)], out


def word_keys(data: np.ndarray, bounds: np.ndarray, rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word, and the bounds of each text's words."""
    data = lower_ascii(data)
    starts, ends, per_text = words(data, bounds)
    return (rolling.ranges(rolling.sums(data), starts, ends) | _WORD).view(np.int64), per_text


def merged(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All keys once, in order, with the sum of their counts."""
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    return key[first], np.add.reduceat(np.concatenate(times)[order], first)


def _counts(depth: int):
    """Every key of a block with its count in the training texts, 0 for keys of held-out texts alone.

    Texts pass through one by one. Counts are merged whenever as many new ones wait as are held, so a task needs memory for the
    distinct keys of its block only.
    """

    def run(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, keys, times, held = Rolling(), [np.array([_END])], [np.zeros(1, np.int64)], MERGE
        for batch in block:
            number = batch.column("block")[0].as_py()
            for part in chunks(batch, size=1 << 20):
                data, bounds = utf8(part.column("text"))
                learn = ~part.column("held_out").to_numpy(zero_copy_only=False)
                keys.append(np.array([_END]))
                times.append(np.array([learn.sum()]))
                for key, per_text in (runs(data, bounds, depth), word_keys(data, bounds, rolling)):
                    learned = np.repeat(learn, np.diff(per_text))
                    for chosen, factor in ((learned, 1), (~learned, 0)):
                        found, n = np.unique(key[chosen], return_counts=True)
                        keys.append(found)
                        times.append(n * factor)
                if sum(map(len, keys)) > 2 * held:
                    key, count = merged(keys, times)
                    keys, times, held = [key], [count], max(MERGE, len(key))
        key, count = merged(keys, times)
        for at in range(0, len(key), MERGE):
            some = slice(at, at + MERGE)
            number_of = np.full(len(key[some]), number, np.int32)
            yield pa.RecordBatch.from_pydict({"block": number_of, "key": key[some], "count": count[some]})

    return run


def _log_gamma(x, log):
    """Stirling's series, moved up by 4 where it is exact to 7 digits; for columns or arrays, with their ``log``."""
    y = x + 4
    series = (y - 0.5) * log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - log(x * (x + 1) * (x + 2) * (x + 3))


def _estimate(n, ones, log):
    """Log probability of a node's decisions under its own Krichevsky-Trofimov estimate."""
    return _log_gamma(ones + 0.5, log) + _log_gamma(n - ones + 0.5, log) - _log_gamma(n + 1, log) - float(np.log(np.pi))


_HALF = float(np.log(0.5))


class Subtree:
    """The nodes of all runs that end in the same TOP bytes of context, from the longest contexts up.

    A node is a context and a path, the bits of the coming byte decided so far behind a leading 1.
    """

    def __init__(self, key: np.ndarray, count: np.ndarray, depth: int) -> None:
        level = np.arange(8)[:, None]
        byte = key & 255
        self.bit = (byte >> (7 - level)) & 1
        nodes = ((key >> 8) << 8) | (1 << level) | (byte >> (8 - level))
        self.node, at = np.unique(nodes, return_inverse=True)
        self.leaf = at.reshape(nodes.shape)
        times = np.broadcast_to(count, nodes.shape)
        n = np.bincount(at.ravel(), times.ravel(), len(self.node))
        ones = np.bincount(at.ravel(), (times * self.bit).ravel(), len(self.node))
        weighted = np.where(n > 0, _estimate(n, ones, np.log), 0.0)
        self.levels = [(n, ones, np.ones(len(n)), None)]
        for d in range(depth - 1, TOP - 1, -1):
            self.node, parent = np.unique(self.node & ((1 << 8 * (d + 1)) - 1), return_inverse=True)
            n, ones, deeper = (np.bincount(parent, x, len(self.node)) for x in (n, ones, weighted))
            own = np.where(n > 0, _estimate(n, ones, np.log), 0.0)
            weighted = np.logaddexp(own, deeper) + _HALF
            self.levels.append((n, ones, np.exp(own + _HALF - weighted), parent))
        self.n, self.ones, self.weighted = n, ones, weighted

    def values(self, left: np.ndarray, mixed: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's byte, given what the shorter contexts pass to ``self.node``."""
        for n, ones, stop, parent in reversed(self.levels):
            one = (ones + 0.5) / (n + 1)
            before = np.where(n > 0, mixed + left * one, before)
            mixed, left = mixed + left * stop * one, left * (1 - stop)
            if parent is not None:
                left, mixed, before = left[parent], mixed[parent], before[parent]
        chance = before[self.leaf]
        return np.log10(np.where(self.bit == 1, chance, 1 - chance)).sum(0)


def _subtrees(depth: int):
    def run(group: pa.Table) -> pa.Table:
        tree = Subtree(group.column("key").to_numpy(), group.column("count").to_numpy(), depth)
        return pa.table(
            {"context": tree.node >> 8, "path": (tree.node & 255).astype(np.int32), "n": tree.n, "ones": tree.ones, "weighted": tree.weighted}
        )

    return run


def _values(depth: int):
    def run(group: pa.Table, above: pa.Table) -> pa.Table:
        key = group.column("key").to_numpy()
        tree = Subtree(key, group.column("count").to_numpy(), depth)
        order = np.argsort(above.column("path").to_numpy())  # one context, so paths order the nodes
        given = [above.column(c).to_numpy()[order] for c in ("left", "mixed", "before")]
        return pa.table({"key": key, "value": tree.values(*given)})

    return run


def tree_scores(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``key, value``: log10 of the probability of each key's byte after its context, from ``key, count``.

    A context that the training texts lack adds nothing: the longest one they have decides with those below it.
    Subtrees below TOP bytes of context are independent, so each is one group; the few nodes above them are tables.
    """
    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * TOP) - 1).alias("ending")
    runs = counts.select("key", "count", ending)
    nodes = runs.groupBy("ending").applyInArrow(_subtrees(depth), "context long, path int, n double, ones double, weighted double")
    levels = [written(nodes, f"depth-{TOP}")]
    for d in range(TOP - 1, -1, -1):
        shorter = F.col("context").bitwiseAND((1 << 8 * d) - 1).alias("context")
        nodes = levels[-1].groupBy(shorter, "path").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        nodes = nodes.withColumn("own", F.when(F.col("n") > 0, _estimate(F.col("n"), F.col("ones"), F.log)).otherwise(0.0))
        both = F.greatest("own", "deeper") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("deeper")))) + _HALF
        nodes = nodes.withColumn("weighted", both).withColumn("stop", F.exp(F.col("own") + _HALF - both))
        levels.append(written(nodes, f"depth-{d}"))
    # From the empty context down: ``left`` is the weight still to give, ``mixed`` the probability mass given so far.
    above = levels[-1].withColumn("left", F.lit(1.0)).withColumn("mixed", F.lit(0.0)).withColumn("before", F.lit(0.5))
    for d, nodes in enumerate(reversed(levels[:-1])):
        one = (F.col("ones") + 0.5) / (F.col("n") + 1)
        above = above.select(
            F.col("context").alias("parent"),
            "path",
            (F.col("left") * (1 - F.col("stop"))).alias("left"),
            (F.col("mixed") + F.col("left") * F.col("stop") * one).alias("mixed"),
            F.when(F.col("n") > 0, F.col("mixed") + F.col("left") * one).otherwise(F.col("before")).alias("before"),
        )
        parent = F.col("context").bitwiseAND((1 << 8 * d) - 1)
        above = nodes.withColumn("parent", parent).join(above, ["parent", "path"]).drop("parent")
    above = above.select(F.col("context").alias("ending"), "path", "left", "mixed", "before")
    return runs.groupBy("ending").cogroup(above.groupBy("ending")).applyInArrow(_values(depth), "key long, value double")


def _score(depth: int, tokens: int, distinct: int):
    """Scores of a block's texts from the values of its keys."""

    def run(block: pa.Table, values: pa.Table) -> pa.Table:
        key, value = (values.column(c).to_numpy() for c in ("key", "value"))
        order = np.argsort(key)
        key, value = key[order], value[order]
        rolling, out = Rolling(), []
        total = np.log10(tokens + distinct + 1.0)
        end = value[np.searchsorted(key, _END)]

        def sums(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.bincount(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), x, minlength=len(bounds) - 1)

        for batch in block.to_batches():
            for part in chunks(batch):
                data, bounds = utf8(part.column("text"))
                found, per_text = runs(data, bounds, depth)
                score = sums(value[np.searchsorted(key, found)], per_text)
                found, per_text = word_keys(data, bounds, rolling)
                count = value[np.searchsorted(key, found)]
                n = np.diff(per_text) + 1
                known = sums(count > 0, per_text).astype(np.int64) + int(end > 0)
                base = sums(np.log10(count + 1), per_text) + np.log10(end + 1) - n * total
                out.append(
                    pa.table(
                        {
                            "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": n, "n_known": known,
                            "train_tokens": np.full(len(n), tokens), "base_score": base, "score": score,
                            "bits_per_byte": -score / np.log10(2) / (np.diff(bounds) + 1),
                        }
                    )
                )
        return pa.concat_tables(out)

    return run


_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "bits_per_byte double"
)


def score_texts(docs: DataFrame, held: Column, depth: int = DEPTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its log10 probability (``score``) and code length in bits per byte.

    The model learns from rows for which ``held`` is false. ``base_score`` is the log10 probability under add-one
    word frequencies, with n_tokens, n_known and train_tokens behind it. A null text counts as empty and has its end
    mark alone. Without training rows every byte costs 8 bits. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // block_bytes + 1)).cast("int")
    dealt = docs.select("doc_id", "text", F.coalesce(held, F.lit(False)).alias("held_out"), block.alias("block"))
    keys = written(dealt.groupBy("block").applyInArrow(_counts(depth), "block int, key long, count long"), "keys")
    counts = written(keys.groupBy("key").agg(F.sum("count").alias("count")), "counts")
    known = counts.filter("key < 0 and count > 0").agg(F.sum("count"), F.count("*")).first()
    values = tree_scores(counts.filter("key >= 0"), depth)
    values = values.union(counts.filter("key < 0").select("key", F.col("count").cast("double")))
    values = keys.select("block", "key").join(values, "key")
    scores = dealt.groupBy("block").cogroup(values.groupBy("block"))
    return scores.applyInArrow(_score(depth, known[0] or 0, known[1]), _SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of those outside the held-out fold."""
    return score_texts(read_table(spark, folder, "documents"), held_out("doc_id", FOLDS, FOLD))
