"""Scores of the context tree against a plain recursive one, on short texts made up here."""

import math
import random
from collections import Counter

import pytest

from telemetry_lake.llm import context_tree

EDGE = context_tree.EDGE


def symbols(text, depth):
    """Each byte and the end mark with the bytes before it, newest first."""
    data = [EDGE] * depth + list(text.encode()) + [EDGE]
    return [(data[i], tuple(data[i - depth : i][::-1])) for i in range(depth, len(data))]


class Tree:
    """Counts of each decision (the bits of a byte so far) in every context of up to ``depth`` bytes."""

    def __init__(self, texts, depth):
        self.depth, self.n, self.ones, self.below = depth, Counter(), Counter(), {}
        for text in texts:
            for byte, context in symbols(text, depth):
                for path, bit in decisions(byte):
                    for d in range(depth + 1):
                        self.n[context[:d], path] += 1
                        self.ones[context[:d], path] += bit
                        if d < depth:
                            self.below.setdefault((context[:d], path), set()).add(context[: d + 1])

    def own(self, node):
        n, ones = self.n[node], self.ones[node]
        return math.lgamma(ones + 0.5) + math.lgamma(n - ones + 0.5) - math.lgamma(n + 1) - math.log(math.pi)

    def weighted(self, node):
        if len(node[0]) == self.depth:
            return self.own(node)
        deeper = sum(self.weighted((context, node[1])) for context in self.below[node])
        return math.log(0.5 * math.exp(self.own(node)) + 0.5 * math.exp(deeper))

    def one(self, context, path, d=0):
        node = context[:d], path
        chance = (self.ones[node] + 0.5) / (self.n[node] + 1)
        if d == self.depth or not self.n[context[: d + 1], path]:
            return chance
        stop = 0.5 * math.exp(self.own(node) - self.weighted(node))
        return stop * chance + (1 - stop) * self.one(context, path, d + 1)


def decisions(byte):
    return [((1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1) for k in range(8)]


@pytest.mark.parametrize("block_bytes", [context_tree.BLOCK_BYTES, 60])
def test_scores_equal_a_recursive_tree(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(context_tree, "MERGE", 50)
    rng, depth = random.Random(7), 3
    texts = ["".join(rng.choice(["ab", "ba", "c ", "é"]) for _ in range(rng.randrange(8))) for _ in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in context_tree.score_texts(docs, docs.doc_id >= 18, depth, block_bytes).collect()}
    tree = Tree(texts[:18], depth)
    words = Counter(w for t in texts[:18] for w in [*t.split(), None])
    for i, text in enumerate(texts):
        want = 0.0
        for byte, context in symbols(text, depth):
            for path, bit in decisions(byte):
                one = tree.one(context, path) if tree.n[(), path] else 0.5
                want += math.log10(one if bit else 1 - one)
        assert got[i].score == pytest.approx(want, abs=1e-4)
        tokens = [*text.split(), None]
        base = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (i >= 18, len(tokens), sum(words[w] > 0 for w in tokens))
        assert got[i].train_tokens == words.total()
