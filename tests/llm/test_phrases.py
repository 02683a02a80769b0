"""Phrase mining against brute force on small texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from telemetry_lake.llm import phrases


def brute(rows, longest, least, top, covered):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                count.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {p: n for p, n in count.items() if len(p[1]) > 1 and n >= least}
    out = []
    for lang in total:
        rows = []
        for (its, words), a in found.items():
            if its != lang:
                continue
            inside = any(
                m == lang and len(w) > len(words) and 100 * b >= covered * a and words in [w[i : i + len(words)] for i in range(len(w))]
                for (m, w), b in found.items()
            )
            if not inside:
                sides = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(sides))
                rows.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("counters", [phrases.COUNTERS, 400])
def test_collocations_equal_brute_force(spark, counters):
    rng, rows = random.Random(5), []
    for _ in range(200):
        words = [rng.choice(["New York", "the", "of  the", "é\t\U0001f600", "a, b", "x.\ny", "Ab cd ef gh", f"w{rng.randrange(30)}"]) for _ in range(40)]
        rows.append((" ".join(words), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" \t\n", None), ("a " * 5000, "und"), ("one", "it")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(5)
    for longest, least, top, covered in [(4, 5, 2000, 80), (3, 9, 7, 100)]:
        got = phrases.collocations(docs, longest, least, top, covered, counters).collect()
        assert sorted(map(tuple, got)) == brute(rows, longest, least, top, covered)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_no_frequent_key_leaves_a_summary():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(1000, 100_000, 4000), np.repeat(np.arange(8), 90)])
    rng.shuffle(stream)
    keys, counts, taken = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    size = len(stream) // 90 + 1
    for part in np.array_split(stream, 30):
        keys, counts, lost = phrases.summarise(np.concatenate([keys, part]), np.concatenate([counts, np.ones(len(part), np.int64)]), size)
        taken += lost
    held = dict(zip(keys.tolist(), counts.tolist()))
    assert len(held) <= size and taken < 90
    assert all(90 - taken <= held[k] <= 90 for k in range(8))
