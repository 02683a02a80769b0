"""Runs of repeated words against brute force, on word sequences made up here."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from telemetry_lake.llm import periodic_runs


def brute(words, least=6, repeats=4):
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            a, length = start - period, i - start + period
            if length >= max(least, repeats * period) and not any(
                all(words[k] == words[k - q] for k in range(a + q, a + length)) for q in range(1, period)
            ):
                found.append((a, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequence(rng):
    """Random words, with blocks that repeat, themselves made of repeated parts."""
    words = []
    while len(words) < rng.choice([5, 40, 120]):
        block = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        if rng.random() < 0.3:
            block = block * 4 + [rng.choice("abcd")]
        repeated = block * rng.choice([1, 1, 4, 5, 9])
        words += repeated[: len(repeated) - rng.randrange(len(block))]
    return words


def test_find_runs_equals_brute_force():
    rng = random.Random(4)
    for _ in range(3000):
        words = sequence(rng)
        assert periodic_runs.find_runs([ord(w) for w in words]) == brute(words)
    words = list("b" + "a" * 15 + ("b" + "a" * 12) * 3 + "b" + "a" * 10)
    assert periodic_runs.find_runs([ord(w) for w in words]) == brute(words)


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_collapsed_texts_and_summary_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [rng.choice(["", " ", "\n"]).join([""] + [w + rng.choice([" ", "\t\r\n"]) for w in sequence(rng)]) for _ in range(200)]
    texts += [None, "", " \n\t", "é " * 20, "x", "no no no no no no", "a b " * 40_000, " ".join(str(i) for i in range(5000))]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "z " * 9, None, None), (3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    want = {}
    for doc_id, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 80_000, 2)] if len(words) == 80_000 else brute(words) if len(words) < 5000 else []
        want[doc_id] = len(words), runs, collapsed(words, runs)
    for r in got:
        assert (r.n_words, [tuple(run) for run in r.runs], r.collapsed) == want[r.doc_id]
    for r in periodic_runs.run_summary(docs).collect():
        _, runs, text = want[r.doc_id]
        assert r.n_runs == len(runs) and r.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if runs else None
        assert (r.start, r.length, r.period, r.exponent_milli) == (*best, milli)
    assert periodic_runs.run_summary(docs.limit(0)).collect() == []


def test_fewer_than_four_periods_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), repeats=3)
