"""Passages that repeat the same words over and over, and texts without the repetitions.

A run is a stretch of words with a period: words that far apart are the same. It has at least ``REPEATS`` periods and
``LEAST`` words, and no word beside it continues it.

The suffix automaton of a word sequence has a state for each set of word strings that end at the same places, and its
suffix links form a tree. Each word in turn colours the way from its state to the root with its own position, as the
access operation of a link-cut tree does. The colours it finds there are the last ends of ever shorter strings that now end
again. A string as long as three times the distance to its last end closes a run, if the next word doesn't go on. Ways are
kept by heavy paths, each with a stack of its colours, so a text of n words takes some n log n steps.

Words of a run stand in triples that occur at least three times in the text. Few other words do, so automata are only built for
stretches of such triples, which hold every run whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_lake.llm.texts import Rolling, chunks, mix, utf8, words

#: Words of the shortest run.
LEAST = 6

#: Periods of the shortest run. The search relies on four or more.
REPEATS = 4

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(sequence: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length of the longest string and suffix link of each state, and the state of each prefix. State 0 is the root."""
    length, link, onward = [0], [-1], [{}]
    last, prefixes = 0, []
    for word in sequence:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        onward.append({})
        at = last
        while at >= 0 and word not in onward[at]:
            onward[at][word] = new
            at = link[at]
        if at >= 0:
            target = onward[at][word]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                # Only the shorter strings of the target end here too, so they get a state of their own.
                part = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                onward.append(onward[target].copy())
                link[target] = link[new] = part
                while at >= 0 and onward[at].get(word) == target:
                    onward[at][word] = part
                    at = link[at]
        last = new
        prefixes.append(new)
    return length, link, prefixes


def heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top state of each state's path; a path goes on to the child with the most states below it."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    below, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order[1:]):
        above = link[state]
        below[above] += below[state]
        if not heavy[above] or below[state] > below[heavy[above]]:
            heavy[above] = state
    top = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def find_runs(sequence: list[int], least: int = LEAST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and least period of all runs, by start and period."""
    length, link, prefixes = suffix_automaton(sequence)
    top = heavy_paths(length, link)
    # Each path's colours from its lower end to its top: the length of a colour's lowest state, and the colour.
    colours: dict[int, list[tuple[int, int]]] = {}
    found = []
    for i, state in enumerate(prefixes):
        closed: dict[int, int] = {}
        while state:
            path, depth = top[state], length[state]
            stack = colours.setdefault(path, [])
            while stack:
                low, end = stack[-1]
                again, period = min(low, depth), i - end
                if again >= (repeats - 1) * period and again + period >= least and again > closed.get(period, 0):
                    closed[period] = again
                if low <= depth:
                    stack.pop()
                if low >= depth:
                    break
            stack.append((depth, i))
            state = link[path]
        for period, again in closed.items():
            if i + 1 == len(sequence) or sequence[i + 1] != sequence[i + 1 - period]:
                found.append((i + 1 - again - period, again + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def stretches(code: np.ndarray, row: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Where every triple of words occurs at least three times in its text, over ``least`` words or more."""
    if len(code) < least:
        return
    triple = mix(row[2:].astype(np.uint64)) + mix(mix(mix(code[:-2]) + code[1:-1]) + code[2:])
    _, same, count = np.unique(triple, return_inverse=True, return_counts=True)
    often = np.concatenate(([False], (count[same] >= 3) & (row[2:] == row[:-2]), [False])).astype(np.int8)
    change = np.diff(often)
    for start, end in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()):
        if end + 2 - start >= least:
            yield start, end + 2


def _runs(least: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for chunk in (c for batch in batches for c in chunks(batch)):
            data, bounds = utf8(chunk.column("text"))
            starts, ends, per_text = words(data, bounds)
            row = np.repeat(np.arange(chunk.num_rows), np.diff(per_text))
            code = rolling.ranges(rolling.sums(data), starts, ends)
            runs: list[list[dict[str, int]]] = [[] for _ in range(chunk.num_rows)]
            kept = np.ones(len(starts), bool)
            for a, b in stretches(code, row, least):
                spelled = [data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b])]
                number = {w: i for i, w in enumerate(dict.fromkeys(spelled))}
                for start, length, period in find_runs([number[w] for w in spelled], least, repeats):
                    kept[a + start + period : a + start + length] = False
                    first = a + start - int(per_text[row[a]])
                    runs[row[a]].append({"start": first, "length": length, "period": period})
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": chunk.column("doc_id"),
                    "n_words": pa.array(np.diff(per_text)),
                    "runs": pa.array(runs, _RUN),
                    "collapsed": joined(data, starts, ends, row, kept, chunk.num_rows),
                }
            )

    return run


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, kept: np.ndarray, rows: int) -> pa.Array:
    """Each text's kept words with one space between them."""
    starts, ends, row = starts[kept], ends[kept], row[kept]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    # White space follows every word but the last of its text, and becomes the space behind it.
    gaps = ends[:-1][row[1:] == row[:-1]]
    inside[gaps] = True
    data = data.copy()
    data[gaps] = 0x20
    size = np.bincount(row, weights=ends - starts + 1, minlength=rows).astype(np.int64)
    size -= size > 0
    offsets = np.concatenate(([0], np.cumsum(size)))
    texts = pa.Array.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return texts.cast(pa.string())


def collapse_runs(docs: DataFrame, least: int = LEAST, repeats: int = REPEATS) -> DataFrame:
    """Per row: doc_id, n_words, runs (start, length and period in words) and the text without repetitions.

    Spaces, tabs and line breaks part words. Of each run, the first period stays. The ``collapsed`` text has one space between
    words. ``repeats`` is four or more. A null text counts as empty and has no runs; repeated rows each get a result. An empty
    table gives an empty result.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods can't be told apart by their last ends")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_runs(least, repeats), RUNS)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row: the number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times the number of periods, rounded down. Of runs with equally many, the first counts,
    then the one with the shortest period.
    """
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
