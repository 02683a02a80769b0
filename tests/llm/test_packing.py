"""Packing gives back every document's own tokens, in full windows."""

import os

import numpy as np
from tokenizers import Tokenizer

from telemetry_lake.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_can_be_put_together_again(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "Ünḯ ́x 日本 <|endoftext|> don't... a.b,c? x.'s 'll!é é.́ \x00\x1c \U0001f600 it's" * 3), (-5, "word " * 30_000)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumns({"ids": docs.doc_id, "window": docs.text}).repartition(3)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = packing.pack_documents(docs, PATH, block_tokens=60_000).collect()

    plain, parts, sequences = Tokenizer.from_file(PATH), {}, {}
    for p in pieces:
        parts.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert parts.keys() == texts.keys()
    for doc_id, text in texts.items():
        want = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        mine = sorted(parts[doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in mine) == want
        assert all(p.doc_tokens == len(want) // 4 and 4 * p.length == len(p.ids) for p in mine)
        assert [p.start for p in mine] == [sum(q.length for q in mine[:i]) for i in range(len(mine))]
    open_windows = 0
    for members in sequences.values():
        members.sort(key=lambda p: p.offset)
        assert [p.offset for p in members] == [sum(q.length for q in members[:i]) for i in range(len(members))]
        assert len({(p.window, p.step) for p in members}) == 1
        open_windows += sum(p.length for p in members) < members[0].window
    assert open_windows <= sum(p.length for p in pieces) // 60_000 + 3


def test_short_documents_stay_in_short_windows_and_long_gaps_are_filled():
    pieces, window = packing.pack(np.array([2048, 5000, 1500, 548, 900, 124, 200, 56, 256]))
    by_sequence = {s: [tuple(p[:3]) for p in pieces.tolist() if p[3] == s] for s in range(len(window))}
    assert [2048, 2048, 2048, 2048] == window[:4].tolist()
    assert by_sequence[3] == [(2, 0, 1500), (3, 0, 548)]
    assert sum(p[2] for p in pieces.tolist()) == 2048 + 5000 + 1500 + 548 + 900 + 124 + 200 + 56 + 256
    pieces, window = packing.pack(np.array([250, 6, 130, 126]))
    assert window.tolist() == [256, 256] and len(pieces) == 4


def test_steps_hold_sequences_of_one_window_and_like_cost():
    rng = np.random.default_rng(1)
    pieces, window = packing.pack(rng.integers(1, 3000, 4000))
    step = packing.steps(pieces, window, 16_384)
    cost = np.bincount(pieces[:, 3], weights=pieces[:, 2].astype(float) ** 2)
    ranges = {}
    for s in np.unique(step):
        members = np.flatnonzero(step == s)
        assert len(set(window[members])) == 1 and window[members].sum() <= 16_384
        ranges.setdefault(window[members[0]], []).append((cost[members].min(), cost[members].max()))
    for spans in ranges.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_an_empty_table_gives_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
