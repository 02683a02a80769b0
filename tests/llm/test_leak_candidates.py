"""Common phrases don't pair every document with every benchmark item, and no leak is missed for it. All texts are made up here."""

import random

from telemetry_lake.llm import decontamination

OPENING = "which of the following is the best answer to the question about"


def test_items_with_a_common_opening(spark):
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice("abcdefghijklmnop") + rng.choice("aeiou") + rng.choice("rstlmn") for _ in range(n))
    items = [f"{OPENING} {some(20)}" for _ in range(60)]
    texts = [f"{OPENING} {some(20)}" for _ in range(150)] + [f"So {some(9)} {items[i]} {some(5)}" for i in range(0, 60, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    keys = docs.selectExpr("doc_id", "xxhash64(doc_id, text) key")
    assert {(r["doc_id"], r["item_id"]) for r in keys.join(found, "key").collect()} == {(150 + k, i) for k, i in enumerate(range(0, 60, 7))}


def test_only_documents_with_a_rare_window_are_candidates(spark):
    # Windows 0-7 are common to all items; each has two of its own. A document with 8 of 10 may lack both of these.
    wanted = [(item, at, at if at < 8 else 100 * item + at) for item in range(1, 21) for at in range(10)]
    found = [(1, at) for at in range(8)] + [(2, 508), (3, 0)]
    got = decontamination.candidates(
        spark.createDataFrame(found, "key long, template long"), spark.createDataFrame(wanted, "item long, item_at int, template long"), 0.9)
    assert {tuple(r) for r in got.collect()} == {(2, 5)}
    every = decontamination.candidates(
        spark.createDataFrame(found, "key long, template long"), spark.createDataFrame(wanted, "item long, item_at int, template long"), 0.8)
    assert {(1, item) for item in range(1, 21)} <= {tuple(r) for r in every.collect()}
