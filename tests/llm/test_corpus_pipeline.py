"""Stages of the corpus pipeline on small rows made here. All texts are made up."""

import random

import pytest

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOC)


def numbered(name, n=60):
    return [f"{name}{i}" for i in range(n)]


def test_near_copies_from_four_fifths_similarity_go(spark):
    base = numbered("w")
    near = " ".join(base[:55] + numbered("near", 5))  # 51 of 61 shingles shared
    far = " ".join(base[:50] + numbered("far", 10))  # 46 of 66
    docs = documents(spark, [(1, " ".join(base)), (2, near), (3, far)])
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_rows_that_share_an_id_go_only_for_their_own_text(spark):
    one, other = " ".join(numbered("w")), " ".join(numbered("v"))
    docs = documents(spark, [(0, one + " end"), (1, one), (1, other), (1, other), (2, other + " end"), (None, one)])
    got = sorted((r["doc_id"] or 0, r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert got == sorted([(0, one + " end"), (0, one), (1, other)])


def test_columns_of_any_name_pass_through_the_stages(spark):
    names = ["near_key", "row", "key", "leak", "sampled", "component_id", "first"]
    docs = documents(spark, [(1, " ".join(numbered("w"))), (2, " ".join(numbered("w"))), (None, None), (3, "")])
    docs = docs.selectExpr("*", *[f"'own' as {n}" for n in names], "'own' as shard", "'own' as slot")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["near_key"], r["slot"]) for r in kept.collect()) == [(i, "own", "own") for i in (0, 1, 3)]
    placed = corpus_pipeline.shard(spark, docs, "")
    assert sorted(placed.columns) == sorted(docs.columns)
    assert all(isinstance(r["shard"], int) and isinstance(r["slot"], int) and r["row"] == "own" for r in placed.collect())


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: every fifth is rude; document 301 copies 1 but for its last word; 302 holds a benchmark item."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    prose = lambda: [f"w{rng.randrange(400)}" for _ in range(60)]
    item = " ".join(numbered("question", 30))
    texts = {i: " ".join(prose() + ["dumbhead"] * (i % 5 == 0) + prose()) for i in range(1, 301)}
    texts |= {301: texts[1] + " end", 302: " ".join([*prose(), item, *prose()])}
    documents(spark, [*texts.items(), (None, None), (303, "")]).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0), 1) for i in range(1, 301)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    every = {*range(1, 304), None}
    assert every - ids(corpus_pipeline.drop_toxic(spark, docs, corpus)) == set(range(5, 301, 5))
    assert every - ids(corpus_pipeline.drop_near_duplicates(spark, docs, corpus)) == {301}
    assert every - ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)) == {302}


def test_the_whole_pipeline(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    ids = [r["doc_id"] for r in out]
    assert len(ids) == len(set(ids)) and set(ids) <= {i for i in range(1, 301) if i % 5} | {None, 303}
    places = {(r["shard"], r["slot"]) for r in out}
    assert len(places) == len(out) > 0


def test_stages_on_an_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).collect() == []
