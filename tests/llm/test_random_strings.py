"""Strings that pass as random are reported, ordinary ones are not. All strings are made up here."""

import random

from pyspark.sql import functions as F

from telemetry_lake.llm import secrets

BASE64 = secrets.ALPHABETS["base64"][1]
SCHEMA = "doc_id long, text string"


def drawn(rng, letters, n):
    return "".join(rng.choice(letters) for _ in range(n))


def test_random_strings_have_even_p_values(spark):
    rng = random.Random(1)
    rows = [(k, drawn(rng, letters, n)) for k, (_, letters) in secrets.ALPHABETS.items() for n in (24, 60, 300) for _ in range(400)]
    p = spark.createDataFrame(rows, "name string, s string").select("name", F.length("s").alias("n"), F.pow(F.lit(10.0), -secrets.surprise(F.col("s"))).alias("p"))
    for r in p.groupBy("name", "n").agg(*[F.avg((F.col("p") < x).cast("int")).alias(str(x)) for x in (0.05, 0.5)]).collect():
        assert r["0.05"] < 0.11 and 0.38 < r["0.5"] < 0.62, r


def test_few_reported_strings_are_ordinary(spark):
    rng = random.Random(2)
    words = "the river runs under old stone bridge while people walk home with fresh bread and talk about weather".split()
    ordinary = ["-".join(rng.choice(words) for _ in range(6)) for _ in range(3000)]
    ordinary += ["12345678901234567890", "abcdefghijklmnopqrstuvwxyz", "a" * 40, "0000000000000000000000001", "ABABABABABABABABABABABAB"]
    keys = [drawn(rng, BASE64, 40) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(f"see {s} here" for s in ordinary + keys)), SCHEMA)
    reported = {r["doc_id"] for r in secrets.scan(docs).filter(F.size("found") > 0).collect()}
    false = sum(i < len(ordinary) for i in reported)
    assert false <= 0.05 * len(reported) and len(reported) - false > 0.95 * len(keys)


def test_a_single_random_string_is_reported(spark):
    texts = ["key q7Zt0XbLw9RkVn3HsYc5GdJfUe2m end", "number 12345678901234567890 end"]
    got = secrets.scan(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r["doc_id"]: len(r["found"]) for r in got} == {0: 1, 1: 0}
