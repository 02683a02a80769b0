"""The index that finds repeated passages takes little memory for the text it holds."""

import tracemalloc

import numpy as np
import pyarrow as pa

from telemetry_lake.llm import repeats
from telemetry_lake.llm.texts import Rolling


def pieces(grams, size):
    """A piece of ``size`` letters around each given gram; those of one gram are equal."""
    texts = [np.random.default_rng(gram).integers(97, 123, size).astype(np.uint8).tobytes() for gram in grams]
    n = len(grams)
    return pa.RecordBatch.from_pydict(
        {"key": np.arange(n), "base": np.zeros(n, np.int64), "gram": np.array(grams), "text": pa.array(texts, pa.binary())}
    )


def test_matching_takes_few_bytes_for_each_byte_of_text():
    rng = np.random.default_rng(4)
    source = rng.integers(97, 123, 2000).astype(np.uint8)
    texts = [np.append(source[start : start + 700], np.uint8(0)) for start in rng.integers(0, 1300, 600)]
    text, owner = np.concatenate(texts), np.repeat(np.arange(600, dtype=np.int32), 701)
    rolling = Rolling()
    rolling.sums(text)
    tracemalloc.start()
    found = repeats.longest_matches(text, owner, rolling, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found >= 400).any()
    assert peak < 45 * len(text)


def test_an_index_outgrows_its_limit_only_for_a_single_gram(monkeypatch):
    sizes, matches = [], repeats.longest_matches

    def noted(text, *rest):
        sizes.append(np.count_nonzero(text))
        return matches(text, *rest)

    monkeypatch.setattr(repeats, "longest_matches", noted)
    # Grams 1 and 2 fit together, 3 would exceed the limit with them, 4 exceeds it alone and goes on in the second batch.
    batches = [pieces([1, 1, 2, 2, 3, 3, 3, 4, 4, 4], 100), pieces([4, 4, 4, 4, 5], 100)]
    assert sum(b.num_rows for b in repeats._match(40, 600)(iter(batches))) == 14
    assert sizes == [400, 300, 700, 100]
