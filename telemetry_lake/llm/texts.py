"""Arrow text columns as numpy arrays: bytes, words, word shingles and their 64-bit hashes.

Tasks work on chunks of a few megabytes, so memory does not grow with the number of rows in a batch;
one text longer than a chunk forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the n + 1 bounds of its texts; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts total at most ``size`` bytes, or hold a single longer text."""
    _, bounds = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


class Rolling:
    """Polynomial hashes of arbitrary byte ranges from one running sum, modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self._values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE))
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            n = max(n, CHUNK_BYTES + 1)
            inverse = pow(self.BASE, -1, 1 << 64)
            self._up = np.full(n, self.BASE, np.uint64)
            self._down = np.full(n, inverse, np.uint64)
            self._up[0] = self._down[0] = 1
            np.multiply.accumulate(self._up, out=self._up)
            np.multiply.accumulate(self._down, out=self._down)

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._powers(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; equal bytes hash alike wherever they stand."""
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def words(data: np.ndarray, bounds: np.ndarray, between: tuple[int, ...] = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and bounds of each text's words among them. Bytes ``between`` part words."""
    space = np.zeros(256, bool)
    space[list(between)] = True
    inside = ~space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, rolling: Rolling, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles as sorted hashes, end to end, and their bounds.

    Letters A-Z are lower-cased. A text of fewer than ``width`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    data, bounds = utf8(column)
    data = lower_ascii(data)
    starts, ends, per_text = words(data, bounds)
    word = rolling.ranges(rolling.sums(data), starts, ends)
    n = np.diff(per_text)
    salt = mix(np.arange(1, width + 1, dtype=np.uint64))
    rows = max(len(word) - width + 1, 0)
    runs = np.zeros(rows, np.uint64)
    for k in range(width):
        runs += mix(word[k : k + rows] ^ salt[k])
    out, sizes = [], np.zeros(len(n), np.int64)
    for i in range(len(n)):
        first, count = per_text[i], n[i]
        if count >= width:
            found = np.sort(runs[first : first + count - width + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif count:
            found = mix(word[first : first + count] ^ salt[:count]).sum(dtype=np.uint64, keepdims=True)
        else:
            continue
        sizes[i] = len(found)
        out.append(found)
    flat = np.concatenate(out) if out else np.zeros(0, np.uint64)
    return flat, np.concatenate(([0], np.cumsum(sizes)))
