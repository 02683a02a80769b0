"""Documents as training sequences of several context sizes.

Each document goes to the tier of the shortest window that holds it, so short documents are not trained in long windows
for nothing. Tiers are packed from the longest window to the shortest. What a document leaves free in its window is
filled with the longest documents that fit, mostly from shorter tiers, and the last gap with a piece cut from one. So
every sequence fills its window but for one per block of text. Sequences of one window then form training steps of
about equal work: a step's members have like attention costs, so no device waits long for another.

Tasks tokenize and pack block by block. Nothing is shuffled, and a lost task can be run again for the same result.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetry_lake.llm.texts import SPACES, chunks, utf8, words
from telemetry_lake.session import read_table

#: Context sizes in tokens, longest first.
WINDOWS = (2048, 1024, 512, 256)

#: Stands behind each document.
END_ID = 1

#: Tokens of one training step.
STEP_TOKENS = 1 << 16

#: Tokens that a task packs at once, if no document is longer.
BLOCK_TOKENS = 1 << 22

LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b".,;:!?"

#: Distinct words whose ids a task remembers.
REMEMBERED = 1 << 20

#: ids holds little-endian unsigned 32-bit token ids.
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"


class WordTokenizer:
    """Token ids of texts, each distinct word being tokenized once.

    This is right for tokenizers that drop white space and that never join letters with sentence marks.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        # Most words are plain letters. If the tokenizer changes letters one by one and keeps them together, such words can go
        # straight to its model.
        letters = LETTERS.decode()
        changed = "".join(map(self._normalized, letters))
        whole = self._tokenizer.pre_tokenizer is None or len(self._tokenizer.pre_tokenizer.pre_tokenize_str(changed)) == 1
        self._plain = whole and len(changed) == len(letters) and changed.isascii() and changed == self._normalized(letters)
        self._letters = bytes.maketrans(LETTERS, changed.encode()) if self._plain else None

    def _normalized(self, text: str) -> str:
        return self._tokenizer.normalizer.normalize_str(text) if self._tokenizer.normalizer else text

    def _ids(self, distinct: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new, other, tokens = [w for w in distinct if w not in self._known], [], self._tokenizer.model.tokenize
        for word in new:
            if self._plain and word.isalpha():
                self._known[word] = array("I", [t.id for t in tokens(word.translate(self._letters).decode())]).tobytes()
            else:
                other.append(word)
        found = self._tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        self._known.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, found))
        return [self._known[w] for w in distinct]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, with ``end_id`` behind each text, and the bounds of the texts. Null counts as empty."""
        data, bounds = utf8(column)
        starts, ends, _ = words(data, bounds)
        # A mark at a word would make another word of it, so it stands alone.
        kind = np.zeros(256, np.int8)
        kind[list(LETTERS)], kind[list(MARKS)] = 1, 2
        kind = kind[data]
        parts = np.flatnonzero(kind[:-1] + kind[1:] == 3)
        parts = parts[(kind[parts] > 0) & (kind[parts + 1] > 0)] + 1
        at = np.zeros((2, len(data) + 1), bool)
        at[0, starts] = at[1, ends] = at[:, parts] = True
        starts, ends = np.flatnonzero(at[0]), np.flatnonzero(at[1])
        per_text = np.searchsorted(starts, bounds)
        space = np.zeros(256, bool)
        space[list(SPACES)] = True
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~space[data]])]
        ).dictionary_encode()
        ids = [*self._ids(packed.dictionary.to_pylist()), array("I", [end_id]).tobytes()]
        # The end is one more word of every text.
        code = np.insert(packed.indices.to_numpy().astype(np.int64), per_text[1:], len(ids) - 1)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), np.uint32)
        stops = np.concatenate(([0], np.cumsum(size[code])))
        place = np.repeat(first[code] - stops[:-1], size[code]) + np.arange(stops[-1])
        return flat[place], stops[per_text + np.arange(len(per_text))]


def pack(sizes: np.ndarray, windows: tuple[int, ...] = WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents of these sizes to sequences.

    Returns the pieces (document, start, length, sequence, offset) in order of sequence and offset, and each sequence's
    window. All sequences but the last are full.
    """
    longest = windows[0]
    pieces: list[tuple[int, int, int, int, int]] = []
    window_of: list[int] = []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
    lengths = 0  # bit n is set while a document with n tokens left is waiting

    for doc, size in enumerate(sizes.tolist()):
        start = 0
        while size - start >= longest:
            pieces.append((doc, start, longest, len(window_of), 0))
            window_of.append(longest)
            start += longest
        if size > start:
            waiting[size - start].append((doc, start))
            lengths |= 1 << (size - start)

    for window, shorter in zip(windows, (*windows[1:], 0)):
        while lengths.bit_length() - 1 > shorter:
            offset, sequence = 0, len(window_of)
            window_of.append(window)
            while offset < window and lengths:
                gap = window - offset
                fitting = lengths & ((2 << gap) - 1)
                # Without a document that fits, the longest one is cut.
                length = (fitting or lengths).bit_length() - 1
                doc, start = waiting[length].pop()
                if not waiting[length]:
                    lengths ^= 1 << length
                taken = min(length, gap)
                if taken < length:
                    waiting[length - taken].append((doc, start + taken))
                    lengths |= 1 << (length - taken)
                pieces.append((doc, start, taken, sequence, offset))
                offset += taken
    return np.array(pieces, np.int64).reshape(-1, 5), np.array(window_of, np.int64)


def steps(pieces: np.ndarray, window: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """The training step of each sequence: equal windows, like attention costs, and sizes at most one apart."""
    cost = np.bincount(pieces[:, 3], weights=pieces[:, 2].astype(float) ** 2, minlength=len(window))
    step, used = np.zeros(len(window), np.int64), 0
    for size in np.unique(window)[::-1]:
        members = np.flatnonzero(window == size)
        members = members[np.argsort(-cost[members], kind="stable")]
        groups = -(-len(members) * int(size) // step_tokens)
        for group in np.array_split(members, groups):
            step[group] = used
            used += 1
    return step


def _packed(definition: str, end_id: int, windows: tuple[int, ...], step_tokens: int, block_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        tokenizer = WordTokenizer(definition)
        # As in Spark's own row ids, a task numbers from its partition's number times 2 ** 33.
        sequences = steps_used = TaskContext.get().partitionId() << 33
        held, tokens = [], 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps_used
            doc_id = pa.concat_arrays([d for d, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            sizes = np.concatenate([np.diff(b) for _, _, b in held])
            pieces, window = pack(sizes, windows)
            step = steps(pieces, window, step_tokens)
            first = np.cumsum(sizes) - sizes
            for some in np.array_split(pieces, len(pieces) // 10_000 + 1):
                doc, start, length, sequence, offset = some.T
                begin = first[doc] + start
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": doc_id.take(pa.array(doc)),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begin, begin + length)], pa.binary()),
                        "doc_tokens": pa.array(sizes[doc]),
                        "sequence_id": pa.array(sequence + sequences),
                        "offset": pa.array(offset),
                        "window": pa.array(window[sequence].astype(np.int32)),
                        "step": pa.array(step[sequence] + steps_used),
                    }
                )
            sequences, steps_used = sequences + len(window), steps_used + int(step.max()) + 1

        for chunk in (c for batch in batches for c in chunks(batch)):
            ids, bounds = tokenizer.encode(chunk.column("text"), end_id)
            held.append((chunk.column("doc_id"), ids, bounds))
            tokens += len(ids)
            if tokens >= block_tokens:
                yield from block()
                held, tokens = [], 0
        if held:
            yield from block()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The pieces of documents that make up training sequences, with their token ids; columns as in ``PIECES``.

    ``tokenizer`` is the path of a tokenizer definition, read here and sent to the tasks. Each document's ids are followed
    by ``end_id``; a null or empty text is that id alone. ``start`` counts the document's ids before the piece and
    ``offset`` the sequence's. Rows that share a doc_id, or have none, are packed as documents of their own. An empty table
    gives an empty result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(_packed(definition, end_id, windows, step_tokens, block_tokens), PIECES)


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless another path is given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step"
    )
