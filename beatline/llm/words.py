"""Words of many texts at once, as numbers over a vocabulary of their own."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD, GAP, BREAK = 0, 1, 2
ROW = 32  # what a row counts for beside its text, so that empty texts fill a slice too


def byte_kinds(gap: Callable[[int], bool], breaks: bytes = b"") -> bytes:
    """A translation table from bytes to WORD, GAP or BREAK. A gap ends a word; a break also ends a run of words."""
    return bytes(BREAK if b in breaks else GAP if gap(b) else WORD for b in range(256))


@dataclass
class Words:
    """The words of some bytes in order: numbers into ``vocabulary``, first byte, and the run of words each is in."""

    ids: np.ndarray
    vocabulary: pa.Array
    start: np.ndarray
    run: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary."""
        return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.vocabulary.to_pylist()], np.uint64)


def read_words(data: bytes, kinds: bytes) -> Words:
    """The maximal runs of WORD bytes in ``data``."""
    kind = np.frombuffer(data.translate(kinds), np.uint8)
    inside = np.zeros(len(kind) + 2, bool)
    inside[1:-1] = kind == WORD
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(end - start)]
    letters = np.frombuffer(data, np.uint8)[inside[1:-1]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start),
                                             [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    run = np.cumsum(kind == BREAK, dtype=np.int32)[start] if len(start) else np.zeros(0, np.int32)
    return Words(words.indices.to_numpy(zero_copy_only=False), words.dictionary, start, run)


def slices(batches: Iterable[pa.RecordBatch], most: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` dealt anew into batches of about ``most`` bytes of text; a longer text stands alone."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64) + ROW)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most - size, "right")))
            if held and ends[start] - before > most - size:
                stop = start
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - before) if stop > start else 0
            if stop < len(ends) or size >= most:
                yield pa.concat_batches(held)
                held, size = [], 0
            start = stop
    if held:
        yield pa.concat_batches(held)
