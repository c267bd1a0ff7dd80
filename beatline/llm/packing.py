"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows. What is left
is packed best-fit decreasing: a segment tree indexed by remaining capacity
finds the tightest open window for each piece, longest pieces first.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatline.llm.store import hand_over_few, text_or_empty

#: How the vocabulary's byte-level pre-tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary file of the tokenizers library, with the same ids.

    Such files write each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes for U+0100 upwards in order.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts by a fast encoder, or by the tokenizers library where that one gives up.

    The fast one looks for word ends by backtracking and fails on very long runs of white space.
    """

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary, self.fast = vocabulary, load_encoder(vocabulary)
        self.whole: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the vocabulary's special tokens count where the text spells them."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            self.whole = self.whole or Tokenizer.from_file(self.vocabulary)
            ids = np.array(self.whole.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False)


class OpenWindows:
    """Open windows in a segment tree over remaining capacity."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        """Open a window with this much room; one without room stays closed."""
        if room:
            self.at[room].append(window)
            self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, and its room; it is closed."""
        node = self.leaves + need
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def place(lengths: np.ndarray, windows: OpenWindows, first_new: int) -> tuple[list[int], list[int], int]:
    """Best-fit-decreasing places (window, offset) for pieces, and the next unused window number."""
    at, offset = [0] * len(lengths), [0] * len(lengths)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = windows.take(need)
        if found is None:
            found = first_new, windows.length
            first_new += 1
        at[i], offset[i] = found[0], windows.length - found[1]
        windows.put(found[0], found[1] - need)
    return at, offset, first_new


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their ids and their places in sequences of ``length`` tokens.

    A document is its text's ids followed by ``end_id``; null counts as the
    empty text, which leaves the end id alone. Each row is one piece: ``start``
    counts its document's ids before it, ``ids`` holds its ids as little-endian
    unsigned 32-bit integers, ``offset`` is its place in ``sequence_id``. Each
    task packs its own documents; sequence ids are unique over all tasks. Other
    columns are not read, repeated rows are packed each, and an empty table
    gives no rows.
    """
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = Encoder(vocabulary), OpenWindows(length)
        base, new = TaskContext.get().partitionId() << 36, 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            doc, start, size, total, ids = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = np.concatenate([encoder.encode(text.as_py()), end])
                for a in range(0, len(tokens), length):
                    doc.append(doc_id)
                    start.append(a)
                    size.append(min(length, len(tokens) - a))
                    total.append(len(tokens))
                    ids.append(tokens[a:a + length].tobytes())
            at, offset, new = place(np.array(size, np.int64), windows, new)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                pa.array(ids, pa.binary()), pa.array(total, pa.int64()),
                pa.array([base + w for w in at], pa.int64()), pa.array(offset, pa.int64())],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return hand_over_few(docs).select("doc_id", text_or_empty()).mapInArrow(run, PIECES)


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids, doc_ids) from packed pieces, ready for training.

    ``ids`` joins the pieces by offset and is padded to ``length`` with
    ``pad_id``, except where the number of tokens is a power of two already.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda out, p: F.concat(out, p["ids"]))
    whole = F.col("tokens").bitwiseAND(F.col("tokens") - 1) == 0
    pad = F.lit(int(pad_id).to_bytes(4, "little").hex())
    padding = F.unhex(F.repeat(pad, F.when(whole, 0).otherwise(length - F.col("tokens")).cast("int")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), parts.alias("parts"))
            .select("sequence_id", "tokens", F.concat(joined, padding).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))
