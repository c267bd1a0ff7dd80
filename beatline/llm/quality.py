"""Text quality from a factorisation machine.

A text's features are its hashed words, statistics of its structure, and
numbers that come with it. The machine weighs each feature and, by low-rank
factors, each pair of features. The pairs' sum is half of the square of the
factors' sum less the sum of their squares, so a text is scored in time linear
in its number of features.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.words import byte_kinds, read_words, slices

SLOTS = 2**18  # hashed words; the slots after them are for structure and metadata
LEVELS = 24  # each statistic falls into one of so many levels
SLICE = 8_000_000  # bytes of text handled at a time

KINDS = byte_kinds(lambda b: b < 128 and not chr(b).isalnum())
#: Kinds of bytes whose share of a text is a feature.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:!?'\"()-", b"!", b"#$%&*+/<=>@[\\]^_`{|}~"]
STATISTICS = len(CLASSES) + 6
_LINE = byte_kinds(lambda b: b in b"\n\r")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Features:
    """The features of some texts: slot and value, text after text; ``first`` is where each text's begin."""

    slots: np.ndarray
    values: np.ndarray
    first: np.ndarray


def _distinct_share(doc: np.ndarray, key: np.ndarray, docs: int) -> np.ndarray:
    """Per document, how many different keys (64-bit hashes) it has for each key."""
    marked = np.sort(doc.astype(np.uint64) << np.uint64(40) | key >> np.uint64(24))
    new = np.r_[True, marked[1:] != marked[:-1]][:len(doc)]
    distinct = np.bincount((marked[new] >> np.uint64(40)).astype(np.int64), minlength=docs)
    return distinct / np.maximum(np.bincount(doc, minlength=docs), 1)


def _structure(data: bytes, begins: np.ndarray, doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Statistics of each text, each from 0 to 1, from its bytes and the hashes of its words."""
    docs, size = len(begins) - 1, np.maximum(np.diff(begins) - 1, 1)
    shares = []
    for kind in CLASSES:
        marked = np.frombuffer(data.translate(bytes(b in kind for b in range(256))), np.uint8)
        shares.append(np.add.reduceat(marked, begins[:-1], dtype=np.int32) / size)
    lines = read_words(data, _LINE)
    line_doc = np.searchsorted(begins, lines.start, "right") - 1
    n = np.maximum(np.bincount(doc, minlength=docs), 1)
    inner = doc[1:] == doc[:-1]
    pair = (word[:-1] * _MIX + word[1:])[inner]
    again = np.bincount(doc[1:][inner & (word[1:] == word[:-1])], minlength=docs) / n
    return np.c_[np.sqrt(np.minimum(np.array(shares), 1)).T, np.minimum(size / n / 24, 1), np.minimum(np.log2(size) / 20, 1),
                 _distinct_share(doc, word, docs), _distinct_share(doc[1:][inner], pair, docs), again,
                 _distinct_share(line_doc, lines.hashes()[lines.ids], docs)]


def read_features(texts: list[bytes], metadata: np.ndarray) -> Features:
    """The features of texts and of the numbers (a row per text, NaN where unknown) that come with them."""
    data = b"\n".join(texts) + b"\n"
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    words = read_words(data.lower(), KINDS)
    doc = np.searchsorted(begins, words.start, "right") - 1
    word = words.hashes()[words.ids]
    pairs, times = np.unique(doc * SLOTS + (word % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
    word_doc, slot = np.divmod(pairs, SLOTS)
    value = np.log1p(times)
    value /= np.sqrt(np.bincount(word_doc, value ** 2, len(texts)))[word_doc]
    numbers = np.log2(1 + np.maximum(metadata, 0)) / 40
    stats = np.c_[_structure(data, begins, doc, word), numbers]
    level = np.where(np.isnan(stats), LEVELS - 1, np.minimum(np.nan_to_num(stats) * (LEVELS - 1), LEVELS - 2)).astype(np.int64)
    level += SLOTS + LEVELS * np.arange(stats.shape[1])
    of = np.r_[word_doc, np.repeat(np.arange(len(texts)), stats.shape[1])]
    order = np.argsort(of, kind="stable")
    return Features(np.r_[slot, level.reshape(-1)][order], np.r_[value, np.ones(level.size)][order].astype(np.float32),
                    np.searchsorted(of[order], np.arange(len(texts))))


@dataclass
class Machine:
    """Bias, a weight and ``rank`` factors per slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log odds, and its features' factors summed."""
        own = self.factors[x.slots] * x.values[:, None]
        total = np.add.reduceat(own, x.first)
        pairs = (total ** 2 - np.add.reduceat(own ** 2, x.first)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[x.slots] * x.values, x.first) + pairs, total

    def scores(self, x: Features) -> np.ndarray:
        """Each text's chance of label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margins(x)[0].astype(float), -30, 30)))


def fit(x: Features, label: np.ndarray, weight: np.ndarray, statistics: int, rank: int = 8, epochs: int = 12,
        batch: int = 256, rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """A machine for labelled texts by adaptive gradient steps; ``weight`` says how many texts each stands for.

    With one label only, every text scores as that label.
    """
    rng, size = np.random.default_rng(11), SLOTS + LEVELS * statistics
    machine = Machine(0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, rank)).astype(np.float32))
    if len(set(label.tolist())) < 2:
        return Machine(30.0 if len(label) and label[0] else -30.0, machine.weights, np.zeros_like(machine.factors))
    seen, seen_factors, seen_bias = np.full(size, 1e-4), np.full((size, rank), 1e-4), 1e-4
    ends = np.r_[x.first[1:], len(x.slots)]
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for docs in np.split(order, range(batch, len(order), batch)):
            length = ends[docs] - x.first[docs]
            first = np.cumsum(length) - length
            at = np.repeat(x.first[docs] - first, length) + np.arange(length.sum())
            part = Features(x.slots[at], x.values[at], first)
            margin, total = machine.margins(part)
            error = weight[docs] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[docs]) / weight[docs].mean()
            pull = np.repeat(error, length) * part.values
            slots, number = np.unique(part.slots, return_inverse=True)
            slope = np.bincount(number, pull) / len(docs) + decay * machine.weights[slots]
            inner = np.repeat(total, length, 0) - machine.factors[part.slots] * part.values[:, None]
            bend = np.stack([np.bincount(number, pull * column) for column in inner.T], 1) / len(docs)
            bend += decay * machine.factors[slots]
            seen[slots] += slope ** 2
            seen_factors[slots] += bend ** 2
            machine.weights[slots] -= rate * slope / np.sqrt(seen[slots])
            machine.factors[slots] -= rate * bend / np.sqrt(seen_factors[slots])
            seen_bias += error.mean() ** 2
            machine.bias -= float(rate * error.mean() / seen_bias ** 0.5)
    return machine


def _features(metadata: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Features]]:
    """Slices of rows with the features of their ``text`` and metadata columns."""
    for batch in slices(batches, SLICE):
        numbers = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in metadata]
        yield batch, read_features(batch.column("text").to_pylist(), np.array(numbers).reshape(len(metadata), len(batch)).T)


def _input(metadata: list[str], text: Column) -> list[Column]:
    return [text.cast("binary").alias("text"), *[F.col(c).cast("double").alias(c) for c in metadata]]


def learn(docs: DataFrame, labels: DataFrame, metadata: list[str], most: int = 3_000) -> Machine:
    """A machine from at most ``most`` labelled documents of each label, chosen by a hash of doc_id.

    ``labels`` is (doc_id, quality); labels other than 0 and 1 are not used.
    Features are read in parallel; one task fits the machine to them.
    """
    known = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.max("quality").alias("_label")))
    sizes = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("_label = 0").orderBy(*by_hash).limit(most).unionByName(
        known.where("_label = 1").orderBy(*by_hash).limit(most))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _features(metadata, batches):
            ends = np.r_[x.first, len(x.slots)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("_label"),
                pa.ListArray.from_arrays(ends, pa.array(x.slots, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(x.values, pa.float32()))],
                names=["doc_id", "label", "slots", "values"])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"label": [], "slots": [], "values": []}), *batches])
        label = rows["label"].to_numpy(int)
        x = Features(np.concatenate([np.zeros(0, np.int64), *rows["slots"]]).astype(np.int64),
                     np.concatenate([np.zeros(0, np.float32), *rows["values"]]).astype(np.float32),
                     np.cumsum([0, *map(len, rows["slots"])])[:-1])
        weight = np.array([max(1.0, sizes.get(y, 0) / most) for y in label.tolist()])
        yield pd.DataFrame({"machine": [pickle.dumps(fit(x, label, weight, STATISTICS + len(metadata)))]})

    sample = docs.select("doc_id", *_input(metadata, F.coalesce("text", F.lit("")))).join(F.broadcast(chosen), "doc_id")
    read_back = (sample.select("doc_id", "_label", "text", *metadata)
                 .mapInArrow(read, "doc_id long, label int, slots array<int>, values array<float>"))
    # Ties of doc_id are ordered by their features, so that the machine is the same each time.
    fitted = read_back.repartition(1).sortWithinPartitions("doc_id", "slots").mapInPandas(train, "machine binary").collect()
    return pickle.loads(fitted[0]["machine"]) if fitted else fit(read_features([b""], np.zeros((1, len(metadata)))),
                                                                 np.zeros(0), np.zeros(0), STATISTICS + len(metadata))


def held_out(doc_id: Column) -> Column:
    """True for a fixed fifth of all documents, which no machine learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, metadata: list[str] | None = None) -> DataFrame:
    """(doc_id, held_out, score) per row of ``docs``: the chance of good quality, learnt from the rest of ``labels``.

    ``metadata`` names numeric columns of ``docs`` that count as features; null
    is a level of its own. A null text counts as empty, and an empty one scores
    by its structure. Repeated rows score each, other columns are not read, and
    an empty table gives no rows.
    """
    metadata = metadata or []
    machine = docs.sparkSession.sparkContext.broadcast(learn(docs, labels.where(~held_out(F.col("doc_id"))), metadata))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _features(metadata, batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(machine.value.scores(x))],
                                             names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_input(metadata, F.coalesce("text", F.lit(""))))
    return (rows.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score"))
