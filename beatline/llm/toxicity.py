"""Toxic spans and document scores from a linear-chain conditional random field.

Words are labelled "toxic" or not by a two-state chain. The model learns from
documents whose label is known: words that mark toxic documents far beyond
chance serve as labelled tokens. Forward-backward marginals give the offending
spans, and their sums the score of a document. All steps run over the bytes of
many documents at once, with documents as breaks in one long chain.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.store import hand_over_few, text_or_empty

SLOTS = 2**20  # hashed word features; slot 0 stands for "no such feature"
PREFIXES = range(3, 9)
SLICE = 4_000_000  # bytes of text per learning step; one longer text is handled alone

#: Spaces and punctuation beyond ASCII: first and last three bytes in UTF-8, and a character's length.
PUNCTUATION = [(0xC2A000, 0xC2A9FF, 2), (0xC2AB00, 0xC2B4FF, 2), (0xC2B600, 0xC2B9FF, 2), (0xC2BB00, 0xC2BFFF, 2),
               (0xE28080, 0xE281AF, 3), (0xE38080, 0xE380BF, 3), (0xEFBC81, 0xEFBC8F, 3), (0xEFBC9A, 0xEFBCA0, 3)]
#: Scripts without spaces between words: Thai and Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = [(0xE0B880, 0xE0BBBF), (0xE18080, 0xE1829F), (0xE19E80, 0xE19FBF), (0xE38180, 0xE383BF), (0xE39080, 0xE9BFBF)]

#: ASCII letters and digits and the bytes of other characters belong to words.
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """Weights of word features, log transition scores, and the document score's coefficients."""

    words: np.ndarray
    bias: float
    start: np.ndarray
    moves: np.ndarray
    score: np.ndarray


@dataclass
class Words:
    """The words of some documents: byte ranges, feature slots, and which words begin a document."""

    start: np.ndarray
    end: np.ndarray
    slots: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def _find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, and end of the bytes to look at, of each word in UTF-8 bytes.

    Punctuation and spaces of all scripts end a word. In scripts that put no
    spaces between words each character is one, looked at with the two after it.
    """
    inside = _IN_WORD[data]
    cut = np.zeros(len(data), bool)
    alone = np.zeros(0, np.int64)
    lead = np.flatnonzero(data >= 0xC2)
    if len(lead):
        code = data[lead].astype(np.int64) << 16 | data[lead + 1].astype(np.int64) << 8 | data[lead + 2]
        for first, last, size in PUNCTUATION:
            found = lead[(code >= first) & (code <= last)]
            for i in range(size):
                inside[found + i] = False
        alone = lead[np.any([(code >= first) & (code <= last) for first, last in UNSPACED], axis=0)]
        cut[alone] = cut[alone + 3] = True
    before = np.r_[False, inside[:-1]]
    start = np.flatnonzero(inside & (~before | cut))
    stops = np.r_[np.flatnonzero(before & ~inside), len(data)]
    run_end = stops[np.searchsorted(stops, start, "right")]
    end = np.minimum(run_end, np.r_[start[1:], len(data)])
    lone = np.zeros(len(data), bool)
    lone[alone] = True
    return start, end, np.where(lone[start], np.minimum(start + 9, run_end), end)


def read_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words of all texts, and where each text starts in their joined bytes."""
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    begins = np.r_[0, np.cumsum(lengths)]
    data = np.frombuffer(b"\0".join(texts) + b"\0" * 17, np.uint8)
    start, end, seen_end = _find_words(data)
    low = _LOWER[data]
    eight = np.ndarray(len(low) - 7, np.uint64, low, strides=(1,))
    size = seen_end - start
    head = eight[start] & _KEEP[np.minimum(size, 8)]
    tail = eight[start + np.minimum(8, size)] & _KEEP[np.clip(size - 8, 0, 8)]
    shift = np.uint64(64 - 20)
    slots = np.zeros((len(start), len(PREFIXES) + 1), np.int32)
    for i, k in enumerate(PREFIXES):
        mixed = ((head & _KEEP[k]) + np.uint64(k)) * _MIX
        slots[:, i] = np.where(size >= k, (mixed ^ mixed >> np.uint64(29)) * _MIX >> shift, 0)
    mixed = (head * _MIX ^ tail) * _MIX + size.astype(np.uint64)
    longer, read = np.flatnonzero(size > 16), 16
    while len(longer):  # the rest of long words, eight bytes at a time
        rest = eight[start[longer] + read] & _KEEP[np.clip(size[longer] - read, 0, 8)]
        mixed[longer] = (mixed[longer] ^ mixed[longer] >> np.uint64(29) ^ rest) * _MIX
        read += 8
        longer = longer[size[longer] > read]
    slots[:, -1] = (mixed ^ mixed >> np.uint64(29)) * _MIX >> shift
    doc = np.searchsorted(begins, start, "right") - 1
    return Words(start, end, slots, doc, np.r_[True, doc[1:] != doc[:-1]][:len(doc)]), begins


def running_vectors(steps: np.ndarray) -> np.ndarray:
    """For 2x2 matrices M1, M2, ...: the row vectors 1 M1, 1 M1 M2, ..., each scaled to sum 1.

    The chain is cut into equal rows that advance together, then each row is
    entered with the vector that the one before it ends with.
    """
    n = len(steps)
    across = int(n ** 0.5) + 1
    rows = -(-n // across)
    grid = np.concatenate([steps, np.broadcast_to(np.eye(2), (rows * across - n, 2, 2))]).reshape(rows, across, 2, 2)
    state = grid[:, 0].copy()
    for c in range(1, across):
        state = state @ grid[:, c]
        state /= state.sum((1, 2), keepdims=True)
        grid[:, c] = state
    out, entry = np.empty((rows, across, 2)), np.full(2, 0.5)
    for r in range(rows):
        out[r] = entry[0] * grid[r, :, 0] + entry[1] * grid[r, :, 1]
        entry = out[r, -1] / out[r, -1].sum()
    out = out.reshape(-1, 2)[:n]
    return out / out.sum(1, keepdims=True)


def marginals(words: Words, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of being toxic, and the expected moves between states, summed."""
    if not len(words.start):
        return np.zeros(0), np.zeros((2, 2))
    lift = np.exp(np.clip(model.words[words.slots].sum(1, dtype=np.float64) + model.bias, -30, 30))
    steps = np.tile(np.exp(model.moves), (len(lift), 1, 1))
    steps[words.first] = np.exp(model.start)
    steps[:, :, 1] *= lift[:, None]
    steps /= steps.sum((1, 2), keepdims=True)
    before = running_vectors(steps)
    after = np.full((len(lift), 2), 0.5)
    after[:-1] = running_vectors(steps[:0:-1].transpose(0, 2, 1))[::-1] if len(lift) > 1 else after[:-1]
    both = before * after
    pairs = before[:-1, :, None] * steps[1:] * after[1:, None, :]
    pairs = (pairs / pairs.sum((1, 2), keepdims=True))[~words.first[1:]].sum(0)
    return both[:, 1] / both.sum(1), pairs


def _doc_features(words: Words, toxic: np.ndarray, docs: int) -> np.ndarray:
    """Per document: 1, and the logs of the expected number and share of toxic words."""
    total = np.bincount(words.doc, toxic, docs)
    share = total / np.maximum(np.bincount(words.doc, minlength=docs), 1)
    return np.c_[np.ones(docs), np.log(total + 0.05), np.log(share + 0.0005)]


def _slices(texts: list[bytes], most: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``most`` bytes."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def _is_copy(words: Words, docs: int, seen: dict) -> np.ndarray:
    """Which documents share a least hash of three-word runs with an earlier one, as copies do."""
    copy = np.zeros(docs, bool)
    word = words.slots[:, -1].astype(np.uint64)
    run = (word * _MIX + np.r_[word[1:], 0, 0][:len(word)]) * _MIX + np.r_[word[2:], 0, 0][:len(word)]
    first = np.flatnonzero(words.first)
    for seed in range(4) if len(first) else ():
        mixed = (run + np.uint64(seed)) * _MIX
        least = np.minimum.reduceat((mixed ^ mixed >> np.uint64(31)) * _MIX, first)
        for doc, key in zip(words.doc[first].tolist(), least.tolist()):
            copy[doc] |= seen.setdefault((seed, key), (id(words), doc)) != (id(words), doc)
    return copy


def telling_slots(slices: list[Words], toxic: list[np.ndarray]) -> np.ndarray:
    """Which word features mark toxic documents beyond chance (a G-test over document counts).

    Of near copies only one counts, else every word of a copied text would tell.
    """
    counts = np.zeros((2, SLOTS))
    seen: dict = {}
    toxic = [np.where(_is_copy(words, len(label), seen), -1, label) for words, label in zip(slices, toxic)]
    for words, label in zip(slices, toxic):
        for column in words.slots.T:
            pairs = np.unique(words.doc.astype(np.int64) * SLOTS + column)
            counts += [np.bincount(pairs[label[pairs // SLOTS] == y] % SLOTS, minlength=SLOTS) for y in (0, 1)]
    docs = np.array([sum((t == y).sum() for t in toxic) for y in (0, 1)], float)
    expected = counts.sum(0) * (docs / docs.sum())[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        g = 2 * np.where(counts > 0, counts * np.log(counts / expected), 0).sum(0)
    telling = (g > 28) & (counts[1] / max(docs[1], 1) > 10 * (counts[0] + 0.5) / max(docs[0], 1))
    telling[0] = False
    return telling


def fit(texts: list[str], toxic: list[int], weight: list[float] | None = None, epochs: int = 4) -> Model:
    """A model from labelled documents; ``weight`` says how many documents each stands for.

    Without documents of both labels every text scores as the one label met,
    or 0 without any.
    """
    model = Model(np.zeros(SLOTS, np.float32), -4.0, np.zeros(2), np.array([[1.0, -1.0], [0.0, 0.0]]), np.zeros(3))
    label = np.array(toxic, int)
    if len(set(toxic)) < 2:
        model.score[0] = 20.0 if len(toxic) and label[0] else -20.0
        return model
    order = np.random.default_rng(7).permutation(len(texts))
    data, label = [texts[i].encode("utf-8", "replace") for i in order], label[order]
    weight = np.ones(len(data)) if weight is None else np.array(weight)[order]
    ranges = list(_slices(data))
    parts = [read_words(data[a:b])[0] for a, b in ranges]
    telling = telling_slots(parts, [label[a:b] for a, b in ranges])
    seen, rate = np.full(SLOTS, 1e-3), 0.3
    seen_bias, seen_moves = 1e-3, np.full((2, 2), 1e-3)
    for _ in range(epochs):
        for (a, b), words in zip(ranges, parts):
            if not len(words.start):
                continue
            marked = telling[words.slots].any(1) & (label[a:b][words.doc] == 1)
            chance, moves = marginals(words, model)
            error = marked - chance
            slope = sum(np.bincount(column, error, SLOTS) for column in words.slots.T)
            seen += slope ** 2
            model.words += (rate * slope / np.sqrt(seen)).astype(np.float32)
            model.words[0] = 0
            seen_bias += error.sum() ** 2
            model.bias += rate * error.sum() / seen_bias ** 0.5
            inner = ~words.first[1:]
            real = np.bincount((2 * marked[:-1] + marked[1:])[inner], minlength=4).reshape(2, 2)
            seen_moves += (real - moves) ** 2
            model.moves += rate * (real - moves) / np.sqrt(seen_moves)
    x = np.concatenate([_doc_features(w, marginals(w, model)[0], b - a) for (a, b), w in zip(ranges, parts)])
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        slope = x.T @ (weight * (label - p)) - 0.1 * model.score
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        model.score = model.score + np.linalg.solve(bend, slope)
    return model


def judge(texts: list[str], model: Model) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Each text's score from 0 to 1, and the character ranges of its toxic runs of words."""
    data = [t.encode("utf-8", "replace") for t in texts]
    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    for a, b in _slices(data, SLICE // 4):
        words, begins = read_words(data[a:b])
        chance, _ = marginals(words, model)
        x = _doc_features(words, chance, b - a)
        scores[a:b] = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        hits = np.flatnonzero(chance >= 0.5)
        if len(hits):
            joined = np.r_[False, (np.diff(hits) == 1) & ~words.first[hits[1:]]]
            runs = np.flatnonzero(~joined)
            for i, j in zip(hits[runs], hits[np.r_[runs[1:], len(hits)] - 1]):
                doc = int(words.doc[i])
                start, end = (int(x - begins[doc]) for x in (words.start[i], words.end[j]))
                text = data[a + doc]
                at = len(text[:start].decode())
                spans[a + doc].append((at, at + len(text[start:end].decode())))
    return scores, spans


def learn(docs: DataFrame, labels: DataFrame, most_toxic: int = 1_500, most_clean: int = 6_000) -> Model:
    """A model from at most ``most_toxic`` and ``most_clean`` labelled documents, chosen by a hash of doc_id.

    ``labels`` is (doc_id, toxic); labels other than 0 and 1 are not used. The
    chosen documents are few, so one task fits the model to their whole texts.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("toxic = 1").orderBy(*by_hash).limit(most_toxic).unionByName(
        known.where("toxic = 0").orderBy(*by_hash).limit(most_clean))
    stands_for = {1: max(1.0, sizes.get(1, 0) / most_toxic), 0: max(1.0, sizes.get(0, 0) / most_clean)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        model = fit(sample["text"].tolist(), sample["toxic"].astype(int).tolist(),
                    [stands_for[int(t)] for t in sample["toxic"]])
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    sample = hand_over_few(docs).select("doc_id", text_or_empty()).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    rows = sample.repartition(1).sortWithinPartitions("text").mapInPandas(run, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else fit([], [])


def toxicity(text: Column, model: Model, spark) -> Column:
    """struct(score, spans) of a text column: the score from 0 to 1, the toxic character ranges."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def apply(texts: pd.Series) -> pd.DataFrame:
        scores, spans = judge([t or "" for t in texts], shared.value)
        return pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})
    return apply(text)


def held_out(doc_id: Column) -> Column:
    """True for a fixed fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, spans) per row of ``docs``, by a model learnt from the rest of ``labels``.

    Null and empty texts get the score of a text without toxic words. Other
    columns are not read; an empty table gives no rows.
    """
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", toxicity(text_or_empty(), model, docs.sparkSession).alias("_judged"))
    return judged.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "_judged.score", "_judged.spans")


def drop_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``most`` or more, all columns as they were."""
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(F.coalesce("text", F.lit("")), model, docs.sparkSession)["score"] < most)
