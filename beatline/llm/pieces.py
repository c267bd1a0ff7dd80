"""SentencePiece encoding and decoding with the N best segmentations.

Each run of spaces and the word after it forms a small lattice of vocabulary
pieces, as no piece spans a later space. A forward Viterbi pass scores every
prefix; these scores are exact estimates for an A* search from the end, which
therefore meets segmentations best first. The N best of a text differ from its
best one only in words whose second choice costs least, so only those words
are searched.
"""

from __future__ import annotations

import functools
import gc
import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from beatline.llm.store import text_or_empty

SPACE = "▁"
_WORDS = re.compile(r" *[^ ]+| +")
#: Scores are whole millionths, so that ties are exact.
SCALE = 1_000_000


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


NONE = -(2**50)  # the score of a piece that is not there
NEVER = 2**62  # the cost of a second choice where there is none
SHORT = 60  # words of up to so many characters are segmented side by side


class Trie:
    """The pieces as a trie in arrays, walked from many places at once. Node 0 is none, node 1 the root."""

    def __init__(self, pieces: dict[str, tuple[int, int]]) -> None:
        """``pieces`` gives the score and id of each text."""
        edges, ends = {}, {}
        for text, piece in pieces.items():
            node = 1
            for c in text:
                node = edges.setdefault((node, ord(c)), len(edges) + 2)
            ends[node] = piece
        self.score = np.full(len(edges) + 2, NONE)
        self.id = np.zeros(len(edges) + 2, np.int32)
        self.score[list(ends)], self.id[list(ends)] = np.array(list(ends.values())).T
        self.shift = np.uint64(64 - len(edges).bit_length() - 2)
        self.keys = np.full((1 << 64 - int(self.shift)) + 64, -1)
        self.next = np.zeros(len(self.keys), np.int32)
        key = np.array([node << 21 | c for node, c in edges])
        place, value = self._place(key), np.fromiter(edges.values(), np.int32, len(edges))
        while len(key):  # of keys with one place, all but one move on
            free = self.keys[place] < 0
            self.keys[place[free]] = key[free]
            settled = self.keys[place] == key
            self.next[place[settled]] = value[settled]
            key, value, place = key[~settled], value[~settled], place[~settled] + 1

    def _place(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The nodes that the characters lead to."""
        key = node.astype(np.int64) << 21 | char
        place = self._place(key)
        out = np.zeros(len(key), np.int32)
        open_ = np.arange(len(key))
        while len(open_):
            held = self.keys[place[open_]]
            hit = held == key[open_]
            out[open_[hit]] = self.next[place[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
            place[open_] += 1
        return out


class Lattice:
    """Segmentation over one vocabulary."""

    def __init__(self, path: str, remember: int = 8_000_000) -> None:
        """Read a model file; a vocabulary of merge ranks gets scores by Zipf's law, -log(rank)."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.byte = {i: int(self.text[i][3:5], 16) for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (i in self.byte or model.is_control(i) or model.is_unknown(i))]
        raw = {i: model.get_score(i) for i in plain}
        ranked = min(raw.values()) < -1000
        self.score = {i: -round(SCALE * (math.log(2 + i) if ranked else -s))
                      for i, s in raw.items()}
        #: A trie: per character the next level, and (score, ids) if a piece ends there.
        self.trie: dict[str, list] = {}
        for i in plain:
            level, node = self.trie, None
            for c in self.text[i]:
                node = level.setdefault(c, [{}, None])
                level = node[0]
            node[1] = self.score[i], (i,)
        self.of_byte = {b: i for i, b in self.byte.items()}
        self.byte_score = min(self.score.values()) - SCALE
        self.lowest = -(2**62)
        self.longest = max(len(self.text[i]) for i in plain)
        self.pieces = Trie({self.text[i]: (self.score[i], i) for i in plain})
        #: Results for words already seen, as long as these have fewer than ``remember`` characters.
        self.remember, self.held, self.known, self.searched = remember, 0, {}, {}

    def arcs(self, word: str) -> list[tuple[int, int, int, tuple[int, ...]]]:
        """The pieces in a word as (start, end, score, ids), by start.

        A character that is no piece by itself is spelt in bytes.
        """
        trie, out = self.trie, []
        for a, c in enumerate(word):
            node = trie.get(c)
            if node is None or node[1] is None:
                spelt = tuple([self.of_byte[x] for x in c.encode("utf-8", "replace")])
                out.append((a, a + 1, self.byte_score * len(spelt), spelt))
            b = a
            for c in word[a + 1:a + self.longest] + "\0" if node else ():
                b += 1
                level, piece = node
                if piece:
                    out.append((a, b, *piece))
                node = level.get(c)
                if node is None:
                    break
        return out

    def forward(self, arcs: list, size: int) -> tuple[list[int], list]:
        """The best score of every prefix, and the piece that ends it."""
        scores, last = [0] + [self.lowest] * size, [None] * (size + 1)
        for arc in arcs:
            a, b, s, _ = arc
            s += scores[a]
            if s > scores[b]:
                scores[b], last[b] = s, arc
        return scores, last

    def first(self, word: str) -> tuple[int, tuple[int, ...], int]:
        """The best segmentation (score, ids) of a word, and what its second choice costs."""
        arcs, size = self.arcs(word), len(word)
        forward, last = self.forward(arcs, size)
        at, path = size, []
        while at:
            path.append(last[at])
            at = path[-1][0]
        after, second, used = [self.lowest] * size + [0], self.lowest, {(p[0], p[1]) for p in path}
        for a, b, s, _ in reversed(arcs):
            s += after[b]
            if s > after[a]:
                after[a] = s
            s += forward[a]
            if s > second and (a, b) not in used:
                second = s
        ids = tuple([i for p in reversed(path) for i in p[3]])
        return forward[-1], ids, forward[-1] - second if second > self.lowest // 2 else NEVER

    def learn(self, words: set[str]) -> None:
        """Segment the words not known yet: short ones side by side, others one by one."""
        if self.held > self.remember:
            self.held = 0
            self.known.clear()
            self.searched.clear()
        new = [w for w in words if w not in self.known]
        self.held += sum(map(len, new))
        short = sorted([w for w in new if len(w) <= SHORT], key=len)
        for a in range(0, len(short), 4_000):
            self._learn_short(short[a:a + 4_000])
        for word in new:
            if word not in self.known:
                self.known[word] = self.first(word)

    def _learn_short(self, words: list[str]) -> None:
        """As ``first`` for many words at once."""
        size = np.array([len(w) for w in words])
        n, width, most = len(words), int(size.max()), min(self.longest, int(size.max()))
        word, every = np.arange(n), np.arange(width)
        chars = np.full((width + most, n), 0x1FFFFF)
        inside = every[:, None] < size
        joined = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        chars[:width].T[inside.T] = joined
        # score[k, a]: the piece of k characters at position a of each word.
        score, ids = np.full((most + 1, width, n), NONE), np.zeros((most + 1, width, n), np.int32)
        at = np.flatnonzero(inside)
        node = np.ones(len(at), np.int32)
        for k in range(1, most + 1):
            node = self.pieces.step(node, chars.reshape(-1)[at + (k - 1) * n])
            at, node = at[node > 0], node[node > 0]
            score[k].reshape(-1)[at], ids[k].reshape(-1)[at] = self.pieces.score[node], self.pieces.id[node]
        # Characters to be spelt in bytes have ids below zero for now.
        spelt = inside & (score[1] == NONE)
        char = chars[:width][spelt]
        score[1][spelt] = self.byte_score * (1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000))
        ids[1][spelt] = -1 - char

        forward, last = np.full((width + 1, n), NONE), np.zeros((width + 1, n), np.int64)
        forward[0] = 0
        for b in range(1, width + 1):
            lengths = np.arange(min(b, most), 0, -1)  # of equal ways, the one that ends with the longest piece
            ways = forward[b - lengths] + score[lengths, b - lengths]
            choice = ways.argmax(0)
            forward[b], last[b] = ways[choice, word], lengths[choice]
        after = np.full((width + 1, n), NONE)
        after[size, word] = 0
        second = np.full(n, NONE)
        at, path, used, absent = size.copy(), [], np.zeros(score.shape, bool), np.iinfo(np.int32).max
        while at.any():
            k = last[at, word]
            at = at - k
            used[k, at, word] = k > 0
            path.append(np.where(k > 0, ids[k, at, word], absent))
        for a in range(width - 1, -1, -1):
            lengths = np.arange(1, min(most, width - a) + 1)
            ways = score[lengths, a] + after[a + lengths]
            after[a] = np.maximum(after[a], ways.max(0))
            second = np.maximum(second, np.where(used[lengths, a], NONE, forward[a] + ways).max(0))
        best = forward[size, word]
        cost = np.where(second > NONE // 2, best - second, NEVER)
        in_order = np.array(path)[::-1].T
        count = (in_order != absent).sum(1)
        flat, ends = in_order[in_order != absent].tolist(), np.cumsum(count).tolist()
        for w, s, c, spell, end, k in zip(words, best.tolist(), cost.tolist(), spelt.any(0).tolist(), ends, count.tolist()):
            own = flat[end - k:end]
            if spell:
                own = [j for i in own for j in ([self.of_byte[x] for x in chr(-1 - i).encode()] if i < 0 else (i,))]
            self.known[w] = s, tuple(own), c

    def best(self, word: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` best segmentations (score, ids) of a word, best first."""
        arcs, ends = self.arcs(word), [[] for _ in range(len(word) + 1)]
        for a, b, s, ids in arcs:
            ends[b].append((a, s, ids))
        forward, _ = self.forward(arcs, len(word))
        found, todo = [], [(-forward[-1], len(word), 0, None)]
        while todo and len(found) < n:
            cost, at, behind, path = heapq.heappop(todo)
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-cost, tuple(ids)))
                continue
            for a, s, ids in ends[at]:
                heapq.heappush(todo, (-(behind + s + forward[a]), a, behind + s, (ids, path)))
        return found

    def segment(self, text: str, n: int) -> list[tuple[int, list[int]]]:
        """The ``n`` best segmentations (score, ids) of a text, best first."""
        return self.segment_all([text], n)[0]

    def segment_all(self, texts: list[str], n: int) -> list[list[tuple[int, list[int]]]]:
        """The ``n`` best segmentations of each text."""
        words = [_WORDS.findall(" " + text) for text in texts]
        self.learn(set(chain.from_iterable(words)))
        return [self._join(own, n) for own in words]

    def _join(self, words: list[str], n: int) -> list[tuple[int, list[int]]]:
        """The ``n`` best segmentations of a text from those of its words."""
        scores, parts, costs = map(list, zip(*map(self.known.__getitem__, words)))
        loose = []
        while len(loose) < n - 1 and (least := min(costs)) < NEVER:
            loose.append(costs.index(least))
            costs[loose[-1]] = NEVER
        ways: list[tuple[int, tuple]] = [(0, ())]
        for i in loose:
            if (words[i], n) not in self.searched:
                self.searched[words[i], n] = self.best(words[i], n)
            options = self.searched[words[i], n]
            ways = heapq.nsmallest(n, ((loss + options[0][0] - s, (*picks, (i, ids)))
                                       for loss, picks in ways for s, ids in options))
        score, whole, out = sum(scores), list(chain.from_iterable(parts)), []
        for loss, picks in ways:
            ids = whole[:]
            for i, other in sorted(picks, reverse=True):
                start = sum(map(len, parts[:i]))
                ids[start:start + len(parts[i])] = other
            out.append((score - loss, ids))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation."""
        parts, spelt = [], bytearray()
        for i in ids:
            if i in self.byte:
                spelt.append(self.byte[i])
                continue
            if spelt:
                parts.append(spelt.decode("utf-8", "replace"))
                spelt = bytearray()
            parts.append(self.text[i])
        return "".join([*parts, spelt.decode("utf-8", "replace")])[1:]


@functools.cache
def lattice_of(path: str) -> Lattice:
    """One lattice per Python worker, so that words known from one task serve the next."""
    return Lattice(path)


def encode(docs: DataFrame, vocabulary: str | None = None, n: int = 3) -> DataFrame:
    """(doc_id, ids, scores, others) per row of ``docs`` (doc_id, text).

    ``ids`` is the best segmentation, ``others`` holds the next ones, and
    ``scores`` the log probability of each. Characters outside the vocabulary
    are spelt in bytes, so every text can be decoded. Null and empty texts are
    one piece, the leading space. Other columns are not read; an empty table
    gives no rows.
    """
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(vocabulary)
        gc.disable()  # millions of remembered words hold no cycles, but would be searched for them
        try:
            for batch in batches:
                for a in range(0, len(batch), 1_000):
                    yield coded(lattice, batch.slice(a, 1_000))
        finally:
            gc.enable()

    def coded(lattice: Lattice, part: pa.RecordBatch) -> pa.RecordBatch:
        ways = lattice.segment_all(part.column("text").to_pylist(), n)
        return pa.RecordBatch.from_arrays([
            part.column("doc_id").cast(pa.int64()),
            pa.array([np.array(w[0][1], np.int32) for w in ways], pa.list_(pa.int32())),
            pa.array([[s / SCALE for s, _ in w] for w in ways], pa.list_(pa.float64())),
            pa.array([[np.array(ids, np.int32) for _, ids in w[1:]] for w in ways],
                     pa.list_(pa.list_(pa.int32())))], names=["doc_id", "ids", "scores", "others"])

    return docs.select("doc_id", text_or_empty()).mapInArrow(
        run, "doc_id long, ids array<int>, scores array<double>, others array<array<int>>")


def decode(pieces: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give a null text."""
    vocabulary = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(vocabulary)
        for batch in batches:
            texts = [None if ids is None else lattice.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return pieces.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
