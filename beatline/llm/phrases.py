"""Word pairs and longer phrases that occur together more often than their parts suggest.

Frequent phrases are found in three readings of the texts. The first two keep
Misra-Gries summaries, one per hash partition: tasks count the hashes of their
own phrases, and the summaries of a partition are merged. What a summary drops
stays below the frequency asked for, so every frequent phrase survives. The
survivors are marked in a bit array of a fixed size, whatever the input; longer
phrases are only summarised where all their word pairs survived. The third
reading counts what is marked exactly, by its words. It has one task per core,
each of which sums up its own counts first: so there is one partial count per
phrase and core, however long the texts are.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.store import stored, text_or_empty
from beatline.llm.words import Words, byte_kinds, read_words, slices
from beatline.operators.joins import sized_broadcast

KINDS = byte_kinds(lambda b: b in b" \t", breaks=b".,;:!?\n\x0b\x0c\r")
LONGEST = 5
MARKS = 27  # the bit array has 2**27 bits: 16 MB
SLICE = 12_000_000  # bytes of text counted at a time
HELD = 100_000_000  # bytes of partial counts that a task sums up before it passes them on
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Summary:
    """Counters of frequent keys in bounded memory.

    ``lost`` is the most that a key's counter can lack. It stays below
    ``threshold``: the summary holds more counters than twice its mass divided
    by the threshold, and rather grows than lose more.
    """

    def __init__(self, threshold: int, least: int = 500_000) -> None:
        self.threshold, self.least = threshold, least
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.mass = self.lost = self.waiting = 0
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary's counters."""
        self.new.append((keys, counts))
        self.mass += int(counts.sum())
        self.waiting += len(keys)
        if self.waiting > max(self.least, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        """Sum the counters of equal keys; if they are too many, lower all until enough are gone."""
        keys = np.concatenate([self.keys, *[k for k, _ in self.new]])
        counts = np.concatenate([self.counts, *[c for _, c in self.new]])
        self.new, self.waiting = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        capacity = max(self.least, 2 * self.mass // self.threshold + 1)
        if len(self.keys) > capacity:
            cut = min(int(np.partition(self.counts, -capacity - 1)[-capacity - 1]), self.threshold - 1 - self.lost)
            kept = self.counts > cut
            self.keys, self.counts = self.keys[kept], self.counts[kept] - cut
            self.lost += cut

    def frequent(self) -> np.ndarray:
        """All keys that may have reached the threshold."""
        self.settle()
        return self.keys[self.counts + self.lost >= self.threshold]


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The lower-cased words of a batch's texts, one language after another."""
    texts = defaultdict(list)
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts[lang].append(text)
    for lang, own in texts.items():
        yield lang, read_words(b"\n".join(own).lower(), KINDS)


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    bit = hashes >> np.uint64(64 - MARKS)
    return (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrase_hashes(lang: str, words: Words, sizes: range, marks: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, first words, hashes) of the phrases of each size; with ``marks``, of those whose word pairs are all marked."""
    word = words.hashes(zlib.crc32(lang.encode()))[words.ids]
    hashes, possible = word, np.ones(len(word), bool)
    for size in range(1, max(sizes) + 1):
        if size > 1:
            hashes = (hashes[:-1] ^ hashes[:-1] >> np.uint64(31)) * _MIX + word[size - 1:]
            if size == 2:
                pairs = words.run[1:] == words.run[:-1]
                possible = pairs = pairs if marks is None else pairs & _marked(hashes, marks)
            else:
                possible = possible[:-1] & pairs[size - 2:]
        if size in sizes:
            first = np.flatnonzero(possible)
            yield size, first, hashes[first]


def mark_frequent(texts: DataFrame, threshold: int, sizes: range, marks: np.ndarray | None = None) -> np.ndarray:
    """A bit array in which every phrase of these sizes with ``threshold`` occurrences in its language is marked."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(marks)
    parts = 1 << max(3, min(16, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()))
    part_bits = np.uint64(64 - (parts.bit_length() - 1))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            found = [np.zeros(0, np.uint64)]
            for lang, words in _by_lang(batch):
                found += [hashes for _, _, hashes in phrase_hashes(lang, words, sizes, shared.value)]
            keys = np.sort(np.concatenate(found))
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
            counts, keys = np.diff(np.r_[first, len(keys)]).astype(np.uint32), keys[first]
            bounds = np.searchsorted(keys >> part_bits, np.arange(parts + 1, dtype=np.uint64))
            held = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays([
                pa.array(held, pa.int32()),
                pa.array([keys[bounds[p]:bounds[p + 1]].tobytes() for p in held], pa.binary()),
                pa.array([counts[bounds[p]:bounds[p + 1]].tobytes() for p in held], pa.binary())],
                names=["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = defaultdict(lambda: Summary(threshold))
        for batch in batches:
            for part, keys, counts in zip(*[column.to_pylist() for column in batch.columns]):
                summaries[part].add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        for part, summary in summaries.items():
            bits = np.zeros((1 << MARKS) // parts, bool)
            bits[(summary.frequent() >> np.uint64(64 - MARKS)) % np.uint64(len(bits))] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()),
                                              pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())],
                                             names=["part", "bits"])

    merged = (texts.mapInArrow(summarise, "part int, keys binary, counts binary").repartition("part")
              .mapInArrow(merge, "part int, bits binary"))
    found = np.zeros((parts, (1 << MARKS) // parts // 8), np.uint8)
    for row in merged.collect():  # 16 MB in all
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def summed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The counts of ``batches``, those of equal phrases added up. Beyond ``most`` bytes of sums, they start anew."""
    sums, new, size = [], [], 0
    for batch in batches:
        new.append(batch)
        size += batch.nbytes
        if size > max(most // 4, sum(held.nbytes for held in sums)):
            sums, new, size = _added_up(sums + new), [], 0
            if sum(held.nbytes for held in sums) > most:
                yield from sums
                sums = []
    if sums or new:
        yield from _added_up(sums + new)


def _added_up(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = ["lang", "size", "phrase"]
    sums = pa.Table.from_batches(batches).group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"]).to_batches(max_chunksize=100_000)


def partial_counts(texts: DataFrame, pairs: np.ndarray, marks: np.ndarray, longest: int) -> DataFrame:
    """Counts (lang, size, phrase, count) of all marked phrases in each core's share of the texts."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((pairs, marks))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(count_slices(batches), HELD)

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, marks = shared.value
        for batch in slices(batches, SLICE):
            for lang, words in _by_lang(batch):
                yield _counted(lang, 0, pa.array([None], pa.large_binary()), [len(words.ids)])
                for size, first, hashes in phrase_hashes(lang, words, range(1, longest + 1), pairs):
                    kept = _marked(hashes, marks)
                    first, hashes = first[kept], hashes[kept]
                    order = np.argsort(hashes)
                    first, hashes = first[order], hashes[order]
                    ids = [words.ids[first + i] for i in range(size)]
                    # Runs of equal hashes end where the words differ, so phrases are told apart by their words.
                    new = hashes[1:] != hashes[:-1]
                    for column in ids:
                        new |= column[1:] != column[:-1]
                    starts = np.flatnonzero(np.r_[True, new][:len(first)])
                    parts = [words.vocabulary.take(pa.array(column[starts])) for column in ids]
                    phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                    yield _counted(lang, size, phrase, np.diff(np.r_[starts, len(first)]))

    return texts.coalesce(context.defaultParallelism).mapInArrow(
        count, "lang string, size int, phrase binary, count long")


def count_marked(texts: DataFrame, pairs: np.ndarray, marks: np.ndarray, longest: int) -> DataFrame:
    """Exact counts (lang, size, phrase, count) of all marked phrases; size 0 counts a language's words.

    ``pairs`` marks the word pairs that longer phrases may hold. A few rare phrases can be among the rows.
    """
    rows = partial_counts(texts, pairs, marks, longest)
    return rows.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))


def _counted(lang: str, size: int, phrase: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([lang] * len(phrase), pa.string()), pa.array(np.full(len(phrase), size), pa.int32()),
        phrase.cast(pa.binary()), pa.array(counts, pa.int64())], names=["lang", "size", "phrase", "count"])


def mine(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2_000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, by how far they exceed chance.

    Texts are cut at punctuation and line ends, and A-Z are lower-cased. A
    phrase with a >= ``threshold`` occurrences is cut after its first k words
    into parts with l and r occurrences; its score is 1000 a n / (l r), rounded
    down, n being the language's words. The cut with the lowest score counts,
    among equal ones the earliest. Phrases are left out if a longer one
    around them occurs as often. Returns lang, rank, phrase, a, l, r, n, score.

    A null text counts as empty and a null language as "und"; repeated rows
    count each; other columns are not read. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text"))
    pairs = mark_frequent(texts, threshold, range(1, 3))
    marks = pairs if longest < 3 else pairs | mark_frequent(texts, threshold, range(3, longest + 1), pairs)
    counts = stored(count_marked(texts, pairs, marks, longest), "phrase-counts")
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    frequent = counts.where((F.col("size") > 0) & (F.col("count") >= threshold))

    words, size = F.split("phrase", " "), F.col("size")
    cut = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("head"),
        F.array_join(F.slice(words, k + 1, size), " ").alias("tail")))
    cuts = frequent.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.inline(cut))
    heads = frequent.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = frequent.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cuts = stored(cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]), "phrase-cuts")

    # A phrase within a longer one as frequent is also within one of one more word that is as frequent.
    absorbed = cuts.where("k = size - 1 and size > 2 and l = a").select("lang", F.col("head").alias("phrase")).unionByName(
        cuts.where("k = 1 and size > 2 and r = a").select("lang", F.col("tail").alias("phrase")))
    score = F.expr("cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0)) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = (cuts.join(sized_broadcast(totals), "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.join(absorbed, ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
