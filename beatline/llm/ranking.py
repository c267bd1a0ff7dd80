"""Ranked lexical search: the documents that match a query text best.

Documents are indexed in shards, each with a list of postings per query term.
A shard numbers its documents by length and keeps each list in blocks of 128
neighbouring numbers, with the greatest term frequency and the least length of
a block beside it. A search takes the lists in the order of the most they can
add (MaxScore): the essential ones, without which no document reaches the best
so far, give the candidates. For the others, the bounds of a candidate's block
decide whether it can still win before any posting of the block is unpacked.
Each task keeps one heap per query over its shards, and the heaps are merged.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.store import stored, text_or_empty
from beatline.llm.words import byte_kinds, read_words, slices

#: ASCII letters and digits and all other characters belong to terms.
KINDS = byte_kinds(lambda b: b < 128 and not chr(b).isalnum())
SLICE = 12_000_000  # bytes of text in a shard
BLOCK = 7  # a block covers 2**7 documents
NO_ID = 2**63 - 1


@dataclass
class Query:
    """A query's terms as numbers over all queries' terms, and how often it holds each."""

    item: int
    terms: np.ndarray
    times: np.ndarray


@dataclass
class Collection:
    """What scores need to know about all documents: their number, their terms, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def size(self, length: np.ndarray) -> np.ndarray:
        """A document's length against the average, in hundredths, a quarter of it fixed."""
        return 25 + 75 * length.astype(np.int64) * self.documents // self.terms


def impact(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` adds per unit of weight; more for more occurrences and shorter documents."""
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * size)


@dataclass
class Shard:
    """Postings of some documents, which are numbered from the shortest to the longest.

    List i belongs to ``terms[i]`` and has the blocks from ``lists[i]`` to
    ``lists[i + 1]``; a block covers the documents whose number begins with
    ``covers`` and has the postings from ``blocks[b]`` to ``blocks[b + 1]``.
    ``place`` holds the last bits of a document's number.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    lists: np.ndarray
    covers: np.ndarray
    blocks: np.ndarray
    most_times: np.ndarray
    least_length: np.ndarray
    place: np.ndarray
    times: np.ndarray

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document numbers and term frequencies of some blocks."""
        size = self.blocks[blocks + 1] - self.blocks[blocks]
        at = np.repeat(self.blocks[blocks] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return (np.repeat(self.covers[blocks].astype(np.int64), size) << BLOCK) + self.place[at], self.times[at]


def build_shard(doc_ids: np.ndarray, texts: list[bytes], vocabulary: pa.Array) -> Shard:
    """The postings of all terms of ``vocabulary`` in some documents."""
    words = read_words(b"\n".join(texts).lower(), KINDS)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    doc = np.searchsorted(begins, words.start, "right") - 1
    lengths = np.bincount(doc, minlength=len(texts))
    order = np.argsort(lengths, kind="stable")
    number = np.empty(len(texts), np.int64)
    number[order] = np.arange(len(texts))
    known = pc.fill_null(pc.index_in(words.vocabulary, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    term = known[words.ids].astype(np.int64) if len(known) else np.zeros(0, np.int64)
    pairs, times = np.unique((term * len(texts) + number[doc])[term >= 0], return_counts=True)
    term, doc = np.divmod(pairs, max(len(texts), 1))
    new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (doc[1:] >> BLOCK != doc[:-1] >> BLOCK)][:len(term)])
    lists = np.flatnonzero(np.r_[True, np.diff(term[new]) != 0][:len(new)])
    lengths = lengths[order]
    return Shard(doc_ids[order], lengths.astype(np.uint32), term[new][lists], np.r_[lists, len(new)],
                 (doc[new] >> BLOCK).astype(np.uint32), np.r_[new, len(term)],
                 np.maximum.reduceat(times, new) if len(new) else times, lengths[doc[new]],
                 (doc & (1 << BLOCK) - 1).astype(np.uint8), times.astype(np.min_scalar_type(int(times.max(initial=0)))))


class Searcher:
    """The best documents per query over the shards seen so far."""

    def __init__(self, queries: list[Query], collection: Collection, top: int) -> None:
        self.queries, self.collection, self.top = queries, collection, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def search(self, shard: Shard) -> None:
        """Let the shard's documents compete."""
        sizes = self.collection.size(shard.lengths)
        bounds = impact(shard.most_times, self.collection.size(shard.least_length))
        highest = np.maximum.reduceat(bounds, shard.lists[:-1]) if len(shard.terms) else bounds
        scores = np.zeros(len(shard.doc_ids), np.int64)
        for i, query in enumerate(self.queries):
            at = np.searchsorted(shard.terms, query.terms)
            held = at < len(shard.terms)
            held[held] = shard.terms[at[held]] == query.terms[held]
            lists, gain = at[held], (self.collection.weights[query.terms] * query.times)[held]
            most = gain * highest[lists]
            order = np.argsort(most, kind="stable")
            lists, gain, reach = lists[order], gain[order], np.cumsum(most[order])
            needed = max(1, int(self.best[i][1][-1]) if len(self.best[i][1]) == self.top else 1)
            # Without the lists from here on, no document gets the score needed.
            essential = int(np.searchsorted(reach, needed))
            if essential == len(lists):
                continue
            for a, g in zip(lists[essential:], gain[essential:]):
                docs, times = shard.unpack(np.arange(shard.lists[a], shard.lists[a + 1]))
                scores[docs] += g * impact(times, sizes[docs])
            found = np.flatnonzero(scores)
            if len(found) >= self.top:
                needed = max(needed, int(np.partition(scores[found], -self.top)[-self.top]))
            for j in range(essential - 1, -1, -1):
                found = found[scores[found] + reach[j] >= needed]
                blocks = np.arange(shard.lists[lists[j]], shard.lists[lists[j] + 1])
                block = np.searchsorted(shard.covers[blocks], found >> BLOCK)
                there = block < len(blocks)
                there[there] = shard.covers[blocks[block[there]]] == found[there] >> BLOCK
                able = np.where(there, gain[j] * bounds[blocks[np.where(there, block, 0)]], 0)
                kept = scores[found] + able + (reach[j - 1] if j else 0) >= needed
                found, block, there = found[kept], block[kept], there[kept]
                docs, times = shard.unpack(blocks[np.unique(block[there])])
                add = np.isin(docs, found)
                scores[docs[add]] += gain[j] * impact(times[add], sizes[docs[add]])
            self._keep(i, shard.doc_ids[found], scores[found])
            scores[:] = 0

    def _keep(self, i: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.r_[self.best[i][0], doc_ids], np.r_[self.best[i][1], scores]
        first = np.lexsort((doc_ids, -scores))[:self.top]
        self.best[i] = doc_ids[first], scores[first]


def _terms(text: str | None) -> Counter:
    words = read_words((text or "").encode("utf-8", "replace").lower(), KINDS)
    return Counter(words.vocabulary.take(pa.array(words.ids)).to_pylist())


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame:
    """The best documents for a bounded list of (item_id, text)."""
    spark = docs.sparkSession
    wanted = [_terms(r["text"]) for r in items]
    number = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    vocabulary = spark.sparkContext.broadcast(pa.array(list(number), pa.large_binary()))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            shard = build_shard(ids, batch.column("text").to_pylist(), vocabulary.value)
            postings = np.diff(shard.blocks[shard.lists])
            yield pa.RecordBatch.from_arrays([
                pa.array([np.count_nonzero(shard.lengths)], pa.int64()), pa.array([shard.lengths.sum()], pa.int64()),
                pa.array([shard.terms], pa.list_(pa.int64())), pa.array([postings], pa.list_(pa.int64())),
                pa.array([pickle.dumps(shard)], pa.binary())], names=["documents", "terms", "term", "df", "shard"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        text_or_empty().cast("binary").alias("text"))
    shards = stored(texts.mapInArrow(index, "documents long, terms long, term array<long>, df array<long>, shard binary"),
                    "search-index")
    total = shards.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    df = np.zeros(len(number), np.int64)
    lists = shards.select(F.inline(F.arrays_zip("term", "df"))).groupBy("term").agg(F.sum("df").alias("df"))
    for row in lists.collect():  # at most one row per query term
        df[row["term"]] = row["df"]
    n = total["documents"] or 0
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    collection = Collection(n, max(total["terms"] or 0, 1), weights)
    queries = spark.sparkContext.broadcast([
        Query(i, np.array([number[t] for t in sorted(terms)], np.int64), np.array([terms[t] for t in sorted(terms)], np.int64))
        for i, terms in enumerate(wanted) if terms])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries.value, collection, top)
        for batch in batches:
            for shard in batch.column("shard"):
                searcher.search(pickle.loads(shard.as_py()))
        for query, (doc_ids, scores) in zip(searcher.queries, searcher.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_ids), query.item), pa.int64()),
                                              pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                                             names=["item", "doc_id", "score"])

    item_ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (shards.select("shard").mapInArrow(search, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(item_ids), "item")
            .select("item_id", "rank", F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), "score"))


def search(docs: DataFrame, items: DataFrame, top: int = 10, block: int = 10_000) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. A term weighs the more the fewer documents hold it; it adds
    to a document's score by its frequency there, less in longer documents, and as often
    as the item repeats it. Equal scores rank by doc_id; scores of 0 are left out.

    Items are searched in blocks of about ``block``, each with one reading of
    the documents. Of items with one item_id the one with the least text
    counts. Null texts match nothing, repeated documents compete each, a null
    doc_id ranks last among equal scores, and other columns are not read.
    """
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    blocks = -(-items.count() // block)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        found = found.unionByName(_search_block(docs, own, top))
    return found
