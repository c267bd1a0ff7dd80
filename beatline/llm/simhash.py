"""SimHash near-duplicate detection with BK-trees.

Each text gets a 64-bit fingerprint. Fingerprints within a few bits of each
other agree on at least one of a few blocks of bits, so they are dealt to
shards by (block, value); in each shard a BK-tree, whose children are keyed by
their integer Hamming distance to the parent, finds the links while following
only edges within the radius. Connected components turn links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.components import connected_components
from beatline.llm.store import hand_over_few, stored, text_or_empty

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text.

    A-Z are lower-cased and words split at ASCII white space. Every run of
    ``shingle`` words, repeats included, is joined by spaces and hashed with
    XXH64; a bit is set if more than half the hashes set it. A text with fewer
    words has one shingle, its whole sequence; one without words has 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle:
        hashes = [digest(joined, seed)]
    else:
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum([len(w) + 1 for w in words], out=starts[1:])
        starts = starts.tolist()
        hashes = [digest(joined[a:b - 1], seed) for a, b in zip(starts, starts[shingle:])]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        block = np.array(hashes[i:i + 65_536], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` as a column expression."""
    @F.pandas_udf("long")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return apply(text)


class BKTree:
    """A BK-tree over 64-bit integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of the stored values within ``radius`` bits of ``value``."""
        found, todo = [], [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    todo.append(child)
        return found

    def add(self, value: int) -> None:
        """Hang ``value`` below the last node on its path of equal distances."""
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        node = 0
        while node != new:
            edges = self.children[node]
            node = edges.setdefault((self.values[node] ^ value).bit_count(), new)


def shard_links(prints: list[int], ids: list[int], radius: int) -> list[tuple[int, int]]:
    """(id, least id of its group) for a shard's linked fingerprints: enough edges to join each group."""
    tree, parent = BKTree(), list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(prints):
        for j in tree.near(value & (2**BITS - 1), radius):
            a, b = root(i), root(j)
            if a != b:
                low, high = (a, b) if ids[a] <= ids[b] else (b, a)
                parent[high] = low
        tree.add(value & (2**BITS - 1))
    return [(ids[i], ids[root(i)]) for i in range(len(ids)) if root(i) != i]


def _shards(radius: int, bits: Column, free: list[tuple[int, int]], key: Column) -> tuple[Column, list]:
    """One (shard key, block) per block of the free bits; ``radius`` + 1 blocks always hold an equal one."""
    positions = [(start + i) for start, size in free for i in range(size)]
    size, blocks = len(positions) // (radius + 1), []
    for b in range(radius + 1):
        chosen = positions[b * size:(b + 1) * size if b < radius else len(positions)]
        mask = sum(1 << p for p in chosen)
        signed = mask - 2**BITS if mask >= 2**(BITS - 1) else mask
        rest = [(p, 1) for p in positions if p not in set(chosen)]
        blocks.append((F.xxhash64(key, F.lit(b), bits.bitwiseAND(F.lit(signed).cast("long"))), rest))
    return blocks


def near_links(prints: DataFrame, radius: int = 3, most: int = 2_000) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints (id, bits) within ``radius`` bits of each other.

    Shards with more than ``most`` fingerprints are dealt once more by the
    bits their members may still differ in, which loses no link.
    """
    first = _shards(radius, F.col("bits"), [(0, BITS)], F.lit(0))
    members = prints.select("id", "bits", F.explode(F.array(*[
        F.struct(F.lit(b).alias("block"), key.alias("shard")) for b, (key, _) in enumerate(first)])).alias("_s"))
    members = members.select("id", "bits", "_s.block", "_s.shard")
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    full = stored(sizes.select("shard", F.lit(True).alias("full")), "full-shards")
    if not full.isEmpty():
        again = F.array()
        for b, (_, rest) in enumerate(first):
            deeper = F.array(*[key for key, _ in _shards(radius, F.col("bits"), rest, F.col("shard"))])
            again = F.when(F.col("block") == b, deeper).otherwise(again.cast("array<bigint>"))
        members = (members.join(full, "shard", "left")
                   .select("id", "bits", F.explode(F.when(F.col("full"), again)
                                                   .otherwise(F.array("shard"))).alias("shard")))
    dealt = members.select("shard", "id", "bits").repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole shards at a time; the last shard of a batch waits for the next batch."""
        def edges(frame: pd.DataFrame) -> pd.DataFrame:
            found: list[tuple[int, int]] = []
            shards = frame["shard"].to_numpy()
            cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
            ids, bits = frame["id"].tolist(), frame["bits"].tolist()
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    found += shard_links(bits[a:b], ids[a:b], radius)
            return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_from = int(np.searchsorted(rest["shard"].to_numpy(), rest["shard"].iloc[-1])) if len(rest) else 0
            if open_from:
                yield edges(rest.iloc[:open_from])
                rest = rest.iloc[open_from:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield edges(rest)

    return dealt.mapInPandas(search, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, bits, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id reachable over links of at most
    ``radius`` differing bits. Equal fingerprints are searched once, so exact
    copies cost nothing more. Null and empty texts share fingerprint 0 and
    form one group. A row without doc_id gets the component of its
    fingerprint. Other columns are not read. An empty table gives no rows.
    """
    prints = stored(hand_over_few(docs).select("doc_id", fingerprint_column(text_or_empty(), shingle).alias("bits")), "simhash")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    groups = connected_components(near_links(distinct.where("id is not null").select("id", "bits"), radius))
    component = (distinct.join(groups, F.col("id") == F.col("node"), "left")
                 .select(F.col("bits").alias("_bits"), F.coalesce("component", "id").alias("component_id")))
    return (prints.join(component, F.col("bits") == F.col("_bits"))
            .select("doc_id", "bits", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least doc_id.

    Rows that share a doc_id stay or go together; rows without doc_id stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle, radius)
    gone = stored(groups.where("doc_id is not null").groupBy("doc_id")
                  .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"))
                  .where("not stays").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
