"""Near-duplicate vectors by search in a robust-pruned graph.

Vectors are dealt to overlapping shards around k-means centres. Each shard
builds a flat neighbour graph with robust pruning; the adjacency lists of a
vector are united over its shards. A greedy search from the shard's medoids
finds each vector's surroundings and expands as long as it meets neighbours
within range. Crowded shards are compared in pairs of blocks instead, each pair
by a task of its own. Links are verified in double precision and added up block
by block, and recall is audited against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.components import connected_components
from beatline.llm.store import stored

SLACK = 1e-4  # single precision searches this much below the threshold; double precision decides


def is_usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series, width: int, dtype: type = np.float32) -> np.ndarray:
    """Rows of length one; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    out /= np.abs(out).max(1, keepdims=True)
    return (out / np.linalg.norm(out, axis=1, keepdims=True)).astype(dtype)


def centres(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of unit vectors, as unit vectors."""
    chosen = sample[np.random.default_rng(7).choice(len(sample), k, replace=False)].copy()
    for _ in range(rounds):
        near = np.concatenate([(sample[i:i + 4096] @ chosen.T).argmax(1) for i in range(0, len(sample), 4096)])
        total = np.zeros_like(chosen)
        np.add.at(total, near, sample)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        chosen = np.where(size > 1e-6, total / np.maximum(size, 1e-6), chosen)
    return chosen


def pruned_graph(x: np.ndarray, degree: int = 24, pool: int = 64, alpha: float = 1.2) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of a robust-pruned graph over unit vectors.

    Each node's candidates are its nearest nodes and some random ones. The
    nearest candidate becomes a neighbour and removes all candidates that are
    ``alpha`` times nearer to it than to the node, until none is left.
    """
    n, rng, ends = len(x), np.random.default_rng(7), []
    pool = min(pool, n - 1)
    for a in range(0, n, 256):
        own = np.arange(a, min(a + 256, n))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -2
        candidates = np.c_[np.argpartition(-near, pool - 1, 1)[:, :pool], rng.integers(0, n, (len(own), pool // 4))]
        apart = 1 - np.take_along_axis(near, candidates, 1)
        apart[candidates == own[:, None]] = np.inf
        vectors = x[candidates]
        for _ in range(degree):
            best = apart.argmin(1)
            row = np.flatnonzero(np.isfinite(apart[np.arange(len(own)), best]))
            if not len(row):
                break
            picked = best[row]
            ends.append(np.c_[own[row], candidates[row, picked]])
            between = 1 - np.einsum("rcd,rd->rc", vectors[row], vectors[row, picked])
            rest = apart[row]
            rest[alpha * between <= rest] = np.inf
            rest[np.arange(len(row)), picked] = np.inf
            apart[row] = rest
    edges = np.concatenate(ends) if ends else np.zeros((0, 2), int)
    return edges[:, 0], edges[:, 1]


def medoids(x: np.ndarray, count: int = 16) -> np.ndarray:
    """The nodes nearest to the middle of all and to the middles of a few clusters."""
    middle = x.mean(0, keepdims=True)
    points = np.concatenate([middle, centres(x, min(count, len(x)), 2)])
    return np.unique((x @ points.T).argmax(0))


def range_search(x: np.ndarray, source: np.ndarray, target: np.ndarray, least: float, beam: int = 48,
                 step: int = 16, many: int = 256) -> np.ndarray:
    """Matrix of the pairs of nodes found to have a cosine of at least ``least``.

    From the medoids, the search expands the best nodes seen: ``beam`` of them
    in any case, and beyond that all that lie within range. A node with more
    than ``many`` expanded is compared with all others, which costs less.
    """
    n = len(x)
    order = np.argsort(source, kind="stable")
    target = target[order]
    begin = np.searchsorted(source[order], np.arange(n + 1))
    entries, found = medoids(x), np.zeros((n, n), bool)
    for a in range(0, n, 256):
        own = np.arange(a, min(a + 256, n))
        seen = np.full((len(own), n), -np.inf, np.float32)
        seen[:, entries] = x[own] @ x[entries].T
        waiting = seen.copy()
        expanded = np.zeros(len(own), int)
        while True:
            crowd = np.flatnonzero(expanded > many)
            if len(crowd):
                seen[crowd] = x[own[crowd]] @ x.T
                waiting[crowd], expanded[crowd] = -np.inf, 0
            best = np.argpartition(-waiting, min(step, n) - 1, 1)[:, :step]
            score = np.take_along_axis(waiting, best, 1)
            go = np.isfinite(score) & ((score >= least) | (expanded < beam)[:, None])
            row, column = np.nonzero(go)
            if not len(row):
                break
            node = best[row, column]
            waiting[row, node] = -np.inf
            expanded += go.sum(1)
            count = begin[node + 1] - begin[node]
            place = np.repeat(begin[node] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            flat = np.unique(np.repeat(row, count) * n + target[place])
            row, node = flat // n, flat % n
            new = np.isinf(seen[row, node])
            row, node = row[new], node[new]
            near = np.einsum("ij,ij->i", x[own[row]], x[node])
            seen[row, node] = near
            waiting[row, node] = near
        found[own] = seen >= least
    return found | found.T


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the first node of each node's group, after the groups of each a and b are joined."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


class Tally:
    """Links and groups of a shard's members, added up block by block; no pair is kept."""

    def __init__(self, members: pd.DataFrame, width: int, least: float) -> None:
        self.ids, self.least = members["id"].to_numpy(), least
        self.copies = members["copies"].to_numpy(np.float64)
        self.exact = unit(members["vector"], width, np.float64)
        shards = np.stack(members["shards"])
        row, column = np.nonzero(shards < members["shard"].iloc[0])
        names, place = np.unique(shards[row, column], return_inverse=True)
        self.earlier = np.zeros((len(members), len(names)), np.float32)
        self.earlier[row, place] = 1
        self.links, self.root = np.zeros(len(members)), np.arange(len(members))

    def add(self, own: np.ndarray, others: np.ndarray, near: np.ndarray | bool = True) -> None:
        """Add the links between ``own`` and later members among ``others``, where ``near`` allows them."""
        linked = near & (self.exact[own] @ self.exact[others].T >= self.least) & (others > own[:, None])
        met = np.flatnonzero(linked.any(0))
        others, linked = others[met], linked[:, met]
        row, column = np.nonzero(linked)
        groups = np.zeros((len(own), len(self.ids)), bool)
        groups[row, self.root[others[column]]] = True
        row, group = np.nonzero(groups)
        self.root = join_groups(self.root, own[row], group)
        first = (linked & (self.earlier[own] @ self.earlier[others].T == 0)).astype(np.float64)
        self.links[own] += first @ self.copies[others]
        self.links[others] += self.copies[own] @ first

    def result(self) -> pd.DataFrame:
        return pd.DataFrame({"id": self.ids, "links": self.links.astype(np.int64), "root": self.ids[self.root]})


def _link_shards(members: DataFrame, width: int, least: float, searched: int, block: int) -> DataFrame:
    """(id, links, root) of the members of each shard: linked copies and a member of the same group there.

    ``members`` is (shard, shards, id, copies, vector). A pair that several
    shards hold is counted in the first of them only. Shards of more than
    ``searched`` members are compared in blocks of about ``block``, and have a
    row for each comparison that a member takes part in.
    """
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        source, target = pruned_graph(unit(shard["vector"], width)) if len(shard) > 1 else (np.zeros(0, int),) * 2
        ids = shard["id"].to_numpy()
        both = pd.DataFrame({"id": np.r_[ids[source], ids[target]], "to": np.r_[ids[target], ids[source]]})
        lists = both.drop_duplicates().groupby("id")["to"].agg(list)
        return pd.DataFrame({"id": lists.index.to_numpy(np.int64), "to": lists.to_numpy()})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        ids, x = shard["id"].to_numpy(), unit(shard["vector"], width)
        lists = [np.asarray(to, np.int64) if to is not None else np.zeros(0, np.int64) for to in shard["to"]]
        source, to = np.repeat(np.arange(len(ids)), [len(t) for t in lists]), np.concatenate(lists)
        at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
        here = ids[at] == to
        near = range_search(x, source[here], at[here], least - SLACK)
        tally = Tally(shard, width, least)
        for i in range(0, len(ids), 256):
            tally.add(np.arange(i, min(i + 256, len(ids))), np.arange(i, len(ids)), near[i:i + 256, i:])
        return tally.result()

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(["block", "id"], ignore_index=True)
        one, two = blocks["one"].iloc[0], blocks["two"].iloc[0]
        tally, end = Tally(blocks, width, least), int((blocks["block"] == one).sum())
        for i in range(0, end, 256):
            tally.add(np.arange(i, min(i + 256, end)), np.arange(i if one == two else end, len(blocks)))
        return tally.result()

    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
    sized = members.join(F.broadcast(sizes), "shard")
    crowded = sized.where(F.col("size") > searched).withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    crowded = crowded.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("one"), F.greatest("block", other).alias("two")))
    compared = (crowded.select("shard", "shards", "id", "copies", "vector", "block", F.inline(pairs))
                .groupBy("shard", "one", "two").applyInPandas(compare, "id long, links long, root long"))
    members = sized.where(F.col("size") <= searched).drop("size")
    graph = (members.groupBy("shard").applyInPandas(build, "id long, to array<long>")
             .groupBy(F.col("id").alias("_id")).agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("to")))
    return (members.join(graph, F.col("id") == F.col("_id"), "left").drop("_id")
            .groupBy("shard").applyInPandas(search, "id long, links long, root long").unionByName(compared))


def audit_recall(vectors: DataFrame, links: DataFrame, width: int, least: float, queries: int = 500) -> float:
    """Share of the links of ``queries`` vectors, chosen by hash, that ``links`` (id, links) has.

    Each is compared with every vector by brute force, in blocks. 1 if they have no links.
    """
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(queries).select("id", "vector").toPandas()
    asked, asked_ids = unit(chosen["vector"], width, np.float64), chosen["id"].to_numpy()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(asked_ids))
        for batch in batches:
            near = unit(batch["vector"], width, np.float64) @ asked.T >= least
            near &= batch["id"].to_numpy()[:, None] != asked_ids
            total += batch["copies"].to_numpy() @ near
        yield pd.DataFrame({"id": asked_ids, "n": total.astype(np.int64)})

    real = vectors.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    met = real.join(links, "id").agg(F.sum(F.least("n", "links")), F.sum("n")).first()
    return met[0] / met[1] if met[1] else 1.0


def link_vectors(embeddings: DataFrame, least: float = 0.95, shard_size: int = 1_500, overlap: int = 3,
                 sample_size: int = 20_000, least_recall: float = 0.95, searched: int = 8_000,
                 block: int = 4_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings`` (vec_id, embedding).

    Vectors link at a cosine of at least ``least``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the least vec_id
    reachable, and ``kept`` marks the vector with that id. Vectors that are
    null, zero or hold null or non-finite components link with nothing; exact
    copies are searched once. The centres are fitted to ``sample_size``
    vectors; all are indexed. While the audit finds less than ``least_recall``,
    vectors are dealt to twice as many shards, until comparing all with all
    costs no more; then that is done. Shards of more than ``searched`` vectors
    are compared in blocks of about ``block``. Other columns are not read; an
    empty table gives no rows.
    """
    usable = embeddings.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = stored(usable.groupBy(F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    total, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    k = max(1, min(-(-total // shard_size), sample_size // 8))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_size if k > 1 else 1).select("vector").toPandas()
    middle = centres(unit(sample["vector"], width), k) if total else np.zeros((1, width), np.float32)

    while True:
        shards = min(overlap, k)

        def deal(batches: Iterator[pd.DataFrame], shards: int = shards) -> Iterator[pd.DataFrame]:
            for batch in batches:
                near = -(unit(batch["vector"], width) @ middle.T)
                batch["shards"] = list(np.argpartition(near, shards - 1, 1)[:, :shards].astype(np.int32))
                yield batch[["shards", "id", "copies", "vector"]]

        dealt = vectors.mapInPandas(deal, f"shards array<int>, id long, copies long, {vectors.select('vector').schema.simpleString()[7:-1].replace(':', ' ', 1)}")
        members = stored(dealt.select(F.explode("shards").alias("shard"), "shards", "id", "copies", "vector"), "shards")
        found = stored(_link_shards(members, width, least, searched, block), "vector-links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if (k == 1 and searched == 0) or audit_recall(vectors, links, width, least) >= least_recall:
            break
        overlap *= 2
        if overlap * overlap >= k:  # k shards of overlap / k of all vectors each: as many pairs as there are
            k, middle, searched = 1, middle[:1], 0
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    by_vector = (vectors.join(links, "id").join(groups, F.col("id") == F.col("node"), "left")
                 .select(F.col("vector").alias("_vector"), (F.col("links") + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    own = F.when(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull(), F.col("embedding"))
    component = F.coalesce("component_id", "vec_id")
    return (embeddings.select("vec_id", own.alias("_own")).join(by_vector, F.col("_own") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
