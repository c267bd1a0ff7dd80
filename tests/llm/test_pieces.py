"""Segmentations compared with trying all of them, and texts of any length, on made-up words."""

import json
import random
import time
import zlib

from beatline.llm import pieces, queries


def all_ways(lattice, word):
    """Every segmentation of a word as (score, ids)."""
    arcs, found = lattice.arcs(word), {len(word): [(0, ())]}
    for a in range(len(word) - 1, -1, -1):
        found[a] = [(s + rest, ids + more) for start, b, s, ids in arcs if start == a for rest, more in found[b]]
    return found[0]


def test_short_words_equal_full_enumeration():
    lattice, rng = pieces.Lattice(pieces.default_vocabulary()), random.Random(6)
    words = {" " * rng.randint(0, 2) + "".join(rng.choice("thendaiorsß漢é\n\0😀") for _ in range(rng.randint(1, 9)))
             for _ in range(300)} | {" ", "   ", " the", "\t", " x"}
    lattice.learn(words)
    for word in words:
        score, ids, cost = lattice.known[word]
        assert (score, ids, cost) == lattice.first(word)
        ways = sorted(all_ways(lattice, word), reverse=True)
        assert score == ways[0][0] and (score, ids) in ways
        assert cost == (pieces.NEVER if len(ways) == 1 else score - ways[1][0])
        assert [s for s, _ in lattice.best(word, 3)] == [s for s, _ in ways[:3]]


def test_a_million_characters_without_a_space():
    lattice, start = pieces.Lattice(pieces.default_vocabulary()), time.time()
    text = "ontheroad" * 110_000
    assert lattice.decode(lattice.segment(text, 2)[0][1]) == text
    assert time.time() - start < 60


def test_every_segmentation_of_a_document_is_returned(spark, tmp_path):
    texts = {1: "on the road", 2: "", 3: "a"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    lattice = pieces.Lattice(pieces.default_vocabulary())
    for r in queries.best_segmentations(spark, str(tmp_path)).collect():
        ways = [zlib.crc32(json.dumps(list(ids), separators=(",", ":")).encode()) for _, ids in lattice.segment(texts[r.doc_id], 3)]
        assert [r.ids_crc32, *r.others_crc32] == ways and len(r.scores) == len(ways)
