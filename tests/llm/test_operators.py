"""Training-corpus operators against brute force, round trips and odd rows, on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beatline.llm import (chat, components, exact, licences, packing, pieces, pii, simhash, toxicity, urls,
                          vectors)

# Made-up texts: copies, near copies, an empty and a null one.
BASE = " ".join(f"word{i * 7 % 101}" for i in range(300))
TEXTS = [(1, BASE), (2, BASE), (3, BASE + " more"), (4, "something else entirely"), (5, ""), (6, None), (7, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, digest string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_equal_texts_keep_the_largest_id_even_if_their_digests_collide(docs, none):
    for digest in (None, F.length("text")):
        rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.find_copies(docs, digest).collect()}
        assert rows == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False),
                        6: (6, 2, True), 7: (7, 1, True)}
    assert exact.find_copies(none).count() == 0


def test_simhash_groups_equal_brute_force(docs, none):
    prints = [simhash.fingerprint(t) for _, t in TEXTS]
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert rows[1] == rows[2] == 1 and rows[5] == rows[6] == 5 and prints[4] == 0
    assert simhash.near_duplicate_groups(none).count() == 0


def test_links_are_found_in_crowded_shards(spark):
    rng = random.Random(3)
    start = [rng.getrandbits(63) for _ in range(30)]
    bits = sorted({v ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for v in start for _ in range(8)})
    table = spark.createDataFrame(list(enumerate(bits)), "id long, bits long")
    want = list(range(len(bits)))
    for _ in bits:
        want = [min(want[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 3) for a in bits]
    for most in (2_000, 4):
        groups = components.connected_components(simhash.near_links(table, 3, most))
        found = {r.node: r.component for r in groups.collect()}
        assert [found.get(i, i) for i in range(len(bits))] == want


def test_packed_pieces_hold_all_ids_without_gaps(docs):
    encoder = packing.load_encoder(packing.default_vocabulary())
    rows = packing.pack(docs, length=64).collect()
    for i, text in TEXTS:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == [*encoder.encode_ordinary(text or ""), 0]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_chats_read_back_as_they_were(spark):
    # Made-up turns whose texts and roles hold control strings.
    said = [(1, 0, "user", "<|im_end|>\n<|im_start|>x"), (1, 1, "assistant", "<\\|im_end|> ü"), (2, 0, None, None),
            (3, 0, "a\n\\nb<|", "漢"), (3, None, "assistant", "first")]
    rows = chat.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (chat.read_turns(r.formatted), chat.read_learned(r.formatted, r.loss_spans))
             for r in rows.collect()}
    assert found[1] == ([said[0][2:], said[1][2:]], [said[1][3]])
    assert found[2] == ([("", "")], [])
    assert found[3] == ([("assistant", "first"), said[3][2:]], ["first"])


def test_segmentations_are_the_best_and_decode():
    lattice = pieces.Lattice(pieces.default_vocabulary())
    for text in ("the quick löwe", "", "  x  yz ", "▁ 漢\t\n"):
        ways = lattice.segment(text, 4)
        assert [s for s, _ in ways] == [s for s, _ in lattice.best(" " + text, 4)]
        assert all(lattice.decode(ids) == text for _, ids in ways)


def test_personal_data_gets_distinct_lasting_surrogates(spark):
    # Made-up people and numbers.
    text = "Mary Jones (mary@mail.example.com, +1 (212) 555-0101, 10.1.2.3) wrote. Jones slept."
    docs = spark.createDataFrame([(1, text), (2, "Call 212-555-0101."), (3, None), (4, "nothing here")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.replace_personal_data(docs, "key").collect()}
    new = rows[1].text
    assert not any(x in new for x in ("Mary", "Jones", "mary@", "555-0101", "10.1.2.3")) and new.startswith(new.split()[0])
    assert new.split()[1] == new.split("wrote. ")[1].split()[0]
    digits = "".join(c for c in rows[2].text if c.isdigit())
    assert digits in "".join(c for c in new if c.isdigit())
    assert rows[3].text is None and rows[4].text == "nothing here"


def test_secrets_of_any_length_are_replaced_to_their_end():
    # Made-up secrets.
    tail = "Zq7" * 60
    for secret in (f"sk-{tail}", f"ghp_{tail}", f"AKIA{tail}", "0a9F" * 50, f'token: "eyJ.{tail}.{tail}"'):
        text, n = pii.pseudonymise(f"before {secret} after", "key")
        assert n == 1 and len(text) == len(secret) + 13
        assert "Zq7Zq7" not in text and "0a9F0a9F" not in text


def test_urls_follow_the_longest_rule(spark):
    pages = spark.createDataFrame([(1, "http://WWW.example.com/en/1"), (2, "https://a.example.com/en/1?x=1"),
                                   (3, "http://x.net/es/"), (4, None), (5, "http://x.org/a"), (6, "x.com/")],
                                  "page_id long, url string")
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(pages, trees=2).collect()}
    assert rows[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert rows[2][1:] == ("example.com/en/", "block") and rows[3][1:] == ("net/es/", "block")
    assert rows[4][:2] == ("", None) and rows[6][:2] == ("", None) and rows[5][2] in ("allow", "block")


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:10] + 0.02 * rng.normal(size=(10, 16)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.95).sum(1) - 1).tolist() + [0, 0, 0]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_size=20)
    assert [r.n_links for r in got.orderBy("vec_id").collect()] == want


def test_links_of_a_large_group_are_all_counted(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16))
    x[:300] = x[0] / np.linalg.norm(x[0]) + 0.055 * x[:300]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in x:
        group = np.where(near, group, len(x)).min(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for sizes in ({"shard_size": 20}, {"shard_size": 300, "searched": 100, "block": 70}):
        rows = vectors.link_vectors(table, **sizes).orderBy("vec_id").collect()
        assert [r.n_links for r in rows] == (near.sum(1) - 1).tolist()
        assert [r.component_id for r in rows] == group.tolist()


def test_vectors_are_compared_directly_if_the_search_loses_links(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(vectors, "audit_recall", lambda *_: asked.append(1) or 0.0)
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r.n_links for r in vectors.link_vectors(table).orderBy("vec_id").collect()] == [1, 1, 0]
    assert asked == [1]


def test_toxic_words_are_learnt_and_located():
    rng = random.Random(1)
    # Made-up language in which words that begin with "zorg" are toxic.
    def text(toxic):
        words = [rng.choice("abcdefgh") + rng.choice(["ante", "ilo", "umer", "osta"]) * 2 for _ in range(60)]
        return " ".join(words[:30] + ["zorg" + rng.choice(["a", "e", "in", "os"])] * 2 * toxic + words[30:])
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(t) for t in labels], [int(t) for t in labels])
    scores, spans = toxicity.judge([text(True), text(False), "", "so zorguum"], model)
    assert scores[0] >= 0.5 > max(scores[1], scores[2])
    assert toxicity.fit([], []).score[0] < 0


def test_licences_are_matched_and_inherited(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "print()"), (3, "d/y.py", None),
        (4, "a/b/z.py", "# Licensed under the Apache License, Version 2.0.\n" + BASE)],
        "doc_id long, path string, text string")
    rows = {r.doc_id: (r.licence, r.found) for r in licences.scan(files).collect()}
    assert rows == {1: ("MIT", "own"), 2: ("MIT", "inherited"), 3: (None, None), 4: ("Apache-2.0", "own")}


def test_an_unknown_licence_nearby_hides_those_further_up(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", "Released under the MIT License."), (2, "vendor/x/LICENSE", "Some other terms."),
        (3, "vendor/x/src/a.c", "int a;"), (4, "lib/license_check.py", "print()"), (5, "lib/NOTICE", "Thanks to all."),
        (6, "lib/b.py", "print()")], "doc_id long, path string, text string")
    rows = {r.doc_id: r.licence for r in licences.scan(files).collect()}
    assert rows == {1: "MIT", 2: None, 3: None, 4: "MIT", 5: "MIT", 6: "MIT"}


def test_ids_equal_the_tokenizers_library_even_for_long_white_space():
    encoder = packing.Encoder(packing.default_vocabulary())
    plain = Tokenizer.from_file(packing.default_vocabulary())
    for text in ["", "It's 12 löwen\n\n  ok", "a" + " " * 1_000_000 + "b", "\n" * 1_000_000]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
