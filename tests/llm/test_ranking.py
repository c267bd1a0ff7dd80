"""Search results compared with scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from beatline.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)})))


def plain_search(docs, items, top):
    """The best documents by scoring all of them."""
    docs = [(i, terms(t)) for i, t in docs if terms(t)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in docs:
            size = 25 + 75 * sum(c.values()) * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t, k in terms(text).items() if t in c)
            scores += [(-score, i)] * (score > 0)
        rows += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top])]
    return rows


@pytest.mark.parametrize("size", [300, 40_000])
def test_search_equals_scoring_everything(spark, monkeypatch, size):
    rng = random.Random(size)
    monkeypatch.setattr(ranking, "SLICE", size)
    monkeypatch.setattr(ranking, "BLOCK", 2)
    vocabulary = [rng.choice("abcde") * rng.randint(1, 3) + rng.choice(["", "é", "7", "漢"]) for _ in range(60)]

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(vocabulary[int(60 * rng.random() ** 3)].upper() for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(400)] + [(500, None), (501, ""), (502, "?!")]
    docs += [(600 + i, docs[7][1]) for i in range(5)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "unseen"), (22, docs[7][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for block in (10_000, 8):
        got = ranking.search(table, asked, top=6, block=block).collect()
        assert sorted(map(tuple, got)) == plain_search(docs, items, 6)
    assert ranking.search(table, asked.where("false")).count() == 0
    assert ranking.search(table.where("false"), asked).count() == 0
