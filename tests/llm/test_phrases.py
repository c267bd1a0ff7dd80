"""Phrases compared with counting everything, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from beatline.llm import phrases


def plain_phrases(texts, threshold, longest=5):
    """All phrases by counting every run of words of one language."""
    words = [re.findall(r"[^ \t]+", piece) for text in texts for piece in
             re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate({i: i + 32 for i in range(65, 91)}))]
    found = Counter(tuple(w[i:i + m]) for w in words for m in range(1, longest + 1) for i in range(len(w) - m + 1))
    n, rows = sum(map(len, words)), []
    frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
    for phrase, a in frequent.items():
        if any(b == a and len(other) > len(phrase) and phrase in {other[i:i + len(phrase)] for i in range(len(other))}
               for other, b in frequent.items()):
            continue
        score, k = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
        rows.append((score, a, " ".join(phrase), found[phrase[:k]], found[phrase[k:]], n))
    rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
    return [(i + 1, p, a, left, right, n, s) for i, (s, a, p, left, right, n) in enumerate(rows)]


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(phrases, "SLICE", 500)  # many slices, so that summaries are merged
    texts = [" ".join(rng.choice(["New York", "new  york City", "a", "b.", "é\tb", "A a a", "x,"]) for _ in range(40))
             for _ in range(30)] + [None, "", "...", "word " * 300]
    rows = [(i, ["en", None][i % 2], t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, phrase string").repartition(5)
    got = phrases.mine(docs, threshold=12).collect()
    for lang, own in (("en", texts[::2]), ("und", texts[1::2])):
        want = plain_phrases(own, 12)
        assert sorted(tuple(r)[1:] for r in got if r.lang == lang) == want and len(want) > 10
    assert phrases.mine(docs.where("false")).count() == 0
    assert phrases.mine(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_longer_texts_do_not_give_more_partial_counts_per_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 500)
    text = " ".join(f"w{i}" for i in range(60))
    every = np.full(1 << phrases.MARKS - 3, 255, np.uint8)
    texts = spark.range(4_000, numPartitions=40).select(F.lit("en").alias("lang"), F.lit(text.encode()).alias("text"))
    rows = phrases.partial_counts(texts, every, every, 2).toPandas()
    assert rows["phrase"].nunique() == 60 + 59
    assert len(rows) <= spark.sparkContext.defaultParallelism * (60 + 59 + 1)
    assert set(rows.groupby(["size", "phrase"])["count"].sum()) == {4_000}
    assert rows.loc[rows["size"] == 0, "count"].sum() == 4_000 * 60


def test_sums_of_counts_are_whole_in_bounded_memory():
    rng = random.Random(5)
    batches = [pa.RecordBatch.from_pylist([{"lang": "en", "size": 1, "phrase": rng.choice([None, b"%d" % rng.randrange(900)]),
                                            "count": rng.randrange(1, 9)} for _ in range(100)]) for _ in range(80)]
    want = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        want[row["phrase"]] += row["count"]
    for most, fewest, largest in ((10**8, len(want), len(want)), (9_000, len(want) + 1, 7_999)):
        got, rows = Counter(), 0
        for batch in phrases.summed(iter(batches), most):
            rows += len(batch)
            for row in batch.to_pylist():
                got[row["phrase"]] += row["count"]
        assert got == want and fewest <= rows <= largest
    assert list(phrases.summed(iter([]), 10)) == []


def test_summaries_keep_every_frequent_key_in_bounded_memory():
    rng = np.random.default_rng(2)
    often = np.repeat(np.arange(50, dtype=np.uint64), 100)
    keys = rng.permutation(np.r_[often, 1000 + np.arange(40_000, dtype=np.uint64)])
    summary = phrases.Summary(threshold=100, least=1_000)
    for part in np.array_split(keys, 60):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= 2_000
    assert set(range(50)) <= set(summary.frequent().tolist()) and summary.lost < 100
