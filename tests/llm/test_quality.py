"""The quality model on made-up texts: pairs by their definition, separation of held-out texts, odd rows."""

import random

import numpy as np

from beatline.llm import quality


def made_up_text(good, rng):
    """Invented words; bad texts shout or repeat themselves."""
    words = [rng.choice("abcdefgh") + rng.choice(["ante", "ilo", "umer", "osta"]) * 2 for _ in range(rng.randint(20, 60))]
    if good:
        return " ".join(words) + "."
    return " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " ".join(words[:3] * 15)


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    x = quality.read_features([b"one two two", b"", b"Three!\nfour five"], np.array([[3.0], [np.nan], [0.0]]))
    size = quality.SLOTS + quality.LEVELS * (quality.STATISTICS + 1)
    machine = quality.Machine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    ends = [*x.first[1:], len(x.slots)]
    for margin, a, b in zip(machine.margins(x)[0], x.first, ends):
        slots, values = x.slots[a:b], x.values[a:b].astype(float)
        want = 0.3 + machine.weights[slots] @ values + sum(
            machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j]
            for i in range(len(slots)) for j in range(i))
        assert abs(margin - want) < 1e-4


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    labels = {i: int(i % 3 > 0) for i in range(400)}
    rows = [(i, made_up_text(y, rng), None if i % 5 else i, "x") for i, y in labels.items()]
    rows += [(900, None, None, "x"), (901, "", 0, None), (901, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, slots string")
    known = spark.createDataFrame([*labels.items(), (900, None), (None, 1)], "doc_id long, quality int")
    got = quality.score_documents(docs, known, ["n_chars"]).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == labels[r.doc_id] for r in got if r.held_out and r.doc_id in labels]
    assert len(held) > 40 and np.mean(held) > 0.95
    assert quality.score_documents(docs.where("false"), known).count() == 0
    assert {round(r.score) for r in quality.score_documents(docs, known.where("quality = 1")).collect()} == {1}
    assert {round(r.score) for r in quality.score_documents(docs, known.where("false")).collect()} == {0}
