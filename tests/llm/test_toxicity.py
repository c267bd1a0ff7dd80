"""Toxic words and spans in made-up texts of several scripts, and the chain's marginals by full enumeration."""

import itertools
import random

import numpy as np
import pytest

from beatline.llm import toxicity


def words_of(text):
    words, _ = toxicity.read_words([text.encode()])
    return [text.encode()[a:b].decode() for a, b in zip(words.start, words.end)], words.slots


def test_words_end_at_punctuation_of_any_script():
    assert words_of("“Zorg”—l’été «ça»… ¿qué? 5µm，好")[0] == ["Zorg", "l", "été", "ça", "qué", "5µm", "好"]
    assert words_of("x漢字です。zürich") [0] == ["x", "漢", "字", "で", "す", "zürich"]
    assert words_of("")[0] == words_of("…")[0] == []
    bare, quoted = words_of("zorg")[1], words_of("„zorg“")[1]
    assert bare.tolist() == quoted.tolist()


def test_all_of_a_long_word_counts():
    long = "unbelievablylongwordthatgoeson"
    assert words_of(long + "a")[1][0, -1] != words_of(long + "b")[1][0, -1]
    assert words_of("x" * 3_000_001)[1][0, -1] != words_of("x" * 3_000_000 + "y")[1][0, -1]


@pytest.mark.parametrize("toxic, clean", [("“zorgin”", "“lumera”"), ("abcdefghijklmnopqrstzorg", "abcdefghijklmnopqrstfine"),
                                          ("我們壞蛋他們", "我們朋友他們")])
def test_toxic_words_are_found_in_their_place(toxic, clean):
    rng = random.Random(1)

    def text(word):
        words = [rng.choice("abcdefgh") + rng.choice(["ante", "ilo", "umer", "osta"]) * 2 for _ in range(60)]
        return " ".join(words[:30] + [word] * 2 + words[30:])
    labels = [i % 4 == 0 for i in range(400)]
    model = toxicity.fit([text(toxic if t else clean) for t in labels], [int(t) for t in labels])
    bad, good = text(toxic), text(clean)
    scores, spans = toxicity.judge([bad, good, ""], model)
    assert scores[0] >= 0.5 > max(scores[1:]) and spans[1:] == [[], []]
    found = "".join(bad[a:b] for a, b in spans[0])
    assert found and all(bad[a:b].strip("“” ") in bad for a, b in spans[0])
    assert all(bad.index(toxic) <= a < b <= bad.rindex(toxic) + len(toxic) for a, b in spans[0])


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    model = toxicity.Model(rng.normal(0, 0.4, toxicity.SLOTS).astype(np.float32), -0.3, rng.normal(size=2),
                           rng.normal(size=(2, 2)), np.zeros(3))
    model.words[0] = 0
    words, _ = toxicity.read_words([b"one two three four", b"five six"])
    lift = model.words[words.slots].sum(1, dtype=float) + model.bias
    weights, chance = 0.0, np.zeros(6)
    for states in itertools.product((0, 1), repeat=6):
        log = sum(lift[i] for i in range(6) if states[i])
        log += sum(model.start[s] if words.first[i] else model.moves[states[i - 1], s] for i, s in enumerate(states))
        weights += np.exp(log)
        chance += np.exp(log) * np.array(states)
    assert np.allclose(toxicity.marginals(words, model)[0], chance / weights, atol=1e-9)
