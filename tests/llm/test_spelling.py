"""Spelling forms against a comparison of all pairs, on words made up for these tests."""

from collections import Counter

import numpy as np
import pytest

from tally.llm import spelling
from tally.llm.spelling import Acceptor, near_words, spelling_forms, word_runs


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(rng, letters, count, longest=9):
    return sorted({"".join(rng.choice(list(letters), rng.integers(2, longest))) for _ in range(count)})


def test_acceptor_is_minimal_and_accepts_the_words():
    words = ["", "bar", "bars", "car", "cars", "tar"]
    acceptor = Acceptor(words)

    def accepted(state):
        ends, onward = acceptor.states[state]
        return [""] * ends + [c + rest for c, to in onward.items() for rest in accepted(to)]

    assert sorted(accepted(acceptor.start)) == words
    # start; after b or c; after ba or ca; after bar or car; after t; after ta; end.
    assert len(acceptor.states) == 7


@pytest.mark.parametrize("cell", [10**6, 7])
def test_near_words_equal_all_pairs(spark, monkeypatch, cell):
    """Few letters, so that words share halves and repeat letters; with small cells, starts are dealt over many."""
    monkeypatch.setattr(spelling, "CELL", cell)
    words = some_words(np.random.default_rng(3), "aabé", 400)
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = Counter(map(tuple, near_words(vocabulary).collect()))
    assert got == Counter({(a, b, i): 1 for a in words for i, b in enumerate(words) if a != b and near(a, b)})


def test_forms_and_roots(spark):
    counts = {"letter": 500, "lettre": 500, "leter": 60, "lettter": 99, "leteer": 5, "letterr": 100, "laterr": 4, "stones": 5, "x": 900}
    counts |= {"aaaaaaa": 5, "aaaaaab": 25, "aaaaabb": 125, "aaaabbb": 625, "aaabbbb": 3_125}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    assert got["letter"] == (None, "letter", 500, 3, None)
    assert got["lettter"] == ("letter", "letter", 99, 1, 500) and got["letterr"] == ("letter", "letter", 100, 1, 500)
    assert got["leteer"] == ("letter", "letter", 5, 1, 500)
    assert got["stones"] == (None, "stones", 5, 0, None) and not {"x", "leter", "laterr"} & set(got)
    assert {got[w][1] for w in got if w.startswith("aaa")} == {"aaabbbb"}
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_word_runs(spark):
    texts = [None, "", "Straße ÉTUDES short; LETTERS_letters x", "ab" * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = [tuple(r) for r in word_runs(docs).collect()]
    assert got == [(2, "straße"), (2, "Études"), (2, "letters"), (2, "letters"), (3, "ab" * 50_000)]
