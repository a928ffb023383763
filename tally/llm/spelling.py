"""Spelling variants by composing the vocabulary with one edit.

Rare words are often misspelt forms of frequent ones. Two words are *near* if one inserted,
deleted or replaced letter turns one into the other. A word's *form* is its most frequent near
word, if that is far more frequent, and its *root* is where the forms lead to.

Near words are found by finite-state composition: a minimal acceptor of the vocabulary, then a
transducer that makes one edit, then the acceptor again. The composed machine reads pairs of
words. It is cut at its states before the edit, so that many tasks can list its pairs:

* One edit leaves the first half of the shorter word as it is, or the other half. Words that
  share that half are in the same state, reading forwards or backwards, and form a *start*.
* The rests of a start's words are sorted and become one acceptor. Only pairs that it accepts on
  both sides of the edit are made, not all pairs of the start.
* A start with very many words is dealt over a grid of cells, each with a bounded number of
  words before the edit and as many behind it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import save_and_reread

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent a word's form is, at least.
RATIO = 5
# Words of a start that go into one cell.
CELL = 20_000
_CELL = ["length", "backwards", "half", "i", "j"]


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Every run of at least ``min_length`` letters in the whole texts, A-Z in small letters: the id, word.

    Null texts have none, and repeated rows count again.
    """
    runs = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def spelling_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each distinct word with its form and root: word, form, root, n, n_near, form_n.

    ``words`` has a row for each occurrence in ``word``. Words with fewer letters than
    ``min_length`` (2 at least) or fewer occurrences than ``min_count`` are left out, as are
    nulls. ``n`` counts occurrences and ``n_near`` near words. ``form`` and its count ``form_n``
    are null unless the most frequent near word (the first in code-point order, if several are)
    has at least ``ratio`` times the word's occurrences. A word without form is its own root. An
    empty table gives an empty one.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = save_and_reread(counted.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    around = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = vocabulary.join(around, "word", "left")
    found = -F.col("best.rank") >= ratio * F.col("n")
    formed = joined.select(
        "word", F.when(found, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(found, -F.col("best.rank")).alias("form_n")
    )
    formed = save_and_reread(formed, "word-forms")
    roots = _roots(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last of each word's forms: word, root. Each round doubles the steps taken at once.

    Forms are ever more frequent, by ``ratio`` each, so that a few rounds reach all ends.
    """
    steps = forms.withColumnRenamed("form", "root")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = save_and_reread(steps.join(onward, "root", "left"), "word-roots")
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return steps


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: word, near, near_n.

    ``vocabulary`` has distinct words of two letters or more in ``word`` and their counts in ``n``.
    """
    size = F.length("word")

    def start(length: Column, backwards: bool, before: bool) -> Column:
        """A word among pairs whose shorter word has ``length`` letters; only those can be read before the edit."""
        first = F.floor(length / 2).cast("int")
        half, text = (length - first, F.reverse("word")) if backwards else (first, F.col("word"))
        return F.struct(
            length.alias("length"), F.lit(backwards).alias("backwards"), F.substring(text, F.lit(1), half).alias("half"),
            F.substring(text, half + 1, size).alias("rest"), F.lit(before).alias("shorter"),
        )

    starts = F.array(*[start(length, b, before) for b in (False, True) for length, before in ((size, True), (size - 1, False))])
    placed = vocabulary.select("word", "n", F.explode(starts).alias("s")).select("word", "n", "s.*")
    crowded = placed.groupBy("length", "backwards", "half").agg(F.ceil(F.count(F.lit(1)) / F.lit(CELL)).cast("int").alias("cells")).where("cells > 1")
    dealt = placed.join(crowded, ["length", "backwards", "half"], "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("cells")).cast("int")
    every = F.sequence(F.lit(0), F.col("cells") - 1)
    cell = lambda i, j, before: F.struct(i.alias("i"), j.alias("j"), F.lit(before).alias("before"))
    cells = F.concat(
        F.transform(every, lambda k: cell(k, own, False)),
        F.when(F.col("shorter"), F.transform(every, lambda k: cell(own, k, True))).otherwise(F.array().cast("array<struct<i:int,j:int,before:boolean>>")),
    )
    celled = dealt.withColumn("cell", F.explode(cells)).select("length", "backwards", "half", "cell.*", "rest", "n")
    ordered = celled.repartition(*_CELL).sortWithinPartitions(*_CELL, "rest")
    return ordered.mapInPandas(_list_pairs, "word string, near string, near_n long")


def _list_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of each cell; rows come in order of cells and rests."""
    rows = (row for batch in batches for row in zip(*[batch[c] for c in [*_CELL, "before", "rest", "n"]], strict=True))
    out = []
    for (length, backwards, half, _, _), members in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        sides: tuple[dict[str, int], dict[str, int]] = {}, {}
        for *_, before, rest, n in members:
            sides[before][rest] = n
        behind, ahead = sides
        if not ahead or len(behind) < 2:
            continue
        for a, b in edited_pairs(Acceptor(ahead), Acceptor(behind)):
            word, near = half + a, half + b
            if backwards:
                word, near = word[::-1], near[::-1]
                # Pairs that share the first half as well are found forwards.
                if word[: length // 2] == near[: length // 2]:
                    continue
            out.append((word, near, behind[b]))
            if len(a) < len(b):
                out.append((near, word, ahead[a]))
        if len(out) > 50_000:
            yield pd.DataFrame(out, columns=["word", "near", "near_n"])
            out = []
    yield pd.DataFrame(out, columns=["word", "near", "near_n"])


class Acceptor:
    """The minimal automaton of sorted distinct words.

    ``states`` has, for each state, whether a word may end there, and the next state by letter.
    States with equal endings are one.
    """

    def __init__(self, words: Iterator[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]
        last = ""
        for word in words:
            shared = next((i for i, (x, y) in enumerate(zip(word, last, strict=False)) if x != y), min(len(word), len(last)))
            self._close(path, last, shared)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(path[0])

    def _close(self, path: list[list], word: str, depth: int) -> None:
        """Nothing can be added to the states of ``word`` beyond ``depth``."""
        while len(path) > depth + 1:
            state = self._state(path.pop())
            path[-1][1][word[len(path) - 1]] = state

    def _state(self, built: list) -> int:
        key = (built[0], *built[1].items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append((built[0], built[1]))
        return self._known[key]


def edited_pairs(first: Acceptor, second: Acceptor) -> Iterator[tuple[str, str]]:
    """Pairs of a word of ``first`` and one of ``second`` that has one letter replaced or inserted."""
    endings: dict[tuple[int, int], list[str]] = {}

    def common(p: int, q: int) -> list[str]:
        """Endings that both states accept; found without recursion, as words can be long."""
        stack = [(p, q)]
        while stack:
            at = stack[-1]
            if at in endings:
                stack.pop()
                continue
            (ends_p, next_p), (ends_q, next_q) = first.states[at[0]], second.states[at[1]]
            onward = [(c, (x, next_q[c])) for c, x in next_p.items() if c in next_q]
            missing = [pair for _, pair in onward if pair not in endings]
            if missing:
                stack += missing
                continue
            endings[at] = [""] * (ends_p and ends_q) + [c + rest for c, pair in onward for rest in endings[pair]]
        return endings[p, q]

    before = [("", first.start, second.start)]
    while before:
        read, p, q = before.pop()
        next_p, next_q = first.states[p][1], second.states[q][1]
        for c, y in next_q.items():
            if c in next_p:
                before.append((read + c, next_p[c], y))
            for d, x in next_p.items():
                if c != d:
                    yield from ((read + d + rest, read + c + rest) for rest in common(x, y))
            # Where the letter could be inserted at several places, it is at the last one.
            yield from ((read + rest, read + c + rest) for rest in common(p, y) if not rest.startswith(c))
