"""Finding benchmark items in training text, with a BM25 index and block-max WAND.

The benchmark is the indexed side, and every passage of every document is a query. An
item's BM25 score is divided by what it would score against itself, so that one threshold
fits short and long items. The index keeps, for each word, its largest part in any score,
and the same for each small block of items. Words whose largest parts together stay far
under the threshold cannot make a match alone; only blocks that hold one of the other words,
and whose largest parts reach the threshold, are scored. That leaves out no item above it.

Items found this way are confirmed in the whole document: question and answer must both be
there, by their runs of three words. A text of few words has hardly any runs, and one changed
word would break them all; it is compared word by word at each place instead.

Words are equal in capitals and small letters of any script, and however their accents are
encoded. Marks around a word do not belong to it.

An index holds a bounded number of items and is sent to every task. Larger benchmarks are
split over several indexes. Each reads the documents once, and its leaks are written before
the next is made, so that no more than one index is in memory. How rare words are is counted over
all items beforehand, so that an item's scores do not depend on the index it falls into.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.shingles import WordHashes, run_hashes
from tally.session import save_and_reread

MIN_SCORE = 0.5
MIN_OVERLAP = 0.5
# The commonest words are not looked up as long as all of them together stay under this part
# of the threshold.
WEAK = 0.1
OVERLAP_WORDS = 3
# Texts with fewer words than this have two runs at most.
FEW_WORDS = OVERLAP_WORDS + 2
PASSAGE_WORDS = 256
# Consecutive passages share this many words; longer items are indexed in parts of so many.
PART_WORDS = 64
ITEMS_PER_INDEX = 20_000
_BLOCK = 2
# Words kept per worker; the table starts anew when it is full.
_MAX_WORDS = 500_000
_K1, _B = 1.2, 0.75
_NO_WORD = -2
_ASCII_MARKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_LEAKS = "array<struct<item_id:string,score:double,question_overlap:double,answer_overlap:double>>"


def find_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items that each whole text contains.

    ``items`` has item_id, question and answer. Each leak has the item's id as text, its
    best score, and the parts of question and answer found. Null and empty texts have none,
    and items without words are never found. Items that repeat an id are searched
    separately and reported once, by the better match. Without items, all leaks are empty.
    Repeated rows are treated alike, and a column named ``leaks_col`` is replaced.
    """
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("question", F.lit("")).alias("q"), F.coalesce("answer", F.lit("")).alias("a"))
    asked = asked.where("item_id is not null").distinct()
    parts = max(math.ceil(asked.count() / ITEMS_PER_INDEX), 1)
    if parts == 1:
        return docs.withColumn(leaks_col, _searched(asked, text_col))
    asked = save_and_reread(asked.withColumn("part", F.pmod(F.xxhash64("item_id", "q", "a"), F.lit(parts)).cast("int")), "benchmark-items")
    words = save_and_reread(asked.select("part", "q", "a").mapInPandas(_entry_words, "part int, word binary, entries long, length long"), "benchmark-words")
    # One row for each distinct word of the benchmark, and one without a word for all entries.
    spread = save_and_reread(words.groupBy("word").agg(F.sum("entries").alias("entries"), F.sum("length").alias("length")), "word-spread")

    # Leaks of several indexes meet by the digest of their text.
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.col(text_col).cast("binary"), 256).alias("digest"))
    written = []
    for i in range(parts):
        # About ITEMS_PER_INDEX items at a time, and their words.
        own = spread.join(words.where(F.col("part") == i).select("word").distinct(), spread["word"].eqNullSafe(words["word"]), "left_semi")
        known = {r["word"] and bytes(r["word"]): (r["entries"], r["length"]) for r in own.collect()}
        part = asked.where(F.col("part") == i).select("item_id", "q", "a")
        leaks = rows.select("digest", F.explode(_searched(part, f"row.{text_col}", known)).alias("leak"))
        written.append(save_and_reread(leaks, "leaks"))
    match = F.max(F.struct("leak.score", "leak.question_overlap", "leak.answer_overlap"))
    best = reduce(DataFrame.unionByName, written).groupBy("digest", "leak.item_id").agg(match.alias("match"))
    found = best.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("item_id", "match.*"))).alias("found"))
    joined = rows.join(found, "digest", "left").withColumn("found", F.coalesce("found", F.array().cast(_LEAKS)))
    own = [c for c in docs.columns if c.lower() != leaks_col.lower()]
    return joined.select(*[F.col("row")[c].alias(c) for c in own], F.col("found").alias(leaks_col))


def _searched(items: DataFrame, text_col: str, spread: dict | None = None) -> Column:
    """The leaks of each text, from one index over all ``items``."""
    rows = [tuple(r) for r in items.collect()]
    return _searcher(rows, spread)(F.coalesce(text_col, F.lit(""))) if rows else F.array().cast(_LEAKS)


def _entry_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many entries of an index each word of an item stands; the row without a word has all entries and their words."""
    bare = BareWords()
    for batch in batches:
        out = []
        for part, question, answer in zip(batch["part"], batch["q"], batch["a"], strict=True):
            entries = index_entries(bare.of(question) + bare.of(answer))
            out += [(part, word, n, 0) for word, n in Counter(w for e in entries for w in e).items()]
            out.append((part, None, len(entries), sum(e.total() for e in entries)))
        yield pd.DataFrame(out, columns=["part", "word", "entries", "length"])


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find_leaks(rows, items).where(F.size("leaks") == 0).select("row.*")


def split_items(items: DataFrame, text_col: str = "text") -> DataFrame:
    """Items kept as one text, as item_id, question and answer: the last sentence is the answer."""
    text = F.trim(F.coalesce(text_col, F.lit("")))
    pattern = r"(?s)^(.*[.!?\n])\s+(\S.*)$"
    question = F.regexp_extract(text, pattern, 1)
    return items.select("item_id", F.when(question == "", text).otherwise(question).alias("question"), F.regexp_extract(text, pattern, 2).alias("answer"))


def _searcher(items: list[tuple[str, str, str]], spread: dict | None):
    """A column function; each task builds the index from the bounded list of items."""

    @F.pandas_udf(_LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items, spread)
        for batch in batches:
            yield batch.map(index.leaks)

    return search


def in_small_letters(text: str) -> str:
    """A text in small letters of any script, with accents in one encoding."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold())


def bare_word(word: str) -> bytes:
    """A word in small letters, without the marks around it; empty if it has nothing but marks."""
    if word.isascii():
        return word.lower().strip(_ASCII_MARKS).encode()
    text = in_small_letters(word)
    first, last = 0, len(text)
    while first < last and unicodedata.category(text[first])[0] not in "LMN":
        first += 1
    while last > first and unicodedata.category(text[last - 1])[0] not in "LMN":
        last -= 1
    return text[first:last].encode("utf-8", "replace")


def index_entries(words: list[bytes]) -> list[Counter]:
    """An item's words as entries of the index: one, or for long items several of equal length."""
    count = math.ceil(len(words) / PART_WORDS)
    size = math.ceil(len(words) / count) if count else 1
    return [Counter(words[i : i + size]) for i in range(0, len(words), size)]


class BareWords(dict):
    """Each word in small letters and without the marks around it, worked out when first asked for."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MAX_WORDS:
            self.clear()
        self[word] = value = bare_word(word)
        return value

    def of(self, text: str) -> list[bytes]:
        """The words of a text; marks that stand alone are none."""
        return [w for w in map(self.__getitem__, text.split()) if w]


class ItemIndex:
    """An inverted index over benchmark items, in blocks.

    ``spread`` tells in how many entries each word stands, and without a word how many entries
    there are and how many words they have, if the benchmark has more than these ``items``.
    """

    def __init__(self, items: Iterable[tuple[str, str, str]], spread: dict[bytes | None, tuple[int, int]] | None = None):
        self.hashes, self.bare = WordHashes(), BareWords()
        self.items = []
        entries: list[tuple[int, Counter]] = []
        for item_id, question, answer in items:
            texts = [self.bare.of(question), self.bare.of(answer)]
            words = texts[0] + texts[1]
            at = len(self.items)
            self.items.append((item_id, [(x, run_hashes(x, OVERLAP_WORDS, self.hashes)) for x in texts]))
            entries += [(at, entry) for entry in index_entries(words)]
        self.entry_item = [at for at, _ in entries]
        self._weigh([c for _, c in entries], spread)
        self.ids = {word.decode(): i for word, i in self.words.items()} | {"": _NO_WORD}

    def _weigh(self, entries: list[Counter], every: dict[bytes | None, tuple[int, int]] | None) -> None:
        spread = Counter(word for entry in entries for word in entry)
        self.words = {word: i for i, word in enumerate(spread)}
        count, length = len(entries), sum(e.total() for e in entries)
        if every:
            count, length = every[None]
            spread = {word: every[word][0] for word in spread}
        mean = length / max(count, 1)
        # Each entry's words and their parts of its score; unused places have part 0.
        padded = -(-len(entries) // _BLOCK) * _BLOCK
        self.entry_words = np.zeros((padded, PART_WORDS), np.int32)
        self.entry_parts = np.zeros((padded, PART_WORDS), np.float32)
        blocks: dict[int, dict[int, float]] = defaultdict(dict)
        for at, entry in enumerate(entries):
            norm = _K1 * (1 - _B + _B * sum(entry.values()) / mean)
            ids = np.array([self.words[w] for w in entry], np.int64)
            idf = np.log1p([(count - spread[w] + 0.5) / (spread[w] + 0.5) for w in entry])
            tf = np.array(list(entry.values()), np.float64)
            score = idf * tf * (_K1 + 1) / (tf + norm)
            score /= score.sum()
            self.entry_words[at, : len(ids)] = ids
            self.entry_parts[at, : len(ids)] = score
            for word, part in zip(ids.tolist(), score.tolist(), strict=True):
                blocks[word][at // _BLOCK] = max(part, blocks[word].get(at // _BLOCK, 0.0))
        # The blocks of all words one after the other, with the largest part in each.
        lists = [blocks[w] for w in range(len(self.words))]
        self.lengths = np.array([len(x) for x in lists], np.int64)
        self.starts = self.lengths.cumsum() - self.lengths
        self.block_ids = np.array([b for x in lists for b in x], np.int64)
        self.block_most = np.array([m for x in lists for m in x.values()], np.float64)
        self.most = np.array([max(x.values()) for x in lists])
        self.n_blocks = padded // _BLOCK
        self.present = np.zeros(len(self.words), bool)

    def leaks(self, text: str) -> list[dict]:
        """The items that a whole text contains."""
        ids = self._word_ids(text)
        best: dict[int, float] = {}
        for start in range(0, max(len(ids) - PART_WORDS, 1), PASSAGE_WORDS - PART_WORDS):
            passage = np.sort(ids[start : start + PASSAGE_WORDS])
            passage = passage[np.searchsorted(passage, 0) :]
            passage = passage[np.concatenate([[True], passage[1:] != passage[:-1]])] if len(passage) else passage
            for entry, score in self.search(passage):
                item = self.entry_item[entry]
                best[item] = max(score, best.get(item, 0.0))
        # Only a text with a candidate has its words looked at themselves.
        return self._confirmed(self.bare.of(text), ids, best) if best else []

    def _word_ids(self, text: str) -> np.ndarray:
        """The index's number for each word of a text, -1 for words that it lacks."""
        words = list(map(str.strip, in_small_letters(text).split(), repeat(_ASCII_MARKS)))
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        if not text.isascii():
            # Marks of other scripts may be left around words that were not found.
            for i in np.flatnonzero(ids == -1).tolist():
                word = words[i]
                if (word[-1] > "\x7f" or word[0] > "\x7f") and not (word[0].isalnum() and word[-1].isalnum()):
                    bare = bare_word(word)
                    ids[i] = self.words.get(bare, -1) if bare else _NO_WORD
        return ids[ids != _NO_WORD]

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All entries that reach MIN_SCORE against a passage's distinct words, with their scores."""
        most = self.most[words]
        if most.sum() < MIN_SCORE:
            return []
        order = most.argsort()
        together = most[order].cumsum()
        weak = int(np.searchsorted(together, WEAK * MIN_SCORE))
        rest = together[weak - 1] if weak else 0.0
        strong = words[order[weak:]]
        lengths = self.lengths[strong]
        ends = lengths.cumsum()
        at = np.arange(ends[-1]) + np.repeat(self.starts[strong] - ends + lengths, lengths)
        bound = np.bincount(self.block_ids[at], self.block_most[at], self.n_blocks)
        blocks = np.flatnonzero((bound > 0) & (bound + rest >= MIN_SCORE))
        if not len(blocks):
            return []
        entries = (blocks[:, None] * _BLOCK + np.arange(_BLOCK)).ravel()
        self.present[words] = True
        scores = (self.entry_parts[entries] * self.present[self.entry_words[entries]]).sum(axis=1)
        self.present[words] = False
        # A hair below the threshold, as parts are stored with seven digits.
        reached = np.flatnonzero(scores >= MIN_SCORE - 1e-6)
        return list(zip(entries[reached].tolist(), scores[reached].tolist(), strict=True))

    def _confirmed(self, words: list[bytes], ids: np.ndarray, best: dict[int, float]) -> list[dict]:
        runs = run_hashes(words, OVERLAP_WORDS, self.hashes)
        out: dict[str, dict] = {}
        for item, score in best.items():
            item_id, texts = self.items[item]
            overlaps = [self._part_found(own, own_runs, ids, runs) for own, own_runs in texts]
            if min(overlaps) >= MIN_OVERLAP and score > out.get(item_id, {}).get("score", 0.0):
                out[item_id] = {"item_id": item_id, "score": score, "question_overlap": overlaps[0], "answer_overlap": overlaps[1]}
        return [out[k] for k in sorted(out)]

    def _part_found(self, own: list[bytes], own_runs: np.ndarray, ids: np.ndarray, runs: np.ndarray) -> float:
        """The part of a question's or answer's word runs that the document has; of few words, the most at one place."""
        if not own:
            return 1.0
        if len(own) >= FEW_WORDS:
            return len(np.intersect1d(own_runs, runs, assume_unique=True)) / len(own_runs)
        edge = np.full(len(own) - 1, -1)
        places = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, ids, edge]), len(own))
        return int((places == [self.words[w] for w in own]).sum(axis=1).max()) / len(own)
