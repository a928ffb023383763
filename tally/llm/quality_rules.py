"""Quality rules by distribution divergence.

Text that people wrote for readers uses kinds of characters, and the commonest words of its
language, in steady proportions. Lists, shouting, markup debris and generated filler do
not. Each document's two histograms (character classes; common words) are compared with
those of its language by the Jensen-Shannon distance. Texts under a minimum length are rejected
outright.

All references are learned from the documents: the common words of each language, their usual
shares, and how far texts of a language and length usually stray from them. Short texts scatter by
chance, so that they may stray further. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.ordering import top_k_per_group
from tally.session import save_and_reread

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
# Largest part of the words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
# How many of a language's commonest words are compared, and how long they are at most: words
# that hold sentences together are short. Languages with fewer texts are judged on characters only.
COMMON_WORDS = 30
LONGEST_WORD = 6
MIN_TEXTS = 50
# How far a text may stray, in usual deviations of its language.
MAX_DEVIATIONS = 6.0
_OTHER = ""
_SPACE = r"[\x20\x09-\x0D]"
# Characters that are neither lower-case letters nor white space fall into these classes.
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "stop": r"[.,;:'\"()-]",
    "symbol": r"[^\p{L}\p{M}\p{Nd}.,;:'\"()-]",
}
SYMBOLS = r"[#*$%&|<>]"


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, counts, distances and verdict.

    Counts: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that repeat an
    earlier line), n_repeat_words (words in three-word windows found twice or more).
    ``base_failed`` marks texts of fewer than MIN_WORDS words or with more than
    MAX_REPEATED_PERCENT of them repeated. ``class_distance`` and ``word_distance`` are
    Jensen-Shannon distances to the references of the document's language, and ``kept`` is
    true if the base holds and the two distances together are usual.

    A null or empty text has no words and fails. A null language is taken to be the one
    whose common words are most frequent in the text. Languages with fewer than MIN_TEXTS texts
    are judged together, on characters only, and with so few of them by the base alone. Repeated
    rows and null ids are judged like all others; an empty table gives an empty table; other
    columns are ignored.
    """
    listed = common_words(docs, text_col, lang_col)
    counts = save_and_reread(document_counts(docs, listed, id_col, text_col, lang_col), "quality-counts")
    mean = lambda column, size: F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(size)])
    usual = counts.where(~F.col("base_failed")).groupBy("language").agg(
        mean("classes", len(CHARACTER_CLASSES) + 1).alias("usual_classes"), mean("common", COMMON_WORDS + 1).alias("usual_common")
    )
    # At most one row for each language with enough texts and one for all others.
    held = counts.join(F.broadcast(usual.withColumnRenamed("language", "_language")), F.col("language") == F.col("_language"), "left").withColumns(
        {
            "class_distance": jensen_shannon(F.col("classes"), F.col("usual_classes")),
            "word_distance": F.when(F.col("language") != _OTHER, jensen_shannon(F.col("common"), F.col("usual_common"))),
        }
    )
    own = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    strays = F.coalesce("class_distance", F.lit(0.0)) + F.coalesce("word_distance", F.lit(0.0))
    judged = held.select(*own, "language", "class_distance", "word_distance", strays.alias("strays"), F.floor(F.log2(F.greatest("n_words", F.lit(1)))).alias("magnitude"))
    near = F.col("strays") <= F.coalesce("limit", F.lit(2.0))
    return judged.join(F.broadcast(_limits(judged)), ["language", "magnitude"], "left").select(
        *own, (~F.col("base_failed") & near).alias("kept"), "language", "class_distance", "word_distance"
    )


def _limits(judged: DataFrame) -> DataFrame:
    """How far texts of each language and magnitude (doublings of the word count) may stray: language, magnitude, limit.

    Poor texts stray upwards only. So the usual deviation is taken below the median. Where
    too few texts have a magnitude, the limit is that of the next shorter or longer texts.
    """
    middle = F.percentile_approx("strays", F.array(F.lit(0.16), F.lit(0.5)), F.lit(10_000))
    spread = judged.where(~F.col("base_failed")).groupBy("language", "magnitude").agg(middle.alias("m"), F.count(F.lit(1)).alias("texts"))
    low, median = F.get("m", F.lit(0)), F.get("m", F.lit(1))
    own = F.when(F.col("texts") >= MIN_TEXTS, median + MAX_DEVIATIONS * (median - low))
    # One row for each language and magnitude.
    order = Window.partitionBy("language").orderBy("magnitude")
    shorter = F.last("limit", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    longer = F.first("limit", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return spread.withColumn("limit", own).select("language", "magnitude", F.coalesce(shorter, longer).alias("limit"))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """The commonest short words, in small letters, of each language with MIN_TEXTS texts or more, counted over all texts."""
    texts = docs.where(F.length(text_col) > 0).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    known = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    short = F.filter(F.split("text", f"{_SPACE}+"), lambda w: w.rlike(rf"^\p{{L}}{{1,{LONGEST_WORD}}}$"))
    counts = texts.select("lang", F.explode(short).alias("word")).groupBy("lang", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts.join(F.broadcast(known.select("lang")), "lang", "left_semi"), ["lang"], COMMON_WORDS, [F.desc("n"), F.asc("word")])
    out: dict[str, list[str]] = {}
    for r in best.orderBy("lang", "rank").collect():
        out.setdefault(r["lang"], []).append(r["word"])
    return out


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance, 0 to 1, between two histograms whose values sum to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def document_counts(docs: DataFrame, listed: dict[str, list[str]], id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts, base verdict, language and both histograms (as shares) of each document."""
    text, words = F.col("text"), F.col("words")
    every = sorted({w for ws in listed.values() for w in ws})
    spellings = every + [w.capitalize() for w in every]
    split = docs.select(
        F.col(id_col),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).withColumns(
        {
            "words": F.filter(F.split("text", f"{_SPACE}+"), lambda w: w != ""),
            "marks": F.regexp_replace("text", r"[\p{Ll}\x20\x09-\x0D]+", ""),
            "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    counted = split.select(
        id_col,
        "lang",
        "words",
        F.size("words").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(_SPACE))).alias("word_chars"),
        F.regexp_count("marks", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(F.filter("words", lambda w: w.isin(spellings)), F.lower).alias("found"),
        F.array(*[F.regexp_count("marks", F.lit(p)) for p in CHARACTER_CLASSES.values()]).alias("marked"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    of_language = F.create_map(*[x for k, v in listed.items() for x in (F.lit(k), F.lit(v))]) if listed else F.lit(None).cast("map<string,array<string>>")
    held = lambda ws: F.size(F.filter("found", lambda w: w.isin(ws)))
    shares = [F.struct(held(ws).alias("n"), F.lit(k).alias("k")) for k, ws in listed.items()]
    guessed = F.array_max(F.array(*shares))["k"] if shares else F.lit(_OTHER)
    known = F.when(F.col("lang").isin(list(listed)), F.col("lang")).when(F.col("lang").isNotNull(), _OTHER)
    told = counted.withColumns(
        {
            "language": F.coalesce(known, guessed),
            "n_repeat_words": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0),
        }
    )
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    listed = F.coalesce(F.element_at(of_language, F.col("language")), F.array().cast("array<string>"))
    common = F.transform(listed, lambda w: F.size(F.filter("found", lambda x: x == w)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    with_rest = lambda counts, all_of: F.transform(F.concat(counts, F.array(all_of - F.aggregate(counts, F.lit(0), lambda a, b: a + b))), lambda c: c / all_of)
    return told.withColumn("common", common).select(
        id_col,
        "language",
        *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        with_rest(F.col("marked"), chars).alias("classes"),
        with_rest(F.col("common"), n).alias("common"),
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by the three-word windows whose hash occurs at least twice.

    Equal hashes are neighbors once sorted; a window then covers the words up to the next
    repeated one, three at most.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twin = lambda p, x, j: F.coalesce(F.get(p, j)["h"] == x["h"], F.lit(False))
    starts = _bind(
        placed,
        lambda p: F.sort_array(F.transform(F.filter(p, lambda x, j: twin(p, x, j - 1) | twin(p, x, j + 1)), lambda x: x["i"])),
    )
    covered = _bind(starts, lambda q: F.transform(q, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(q, j + 1) - x, F.lit(3)))))
    return F.aggregate(covered, F.lit(0), lambda a, b: a + b)


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def keep_good_text(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text :func:`judge_quality` keeps, with all their columns, whatever their names.

    They are carried through the saved counts, so that no join has to find them again.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return judge_quality(rows, "row").where("kept").select("row.*")
