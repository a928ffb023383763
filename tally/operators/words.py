"""Word counting over text lines.

Tokens are produced by a generator in the scan stage; counting is a two-phase hash
aggregate (partial counts per task, one shuffle of (word, partial) pairs, final sum),
which is the combiner pattern done by Catalyst.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import TOKEN_PATTERN, tokens
from tally.operators.ordering import global_row_number, top_k, top_k_per_group
from tally.session import save_and_reread

# Words whose number of documents is broadcast.
COMMON_WORDS = 100_000
# Characters of text whose words one task counts and ranks.
TEXT_PER_TASK = 4_000_000


def tokenize(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per token: line_id, pos (0-based within the line) and token."""
    return lines.select("line_id", F.posexplode(tokens(text)).alias("pos", "token"))


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every distinct token: word, n."""
    words = lines.select(F.explode(tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_source(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every token within each source: source, word, n."""
    words = lines.select("source", F.explode(tokens(text)).alias("word"))
    return words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by UTF-8 byte order: word, n, rank."""
    return top_k(counts, k, [F.desc("n"), F.asc("word")])


def sort_by_key(counts: DataFrame, key: str = "word") -> DataFrame:
    """Word counts with each word's 1-based position in byte order of the key."""
    return global_row_number(counts, [F.asc(key)], name="position")


def approx_top_words(lines: DataFrame, support: float = 0.001, counters: int = 100_000, text: str = "line") -> DataFrame:
    """Words that make up about ``support`` of all tokens or more, with approximate counts: word, n.

    Each task keeps a summary of at most ``counters`` frequent words, and the summaries are
    merged. A count is off by at most 3.5 / ``counters`` of all tokens. Words from nine
    tenths of ``support`` on are reported, so none at or above it is missed.
    """
    found = lines.select(F.explode(tokens(text)).alias("word")).agg(
        F.expr(f"approx_top_k(word, {math.ceil(2 / support)}, {counters})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    top = found.select("total", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= F.lit(0.9 * support) * F.col("total")).select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("n"))


def documents_per_word(docs: DataFrame) -> DataFrame:
    """The number of distinct documents that hold each word: word, df.

    A document's words are made distinct within its row. Only the words of ids on several rows
    have to be brought together for that.
    """
    repeated = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    repeated = save_and_reread(repeated, "repeated-documents")
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    held = lambda some: some.select("doc_id", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    each = held(docs.join(repeated, same, "left_anti")).unionByName(held(docs.join(repeated, same, "left_semi")).distinct())
    return each.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def document_keywords(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each document apart: doc_id, word, occurrences, score, rank.

    A word's score is its occurrences in the document times ln(N / df), to six decimals: N
    documents have a token, and df of them have the word. Ties go to the first word in byte
    order. Documents without a token have no row.

    Texts are shuffled, their words mostly are not. The most common words, which make up the bulk
    of all texts, get their df from a broadcast table. For the others that table gives only a
    bound, but it rules out most words of a document before the rest are joined by word. Words
    take many times the memory of their text, so the texts are dealt by length to tasks that can
    hold their words.
    """
    total, length = docs.agg(F.count_if(F.col("text").rlike(TOKEN_PATTERN)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    parts = math.ceil(length / TEXT_PER_TASK) or 1
    score = lambda df: F.round(F.col("occurrences") * F.ln(F.lit(float(total)) / df), 6)
    holders = save_and_reread(documents_per_word(docs), "word-documents")
    common = save_and_reread(holders.orderBy(F.desc("df"), "word").limit(COMMON_WORDS), "common-words")
    most_holders = common.agg(F.coalesce(F.min("df"), F.lit(1))).first()[0]  # of a word that is not common

    texts = docs.repartition(parts, "doc_id")
    found = texts.select("doc_id", F.explode(tokens("text")).alias("word")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    found = found.join(F.broadcast(common), "word", "left").withColumn("least", score(F.coalesce("df", F.lit(most_holders))))
    best = Window.partitionBy("doc_id").orderBy(F.desc("least")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    possible = found.withColumn("needed", F.nth_value("least", k).over(best)).where(F.col("needed").isNull() | (score(F.coalesce("df", F.lit(1))) >= F.col("needed")))
    possible = save_and_reread(possible.select("doc_id", "word", "occurrences", "df"), "document-words")

    shared = holders.where("df > 1").repartition(parts, "word")
    others = possible.where("df is null").drop("df").repartition(parts, "word").join(shared, "word", "left").withColumn("df", F.coalesce("df", F.lit(1)))
    known = possible.where("df is not null").unionByName(others)
    return top_k_per_group(known.select("doc_id", "word", "occurrences", score(F.col("df")).alias("score")), ["doc_id"], k, [F.desc("score"), F.asc("word")])
