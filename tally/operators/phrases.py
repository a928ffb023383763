"""Finding phrases in text with an index of word positions.

The index has one row for each word of the text, with its line and place. A phrase is looked up
by its rarest word: only where that stands can the phrase be. The other words are then checked at
their places, each by a join on word, line and place at once. So a common word in a phrase costs
no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import save_and_reread

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A year in parentheses at the end of a title, with no word behind it.
YEAR_PATTERN = r"\([0-9]{4}\)[^\p{L}\p{M}\p{N}]*\z"


def words_of(text: Column | str) -> Column:
    """The words of a text in order, each in lower case: runs of letters, marks and numbers of any script."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0), F.lower)


def word_positions(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """The index: word, line_id, pos (from 0)."""
    return lines.select("line_id", F.posexplode(words_of(text_col)).alias("pos", "word")).select("word", "line_id", "pos")


def title_phrases(movies: DataFrame) -> DataFrame:
    """The words of each catalog title without its year: item_id, words. Titles without other words are left out."""
    words = words_of(F.regexp_replace("title", YEAR_PATTERN, ""))
    return movies.select("item_id", words.alias("words")).where(F.size("words") > 0)


def find_phrases(index: DataFrame, phrases: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Every place where all words of a phrase follow one another in a line: line_id, pos of the first word, the id.

    ``index`` has rows of :func:`word_positions`, and ``phrases`` an id and ``words``. Mentions may
    overlap, and phrases with equal words each get their own rows.
    """
    # Places are compared in large numbers, so they carry a phrase's number instead of its words.
    distinct = save_and_reread(phrases.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    asked = distinct.select("phrase", "words", F.posexplode("words").alias("at", "word"))
    held = index.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("places"))
    # A word that the text lacks has no places, and neither has its phrase.
    by_rarity = Window.partitionBy("phrase").orderBy(F.coalesce("places", F.lit(0)), "at")
    rarest = asked.join(held, "word", "left").withColumn("rank", F.row_number().over(by_rarity)).where("rank = 1 and places > 0")
    possible = index.join(rarest.select("phrase", "words", "at", "word"), "word").withColumn("start", F.col("pos") - F.col("at")).where("start >= 0")
    single = possible.where(F.size("words") == 1).select("phrase", "line_id", "start")
    several = possible.where(F.size("words") > 1)
    wanted = several.select("phrase", F.size("words").alias("size"), "line_id", "start", F.posexplode("words").alias("at", "word"))
    wanted = wanted.select("phrase", "size", "line_id", "start", "word", (F.col("start") + F.col("at")).alias("pos"))
    met = wanted.join(index, ["word", "line_id", "pos"]).groupBy("phrase", "size", "line_id", "start").agg(F.count(F.lit(1)).alias("n"))
    found = met.where("n = size").select("phrase", "line_id", "start").unionByName(single)
    named = phrases.join(distinct, "words").select("phrase", id_col)
    return found.join(named, "phrase").select("line_id", F.col("start").alias("pos"), id_col)
