"""End-to-end jobs: parse raw lines, compute, and write text or table outputs.

Each job takes its input as a DataFrame of lines (or stored files) and output paths,
writes its outputs through :mod:`tally.sources.sinks` (new folders only, published
atomically), and returns the computed result as a DataFrame. The result is computed once and
saved as a table, from which both come.

Text outputs hold 'key TAB value' lines; ordered outputs are range-partitioned and
sorted so part files hold consecutive key ranges in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators import audience, phrases, ranking, readings, recommend, words
from tally.operators.events import current_ratings, merge_current, usable_for_current, validation_problems
from tally.operators.history import PERIOD_COLUMNS, merge_periods, merge_unusable, rating_periods, split_events
from tally.operators.interactions import users_by_item
from tally.session import save_and_reread
from tally.sources import files, parse
from tally.sources.buckets import read_buckets, update_buckets
from tally.sources.sinks import (
    OutputExistsError,
    path_exists,
    write_key_values,
    write_table,
    write_table_once,
    write_text_lines,
)


# Line ids of a common word that may share a file of the word index.
POSITIONS_BLOCK = 1_000_000


def _set_aside(classified: DataFrame, out: str, quarantine: str) -> None:
    """Write the malformed lines to ``quarantine``, unless the job's output exists.

    A quarantine that a stopped run has left is complete and is used again.
    """
    if path_exists(classified.sparkSession, out):
        raise OutputExistsError(out)
    write_table_once(classified.where(~F.col("valid")).select(*parse.LINE_COLUMNS, "reason"), quarantine)


def word_frequency_job(lines: DataFrame, out: str) -> DataFrame:
    """Count whitespace tokens and write 'word TAB n' lines ordered by word."""
    counts = save_and_reread(words.word_count(lines), "word-counts")
    write_key_values(counts, out, "word", "n")
    return counts


def max_reading_job(lines: DataFrame, out: str) -> DataFrame:
    """Highest carried-label reading per label, written as 'label TAB max' ordered by label."""
    result = save_and_reread(readings.max_by_label(readings.labeled_readings(lines)), "label-maxima")
    write_key_values(result, out, "label", "max_reading")
    return result


def best_item_per_user_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Each user's best item from rating lines; malformed lines go to the quarantine table."""
    classified = parse.classify_rating_lines(lines)
    _set_aside(classified, out, quarantine)
    good = classified.where("valid").select("line_id", "user_id", "item_id", "rating")
    best = save_and_reread(ranking.best_item_per_user(good), "best-items")
    write_key_values(best, out, "user_id", "item_id")
    return best


def best_rating_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """The single best rating with the user who gave it, written as 'user TAB item'."""
    classified = parse.classify_rating_lines(lines)
    _set_aside(classified, out, quarantine)
    best = save_and_reread(ranking.best_rating(classified.where("valid").select("user_id", "item_id", "rating")), "best-rating")
    write_key_values(best, out, "user_id", "item_id")
    return best


def top_ten_per_user_job(lines: DataFrame, out: str, quarantine: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best distinct items from packed lines, written in rank order per user."""
    classified = parse.classify_packed_lines(lines)
    _set_aside(classified, out, quarantine)
    triples = parse.explode_packed(classified)
    best = save_and_reread(ranking.top_items_per_user(triples, k), "top-items")
    write_key_values(best, out, "user_id", "item_id", order=["user_id", "rank"])
    return best


def running_best_job(lines: DataFrame, out: str) -> DataFrame:
    """Running best rating across users in id order, written as 'user TAB item' (user alone while none)."""
    triples = parse.parse_packed_ratings(lines)
    result = save_and_reread(ranking.running_best_item(triples), "running-best")
    write_key_values(result, out, "user_id", "item_id")
    return result


def top_ten_items_job(lines: DataFrame, out: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest single rating, written as 'rank TAB item' in rank order."""
    triples = parse.parse_packed_ratings(lines)
    best = save_and_reread(ranking.top_items(triples, k), "top-items")
    write_key_values(best, out, "rank", "item_id")
    return best


def users_of_item_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Each item's users, written as 'item TAB users joined by commas' ordered by item."""
    classified = parse.classify_interaction_lines(lines)
    _set_aside(classified, out, quarantine)
    index = save_and_reread(users_by_item(classified.where("valid").select("line_id", "user_id", "item_id")), "item-users")
    write_key_values(index, out, "item_id", F.array_join("user_ids", ","))
    return index


def recommendation_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Neighbor recommendations, one 'user TAB item' line per supporting like, unordered."""
    classified = parse.classify_rating_lines(lines)
    _set_aside(classified, out, quarantine)
    like_rows = recommend.likes(classified.where("valid").select("line_id", "user_id", "item_id", "rating"))
    # Saved with a count per user and item, not once per supporting like.
    bag = recommend.repeated(save_and_reread(recommend.recommendation_support(like_rows), "recommendations"))
    write_text_lines(bag, F.concat_ws("\t", F.col("user_id").cast("string"), F.col("item_id").cast("string")), out)
    return bag


def unpack_ratings_job(lines: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Rewrite packed lines as one 'user,item,rating' line per triple, fields as trimmed."""
    classified = parse.classify_packed_lines(lines)
    _set_aside(classified, out, quarantine)
    triples = parse.explode_packed(classified).select(
        "line_id", "pos", F.concat_ws(",", "user_text", "item_text", "rating_text").alias("line")
    )
    triples = save_and_reread(triples, "unpacked-lines")
    write_text_lines(triples, F.col("line"), out, order=["line_id", "pos"])
    return triples


def file_snapshot_job(files: DataFrame, out: str) -> DataFrame:
    """Save every stored file's unaltered bytes as one table row per file."""
    table = files.select("path", F.octet_length("content").cast("long").alias("length"), "content")
    write_table(table, out)
    return table.sparkSession.read.parquet(out)


def catalog_lines_job(movies: DataFrame, out: str) -> None:
    """Write the catalog as 'item_id TAB title' lines ordered by item_id."""
    write_key_values(movies, out, "item_id", "title")


def _ingest(good: DataFrame, bad: DataFrame, table: str, quarantine: str) -> DataFrame:
    write_table_once(bad, quarantine)
    write_table_once(good, table)
    return good.sparkSession.read.parquet(table)


def ratings_ingest(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Typed ratings table from rating lines plus a quarantine of malformed lines; rerunnable."""
    classified = parse.classify_rating_lines(lines)
    good = classified.where("valid").select("line_id", "user_id", "item_id", "rating")
    bad = classified.where(~F.col("valid")).select(*parse.LINE_COLUMNS, "reason")
    return _ingest(good, bad, table, quarantine)


def packed_ratings_ingest(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Typed ratings from packed lines (one row per triple) plus a quarantine; rerunnable."""
    classified = parse.classify_packed_lines(lines)
    good = parse.explode_packed(classified).select("line_id", "pos", "user_id", "item_id", "rating")
    bad = classified.where(~F.col("valid")).select(*parse.LINE_COLUMNS, "reason")
    return _ingest(good, bad, table, quarantine)


def interactions_ingest(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Typed interactions (user as text) plus a quarantine of malformed lines; rerunnable."""
    classified = parse.classify_interaction_lines(lines)
    good = classified.where("valid").select("line_id", "user_id", "item_id")
    bad = classified.where(~F.col("valid")).select(*parse.LINE_COLUMNS, "reason")
    return _ingest(good, bad, table, quarantine)


def landed_ratings_ingest(stored: DataFrame, table: str, quarantine: str, damaged: str) -> DataFrame:
    """Typed ratings from stored files of all layouts, plain or compressed; rerunnable.

    Malformed lines go to ``quarantine`` and the paths of ``.gz`` files that do not
    decompress to ``damaged``; such files give no rows.
    """
    spark = stored.sparkSession
    landed = files.landed_rating_files(stored)
    packed = landed.where(F.col("path").endswith(".gz"))
    write_table_once(packed.where(files.is_damaged_gzip("content")).select("path", F.octet_length("content").cast("long").alias("length")), damaged)
    whole = landed.join(spark.read.parquet(damaged), "path", "left_anti")
    lines = files.lines_of_files(whole).join(landed.select(F.col("path").alias("source"), "layout"), "source")
    classified = parse.classify_landed_lines(lines)
    good = parse.explode_packed(classified, ("source", "line_no")).select("source", "line_no", "pos", "user_id", "item_id", "rating")
    return _ingest(good, classified.where(~F.col("valid")).select("source", "line_no", "line", "reason"), table, quarantine)


def rating_log_upsert(events: DataFrame, table: str) -> DataFrame:
    """Merge events into the current-ratings table and return it as it is then.

    The merge keeps per (user, item) the latest event by (rated_at, ingested_at,
    event_id), so applying the same events again, in any batches, changes nothing. Only
    the buckets of users with new events are rewritten.
    """
    update_buckets(usable_for_current(events), table, "user_id", merge_current)
    found = read_buckets(events.sparkSession, table)
    return current_ratings(events.where("false")) if found is None else found


def rating_history_job(events: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Merge events into the table of rating periods and return it as it is then.

    Late events take their place by ``rated_at``. Unusable events go to ``quarantine``, a table
    by bucket too, with their reason. Applying events again changes neither table. Rows are dealt
    out by user and item, so a user with very many ratings is spread over all buckets.
    """
    usable, unusable = split_events(events)
    update_buckets(unusable, quarantine, "event_id", merge_unusable)
    update_buckets(usable, table, ["user_id", "item_id"], merge_periods)
    found = read_buckets(events.sparkSession, table)
    return (rating_periods(usable.where("false")) if found is None else found).select(*PERIOD_COLUMNS)


def rating_log_validation_job(events: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Write the problem report (event_id, problem) for the distinct events."""
    report = validation_problems(events, movies)
    write_table(report, out)
    return report.sparkSession.read.parquet(out)


def active_users_job(events: DataFrame, table: str) -> DataFrame:
    """Write one summary of users per day to ``table`` and return the users of every range, read from it."""
    write_table_once(audience.daily_users(events), table)
    return audience.active_users(events.sparkSession.read.parquet(table))


def title_mentions_job(lines: DataFrame, movies: DataFrame, index: str) -> DataFrame:
    """Write the word positions of ``lines`` to ``index`` and return the places that name a catalog title.

    The index is sorted by word within each file, so that a later search skips most of it.
    """
    positions = phrases.word_positions(lines)
    write_table_once(positions.repartition("word", F.floor(F.col("line_id") / POSITIONS_BLOCK)).sortWithinPartitions("word", "line_id", "pos"), index)
    return phrases.find_phrases(lines.sparkSession.read.parquet(index), phrases.title_phrases(movies))
