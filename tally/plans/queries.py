"""Ready-to-run queries over a folder of input tables.

Every function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns a DataFrame. Jobs that write outputs put them
in fresh folders under the session's shared working folder.

Input tables: ``text_lines``, ``reading_lines``, ``rating_lines``, ``packed_lines``,
``interaction_lines`` (one row per raw line: line_id, source, line_no, line),
``rating_log`` (rating events), ``movies`` (catalog), ``raw_files`` (stored files)
and ``documents`` (free text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import context, factors, influence, patterns
from tally.operators import events as ev
from tally.operators import interactions as inter
from tally.operators import ranking, recommend, similarity, words
from tally.plans import jobs
from tally.session import fresh_path
from tally.sources import files, parse
from tally.sources.sinks import read_back_lines
from tally.sources.tables import read_table

LANDING_URI = "hdfs://namenode.example.invalid:8020/landing/"


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name).select("line_id", "source", "line_no", "line")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse.valid_ratings(_lines(spark, folder, "rating_lines"))


def _likes(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.likes(_ratings(spark, folder))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_log")


def _rated_events(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rated(_events(spark, folder))


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


# Text


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(_lines(spark, folder, "text_lines"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(_lines(spark, folder, "text_lines"))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(read_table(spark, folder, "documents").select("text"), text="text")


def word_count_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_per_source(_lines(spark, folder, "text_lines"))


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return words.document_keywords(read_table(spark, folder, "documents").select("doc_id", "text"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words(words.word_count(_lines(spark, folder, "text_lines")), 100)


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return words.sort_by_key(words.word_count(_lines(spark, folder, "text_lines")))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_top_words(_lines(spark, folder, "text_lines"))


# Station readings


# Rating lines


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_ratings(_lines(spark, folder, "rating_lines"))


def filter_likes(spark: SparkSession, folder: str) -> DataFrame:
    return _likes(spark, folder).select("line_id", "user_id", "item_id")


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.distinct_users(_ratings(spark, folder))


def likes_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.likes_by_user(_likes(spark, folder))


def co_like_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.co_like_neighbors(_likes(spark, folder))


def neighbor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.neighbor_overlap(_likes(spark, folder))


def neighbor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.neighbor_candidates(_likes(spark, folder))


def recommend_bag(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommend(_likes(spark, folder))


def recommend_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.recommendation_support(_likes(spark, folder))


def recommend_for_users(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for the target users: those whose id is divisible by 100."""
    like_rows = _likes(spark, folder)
    targets = _ratings(spark, folder).select("user_id").where(F.col("user_id") % 100 == 0).distinct()
    return recommend.recommend(like_rows, users=targets)


def top_recommendations_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.top_recommendations(_likes(spark, folder), 10)


def recommended_titles(spark: SparkSession, folder: str) -> DataFrame:
    top = recommend.top_recommendations(_likes(spark, folder), 10)
    titles = _movies(spark, folder).select("item_id", "title")
    return top.join(titles, "item_id", "left").select("user_id", "item_id", "title", "support", "rank")


def item_co_likes(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.item_co_likes(_likes(spark, folder))


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.similar_items(_likes(spark, folder), 10)


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_users(_likes(spark, folder), min_similarity=0.45)


def like_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.like_graph_components(_likes(spark, folder))


def neighbor_hops(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.neighbor_hops(_likes(spark, folder))


def frequent_liked_sets(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.frequent_liked_sets(_likes(spark, folder))


def like_graph_influence(spark: SparkSession, folder: str) -> DataFrame:
    return influence.like_graph_influence(_likes(spark, folder))


# Packed and interaction lines


def parse_packed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_packed_ratings(_lines(spark, folder, "packed_lines"))


def parse_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_interactions(_lines(spark, folder, "interaction_lines"))


def users_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return inter.users_by_item(parse.parse_interactions(_lines(spark, folder, "interaction_lines")))


def item_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inter.item_user_counts(parse.parse_interactions(_lines(spark, folder, "interaction_lines")))


def interaction_latest_rating(spark: SparkSession, folder: str) -> DataFrame:
    return inter.latest_interaction(parse.timed_interactions(_lines(spark, folder, "interaction_lines")))


# Rating events


def best_item_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.best_item_per_user(_rated_events(spark, folder))


def best_rating(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.best_rating(_rated_events(spark, folder))


def running_best_item(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.running_best_item(_rated_events(spark, folder))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_items(_rated_events(spark, folder), 10)


def top_items_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_items_per_user(_rated_events(spark, folder), 10)


def top_items_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_items_with_titles(_rated_events(spark, folder), _movies(spark, folder), 10)


def top_items_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_items_per_genre(_events(spark, folder), _movies(spark, folder), 10)


def unknown_item_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ev.unknown_item_events(_events(spark, folder), _movies(spark, folder))


def daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.daily_rating_counts(_events(spark, folder))


def item_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ev.item_rating_trend(_events(spark, folder))


def user_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.user_rating_sessions(_events(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_distinct_users(_events(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users in the 7, 30 and 365 days up to each day, from a written table of daily summaries."""
    return jobs.active_users_job(_events(spark, folder), fresh_path(spark, "daily_users"))


def rating_context(spark: SparkSession, folder: str) -> DataFrame:
    return context.rating_context(_events(spark, folder))


def rating_factors(spark: SparkSession, folder: str) -> DataFrame:
    return factors.rating_factors(_events(spark, folder))


def rating_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rating_log_validation_job(_events(spark, folder), _movies(spark, folder), fresh_path(spark, "rating_problems"))


def rating_log_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out = jobs.rating_log_upsert(_events(spark, folder), fresh_path(spark, "current_ratings"))
    return out.select("user_id", "item_id", "rating", "rated_at", "event_id")


def rating_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating that ever held, with its period, from a written table."""
    return jobs.rating_history_job(_events(spark, folder), fresh_path(spark, "rating_history"), fresh_path(spark, "quarantine"))


# Stored files


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return files.lines_of_files(read_table(spark, folder, "raw_files"))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.files_under(read_table(spark, folder, "raw_files"), LANDING_URI)


def read_files_as_text(spark: SparkSession, folder: str) -> DataFrame:
    return files.files_as_text(read_table(spark, folder, "raw_files"))


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return files.line_counts_of_files(read_table(spark, folder, "raw_files"))


def file_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.file_snapshot_job(read_table(spark, folder, "raw_files"), fresh_path(spark, "file_snapshot"))


def write_key_values(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_path(spark, "catalog_lines")
    jobs.catalog_lines_job(_movies(spark, folder), out)
    return read_back_lines(spark, out)


# Jobs


def word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.word_frequency_job(_lines(spark, folder, "text_lines"), fresh_path(spark, "word_frequency"))


def max_reading_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.max_reading_job(_lines(spark, folder, "reading_lines"), fresh_path(spark, "max_reading"))


def best_item_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.best_item_per_user_job(
        _lines(spark, folder, "rating_lines"), fresh_path(spark, "best_item_per_user"), fresh_path(spark, "quarantine")
    )


def best_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.best_rating_job(
        _lines(spark, folder, "rating_lines"), fresh_path(spark, "best_rating"), fresh_path(spark, "quarantine")
    )


def top_ten_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.top_ten_per_user_job(
        _lines(spark, folder, "packed_lines"), fresh_path(spark, "top_ten_per_user"), fresh_path(spark, "quarantine")
    )


def running_best_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.running_best_job(_lines(spark, folder, "packed_lines"), fresh_path(spark, "running_best"))


def top_ten_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.top_ten_items_job(_lines(spark, folder, "packed_lines"), fresh_path(spark, "top_ten_items"))


def title_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.title_mentions_job(_lines(spark, folder, "text_lines"), _movies(spark, folder), fresh_path(spark, "word_positions"))


def users_of_item_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.users_of_item_job(
        _lines(spark, folder, "interaction_lines"), fresh_path(spark, "users_of_item"), fresh_path(spark, "quarantine")
    )


def recommendation_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recommendation_job(
        _lines(spark, folder, "rating_lines"), fresh_path(spark, "recommendations"), fresh_path(spark, "quarantine")
    )


def unpack_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.unpack_ratings_job(
        _lines(spark, folder, "packed_lines"), fresh_path(spark, "unpacked"), fresh_path(spark, "quarantine")
    )


def ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ratings_ingest(_lines(spark, folder, "rating_lines"), fresh_path(spark, "ratings"), fresh_path(spark, "quarantine"))


def packed_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.packed_ratings_ingest(
        _lines(spark, folder, "packed_lines"), fresh_path(spark, "packed_ratings"), fresh_path(spark, "quarantine")
    )


def interactions_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.interactions_ingest(
        _lines(spark, folder, "interaction_lines"), fresh_path(spark, "interactions"), fresh_path(spark, "quarantine")
    )


def landed_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.landed_ratings_ingest(
        read_table(spark, folder, "raw_files"), fresh_path(spark, "landed_ratings"), fresh_path(spark, "quarantine"), fresh_path(spark, "damaged_files")
    )
