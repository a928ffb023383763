"""Physical plan shapes: what runs in the JVM, what is pruned, where windows and limits sit."""

import re

import pytest

from tally.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(text):
    return [line for line in text.splitlines() if re.search(r"\bWindow \[.*\], \[\], \[", line)]


@pytest.mark.parametrize(
    "name",
    [
        "word_count", "parse_ratings", "co_like_neighbors",
        "recommend_collapsed", "item_co_likes", "best_item_per_user", "top_items_per_user",
        "running_best_item", "users_by_item", "daily_rating_counts",
    ],
)
def test_hot_paths_stay_in_the_jvm_without_cross_products(spark, small, name):
    text = plan_text(getattr(queries, name)(spark, small))
    assert not any(n in text for n in PYTHON_NODES), name
    assert not any(n in text for n in CROSS_NODES), name


def test_word_count_reads_only_the_line_column(spark, small):
    text = plan_text(queries.word_count(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<line:string>" for s in schemas)
    assert "partial_count" in text


def test_events_scan_is_pruned(spark, small):
    text = plan_text(queries.best_item_per_user(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("client" not in s and "ingested_at" not in s for s in schemas)


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    text = plan_text(queries.top_items_per_user(spark, small))
    assert "WindowGroupLimit" in text


def test_global_top_k_is_take_ordered(spark, small):
    text = plan_text(queries.top_items(spark, small))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", [ "word_count_per_source"])
def test_no_window_over_the_whole_input(spark, small, name):
    assert unpartitioned_windows(plan_text(getattr(queries, name)(spark, small))) == []
