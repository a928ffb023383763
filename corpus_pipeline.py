"""A training corpus from a table of documents, in five stages.

Poor text goes first, then near duplicates and documents that contain benchmark items. What
is left is mixed to target weights and put into shards. Each stage reads what the one before
it wrote, so a run that is stopped loses one stage at most.

All stages take rows as they come: nulls in any column, empty and very long texts, repeated rows
and an empty table. Further columns stay as they are, whatever their names, but for the three
that the last stage adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import drop_contaminated, split_items
from tally.llm.mixing import mix_sources, tempered_weights
from tally.llm.near_dedup import drop_near_duplicates
from tally.llm.quality_rules import keep_good_text
from tally.llm.sharding import shard
from tally.session import fresh_path, remove_at_end, temporary_tables

SHARDS = 8


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep. Null and empty texts go."""
    return keep_good_text(docs)


def dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates. Texts without words are in no group and stay."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any benchmark item. Null and empty texts have none and stay."""
    return drop_contaminated(docs, split_items(spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")))


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or left out to balance their sources, in random order.

    Documents without a source are one source together.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    return mix_sources(rows, tempered_weights(docs)).select("row.*")


def sharding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their size, shard and slot. Columns with these names are replaced."""
    return shard(docs, SHARDS)


STAGES = [
    ("quality rules", quality_stage),
    ("near-duplicate removal", dedup_stage),
    ("benchmark decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
    ("sharding", sharding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Once a stage's result is written, the result before it and all tables made on the way are
    removed.
    """
    docs, last = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark) as tables:
            stage(spark, docs, folder).write.parquet(path)
            if last:
                tables.append(last)
        remove_at_end(spark, path)
        docs, last = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, folder)
