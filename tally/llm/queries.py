"""The corpus operators applied to the tables of one folder.

Each function takes a session and the folder that holds documents, pages, labels and
benchmark as Parquet, and returns a DataFrame over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tally.llm.compression_quality import fit_quality, score_quality
from tally.llm.decontamination import find_leaks, split_items
from tally.llm.html_text import main_texts
from tally.llm.language import language_prototypes, predict_language
from tally.llm.line_dedup import drop_repeated_runs
from tally.llm.mixing import mix_sources, tempered_weights
from tally.llm.near_dedup import near_duplicates
from tally.llm.quality_rules import judge_quality
from tally.llm.sharding import shard
from tally.llm.token_alignment import align_tokens, score_links
from tally.llm.url_reputation import judge_urls, url_host

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed by the square root of each source's size, one epoch in all."""
    docs = _read(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))


def _id_remainder(count: int) -> Column:
    """Remainder that puts a document into a fold: CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; one third of the ids is held out from fitting."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").where(_id_remainder(3) != 1)
    scored = score_quality(docs, fit_quality(docs, labels))
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes: where each one goes."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    placed = shard(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Host and outcome of the pages whose article is a labelled document: host, bad.

    An article is matched to a document by its text below the heading, white space aside.
    A page is bad if its document is labelled as poor or toxic.
    """
    digest = lambda text: F.xxhash64(F.regexp_replace(text, r"(?U)\s+", ""))
    body = F.regexp_replace("text", r"^[^\n]*\n?", "")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    texts = documents.where(F.length("text") > 0).select("doc_id", digest("text").alias("digest"))
    told = texts.join(labels.where(bad.isNotNull()).select("doc_id", bad.alias("bad")), "doc_id").groupBy("digest").agg(F.max("bad").alias("bad"))
    articles = main_texts(pages.select("url", "html")).select(url_host("url").alias("host"), digest(body).alias("digest"))
    return articles.join(told, "digest").select("host", "bad")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed: by rule, else by the reputation of its host."""
    pages, documents, labels = (_read(spark, folder, name) for name in ("pages", "documents", "labels"))
    outcomes = page_outcomes(pages, documents, labels)
    judged = judge_urls(pages.select("page_id", "url"), outcomes, BLOCKED_URLS, ALLOWED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of 50 words or more that an earlier one has."""
    return drop_repeated_runs(_read(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with the score and the overlaps."""
    found = find_leaks(_read(spark, folder, "documents").select("doc_id", "text"), split_items(_read(spark, folder, "benchmark")))
    leak = found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
    return leak.withColumn("item_id", F.col("item_id").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=2)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page and its length in code points."""
    texts = main_texts(_read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; one quarter of the ids is held out from learning."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    prototypes = language_prototypes(docs.where(_id_remainder(4) != 2))
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    return predict_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from usual text and the verdict of each document."""
    return judge_quality(_read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that they decode to.

    ``tokenizers`` is the folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, with a digest of the groups."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
