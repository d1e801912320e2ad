"""Whole-table queries over the text, page and vector tables of a folder.

Each function takes a session and the folder that holds the Parquet tables,
applies one operator of this package to its whole table, and keeps the columns
that a reader of the result needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelytics.llm import bag_minhash, decontamination, exact_search, language_id, lexical_search, line_dedup, pieces, recurrent_lm, suffix_dedup, toxicity, url_filter

#: Texts with more tokens than this don't fit a training window.
WINDOW_TOKENS = 4096


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> str:
    """Path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    done = pieces.encode_and_decode(read_table(spark, root, "documents"), piece_model())
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and piece tokens of every document, and whether it exceeds one training window."""
    counts = pieces.count_tokens(read_table(spark, root, "documents"), piece_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return exact_search.top_products(read_table(spark, root, "embeddings"), F.col("id") % 100 == 0)


#: What the site owners have decided: (verdict, host with its subdomains, start of the path).
ADDRESS_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                 ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its likeness to addresses that a rule decides."""
    return url_filter.judge_addresses(read_table(spark, root, "pages"), ADDRESS_RULES)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    return language_id.identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by the smallest document id in it."""
    return bag_minhash.duplicate_classes(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with each repeated or nearly repeated line kept in its first place only."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item's terms best."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    cut = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fold(count: int):
    """A document's fold: the checksum of its id as text, by remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; every fifth one is held out from learning."""
    labels = read_table(spark, root, "labels").where(fold(5) != 0)
    scores = toxicity.score_documents(read_table(spark, root, "documents"), labels)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10-probability of every document under a recurrent model and under word counts; every seventh is held out."""
    scores = recurrent_lm.score_texts(read_table(spark, root, "documents"), fold(7) != 2)
    return scores.withColumn("held_out", fold(7) == 2)
