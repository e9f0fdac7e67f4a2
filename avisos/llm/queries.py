"""The operators applied to whole tables: functions of (spark, root).

``root`` holds the tables as <name>.parquet: documents (doc_id, text, lang,
source), labels (doc_id, quality), benchmark (item_id, text), pages (page_id, url)
and embeddings (vec_id, embedding, label). The tokenizer file is looked up in the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from avisos.llm import (benchmark_leaks, language_id, license_scan, line_dedup, quality_rules, simhash_groups, site_quality,
                        source_mix, token_counts, url_rules, vector_clusters, vector_codes)
from avisos.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def site_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by its text, its source (the host) and the source's
    section in its language (the path)."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    return site_quality.score(docs, read_table(spark, root, "labels"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return source_mix.mix_sizes(read_table(spark, root, "documents"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items found in each document."""
    return benchmark_leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2,048 tokens."""
    tokenizer = token_counts.read_tokenizer(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in each document."""
    return license_scan.scan(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = [url_rules.site_rule(*x) for x in SITE_RULES] + [url_rules.word_rule("block", x) for x in url_rules.BLOCKED_WORDS]
    return url_rules.judge_urls(read_table(spark, root, "pages"), url_rules.rule_table(spark, rules))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_groups.group_documents(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document, and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that an earlier document or line has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed="removed_lines")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each embedding, and how close the clusters are."""
    return vector_clusters.cluster_vectors(read_table(spark, root, "embeddings"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Short code of each embedding, and what the codes lose per label."""
    return vector_codes.encode_vectors(read_table(spark, root, "embeddings"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from four in five of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    kept = language_id.held_out(F.col("doc_id"))
    found = language_id.identify(docs, language_id.sample_languages(docs.where(~kept)))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score", "accepted")
