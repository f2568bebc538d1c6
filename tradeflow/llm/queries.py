"""Jobs over a folder of input tables, each with the signature job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.byte_repeats import remove_repeated_bytes
from tradeflow.llm.contamination import find_benchmark_passages
from tradeflow.llm.filter_audit import audit_filters
from tradeflow.llm.language_model import score_documents
from tradeflow.llm.licenses import find_licenses
from tradeflow.llm.link_weights import weigh_links
from tradeflow.llm.near_duplicates import group_near_duplicates
from tradeflow.llm.nearest_vectors import nearest_vectors
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.passages import remove_repeated_passages
from tradeflow.llm.personal_data import CERTAIN, find_personal_data
from tradeflow.llm.quality import judge_quality
from tradeflow.llm.sharding import shard_rows
from tradeflow.llm.token_alignment import align_tokens
from tradeflow.session import work_dir
from tradeflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ranks_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of the benchmark, and in those of which items."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled shard and slot for each document, in 40 shards of equal row counts."""
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    return shard_rows(_table(spark, data_dir, "documents"), 40).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words that start at two places or more from every document."""
    cleaned = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that start at two places or more from every document."""
    cleaned = remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 1,024 tokens."""
    packed = pack_documents(_table(spark, data_dir, "documents"), ranks_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s.kind.isin(*CERTAIN))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", partial(_of_kind, kind))).cast("long").alias(f"n_{kind}") for kind in CERTAIN),
        F.sha2(_joined(certain), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def _of_kind(kind: str, span: Column) -> Column:
    return span.kind == kind


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's quality, and whether it is worth keeping."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return judged.select("doc_id", *(f"quality.{name}" for name in names))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one of each group to keep."""
    grouped = group_near_duplicates(_table(spark, data_dir, "documents"), shingle=2)
    return grouped.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence notices each document carries."""
    return find_licenses(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like the documents labelled good than like all others."""
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return score_documents(_table(spark, data_dir, "documents"), good)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of the filters."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    found = nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    aligned = align_tokens(_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = os.path.join(work_dir(spark, "aligned-tokens"), "documents")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times").write.parquet(stored)
    weighed = weigh_links(spark.read.parquet(stored))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
