"""Prepare a corpus for training: each stage works on what the one before it kept.

    run(spark, data_dir)

reads the `documents` and `benchmark` tables of a folder and returns packed token windows.
Every stage takes (spark, docs, data_dir); between stages the documents are written as
Parquet to the shared folder in spark.checkpoint.dir and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.contamination import find_benchmark_passages
from tradeflow.llm.near_duplicates import group_near_duplicates
from tradeflow.llm.packing import pack_documents
from tradeflow.llm.personal_data import mask_personal_data
from tradeflow.llm.quality import judge_quality
from tradeflow.llm.queries import ranks_path
from tradeflow.session import materialize, work_dir
from tradeflow.sources.tables import table_path


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use, in any case."""
    used = {c.lower() for c in docs.columns}
    while name in used:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own for each row, and its name; keys sort by doc_id, NULL last.

    They are written once, so that the keys never change.
    """
    key = _free(docs, "row")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    return rows.withColumn(key, F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(key).alias("row"))), key


def _only(rows: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The rows whose keys are in `kept`, without the key."""
    chosen = kept.select(F.col(f"{key}.row").alias("_chosen")).alias("chosen")
    return rows.join(chosen, F.col(f"{key}.row") == F.col("chosen._chosen"), "left_semi").drop(key)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, as NULL and empty texts do."""
    own = _free(docs, "quality_")
    return judge_quality(docs.withColumnRenamed("quality", own)).where("quality.kept").drop("quality").withColumnRenamed(own, "quality")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs; texts without words stay."""
    rows, key = _keyed(docs)
    return _only(rows, group_near_duplicates(rows, key=key).where("kept"), key)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; texts without words stay."""
    rows, key = _keyed(docs)
    found = find_benchmark_passages(rows, spark.read.parquet(table_path(data_dir, "benchmark")), key=key)
    return _only(rows, found.where("n_hit = 0"), key)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data; NULL texts stay NULL."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into windows of 1,024 tokens; a NULL text counts as empty."""
    return pack_documents(docs, ranks_path())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("token windows", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    root = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
