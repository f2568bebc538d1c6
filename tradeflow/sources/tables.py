"""Batch readers for the input tables of one data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder given
by the caller. Timestamps are read as instants (``timestamp``), which the
watermark and the UTC date functions need.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.session import use_utc

INPUT_TABLES = ["trade_messages", "securities", "security_lists", "regions", "trade_amendments", "consumer_lag"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; ``timestamp_ntz`` columns become UTC ``timestamp``."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            df = df.withColumn(field.name, F.col(field.name).cast("timestamp"))
    return df


def read_written(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """A Parquet table that a job writes; None before its first rows. Any other trouble raises."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan of fewer splits than task slots over all slots.

    Parsing the feed is the CPU-heavy step; a feed stored in a few large row
    groups would otherwise parse on a few cores. A large input already has
    many splits and is left as it is, so this never adds a shuffle at scale.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    return df.repartition(slots) if splits < slots else df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, data_dir, "trade_messages"))


def read_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def read_security_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_lists")


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def read_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_amendments")


def read_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_lag")
