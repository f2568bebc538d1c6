"""The stored history of the securities dimension.

Closed rows stay in the folder of the load that closed them and are never written again. Open rows
have a folder of their own, which each load replaces together with adding its closed rows. The
deliveries are noted last: a load that stopped before that is repeated and changes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.security_history import HISTORY_COLUMNS, extend_history, list_deliveries
from tradeflow.session import materialize
from tradeflow.sources.tables import read_written

OPEN = "open"


class SecurityHistory:
    """A folder with the history and the deliveries that it holds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_path = os.path.join(root, "security_history")
        self.deliveries_path = os.path.join(root, "security_deliveries")

    def read(self) -> DataFrame:
        stored = read_written(self.spark, self.rows_path)
        if stored is None:
            types = ", ".join(f"{c} {'timestamp' if c.endswith(('_from', '_to')) else 'string'}" for c in HISTORY_COLUMNS)
            return self.spark.createDataFrame([], types)
        return stored.select(*HISTORY_COLUMNS)

    def deliveries(self) -> DataFrame:
        stored = read_written(self.spark, self.deliveries_path)
        return self.spark.createDataFrame([], "effective_at timestamp, recorded_at timestamp") if stored is None else stored

    def load(self, lists: DataFrame) -> None:
        """Add the lists that aren't loaded yet; superseded rows are closed, not overwritten."""
        known = self.deliveries()
        new = lists.join(F.broadcast(known), ["effective_at", "recorded_at"], "left_anti")
        arrived = materialize(list_deliveries(new))
        last = arrived.agg(F.date_format(F.max("recorded_at"), "yyyyMMdd'T'HHmmssSSSSSS")).first()[0]
        if last is None:
            return
        rows = extend_history(self.read().where("transaction_to IS NULL"), known, new)
        folder = F.when(F.col("transaction_to").isNull(), OPEN).otherwise(last)
        # stored first, so that the write doesn't read the folder it replaces
        stored = materialize(rows.withColumn("closed_by", folder))
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("closed_by").parquet(self.rows_path)
        arrived.coalesce(1).write.mode("append").parquet(self.deliveries_path)
