"""The warehouse: eight Parquet tables under one root folder.

Tables are registered in the Spark catalog with exactly their declared
columns. Daily tables are partitioned by their date column so a refresh can
replace only the dates it recomputed (dynamic partition overwrite);
``transactions`` is stored partitioned by trade date and ingest batch, so a
retried micro-batch replaces only its own rows and amendments rewrite only the
dates they touch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import utc_date
from tradeflow.operators.bitemporal import restate
from tradeflow.schemas import WAREHOUSE_TABLES
from tradeflow.session import materialize
from tradeflow.sources.tables import read_written

# Physical partition columns; ``trade_date`` and ``ingest_batch`` are storage
# columns of ``transactions`` and are dropped on read.
PARTITIONS: dict[str, list[str]] = {
    "transactions": ["trade_date", "ingest_batch"],
    "transaction_summary": ["transaction_date"],
    "historical_prices": ["date"],
    "transaction_metrics": ["date"],
    "anomalies": ["date"],
    "performance_metrics": ["start_date"],
    "securities": [],
    "regions": [],
}

# Tables with measures that are compared unrounded when they are restated. They are
# stored once more, beside the declared table, in the types they were computed in.
UNROUNDED = ("performance_metrics", "anomalies")

DEFAULT_BATCH = -1
STORAGE_COLUMNS = {"trade_date", "ingest_batch"}


class Warehouse:
    """A folder of warehouse tables, optionally registered as a catalog database.

    The catalog declares each table with exactly its warehouse columns, in
    order; the files beneath are partitioned as listed in ``PARTITIONS``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def unrounded_path(self, table: str) -> str:
        return self.path(f"{table}_unrounded")

    # ---- provisioning -------------------------------------------------
    def provision(self, replace: bool = False) -> None:
        """Create the database if absent and the eight tables.

        Existing tables and their rows are left alone unless ``replace`` is set;
        a failing statement raises.
        """
        if not self.database:
            raise ValueError("provisioning needs a database name")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for table, schema in WAREHOUSE_TABLES.items():
            name = f"`{self.database}`.`{table}`"
            if replace:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                # the table files outlive the catalog entry; replacing starts the table empty
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(table))
            if self.spark.catalog.tableExists(f"{self.database}.{table}"):
                continue
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{self.path(table)}'")

    def describe(self) -> DataFrame:
        """One row per column of each registered table, in declared order."""
        rows = []
        for table in WAREHOUSE_TABLES:
            for pos, col in enumerate(self.spark.catalog.listColumns(f"{self.database}.{table}"), start=1):
                rows.append((table, pos, col.name, col.dataType))
        return self.spark.createDataFrame(
            rows, "table_name string, column_position int, column_name string, data_type string"
        )

    # ---- reads ----------------------------------------------------------
    def read(self, table: str, keep_storage: bool = False) -> DataFrame:
        """The stored table, declared columns first and in their types; empty when nothing was written yet.

        Storage-only columns are dropped unless ``keep_storage`` is set.
        """
        schema = WAREHOUSE_TABLES[table]
        df = read_written(self.spark, self.path(table))
        if df is None:
            empty = self.spark.createDataFrame([], schema)
            if keep_storage and table == "transactions":
                empty = empty.withColumn("trade_date", F.lit(None).cast("date")).withColumn(
                    "ingest_batch", F.lit(None).cast("bigint")
                )
            return empty
        declared = [f.name for f in schema.fields if f.name in df.columns]
        extra = [c for c in df.columns if c not in declared and (keep_storage or c not in STORAGE_COLUMNS)]
        return df.select(*declared, *extra)

    def read_unrounded(self, table: str) -> DataFrame | None:
        """The table with its measures as they were computed; None before its first rows."""
        stored = read_written(self.spark, self.unrounded_path(table))
        return None if stored is None else stored.select(*[f.name for f in WAREHOUSE_TABLES[table].fields])

    # ---- writes ---------------------------------------------------------
    def _with_storage_columns(self, table: str, df: DataFrame, batch: int | None) -> DataFrame:
        if table == "transactions":
            if "trade_date" not in df.columns:
                df = df.withColumn("trade_date", utc_date("transaction_date"))
            if "ingest_batch" not in df.columns:
                df = df.withColumn("ingest_batch", F.lit(DEFAULT_BATCH if batch is None else batch).cast("bigint"))
        return df

    def _declared(self, table: str, df: DataFrame) -> DataFrame:
        """Declared columns in their declared types: numbers rounded, NULL if too large. Others stay as they are."""
        types = {f.name: f.dataType for f in WAREHOUSE_TABLES[table].fields}
        return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types and types[c] != t.dataType else F.col(c)
                           for c, t in ((t.name, t) for t in df.schema.fields)])

    def _write(self, path: str, df: DataFrame, parts: list[str], mode: str) -> None:
        if parts:
            df = df.hint("rebalance", *parts)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", "zstd")
        (writer.partitionBy(*parts) if parts else writer).parquet(path)

    def _store(self, table: str, df: DataFrame, batch: int | None, mode: str) -> None:
        df = self._with_storage_columns(table, df, batch)
        if table in UNROUNDED:
            df = materialize(df)
            self._write(self.unrounded_path(table), df, PARTITIONS[table], mode)
        self._write(self.path(table), self._declared(table, df), PARTITIONS[table], mode)

    def overwrite(self, table: str, df: DataFrame, batch: int | None = None) -> None:
        """Replace the whole table."""
        self._store(table, df, batch, "static")

    def overwrite_partitions(self, table: str, df: DataFrame, batch: int | None = None) -> None:
        """Replace only the partitions present in ``df``; other partitions stay."""
        self._store(table, df, batch, "dynamic")

    def replace_dates(self, table: str, fresh: DataFrame, dates: DataFrame, date_col: str) -> None:
        """Rewrite the given dates of a date-partitioned table from ``fresh``.

        Dates with rows in ``fresh`` are replaced by dynamic partition overwrite.
        A date whose recomputed result is empty loses its old rows: its
        partition is overwritten with an empty result.
        """
        self.overwrite_partitions(table, fresh)
        present = fresh.select(date_col).distinct()
        emptied = [r[0] for r in dates.join(present, date_col, "left_anti").collect()]
        empty = fresh.drop(date_col).limit(0)
        for d in emptied:
            empty.write.mode("overwrite").parquet(os.path.join(self.path(table), f"{date_col}={d}"))

    def refresh_dimension(self, table: str, rows: DataFrame, id_column: str, namespace: str,
                          natural_key: list[str]) -> None:
        """Replace all rows of a dimension; missing ids are derived from the natural key.

        Rows absent from ``rows`` disappear; identical copies collapse. Running
        the refresh twice gives the same table.
        """
        from tradeflow.operators.dimensions import surrogate_key

        keyed = surrogate_key(rows, id_column, namespace, natural_key)
        columns = [f.name for f in WAREHOUSE_TABLES[table].fields]
        self.overwrite(table, materialize(keyed.select(*columns).dropDuplicates()))

    def restate(self, table: str, snapshot: DataFrame, key: str, value_cols: list[str], recorded_at, scope: Column | None = None) -> None:
        """Merge a recomputed snapshot into a bitemporal table, rewriting only partitions that change.

        Superseded rows are closed at ``recorded_at`` rather than overwritten. Unrounded values decide
        what changed. With ``scope`` the snapshot covers only the rows it selects; others stay. The
        merged rows are checkpointed before the write, so that it never reads the files it replaces.
        """
        part = PARTITIONS[table][0]
        history = self.read_unrounded(table)
        if history is None:
            self.overwrite(table, snapshot)
            return
        if scope is not None:
            history = history.where(scope)
        merged = materialize(restate(history.select(*snapshot.columns), snapshot, key, value_cols, recorded_at, changed="_changed"))
        touched = merged.where("_changed").select(part).distinct()
        self.overwrite_partitions(table, merged.drop("_changed").join(touched, part, "left_semi"))
