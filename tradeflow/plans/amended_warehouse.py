"""A warehouse kept up to date delivery by delivery, with amendments and withdrawals.

Messages and amendments are logged as they arrive. Whatever a delivery brings or takes away, only the
trades it names are worked out again, from everything the logs hold on them. Trades that come out
different are replaced, and the reports are recomputed for the dates of those trades alone. So the
tables depend on what was delivered, not on how it was cut into deliveries or in which order trades
and their amendments came; an amendment without its trade simply waits in its log.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import timestamp_literal, utc_date
from tradeflow.operators import bitemporal, performance, records, reporting
from tradeflow.operators.dimensions import normalized_amendments
from tradeflow.operators.joins import fits_broadcast
from tradeflow.plans.history import PERFORMANCE_VALUES
from tradeflow.schemas import MESSAGE_KEY, TRADE_FIELDS
from tradeflow.session import materialize, work_dir
from tradeflow.sinks.warehouse import Warehouse
from tradeflow.sources.tables import read_amendments, read_messages, read_regions, read_written

STORAGE = ["trade_date", "ingest_batch"]
# Parts in which a day's rows are logged, so that a large day isn't left to one task.
SHARES = 8
VERSION = bitemporal.VERSION_COLUMNS
# One figure of each table to reconcile it by.
CONTROLS = {
    "transactions": "trade_volume",
    "transaction_summary": "total_trade_volume",
    "historical_prices": "closing_price",
    "transaction_metrics": "max_trade_volume",
}


def calendar_months(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """The calendar months from one time to another, each with the beginning of the next."""
    out = []
    month = dt.datetime(start.year, start.month, 1)
    while month <= end:
        following = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        out.append((month, following))
        month = following
    return out


class AmendedWarehouse:
    """The warehouse tables with the logs that they follow from."""

    def __init__(self, spark: SparkSession, root: str, regions: DataFrame):
        self.spark = spark
        self.warehouse = Warehouse(spark, os.path.join(root, "warehouse"))
        self.regions = regions
        self.log_path, self.quarantine_path, self.amendments_path, self.due_path = (
            os.path.join(root, name) for name in ("message_log", "quarantine", "amendment_log", "dates_due")
        )
        self.messages_path, self.rejected_path = (os.path.join(self.log_path, f"rejected={flag}") for flag in ("false", "true"))

    def load(self, messages: DataFrame, amendments: DataFrame, recorded_at: dt.datetime, batch: int) -> None:
        """Take in a delivery. What was delivered before changes nothing; a load that failed is repeated whole."""
        self._log_messages(messages)
        changes = materialize(normalized_amendments(amendments).withColumn("delivered_on", utc_date("recorded_at")))
        self._log(self.amendments_path, changes, ["amendment_id"])
        if read_written(self.spark, self.warehouse.path("transactions")) is None:
            self._build(recorded_at, batch)
        else:
            # of the messages only their ids are parsed once more
            named = records.parsed_messages(messages).select("transaction_id").union(changes.select("transaction_id"))
            self._refresh(named, recorded_at, batch)

    def withdraw(self, faulty: Column, days: Column, recorded_at: dt.datetime, batch: int) -> None:
        """Take messages back out, as if they had never arrived; their amendments stay in the log.

        ``faulty`` selects messages by the columns of the message envelope; ``days`` selects the days
        of delivery (``delivered_on``) on which they arrived, the only ones that are read and rewritten.
        """
        log = read_written(self.spark, self.messages_path)
        if log is None:
            return
        scope = log.where(days)
        named = materialize(scope.where(faulty).select("transaction_id", "delivered_on"))
        ids = self._named(named)
        # noted first: once the log is rewritten nothing else tells which trades to work out again
        self._note(self._dates_of(ids))
        kept = scope.where(~F.coalesce(faulty, F.lit(False)))
        self._replace(self.messages_path, kept, named.select("delivered_on").distinct(), ["delivered_on"])
        self._refresh(ids, recorded_at, batch)

    # ---- logs -----------------------------------------------------------
    def _unknown(self, path: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """The rows whose key the log doesn't hold yet; only the days delivered are looked up."""
        known = read_written(self.spark, path)
        if known is None:
            return rows
        days = [r[0] for r in rows.select("delivered_on").distinct().collect()]
        known = known.where(F.col("delivered_on").isin(days)).select(*key)
        return rows if known.isEmpty() else rows.join(known, key, "left_anti")

    def _log_messages(self, messages: DataFrame) -> None:
        """Append new messages, parsed, and quarantine those that can't become trades.

        Each task writes what it parsed, so no message moves. Copies of a message may stand in the log
        together: a trade takes its first one, and a withdrawal takes them all.
        """
        messages = messages.withColumn("delivered_on", utc_date("timestamp"))
        days = messages.select("delivered_on").distinct()
        new = self._unknown(self.log_path, messages, MESSAGE_KEY)
        rejected = F.col("reason").isNotNull()
        parsed = records.parsed_messages(new).select(
            *TRADE_FIELDS, *MESSAGE_KEY, "timestamp", "reason", F.when(rejected, F.col("value_text")).alias("value_text"),
            rejected.alias("rejected"), utc_date("timestamp").alias("delivered_on"),
        )
        parsed.write.mode("append").option("compression", "zstd").partitionBy("rejected", "delivered_on").parquet(self.log_path)
        failed = read_written(self.spark, self.rejected_path)
        if failed is not None:
            failed = failed.join(F.broadcast(days), "delivered_on", "left_semi")
            self._log(self.quarantine_path, failed.select(*MESSAGE_KEY, "timestamp", "value_text", "reason", "delivered_on"), MESSAGE_KEY)

    def _log(self, path: str, rows: DataFrame, key: list[str]) -> None:
        """Append the rows whose key the log doesn't hold yet."""
        rows = self._unknown(path, rows, key)
        # copies of a message meet in the task that writes their day, so rows move once
        place = ["delivered_on", "_share"]
        rows = rows.withColumn("_share", F.pmod(F.xxhash64(*key), F.lit(SHARES))).repartition(*place).dropDuplicates([*place, *key])
        rows.drop("_share").write.mode("append").partitionBy("delivered_on").parquet(path)

    def _replace(self, path: str, rows: DataFrame, touched: DataFrame, parts: list[str]) -> None:
        """Rewrite the touched partitions of a table from ``rows``; one without rows becomes empty.

        ``rows`` may come from the table itself: partitions are replaced when the write commits.
        """
        rows = rows.join(F.broadcast(touched), parts, "left_semi")
        without_rows = touched.join(rows.select(*parts).distinct(), parts, "left_anti").collect()
        self._write(path, rows, parts)
        for emptied in without_rows:
            folder = "/".join(f"{name}={emptied[name]}" for name in parts)
            rows.drop(*parts).limit(0).write.mode("overwrite").parquet(os.path.join(path, folder))

    def _write(self, path: str, rows: DataFrame, parts: list[str]) -> None:
        """Replace the partitions that ``rows`` belong to."""
        writer = rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("compression", "zstd").partitionBy(*parts).parquet(path)

    # ---- trades ---------------------------------------------------------
    def _named(self, ids: DataFrame) -> DataFrame:
        """Some trade ids, each once. A few are sent to all tasks, so that the tables they select from needn't move."""
        ids = materialize(ids.select("transaction_id").where("transaction_id IS NOT NULL").distinct())
        return F.broadcast(ids) if fits_broadcast(ids) else ids

    def _dates_of(self, ids: DataFrame) -> DataFrame:
        stored = self.warehouse.read("transactions", keep_storage=True)
        return stored.join(ids, "transaction_id", "left_semi").select("trade_date").distinct()

    def _versions_of(self, ids: DataFrame | None = None) -> DataFrame:
        """All versions of some trades, or of every trade, from everything logged on them."""
        log, changes = read_written(self.spark, self.messages_path), read_written(self.spark, self.amendments_path)
        if ids is not None:
            log, changes = (table if table is None else table.join(ids, "transaction_id", "left_semi") for table in (log, changes))
        first = records.earliest_per_key(log, ["transaction_id"], records.DELIVERY_ORDER, TRADE_FIELDS)
        versions = bitemporal.initial_versions(first.select(*TRADE_FIELDS))
        return versions if changes is None else bitemporal.apply_amendments(versions, changes.drop("delivered_on"))

    def _build(self, recorded_at: dt.datetime, batch: int) -> None:
        """Store every trade logged, while none is stored: there is nothing to compare them with."""
        log = read_written(self.spark, self.messages_path)
        if log is None:
            return
        self._note(log.select(utc_date("transaction_date").alias("trade_date")).distinct())
        places = {"trade_date": utc_date("transaction_date"), "ingest_batch": F.lit(batch).cast("bigint")}
        self._write(self.warehouse.path("transactions"), self._versions_of().withColumns(places), STORAGE)
        self._refresh_reports(recorded_at)

    def _refresh(self, ids: DataFrame, recorded_at: dt.datetime, batch: int) -> None:
        """Work out the named trades again, replace those that changed and refresh the dates they touch."""
        ids = self._named(ids)
        stored = self.warehouse.read("transactions", keep_storage=True)
        stored = stored.select(*[c if c in stored.columns else F.lit(None).cast("int").alias(c) for c in VERSION], *STORAGE)
        fresh = materialize(self._versions_of(ids))

        def hashed(rows: DataFrame, *more: str) -> DataFrame:
            return rows.select("transaction_id", *more, *(F.xxhash64(F.lit(seed), *VERSION).alias(f"_h{seed}") for seed in (1, 2)))

        def summary(rows: DataFrame, name: str, *more: Column) -> DataFrame:
            content = F.struct(F.count("*"), F.bit_xor("_h1"), F.bit_xor("_h2"))
            return rows.groupBy("transaction_id").agg(content.alias(name), *more)

        # only hashes of the stored versions move
        before = summary(hashed(stored, "ingest_batch").join(ids, "transaction_id", "left_semi"), "old", F.min("ingest_batch").alias("old_batch"))
        compared = before.join(summary(hashed(fresh), "new"), "transaction_id", "full")
        changed = materialize(compared.where(~F.col("old").eqNullSafe(F.col("new"))).select("transaction_id", "old_batch"))
        changed = F.broadcast(changed) if fits_broadcast(changed) else changed
        # a trade stays in the storage batch that first brought it, so that new trades only add files
        new_rows = fresh.join(changed, "transaction_id").select(
            *VERSION, utc_date("transaction_date").alias("trade_date"), F.coalesce("old_batch", F.lit(batch).cast("bigint")).alias("ingest_batch")
        )
        old_places = stored.join(changed, "transaction_id", "left_semi").select(*STORAGE)
        touched = materialize(old_places.union(new_rows.select(*STORAGE)).distinct())
        self._note(touched.select("trade_date").distinct())
        if not touched.isEmpty():
            others = stored.join(F.broadcast(touched), STORAGE, "left_semi").join(changed, "transaction_id", "left_anti")
            self._replace(self.warehouse.path("transactions"), others.unionByName(new_rows), touched, STORAGE)
        self._refresh_reports(recorded_at)

    # ---- reports --------------------------------------------------------
    def _note(self, dates: DataFrame) -> None:
        """Remember dates whose reports are due, so that a later run makes up for one that stopped."""
        known = read_written(self.spark, self.due_path)
        due = materialize(dates if known is None else dates.union(known).distinct())
        due.coalesce(1).write.mode("overwrite").parquet(self.due_path)

    def _refresh_reports(self, recorded_at: dt.datetime) -> None:
        due = materialize(read_written(self.spark, self.due_path))
        if due.isEmpty():
            return
        wh = self.warehouse
        stored = wh.read("transactions", keep_storage=True)
        trades = bitemporal.current(stored.join(F.broadcast(due), "trade_date", "left_semi")).select(*TRADE_FIELDS)
        wh.replace_dates("transaction_summary", reporting.transaction_summary(trades, self.regions), due.toDF("transaction_date"), "transaction_date")
        dates = due.toDF("date")
        wh.replace_dates("historical_prices", reporting.price_bars(trades.where("price_per_unit IS NOT NULL")), dates, "date")
        wh.replace_dates("transaction_metrics", reporting.volume_metrics(trades.where("trade_volume IS NOT NULL")), dates, "date")
        months = [r[0] for r in due.select(F.trunc("trade_date", "month")).distinct().collect()]
        bars = wh.read("historical_prices").where(F.trunc("date", "month").isin(months))
        snapshot = performance.performance_table(bars, recorded_at, "month")
        wh.restate("performance_metrics", snapshot, "performance_id", PERFORMANCE_VALUES, recorded_at, scope=F.trunc("start_date", "month").isin(months))
        due.limit(0).write.mode("overwrite").parquet(self.due_path)


def load_by_month(target: AmendedWarehouse, messages: DataFrame, amendments: DataFrame) -> None:
    """Load a feed and its amendments in one delivery for each calendar month in which they arrived."""
    times = messages.select("timestamp").union(amendments.select("recorded_at")).agg(F.min("timestamp"), F.max("timestamp"))
    first, last = times.select(*(F.date_format(c, "yyyy-MM-dd") for c in times.columns)).first()
    if first is None:
        return
    for batch, (start, end) in enumerate(calendar_months(dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last))):
        within = [(F.col(c) >= timestamp_literal(start)) & (F.col(c) < timestamp_literal(end)) for c in ("timestamp", "recorded_at")]
        target.load(messages.where(within[0]), amendments.where(within[1]), end, batch)


def refresh_amended_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month's trades and amendments, refreshing only the reports they touch; return the tables' control totals."""
    target = AmendedWarehouse(spark, work_dir(spark, "amended-warehouse"), read_regions(spark, data_dir))
    load_by_month(target, read_messages(spark, data_dir), read_amendments(spark, data_dir))
    totals = [
        target.warehouse.read(table).agg(F.count("*").alias("row_count"), F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,5)").alias("control_total"))
        .select(F.lit(table).alias("table_name"), "row_count", "control_total")
        for table, column in CONTROLS.items()
    ]
    return totals[0].union(totals[1]).union(totals[2]).union(totals[3])


# The faulty delivery: what one feed partition brought in these two weeks.
FAULTY_PARTITION = 5
FAULTY_FROM, FAULTY_UNTIL = dt.datetime(2025, 2, 10), dt.datetime(2025, 2, 24)


def withdraw_faulty_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from everything, take one faulty delivery back out, and return the daily summary left."""
    target = AmendedWarehouse(spark, work_dir(spark, "withdrawn-delivery"), read_regions(spark, data_dir))
    target.load(read_messages(spark, data_dir), read_amendments(spark, data_dir), dt.datetime(2025, 4, 10), batch=0)
    at = F.col("timestamp")
    faulty = (F.col("partition") == FAULTY_PARTITION) & (at >= timestamp_literal(FAULTY_FROM)) & (at < timestamp_literal(FAULTY_UNTIL))
    days = F.col("delivered_on").between(FAULTY_FROM.date(), FAULTY_UNTIL.date())
    target.withdraw(faulty, days, dt.datetime(2025, 4, 11), batch=1)
    return target.warehouse.read("transaction_summary")
