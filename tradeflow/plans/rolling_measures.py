"""Returns, rolling measures and anomaly findings kept up to date as late trades arrive.

A late trade changes the close or the volumes of its date, and with them every later measure whose
window reaches back to it. So a security with new trades is computed again from the first date they
touch, beginning from the stored rows that its windows need from before. Other securities are neither
computed nor written. Each delivery adds its rows in a folder of its own; the latest row of a date counts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions import timestamp_literal, utc_date
from tradeflow.operators import anomalies, performance, records, reporting
from tradeflow.plans.amended_warehouse import calendar_months
from tradeflow.schemas import TRADE_FIELDS
from tradeflow.session import materialize, work_dir
from tradeflow.sources.tables import read_messages, read_written

MEASURES = "security_id string, date date, closing_price decimal(20,5), daily_return double, rolling_roi double, rolling_volatility double, anomalies long"
VOLUMES = "security_id string, region_id string, date date, average_trade_volume decimal(20,5)"
#: Closes that rolling measures look back on, and earlier values that make up a detector's baseline.
CLOSES, BASELINE = 7, 14


class RollingMeasures:
    """A folder with the measures of each security and date, and what they are computed from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _stored(self, name: str, columns: str) -> DataFrame:
        stored = read_written(self.spark, os.path.join(self.root, name))
        return self.spark.createDataFrame([], f"{columns}, delivery int") if stored is None else stored

    def _write(self, name: str, rows: DataFrame, delivery: int, *partitions: str) -> None:
        tagged = rows.withColumn("delivery", F.lit(delivery))
        writer = tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("delivery", *partitions).parquet(os.path.join(self.root, name))

    def _latest(self, name: str, columns: str, key: list[str], securities: DataFrame | None = None) -> DataFrame:
        """The latest row of each key, of some securities or all."""
        rows = self._stored(name, columns)
        if securities is not None:
            rows = rows.join(securities, "security_id", "left_semi")
        values = [c for c in rows.columns if c not in (*key, "delivery")]
        return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "delivery").alias("v")).select(*key, "v.*")

    def read(self) -> DataFrame:
        return self._latest("measures", MEASURES, ["security_id", "date"]).select(*[c.split()[0] for c in MEASURES.split(", ")])

    def load(self, messages: DataFrame, delivery: int) -> None:
        """Take in a delivery; once more changes nothing."""
        trades = read_written(self.spark, os.path.join(self.root, "trades"))
        fresh = records.clean_trades(messages)
        if trades is not None:
            fresh = fresh.join(trades.where(F.col("delivery") != delivery).select("transaction_id"), "transaction_id", "left_anti")
        self._write("trades", fresh.select(*TRADE_FIELDS).withColumn("trade_date", utc_date("transaction_date")), delivery, "trade_date")
        every = self.spark.read.parquet(os.path.join(self.root, "trades"))
        fresh = every.where(F.col("delivery") == delivery)
        touched = materialize(fresh.where("security_id IS NOT NULL").select("security_id", "trade_date").distinct())
        since = materialize(touched.groupBy("security_id").agg(F.min("trade_date").alias("since")))

        # closes and volumes of the dates touched, from all their trades
        dates = [r[0] for r in touched.select("trade_date").distinct().collect()]
        every = every.where(F.col("trade_date").isin(dates)).join(touched, ["security_id", "trade_date"], "left_semi").select(*TRADE_FIELDS)
        closes = reporting.price_bars(every).select("security_id", "date", "closing_price", F.lit(None).cast("double").alias("daily_return"))
        volumes = materialize(reporting.volume_metrics(every).select("security_id", "region_id", "date", "average_trade_volume"))

        measures = materialize(self._measures(closes, volumes, since))
        self._write("volumes", volumes, delivery)
        self._write("measures", measures, delivery)

    def _continued(self, new: DataFrame, name: str, columns: str, key: list[str], since: DataFrame) -> DataFrame:
        """New rows with the stored ones of the same securities that they don't replace, and `since`."""
        stored = self._latest(name, columns, key, since)
        same = [stored[c].eqNullSafe(F.col(f"new.{c}")) for c in key]
        return stored.join(new.alias("new"), same, "left_anti").select(*new.columns).unionByName(new).join(since, "security_id")

    def _measures(self, closes: DataFrame, volumes: DataFrame, since: DataFrame) -> DataFrame:
        """The measures of each security from its first touched date on."""
        changes = F.col("date") >= F.col("since")
        rows = self._continued(closes, "measures", MEASURES, ["security_id", "date"], since)
        back = Window.partitionBy("security_id", changes).orderBy(F.desc("date"))
        known = F.count("daily_return").over(back)
        rows = rows.withColumns({"_row": F.row_number().over(back), "_known": known})
        rows = materialize(rows.where(changes | (F.col("_row") <= CLOSES) | (F.col("daily_return").isNotNull() & (F.col("_known") <= BASELINE))))
        # stored returns stay, as the row before the first one isn't here
        returns = performance.daily_returns(rows).join(rows.select("security_id", "date", "since", F.col("daily_return").alias("stored")), ["security_id", "date"])
        returns = materialize(returns.select("security_id", "date", F.when(changes, F.col("daily_return")).otherwise(F.col("stored")).alias("daily_return")))

        series = self._continued(volumes, "volumes", VOLUMES, anomalies.SERIES + ["date"], since)
        back = Window.partitionBy(*anomalies.SERIES, changes).orderBy(F.desc("date"))
        series = materialize(series.withColumn("_row", F.row_number().over(back)).where(changes | (F.col("_row") <= BASELINE)))
        findings = [anomalies.zscore_anomalies(series, BASELINE), anomalies.moving_average_anomalies(series), anomalies.price_spikes(returns, BASELINE)]
        found = [f.select("security_id", "date") for f in findings]
        counts = found[0].unionAll(found[1]).unionAll(found[2]).groupBy("security_id", "date").agg(F.count("*").alias("anomalies"))

        key = ["security_id", "date"]
        return (
            rows.where(changes).select(*key, "closing_price")
            .join(returns, key)
            .join(performance.rolling_roi(rows, CLOSES), key)
            .join(performance.rolling_volatility(returns, CLOSES), key)
            .join(counts, key, "left")
            .withColumn("anomalies", F.coalesce("anomalies", F.lit(0)).cast("long"))
        )


def refresh_rolling_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed month by month, each time refreshing only what its trades touch; return all measures."""
    measures = RollingMeasures(spark, work_dir(spark, "rolling-measures"))
    messages = read_messages(spark, data_dir)
    first, last = messages.agg(*(F.date_format(f("timestamp"), "yyyy-MM-dd") for f in (F.min, F.max))).first()
    months = calendar_months(*map(dt.datetime.fromisoformat, (first, last))) if first else []
    for delivery, (start, end) in enumerate(months):
        measures.load(messages.where((F.col("timestamp") >= timestamp_literal(start)) & (F.col("timestamp") < timestamp_literal(end))), delivery)
    return measures.read()
