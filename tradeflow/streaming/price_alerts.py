"""Alerts for mispriced trades while the feed streams in.

The first copy of each trade id is kept in the stream's own keyed state, so a micro-batch costs what it
brings, not what came before. Partitions of a feed are not read in step: a trade waits until the feed
has been delivered ``settle`` past it, and is then judged in the order of delivery. So alerts don't depend
on how the feed was cut into micro-batches, and are never taken back. A trade that arrives later still is
judged when it comes.

Each micro-batch writes its alerts, the trades that wait, and the last trades of each security to folders
of its own, from which the next one goes on. A repeated micro-batch replaces its own folders.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators import price_checks, records
from tradeflow.session import materialize
from tradeflow.sources.tables import read_written

PRICED = ["security_id", "price_per_unit"]


def first_copies(messages: DataFrame) -> DataFrame:
    """On a stream in update mode: the first copy so far of each trade id that a micro-batch brings.

    ``is_new`` tells ids seen for the first time from those sent again; ``latest`` is the id's last delivery.
    """
    valid = records.parsed_messages(messages).where("reason IS NULL").withColumn("_now", F.current_timestamp())
    first = F.min(F.struct(*records.DELIVERY_ORDER, *PRICED)).alias("first")
    kept = valid.groupBy("transaction_id").agg(first, F.max("timestamp").alias("latest"), F.min("_now").alias("_since"))
    # the time of a micro-batch is fixed, also when it is repeated
    return kept.select("transaction_id", "first.*", "latest", (F.col("_since") == F.current_timestamp()).alias("is_new"))


@dataclass
class PriceAlerts:
    """``foreachBatch`` handler for the rows of ``first_copies``."""

    root: str
    settle: str = "10 minutes"

    def _path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.root, name, f"ingest_batch={batch_id}")

    def _judged(self, ready: DataFrame, recent: DataFrame | None) -> DataFrame:
        ready = ready.where("security_id IS NOT NULL").withColumn("fresh", F.lit(True))
        rows = ready if recent is None else ready.unionByName(recent.withColumn("fresh", F.lit(False)))
        return price_checks.with_recent_prices(materialize(rows))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = materialize(batch)
        mark, waiting, recent = (read_written(spark, self._path(name, batch_id - 1)) for name in ("settled", "waiting", "recent"))
        before = None if mark is None else mark.first()["settled"]
        latest = touched.agg(F.unix_micros(F.max("latest") - F.expr(f"INTERVAL {self.settle}"))).first()[0]
        settled = max((t for t in (before, latest) if t is not None), default=None)
        delivered = F.unix_micros("timestamp")

        # an earlier copy of a trade that still waits takes its place
        open_trades = touched.where(F.col("is_new") | (delivered > F.lit(before))) if before is not None else touched
        open_trades = open_trades.drop("latest", "is_new")
        if waiting is not None:
            open_trades = open_trades.unionByName(waiting)
        firsts = materialize(records.earliest_per_key(open_trades, ["transaction_id"], records.DELIVERY_ORDER, PRICED))
        is_settled = F.coalesce(delivered <= F.lit(settled), F.lit(False))
        judged = materialize(self._judged(firsts.where(is_settled).withColumn("judged_in", F.lit(batch_id).cast("bigint")), recent))

        newest = Window.partitionBy("security_id").orderBy(*[F.desc(c) for c in price_checks.SEQUENCE])
        last = judged.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= price_checks.RECENT_TRADES)
        mark_now = spark.createDataFrame([(settled,)], "settled bigint")
        for name, rows in (
            ("alerts", price_checks.alerts(judged.where("fresh"))),
            ("waiting", firsts.where(~is_settled)),
            ("recent", last.drop("_age", "fresh", "trades_before", "price_before")),
            ("settled", mark_now),
        ):
            rows.write.mode("overwrite").parquet(self._path(name, batch_id))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts raised, and those due among the trades that still wait, should nothing earlier arrive."""
        raised = spark.read.parquet(os.path.join(self.root, "alerts"))
        last = spark.read.parquet(os.path.join(self.root, "settled")).agg(F.max("ingest_batch")).first()[0]
        waiting = spark.read.parquet(self._path("waiting", last)).withColumn("judged_in", F.lit(last + 1).cast("bigint"))
        due = price_checks.alerts(self._judged(waiting, spark.read.parquet(self._path("recent", last))).where("fresh"))
        return raised.drop("ingest_batch").unionByName(due)
