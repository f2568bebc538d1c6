"""Compare each trade's price with what its security traded at just before.

The mean runs over the trades before this one in the order of ``SEQUENCE``, whatever time lies between
them. A security's trades are numbered minute by minute and cut into stretches of equal length. Each
stretch also gets the last trades of the one before it, so a security with most of the trades is
spread over many tasks and every mean is still complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How trades follow each other: the load that judged them, then the order of delivery.
SEQUENCE = ["judged_in", "timestamp", "partition", "offset", "topic"]
RECENT_TRADES = 20
LEAST_TRADES = 5
TOLERATED_PERCENT = 20
STRETCH = 10_000


def with_recent_prices(trades: DataFrame, recent: int = RECENT_TRADES, stretch: int = STRETCH) -> DataFrame:
    """Add ``trades_before`` and ``price_before``: number and price total of the up to ``recent`` trades before each.

    ``trades`` is read twice: pass a written table. It has ``security_id`` (no NULLs), ``price_per_unit`` and the
    columns of ``SEQUENCE``.
    """
    if stretch < recent:
        raise ValueError("a stretch must hold at least the recent trades")
    minute = ["security_id", "judged_in", "_minute"]
    timed = trades.withColumn("_minute", F.date_trunc("minute", "timestamp"))
    earlier = Window.partitionBy("security_id").orderBy("judged_in", "_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = timed.groupBy(*minute).agg(F.count("*").alias("_n")).select(*minute, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*minute).orderBy(*SEQUENCE)) - 1
    placed = timed.withColumn("_place", place).join(starts, minute).withColumn("_place", F.col("_start") + F.col("_place"))
    own = F.floor(F.col("_place") / stretch)
    also_next = F.col("_place") % stretch >= stretch - recent
    copies = placed.withColumn("_stretch", F.explode(F.when(also_next, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("security_id", "_stretch").orderBy("_place").rowsBetween(-recent, -1)
    return (
        copies.withColumns({"trades_before": F.count("*").over(before), "price_before": F.sum("price_per_unit").over(before)})
        .where(F.col("_stretch") == own)
        .drop("_minute", "_start", "_place", "_stretch")
    )


def is_mispriced(least: int = LEAST_TRADES, percent: int = TOLERATED_PERCENT) -> Column:
    """True if a price is more than ``percent`` away from the mean before it, compared in exact decimals."""
    n = F.col("trades_before").cast("decimal(5,0)")
    distance = F.abs(n * F.col("price_per_unit") - F.col("price_before"))
    far = distance * F.lit(100).cast("decimal(3,0)") > F.col("price_before") * F.lit(percent).cast("decimal(3,0)")
    return (F.col("trades_before") >= least) & (F.col("price_before") > 0) & far


def alerts(judged: DataFrame) -> DataFrame:
    """The mispriced trades among those ``with_recent_prices`` has seen, with the price that was expected."""
    expected = F.col("price_before").cast("double") / F.col("trades_before")
    return judged.where(is_mispriced()).select(
        "transaction_id",
        "security_id",
        F.col("timestamp").alias("delivered_at"),
        "price_per_unit",
        expected.alias("expected_price"),
        (F.col("price_per_unit").cast("double") / expected - 1).alias("deviation"),
    )
