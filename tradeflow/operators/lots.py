"""Match sales to the purchases they sell off, oldest first.

All bought volume of a security lies on one axis: each purchase is the stretch that follows the one
before it. Sales use up the axis from its beginning, so each sale is a stretch too, and a sale and a
purchase match where their stretches overlap. What a sale can't take from earlier purchases takes no
stretch at all; running sums and a running minimum of the volume held tell how much that is.

No step needs all trades of a security in one task. Running values are kept for each minute, and a
summary of each minute carries them on. Stretches of a much traded security are cut into parts of
about equal numbers, and each part learns from a summary which purchase and which sale it begins in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.schemas import DEC_SQL
from tradeflow.session import materialize

#: Positions on the axis: sums of volumes.
AXIS = "decimal(36,5)"
#: A security with more than one in so many trades is cut into parts; there are fewer than so many such securities.
HEAVY_SHARE = 1000
PARTS = 64


def _axis(value: Column) -> Column:
    return value.cast(AXIS)


def stretches(trades: DataFrame) -> DataFrame:
    """Each purchase and each sale with a matched volume, with `start` and `end` on its security's axis."""
    bought = F.when(F.col("trade_type") == "buy", F.col("trade_volume")).otherwise(0)
    sold = F.when(F.col("trade_type") == "sell", F.col("trade_volume")).otherwise(0)
    minute = F.date_trunc("minute", "transaction_date")
    in_order = Window.partitionBy("security_id", "minute").orderBy("transaction_date", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    running = (
        trades.withColumns({"minute": minute, "bought": _axis(bought), "sold": _axis(sold)})
        .withColumns({"buys": _axis(F.sum("bought").over(in_order)), "sales": _axis(F.sum("sold").over(in_order))})
        .withColumn("held", F.col("buys") - F.col("sales"))
        .withColumns({"low": F.min("held").over(in_order), "low_before": F.min("held").over(before)})
    )
    # the same per minute; a security has no more minutes than its history, however many trades they hold
    totals = trades.groupBy("security_id", minute.alias("minute")).agg(_axis(F.sum(bought)).alias("b"), _axis(F.sum(sold)).alias("s"))
    lows = running.groupBy("security_id", "minute").agg(F.min("held").alias("low"))
    earlier = Window.partitionBy("security_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        totals.join(lows, ["security_id", "minute"])
        .withColumns({f"{c}0": F.coalesce(_axis(F.sum(c).over(earlier)), _axis(F.lit(0))) for c in ("b", "s")})
        .withColumn("low0", F.least(F.coalesce(F.min(F.col("b0") - F.col("s0") + F.col("low")).over(earlier), F.lit(0)), F.lit(0)))
        .select("security_id", "minute", "b0", "s0", "low0")
    )

    def unmatched(low: str) -> Column:
        """Volume sold so far without a purchase: how far the volume held would have fallen below nothing."""
        return -F.least(F.col("low0"), F.coalesce(F.col("b0") - F.col("s0") + F.col(low), F.lit(0)))

    buy_end = F.col("b0") + F.col("buys")
    sale_end = F.col("s0") + F.col("sales") - unmatched("low")
    is_buy = F.col("trade_type") == "buy"
    return (
        running.join(carried, ["security_id", "minute"])
        .withColumn("end", _axis(F.when(is_buy, buy_end).otherwise(sale_end)))
        .withColumn("start", _axis(F.when(is_buy, buy_end - F.col("bought")).otherwise(F.col("s0") + F.col("sales") - F.col("sold") - unmatched("low_before"))))
        .where("start < end")
        .select("security_id", "transaction_id", "transaction_date", "trade_type", "price_per_unit", "start", "end")
    )


def in_parts(found: DataFrame) -> DataFrame:
    """Add `part`, which grows along the axis: 0, or for much traded securities one of PARTS of about equal numbers."""
    n = found.groupBy("security_id").agg(F.count("*").alias("n"))
    total = found.count()
    heavy = n.where(F.col("n") * HEAVY_SHARE > total).select("security_id")
    edges = found.join(F.broadcast(heavy), "security_id").groupBy("security_id").agg(
        F.percentile_approx("start", [i / PARTS for i in range(1, PARTS)], 100 * PARTS).alias("edges")
    )
    part = F.when(F.col("edges").isNull(), 0).otherwise(F.size(F.filter("edges", lambda e: e <= F.col("start"))))
    return found.join(F.broadcast(edges), "security_id", "left").withColumn("part", part).drop("edges")


def usable_trades(trades: DataFrame) -> DataFrame:
    """Trades with a security, a side, a volume above 0 and a price of at least 0."""
    return trades.where("security_id IS NOT NULL AND trade_type IS NOT NULL AND trade_volume > 0 AND price_per_unit >= 0")


def matched_stretches(trades: DataFrame) -> DataFrame:
    """Each overlap of a sale and a purchase: security_id, buy, sell and the matched volume."""
    found = in_parts(materialize(stretches(usable_trades(trades))))
    stretch = F.struct("start", "end", "transaction_id", "transaction_date", F.col("price_per_unit").alias("price"))
    is_buy = F.col("trade_type") == "buy"
    both = {"buy": F.when(is_buy, stretch), "sell": F.when(~is_buy, stretch)}

    # the purchase and the sale that the part before ended in
    last = found.groupBy("security_id", "part").agg(*(F.max(x).alias(side) for side, x in both.items()))
    earlier = Window.partitionBy("security_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("security_id", "part", *(F.last(side, ignorenulls=True).over(earlier).alias(f"{side}_before") for side in both))

    # every stretch begins within one of the other side, or where one begins
    in_order = Window.partitionBy("security_id", "part").orderBy("start", "trade_type").rowsBetween(Window.unboundedPreceding, 0)
    now = {side: F.coalesce(F.last(x, ignorenulls=True).over(in_order), F.col(f"{side}_before")) for side, x in both.items()}
    matched = F.least("buy.end", "sell.end") - F.col("start")
    return (
        found.join(carried, ["security_id", "part"])
        .select("security_id", "start", *(x.alias(side) for side, x in now.items()))
        .where(F.col("buy").isNotNull() & F.col("sell").isNotNull() & (matched > 0))
        .select("security_id", "buy", "sell", matched.cast(DEC_SQL).alias("matched_volume"))
    )


def match_sales(trades: DataFrame) -> DataFrame:
    """Return one row for each sale and purchase with a matched volume, with the gain and ROI realized on it.

    Only usable trades take part. Those of a security follow each other by time, at one time by id. A
    sale takes the oldest volume bought before it and not yet sold; what it doesn't find stays
    unmatched for good.
    """
    difference = (F.col("sell.price") - F.col("buy.price")).cast("double")
    return matched_stretches(trades).select(
        "security_id",
        F.col("sell.transaction_id").alias("sell_transaction_id"),
        F.col("buy.transaction_id").alias("buy_transaction_id"),
        "matched_volume",
        F.col("buy.price").alias("buy_price"),
        F.col("sell.price").alias("sell_price"),
        (F.col("matched_volume").cast("double") * difference).alias("gain"),
        F.when(F.col("buy.price") != 0, difference / F.col("buy.price").cast("double")).alias("roi"),
    )


def daily_holdings(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """What is held of each security at the end of each trading day, its cost and its worth at the latest close.

    Trading days are all dates with a trade of any security. A day has a row if some of the volume
    bought up to its end wasn't sold by then. ``bars`` are the daily price bars of the same trades.
    """
    bought = usable_trades(trades).where("trade_type = 'buy'").select(
        "security_id", F.to_date("transaction_date").alias("date"), F.col("trade_volume").alias("volume"), F.col("price_per_unit").alias("price"), F.lit(1).alias("sign")
    )
    sold = matched_stretches(trades).select(
        "security_id", F.to_date("sell.transaction_date").alias("date"), F.col("matched_volume").alias("volume"), F.col("buy.price").alias("price"), F.lit(-1).alias("sign")
    )
    # costs are added up apart for whole units and the rest, as the full product has too many digits to stay exact
    whole = F.floor("volume").cast("decimal(15,0)")
    rest = (F.col("volume") - whole).cast("decimal(5,5)")
    sums = {"held": F.col("volume"), "whole": whole * F.col("price"), "rest": rest * F.col("price")}
    changes = bought.unionByName(sold).groupBy("security_id", "date").agg(*(F.sum(F.when(F.col("sign") > 0, x).otherwise(-x)).alias(n) for n, x in sums.items()))

    by_date = Window.partitionBy("security_id").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    days = sorted(r[0] for r in trades.select(F.to_date("transaction_date")).distinct().collect())
    until = F.col("until")
    held = (
        bars.select("security_id", "date", "closing_price")
        .join(changes, ["security_id", "date"], "left")
        .withColumns({n: F.sum(n).over(so_far) for n in sums})
        .withColumn("until", F.lead("date").over(by_date))
        .where("held > 0")
    )
    # a security without a trade on a day keeps what it had
    on_days = F.filter(F.array(*map(F.lit, days)), lambda d: (d >= F.col("date")) & (until.isNull() | (d < until)))
    return held.withColumn("date", F.explode(on_days)).select(
        "security_id",
        "date",
        F.col("held").cast("decimal(38,5)").alias("held_volume"),
        (F.col("whole").cast("double") + F.col("rest").cast("double")).alias("cost"),
        "closing_price",
        (F.col("held").cast("double") * F.col("closing_price").cast("double")).alias("market_value"),
    )
