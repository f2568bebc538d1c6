"""Sustained consumer-lag alerts.

A series is one consumer group, topic and partition. Samples snap to the
nearest 15-second slot (the highest lag wins within a slot). A slot breaches
when lag exceeds the threshold; an episode is a maximal run of breaching slots
broken by a non-breaching slot or by more than ``max_missing`` empty slots in a
row, and it fires once it has a breaching slot ``duration`` after its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["consumer_group", "topic", "partition"]
SLOT_SECONDS = 15
ALERT_COLUMNS = ["consumer_group", "topic", "partition", "episode_start", "fired_at", "episode_end", "peak_lag", "severity"]


def lag_slots(samples: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Highest lag per series and nearest slot (slot start in microseconds since the epoch)."""
    step = slot_seconds * 1_000_000
    us = F.unix_micros("sample_ts")
    slot = F.floor((us + F.lit(step // 2)) / F.lit(step)).cast("bigint") * F.lit(step)
    return samples.groupBy(*SERIES, slot.alias("slot_us")).agg(F.max("lag").alias("lag"))


def episodes_from_slots(slots: DataFrame, threshold: int = 1000, duration_seconds: int = 300,
                        max_missing: int = 4, slot_seconds: int = SLOT_SECONDS,
                        chunk_seconds: int = 86_400) -> DataFrame:
    """Firing episodes from per-slot lags (one row per episode).

    Each series is cut into chunks of ``chunk_seconds``; row windows run per
    (series, chunk), so no task holds more than one chunk of one series even
    when a single series carries most of the samples. What a chunk needs from
    its past (the last slot before it, the episodes started before it) comes
    from one summary row per chunk, carried forward by a window over the
    chunks of a series.
    """
    step = slot_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    max_gap = (max_missing + 1) * step
    keyed = slots.withColumn("chunk", F.floor(F.col("slot_us") / F.lit(chunk_us)).cast("bigint")).withColumn(
        "breach", F.col("lag") > threshold
    )
    in_chunk = Window.partitionBy(*SERIES, "chunk").orderBy("slot_us")
    marked = keyed.withColumn("prev_slot", F.lag("slot_us").over(in_chunk)).withColumn(
        "prev_breach", F.lag("breach").over(in_chunk)
    )
    # what each chunk hands to the next: its last slot, and where its episodes stand
    chunk_start_local = F.col("breach") & F.col("prev_slot").isNotNull() & (
        ~F.col("prev_breach") | ((F.col("slot_us") - F.col("prev_slot")) > F.lit(max_gap))
    )
    summary = marked.groupBy(*SERIES, "chunk").agg(
        F.max_by(F.struct("slot_us", "breach"), "slot_us").alias("tail"),
        F.min_by(F.struct("slot_us", "breach"), "slot_us").alias("head"),
        F.count_if(chunk_start_local).alias("inner_starts"),
        F.max(F.when(chunk_start_local, F.col("slot_us"))).alias("inner_last_start"),
    )
    earlier = Window.partitionBy(*SERIES).orderBy("chunk")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("carry_slot", F.lag("tail.slot_us").over(earlier)).withColumn(
        "carry_breach", F.lag("tail.breach").over(earlier)
    )
    head_starts = F.col("head.breach") & (
        F.col("carry_slot").isNull() | ~F.col("carry_breach") | ((F.col("head.slot_us") - F.col("carry_slot")) > F.lit(max_gap))
    )
    summary = summary.withColumn("head_start", head_starts).withColumn(
        "starts", F.col("inner_starts") + F.col("head_start").cast("int")
    ).withColumn(
        "last_start", F.coalesce("inner_last_start", F.when(F.col("head_start"), F.col("head.slot_us")))
    )
    summary = summary.withColumn(
        "starts_before", F.coalesce(F.sum("starts").over(before), F.lit(0))
    ).withColumn("start_before", F.max("last_start").over(before))
    carry = summary.select(*SERIES, "chunk", "carry_slot", "carry_breach", "starts_before", "start_before")
    joined = marked.join(carry, [*SERIES, "chunk"], "left")
    prev_slot = F.coalesce("prev_slot", "carry_slot")
    prev_breach = F.when(F.col("prev_slot").isNotNull(), F.col("prev_breach")).otherwise(F.col("carry_breach"))
    starts = F.col("breach") & (prev_slot.isNull() | ~prev_breach | ((F.col("slot_us") - prev_slot) > F.lit(max_gap)))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    flagged = joined.withColumn("_start", starts)
    flagged = flagged.withColumn(
        "_episode", F.col("starts_before") + F.sum(F.col("_start").cast("int")).over(running)
    ).withColumn(
        "_episode_start",
        F.coalesce(F.max(F.when(F.col("_start"), F.col("slot_us"))).over(running), F.col("start_before")),
    )
    fire_after = F.col("_episode_start") + F.lit(duration_seconds * 1_000_000)
    grouped = flagged.filter("breach").groupBy(*SERIES, "_episode").agg(
        F.min("slot_us").alias("start_us"),
        F.min(F.when(F.col("slot_us") >= fire_after, F.col("slot_us"))).alias("fired_us"),
        F.max("slot_us").alias("end_us"),
        F.max("lag").alias("peak_lag"),
    )
    return grouped.filter(F.col("fired_us").isNotNull()).select(
        *SERIES,
        F.timestamp_micros("start_us").alias("episode_start"),
        F.timestamp_micros("fired_us").alias("fired_at"),
        F.timestamp_micros("end_us").alias("episode_end"),
        F.col("peak_lag").cast("bigint").alias("peak_lag"),
        F.lit("critical").alias("severity"),
    )


def sustained_lag_alerts(samples: DataFrame, threshold: int = 1000, duration_seconds: int = 300) -> DataFrame:
    """One critical alert per episode in which a series stays above ``threshold`` for ``duration``."""
    return episodes_from_slots(lag_slots(samples), threshold, duration_seconds)
