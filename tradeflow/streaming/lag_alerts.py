"""Sustained-lag alerts on a stream of lag samples.

State is kept per series (consumer group, topic, partition) with
``applyInPandasWithState``: a small buffer of recent slots that late samples
may still change, plus the episode in progress over the slots already final.
A slot is final once the series has seen a sample more than the allowed
lateness after it. Each micro-batch emits

* ``final`` rows for fired episodes that closed within final slots,
* ``provisional`` rows for fired episodes that are open or still revisable,
* ``retracted`` rows for provisional episodes that late samples invalidated.

The alert table keeps, per episode, the row of the latest batch and drops
retracted ones, so after the stream is consumed it holds each episode once,
equal to the batch computation over the same samples.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tradeflow.operators.monitoring import ALERT_COLUMNS, SERIES, SLOT_SECONDS
from tradeflow.sources.tables import read_written

US = 1_000_000

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("fired_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("peak_lag", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType())])


class EpisodeMachine:
    """Walks slots in time order and reports fired episodes as they close."""

    def __init__(self, threshold: int, duration_us: int, max_gap_us: int, snapshot: dict | None = None):
        self.threshold, self.duration_us, self.max_gap_us = threshold, duration_us, max_gap_us
        s = snapshot or {}
        self.last_slot = s.get("last_slot")
        self.last_breach = s.get("last_breach", False)
        self.episode = s.get("episode")  # [start, end, peak, fired] or None

    def snapshot(self) -> dict:
        return {"last_slot": self.last_slot, "last_breach": self.last_breach, "episode": self.episode}

    def _close(self, out: list) -> None:
        if self.episode is not None and self.episode[3] is not None:
            out.append(list(self.episode))
        self.episode = None

    def step(self, slot: int, lag: int, out: list) -> None:
        breach = lag > self.threshold
        if breach:
            continues = (
                self.episode is not None and self.last_breach and self.last_slot is not None
                and slot - self.last_slot <= self.max_gap_us
            )
            if not continues:
                self._close(out)
                self.episode = [slot, slot, lag, None]
            else:
                self.episode[1] = slot
                self.episode[2] = max(self.episode[2], lag)
            if self.episode[3] is None and slot >= self.episode[0] + self.duration_us:
                self.episode[3] = slot
        else:
            self._close(out)
        self.last_slot, self.last_breach = slot, breach


def alert_state_function(threshold: int = 1000, duration_seconds: int = 300, lateness_seconds: int = 300,
                         max_missing: int = 4, slot_seconds: int = SLOT_SECONDS):
    """The per-series state function for ``applyInPandasWithState``."""
    step_us = slot_seconds * US
    max_gap = (max_missing + 1) * step_us
    settle = lateness_seconds * US + 2 * step_us

    def update(key, batches, state):
        saved = json.loads(state.get[0]) if state.exists else {}
        buffer = {int(k): int(v) for k, v in saved.get("buffer", {}).items()}
        max_slot = saved.get("max_slot")
        for pdf in batches:
            for slot, lag in zip(pdf["slot_us"].tolist(), pdf["lag"].tolist()):
                buffer[slot] = max(lag, buffer.get(slot, lag))
                max_slot = slot if max_slot is None else max(max_slot, slot)
        machine = EpisodeMachine(threshold, duration_seconds * US, max_gap, saved.get("machine"))
        final: list = []
        pending = sorted(buffer)
        settled = [s for s in pending if s <= max_slot - settle and (machine.last_slot is None or s > machine.last_slot)]
        for s in settled:
            machine.step(s, buffer.pop(s), final)
        # slots at or before the last final slot can no longer change anything
        for s in [s for s in buffer if machine.last_slot is not None and s <= machine.last_slot]:
            buffer.pop(s)
        preview = EpisodeMachine(threshold, duration_seconds * US, max_gap, json.loads(json.dumps(machine.snapshot())))
        provisional: list = []
        for s in sorted(buffer):
            preview.step(s, buffer[s], provisional)
        if preview.episode is not None and preview.episode[3] is not None:
            provisional.append(list(preview.episode))
        emitted = {e[0] for e in final} | {e[0] for e in provisional}
        retract = [s for s in saved.get("provisional", []) if s not in emitted]
        state.update((json.dumps({
            "buffer": {str(k): v for k, v in buffer.items()},
            "max_slot": max_slot,
            "machine": machine.snapshot(),
            "provisional": [e[0] for e in provisional],
        }),))
        rows = [(e, "final") for e in final] + [(e, "provisional") for e in provisional]
        rows += [([s, None, None, None], "retracted") for s in retract]
        if rows:
            yield pd.DataFrame({
                "consumer_group": [key[0]] * len(rows),
                "topic": [key[1]] * len(rows),
                "partition": [key[2]] * len(rows),
                "start_us": [r[0][0] for r in rows],
                "fired_us": [r[0][3] for r in rows],
                "end_us": [r[0][1] for r in rows],
                "peak_lag": [r[0][2] for r in rows],
                "status": [r[1] for r in rows],
            })

    return update


def start_lag_alerts(samples: DataFrame, alerts_path: str, checkpoint: str, trigger: str | None = None,
                     threshold: int = 1000, duration_seconds: int = 300, lateness_seconds: int = 300) -> StreamingQuery:
    """Maintain sustained-lag alerts while samples stream in; see the module notes."""
    step = SLOT_SECONDS * US
    slots = samples.select(
        *SERIES,
        (F.floor((F.unix_micros("sample_ts") + F.lit(step // 2)) / F.lit(step)).cast("bigint") * F.lit(step)).alias("slot_us"),
        F.col("lag").cast("bigint").alias("lag"),
    )
    events = slots.groupBy(*SERIES).applyInPandasWithState(
        alert_state_function(threshold, duration_seconds, lateness_seconds),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(alerts_path)

    writer = events.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_alerts(spark, alerts_path: str) -> DataFrame:
    """The alert table: the latest row of each episode, retracted ones removed."""
    log = read_written(spark, alerts_path)
    if log is None:
        return spark.createDataFrame([], ", ".join(
            ["consumer_group string", "topic string", "partition int", "episode_start timestamp",
             "fired_at timestamp", "episode_end timestamp", "peak_lag bigint", "severity string"]))
    keys = [*SERIES, "start_us"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct("status", "fired_us", "end_us", "peak_lag"), "batch_id").alias("r"))
    return latest.filter(F.col("r.status") != "retracted").select(
        *SERIES,
        F.timestamp_micros("start_us").alias("episode_start"),
        F.timestamp_micros("r.fired_us").alias("fired_at"),
        F.timestamp_micros("r.end_us").alias("episode_end"),
        F.col("r.peak_lag").alias("peak_lag"),
        F.lit("critical").alias("severity"),
    ).select(*ALERT_COLUMNS)


def alerts_folder(root: str) -> str:
    return os.path.join(root, "alerts")
