"""Profile the text fields of the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators import records
from tradeflow.schemas import TRADE_FIELDS


def profile_fields(messages: DataFrame) -> DataFrame:
    """For each of the 13 fields of all messages: filled, missing and invalid values, different ones and the most frequent.

    Values are counted before fields are compared, so a value that most messages carry is one row from
    each task. Without messages all counts are 0.
    """
    raw = records.parse_fields(records.decode_payload(messages, key_col=None), keep=[])
    errors = records.conform_types(raw.withColumns({f"sent_{f}": F.col(f) for f in TRADE_FIELDS}))
    fields = F.array(*(
        F.struct(F.lit(i).alias("position"), F.col(f"sent_{f}").alias("value"), F.array_contains("errors", f).alias("invalid"))
        for i, f in enumerate(TRADE_FIELDS)
    ))
    values = errors.select(F.inline(fields)).groupBy("position", F.when(F.col("value") != "", F.col("value")).alias("value")).agg(
        F.count("*").alias("n"), F.count_if("invalid").alias("invalid")
    )
    filled = F.col("value").isNotNull()
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), F.col("value"))))
    found = values.groupBy("position").agg(
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("missing"),
        F.sum("invalid").alias("invalid"),
        F.count("value").alias("distinct_values"),
        top.alias("top"),
    )
    names = messages.sparkSession.createDataFrame(list(zip(TRADE_FIELDS, range(len(TRADE_FIELDS)), strict=True)), "field string, position int")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "missing", "invalid", "distinct_values")]
    return names.join(found, "position", "left").select(
        "field", "position", *counts, F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).cast("long").alias("top_count")
    )
