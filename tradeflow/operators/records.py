"""From raw feed messages to typed, validated, deduplicated trades.

The feed delivers one headerless CSV line per message. Parsing is split once
and indexed positionally (missing fields are NULL, extra ones ignored), then
each field is typed with the strict parsers of ``tradeflow.functions``. Every
step is a projection or a filter except the per-id deduplication, which is a
single hash aggregation with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import (
    blank_to_null,
    canonical_security_type,
    canonical_trade_type,
    strict_decimal,
    strict_timestamp,
)
from tradeflow.functions.parsing import EPOCH
from tradeflow.schemas import (
    ID_FIELDS,
    MESSAGE_KEY,
    NUMBER_FIELDS,
    RAW_TRADE_SCHEMA,
    TIME_FIELDS,
    TRADE_FIELDS,
)

# Order that decides which copy of a trade id is kept: earliest delivered.
DELIVERY_ORDER = ["timestamp", "partition", "offset", "topic"]

# Reasons a message does not become a trade, in the order they are tested.
REJECT_REASONS = ["empty_payload", "blank_id", "bad_trade_time", "bad_number", "duplicate"]
OUTCOMES = ["loaded"] + REJECT_REASONS

# Fields that must be present for a message to count as a trade.
REQUIRED_FIELDS = ["transaction_id", "transaction_date", "trade_volume", "trade_value", "price_per_unit"]


def decode_payload(messages: DataFrame, value_col: str = "value", key_col: str | None = "key") -> DataFrame:
    """Add ``value_text`` (and ``key_text``) decoded as UTF-8; NULL stays NULL."""
    out = messages.withColumn("value_text", F.col(value_col).cast("string"))
    if key_col is not None:
        out = out.withColumn("key_text", F.col(key_col).cast("string"))
    return out


def split_fields(text: Column) -> list[Column]:
    """The 13 comma-separated pieces of a line, exactly as written (quotes not honoured)."""
    parts = F.split(text, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(TRADE_FIELDS)]


def parse_fields(df: DataFrame, text_col: str = "value_text", quoted: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Project the 13 raw text fields of each line next to the ``keep`` columns.

    With ``quoted=True`` the line is read with standard CSV quoting, so a field
    may contain commas; empty fields are then NULL.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c not in TRADE_FIELDS])
    if not quoted:
        return df.select(*keep, *split_fields(F.col(text_col)))
    parsed = F.from_csv(F.col(text_col), RAW_TRADE_SCHEMA.simpleString(), {"mode": "PERMISSIVE", "escape": '"'})
    return df.select(*keep, parsed.alias("_rec")).select(*keep, *[F.col(f"_rec.{f}").alias(f) for f in TRADE_FIELDS])


def default_timestamp(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Type a time field; missing or invalid values become 1970-01-01 00:00:00 UTC."""
    return df.withColumn(column, F.coalesce(strict_timestamp(F.col(column)), F.lit(EPOCH).cast("timestamp")))


def conform_types(df: DataFrame) -> DataFrame:
    """Give the 13 raw fields their declared types and list the fields that failed.

    Empty or NULL pieces become NULL without an error. Strings are kept as parsed.
    ``errors`` names, in field order, each non-empty piece that did not convert.
    """
    typed: dict[str, Column] = {}
    failed: list[Column] = []
    for name in TRADE_FIELDS:
        raw = F.col(name)
        if name in TIME_FIELDS:
            value = strict_timestamp(raw)
        elif name in NUMBER_FIELDS:
            value = strict_decimal(raw)
        else:
            typed[name] = F.when(raw != "", raw)
            continue
        typed[name] = value
        failed.append(F.when((raw != "") & value.isNull(), F.lit(name)))
    errors = F.filter(F.array(*failed), lambda x: x.isNotNull())
    others = [c for c in df.columns if c not in TRADE_FIELDS]
    return df.select(*others, *[typed[n].alias(n) for n in TRADE_FIELDS], errors.alias("errors"))


def normalize_trade_fields(df: DataFrame) -> DataFrame:
    """Clean the 13 raw fields into the trade record.

    Pieces are trimmed (empty becomes NULL), ids lower-cased, times and numbers
    parsed strictly, and the two categories mapped to canonical spellings.
    """
    cols: dict[str, Column] = {}
    for name in TRADE_FIELDS:
        piece = blank_to_null(F.col(name))
        if name in ID_FIELDS:
            cols[name] = F.lower(piece)
        elif name in TIME_FIELDS:
            cols[name] = strict_timestamp(piece)
        elif name in NUMBER_FIELDS:
            cols[name] = strict_decimal(piece)
        elif name == "security_type":
            cols[name] = canonical_security_type(piece)
        elif name == "trade_type":
            cols[name] = canonical_trade_type(piece)
        else:
            cols[name] = piece
    others = [c for c in df.columns if c not in TRADE_FIELDS]
    return df.select(*others, *[cols[n].alias(n) for n in TRADE_FIELDS])


def reject_reason(text_col: str = "value_text") -> Column:
    """First reason a normalized message cannot be a trade, or NULL when it can."""
    text = F.col(text_col)
    bad_number = F.col("trade_volume").isNull() | F.col("trade_value").isNull() | F.col("price_per_unit").isNull()
    return (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty_payload"))
        .when(F.col("transaction_id").isNull(), F.lit("blank_id"))
        .when(F.col("transaction_date").isNull(), F.lit("bad_trade_time"))
        .when(bad_number, F.lit("bad_number"))
    )


def drop_blank_ids(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Keep rows whose id is present and not blank; the id itself is left as it is."""
    return df.filter(F.col(column).isNotNull() & (F.trim(F.col(column)) != ""))


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str], count_as: str | None = None,
                     where: Column | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order``, with the ``keep`` columns.

    Implemented as ``min(struct(order..., keep...))`` so Spark aggregates
    partially on the map side; a key with very many copies never has to be
    gathered into one task before it is reduced. Rows failing ``where`` do not
    take part; the condition sits inside the aggregate rather than in a filter
    in front of it, so the optimizer cannot push it below the projections that
    compute it and evaluate them twice.
    """
    payload = [c for c in keep if c not in order and c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    if where is not None:
        packed = F.when(where, packed)
    aggs = [F.min(packed).alias("_first")]
    if count_as:
        counted = F.lit(1) if where is None else F.when(where, F.lit(1))
        aggs.append(F.count(counted).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    if where is not None:
        out = out.filter(F.col("_first").isNotNull())
    first_cols = [F.col(f"_first.{c}").alias(c) for c in order + payload]
    extra = [count_as] if count_as else []
    return out.select(*keys, *first_cols, *extra)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message with its normalized trade fields and its reject reason.

    Columns: topic, partition, offset, timestamp, value_text, the 13 trade
    fields and ``reason`` (NULL for a message that can become a trade; the
    ``duplicate`` reason needs the per-id comparison of ``classify_messages``).
    """
    if "value" in messages.columns:
        decoded = decode_payload(messages.select(*MESSAGE_KEY, "timestamp", "value"), key_col=None)
    else:  # already decoded, e.g. read back from the raw-message archive
        decoded = messages.select(*MESSAGE_KEY, "timestamp", "value_text")
    raw = parse_fields(decoded, keep=[*MESSAGE_KEY, "timestamp", "value_text"])
    return normalize_trade_fields(raw).withColumn("reason", reject_reason())


def trades_from_parsed(parsed: DataFrame, with_message: bool = False) -> DataFrame:
    """Deduplicate valid parsed messages: per trade id the earliest delivered one."""
    meta = ["timestamp", "partition", "offset", "topic"]
    first = earliest_per_key(parsed, ["transaction_id"], DELIVERY_ORDER, TRADE_FIELDS, where=F.col("reason").isNull())
    if with_message:
        return first.select(*TRADE_FIELDS, *[F.col(c).alias(f"message_{c}") for c in meta])
    return first.select(*TRADE_FIELDS)


def clean_trades(messages: DataFrame, with_message: bool = False) -> DataFrame:
    """Typed, validated trades, one per transaction id (earliest delivered)."""
    return trades_from_parsed(parsed_messages(messages), with_message=with_message)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its ingest outcome: ``loaded`` or the first reject reason.

    A valid message is a ``duplicate`` when an earlier copy of its trade id was
    kept. The kept copy per id comes from a partially aggregated ``min`` and is
    joined back by its place in the feed, so the copies of one id, or messages
    without an id, spread over all tasks however many there are.
    """
    parsed = parsed_messages(messages)
    valid = F.col("reason").isNull()
    place = ["transaction_id", *MESSAGE_KEY]
    kept = earliest_per_key(parsed, ["transaction_id"], DELIVERY_ORDER, [], where=valid).select(*place, F.lit(True).alias("_kept"))
    outcome = F.when(~valid, F.col("reason")).when(F.col("_kept"), F.lit("loaded")).otherwise(F.lit("duplicate"))
    return (
        parsed.join(kept, place, "left")
        .withColumn("outcome", outcome)
        .withColumn("reason", F.when(F.col("outcome") != "loaded", F.col("outcome")))
        .drop("_kept")
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not become trades, each with its first failing reason."""
    return classify_messages(messages).filter(F.col("outcome") != "loaded").select(
        *MESSAGE_KEY, "value_text", "reason"
    )


def ingest_counts(messages: DataFrame) -> DataFrame:
    """Messages per outcome; all six outcomes are listed, zero when absent.

    Computed without the join of ``classify_messages``: the duplicates of an id
    are its valid copies minus the one kept, so one aggregation per id suffices.
    """
    parsed = parsed_messages(messages)
    per_id = (
        parsed.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"), "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_id.groupBy("reason").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("ids")
    )
    rows = totals.select(
        F.explode(
            F.when(
                F.col("reason") == "valid",
                F.array(
                    F.struct(F.lit("loaded").alias("outcome"), F.col("ids").alias("messages")),
                    F.struct(F.lit("duplicate").alias("outcome"), (F.col("messages") - F.col("ids")).alias("messages")),
                ),
            ).otherwise(F.array(F.struct(F.col("reason").alias("outcome"), F.col("messages").alias("messages"))))
        ).alias("r")
    ).select("r.*")
    spark = messages.sparkSession
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(rows, "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def feed_versions(messages: DataFrame) -> DataFrame:
    """Valid trades deduplicated on (transaction_id, transaction_from), numbered per id.

    Exact re-sends collapse; a re-recorded trade with a later ``transaction_from``
    survives as a later version. NULL ``transaction_from`` sorts first.
    """
    from pyspark.sql import Window

    parsed = parsed_messages(messages)
    first = earliest_per_key(
        parsed, ["transaction_id", "transaction_from"], DELIVERY_ORDER, TRADE_FIELDS, where=F.col("reason").isNull()
    )
    w = Window.partitionBy("transaction_id").orderBy(F.col("transaction_from").asc_nulls_first())
    return first.select(
        "transaction_id",
        F.row_number().over(w).cast("int").alias("version"),
        *[c for c in TRADE_FIELDS if c != "transaction_id"],
    )


def parse_json(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Trade records delivered as JSON objects keyed by the 13 column names.

    Values are read as text (a missing key gives NULL) and cleaned and typed
    exactly like CSV fields, so both encodings give the same record.
    """
    obj = F.from_json(F.col(text_col), RAW_TRADE_SCHEMA.simpleString())
    raw = df.select(obj.alias("_r")).select(*[F.col(f"_r.{f}").alias(f) for f in TRADE_FIELDS])
    return normalize_trade_fields(raw).select(*TRADE_FIELDS)


def deduplicate(df: DataFrame, keys: list[str], order: list[str] | None = None, watermark: str | None = None,
                delay: str = "3 days") -> DataFrame:
    """One row per key, on a batch or a streaming frame.

    In batch the row smallest by ``order`` (default: earliest delivered) is
    kept, through the partially aggregated ``earliest_per_key``. On a stream,
    ``watermark`` names the event-time column that bounds the state. Use a
    delivery time: every row older than the watermark is dropped, first copies
    too (``streaming.first_copies`` keeps them apart). Without it the state
    keeps every key ever seen.
    """
    if df.isStreaming:
        if watermark:
            return df.withWatermark(watermark, delay).dropDuplicatesWithinWatermark(keys)
        return df.dropDuplicates(keys)
    order = order or [c for c in DELIVERY_ORDER if c in df.columns]
    return earliest_per_key(df, keys, order, [c for c in df.columns if c not in keys]).select(*df.columns)
