"""Parsing, typing, validation and deduplication of feed messages (hand-built rows)."""

import datetime as dt
import decimal

from builders import line, messages
from pyspark.sql import functions as F

from tradeflow.operators import records
from tradeflow.schemas import TRADE_FIELDS


def parsed(spark, payloads):
    msgs = messages(spark, payloads)
    return records.parse_fields(records.decode_payload(msgs), keep=["offset"]).orderBy("offset").collect()


def test_blank_and_null_payloads(spark):
    rows = parsed(spark, ["", None])
    assert rows[0]["transaction_id"] == "" and all(rows[0][f] is None for f in TRADE_FIELDS[1:])
    assert all(rows[1][f] is None for f in TRADE_FIELDS)
    reasons = records.quarantine(messages(spark, ["", None])).select("reason").collect()
    assert [r[0] for r in reasons] == ["empty_payload", "empty_payload"]


def test_short_and_long_lines(spark):
    short = "a,2025-03-03 10:00:00,s,r,1"
    long = line() + ",extra,fields"
    rows = parsed(spark, [short, long])
    assert rows[0]["trade_volume"] == "1" and rows[0]["trade_value"] is None and rows[0]["transaction_to"] is None
    assert rows[1]["transaction_to"] == ""


def test_trade_time_default_and_strictness(spark):
    bad = ["junk", "now", "2025-02-30 10:00:00", "15/03/2025 09:30", "2025-03-15T09:30:00Z", "", " 2025-03-03 10:00:00"]
    good = ["2025-03-03 10:00:00", "2025-03-03 10:00:00.5", "2025-03-03 10:00:00.123456"]
    msgs = messages(spark, [line(when=w) for w in bad + good])
    raw = records.parse_fields(records.decode_payload(msgs), keep=["offset"])
    got = records.default_timestamp(raw).orderBy("offset").select("transaction_date").collect()
    epoch = dt.datetime(1970, 1, 1)
    assert [r[0] for r in got[: len(bad)]] == [epoch] * len(bad)
    assert got[len(bad) + 1][0] == dt.datetime(2025, 3, 3, 10, 0, 0, 500000)
    assert got[len(bad) + 2][0] == dt.datetime(2025, 3, 3, 10, 0, 0, 123456)


def test_conform_lists_failed_fields(spark):
    msgs = messages(spark, [line(vol="abc"), line(vol="1e16", when="now"), line(vol="")])
    raw = records.parse_fields(records.decode_payload(msgs), keep=["offset"])
    rows = records.conform_types(raw).orderBy("offset").collect()
    assert rows[0]["errors"] == ["trade_volume"] and rows[0]["trade_volume"] is None
    assert rows[1]["errors"] == ["transaction_date", "trade_volume"]
    assert rows[2]["errors"] == [] and rows[2]["trade_volume"] is None


def test_clean_trades_normalizes_and_keeps_earliest_copy(spark):
    tid = "AAAAAAAA-0000-0000-0000-000000000009"
    payloads = [
        line(tid=f" {tid} ", stype=" Stock ", side="SELL", price="5.5"),
        line(tid=tid.lower(), price="7.00000"),  # later copy with another price
        line(tid="bbbbbbbb-0000-0000-0000-000000000002", stype="equity", side="hold"),
        line(tid="   "),
        line(tid="cccccccc-0000-0000-0000-000000000003", vol="1,000"),
    ]
    msgs = messages(spark, payloads)
    trades = {r["transaction_id"]: r for r in records.clean_trades(msgs).collect()}
    kept = trades[tid.lower()]
    assert kept["security_type"] == "stock" and kept["trade_type"] == "sell"
    assert kept["price_per_unit"] == decimal.Decimal("5.50000")
    other = trades["bbbbbbbb-0000-0000-0000-000000000002"]
    assert other["security_type"] is None and other["trade_type"] is None
    reasons = dict(records.quarantine(msgs).select("offset", "reason").collect())
    assert reasons == {1001: "duplicate", 1003: "blank_id", 1004: "bad_number"}
    counts = dict(records.ingest_counts(msgs).collect())
    assert counts == {"loaded": 2, "duplicate": 1, "empty_payload": 0, "blank_id": 1, "bad_trade_time": 0, "bad_number": 1}


def test_every_message_has_exactly_one_outcome(spark):
    payloads = [line(), line(), "", None, line(when="junk"), line(price="x"), line(tid="")]
    msgs = messages(spark, payloads)
    outcomes = records.classify_messages(msgs).select("offset", "outcome").collect()
    assert sorted(o[0] for o in outcomes) == list(range(1000, 1000 + len(payloads)))


def test_feed_versions_keep_re_recordings(spark):
    tid = "eeeeeeee-0000-0000-0000-000000000005"
    payloads = [line(tid=tid), line(tid=tid), line(tid=tid, tfrom="2025-03-04 10:00:00", price="101.00000")]
    versions = records.feed_versions(messages(spark, payloads)).orderBy("version").collect()
    assert [v["version"] for v in versions] == [1, 2]
    assert versions[1]["price_per_unit"] == decimal.Decimal("101.00000")


def test_generic_deduplicate_keeps_the_earliest_row(spark):
    tid = "abababab-0000-0000-0000-000000000007"
    msgs = messages(spark, [line(tid=tid, price="1.00000"), line(tid=tid, price="2.00000"), line()])
    valid = records.parsed_messages(msgs).filter(F.col("reason").isNull())
    out = records.deduplicate(valid, ["transaction_id"])
    assert out.columns == valid.columns and out.count() == 2
    assert out.filter(F.col("transaction_id") == tid).first()["price_per_unit"] == decimal.Decimal("1.00000")


def test_copies_of_one_trade_spread_over_all_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        copies = records.classify_messages(messages(spark, [line(tid="t1")] * 400 + [""] * 400))
        sizes = [r["count"] for r in copies.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        assert {r["outcome"]: r["count"] for r in copies.groupBy("outcome").count().collect()}["loaded"] == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) == 8 and max(sizes) < 200
