"""Physical plans: dimension joins broadcast, filters reach the scan, windows are partitioned."""

import datetime as dt

from builders import data_dir, line, messages
from pyspark.sql import functions as F

from tradeflow.functions import timestamp_literal
from tradeflow.operators import bitemporal, records, reporting
from tradeflow.plans import analytics, checks
from tradeflow.plans.rolling_measures import RollingMeasures
from tradeflow.sources.tables import read_amendments, read_messages


def plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    msgs = read_messages(spark, data_dir("sf0.001"))
    cut = msgs.filter(F.col("timestamp") < timestamp_literal(dt.datetime(2025, 3, 1)))
    p = plan(records.clean_trades(cut))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp" in p
    assert "key:" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_deduplication_aggregates_partially(spark):
    p = plan(records.clean_trades(read_messages(spark, data_dir("sf0.001"))))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2


def test_windows_are_partitioned_by_security(spark):
    p = plan(analytics.daily_returns(spark, data_dir("sf0.001")))
    assert "Window" in p and "hashpartitioning(security_id" in p
    assert "SinglePartition" not in p


def test_lag_alerts_partition_by_series(spark):
    p = plan(checks.consumer_lag_alerts(spark, data_dir("sf0.001")))
    assert "hashpartitioning(consumer_group" in p and "SinglePartition" not in p


def test_as_of_is_a_plain_filter(spark):
    trades = records.clean_trades(read_messages(spark, data_dir("sf0.001")))
    v = bitemporal.as_of(bitemporal.initial_versions(trades), valid_at=dt.datetime(2025, 2, 1))
    assert "Filter" in plan(v)


def test_amendments_read_versions_once(spark, tmp_path):
    stored = str(tmp_path / "versions")
    bitemporal.initial_versions(records.clean_trades(read_messages(spark, data_dir("sf0.001")))).write.parquet(stored)
    amended = bitemporal.apply_amendments(spark.read.parquet(stored), read_amendments(spark, data_dir("sf0.001")))
    # one scan of the versions, one of the amendments
    assert plan(amended).split("\n\n")[0].count("FileScan parquet") == 2


def test_a_late_trade_reads_only_its_dates(spark, tmp_path, monkeypatch):
    """Made-up trades: one of March, delivered after one of January."""
    measures = RollingMeasures(spark, str(tmp_path))
    measures.load(messages(spark, [line(tid="a", when="2025-01-07 10:00:00")]), 0)
    seen = []
    bars = reporting.price_bars
    monkeypatch.setattr(reporting, "price_bars", lambda trades: seen.append(plan(trades)) or bars(trades))
    measures.load(messages(spark, [line(tid="b", when="2025-03-04 10:00:00")]), 1)
    assert "2025-03-04" in seen[0]
