"""Property tests on generated trades (all generated values are made up for the tests)."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tradeflow.operators import bitemporal, reporting
from tradeflow.schemas import  TRADE_SCHEMA

D = decimal.Decimal
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet=st.sampled_from(list('abcXYZ019-,"; \n')), min_size=1, max_size=8).filter(
    lambda s: s == s.strip() and s != ""
)
times = st.datetimes(min_value=dt.datetime(2025, 1, 1), max_value=dt.datetime(2025, 12, 31)).map(
    lambda t: t.replace(microsecond=t.microsecond if t.microsecond % 3 else 0)
)
amounts = st.decimals(min_value=D("-99999.99999"), max_value=D("99999.99999"), places=5, allow_nan=False)
trades = st.lists(
    st.tuples(text, times, st.none() | text, st.none() | text, amounts, amounts, st.none() | text,
              st.none() | st.sampled_from(["buy", "sell"]), amounts, st.none() | times, st.none() | times,
              st.none() | times, st.none() | times),
    min_size=1, max_size=12, unique_by=lambda r: r[0],
)


@SETTINGS
@given(rows=trades)
def test_summary_totals_equal_fact_totals_and_bars_are_ordered(spark, rows):
    df = spark.createDataFrame(rows, TRADE_SCHEMA)
    regions = spark.createDataFrame([("r", "Europe", "France")], "region_id string, region_name string, country string")
    summary = reporting.transaction_summary(df, regions).agg(F.sum("total_trade_volume"), F.sum("total_trade_value")).first()
    assert summary[0] == sum(r[4] for r in rows) and summary[1] == sum(r[5] for r in rows)
    for bar in reporting.price_bars(df).collect():
        assert bar["low_price"] <= bar["open_price"] <= bar["high_price"]
        assert bar["low_price"] <= bar["closing_price"] <= bar["high_price"]


amendment = st.tuples(
    st.integers(0, 50), st.sampled_from(["t0", "t1", "T1 "]), st.sampled_from(["update", "delete", "UPDATE"]),
    st.integers(0, 20), st.none() | amounts, st.none() | amounts, st.none() | st.sampled_from(["buy", "SELL", "hold"]),
)


@SETTINGS
@given(ams=st.lists(amendment, max_size=10), closed=st.booleans())
def test_versions_never_overlap_and_replay_changes_nothing(spark, ams, closed):
    t0 = dt.datetime(2025, 3, 3)
    trades_ = spark.createDataFrame(
        [(f"t{i}", t0, "s", "r", D("1"), D("1"), "stock", "buy", D("1"), t0, None, t0,
          t0 + dt.timedelta(days=5) if closed and i == 0 else None) for i in range(2)],
        TRADE_SCHEMA,
    )
    rows = [(a, tid, act, t0 + dt.timedelta(days=d), v, p, side, None) for a, tid, act, d, v, p, side in ams]
    am = spark.createDataFrame(
        rows, "amendment_id bigint, transaction_id string, action string, recorded_at timestamp, "
              "trade_volume decimal(20,5), price_per_unit decimal(20,5), trade_type string, reason string")
    once = bitemporal.apply_amendments(bitemporal.initial_versions(trades_), am)
    versions = once.collect()
    for tid in {v["transaction_id"] for v in versions}:
        mine = sorted((v for v in versions if v["transaction_id"] == tid), key=lambda v: v["version"])
        assert [v["version"] for v in mine] == list(range(1, len(mine) + 1))
        assert sum(v["transaction_to"] is None for v in mine) <= 1
        for a, b in zip(mine, mine[1:]):
            assert a["transaction_to"] is not None and a["transaction_to"] <= b["transaction_from"]
    twice = bitemporal.apply_amendments(once, am)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, versions), key=str)
