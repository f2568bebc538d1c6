"""Daily aggregates, dimensions, returns and period measures on hand-built rows."""

import datetime as dt
import decimal
import math

from builders import line, messages

from tradeflow.operators import dimensions, performance, records, reporting

D = decimal.Decimal


def trades(spark, payloads):
    return records.clean_trades(messages(spark, payloads))


def test_open_and_close_ties_break_on_id(spark):
    t = trades(spark, [
        line(tid="a2", when="2025-03-03 10:00:00", price="2.00000"),
        line(tid="a1", when="2025-03-03 10:00:00", price="1.00000"),
        line(tid="a3", when="2025-03-03 09:00:00", price="0.00000"),
    ])
    bar = reporting.price_bars(t).first()
    assert bar["open_price"] == D("0.00000") and bar["closing_price"] == D("2.00000")
    assert bar["low_price"] <= bar["open_price"] and bar["closing_price"] <= bar["high_price"]


def test_single_trade_has_no_deviation_and_mean_is_exact(spark):
    t = trades(spark, [line(tid="b1", vol="1.00001"), line(tid="b2", vol="1.00000", reg="r2"), line(tid="b3", vol="2.00000", reg="r2"), line(tid="b4", vol="2.00000", reg="r2")])
    rows = {r["region_id"]: r for r in reporting.volume_metrics(t).collect()}
    assert rows["r1"]["trade_volume_std_dev"] is None and rows["r1"]["trades"] == 1
    assert rows["r2"]["average_trade_volume"] == D("1.66667")


def test_unknown_region_is_kept_and_reported(spark, tmp_path):
    # dimension rows made up for the test, with the blanks and case variants the feed has
    regions = spark.createDataFrame(
        [("r1", "Europe ", "France"), ("r2", "europe", "Spain"), ("r3", "Europe", "Italy"), ("r4", "APAC", " Japan")],
        "region_id string, region_name string, country string",
    )
    securities = spark.createDataFrame([("s1", "Name ", "stock", "Tech"), ("s1", "Name ", "stock", "Tech")],
                                       "security_id string, security_name string, security_type string, sector string")
    t = trades(spark, [line(tid="c1", reg="r2"), line(tid="c2", reg="r9"), line(tid="c3", reg="r4", sec="s2")])
    summary = {r["region_name"]: r for r in reporting.transaction_summary(t, regions).collect()}
    assert set(summary) == {"Europe", None, "APAC"}
    orphans = sorted(map(tuple, dimensions.orphan_trades(t, securities, regions).collect()))
    assert orphans == [("c2", "region_id", "r9"), ("c3", "security_id", "s2")]
    enriched = {r["transaction_id"]: r for r in dimensions.enrich(t, securities, regions).collect()}
    assert enriched["c1"]["security_name"] == "Name" and enriched["c3"]["country"] == "Japan"
    assert enriched["c2"]["region_name"] is None and len(enriched) == 3


def bars(spark, closes, start=dt.date(2025, 3, 3)):
    """Daily closes of one security, made up for the test."""
    rows = [("s1", start + dt.timedelta(days=i), D(str(c))) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "security_id string, date date, closing_price decimal(20,5)")


def test_returns_roi_volatility_and_sharpe(spark):
    b = bars(spark, [100, 110, 99])
    rets = [r["daily_return"] for r in performance.daily_returns(b).orderBy("date").collect()]
    assert rets[0] is None and math.isclose(rets[1], 0.1) and math.isclose(rets[2], -0.1)
    roi = performance.period_roi(b, "month").first()["roi"]
    assert math.isclose(roi, -0.01)
    vol = performance.period_volatility(b, "month").first()
    assert vol["returns"] == 2 and math.isclose(vol["volatility"], 0.1414213562, rel_tol=1e-9)
    assert math.isclose(performance.sharpe_ratio(b, "month").first()["sharpe_ratio"], 0.0, abs_tol=1e-12)


def test_zero_start_price_gives_null_roi(spark):
    b = bars(spark, [0, 5, 6])
    assert performance.period_roi(b, "month").first()["roi"] is None
    rets = [r["daily_return"] for r in performance.daily_returns(b).orderBy("date").collect()]
    assert rets[1] is None and math.isclose(rets[2], 0.2)


def test_rolling_measures_need_full_windows(spark):
    b = bars(spark, [100, 101, 102, 103, 104, 105, 106, 107])
    roi = [r["rolling_roi"] for r in performance.rolling_roi(b, 7).orderBy("date").collect()]
    assert roi[:6] == [None] * 6 and math.isclose(roi[6], 0.06)
    vol = [r["rolling_volatility"] for r in performance.rolling_volatility(performance.daily_returns(b), 7).orderBy("date").collect()]
    assert vol[:6] == [None] * 6 and vol[6] is not None


def test_weekly_periods_start_on_monday(spark):
    b = bars(spark, [100, 110, 120, 130, 140, 150, 160, 170], start=dt.date(2025, 3, 5))
    weeks = performance.weekly_returns(b).orderBy("week_start").collect()
    assert [w["week_start"] for w in weeks] == [dt.date(2025, 3, 3), dt.date(2025, 3, 10)]
    assert weeks[0]["week_close"] == D("140.00000") and math.isclose(weeks[1]["weekly_return"], 170 / 140 - 1)


def test_dimension_refresh_derives_stable_ids(spark, tmp_path):
    from tradeflow.sinks.warehouse import Warehouse

    # region rows made up for the test; one arrives without an id
    rows = spark.createDataFrame(
        [(None, "Europe", " France "), ("r2", "APAC", "Japan"), ("r2", "APAC", "Japan")],
        "region_id string, region_name string, country string",
    )
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.refresh_dimension("regions", rows, "region_id", "reg", ["country"])
    first = sorted(map(tuple, wh.read("regions").collect()))
    wh.refresh_dimension("regions", rows, "region_id", "reg", ["country"])
    assert sorted(map(tuple, wh.read("regions").collect())) == first and len(first) == 2
    keys = dict((r[2].strip(), r[0]) for r in first)
    import hashlib

    h = hashlib.md5(b"reg:France").hexdigest()
    assert keys["France"] == f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}" and keys["Japan"] == "r2"


def test_replacing_dates_clears_a_date_whose_result_is_empty(spark, tmp_path):
    from tradeflow.sinks.warehouse import Warehouse

    schema = ("transaction_date date, security_type string, region_name string, "
              "total_trade_volume decimal(20,5), total_trade_value decimal(20,5)")
    d1, d2, d3 = dt.date(2025, 3, 3), dt.date(2025, 3, 4), dt.date(2025, 3, 5)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # summary rows made up for the test
    wh.overwrite("transaction_summary", spark.createDataFrame(
        [(d1, "stock", "Europe", D("1"), D("2")), (d2, "bond", "APAC", D("3"), D("4")), (d3, "ETF", None, D("5"), D("6"))], schema))
    fresh = spark.createDataFrame([(d1, "stock", "Europe", D("10"), D("20"))], schema)
    touched = spark.createDataFrame([(d1,), (d2,)], "transaction_date date")
    wh.replace_dates("transaction_summary", fresh, touched, "transaction_date")
    got = sorted(map(tuple, wh.read("transaction_summary").collect()))
    assert got == [(d1, "stock", "Europe", D("10.00000"), D("20.00000")), (d3, "ETF", None, D("5.00000"), D("6.00000"))]


def test_provisioning_keeps_rows_unless_replacing(spark, tmp_path):
    import uuid

    from tradeflow.sinks.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"), database=f"wh_{uuid.uuid4().hex[:8]}")
    wh.provision()
    # region rows made up for the test
    wh.overwrite("regions", spark.createDataFrame([("r1", "Europe", "France")], "region_id string, region_name string, country string"))
    wh.provision()
    assert wh.read("regions").count() == 1
    assert [r["column_name"] for r in wh.describe().filter("table_name = 'anomalies'").orderBy("column_position").collect()][-1] == "transaction_to"
    wh.provision(replace=True)
    assert wh.read("regions").count() == 0
    assert spark.table(f"{wh.database}.regions").count() == 0


def test_mean_volume_is_rounded_once(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from tradeflow.operators.reporting import volume_metrics

    # made up: 1,001 tiny trades whose mean lies just below half of the last place, and larger groups
    groups = {"a": [Decimal("0.00001")] * 500 + [Decimal(0)] * 501, "b": [Decimal("123456789012345.67891")] * 3 + [Decimal("0.00002")], "c": [Decimal("0.00001"), Decimal(0)]}
    rows = [(s, "r", v) for s, volumes in groups.items() for v in volumes]
    trades = spark.createDataFrame(rows, "security_id string, region_id string, trade_volume decimal(20,5)").selectExpr("*", "timestamp'2025-01-06 12:00:00' AS transaction_date")
    got = {r.security_id: r.average_trade_volume for r in volume_metrics(trades).collect()}
    assert got == {s: (sum(v) / len(v)).quantize(Decimal("0.00001"), ROUND_HALF_UP) for s, v in groups.items()}
