"""Amendments as versions, as-of views, history and restatement."""

import datetime as dt
import decimal

from builders import data_dir
from pyspark.sql import functions as F

from tradeflow.operators import bitemporal, records
from tradeflow.schemas import TRADE_SCHEMA
from tradeflow.sources.tables import read_amendments, read_messages

D = decimal.Decimal
T = dt.datetime


def one_trade(spark, tid="t1", tfrom=T(2025, 3, 3, 10), tto=None):
    """One trade made up for the test."""
    row = (tid, T(2025, 3, 3, 10), "s1", "r1", D("10"), D("1000"), "stock", "buy", D("100"),
           T(2025, 3, 3, 10), T(2025, 3, 5, 10), tfrom, tto)
    return spark.createDataFrame([row], TRADE_SCHEMA)


def amendments(spark, rows):
    """Amendment rows made up for the test."""
    return spark.createDataFrame(
        rows,
        "amendment_id bigint, transaction_id string, action string, recorded_at timestamp, "
        "trade_volume decimal(20,5), price_per_unit decimal(20,5), trade_type string, reason string",
    )


def test_insert_update_delete_leaves_two_closed_versions(spark):
    am = amendments(spark, [
        (1, " T1 ", "update", T(2025, 3, 4), D("20"), D("50"), "SELL", None),
        (2, "t1", "DELETE", T(2025, 3, 6), None, None, None, None),
        (3, "t1", "update", T(2025, 3, 7), D("1"), D("1"), "buy", None),  # after the delete: ignored
        (4, "zz", "update", T(2025, 3, 7), D("1"), D("1"), "buy", None),  # unknown trade: ignored
    ])
    v = bitemporal.apply_amendments(bitemporal.initial_versions(one_trade(spark)), am).orderBy("version").collect()
    assert [r["version"] for r in v] == [1, 2]
    assert v[0]["transaction_to"] == T(2025, 3, 4) and v[1]["transaction_to"] == T(2025, 3, 6)
    assert v[1]["trade_value"] == D("1000.00000") and v[1]["trade_type"] == "sell"
    assert bitemporal.current(spark.createDataFrame(v)).count() == 0
    events = sorted((r["event"], r["event_at"]) for r in bitemporal.version_history(spark.createDataFrame(v)).collect())
    assert events == [("deleted", T(2025, 3, 6)), ("entered", T(2025, 3, 3, 10)), ("modified", T(2025, 3, 4))]


def test_replaying_amendments_changes_nothing(spark):
    am = amendments(spark, [(1, "t1", "update", T(2025, 3, 4), D("20"), D("50"), "sell", None),
                            (1, "t1", "update", T(2025, 3, 4), D("20"), D("50"), "sell", None)])
    once = bitemporal.apply_amendments(bitemporal.initial_versions(one_trade(spark)), am)
    twice = bitemporal.apply_amendments(once, am)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_trade_closed_in_feed_ignores_later_amendments(spark):
    trade = one_trade(spark, tfrom=None, tto=T(2025, 3, 3, 10, 1))
    am = amendments(spark, [(1, "t1", "update", T(2025, 3, 4), D("2"), D("3"), "buy", None)])
    v = bitemporal.apply_amendments(bitemporal.initial_versions(trade), am).collect()
    assert len(v) == 1 and v[0]["transaction_from"] == T(2025, 3, 3, 10)


def test_as_of_bounds_are_half_open(spark):
    v = bitemporal.initial_versions(one_trade(spark, tto=T(2025, 3, 4)))
    assert bitemporal.as_of(v, valid_at=T(2025, 3, 3, 10), known_at=T(2025, 3, 3, 10)).count() == 1
    assert bitemporal.as_of(v, known_at=T(2025, 3, 4)).count() == 0
    assert bitemporal.as_of(v, valid_at=T(2025, 3, 5, 10)).count() == 0
    assert bitemporal.as_of(v).count() == 1


def _brute_force(trades, ams):
    """The amendment rule applied one amendment at a time, in plain Python."""
    out = []
    by_id = {}
    for a in sorted(set(ams), key=lambda a: (a[3], a[0])):
        by_id.setdefault(a[1].strip().lower(), []).append(a)
    for t in trades:
        cur = dict(t.asDict(), version=1)
        cur["transaction_from"] = cur["transaction_from"] or cur["transaction_date"]
        versions = [cur]
        for aid, _, action, at, vol, price, side, _ in by_id.get(t["transaction_id"], []):
            action = action.strip().lower()
            if action not in ("update", "delete"):
                continue
            is_open = cur["transaction_to"] is None or cur["transaction_to"] > at
            if not (is_open and at > cur["transaction_from"]):
                continue
            cur["transaction_to"] = at
            if action == "update":
                s = (side or "").strip().lower()
                value = None if vol is None or price is None else (vol * price).quantize(D("0.00001"), decimal.ROUND_HALF_UP)
                cur = dict(cur, version=cur["version"] + 1, trade_volume=vol, price_per_unit=price,
                           trade_type=s if s in ("buy", "sell") else None, trade_value=value,
                           transaction_from=at, transaction_to=None)
                versions.append(cur)
        out.extend(versions)
    return out


def test_amendments_match_sequential_application(spark):
    folder = data_dir("odd")
    trades = records.clean_trades(read_messages(spark, folder))
    am = read_amendments(spark, folder)
    got = bitemporal.apply_amendments(bitemporal.initial_versions(trades), am).collect()
    ams = [tuple(r) for r in am.select("amendment_id", "transaction_id", "action", "recorded_at", "trade_volume",
                                          "price_per_unit", "trade_type", "reason").collect()]
    expected = _brute_force(trades.collect(), ams)
    key = lambda r: (r["transaction_id"], r["version"])
    g = {key(r): r.asDict() for r in got}
    e = {key(r): r for r in expected}
    assert g.keys() == e.keys()
    for k in e:
        assert {c: g[k][c] for c in e[k]} == e[k], k
    assert max(v for _, v in g) >= 2


def test_restate_closes_changed_rows_and_adds_new_ones(spark):
    schema = "id string, x double, transaction_from timestamp, transaction_to timestamp"
    first = spark.createDataFrame([("a", 1.0, T(2025, 3, 1), None), ("b", 2.0, T(2025, 3, 1), None),
                                   ("c", 3.0, T(2025, 3, 1), None)], schema)
    snapshot = spark.createDataFrame([("a", 1.0 + 1e-12, T(2025, 4, 10), None), ("b", 2.5, T(2025, 4, 10), None),
                                      ("d", 4.0, T(2025, 4, 10), None)], schema)
    out = sorted(map(tuple, bitemporal.restate(first, snapshot, "id", ["x"], T(2025, 4, 10)).collect()))
    assert out == [
        ("a", 1.0, T(2025, 3, 1), None),
        ("b", 2.0, T(2025, 3, 1), T(2025, 4, 10)),
        ("b", 2.5, T(2025, 4, 10), None),
        ("c", 3.0, T(2025, 3, 1), T(2025, 4, 10)),
        ("d", 4.0, T(2025, 4, 10), None),
    ]


def test_restated_performance_versions_never_overlap(spark):
    from tradeflow.plans import history

    table = history.restate_performance_metrics(spark, data_dir("sf0.001"))
    open_rows = table.filter(F.col("transaction_to").isNull()).groupBy("performance_id").count()
    assert open_rows.filter("count > 1").count() == 0
    assert table.filter(F.col("transaction_to").isNotNull()).count() > 0
    at = history.performance_as_of(spark, data_dir("sf0.001"))
    assert at.groupBy("security_id").count().filter("count > 1").count() == 0


def test_version_history_matches_definition(spark):
    folder = data_dir("odd")
    trades = records.clean_trades(read_messages(spark, folder))
    versions = bitemporal.apply_amendments(bitemporal.initial_versions(trades), read_amendments(spark, folder)).collect()
    starts = {(v["transaction_id"], v["transaction_from"]) for v in versions}
    expected = []
    for v in versions:
        expected.append((v["transaction_id"], "entered" if v["version"] == 1 else "modified", v["transaction_from"]))
        if v["transaction_to"] is not None and (v["transaction_id"], v["transaction_to"]) not in starts:
            expected.append((v["transaction_id"], "deleted", v["transaction_to"]))
    got = bitemporal.version_history(spark.createDataFrame(versions)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert any(e[1] == "deleted" for e in expected) and any(e[1] == "modified" for e in expected)


def test_amended_price_bars_follow_current_versions(spark):
    from tradeflow.plans import history
    from tradeflow.operators import reporting

    folder = data_dir("odd")
    bars = history.amended_price_bars(spark, folder)
    live = bitemporal.current(bitemporal.apply_amendments(
        bitemporal.initial_versions(records.clean_trades(read_messages(spark, folder))), read_amendments(spark, folder)))
    expected = reporting.price_bars(live.toPandas().pipe(spark.createDataFrame))
    assert sorted(map(tuple, bars.collect())) == sorted(map(tuple, expected.collect()))
    original = reporting.price_bars(records.clean_trades(read_messages(spark, folder)))
    assert sorted(map(tuple, bars.collect())) != sorted(map(tuple, original.collect()))


def test_amended_values_are_rounded_once(spark):
    cases = [("0.33333", "0.00150"), ("-7.12345", "3.99999"), ("0.00499", "1.00200"), ("99999999.99999", "1234567.12345"), ("-0.00500", "0.00100"), (None, "1")]
    rows = spark.createDataFrame([(v and D(v), D(p)) for v, p in cases], "v decimal(20,5), p decimal(20,5)")
    got = [r[0] for r in rows.select(bitemporal.exact_product(F.col("v"), F.col("p"))).collect()]
    with decimal.localcontext(prec=60):
        assert got == [v and (D(v) * D(p)).quantize(D("0.00001"), decimal.ROUND_HALF_UP) for v, p in cases]
