"""Sales matched to purchases, against a plain queue of lots. All trades are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tradeflow.operators import lots

COLUMNS = "security_id string, transaction_id string, transaction_date timestamp, trade_type string, trade_volume decimal(20,5), price_per_unit decimal(20,5)"


def plain_match(trades):
    """Rows (security, sale, purchase, volume, buy price, sell price) by walking through each security's trades."""
    usable = [t for t in trades if t.security_id is not None and t.trade_type and t.trade_volume > 0 and t.price_per_unit >= 0]
    held, out = defaultdict(deque), []
    for t in sorted(usable, key=lambda t: (t.transaction_date, t.transaction_id.encode())):
        queue = held[t.security_id]
        if t.trade_type == "buy":
            queue.append([t.transaction_id, t.trade_volume, t.price_per_unit])
            continue
        wanted = t.trade_volume
        while wanted and queue:
            taken = min(wanted, queue[0][1])
            out.append((t.security_id, t.transaction_id, queue[0][0], taken, queue[0][2], t.price_per_unit))
            wanted -= taken
            queue[0][1] -= taken
            if not queue[0][1]:
                queue.popleft()
    return sorted(out)


def plain_holdings(trades):
    """Rows (security, date) -> volume, cost, close, by adding up purchases and what was sold of them for each date."""
    by_id = {t.transaction_id: t for t in trades}
    days = sorted({t.transaction_date.date() for t in trades})
    buys = [t for t in trades if t.security_id is not None and t.trade_type == "buy" and t.trade_volume > 0 and t.price_per_unit >= 0]
    changes, closes = defaultdict(list), defaultdict(list)
    for t in buys:
        changes[t.security_id].append((t.transaction_date.date(), t.trade_volume, t.trade_volume * t.price_per_unit))
    for security, sale, _, volume, price, _ in plain_match(trades):
        changes[security].append((by_id[sale].transaction_date.date(), -volume, -volume * price))
    for t in sorted(trades, key=lambda t: (t.transaction_date, t.transaction_id.encode())):
        closes[t.security_id].append((t.transaction_date.date(), t.price_per_unit))
    out = {}
    for security, events in changes.items():
        for day in days:
            held = sum(v for d, v, _ in events if d <= day)
            if held > 0:
                out[security, day] = (held, float(sum(c for d, _, c in events if d <= day)), [p for d, p in closes[security] if d <= day][-1])
    return out


def assert_matches(result, trades):
    got = sorted(map(tuple, result.collect()))
    expected = plain_match(trades)
    assert [r[:6] for r in got] == expected
    for _, _, _, volume, buy, sell, gain, roi in got:
        assert gain == pytest.approx(float(volume * (sell - buy)), rel=1e-12)
        assert roi == (pytest.approx(float((sell - buy) / buy), rel=1e-12) if buy else None)


@pytest.mark.parametrize("share", [lots.HEAVY_SHARE, 1])
def test_random_trades(spark, monkeypatch, share):
    """Several trades at one time, sales without purchases, lots over many minutes; cut into parts and not."""
    monkeypatch.setattr(lots, "HEAVY_SHARE", share)
    pick = random.Random(5)
    start = dt.datetime(2025, 3, 3, 10)
    rows = [
        (pick.choice(["heavy", "heavy", "light", None]), f"t{i:04}", start + dt.timedelta(seconds=pick.randrange(0, 3600, 20)), pick.choice(["buy", "sell", "sell", None]),
         Decimal(pick.choice([0, -1, 1, 1, 2, 30, 500])) + Decimal(pick.randrange(3)) / 100000, Decimal(pick.randrange(-1, 5)))
        for i in range(1500)
    ]
    rows.append(("light", "t9999", start - dt.timedelta(days=1), "buy", Decimal(10**14), Decimal("0.00001")))
    trades = spark.createDataFrame(rows, COLUMNS)
    assert_matches(lots.match_sales(trades), trades.collect())


def test_no_trades(spark):
    assert lots.match_sales(spark.createDataFrame([], COLUMNS)).count() == 0
