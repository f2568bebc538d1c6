"""Alerts for mispriced trades: stretches, deliveries out of step, repeats and restarts. All trades are made up."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from builders import T0

from tradeflow.operators import price_checks


def plain_alerts(trades):
    """trades: (id, security, price, place) with each id once, in any order."""
    seen, found = defaultdict(list), set()
    for tid, security, price, _ in sorted(trades, key=lambda t: t[3]):
        recent = seen[security][-20:]
        if len(recent) >= 5 and sum(recent) > 0 and 5 * abs(len(recent) * price - sum(recent)) > sum(recent):
            found.add(tid)
        seen[security].append(price)
    return found


@pytest.mark.parametrize("stretch", [20, 33, 10_000])
def test_stretches_do_not_change_the_means(spark, stretch):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        security = "busy" if i % 3 else f"s{i % 7}"
        # steps of 20 % meet the limit exactly; many trades share a second
        price = Decimal(rng.choice(["100", "100", "120", "80", "120.00001", "0"]))
        rows.append((f"t{i}", security, price, 0, T0 + dt.timedelta(seconds=rng.randrange(400)), i % 3, i, "trades.raw"))
    trades = spark.createDataFrame(rows, "transaction_id string, security_id string, price_per_unit decimal(20,5), judged_in bigint, timestamp timestamp, partition int, offset bigint, topic string")
    got = price_checks.alerts(price_checks.with_recent_prices(trades, stretch=stretch))
    expected = plain_alerts([(r[0], r[1], r[2], r[4:7]) for r in rows])
    assert {r.transaction_id for r in got.collect()} == expected and len(expected) > 50
