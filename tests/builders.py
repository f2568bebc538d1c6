"""Small frames built by the tests. All ids, prices and times here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from tradeflow.schemas import MESSAGE_SCHEMA

def data_dir(scale: str) -> str:
    """The folder of input tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def line(tid="aaaaaaaa-0000-0000-0000-000000000001", when="2025-03-03 10:00:00", sec="s1", reg="r1",
         vol="10.00000", value="1000.00000", stype="stock", side="buy", price="100.00000",
         vfrom="2025-03-03 10:00:00", vto="2025-03-05 10:00:00", tfrom="2025-03-03 10:00:00", tto=""):
    return ",".join([tid, when, sec, reg, vol, value, stype, side, price, vfrom, vto, tfrom, tto])


def messages(spark, payloads, start=T0, topic="trades.raw"):
    """One message per payload (text or None), one partition, consecutive offsets, 1 s apart."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray(p.encode("utf-8"))
        rows.append((None, value, topic, 0, 1000 + i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
