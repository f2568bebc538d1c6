"""Streaming jobs: restarts, replays, late data and equality with the batch jobs."""

import datetime as dt
import os

from builders import line, messages
from pyspark.sql import functions as F

from tradeflow.operators import monitoring
from tradeflow.sinks.warehouse import Warehouse

REGIONS = [("r1", "Europe", "France"), ("r2", "APAC", "Japan")]


def feed_parts(spark):
    """Three deliveries of made-up messages: re-sends inside and across deliveries, and junk."""
    a = [line(tid="t1"), line(tid="t2", reg="r2"), line(tid="t1"), "", None]
    b = [line(tid="t3", when="2025-03-04 11:00:00"), line(tid="t2", reg="r2", price="9.00000"), line(tid="t4", when="junk")]
    c = [line(tid="t5", when="2025-03-02 09:00:00"), line(tid="T3 ", when="2025-03-04 11:00:00"), line(tid="t1", when="2025-03-09 10:00:00")]
    base = dt.datetime(2025, 3, 5)
    return [messages(spark, p, start=base + dt.timedelta(hours=i)).withColumn("offset", F.col("offset") + 100 * i)
            for i, p in enumerate([a, b, c])]


def drop_part(df, folder, i):
    """Land one delivery as a new file directly in the source folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def lag_samples(spark):
    """Made-up lag scrapes: 21 breaching slots, a 20-slot run, a plateau at exactly 1000."""
    t0 = dt.datetime(2025, 1, 6, 12, 0, 0)
    rows = []
    series = {"g21": [1001] * 21 + [5], "g20": [1001] * 20 + [5], "g1000": [1000] * 30}
    for group, lags in series.items():
        for i, lag in enumerate(lags):
            rows.append((group, "trades.raw", 0, t0 + dt.timedelta(seconds=15 * i, milliseconds=300), lag))
    return spark.createDataFrame(rows, "consumer_group string, topic string, partition int, sample_ts timestamp, lag bigint")


def test_lag_alert_boundaries(spark):
    alerts = monitoring.sustained_lag_alerts(lag_samples(spark)).collect()
    assert [a["consumer_group"] for a in alerts] == ["g21"]
    a = alerts[0]
    assert a["fired_at"] - a["episode_start"] == dt.timedelta(seconds=300) and a["peak_lag"] == 1001


def test_lag_alerts_do_not_depend_on_chunking(spark):
    from builders import data_dir
    from tradeflow.sources.tables import read_consumer_lag

    samples = read_consumer_lag(spark, data_dir("sf0.01")).unionByName(lag_samples(spark))
    slots = monitoring.lag_slots(samples)
    whole = sorted(map(tuple, monitoring.episodes_from_slots(slots, chunk_seconds=10**9).collect()))
    for chunk in (60, 75, 600, 3600):
        assert sorted(map(tuple, monitoring.episodes_from_slots(slots, chunk_seconds=chunk).collect())) == whole
    assert len(whole) >= 2


def test_a_damaged_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    import pytest

    wh = Warehouse(spark, str(tmp_path))
    assert wh.read("regions").count() == 0
    os.makedirs(wh.path("regions"))
    with open(os.path.join(wh.path("regions"), "part-0.parquet"), "w") as broken:
        broken.write("made up for the test: no table")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        wh.read("regions").count()
