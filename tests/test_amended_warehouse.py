"""The warehouse that follows deliveries and withdrawals, against tables built at once from what is left."""

import datetime as dt

from builders import data_dir, line
from builders import messages as feed
from pyspark.sql import functions as F

from tradeflow.operators import bitemporal, performance, records, reporting
from tradeflow.plans import amended_warehouse as aw
from tradeflow.schemas import TRADE_FIELDS, WAREHOUSE_TABLES
from tradeflow.sources.tables import read_amendments, read_messages, read_regions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def built_at_once(messages, amendments, regions):
    versions = bitemporal.apply_amendments(bitemporal.initial_versions(records.clean_trades(messages)), amendments)
    trades = bitemporal.current(versions).select(*TRADE_FIELDS)
    bars = reporting.price_bars(trades.where("price_per_unit IS NOT NULL"))
    return {
        "transactions": versions.select(*bitemporal.VERSION_COLUMNS),
        "transaction_summary": reporting.transaction_summary(trades, regions),
        "historical_prices": bars,
        "transaction_metrics": reporting.volume_metrics(trades.where("trade_volume IS NOT NULL")),
        "performance_metrics": performance.performance_table(bars, dt.datetime(2025, 4, 10)),
    }


def assert_equal_tables(target, expected):
    """All tables; of the performance table what is now known, without the time from which it was."""
    for name, table in expected.items():
        columns = bitemporal.VERSION_COLUMNS if name == "transactions" else WAREHOUSE_TABLES[name].names
        stored = target.warehouse.read(name)
        if name == "performance_metrics":
            columns = [c for c in columns if not c.startswith("transaction_")]
            stored = stored.where("transaction_to IS NULL")
        declared = {f.name: f.dataType for f in WAREHOUSE_TABLES[name].fields}
        typed = table.select(*[F.col(c).try_cast(declared[c]).alias(c) if c in declared else F.col(c) for c in columns])
        assert rows(stored.select(*columns)) == rows(typed), name


def test_deliveries_repeats_and_withdrawals(spark, tmp_path):
    folder = data_dir("odd")
    # eight weeks keep the test short
    amendments = read_amendments(spark, folder).where("recorded_at < '2025-03-03'")
    messages = read_messages(spark, folder).where("timestamp < '2025-03-03'")
    regions = read_regions(spark, folder)
    target = aw.AmendedWarehouse(spark, str(tmp_path), regions)
    aw.load_by_month(target, messages, amendments)
    everything = built_at_once(messages, amendments, regions)
    assert_equal_tables(target, everything)

    # an earlier delivery once more, then one cut differently: nothing changes
    before = rows(target.warehouse.read("performance_metrics"))
    february = F.lit(dt.datetime(2025, 2, 1)), F.lit(dt.datetime(2025, 2, 12))
    target.load(messages.where(F.col("timestamp").between(*february)), amendments.where(F.col("recorded_at").between(*february)), dt.datetime(2025, 5, 1), 9)
    assert rows(target.warehouse.read("performance_metrics")) == before
    assert_equal_tables(target, everything)

    faulty = (F.col("partition") < 3) & (F.col("timestamp") >= F.lit(dt.datetime(2025, 2, 17))) & (F.col("timestamp") < F.lit(dt.datetime(2025, 2, 21)))
    days = F.col("delivered_on").between(dt.date(2025, 2, 17), dt.date(2025, 2, 21))
    for _ in range(2):
        target.withdraw(faulty, days, dt.datetime(2025, 5, 2), 10)
        assert_equal_tables(target, built_at_once(messages.where(~faulty), amendments, regions))
    target.load(messages.where(faulty), amendments.limit(0), dt.datetime(2025, 5, 3), 11)
    assert_equal_tables(target, everything)


def test_first_load_keeps_no_copy_of_its_trades(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    messages, amendments = read_messages(spark, folder), read_amendments(spark, folder)
    target = aw.AmendedWarehouse(spark, str(tmp_path), read_regions(spark, folder))
    stored, materialize = [], aw.materialize

    def counted(df):
        df = materialize(df)
        stored.append(df.count())
        return df

    monkeypatch.setattr(aw, "materialize", counted)
    target.load(messages, amendments, dt.datetime(2025, 4, 10), batch=0)
    assert sum(stored) < target.warehouse.read("transactions").count() / 2


def test_rejected_messages_are_quarantined_once(spark, tmp_path):
    # made-up messages: one trade, one without an id and one without a price, all delivered twice
    sent = feed(spark, [line(), line(tid=""), line(price="")])
    regions = read_regions(spark, data_dir("sf0.001"))
    amendments = read_amendments(spark, data_dir("sf0.001")).limit(0)
    target = aw.AmendedWarehouse(spark, str(tmp_path), regions)
    for batch in range(2):
        target.load(sent.union(sent), amendments, dt.datetime(2025, 4, 10), batch)
        assert rows(spark.read.parquet(target.quarantine_path).select("offset", "reason")) == [(1001, "blank_id"), (1002, "bad_number")]
        assert target.warehouse.read("transactions").count() == 1
