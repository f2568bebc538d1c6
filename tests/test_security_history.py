"""The history of the securities dimension, against a timeline built anew for every delivery."""

import datetime as dt
import random

import pytest
from builders import data_dir
from pyspark.sql import functions as F

from tradeflow.operators.security_history import HISTORY_COLUMNS
from tradeflow.plans import history
from tradeflow.sinks.security_history import SecurityHistory
from tradeflow.sources.tables import read_security_lists

TYPES = {"stock": "stock", "bond": "bond", "etf": "ETF"}
SCHEMA = "security_id string, effective_at timestamp, recorded_at timestamp, security_name string, security_type string, sector string"


def plain_history(rows):
    """Every timeline known after each delivery, from all lists known then; equal rows of consecutive ones are joined."""
    lists = {}
    for r in rows:
        kind = TYPES.get((r.security_type or "").strip(" ").lower())
        name = None if r.security_name is None else r.security_name.strip(" ")
        lists.setdefault((r.effective_at, r.recorded_at), {})[r.security_id] = (name, kind, r.sector)
    shown, out = {}, []
    for known in sorted({r for _, r in lists}):
        used = {e: max(r for x, r in lists if x == e and r <= known) for e, r in lists if r <= known}
        now, current = set(), {}
        for e in sorted(used):
            listed = lists[e, used[e]]
            for s in current.keys() | listed.keys():
                if s in current and current[s][0] != listed.get(s):
                    now.add((s, *current[s][0], current.pop(s)[1], e))
                if s in listed and s not in current:
                    current[s] = (listed[s], e)
        now |= {(s, *a, start, None) for s, (a, start) in current.items()}
        out += [(*row, shown.pop(row), known) for row in shown.keys() - now]
        shown |= {row: known for row in now - shown.keys()}
    return sorted([*out, *((*row, since, None) for row, since in shown.items())], key=str)


def rows_of(table):
    assert table.columns == HISTORY_COLUMNS
    return sorted(map(tuple, table.collect()), key=str)


def random_lists(spark):
    """Lists out of order, corrected and delivered together, with securities that come and go."""
    pick = random.Random(3)
    day = dt.datetime(2025, 1, 6)
    rows = []
    for _ in range(40):
        effective, recorded = day + dt.timedelta(days=pick.randrange(12)), day + dt.timedelta(days=pick.randrange(15))
        for s in "abcde":
            if pick.random() < 0.7:
                rows.append((s, effective, recorded, pick.choice(["N", " N ", "M"]), pick.choice(["etf", "ETF", "other"]), pick.choice([None, "x"])))
    unique = {r[:3]: r for r in rows}
    return spark.createDataFrame([*unique.values(), *list(unique.values())[:20]], SCHEMA)


def test_random_lists_in_one_load_and_in_several(spark, tmp_path):
    lists = random_lists(spark)
    expected = plain_history(lists.collect())
    whole = SecurityHistory(spark, str(tmp_path / "whole"))
    whole.load(lists)
    assert rows_of(whole.read()) == expected
    parts = SecurityHistory(spark, str(tmp_path / "parts"))
    for day in (10, 14, 30):
        # each delivery brings the earlier lists again
        parts.load(lists.where(F.col("recorded_at") < F.lit(dt.datetime(2025, 1, day))))
    assert rows_of(parts.read()) == expected
    with pytest.raises(ValueError, match="recorded before"):
        parts.load(spark.createDataFrame([("a", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), "N", "etf", None)], SCHEMA))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job(spark, scale):
    folder = data_dir(scale)
    assert rows_of(history.security_dimension_history(spark, folder)) == plain_history(read_security_lists(spark, folder).collect())
