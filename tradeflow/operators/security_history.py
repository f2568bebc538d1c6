"""What the reference lists said about each security, by when it holds and by when it was known.

A list holds from its effective time until that of the next list known. So each delivery paints a
stretch of valid time: for a listed security with its attributes, for others with nothing. What a
security's timeline showed before a delivery and no longer does after it ends there in transaction
time; what stays is one unbroken row, however many lists repeat it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import canonical_security_type
from tradeflow.operators.joins import MAX_BROADCAST_ROWS, dimension_join

ATTRIBUTES = ["security_name", "security_type", "sector"]
PERIODS = ["valid_from", "valid_to", "transaction_from", "transaction_to"]
HISTORY_COLUMNS = ["security_id", *ATTRIBUTES, *PERIODS]

#: One delivery time with the stretches of valid time that its lists paint, in microseconds.
Step = tuple[int, list[tuple[int, int | None]]]


def paint_steps(deliveries: list[tuple[int, int]]) -> list[Step]:
    """For (effective, recorded) times of lists, the stretch that each one holds for when it is recorded."""
    by_time: dict[int, list[int]] = {}
    for effective, recorded in set(deliveries):
        by_time.setdefault(recorded, []).append(effective)
    known: list[int] = []
    steps = []
    for recorded in sorted(by_time):
        for effective in by_time[recorded]:
            if effective not in known:
                insort(known, effective)
        following = [*known[1:], None]
        steps.append((recorded, [(e, following[bisect_left(known, e)]) for e in by_time[recorded]]))
    return steps


class Timeline:
    """A security's attributes over valid time: each value holds from its mark to the next; None means not listed."""

    def __init__(self, rows: dict[tuple, int]):
        self.marks: list[int] = []
        self.values: list[tuple | None] = []
        for value, start, end in sorted(rows, key=lambda row: row[1]):
            self.paint(start, end, value)

    def paint(self, start: int, end: int | None, value: tuple | None) -> bool:
        """Set the value of a stretch; False if nothing changes."""
        i = bisect_left(self.marks, start)
        j = len(self.marks) if end is None else bisect_left(self.marks, end)
        inside = bisect_right(self.marks, start)
        if inside == j and (self.values[inside - 1] if inside else None) == value:
            return False
        marks, values = [start], [value]
        if end is not None and (j == len(self.marks) or self.marks[j] != end):
            marks.append(end)
            values.append(self.values[j - 1] if j else None)
        self.marks[i:j], self.values[i:j] = marks, values
        # neighbours with one value are one stretch
        for k in range(min(i + len(marks), len(self.marks) - 1), i - 1, -1):
            if self.values[k] == (self.values[k - 1] if k else None):
                del self.marks[k], self.values[k]
        return True

    def rows(self) -> set[tuple]:
        ends = [*self.marks[1:], None]
        return {(v, a, b) for v, a, b in zip(self.values, self.marks, ends, strict=True) if v is not None}


def sweep(steps: list[Step], listed: dict[tuple[int, int], tuple], shown: dict[tuple, int]) -> Iterator[tuple]:
    """Rows (attributes, valid from, to, known from, to) of one security.

    listed: attributes by the effective and recorded time of the list. shown: rows that were open
    before the first step, each with the time from which it was known.
    """
    timeline = Timeline(shown)
    for recorded, spans in steps:
        if any([timeline.paint(start, end, listed.get((start, recorded))) for start, end in spans]):
            now = timeline.rows()
            for row in shown.keys() - now:
                yield *row, shown.pop(row), recorded
            for row in now - shown.keys():
                shown[row] = recorded
    for row, since in shown.items():
        yield *row, since, None


def _sweep_security(steps: list[Step], schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(lists: pa.Table, shown: pa.Table) -> pa.Table:
        def values(table: pa.Table, *names: str) -> Iterator[tuple]:
            return zip(*(table.column(n).to_pylist() for n in names), strict=True)

        listed = {(e, r): attributes for e, r, *attributes in values(lists, "effective_at", "recorded_at", *ATTRIBUTES)}
        open_rows = {(tuple(a), start, end): since for start, end, since, *a in values(shown, *PERIODS[:3], *ATTRIBUTES)}
        security = (lists if lists.num_rows else shown).column("security_id")[0].as_py()
        found = sweep(steps, {k: tuple(a) for k, a in listed.items()}, open_rows)
        return pa.Table.from_pylist([dict(zip(HISTORY_COLUMNS, (security, *row[0], *row[1:]), strict=True)) for row in found], schema)

    return run


def list_deliveries(lists: DataFrame) -> DataFrame:
    """The effective and recorded time of every list; a few for each day at most."""
    return lists.select("effective_at", "recorded_at").distinct()


def extend_history(open_rows: DataFrame, known: DataFrame, lists: DataFrame) -> DataFrame:
    """Go on from the open rows of a history with newly delivered lists: rows now closed, still open and new.

    known: deliveries that the history already holds. Rows of `lists` with one effective and one
    recorded time are one complete list; identical copies count once. Names lose blanks around them and
    types get their canonical spelling. New lists must be recorded after the known ones.
    """
    before = sorted((e, r) for e, r in known.select(*(F.unix_micros(c) for c in ("effective_at", "recorded_at"))).collect())
    new = {(e, r) for e, r in list_deliveries(lists).select(F.unix_micros("effective_at"), F.unix_micros("recorded_at")).collect()}
    last = max((r for _, r in before), default=None)
    if last is not None and any(r <= last for _, r in new):
        raise ValueError("a list was recorded before others that are already loaded")
    steps = [step for step in paint_steps([*before, *new]) if last is None or step[0] > last]

    rows = (
        lists.where("security_id IS NOT NULL")
        .select("security_id", *(F.unix_micros(c).alias(c) for c in ("effective_at", "recorded_at")),
                F.struct(F.trim("security_name").alias("security_name"), canonical_security_type("security_type").alias("security_type"), "sector").alias("a"))
        .groupBy("security_id", "effective_at", "recorded_at").agg(F.min("a").alias("a"))
        .select("security_id", "effective_at", "recorded_at", "a.*")
    )
    shown = open_rows.select("security_id", *ATTRIBUTES, *(F.unix_micros(c).alias(c) for c in PERIODS[:3]))
    schema = pa.schema([(c, pa.int64() if c in PERIODS else pa.string()) for c in HISTORY_COLUMNS])
    kinds = ", ".join(f"{c} {'long' if c in PERIODS else 'string'}" for c in HISTORY_COLUMNS)
    found = rows.groupBy("security_id").cogroup(shown.groupBy("security_id")).applyInArrow(_sweep_security(steps, schema), kinds)
    return found.select("security_id", *ATTRIBUTES, *(F.timestamp_micros(c).alias(c) for c in PERIODS))


def with_security_at_trade_time(trades: DataFrame, history: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add each trade's security_name, listed_type and sector as of its trade time, by the latest knowledge, and `listed`.

    A security's periods travel as one row, so trades meet them in a join on the id alone, which
    spreads a much traded security over tasks. Without a fitting period the three are NULL.
    """
    period = F.struct("valid_from", "valid_to", *ATTRIBUTES)
    periods = history.where("transaction_to IS NULL").groupBy("security_id").agg(F.collect_list(period).alias("periods"))
    at = F.col("transaction_date")
    fitting = F.filter("periods", lambda p: (p.valid_from <= at) & (p.valid_to.isNull() | (at < p.valid_to)))
    return (
        dimension_join(trades, periods, "security_id", "left", max_broadcast_rows)
        .withColumn("_then", F.get(fitting, F.lit(0)))
        .select(
            *trades.columns,
            F.col("_then.security_name").alias("security_name"),
            F.col("_then.security_type").alias("listed_type"),
            F.col("_then.sector").alias("sector"),
            F.col("_then").isNotNull().alias("listed"),
        )
    )
