"""Bitemporal versions: valid time and transaction time on every row.

Intervals are half-open ``[from, to)`` and a NULL ``to`` is open. A correction
never overwrites a row: it closes the current version's transaction time and
adds a new version. All per-trade logic runs in windows partitioned by the
trade id, so a trade's versions stay together in one task and the work spreads
over all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import canonical_trade_type, timestamp_literal
from tradeflow.operators.dimensions import normalized_amendments
from tradeflow.schemas import DEC_SQL, TRADE_FIELDS

VERSION_COLUMNS = ["transaction_id", "version"] + [c for c in TRADE_FIELDS if c != "transaction_id"]


def initial_versions(trades: DataFrame) -> DataFrame:
    """Each clean trade as version 1; a NULL transaction_from reads as the trade time."""
    return trades.withColumn("version", F.lit(1)).withColumn(
        "transaction_from", F.coalesce("transaction_from", "transaction_date")
    ).select(*VERSION_COLUMNS)


def exact_product(volume: Column, price: Column) -> Column:
    """Volume times price, rounded half-up once; NULL when it doesn't fit.

    The full product has more digits than a decimal holds, so whole units and the
    rest of the volume are multiplied apart.
    """
    whole = F.floor(volume)
    rest = (volume - whole).cast("decimal(6,5)")
    return ((whole * price).try_cast("decimal(27,5)") + rest * price).try_cast(DEC_SQL)


def apply_amendments(versions: DataFrame, amendments: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Apply updates and deletes as new versions; already-applied amendments change nothing.

    Amendments apply per trade in order of ``recorded_at`` (ties: amendment id),
    only while the trade is open at that time and after the current version
    started. An update closes the current version and adds one with the new
    volume, price and side; a delete only closes it. Unknown trades are ignored.
    ``carry`` names extra (storage) columns kept on every version; a new version
    copies them from the version it replaces.
    """
    carry = [c for c in (carry or []) if c in versions.columns]
    out_cols = VERSION_COLUMNS + carry
    side = canonical_trade_type("trade_type").alias("side")
    content = F.struct("amendment_id", "action", F.col("trade_volume").alias("volume"), F.col("price_per_unit").alias("price"), side)
    changes = (
        normalized_amendments(amendments)
        .filter(F.col("action").isin("update", "delete") & F.col("recorded_at").isNotNull() & F.col("transaction_id").isNotNull())
        # one amendment per recording time: the next one at the same time finds the trade already changed
        .groupBy("transaction_id", F.col("recorded_at").alias("at")).agg(F.min(content).alias("c"))
        .groupBy("transaction_id").agg(F.sort_array(F.collect_list(F.struct("at", "c.action", "c.volume", "c.price", "c.side"))).alias("_changes"))
    )
    # each version meets the amendments of its trade once, and becomes itself and the versions that follow
    last = F.max("version").over(Window.partitionBy("transaction_id"))
    rows = versions.select(*out_cols).join(changes, "transaction_id", "left")
    rows = rows.withColumn("_changes", F.when(F.col("version") == last, F.col("_changes")))

    def first_time(which) -> Column:
        return F.array_min(F.transform(F.filter("_changes", which), lambda c: c["at"]))

    # the first amendment must find the current version open and already started; every later
    # one then meets a version it just opened, so only the order and the first delete matter
    began, ended = F.col("transaction_from"), F.col("transaction_to")
    rows = rows.withColumn("_start", first_time(lambda c: (c["at"] > began) & (ended.isNull() | (ended > c["at"]))))
    rows = rows.withColumn("_changes", F.filter("_changes", lambda c: c["at"] >= F.col("_start")))
    # everything after the first delete finds the trade closed
    rows = rows.withColumn("_end", first_time(lambda c: c["action"] == "delete"))
    rows = rows.withColumn("_changes", F.filter("_changes", lambda c: F.col("_end").isNull() | (c["at"] <= F.col("_end"))))
    updates = F.coalesce(F.when(F.col("_changes").isNotNull(), F.size("_changes")), F.lit(0)) - F.when(F.col("_end").isNull(), 0).otherwise(1)
    rows = rows.withColumn("_step", F.explode(F.sequence(F.lit(0), updates)))
    rows = rows.withColumns({"_by": F.when(F.col("_step") > 0, F.get("_changes", F.col("_step") - 1)), "_next": F.get("_changes", F.col("_step"))["at"]})
    by, new = F.col("_by"), F.col("_step") > 0
    values = {
        "version": (F.col("version") + F.col("_step")).cast("int"),
        "trade_volume": F.when(new, by["volume"]).otherwise(F.col("trade_volume")),
        "trade_value": F.when(new, exact_product(by["volume"], by["price"])).otherwise(F.col("trade_value")),
        "trade_type": F.when(new, by["side"]).otherwise(F.col("trade_type")),
        "price_per_unit": F.when(new, by["price"]).otherwise(F.col("price_per_unit")),
        "transaction_from": F.when(new, by["at"]).otherwise(began),
        "transaction_to": F.when(new, F.col("_next")).otherwise(F.coalesce("_next", ended)),
    }
    return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in out_cols])


def _within(start: Column, end: Column, t: Column) -> Column:
    return start.isNotNull() & (start <= t) & (end.isNull() | (t < end))


def as_of(df: DataFrame, valid_at=None, known_at=None) -> DataFrame:
    """Rows valid at ``valid_at`` as recorded at ``known_at``; an omitted axis is not filtered."""
    cond = F.lit(True)
    if valid_at is not None:
        cond = cond & _within(F.col("valid_from"), F.col("valid_to"), timestamp_literal(valid_at))
    if known_at is not None:
        cond = cond & _within(F.col("transaction_from"), F.col("transaction_to"), timestamp_literal(known_at))
    return df.filter(cond)


def current(versions: DataFrame) -> DataFrame:
    """Versions still open in transaction time: one per live trade."""
    return versions.filter(F.col("transaction_to").isNull())


def version_history(versions: DataFrame, key: str = "transaction_id") -> DataFrame:
    """When each record was entered, modified and deleted.

    A closed version counts as a deletion unless another version of the same
    record starts at the moment it closed. Versions of a record never overlap
    in transaction time, so that other version is the next one by start time:
    one window pass per record decides it.
    """
    w = Window.partitionBy(key).orderBy(F.col("transaction_from").asc_nulls_first(), "version")
    versions = versions.withColumn("_next", F.lead("transaction_from").over(w))
    nxt = F.col("_next")
    deleted = F.col("transaction_to").isNotNull() & (nxt.isNull() | (nxt != F.col("transaction_to")))
    events = F.array(
        F.struct(F.when(F.col("version") == 1, F.lit("entered")).otherwise(F.lit("modified")).alias("event"),
                 F.col("transaction_from").alias("event_at")),
        F.when(deleted, F.struct(F.lit("deleted").alias("event"), F.col("transaction_to").alias("event_at"))),
    )
    return (
        versions.select(key, F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
        .select(key, "e.event", "e.event_at")
    )


def _same(a: Column, b: Column, is_double: bool, rel_tol: float) -> Column:
    if not is_double:
        return a.eqNullSafe(b)
    near = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & near)


def restate(history: DataFrame, snapshot: DataFrame, key: str, value_cols: list[str], recorded_at, rel_tol: float = 1e-9,
            changed: str | None = None) -> DataFrame:
    """Merge a freshly computed snapshot into a bitemporal table.

    Open rows whose key is missing from the snapshot, or whose values differ,
    are closed at ``recorded_at``; snapshot rows that are new or differ are
    added from ``recorded_at`` on. Closed rows and unchanged open rows stay as
    they are, so nothing is ever deleted and versions of a key never overlap.
    ``changed`` names a column to add that is true for closed and added rows.
    """
    cols = history.columns
    at = timestamp_literal(recorded_at)
    doubles = {f.name for f in snapshot.schema.fields if f.dataType.typeName() in ("double", "float")}
    open_rows = history.filter(F.col("transaction_to").isNull())
    closed_rows = history.filter(F.col("transaction_to").isNotNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    j = o.join(s, F.col(f"o_{key}") == F.col(f"s_{key}"), "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & _same(F.col(f"o_{c}"), F.col(f"s_{c}"), c in doubles, rel_tol)
    both = F.col(f"o_{key}").isNotNull() & F.col(f"s_{key}").isNotNull()
    unchanged = both & same
    kept_open = j.filter(F.col(f"o_{key}").isNotNull()).select(
        *[F.col(f"o_{c}").alias(c) for c in cols if c != "transaction_to"],
        F.when(unchanged, F.col("o_transaction_to")).otherwise(at).alias("transaction_to"),
        (~F.coalesce(unchanged, F.lit(False))).alias("_changed"),
    )
    added = j.filter(F.col(f"s_{key}").isNotNull() & ~F.coalesce(unchanged, F.lit(False))).select(
        *[
            (at.alias(c) if c == "transaction_from" else F.lit(None).cast("timestamp").alias(c))
            if c in ("transaction_from", "transaction_to")
            else F.col(f"s_{c}").alias(c)
            for c in cols
        ],
        F.lit(True).alias("_changed"),
    )
    merged = closed_rows.withColumn("_changed", F.lit(False)).unionByName(kept_open).unionByName(added)
    return merged.select(*cols, *([F.col("_changed").alias(changed)] if changed else []))
