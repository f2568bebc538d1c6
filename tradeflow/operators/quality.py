"""Expectation suite for the trade feed, evaluated on Spark.

Every rule yields a report row ``(rule, column, success, checked, unexpected)``.
Value rules skip NULLs: ``checked`` counts non-NULL values and ``unexpected``
those breaking the rule. All row rules of a suite share one aggregation; the
uniqueness rule adds one grouped count. Nothing stops at the first failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import is_strict_decimal, is_strict_timestamp, is_uuid

REPORT_SCHEMA = "rule string, column string, success boolean, checked bigint, unexpected bigint"

# Columns the trade feed must carry.
REQUIRED_COLUMNS = ["transaction_id", "transaction_date", "security_id", "trade_value"]
# Allowed trade sides, exactly as written.
TRADE_SIDES = ["buy", "sell"]


@dataclass(frozen=True)
class ValueRule:
    """A per-value rule: ``ok`` is true for a value that satisfies it."""

    rule: str
    column: str
    ok: Column


def uuid_rule(column: str = "transaction_id") -> ValueRule:
    return ValueRule("uuid", column, is_uuid(F.col(column)))


def datetime_rule(column: str = "transaction_date") -> ValueRule:
    return ValueRule("datetime", column, is_strict_timestamp(F.col(column)))


def decimal_rule(column: str = "trade_value") -> ValueRule:
    return ValueRule("decimal", column, is_strict_decimal(F.col(column)))


def in_set_rule(column: str = "trade_type", values: list[str] = TRADE_SIDES) -> ValueRule:
    return ValueRule("in_set", column, F.col(column).isin(*values))


def expect_columns(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> list[tuple[str, bool]]:
    """Whether each required column exists, spelled exactly."""
    present = set(df.columns)
    return [(n, n in present) for n in names]


def evaluate_value_rules(df: DataFrame, rules: list[ValueRule]) -> DataFrame:
    """All value rules in one pass over ``df``."""
    aggs = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        aggs.append(F.count(c).alias(f"c{i}"))
        aggs.append(F.count_if(c.isNotNull() & ~F.coalesce(r.ok, F.lit(False))).alias(f"u{i}"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).alias("column"),
            (F.col(f"u{i}") == 0).alias("success"),
            F.col(f"c{i}").cast("bigint").alias("checked"),
            F.col(f"u{i}").cast("bigint").alias("unexpected"),
        )
        for i, r in enumerate(rules)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def expect_unique(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Values occurring on more than one row; every row of a repeated group is unexpected."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.lit("unique").alias("rule"),
        F.lit(column).alias("column"),
        (F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)) == 0).alias("success"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("unexpected"),
    )


def column_rows(df: DataFrame, names: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    spark = df.sparkSession
    rows = [("column_exists", n, ok, 0, 0) for n, ok in expect_columns(df, names)]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate(df: DataFrame) -> DataFrame:
    """Run the whole trade suite on parsed feed rows and add an overall ``suite`` row.

    Reports every rule, failing or not; the ``suite`` row counts the rules run
    and the rules failed, and succeeds only if all succeed.
    """
    present = set(df.columns)
    value_rules = [r for r in (uuid_rule(), datetime_rule(), decimal_rule(), in_set_rule()) if r.column in present]
    parts = [column_rows(df), evaluate_value_rules(df, value_rules)]
    if "transaction_id" in present:
        parts.append(expect_unique(df))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    suite = report.agg(
        F.lit("suite").alias("rule"),
        F.lit(None).cast("string").alias("column"),
        (F.count_if(~F.col("success")) == 0).alias("success"),
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(~F.col("success")).cast("bigint").alias("unexpected"),
    )
    return report.unionByName(suite)


def foreign_key_check(child: DataFrame, child_name: str, parent: DataFrame, parent_name: str, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with a non-NULL key, and how many of them match no parent row."""
    parent_key = parent_key or key
    keyed = child.filter(F.col(key).isNotNull()).select(key)
    parents = (
        parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
        .withColumn("_hit", F.lit(True))
    )
    from tradeflow.operators.joins import dimension_join

    return dimension_join(keyed, parents, key, "left").agg(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("unexpected"),
    ).withColumn("success", F.col("unexpected") == 0)
