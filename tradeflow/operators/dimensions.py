"""Dimension refresh, region naming, enrichment and foreign-key orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import canonical_security_type, stable_uuid
from tradeflow.operators.joins import dimension_join
from tradeflow.schemas import TRADE_FIELDS


def refresh_securities(securities: DataFrame) -> DataFrame:
    """Securities dimension: identical copies collapse, names trimmed, types canonical."""
    return securities.select(
        "security_id",
        F.trim("security_name").alias("security_name"),
        canonical_security_type("security_type").alias("security_type"),
        "sector",
    ).dropDuplicates()


def refresh_regions(regions: DataFrame) -> DataFrame:
    """Regions dimension: one row per id, name and country trimmed, case kept."""
    return regions.select(
        "region_id", F.trim("region_name").alias("region_name"), F.trim("country").alias("country")
    ).dropDuplicates(["region_id"])


def region_keys(regions: DataFrame) -> DataFrame:
    """Stable UUID-shaped key per region from its trimmed country."""
    return regions.select("region_id", "country", stable_uuid("reg", F.trim("country")).alias("region_key"))


def canonical_region_names(regions: DataFrame) -> DataFrame:
    """Region id -> reporting name.

    Names are trimmed; names equal ignoring case are one group, written in the
    spelling most region rows use (ties: smallest in byte order). The result
    has one row per region id and is as small as the dimension.
    """
    named = regions.select("region_id", F.trim("region_name").alias("name")).withColumn("_k", F.lower("name"))
    spelling = (
        named.filter(F.col("name").isNotNull())
        .groupBy("_k", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_k")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("best"))
        .select("_k", F.col("best.name").alias("region_name"))
    )
    return named.join(spelling, "_k", "left").select("region_id", "region_name")


def with_region_name(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the canonical region name of each trade (NULL for NULL or unknown ids)."""
    names = canonical_region_names(regions)
    return dimension_join(trades, names, "region_id", "left")


def enrich(trades: DataFrame, securities: DataFrame, regions: DataFrame) -> DataFrame:
    """Trades with security name, sector, region name and country (left joins)."""
    sec = securities.select(
        "security_id", F.trim("security_name").alias("security_name"), "sector"
    ).dropDuplicates()
    reg = regions.select(
        "region_id", F.trim("region_name").alias("region_name"), F.trim("country").alias("country")
    ).dropDuplicates(["region_id"])
    out = dimension_join(trades, sec, "security_id", "left")
    out = dimension_join(out, reg, "region_id", "left")
    return out.select(*TRADE_FIELDS, "security_name", "sector", "region_name", "country")


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (NULL keys are never orphans)."""
    parent_key = parent_key or key
    ids = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return dimension_join(child.filter(F.col(key).isNotNull()), ids, key, "left_anti")


def orphan_trades(trades: DataFrame, securities: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per trade and foreign key whose value has no dimension row."""
    sec = orphans(trades, securities, "security_id").select(
        "transaction_id", F.lit("security_id").alias("foreign_key"), F.col("security_id").alias("missing_value")
    )
    reg = orphans(trades, regions, "region_id").select(
        "transaction_id", F.lit("region_id").alias("foreign_key"), F.col("region_id").alias("missing_value")
    )
    return sec.unionByName(reg)


def normalized_amendments(amendments: DataFrame) -> DataFrame:
    """Amendments with identical copies collapsed, ids and actions normalized."""
    return amendments.dropDuplicates().select(
        "amendment_id",
        F.lower(F.trim("transaction_id")).alias("transaction_id"),
        F.lower(F.trim("action")).alias("action"),
        "recorded_at",
        "trade_volume",
        "price_per_unit",
        "trade_type",
        "reason",
    )


def orphan_amendments(amendments: DataFrame, trades: DataFrame) -> DataFrame:
    """Amendments (one per id) that refer to no clean trade."""
    am = normalized_amendments(amendments).select("amendment_id", "transaction_id")
    return orphans(am, trades, "transaction_id").dropDuplicates(["amendment_id"]).select(
        "amendment_id", "transaction_id"
    )



def surrogate_key(df: DataFrame, name: str, namespace: str, natural_key: list[str]) -> DataFrame:
    """Fill ``name`` with a UUID-shaped key derived from the natural key where it is missing.

    The same natural key always gets the same id, so reloads and retries agree
    and facts loaded earlier keep joining.
    """
    derived = stable_uuid(namespace, *[F.trim(F.col(c)) for c in natural_key])
    current = F.col(name) if name in df.columns else F.lit(None).cast("string")
    return df.withColumn(name, F.coalesce(current, derived))
