"""Deal rows into shards by a reproducible shuffle that can be computed for any row number.

Rows are numbered from 0 over the whole table. A Feistel network permutes the numbers: they
are split into a high and a low part, and each round adds a keyed hash of one part to the
other, which can be undone and so never maps two numbers to one. The network works on a
rectangle slightly larger than the table; a number that lands outside is sent through again
until it lands inside (cycle walking). Row p of the permuted order has shard p mod n and slot
p div n, so shard sizes differ by one row at most.

Equal rows are counted before they are shuffled and numbered as one group, so no row is
frequent enough to fill a task, and the numbers depend on the rows alone, not on files,
partitions or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Row groups are numbered in parallel in so many buckets, and equal rows are written out in runs of so many.
BUCKETS, RUN = 4096, 10_000

ROUNDS = 4
#: Chances that a number outside has to come back in; each fails about once in the square root of the row count.
WALKS = 64


def permuted(number: Column, total: Column, seed: int) -> Column:
    """The place of a row number below `total` in the shuffled order."""
    high = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    low = F.ceil(total / high).cast("long")

    def once(x: Column) -> Column:
        a, b = (x / low).cast("long"), x % low
        for r in range(0, ROUNDS, 2):
            a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed), F.lit(r)), high), high)
            b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed), F.lit(r + 1)), low), low)
        return a * low + b

    first = once(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), first, lambda x, _: F.when(x < total, x).otherwise(once(x)))
    place = F.when(first < total, first).otherwise(walked)
    return F.when(place < total, place).otherwise(F.raise_error(F.lit("a row number left the permutation's range")).cast("long"))


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... in each shard) to every row.

    Columns must be hashable (no maps); rows can hold NULLs and repeat. Equal rows are
    interchangeable. Columns of the input named shard or slot are replaced. An empty table
    gives an empty result.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    row = F.struct(*columns)
    # hashes skip NULLs and text forms run columns together; no two rows agree in both by their form
    digest = F.concat(F.unhex(F.md5(row.cast("string").cast("binary"))), F.unhex(F.lpad(F.hex(F.xxhash64(row)), 16, "0")))
    groups = rows.select(digest.alias("digest"), row.alias("row")).groupBy("digest").agg(F.count("*").alias("n"), F.first("row").alias("row"))

    # rows are numbered by digest and count alone; their contents move once, to meet the numbers
    counts = groups.select("digest", "n").withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(BUCKETS)))
    sizes = counts.groupBy("bucket").agg(F.sum("n").alias("size"))
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # at most BUCKETS rows, so one task can add them up
    offsets = sizes.select(
        "bucket",
        (F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"),
        F.sum("size").over(everything).alias("total"),
    )
    inside = Window.partitionBy("bucket").orderBy("digest").rowsBetween(Window.unboundedPreceding, 0)
    numbered = counts.withColumn("first", F.sum("n").over(inside) - F.col("n")).join(offsets, "bucket")
    numbers = numbered.select("digest", "total", (F.col("before") + F.col("first")).alias("first"))

    found = groups.join(numbers, "digest").withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {RUN}"))))
    few = found.where(F.col("n") <= RUN)
    many = found.where(F.col("n") > RUN).repartition("run", "digest")
    last = F.least(F.col("n"), (F.col("run") + 1) * RUN) - 1
    each = few.unionByName(many).select("row", "total", F.explode(F.sequence(F.col("first") + F.col("run") * RUN, F.col("first") + last)).alias("number"))
    placed = each.select("row", permuted(F.col("number"), F.col("total"), seed).alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))
