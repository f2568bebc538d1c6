"""Audit of five document filters: what each one removes alone, after others, and in every order.

Whole texts pass once through a byte transducer. A table gives, for each state (between words or
inside one) and each byte of UTF-8, the next state and the marks to put out: a word begins, a
capital, a further byte of a code point, a symbol. The spans of the words go into a hash table that
compares the bytes of equal hashes, so counts of different words are exact.

From there on a document is a set of failed filters. Documents of one part that failed the same
filters are one row with a count, and all orders of the filters are worked out on those rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.expressions import text_or_empty
from tradeflow.session import materialize

#: A: few words. B: few different words. C: many capitals. D: a symbol. E: text of another document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DIFFERENT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
SYMBOLS = b"#$%&*|"

BEGINS, CAPITAL, FURTHER, SYMBOL = 1, 2, 4, 8


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state for each byte, and the marks for each state and byte.

    A byte decides the next state whatever the state was, so all states of a text come from one look-up.
    """
    byte = np.arange(256)
    blank = np.isin(byte, list(W.BLANKS))
    marks = CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z"))) + FURTHER * (byte >> 6 == 2) + SYMBOL * np.isin(byte, list(SYMBOLS))
    return (~blank).astype(np.uint8), np.stack([marks + BEGINS * ~blank, marks]).astype(np.uint8).ravel()


NEXT, MARKS = transducer()


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Words, different words, capitals, code points and symbols of each text; NULL counts as empty."""
    data, bounds = W.text_buffer(column)
    inside = NEXT[data]
    state = np.zeros(len(data), np.uint16)
    state[1:] = inside[:-1]
    state[bounds[:-1][np.diff(bounds) > 0]] = 0
    marks = MARKS[(state << 8) + data]

    def count(mark: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks & mark), bounds))

    begins = np.flatnonzero(marks & BEGINS)
    n_words = np.diff(np.searchsorted(begins, bounds))
    letters = data[inside.view(bool)]
    offsets = np.append(np.cumsum(inside, dtype=np.int64)[begins] - 1, len(letters))
    spans = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    known = max(len(spans.dictionary), 1)
    different = np.unique(np.repeat(np.arange(len(column)), n_words) * known + spans.indices.to_numpy())
    return {
        "words": n_words,
        "different": np.bincount(different // known, minlength=len(column)),
        "capitals": count(CAPITAL),
        "code_points": np.diff(bounds) - count(FURTHER),
        "symbols": count(SYMBOL),
    }


def failed(column: pa.Array) -> np.ndarray:
    """The filters that each text fails by itself, as bits in the order of FILTERS."""
    n = measure(column)
    return (
        1 * (n["words"] < MIN_WORDS)
        + 2 * (100 * n["different"] < MIN_DIFFERENT_PERCENT * n["words"])
        + 4 * (100 * n["capitals"] > MAX_CAPITALS_PERCENT * n["code_points"])
        + 8 * (n["symbols"] > 0)
    )


def _failed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch, "text"):
            kept = block.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(failed(block.column("text")), pa.int32())], [*kept.schema.names, "failed"])


def outcomes(spark: SparkSession) -> DataFrame:
    """What becomes of a document at each step of each order, for every set of failed filters."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[f] for f in order)
        for step, f in enumerate(order, 1):
            before = sum(1 << g for g in order[: step - 1])
            for fails in range(1 << len(FILTERS)):
                here, gone = bool(fails >> f & 1), bool(fails & before)
                # a document is removed by each filter that it fails in the same share of all orders
                orders = 120 // fails.bit_count() if here else 0
                rows.append((fails, name, step, not here and not gone, here and not gone, here and gone, fails == 1 << f, orders))
    return spark.createDataFrame(rows, "failed int, filter_order string, step int, stays boolean, leaves boolean, late boolean, only boolean, orders int")


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Return part, filter_order, step and counts of documents: one row for each part, order of the filters and step.

    kept, removed: after and at this step; redundant: fail the filter, but went earlier; unique_fails:
    fail no other; good_lost, toxic_lost: removed here and labelled so; shapley: removed by the filter,
    added up over all orders.

    labels: `key`, quality and toxic; 1 means yes, and one such row of several is enough. A NULL part
    counts as the empty one, a NULL text as an empty text. Of documents with one text, those with the
    smallest key pass filter E, as do documents without a key. Repeated rows count each time. No
    document gives no row. Other columns are ignored.
    """
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"),
        F.col(text).alias("text"),
    )
    kind = rows.schema["key"].dataType.simpleString()
    judged = rows.mapInArrow(_failed, f"key {kind}, part string, digest binary, failed int")
    judged = materialize(judged.groupBy("key", "part", "digest", "failed").agg(F.count("*").alias("n")))
    first = judged.groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    repeats = F.col("first").isNull() & F.col("key").isNotNull()
    sets = (
        judged.join(first, ["key", "digest"], "left")
        .join(known, "key", "left")
        .groupBy("part", (F.col("failed") + F.when(repeats, 16).otherwise(0)).alias("failed"))
        .agg(*(F.sum(F.col("n") * chosen).alias(name) for name, chosen in (("n", F.lit(1)), ("good", F.coalesce("good", F.lit(0))), ("toxic", F.coalesce("toxic", F.lit(0))))))
    )

    def total(count: str, where: str) -> F.Column:
        return F.sum(F.when(F.col(where), F.col(count)).otherwise(0))

    return (
        sets.join(F.broadcast(outcomes(docs.sparkSession)), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", "stays").alias("kept"),
            total("n", "leaves").alias("removed"),
            total("n", "late").alias("redundant"),
            total("n", "only").alias("unique_fails"),
            total("good", "leaves").alias("good_lost"),
            total("toxic", "leaves").alias("toxic_lost"),
            F.sum(F.col("n") * F.col("orders")).alias("shapley"),
        )
    )
