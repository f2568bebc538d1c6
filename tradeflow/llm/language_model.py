"""Score documents by the cross-entropy difference of two n-gram models.

One model is counted on target documents, the other on all the rest. Both share one
vocabulary: words and word pairs fall into a fixed number of cells by their hashes, so the
two count tables have a fixed size however large the corpus is, and every document adds to
them. A document's score is its mean loss per token under the target model minus that under
the background model: the lower, the more it reads like the target.

No document is scored by counts of its own: they are taken out of its side's model first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W

#: Cells for words and for word pairs; two tables of 8-byte counts take 10 MB.
WORD_CELLS, PAIR_CELLS = 1 << 17, 1 << 19
CELLS = WORD_CELLS + PAIR_CELLS
#: Bits that tell which keys can be a target's; more targets than bits cost traffic, never results.
KEY_BITS = 1 << 27
#: A word's estimate from its own frequency counts as much as so many places where the word before it stood.
PRIOR = 100

_WORDS = W.byte_classes(W.BLANKS, lower=True)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's cell, the cell of the pair it ends (of a lone mark at a text's beginning), and each text's first word."""
    words = W.words_of(column, _WORDS)
    before = np.concatenate([[np.uint64(1)], words.hash[:-1]]) if len(words.hash) else words.hash
    before[words.first[:-1][words.counts > 0]] = 1
    word = (words.hash & np.uint64(WORD_CELLS - 1)).astype(np.int64)
    pair = (W.mix(words.hash + before * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(PAIR_CELLS - 1)).astype(np.int64)
    return word, WORD_CELLS + pair, words.first


def _bit(key: str = "key") -> Column:
    """A key's bit; the one of NULL is never set."""
    return F.when(F.col(key).isNotNull(), F.xxhash64(key).bitwiseAND(F.lit(KEY_BITS - 1))).otherwise(-1)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The bits of all keys, 16 MB at most on their way to the driver."""
    marked = (
        keys.select(_bit().alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(KEY_BITS // 64, np.uint64)
    out[marked.column("word").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return out


def _is_marked(batch: pa.RecordBatch, bits: np.ndarray) -> np.ndarray:
    """Which rows' keys can be a target's."""
    bit = batch.column("bit").to_numpy()
    return (bit >= 0) & (bits[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _possible_targets(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_is_marked(batch, shared.value))).drop_columns(["bit"])

    return run


def _count_others(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the texts that no target can have."""
    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").filter(pa.array(~_is_marked(batch, shared.value)))
            yield pa.RecordBatch.from_arrays([text, pa.array(np.zeros(len(text), bool))], ["text", "target"])

    return lambda batches: _count(others(batches))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, CELLS), np.int64)
    for batch in batches:
        for block in W.blocks(batch, "text"):
            word, pair, first = tokens(block.column("text"))
            target = np.repeat(block.column("target").to_numpy(zero_copy_only=False), np.diff(first))
            for side in (0, 1):
                own = target == bool(side)
                total[side] += np.bincount(np.concatenate([word[own], pair[own]]), minlength=CELLS)
    used = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[1, used]), pa.array(total[0, used])], ["cell", "target", "background"])


def loss(counts: np.ndarray, own: tuple[np.ndarray, np.ndarray, np.ndarray], cells: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Bits per token under a model; own: what the document itself adds to the count of each token's word, pair and history, and in all."""
    word, pair, history = cells
    words = np.maximum(counts[:WORD_CELLS].sum() - own[3], 0)
    single = (np.maximum(counts[word] - own[0], 0) + 1) / (words + WORD_CELLS)
    # other pairs share each cell; what they add on average is taken off
    together = np.maximum(counts[pair] - own[1] - words / PAIR_CELLS, 0)
    before = np.where(history < 0, 0, np.maximum(counts[np.maximum(history, 0)] - own[2], 0))
    together = np.minimum(together, before)
    return -np.log2((together + PRIOR * single) / (before + PRIOR))


def own_counts(cell: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each token's cell occurs in its own text."""
    _, inverse, n = np.unique(text * CELLS + cell, return_inverse=True, return_counts=True)
    return n[inverse]


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_tokens, target_loss, background_loss and score, one row for each row of `docs`.

    target: a column of the same name with the keys of target documents (repeats and NULLs
    don't matter). Tokens are words between blanks, tabs and line ends, A-Z in lower case.
    A NULL or empty text, and one without words, has no tokens and NULL losses. Repeated rows
    count each time. If there is no target document, its model is uniform. Other columns are
    ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = target.select(F.col(key).alias("key"), F.lit(True).alias("target")).where("key is not null").distinct()
    # only texts that can be a target's travel to learn whether they are
    bits = docs.sparkSession.sparkContext.broadcast(key_bitmap(chosen))
    kind = rows.schema["key"].dataType.simpleString()
    placed = rows.withColumn("bit", _bit())
    possible = placed.mapInArrow(_possible_targets(bits), f"key {kind}, text string")
    possible = possible.join(chosen.hint("merge"), "key", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    cells = "cell long, target long, background long"
    # at most CELLS rows come to the driver
    table = (
        placed.select("text", "bit").mapInArrow(_count_others(bits), cells)
        .unionByName(possible.mapInArrow(_count, cells))
        .groupBy("cell")
        .agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
        .toArrow()
    )
    counts = np.zeros((2, CELLS), np.int64)
    for side, name in enumerate(("background", "target")):
        counts[side, table.column("cell").to_numpy()] = table.column(name).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                word, pair, first = tokens(block.column("text"))
                n = np.diff(first)
                text_of = np.repeat(np.arange(len(n)), n)
                history = np.concatenate([[-1], word[:-1]]) if len(word) else word
                history[first[:-1][n > 0]] = -1
                own_word = own_counts(word, text_of)
                own = (own_word, own_counts(pair, text_of), np.concatenate([[0], own_word[:-1]]) if len(word) else own_word, n[text_of])
                nothing = tuple(np.zeros_like(x) for x in own)
                means = [
                    pa.array(np.bincount(text_of, loss(shared.value[side], without, (word, pair, history)), len(n)) / np.maximum(n, 1), mask=n == 0)
                    for side in (1, 0)
                    for without in (own, nothing)
                ]
                yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(n), *means], ["key", "n_tokens", "target_own", "target_other", "background_own", "background_other"])

    losses = rows.mapInArrow(score, f"key {kind}, n_tokens long, target_own double, target_other double, background_own double, background_other double")
    member = F.col("target").isNotNull()
    return (
        losses.join(chosen.hint("merge"), "key", "left")
        .select(
            "key",
            "n_tokens",
            F.when(member, F.col("target_own")).otherwise(F.col("target_other")).alias("target_loss"),
            F.when(member, F.col("background_other")).otherwise(F.col("background_own")).alias("background_loss"),
        )
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
        .withColumnRenamed("key", key)
    )
