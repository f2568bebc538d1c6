"""Group near-duplicate documents with a MinHash forest.

A document is the set of its runs of `shingle` words. Its signature is one byte for each of
64 random orders of all shingles; two documents agree in a byte about as often as their sets
overlap. Signatures are sorted several times, each time beginning at another byte. In a
sorted order the documents around one are those that share the longest beginning with it, so
the nearest ones are its candidates. Candidates whose signatures agree enough are compared on
their full sets. This finds most groups, also large ones, with few comparisons.

Where more documents share a beginning than are looked at, links can be missing between the
groups found so. All documents with a common beginning are then compared, but for those of
one group.

Documents with equal sets are one node from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.components import connected_components
from tradeflow.llm.crowds import bitmap, crowd_links, marked
from tradeflow.llm.repeats import binary_array, run_hashes
from tradeflow.session import materialize

#: Bytes in a signature, and sorted orders of it; each begins so many bytes after the one before.
BYTES, ORDERS = 64, 16
#: Candidates on each side in an order, and the least common beginning.
NEIGHBOURS, BEGINNING = 16, 3
#: Similar candidates in one order after which the search for a document ends.
ENOUGH = 2
#: Bytes that must agree before full sets are compared. At a similarity of 0.8, 51 agree on average; fewer than 36 once in 100,000 pairs.
AGREEING = 36
#: Bits that tell which texts are asked for, before they are shuffled; when most are set, more texts travel.
ASKED_BITS = 1 << 27

_WORDS = W.byte_classes(W.BLANKS, lower=True)
_RANDOM = np.random.Generator(np.random.PCG64(64))
_FLIP = _RANDOM.integers(0, 1 << 32, BYTES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 32, BYTES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles, and each text's first one, with the total at the end."""
    words = W.words_of(column, _WORDS)
    runs = run_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        else:
            # a short text is one shingle of its own length
            sets.append(run_hashes(words.hash[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), first


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of BYTES bytes for each set; sets are not empty."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, BYTES), np.uint8)
    for i in range(BYTES):
        y = (x ^ _FLIP[i]) * _FACTOR[i]
        y ^= y >> np.uint32(15)
        least = np.minimum.reduceat(y * np.uint32(0x85EBCA6B), first[:-1])
        out[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                shingles, first = shingle_sets(block.column("text"), size)
                n = np.diff(first)
                full = np.flatnonzero(n)
                starts = first[:-1][full]
                node = np.zeros((block.num_rows, 2), np.uint64)
                signature = np.zeros((block.num_rows, BYTES), np.uint8)
                if len(full):
                    # two sums over the set name it
                    node[full, 0] = np.add.reduceat(W.mix(shingles), starts)
                    node[full, 1] = np.add.reduceat(W.mix(shingles ^ np.uint64(0x5DEECE66D)), starts)
                    signature[full] = signatures(shingles, np.append(starts, len(shingles)))
                ends = np.arange(block.num_rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("key"),
                        block.column("digest"),
                        pa.array(n),
                        binary_array(node.view(np.uint8).ravel(), ends * 16),
                        binary_array(signature.ravel(), ends * BYTES),
                    ],
                    ["key", "digest", "n_shingles", "node", "signature"],
                )

    return sign


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates among signatures in sorted order, nearest first; the last rows of a batch meet the first ones of the next."""
    keys, nodes = np.zeros((0, BYTES), np.uint8), np.zeros((0, 16), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, nodes = (
            np.concatenate([before[-NEIGHBOURS:], W.text_buffer(batch.column(name))[0].reshape(-1, before.shape[1])])
            for before, name in ((keys, "signature"), (nodes, "node"))
        )
        old = len(keys) - batch.num_rows
        found = np.zeros(len(keys), np.int64)
        for distance in range(1, min(NEIGHBOURS, len(keys) - 1) + 1):
            later = np.arange(max(old, distance), len(keys))
            later = later[(found[later] < ENOUGH) & (keys[later, :BEGINNING] == keys[later - distance, :BEGINNING]).all(axis=1)]
            later = later[(keys[later] == keys[later - distance]).sum(axis=1) >= AGREEING]
            found[later] += 1
            if len(later):
                ends = np.arange(len(later) + 1) * 16
                yield pa.RecordBatch.from_arrays([binary_array(nodes[x].ravel(), ends) for x in (later, later - distance)], ["a", "b"])


def _candidates(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that are neighbours in some sorted order of their signatures."""
    step = BYTES // ORDERS
    turned = [
        F.struct(F.lit(i).alias("order"), F.concat(F.expr(f"substring(signature, {i * step + 1})"), F.expr(f"substring(signature, 1, {i * step})")).alias("signature"))
        for i in range(ORDERS)
    ]
    return (
        nodes.select("node", F.explode(F.array(*turned)).alias("turn"))
        .select("turn.order", "turn.signature", "node")
        .repartitionByRange("order", "signature", "node")
        .sortWithinPartitions("order", "signature", "node")
        .select("signature", "node")
        .mapInArrow(_neighbours, "a binary, b binary")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _overlap(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_shingles, component and kept, one row for each row of `docs`.

    Words stand between blanks, tabs and line ends, A-Z in lower case. Two documents are
    linked if their sets' intersection is at least `percent` of their union; `component` is
    the smallest key that links lead to, the document's own included, and `kept` marks the
    documents with that key. A text shorter than a shingle is one shingle; a NULL or empty
    text, and one without words, has none and is linked with nothing. Where keys repeat, all
    rows with the smallest one are kept; a document without a key takes the smallest key of
    its group, and stays (component NULL) if the group has none. Other columns are ignored.
    """
    digest = F.unhex(F.md5("text"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", digest)
    kind = rows.schema["key"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(_sign(shingle), f"key {kind}, digest binary, n_shingles long, node binary, signature binary"))

    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("signature").alias("signature"), F.min("digest").alias("digest"), F.min("key").alias("least"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                shingles, first = shingle_sets(block.column("text"), shingle)
                yield pa.RecordBatch.from_arrays([block.column("node"), binary_array(shingles.view(np.uint8), first * 8)], ["node", "shingles"])

    def sets_of(asked: DataFrame) -> DataFrame:
        """The full sets of some nodes, made from one text for each."""
        wanted = materialize(nodes.join(asked.distinct(), "node", "left_semi").select("node", "digest"))
        mark = F.xxhash64("digest").bitwiseAND(F.lit(ASKED_BITS - 1)).alias("mark")
        bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted.select(mark), ASKED_BITS))

        def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(["digest", "text"]).filter(pa.array(marked(bits.value, batch.column("mark").to_numpy())))

        texts = rows.select("digest", "text", mark).mapInArrow(some, "digest binary, text string").join(wanted, "digest").select("node", "text").dropDuplicates(["node"])
        return texts.mapInArrow(full_sets, "node binary, shingles binary")

    pairs = materialize(_candidates(nodes))
    sets = materialize(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node"))))
    links = materialize(
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
        .select("a", "b", "one", "other")
        .mapInArrow(_overlap(percent), "a binary, b binary")
    )
    components = materialize(connected_components(links))
    labelled = nodes.select("node", "signature").join(components, "node", "left").select("node", "signature", F.coalesce("component", "node").alias("label"))
    more = materialize(crowd_links(labelled, sets_of, percent, BYTES, ORDERS, BEGINNING, AGREEING))
    groups = nodes.select("node", "least").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if not more.isEmpty():
        # links between groups: join the groups, not their members
        named = groups.select("node", "component")
        between = more.join(named.toDF("a", "one"), "a").join(named.toDF("b", "other"), "b").select(F.col("one").alias("a"), F.col("other").alias("b"))
        joined = connected_components(between).toDF("component", "whole")
        groups = groups.join(joined, "component", "left").select("node", "least", F.coalesce("whole", "component").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("least").alias("smallest"))
    named = groups.join(smallest, "component").select("node", "smallest")
    return (
        signed.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(named, "node", "left")
        .select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component"))
        .withColumn("kept", F.col("key").eqNullSafe(F.col("component")))
        .withColumnRenamed("key", key)
    )
