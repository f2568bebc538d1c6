"""The filter audit against a plain walk through every order. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from builders import data_dir

from tradeflow.llm import queries
from tradeflow.llm.filter_audit import FILTERS, audit_filters


def fails(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": not first,
    }
    return {f for f, failed in tests.items() if failed}


def plain_audit(docs, labels):
    """docs: (key, text, part); labels: {key: (quality, toxic)}."""
    smallest = {}
    for key, text, _ in docs:
        if key is not None:
            smallest[text or ""] = min(smallest.get(text or "", key), key)
    out, removed = defaultdict(Counter), Counter()
    for key, text, part in docs:
        failed = fails(text or "", key is None or key == smallest[text or ""])
        for order in permutations(FILTERS):
            gone = False
            for step, f in enumerate(order, 1):
                row = out[part or "", "".join(order), step]
                row["unique_fails"] += failed == {f}
                row["redundant"] += f in failed and gone
                if f in failed and not gone:
                    gone = True
                    quality, toxic = labels.get(key, (0, 0))
                    row.update(removed=1, good_lost=int(quality == 1), toxic_lost=int(toxic == 1))
                    removed[part or "", f] += 1
                row["kept"] += not gone
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(part, order, step): (*(row[n] for n in names), removed[part, order[step - 1]]) for (part, order, step), row in out.items()}


def rows_of(result):
    return {(r[0], r.filter_order, r.step): tuple(r)[3:] for r in result.collect()}


WORDS = " ".join(f"word{i}" for i in range(250))
ODD = [
    (1, WORDS, "a"), (2, WORDS, "a"), (2, WORDS, "a"), (3, None, None), (4, "", ""), (None, "", "b"), (None, WORDS, None),
    (5, "again " * 300, "b"), (6, WORDS + " #", "b"), (7, "É" + WORDS.upper(), "a"), (8, " \t\n\x0b", "a"), (9, "ÀÉ日本 " * 250 + "\x00", "a"),
    (10, "x" * 3_000_000 + " " + WORDS, "b"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, source string").selectExpr("*", "'clash' AS key", "'clash' AS n", "'clash' AS failed")
    labels = [(1, 1, 0), (2, None, 1), (2, 1, None), (5, 0, 1), (None, 1, 1), (77, 1, 1)]
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert rows_of(got) == plain_audit(ODD, {1: (1, 0), 2: (1, 1), 5: (0, 1)})


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert rows_of(queries.filter_interactions(spark, folder)) == plain_audit(docs, labels)
