"""Near duplicates among many texts that are almost near duplicates; all texts are made up for the test."""

import random

import pytest

from tradeflow.llm import crowds
from tradeflow.llm.near_duplicates import group_near_duplicates


@pytest.mark.parametrize("part", [crowds.PART, 300])
def test_pairs_in_a_crowd(spark, monkeypatch, part):
    """All texts share 75 %; every two of the first 3,000 share 80.4 %, which is a link, and the last 500 are one group."""
    monkeypatch.setattr(crowds, "PART", part)
    shuffled = random.Random(5)
    common = [f"c{i}" for i in range(300)]
    texts = []
    for i in range(3500):
        own = [f"p{i // 2}x{j}" for j in range(12)] + [f"o{i}x{j}" for j in range(38)] if i < 3000 else [f"f{j}" for j in range(40)] + [f"o{i}x{j}" for j in range(10)]
        words = common + own
        shuffled.shuffle(words)
        texts.append((i, " ".join(words)))
    grouped = group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), shingle=1)
    assert {row.doc_id: row.component for row in grouped.collect()} == {i: i - i % 2 if i < 3000 else 3000 for i in range(3500)}
