"""Token alignment against whole texts encoded and compared token by token. All texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from builders import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradeflow.llm import link_weights, queries
from tradeflow.llm import token_alignment as ta
from tradeflow.llm.vocabulary_pair import VocabularyPair

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

SENTENCE = "The unbelievably long-winded professor's 12,345 words; naïve café 日本語 😀 <s> <|endoftext|> <0x41>\n\n  twice  spaced\ttext "
ODD = [
    (1, SENTENCE), (2, None), (3, ""), (4, " "), (5, "  a  "), (6, "a piece ▁ that is not spelt"), (7, "nul \x00 byte"), (None, SENTENCE), (8, SENTENCE), (8, SENTENCE),
    (9, "x" * 3000), (10, "no" + "blank" * 2000 + " " + SENTENCE * 30), (11, SENTENCE * 20 + "▁"), (12, "\n"), (13, SENTENCE * 700),
]


def spans(ids, table):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(table[i]), i))
        at = out[-1][1]
    return out


def plain_alignment(text, pair):
    """The written groups and all links of a text."""
    whole = f" {text or ''}".encode()
    if not text:
        return 0, 0, "", []
    sides = FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)
    if any(b"".join(table[i] for i in ids) != whole for ids, table in zip(sides, pair.bytes, strict=True)):
        return 0, 0, "", []
    a, b = (spans(ids, table) for ids, table in zip(sides, pair.bytes, strict=True))
    groups, links, i, j = [], [], 0, 0
    for end in sorted({t[1] for t in a} & {t[1] for t in b}):
        first, second = i, j
        while i < len(a) and a[i][1] <= end:
            i += 1
        while j < len(b) and b[j][1] <= end:
            j += 1
        groups.append(",".join(str(t[2]) for t in a[first:i]) + "|" + ",".join(str(t[2]) for t in b[second:j]))
        links += [(x[2], y[2]) for x in a[first:i] for y in b[second:j] if x[0] < y[1] and y[0] < x[1]]
    return len(a), len(b), ";".join(groups), links


@pytest.fixture(scope="module")
def pair():
    return VocabularyPair.open(FOLDER)


@pytest.mark.parametrize("chunk", [ta.CHUNK, 100])
def test_odd_rows(spark, pair, chunk):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'clash' AS key", "'clash' AS row", "'clash' AS links")
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, dict(zip(r.links, r.times, strict=True))) for r in ta.align_tokens(docs, FOLDER, chunk=chunk).collect()]
    expected = []
    for key, text in ODD:
        n_a, n_b, groups, links = plain_alignment(text, pair)
        expected.append((key, n_a, n_b, groups.count("|"), len(links), groups, dict(Counter((a << 32) + b for a, b in links))))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert ta.align_tokens(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0


def cut_tokens(tokens, places):
    edges = [-1, *sorted(places), np.iinfo(np.int64).max]
    return [tokens.between(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def parts_of(f):
    return (f.ended, f.n_a, f.n_b, f.n_groups, [g for g in ";".join(x for x in f.groups if x).split(";") if g], f.links.tolist(), f.times.tolist(),
            *(getattr(end, n).tolist() for end in (f.head, f.tail) for n in ("a", "a_end", "b", "b_end")))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=25), st.lists(st.integers(1, 5), min_size=1, max_size=25), st.sets(st.integers(0, 60), max_size=2))
def test_fragments_compose_in_any_order(first, second, places):
    names = ta.names_of(30)
    rest = sum(first) - sum(second)
    (second if rest > 0 else first).extend([1] * abs(rest))
    ids = np.arange(60) % 30
    tokens = ta.Tokens(ids[: len(first)] if len(first) <= 60 else np.arange(len(first)) % 30, np.cumsum(first), np.arange(len(second)) % 30, np.cumsum(second))
    parts = [ta.fragment(t, names) for t in cut_tokens(tokens, places)]
    while len(parts) < 3:
        parts.append(ta.fragment(ta.NO_TOKENS, names))
    x, y, z = parts
    left = ta.compose(ta.compose(x, y, names), z, names)
    assert parts_of(left) == parts_of(ta.compose(x, ta.compose(y, z, names), names)) == parts_of(ta.fragment(tokens, names))


@pytest.mark.parametrize("frequent", [link_weights.FREQUENT, 50])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query(spark, pair, scale, frequent, monkeypatch):
    monkeypatch.setattr(link_weights, "FREQUENT", frequent)
    rows = [(r.doc_id, *plain_alignment(r.text, pair)) for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()]
    count = Counter(link for row in rows for link in row[4])
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    expected = [
        (key, n_a, n_b, groups.count("|"), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for key, n_a, n_b, groups, links in rows
    ]
    assert sorted(map(tuple, queries.token_groups(spark, data_dir(scale)).collect())) == sorted(expected)
