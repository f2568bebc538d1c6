"""Each operator against a plain version of its definition, on small invented rows and on the given tables.

All personal data, notices and texts below are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from builders import data_dir
from pyspark.sql import functions as F

from tradeflow.llm import queries, repeats, sharding
from tradeflow.llm.byte_repeats import remove_repeated_bytes
from tradeflow.llm.contamination import find_benchmark_passages
from tradeflow.llm.language_model import score_documents
from tradeflow.llm.licenses import TEMPLATES, find_licenses
from tradeflow.llm.near_duplicates import group_near_duplicates
from tradeflow.llm.packing import differencing, pack_documents
from tradeflow.llm.passages import remove_repeated_passages
from tradeflow.llm.personal_data import find_personal_data, mask_personal_data
from tradeflow.llm.quality import judge_quality
from tradeflow.llm.sharding import shard_rows
from tradeflow.llm.tokens import PieceEncoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

SENTENCE = "one two three four five six seven eight nine ten eleven twelve"
ODD = [
    (1, SENTENCE),
    (2, SENTENCE + " thirteen"),
    (3, "é " + SENTENCE.upper()),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (None, "a text without a key " + SENTENCE),
    (7, "again and " * 40),
    (7, "again and " * 40),
    (8, "x" * 5000),
    (9, "tabs\tand  blanks\x0bé ü\n\nlines 日本語 😀"),
    (10, "nul\x00byte " + SENTENCE),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with columns that clash with names the operators use."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("key", "digest", "spans", "quality", "n_words", "node")})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def ordered(rows):
    return sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in row) for row in rows), key=str)


def covered(sequence, size, counts):
    hit = [False] * len(sequence)
    for i in range(len(sequence) - size + 1):
        if counts[tuple(sequence[i : i + size])] > 1:
            hit[i : i + size] = [True] * size
    return hit


def repeated(sequences, size):
    counts = Counter(tuple(s[i : i + size]) for s in sequences for i in range(len(s) - size + 1))
    return [covered(s, size, counts) for s in sequences]


@pytest.fixture(params=["buckets", "crowded"])
def crowding(request, monkeypatch):
    """Count windows in their minimisers' buckets, or treat every repeated minimiser as a crowded one."""
    if request.param == "crowded":
        monkeypatch.setattr(repeats, "CROWDED", 1)


@pytest.mark.parametrize("size", [3, 7])
def test_repeated_passages(docs, size, crowding):
    words = [BLANKS.findall(text or "") for _, text in ODD]
    expected = [(k, len(w), sum(hit), " ".join(x for x, h in zip(w, hit, strict=True) if not h)) for (k, _), w, hit in zip(ODD, words, repeated(words, size), strict=True)]
    assert ordered(remove_repeated_passages(docs, size).collect()) == ordered(expected)


@pytest.mark.parametrize("size", [8, 21])
def test_repeated_bytes(docs, size, crowding):
    texts = [(text or "").encode() for _, text in ODD]
    expected = []
    for (k, _), text, hit in zip(ODD, texts, repeated(texts, size), strict=True):
        spans = sum(h and not before for h, before in zip(hit, [False, *hit], strict=False))
        expected.append((k, len(text), sum(hit), spans, bytes(b for b, h in zip(text, hit, strict=True) if not h)))
    assert ordered(remove_repeated_bytes(docs, size).collect()) == ordered(expected)


def test_common_phrase_in_many_surroundings(spark):
    """One phrase in 20,000 different texts, two of which share a passage around it."""
    phrase = " ".join(f"common{i}" for i in range(8))
    around = F.concat_ws(" ", *[F.concat(F.lit(f"w{i}x"), F.col("text_of")) for i in range(27)])
    rows = spark.range(20_000).withColumn("text_of", F.when(F.col("id") == 7, F.lit(11)).otherwise(F.col("id")))
    docs = rows.select(F.col("id").alias("doc_id"), F.concat(around, F.lit(" " + phrase + " "), around).alias("text"))
    removed = remove_repeated_passages(docs).where("n_removed > 0").collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_text) for r in removed) == [(7, 62, ""), (11, 62, "")]


def test_benchmark_passages(spark, docs):
    items = [(1, SENTENCE), (2, "Nine Ten"), (3, None), (4, ""), (None, "lines 日本語"), (5, "one three two four five six seven eight nine ten"), (1, SENTENCE)]
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), size=10, slop=2)
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    expected = []
    for key, text in ODD:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hit, own = set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    own |= ids - {None}
        expected.append((key, len(words), len(hit), sorted(map(str, own))))
    assert ordered(found.select("doc_id", "n_words", "n_hit", "items").collect()) == ordered(expected)
    # two words changed places: close, but no exact phrase
    assert found.where("doc_id = 1").first().near_items == ["5"]


def test_near_duplicates(spark):
    base = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join([*base[:30], *(f"x{i}y{j}" for j in range(i % 4)), *base[30 + i % 3 :]])) for i in range(100, 130)] + ODD[3:6] + [(50, "single"), (51, "SINGLE"), (None, "single")]
    got = {r.doc_id: (r.n_shingles, r.component) for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect()}
    sets = {}
    for key, text in rows:
        words = BLANKS.findall((text or "").translate(LOWER))
        sets[key] = frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(words)
    component = {k: k for k in sets if k is not None}
    for _ in component:
        for a in component:
            for b in component:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {k: got[k] for k in component} == {k: (len(sets[k]), component[k]) for k in component}
    assert got[None] == (1, 50)


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    expected = ordered((k, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])) for k, text in ODD)
    pieces = pack_documents(docs.coalesce(1).select("doc_id", "text").where("doc_id is null or doc_id <> 7"), RANKS, capacity=64, longest_tail=32).collect()
    windows, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id][p.start] = memoryview(bytes(p.ids)).cast("I").tolist()
    assert ordered((k, tuple(i for _, part in sorted(parts.items()) for i in part)) for k, parts in texts.items()) == [x for x in expected if x[0] != 7]
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= 64


def test_token_ids_match_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ["", " ", "a  b", "x <|endoftext|> y\n\n  z", "it's  I'll", "é  è", "    a", "a  b", "a  b", *(t for _, t in ODD if t)]
    ids, first = PieceEncoder(RANKS).encode(pa.array(texts))
    plain = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:], strict=False)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_differencing_uses_every_item_once():
    sizes = [9, 8, 7, 6, 5, 5, 4, 3, 2, 1]
    windows = differencing(sizes, 5)
    assert sorted(i for w in windows for i in w) == list(range(10))
    assert max(sum(sizes[i] for i in w) for w in windows) == 10


def test_shards_are_gapless_and_reproducible(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"), F.lit("same").alias("shard"))
    once, again = (sorted(map(tuple, shard_rows(x, 7, seed=5).collect()), key=str) for x in (rows, rows.repartition(5)))
    assert once == again
    slots = defaultdict(list)
    for _, shard, slot in once:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_shards_by_plain_count(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").collect()
    got = queries.document_shards(spark, data_dir("sf0.001")).collect()
    expected = [(d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in docs]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(expected)
    assert sorted((r.slot, r.shard) for r in got) == [(i // 40, i % 40) for i in range(len(docs))]


@pytest.mark.parametrize("run", [3, 10_000])
def test_sharding_keeps_every_row_whole(spark, monkeypatch, run):
    """Rows that differ only in where a NULL, a comma or an empty list stands, and one row many times."""
    monkeypatch.setattr(sharding, "RUN", run)
    odd = [("a, b", "c", []), ("a", "b, c", []), (None, "a", None), ("a", None, None), ("null", None, [None]), (None, None, [None]), (None, None, []), ("", "", [""])]
    given = odd * 2 + [("often", "text " * 50, ["x"])] * 40
    out = shard_rows(spark.createDataFrame(given, "a string, b string, c array<string>"), 5).collect()
    assert sorted((str(tuple(r)[:3]) for r in out)) == sorted(map(str, given))
    places = sorted((r.slot, r.shard) for r in out)
    assert places == [(i // 5, i % 5) for i in range(len(given))]


def test_quality(spark, docs):
    clean = "The history of the town is long, and that of its people is longer: in a year of rain they moved to the hills and stayed. " * 2
    judged = {r.doc_id: r.quality for r in judge_quality(docs.select("doc_id", "text", "quality")).collect()}
    assert (judged[7].n_words, judged[7].n_repeat_words, judged[7].kept) == (80, 80, False)
    assert [judged[k].n_words for k in (4, 5, 6)] == [0, 0, 0]
    texts = [(1, clean[:240]), (2, clean[:120].upper() * 2), (3, " | ".join(f"cell{i}" for i in range(80))), (4, "a\na\n \n \nb")]
    other = {r.doc_id: r.quality for r in judge_quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert other[1].base_failed or other[1].character_distance < 0.1
    assert other[3].character_distance > 0.21 and not other[3].kept
    assert other[4].n_dup_lines == 1


def test_personal_data(spark):
    texts = [
        (1, "é a@b.com_x@y.org 4111 1111 1111 1111 and +1 (017) 555-7713"),
        (2, "1.2.3.4.5 256.1.1.1 4111111111111112"),
        (3, "IBAN GB82 WEST 1234 5698 7654 32, call (555) 123-4567"),
        (4, "(555) 123-4567"),
        (5, None),
        (6, "."+ "9" * 50_000),
    ]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(rows).collect()}
    assert spans[1] == [("email", 2, 9), ("email", 9, 17), ("card", 18, 37), ("phone", 42, 59)]
    assert [s[0] for s in spans[2]] == ["ip"]
    assert [s[0] for s in spans[3]] == ["iban", "local_phone"]
    assert spans[4] == spans[5] == spans[6] == []
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked[1] == "é [EMAIL][EMAIL] [CARD] and [PHONE]"
    assert masked[4] == texts[3][1] and masked[5] is None


def test_licenses(spark, docs):
    texts = [(1, "Some words.\nReleased under the MIT License.\nmore"), (2, "licensed under cc by-nc 4.0"), (3, "under the"), (4, None)]
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: []}
    assert find_licenses(docs).count() == len(ODD)


def test_standard_license_texts(spark):
    """Standard file headers and full texts, with names filled in, between lines of code."""
    header = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 *
 * You should have received a copy of the GNU General Public License
 * along with this program.  If not, see <http://www.gnu.org/licenses/>. */"""
    texts = {"GPL-3.0": [header, header.replace("This program", "Some Tool")]}
    for name, notices in TEMPLATES.items():
        texts.setdefault(name, []).extend(notice.replace("copyright holder nor", "Some Company Inc. nor") for notice in notices)
    rows = [(name, f"int a = 1;\nCopyright 2020 Some Company\n{text}\n\nint main(void) {{ return a; }}") for name, own in texts.items() for text in own]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.licenses) for r in found if r.licenses != [r.doc_id]] == []


def test_language_model_tells_held_out_labels_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    # half of the good documents are the target; the others and the bad ones are scored
    scored = score_documents(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(labels.where("quality = 0 or doc_id % 2 = 1"), "doc_id").where("n_tokens >= 20")
    good, bad = ([r.score for r in scored.where(f"quality = {q}").collect()] for q in (1, 0))
    assert sum(g < b for g in good for b in bad) > 0.75 * len(good) * len(bad)


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        remove_repeated_passages(empty),
        remove_repeated_bytes(empty),
        find_benchmark_passages(empty, items),
        group_near_duplicates(empty),
        pack_documents(empty, RANKS),
        shard_rows(empty, 3),
        judge_quality(empty),
        find_personal_data(empty),
        find_licenses(empty),
        score_documents(empty, empty),
    ):
        assert result.count() == 0


def test_checksums_follow_the_ids(docs):
    piece = pack_documents(docs.where("doc_id = 5"), RANKS).withColumn("crc", F.crc32("ids")).first()
    assert piece.crc == zlib.crc32(b"\0\0\0\0")
