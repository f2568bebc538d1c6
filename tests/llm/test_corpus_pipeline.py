"""Stages judge rows, whatever their ids are; all texts are made up for the test."""

import corpus_pipeline
from corpus_pipeline import without_benchmark, without_near_duplicates

ITEM = " ".join(f"item{i}" for i in range(60))
CLEAN = " ".join(f"clean{i}" for i in range(60))


def test_rows_without_and_with_repeated_ids(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, ITEM), (None, CLEAN), (7, ITEM), (7, CLEAN), (7, CLEAN)], "doc_id long, text string")
    clean = without_benchmark(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [(None, CLEAN), (7, CLEAN), (7, CLEAN)]))
    single = without_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, single.collect())) == [(7, CLEAN), (7, ITEM)]


NOUNS = "river garden letter window morning teacher harbour village summer bridge market forest kitchen doctor station winter island farmer castle road".split()


def prose(first):
    """Made-up sentences, different for each `first`, in which no run of eight words repeats."""
    words = NOUNS[first:] + NOUNS[:first]
    return " ".join(f"The {a} of my old {b} stands near every {c} in town today." for a, b, c in zip(words, words[3 + first :], words[2 * first :], strict=False))


#: Made-up rows: copies, a passage of the benchmark, personal data, and texts that are NULL, empty or repeated.
ROWS = [
    (1, prose(1) + " It was sent to jane@example.org in May."), (2, prose(1) + " It was sent to jane@example.org in May."), (3, prose(4)),
    (4, None), (5, ""), (None, None), (6, " ".join(f"{a}eq{b}ovi" for a in "bcdfgh" for b in "klmnprstvw")),
]


def test_each_stage_keeps_columns_and_handles_odd_rows(spark, tmp_path):
    spark.createDataFrame([("item", " ".join(prose(4).split()[4:22]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'mine' AS quality", "'mine' AS row", "'mine' AS key", "'mine' AS _row")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r.quality == r.row == r.key == r._row == "mine" for r in rows)
        kept[name] = sorted((r.doc_id for r in rows), key=str)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        if name == "personal data":
            assert "jane@example.org" not in " ".join(r.text or "" for r in rows)
    everything = sorted((k for k, _ in ROWS), key=str)
    # document 6 has no common word of any language
    assert kept == {"quality rules": [1, 2, 3], "near duplicates": [k for k in everything if k != 2], "benchmark passages": [k for k in everything if k != 3], "personal data": everything}
    packed = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert sorted({r.doc_id for r in packed.collect()}, key=str) == everything
    assert corpus_pipeline.packed(spark, docs.limit(0), str(tmp_path)).count() == 0
