"""Steps of the corpus pipeline on rows whose ids are shared or missing, made up for these tests."""

from collections import defaultdict

import pytest

import corpus_pipeline
from wattlens.llm.stages import drop_benchmark_leaks, drop_near_duplicates, drop_repeated_passages, keep_known_languages


def text(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("d")), (3, text("d"))]
    rows += [(None, text("a")), (None, text("e")), (None, text("e"))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    want = [(1, text("a")), (2, text("b")), (3, text("c")), (3, text("d")), (None, text("e"))]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_leaks_without_id_are_dropped(spark, scratch):
    spark.createDataFrame([(1, text("a"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, text("a")), (None, text("b")), (1, text("a")), (1, text("c")), (None, None)]
    kept = drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, text("b")), (1, text("c")), (None, None)], key=repr)


def test_further_columns_survive_each_stage(spark, scratch):
    spark.createDataFrame([(1, text("z"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "n_words string, doc_id long, n_chars int, text string, lang string, n_removed int, row int, part int, `a.b` int"
    more = f"{text('c')} {text('d')}"
    texts = [text("a"), text("b"), f"{text('a')} {more}", ""]
    rows = [(f"w{i}", i, -i, t, "aa", i, i, i, i) for i, t in enumerate(texts, start=1)]
    docs = spark.createDataFrame(rows, schema)
    for stage in (drop_near_duplicates, drop_repeated_passages, drop_benchmark_leaks):
        kept = stage(spark, docs, scratch)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        want = {r[1]: r for r in rows}
        if stage is drop_repeated_passages:
            want[3] = ("w3", 3, len(more), more, *rows[2][4:])
        assert {r["doc_id"]: tuple(r) for r in kept.collect()} == want
    assert keep_known_languages(spark, docs, scratch).columns == docs.columns


def check_packed(pieces):
    """Pieces fill their sequences without gaps, and each document's pieces hold all its ids once."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for (doc_id, tokens), parts in documents.items():
        assert doc_id is None or sum(length for _, length in parts) == tokens


def test_whole_pipeline_on_odd_tables(spark, data_root):
    pieces = corpus_pipeline.run(spark, f"{data_root}/odd").collect()
    assert len({r["doc_id"] for r in pieces}) > 50
    check_packed(pieces)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, "", "en", "s", 0)]])
def test_whole_pipeline_without_texts(spark, scratch, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
