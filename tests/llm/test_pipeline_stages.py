"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, row string, owner int"


def words(start, n=60):
    return " ".join(f"w{i}" for i in range(start, start + n))


def kept(stage, spark, rows):
    docs = spark.createDataFrame([(*r, "extra", 7) for r in rows], SCHEMA)
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_one_of_equal_texts_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (2, "ab"), (None, "only here"), (None, "only here"), (None, "a b"), (3, None), (4, "")]
    assert kept(corpus_pipeline.drop_copies, spark, rows) == sorted(
        [(1, "a b"), (1, "other"), (None, "only here"), (3, None)], key=str)


def test_one_of_near_copies_stays(spark):
    near = [(5, words(0)), (6, words(0) + " more"), (None, words(0) + " end")]
    clean = [(5, words(100)), (None, words(200)), (None, words(300)), (7, None), (8, "short")]
    out = kept(corpus_pipeline.drop_near_copies, spark, near + clean)
    assert len(out) == len(clean) + 1
    assert set(clean) < set(out)


def test_empty_tables(spark):
    assert kept(corpus_pipeline.drop_copies, spark, []) == []
    assert kept(corpus_pipeline.drop_near_copies, spark, []) == []
