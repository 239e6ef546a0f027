"""Stages of the corpus pipeline on rows that share an id, repeat, or have columns with the names that stages use."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline

TEXT = " ".join(f"w{i}" for i in range(100))


@pytest.fixture(scope="module")
def docs(spark):
    # made up for the test; the address belongs to nobody
    rows = [(1, TEXT), (2, TEXT.replace("w50", "x")), (2, "another text about something else entirely"), (None, TEXT), (None, "no id a@b.example"),
            (3, None), (4, ""), (5, "said twice in two equal rows"), (5, "said twice in two equal rows")]
    return spark.createDataFrame([(*r, "s", 7, 8) for r in rows], "doc_id long, text string, source string, row int, _key int")


def test_one_row_of_each_group_of_near_copies_stays(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and {(r.row, r["_key"]) for r in kept.collect()} == {(7, 8)}
    texts = sorted(r.text or "" for r in kept.collect())
    assert len(texts) == 6 and sum(t.startswith("w0 ") for t in texts) == 1 and texts[:2] == ["", ""]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_masking_keeps_other_columns(spark, docs):
    masked = corpus_pipeline.pii.mask(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert {r["_key"] for r in masked.collect()} == {8} and masked.filter("text = 'no id [email]'").count() == 1
