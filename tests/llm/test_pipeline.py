"""All pipeline stages over small tables that the test makes up, with odd rows and clashing columns."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, items string, kept string, row string, toxic_any string"
EXTRA = ("own words", "own items", "own kept", "own row", "own score")


def _prose(seed, n):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("abcdefghijklm"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    leak = _prose(99, 15)
    texts = {1: _prose(1, 80), 2: _prose(1, 80), 3: None, 4: "", 5: f"{_prose(5, 40)} {leak} {_prose(6, 40)}", 6: _prose(7, 300)}
    texts |= {i: f"{_prose(i, 30)} you vile scum" if i % 2 else _prose(i, 33) for i in range(100, 300)}
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", len(t or ""), *EXTRA) for i, t in texts.items()]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(100, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_all_columns(spark, tables):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert 5 not in got and (1 in got) and (2 not in got)  # a benchmark passage, a copy
    assert got[1].text == _prose(1, 80) and got[6].text == _prose(7, 300)
    assert not any(i % 2 for i in got if i >= 100)  # insults
    assert len([i for i in got if i >= 100]) == 100
    assert all((r.n_words, r["items"], r.kept, r.row, r.toxic_any) == EXTRA for r in got.values())
    assert len(got[1].tokens) > 80 and not got[3].tokens


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
