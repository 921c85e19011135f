"""The quality classifier without anything to learn from or to score."""

import pytest

from eventide.llm.quality import document_quality


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_without_labels(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in document_quality(spark, str(tmp_path)).collect()] == [0.5] * len(texts)
