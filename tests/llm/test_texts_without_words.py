"""Text functions whose first input, in a new process, has no bytes at all."""

from __future__ import annotations

import pyarrow as pa
import pytest

from martkit.llm import near_duplicates, text as tx, weak_labels


@pytest.mark.parametrize("texts", [[None], [""], [None, ""], []])
def test_first_slice_without_bytes(monkeypatch, texts):
    monkeypatch.setattr(tx, "_powers", {})
    column = tx.text_of(pa.array(texts, pa.string()))
    words = tx.find_words(column)
    assert len(tx.word_hashes(column.data, words)) == 0
    monkeypatch.setattr(tx, "_powers", {})
    assert near_duplicates.shingles(column)[0].tolist() == [0] * (len(texts) + 1)
    monkeypatch.setattr(tx, "_powers", {})
    assert len(weak_labels.features(column)[0]) == 0


def test_scorer_without_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not weak_labels.fit_scorer(*none).any()
