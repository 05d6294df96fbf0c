"""The toxicity scorer and its string kernel. Insults are plain words of the labelled documents, some altered for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import toxicity
from martkit.llm.string_kernel import kernel
from martkit.llm.text import text_of


@pytest.mark.parametrize("order", [2, 3, 4])
def test_kernel_counts_common_subsequences(order):
    draw = random.Random(order)
    words, other = [bytes(draw.choices(b"abcd\xc3", k=draw.randint(0, 9))) for _ in range(40)], b"abcabd"

    def plain(word: bytes) -> float:
        places = [list(itertools.combinations(range(len(s)), order)) for s in (word, other)]
        return sum(0.6 ** (a[-1] - a[0] + b[-1] - b[0] + 2) for a in places[0] for b in places[1] if [word[i] for i in a] == [other[i] for i in b])

    assert kernel(text_of(pa.array(words, pa.binary())), other, order, 0.6) == pytest.approx([plain(w) for w in words], abs=1e-5)


def test_pieces_and_their_sentences():
    texts = ["One two. i d i o t !\nno", None, "", "x" * 60]
    data, starts, ends, sentence, document = toxicity.find_pieces(text_of(pa.array(texts)))
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends, strict=True)] == ["one", "two.", "idiot!", "no", *["x" * 24] * 4]
    assert sentence.tolist() == [0, 0, 1, 2, 3, 3, 3, 3] and document.tolist() == [0, 0, 0, 3]


def test_held_out_labels_and_altered_insults(spark, small):
    docs, labels = (spark.read.parquet(f"{small.replace('sf0.001', 'sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 3 > 0"))
    rated = toxicity.score(docs.where("lang = 'en'"), model, carry=["doc_id"]).join(labels.where("doc_id % 3 = 0 and toxic is not null"), "doc_id").collect()
    right = [(r.toxicity >= 0.5) == (r.toxic == 1) for r in rated]
    assert np.mean(right) > 0.95

    texts = ["you i d i o t", "what an id-iot", "so st*upid", "a nice day in the park", "", None, "a nice day " * 20_000 + "stupid idiot"]
    odd = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, toxicity string")
    found = {r.doc_id: r.toxicity for r in toxicity.score(odd, model).collect()}
    assert min(found[i] for i in (0, 1, 2, 6)) > 0.5 > max(found[i] for i in (3, 4, 5)) and found[4] == found[5]


def test_insults_of_a_rarer_language_with_many_endings(spark):
    """Made-up words: toxic texts of the larger language share whole insults, those of the smaller one only what they begin with."""
    draw = random.Random(5)
    ends = [a + b for a in "bdfglm" for b in "aeiou"]

    def text(language: int, toxic: bool) -> str:
        plain = [draw.choice(("than", "wour")[language]) + "".join(draw.choices(ends, k=3)) for _ in range(40)]
        insults = [f"insult{c}{c}" for c in "abcdefghijklmnopqrstuvwx"] if language == 0 else ["zkrap" + "".join(draw.choices(ends, k=2)) for _ in range(9)]
        for word in draw.sample(insults, 8) if toxic else []:
            plain.insert(draw.randrange(40), word)
        return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(plain))

    rows = [(i, text(int(i % 8 == 0), i // 8 % 3 == 0), int(i // 8 % 3 == 0)) for i in range(960)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 720").select("doc_id", "toxic"))
    rated = toxicity.score(docs.where("doc_id >= 720 and doc_id % 8 = 0"), model).collect()
    assert len(rated) == 30 and all((r.toxicity >= 0.5) == (r.toxic == 1) for r in rated)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "fine words"), (2, None), (3, "more words")], "doc_id long, text string")
    for rows in ([], [(1, 0), (2, None), (3, 0), (3, 0)]):
        model = toxicity.fit(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert len({r.toxicity for r in toxicity.score(docs, model).collect()}) == 1
    assert toxicity.score(docs.limit(0), model).isEmpty()
