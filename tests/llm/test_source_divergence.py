"""Divergence between sources against the equivalent SQL. The texts are made up for the test."""

from __future__ import annotations

import random

import duckdb
import pandas as pd

from martkit.llm.source_divergence import SOURCE_REPORT_SQL, divergence, source_report

TERMS = ["Ka", "lo", "MI", "té", "ΑΒ", "ru", "it's", "x1y", "sa"]


def by_sql(documents: pd.DataFrame) -> list[tuple]:
    """Runs over ``documents``, which DuckDB finds by its name."""
    return sorted(duckdb.sql(SOURCE_REPORT_SQL).fetchall(), key=str)


def test_matches_sql_on_odd_rows(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(TERMS, range(9, 0, -1), k=draw.randint(0, 40))) for _ in range(60)]
    rows = [(i, draw.choice([*texts, None, "", "12 34"]), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ç", None])) for i in range(300)]
    # A language without kept terms, a source without terms, very many copies in two sources.
    rows += [(300, "onceonly", "xx", "a"), (301, "", "xx", "b"), (302, None, "en", "silent")] + [(400 + i, texts[0], "en", "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, count int")
    want = by_sql(pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"]))
    assert sorted(map(tuple, divergence(docs.repartition(5)).collect()), key=str) == want
    assert {r[4] for r in want if r[0] == "xx"} == {0}
    assert divergence(docs.limit(0)).isEmpty()


def test_matches_sql_on_documents(spark, small):
    assert sorted(map(tuple, source_report(spark, small).collect()), key=str) == by_sql(pd.read_parquet(f"{small}/documents.parquet"))
