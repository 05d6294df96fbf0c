"""How far the sources of a corpus differ in the words they use, language by language.

Identical texts of a language are collapsed first: each distinct text is tokenised once and counts as often as every source
holds it.  A term is a run of letters (A-Z, lower-cased, or any character beyond ASCII); a language keeps the terms that
at least ``MIN_DOCUMENTS`` of its documents hold.

A source's share of a term is ``p = 1 + floor(SCALE * (count + 1) / (N + V))``, N being its kept words and V the language's
kept terms, so a term that it lacks has a small share too.  The divergence of p from another share q adds up
``floor((p - q)^2 / q)``, a chi-squared distance in whole numbers, which any number of tasks sums to the same result.

- ``pair`` rows rank the other sources of the language by their divergence, summed over all kept terms.
- ``term`` rows name the terms that set a source apart from its language: up to ``TOP_TERMS`` that it uses more.

Pairs are evaluated sparsely.  Terms that a source lacks all have the same share there, so each source is compared with that one share of
every other, by its distinct counts; only terms that two sources have in common are then corrected one by one.

Null languages, sources and texts are empty ones.  A source without terms takes part like any other; a language
without kept terms has divergence 0 throughout.  An empty table gives no rows.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm import text as tx
from martkit.llm.tables import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

#: True for the bytes of a term: letters, and every byte of a character beyond ASCII.
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
SLICE_BYTES = 8 << 20


def distinct_texts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, text, sources): each text of a language once, with the number of its copies in every source."""
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    return rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text")).join(copies, ["lang", "digest"]).drop("digest")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and documents with each term, by language and source, from distinct texts."""
    for batch in batches:
        for part, texts in tx.slices(batch, "text", SLICE_BYTES):
            lower = tx.LOWER[texts.data]
            words = tx.find_words(tx.Texts(lower, texts.offsets), LETTER)
            ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
            terms = pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(ends), pa.py_buffer(lower[LETTER[lower]]))
            terms = terms.dictionary_encode()
            distinct = max(len(terms.dictionary), 1)
            inside, count = np.unique(words.document() * distinct + terms.indices.to_numpy(), return_counts=True)
            document, term = inside // distinct, inside % distinct

            # A row for each source of the document that holds the term.
            lists = part.column("sources")
            first = lists.offsets.to_numpy().astype(np.int64)
            owners = lists.values
            langs = part.column("lang").dictionary_encode()
            sources = owners.field("source").dictionary_encode()
            held = np.diff(first)[document]
            at = np.repeat(first[document] - np.concatenate([[0], np.cumsum(held)[:-1]]).astype(np.int64), held) + np.arange(held.sum())
            document, term, count = (np.repeat(x, held) for x in (document, term, count))
            copies = owners.field("copies").to_numpy()[at]
            groups = langs.indices.to_numpy()[document].astype(np.int64) * max(len(sources.dictionary), 1) + sources.indices.to_numpy()[at]
            key, row = np.unique(groups * distinct + term, return_inverse=True)
            sums = [np.zeros(len(key), np.int64) for _ in range(2)]
            np.add.at(sums[0], row, count * copies)
            np.add.at(sums[1], row, copies)
            group, term = key // distinct, key % distinct
            columns = [
                langs.dictionary.take(pa.array(group // max(len(sources.dictionary), 1))),
                sources.dictionary.take(pa.array(group % max(len(sources.dictionary), 1))),
                terms.dictionary.take(pa.array(term)).cast(pa.string()),
                pa.array(sums[0]),
                pa.array(sums[1]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def source_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", *, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, count, total, first): uses of the kept terms by each source that has them, and by the whole language.

    ``first`` marks one row of every term.
    """
    found = distinct_texts(docs, text, lang, source).mapInArrow(_count_terms, "lang string, source string, term string, count long, documents long")
    counts = found.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    totals = {
        "total": F.sum("count").over(of_term),
        "documents": F.sum("documents").over(of_term),
        "first": F.col("source") == F.min("source").over(of_term),
    }
    return counts.select("lang", "source", "term", "count", *(c.alias(n) for n, c in totals.items())).where(F.col("documents") >= min_documents).drop("documents")


def _share(count: Column | str, words: str, terms: str = "terms") -> Column:
    """A term's share of a source's or a language's words, in billionths, and at least one."""
    count = F.col(count) if isinstance(count, str) else count
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    of = F.greatest(F.col(words) + F.col(terms), F.lit(1)).cast("decimal(19,0)")
    return F.call_function("div", scaled, of) + 1


def _distance(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", *, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank): see the module's text."""
    terms = stored(source_terms(docs, text, lang, source, min_documents=min_documents), "source-terms")
    languages = terms.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("count").alias("lang_words"))
    used = terms.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count("*").alias("own_terms"))
    groups = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source")).distinct()
    groups = groups.join(used, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    # ``absent`` is the source's share of any term that it lacks.
    groups = stored(groups.withColumn("absent", _share(F.lit(0), "words")), "source-totals")

    shares = terms.join(groups, ["lang", "source"]).withColumn("share", _share("count", "words"))
    shares = stored(shares.select("lang", "source", "term", "share", "absent", _share("total", "lang_words").alias("expected")), "source-shares")

    marked = shares.where("share > expected").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "expected").alias("value"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    pairs = _pairs(shares, groups).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best_first))
    return pairs.select("lang", "source", "part", "item", "value", "rank").unionByName(marked)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every source from every other one of its language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("own_terms").alias("item_terms"))

    # All terms as if neither source shared any: those that both lack, then those that one of them has.
    both_lack = (F.col("terms") - F.col("own_terms") - F.col("item_terms")) * _distance("absent", "item_absent")
    lacking = groups.join(other, "lang").where("source != item").select("lang", "source", "item", both_lack.alias("value"))
    levels = shares.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("n")).join(other, "lang").where("source != item")
    has = levels.select("lang", "source", "item", (F.col("n") * _distance("share", "item_absent")).alias("value"))
    item_has = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("n") * _distance("item_absent", "share")).alias("value"))

    # Terms that both have.
    one, two = (shares.select("lang", "term", *(F.col(c).alias(f"{c}_{n}") for c in ("source", "share", "absent"))) for n in (1, 2))

    def corrected(a: int, b: int) -> Column:
        p, p0, q, q0 = (F.col(c) for c in (f"share_{a}", f"absent_{a}", f"share_{b}", f"absent_{b}"))
        return F.sum(_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0))

    common = one.join(two, ["lang", "term"]).where("source_1 < source_2").groupBy("lang", "source_1", "source_2").agg(corrected(1, 2).alias("to_2"), corrected(2, 1).alias("to_1"))
    directions = F.array(*(F.struct(*(F.col(c).alias(n) for c, n in zip((f"source_{a}", f"source_{b}", f"to_{b}"), ("source", "item", "value")))) for a, b in ((1, 2), (2, 1))))
    parts = lacking.unionByName(has).unionByName(item_has).unionByName(common.select("lang", F.inline(directions)))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))


SOURCE_REPORT_SQL = r"""
WITH docs AS (SELECT coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
found AS (
    SELECT lang, source, row_number() OVER () AS doc,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM docs),
words AS (SELECT lang, source, doc, unnest(terms) AS term FROM found),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
used AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
counts AS (
    SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n, k.total
    FROM groups g JOIN kept k ON k.lang = g.lang LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term),
shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER own + count(*) OVER own)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (total + 1)) // (sum(total) OVER own + count(*) OVER own)::HUGEINT AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // y.p), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q)) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM results QUALIFY part = 'pair' OR rank <= 200
"""
