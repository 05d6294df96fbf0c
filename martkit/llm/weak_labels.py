"""Rate documents for quality and toxicity from overlapping weak labellers.

Simple heuristics and a table of annotations each vote on some documents: for, against, or not at
all.  Expectation-maximisation estimates from the votes of the whole corpus how often each labeller is right, and gives every
pattern of votes a posterior probability.  The posteriors of a bounded sample then train a linear
scorer over hashed words and word shapes, which rates every document, annotated or not.

At most ``sample_rows`` (about) annotations, and as many training documents, are used; they are drawn
by hash, so runs agree.  The number of vote patterns and the scorer's size don't depend on the corpus.
Null and empty texts are rated like any text without words: low quality, not toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, LongType, StructField, StructType

from martkit.llm import text as tx
from martkit.llm.decontaminate import WORD
from martkit.llm.quality_rules import judge_lines

SAMPLE_ROWS = 20_000
BUCKETS = 1 << 18
#: Plain insults; other toxic words are learned from the annotations.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "pathetic", "disgusting", "worthless", "imbecile")

QUALITY, TOXICITY = 0, 1
#: Letters become one of two cases, so that a shape tells how words are written, not which.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = SHAPE[128:] = ord("a")
SHAPE[65:91] = ord("A")
SHAPE[48:58] = ord("0")


def _hashes(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every lower-case word."""
    lower = tx.LOWER[texts.data]
    words = tx.find_words(tx.Texts(lower, texts.offsets), WORD)
    return words.document(), tx.word_hashes(lower, words)


def _distinct(document: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, document))
    document, value = document[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (document[1:] != document[:-1]) | (value[1:] != value[:-1])
    return document[new], value[new]


def features(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, bucket and value of the features: words present, and shares of word endings by shape."""
    document, word = _distinct(*_hashes(texts))
    shapes = tx.Texts(SHAPE[texts.data], texts.offsets)
    written = tx.find_words(shapes)
    sums = tx.prefix_sums(shapes.data.astype(np.uint64) + np.uint64(7))
    ending = tx.range_hashes(sums, np.maximum(written.starts, written.ends - 3), written.ends)
    again = tx.range_hashes(tx.prefix_sums(texts.data.astype(np.uint64)), written.starts, written.ends)
    of = written.document()
    again = np.flatnonzero((again[1:] == again[:-1]) & (of[1:] == of[:-1])) + 1
    of, ending = np.concatenate([of, of[again]]), np.concatenate([ending, np.full(len(again), 5, np.uint64)])
    key, count = np.unique(of * BUCKETS + (ending % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    share = 8.0 * count / np.maximum(np.diff(written.first), 1)[key // BUCKETS]
    return (
        np.concatenate([document, key // BUCKETS]),
        np.concatenate([(word % np.uint64(BUCKETS)).astype(np.int64), key % BUCKETS]),
        np.concatenate([np.ones(len(word)), share]),
    )


def toxic_words(docs: DataFrame, annotated: DataFrame, half: int, text: str = "text") -> list[int]:
    """Hashes of words that stand in toxic documents of one half of the annotations and hardly in others."""
    own = docs.join(F.broadcast(annotated.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, text):
                document, word = _distinct(*_hashes(texts))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)[document]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(toxic.astype(np.int64))], ["word", "toxic"])

    seen = own.where("toxic is not null").select(text, F.col("toxic").cast("long").alias("toxic")).mapInArrow(run, "word long, toxic long")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    marked = counts.where("bad >= 3 and bad >= 0.8 * all").orderBy(F.desc("bad"), "word").limit(2000)
    return [r.word for r in marked.collect()]


def vote(docs: DataFrame, annotated: DataFrame, marked: list[list[int]], text: str = "text") -> DataFrame:
    """Add the votes ``quality`` and ``toxicity``: 1 for, -1 against, 0 none, one for each labeller."""
    insults = tx.text_of(pa.array(INSULTS))
    lists = [np.sort(_hashes(insults)[1])] + [np.sort(np.array(m, np.int64).view(np.uint64)) for m in marked]
    counters = [StructField(f"_marked_{i}", LongType()) for i in range(len(lists))]

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        document, word = _hashes(texts)
        return [np.bincount(document[np.isin(word, known)], minlength=len(texts.offsets) - 1).astype(np.int64) for known in lists]

    measured = tx.text_columns(judge_lines(docs, text, cleaned=None, carry=["doc_id", text]), counters, compute, text,
                               carry=["doc_id", "n_words", "n_symbols", "n_repeat_words", "n_dup_lines", "n_kept_words"])

    def ternary(for_: Column, against: Column) -> Column:
        return F.when(for_, 1).when(against, -1).otherwise(0)

    def share(c: str) -> Column:
        return F.col(c) / F.greatest("n_words", F.lit(1))

    quality = [
        ternary(F.col("n_words") >= 40, F.col("n_words") < 10),
        ternary(F.col("n_symbols") == 0, share("n_symbols") > 0.25),
        ternary(share("n_repeat_words") < 0.05, share("n_repeat_words") > 0.2),
        ternary(share("n_kept_words") > 0.8, share("n_kept_words") < 0.5),
        ternary(F.col("_quality") == 1, F.col("_quality") == 0),
    ]
    toxicity = [F.when(F.col("_marked_0") > 0, 1).otherwise(0)]
    toxicity += [ternary(F.col(f"_marked_{i}") >= 2, F.col(f"_marked_{i}") == 0) for i in range(1, len(lists))]
    toxicity += [ternary(F.col("_toxic") == 1, F.col("_toxic") == 0)]
    known = annotated.select("doc_id", F.col("quality").alias("_quality"), F.col("toxic").alias("_toxic"))
    return measured.join(F.broadcast(known), "doc_id", "left").select("doc_id", F.array(*quality).alias("quality"), F.array(*toxicity).alias("toxicity"))


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a positive label for each pattern of votes, and each labeller's accuracy where it votes.

    ``votes`` holds distinct patterns, ``counts`` the documents of each.  Labellers are taken as independent given the label.
    """
    tally = votes.sum(1)
    p = np.where(tally > 0, 0.9, np.where(tally < 0, 0.1, 0.5))
    for _ in range(rounds):
        prior, chance = [], []
        for weight in (counts * (1 - p), counts * p):
            prior.append(weight.sum() + 1)
            chance.append(np.stack([((votes == v) * weight[:, None]).sum(0) + 0.5 for v in (-1, 0, 1)]) / (weight.sum() + 1.5))
        of = [np.log(prior[y]) + np.log(np.take_along_axis(chance[y], votes + 1, 0)).sum(1) for y in (0, 1)]
        p = 1 / (1 + np.exp(np.clip(of[0] - of[1], -500, 500)))
    positive = counts[:, None] * np.where(votes > 0, p[:, None], 1 - p[:, None])
    cast = votes != 0
    return p, (positive * cast).sum(0) / np.maximum((counts[:, None] * cast).sum(0), 1e-9)


def train(document: np.ndarray, bucket: np.ndarray, value: np.ndarray, target: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights of a logistic scorer for soft targets; the last weight is the bias."""
    order = np.argsort(document, kind="stable")
    bucket, value = bucket[order], value[order]
    first = np.searchsorted(document[order], np.arange(len(target) + 1))
    weights, scale = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    batches = np.array_split(np.random.default_rng(0).permutation(len(target)), max(1, len(target) // 200))
    for _ in range(epochs):
        for rows in batches:
            size = first[rows + 1] - first[rows]
            at = np.repeat(first[rows] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            of = np.repeat(np.arange(len(rows)), size)
            score = np.bincount(of, weights[bucket[at]] * value[at], len(rows)) + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target[rows]
            slope = np.append(np.bincount(bucket[at], error[of] * value[at], BUCKETS), error.sum()) / max(len(rows), 1)
            slope += 1e-3 * weights * (slope != 0)
            scale += slope**2
            weights -= 0.1 * slope / np.sqrt(scale)
    return weights


def _sampled(df: DataFrame, rows: int, total: int, *key: str) -> DataFrame:
    """About ``rows`` of ``total`` rows, drawn by hash."""
    return df if total <= rows else df.where(F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1 << 40)) < int((1 << 40) * rows / total))


def fit_scorer(docs: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the quality and toxicity scorers, one row each."""
    docs = docs.select("doc_id", text)
    one = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    annotated = _sampled(one, sample_rows, labels.count(), "doc_id")
    marked = [toxic_words(docs, annotated, half, text) for half in (0, 1)]
    patterns = vote(docs, annotated, marked, text).groupBy("quality", "toxicity").count().collect()
    if not patterns:
        return np.zeros((2, BUCKETS + 1))
    counts = np.array([r["count"] for r in patterns], float)
    columns = [np.array([r[c] for r in patterns]).reshape(len(patterns), -1) for c in ("quality", "toxicity")]
    rated = [posteriors(c, counts)[0] for c in columns]
    known = {(tuple(r.quality), tuple(r.toxicity)): (float(a), float(b)) for r, a, b in zip(patterns, *rated, strict=True)}

    sample = _sampled(docs, sample_rows, int(counts.sum()), "doc_id", text)
    votes = vote(sample, annotated, marked, text).dropDuplicates(["doc_id"])
    new = [StructField("bucket", ArrayType(IntegerType())), StructField("value", ArrayType(FloatType()))]

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        document, bucket, value = features(texts)
        order = np.argsort(document, kind="stable")
        at = pa.array(np.searchsorted(document[order], np.arange(len(texts.offsets))).astype(np.int32))
        return [pa.ListArray.from_arrays(at, pa.array(x[order])) for x in (bucket.astype(np.int32), value.astype(np.float32))]

    rows = tx.text_columns(sample, new, compute, text, carry=["doc_id"]).join(votes, "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        weights = np.zeros((2, BUCKETS + 1))
        if got is not None and got.num_rows:
            got = got.sort_by("doc_id").combine_chunks()
            lists = [got.column(c).combine_chunks() for c in ("bucket", "value")]
            document = np.repeat(np.arange(got.num_rows), np.diff(lists[0].offsets.to_numpy()))
            bucket, value = (x.flatten().to_numpy() for x in lists)
            pairs = zip(got.column("quality").to_pylist(), got.column("toxicity").to_pylist(), strict=True)
            targets = np.array([known[tuple(q), tuple(t)] for q, t in pairs])
            weights = np.stack([train(document, bucket, value, targets[:, k]) for k in (QUALITY, TOXICITY)])
        yield pa.RecordBatch.from_arrays([pa.array(list(weights))], ["weights"])

    # One task trains on the bounded sample and sends back a fixed number of weights.
    return np.array([r.weights for r in rows.repartition(1).mapInArrow(learn, StructType([StructField("weights", ArrayType(DoubleType()))])).collect()])


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add the probabilities ``quality`` and ``toxicity``; they replace input columns of the same name."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        document, bucket, value = features(texts)
        sums = [np.bincount(document, w[bucket] * value, len(texts.offsets) - 1) + w[-1] for w in shared.value]
        empty = np.bincount(document, minlength=len(texts.offsets) - 1) == 0
        return [np.where(empty, 0.0, 1 / (1 + np.exp(-np.clip(s, -30, 30)))) for s in sums]

    return tx.text_columns(docs, [StructField("quality", DoubleType()), StructField("toxicity", DoubleType())], compute, text, carry)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, and whether to keep it."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rated = score(docs, fit_scorer(docs, labels), carry=["doc_id"])
    return rated.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))
