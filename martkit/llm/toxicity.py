"""Score documents for toxicity by their most insulting sentences.

A support vector machine learns from labelled documents.  Sentences are compared by a string kernel (``string_kernel``) that
finds letters in order, so an insult is still found with letters inserted or left apart ("id-iot", "i d i o t").

- The kernel is approximated by landmarks (Nyström's method): beginnings of words that labelled toxic documents hold more often
  than others, and common ones.  Insults with many endings count together by what they begin with.  Each landmark is chosen for the toxic
  documents that earlier ones leave out, so rarer languages get theirs too.
- A sentence is as close to a landmark as its closest word; a run of single letters is one word.
- A label belongs to a document, not to a sentence.  The machine is trained on each document's most toxic sentence, first by
  closeness to the marked landmarks, then by its own judgement.
- A logistic curve turns the scores of a document's ``WORST`` most toxic sentences and their number into a probability.  A long text
  holds a word like an insult by chance, but seldom several.

Training takes about ``SAMPLE_ROWS`` labelled documents, drawn by hash of their ids; whole texts of all documents are scored.  Null and
empty texts have no sentences and get the score of one without any resemblance.  Null labels are ignored, repeated ones count once; without labels of both
kinds every document gets the same score.  Scores depend on the text alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from martkit.llm import text as tx
from martkit.llm.string_kernel import ORDER, gram, kernel

SAMPLE_ROWS = 20_000
MARKED, COMMON = 32, 4
WORST = 4
#: Beginnings of words that landmarks are chosen from.
CANDIDATES = 1000
LANDMARK_BYTES = 12
#: Longer words are read in windows that overlap by half.
WINDOW = 2 * LANDMARK_BYTES
SLICE_BYTES = 4 << 20
#: Distinct words whose closeness a task remembers.
REMEMBERED = 1 << 20


class Pieces(NamedTuple):
    """Lower-case words and the sentences that they form; ``sentence[i]`` is that of word i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sentence: np.ndarray
    document: np.ndarray


class Model(NamedTuple):
    landmarks: list[bytes]
    weights: np.ndarray
    #: Weights of the traits of a document, the last one is the level.
    curve: np.ndarray


def find_pieces(texts: tx.Texts) -> Pieces:
    data = tx.LOWER[texts.data]
    words = tx.find_words(tx.Texts(data, texts.offsets))
    single, of = words.ends - words.starts == 1, words.document()
    apart = np.flatnonzero(single[1:] & single[:-1] & (of[1:] == of[:-1]))
    space = tx.covered(words.ends[apart], words.starts[apart + 1], len(data))
    removed = np.concatenate([[0], np.cumsum(space)])
    data, offsets = data[~space], texts.offsets - removed[texts.offsets]

    words = tx.find_words(tx.Texts(data, offsets))
    starts, ends, of = words.starts, words.ends, words.document()
    lines = np.cumsum(data == 10)[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?", np.uint8)) | (lines[1:] != lines[:-1]) | (of[1:] != of[:-1])
    windows = 1 + np.maximum(0, -(-(ends - starts - WINDOW) // LANDMARK_BYTES))
    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.repeat(starts, windows) + at * LANDMARK_BYTES
    return Pieces(data, begins, np.minimum(begins + WINDOW, np.repeat(ends, windows)), np.repeat(np.cumsum(new) - 1, windows), of[new])


class Comparer:
    """Closeness of sentences to the landmarks; remembers the words that it has compared."""

    def __init__(self, landmarks: list[bytes]):
        self.landmarks = landmarks
        self.scale = np.diag(gram(landmarks))
        self.known, self.close = np.zeros(0, np.uint64), np.zeros((0, len(landmarks)), np.float32)

    def sentences(self, pieces: Pieces) -> np.ndarray:
        """A row for each sentence: the closeness of its closest word to every landmark, 1 for the landmark itself."""
        data, starts, ends, sentence, _ = pieces
        if not len(starts):
            return np.zeros((0, len(self.landmarks)), np.float32)
        hashes, example, word = np.unique(tx.range_hashes(tx.prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) + new.sum() > REMEMBERED:
            self.known, self.close, new = self.known[:0], self.close[:0], np.ones(len(hashes), bool)
        begins, length = starts[example[new]], (ends - starts)[example[new]]
        offsets = np.concatenate([[0], np.cumsum(length)])
        words = tx.Texts(data[np.repeat(begins - offsets[:-1], length) + np.arange(offsets[-1])], offsets)
        close = [kernel(words, mark) / np.float32(own) for mark, own in zip(self.landmarks, self.scale, strict=True)]
        known = np.concatenate([self.known, hashes[new]])
        order = np.argsort(known, kind="stable")
        self.known, self.close = known[order], np.concatenate([self.close, np.array(close, np.float32).reshape(len(self.landmarks), -1).T])[order]
        row = np.searchsorted(self.known, hashes)[word]
        first = np.flatnonzero(np.append(True, sentence[1:] != sentence[:-1]))
        return np.stack([np.maximum.reduceat(column[row], first) for column in self.close.T], 1)

    def most_toxic(self, texts: tx.Texts, weights: np.ndarray) -> np.ndarray:
        """The closeness of each document's most toxic sentence; zeros for a document without sentences."""
        best = np.zeros((len(texts.offsets) - 1, len(self.landmarks)), np.float32)
        if not self.landmarks:
            return best
        pieces = find_pieces(texts)
        close = self.sentences(pieces)
        order = np.lexsort((close @ weights, pieces.document))
        last = np.flatnonzero(np.append(np.diff(pieces.document[order]) > 0, len(order) > 0))
        best[pieces.document[order[last]]] = close[order[last]]
        return best

    def traits(self, texts: tx.Texts, weights: np.ndarray) -> np.ndarray:
        """Scores of each document's most toxic sentences, the last repeated where it has fewer, and the logarithm of their number."""
        found = np.zeros((len(texts.offsets) - 1, WORST + 1))
        if not self.landmarks:
            return found
        pieces = find_pieces(texts)
        score = self.sentences(pieces) @ weights
        order = np.lexsort((-score, pieces.document))
        size = np.bincount(pieces.document, minlength=len(found))
        some = np.flatnonzero(size)
        first = (np.cumsum(size) - size)[some]
        found[some, :WORST] = score[order[first[:, None] + np.minimum(np.arange(WORST), size[some, None] - 1)]]
        found[:, WORST] = np.log1p(size)
        return found


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, set[bytes]]]:
    """Label and distinct beginnings of words of each document."""
    for batch in batches:
        for part, texts in tx.slices(batch, "text"):
            data = tx.LOWER[texts.data]
            words = tx.find_words(tx.Texts(data, texts.offsets), LETTER)
            fit = np.flatnonzero(words.ends - words.starts >= ORDER)
            ends = np.minimum(words.ends, words.starts + LANDMARK_BYTES)
            raw, found = data.tobytes(), [set() for _ in range(part.num_rows)]
            for d, a, b in zip(words.document()[fit].tolist(), words.starts[fit].tolist(), ends[fit].tolist(), strict=True):
                found[d].add(raw[a:b])
            for toxic, whole in zip(part.column("toxic").to_pylist(), found, strict=True):
                yield toxic, {w[:n] for w in whole for n in range(ORDER, len(w) + 1)}


def _landmarks(labelled: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Beginnings of words that set toxic documents apart, and common ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, toxic = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(every, pa.binary()), pa.array([toxic[w] for w in every], pa.int64()), pa.array(every.values(), pa.int64())], ["word", "toxic", "all"])

        for label, found in _beginnings(batches):
            every.update(found)
            if label:
                toxic.update(found)
            if len(every) > REMEMBERED:
                yield counted()
                every.clear()
                toxic.clear()
        yield counted()

    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return [], []
    words = labelled.mapInArrow(count, "word binary, toxic long, all long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    lead = F.col("toxic") / toxic - (F.col("all") - F.col("toxic")) / (total - toxic)
    telling = words.where(lead > 0).orderBy((lead / F.sqrt("all")).desc(), F.length("word").desc(), "word").limit(CANDIDATES).collect()
    common = [bytes(r.word) for r in words.orderBy(F.desc("all"), "word").limit(MARKED + COMMON).collect()]
    marked = _covering(labelled, telling, toxic, total - toxic)
    return marked, [w for w in common if w not in marked][:COMMON]


def _covering(labelled: DataFrame, telling: list[Row], toxic: int, other: int) -> list[bytes]:
    """Choose the most telling beginnings one by one; each takes a quarter off the weight of the toxic documents that hold it."""
    # What only ever begins one longer candidate tells nothing more.
    part = {(r["word"][:n], r["toxic"], r["all"]) for r in telling for n in range(ORDER, len(r["word"]))}
    telling = [r for r in telling if (r["word"], r["toxic"], r["all"]) not in part]
    words = [bytes(r["word"]) for r in telling]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, found in _beginnings(batches):
            if label:
                yield pa.RecordBatch.from_arrays([pa.array([np.packbits([w in found for w in words]).tobytes()], pa.binary())], ["holds"])

    # Sorted rows give the same sums each time.
    holds = [np.frombuffer(h, np.uint8) for h in sorted(bytes(r.holds) for r in labelled.where("toxic > 0").mapInArrow(run, "holds binary").collect())]
    held = np.unpackbits(np.array(holds, np.uint8).reshape(len(holds), -1), axis=1, count=len(words)).astype(bool)
    every = np.array([r["all"] for r in telling], float)
    elsewhere = (every - [r["toxic"] for r in telling]) / other
    weight, chosen = np.ones(len(held)), []
    while len(chosen) < min(MARKED, len(words)):
        lead = (weight @ held / toxic - elsewhere) / np.cbrt(every)
        lead[chosen] = -np.inf
        best = int(np.argmax(lead))
        if chosen and lead[best] <= 0:
            break
        chosen.append(best)
        weight[held[:, best]] *= 0.75
    return [words[i] for i in chosen]


LETTER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])


def _separate(rows: np.ndarray, toxic: np.ndarray, cost: float = 10.0, rounds: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the intercept."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    side, ridge = np.where(toxic, 1.0, -1.0), np.append(np.ones(rows.shape[1] - 1), 1e-6)
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        wrong = side * (rows @ weights) < 1
        near = rows[wrong]
        new = np.linalg.solve(np.diag(ridge) + 2 * cost * near.T @ near, 2 * cost * near.T @ side[wrong])
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = (weights + new) / 2 if _ > 20 else new
    return weights


def _curve(traits: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the logistic curve that gives the probability of a document with some traits; the last one is its level."""
    middle, spread = traits.mean(0), traits.std(0) + 1e-9
    rows = np.column_stack([(traits - middle) / spread, np.ones(len(traits))])
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    curve = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(curve)), rows.T @ (target - p) - 1e-2 * curve)
        curve = curve + np.clip(step, -2, 2)
    slopes = curve[:-1] / spread
    return np.append(slopes, curve[-1] - middle @ slopes)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from the documents (``doc_id``) that ``labels`` names, with ``toxic`` 1 or 0."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    total = known.count()
    if total > sample_rows:
        known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 40)) < int((1 << 40) * sample_rows / total))
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(known), "doc_id").select("text", "toxic")

    marked, common = _landmarks(labelled)
    landmarks = marked + common
    if not landmarks:
        toxic = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return Model([], np.zeros(0), np.append(np.zeros(WORST + 1), np.log((toxic + 1e-3) / (1 - toxic + 1e-3))))
    scale = np.sqrt(np.diag(own := gram(landmarks)))
    size, axes = np.linalg.eigh(own / np.outer(scale, scale))
    used = size > 1e-6 * size.max()
    whiten = axes[:, used] / np.sqrt(size[used])

    weights = np.array([1.0] * len(marked) + [0.0] * len(common))
    for _ in range(2):
        examples = _examples(labelled, landmarks, weights, Comparer.most_toxic)
        machine = _separate(examples[:, 1:] @ whiten, examples[:, 0] > 0)
        weights = whiten @ machine[:-1]
    examples = _examples(labelled, landmarks, weights, Comparer.traits)
    return Model(landmarks, weights, _curve(examples[:, 1:], examples[:, 0] > 0))


def _examples(labelled: DataFrame, landmarks: list[bytes], weights: np.ndarray, measure: Callable[[Comparer, tx.Texts, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label and measures of each document of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparer = Comparer(landmarks)
        for batch in batches:
            for part, texts in tx.slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(list(measure(comparer, texts, weights)), pa.list_(pa.float64()))], ["toxic", "measured"])

    got = labelled.mapInArrow(run, "toxic long, measured array<double>").toArrow()
    measured = got.column("measured").combine_chunks().flatten().to_numpy().reshape(got.num_rows, -1)
    rows = np.column_stack([got.column("toxic").to_numpy(), measured]).astype(float)
    # Tasks end in any order; sorted rows give the same sums each time.
    return rows[np.lexsort(rows.T)]


def score(docs: DataFrame, model: Model, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, the probability that a document would be labelled toxic; it replaces an input column of that name."""
    kept = {}

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        comparer = kept.setdefault("comparer", Comparer(model.landmarks))
        level = comparer.traits(texts, model.weights) @ model.curve[:-1] + model.curve[-1]
        return [1 / (1 + np.exp(-np.clip(level, -30, 30)))]

    return tx.text_columns(docs, [StructField("toxicity", DoubleType())], compute, text, carry)


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has seen labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rated = score(docs, fit(docs, labels.where(~_held_out())), carry=["doc_id"])
    return rated.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
