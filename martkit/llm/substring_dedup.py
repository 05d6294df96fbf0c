"""Remove passages of words that occur in more than one place.

Every word under a window of ``WINDOW`` consecutive words that also starts anywhere else is removed, in all places.
Candidate passages are dealt out by anchor (see ``passages``), so each reference shard meets the documents that can match it and
no other; a shard's suffix automaton then gives the matching statistics of the segments streamed through it.  A match of full length
is a repeated window, and neighbouring ones join to maximal spans.

Words are separated by ASCII whitespace and compared as they are.  Null and empty texts have no words; rows that are equal in id
and text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from martkit.llm import text as tx
from martkit.llm.passages import COMMON, Windows, mark_repeats, word_units
from martkit.llm.suffix_automaton import SuffixAutomaton

WINDOW = 35
ANCHOR_WORDS = 12
CELL_WORDS = 2


def _classify(window: int):
    def classify(texts: tx.Texts, count: np.ndarray) -> np.ndarray:
        """The automaton's state at the end of each window."""
        words = tx.find_words(texts)
        _, symbols = np.unique(tx.word_hashes(texts.data, words), return_inverse=True)
        symbols, first = symbols.tolist(), words.first.tolist()
        segments = [symbols[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        reference = SuffixAutomaton(segments)
        states = [state for s in segments for state, size in reference.matches(s, window) if size == window]
        assert len(states) == count.sum()
        return np.array(states)

    return classify


def cover(part: pa.RecordBatch, first: np.ndarray, length: int) -> np.ndarray:
    """Which units of some documents are under the ranges in ``repeats``; other copies of a text are covered whole."""
    total = int(first[-1])
    lists = part.column("repeats")
    sizes = np.where(lists.is_null(), 0, np.diff(lists.offsets.to_numpy()))
    flat = lists.flatten()
    base = np.repeat(first[:-1], sizes)
    gone = tx.covered(base + flat.field("start").to_numpy(), base + flat.field("end").to_numpy(), total) if len(flat) else np.zeros(total, bool)
    whole = part.column("copies").is_null().to_numpy(zero_copy_only=False) & (np.diff(first) >= length)
    return gone | np.repeat(whole, np.diff(first))


def remove_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, window: int = WINDOW, common: int = COMMON) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): each document without its repeated passages, words joined by one space.

    ``common`` only decides how work is spread, see ``Windows``.
    """
    windows = Windows(word_units, window, min(ANCHOR_WORDS, window), CELL_WORDS, common)
    marked = mark_repeats(docs, windows, _classify(window), later_only=False, doc_id=doc_id, text=text)
    new = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]

    def compute(part: pa.RecordBatch, texts: tx.Texts) -> list:
        words = tx.find_words(texts)
        gone = cover(part, words.first, window)
        copied = (part.column("copies").to_numpy(zero_copy_only=False) > 1) & (np.diff(words.first) >= window)
        gone |= np.repeat(copied, np.diff(words.first))
        raw, kept = texts.data.tobytes(), []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            stay = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join(raw[x:y] for x, y in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)))
        return [np.diff(words.first), tx.totals(gone, words.first), pa.array(kept, pa.binary()).cast(pa.string())]

    return tx.text_columns(marked, new, compute, carry=["doc_id"], needs=["copies", "repeats"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removal of repeated passages leaves of every document."""
    found = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
