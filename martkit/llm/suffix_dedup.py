"""Remove byte strings that occur earlier in the corpus.

Every byte under a string of ``LENGTH`` bytes that also starts earlier is removed: in a document with a smaller id, or before in the
same document.  The first occurrence stays.  Candidate strings are dealt out by anchor (see ``passages``); each task
builds Burrows-Wheeler transforms of its shards and merges them by refining their interleaving, which yields the repeated
strings without sorting suffixes again.

Null texts are empty.  Rows that are equal in id and text are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from martkit.llm import text as tx
from martkit.llm.burrows_wheeler import repeated_intervals
from martkit.llm.passages import COMMON, Windows, byte_units, mark_repeats
from martkit.llm.substring_dedup import cover

LENGTH = 100
ANCHOR_BYTES = 48
CELL_BYTES = 4


def _classify(length: int):
    def classify(texts: tx.Texts, count: np.ndarray) -> np.ndarray:
        """The merged transforms' block of each window."""
        block, starts = repeated_intervals(texts, length)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts, count)
        return block[at]

    return classify


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, length: int = LENGTH, common: int = COMMON) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): what is left of each text, as bytes, since a cut can fall inside a character.

    ``common`` only decides how work is spread, see ``Windows``.
    """
    windows = Windows(byte_units, length, min(ANCHOR_BYTES, length), CELL_BYTES, common)
    marked = mark_repeats(docs, windows, _classify(length), later_only=True, doc_id=doc_id, text=text)
    new = [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]

    def compute(part: pa.RecordBatch, texts: tx.Texts) -> list:
        data, offsets = texts
        gone = cover(part, offsets, length)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[1:-1][offsets[1:-1] < len(data)]
        begins[edges] = gone[edges]
        sizes = tx.totals(~gone, offsets)
        at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        kept = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(data[~gone].tobytes())])
        return [np.diff(offsets), tx.totals(gone, offsets), tx.totals(begins, offsets), kept]

    return tx.text_columns(marked, new, compute, carry=["doc_id"], needs=["copies", "repeats"])


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What exact removal of earlier strings leaves of every document."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
