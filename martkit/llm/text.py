"""Vectorised work on whole Arrow columns of text.

A column's UTF-8 bytes lie in one buffer, so words, lines and n-grams of many documents are found
with a few numpy passes and no Python object per word.  Rows are handled in slices of a few
megabytes, which bounds a worker's memory; a longer document forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

#: True for the bytes of a word when words are separated by ASCII whitespace.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(WHITESPACE)] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {}


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive documents; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of all words; those of document i are ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_of(column: pa.Array) -> Texts:
    """The bytes behind a string or binary column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, at - at[0])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows of a batch with about ``most`` bytes of text each, one row at least."""
    offsets = text_of(batch.column(column)).offsets
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        part = batch.slice(row, end - row)
        yield part, text_of(part.column(column))
        row = end


def find_words(texts: Texts, in_word: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes for which ``in_word`` holds; runs never cross documents."""
    data, offsets = texts
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any range of values in constant time."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of value ranges, equal for equal ranges wherever they lie."""
    back = _power(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return range_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), words.starts, words.ends)


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every run of ``n`` words within one document."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= n)
    value = np.zeros(len(hashes) - n + 1, np.uint64)
    for j in range(n):
        value = value * np.uint64(_BASE) + hashes[j : len(hashes) - n + 1 + j]
    return at, mix(value[at])


def totals(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``mask`` between consecutive offsets."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[offsets])


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def pack(df: DataFrame, text: str = "text") -> DataFrame:
    """The text beside all other columns as one, ``row``, so that new columns can't replace any of them."""
    return df.select(F.struct(*(F.col(c) for c in df.columns if c != text)).alias("row"), F.col(text).alias("text"))


def text_columns(
    df: DataFrame,
    new: list[StructField],
    compute: Callable[[pa.RecordBatch, Texts], list],
    text: str = "text",
    carry: list[str] | None = None,
    needs: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts.

    ``compute`` gets some rows and their text and returns an array for each of ``new``.  Input
    columns in ``carry`` (all by default) are kept; a new column replaces one of the same name.
    ``needs`` names columns that ``compute`` reads besides.
    """
    names = {f.name for f in new}
    kept = [c for c in (df.columns if carry is None else carry) if c not in names]
    schema = StructType([df.schema[c] for c in kept] + new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part, texts)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=[*kept, *(f.name for f in new)])

    return df.select(*dict.fromkeys([*kept, text, *(needs or [])])).mapInArrow(run, schema)
