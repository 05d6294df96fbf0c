"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Each line with a word is judged on its own:

- symbols: more than ``max_symbols`` characters of ``#*$%&|<>`` a word;
- navigation: ``min_bars`` or more menu separators (``|``), or a long line of title words without
  punctuation;
- shouting: most letters, of any script, are capitals and the line has at least three words;
- stutter: at least half of its words repeat the word before;
- boilerplate: a licence or cookie notice, or a line that already stood in the document.

A document stays if it passes the whole-text rules (enough words, not mostly repeated word
windows) and its surviving lines hold at least ``min_kept`` of its words.  Null and empty texts have no
words and are rejected.  Every row is judged by itself, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from martkit.llm import text as tx

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Notices that say nothing about a document's subject.
BOILERPLATE = re.compile(
    rb"released under the|licensed under|all rights reserved|terms of (use|service)|privacy policy"
    rb"|(accept|use[sd]?) (all )?cookies|subscribe to our|lorem ipsum",
    re.IGNORECASE,
)
#: A boilerplate notice is a short line; a longer one has text of its own.
BOILERPLATE_WORDS = 25

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words", "n_failed_lines")


def _repeats(document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs earlier in its document, and whether it occurs twice or more."""
    keys = tx.mix(hashes + document.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_twice[order[1:]] |= same
    any_twice[order[:-1]] |= same
    return later, any_twice


def _lines(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    document = np.concatenate([np.arange(len(texts.offsets) - 1), np.searchsorted(texts.offsets, breaks, "right") - 1])
    order = np.lexsort((starts, document))
    starts, document = starts[order], document[order]
    last = np.append(document[1:] != document[:-1], True)
    return starts, np.where(last, texts.offsets[document + 1], np.append(starts[1:], 0) - 1), document


@cache
def _letter_kinds() -> np.ndarray:
    """For each code point, 1 for a capital, 2 for any other letter, and 0 for the rest."""
    return np.array([(1 if c.isupper() else 2) if c.isalpha() else 0 for c in map(chr, range(0x110000))], np.uint8)


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a capital, and which begin another letter."""
    kinds = _letter_kinds()
    kind = np.append(kinds[:128], np.zeros(128, np.uint8))[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    point = data[lead] & (0x7F >> size)
    for n in range(1, 4):
        following = data[np.minimum(lead + n, len(data) - 1)] & 0x3F
        point = np.where(size > n, (point << 6) | following, point)
    kind[lead] = kinds[np.minimum(point, len(kinds) - 1)]
    return kind == 1, kind == 2


def _measure(texts: tx.Texts, max_symbols: float, min_bars: int) -> tuple[dict[str, np.ndarray], tuple]:
    data, offsets = texts
    words = tx.find_words(texts)
    n_docs, n_words = len(offsets) - 1, len(words.starts)
    out = {"n_words": np.diff(words.first)}
    out["word_chars"] = tx.totals(tx.NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbol = SYMBOLS[data]
    out["n_symbols"] = tx.totals(symbol, offsets)

    sums = tx.prefix_sums(data.astype(np.uint64) + np.uint64(1))
    hashes = tx.range_hashes(sums, words.starts, words.ends)
    at, grams = tx.ngrams(words, hashes, 5)
    twice = at[_repeats(words.document()[at], grams)[1]]
    out["n_repeat_words"] = tx.totals(tx.covered(twice, twice + 5, n_words), words.first)

    starts, ends, document = _lines(texts)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    used = last > first
    starts, ends, document, in_line = starts[used], ends[used], document[used], (last - first)[used]
    repeated, _ = _repeats(document, tx.range_hashes(sums, starts, ends))
    out["n_dup_lines"] = np.bincount(document[repeated], minlength=n_docs)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[ends] - total[starts]

    capitals, others = map(count, _letters(data))
    stops = count(np.isin(data, list(b".,;:!?")) | (data == 0xE3))
    bad = count(symbol) > max_symbols * in_line
    bad |= count(data == 124) >= min_bars
    bad |= (in_line >= 8) & (stops == 0) & (count((data >= 65) & (data <= 90)) >= 0.8 * in_line)
    bad |= (in_line >= 3) & (capitals > others)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])
    bad |= (in_line >= 4) & (2 * (again[last[used]] - again[first[used] + 1]) >= in_line)
    bad |= repeated
    for i in np.flatnonzero(~bad & (in_line <= BOILERPLATE_WORDS)):
        bad[i] = BOILERPLATE.search(data[starts[i] : ends[i]].tobytes()) is not None
    out["n_failed_lines"] = np.bincount(document[bad], minlength=n_docs)
    out["n_kept_words"] = np.bincount(document, weights=in_line * ~bad, minlength=n_docs).astype(np.int64)
    return out, (starts[bad], ends[bad], document[bad])


def _without(texts: tx.Texts, bad: tuple) -> pa.Array:
    """Each text without its failed lines and their line breaks."""
    data, offsets = texts
    starts, ends, document = bad
    gone = tx.covered(starts, np.minimum(ends + 1, offsets[document + 1]), len(data)) if len(starts) else np.zeros(len(data), bool)
    sizes = tx.totals(~gone, offsets)
    at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(at), pa.py_buffer(data[~gone].tobytes()))


def judge_lines(
    docs: DataFrame,
    text: str = "text",
    *,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_symbols: float = 0.25,
    min_bars: int = 3,
    min_kept: float = 0.6,
    cleaned: str | None = "cleaned_text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Measure each document, judge its lines, and add ``base_failed``, ``kept`` and the cleaned text.

    ``cleaned`` names the column for the text without its failed lines (None leaves it out).  New
    columns replace input columns of the same name.
    """
    new = [StructField(m, LongType()) for m in MEASURES] + [StructField(m, BooleanType()) for m in ("base_failed", "kept")]
    new += [StructField(cleaned, StringType())] if cleaned else []

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        got, bad = _measure(texts, max_symbols, min_bars)
        failed = (got["n_words"] < min_words) | (100 * got["n_repeat_words"] > max_repeated_percent * got["n_words"])
        kept = ~failed & (got["n_kept_words"] >= min_kept * got["n_words"])
        return [got[m].astype(np.int64) for m in MEASURES] + [failed, kept] + ([_without(texts, bad)] if cleaned else [])

    return tx.text_columns(docs, new, compute, text, carry)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rated = judge_lines(docs, cleaned=None, carry=["doc_id"])
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select("doc_id", *order, "n_kept_words", "n_failed_lines")


def keep_clean(docs: DataFrame) -> DataFrame:
    """Documents that pass, without their failed lines; ``n_chars`` follows the text."""
    rated = judge_lines(tx.pack(docs), carry=["row"]).where("kept")
    of = {"text": F.col("cleaned_text")}
    if "n_chars" in docs.columns:
        of["n_chars"] = F.length("cleaned_text").cast(docs.schema["n_chars"].dataType)
    return rated.select(*(of.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
