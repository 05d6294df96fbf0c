"""Find benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words of letters and digits.  A document word is a hit when it
lies in ``window`` consecutive words that also stand in a benchmark item; an item with fewer words
must occur whole.  Every such window contains one of the item's adjoining word blocks of half its length, so the
automaton holds each item only once.  It scans a document once, each block found is extended word
by word to both sides, and runs that are long enough are mapped back to the original text.

The benchmark is broadcast in blocks of at most ``BLOCK_BYTES`` of text; a larger one is scanned
for block after block.  Null and empty texts have no words; repeated documents get equal results.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from martkit.llm import text as tx

BLOCK_BYTES = 4 << 20
WORD = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Lower-case letters and digits stay; everything else between words becomes a space.
NORMAL = bytes(int(c) if WORD[c] else 32 for c in tx.LOWER)

SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Matcher:
    """An automaton over word blocks of the items, and the items' words for extension."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items = [(name, words) for name, text in items if (words := normal_words(text))]
        self.window = window
        where = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            step = min(len(words), (window + 1) // 2)
            for at in range(0, len(words) - step + 1, step):
                where[b" ".join(words[at : at + step])].append((i, at, step))
        self.automaton = ahocorasick.Automaton()
        for block, places in where.items():
            self.automaton.add_word(f" {block.decode('latin-1')} ", places)
        if where:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of a document that match, and the names of the items matched."""
        ranges, found = [], set()
        if not self.items or not words:
            return ranges, found
        line = f" {b' '.join(words).decode('latin-1')} "
        word, seen, done = 0, 0, {}
        for end, places in self.automaton.iter(line):
            word += line.count(" ", seen, end)
            seen = end
            for i, at, step in places:
                name, item = self.items[i]
                a, b = word - step, word
                if done.get((i, a - at), 0) >= b:
                    continue
                x, y = at, at + step
                while a and x and words[a - 1] == item[x - 1]:
                    a, x = a - 1, x - 1
                while b < len(words) and y < len(item) and words[b] == item[y]:
                    b, y = b + 1, y + 1
                done[i, a - x] = b
                if b - a >= min(self.window, len(item)):
                    ranges.append((a, b))
                    found.add(name)
        return ranges, found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> list[list[tuple[str, bytes]]]:
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("binary").alias("text"))
    items = items.where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // BLOCK_BYTES) or 1
    parts = (items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == b) for b in range(n))
    return [sorted((r.item, bytes(r.text)) for r in part.collect()) for part in parts]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    carry: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``spans``.

    ``spans`` are the maximal matching ranges as character positions of the original text, end
    exclusive.  New columns replace input columns of the same name.
    """
    session = docs.sparkSession.sparkContext
    blocks = [session.broadcast(b) for b in _blocks(benchmark, item_id, item_text)]
    new = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("spans", SPANS)]
    matchers: list[Matcher] = []

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        if not matchers:
            matchers.extend(Matcher(b.value, window) for b in blocks)
        data, offsets = texts
        raw = data.tobytes()
        n_words, n_hit, items, spans = [], [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            words = normal_words(raw[a:b])
            ranges, found = [], set()
            for matcher in matchers:
                more, names = matcher.find(words)
                ranges += more
                found |= names
            n_words.append(len(words))
            hit = _union(ranges)
            n_hit.append(sum(y - x for x, y in hit))
            items.append(sorted(found))
            spans.append(_characters(data[a:b], hit))
        return [n_words, n_hit, pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    return tx.text_columns(docs, new, compute, text, carry)


def _union(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _characters(data: np.ndarray, hit: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character positions of word ranges."""
    if not hit:
        return []
    words = tx.find_words(tx.Texts(tx.LOWER[data], np.array([0, len(data)])), WORD)
    position = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(position[words.starts[a]]), "end": int(position[words.ends[b - 1]])} for a, b in hit]


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_benchmark_text(docs, benchmark, carry=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any text of the benchmark."""
    clean = find_benchmark_text(tx.pack(docs), benchmark).where("n_hit = 0")
    return clean.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
