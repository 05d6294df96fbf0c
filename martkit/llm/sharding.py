"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.  Shards take
turns claiming the next free slot of their order until the table is full, so shares differ by at most one slot
and few slots move when a shard is added or removed.  The table is small whatever the corpus
size; it is broadcast, and a document finds its shard with one hash and one lookup.

A document is placed by its id, one without an id by its text, so rows without ids spread over
all shards.  Equal rows share a shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537
DEFAULT_SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...], size: int = TABLE_SIZE) -> list[int]:
    """The shard index of each slot; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("name each shard once, and at least one")
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(s[:8]) % size for s in seeds]
    step = [int.from_bytes(s[8:16]) % (size - 1) + 1 for s in seeds]
    table, free = [-1] * size, size
    while free:
        for i in range(min(len(shards), free)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]] = i
            free -= 1
    return table


def place(
    docs: DataFrame, shards: tuple[str, ...] = DEFAULT_SHARDS, *, key: str = "doc_id", text: str = "text", size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard``; they replace input columns of the same name."""
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, size))]
    table = docs.sparkSession.createDataFrame(rows, "slot long, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("text"), text))
    kept = [c for c in docs.columns if c not in ("slot", "shard")]
    return docs.select(*kept, F.pmod(hashed, F.lit(size)).alias("slot")).join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place(docs).select("doc_id", "slot", "shard")


def assign_shards(docs: DataFrame) -> DataFrame:
    """All documents with their shard, which replaces an input column of that name."""
    placed = place(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "shard"), "shard")
