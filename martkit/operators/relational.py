"""Relational building blocks: newest rows per key, case-folded joins, top-k, size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side is broadcast only when it holds at most this many rows; otherwise the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str = "dt",
    value_col: str | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows holding the newest ``order_col`` of their key, keeping every tied row.

    Rows whose ``value_col`` is NULL are dropped first, so a key's newest non-null reading wins.
    The dense rank is kept as ``rank_col`` (always 1). The ``rank = 1`` filter lets Spark insert
    a partial group limit before the shuffle, so each task ships only its newest rows per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if value_col is not None:
        df = df.where(F.col(value_col).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    ranked = df.withColumn(rank_col, F.dense_rank().over(w))
    return ranked.where(F.col(rank_col) == 1)


def fold(c: Column | str) -> Column:
    """Case-folded text for matching; no trimming."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def top_k(df: DataFrame, k: int, by: str, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_keys`` ascending, nulls last."""
    order = [F.col(by).desc()] + [F.col(c).asc_nulls_last() for c in tie_keys]
    return df.orderBy(*order).limit(k)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union by column name without duplicates (SQL ``UNION``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it holds at most ``limit`` rows.

    The check counts the rows (cheap for a lookup or dimension). Beyond the limit the frame is
    returned as is and Spark plans a shuffle join, which adaptive execution may still convert.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
