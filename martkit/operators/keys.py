"""Keyed inserts and surrogate keys for tables without database guarantees.

- ``insert_if_absent`` keeps one candidate per key (or all of them) and skips keys already in
  the target, like ``INSERT ... ON CONFLICT DO NOTHING``.
- ``assign_ids`` numbers new rows of a bounded dimension after the current maximum ID.
- ``number_within_groups`` numbers the rows of each group of an unbounded table (facts per day)
  in a total order, exactly and without putting a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.relational import BROADCAST_ROW_LIMIT, bounded_broadcast
from martkit.session import TASK_ROWS, ensure_checkpoint_dir, tasks_for


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_one_per_key(df: DataFrame, keys: Sequence[str], winner_order: Sequence[Column | str]) -> DataFrame:
    """One row per key (NULL is a key value of its own): the first by ``winner_order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(winner_order))
    return df.withColumn("_winner", F.row_number().over(w)).where(F.col("_winner") == 1).drop("_winner")


def anti_join_keys(df: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``target``; with ``null_safe`` a NULL key matches NULL."""
    right = target.select(*keys).distinct()
    if not null_safe:
        return df.join(right, list(keys), "left_anti")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left_anti")


def insert_if_absent(
    candidates: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    winner_order: Sequence[Column | str] | None = None,
    keep_batch_duplicates: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Candidate rows to add to ``target``: keys already present are skipped, never updated.

    By default one candidate per key is kept, the first by ``winner_order`` (a key seen earlier
    in the same batch also conflicts). With ``keep_batch_duplicates`` every candidate of an
    absent key is kept. ``target=None`` stands for an empty table.
    """
    rows = candidates
    if not keep_batch_duplicates:
        rows = keep_one_per_key(rows, keys, winner_order or list(keys))
    if target is None:
        return rows
    return anti_join_keys(rows, target, keys, null_safe=null_safe)


def current_max(target: DataFrame | None, id_col: str) -> int:
    """The largest ID in ``target`` (0 when empty or None); a single value comes back to the driver."""
    if target is None:
        return 0
    value = target.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order: Sequence[Column | str],
    start_after: int = 0,
) -> DataFrame:
    """Number new rows ``start_after + 1, + 2, ...`` in ``order`` (which must be total).

    This is one window over all new rows, meant for bounded dimensions (code lists, days); the
    numbering does not depend on partitioning, so recomputing it gives the same IDs.
    """
    w = Window.orderBy(*_cols(order))
    return rows.withColumn(id_col, (F.row_number().over(w) + F.lit(start_after)).cast("long"))


# Rows of one chunk when identical rows are expanded back after numbering.
_CHUNK = 1 << 16
# The largest group that is left to one task.
_GROUP_ROWS = 2 * TASK_ROWS
# The widest range of groups, such as the days of a load, that is dealt out by a list.
_LISTED_GROUPS = 1 << 10


def _running_before(group_col: str):
    """Per partition (sorted by group, then order): rows of the same group before each row."""

    def run(batches):
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_before=pdf["_mult"].astype("int64"))
                continue
            g = pdf[group_col].astype("int64")
            m = pdf["_mult"].astype("int64")
            before = m.groupby(g, sort=False).cumsum() - m
            base = g.map(carry).fillna(0).astype("int64")
            totals = m.groupby(g, sort=False).sum()
            last = int(g.iloc[-1])
            carry = {last: carry.get(last, 0) + int(totals.loc[last])}
            yield pdf.assign(_before=(before + base).astype("int64"))

    return run


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    number_col: str = "seq",
    start: DataFrame | None = None,
    num_partitions: int | None = None,
    group_bound: int | None = None,
    with_totals: bool = False,
):
    """Number each group's rows 1, 2, ... by ``order_cols`` ascending, NULLs first.

    Identical rows take consecutive numbers; every column of ``df`` must be the group or an
    order column, so that equal keys mean identical rows. ``group_col`` must be a non-null
    integer column.
    ``start``, a frame of (``group_col``, ``base``), makes a group's numbering continue after
    ``base``. ``num_partitions`` spreads the rows over that many tasks, however few they are
    (default: the session's shuffle partitions, or more so that a task gets about a million rows).
    ``group_bound``, an upper bound on the number of groups known to the
    caller (days of a load), lets the small offset tables be broadcast without counting them.
    With ``with_totals`` the result is a pair: the numbered rows and the rows per group.

    Plan: the rows of each group are counted first. Groups that fit into one task are dealt out whole by these
    counts, so their rows are shuffled once and numbered where they are sorted. Only larger groups are spread
    over tasks, which takes two shuffles and a checkpoint.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = list(order_cols)
    keys = [group_col] + order_cols
    missing = set(df.columns) - set(keys)
    if missing:
        raise ValueError(f"every column must be a group or order column; missing {sorted(missing)}")
    totals = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    every = totals.agg(F.sum("rows")).first()[0] or 0
    parts = num_partitions or tasks_for(spark, every)
    large = totals.where(F.col("rows") > (every / num_partitions if num_partitions else _GROUP_ROWS)).select(group_col)

    if large.isEmpty():
        out = _number_whole(df, totals, group_col, order_cols, number_col, parts)
    else:
        # Each large group holds a fixed share of the rows, so there are few.
        few = F.broadcast(large)
        small = df.join(few, group_col, "left_anti"), totals.join(few, group_col, "left_anti")
        spread = _number_spread(df.join(few, group_col, "left_semi"), group_col, order_cols, number_col, parts, group_bound)
        out = _number_whole(*small, group_col, order_cols, number_col, parts).unionByName(spread)
    if start is not None:
        bases = start.select(F.col(group_col), F.col("base").cast("long").alias("_base"))
        bases = F.broadcast(bases) if group_bound is not None and group_bound <= BROADCAST_ROW_LIMIT else bounded_broadcast(bases)
        continued = (F.col(number_col) + F.coalesce("_base", F.lit(0))).alias(number_col)
        out = out.join(bases, group_col, "left").select(*keys, continued)
    return (out, totals) if with_totals else out


def _number_whole(df: DataFrame, totals: DataFrame, group_col: str, order_cols: list[str], number_col: str, parts: int) -> DataFrame:
    """Number the rows of groups that fit into one task, ``totals`` giving the rows of each.

    Groups close together are dealt out in order by a list, which spares the pass over all rows that finding ranges takes. A row's
    number is then its place in its sorted task, less the rows of the task's earlier groups.
    """
    keys = [group_col, *order_cols]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    sizes = dict(totals.select(group_col, "rows").limit(_LISTED_GROUPS + 1).collect())
    if not sizes or None in sizes or max(sizes) - min(sizes) >= _LISTED_GROUPS:
        number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("long")
        return df.repartitionByRange(parts, group_col).select(*keys, number.alias(number_col))
    lowest, every, done, opened = min(sizes), sum(sizes.values()), 0, {}
    tasks, earlier = [], []
    for group in range(lowest, max(sizes) + 1):
        tasks.append(min(done * parts // every, parts - 1))
        earlier.append(done - opened.setdefault(tasks[-1], done))
        done += sizes.get(group, 0)
    listed = F.col(group_col) - F.lit(lowest)
    dealt = df.repartitionById(parts, F.get(F.lit(tasks), listed)).sortWithinPartitions(F.col(group_col).asc_nulls_first(), *order)
    # The lower 33 bits of this ID count the rows of a task from 0.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.select(*keys, (place - F.get(F.lit(earlier), listed) + 1).cast("long").alias(number_col))


def _number_spread(
    df: DataFrame, group_col: str, order_cols: list[str], number_col: str, parts: int, group_bound: int | None
) -> DataFrame:
    """Number the rows of groups that are too large for one task.

    Identical rows are first collapsed to one row with a multiplicity (a partial, map-side
    aggregate); the distinct rows are range-partitioned on (group, order) from a sample and
    sorted within each partition, so a large group spreads over many tasks. Each task computes running counts per
    group inside its own sorted partition; the result is checkpointed so that partition contents
    are fixed, per-partition totals give each partition's offset within its group, and the rows
    are expanded back to their multiplicity in bounded chunks.
    """
    keys = [group_col] + order_cols
    shapes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_mult"))
    order = [F.col(c).asc_nulls_first() for c in keys]
    ordered = shapes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(tagged.schema.fields + [T.StructField("_before", T.LongType(), False)])
    local = tagged.mapInPandas(_running_before(group_col), schema).checkpoint(eager=True)

    totals = local.groupBy("_pid", group_col).agg(F.sum("_mult").alias("_total"))
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", group_col, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    # Groups are contiguous in range order, so there are at most (partitions + groups) offsets.
    if group_bound is not None and parts + group_bound <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    else:
        offsets = bounded_broadcast(offsets)
    numbered = local.join(offsets, ["_pid", group_col])
    numbered = numbered.withColumn("_first", F.col("_offset") + F.col("_before") + F.lit(1))

    # The first chunk of each row stays in its task; further ones, of rows repeated very often, are dealt out.
    more = F.explode(F.sequence(F.lit(1).cast("long"), F.floor((F.col("_mult") - 1) / _CHUNK)))
    further = numbered.where(F.col("_mult") > _CHUNK).withColumn("_chunk", more).repartition("_pid", "_chunk", "_first")
    chunks = numbered.withColumn("_chunk", F.lit(0).cast("long")).unionByName(further)
    lo = F.col("_chunk") * _CHUNK
    hi = F.least(F.col("_mult"), (F.col("_chunk") + 1) * _CHUNK) - 1
    rows = chunks.withColumn("_i", F.explode(F.sequence(lo, hi)))
    return rows.select(*keys, (F.col("_first") + F.col("_i")).alias(number_col))
