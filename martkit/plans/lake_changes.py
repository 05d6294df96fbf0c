"""Replace partitions of the arrival lake so that a stop loses and repeats no row.

A folder of Parquet files has no transactions: a run that stops while it overwrites partitions leaves some of them empty. So a
change is first written whole under ``_changes`` in the lake, where readers of the lake don't look, and entered into a list. Only then are
the partitions overwritten, and the change is entered as done. Before it is listed, a stopped change has touched nothing; after
that, ``finish_changes`` overwrites the same partitions with the same rows again.

Both jobs here begin with ``finish_changes``. After a stop, run one of them, or it, before anything else reads or adds to the lake.

- ``compact_lake`` merges the small files that many deliveries leave.
- ``replace_months`` takes in revised months, with the records that were withdrawn, and brings the warehouse up to date.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.relational import bounded_broadcast
from martkit.plans.lake import partition_date, read_lake
from martkit.plans.warehouse import Warehouse
from martkit.schema import LAKE, LAKE_PARTITIONS, empty, struct
from martkit.session import ensure_checkpoint_dir

MAX_ROWS = 1_000_000
#: One row per partition of a change; ``facts_before`` is set where a warehouse has to follow.
PLANNED = struct(
    "key string, year int, month int, arrival_day int, rows_before bigint, rows_after bigint, facts_before bigint, max_rows bigint"
)
DONE = struct("key string, step string")
#: Rows of a change know the file of their partition that they go to.
CHANGED = T.StructType([*LAKE.fields, T.StructField("_file", T.LongType())])


def _list(spark: SparkSession, lake_path: str, name: str, schema: T.StructType) -> DataFrame:
    path = f"{lake_path}/_changes/{name}"
    empty(spark, schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _enter(rows: DataFrame, lake_path: str, name: str, schema: T.StructType) -> None:
    """Add rows to a list; they come in one file, so all of them count or none."""
    rows.select(*schema.fieldNames()).coalesce(1).write.mode("append").parquet(f"{lake_path}/_changes/{name}")


def _open(spark: SparkSession, lake_path: str, step: str) -> DataFrame:
    """Partitions of listed changes that haven't done a step."""
    done = _list(spark, lake_path, "done", DONE).where(F.col("step") == step)
    return _list(spark, lake_path, "planned", PLANNED).join(done, "key", "left_anti")


def _mark(spark: SparkSession, lake_path: str, keys: Sequence[str], step: str) -> None:
    _enter(spark.createDataFrame([(k, step) for k in keys], DONE), lake_path, "done", DONE)


def _overwrite(spark: SparkSession, lake_path: str, partitions: list[T.Row]) -> None:
    """Put the rows of one change in place of what its partitions hold."""
    key, max_rows = partitions[0]["key"], partitions[0]["max_rows"]
    rows = spark.read.schema(CHANGED).parquet(f"{lake_path}/_changes/rows/{key}")
    writer = rows.repartition(*LAKE_PARTITIONS, "_file").drop("_file").write.partitionBy(*LAKE_PARTITIONS)
    # Two files of a partition can meet in one task; the limit keeps them apart.
    writer.mode("overwrite").options(partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows).parquet(lake_path)
    columns = T.StructType([f for f in LAKE.fields if f.name not in LAKE_PARTITIONS])
    for p in partitions:
        if not p["rows_after"]:
            day = "__HIVE_DEFAULT_PARTITION__" if p["arrival_day"] is None else p["arrival_day"]
            empty(spark, columns).write.mode("overwrite").parquet(f"{lake_path}/year={p['year']}/month={p['month']}/arrival_day={day}")


def finish_changes(spark: SparkSession, lake_path: str) -> None:
    """Finish what a stopped run left half done in the lake; the number of partitions in a change is bounded by the calendar."""
    changes: dict[str, list[T.Row]] = {}
    for p in _open(spark, lake_path, "lake").collect():
        changes.setdefault(p["key"], []).append(p)
    for key, partitions in changes.items():
        _overwrite(spark, lake_path, partitions)
        _mark(spark, lake_path, [key], "lake")


def _change(lake_path: str, rows: DataFrame, partitions: DataFrame, max_rows: int) -> None:
    """Replace partitions, given with the columns of ``PLANNED``, by ``rows``."""
    spark, key = rows.sparkSession, uuid.uuid4().hex
    copy = f"{lake_path}/_changes/rows/{key}"
    rows.select(*CHANGED.fieldNames()).write.parquet(copy)
    _enter(partitions.withColumns({"key": F.lit(key), "max_rows": F.lit(max_rows).cast("long")}), lake_path, "planned", PLANNED)
    finish_changes(spark, lake_path)
    empty(spark, CHANGED).write.mode("overwrite").parquet(copy)


def _partition_number() -> Column:
    """Like ``partition_key``, with day 0 for the partition without an arrival day."""
    return F.col("year") * 10000 + F.col("month") * 100 + F.coalesce("arrival_day", F.lit(0))


def data_files(lake: DataFrame) -> DataFrame:
    """Rows of every data file that has any, by partition."""
    return lake.groupBy(*LAKE_PARTITIONS, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))


def compact_lake(spark: SparkSession, lake_path: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Merge the files of each partition into as few as ``max_rows`` rows a file allow; returns the files before and after.

    A row's place in its file, after the rows of the partition's earlier files, tells which new file it goes to. So files are filled
    evenly without sorting rows, and a partition of any size is written by as many tasks as it gets files.
    Partitions that have as few files as allowed aren't read or written.
    """
    ensure_checkpoint_dir(spark)
    lake_path = lake_path.rstrip("/")
    finish_changes(spark, lake_path)
    same = Window.partitionBy(*LAKE_PARTITIONS)
    earlier = same.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = data_files(read_lake(spark, lake_path)).select(
        "*", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(same).alias("total"),
        F.count("*").over(same).alias("files"), F.max("rows").over(same).alias("largest"),
    ).checkpoint(eager=True)
    wanted = F.ceil(F.col("total") / max_rows)
    loose = files.where((F.col("files") != wanted) | (F.col("largest") > max_rows))
    counts = F.max("total").alias("rows_before"), F.max("total").alias("rows_after"), F.lit(None).cast("long").alias("facts_before")
    partitions = loose.groupBy(*LAKE_PARTITIONS).agg(*counts).checkpoint(eager=True)
    numbers = [r[0] for r in partitions.select(_partition_number()).collect()]
    if numbers:
        lake = read_lake(spark, lake_path).where(_partition_number().isin(numbers))
        placed = lake.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
        placed = placed.join(bounded_broadcast(loose.select("file", "before")), "file")
        _change(lake_path, placed.withColumn("_file", F.floor((F.col("before") + F.col("place")) / max_rows)), partitions, max_rows)
    none = F.lit(0).cast("long")
    before = files.select(*LAKE_PARTITIONS, "rows", F.lit(1).alias("files_before"), none.alias("files_after"))
    after = data_files(read_lake(spark, lake_path)).select(*LAKE_PARTITIONS, none.alias("rows"), none.alias("files_before"), F.lit(1).alias("files_after"))
    return before.unionByName(after).groupBy(*LAKE_PARTITIONS).agg(*(F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")))


def _follow(warehouse: Warehouse, lake_path: str) -> DataFrame:
    """Load the days of changes that the warehouse hasn't followed yet; returns a row for each."""
    spark = warehouse.spark
    waiting = _open(spark, lake_path, "warehouse").where("facts_before is not null").withColumn("day", partition_date()).checkpoint(eager=True)
    result = spark.createDataFrame([], "day date, staged_before bigint, staged_after bigint, facts_before bigint, facts_after bigint")
    days = [r["day"] for r in waiting.where("day is not null").select("day").distinct().collect()]
    if days:
        log = warehouse.load_days(lake_path, days, allow_empty=True).log
        log = log.select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), F.col("facts").alias("facts_after"))
        staged = F.col("rows_before").alias("staged_before"), F.col("rows_after").alias("staged_after")
        result = waiting.join(log, "day").select("day", *staged, "facts_before", "facts_after")
    keys = [r["key"] for r in waiting.select("key").distinct().collect()]
    if keys:
        _mark(spark, lake_path, keys, "warehouse")
    return result


def _compare(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows per partition in two versions of some months, and whether they ``changed``.

    Partitions with different counts or hashes differ; only the rows of the others have to be brought together and compared.
    """
    both = new.withColumn("old", F.lit(False)).unionByName(old.withColumn("old", F.lit(True)))
    mixed = F.xxhash64(*LAKE.fieldNames())
    partitions = both.groupBy(*LAKE_PARTITIONS).agg(
        F.count_if("old").alias("rows_before"), F.count_if(~F.col("old")).alias("rows_after"), F.bit_xor(mixed).alias("difference")
    ).withColumn("differs", (F.col("rows_before") != F.col("rows_after")) | (F.col("difference") != 0)).checkpoint(eager=True)
    alike = [r[0] for r in partitions.where("not differs").select(_partition_number()).collect()]
    if not alike:
        return partitions.withColumn("changed", F.lit(True))
    rows = both.where(_partition_number().isin(alike)).groupBy(*LAKE.fieldNames()).agg(F.sum(F.when(F.col("old"), 1).otherwise(-1)).alias("more"))
    changed = rows.where("more != 0").select(_partition_number().alias("number")).distinct()
    return partitions.join(changed, _partition_number() == F.col("number"), "left").withColumn("changed", F.col("differs") | F.col("number").isNotNull())


def replace_months(
    warehouse: Warehouse, lake_path: str, revised: DataFrame, year: int, months: Sequence[int], max_rows: int = MAX_ROWS
) -> DataFrame:
    """Replace all lake rows of some months by ``revised``, and load the days again whose rows changed.

    ``revised`` has the columns of the lake; its rows of other months aren't used. Returns a row per loaded day: its staged rows and
    facts before and after. Partitions are compared row by row, repeated rows counted, so the same files given again change nothing.
    A run that stopped after it changed the lake is completed by the next, which reports its days too.
    """
    spark, lake_path = warehouse.spark, lake_path.rstrip("/")
    ensure_checkpoint_dir(spark)
    finish_changes(spark, lake_path)
    left_over = _follow(warehouse, lake_path)
    chosen = (F.col("year") == year) & F.col("month").isin(list(months))
    new = revised.where(chosen).select(*LAKE.fieldNames())
    partitions = _compare(new, read_lake(spark, lake_path).where(chosen))
    changed = partitions.where("changed").withColumn("day", partition_date()).checkpoint(eager=True)
    if changed.isEmpty():
        return left_over
    days: list[dt.date] = sorted(r["day"] for r in changed.where("day is not null").select("day").collect())
    if days:
        facts = warehouse.facts_per_day(days).select(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), "fact_rows")
        changed = changed.join(facts, "day", "left")
    else:
        changed = changed.withColumn("fact_rows", F.lit(0))
    changed = changed.withColumn("facts_before", F.coalesce("fact_rows", F.lit(0)).cast("long")).checkpoint(eager=True)
    # At most 32 partitions a month.
    files = changed.select(_partition_number().alias("partition"), F.ceil(F.col("rows_after") / max_rows).alias("files"))
    rows = new.withColumn("partition", _partition_number()).join(F.broadcast(files), "partition")
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("files")))
    _change(lake_path, rows, changed, max_rows)
    return _follow(warehouse, lake_path).unionByName(left_over)
