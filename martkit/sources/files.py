"""File sources and sinks: delimited text, Parquet staging, partitioned lakes and snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.schema import conform
from martkit.session import tasks_for


# A text that no file holds.
NO_TEXT = "\u0001"


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read headed CSV and infer column types (one extra pass over the file)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep, escape='"')


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    delimiter: str = ",",
) -> DataFrame:
    """Read a headed delimited file, binding fields to ``schema`` by position.

    Quoting uses '"' with doubled quotes inside fields; an empty unquoted field is NULL. Any line
    with a wrong field count or an unparsable value makes the read fail (FAILFAST), and every
    column is parsed whatever a later query selects.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("columnPruning", False)
        # Without a null marker of its own, Spark also reads a quoted empty text as NULL.
        .option("nullValue", NO_TEXT)
        .csv(path)
    )


def stage_delimited(
    spark: SparkSession,
    path: str,
    target_path: str,
    schema: T.StructType,
    delimiter: str = ",",
    truncate: bool = False,
    file_schema: T.StructType | None = None,
) -> DataFrame:
    """Stage a delimited lookup file into a typed Parquet table.

    Fields are read by position with ``file_schema`` (default ``schema``), conformed to
    ``schema``, and written in one job, so a malformed row fails the load before anything is
    committed. ``truncate`` replaces the table's contents; otherwise rows are appended.
    Returns the staged table read back.
    """
    raw = read_delimited(spark, path, file_schema or schema, delimiter)
    staged = conform(raw.toDF(*[f.name for f in schema.fields]), schema)
    staged.write.mode("overwrite" if truncate else "append").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)


def stage_parquet(
    spark: SparkSession,
    path: str,
    target_path: str,
    schema: T.StructType,
    truncate: bool = False,
) -> DataFrame:
    """Stage a Parquet path into a typed table, replacing or appending; nothing passes the driver."""
    staged = conform(spark.read.parquet(path), schema)
    staged.write.mode("overwrite" if truncate else "append").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)


def bulk_stage(
    spark: SparkSession,
    uri: str,
    target_path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Stage any Hadoop URI in the given format (csv, json, parquet, orc ...) into a typed table.

    A malformed row of a text format fails the load before anything is committed.
    """
    strict = {"mode": "FAILFAST", "columnPruning": "false"} if fmt.lower() in ("csv", "json") else {}
    reader = spark.read.format(fmt).options(**{**strict, **(options or {})})
    if fmt.lower() in ("csv", "json", "text"):
        reader = reader.schema(schema)
    staged = conform(reader.load(uri), schema)
    staged.write.mode("overwrite" if truncate else "append").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "replace",
    num_partitions: int | None = None,
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    ``mode='replace'`` overwrites only the partitions present in ``df`` (dynamic partition
    overwrite); ``mode='append'`` adds files and never replaces anything.

    The rows of each partition are counted first, and all rows are dealt out in equal shares, partition after partition: each
    output task then holds a contiguous slice of few partitions, so the file count stays proportional to the
    data, and a very large partition is spread over several tasks instead of one. The number
    of tasks is ``num_partitions``, by default the session's shuffle partitions, or more so that each can sort its share in memory.
    """
    cols = list(partition_cols)
    before = F.sum("_rows").over(Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1))
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")).select(*cols, "_rows", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row for every folder that is written.
    folders = counts.collect()
    every = sum(r["_rows"] for r in folders)
    parts = num_partitions or tasks_for(df.sparkSession, every)
    known = df.sparkSession.createDataFrame(folders, counts.schema).withColumnsRenamed({c: f"_of_{c}" for c in cols})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cols))
    # A hash of each row's position in its input task: exact copies of a row get different
    # values, so even a record repeated very many times is split over tasks. Positions are
    # fixed for a given input, so a rerun of a task places its rows the same way.
    place = F.col("_before") + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("_rows"))
    dealt = df.join(F.broadcast(known), same).repartitionById(parts, F.floor(place * parts / max(every, 1)).cast("int"))
    writer = dealt.select(*df.columns).write.partitionBy(*cols)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def read_months(spark: SparkSession, root: str, year: int, months: Sequence[int], schema: T.StructType) -> DataFrame:
    """The Parquet files of chosen months as one table; month m lies in ``<root>/<year>-<mm>``.

    Columns are matched by name, whatever their order in a month's files: one that a month lacks is NULL, others are left out.
    Other months aren't touched. Fails when a chosen month has no files.
    """
    folders = [f"{root.rstrip('/')}/{year}-{month:02d}" for month in sorted(set(months))]
    # A missing folder fails here; one without data files is found by the list of those to read.
    table = spark.read.schema(schema).parquet(*folders)
    files = table.inputFiles()
    missing = [f for f in folders if not any(f"{f.rsplit('/', 1)[1]}/" in name for name in files)]
    if missing:
        raise FileNotFoundError(f"no files for {', '.join(missing)}")
    return table


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet dataset with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        *[f.name for f in schema.fields]
    )
