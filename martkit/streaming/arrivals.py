"""Structured Streaming jobs: the lake, running port counts and the port dimension.

Progress and state live in each query's checkpoint folder, so a stopped job restarted with
the same folders continues where it stopped: the file sink commits each micro-batch exactly
once, counts are kept in the state store, and dimension batches are written under their batch
ID so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martkit.plans import dimensions as dims
from martkit.plans.lake import batch_rows, clean_arrivals
from martkit.schema import DIM_PORTS, LAKE, LAKE_PARTITIONS, RAW_ARRIVALS

#: Size of the raw files that one micro-batch takes.
BATCH_BYTES = 2 << 30


def read_raw_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Raw arrival files (Parquet) as a stream; new files in ``source`` are picked up in order.

    Every micro-batch has a fixed cost, for its state and its commits. So a batch takes as many files as
    ``bytes_per_batch`` allows, at least one, unless ``files_per_batch`` sets their number.
    """
    reader = spark.readStream.schema(RAW_ARRIVALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(source)


def stream_to_lake(raw_stream: DataFrame, lake_path: str, checkpoint: str, files_per_day: int = 8) -> StreamingQuery:
    """Clean streamed raw records and append them to the lake, partitioned by day.

    The Parquet file sink records committed batches in the lake's metadata log, so each input
    row is written exactly once even across restarts; readers of the lake see only committed
    files. Rows of any arrival date are written, however late. A batch's rows of one day go to at
    most ``files_per_day`` tasks, so a large batch doesn't leave a file per input task and day.
    """
    lake_rows = clean_arrivals(raw_stream).select(*LAKE.fieldNames(), (F.spark_partition_id() % files_per_day).alias("_spread"))
    return (
        lake_rows.repartition(*LAKE_PARTITIONS, "_spread").drop("_spread").writeStream.format("parquet")
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*LAKE_PARTITIONS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_stream_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read a lake written by the streaming sink (only committed files)."""
    return spark.read.schema(LAKE).parquet(lake_path).select(*LAKE.fieldNames())


_COUNTS = T.StructType(
    [
        T.StructField("arrival_date", T.DateType()),
        T.StructField("port_code", T.StringType()),
        T.StructField("arrivals", T.LongType()),
        T.StructField("era", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_daily_port_counts(raw_stream: DataFrame, output: str, checkpoint: str, batches_per_era: int = 100) -> StreamingQuery:
    """Keep running arrival counts per arrival date and port from streamed records.

    No watermark: a record is counted however late it comes. The state holds one count per
    (date, port), a set bounded by the calendar and the port list. Each micro-batch writes the
    counts it changed under its batch ID (a replayed batch rewrites the same folder); the
    current count of a key is the one from its latest batch. Every ``batches_per_era`` batches, all
    counts so far are written once more, and readers need no folders from before that.
    Keep ``batches_per_era`` when restarting from a checkpoint.
    """
    spark = raw_stream.sparkSession
    lake_rows = clean_arrivals(raw_stream).where(F.col("arrival_date").isNotNull())
    counts = lake_rows.groupBy("arrival_date", "port_code").agg(F.count(F.lit(1)).alias("arrivals"))

    def write(batch: DataFrame, batch_id: int) -> None:
        era, place = divmod(batch_id, batches_per_era)
        if era and not place:
            before = read_port_counts(spark, output, before_era=era)
            before.write.mode("overwrite").parquet(f"{output}/era={era}/batch_id={batch_id - 1}")
        batch.write.mode("overwrite").parquet(f"{output}/era={era}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_port_counts(spark: SparkSession, output: str, before_era: int | None = None) -> DataFrame:
    """The current counts: for every key, the value from the latest batch that changed it."""
    updates = spark.read.schema(_COUNTS).option("basePath", output).parquet(output)
    if before_era is not None:
        updates = updates.where(F.col("era") < before_era)
    newest = updates.agg(F.max("era")).first()[0]
    return updates.where(F.col("era") == F.lit(newest)).groupBy("arrival_date", "port_code").agg(
        F.max_by("arrivals", "batch_id").alias("arrivals")
    )


_DIM_WITH_BATCH = T.StructType(DIM_PORTS.fields + [T.StructField("batch_id", T.LongType())])


def read_port_dimension(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The streamed port dimension (optionally only rows of batches before ``before_batch``)."""
    df = spark.read.schema(_DIM_WITH_BATCH).option("basePath", path).parquet(path)
    if before_batch is not None:
        df = df.where(F.col("batch_id") < before_batch)
    return df.select(*DIM_PORTS.fieldNames())


def stream_new_ports(
    lake_stream: DataFrame,
    port_codes: DataFrame,
    city_latest: DataFrame,
    dim_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Insert newly seen ports into the port dimension as lake rows stream in.

    Each micro-batch computes its new ports against the rows of earlier batches only, so a
    replayed batch yields the same rows and IDs, and overwrites its own folder. Fed in
    ascending arrival-date order, the result equals the batch port dimension.
    """
    spark = lake_stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        existing = read_port_dimension(spark, dim_path, before_batch=batch_id)
        new = dims.new_ports(batch_rows(batch), port_codes, city_latest, existing)
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{dim_path}/batch_id={batch_id}"
        )

    return (
        lake_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def initialize_port_dimension(spark: SparkSession, dim_path: str) -> None:
    """Create an empty streamed port dimension."""
    spark.createDataFrame([], _DIM_WITH_BATCH).write.mode("overwrite").partitionBy("batch_id").parquet(dim_path)


__all__ = [
    "initialize_port_dimension",
    "read_port_counts",
    "read_port_dimension",
    "read_raw_stream",
    "read_stream_lake",
    "stream_daily_port_counts",
    "stream_new_ports",
    "stream_to_lake",
]
