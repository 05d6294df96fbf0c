"""Deliver a table to an external relational database through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch sent by each task.
BATCH_SIZE = 10_000


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` at ``url``; ``replace`` truncates it first, ``append`` adds rows.

    Replace keeps the target's definition (truncate instead of drop). ``num_partitions`` caps the
    number of concurrent connections.
    """
    writer_df = df.coalesce(num_partitions) if num_partitions else df
    opts = {"batchsize": str(BATCH_SIZE), **(properties or {})}
    if mode == "replace":
        writer_df.write.mode("overwrite").option("truncate", True).options(**opts).jdbc(url, table)
    elif mode == "append":
        writer_df.write.mode("append").options(**opts).jdbc(url, table)
    else:
        raise ValueError(f"unknown export mode {mode!r}")


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a database table back, for checking an export."""
    return spark.read.options(**(properties or {})).jdbc(url, table)
