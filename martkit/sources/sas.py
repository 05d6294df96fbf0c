"""Read statistical-package files (SAS7BDAT or XPORT) on the cluster, one task per file.

The list of files becomes a small DataFrame with one row per partition; each task decodes its
own file with pandas' reader in chunks and hands Arrow batches back to Spark, so no file passes
through the driver and files decode in parallel. Decoded columns are conformed to a declared
schema, so every file yields the same table whatever its own column types.

Executors must be able to open the paths (a shared file system mounted on every node). SAS
missing values come back as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.schema import RAW_ARRIVALS

# The value pandas gives the all-zero IBM float of transport files (16 ** -65); it means 0.
IBM_ZERO_AS_DECODED = 16.0 ** -65

# Rows decoded per chunk; bounds each task's memory whatever the file size.
CHUNK_ROWS = 20_000

# Bytes of a file that one row hands to its decoder. Some thousand rows make an Arrow batch, so these are small.
SLICE_BYTES = 8 << 10


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths of the files matching a path or glob (a directory lists its files)."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def _decoder(columns: list[tuple[str, bool]], file_format, chunk_rows: int, encoding, sliced: bool = False):
    """The per-task decoding function; self-contained so executors need only pandas and numpy."""

    def decode(batches):
        import tempfile

        import numpy as np
        import pandas as pd

        def conform(chunk):
            lower = {c.lower(): c for c in chunk.columns}
            out = {}
            for name, is_text in columns:
                src = lower.get(name.lower())
                col = chunk[src] if src is not None else pd.Series([None] * len(chunk), dtype=object)
                if is_text:
                    col = col.map(lambda v: v.decode("latin-1") if isinstance(v, bytes) else v)
                    col = col.astype(object).where(col.notna(), None)
                else:
                    # A SAS missing value is NULL (the format has no separate NaN).
                    col = pd.to_numeric(col, errors="coerce").astype(np.float64)
                    # pandas decodes the all-zero transport float as 16 ** -65, not 0.
                    col = col.where(col.abs() != IBM_ZERO_AS_DECODED, 0.0).astype("Float64")
                out[name] = col.reset_index(drop=True)
            return pd.DataFrame(out)

        def rows(source):
            with pd.read_sas(source, format=file_format, chunksize=chunk_rows, encoding=encoding) as reader:
                for chunk in reader:
                    yield conform(chunk)

        if not sliced:
            for batch in batches:
                for path in batch["path"]:
                    yield from rows(path[len("file:"):] if path.startswith("file:") else path)
            return
        # The slices of a file come in order, the last one marked; they are put together on the task's own disk.
        whole = tempfile.TemporaryFile()
        for batch in batches:
            for part, last in zip(batch["part"], batch["last"]):
                whole.write(part)
                if last:
                    whole.seek(0)
                    yield from rows(whole)
                    whole.close()
                    whole = tempfile.TemporaryFile()
        whole.close()

    return decode


def read_sas_files(
    spark: SparkSession,
    paths: Sequence[str] | str,
    schema: T.StructType = RAW_ARRIVALS,
    file_format: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
    encoding: str | None = None,
) -> DataFrame:
    """Decode SAS files into one DataFrame with ``schema`` (numeric columns as doubles).

    ``paths`` is a list of files, or a path or glob to list. ``file_format`` is 'sas7bdat' or
    'xport' (default: from the file name). Columns missing from a file come back NULL.
    """
    if isinstance(paths, str):
        files = list_files(spark, paths)
    else:
        files = spark.createDataFrame([(p,) for p in paths], "path string")
    count = files.count()
    if count == 0:
        return spark.createDataFrame([], schema)
    # Round-robin from a single partition puts exactly one file in each task.
    listing = files.coalesce(1).repartition(count)

    columns = [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields]
    return listing.mapInPandas(_decoder(columns, file_format, chunk_rows, encoding), schema)


def read_sas_contents(
    files: DataFrame, content: str = "content", schema: T.StructType = RAW_ARRIVALS, file_format: str = "sas7bdat", encoding: str = "utf-8"
) -> DataFrame:
    """Decode whole SAS files held in a binary column, one task per file.

    The files come from a table that Spark reads, so they can lie in any store. Blank text is NULL.
    A file reaches its decoder in slices, so the decoder's memory doesn't grow with the file.
    """
    columns = [(f.name, isinstance(f.dataType, T.StringType)) for f in schema.fields]
    opened = files.select(F.col(content).alias("file")).repartition(max(1, files.count()))

    def cut(file):
        count = F.greatest(F.ceil(F.length(file) / SLICE_BYTES), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), count), lambda i: F.struct(
            F.substring(file, (i - 1) * SLICE_BYTES + 1, F.lit(SLICE_BYTES)).alias("part"), (i == count).alias("last")
        ))

    # Reading a binary column copies it. As an element of an array it is read once, not once for each slice.
    slices = F.flatten(F.transform(F.array("file"), cut))
    decoded = opened.select(F.inline(slices)).mapInPandas(_decoder(columns, file_format, CHUNK_ROWS, encoding, sliced=True), schema)
    return decoded.select(*(F.nullif(F.col(n), F.lit("")).alias(n) if text else F.col(n) for n, text in columns))
