"""Data quality checks for tables without database constraints.

Every check runs as Spark aggregates and returns a small DataFrame with one row per checked
item and a ``passed`` flag; ``require`` turns a failed check into an exception.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.schema import CONSTRAINTS, FOREIGN_KEYS, TableConstraints


class CheckFailed(ValueError):
    """A data quality check did not pass."""


def run_check(
    spark: SparkSession,
    query: str | DataFrame,
    predicate: Callable[[Any], bool],
    name: str = "check",
) -> DataFrame:
    """Run a check query and test the first value of its first row with ``predicate``.

    Raises ``ValueError`` when the query returns no rows or no columns, or when the predicate is
    false. Returns one row (check, observed, passed) otherwise.
    """
    df = spark.sql(query) if isinstance(query, str) else query
    if not df.columns:
        raise ValueError(f"{name}: the check query returned no columns")
    row = df.limit(1).collect()
    if not row:
        raise ValueError(f"{name}: the check query returned no rows")
    observed = row[0][0]
    if not predicate(observed):
        raise ValueError(f"{name}: check failed, observed {observed!r}")
    return spark.createDataFrame([(name, str(observed), True)], "check string, observed string, passed boolean")


def require(result: DataFrame, what: str = "check") -> DataFrame:
    """Raise ``CheckFailed`` if any row of a check result did not pass; return it otherwise."""
    failed = result.where(~F.col("passed")).limit(20).collect()
    if failed:
        raise CheckFailed(f"{what} failed: {[r.asDict() for r in failed]}")
    return result


def check_not_empty(staged_counts: DataFrame) -> DataFrame:
    """Days whose staged partition must hold rows: (day, staged_rows) with ``passed``."""
    return staged_counts.withColumn("passed", F.col("staged_rows") > 0)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def describe_columns(df: DataFrame) -> DataFrame:
    """A row for each column: its type, the table's rows, its nulls and its exact number of different values.

    Each column is read and grouped by itself, so a task holds the different values of one column and never whole rows.
    """
    parts = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f.name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        null_rows = F.sum(F.when(F.col("_value").isNull(), F.col("_rows")))
        parts.append(values.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.coalesce(null_rows, F.lit(0)).alias("null_rows"), F.count("_value").alias("distinct_values")
        ).select(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), "rows", "null_rows", "distinct_values"))
    return _union(parts)


def check_unique_keys(tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints] = CONSTRAINTS) -> DataFrame:
    """Primary and unique keys: key values held by more than one row.

    NULLs are exempt from unique keys; in a primary key any NULL counts as one duplicate.
    One aggregate per key; the key groups are combined map-side.
    """
    parts = []
    for table, spec in constraints.items():
        df = tables[table]
        for key, primary in [(spec.primary_key, True)] + [(k, False) for k in spec.unique_keys]:
            cols = list(key)
            non_null = F.lit(True)
            for c in cols:
                non_null = non_null & F.col(c).isNotNull()
            per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.first(non_null).alias("_full"))
            dup = per.agg(
                F.count_if(F.col("_full") & (F.col("_n") > 1)).alias("_dups"),
                F.max((~F.col("_full")).cast("int")).alias("_nulls"),
            )
            extra = F.coalesce(F.col("_nulls"), F.lit(0)) if primary else F.lit(0)
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit(", ".join(cols)).alias("key_columns"),
                    (F.coalesce(F.col("_dups"), F.lit(0)) + extra).cast("long").alias("duplicate_keys"),
                )
            )
    return _union(parts).withColumn("passed", F.col("duplicate_keys") == 0)


def check_foreign_keys(tables: Mapping[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Child rows with a non-null key absent from the parent; a NULL child key passes."""
    parts = []
    for child, ccol, parent, pcol in foreign_keys:
        keys = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        kids = tables[child].select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
        orphans = kids.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(
            orphans.select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                F.col("orphan_rows").cast("long"),
            )
        )
    return _union(parts).withColumn("passed", F.col("orphan_rows") == 0)


def check_not_null(tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints] = CONSTRAINTS) -> DataFrame:
    """NULLs in required columns: one scan per table counts them all."""
    parts = []
    for table, spec in constraints.items():
        if not spec.not_null:
            continue
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null])
        entries = ", ".join(f"'{c}', `{c}`" for c in spec.not_null)
        parts.append(
            counts.selectExpr(f"stack({len(spec.not_null)}, {entries}) AS (column_name, null_rows)").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long")
            )
        )
    return _union(parts).withColumn("passed", F.col("null_rows") == 0)


def check_value_bounds(tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints] = CONSTRAINTS) -> DataFrame:
    """Non-null values over a declared text length, decimal precision or 32-bit integer range."""
    parts = []
    for table, spec in constraints.items():
        checks = {}
        for c, n in spec.text_limits.items():
            checks[c] = F.count_if(F.length(F.col(c)) > n)
        for c, (p, s) in spec.decimal_limits.items():
            checks[c] = F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull())
        for c in spec.int_columns:
            checks[c] = F.count_if(F.col(c).isNotNull() & F.col(c).cast("long").try_cast("int").isNull())
        if not checks:
            continue
        counts = tables[table].agg(*[v.alias(k) for k, v in checks.items()])
        entries = ", ".join(f"'{c}', `{c}`" for c in checks)
        parts.append(
            counts.selectExpr(f"stack({len(checks)}, {entries}) AS (column_name, violations)").select(
                F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long")
            )
        )
    return _union(parts).withColumn("passed", F.col("violations") == 0)
