"""Approximate aggregates and sampling over the raw records, the lake and the facts.

Each estimate states its error: distinct counts use a HyperLogLog sketch with a relative standard
error under 1%, quantiles use Spark's percentile sketch with a rank error of 1/10000, and heavy
hitters are counted exactly with a map-side combined aggregate (exact counts satisfy any
error bound and cost one partial aggregate per task, since ports are a bounded code list).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.schema import LAKE_PARTITIONS

# Registers of the distinct-count sketch, as a power of two: a relative standard error under 1%.
DISTINCT_LG_K = 15
# Accuracy parameter of percentile_approx; the rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Draws that a sample can choose from in each group, and equal rows that are numbered at once.
DRAWS = 4
COPY_BLOCK = 10_000


def approx_distinct_admissions_per_port(raw: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null admission numbers per port code (NULL port one group), in one scan.

    The sketch keeps small sets as lists of hashes, so they are counted all but exactly.
    """
    hashed = F.when(F.col("admnum").isNotNull(), F.xxhash64("admnum"))
    est = raw.groupBy("i94port").agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).alias("n"))
    return est.select("i94port", F.coalesce("n", F.lit(0)).cast("double").alias("distinct_admissions"))


def approx_stay_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of stay length per visa category (stays of 0 days or more)."""
    stay = (F.col("depdate") - F.col("arrdate")).alias("stay")
    stays = facts.select("visa_category", stay).where(F.col("stay") >= 0)
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    per = stays.groupBy("visa_category").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return per.select(
        "visa_category",
        "trips",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def heavy_hitter_ports(lake: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Port codes holding at least ``threshold`` of all lake rows, with their counts."""
    per = lake.groupBy("port_code").agg(F.count(F.lit(1)).alias("_n"))
    # One row per port code (a bounded list): the total is a window over the aggregate.
    per = per.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    hot = per.where(F.col("port_code").isNotNull() & (F.col("_n") >= F.col("_total") * threshold))
    return hot.select("port_code", F.col("_n").cast("double").alias("est_arrivals"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, by: Sequence[str] = LAKE_PARTITIONS) -> DataFrame:
    """Keep each row with probability ``fraction``, separately in each group of ``by``.

    A row is drawn by a hash of the seed, its values and its number among equal rows, so the sample does not depend on how
    the files are laid out. Each group takes the first of ``DRAWS`` draws whose size is within three standard deviations.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPY_BLOCK))))
    rest = F.least(F.lit(COPY_BLOCK).cast("long"), F.col("_n") - F.col("_block") * COPY_BLOCK)
    copies = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), rest)))

    def drawn(draw: F.Column) -> F.Column:
        value = F.xxhash64(F.lit(seed), draw, *df.columns, "_block", "_copy")
        return F.pmod(value, F.lit(1 << 40)) < int(fraction * (1 << 40))

    sizes = copies.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *(F.count_if(drawn(F.lit(i))).alias(f"_size_{i}") for i in range(DRAWS)))
    expected = F.col("_rows") * fraction
    fits = [F.when(F.abs(F.col(f"_size_{i}") - expected) <= 3 * F.sqrt(expected * (1 - fraction)), F.lit(i)) for i in range(DRAWS)]
    chosen = sizes.select(*(F.col(c).alias(f"_by_{c}") for c in by), F.coalesce(*fits, F.lit(0)).alias("_draw"))
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    return copies.join(chosen, same).where(drawn(F.col("_draw"))).select(*df.columns)


def stay_quantile_check(facts: DataFrame) -> DataFrame:
    """Exact rank bounds of stays, for testing the quantile estimates."""
    stay = (F.col("depdate") - F.col("arrdate")).alias("stay")
    stays = facts.select("visa_category", stay).where(F.col("stay") >= 0)
    per = stays.groupBy("visa_category", "stay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("visa_category").orderBy("stay").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("at_most", F.sum("n").over(w)).withColumn("below", F.col("at_most") - F.col("n"))
