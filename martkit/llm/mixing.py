"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a share of a word budget, at most ``max_ratio`` times what it holds; what a full
source can't take goes to the others by weight.  A document of a source with target ratio r is due r
copies: the whole part is taken, and the fraction is rounded so that the source's total is kept.
Documents meet in pairs.  Word mass moves at random from one to the other until one fraction is
0 or 1; the other document meets the next.  What is left of each bounded group meets the rest of
other groups in the next level of a reduction tree, so each source ends within one document of its target, and each
document keeps its expected number of copies.

Random numbers are hashes of the seed and the document, so reruns agree.  Null and empty texts
have no words and get the whole part of their copies.  Equal rows of one source are one unit and
are all taken alike.  Everything is DataFrame expressions; groups hold about ``GROUP`` units
whatever a source's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import ensure_checkpoint_dir

GROUP = 64
#: A fraction this close to 0 or 1 is a rounding error of the arithmetic.
EDGE = 1e-9
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, *, share: float = 1.5, max_ratio: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources are filled in order of their room for each unit of weight; one is full when an even
    share of what is left, by weight, exceeds its room.  The table has a row for each source.
    """
    room = max_ratio * F.col("source_size")
    order = Window.orderBy(room / F.col("weight"), "weight", F.xxhash64("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / weight_left
    filled = sources.withColumn("weight", F.col("weight").cast("double")).withColumns({"_level": level, "_full": room <= F.col("weight") * level})
    even = F.min(F.when(~F.col("_full"), F.struct(room / F.col("weight"), "_level"))).over(every)["_level"]
    target = F.when(F.col("_full"), room).otherwise(F.col("weight") * even)
    return filled.withColumn("target", target.cast("double")).drop("_level", "_full")


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _meet(a: Column, b: Column) -> Column:
    """Move word mass between two units until one fraction is 0 or 1; returns both fractions."""
    mass_a, mass_b = a["p"] * a["size"], b["p"] * b["size"]
    room_a, room_b = a["size"] - mass_a, b["size"] - mass_b
    to_b, to_a = F.least(mass_a, room_b), F.least(mass_b, room_a)
    moved = F.struct(to_a.alias("to_a"), to_b.alias("to_b"))

    def settle(mass: Column, size: Column) -> Column:
        p = mass / size
        return F.when(p < EDGE, 0.0).when(p > 1 - EDGE, 1.0).otherwise(p)

    def move(m: Column) -> Column:
        by = F.when(b["u"] * (m["to_a"] + m["to_b"]) < m["to_a"], -m["to_b"]).otherwise(m["to_a"])
        return _let(by, lambda x: F.struct(settle(mass_a + x, a["size"]).alias("a"), settle(mass_b - x, b["size"]).alias("b")))

    return _let(moved, move)


def _open(unit: Column) -> Column:
    return (unit["p"] > 0) & (unit["p"] < 1)


def _reduce(units: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: fold each group's units pair by pair.

    A group leaves one unit at most, so each level has a ``GROUP``-th of the groups of the level below.
    """
    groups = F.ceil(F.col("source_units") / GROUP ** (level + 1))
    fields = ["id", "size", "p", "u"]
    drawn = units.withColumn("u", _uniform(F.lit(seed), F.lit(level), "id"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(-1 - level), "id"), groups)
    grouped = drawn.groupBy("source", "source_units", bucket.alias("bucket")).agg(F.sort_array(F.collect_list(F.struct("u", "id", "size", "p"))).alias("units"))

    def pack(unit: Column, p: Column | None = None) -> Column:
        return F.struct(*(((p if f == "p" and p is not None else unit[f]).alias(f)) for f in fields))

    def step(state: Column, unit: Column) -> Column:
        def after(ps: Column) -> Column:
            a, b = pack(state["rest"], ps["a"]), pack(unit, ps["b"])
            return _let(F.struct(a.alias("a"), b.alias("b")), lambda t: F.when(_open(t["a"]), F.struct(t["a"].alias("rest"), F.concat(state["done"], F.array(t["b"])).alias("done")))
                        .otherwise(F.struct(t["b"].alias("rest"), F.concat(state["done"], F.array(t["a"])).alias("done"))))

        return F.when(
            _open(state["rest"]),
            _let(_meet(state["rest"], unit), after),
        ).otherwise(F.struct(pack(unit).alias("rest"), F.concat(state["done"], F.array(state["rest"])).alias("done")))

    first = F.struct(pack(F.col("units")[0]).alias("rest"), F.filter(F.transform("units", lambda x: pack(x)), lambda _: F.lit(False)).alias("done"))
    folded = grouped.select("source", "source_units", F.aggregate(F.slice("units", 2, F.size("units")), first, step).alias("state"))
    return folded.select("source", "source_units", F.inline(F.concat("state.done", F.array("state.rest")))).drop("u")


def round_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round the fractions ``p`` of (id, source, source_units, size, p) to 0 or 1.

    Each source keeps its sum of ``p * size`` but for one unit; ``source_units`` is its number of units or more.
    """
    ensure_checkpoint_dir(units.sparkSession)
    most = units.agg(F.max("source_units")).first()[0] or 0
    units, done, level = units.withColumn("size", F.col("size").cast("double")), [], 0
    while level == 0 or most > GROUP**level:
        # The next level reads what is left of this one, so its result is stored rather than folded again.
        folded = _reduce(units, level, seed).checkpoint()
        still = (F.col("p") > 0) & (F.col("p") < 1)
        done.append(folded.where(~still))
        units, level = folded.where(still), level + 1
    drawn = _uniform(F.lit(seed), F.lit(-level), "id")
    rounded = units.withColumn("p", F.when(drawn < F.col("p"), 1.0).otherwise(0.0))
    for part in done:
        rounded = rounded.unionByName(part)
    return rounded.drop("source_units")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    share: float = 1.5,
    max_ratio: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Number of ``copies`` of each unit: (doc_id, source, digest, size, source_size, target, copies, rows).

    ``weights`` has ``source`` and ``weight``; a null source is a source.  ``digest`` hashes the
    text, so documents that share an id stay apart; ``rows`` counts the equal rows of a unit.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("digest"), size.alias("size"))
    rows = rows.groupBy("doc_id", "source", "digest").agg(F.max("size").alias("size"), F.count("*").alias("rows")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("source_units"))
    same = F.col("s.source").eqNullSafe(F.col("w.source"))
    weighed = sizes.alias("s").join(weights.alias("w"), same).select("s.*", "w.weight")
    targets = source_targets(weighed, share=share, max_ratio=max_ratio)

    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(max_ratio))).otherwise(0.0)
    due = rows.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    due = due.select("r.*", "t.source_size", "t.source_units", "t.target", ratio.alias("ratio"))
    whole = F.floor(F.col("ratio") + EDGE)
    due = due.withColumns({"whole": whole, "p": F.greatest(F.col("ratio") - whole, F.lit(0.0)), "id": F.struct("doc_id", "digest")})
    fractional = (F.col("p") > EDGE) & (F.col("size") > 0)
    units = due.where(fractional).select(
        F.struct("doc_id", "digest", "whole", "rows", "source_size", "target").alias("id"), "source", "source_units", (F.col("size") * F.col("rows")).alias("size"), "p"
    )
    rounded = round_copies(units, seed).select("source", "size", "id.*", (F.col("id.whole") + F.col("p")).cast("long").alias("copies"))
    rounded = rounded.withColumn("size", (F.col("size") / F.col("rows")).cast("long"))
    columns = ["doc_id", "source", "digest", "size", "source_size", "target", "copies", "rows"]
    return rounded.select(columns).unionByName(due.where(~fractional).withColumn("copies", F.col("whole").cast("long")).select(columns))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), source: str = "source") -> DataFrame:
    """Weights that repeat over the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    of = F.array(*(F.lit(float(w)) for w in cycle))
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", of[rank % len(cycle)])


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_sources(docs, cyclic_weights(docs))
    taken = mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rows")
    return taken.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("_row", "rows")


def take_mixture(docs: DataFrame) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mix_sources(docs, cyclic_weights(docs)).where("copies > 0").select("doc_id", "source", "digest", "copies").alias("m")
    keyed = docs.select("doc_id", "source", F.xxhash64("text").alias("digest"), F.struct(*docs.columns).alias("row")).alias("d")
    same = (F.col("d.digest") == F.col("m.digest")) & F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.source").eqNullSafe(F.col("m.source"))
    taken = keyed.join(mixed, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("m.copies"))))
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns))
