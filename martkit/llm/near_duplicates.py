"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles; documents with fewer words than a shingle have one, all their
words.  Documents with equal sets form a class, and classes are compared:

- Each of ``TREES`` independent trees sends a class down a path of minwise tokens, the smallest shingles
  under random orders.  Two sets with similarity s take the same branch with probability s at each step.
- Classes meet from the second branching on.  In two turns, each class meets its nearest neighbours in nodes sorted by the next
  tokens of their paths, and the node's first class, and is compared with the one whose sketch is closest.  This connects most of a group with few comparisons.
- Then all classes of a node that aren't connected yet are compared, once for all nodes that they share, if it has at most ``SMALL_NODE`` of them.  Those of larger nodes, such as
  pages under one long notice, are joined by an exact prefix filter: sets that are similar enough share one of their rarest shingles,
  with enough shingles after it in both.  A shingle that very many sets have there is dealt in blocks over many tasks.
- Each class has a sketch, the parities of its shingles' counts in ``8 * SKETCH_BYTES`` bins.  Where two sketches differ, the sets do,
  so pairs with too many differences are left out without losing a link.
- The other pairs are confirmed on whole shingle sets: one for each class in the first turns, then all.
  A large group of near copies thus costs a few comparisons a member, not one for every pair.

Two sets at similarity 0.75 meet in the second branching of some tree with probability
1 - (1 - 0.75^2)^16, or 0.999998.  Texts without words, null ones included, are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from martkit.llm import text as tx
from martkit.llm.components import components
from martkit.session import scratch_path

SHINGLE = 5
PERCENT = 75
TREES = 16
STEPS = 4
#: In the first turns, one of so many neighbours is tried for each class, to connect most of a group with few comparisons.
FIRST_NEIGHBOURS = (4, 16)
#: Nodes of so many classes are compared whole; a shingle's sets are compared in blocks of this size.
SMALL_NODE = 512
SKETCH_BYTES = 128
#: Pairs that a task gathers before it hands them on.
PAIRS_HELD = 1 << 20
#: Two classes, and how far their sketches differ.
PAIRS = "a long, b long, distance long"

_ORDERS = np.random.default_rng(20).integers(1, 1 << 63, TREES * STEPS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: tx.Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """First index of each document's shingles, and their sorted distinct hashes."""
    lower = tx.LOWER[texts.data]
    words = tx.find_words(tx.Texts(lower, texts.offsets))
    hashes = tx.word_hashes(lower, words)
    of, count = words.document(), np.diff(words.first)
    at, value = tx.ngrams(words, hashes, size)
    document = of[at]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        whole = np.zeros(len(short), np.uint64)
        for j in range(n):
            whole = whole * np.uint64(31) + hashes[words.first[short] + j]
        document, value = np.concatenate([document, short]), np.concatenate([value, tx.mix(whole + np.uint64(n))])
    order = np.lexsort((value, document))
    document, value = document[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (document[1:] != document[:-1]) | (value[1:] != value[:-1])
    return np.searchsorted(document[new], np.arange(len(count) + 1)), value[new]


def sketches(first: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A row of bits for each set: whether it has an odd number of shingles in each bin."""
    bits = np.zeros((len(first) - 1) * SKETCH_BYTES // 8, np.uint64)
    bin_ = tx.mix(value) % np.uint64(8 * SKETCH_BYTES)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    np.bitwise_xor.at(bits, row * (SKETCH_BYTES // 8) + (bin_ >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bin_ & np.uint64(63)))
    return bits.reshape(-1, SKETCH_BYTES // 8)


def _signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(doc_id, digest, n_shingles, set_key, sketch, paths); a path is a node and the tokens below it."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    new = [StructField("n_shingles", LongType()), StructField("set_key", LongType()), StructField("sketch", BinaryType()), StructField("paths", ArrayType(LongType()))]

    def compute(_: pa.RecordBatch, texts: tx.Texts) -> list:
        first, value = shingles(texts, size)
        count = np.diff(first)
        used = np.flatnonzero(count)
        starts = first[used]
        key, paths = np.zeros(len(count), np.uint64), np.zeros((len(used), 2 * TREES), np.uint64)
        if len(used):
            key[used] = tx.mix(np.add.reduceat(tx.mix(value ^ np.uint64(0x5851F42D4C957F2D)), starts) + count[used].astype(np.uint64))
            token = lambda i: np.minimum.reduceat(value * _ORDERS[i], starts)
            for t in range(TREES):
                steps = [token(STEPS * t + s) for s in range(STEPS)]
                paths[:, 2 * t] = tx.mix(tx.mix(steps[0] + np.uint64(t)) + steps[1])
                paths[:, 2 * t + 1] = (steps[2] & np.uint64(0xFFFFFFFF00000000)) | (tx.mix(steps[3]) >> np.uint64(32))
        at = np.concatenate([[0], np.cumsum((count > 0) * 2 * TREES)]).astype(np.int32)
        ends = pa.py_buffer(np.arange(len(count) + 1, dtype=np.int32) * np.int32(SKETCH_BYTES))
        sketch = pa.BinaryArray.from_buffers(pa.binary(), len(count), [None, ends, pa.py_buffer(sketches(first, value))])
        return [count.astype(np.int64), key.view(np.int64), sketch, pa.ListArray.from_arrays(pa.array(at), pa.array(paths.ravel().view(np.int64)))]

    return tx.text_columns(rows, new, compute, carry=["doc_id", "digest"])


def _distinct_pairs(found: list[np.ndarray], one_each: bool = False) -> pa.RecordBatch:
    """Each pair once, or only the closest one of each ``b``."""
    a, b, distance = np.concatenate(found, 1)
    order = np.lexsort((a, distance, b))
    a, b, distance = a[order], b[order], distance[order]
    new = np.append(True, b[1:] != b[:-1])
    if not one_each:
        new[1:] |= a[1:] != a[:-1]
    return pa.RecordBatch.from_arrays([pa.array(c[new]) for c in (a, b, distance)], ["a", "b", "distance"])


def _meet(percent: int, near: int | None = None, once: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of unconnected classes that may be similar enough, from classes sorted by node.

    Each class meets the ``near`` ones before it and the node's first, and is paired with one of them; without ``near``, with all of its node
    that it may be linked to.  ``rest`` bounds how many shingles a class can share with others of the node.  With ``once``, a pair comes from the first
    node alone that its classes share of all their ``nodes``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.zeros(0, np.int64)] * 5 + [np.zeros((0, SKETCH_BYTES // 8), np.uint64), np.zeros((0, TREES), np.int64)]
        for batch in batches:
            held = len(rows[0])
            new = [batch.column(c).to_numpy() for c in ("node", "set_key", "root", "n_shingles", "rest")]
            new.append(tx.text_of(batch.column("sketch")).data.view(np.uint64).reshape(-1, SKETCH_BYTES // 8))
            new.append(batch.column("nodes").flatten().to_numpy().reshape(-1, TREES) if once else np.zeros((batch.num_rows, TREES), np.int64))
            rows = [np.concatenate(x) for x in zip(rows, new, strict=True)]
            node, item, root, size, rest, sketch, nodes = rows
            begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            head = np.repeat(begins, np.diff(np.append(begins, len(node))))
            at = np.arange(len(node))
            later, back, found, size_found = at[held:], 0, [], 0
            while len(later) and (near is None or back <= near):
                one, other = later - back if back else head[later], later
                back += 1
                later = later[later - head[later] >= back]
                apart = (root[one] != root[other]) & ((100 + percent) * np.minimum(rest[one], rest[other]) >= percent * (size[one] + size[other]))
                one, other = one[apart], other[apart]
                if once:
                    here = nodes[one, (nodes[one] == nodes[other]).argmax(1)] == node[one]
                    one, other = one[here], other[here]
                differ = np.bitwise_count(sketch[one] ^ sketch[other]).sum(1, dtype=np.int64)
                differ = np.maximum(differ, np.abs(size[one] - size[other]))
                close = (100 + percent) * differ <= (100 - percent) * (size[one] + size[other])
                one, other, differ = one[close], other[close], differ[close]
                found.append(np.stack([*np.sort([item[one], item[other]], axis=0), (differ << 32) // (size[one] + size[other])]))
                size_found += close.sum()
                if near is None and size_found > PAIRS_HELD:
                    yield _distinct_pairs(found)
                    found, size_found = [], 0
            if size_found:
                yield _distinct_pairs(found, one_each=near is not None)
            stay = at[head[-1] :] if near is None else np.union1d(head[-1:], at[-near:])
            rows = [x[stay] for x in rows]

    return run


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts_a in tx.slices(batch, "text_a"):
                sides = [shingles(t, size) for t in (texts_a, tx.text_of(part.column("text_b")))]
                counts = [np.diff(first) for first, _ in sides]
                rows = np.arange(part.num_rows)
                keys = np.concatenate([tx.mix(v + np.repeat(rows, n).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for (_, v), n in zip(sides, counts, strict=True)])
                row = np.concatenate([np.repeat(rows, n) for n in counts])
                order = np.argsort(keys, kind="stable")
                both = order[1:][keys[order[1:]] == keys[order[:-1]]]
                shared = np.bincount(row[both], minlength=part.num_rows)
                alike = 100 * shared >= percent * (counts[0] + counts[1] - shared)
                yield part.select(["a", "b"]).filter(pa.array(alike))

    return pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(shingle, set_key, n_shingles, rest): each set's rarest shingles, by which it meets every set that is similar enough.

    Shingles are ordered from rare to common.  ``rest`` counts those of the set from this one on, without any that only it has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in tx.slices(batch, "text"):
                first, value = shingles(own, size)
                count = np.diff(first)
                columns = [value.view(np.int64), np.repeat(part.column("set_key").to_numpy(), count), np.repeat(count, count)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "set_key", "n_shingles"])

    every = texts.select("set_key", "text").mapInArrow(run, "shingle long, set_key long, n_shingles long")
    # Read from a table, the counts leave the join free to split a very common shingle.
    shared = _stored(every.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-shingles")
    common_first = Window.partitionBy("set_key").orderBy(F.desc("sets"), F.desc("shingle"))
    ranked = every.join(shared, "shingle").withColumn("rest", F.row_number().over(common_first).cast("long"))
    return ranked.where(F.col("rest") * 100 >= F.col("n_shingles") * percent).drop("sets")


def _blocks(rare: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """(node, set_key, rest): blocks in which all unconnected sets meet that are similar enough and share a rare shingle."""
    rare = _stored(_with_roots(rare, roots), "rare-shingles")

    def enough(other: F.Column) -> F.Column:
        return F.col("rest") * (100 + percent) >= (F.col("n_shingles") + other) * percent

    # The smaller set of a pair has enough shingles left for another of its own size.
    smallest = F.min(F.when(enough(F.col("n_shingles")), F.col("n_shingles")))
    lists = rare.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("root").alias("low"), F.max("root").alias("high"), smallest.alias("smallest"))
    lists = _stored(lists.where("low < high and smallest is not null").select("shingle", "sets", "smallest"), "shingle-lists")
    met = rare.join(lists, "shingle").where(enough(F.col("smallest"))).withColumn("last", F.floor((F.col("sets") - 1) / SMALL_NODE))
    own = F.pmod(F.xxhash64("set_key"), F.col("last") + 1)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("last")), lambda k: F.xxhash64("shingle", F.least(own, k), F.greatest(own, k)))
    return met.select(F.explode(cells).alias("node"), "set_key", "rest")


def _with_roots(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each class's root, its own key if it isn't linked."""
    return classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, digest, n_shingles, component_id, kept) for every row.

    Documents are linked when their sets share ``percent`` of their union or more; a component's id is its smallest document id,
    and that document is kept.  ``digest`` hashes the text.  Null ids never name a component that has other ids.
    """
    signed = _stored(_signatures(docs, doc_id, text, shingle), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "digest")).alias("example"), *(F.any_value(c).alias(c) for c in ("n_shingles", "sketch", "paths"))
    )
    steps = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(F.col("paths")[2 * t].alias("node"), F.col("paths")[2 * t + 1].alias("below")))
    nodes = classes.select("set_key", F.inline(steps))
    shared = nodes.groupBy("node").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low < high")
    places = nodes.join(shared, "node", "left_semi").groupBy("set_key").agg(F.collect_list(F.struct("node", "below")).alias("places"))
    every_node = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.col("paths")[2 * t]).alias("nodes")
    meeting = _stored(classes.select("set_key", "example", "n_shingles", "sketch", every_node).join(places, "set_key"), "meeting-classes")

    wanted = meeting.select("set_key", "example.*").alias("w")
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text")).alias("d")
    same = (F.col("d.digest") == F.col("w.digest")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    texts = _stored(own.join(wanted, same).select("w.set_key", "d.text").dropDuplicates(["set_key"]), "candidate-texts")

    def candidates(roots: DataFrame, near: int) -> DataFrame:
        placed = _with_roots(meeting, roots).select("set_key", "root", "n_shingles", F.col("n_shingles").alias("rest"), "sketch", F.inline("places"))
        order = "node", "below", "set_key"
        return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_meet(percent, near), PAIRS)

    def all_candidates(roots: DataFrame) -> DataFrame:
        rooted = _with_roots(meeting, roots)
        placed = rooted.select("set_key", "root", F.col("n_shingles").alias("rest"), F.inline("places"))
        sizes = placed.groupBy("node").agg(F.count("*").alias("classes"), F.min("root").alias("low"), F.max("root").alias("high"))
        mixed = _stored(sizes.where("low < high").select("node", "classes"), "mixed-nodes")
        open_ = _stored(placed.join(mixed, "node").select("node", "set_key", "rest", "classes"), "open-places")
        crowded = open_.where(F.col("classes") > SMALL_NODE).select("set_key").distinct()
        small = open_.where(F.col("classes") <= SMALL_NODE).select("node", "set_key", "rest")
        # Classes that share a larger node are both in these blocks.
        blocks = _blocks(_rare_shingles(texts.join(crowded, "set_key"), shingle, percent), roots, percent)

        def pairs(met: DataFrame, once: bool) -> DataFrame:
            whole = met.join(rooted.select("set_key", "root", "n_shingles", "sketch", *(["nodes"] if once else [])), "set_key")
            return whole.repartition("node").sortWithinPartitions("node", "set_key").mapInArrow(_meet(percent, once=once), PAIRS)

        return pairs(small, True).union(pairs(blocks, False))

    roots = meeting.select(F.col("set_key").alias("node"), F.col("set_key").alias("root")).limit(0)
    for near in FIRST_NEIGHBOURS:
        one_each = candidates(roots, near).groupBy("b").agg(F.min_by("a", F.struct("distance", "a")).alias("a"))
        roots = components(_stored(_confirm(one_each, texts, shingle, percent).union(roots), "links"))
    others = all_candidates(roots).select("a", "b").distinct()
    roots = components(_stored(_confirm(others, texts, shingle, percent).union(roots), "links"))

    rooted = _with_roots(classes.select("set_key", "first"), roots)
    # Read from a table, the ids leave the join free to split a component that holds very many classes.
    names = _stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    named = rooted.join(names, "root").select("set_key", "component_id")
    ids = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = signed.drop("paths", "sketch").join(named, "set_key", "left").withColumn("component_id", ids)
    return found.select("doc_id", "digest", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("digest")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: a row with the group's smallest id.

    Rows that repeat an id and text are one document, of which a single row stays.
    """
    kept = find_near_duplicates(docs).where("kept").groupBy("doc_id", "digest").agg(F.count("*").alias("rows")).alias("k")
    own = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.struct(*docs.columns).alias("row")).alias("d")
    same = (F.col("d.digest") == F.col("k.digest")) & F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    chosen = own.join(kept, same).select("d.*", "k.rows")
    once = chosen.where("rows = 1").unionByName(chosen.where("rows > 1").dropDuplicates(["doc_id", "digest"]))
    return once.select(*(F.col("row")[c].alias(c) for c in docs.columns))
