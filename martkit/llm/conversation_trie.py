"""The prefix trie of a table of conversations: which ones begin alike, and how far.

A node is a distinct sequence of first turns (role and text); the root has none.  Conversations that begin with it are its members.
Training on the trie instead of on every conversation reads a shared beginning once.

- A conversation becomes a chain of node digests, cut into blocks of ``BLOCK`` nodes.  Equal blocks after equal beginnings have equal digests,
  so conversations are grouped by whole blocks first, however many of them are copies.
- Where all members of a node go on with the same block, its inner nodes have the same members, and nothing is left to compare.
  Only blocks that differ from a sibling are taken apart turn by turn.
- Each node belongs to its smallest member, whose nodes form a path down to its end.  Totals of whole subtrees thus are sums
  over the members' paths, found by grouping blocks once more instead of walking the trie level by level.

Turns are read in the order of ``turn``, nulls first, and equal ones in the order of their digests; a repeated row is a further turn.
Null roles and texts are empty.  Rows without a conversation id belong to no conversation and are left out.  Columns other than the four read are
ignored.  Without conversations there are no nodes.  A very long conversation is read turn by turn, never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.tables import stored

BLOCK = 4
#: Ids that are joined to one text before they are hashed.
IDS = 1 << 16
ROOT = bytes(16)


def _cut(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of chained digests, from the turns of whole conversations in order; the first row of each stands for the root."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()), ("nodes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, conversation, node = [], None, ROOT
        depth, parent, nodes, sizes = 0, None, [], []
        for batch in batches:
            for conv_id, turn, n_bytes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv_id != conversation:
                    if nodes:
                        done.append((conversation, depth, parent, nodes, sizes, True))
                    conversation, node = conv_id, ROOT
                    depth, parent, nodes, sizes = 0, None, [], []
                else:
                    if len(nodes) == size:
                        done.append((conversation, depth, parent, nodes, sizes, False))
                        depth, parent, nodes, sizes = depth + size, node, [], []
                    node = hashlib.blake2b(node + turn, digest_size=16).digest()
                nodes.append(node)
                sizes.append(n_bytes)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
                done = []
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((conversation, depth, parent, nodes, sizes, True), schema.types)], schema=schema)

    return run


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None, size: int = BLOCK) -> DataFrame:
    """(conv_id, depth, parent, nodes, sizes, last): every conversation as blocks of nodes, with the UTF-8 bytes of each node's last text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps apart turns whose role and text only join to the same characters.
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text), 256))
    own = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    ids = own.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"), F.lit(ROOT).alias("digest"), F.lit(0).cast("long").alias("size"))
    order = F.col("conv_id"), F.col("kind"), F.col("turn").asc_nulls_first(), F.col("digest")
    read = own.unionByName(roots).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "digest", "size")
    return read.mapInArrow(_cut(size), "conv_id long, depth long, parent binary, nodes array<binary>, sizes array<long>, last boolean")


def _by_node(blocks: DataFrame, **totals: Column) -> DataFrame:
    """(node, parent, depth, size and totals) from the rows of all members' blocks; totals are sums, or minima if named ``conv_id``."""
    key = ["depth", "parent", "nodes", "sizes"]
    grouped = stored(blocks.groupBy(*key).agg(*(c.alias(n) for n, c in totals.items())), "trie-blocks")
    parent = F.when(F.col("i") == 0, F.col("parent")).otherwise(F.get("nodes", F.col("i") - 1))
    places = F.posexplode("nodes").alias("i", "node")

    def nodes(rows: DataFrame) -> DataFrame:
        each = rows.select("*", places)
        return each.select("node", parent.alias("parent"), (F.col("depth") + F.col("i")).alias("depth"), F.get("sizes", F.col("i")).alias("size"), *totals)

    # The first blocks have no parent; they differ unless all conversations begin alike.
    later = grouped.where("parent is not null")
    branching = later.groupBy("parent").agg(F.count("*").alias("blocks")).where("blocks > 1").select("parent")
    alone = later.join(branching, "parent", "left_anti").select(grouped.columns)
    siblings = later.join(branching, "parent", "left_semi").select(grouped.columns).unionByName(grouped.where("parent is null"))
    merged = [(F.min(n) if n == "conv_id" else F.sum(n)).alias(n) for n in totals]
    return nodes(alone).unionByName(nodes(siblings).groupBy("node", "parent", "depth", "size").agg(*merged))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has a row for each turn: ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.  ``conversations`` may name more
    ids, of conversations without turns; these end at the root.

    Nodes: ``node`` and ``parent`` (digests), ``conv_id`` (the smallest member), ``parent_conv_id``, ``depth``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree, the node included) and ``saved_bytes``, what the subtree's last texts take beyond one copy each.
    Ends: ``conv_id``, ``node``.
    """
    blocks = stored(conversation_blocks(turns, conversations, size), "conversation-blocks")
    nodes = _by_node(blocks, n_convs=F.count("*"), conv_id=F.min("conv_id"))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "trie-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"]).withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
    nodes = stored(nodes, "trie-paths")

    # A path lies below all nodes that have its conversation, but for the part of it above a node of its own.
    paths = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _by_node(blocks.join(paths, "conv_id"), subtree_saved=F.sum("saved"), n_leaves=F.sum("leaves")).select("node", "subtree_saved", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "node").join(parents, "parent", "left").withColumn("saved_bytes", F.col("subtree_saved") - F.col("saved_above"))
    columns = "node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes"
    return found.select(*columns), blocks.where("last").select("conv_id", F.element_at("nodes", -1).alias("node"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one node's ids as comma-joined text, from ids in order."""
    for batch in batches:
        node, ids = batch.column("node"), batch.column("conv_id")
        runs = node.dictionary_encode().indices.to_numpy()
        first = [0, *((runs[1:] != runs[:-1]).nonzero()[0] + 1).tolist(), len(runs)]
        cuts = [c for a, b in zip(first, first[1:]) for c in range(a, b, IDS)] + [len(runs)]
        texts = [",".join(map(str, ids[a:b].to_pylist())) for a, b in zip(cuts, cuts[1:])]
        at = pa.array(cuts[:-1], pa.int64())
        yield pa.RecordBatch.from_arrays([node.take(at), ids.take(at), pa.array(texts, pa.string())], ["node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state, done = None, None, []
    for batch in batches:
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if at == node:
                state.update(b",")
            else:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256()
            state.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "sha256"])
            done = []
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "sha256"])


def member_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256): the SHA-256 of the ids that end at each node, ascending and comma-joined.

    Many tasks turn the ids of one node into text; the task that hashes a node only reads these texts, one after another.
    """
    order = "node", "conv_id"
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(_hash_ids, "node binary, sha256 string")
