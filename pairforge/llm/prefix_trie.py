"""The trie of conversations that begin with the same turns.

A node stands for one sequence of first turns, and its members are the
conversations that start with it.  A prefix that more than CONTAINER sequences
share bursts: it becomes one of the trie's heads, and its sequences go on to
containers named by their next turn.  Sequences are known by checksums of their
prefixes, so the containers that are small enough are sorted and swept into
nodes one at a time, and the heads add up what the containers below them found.

Copies of one sequence are first brought together in runs of ids, so a task sees
few rows of a conversation that occurs very often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from pairforge.llm.common import materialise

#: Different sequences up to which a container is swept instead of burst.
CONTAINER = 256
#: Ids of equal conversations that are joined before they are shuffled together.
RUN = 4096
#: Bytes of a prefix's checksum.
WIDTH = 16
NOTHING = hashlib.sha256(b"").hexdigest()


def turn_lists(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as checksums of role and text with the text's length.

    Turns are ordered by number, null first; equal numbers by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn"), role.alias("role"), F.substring(text, 1, 64).alias("begin"), known.alias("turn_id"), F.length(text).alias("chars"))
    listed = turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["turn_id"], t["chars"])).alias("turns"))


@F.pandas_udf(BinaryType())
def prefix_checksums(turn_ids: pd.Series) -> pd.Series:
    """The checksums of a sequence's prefixes, shortest first, one after the other."""

    def chain(ids) -> bytes:
        last, found = b"", bytearray()
        for turn in ids:
            last = hashlib.blake2b(last + turn, digest_size=WIDTH).digest()
            found += last
        return bytes(found)

    return turn_ids.map(chain)


def _grouped(df: DataFrame, work, schema: str, *order: str) -> DataFrame:
    """Run ``work`` over rows dealt by ``order[0]`` and sorted by ``order``, streamed row by row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        held = []
        for row in work(row for pdf in batches for row in pdf.itertuples(index=False)):
            held.append(row)
            if len(held) == 10_000:
                yield pd.DataFrame(held, columns=names)
                held = []
        yield pd.DataFrame(held, columns=names)

    return df.sortWithinPartitions(*order).mapInPandas(run, schema)


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(node, path, chars, conv_id, n, ends_sha256): one row for each different sequence of turns.

    ``conv_id`` is the smallest of its ``n`` conversations, and ``ends_sha256``
    the digest of all their ids, ascending and joined by commas.
    """
    paths = conversations.select("conv_id", prefix_checksums(F.col("turns.turn_id")).alias("path"), F.col("turns.chars").alias("chars"))
    known = materialise(paths.select(F.substring("path", -WIDTH, WIDTH).alias("node"), "path", "chars", "conv_id"), "conversation-paths")

    def join_ids(rows) -> Iterator[tuple]:
        first, ids = None, []
        for row in rows:
            if first is not None and (row.node != first.node or len(ids) == RUN):
                yield *first, len(ids), ",".join(ids)
                first, ids = None, []
            first = first or row
            ids.append(str(row.conv_id))
        if first is not None:
            yield *first, len(ids), ",".join(ids)

    def digest(rows) -> Iterator[tuple]:
        first = None
        for row in rows:
            if first is None or row.node != first.node:
                if first is not None:
                    yield *first[:4], n, sha.hexdigest()
                first, n, sha = row, 0, hashlib.sha256()
            sha.update(b"," * (n > 0) + row.ids.encode())
            n += row.n
        if first is not None:
            yield *first[:4], n, sha.hexdigest()

    columns = "node binary, path binary, chars array<int>, conv_id long, n long"
    runs = _grouped(known.repartitionByRange("node", "conv_id"), join_ids, f"{columns}, ids string", "node", "conv_id")
    return _grouped(runs.repartition("node"), digest, f"{columns}, ends_sha256 string", "node", "conv_id")


def prefix(depth: Column) -> Column:
    """The checksum of a path's first ``depth`` turns; that of no turns is empty."""
    return F.substr("path", (depth - 1) * WIDTH + 1, F.when(depth > 0, WIDTH).otherwise(0))


def burst(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """Add ``top``, the depth of the prefix that names each sequence's container, and ``ends``.

    All shorter prefixes are heads: more than ``container`` sequences share
    them.  A sequence that ends at a head stays there by itself, flagged
    ``ends``.
    """
    prefixes = sequences.select("node", F.size("chars").alias("turns"), F.explode(F.sequence(F.lit(0), F.size("chars"))).alias("level"), "path")
    prefixes = prefixes.select("node", "turns", "level", prefix(F.col("level")).alias("prefix"))
    heads = materialise(prefixes.groupBy("level", "prefix").count().filter(F.col("count") > container).select("level", "prefix"), "burst-prefixes")
    deepest = prefixes.join(heads, ["level", "prefix"]).groupBy("node").agg(F.max("level").alias("head"))
    ends = F.coalesce(F.col("head") == F.size("chars"), F.lit(False))
    placed = sequences.join(deepest, "node", "left").withColumn("ends", ends)
    return placed.withColumn("top", F.when(F.col("ends"), F.col("head")).otherwise(F.coalesce(F.col("head") + 1, F.lit(0)))).drop("head")


class _Node:
    """A node of the branch that a sweep is in, with the finished nodes below it."""

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars = depth, chars
        self.first, self.members, self.leaves, self.saved, self.ends = None, 0, 0, 0, NOTHING
        self.children: list[tuple] = []

    def add(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.members += members

    def close(self) -> tuple:
        self.saved += (self.members - 1) * self.chars
        self.leaves = self.leaves or 1
        return self.first, self.depth, self.members, len(self.children), self.leaves, self.saved, self.ends


def sweep(rows) -> Iterator[tuple]:
    """Nodes of each container, from its sequences in order of their paths.

    A container's topmost node comes with its path and the lengths of its
    turns; its parent is a head, whose smallest member isn't known here.
    """
    branch: list[_Node] = []
    last = None

    def close(depth: int) -> Iterator[tuple]:
        """Finish the branch's nodes from ``depth`` down."""
        while branch and branch[-1].depth >= depth:
            node = branch.pop()
            row = node.close()
            for child in node.children:
                yield *child, node.first, None, None, False
            if branch:
                above = branch[-1]
                above.children.append(row)
                above.add(node.first, node.members)
                above.leaves += node.leaves
                above.saved += node.saved
            else:
                yield *row, None, last.path[: WIDTH * node.depth], last.chars[: node.depth], last.ends

    for row in rows:
        # The deepest node that this sequence shares with the one before.
        shared = row.top - 1
        if last is not None and (row.container, row.ends) == (last.container, last.ends):
            shared = row.top
            while row.path[WIDTH * shared : WIDTH * (shared + 1)] == last.path[WIDTH * shared : WIDTH * (shared + 1)] != b"":
                shared += 1
            yield from close(shared + 1)
        else:
            yield from close(0)
        for depth in range(shared + 1, len(row.chars) + 1):
            branch.append(_Node(depth, int(row.chars[depth - 1]) if depth else 0))
        branch[-1].add(row.conv_id, row.n)
        branch[-1].ends = row.ends_sha256
        last = row
    yield from close(0)


def conversation_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie over ``conversations`` (see :func:`turn_lists`).

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of its
    parent, null for the root, which has no turns.  ``n_convs`` counts members,
    ``n_children`` and ``n_leaves`` the nodes right below and the childless ones
    in the subtree.  ``saved_tokens`` sums over the subtree what members after
    the first need not store again: the length of each node's last turn.
    ``ends_sha256`` digests the ids that end at the node.

    Conversations without turns end at the root.  Repeated ids count as often
    as they occur.  An empty table has no nodes.  A head costs one row for each
    turn before it, so the work grows with the depth to which very many
    conversations agree.
    """
    placed = burst(materialise(distinct_sequences(conversations), "turn-sequences"), container)
    contained = placed.withColumn("container", prefix(F.col("top"))).repartition("container", "ends")
    counts = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    schema = f"conv_id long, depth long, {counts}, parent_conv_id long, path binary, chars array<int>, ends boolean"
    nodes = materialise(_grouped(contained, sweep, schema, "container", "ends", "path"), "container-nodes")
    whole, tops = nodes.filter("path IS NULL"), nodes.filter("path IS NOT NULL")

    # What each container adds to the heads above it.
    level, at_end = F.col("level"), F.col("ends") & (F.col("level") == F.col("depth"))
    above = tops.filter("ends OR depth > 0").withColumn("level", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth") - F.when(F.col("ends"), 0).otherwise(1))))
    inner = ~F.col("ends")
    heads = above.groupBy(prefix(level).alias("head"), level.alias("depth")).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.count_if(inner & (level == F.col("depth") - 1)).alias("n_children"),
        F.sum(F.when(inner, F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
        F.sum(F.when(inner, F.col("saved_tokens")).otherwise(0)).alias("saved_tokens"),
        F.coalesce(F.max(F.when(at_end, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256"),
        F.first(F.substr("path", F.lit(1), level * WIDTH)).alias("path"),
        F.first(F.try_element_at("chars", F.greatest(level, F.lit(1)).cast("int"))).alias("chars"),
    )
    heads = materialise(heads, "trie-heads")
    # What each head adds to itself and to those above it.
    own = (F.col("n_convs") - 1) * F.when(F.col("depth") > 0, F.col("chars")).otherwise(0)
    passed = heads.select("path", "depth", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("level"))
    passed = passed.groupBy(prefix(level).alias("head")).agg(F.sum("own").alias("own"), F.count_if(level == F.col("depth") - 1).alias("below"))
    heads = heads.join(passed, "head").withColumn("saved_tokens", F.col("saved_tokens") + F.col("own")).withColumn("n_children", F.col("n_children") + F.col("below"))

    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    hanging = heads.select(*columns, "path").union(tops.filter(inner).select(*columns, "path"))
    parent = F.when(F.col("depth") > 0, prefix(F.col("depth") - 1))
    parents = heads.select("head", F.col("conv_id").alias("parent_conv_id"))
    hanging = hanging.withColumn("parent", parent).join(parents, F.col("parent") == F.col("head"), "left")
    return whole.select(*columns, "parent_conv_id").union(hanging.select(*columns, "parent_conv_id"))
