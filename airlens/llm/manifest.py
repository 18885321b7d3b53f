"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each of them.

Every row is a leaf.  The leaves of a group form a tree in which eight consecutive nodes become one digest, level by
level; the groups' roots form another such tree, whose root stands for the whole dataset.

The trees are stored in blocks, aligned subtrees of up to 512 leaves.  A block keeps its digests in van Emde Boas
order: its upper half first, then each subtree below, every part laid out the same way.  So the nodes of a path lie close together
at any page size, and the address of a node follows from its depth and index alone.  The block roots are the leaves
of the next tier of blocks, until one block is left for each group.  A tier has 512 times fewer rows than the one
below, so the work beyond the leaves is small and no task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.tables import settle
from airlens.sources.stages import broadcast_if_small

FAN = 8
HEIGHT = 3  # levels of a full block below its root
BLOCK = FAN**HEIGHT
DIGEST = 32
HERE = "*"  # a node's own place in a step of its path
SMALL_ROWS = 200_000
ADDED = ("subroot", "root", "path")


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: for each column its length in bytes, a colon and its value, or a dash for null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


@cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each depth of a full tree of so many levels, the place of its nodes in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    lower = levels - upper
    starts = _size(upper) + np.arange(FAN**upper) * _size(lower)
    return addresses(upper) + tuple((starts[:, None] + below).ravel() for below in addresses(lower))


def _height(leaves: int, alone: bool) -> int:
    """Levels below the root: all of them in a block among others, else as many as its leaves need."""
    return next(h for h in range(HEIGHT + 1) if FAN**h >= leaves) if alone else HEIGHT


def stored(leaves: list[str], alone: bool) -> bytes:
    """The digests of a block in van Emde Boas order; places without a node hold zeros."""
    height = _height(len(leaves), alone)
    places, out = addresses(height + 1), np.zeros((_size(height + 1), DIGEST), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        out[places[depth][: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
        level = [_digest("".join(level[k : k + FAN])) for k in range(0, len(level), FAN)]
    return out.tobytes()


def paths(nodes: bytes, leaves: int, alone: bool, above: list[str]) -> list[list[str]]:
    """For each leaf of a block the steps to the root: every run it passes, with a star in place of its own node."""
    height = _height(leaves, alone)
    places, text = addresses(height + 1), nodes.hex()
    found, width = [above], 2 * DIGEST
    for depth in range(1, height + 1):
        count = -(-leaves // FAN ** (height - depth))
        level = [text[width * at : width * (at + 1)] for at in places[depth][:count].tolist()]
        runs = [level[k : k + FAN] for k in range(0, count, FAN)]
        found = [["".join(run[:k]) + HERE + "".join(run[k + 1 :]), *found[parent]] for parent, run in enumerate(runs) for k in range(len(run))]
    return found


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """rows with `at`, their place from 0 within the group by `order`, and `total`, the group's size.

    Rows are dealt out by ranges of (group, order), so a group of any size is spread over the tasks.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = settle(dealt.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    parts = dealt.groupBy(group, "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    placed = dealt.join(broadcast_if_small(parts, SMALL_ROWS), [group, "task"])
    return placed.withColumn("at", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _blocks(leaves: DataFrame) -> DataFrame:
    """One row per block: group, block, total, its members in order, its nodes and its root.  leaves: group, at, total, member."""
    member = F.struct("at", "member")
    grouped = leaves.groupBy("group", "total", F.expr(f"at div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    grouped = grouped.withColumn("members", F.transform("members", lambda x: x["member"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for members, total in zip(batch["members"], batch["total"].to_pylist(), strict=True):
                nodes.append(stored(members.values.field("leaf").to_pylist(), total <= BLOCK))
            roots = [x[:DIGEST].hex() for x in nodes]  # the root is the first node of any layout
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.binary()), pa.array(roots, pa.string())], [*batch.schema.names, "nodes", "root"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema)
    return settle(grouped.mapInArrow(run, f"{kind}, nodes binary, root string"))


def _below(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """group, at, member and path of every leaf of the blocks.  above: path of each block's own root, by group and at."""
    if above is None:
        known = blocks.withColumn("path", F.array().cast("array<string>"))
    else:
        known = blocks.join(above.select("group", F.col("at").alias("block"), "path"), ["group", "block"])
    known = known.select("group", "block", "total", "members", "nodes", "path")
    member = blocks.schema["members"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                members = batch["members"][k].values
                n, total = len(members), batch["total"][k].as_py()
                found = paths(batch["nodes"][k].as_py(), n, total <= BLOCK, batch["path"][k].as_py())
                first = batch["block"][k].as_py() * BLOCK
                group = pa.array([batch["group"][k].as_py()] * n, pa.string())
                yield pa.RecordBatch.from_arrays([group, pa.array(range(first, first + n), pa.int64()), members, pa.array(found, pa.list_(pa.string()))], ["group", "at", "member", "path"])

    return known.mapInArrow(run, f"group string, at long, member {member}, path array<string>")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves, blocks over their roots, and so on until every group has one block."""
    tiers = [_blocks(leaves)]
    while tiers[-1].where(F.col("total") > BLOCK).take(1):
        parts = tiers[-1].where(F.col("total") > BLOCK)
        total = F.expr(f"(total + {BLOCK - 1}) div {BLOCK}")
        tiers.append(_blocks(parts.select("group", F.col("block").alias("at"), total.alias("total"), F.struct(F.col("root").alias("leaf")).alias("member"))))
    return tiers


def proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All columns of rows, with `subroot`, `root` and `path`, the steps from the row's leaf to the root.

    `leaf` holds digests, as leaf_digest gives; columns of rows that bear the names of the new ones give way to them.  Groups are ordered bytewise with null first; rows of a group by
    `order`, nulls first, and by their digests where that is equal, so repeated rows have a leaf each and any order of
    arrival gives the same root.  An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    slim = settle(rows.select(key.alias("group"), F.col(order).alias("order"), F.struct(F.col(leaf).alias("leaf"), F.struct(*[c for c in rows.columns if c not in ADDED]).alias("row")).alias("member")))
    leaves = numbered(slim.withColumn("leaf", F.col("member.leaf")), "group", ["order", "leaf"])
    tiers = _tiers(leaves.select("group", "at", "total", "member"))

    tops = [tier.where(F.col("total") <= BLOCK).select(F.col("group").alias("name"), "root") for tier in tiers]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    named = numbered(subroots.withColumn("group", F.lit("")), "group", ["name"])
    upper = _tiers(named.select("group", "at", "total", F.struct(F.col("root").alias("leaf"), "name").alias("member")))
    way = None
    for tier in reversed(upper):
        way = _below(tier, way)
    top = upper[-1].select("root").first()
    # A group's topmost block has number 0 in its tier, and the group's own place in the upper tree leads on from there.
    groups = settle(way.select(F.col("member.name").alias("group"), F.lit(0).cast("long").alias("at"), F.col("member.leaf").alias("subroot"), "path"))

    way = None
    for tier in reversed(tiers):
        tops = groups.join(tier.where(F.col("total") <= BLOCK).select("group"), "group", "left_semi").select("group", "at", "path")
        way = _below(tier, tops if way is None else way.select("group", "at", "path").union(tops))
    found = way.join(broadcast_if_small(groups.select("group", "subroot"), SMALL_ROWS), "group")
    return found.select("member.row.*", "subroot", F.lit(top and top["root"]).cast("string").alias("root"), "path")


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's digest leads to along its path; it differs from the dataset's if the row has changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, run: F.sha2(F.replace(run, F.lit(HERE), node), 256))


def siblings_digest(path: str | Column = "path") -> Column:
    """Digest of all sibling digests of a path, level by level from the leaf up."""
    return F.sha2(F.replace(F.array_join(path, ""), F.lit(HERE), F.lit("")), 256)
