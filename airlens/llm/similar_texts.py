"""Similarity join of texts on their sets of five-word shingles.

Two texts are linked when their sets overlap in at least 80 % of their union.  The join follows a signature tree:

* Leaves are the distinct sets, each with its size and a bitmap of its shingles.  Equal sets share a leaf.
* Leaves meet under a root when they share a run of four shingles that are neighbours in hash order.  Linked sets
  differ in a fifth of their shingles at most, so among the lowest hashes such a run is all but certain (the chance
  to have none is below one in a million at exactly 80 %, and falls fast above it); sets of up to 60 shingles meet
  by single shingles, of which linked ones always share one.
* Within a root every leaf is first compared with one of them.  Leaves found linked become a node, which holds the
  OR and AND of their bitmaps and their range of sizes.  Pairs of nodes whose greatest possible overlap is too small
  are dropped whole.
* Shingles that only one of the remaining texts has cannot be part of any overlap.  Texts and pairs of nodes with too few
  others are dropped as well, so a text that was changed too much is not compared with all copies of its original.
* The rest is opened step by step: a few leaves of both nodes are compared first, then eight times as many, and so on.
  Linked nodes are joined after every step, and pairs of nodes that are one by then need no further comparison.

So a group of thousands of near copies costs a few comparisons per member, and unrelated texts that share a passage are
told apart by their bitmaps.  Pairs that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.components import components
from airlens.llm.tables import corpus, settle
from airlens.sources.sinks import stored

SHINGLE = 5
RUN = 4
LOWEST = 64
SMALL = 60
WORDS = 8  # 64-bit words of a bitmap
SEEN = 1_000_000
ORDERS = tuple(k * 0x0F1E2D3C4B5A6978 % (1 << 63) for k in range(3))
DEPTHS = 20  # of leaves in a node; each holds an eighth of the one below

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _rolled(x: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` neighbours."""
    out = np.zeros(len(x) - size + 1, np.uint64)
    for k in range(size):
        out = _mixed(out * _ODD + x[k : k + len(out)])
    return out


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct five-word shingles, in ascending order; a shorter text is one shingle.

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(_rolled(hashes, min(SHINGLE, len(words)))) if words else hashes


def roots(x: np.ndarray, exact: bool = False) -> np.ndarray:
    """Keys under which a set meets all sets that it may be linked with."""
    keys = []
    if exact or len(x) <= SMALL / 0.8:
        keys.append(_mixed(x[: len(x) - -(-4 * len(x) // 5) + 1]))
    if not exact and len(x) >= SMALL * 0.8:
        keys.append(_rolled(x[:LOWEST], RUN))
    return np.concatenate(keys)


def bitmap(x: np.ndarray) -> np.ndarray:
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[(x >> np.uint64(20)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, exact: bool = False) -> DataFrame:
    """id, n (set size), leaf (a hash of the set), and for the first text of a leaf in its task roots and bitmap."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, leaves, keys, bits = [], [], [], []
            for text in batch["text"]:
                x = shingles(text.as_py())
                leaf = int(np.int64(xxhash.xxh3_64_intdigest(x.tobytes()) >> 1))
                new = len(x) > 0 and leaf not in seen
                if new and len(seen) < SEEN:
                    seen.add(leaf)
                sizes.append(len(x))
                leaves.append(leaf)
                keys.append(roots(x, exact).view(np.int64) if new else None)
                bits.append(bitmap(x) if new else None)
            lists = [pa.array(column, pa.list_(pa.int64())) for column in (keys, bits)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(leaves, pa.int64()), *lists], ["id", "n", "leaf", "roots", "bits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n long, leaf long, roots array<long>, bits array<long>")


def _missing(one: str, other: str) -> Column:
    """A lower bound for the shingles of one side that the other lacks: bits of its AND outside the other's OR."""
    return sum((F.bit_count(F.col(f"{one}.and{k}").bitwiseAND(F.bitwise_not(F.col(f"{other}.or{k}")))) for k in range(WORDS)), F.lit(0))


def _may_link(a: str = "a", b: str = "b") -> Column:
    """Whether members of two nodes can be linked, by sizes and greatest possible overlap.

    At 80 % the sets' differences number a ninth of their joint sizes at most.
    """
    sizes = (5 * F.col(f"{a}.most") >= 4 * F.col(f"{b}.least")) & (5 * F.col(f"{b}.most") >= 4 * F.col(f"{a}.least"))
    return sizes & (9 * (_missing(a, b) + _missing(b, a)) <= F.col(f"{a}.most") + F.col(f"{b}.most"))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of leaves that are linked, by exact comparison of their sets.  texts: leaf, text."""
    both = pairs.join(texts.select(F.col("leaf").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("leaf").alias("a"), F.col("text").alias("text_a")), "a").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, x = None, None
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, x = a, shingles(text_a.as_py())
                y = shingles(text_b.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= 80 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _with_texts(pairs: DataFrame, docs: DataFrame, first: DataFrame) -> DataFrame:
    """leaf and text of all leaves in pairs; first names one document for each leaf."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("leaf")).distinct().join(first, "leaf")
    return stored(docs.join(wanted, "id").select("leaf", "text"))


def _alone(texts: DataFrame) -> DataFrame:
    """leaf and the number of its shingles that no other of the texts has, where there are any.  texts: leaf, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, text in zip(batch["leaf"].to_pylist(), batch["text"], strict=True):
                x = shingles(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), leaf, np.int64)), pa.array(x)], ["leaf", "shingle"])

    holders = texts.mapInArrow(run, "leaf long, shingle long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("leaf").alias("leaf"))
    return holders.where("n = 1").groupBy("leaf").agg(F.count("*").alias("alone"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact: bool = False) -> DataFrame:
    """id_col, n_shingles and component_id (the smallest id that links lead to, its own included) of every row.

    Null and empty texts have no shingles and are linked with nothing.  Repeated rows keep their number; a row
    without an id is its own component, whose id is null.  Other columns are not read.

    With `exact`, large sets meet by single shingles too, a fifth of them, so that no link can be missed at all; this
    takes several times as long.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = settle(sketches(docs, id_col, text_col, exact))
    first = rows.where("n > 0").groupBy("leaf").agg(F.min("id").alias("id"))

    entries = rows.where("roots IS NOT NULL").select(F.explode("roots").alias("root"), "leaf")
    # The leaf that the others of a root are compared with is its first one in one of several orders, so that members of
    # a large group meet several others and nearly all of them find a link.
    order = F.get(F.array(*[F.lit(x) for x in ORDERS]), F.pmod("root", F.lit(len(ORDERS))).cast("int"))
    turned = F.col("leaf").bitwiseXOR(order)
    shared = entries.groupBy("root").agg(F.min(turned).alias("low"), F.max(turned).alias("high")).where("low < high")
    met = settle(entries.join(settle(shared.select("root", F.col("low").bitwiseXOR(order).alias("a"))), "root"))

    # Every leaf that is a node of its own: its OR and AND are its bitmap.
    words = [F.get("bits", F.lit(k)) for k in range(WORDS)]
    leaves = rows.where("bits IS NOT NULL").join(met.select("leaf").distinct(), "leaf", "left_semi").dropDuplicates(["leaf"])
    leaves = settle(leaves.select(
        "leaf", F.col("n").alias("least"), F.col("n").alias("most"),
        *[w.alias(f"or{k}") for k, w in enumerate(words)], *[w.alias(f"and{k}") for k, w in enumerate(words)],
    ))

    def possible(pairs: DataFrame) -> DataFrame:
        a, b = leaves.alias("a"), leaves.alias("b")
        found = pairs.alias("p").join(b, F.col("p.b") == F.col("b.leaf")).join(a, (F.col("p.a") == F.col("a.leaf")) & _may_link())
        return settle(found.select("p.a", "p.b"))

    stars = possible(met.where("leaf != a").select("a", F.col("leaf").alias("b")).distinct())
    links = settle(_compared(stars, _with_texts(stars, texts, first)))
    tested = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = components(links).withColumnRenamed("node", "leaf")

    # Where several nodes meet under a root: root, node and leaf, and the pairs of nodes that may still be linked.
    placed = met.select("root", "leaf").join(found, "leaf", "left").withColumn("node", F.coalesce("component", "leaf")).drop("component")
    several = placed.groupBy("root").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("root")
    placed = settle(placed.join(several, "root"))
    nodes = settle(placed.join(leaves, "leaf").groupBy("root", "node").agg(
        F.min("least").alias("least"), F.max("most").alias("most"),
        *[F.expr(f"bit_or(or{k})").alias(f"or{k}") for k in range(WORDS)], *[F.expr(f"bit_and(and{k})").alias(f"and{k}") for k in range(WORDS)],
    ))
    a, b = nodes.alias("a"), nodes.alias("b")
    near = a.join(b, (F.col("a.root") == F.col("b.root")) & (F.col("a.node") < F.col("b.node")) & _may_link())
    near = settle(near.select(F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b")).distinct())

    # Linked sets share four ninths of their joint sizes at least, and only shingles that several texts have.
    members = settle(placed.select("node", "leaf").distinct().join(near.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct(), "node", "left_semi"))
    # All later steps read their texts from here, so the corpus is not shuffled again in each of them.
    held = _with_texts(members.select(F.col("leaf").alias("a"), F.col("leaf").alias("b")), texts, first)
    alone = _alone(held)
    members = members.join(leaves, "leaf").join(alone, "leaf", "left").withColumn("common", F.col("most") - F.coalesce("alone", F.lit(0))).drop("alone")
    members = stored(members.where("5 * common >= 4 * most"))
    bounds = members.groupBy("node").agg(F.min("least").alias("least"), F.max("common").alias("common"), F.count("*").alias("texts"))
    for side in "ab":
        near = near.join(bounds.select(*[F.col(c).alias(f"{c}_{side}") for c in bounds.columns]), f"node_{side}")
    near = near.where(9 * F.least("common_a", "common_b") >= 4 * (F.col("least_a") + F.col("least_b")))
    # The node with fewer texts comes first, so that those of the larger one are only met in the join that tests the pairs.
    ordered = F.array_sort(F.array(*[F.struct(F.col(f"texts_{side}").alias("texts"), F.col(f"node_{side}").alias("node")) for side in "ab"]))
    near = near.select(ordered[0]["node"].alias("node_a"), ordered[1]["node"].alias("node_b"))

    # A leaf's depth follows from its hash.  A node's deepest leaves, a handful, are compared in step 0.
    depth = sum((F.pmod("leaf", F.lit(8**k)) == 0).cast("int") for k in range(1, DEPTHS))
    members = members.withColumn("depth", depth)
    deepest = members.groupBy("node").agg(F.max("depth").alias("top"), F.min("depth").alias("bottom"))
    members = settle(members.join(deepest, "node").withColumns({"step": F.col("top") - F.col("depth"), "last": F.col("top") - F.col("bottom")}).drop("depth", "top", "bottom"))
    lasts = members.select("node", "last").distinct()
    for side in "ab":
        near = near.join(lasts.select(F.col("node").alias(f"node_{side}"), F.col("last").alias(f"last_{side}")), f"node_{side}")
    near, step, bonds, joined = stored(near.select("node_a", "node_b", F.greatest("last_a", "last_b").alias("last"))), 0, None, None
    while near.take(1):
        opened = members.where(F.col("step") <= step)
        enough = 9 * F.least("a.common", "b.common") >= 4 * (F.col("a.most") + F.col("b.most"))
        pairs = near.join(opened.alias("a"), F.col("node_a") == F.col("a.node")).join(
            opened.alias("b"), (F.col("node_b") == F.col("b.node")) & (F.greatest("a.step", "b.step") == step) & enough & _may_link())
        pairs = pairs.select(F.least("a.leaf", "b.leaf").alias("a"), F.greatest("a.leaf", "b.leaf").alias("b")).distinct()
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"))
        more = _compared(pairs, held.join(pairs.select(F.explode(F.array("a", "b")).alias("leaf")).distinct(), "leaf", "left_semi"))
        for side in "ab":
            more = more.join(members.select(F.col("leaf").alias(side), F.col("node").alias(f"node_{side}")), side)
        more = more.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
        bonds = stored(more if bonds is None else bonds.union(more))
        joined = components(bonds)
        for side in "ab":
            near = near.join(joined.select(F.col("node").alias(f"node_{side}"), F.col("component").alias(f"in_{side}")), f"node_{side}", "left")
        apart = F.coalesce("in_a", "node_a") != F.coalesce("in_b", "node_b")
        near, step = stored(near.where(apart & (F.col("last") > step)).select("node_a", "node_b", "last")), step + 1
    if joined is not None:
        alone = joined.select(F.col("node").alias("leaf"), F.col("node").alias("component"))
        named = joined.select(F.col("node").alias("component"), F.col("component").alias("whole"))
        found = found.union(alone).distinct().join(named, "component", "left").select("leaf", F.coalesce("whole", "component").alias("component"))

    # A component's id is the smallest document id of all its leaves.
    node = F.when(F.col("n") > 0, F.coalesce("component", "leaf"))
    rows = rows.select("id", "n", "leaf").join(found, "leaf", "left").select("id", "n", node.alias("node"))
    lowest = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("lowest"))
    named = rows.join(lowest, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("lowest", "id"))
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def text_links(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are linked by near-equal shingle sets."""
    return similar_groups(corpus(spark, root))
