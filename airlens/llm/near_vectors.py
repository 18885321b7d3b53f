"""Near-duplicate embeddings by product quantisation.

Vectors of one label are dealt to the inverted list of their nearest coarse centroid and stored there as codes of their
residual's subspaces.  A vector looks for partners in its own list and in all lists whose border is near enough for one
to lie behind it.  Distances to the codes come from lookup tables; since every code's own error is known, no partner is
lost by that step.  What is left is compared by exact cosine in double precision.

Centroids and codes are fitted on a bounded sample; every vector is indexed.  Lists are searched up to the linking distance
behind their border, so no partner is missed.  A smaller `margin` searches fewer lists and may miss some.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.components import components
from airlens.llm.tables import corpus, settle

SAMPLE_ROWS = 20_000
VECTORS_PER_LIST = 2_000
MOST_LISTS = 1_024
SUBSPACES = 8
CODES = 32
BLOCK = 2_048


@dataclass
class Quantizer:
    """Coarse centroids and, for each subspace of their residuals, the code words."""

    centroids: np.ndarray
    words: np.ndarray  # subspace x code x dimension

    def parts(self, x: np.ndarray) -> np.ndarray:
        """Residuals cut into subspaces: row x subspace x dimension."""
        return np.pad(x, ((0, 0), (0, self.words.shape[0] * self.words.shape[2] - x.shape[1]))).reshape(len(x), *self.words.shape[::2])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and those of y."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T, 0)


def _centres(x: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the rows of x."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = _distances(x, centres).argmin(1)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(n > 0, total / np.maximum(n, 1), centres)
    return centres


def fit(sample: np.ndarray, lists: int, seed: int = 5) -> Quantizer:
    """Quantizer for unit vectors like those of the sample."""
    centroids = _centres(sample, lists, seed)
    rest = sample - centroids[_distances(sample, centroids).argmin(1)]
    width = -(-sample.shape[1] // SUBSPACES)
    model = Quantizer(centroids, np.zeros((SUBSPACES, 1, width)))
    parts = model.parts(rest)
    words = [_centres(parts[:, m], CODES, seed) for m in range(SUBSPACES)]
    return Quantizer(centroids, np.stack(words))


def _unit(vectors: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        v = np.asarray(v, np.float64)
        row[: len(v)] = v / np.linalg.norm(v)
    return out


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Few edges that connect what the edges (a, b) connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, x, label[y])
        np.minimum.at(new, y, label[x])
        new = new[new]
        if (new == label).all():
            own = label != np.arange(len(nodes))
            return pd.DataFrame({"a": nodes[label[own]], "b": nodes[own]})
        label = new


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98,
    margin: float | None = None, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """id_col, n_links, component_id and kept (one vector per component) of every row.

    Vectors are linked when labels and dimensions are equal and the cosine is at least `least`.  Null or zero
    vectors, those with null or non-finite parts, and rows without a label are linked with nothing.  Equal vectors are
    compared once and counted with their number, so repeated rows are links of each other.
    """
    reach = float(np.sqrt(2 - 2 * least))
    margin = reach + 1e-6 if margin is None else margin
    v = F.col(vector_col)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"), F.col(label_col).alias("label"), F.coalesce(sound, F.lit(False)).alias("sound"))
    rows = rows.withColumn("leaf", F.when(F.col("sound") & F.col("label").isNotNull(), F.xxhash64("label", F.size("vector"), "vector")))
    leaves = rows.where("leaf IS NOT NULL").groupBy("leaf").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    leaves = settle(leaves)
    index = rows.join(leaves, "leaf").where("id = first").dropDuplicates(["leaf"])
    index = settle(index.select("leaf", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("part")))
    total, width = index.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return vectors.select(F.col(id_col), F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    sample = index.orderBy(F.xxhash64("leaf", F.lit(3)), "leaf").limit(sample_rows).select("vector").toPandas()["vector"]
    model = fit(_unit(sample, width), int(np.clip(total // VECTORS_PER_LIST, 1, min(MOST_LISTS, len(sample)))))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each list that a vector looks into; `own` marks the one that holds it."""
        c = shared.value.centroids
        apart = np.sqrt(_distances(c, c)) + np.eye(len(c))
        for batch in batches:
            if len(batch):
                d = _distances(_unit(batch["vector"].to_numpy(zero_copy_only=False), width), c)
                own = d.argmin(1)
                behind = (d - d[np.arange(len(d)), own][:, None]) / (2 * apart[own])
                row, at = np.nonzero(behind <= margin)
                out = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(at, pa.int32()), pa.array(at == own[row])], [*out.schema.names, "list", "own"])

    probes = settle(index.mapInArrow(dealt, "leaf long, copies long, vector array<double>, part long, list int, own boolean"))
    # Lists of any length are compared block by block.
    sizes = probes.groupBy("part", "list").agg(F.count_if("own").alias("held"), F.count("*").alias("looking"))
    sizes = sizes.where("held > 0").select("part", "list", F.ceil(F.col("held") / BLOCK).alias("held"), F.ceil(F.col("looking") / BLOCK).alias("looking"))
    probes = probes.join(settle(sizes), ["part", "list"])
    held = probes.where("own").select("*", F.pmod("leaf", "held").alias("x"), F.explode(F.sequence(F.lit(0), F.col("looking") - 1)).alias("y"), F.lit(True).alias("stored"))
    looking = probes.select("*", F.explode(F.sequence(F.lit(0), F.col("held") - 1)).alias("x"), F.pmod(F.xxhash64("leaf"), "looking").alias("y"), F.lit(False).alias("stored"))

    def matched(group: pd.DataFrame) -> pd.DataFrame:
        model, stored = shared.value, group["stored"].to_numpy(bool)
        ids, copies = group["leaf"].to_numpy(), group["copies"].to_numpy()
        unit = _unit(group["vector"], width)
        y, q = unit[stored], unit[~stored]
        y_ids, q_ids, y_copies = ids[stored], ids[~stored], copies[stored]
        centre = model.centroids[int(group["list"].iloc[0])]
        parts = model.parts(y - centre)
        code = np.stack([_distances(parts[:, m], w).argmin(1) for m, w in enumerate(model.words)], 1)
        error = np.sqrt(sum(((parts[:, m] - w[code[:, m]]) ** 2).sum(1) for m, w in enumerate(model.words)))
        asked = model.parts(q - centre)
        found_q, found_y = [], []
        for start in range(0, len(q), 256):
            table = [_distances(asked[start : start + 256, m], w) for m, w in enumerate(model.words)]
            far = np.sqrt(sum(t[:, code[:, m]] for m, t in enumerate(table)))
            i, j = np.nonzero(far <= reach + error + 1e-6)
            for at in range(0, len(i), 100_000):
                a, b = i[at : at + 100_000] + start, j[at : at + 100_000]
                near = (np.einsum("ij,ij->i", q[a], y[b]) >= least) & (q_ids[a] != y_ids[b])
                found_q.append(a[near])
                found_y.append(b[near])
        a, b = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (found_q, found_y))
        links = np.bincount(a, weights=y_copies[b], minlength=len(q)).astype(np.int64)
        some = links > 0
        edges = _forest(q_ids[a], y_ids[b])
        return pd.concat([pd.DataFrame({"a": q_ids[some], "b": q_ids[some], "links": links[some]}), edges.assign(links=0)])

    found = settle(held.unionByName(looking).groupBy("part", "list", "x", "y").applyInPandas(matched, "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("leaf")).agg(F.sum("links").alias("links"))
    joined = components(found.where("a != b")).withColumnRenamed("node", "leaf")
    leaves = leaves.join(links, "leaf", "left").join(joined, "leaf", "left").withColumn("component", F.coalesce("component", "leaf"))
    leaves = settle(leaves)
    lowest = leaves.groupBy("component").agg(F.min("first").alias("lowest"))
    leaves = leaves.join(lowest, "component").select("leaf", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest")
    out = rows.select("id", "leaf").join(leaves, "leaf", "left")
    component = F.coalesce("lowest", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-equal embeddings within each label."""
    return near_duplicates(corpus(spark, root, "embeddings"))
