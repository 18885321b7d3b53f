"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

An anchor's positives are the rows of its own label with the highest scores.  A hard negative of such a positive has
another label and a score of at most the positive's, but not far below it.

The scores go through a secondary sort: they are shuffled by anchor and sorted by descending score, so one pass over
each task's rows opens a window at every positive and hands it the negatives that follow.  No anchor's rows are ever
held together.  The pairs are scored in packs, all anchors against all rows, and each pack sends on only what can be
among the first few of its own rows, so the shuffle stays small and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.tables import settle

PACK = 2048  # rows that are scored together
STEPS = 256  # of a component from 0 to 1
LOWEST = np.iinfo(np.int64).min
FOUND = "anchor long, score long, negative boolean, id long"


def usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and the vector in whole steps, of rows that have all three and only finite components."""
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
    row = F.struct(F.col(label_col).cast("long").alias("label"), steps.alias("vector"))
    return kept.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def packs(rows: DataFrame) -> DataFrame:
    """Rows in packs of up to PACK, each in the order of ids: ids, labels, limits, and the vectors as one matrix.

    rows: id, label, vector and limits, an array of the same length for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PACK):
                part = batch.slice(at, PACK)
                part = part.take(pa.array(np.argsort(part["id"].to_numpy())))
                sizes = part["vector"].value_lengths().to_numpy()
                matrix = np.zeros((len(sizes), sizes.max()))
                matrix[np.arange(sizes.max()) < sizes[:, None]] = part["vector"].flatten().to_numpy()
                lists = [pa.array([x.to_numpy()], pa.list_(pa.int64())) for x in (part["id"], part["label"], part["limits"].flatten())]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([matrix.tobytes()], pa.binary())], ["ids", "labels", "limits", "matrix"])

    return rows.select("id", "label", "vector", "limits").mapInArrow(run, "ids array<long>, labels array<long>, limits array<long>, matrix binary")


def _first(scores: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Mask of the `most` highest allowed scores of each line; of equal ones the first columns win."""
    columns = scores.shape[1]
    keys = np.where(allowed, scores * columns + np.arange(columns)[::-1], LOWEST)
    if columns > most:
        keys[keys < np.partition(keys, -most, axis=1)[:, -most, None]] = LOWEST
    return keys != LOWEST


def scored(anchors: DataFrame, rows: DataFrame, most: int, least_percent: int | None = None) -> DataFrame:
    """anchor, score, negative and id of the pairs that can matter, from packs of anchors and packs of rows.

    Without least_percent these are the first `most` rows of the anchor's label in each pack.  With it they are, for
    each of the anchor's limits, the first `most` rows of other labels that score between that share of the limit and
    the limit itself.
    """
    lanes = max(rows.count(), 1)  # each pack of rows is in one of them, each pack of anchors in all
    spread = F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")
    left = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), *[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
    pairs = left.join(rows.withColumn("lane", spread), "lane").drop("lane")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                at = {name: batch[name][k] for name in batch.schema.names}
                mine, ids, my_label, label, limits = (at[c].values.to_numpy() for c in ("anchor_ids", "ids", "anchor_labels", "labels", "anchor_limits"))
                a, b = (np.frombuffer(at[m].as_py()).reshape(len(i), -1) for m, i in (("anchor_matrix", mine), ("matrix", ids)))
                width = min(a.shape[1], b.shape[1])
                scores = (a[:, :width] @ b[:, :width].T).astype(np.int64)
                same = my_label[:, None] == label
                if least_percent is None:
                    wanted = _first(scores, same & (mine[:, None] != ids), most)
                else:
                    wanted = np.zeros(scores.shape, bool)
                    for limit in limits.reshape(len(mine), -1).T[:, :, None]:
                        wanted |= _first(scores, ~same & (scores <= limit) & (100 * scores >= least_percent * limit), most)
                x, y = np.nonzero(wanted)
                negative = np.full(len(x), least_percent is not None)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (mine[x], scores[x, y], negative, ids[y])], ["anchor", "score", "negative", "id"])

    return pairs.mapInArrow(run, FOUND)


def windows(found: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The negatives of each positive, in one pass over the scores of every task in sorted order."""
    dealt = found.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen, open_ = None, 0, []
        for batch in batches:
            out = []
            for now, score, negative, other in zip(*(batch[c].to_pylist() for c in ("anchor", "score", "negative", "id")), strict=True):
                if now != anchor:
                    anchor, seen, open_ = now, 0, []
                if not negative:
                    if seen < positives:
                        open_.append([other, score, 0])
                    seen += 1
                    continue
                open_ = [w for w in open_ if w[2] < negatives and 100 * score >= least_percent * w[1]]
                for window in open_:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], other, window[1], score))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    return dealt.mapInArrow(run, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mine(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives with their rank and both scores.

    `anchors` is a condition on `id`.  A score is the inner product of two vectors whose components are rounded down
    to whole 256ths, so it is exact; the shorter vector counts as filled up with zeros.  Higher scores come first, of
    equal ones the smaller id.  Rows without id, label or vector, or with a null or non-finite component, take no part.  Rows that share
    an id are one vector, the least of them.  Other columns are not read; an empty table gives no rows.
    """
    vectors = settle(usable(rows, id_col, vector_col, label_col))
    queries = vectors.where(anchors)
    number = 1 + queries.count() // PACK
    targets = settle(packs(vectors.withColumn("limits", F.array().cast("array<long>"))))

    near = scored(packs(queries.coalesce(number).withColumn("limits", F.array().cast("array<long>"))), targets, positives)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    near = settle(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"))

    # Anchors with fewer positives get limits of -1, which no score meets.
    limits = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("limits"))
    limits = limits.withColumn("limits", F.slice(F.concat("limits", F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives))
    far = scored(packs(settle(queries.join(limits, "id")).coalesce(number)), targets, negatives, least_percent)
    return windows(near.union(far), positives, negatives, least_percent)
