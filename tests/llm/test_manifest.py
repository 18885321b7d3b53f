"""Dataset manifests against a plain tree of digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from airlens.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def others(tree, k):
    """Siblings of leaf k, level by level."""
    out = ""
    for level in tree[:-1]:
        first = k // 8 * 8
        out += "".join(x for at, x in enumerate(level[first : first + 8], first) if at != k)
        k //= 8
    return out


def proved(rows):
    found = manifest.proofs(rows, "lang", "doc_id")
    return found.withColumns({"proof": manifest.siblings_digest(), "same": manifest.folded("leaf"), "changed": manifest.folded(F.sha2(F.lit("x"), 256))})


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of all rows, sorted."""
    groups = {}
    for lang, doc_id, leaf in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: levels([x[2] for x in sorted(groups[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    return sorted(
        (str(x[1] if x[0] else None), x[2], trees[name][-1][0], top[-1][0], digest(others(trees[name], k) + others(top, at)))
        for at, name in enumerate(names) for k, x in enumerate(sorted(groups[name]))
    )


def check(rows):
    got = proved(rows).collect()
    want = expected([(r.lang, r.doc_id, r.leaf) for r in rows.collect()])
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == want
    assert all(r.same == r.root != r.changed for r in got)


def test_leaves_tell_null_from_empty_and_one_column_from_the_next(spark):
    row = spark.sql("SELECT 12 AS a, 'é' AS b, CAST(NULL AS STRING) AS c, '' AS d")
    assert row.select(manifest.leaf_digest("a", "b", "c", "d")).first()[0] == digest("2:122:é-0:")


def test_trees_of_all_heights(spark):
    """Groups of one leaf, one run, one block and several tiers of blocks."""
    sizes = {"a": 1, "b": 8, "é": 9, "c": 512, "d": 1300, None: 65}
    rows = [(name, k * 7 % size if size % 7 else k, digest(f"{name}{k}")) for name, size in sizes.items() for k in range(size)]
    check(spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5))


def test_a_manifest_of_many_groups(spark):
    check(spark.range(700).select(F.col("id").cast("string").alias("lang"), F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("leaf")))


def test_odd_documents(odd_docs):
    """Repeated rows have a leaf each; null ids come first; columns named like the new ones give way."""
    rows = odd_docs.withColumn("leaf", manifest.leaf_digest("doc_id", "source", "text")).withColumn("path", F.lit("mine"))
    rows = rows.withColumn("doc_id", F.when(F.col("doc_id") != 4, F.col("doc_id")))
    check(rows)
    found = manifest.proofs(rows, "lang", "doc_id")
    assert found.columns == [c for c in rows.columns if c != "path"] + ["subroot", "root", "path"]
    assert manifest.proofs(rows.limit(0), "lang", "doc_id").count() == 0


def test_layout_keeps_subtrees_together():
    """In a tree of four levels each lower half is one stretch of nine nodes."""
    places = manifest.addresses(4)
    assert sorted(x for level in places for x in level.tolist()) == list(range(585))
    for k in range(64):
        below = [places[2][k], *places[3][8 * k : 8 * k + 8]]
        assert below == list(range(below[0], below[0] + 9))
