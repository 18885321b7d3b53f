"""Removal of common lines against a plain count."""

from __future__ import annotations

import random
from collections import Counter

from airlens.llm import repeated_lines

CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key(line):
    return line.strip(repeated_lines.BLANKS).translate(CAPITALS)


def plain(texts, least):
    held = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < least]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_runs_of_many_batches_count_like_one(spark, scratch_dir):
    """Made-up lines of all frequencies, over enough batches for three levels."""
    draw = random.Random(9)
    pool = [f"line {k}" for k in range(40)] + ["É", "é", "", " \t", "LINE 1 ", "\x0bline 2\r"]
    texts = ["\n".join(draw.choice(pool[: draw.randrange(1, len(pool))]) for _ in range(draw.randrange(6))) for _ in range(170)] + [None]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string")
    runs = []
    for k in range(17):
        runs = repeated_lines.add(runs, docs.where(f"doc_id % 17 = {k}"), scratch_dir, least_docs=20)
    assert [run.level for run in runs] == [2, 0]
    done = repeated_lines.without(docs, repeated_lines.frequent(spark, runs, 20)).orderBy("doc_id").collect()
    want = plain(texts, 20)
    assert [(r.kept, r.n_lines, r.n_dropped) for r in done] == want and 0 < sum(x[2] for x in want) < sum(x[1] for x in want)


def test_odd_documents(spark, odd_docs, scratch_dir):
    """Repeated rows are documents of their own, and null ids lose common lines like others."""
    docs = odd_docs.selectExpr("* EXCEPT (doc_id)", "nullif(doc_id, 0) AS doc_id", "1 AS kept", "2 AS gone", "3 AS line")
    runs = repeated_lines.add([], docs, scratch_dir, least_docs=2)
    done = repeated_lines.without(docs, repeated_lines.frequent(spark, runs, 2))
    assert done.columns == [c for c in docs.columns if c != "kept"] + ["kept", "n_lines", "n_dropped"]
    got = Counter((r.text, r.kept, r.n_lines, r.n_dropped) for r in done.collect())
    texts = [r.text for r in docs.collect()]
    assert got == Counter((text, *x) for text, x in zip(texts, plain(texts, 2), strict=True))
    runs = repeated_lines.add([], docs.limit(0), scratch_dir + "/none")
    assert repeated_lines.without(docs.limit(0), repeated_lines.frequent(spark, runs)).count() == 0
