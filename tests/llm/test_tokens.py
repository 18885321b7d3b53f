"""Tokens, packing and shards: exact against public tokenizers, gapless and complete."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm import bpe, packing, sharding
from pyspark.sql import functions as F


def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_public_tokenizer_and_decode_to_the_text(spark, odd_docs, ranks):
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    tokenizer = reference()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row.token_ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert bpe.encode(odd_docs.limit(0), ranks).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet="ab 'lvre\n\t1é世!", max_size=30), st.text(alphabet="ab 'lvre\n\t1é世!", max_size=12))
def test_appending_equals_encoding_anew(text, more):
    encoder = bpe._encoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    assert encoder.append(text, encoder.encode(text), more).tolist() == encoder.encode(text + more).tolist()


def test_sequences_are_gapless_and_hold_every_token(spark, odd_docs, ranks):
    pieces = packing.token_pieces(odd_docs, ranks, capacity=256, keep_ids=True)
    rows = packing.pack(pieces, 256).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(int)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
        by_document[row.doc_id] += row.length
        assert len(row.ids) == row.length <= 256
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    tokenizer = reference()
    for row in odd_docs.where("doc_id > 0").collect():
        assert by_document[row.doc_id] == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1
    assert packing.pack(packing.token_pieces(odd_docs.limit(0), ranks)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), min_size=1, max_size=4))
def test_plan_places_every_piece_and_is_near_the_best(lengths):
    sequences = packing.plan(dict(lengths), 12)
    placed = defaultdict(int)
    for pieces, times in sequences:
        assert sum(pieces) <= 12 and times > 0
        for size in pieces:
            placed[size] += times
    assert dict(placed) == lengths

    def best(items, rooms):
        if not items:
            return len(rooms)
        tried = {r for r in rooms if r >= items[0]}
        options = [best(items[1:], tuple(sorted([*rooms[: rooms.index(r)], *rooms[rooms.index(r) + 1 :], r - items[0]]))) for r in tried]
        return min([*options, best(items[1:], tuple(sorted([*rooms, 12 - items[0]])))])

    items = tuple(sorted((size for size, n in lengths.items() for _ in range(n)), reverse=True))
    if len(items) <= 6:
        assert sum(n for _, n in sequences) <= best(items, ()) + 1


def test_plan_stays_small_and_equals_best_fit_piece_by_piece():
    draw = np.random.default_rng(3)
    lengths = {int(size): int(draw.integers(1, 60)) for size in draw.choice(np.arange(20, 400), 150, replace=False)}
    fills = []
    for size in sorted(lengths, reverse=True):
        for _ in range(lengths[size]):
            at = max((k for k, fill in enumerate(fills) if fill + size <= 1000), key=fills.__getitem__, default=None)
            if at is None:
                fills.append(size)
            else:
                fills[at] += size
    assert sorted(sum(pieces) for pieces, times in packing.plan(lengths, 1000) for _ in range(times)) == sorted(fills)
    many = packing.plan({size: 100_003 * n for size, n in lengths.items()}, 1000)
    assert len(many) < 4 * len(lengths)


def test_shards_are_even_and_carry_the_mixture(spark, odd_docs):
    docs = spark.range(1000).selectExpr("id AS doc_id", "if(id % 4 = 0, NULL, if(id % 4 = 1, 'a', 'b')) AS source")
    rows = sharding.interleave(docs, 7, {"source_": F.col("source")}).toPandas()
    assert len(rows) == 1000 and rows.doc_id.is_unique
    counts = rows.groupby("shard").slot.agg(["count", "max"])
    assert counts["count"].max() - counts["count"].min() <= 1 and (counts["max"] == counts["count"] - 1).all()
    share = rows.assign(b=rows.source_ == "b").groupby("shard").b.mean()
    assert np.allclose(share, 0.5, atol=0.02)
    assert sharding.interleave(odd_docs, 40, {"text_": F.col("text")}).count() == odd_docs.count()
    assert sharding.interleave(odd_docs.limit(0), 40, {"text_": F.col("text")}).count() == 0
