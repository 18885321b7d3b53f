"""Packing of documents into token sequences of one length.

Only the number of pieces of each length matters for a packing, so the instance shrinks to one count per length
(at most `capacity` numbers, whatever the size of the corpus).  The plan is made on those counts.

First comes the reduction of Martello and Toth: a set of pieces is fixed as a sequence when it dominates every other
set that its first piece could be in, so some best packing contains it.  Best fit, longest pieces first, places the
rest, all equal sequences in one step: the plan has a few patterns per length, however many pieces there are.  Pieces are then numbered within their length and look up their place in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.bpe import SPLIT, read_ranks
from airlens.llm.sharding import number
from airlens.llm.tables import corpus, settle

CAPACITY = 2048
END_ID = 0
ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 64


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def token_pieces(
    docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False,
) -> DataFrame:
    """Documents as pieces of at most `capacity` tokens: id_col, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is the ids of its whole text and a closing id 0, so a null or empty text is one piece of one token.
    A longer document is cut into full pieces; the first one takes what is left over.  Rows are independent.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(table.value).encode_to_numpy
        for batch in batches:
            origin, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                tokens = np.append(encode(text.as_py() or "", disallowed_special=()), END_ID).astype("<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    origin.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(tokens[a:b]))
                    if keep_ids:
                        ids.append(tokens[a:b].astype(np.int32))
            columns = {"id": batch["id"].take(pa.array(origin, pa.int32())), "piece": pa.array(piece, pa.int32())}
            columns |= {name: pa.array(x, pa.int64()) for name, x in (("start", start), ("length", length), ("ids_crc32", crc))}
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    more = ", ids array<int>" if keep_ids else ""
    pieces = rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long{more}")
    return pieces.withColumnRenamed("id", id_col)


class _Counts:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.left)

    def most(self, limit: int, without: tuple[int, ...] = ()) -> int:
        """The longest piece of at most `limit`, the pieces in `without` set aside; 0 if none fits."""
        at = bisect_right(self.sizes, limit) - 1
        while at >= 0 and self.left[self.sizes[at]] <= without.count(self.sizes[at]):
            at -= 1
        return self.sizes[at] if at >= 0 else 0

    def least(self, k: int) -> int:
        """The least length that k pieces can have together."""
        total = 0
        for size in self.sizes:
            taken = min(k, self.left[size])
            total, k = total + taken * size, k - taken
            if not k:
                return total
        return 1 << 60

    def take(self, pieces: tuple[int, ...]) -> int:
        """Removes as many copies of the set as there are; returns their number."""
        times = min(self.left[size] // pieces.count(size) for size in pieces)
        for size in pieces:
            self.left[size] -= times
        for size in set(pieces):
            if not self.left[size]:
                del self.left[size], self.sizes[bisect_left(self.sizes, size)]
        return times


def _dominating(counts: _Counts, size: int, capacity: int) -> tuple[int, ...]:
    """A set with `size` that dominates all others which contain it, or none.

    A set dominates another if the other's pieces could be dealt to the places of its own.
    """
    free = capacity - size
    second = counts.most(free, (size,))
    if not second:
        return (size,)
    if second == free or counts.least(2) > free:
        return size, second
    third = counts.most(free - second, (size, second))
    # With room for two more at most, the shorter of them is no longer than half the room.
    if third and counts.least(3) > free and counts.most(free // 2) <= third:
        return size, second, third
    return ()


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold all pieces: (lengths in one sequence, number of such sequences)."""
    counts, fixed = _Counts(lengths), []
    changed = True
    while changed:
        changed = False
        for size in counts.sizes[::-1]:
            while size in counts.left and (pieces := _dominating(counts, size, capacity)):
                fixed.append((pieces, counts.take(pieces)))
                changed = True

    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free: list[int] = []

    def put(pieces: tuple[int, ...], times: int) -> None:
        rest = capacity - sum(pieces)
        if not room[rest]:
            free.insert(bisect_left(free, rest), rest)
        room[rest].append((pieces, times))

    for size in counts.sizes[::-1]:
        n = counts.left[size]
        while n:
            at = bisect_left(free, size)
            if at < len(free):
                pieces, times = room[free[at]].pop()
                if not room[free[at]]:
                    del free[at]
            else:
                pieces, times = (), n
            # A sequence that got a piece is the fullest one with room, so it also gets the next ones of this length.
            most = (capacity - sum(pieces)) // size
            full = min(times, n // most)
            rest = min(n - full * most, most) if times > full else 0
            if full:
                put((*pieces, *[size] * most), full)
            if rest:
                put((*pieces, *[size] * rest), 1)
            if pieces and times > full + (rest > 0):
                put(pieces, times - full - (rest > 0))
            n -= full * most + rest
    return fixed + [x for sets in room.values() for x in sets]


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """pieces (with a column `length` from 1 to capacity) with sequence_id and offset, the place in that sequence.

    Places are gapless from 0.  Rows equal in `order` are interchangeable.  An empty table gives an empty result.
    """
    pieces = settle(pieces)
    counted = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    total, first = 0, defaultdict(int)
    slots = []
    for lengths, times in plan({row.length: row.n for row in counted}, capacity):
        offset = 0
        for size in lengths:
            slots.append((size << 40 | first[size], total, offset))
            first[size] += times
            offset += size
        total += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 3)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table, key = shared.value, length.to_numpy() << 40 | rank.to_numpy()
        at = table[np.searchsorted(table[:, 0], key, "right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 1] + key - at[:, 0], "offset": at[:, 2]})

    buckets = max(LEAST_BUCKETS, sum(row.n for row in counted) // ROWS_PER_BUCKET)
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    ranked = number(rows, "length", list(order), "rank").withColumn("place", place("length", "rank"))
    return ranked.select(*pieces.columns, "place.*")


def packed_sequences(spark: SparkSession, root: str, ranks_file: str | None = None, docs: DataFrame | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack(token_pieces(docs if docs is not None else corpus(spark, root), ranks))
