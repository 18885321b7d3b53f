"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text exactly one token can end its encoding.  Storing that token per prefix encodes
the piece from left to right: the token that ends at a position is the one whose bytes match there and which BPE
keeps apart from the last token of the prefix before it.  Since a prefix's answer never depends on later bytes,
text can be appended, or edited near its end, by going on from a stored prefix instead of encoding anew.

The split pattern cuts a text into pieces first; no token crosses a cut.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import corpus

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
CHUNK = 2_000_000
NEVER = float("inf")


class PrefixEncoder:
    """Encoder for one table of ranks (token bytes -> id, lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.sizes = {i: len(token) for token, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.split = regex.compile(SPLIT)
        self._apart: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}  # ids as 32-bit numbers, ready to be joined

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at each byte; built when first needed, since decoding does without."""
        found = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            found.add_word(token.decode("latin-1"), i)
        found.make_automaton()
        return found

    @lru_cache(maxsize=None)
    def _edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]] | None:
        """What stands at the token's first and at its last byte while BPE builds it: parts, each with the rank of
        the merge that ends it.  None for the few table entries that merging their own bytes doesn't give."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        first, last = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == NEVER:
                return None
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (data, NEVER)], [*last, (data, NEVER)]

    def apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        Merges happen in the order of their ranks, the leftmost first.  The tokens would grow together if some part
        at the end of the left one and some part at the start of the right one merge before either is merged away.
        """
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            a, b, ranks = self._edges(left), self._edges(right), self.ranks
            known = bool(a and b) and not any(
                (joined := ranks.get(x + y)) is not None and joined < x_ends and joined <= y_ends for x, x_ends in a[1] for y, y_ends in b[0]
            )
            self._apart[left, right] = known
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """last[i] is the last token of data[:i + 1]; fills the list up to the whole of data, in place.

        The automaton names every token that ends at a byte, the longest first; one of them fits.
        """
        known, apart, sizes, done = self._apart.get, self.apart, self.sizes, len(last)
        for end, token in self.endings.iter(data.decode("latin-1"), max(0, done - self.longest)):
            if end < done:
                continue
            start = end - sizes[token]
            if start < 0:
                fits = self._edges(token)
            elif (fits := known((last[start], token))) is None:
                fits = apart(last[start], token)
            if fits:
                last.append(token)
                done += 1
        return last

    def walk(self, data: bytes, last: list[int]) -> array:
        """The encoding, read back from the last tokens of the prefixes."""
        ids, end = array("i"), len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        ids.reverse()
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Encode matches of the split pattern that are new.  In sorted order neighbours share long prefixes, whose
        last tokens are kept.  A match that is itself in the table is one token."""
        if len(self._pieces) + len(pieces) > REMEMBERED:
            self._pieces.clear()
        before, last = b"", []
        for text in sorted(text for text in pieces if text not in self._pieces):
            data = text.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self._pieces[text] = array("i", [whole]).tobytes()
                continue
            same = min(len(before), len(data))
            while before[:same] != data[:same]:
                same -= 1
            del last[same:]
            self._pieces[text] = self.walk(data, self.extend(data, last)).tobytes()
            before = data

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.split.findall(text) for text in texts]
        self.learn(set(chain.from_iterable(cut)))
        ids = self._pieces.__getitem__
        return [np.frombuffer(b"".join(map(ids, pieces)), np.int32) for pieces in cut]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def append(self, text: str, ids: np.ndarray, more: str) -> np.ndarray:
        """Encoding of text + more from that of text: only the last two pieces can change."""
        starts = [0, 0, *(m.start() for m in self.split.finditer(text))]
        tail = text[starts[-2] :]
        kept = len(ids) - len(self.encode(tail))
        return np.concatenate([ids[:kept], self.encode(tail + more)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _encoder(table: bytes) -> PrefixEncoder:
    lines = (line.split() for line in table.splitlines() if line)
    return PrefixEncoder({base64.b64decode(token): int(i) for token, i in lines})


def read_ranks(path: str) -> bytes:
    """A rank file's content: a base64 token and its id per line, a few hundred kB whatever the corpus."""
    with open(path, "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that no output batch gathers more than a few very long texts."""
    for batch in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column].cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK, "right")))
            yield batch.slice(start, end - start)
            start = end


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and token_ids (array of int) of every row; a null or empty text has no ids.

    Rows are independent: repeated rows repeat, other columns are not read, an empty table stays empty.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text" if id_col != "text" else "text_"))
    name = rows.columns[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table.value)
        for batch in _slices(batches, name):
            ids = encoder.encode_all([text or "" for text in batch[name].to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.ListArray.from_arrays(ends, values)], [id_col, "token_ids"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, token_ids array<int>")


def decode(rows: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """rows with `decoded`, the bytes that their ids stand for (null ids: null)."""
    table = rows.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        encoder = _encoder(table.value)
        return ids.map(lambda x: None if x is None else encoder.decode(x))

    return rows.withColumn("decoded", joined(ids_col))


def token_round_trip(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded bytes."""
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = decode(encode(corpus(spark, root), ranks), ranks)
    return rows.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
