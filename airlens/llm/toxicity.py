"""Toxicity of texts whose words may be disguised.

Writers hide words by look-alike characters (1d10t), by spreading letters (i d i o t) and by stretching them
(idiooot).  A noisy-channel decoder restores such words: every character offers the letters that it may stand for,
and the Viterbi path that a character language model of the corpus finds most likely is taken.  A lexicon learned
from labelled documents then scores the restored words.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import corpus

# Letters that a digit or sign may stand for in a disguised word.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
SEPARATORS = ".-_~'`*"
EDGE = re.compile(r"^[^\w@$€]+|[^\w]+$")
SPREAD = re.compile(r"(?<!\S)[^\w\s]{0,3}\S(?:[ \t]+\S){2,}[^\w\s]{0,3}(?!\S)")
LETTER = re.compile(r"[^\W\d_]")
SIGN = re.compile(r"[\d@$!|+€*._~'`-]|(.)\1\1")
PREFIXES = (4, 5, 6, 7)
LABELLED_ROWS = 40_000
LEAST_TOXIC = 4
LEAST_NEW = 2
PRIOR_ROWS = 3.0
THRESHOLD = 0.7

_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)


def count_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of three letters in a row over all texts, as a 27 x 27 x 27 table (0: anything but a-z)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                x = _CLASS[np.frombuffer(f" {text.as_py() or ''} ".encode(), np.uint8)]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "gram long, n long")
    table = np.zeros(27**3)
    for row in parts.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # 27^3 rows at most
        table[row.gram] = row.n
    return table.reshape(27, 27, 27)


class Restorer:
    """Viterbi decoder of disguised words under a character language model."""

    def __init__(self, letters: np.ndarray):
        pairs = letters.sum(0, keepdims=True) + 1.0
        backed = pairs / pairs.sum(2, keepdims=True)
        self.cost = (-np.log((letters + 5.0 * backed) / (letters.sum(2, keepdims=True) + 5.0))).tolist()

    @staticmethod
    def lattice(word: str) -> list[list[str]]:
        """For each place of a word, the letters it may stand for; an empty string leaves the place out."""
        places: list[list[str]] = []
        for m in re.finditer(r"(.)\1*", word):
            char, times = m[1], len(m[0])
            if char.isalpha():
                places += [[char]] + ([["", char]] if times > 2 else [[char]] * (times - 1))
            else:
                some = [*LOOK_ALIKES.get(char, "")]
                places += [some + [""] * (char in SEPARATORS or not some)] * min(times, 2)
        return places

    def restore(self, word: str) -> str:
        """The likeliest reading of a lower-case word."""
        # Paths share their beginnings as linked pairs, so the effort is linear in the length.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for options in self.lattice(word):
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for char in options:
                    if char:
                        c = ord(char) - 96 if "a" <= char <= "z" else 0
                        state, total, way = (b, c), cost + self.cost[a][b][c], (path, char)
                    else:
                        state, total, way = (a, b), cost, path
                    if state not in ahead or total < ahead[state][0]:
                        ahead[state] = total, way
            paths = ahead
        path = min(((cost + self.cost[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])[1]
        found = []
        while path:
            path, char = path
            found.append(char)
        return "".join(reversed(found))


@dataclass
class Words:
    """Distinct restored words of a text, with a bounded memory of words met before."""

    restorer: Restorer
    known: dict[str, str] = field(default_factory=dict)

    def of(self, text: str) -> set[str]:
        lower = text.lower()
        found = set(lower.split())
        found.update(m[0] for m in SPREAD.finditer(lower))
        return found

    def plain(self, word: str) -> str:
        """A word as it was meant; a run of spread letters becomes one word."""
        core = EDGE.sub("", "".join(word.split()))
        return self.restorer.restore(core) if LETTER.search(core) and SIGN.search(core) else core

    def readings(self, word: str, longest: int) -> Iterator[str]:
        """The plain word; for spread letters, whose word borders are lost, also every word of up to `longest` letters in the run."""
        plain = self.plain(word)
        yield plain
        if len(word.split()) > 1:
            for start in range(len(plain) - PREFIXES[0] + 1):
                yield from (plain[start:end] for end in range(start + PREFIXES[0], min(len(plain), start + longest) + 1))


def features(word: str) -> Iterable[str]:
    """A word and its beginnings, which it shares with its inflected forms."""
    yield word
    for size in PREFIXES:
        if len(word) > size:
            yield f"{word[:size]}-"


@dataclass
class ToxicityModel:
    """What scoring needs: letter counts of the corpus and the toxic share of features in labelled texts."""

    letters: np.ndarray
    shares: dict[str, float]


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from labels (id_col, toxic), of which at most `rows` are used, drawn by a hash of the id.

    A feature's share is the toxic part of the labelled texts that have it, drawn towards 0 for rare ones.  Without toxic labels the lexicon is empty and every score is 0.
    """
    letters = count_letters(docs, text_col)
    spark = docs.sparkSession
    drawn = labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("id"), "toxic").orderBy(F.xxhash64(id_col), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id").select("text", "toxic")
    model = spark.sparkContext.broadcast(letters)

    def per_text(wanted: set[str] | None, each: bool):
        """Features of every text as rows, or their counts over all texts of a task."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, total = Words(Restorer(model.value)), Counter()
            for batch in batches:
                found = []
                for text in batch["text"]:
                    own = {f for word in {words.plain(w) for w in words.of(text.as_py() or "")} for f in features(word)}
                    found.append(list(own if wanted is None else own & wanted))
                if each:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["features"])
                else:
                    total.update(f for own in found for f in own)
            if not each:
                yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["feature", "n"])

        return run

    def count(part: DataFrame, wanted: set[str] | None, least: int) -> dict[str, int]:
        # Bounded by the drawn rows: a feature needs `least` of their texts.
        found = part.mapInArrow(per_text(wanted, False), "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
        return {row.feature: row.n for row in found.where(F.col("n") >= least).collect()}

    toxic_texts = texts.where("toxic = 1").select("text").distinct()
    toxic = count(toxic_texts, None, LEAST_TOXIC)
    clean = count(texts.where("toxic = 0").select("text"), set(toxic), 1)
    telling = {f for f, n in toxic.items() if n >= clean.get(f, 0)}
    owned = [row.features for row in toxic_texts.mapInArrow(per_text(telling, True), "features array<string>").collect()]
    return ToxicityModel(letters, explain(owned, clean))


def explain(texts: list[list[str]], clean: dict[str, int]) -> dict[str, float]:
    """Toxic shares of the fewest features that account for the toxic texts.

    Features that alone make a text toxic go before those that only hint at it, then the best evidence goes first.
    Each feature must explain further texts, so words that merely share texts with an insult earn nothing.
    """
    where: dict[str, set[int]] = {}
    for k, own in enumerate(texts):
        for f in own:
            where.setdefault(f, set()).add(k)
    everywhere = {f: len(k) for f, k in where.items()}

    share = {f: n / (n + clean.get(f, 0) + PRIOR_ROWS) for f, n in everywhere.items()}

    def rank(f: str) -> tuple[bool, float, int, str]:
        return share[f] < THRESHOLD, -len(where[f]) * share[f], len(f), f

    shares: dict[str, float] = {}
    heap = [rank(f) for f in where]
    heapq.heapify(heap)
    done: set[int] = set()
    while heap:
        old = heapq.heappop(heap)
        f = old[-1]
        where[f] -= done
        if len(where[f]) < LEAST_NEW:
            continue
        if rank(f) > old:  # some of its texts are explained by now
            heapq.heappush(heap, rank(f))
            continue
        shares[f] = share[f]
        done |= where[f]
    return shares


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function: text -> toxicity from 0 to 1, the toxic share of the text's most telling word.

    Null and empty texts score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, shares, known = Words(Restorer(shared.value.letters)), shared.value.shares, {}
        longest = max(map(len, shares), default=0)

        def share(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) > 300_000:
                    known.clear()
                value = known[word] = max(shares.get(f, 0.0) for plain in words.readings(word, longest) for f in features(plain))
            return value

        for texts in batches:
            yield texts.map(lambda text: max(map(share, words.of(text or "")), default=0.0)).astype("float64")

    return lambda text: score(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that are never learned from, so that their scores can be judged: a third, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def model_for(spark: SparkSession, root: str) -> ToxicityModel:
    """Model of the corpus in root, learned from its labels outside the held-out third."""
    return fit(corpus(spark, root), corpus(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = scorer(spark, model_for(spark, root))
    rows = corpus(spark, root).select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return rows.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
