"""Document quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document and leaves one bit.  Policies are masks over those bits, so a new
policy, or the effect of leaving one rule out, is read from the ledger without going back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import corpus

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Rule name -> condition under which a document fails it, over the measurements of `measure`.
# The position in this table is the rule's bit; new rules go to the end, so old ledgers stay readable.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "duplicate_text": "100 * n_dup_words > 30 * n_words",
}

# Policy version -> the rules that reject a document under it.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "capitals", "word_length"),
    # Weighs repeated lines by their words: a short line that occurs twice is no fault of a short document.
    "v2": ("few_words", "repeated_words", "symbols", "duplicate_text", "capitals", "word_length"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _repeated_words(starts: str) -> Column:
    """Words covered by windows that begin at the ascending positions `starts`."""
    gaps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), at - F.get(starts, k - 1)))
    return F.aggregate(gaps, F.lit(0).cast("int"), lambda total, gap: total + gap)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts the rules need, one row per input row: id_col and the measurements.

    Words are runs without ASCII white space.  n_repeat_words counts the words inside 8-word windows that occur
    twice or more in the text, n_dup_words those in lines that occurred before.  A null text counts as an empty one:
    all measurements are 0.  Other columns of docs are not read, so their names cannot clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("id", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE))
    rows = rows.select("id", "text", "words", lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(
        F.size("hashes") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("hashes", i, F.lit(WINDOW)))),
    )
    once = F.array_distinct("lines")
    words_once = F.size(F.filter(F.split(F.array_join(once, "\n"), SPACE), lambda w: w != ""))
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(once)).cast("long").alias("n_dup_lines"),
        F.when(F.size(once) < F.size("lines"), F.size("words") - words_once).otherwise(0).cast("long").alias("n_dup_words"),
        windows.alias("windows"),
    )
    # Windows are sorted, so equal ones are neighbours; texts without a repeat skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.withColumn("ordered", ordered).drop("windows")
    twice = F.filter("ordered", lambda w, k: (w.h == F.get("ordered", k - 1).h) | (w.h == F.get("ordered", k + 1).h))
    rows = rows.withColumn("starts", F.array_sort(F.transform(twice, lambda w: w.i))).drop("ordered")
    found = F.coalesce(_repeated_words("starts"), F.lit(0)).cast("long")
    return rows.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_dup_words",
        found.alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every document and `failed`, the bit mask of the rules it fails.

    An empty or null text fails few_words alone; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failed", failed.cast("long"))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only this rule rejects.

    Bit patterns are counted first; there are at most 2^rules of them, whatever the size of the corpus.
    """
    rules = POLICIES[policy]
    counted = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules]))
    counted = counted.select("bits", "n", each.alias("r"))
    return counted.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
    )


def keep_good(docs: DataFrame, policy: str = "v2", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns and no shuffle.

    The whole row travels through the ledger as the identifier, so repeated ids and clashing names are harmless.
    """
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    judged = ledger(whole.select("row", F.col(f"row.`{text_col}`").alias("text")), "row", "text")
    # The row number keeps the optimizer from moving the filter below the measurements, where it would repeat them all.
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.where(passes(policy) & (F.col("number") >= 0)).select("row.*")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed-rule bits and verdicts of every document."""
    rows = ledger(corpus(spark, root))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v2").alias("kept"), "failed",
    )
