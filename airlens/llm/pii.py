"""Personal data and secrets replaced by surrogates.

Every detected value gets a surrogate of the same type and format: digits stay digits, letters keep their script, case and
vowel pattern, addresses stay addresses, a number that passes the checksum of cards still does.

Names are found after a title.  Each part of a name is replaced by itself, wherever the text mentions it again, so all
mentions of a person stay together.  A given name after "Mr" or "Frau" gets an ending that reads as male or female.

Surrogates come from a keyed cipher over the value's own alphabets.  It is one-to-one and maps no value to itself, so
equal values share a surrogate in the whole corpus and different ones do not, without a shared table of values met so far.
Values of over 64 characters get a keyed SHA-256 stream instead.  The endings of given names could make two names equal;
this is checked in every text, which then does without endings.  `collisions` verifies a whole corpus.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import corpus

LONGEST_CIPHERED = 64

# Titles before a name, in the languages of the corpus.
WOMEN = r"(?iu:Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Mme|Mlle|Señora|Señorita|Sra|Srta|Dra|Profa)|Lady|Doña|г-жа"
MEN = r"(?iu:Mr|Herrn?|Monsieur|Señor|Sr)|Sir|Don|M(?=\.)|г-н"
DEGREES = r"(?i:Dr|Prof|Professor|Dra|Profa)"
AFTER_TITLE = r"(?:\.\s?|\s)"
# Words in front of a surname, and words that start a sentence and are no names.
PARTICLES = r"(?:(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|ter|ten|al|el|bin) |[dl]['’]){0,3}"
NO_NAMES = "The|This|That|She|You|They|And|But|Les|Elle|Der|Die|Das|Sie|Und|Los|Las|Ella"

WORD_CHAR = r"\p{L}\p{M}\p{N}_"
NAME = rf"(?!(?:{NO_NAMES})(?![{WORD_CHAR}]))\p{{Lu}}\p{{M}}*+(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]++(?:-\p{{Ll}}[\p{{L}}\p{{M}}]*+){{0,3}}+"
TITLE = rf"(?<![{WORD_CHAR}])(?:{WOMEN}|{MEN}|{DEGREES}|Me(?=\.)){AFTER_TITLE}(?:{DEGREES}{AFTER_TITLE}){{0,3}}"
TITLED = rf"{TITLE}(?:\p{{Lu}}\. ?){{0,3}}{PARTICLES}{NAME}(?:[ -](?:\p{{Lu}}\. ?){{0,2}}{PARTICLES}{NAME}){{0,2}}"
MENTION = rf"(?<![{WORD_CHAR}]){NAME}"

LOCAL_PHONE = r"\(?\d{3}\)?[^\w\n]{1,6}\d{3}[^\w\n]{1,6}\d{4}"
GAP = r"[^\w\n]{0,5}"
# A number ends where no digit or word goes on; an extension may follow.
END = rf"(?!\d|(?!x\d|ext)[{WORD_CHAR}])"
REST = r"""[^\s"'<>,;()\[\]]*+"""

# What is replaced besides names, by type; all values start where no word character stands before.  The ending of a mail
# domain stays as it is.
PATTERNS = {
    "secret": (
        rf"(?=[A-Za-z+/_-]{{0,99}}+\d)[\w+/-]{{8}}(?<=(?i:password|passwd|secret|token|api.?key)[^\w\n]{{0,5}}[=:][^\w\n]{{0,5}}.{{8}}){REST}"
        # Without a digit, only what is clearly assigned: a password, or another secret that is no call or field of a program.
        rf"|(?<=[=:]{GAP})(?<=(?i:password|passwd|pwd|passwort|kennwort|contraseña|mot de passe){GAP}[=:]{GAP})[\w+/-]{{4,}}+{REST}"
        rf"|(?<=={GAP})(?<=(?i:secret|token|api.?key){GAP}={GAP})[\w+/-]{{8,}}+(?!\.\w|[(\[])"
        r"|A[KS]IA[A-Z0-9]{16}(?!\w)|(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{32,}+(?!\w)"
    ),
    "email": rf"(?<![{WORD_CHAR}.%+-])[{WORD_CHAR}.%+-]++@[{WORD_CHAR}-]++(?:\.[{WORD_CHAR}-]++){{0,20}}?(?=\.\p{{L}}{{2,}}+(?![{WORD_CHAR}-]))",
    "ip": r"(?<!\.)(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}(?!\.?\d)",
    "phone": (
        # After a plus sign, with a leading 0, or nine digits in groups.  Dates with a leading 0 are none.
        rf"{LOCAL_PHONE}{END}|(?<=\+)(?!1[^\w\n]{{1,6}}{LOCAL_PHONE})\d(?:[ ./()-]{{0,3}}\d){{7,14}}{END}"
        rf"|(?<!\d[.,])\(?0(?!\d?[./-]\d{{1,2}}[./-]\d{{4}}(?!\d))\d(?:[ ./()-]{{0,2}}\d){{7,10}}{END}"
        rf"|[679]\d\d(?:(?: \d{{3}}){{2}}|(?: \d\d){{3}})(?! ?\d){END}"
    ),
    "card": r"\d(?:[ -]?\d){12,18}(?!\w)",
}
ANY = rf"(?<![{WORD_CHAR}])(?:{'|'.join(PATTERNS.values())})"


def _small_letters() -> tuple[str, ...]:
    """Alphabets of all small letters that there are: by script, with common vowels and consonants apart."""
    common = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
    others = defaultdict(str)
    for char in map(chr, range(128, 0x10000)):
        if unicodedata.category(char) == "Ll" and char != "µ" and not any(char in letters for letters in common):
            script = unicodedata.name(char, "").split(" ")[0]
            # Letters without a capital of their own stay among themselves, so that capitals remain one letter.
            single = char.upper().lower() == char != char.upper()
            others[script if script in ("LATIN", "GREEK", "CYRILLIC") else "other", char < "ƀ", single] += char
    return *common, *others.values()


# A character is replaced by one of its own alphabet; those of no alphabet stay.
OF_NAMES = _small_letters()
OF_VALUES = ("0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ", *OF_NAMES[2:])


def _shifted(char: Column, by: Column, alphabets: tuple[str, ...], sign: int) -> Column:
    """char moved along its alphabet by a pseudo-random number of places, backwards if sign is -1."""

    def moved(letters: Column) -> Column:
        size = F.char_length(letters)
        return F.substr(letters, F.pmod(F.instr(letters, char) - 1 + sign * F.pmod(by, size), size).cast("int") + 1, F.lit(1))

    own = F.filter(F.split(F.lit("|".join(alphabets)), r"\|"), lambda letters: F.instr(letters, char) > 0)
    return F.coalesce(F.get(F.transform(own, moved), F.lit(0)), char)


def _ciphered(value: Column, key: str, alphabets: tuple[str, ...], sign: int = 1) -> Column:
    """One pass over the characters; each moves by a hash of the key and of all plain characters before it.

    With sign -1 it undoes such a pass.
    """

    def step(out: Column, i: Column) -> Column:
        before = F.substr(value, F.lit(1), i - 1) if sign > 0 else out
        return F.concat(out, _shifted(F.substr(value, i, F.lit(1)), F.xxhash64(F.lit(key), i, before), alphabets, sign))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), F.lit(""), step)


def _in_turn(value: Column, *steps) -> Column:
    """The steps applied one after the other, each result computed once."""
    out = F.array(value)
    for step in steps:
        out = F.transform(out, step)
    return F.get(out, F.lit(0))


def _both_ways(value: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """Passes from the left and from the right, one place further in every alphabet, and the passes undone.

    Every character depends on all others.  The step in the middle leaves no text as it is, so neither does the whole.
    """
    return _in_turn(
        value,
        lambda v: F.reverse(_ciphered(v, f"{key}>", alphabets)),
        lambda v: _ciphered(v, f"{key}<", alphabets),
        lambda v: F.translate(v, "".join(alphabets), "".join(a[1:] + a[0] for a in alphabets)),
        lambda v: F.reverse(_ciphered(v, f"{key}<", alphabets, -1)),
        lambda v: _ciphered(v, f"{key}>", alphabets, -1),
    )


def _other_address(value: Column, key: str) -> Column:
    """The same for the four numbers of an IP address, each from 0 to 255."""

    def moved(numbers: Column, side: str) -> Column:
        return F.transform(numbers, lambda n, i: F.pmod(n + F.pmod(F.xxhash64(F.lit(key + side), i, F.slice(numbers, F.lit(1), i)), F.lit(256)), F.lit(256)))

    def moved_back(numbers: Column, side: str) -> Column:
        def step(out: Column, n: Column) -> Column:
            return F.concat(out, F.array(F.pmod(n - F.pmod(F.xxhash64(F.lit(key + side), F.size(out), out), F.lit(256)), F.lit(256))))

        return F.aggregate(numbers, F.array().cast("array<bigint>"), step)

    numbers = _in_turn(
        F.split(value, r"\.").cast("array<bigint>"),
        lambda p: F.reverse(moved(p, ">")),
        lambda p: moved(p, "<"),
        lambda p: F.transform(p, lambda n: F.pmod(n + 1, F.lit(256))),
        lambda p: F.reverse(moved_back(p, "<")),
        lambda p: moved_back(p, ">"),
    )
    return F.array_join(numbers.cast("array<string>"), ".")


def _hashed(value: Column, key: str) -> Column:
    """A surrogate for a value of any length: blocks of a keyed SHA-256 stream, hexadecimal if the value is."""

    def stream(seed: Column) -> Column:
        block = lambda i: F.sha2(F.concat(seed, i.cast("string")).cast("binary"), 256)
        text = lambda i: F.when(value.rlike("^[0-9a-fA-F]++$"), block(i)).otherwise(F.translate(F.base64(F.unhex(block(i))), "=", ""))
        return F.substr(F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.char_length(value) / 43)), text), ""), F.lit(1), F.char_length(value))

    return _in_turn(F.sha2(F.concat(F.lit(key), value).cast("binary"), 256), stream)


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows these."""
    single = lambda d, i: F.when(i % 2 == 1, d).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d))
    numbers = F.transform(F.reverse(F.regexp_extract_all(digits, F.lit(r"\d"), F.lit(0))), lambda d: d.cast("int"))
    return F.pmod(-F.aggregate(F.transform(numbers, single), F.lit(0), lambda a, b: a + b), F.lit(10))


def _ciphered_value(value: Column, key: str) -> Column:
    """Another value of the same form.  The 0 before an area code and the type of an access key stay, and a card number
    is valid exactly if the old one was."""
    card = value.rlike(r"^\d(?:[ -]?\d){12,18}$")
    kept = F.regexp_extract(value, r"^(?:\(?0(?=[^\p{L}]*$)|A[KS]IA(?=[A-Z0-9]{16}$))", 0)
    core = F.substr(value, F.char_length(kept) + 1, F.char_length(value) - F.char_length(kept) - card.cast("int"))
    off = F.right(value, F.lit(1)).try_cast("int") - _check_digit(F.substr(value, F.lit(1), F.char_length(value) - 1))
    return _in_turn(
        core,
        lambda c: F.concat(kept, _both_ways(c, key, OF_VALUES)),
        lambda new: F.when(card, F.concat(new, F.pmod(_check_digit(new) + off, F.lit(10)).cast("string"))).otherwise(new),
    )


def surrogate(value: Column, key: str) -> Column:
    """The replacement of one detected value that is no name, by its own form."""
    long_address = F.overlay(_hashed(value, key), F.lit("@"), F.char_length(value) - 12)
    return (
        F.when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _other_address(value, key))
        .when(F.char_length(value) <= LONGEST_CIPHERED, _ciphered_value(value, key))
        .when(value.contains("@"), long_address).otherwise(_hashed(value, key))
    )


def _all(text: Column, pattern: str) -> Column:
    """All matches in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def _filled(text: Column, pattern: str, new: Column) -> Column:
    """text with the matches of pattern replaced by new ones."""
    whole = F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return F.when(F.size(new) > 0, whole).otherwise(text)


def _ending(word: Column, sex: Column) -> Column:
    """What makes a given name read as a man's or a woman's in its script."""
    pick = lambda man, woman: F.when(sex == "man", man).when(sex == "woman", woman).otherwise("")
    return F.when(word.rlike(r"\p{IsCyrillic}"), pick("ий", "ия")).when(word.rlike(r"\p{IsGreek}"), pick("ος", "α")).otherwise(pick("o", "a"))


def _names(text: Column, key: str) -> Column:
    """The parts of all names that follow a title in text, in small letters, each once with its surrogate.

    They come in groups by hash, about as many as each group has members, so that looking up a word stays cheap in a
    text with very many names.  A given name that follows titles of both sexes is taken for a man's.
    """

    def parts(run: Column) -> Column:
        sex = F.when(run.rlike(rf"^(?:{WOMEN}){AFTER_TITLE}"), "woman").when(run.rlike(rf"^(?:{MEN}){AFTER_TITLE}"), "man").otherwise("open")
        words = _all(F.regexp_replace(run, f"^{TITLE}", ""), MENTION)
        return _in_turn(words, lambda w: F.transform(w, lambda x, i: F.struct(F.lower(x).alias("word"), F.when(i < F.size(w) - 1, sex).otherwise("open").alias("sex"))))

    def once(found: Column) -> Column:
        return F.filter(found, lambda e, i: (i == 0) | (F.get(found, F.greatest(i - 1, F.lit(0)))["word"] != e["word"]))

    def replaced(found: Column) -> Column:
        new = F.transform(found, lambda e: F.struct(e["word"].alias("word"), _both_ways(e["word"], key, OF_NAMES).alias("plain"), _ending(e["word"], e["sex"]).alias("ending")))
        return _in_turn(new, lambda n: _in_turn(
            F.size(F.array_distinct(F.transform(n, lambda e: F.concat(e["plain"], e["ending"])))) == F.size(n),
            lambda distinct: F.transform(n, lambda e: F.struct(e["word"].alias("word"), F.when(distinct, F.concat(e["plain"], e["ending"])).otherwise(e["plain"]).alias("new"))),
        ))

    def grouped(found: Column) -> Column:
        groups = F.ceil(F.sqrt(F.size(found))).cast("int")
        return F.transform(F.sequence(F.lit(0), groups - 1), lambda k: F.filter(found, lambda e: F.pmod(F.hash(e["word"]), groups) == k))

    # Known sexes sort before "open".
    found = F.array_sort(F.array_distinct(F.flatten(F.transform(_all(text, TITLED), parts))))
    return _in_turn(found, once, lambda f: F.when(F.size(f) > 0, _in_turn(f, replaced, grouped)))


def _renamed(word: Column, names: Column) -> Column:
    """The surrogate of a word with its capitals in place; null for a word that is no name."""

    def capitals(new: Column) -> Column:
        old = F.split(word, "")
        shouted = (word == F.upper(word)) & (F.char_length(word) > 1)
        letters = F.transform(F.split(new, ""), lambda c, i: F.when(shouted | (F.get(old, i) != F.lower(F.get(old, i))), F.upper(c)).otherwise(c))
        return F.when(new.isNotNull(), F.array_join(letters, ""))

    group = F.get(names, F.pmod(F.hash(F.lower(word)), F.size(names)))
    return _in_turn(F.get(F.filter(group, lambda e: e["word"] == F.lower(word)), F.lit(0))["new"], capitals)


def _replaced(rows: DataFrame, text: Column, key: str) -> DataFrame:
    """rows with `values` and `new` (what was found besides names, and its surrogates), `words` and `renamed` (all words
    with a capital, and surrogates of those that are names; empty without names), and the new text as `clean`."""
    none = F.array().cast("array<string>")
    rows = rows.withColumn("values", _all(text, ANY)).withColumn("new", F.transform("values", lambda v: surrogate(v, key)))
    rows = rows.withColumn("clean", _filled(text, ANY, F.col("new"))).withColumn("names", _names(F.col("clean"), key))
    rows = rows.withColumn("words", F.when(F.col("names").isNotNull(), _all(F.col("clean"), MENTION)).otherwise(none))
    rows = rows.withColumn("renamed", F.transform("words", lambda w: _renamed(w, F.col("names"))))
    return rows.withColumn("clean", _filled(F.col("clean"), MENTION, F.zip_with("renamed", "words", lambda new, old: F.coalesce(new, old))))


def replacements(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """value and surrogate of everything detected, one row per place; for a name, one per part."""
    found = _replaced(docs.select(docs[text_col].alias("text")), F.col("text"), key)
    pairs = F.concat(F.arrays_zip("values", "new"), F.arrays_zip(F.col("words").alias("values"), F.col("renamed").alias("new")))
    return found.select(F.explode(pairs).alias("pair")).select(F.col("pair.values").alias("value"), F.col("pair.new").alias("surrogate")).where("surrogate IS NOT NULL")


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """docs with all detected values of text_col replaced; rows, other columns and their order stay.

    count_col, if given, is added with the number of places replaced; each part of a name counts.

    Null and empty texts, and texts without such values, are left as they are.  Initials and titles stay.
    """
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = _replaced(row, F.col(f"row.`{text_col}`"), key)
    columns = [F.col("clean").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    count = F.size("values") + F.size(F.array_compact("renamed"))
    return found.select(*columns, *([count.alias(count_col)] if count_col else []))


def collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for several values, or for themselves; an empty result is the expected one."""
    found = replacements(docs, key, text_col).distinct().groupBy("surrogate").agg(F.count("*").alias("values"), F.max(F.col("value") == F.col("surrogate")).alias("same"))
    return found.where("values > 1 OR same")


def private_values_replaced(spark: SparkSession, root: str, key: str = "surrogates") -> DataFrame:
    """Every document with its personal data and secrets replaced, and how many values that were."""
    return pseudonymize(corpus(spark, root).select("doc_id", "text"), key, count_col="n_replaced")
