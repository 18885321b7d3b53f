"""Filters and links against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime

import numpy as np

from airlens.llm import near_vectors, pii, quality_rules, similar_texts, site_quality, toxicity, url_lists
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(words):
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    return len({k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)})


def test_measurements_equal_a_plain_count(spark, odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = quality_rules.ledger(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        words = WORD.findall(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated(words))
    again = spark.createDataFrame([(1, "a b c d e f g h i " * 3 + "x\nx\ny # #")], "doc_id int, text string")
    row = quality_rules.ledger(again).first()
    assert row.n_repeat_words == 27 and row.n_dup_lines == 0 and row.n_symbols == 2


def test_good_documents_keep_all_columns_and_ablation_adds_up(odd_docs):
    kept = quality_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 6}
    ledger = quality_rules.ledger(odd_docs)
    table = {r.rule: r for r in quality_rules.ablation(ledger, "v1").collect()}
    assert table["few_words"].failing == ledger.where("n_words < 20").count()
    assert quality_rules.ledger(odd_docs.limit(0)).count() == 0


def test_a_short_line_twice_is_no_fault_but_repeated_text_is(spark):
    prose = [" ".join(f"word{k}x{i}" for i in range(25)) for k in range(3)]
    texts = ["\n".join(["A short line", prose[0], "A short line"]), "\n".join([*prose, "six words in a short line"] + ["six words in a short line"] * 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.n_dup_words for r in quality_rules.measure(docs).orderBy("doc_id").collect()] == [3, 42]
    assert [r.doc_id for r in quality_rules.keep_good(docs).collect()] == [0]


def test_links_equal_brute_force(spark, odd_docs):
    """Made-up texts at all distances around the threshold."""
    draw = random.Random(4)
    texts = []
    for size in (6, 9, 30, 70, 90, 400):
        base = [f"w{draw.randrange(5000)}" for _ in range(size)]
        for edits in range(9):
            words = base[:]
            for _ in range(edits * size // 60):
                words[draw.randrange(size)] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(words[: size - edits % 3]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(similar_texts.shingles(t).tolist()) for t in texts]
    parent = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    for exact in (False, True):
        assert {r.doc_id: r.component_id for r in similar_texts.similar_groups(docs, exact=exact).collect()} == dict(enumerate(parent))
    odd = {r.doc_id: r for r in similar_texts.similar_groups(odd_docs).collect()}
    assert odd[1].component_id == odd[8].component_id == 0 and odd[2].component_id == 2 and odd[3].n_shingles == 0


def test_comparisons_grow_in_step_with_a_group(spark, monkeypatch):
    """Made-up near copies that differ in up to four of 200 words, so that many of them are not linked directly."""
    compared, counts = similar_texts._compared, []
    monkeypatch.setattr(similar_texts, "_compared", lambda pairs, texts: (counts.append(pairs.count()), compared(pairs, texts))[1])
    totals = []
    for size in (300, 1200):
        draw, texts = random.Random(2), []
        for _ in range(size):
            words = [f"w{k}" for k in range(200)]
            for _ in range(draw.randrange(5)):
                words[draw.randrange(200)] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(words))
        counts.clear()
        groups = similar_texts.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        sizes = Counter(r.component_id for r in groups.collect())
        assert sizes[0] > 0.9 * size
        totals.append(sum(counts))
    assert totals[1] < 6 * totals[0], totals


def test_texts_changed_too_much_are_not_compared_with_a_whole_group(spark, monkeypatch):
    """Made-up copies: half with one of 200 words changed, half with six, which are linked with nothing."""
    compared, counts = similar_texts._compared, []
    monkeypatch.setattr(similar_texts, "_compared", lambda pairs, texts: (counts.append(pairs.count()), compared(pairs, texts))[1])
    draw, size, texts = random.Random(5), 600, []
    for k in range(size):
        words = [f"w{k}" for k in range(200)]
        for place in draw.sample(range(5, 195, 6), 6 if k % 2 else 1):
            words[place] = f"e{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    groups = similar_texts.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {k: k if k % 2 else 0 for k in range(size)}
    assert sum(counts[1:]) < size, counts


def test_the_corpus_is_read_equally_often_for_groups_of_any_size(spark):
    """Made-up near copies that differ in up to four of 200 words: larger groups take more steps of comparison."""
    for size in (40, 600):
        draw, texts = random.Random(2), []
        for _ in range(size):
            words = [f"w{k}" for k in range(200)]
            for place in draw.sample(range(200), draw.randrange(5)):
                words[place] = f"e{draw.randrange(10**6)}"
            texts.append(" ".join(words))
        reads = spark.sparkContext.accumulator(0)
        counted = F.udf(lambda text, reads=reads: (reads.add(1), text)[1])
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text", counted("text"))
        assert similar_texts.similar_groups(docs).count() == size
        assert reads.value <= 3 * size


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 16))
    x = np.concatenate([base + draw.normal(size=base.shape) * s for s in (0, 0.05, 0.1, 0.2)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, x[0].tolist(), None), (104, x[0].tolist(), 0), (105, [None] * 16, 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id")
    x = np.concatenate([x, x[:1]])
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([*(i % 2 for i in range(80)), 0])
    links = ((unit @ unit.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    assert found.n_links[[*range(80), 104]].tolist() == links.tolist()
    assert (found.n_links[[100, 101, 102, 103, 105]] == 0).all() and found.component_id[104] == 0


def test_no_link_is_lost_between_lists(spark, monkeypatch):
    """Made-up vectors in 75 lists, many of them close to a border."""
    monkeypatch.setattr(near_vectors, "VECTORS_PER_LIST", 20)
    draw = np.random.default_rng(7)
    x = np.repeat(draw.normal(size=(250, 12)), 6, axis=0)
    x += draw.normal(size=x.shape) * 0.12
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = near_vectors.near_duplicates(docs).toPandas().set_index("vec_id").n_links
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert found[range(len(x))].tolist() == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist() and found.sum() > 1000


def test_surrogates_keep_format_and_identity(odd_docs, spark):
    text = "a.b7@mail.example.com 10.20.30.40 4041894974608795 password=a9ce335683f9772ddc Frau Muster"  # invented values
    docs = spark.createDataFrame([(1, text), (2, text + " version 2.0."), (3, None), (4, "")], "doc_id int, text string")
    rows = {r.doc_id: r.text for r in pii.pseudonymize(docs, "k").collect()}
    assert rows[2] == rows[1] + " version 2.0." and rows[3] is None and rows[4] == ""
    assert all(value not in rows[1] for value in ("a.b7@mail", "10.20.30.40", "4041894974608795", "a9ce335683f9772ddc", "Muster"))
    assert re.fullmatch(r"[a-z]\.[a-z]\d@[a-z]{4}\.\w+\.com (\d{1,3}\.){3}\d{1,3} \d{16} password=[0-9a-f]{18} Frau [A-Z][a-z]{5}", rows[1])
    many = spark.range(3000).selectExpr("concat('call (377) 555-', lpad(id, 4, '0')) AS text")
    assert pii.collisions(many, "k").count() == 0
    assert pii.pseudonymize(odd_docs, "k").columns == odd_docs.columns


def test_no_short_value_stays_or_shares_its_surrogate(spark):
    """All names of two letters, and made-up addresses."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [(f"Frau {a.upper()}{b}",) for a in letters for b in letters] + [(f"from 10.0.{i}.{j} on",) for i in range(9) for j in range(50)]
    docs = spark.createDataFrame(texts, "text string")
    kept = docs.where("text NOT RLIKE 'Frau (Dr|Mr|Ms|Sr)'")
    assert pii.pseudonymize(kept, "k", count_col="n").where("n != 1").count() == 0
    for key in ("surrogates", "k"):
        assert pii.collisions(docs, key).count() == 0


def test_private_values_of_all_languages_are_found(spark):
    """Made-up names, numbers and passwords."""
    found = {
        "06 12 34 56 78": "appelez le {} demain", "49 170 1234567": "Tel. +{}.", "34 612 345 678": "llame al +{}", "0170/1234567": "mobil {}",
        "612 345 678": "móvil {}", "(377) 555-7713": "call +1 {} now", "Weber": "Herr Dr. {} kam", "Petit": "chez Mme {}.", "Ruiz": "la Sra. {} dijo",
        "Dupont": "M. {} est là", "sunflower": "password={}", "Sonnenblume": "Passwort: {}", "abcdefghijkl": "token = '{}'",
    }
    rows = [(value, text.format(value)) for value, text in found.items()]
    rows += [(None, text) for text in ("on 01.02.2023 12 people", "token = tokenizer.next()", "the secret: nobody knows", "3.0123456789", "in 1999 2000 2001")]
    docs = spark.createDataFrame([(text,) for _, text in rows], "text string")
    assert sorted(r.value for r in pii.replacements(docs, "k").collect()) == sorted(found)


def test_people_keep_one_surrogate_each_wherever_they_are_mentioned(spark):
    """Made-up people."""
    texts = [
        "Mr John Smith met Mr Smith. Smith said that SMITH's son saw Mrs Mary Smith.", "Dr. Παππάς", "Frau Öß", "pan Dr. Łącki", "Mr. O'Brien and O'Brien",
        "Frau Müller-Lüdenscheidt, geborene Müller", "Smith has no title. The river.", "Mr John Smith", "г-жа Анна Петрова",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    new = [r.text for r in pii.pseudonymize(docs, "k").orderBy("k").collect()]
    m = re.fullmatch(r"Mr ([A-Z][a-z]{3}o) ([A-Z][a-z]{4}) met Mr (\w+)\. (\w+) said that (\w+)'s son saw Mrs ([A-Z][a-z]{3}a) (\w+)\.", new[0])
    assert m and m[2] == m[3] == m[4] == m[7] == m[5].capitalize() and m[5].isupper() and m[2] != "Smith"
    for old, now in zip(texts[1:4], new[1:4], strict=True):
        name, other = old.split()[-1], now.split()[-1]
        # A single letter may happen to stay, a name never does.
        assert len(name) == len(other) and name != other and name[0] != other[0]
    first, second = re.fullmatch(r"Mr\. ([A-Z]'[A-Z][a-z]{4}) and (.*)", new[4]).groups()
    assert first == second != "O'Brien"
    first, second = re.fullmatch(r"Frau (\w+)-\w+, geborene (\w+)", new[5]).groups()
    assert first == second != "Müller" and "denscheidt" not in new[5]
    assert new[6] == texts[6] and new[7] == f"Mr {m[1]} {m[2]}" and re.fullmatch("г-жа [А-Я][а-я]{3}ия [А-Я][а-я]{6}", new[8])


def test_numbers_and_long_secrets_stay_plausible_and_whole(spark):
    """Made-up numbers and secrets; the long one has a million characters."""
    blob = "Zq9" * 350_000
    texts = ["4111 1111 1111 1111", "appelez 06 12 34 56 78", "password=0612345678abcdef", "josé@example.com", f"token={blob} end", "x" * 100 + "1@example.com", "a-" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    new = [r.text for r in pii.pseudonymize(docs, "k").orderBy("k").collect()]
    digits = [int(c) for c in new[0] if c.isdigit()]
    assert new[0] != texts[0] and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"appelez 0\d( \d\d){4}", new[1]) and new[1] != texts[1]
    assert "abcdef" not in new[2] and "0612345678" not in new[2] and "jos" not in new[3] and new[3].endswith(".com")
    assert len(new[4]) == len(texts[4]) and "Zq9Zq9" not in new[4] and new[4].endswith(" end")
    assert "xxx" not in new[5] and "@" in new[5] and new[6] == texts[6]


def test_disguised_words_are_restored_and_scored(spark):
    """Made-up insults: 'blorgon' marks toxic texts."""
    clean = [f"you see the river runs past house number {i} and by the garden" for i in range(60)]
    toxic = [f"you blorgon number {i} by the river" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    asked = ["a bl0rg0n", "b l o r g o n !", "blooorgon", "the garden", "", None]
    scored = spark.createDataFrame(list(enumerate(asked)), "k int, text string").select("k", toxicity.scorer(spark, model)("text").alias("s"))
    assert [r.s >= toxicity.THRESHOLD for r in scored.orderBy("k").collect()] == [True, True, True, False, False, False]


def test_spread_and_stretched_insults_are_found_in_sentences(spark):
    """Made-up texts: mild insults mark toxic ones."""
    insults = ["stupid", "moron", "idiot"]
    clean = [f"you see a river and the student runs past a house number {i} with an idea for more" for i in range(60)]
    toxic = [f"you see a {insults[i % 3]} and the student runs past a house number {i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    asked = ["such a s t u p i d person", "what a m o r o n.", "y o u i d i o t", "m  o  r  o  n", "i d i o o o o t!", "s" * 40 + "tupid", "a r i v e r", "x" * 50_000]
    scored = spark.createDataFrame(list(enumerate(asked)), "k int, text string").select("k", toxicity.scorer(spark, toxicity.fit(docs, labels))("text").alias("s"))
    assert [r.s >= toxicity.THRESHOLD for r in scored.orderBy("k").collect()] == [True] * 6 + [False] * 2


def test_sites_pull_doubtful_documents(spark, odd_docs):
    labels = spark.createDataFrame([(0, 1), (1, 1), (6, 1), (2, 0), (3, 0), (5, 0)], "doc_id long, quality int")
    scored = site_quality.score(odd_docs, site_quality.fit(odd_docs, labels), "source", "lang").collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.quality <= 1 for r in scored)


def test_lists_hold_as_of_the_fetch(spark):
    day = lambda d: datetime(2023, 1, d)
    entries = spark.createDataFrame(
        [("ads", "bad.example", day(5), True), ("ads", "bad.example", day(10), False), ("spam", "ok.example/x", day(1), True), (None, "a", day(1), True)],
        "list string, pattern string, listed_at timestamp, active boolean",
    )
    asked = [("http://w.bad.example/", 4), ("http://w.bad.example/", 5), ("HTTPS://u@BAD.example:80/a?b", 9), ("http://bad.example", 10), ("http://ok.example/x/y", 2), ("http://ok.example/xy", 2), (None, 5), ("", 5)]
    captures = spark.createDataFrame([(i, url, day(d)) for i, (url, d) in enumerate(asked)], "page_id int, url string, fetched_at timestamp")
    rows = url_lists.filter_captures(captures, entries).orderBy("page_id").collect()
    assert [r.lists for r in rows] == [[], ["ads"], ["ads"], [], ["spam"], [], [], []]


def test_listed_pages_without_an_id_go_too(spark):
    captures = spark.createDataFrame([(None, "http://ads.example/x", datetime(2023, 5, 1)), (None, "http://fine.example/", datetime(2023, 5, 1))], "page_id int, url string, fetched_at timestamp")
    entries = spark.createDataFrame([("ads", "ads.example", datetime(2023, 1, 1), True)], "list string, pattern string, listed_at timestamp, active boolean")
    assert {r.url: r.kept for r in url_lists.filter_captures(captures, entries).collect()} == {"http://ads.example/x": False, "http://fine.example/": True}
