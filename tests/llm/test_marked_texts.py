"""Fill-in-the-middle texts and licence notices on small made-up rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from almanac.llm.infilling import BLOCK, Lines, fill_in_middle, restored
from almanac.llm.licenses import NAMES, NOTICES, SLACK, scan_licenses


def by_key(found, key="doc_id"):
    return {r[key]: r for r in found.collect()}


def test_line_ends_in_texts_of_many_blocks():
    chance = random.Random(1)
    for size in (0, 1, 5, 300, 3000):
        text = "".join(chance.choice(["\n", "a", "é", "語" * 50, "b" * 40]) for _ in range(size))
        lines, own = Lines(text.encode()), re.findall(r"[^\n]*\n|[^\n]+", text)
        assert lines.count == len(own)
        for n in range(len(own) + 1):
            start = "".join(own[:n])
            assert lines.end(n) == (len(start.encode()), len(start))
    assert len(text.encode()) > 20 * BLOCK


def expected_infilling(key, text):
    own = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(own), "plain", None, None, text or ""
    a, b = sorted(x % (len(own) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (own[:a], own[a:b], own[b:]))
    if h[3] % 100 < 50:
        return len(own), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(own), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_moves_the_middle_and_is_undone(spark):
    chance = random.Random(2)
    texts = [None, "", "\n", "one", "<P> marked\ntext\n", "ends with <\nP>\n<", "M>\nS><\n", "é" * 5000, "\n" * 5000, "a\r\nb\n\n"]
    texts += ["".join(chance.choice(["\n", "word ", "Größe ", "語"]) for _ in range(chance.randint(1, 400))) for _ in range(60)]
    rows = [(i, x, "extra", 1) for i, x in enumerate(texts)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string, form int"))
    found = by_key(made.withColumn("again", restored(F.col("output"), F.col("form"))))
    assert {k: (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.output) for k, r in found.items()} == {
        i: expected_infilling(i, x) for i, x in enumerate(texts)}
    assert all(found[i].again == (x or "") for i, x in enumerate(texts))
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_infilling_of_repeated_rows_shares_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\n"), (1, "a\nb\n"), (None, "a\nb\n")], "doc_id long, text string")
    assert len(set(r.output for r in fill_in_middle(docs).where("doc_id = 1").collect())) == 1 and fill_in_middle(docs).count() == 3
    assert {r.form for r in fill_in_middle(docs, share=0).collect()} == {"plain"}
    assert "spm" not in {r.form for r in fill_in_middle(docs, suffix_first=0).collect()}
    assert fill_in_middle(docs.limit(0)).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def stands_at(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def expected_labels(text):
    words, labels = words_of(text), set()
    for label, notice, phrases in NOTICES:
        starts = [stands_at(words_of(notice), x)[0] for x in phrases]
        begins = [[i - start for i in stands_at(words, x)] for x, start in zip(phrases, starts)]
        if any(all(any(abs(a - b) <= SLACK for b in other) for other in begins[1:]) for a in begins[0]):
            labels.add(label)
    return labels


def test_licences_against_brute_force(spark):
    chance, texts = random.Random(3), [None, "", "The MIT\n\nlicense; mit LICENSE", "mit licenses", "under the mit", "License general public license"]
    filler = sorted({w for _, notice, _ in NOTICES for w in words_of(notice)})
    for _, notice, _ in NOTICES:
        for _ in range(12):
            words = re.findall(r"\S+", notice)
            for _ in range(chance.randint(0, 3)):  # insert words, within the slack and beyond it
                at = chance.randrange(len(words) + 1)
                words[at:at] = [chance.choice(filler)] * chance.choice([1, 7, 9, 17])
            if chance.random() < 0.3:
                del words[chance.randrange(len(words))]
            around = [" ".join(chance.choice(filler) for _ in range(chance.randint(0, 60))) for _ in range(2)]
            texts.append(f"{around[0]}\n# {' '.join(words)}\n{around[1]}")
    texts.append(" ".join(texts[6:]) * 3)
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, names int")
    found = by_key(scan_licenses(docs))
    for i, text in enumerate(texts):
        words = words_of(text)
        assert found[i].n_words == len(words)
        assert sorted((x.word, x.label) for x in found[i].names) == sorted((at, label) for name, label in NAMES.items() for at in stands_at(words, name))
        assert {x.label for x in found[i].notices} == expected_labels(text), text
        assert all(0 < x.share <= 1 for x in found[i].notices)
    assert sum(bool(r.notices) for r in found.values()) > 50


def test_licences_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "MIT license"), (1, "MIT license"), (None, "x")], "doc_id long, text string")
    assert [len(r.names) for r in scan_licenses(docs).orderBy(F.desc("doc_id")).collect()] == [1, 1, 0]
    assert scan_licenses(docs.limit(0)).count() == 0
