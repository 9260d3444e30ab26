"""Counts of word sequences and collocations against brute force, on made-up rows."""

import random
import re
from collections import Counter

import numpy as np

from almanac.llm import phrase_counts
from almanac.llm.collocations import mine_collocations
from almanac.llm.phrase_counts import permute, read_filter, restore, tally, write_filter


def test_filters_lose_nothing():
    chance = np.random.default_rng(1)
    for limbs in (1, 2):
        keys = [chance.integers(0, 1 << 63, 5000, dtype=np.uint64) >> np.uint64(30 * i) for i in range(limbs)]
        assert all((a == b).all() for a, b in zip(restore(permute(keys)), keys))
        found, counts = tally([np.repeat(k, 2) for k in permute(keys)], chance.choice([1, 3, 254, 255, 1 << 40], 10_000))
        again = read_filter(**write_filter(found, counts))
        assert len(found[0]) == 5000 and all((a == b).all() for a, b in zip(again[0], found)) and (again[1] == counts).all()
    none = [np.zeros(0, np.uint64)] * 2
    assert len(read_filter(**write_filter(*tally(none, np.zeros(0, np.int64))))[1]) == 0


def expected(rows, least, top):
    words, f = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            f.update((lang or "und", *own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    found = {}
    often = [x for x in f if len(x) > 2 and f[x] >= least]
    for lang, *own in often:
        a, inside = f[lang, *own], " ".join(own)
        if any(o[0] == lang and len(o) > len(own) + 1 and f" {inside} " in f" {' '.join(o[1:])} " and 100 * f[o] >= 80 * a for o in often):
            continue
        score, _, l, r = min((2000000 * a // (f[lang, *own[:k]] + f[lang, *own[k:]]), k, f[lang, *own[:k]], f[lang, *own[k:]]) for k in range(1, len(own)))
        found.setdefault(lang, []).append((-score, -a, inside.encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for lang, own in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)}


def test_collocations_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BLOCK", 2000)
    chance = random.Random(4)
    vocabulary = ["The", "the", "of", "café", "É", "x y", "b-c", "語", *[f"w{i}" for i in range(30)]]
    fixed = ["new york city hall", "of the day", "la  la la la la"]
    rows = [(None, "en"), ("", None), ("...", "en"), ("One", "en")]
    for _ in range(300):
        text = "".join(chance.choice([*vocabulary, *fixed]) + chance.choice([" "] * 9 + ["\t", ". ", ",", "\n", " \r\n"]) for _ in range(chance.randint(1, 60)))
        rows.append((text, chance.choice(["en", "en", "de", None, "und"])))
    rows += [(rows[-1])] * 40
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, f int")
    for least, top in ((5, 100_000), (12, 7)):
        found = mine_collocations(docs, least=least, top=top).collect()
        assert {tuple(r) for r in found} == expected(rows, least, top) and len(found) > 10


def test_collocations_of_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert mine_collocations(docs).count() == 0
    assert mine_collocations(spark.createDataFrame([(None, None), ("a b", "x")], docs.schema)).count() == 0
