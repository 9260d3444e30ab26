"""Licence notices in texts.

Every notice has key phrases that it can't do without. Their words are indexed
with their positions in the notice. In a file that holds all of them, the words
that are rarest in the corpus give the places where the notice may stand, places
that disagree on the distance between the words drop out, and the key phrases
are verified at the rest. Plain names of licences are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.texts import Words, chunks, cut_words
from almanac.tables import ship_package

#: Names of licences and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Label, notice, and its key phrases in order.
NOTICES = (
    ("mit", "released under the MIT License", ("under the mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
     ("permission is hereby granted free of charge", "deal in the software without restriction", "sublicense and or sell copies")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies",
     ("permission to use copy modify and or distribute this software", "with or without fee is hereby granted")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",
     ("redistribution and use in source and binary forms", "are permitted provided that the following conditions are met")),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("under the apache license version 2 0",)),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation",
     ("free software you can redistribute it and or modify it", "gnu general public license as published by")),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    ("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ("subject to the terms of the mozilla public license", "v 2 0")),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software released into the public domain",)),
    ("cc0-1.0", "released under CC0 1.0 Universal", ("cc0 1 0",)),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", ("cc by nd 4 0",)),
)

#: Words by which the distance between key phrases may differ from the notice.
SLACK = 8


def _hashes(text: str) -> np.ndarray:
    return cut_words([text.encode()], alphanumeric=True).hashes


def places(words: Words, phrase: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Words where `phrase` begins, of those at `at` or of all, ascending.
    It may run from one text into the next."""
    if at is None:
        at = np.flatnonzero(words.hashes == phrase[0])
    at = at[(at >= 0) & (at + len(phrase) <= len(words.hashes))]
    for i, word in enumerate(phrase):
        at = at[words.hashes[at + i] == word]
    return at


@dataclass
class _Notice:
    label: str
    words: np.ndarray
    phrases: list[np.ndarray]
    starts: list[int]  # of the phrases, in the notice
    keys: np.ndarray   # numbers of the phrases' words in the index
    length: int


class Index:
    """Words of the notices' key phrases, with their positions."""

    def __init__(self, notices: tuple = NOTICES) -> None:
        self._notices = []
        for label, text, phrases in notices:
            words, own, at = cut_words([text.encode()], alphanumeric=True), [_hashes(x) for x in phrases], []
            for phrase in own:
                at.append(int(places(words, phrase)[0]))
            self._notices.append(_Notice(label, np.unique(words.hashes), own, at, np.concatenate(own), len(words.hashes)))
        self.terms = np.unique(np.concatenate([x.keys for x in self._notices]))
        for x in self._notices:
            x.keys = np.unique(np.searchsorted(self.terms, x.keys))
        self._needed = np.zeros((len(self.terms), len(self._notices)), np.float32)
        for i, x in enumerate(self._notices):
            self._needed[x.keys, i] = 1
        self.rarity = np.zeros(len(self.terms))

    def held(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words that are terms, their terms, and whether each text holds each term."""
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[term] == words.hashes)
        held = np.zeros((len(words.bounds) - 1, len(self.terms)), bool)
        held[np.searchsorted(words.bounds, at, side="right") - 1, term[at]] = True
        return at, term[at], held

    def _stands(self, words: Words, notice: _Notice, at: np.ndarray, term: np.ndarray, first: int, last: int) -> np.ndarray:
        """Where `notice` begins, in the text whose words are `first` to `last`."""
        rarest = []
        for phrase, start in zip(notice.phrases, notice.starts):
            own = np.searchsorted(self.terms, phrase)
            best = int(np.argmax(self.rarity[own]))
            rarest.append((own[best], start, best))
        order = sorted(range(len(rarest)), key=lambda i: -self.rarity[rarest[i][0]])
        begins: list[np.ndarray] = [np.zeros(0, np.int64)] * len(order)
        for turn, i in enumerate(order):
            own, start, inside = rarest[i]
            found = at[term == own] - inside - start
            for j in order[:turn]:  # both lie within the slack of the first phrase
                found = found[_near(begins[j], found, 2 * SLACK)]
            begins[i] = found
        for i, phrase in enumerate(notice.phrases):
            there = begins[i] + notice.starts[i]
            begins[i] = places(words, phrase, there[(there >= first) & (there + len(phrase) <= last)]) - notice.starts[i]
        stands = begins[0]
        for other in begins[1:]:
            stands = stands[_near(other, stands, SLACK)]
        return stands

    def notices(self, words: Words) -> list[list[dict]]:
        """The notices of each text: label, first word (from 0) and the share of
        the notice's words that stand there."""
        at, term, held = self.held(words)
        found: list[list[dict]] = [[] for _ in held]
        for text, number in np.argwhere(held.astype(np.float32) @ self._needed >= self._needed.sum(axis=0)).tolist():
            notice, (first, last) = self._notices[number], words.bounds[text:text + 2].tolist()
            a, b = np.searchsorted(at, [first, last])
            for begin in self._stands(words, notice, at[a:b], term[a:b], first, last).tolist():
                near = words.hashes[max(first, begin - SLACK):min(last, begin + notice.length + SLACK)]
                found[text].append({"label": notice.label, "word": max(begin - first, 0), "share": float(np.isin(notice.words, near).mean())})
        return found


def _near(places_: np.ndarray, of: np.ndarray, slack: int) -> np.ndarray:
    """Whether one of the ascending `places_` is within `slack` of each of `of`."""
    return np.searchsorted(places_, of + slack, side="right") > np.searchsorted(places_, of - slack)


def scan_licenses(docs: DataFrame, key: str = "doc_id", notices: tuple = NOTICES, names: dict[str, str] | None = None) -> DataFrame:
    """Licences in the texts of `docs` (`key`, text).

    Returns a row for each row: `key`, n_words, names (label and word of every
    place where a licence is named) and notices (label, word and share of every
    notice). Words are runs of letters, digits and non-ASCII characters in lower
    case, counted from 0. A text that is null or empty has no words and empty
    lists. Repeated rows are scanned each for itself, and other columns are left
    out, whatever their names.
    """
    ship_package(docs.sparkSession)
    index = Index(notices)
    phrases = [(_hashes(x), label) for x, label in (NAMES if names is None else names).items()]
    rows = docs.select(F.col(key).alias("_key"), F.col("text").cast("binary").alias("_text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(index.terms) + 1, np.int64)
        for batch in batches:
            for part in chunks(batch, "_text"):
                total[:-1] += index.held(cut_words(part["_text"], alphanumeric=True))[2].sum(axis=0)
                total[-1] += len(part)
        yield pd.DataFrame({"term": np.arange(len(total)), "texts": total})

    # One row for each word of the notices' key phrases, however many texts there are.
    texts = {r.term: r.texts for r in rows.select("_text").mapInPandas(count, "term long, texts long").groupBy("term").agg(
        F.sum("texts").alias("texts")).collect()}
    total = texts.get(len(index.terms), 0)
    index.rarity = np.array([np.log((total + 1) / (texts.get(i, 0) + 1)) for i in range(len(index.terms))])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                words = cut_words(part["_text"], alphanumeric=True)
                named: list[list[dict]] = [[] for _ in range(len(part))]
                for phrase, label in phrases:
                    at = places(words, phrase)
                    text = np.searchsorted(words.bounds, at, side="right") - 1
                    inside = at + len(phrase) <= words.bounds[text + 1]
                    for i, word in zip(text[inside].tolist(), (at - words.bounds[text])[inside].tolist()):
                        named[i].append({"label": label, "word": word})
                yield pd.DataFrame({"_key": part["_key"].to_numpy(), "n_words": np.diff(words.bounds), "names": named, "notices": index.notices(words)})

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInPandas(scan, f"_key {kind}, n_words long, names array<struct<label: string, word: long>>, "
                                  "notices array<struct<label: string, word: long, share: double>>").withColumnRenamed("_key", key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and labels of every document. The score is 1 where a licence
    is named, else the largest share of a notice's words that stand together."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))

    def joined(labels: str) -> Column:
        return F.expr(f"array_join(array_sort(array_distinct({labels})), ',')")

    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"), F.array_max("names.word").alias("last_word"),
        joined("names.label").alias("base_labels"), joined("concat(names.label, notices.label)").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
