"""License notices and statements inside documents, with edits allowed.

The notices are indexed by their rarest words, judged by all documents: each entry says
where in which notice the word stands. A document looks up its words there, and entries
that agree on where the notice would have to start are a candidate. Its mandatory phrase
and the share of the notice's words decide. Short statements must stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.scanning import Words, byte_table, lots, split_words

#: Words are letters and digits; all other ASCII characters stand between them.
BYTES = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Rarest words of a notice that are looked up.
RARE_WORDS = 8
#: Words that may be added or missing between two of them.
SLACK = 4


class Notice(NamedTuple):
    license: str
    text: str
    #: Phrases that must stand in the notice unchanged; none: the whole text.
    phrases: tuple[str, ...] = ()


STATEMENTS = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
]

# Public license notices, as their publishers word them.
NOTICES = [
    Notice("agpl-3", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
           ("affero general public license",)),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", ("apache org licenses",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met", ("source and binary forms",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("commons attribution 4",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("attribution noncommercial 4",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("attribution sharealike 4",)),
    Notice("cc0", "the person who associated CC0 with this work has waived all copyright and related or neighboring rights", ("related or neighboring rights",)),
    Notice("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    Notice("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
           ("gnu general public license", "version 2 of the license")),
    Notice("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("general public license version 3",)),
    Notice("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
           ("gnu general public license", "version 3 of the license")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies", ("with or without fee",)),
    Notice("lgpl-3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
           ("lesser general public license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction", ("in the software without restriction",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software",)),
]


def words_of(text: str) -> list[bytes]:
    words = split_words(pa.array([text]), BYTES)
    return [words.vocabulary[k] for k in words.code]


class Template:
    """A notice as numbers of the words that all notices have."""

    def __init__(self, notice: Notice, numbers: dict[bytes, int], documents_with: np.ndarray):
        self.license = notice.license
        self.words = np.array([numbers[w] for w in words_of(notice.text)])
        self.phrases = [np.array([numbers[w] for w in words_of(phrase)]) for phrase in notice.phrases or [notice.text]]
        by_rarity = sorted({*self.words.tolist()} & {*np.flatnonzero(documents_with).tolist()}, key=lambda w: (documents_with[w], w))
        self.rare = np.array(by_rarity[:RARE_WORDS], dtype=int)
        # Each phrase is looked up by its rarest word.
        self.keys = [int(np.argmin(documents_with[phrase])) for phrase in self.phrases]


class Text(NamedTuple):
    """Words of several documents: their row, their number in the notices (-1: in none), and where each number stands."""

    row: np.ndarray
    number: np.ndarray
    places: dict[int, np.ndarray]


def numbered(words: Words, numbers: dict[bytes, int]) -> Text:
    known = np.array([numbers.get(w, -1) for w in words.vocabulary] or [-1])
    number = known[words.code]
    at = np.flatnonzero(number >= 0)
    at = at[np.argsort(number[at], kind="stable")]
    found, starts = np.unique(number[at], return_index=True)
    return Text(words.row, number, dict(zip(found.tolist(), np.split(at, starts[1:]))) if len(at) else {})


def phrase_places(text: Text, template: Template, which: int = 0) -> np.ndarray:
    """Every place where a phrase of the template stands word for word."""
    phrase, key = template.phrases[which], template.keys[which]
    start = text.places.get(int(phrase[key]), np.zeros(0, int)) - key
    start = start[(start >= 0) & (start + len(phrase) <= len(text.number))]
    start = start[text.row[start] == text.row[start + len(phrase) - 1]] if len(start) else start
    for k, word in enumerate(phrase):
        start = start[text.number[start + k] == word]
    return start


def notice_places(text: Text, template: Template, share: float) -> Iterator[tuple[int, int, float]]:
    """First and last word of each notice that is there, edited or not, and the share of its words."""
    phrases = [phrase_places(text, template, k) for k in range(len(template.phrases))]
    if not all(map(len, phrases)):
        return
    starts, words = [], []
    for word in template.rare.tolist():
        for place in np.flatnonzero(template.words == word):
            if word in text.places:
                starts.append(text.places[word] - place)
                words.append(np.full(len(starts[-1]), word))
    starts, words = np.concatenate(starts), np.concatenate(words)
    order = np.argsort(starts, kind="stable")
    starts, words = starts[order], words[order]
    for agreeing in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > SLACK) + 1):
        if 2 * len(np.unique(words[agreeing])) < len(template.rare):
            continue
        low, high = max(int(starts[agreeing[0]]), 0), int(starts[agreeing[-1]]) + len(template.words)
        inside = [np.unique(text.row[places[np.searchsorted(places, low):np.searchsorted(places, high)]]) for places in phrases]
        for row in reduce(np.intersect1d, inside).tolist():
            first, last = max(low, int(np.searchsorted(text.row, row))), min(high, int(np.searchsorted(text.row, row, "right")))
            wanted = np.bincount(template.words)
            there = text.number[first:last]
            there = np.bincount(there[(there >= 0) & (there < len(wanted))], minlength=len(wanted))
            held = float(np.minimum(wanted, there).sum()) / len(template.words)
            if held >= share:
                yield first, last - 1, held


def find_licenses(docs: DataFrame, statements: Iterable[Notice] = STATEMENTS, notices: Iterable[Notice] = NOTICES, share: float = 0.7) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` for every document.

    ``found`` lists every place of a statement (``exact``) and every notice of which at
    least ``share`` of the words are there: ``license``, ``first`` and ``last`` word,
    counted from 0, and that share. ``docs`` has ``doc_id`` and ``text``; other columns are left
    out. Null and empty texts have no words; each row is judged by itself, so rows without
    an id or with one id stay apart. Texts are read to their end, whatever their length.
    """
    statements, notices = list(statements), list(notices)
    vocabulary = sorted({w for n in [*statements, *notices] for w in words_of(" ".join([n.text, *n.phrases]))})
    numbers = {w: k for k, w in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for lot in lots(batch, "text"):
                text = numbered(split_words(lot["text"], BYTES), numbers)
                for word, places in text.places.items():
                    total[word] += 1 + np.count_nonzero(np.diff(text.row[places]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(total)], ["word", "n"])

    # One row for each word of the notices, however large the corpus.
    documents_with = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        documents_with[word] = n
    exact = [Template(n, numbers, documents_with) for n in statements]
    edited = [t for t in (Template(n, numbers, documents_with) for n in notices) if len(t.rare)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in lots(batch, "text"):
                text = numbered(split_words(lot["text"], BYTES), numbers)
                found: list[list[dict]] = [[] for _ in range(lot.num_rows)]
                starts = np.searchsorted(text.row, np.arange(lot.num_rows + 1))
                places = [(t.license, p, p + len(t.words) - 1, 1.0, True) for t in exact for p in phrase_places(text, t).tolist()]
                places += [(t.license, *place, False) for t in edited for place in notice_places(text, t, share)]
                for name, first, last, held, whole in places:
                    row = int(text.row[first])
                    found[row].append({"license": name, "first": first - int(starts[row]), "last": last - int(starts[row]), "share": held, "exact": whole})
                yield pa.RecordBatch.from_arrays([lot["doc_id"], pa.array(np.diff(starts)), pa.array(found, FOUND)], ["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_words long, found array<struct<license: string, first: long, last: long, share: double, exact: boolean>>")


FOUND = pa.list_(pa.struct([("license", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64()), ("exact", pa.bool_())]))
