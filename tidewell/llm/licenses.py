"""Licence notices in texts, found by an exact set-similarity join against templates.

Each template is a set of words, ordered from the corpus's rarest word to its most frequent. A
passage that holds the required share of a template must hold one of the template's first few
words in that order (prefix filter). A passage with too few known words cannot reach the share
(length filter), nor can one whose words from the first match onwards are too few (positional
filter). Only the pairs left are compared in full, so no passage above the threshold is missed.

Sets ignore order and passages are longer than most templates, so the pairs left are checked word
by word. A notice must have its words in order, up to the same share, within a run of words as long
as the notice itself. So other templates never change whether one is found. Short phrases such as
"mit license" must stand there exactly, and every place is counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.passages import known_spans, passage_terms, with_next
from tidewell.llm.words import Vocabulary, hash_word_list, hash_words, text_blocks

CONTAINMENT = 0.9

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices, with the label each one gives.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
    "with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


@dataclass
class Template:
    label: str
    words: np.ndarray  # hashes in the order of the text
    phrase: bool


def make_templates(phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> list[Template]:
    """Templates of exact phrases and of notices; texts without a word are left out."""
    both = [Template(label, hash_word_list(text), exact)
            for source, exact in ((phrases, True), (notices, False)) for text, label in source.items()]
    return [t for t in both if len(t.words)]


def word_frequencies(documents: DataFrame, templates: Sequence[Template], text: str = "text") -> dict[int, int]:
    """Number of texts that hold each template word, counted over all texts."""
    vocabulary = Vocabulary(np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.words for t in templates)])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                words = hash_words(block)
                at, term = vocabulary.find(words.hashes)
                row = np.searchsorted(words.first, at, "right") - 1
                distinct = np.unique(row * len(vocabulary) + term) % max(len(vocabulary), 1)
                total += np.bincount(distinct, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = (documents.select(text).mapInArrow(count, "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).collect())
    return {int(vocabulary.hashes[r["term"]]): r["n"] for r in counts}


class TemplateJoin:
    """Templates with their words numbered from rarest to most frequent."""

    def __init__(self, templates: Sequence[Template], frequencies: dict[int, int], containment: float = CONTAINMENT):
        self.templates = list(templates)
        every = sorted({int(h) for t in templates for h in t.words}, key=lambda h: (frequencies.get(h, 0), h))
        rank = {h: i for i, h in enumerate(every)}
        self.vocabulary = Vocabulary(np.array(every, np.uint64))
        self.ordered = [np.array([rank[int(h)] for h in t.words]) for t in templates]
        self.sets = [np.unique(o) for o in self.ordered]
        # Words that must stand in order, and the distinct ones that are left if all others are missing.
        self.in_order = [len(t.words) if t.phrase else max(1, int(np.ceil(containment * len(t.words) - 1e-9))) for t in templates]
        self.needed = [max(1, len(s) - len(o) + n) for s, o, n in zip(self.sets, self.ordered, self.in_order, strict=True)]
        self.prefix = np.zeros((max(len(every), 1), max(len(self.templates), 1)), np.float32)
        for k, (words, needed) in enumerate(zip(self.sets, self.needed, strict=True)):
            self.prefix[words[:len(words) - needed + 1], k] = 1
        self.span = max([len(t.words) for t in templates], default=1)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Row and findings of every text, in order."""
        for block in text_blocks(texts):
            words = hash_words(block)
            rows = [{"n_words": int(n), "places": [], "found": {}} for n in words.counts]
            spans, at, term = known_spans(words, self.vocabulary, self.span)
            if len(spans.span):
                hits = with_next(spans, np.add.reduceat(self.prefix[spans.term], spans.first[:-1], axis=0))
                for i, k in zip(*np.nonzero(hits), strict=True):
                    found = rows[spans.row[i]]["found"]
                    if int(k) not in found and self._contained(passage_terms(spans, i), k):
                        found[int(k)] = 0.0
            for row, result in enumerate(rows):
                first, last = np.searchsorted(at, words.first[row:row + 2])
                known = at[first:last] - words.first[row], term[first:last]
                for k in list(result["found"]):
                    if self.templates[k].phrase:
                        places = self._places(*known, self.ordered[k])
                        result["places"] += [(int(p), self.templates[k].label) for p in places]
                        share = float(len(places) > 0)
                    else:
                        share = self._notice(*known, k)
                    if share:
                        result["found"][k] = share
                    else:
                        del result["found"][k]
                yield block.first_row + row, result

    def _contained(self, terms: np.ndarray, k: int) -> bool:
        """Whether a passage holds enough words of template ``k``, in any order."""
        wanted, needed = self.sets[k], self.needed[k]
        if len(terms) < needed:
            return False
        first = wanted[np.isin(wanted, terms)][0]
        if len(terms) - np.searchsorted(terms, first) < needed:
            return False
        return len(np.intersect1d(terms, wanted, assume_unique=True)) >= needed

    def _notice(self, at: np.ndarray, term: np.ndarray, k: int) -> float:
        """Largest share of notice ``k`` that stands in order in a run of its length, 0 if below the threshold."""
        notice, needed = self.ordered[k], self.in_order[k]
        own = np.isin(term, self.sets[k])
        at, term = at[own], term[own]
        end = np.searchsorted(at, at + len(notice))
        runs = {tuple(term[i:end[i]]) for i in np.flatnonzero(end - np.arange(len(at)) >= needed)}
        most = max((words_in_order(run, notice) for run in runs), default=0)
        return most / len(notice) if most >= needed else 0.0

    @staticmethod
    def _places(at: np.ndarray, term: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Starts of all places where the words of a phrase stand one after the other."""
        n = len(at) - len(phrase) + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        ok = at[len(phrase) - 1:] - at[:n] == len(phrase) - 1
        for j, word in enumerate(phrase):
            ok &= term[j:j + n] == word
        return at[:n][ok]


def words_in_order(run: Sequence[int], notice: Sequence[int]) -> int:
    """Length of the longest sequence of words that both hold in the same order.

    One bit per word of the notice is cleared once that many words have been matched up to there,
    so each word of the run costs a few operations on whole numbers.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(notice):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(notice)) - 1
    open_bits = every
    for word in run:
        matched = open_bits & places.get(word, 0)
        open_bits = ((open_bits + matched) | (open_bits - matched)) & every
    return len(notice) - open_bits.bit_count()


def licenses_in(text: Column, join: TemplateJoin) -> Column:
    """Struct of licence findings for a text column; a null text is an empty one.

    ``n_words``: words of the text. ``places``: start word and label of every exact phrase.
    ``labels``: distinct labels of all phrases and notices found, sorted. ``score``: the largest
    share of a template found in order, 0 if none reaches the threshold.
    """
    place = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
    kind = pa.struct([("n_words", pa.int64()), ("places", place), ("labels", pa.list_(pa.string())),
                      ("score", pa.float64())])

    @F.arrow_udf("n_words bigint, places array<struct<start: bigint, label: string>>, labels array<string>, score double")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([{
            "n_words": r["n_words"],
            "places": [{"start": p, "label": label} for p, label in sorted(r["places"])],
            "labels": sorted({join.templates[k].label for k in r["found"]}),
            "score": max(r["found"].values(), default=0.0),
        } for _, r in join.scan(texts)], kind)

    return scan(text)
