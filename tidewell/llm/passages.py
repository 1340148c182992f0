"""Overlapping passages of texts, as the words of a fixed vocabulary that each one holds.

Words are dealt into consecutive spans of equal length inside their text, and a passage is a span
together with the next one. So any run of words no longer than a span lies inside one passage,
while each word is handled once per span.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidewell.llm.words import Vocabulary, Words


@dataclass
class Spans:
    """Distinct known terms of every span that has any: ``term[first[i]:first[i + 1]]``, ascending.

    ``span[i]`` numbers spans over the whole block. The next span of a text has the next number,
    and texts are kept apart by a gap. ``row[i]`` is the text of span ``i``.
    """

    span: np.ndarray
    row: np.ndarray
    first: np.ndarray
    term: np.ndarray


def known_spans(words: Words, vocabulary: Vocabulary, length: int) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Spans of ``length`` words, then position and term of every known word."""
    at, term = vocabulary.find(words.hashes)
    row = np.searchsorted(words.first, at, "right") - 1
    spans_of_row = words.counts // length + 2
    base = np.cumsum(spans_of_row) - spans_of_row
    span = base[row] + (at - words.first[row]) // length
    size = max(len(vocabulary), 1)
    key = np.sort(span * size + term)
    key = key[np.diff(key, prepend=-1) > 0]
    span, distinct = key // size, key % size
    head = np.flatnonzero(np.diff(span, prepend=-1))
    number = span[head]
    return (Spans(number, np.searchsorted(base, number, "right") - 1, np.append(head, len(key)), distinct),
            at, term)


def passage_terms(spans: Spans, i: int) -> np.ndarray:
    """Distinct terms, ascending, of the passage that starts with span ``i``."""
    own = spans.term[spans.first[i]:spans.first[i + 1]]
    if i + 1 < len(spans.span) and spans.span[i + 1] == spans.span[i] + 1:
        return np.union1d(own, spans.term[spans.first[i + 1]:spans.first[i + 2]])
    return own


def with_next(spans: Spans, per_span: np.ndarray) -> np.ndarray:
    """Value of each span plus that of the next span of the same text."""
    total = per_span.copy()
    joined = np.flatnonzero(np.diff(spans.span) == 1)
    total[joined] += per_span[joined + 1]
    return total
