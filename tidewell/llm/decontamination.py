"""Finds training texts that contain benchmark items.

The benchmark items form a BM25 inverted index, and every passage of every text is a query.
Items stand in blocks, and the index lists for every term the blocks that hold it, with its highest
impact there. A passage whose terms' highest impacts anywhere add up to less than the threshold is
skipped. For the others, the impacts listed for a block bound the score of each item in it, and only
blocks that can reach the threshold are opened and scored exactly (block-max pruning). Scores are
divided by the item's score against itself, so 1 means that all of the item's terms occur.

An item found this way counts only if the text really repeats it: enough words of its question,
and enough of its answer, must stand together in the text, within a stretch as long as that part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.passages import Spans, known_spans, passage_terms, with_next
from tidewell.llm.words import Vocabulary, hash_word_list, hash_words, text_blocks
from tidewell.session import stored

SCORE = 0.7
OVERLAP = 0.6
SHORT_END = 5  # words up to which a last sentence is no answer of its own
ITEMS_PER_INDEX = 4096
_BLOCK_ITEMS = 4
_SPANS_AT_ONCE = 1024
_K1, _B = 1.2, 0.75


@dataclass
class BenchmarkIndex:
    """Postings of term ``t`` are ``term_first[t]`` up to ``term_first[t + 1]``.

    ``peak`` holds the term's highest impact in each block of items that has it; those of term ``t``
    are ``peak_first[t]`` up to ``peak_first[t + 1]``. ``parts`` are the words of each item's
    question and answer.
    """

    items: list[int]
    vocabulary: Vocabulary
    span: int
    term_first: np.ndarray
    posting: np.ndarray
    impact: np.ndarray
    peak_first: np.ndarray
    peak_block: np.ndarray
    peak: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class BenchmarkStatistics:
    """What impacts depend on besides the item itself, taken over all items of a benchmark.

    ``items`` counts those with a word and ``mean_length`` is their mean number of words.
    ``spread`` says how many items hold each of the ascending ``terms``.
    """

    items: int
    mean_length: float
    terms: np.ndarray
    spread: np.ndarray


def build_index(items: list[tuple[int, str | None, str | None]],
                whole: BenchmarkStatistics | None = None) -> BenchmarkIndex:
    """Index ``(id, question, answer)`` items; items without a word can't be found.

    If ``items`` are only a part of the benchmark, ``whole`` describes all of it. Items are ordered
    by length, so that a block holds items of similar impacts.
    """
    split = [(i, hash_word_list(q or ""), hash_word_list(a or "")) for i, q, a in items]
    split = sorted((x for x in split if len(x[1]) + len(x[2])), key=lambda x: (len(x[1]) + len(x[2]), x[0]))
    words = [np.concatenate(x[1:]) for x in split]
    lengths = np.array([len(w) for w in words], np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64), *words])
    known, term = np.unique(flat, return_inverse=True)
    item = np.repeat(np.arange(len(words)), lengths)
    pair, times = np.unique(term * max(len(words), 1) + item, return_counts=True)
    term, item = pair // max(len(words), 1), pair % max(len(words), 1)
    if whole is None:
        whole = BenchmarkStatistics(len(words), lengths.mean() if len(words) else 1, known, np.bincount(term, minlength=len(known)))
    spread = whole.spread[np.searchsorted(whole.terms, known)]
    rarity = np.log(1 + (whole.items - spread + 0.5) / (spread + 0.5))
    scale = _K1 * (1 - _B + _B * lengths / max(whole.mean_length, 1))
    impact = rarity[term] * times * (_K1 + 1) / (times + scale[item])
    impact = (impact / np.bincount(item, impact, len(words))[item]).astype(np.float32)
    blocks = max(-(-len(words) // _BLOCK_ITEMS), 1)
    place, at = np.unique(term * blocks + item // _BLOCK_ITEMS, return_inverse=True)
    peak = np.zeros(len(place), np.float32)
    np.maximum.at(peak, at, impact)
    return BenchmarkIndex([x[0] for x in split], Vocabulary(known), int(lengths.max(initial=1)),
                          np.searchsorted(term, np.arange(len(known) + 1)), item, impact,
                          np.searchsorted(place, np.arange(len(known) + 1) * blocks), place % blocks, peak,
                          [x[1:] for x in split])


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)


def _open_blocks(index: BenchmarkIndex, spans: Spans, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Passages and the blocks of items whose scores may reach ``least`` there."""
    highest = np.maximum.reduceat(index.peak, index.peak_first[:-1])
    hopeful = with_next(spans, np.add.reduceat(highest[spans.term], spans.first[:-1])) >= least
    needed = hopeful | np.concatenate([[False], hopeful[:-1]])
    blocks = int(index.peak_block.max()) + 1
    found = []
    for start in range(0, len(hopeful), _SPANS_AT_ONCE):
        end = min(start + _SPANS_AT_ONCE + 1, len(hopeful))  # the last one only completes the passage before it
        own = np.flatnonzero(needed[start:end]) + start
        length = np.diff(spans.first)[own]
        terms = spans.term[_ranges(spans.first[own], length)]
        listed = np.diff(index.peak_first)[terms]
        at = _ranges(index.peak_first[terms], listed)
        row = np.repeat(np.repeat(own - start, length), listed)
        bound = np.bincount(row * blocks + index.peak_block[at], index.peak[at], (end - start) * blocks).reshape(-1, blocks)
        joined = np.flatnonzero(np.diff(spans.span[start:end]) == 1)
        bound[joined] += bound[joined + 1]
        passage, block = np.nonzero(bound[:_SPANS_AT_ONCE] >= least)
        found.append((passage + start, block))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def search(index: BenchmarkIndex, spans: Spans, score: float) -> dict[tuple[int, int], float]:
    """Best passage score of every (text row, item) pair that reaches ``score``."""
    found: dict[tuple[int, int], float] = {}
    if not len(spans.span):
        return found
    passage, block = _open_blocks(index, spans, score - 1e-4)
    for i in np.unique(passage):
        terms = passage_terms(spans, i)
        at = np.concatenate([np.arange(index.term_first[t], index.term_first[t + 1]) for t in terms])
        open_blocks = block[np.searchsorted(passage, i):np.searchsorted(passage, i, "right")]
        at = at[np.isin(index.posting[at] // _BLOCK_ITEMS, open_blocks)]
        total = np.bincount(index.posting[at], index.impact[at])
        for item in np.flatnonzero(total >= score - 1e-4):
            key = (int(spans.row[i]), int(item))
            found[key] = max(found.get(key, 0.0), float(total[item]))
    return found


def repeated_share(part: np.ndarray, text: np.ndarray) -> float | None:
    """Share of a part's words that stand together in a text; None for a part without words."""
    return _words_together(part, text) / len(part) if len(part) else None


def _words_together(part: np.ndarray, text: np.ndarray) -> int:
    """Most words of a part, each as often as it has them, in any stretch of its length in a text."""
    at = np.flatnonzero(np.isin(text, part))
    if not len(at):
        return 0
    end = np.searchsorted(at, at + len(part))  # stretches that start with a word of the part
    together = np.zeros(len(at), np.int64)
    for word, times in zip(*np.unique(part, return_counts=True)):
        seen = np.concatenate([[0], np.cumsum(text[at] == word)])
        together += np.minimum(seen[end] - seen[:-1], times)
    return int(together.max())


def _matches(index: BenchmarkIndex, texts: pa.Array, score: float, overlap: float) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for block in text_blocks(texts):
        words = hash_words(block)
        spans, _, _ = known_spans(words, index.vocabulary, index.span)
        for (row, item), reached in search(index, spans, score).items():
            text = words.hashes[words.first[row]:words.first[row + 1]]
            shares = [repeated_share(part, text) for part in index.parts[item]]
            if all(s is None or s >= overlap for s in shares):
                out[block.first_row + row].append({"item_id": index.items[item], "score": min(reached, 1.0),
                                                   "question_overlap": shares[0], "answer_overlap": shares[1]})
    return out


def benchmark_items_in(text: Column, index: BenchmarkIndex, score: float = SCORE, overlap: float = OVERLAP) -> Column:
    """Array of the benchmark items that a text contains; empty for a clean, empty or null text."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>")
    def lookup(texts: pa.Array) -> pa.Array:
        return pa.array(_matches(index, texts, score, overlap), kind)

    return lookup(text)


def _item_words(question: str, answer: str) -> Column:
    """Hashes of all words of an item, as signed integers."""
    @F.arrow_udf("array<bigint>")
    def words(questions: pa.Array, answers: pa.Array) -> pa.Array:
        return pa.array([np.concatenate([hash_word_list(q.as_py() or ""), hash_word_list(a.as_py() or "")]).view(np.int64)
                         for q, a in zip(questions, answers)], pa.list_(pa.int64()))

    return words(question, answer)


def benchmark_indexes(items: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> Iterator[BenchmarkIndex]:
    """Indexes over all items (``item_id``, ``question``, ``answer``; either part may be null).

    An index travels to every task, so its size is bounded: beyond ``items_per_index`` items the
    benchmark is split by a hash of the id into several indexes. Term rarities and the mean length
    are always those of all items, so scores don't depend on the split.
    """
    known = items.select(F.col("item_id").cast("bigint").alias("item_id"), "question", "answer")
    parts = max(1, -(-known.count() // items_per_index))
    if parts == 1:
        yield build_index([tuple(r) for r in known.collect()])
        return
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    words = stored(known.select("part", _item_words("question", "answer").alias("words")).where(F.size("words") > 0), "item-words")
    n_items, mean_length = words.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    terms = words.select("part", F.explode(F.array_distinct("words")).alias("term"))
    spread = stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("spread"), F.collect_set("part").alias("parts")), "item-terms")
    for part in range(parts):
        own = spread.where(F.array_contains("parts", F.lit(part).cast("bigint"))).select("term", "spread").toArrow()
        term = own["term"].to_numpy().view(np.uint64)
        order = np.argsort(term)
        whole = BenchmarkStatistics(n_items, mean_length or 1, term[order], own["spread"].to_numpy()[order])
        rows = known.where(F.col("part") == part).select("item_id", "question", "answer").collect()
        yield build_index([tuple(r) for r in rows], whole)


def contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """One row per text and benchmark item found in it.

    Returns ``key``, ``item_id``, ``score`` and the overlaps of both parts (null for a part
    without words). Clean texts have no row. The texts are read once per index.
    """
    found = None
    for index in benchmark_indexes(items):
        hits = (documents.select(F.col(key).alias("key"), benchmark_items_in(F.col(text), index, score, overlap).alias("hits"))
                .select("key", F.explode("hits").alias("hit"))
                .select(F.col("key").alias(key), "hit.item_id", "hit.score", "hit.question_overlap", "hit.answer_overlap"))
        found = hits if found is None else found.unionByName(hits)
    return found


def without_benchmark_items(documents: DataFrame, items: DataFrame, text: str = "text",
                            score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    for index in benchmark_indexes(items):
        documents = documents.where(F.size(benchmark_items_in(F.col(text), index, score, overlap)) == 0)
    return documents


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Split a benchmark item kept as one text: its last sentence is the answer, the rest the question.

    The item stays whole if either part has up to five words, or up to a fifth of the item's words: a
    text without that part still repeats nearly the whole item. Such an item, like one of a single
    sentence, is all question, and its answer is null.
    """
    pattern = r"(?s)^(.*[.?!]\s+)(\S.*)$"
    last = F.regexp_extract(text, pattern, 2)
    n_last, n_all = (F.regexp_count(t, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")) for t in (last, text))
    shorter = F.least(n_last, n_all - n_last)
    split = text.rlike(pattern) & (shorter > SHORT_END) & (shorter * 5 > n_all)
    return F.when(split, F.regexp_extract(text, pattern, 1)).otherwise(text), F.when(split, last)
