"""Text quality scores from a factorisation machine.

A text is a sparse vector of three kinds of features: its words hashed into buckets, statistics
of its structure (symbols, capitals, repeats, word and line lengths) and numeric metadata, the
last two as one-hot bins. Besides a weight for each feature, the machine learns a short vector
for each; the interaction of two features is the product of their vectors. All pairs together
are scored in linear time, because the sum over pairs equals half of (the square of the sum
minus the sum of the squares).

Training runs in numpy on the driver, on a bounded number of labelled texts. Scoring runs inside
Spark tasks on Arrow batches and sees whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import TextBlock, Words, hash_words, text_blocks

WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 6
LABELLED_TEXTS = 6000
MOST_METADATA = 8
STATISTICS = ("words", "word_length", "distinct_words", "repeats", "symbols", "digits", "capitals",
              "non_ascii", "spaces", "lines", "commonest_word")
_METADATA = WORD_BUCKETS + BINS * len(STATISTICS)
FEATURES = _METADATA + BINS * MOST_METADATA

_KIND = np.zeros(256, np.uint8)  # 0 other symbol, 1 letter or non-ASCII, 2 digit, 3 space, 4 common punctuation
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[0x30:0x3A] = 2
_KIND[[0x20, 0x09, 0x0A, 0x0D]] = 3
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 4


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray


@dataclass
class Features:
    """Sparse rows: row ``i`` has entries ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray


def _sums(per_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true entries in every text."""
    return np.diff(np.searchsorted(np.flatnonzero(per_byte), offsets))


def _statistics(block: TextBlock, words: Words, distinct: np.ndarray, commonest: np.ndarray) -> np.ndarray:
    """One column per entry of ``STATISTICS``, each scaled so that its range is about 0 to 1."""
    data, offsets = block.data, block.offsets
    size = np.maximum(np.diff(offsets), 1)
    count = words.counts
    some = np.maximum(count, 1)
    kind = _KIND[data]
    same = np.zeros(len(words.hashes) + 1, bool)
    same[1:-1] = words.hashes[1:] == words.hashes[:-1]
    same[words.first] = False
    lines = _sums(data == 0x0A, offsets) + 1
    letters = np.diff(np.concatenate([[0], np.cumsum(words.lengths)])[words.first])
    return np.stack([
        np.log2(count + 1) / 16,
        letters / some / 16,
        distinct / some,
        _sums(same[:-1], words.first) / some,
        _sums(kind == 0, offsets) / size * 4,
        _sums(kind == 2, offsets) / size * 4,
        _sums((data >= 0x41) & (data <= 0x5A), offsets) / size * 4,
        _sums(data >= 0x80, offsets) / size,
        _sums(kind == 3, offsets) / size * 2,
        np.log2(size / lines + 1) / 16,
        commonest / some,
    ], 1)


def _bins(scaled: np.ndarray) -> np.ndarray:
    return np.clip(np.nan_to_num(scaled, nan=0.0) * (BINS - 1) + 0.999, 0, BINS - 1).astype(np.int64)


def extract_features(block: TextBlock, metadata: np.ndarray) -> Features:
    """Features of every text of a block; ``metadata`` has a row per text, with NaN where unknown.

    Word features are logarithmic counts scaled to unit length, so that long and short texts
    weigh the same. Unknown metadata gives no feature.
    """
    words = hash_words(block)
    rows = block.rows
    bucket = (words.hashes >> np.uint64(49)).astype(np.int64)
    key = np.sort(words.rows() * WORD_BUCKETS + bucket)
    head = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.diff(np.append(head, len(key)))
    key = key[head]
    row, bucket = key // WORD_BUCKETS, key % WORD_BUCKETS
    first = np.searchsorted(row, np.arange(rows + 1))
    value = np.log1p(times)
    length = np.sqrt(np.bincount(row, value * value, rows))
    value = value / length[row]
    commonest = np.zeros(rows, np.int64)
    some = np.flatnonzero(np.diff(first) > 0)
    if len(some):
        commonest[some] = np.maximum.reduceat(times, first[some])
    stats = _bins(_statistics(block, words, np.diff(first), commonest))
    stats += WORD_BUCKETS + BINS * np.arange(len(STATISTICS))
    extra = _METADATA + BINS * np.arange(metadata.shape[1]) + _bins(np.log2(np.abs(metadata) + 1) / 32)
    row = np.concatenate([row, np.repeat(np.arange(rows), len(STATISTICS)),
                          np.repeat(np.arange(rows), metadata.shape[1])])
    index = np.concatenate([bucket, stats.ravel(), extra.ravel()])
    value = np.concatenate([value, np.ones(stats.size), np.isfinite(metadata).ravel().astype(float)])
    order = np.argsort(row, kind="stable")
    row, index, value = row[order], index[order], value[order]
    return Features(np.searchsorted(row, np.arange(rows + 1)), index, value.astype(np.float32))


def raw_scores(model: QualityModel, x: Features) -> np.ndarray:
    """Log-odds of a good text, in time linear in the number of features."""
    if len(x.first) < 2:
        return np.zeros(0)
    starts = x.first[:-1]  # every row has its statistics, so no row is empty
    linear = np.add.reduceat(model.weights[x.index] * x.value, starts)
    scaled = model.factors[x.index] * x.value[:, None]
    sums = np.add.reduceat(scaled, starts, axis=0)
    squares = np.add.reduceat(np.einsum("ij,ij->i", scaled, scaled), starts)
    return model.bias + linear + 0.5 * ((sums * sums).sum(1) - squares)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(x: Features, good: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.05,
          decay: float = 1e-5, seed: int = 3) -> QualityModel:
    """Fit the machine by AdaGrad on the log loss; without both classes it scores every text alike."""
    share = (good.sum() + 1) / (len(good) + 2)
    rng = np.random.default_rng(seed)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32),
                         rng.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32))
    if not 0 < good.sum() < len(good):
        return QualityModel(model.bias, model.weights, np.zeros_like(model.factors))
    weight_steps, factor_steps = np.full(FEATURES, 1e-6, np.float32), np.full((FEATURES, FACTORS), 1e-6, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(good))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            spans = [np.arange(x.first[r], x.first[r + 1]) for r in rows]
            at = np.concatenate(spans)
            sizes = np.array([len(s) for s in spans])
            part = Features(np.concatenate([[0], np.cumsum(sizes)]), x.index[at], x.value[at])
            error = (_sigmoid(raw_scores(model, part)) - good[rows]) / len(rows)
            own = np.repeat(error, sizes) * part.value
            vectors = model.factors[part.index]
            sums = np.add.reduceat(vectors * part.value[:, None], part.first[:-1], axis=0)
            touched, slot = np.unique(part.index, return_inverse=True)
            grad = np.bincount(slot, own, len(touched)) + decay * model.weights[touched]
            pull = own[:, None] * (np.repeat(sums, sizes, axis=0) - vectors * part.value[:, None])
            pull = np.stack([np.bincount(slot, pull[:, f], len(touched)) for f in range(FACTORS)], 1)
            pull += decay * model.factors[touched]
            model.bias -= rate * float(error.sum())
            weight_steps[touched] += grad * grad
            factor_steps[touched] += pull * pull
            model.weights[touched] -= (rate * grad / np.sqrt(weight_steps[touched])).astype(np.float32)
            model.factors[touched] -= (0.2 * rate * pull / np.sqrt(factor_steps[touched])).astype(np.float32)
    return model


def _metadata_matrix(metadata: Sequence[pa.Array], rows: int) -> np.ndarray:
    columns = [m.cast(pa.float64()).to_numpy(zero_copy_only=False) for m in metadata]
    return np.stack(columns, 1) if columns else np.zeros((rows, 0))


def _features_of(text: Column, metadata: Sequence[Column]) -> Column:
    @F.arrow_udf("index array<int>, value array<float>")
    def features(texts: pa.Array, *extra: pa.Array) -> pa.Array:
        known = _metadata_matrix(extra, len(texts))
        parts = [extract_features(b, known[b.first_row:b.first_row + b.rows]) for b in text_blocks(texts)]
        first = np.concatenate([[0], *(np.diff(p.first) for p in parts)]).cumsum().astype(np.int32)
        lists = [pa.ListArray.from_arrays(first, np.concatenate([np.zeros(0, kind), *(getattr(p, name) for p in parts)]).astype(kind))
                 for name, kind in (("index", np.int32), ("value", np.float32))]
        return pa.StructArray.from_arrays(lists, ["index", "value"])

    return features(text, *(m.cast("double") for m in metadata))


def fit_quality_model(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", metadata: Sequence[str] = (),
                      labelled_texts: int = LABELLED_TEXTS, seed: int = 3) -> QualityModel:
    """Learn from a random sample of about ``labelled_texts`` labelled texts.

    ``labels`` holds ``key`` and ``label`` (1 for good, 0 for bad; rows with a null teach
    nothing). The sample of labels is small by construction, so it is broadcast and the texts
    are not shuffled.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("key").isNotNull() & F.col("label").isin(0, 1))
    known = usable.count()
    drawn = usable.sample(min(1.0, labelled_texts / max(known, 1)), seed)
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                             *(F.col(m).alias(f"m{i}") for i, m in enumerate(metadata)))
            .join(F.broadcast(drawn), "key")
            .select("label", _features_of(F.col("text"), [F.col(f"m{i}") for i in range(len(metadata))]).alias("x"))
            .select("label", "x.index", "x.value").toArrow())
    index, value = rows["index"].combine_chunks(), rows["value"].combine_chunks()
    sizes = np.asarray(index.value_lengths()) if len(rows) else np.zeros(0, np.int64)
    x = Features(np.concatenate([[0], np.cumsum(sizes)]), np.asarray(index.flatten()).astype(np.int64),
                 np.asarray(value.flatten()))
    return train(x, np.asarray(rows["label"].combine_chunks()).astype(float), seed=seed)


def quality_of(text: Column, model: QualityModel, metadata: Sequence[Column] = ()) -> Column:
    """Probability that a text is good; null and empty texts are scored by their statistics."""
    @F.arrow_udf("double")
    def machine(texts: pa.Array, *extra: pa.Array) -> pa.Array:
        known = _metadata_matrix(extra, len(texts))
        return pa.array(np.concatenate([np.zeros(0), *(
            _sigmoid(raw_scores(model, extract_features(b, known[b.first_row:b.first_row + b.rows])))
            for b in text_blocks(texts))]))

    return machine(text, *(m.cast("double") for m in metadata))
