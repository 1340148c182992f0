"""Language identification with a byte convolutional network.

The network reads raw UTF-8 bytes, so it needs no tokenizer and no alphabet tables. Filters of
several widths slide over a window of fixed length, each filter keeps its strongest response
(max pooling), and a softmax layer turns the pooled responses into language probabilities.
A text is cut into consecutive windows that cover all of it; its probabilities are the mean of
its windows', weighted by their bytes.

Training runs in numpy on the driver, on one window from each of a bounded number of labelled
texts per language. Prediction runs inside Spark tasks on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.words import TextBlock, text_blocks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 1500
UNKNOWN = "und"
_CHUNK_WINDOWS = 128


@dataclass
class LanguageModel:
    """``taps[i][j]`` holds, per byte value, what offset ``j`` adds to the filters of width ``i``."""

    languages: list[str]
    taps: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def cut_windows(block: TextBlock, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows covering every text of a block, zero-padded, with the row and byte count of each."""
    lengths = np.diff(block.offsets)
    per_row = -(-lengths // size)
    row = np.repeat(np.arange(block.rows), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start = block.offsets[row] + nth * size
    used = np.minimum(block.offsets[row + 1] - start, size)
    padded = np.concatenate([block.data, np.zeros(size, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, size)[start]
    short = np.flatnonzero(used < size)
    windows[short] *= np.arange(size) < used[short, None]
    return windows, row, used


def _responses(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of every filter in every window, and where it stands."""
    pooled, places = [], []
    for taps in model.taps:
        width = len(taps)
        span = windows.shape[1] - width + 1
        total = taps[0][windows[:, :span]]
        for j in range(1, width):
            total += taps[j][windows[:, j:j + span]]
        place = total.argmax(1)
        pooled.append(np.take_along_axis(total, place[:, None, :], 1)[:, 0])
        places.append(place)
    return np.concatenate(pooled, 1), np.concatenate(places, 1)


def _pair_tables(model: LanguageModel) -> list[tuple[int, list[tuple[int, np.ndarray]]]]:
    """The taps of neighbouring offsets summed for every pair of bytes, which halves the look-ups.

    One entry per filter width: the width, and its tables with the offset each one starts at.
    """
    tables = []
    for taps in model.taps:
        width = len(taps)
        parts = [(j, (taps[j][:, None] + taps[j + 1][None]).reshape(1 << 16, -1)) for j in range(0, width - 1, 2)]
        if width % 2:
            parts.append((width - 1, taps[-1]))
        tables.append((width, parts))
    return tables


def _strongest(tables: list[tuple[int, list[tuple[int, np.ndarray]]]], windows: np.ndarray) -> np.ndarray:
    """Strongest response of every filter in every window."""
    pairs = (windows[:, :-1].astype(np.uint16) << 8) | windows[:, 1:]
    pooled = []
    for width, parts in tables:
        span = windows.shape[1] - width + 1
        total = None
        for j, table in parts:
            part = np.take(table, (pairs if len(table) > 256 else windows)[:, j:j + span], axis=0)
            total = part if total is None else np.add(total, part, out=total)
        pooled.append(total.max(1))
    return np.concatenate(pooled, 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: Sequence[bytes], labels: Sequence[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit the network with Adam on one window per text.

    Only the strongest place of a filter carries a gradient, so the backward pass touches a few
    bytes per window. Languages are weighted equally, however many texts each has.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], [], np.zeros(0, np.float32), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    model = LanguageModel(
        languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32), rng.normal(0, 0.3, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    windows = np.zeros((len(texts), WINDOW_BYTES), np.uint8)
    for i, text in enumerate(texts):
        part = np.frombuffer(text[:WINDOW_BYTES], np.uint8)
        windows[i, :len(part)] = part
    target = np.searchsorted(languages, labels)
    share = np.bincount(target, minlength=len(languages))
    weight = (len(target) / (len(languages) * share))[target].astype(np.float32)
    params = [*model.taps, model.bias, model.weights, model.offset]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(target))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            pooled, places = _responses(model, windows[rows])
            hidden = np.maximum(pooled + model.bias, 0)
            error = _softmax(hidden @ model.weights + model.offset)
            error[np.arange(len(rows)), target[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = (error @ model.weights.T) * (hidden > 0)
            grads = []
            for k, taps in enumerate(model.taps):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(taps)
                for j in range(len(taps)):
                    hit = windows[rows[:, None], places[:, own] + j]
                    np.add.at(grad[j], (hit, np.arange(FILTERS)[None, :]), back[:, own])
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                       texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 5) -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of every language, one random window of each.

    Rows without a text or a label teach nothing. The sample brings at most a window per text to
    the driver, whatever the size of the input. Without any labelled row the model knows no
    language and every text is predicted as ``und``.
    """
    usable = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["label"]: r["n"] for r in labelled.where(F.col(label).isNotNull()).groupBy(
        F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    fractions = {k: min(1.0, texts_per_language / n) for k, n in counts.items()}
    last = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0))
    start = (F.rand(seed) * (last + 1)).cast("int") + 1
    rows = (usable.sampleBy("label", fractions, seed)
            .select("label", F.substring("text", start, F.lit(WINDOW_BYTES)).alias("window")).collect())
    return train([r["window"].encode() for r in rows], [r["label"] for r in rows], seed=seed)


class Predictor:
    """A trained network made ready for many texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.tables = _pair_tables(model)

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        m = self.model
        return np.concatenate([
            _softmax(np.maximum(_strongest(self.tables, windows[i:i + _CHUNK_WINDOWS]) + m.bias, 0) @ m.weights
                     + m.offset) for i in range(0, len(windows), _CHUNK_WINDOWS)])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of every text (-1 for an empty text) and its probability."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for block in text_blocks(texts):
            windows, row, used = cut_windows(block)
            if not len(windows) or not self.model.languages:
                continue
            shares = self.window_probabilities(windows) * used[:, None]
            lengths = np.diff(block.offsets)
            full = np.flatnonzero(lengths > 0)
            sums = np.add.reduceat(shares, np.searchsorted(row, full), axis=0)
            best[block.first_row + full] = sums.argmax(1)
            score[block.first_row + full] = np.clip(sums.max(1) / lengths[full], 0, 1)
        return best, score


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``lang`` is ``und`` and ``score`` is 0 if the text is null or has no letter.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("lang string, score double")
    def network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = Predictor(model)
        for texts in batches:
            best, score = predictor.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return network(F.when(text.rlike(r"\p{L}"), text))
