"""Packs tokenised documents into training sequences of fixed length.

Documents arrive one after the other. One longer than a sequence fills whole sequences first, and
its rest is placed like a short document. For placing, an array counts the open sequences at each
fill level. A document goes to the level that keeps the sum of the squared counts smallest, which
keeps levels evenly used, so that a matching gap is at hand for most lengths.

Open sequences are held until they are full. When there are too many of them, or at the end of a
task's input, the emptiest ones are taken apart and their documents cut to fill the gaps of the
fullest ones. So at most one sequence of a task stays partly filled, and memory is bounded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
MOST_OPEN = 4096
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACES = 50_000
_SPACES = re.compile(rf"\s{{{_LONG_SPACES}}}")

# (document number, first token, token ids)
Piece = tuple[int, int, np.ndarray]


class Packer:
    """Online packing by the sum-of-squares rule."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]  # sequences by fill level
        self.counts = np.zeros(size + 1, np.int64)

    def add(self, document: int, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that this fills."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(document, start, ids[start:start + self.size])]
        if whole == len(ids):
            return
        rest = len(ids) - whole
        level = self._best_level(rest)
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append((document, whole, ids[whole:]))
        if level + rest == self.size:
            yield sequence
            return
        self.open[level + rest].append(sequence)
        self.counts[level + rest] += 1
        if self.counts.sum() > self.most_open:
            yield from self.drain(keep_last=True)

    def _best_level(self, length: int) -> int:
        """Fill level to place ``length`` tokens on, 0 for a new sequence.

        Moving a sequence from level h to h + length changes the sum of squares by
        2 (count[h + length] - count[h] + 1). A full sequence leaves the array, and a new one
        comes from nowhere. Ties go to the fuller sequence.
        """
        after = 2 * self.counts[length:] + 1
        after[-1] = 0
        before = 1 - 2 * self.counts[:self.size - length + 1]
        before[0] = 0
        change = after + before
        change[1:][self.counts[1:self.size - length + 1] == 0] = np.iinfo(np.int64).max
        return int(len(change) - 1 - np.argmin(change[::-1]))

    def drain(self, keep_last: bool = False) -> Iterator[list[Piece]]:
        """Close all open sequences, cutting documents of the emptiest to fill the fullest.

        With ``keep_last`` the one left partly filled stays open.
        """
        waiting = [(level, s) for level in range(self.size - 1, 0, -1) for s in self.open[level]]
        self.open = [[] for _ in range(self.size)]
        self.counts[:] = 0
        loose: list[Piece] = []
        first, last = 0, len(waiting)
        while first < last or loose:
            level, sequence = waiting[first] if first < last else (0, [])
            first += 1
            while level < self.size and (loose or first < last):
                if not loose:
                    last -= 1
                    loose = waiting[last][1]
                document, start, ids = loose.pop()
                fits = min(len(ids), self.size - level)
                sequence.append((document, start, ids[:fits]))
                level += fits
                if fits < len(ids):
                    loose.append((document, start + fits, ids[fits:]))
            if level == self.size or not keep_last:
                yield sequence
            else:
                self.open[level].append(sequence)
                self.counts[level] += 1


def load_encoder(tokenizer_path: str, ranks_path: str) -> Callable[[str], list[int]]:
    """Byte-level BPE encoder: the token ids of a text by the tokenizer file at ``tokenizer_path``.

    ``ranks_path`` holds the same vocabulary as ranks (one base64 token and its id per line), which
    encodes most texts much faster. It knows no added tokens and fails on very long runs of white
    space, so texts with either go to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    fast = tiktoken.Encoding(os.path.basename(ranks_path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(tokenizer_path)
    added = [token.content for token in exact.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or (len(text) > _LONG_SPACES and _SPACES.search(text)):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def pack_documents(documents: DataFrame, tokenizer_path: str, ranks_path: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, most_open: int = MOST_OPEN) -> DataFrame:
    """Token pieces of all documents, laid out in sequences of at most ``size`` tokens.

    Every document is its text's tokens and one closing token 0; a null or empty text is that
    token alone. Returns one row per piece: ``key``, ``start`` (tokens of its document before it),
    ``ids`` (the tokens as little-endian unsigned 32-bit integers), ``doc_tokens`` (length of its
    document), ``sequence_id`` and ``offset`` (its place there, without gaps from 0).

    Each task packs its own documents, so nothing is shuffled. Both files (see ``load_encoder``) must
    be readable on every worker. Documents with equal keys are packed separately.
    """
    key_type = documents.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_path, ranks_path)
        packer = Packer(size, most_open)
        known: dict[int, tuple] = {}  # key, tokens and tokens still to be written, of documents not yet done
        state = {"next": 0, "task": 0}
        rows: list[tuple] = []

        def write(sequence: list[Piece]) -> None:
            offset = 0
            for document, start, ids in sequence:
                name, total, left = known.pop(document)
                if left > len(ids):
                    known[document] = (name, total, left - len(ids))
                rows.append((name, start, ids.tobytes(), total, (state["task"] << 33) + state["next"], offset))
                offset += len(ids)
            state["next"] += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 6
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (key_arrow, pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                                                          pa.int64()), strict=True)],
                ["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        number, key_arrow = 0, pa.int64()
        for batch in batches:
            key_arrow = batch.column(0).type
            if batch.num_rows:
                state["task"] = batch.column(2)[0].as_py()
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                tokens = encode(content.as_py() or "")
                tokens.append(END_OF_TEXT)
                ids = np.array(tokens, "<u4")
                known[number] = (name.as_py(), len(ids), len(ids))
                for sequence in packer.add(number, ids):
                    write(sequence)
                number += 1
                if len(rows) >= 2000:
                    yield flush()
        for sequence in packer.drain():
            write(sequence)
        if rows:
            yield flush()

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("task"))
            .mapInArrow(pack, f"key {key_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
                              "offset bigint")
            .withColumnRenamed("key", key))
