"""Near-duplicate texts by weighted MinHash, with exact verification.

A text is the multiset of its runs of five words. Its signature comes from Poisson processes in
time, one for every shingle and every doubling interval of counts (0-1, 1-2, 2-4, 4-8, ...). Each
point of a process falls on one of the signature's positions and on a place in its interval,
which stands for halving the interval again and again. It counts if that place is below the
shingle's count. Every position keeps the earliest time that reaches it. Two texts agree in a
position with a probability equal to their weighted Jaccard similarity. Late points can't matter,
so most are never drawn, however long the text is.

Texts whose signatures agree in a whole band are candidates, and chains of candidates form
clusters. Each candidate's text travels once, to the task of its cluster, where the exact overlap
of all multisets decides. Only links leave the task, never pairs. A large cluster is split into
blocks, and every two blocks meet in a task of their own, which bounds memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.hotkeys import attach, may_be_among
from tidewell.llm.words import TextBlock, hash_words, mix, shingle_hashes, text_blocks
from tidewell.operators.graph import forest_roots
from tidewell.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 21
BAND_ROWS = 6
BLOCK_TEXTS = 1024
BLOCK_TEXT_BYTES = 32 << 20
_COLUMNS = 4096
_SLACK = 3.0
_ID_BITS = 44  # of a shingle's hash, next to the number of its text in a sort key


def shingle_counts(block: TextBlock, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, shingle and count of every distinct shingle, in the order of row and shingle."""
    row, shingle = shingle_hashes(hash_words(block), size)
    key = np.sort((row.astype(np.uint64) << np.uint64(_ID_BITS)) | (shingle >> np.uint64(64 - _ID_BITS)))
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(head, len(key)))
    key = key[head]
    return (key >> np.uint64(_ID_BITS)).astype(np.int64), key & np.uint64((1 << _ID_BITS) - 1), count


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0 ** -53


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int, positions: int) -> np.ndarray:
    """Earliest times per text and position; infinite for a text without shingles."""
    blocks = 1 + np.ceil(np.log2(count)).astype(np.int64)
    source = np.repeat(np.arange(len(row)), blocks)
    level = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mix(shingle[source] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, below = row[source], count[source]
    weight = np.bincount(row, count, rows)
    result = np.full((rows, positions), np.inf)
    flat = result.reshape(-1)
    limit = (np.log(positions) + _SLACK) / np.maximum(weight, 1)
    todo = np.arange(len(source))
    while len(todo):
        s, o, b, lo, w = seed[todo], owner[todo], below[todo], low[todo], width[todo]
        time = np.zeros(len(todo))
        while len(s):
            s = mix(s + np.uint64(0xD1B54A32D192ED03))
            time = time - np.log1p(-_uniform(s)) / (positions * w)
            early = np.flatnonzero(time <= limit[o])
            s, o, b, lo, w, time = s[early], o[early], b[early], lo[early], w[early], time[early]
            place = mix(s ^ np.uint64(0xA0761D6478BD642F))
            position = ((place >> np.uint64(40)) * np.uint64(positions) >> np.uint64(24)).astype(np.int64)
            inside = lo + w * ((place & np.uint64(0xFFFFFFFF)) * 2.0 ** -32) < b
            np.minimum.at(flat, (o * positions + position)[inside], time[inside])
        open_rows = np.isinf(result).any(1) & (weight > 0)
        limit[open_rows] *= 2
        todo = todo[open_rows[owner[todo]]]
    return result


def band_keys(times: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """One 64-bit key per text and band of its signature."""
    bits = mix(times.view(np.uint64)).reshape(len(times), bands, band_rows)
    factors = mix(np.arange(1, band_rows + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((bits * factors).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _bands_of(text: Column, bands: int, band_rows: int) -> Column:
    """Band keys of a text; an empty array if it has no word."""
    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int32)]
        for block in text_blocks(texts):
            row, shingle, count = shingle_counts(block)
            some = np.bincount(row, minlength=block.rows) > 0
            times = signatures(row, shingle, count, block.rows, bands * band_rows)
            values.append(band_keys(times[some], bands, band_rows).ravel())
            sizes.append((some * bands).astype(np.int32))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes), dtype=np.int32), np.concatenate(values))

    return keys(text)


def similarities(texts: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of every two texts.

    The n-th occurrence of a shingle counts as a feature of its own, so that the overlap of two
    multisets is the number of features they share: a product of 0-1 matrices, summed over slices
    of the features. Features of a single text are left out.
    """
    parts, rows = [], 0
    for block in text_blocks(texts):
        row, shingle, count = shingle_counts(block)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        parts.append((np.repeat(row, count) + rows, mix(np.repeat(shingle, count) + (nth.astype(np.uint64) << np.uint64(_ID_BITS)))))
        rows += block.rows
    row, feature = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    size = np.bincount(row, minlength=rows)
    _, column, spread = np.unique(feature, return_inverse=True, return_counts=True)
    common = spread[column] > 1
    row, (_, column) = row[common], np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((rows, rows), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        first, last = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((rows, _COLUMNS), np.float32)
        holds[row[first:last], column[first:last] - start] = 1
        shared += holds @ holds.T
    return shared / np.maximum(size[:, None] + size[None] - shared, 1)


def connected(linked: np.ndarray) -> np.ndarray:
    """Smallest member of every row's component in a symmetric 0-1 matrix."""
    label = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Class of every document: ``key`` and ``class_id``, the smallest key of its class.

    Documents are linked if their texts are equal, or if their multisets of five-word shingles
    have a weighted Jaccard similarity of ``threshold`` or more; a text of fewer words is one
    shingle. Classes are the connected groups of links. A document with a null text is alone, and
    texts without a word are linked only to equal ones. Keys should be unique: rows with equal
    keys count as versions of one document and get one class. A null key has a null class.

    The default bands find a pair at similarity 0.8 with probability 0.998, and closer pairs
    almost surely. All texts of a cluster are compared, candidates or not.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stored(rows.where(F.col("id").isNotNull()).select(
        "id", F.unhex(F.md5("text")).alias("digest"), _bands_of(F.col("text"), bands, band_rows).alias("bands")), "signatures")
    firsts = stored(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-texts")
    buckets = (signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
               .select("id", F.explode("bands").alias("bucket")))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b")).where(F.col("a") < F.col("b"))
    candidates = stored(buckets.join(shared.select("bucket", "a"), "bucket").select("a", F.col("id").alias("b")).distinct(),
                        "candidates")
    members = stored(candidates.select(F.col("b").alias("id")).distinct(), "candidate-ids")
    clusters = join_linked(members.select("id", F.col("id").alias("root")), candidates.where(F.col("a") < F.col("b")))
    # Only texts that may be candidates move, however long the list is.
    texts = may_be_among(rows, F.col("id"), members, "id").where("may_be_listed").select("id", "text")
    texts = texts.join(members.hint("shuffle_hash"), "id", "left_semi")
    links = stored(_links_in_clusters(texts.join(clusters, "id"), threshold), "links")
    classes = join_linked(members.select("id", F.col("id").alias("root")), links)

    of_text = stored(firsts.join(classes.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", "copies", F.coalesce("root", "first").alias("class_id")), "text-classes")
    known = attach(signed.select("id", "digest"), of_text, "digest", "copies").select("id", "class_id").unionByName(
        signed.where(F.col("digest").isNull()).select("id", F.col("id").alias("class_id")))
    # Rows of one key are gathered to agree on a class, and then spread again.
    agreed = known.groupBy("id").agg(F.min("class_id").alias("class_id"), F.count(F.lit(1)).cast("int").alias("times"))
    found = agreed.select("id", "class_id", F.explode(F.array_repeat(F.lit(0), F.col("times")))).drop("col")
    return (found.unionByName(rows.where(F.col("id").isNull()).select("id", F.col("id").alias("class_id")))
            .select(F.col("id").alias(key), "class_id"))


def _links_in_clusters(texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect the similar texts of every cluster; ``a`` is the smaller id.

    ``texts`` holds ``id``, ``text`` and ``root``, the name of the cluster.
    """
    size = F.octet_length("text")
    blocks = texts.groupBy("root").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(size) / BLOCK_TEXT_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") > 1, F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own)).otherwise(F.array(own))
    dealt = (texts.join(blocks, "root").select("root", "id", "text", own.alias("own"), F.explode(others).alias("other"))
             .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        label = connected(similarities(group["text"].combine_chunks()) >= threshold - 1e-6)
        tied = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": group["id"].take(pa.array(label[tied])), "b": group["id"].take(pa.array(tied))})

    return dealt.groupBy("root", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}")


def join_linked(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes ``(id, root)`` that links ``(a, b)`` connect; the smallest id names the result.

    Every class hooks on to its smallest linked class, and the resulting trees are resolved to
    their roots, until no link connects two classes.
    """
    while True:
        sides = [classes.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")) for side in "ab"]
        open_links = stored(links.join(sides[0], "a").join(sides[1], "b").where(F.col("root_a") != F.col("root_b"))
                            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                            .distinct(), "class-links")
        if open_links.isEmpty():
            return classes
        hooks = open_links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent"))
        ends = hooks.select("id").union(hooks.select(F.col("parent").alias("id"))).distinct()
        roots = forest_roots(ends.join(hooks, "id", "left"), "id", "parent").select(
            F.col("id").alias("old"), F.col("root").alias("new"))
        classes = stored(classes.join(roots, F.col("root") == F.col("old"), "left")
                         .select("id", F.coalesce("new", "root").alias("root")), "classes")
        links = open_links
