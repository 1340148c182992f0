"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Every vector is scaled to length 1, projected on random directions and cut into cells of equal
width; the cells of all directions name its bucket. Several tables use directions of their own.
A query looks into its own bucket and into neighbouring ones, in the order in which they are
likely to hold close vectors. That order follows from how far the query's projections lie from
the borders of their cells. The candidates of all tables are merged and ranked by their exact
cosine.

Equal vectors are searched once. Only the few smallest ids of each can be among the nearest, so
the others are left out beforehand without changing any result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import stored

TABLES = 4
DIRECTIONS = 8
CELL_WIDTH = 3.0
PROBES = 40
TIE_DIGITS = 12  # cosines that agree in so many decimal places are ties
TIE = 10.0 ** -TIE_DIGITS
BUCKET_ROWS = 4096
BUCKET_QUERIES = 1024


@dataclass(frozen=True)
class Hashing:
    dimension: int
    tables: int = TABLES
    directions: int = DIRECTIONS
    width: float = CELL_WIDTH
    probes: int = PROBES
    seed: int = 17

    def project(self, unit: np.ndarray) -> np.ndarray:
        """Projections in cell widths: one row per vector, then table, then direction."""
        rng = np.random.default_rng(self.seed)
        lines = rng.standard_normal((self.dimension, self.tables * self.directions))
        shift = rng.random(self.tables * self.directions)
        return (unit @ lines / self.width + shift).reshape(len(unit), self.tables, self.directions)

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket of every vector in every table."""
        return self._names(np.floor(self.project(unit)).astype(np.int64))

    def probed_buckets(self, unit: np.ndarray) -> np.ndarray:
        """Buckets that each query visits in each table, likeliest first."""
        place = self.project(unit)
        cell = np.floor(place).astype(np.int64)
        inside = place - cell
        # Distances to both borders of every cell: entry j is the step down in direction j, entry
        # directions + j the step up. Ranked by distance, the template says which to combine.
        border = np.concatenate([inside, 1 - inside], 2)
        ranked = np.argsort(border, axis=2, kind="stable")
        sequence = probe_sequence(self.directions, self.probes)
        cells = np.repeat(cell[:, :, None, :], len(sequence), 2)
        for n, ranks in enumerate(sequence):
            for rank in ranks:
                step = ranked[:, :, rank]
                at = np.take_along_axis(cells[:, :, n], (step % self.directions)[..., None], 2)
                np.put_along_axis(cells[:, :, n], (step % self.directions)[..., None],
                                  at + np.where(step < self.directions, -1, 1)[..., None], 2)
        return self._names(cells)

    def _names(self, cells: np.ndarray) -> np.ndarray:
        """Number of a bucket: its cells as digits, and the table (the second axis) as the last one."""
        name = np.zeros(cells.shape[:-1], np.int64)
        for j in range(self.directions):
            name = name * 61 + (cells[..., j] + 30) % 61
        table = np.arange(self.tables).reshape((1, -1) + (1,) * (name.ndim - 2))
        return name * self.tables + table


@cache
def probe_sequence(directions: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of border ranks to cross, in the order of their expected squared distance.

    Of the 2 m borders of m cells, ranked by distance, rank j and rank 2 m - 1 - j belong to the
    same cell, so a set never holds both. The expected squares are those of sorted uniform values.
    """
    m = directions
    near = [(j + 1) * (j + 2) / (4 * (m + 1) * (m + 2)) for j in range(m)]
    far = [1 - (m - j) / (m + 1) + (m - j) * (m - j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m)]
    cost = near + far
    found: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(found) < probes:
        total, ranks = heapq.heappop(heap)
        if len({min(r, 2 * m - 1 - r) for r in ranks}) == len(ranks):
            found.append(ranks)
        last = ranks[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*ranks[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*ranks, last + 1)))
    return found


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Arrow list column as a matrix in double precision."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)


def _hash_column(vector: Column, hashing: Hashing, probed: bool) -> Column:
    """Buckets of a vector in all tables: its own ones, or all that it visits as a query."""
    @F.arrow_udf("array<bigint>")
    def buckets(vectors: pa.Array) -> pa.Array:
        x = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), hashing.dimension)
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        names = (hashing.probed_buckets(unit) if probed else hashing.buckets(unit)).reshape(len(x), -1)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * names.shape[1], names.ravel())

    return buckets(vector)


def _usable(vectors: DataFrame, key: str, vector: str, dimension: int) -> DataFrame:
    """``(id, v)`` of the rows that can be compared, with components as doubles."""
    v = F.col(vector).cast("array<double>")
    # The largest double is the bound for a finite component; NaN counts as larger than all.
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) <= F.lit(1.7976931348623157e308)))
    return vectors.select(F.col(key).alias("id"), F.transform(v, lambda x: x + F.lit(0.0)).alias("v")).where(
        F.col("id").isNotNull() & (F.size(v) == dimension) & finite & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", tables: int = TABLES, directions: int = DIRECTIONS,
                       width: float = CELL_WIDTH, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``, by largest cosine.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the exact cosine). A row with
    the query's own id is no candidate. Ties, up to rounding, go to the smaller id. Vectors that are null or zero,
    hold a null or non-finite component, or have another length than most take no part. More
    ``probes`` or ``tables`` find more of the true neighbours and cost more comparisons.

    A query whose buckets hold fewer than ``k`` candidates is compared with every row instead, so
    fewer come back only if there are no more.
    """
    length = F.size(vector)
    dimension = vectors.agg(F.mode(F.when(F.col(vector).isNotNull() & (length > 0), length), True)).first()[0]
    if dimension is None:
        id_type = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, {key} {id_type}, score double")
    hashing = Hashing(dimension, tables, directions, width, probes)
    # Of equal vectors only the k + 1 smallest ids can be answers (one may be the query itself).
    first = Window.partitionBy("v").orderBy("id")
    distinct = (_usable(vectors, key, vector, dimension).distinct()
                .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = stored(distinct.select("ids", "v", F.explode(_hash_column(F.col("v"), hashing, False)).alias("bucket")),
                   "vector-index")
    asked = _usable(queries, key, vector, dimension).dropDuplicates(["id"])
    visits = asked.select("id", "v", F.explode(_hash_column(F.col("v"), hashing, True)).alias("bucket"))
    found = stored(_best_of_buckets(index, visits, k), "neighbours")
    unfinished = asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti")
    if not unfinished.isEmpty():
        first_table = index.where(F.col("bucket") % tables == 0).withColumn("bucket", F.lit(0))
        rest = _best_of_buckets(first_table, unfinished.withColumn("bucket", F.lit(0)), k)
        found = found.join(unfinished.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.withColumnRenamed("id", key)


def _best_of_buckets(index: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Nearest ``k`` ids among the rows of all buckets that a query visits: ``(query_id, rank, id, score)``.

    ``index`` holds ``ids``, ``v`` and ``bucket``; ``visits`` holds ``id``, ``v`` and ``bucket``.
    The rows and the visits of a crowded bucket are both split into parts of bounded size, and
    every two parts meet in a group of their own.
    """
    parts = stored(index.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).cast("int").alias("row_parts"))
                   .join(visits.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET_QUERIES).cast("int").alias("query_parts")),
                         "bucket"), "bucket-parts")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = index.join(parts, "bucket").select(
        "bucket", F.pmod(F.xxhash64("ids"), "row_parts").cast("int").alias("i"), each("query_parts").alias("j"), "ids", "v")
    right = visits.join(parts, "bucket").select(
        "bucket", each("row_parts").alias("i"), F.pmod(F.xxhash64("id"), "query_parts").cast("int").alias("j"), "id", "v")

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", asking.schema.field("id").type), ("ids", rows.schema.field("ids").type),
                            ("score", pa.float64())])
        if not rows.num_rows or not asking.num_rows:
            return schema.empty_table()
        x, q = _matrix(rows["v"]), _matrix(asking["v"])
        x_norm, q_norm = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
        cosine = (q / q_norm[:, None]) @ (x / x_norm[:, None]).T
        most = min(k + 1, len(x))
        best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
        least = np.take_along_axis(cosine, best, axis=1).min(axis=1)
        crowded = np.flatnonzero((cosine >= least[:, None] - TIE).sum(axis=1) > most)
        if len(crowded):  # more ties for the last place than fit: the smallest ids take it
            by_id = np.asarray(pc.sort_indices(pc.list_element(rows["ids"], 0)))
            for i in crowded:
                ordered = cosine[i, by_id]
                above = by_id[ordered > least[i] + TIE]
                tied = by_id[np.abs(ordered - least[i]) <= TIE]
                best[i] = np.concatenate([above, tied])[:most]
        who = np.repeat(np.arange(len(q)), most)
        hit = best.ravel()
        score = np.einsum("ij,ij->i", q[who], x[hit]) / (q_norm[who] * x_norm[hit])
        return pa.table([asking["id"].take(pa.array(who)), rows["ids"].take(pa.array(hit)), pa.array(score)], schema)

    id_type = visits.schema["id"].dataType.simpleString()
    near = (left.groupBy("bucket", "i", "j").cogroup(right.groupBy("bucket", "i", "j"))
            .applyInArrow(compare, f"query_id {id_type}, ids array<{id_type}>, score double"))
    merged = near.groupBy("query_id", "ids").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "id")
    return (merged.select("query_id", F.explode("ids").alias("id"), "score").where(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
