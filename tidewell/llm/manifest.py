"""A dataset manifest: a Merkle tree over all rows, and for every row a proof that it belongs to it.

Rows are leaves. Every group of rows has a tree of its own, in which each run of eight neighbours
has one parent, and the roots of these trees are the leaves of a tree on top. A proof lists, level
by level, the other members of the run; whoever holds a row, its proof and the root can check the
row without any other data.

Proofs of neighbouring rows share most of their nodes. So rows are proven in partitions of
consecutive leaves, with one multiproof each: the partition works out which nodes it can't derive
from its own leaves, fetches each of these once, derives all shared interior nodes from them, and
expands the proofs of its rows locally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import stored

RUN = 8
PARTITION_LEAVES = RUN ** 3
_TOP = -1  # number of the tree over the groups' roots
_HEX = 64


@dataclass
class Manifest:
    """``leaves`` hold the input ``row``, its ``tree``, ``place`` and ``digest``, and the ``size`` of the tree.

    ``levels[k]`` holds the nodes ``k`` levels above the leaves. Trees count from 0 in the order of
    their groups; the tree over their roots is number -1 and has ``groups`` leaves.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    groups: int


def hashed_fields(columns: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) over all values, each as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its group, without gaps from 0, and the group's ``size``.

    The rows are spread over ordered partitions, so a group may be larger than any task. Only the
    number of rows per partition and group is needed to know where each of them starts.
    """
    keys = [*group, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy(*group)
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(*[F.col(g).alias(f"of_{g}") for g in group], F.col("part").alias("of_part"),
                          (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size"))
    same = F.col("part") == F.col("of_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return placed.join(starts, same).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has more than one node left."""
    run = F.array_sort(F.collect_list(F.struct("place", "digest")))
    return nodes.where(F.col("size") > 1).groupBy("tree", "size", F.shiftright("place", 3).alias("up")).agg(run.alias("run")).select(
        "tree", F.col("up").alias("place"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
        F.ceil(F.col("size") / RUN).alias("size"))


def build_manifest(rows: DataFrame, digest: Column, group: Column, order: Sequence[Column]) -> Manifest:
    """Merkle tree over all ``rows``; ``digest`` is a row's leaf.

    Leaves are ordered by ``order`` within their group, nulls first, and rows that are equal there
    by their digest. Groups are ordered by value, null first. All columns of ``rows`` travel with
    the leaves, so select only those that are needed. An empty table has no leaf and no root.
    """
    keys = [c.alias(f"k{i}") for i, c in enumerate(order)]
    leaves = stored(rows.select(F.struct("*").alias("row"), group.alias("g"), *keys, digest.alias("digest")), "leaves")
    leaves = _numbered(leaves, ["g"], [*(f"k{i}" for i in range(len(keys))), "digest"])
    trees = stored(_numbered(leaves.where(F.col("place") == 0).select("g", F.col("size").alias("leaves")), [], ["g"]), "trees")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("leaves")).first()
    names = trees.select(F.col("g").alias("of_tree"), F.col("place").alias("tree"))
    leaves = stored(leaves.join(names, F.col("g").eqNullSafe(F.col("of_tree"))).select("row", "tree", "place", "digest", "size"), "tree-leaves")
    nodes = leaves.drop("row")
    levels = _levels(nodes, largest or 0)
    roots = levels[0].where(F.col("size") == 1)
    for level in levels[1:]:
        roots = roots.unionByName(level.where(F.col("size") == 1))
    top = stored(roots.select(F.lit(_TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), "digest",
                              F.lit(n_trees).cast("bigint").alias("size")), "group-roots")
    for k, level in enumerate(_levels(top, n_trees)):
        levels[k:k + 1] = [levels[k].unionByName(level) if k < len(levels) else level]
    return Manifest(leaves, levels, n_trees)


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    levels = [nodes]
    while largest > 1:
        levels.append(stored(_parents(levels[-1]), "tree-level"))
        largest = -(-largest // RUN)
    return levels


def missing_nodes(places: np.ndarray, size: int) -> list[np.ndarray]:
    """Per level, the nodes needed to prove the given leaves that can't be derived from them."""
    known, missing = np.unique(places), []
    while size > 1:
        runs = np.unique(known // RUN)
        members = (runs[:, None] * RUN + np.arange(RUN)).ravel()
        missing.append(np.setdiff1d(members[members < size], known, assume_unique=True))
        known, size = runs, -(-size // RUN)
    return missing


def _coordinates(places: Column, tree: Column, size: Column, groups: int) -> Column:
    """Tree, level and place of every node that a partition of leaves has to fetch."""
    kind = pa.list_(pa.struct([("of_tree", pa.int64()), ("level", pa.int32()), ("of_place", pa.int64())]))

    @F.arrow_udf("array<struct<of_tree: bigint, level: int, of_place: bigint>>")
    def needed(places: pa.Array, trees: pa.Array, sizes: pa.Array) -> pa.Array:
        out = []
        for own, tree, size in zip(places, trees.to_pylist(), sizes.to_pylist()):
            out.append([{"of_tree": t, "level": level, "of_place": p}
                        for t, leaves, n in ((tree, own.values.to_numpy(), size), (_TOP, np.array([tree]), groups))
                        for level, nodes in enumerate(missing_nodes(leaves, n)) for p in nodes.tolist()])
        return pa.array(out, kind)

    return needed(places, tree, size)


class _Steps:
    """Proof steps of one partition: each node's place in its run, and the run's other digests."""

    def __init__(self) -> None:
        self.places: list[int] = []
        self.siblings: list[str] = []

    def climb(self, digests: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[dict[int, list[int]], str]:
        """Numbers of the steps from every given leaf to the root, and the root."""
        steps: dict[int, list[int]] = {leaf: [] for leaf in digests}
        below = {leaf: [leaf] for leaf in digests}
        level = 0
        while size > 1:
            parents: dict[int, str] = {}
            leaves_below: dict[int, list[int]] = {}
            for up in {place // RUN for place in digests}:
                members = range(up * RUN, min(up * RUN + RUN, size))
                run = [digests.get(m) or fetched[level, m] for m in members]
                for i, m in enumerate(members):
                    if m in digests:
                        for leaf in below[m]:
                            steps[leaf].append(len(self.places))
                        self.places.append(i)
                        self.siblings.append("".join(run[:i] + run[i + 1:]))
                        leaves_below.setdefault(up, []).extend(below[m])
                parents[up] = hashlib.sha256("".join(run).encode()).hexdigest()
            digests, below, level, size = parents, leaves_below, level + 1, -(-size // RUN)
        return steps, next(iter(digests.values()))


def prove(manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """Every row with its ``leaf``, the ``subroot`` of its group, the ``root``, and its ``proof``.

    ``wanted`` is a condition on the column ``row``; without it, all rows are proven. The proof has
    one step for each level from the leaf to the root: the node's ``place`` in its run, counted
    from 0, and its ``siblings``, the digests of the run's other nodes from left to right.
    """
    leaves = manifest.leaves if wanted is None else manifest.leaves.where(wanted)
    leaves = leaves.withColumn("part", F.floor(F.col("place") / PARTITION_LEAVES))
    needs = stored(leaves.groupBy("tree", "part", "size").agg(F.collect_list("place").alias("places")).select(
        "tree", "part", F.inline(_coordinates(F.col("places"), F.col("tree"), F.col("size"), manifest.groups))), "needed-nodes")
    # The upper levels are asked for by every partition, but they are small tables, each joined on its own.
    fetched = needs.limit(0).select("tree", "part", "of_tree", "level", "of_place", F.lit("").alias("digest"))
    for (level,) in needs.select("level").distinct().collect():
        nodes = manifest.levels[level].select(F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), "digest")
        fetched = fetched.unionByName(needs.where(F.col("level") == level).join(nodes, ["of_tree", "of_place"]))

    groups = manifest.groups
    step = pa.struct([("place", pa.int32()), ("siblings", pa.string())])

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        tree, size = own["tree"][0].as_py(), own["size"][0].as_py()
        nodes: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for t, level, place, digest in zip(*(others[c].to_pylist() for c in ("of_tree", "level", "of_place", "digest"))):
            nodes[t == _TOP][level, place] = digest
        places = own["place"].to_pylist()
        steps = _Steps()
        inside, subroot = steps.climb(dict(zip(places, own["digest"].to_pylist())), nodes[False], size)
        above, root = steps.climb({tree: subroot}, nodes[True], groups)
        order = np.array([inside[p] + above[tree] for p in places], np.int64).reshape(len(places), -1)
        taken = pa.StructArray.from_arrays([pa.array(steps.places, pa.int32()), pa.array(steps.siblings, pa.string())],
                                           fields=list(step)).take(pa.array(order.ravel()))
        offsets = pa.array(np.arange(len(places) + 1) * order.shape[1], pa.int32())
        return pa.table({"row": own["row"], "leaf": own["digest"], "subroot": pa.array([subroot] * len(places)),
                         "root": pa.array([root] * len(places)), "proof": pa.ListArray.from_arrays(offsets, taken)})

    row = manifest.leaves.schema["row"].dataType.simpleString()
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(
        expand, f"row {row}, leaf string, subroot string, root string, proof array<struct<place: int, siblings: string>>")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the row is genuine if this is the known root."""
    def up(digest: Column, step: Column) -> Column:
        before = step["place"] * _HEX
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), digest,
                               F.substring(step["siblings"], before + 1, F.lit(RUN * _HEX))), 256)

    return F.aggregate(proof, leaf, up)
