"""Exact co-occurrence counts of members inside groups (dishes inside orders, for example).

For every two members a < b the count is the number of distinct groups holding both. The count
table is the Gram matrix X^T X of the group x member incidence X, and that is how it is computed:
no row is ever emitted per pair inside a group, so a group with many members costs memory and
time linear in its incidence rows per task, and the shuffle carries partial count matrices
rather than pairs.

Plan, and why it holds at scale:

1. ``(group, member)`` rows are deduplicated with a hash aggregate whose map-side partial
   aggregation collapses repeated lines of a hot group before the shuffle; after it a group
   holds at most one row per distinct member.
2. Members held by fewer than ``min_groups`` groups cannot be in a pair that reaches
   ``min_groups`` (a pair's count is at most either member's count), so they are dropped
   first. This pruning is exact.
3. The remaining members are split by hash into ``n`` blocks of about ``block_size`` members.
   A group of at most ``n`` members has fewer pairs than the copies that blocks would need, so its
   pairs are counted where the group lies. Only larger groups go through the blocks. Block pair (I, J), I <= J, owns the pairs with one member in I and one in J, so each incidence
   row is sent to the ``n`` block pairs that hold its own block. With one block (small menus)
   nothing is duplicated.
4. Rows are hash-partitioned on (block pair, group) and sorted within partitions, so every
   task sees each group of a block pair as one contiguous run. A pandas step sums the outer
   products of each Arrow batch's group rows (the sparse form of X^T X) into a dense count
   matrix over the batch's members, giving one partial count per member pair seen in the
   batch. A group holds at most twice ``block_size`` rows of a block pair after step 1, so
   memory per batch is bounded by the batch rows and the block size, never by a group's lines.
5. Partial counts are summed with a hash aggregate (map-side partial, then shuffle on the
   pair), and pairs below ``min_groups`` are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import stored

# Members per block; a run's count matrix has at most about twice this many rows and columns.
DEFAULT_BLOCK_SIZE = 1024
# Member pairs expanded at once inside a task; larger runs are summed in chunks of whole groups.
_MAX_CELLS = 1 << 22

# Block number of groups that are counted without blocks.
_IN_PLACE = -1

_PARTIAL_SCHEMA = "item_a long, item_b long, together long"


def _small_group_counts(groups: np.ndarray, members: np.ndarray) -> pd.DataFrame:
    """Pair counts of whole groups, sorted by group, that have few members each."""
    order = np.lexsort((members, groups))
    groups, members = groups[order], members[order]
    firsts, seconds = [members[:0]], [members[:0]]
    for apart in range(1, len(groups)):
        same = groups[apart:] == groups[:-apart]
        if not same.any():
            break
        firsts.append(members[:-apart][same])
        seconds.append(members[apart:][same])
    pairs = pd.DataFrame({"item_a": np.concatenate(firsts), "item_b": np.concatenate(seconds)})
    return pairs.groupby(["item_a", "item_b"], sort=False).size().reset_index(name="together")


def _gram_counts(groups: np.ndarray, members: np.ndarray, blocks: np.ndarray,
                 block_i: np.ndarray, block_j: np.ndarray) -> pd.DataFrame:
    """Pair counts of one run of whole groups that all belong to a single block pair.

    ``groups``/``members`` are the incidence rows, sorted by group; ``blocks`` is each member's
    block. The Gram matrix is summed as the outer products of the groups' 0/1 rows, written as
    (a, b) codes into a dense count matrix of the run's members, in chunks of whole groups of at
    most ``_MAX_CELLS`` products. Only pairs a < b whose blocks are exactly the run's block pair
    are returned, so every pair is counted in one block pair only.
    """
    ids, col = np.unique(members, return_inverse=True)
    member_block = np.zeros(len(ids), dtype=np.int64)
    member_block[col] = blocks
    n_cols = len(ids)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    gram = np.zeros(n_cols * n_cols, dtype=np.int64)
    # Chunk boundaries between whole groups, so a chunk expands to at most about _MAX_CELLS codes.
    work = np.cumsum(sizes.astype(np.int64) ** 2)
    cut = np.flatnonzero(np.diff(work // _MAX_CELLS) != 0) + 1
    for chunk in np.split(np.arange(len(starts)), cut):
        if len(chunk) == 0:
            continue
        g_start, g_size = starts[chunk], sizes[chunk]
        lo_row, hi_row = g_start[0], g_start[-1] + g_size[-1]
        elem = np.arange(lo_row, hi_row)
        # For each row of the chunk: the start and size of its own group.
        own_start = np.repeat(g_start, g_size)
        own_size = np.repeat(g_size, g_size)
        left = np.repeat(elem, own_size)
        first = np.repeat(np.cumsum(own_size) - own_size, own_size)
        right = np.repeat(own_start, own_size) + (np.arange(len(left)) - first)
        a, b = col[left], col[right]
        keep = a < b
        gram += np.bincount(a[keep] * n_cols + b[keep], minlength=n_cols * n_cols)
    code = np.flatnonzero(gram)
    a, b = code // n_cols, code % n_cols
    bi, bj = member_block[a], member_block[b]
    lo, hi = block_i[0], block_j[0]
    own = (np.minimum(bi, bj) == lo) & (np.maximum(bi, bj) == hi)
    a, b, code = a[own], b[own], code[own]
    return pd.DataFrame({"item_a": ids[a], "item_b": ids[b], "together": gram[code]})


def _partition_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted (bi, bj, g, m, blk) batches; carry the last, possibly unfinished group over."""
    carry: pd.DataFrame | None = None

    def runs(df: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bi, bj = df["bi"].to_numpy(), df["bj"].to_numpy()
        change = np.flatnonzero((np.diff(bi) != 0) | (np.diff(bj) != 0)) + 1
        for part in np.split(np.arange(len(df)), change):
            sub = df.iloc[part]
            out = _small_group_counts(sub["g"].to_numpy(), sub["m"].to_numpy()) if sub["bi"].iloc[0] == _IN_PLACE else _gram_counts(sub["g"].to_numpy(), sub["m"].to_numpy(), sub["blk"].to_numpy(),
                               sub["bi"].to_numpy(), sub["bj"].to_numpy())
            if len(out):
                yield out

    for batch in batches:
        if carry is not None:
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            carry = None
            continue
        last = batch.iloc[-1]
        tail = ((batch["bi"] == last["bi"]) & (batch["bj"] == last["bj"])
                & (batch["g"] == last["g"])).to_numpy()
        # The sort puts the last group's rows at the end of the batch.
        carry = batch[tail]
        done = batch[~tail]
        if len(done):
            yield from runs(done)
    if carry is not None and len(carry):
        yield from runs(carry)


def pair_cooccurrence(incidence: DataFrame, group: str, member: str, min_groups: int = 1,
                      block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs (item_a < item_b) of ``member`` values held by at least ``min_groups`` common groups.

    Rows with a NULL group or member are left out: a NULL group is no group at all. Returns
    ``item_a``, ``item_b`` and ``together`` (the number of distinct groups holding both).
    """
    threshold = max(1, int(min_groups))
    rows = (incidence.where(F.col(group).isNotNull() & F.col(member).isNotNull())
            .select(F.col(group).cast("long").alias("g"), F.col(member).cast("long").alias("m")))
    # Repeated rows can only keep a member that is not needed, and so the count needs no distinct rows.
    frequent = stored(rows.groupBy("m").count().where(F.col("count") >= threshold).select("m"), "frequent-members")
    n_frequent = frequent.count()
    if n_frequent == 0:
        return incidence.sparkSession.createDataFrame([], _PARTIAL_SCHEMA)
    n_blocks = max(1, math.ceil(n_frequent / block_size))
    kept = rows.join(frequent, "m", "left_semi").distinct().withColumn(
        "blk", F.pmod(F.xxhash64("m"), F.lit(n_blocks)))
    small = None
    if n_blocks == 1:
        routed = kept.withColumn("bi", F.lit(0).cast("long")).withColumn("bj", F.lit(0).cast("long"))
    else:
        sized = kept.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("g")))
        in_place = F.lit(_IN_PLACE).cast("long")
        small = (sized.where(F.col("size").between(2, n_blocks))
                 .select(in_place.alias("bi"), in_place.alias("bj"), "g", "m", in_place.alias("blk"))
                 .sortWithinPartitions("g").mapInPandas(_partition_counts, _PARTIAL_SCHEMA))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
        routed = (sized.where(F.col("size") > n_blocks).withColumn("o", other)
                  .withColumn("bi", F.least("blk", "o")).withColumn("bj", F.greatest("blk", "o"))
                  .drop("o"))
    partial = (routed.select("bi", "bj", "g", "m", "blk")
               .repartition("bi", "bj", "g")
               .sortWithinPartitions("bi", "bj", "g")
               .mapInPandas(_partition_counts, _PARTIAL_SCHEMA))
    partial = partial.unionByName(small) if small else partial
    return (partial.groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))
            .where(F.col("together") >= threshold))
