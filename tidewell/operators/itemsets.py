"""Sets of members that many groups hold together (for example dishes of the same orders).

Listed are the closed sets: those to which no member can be added without losing a group. They
tell the counts of all other sets, and there are far fewer of them.

Members are numbered from frequent to rare. A set belongs to its rarest member, and that member's
task sees only its own groups, each cut down to the members at least as frequent. So the busiest
members, which are in most groups, have the shortest rows to look at. A task grows each closed set
by one more frequent member at a time and takes in all members that then occur in every remaining
group. If one of those should have been added earlier, the set is found elsewhere, and the branch
ends there; each set is thus found once. A member whose rows are too many for one task is divided
by the same step: its next, more frequent member splits the rows further.

A task can't see rarer members, so a set may still lose to a larger one that adds only such. That
larger set, cut down to its more frequent members, equals the smaller one, and a join removes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import stored

_SETS = "members array<long>, together long"


def closed_sets(incidence: DataFrame, group: str, member: str, min_groups: int, min_size: int = 3,
                task_members: int = 1_000_000) -> DataFrame:
    """Closed sets of at least ``min_size`` members that at least ``min_groups`` groups hold.

    Returns ``members`` (ascending) and ``together``, the number of groups. Repeated rows count
    once, and rows without a group or member are left out. Rows of one task hold at most
    ``task_members`` members altogether, unless a single step can't divide them any more.
    """
    min_groups, min_size = max(1, min_groups), max(1, min_size)
    pairs = (incidence.select(F.col(group).alias("g"), F.col(member).cast("long").alias("m"))
             .where("g IS NOT NULL AND m IS NOT NULL").distinct())
    # A sort over many tasks gives ascending numbers without bringing all members together.
    numbers = stored(pairs.groupBy("m").count().where(F.col("count") >= min_groups).orderBy(F.desc("count"), "m")
                     .select("m", F.monotonically_increasing_id().alias("number")), "frequent-members")
    whole = (pairs.join(numbers, "m").groupBy("g").agg(F.sort_array(F.collect_list("number")).alias("held"))
             .where(F.size("held") >= min_size).groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    # ``head`` is the set that a row's task starts from; its last member was added last.
    rows = (whole.select("held", "n", F.explode(F.sequence(F.lit(min_size), F.size("held"))).alias("upto"))
            .select(F.slice("held", 1, F.col("upto")).alias("held"), "n")
            .groupBy(F.array(F.element_at("held", -1)).alias("head"), "held").agg(F.sum("n").alias("n")))
    found = []
    while True:
        rows = stored(rows, "set-rows")
        sizes = rows.groupBy("head").agg(F.sum(F.size("held")).alias("cells"), F.sum("n").alias("groups")).where(F.col("groups") >= min_groups)
        heavy = stored(sizes.where(F.col("cells") > task_members).select("head"), "heavy-heads")
        light = rows.join(sizes.where(F.col("cells") <= task_members).select("head"), "head", "left_semi")
        found.append(light.groupBy("head").applyInArrow(lambda t: _grown(t, min_groups, min_size), _SETS))
        if heavy.isEmpty():
            break
        rows, closed = _divided(rows.join(heavy, "head", "left_semi"), min_groups)
        found.append(closed.where(F.size("members") >= min_size))
    sets = found[0]
    for more in found[1:]:
        sets = sets.unionByName(more)
    sets = stored(sets, "grown-sets")
    cut = (sets.where(F.size("members") > min_size)
           .select("members", "together", F.explode(F.sequence(F.lit(min_size), F.size("members") - 1)).alias("upto"))
           .select(F.slice("members", 1, F.col("upto")).alias("members"), "together"))
    named = (sets.join(cut, ["members", "together"], "left_anti").withColumn("set", F.monotonically_increasing_id())
             .select("set", "together", F.explode("members").alias("number")))
    return (named.join(numbers, "number").groupBy("set", "together").agg(F.sort_array(F.collect_list("m")).alias("members"))
            .select("members", "together"))


def _divided(rows: DataFrame, min_groups: int) -> tuple[DataFrame, DataFrame]:
    """Rows of heavy heads under heads that are one step longer, and the closed sets of the old heads."""
    counts = rows.select("head", "n", F.explode("held").alias("next")).groupBy("head", "next").agg(F.sum("n").alias("together"))
    totals = rows.groupBy("head").agg(F.sum("n").alias("total"))
    counts = stored(counts.where(F.col("together") >= min_groups).join(totals, "head"), "member-counts")
    last = F.element_at("head", -1)
    closed = (counts.where("together = total").groupBy("head", "together").agg(F.sort_array(F.collect_list("next")).alias("members"))
              # Members rarer than the last one must have been in the head before.
              .where(F.forall("members", lambda m: (m <= last) | F.array_contains("head", m))))
    steps = (counts.where((F.col("together") < F.col("total")) & (F.col("next") < last)).select("head", "next")
             .join(closed.select("head", "members"), "head")
             .select("head", "next", F.concat("members", F.array("next")).alias("longer")))
    divided = (rows.select("head", "held", "n", F.explode("held").alias("next")).join(steps, ["head", "next"])
               .select(F.col("longer").alias("head"), "held", "n"))
    return divided, closed.select("members", "together")


def _grown(rows: pa.Table, min_groups: int, min_size: int) -> pa.Table:
    """Closed sets that grow from the head of one task's rows."""
    held = rows["held"].combine_chunks()
    numbers, member = np.unique(held.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    head = np.searchsorted(numbers, rows["head"][0].as_py())
    sets = list(_grow(head, row, member, rows["n"].to_numpy(), len(numbers), min_groups, min_size))
    return pa.table({"members": pa.array([numbers[s] for s, _ in sets], pa.list_(pa.int64())),
                     "together": pa.array([n for _, n in sets], pa.int64())})


def _grow(head: np.ndarray, row: np.ndarray, member: np.ndarray, n: np.ndarray, n_members: int,
          min_groups: int, min_size: int) -> Iterator[tuple[np.ndarray, int]]:
    waiting = [(head[:-1], head[-1], row, member)]
    while waiting:
        known, last, row, member = waiting.pop()
        inside = np.zeros(len(n), bool)
        inside[row[member == last]] = True
        kept = inside[row]
        row, member = row[kept], member[kept]
        counts = np.bincount(member, n[row], n_members)
        everywhere = np.flatnonzero(counts == counts[last])
        if not np.isin(everywhere[everywhere > last], known).all():
            continue
        if len(everywhere) >= min_size:
            yield everywhere, int(counts[last])
        waiting.extend((everywhere, step, row, member)
                       for step in np.flatnonzero((counts[:last] >= min_groups) & (counts[:last] < counts[last])))
