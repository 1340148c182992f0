"""Connected components of entities linked through shared groups (for example directors of a title).

The graph is never turned into entity pairs: a group of n members would give n^2 pairs. The
algorithm works on the incidence table ``(member, group)`` directly, alternating two aggregates:
every group takes the smallest label of its members, and every member takes the smallest label
of its groups. After each round, pointer jumping (a member adopts the label of its label) halves
the distance labels still have to travel, so long chains converge in a logarithmic number of
rounds. Labels are integer ids, so all aggregates are hash aggregates with map-side partial
aggregation, and a member of very many groups is handled like any other. The labels of every
round are written to the shared folder, which cuts the lineage, so a lost executor costs only the
last round, and no round leaves anything in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import stored


def connected_components(incidence: DataFrame, member: str, group: str, label: str) -> DataFrame:
    """Component of every member: ``(member, label, component, component_size)``.

    ``incidence`` holds ``(member, group, label)`` rows, where ``label`` is the member's display
    label. ``component`` is the smallest label in the member's component and ``component_size``
    the number of members in it.
    """
    members = stored(incidence.groupBy(member).agg(F.min(label).alias(label))
                           .withColumn("__id", F.monotonically_increasing_id()))
    links = stored(incidence.select(member, group).distinct()
                         .join(members.select(member, "__id"), member).select("__id", group))
    # A group with one member links nothing, so members of no larger group are components of
    # their own and skip the rounds; usually most members are such loners.
    shared = links.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(group)
    links = stored(links.join(shared, group, "left_semi"))
    labels = links.select("__id").distinct().select("__id", F.col("__id").alias("__root"))
    while True:
        per_group = links.join(labels, "__id").groupBy(group).agg(F.min("__root").alias("__g"))
        offered = links.join(per_group, group).groupBy("__id").agg(F.min("__g").alias("__offer"))
        stepped = (labels.join(offered, "__id", "left")
                   .select("__id", F.col("__root").alias("__old"),
                           F.least("__root", F.coalesce("__offer", "__root")).alias("__root")))
        parent = stepped.select(F.col("__id").alias("__pid"), F.col("__root").alias("__plabel"))
        jumped = stored(stepped.join(parent, stepped["__root"] == parent["__pid"], "left")
                              .select("__id", "__old",
                                      F.least("__root", F.coalesce("__plabel", "__root")).alias("__root")))
        changed = jumped.where(F.col("__root") != F.col("__old")).limit(1).count()
        labels = jumped.drop("__old")
        if changed == 0:
            break
    named = (members.join(labels, "__id", "left")
             .withColumn("__root", F.coalesce(F.col("__root"), F.col("__id"))))
    sizes = named.groupBy("__root").agg(F.min(label).alias("component"),
                                         F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "__root").select(member, label, "component", "component_size")


def forest_roots(parents: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """Root of every node of a forest given as ``(node, parent)`` rows: ``(node, root)``.

    ``parent`` is NULL at a root, and parent links must not form a cycle. Each round every node
    replaces its parent by its parent's parent (pointer jumping), one self-join per round, which
    halves every remaining path, so a path of length d is resolved in about log2(d) rounds.
    A parent with very many children is one row on the other side of the join, so a hot parent
    costs no more than a cold one once AQE splits the skewed side. The join is a merge join, since
    a broadcast would build all nodes in the driver's memory.
    """
    pointers = stored(parents.select(F.col(node).alias("__n"),
                                           F.coalesce(F.col(parent), F.col(node)).alias("__p")))
    for _ in range(max_rounds):
        up = pointers.select(F.col("__n").alias("__pn"), F.col("__p").alias("__pp"))
        jumped = stored(pointers.join(up.hint("merge"), pointers["__p"] == up["__pn"], "left")
                              .select("__n", F.coalesce("__pp", "__p").alias("__p"), F.col("__p").alias("__old")))
        changed = jumped.where(F.col("__p") != F.col("__old")).limit(1).count()
        pointers = jumped.drop("__old")
        if changed == 0:
            return pointers.select(F.col("__n").alias(node), F.col("__p").alias("root"))
    raise ValueError(f"parent links did not reach a root in {max_rounds} rounds; they may form a cycle")
