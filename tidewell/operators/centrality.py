"""How central members are that meet in shared groups (for example directors on the same titles).

The measure is the share of steps that an endless random walk spends at each member. Only the
incidence table ``(member, group)`` is used, never pairs of members, so a group of n members costs
n rows a round.

Let ``level`` be a member's share divided by its number of shared groups. A step to one of the
others of a shared group is as likely in one direction as in the other, counted over all steps, so
each level is a constant plus a damped mean of its neighbours' levels. Chebyshev's acceleration
solves such a system in about a third of the rounds that plain repetition takes. The largest gap
left in the equations bounds the error of every level, which tells when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import stored


def walk_shares(incidence: DataFrame, member: str, group: str, jump: float = 0.15,
                precision: float = 1e-5) -> DataFrame:
    """Share of an endless walk's steps at every member: ``(member, share)``.

    With chance ``jump`` a step leads to any member, all equally likely. Otherwise it leads through
    one of the member's groups, all equally likely, to one of the others there. A member that is
    alone in all its groups always jumps. ``precision`` bounds the relative error of every share.
    Repeated rows count once, and rows without a member or group are left out.
    """
    if not 0 < jump <= 1:
        raise ValueError(f"jump must be above 0 and at most 1, not {jump}")
    stay = 1 - jump
    rows = stored(incidence.select(member, group).where(F.col(member).isNotNull() & F.col(group).isNotNull()).distinct())
    members = stored(rows.select(member).distinct().withColumn("__id", F.monotonically_increasing_id()))
    met = rows.groupBy(group).agg((F.count(F.lit(1)) - 1).alias("__others")).where("__others > 0")
    links = stored(rows.join(met, group).join(members, member).select("__id", F.col(group).alias("__group"), "__others"))
    levels = stored(links.groupBy("__id").agg(F.count(F.lit(1)).alias("__groups"), F.sum(1 / F.col("__others")).alias("__own"))
                    .withColumn("__before", F.lit(0.0)).withColumn("__level", F.lit(0.0)))
    n_members, n_linked = members.count(), levels.count()
    # Members that always jump pass on all they get, so every member gets the same amount by jumps.
    by_jump = jump / (n_members - stay * (n_members - n_linked)) if n_members else 0.0
    weight = 1.0
    # The merge joins keep the levels of all rounds off the driver, which would have to broadcast them.
    while n_linked:
        sums = (links.join(levels.select("__id", "__level").hint("merge"), "__id").groupBy("__group", "__others")
                .agg((F.sum("__level") / F.col("__others")).alias("__sum")).drop("__others"))
        got = links.join(sums.hint("merge"), "__group").groupBy("__id").agg(F.sum("__sum").alias("__got"))
        target = (by_jump + stay * (F.col("__got") - F.col("__own") * F.col("__level"))) / F.col("__groups")
        levels = stored(levels.join(got.hint("merge"), "__id").withColumn("__target", target).select(
            "__id", "__groups", "__own", "__target", F.abs(F.col("__target") - F.col("__level")).alias("__gap"),
            (weight * (F.col("__target") - F.col("__before")) + F.col("__before")).alias("__next"),
            F.col("__level").alias("__before")).withColumnRenamed("__next", "__level"))
        gap, least = levels.agg(F.max("__gap"), F.min("__target")).first()
        error = gap * stay / jump
        if error <= precision * (least - error):
            break
        weight = 1 / (1 - stay ** 2 / (2 if weight == 1.0 else 4 / weight))
    if not n_linked:
        return members.select(member, F.lit(by_jump).alias("share"))
    shares = levels.select("__id", (F.col("__target") * F.col("__groups")).alias("share"))
    return members.join(shares, "__id", "left").select(member, F.coalesce("share", F.lit(by_jump)).alias("share"))
