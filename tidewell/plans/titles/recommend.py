"""Recommendations: for every title, the titles with most people in common, without comparing all pairs.

The titles that a group of people made together form a list. Take a title, one of its best
partners, and the exact group they share. In that group's list, titles with fewer people rank
higher, so nobody but the first k + 1 can be among the k best: only the head of every list is
compared, however long the list is. Groups start with single people and grow by one person at a
time, from rare to frequent ones. A group stops growing for a title once its list is shorter than
a head, or once no larger group can beat the k-th best score found so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions import fold
from tidewell.plans.titles import title_cast, title_directors, titles_deduplicated
from tidewell.session import stored


def title_people(titles: DataFrame) -> DataFrame:
    """Every deduplicated title's ``people``, directors and cast as one set, and their number, ``size``.

    Names count as equal without case and trailing spaces. Each is replaced by a number, and the
    array goes from rare to frequent people. Those without a
    second title share nothing; they are counted in ``size`` but not listed.
    """
    kept = titles_deduplicated(titles).select("show_id").distinct()
    named = title_directors(titles).union(title_cast(titles)).toDF("show_id", "name")
    pairs = stored(named.select("show_id", fold("name").alias("name")).where("name <> ''").distinct()
                   .join(kept, "show_id", "left_semi"), "title-people")
    numbers = stored(pairs.groupBy("name").agg(F.count(F.lit(1)).alias("titles")).where("titles > 1")
                     .withColumn("id", F.monotonically_increasing_id()), "people")
    person = F.struct("titles", "id").alias("person")
    return (pairs.join(numbers.select("name", person), "name", "left").groupBy("show_id")
            .agg(F.array_sort(F.collect_list("person")).alias("people"), F.count(F.lit(1)).alias("size"))
            .withColumn("people", F.col("people.id")))


def _best(scored: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("show_id").orderBy(F.desc("score"), "similar_show_id"))
    return scored.withColumn("position", place).where(F.col("position") <= k)


def title_recommendations(titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles most similar to each title: shared people divided by all people of either.

    Equal scores are ordered by id. Titles that share nobody with another have no row.
    """
    people = stored(title_people(titles), "title-groups")
    other = people.select(F.col("show_id").alias("similar_show_id"), F.col("people").alias("others"), F.col("size").alias("other_size"))
    shared = F.size(F.array_intersect("people", "others"))
    members = people.select("show_id", "size", "people", F.posexplode("people").alias("last", "person")).select(
        "show_id", "size", "people", "last", F.array("person").alias("group"), F.lit(True).alias("searching"))
    best = None
    while True:
        members = stored(members, "group-members")
        if best is not None and members.isEmpty():
            return best.select("show_id", "position", "similar_show_id", "score")
        in_list = F.row_number().over(Window.partitionBy("group").orderBy("size", "show_id"))
        heads = stored(members.select("group", "size", "show_id").withColumn("place", in_list).where(F.col("place") <= k + 1)
                       .groupBy("group").agg(F.collect_list("show_id").alias("head"), F.max(F.struct("size", "show_id")).alias("head_end"))
                       .where(F.size("head") > 1), "list-heads")
        found = (members.where("searching").select("show_id", "group").join(heads, "group")
                 .select("show_id", F.explode("head").alias("similar_show_id"))
                 .where("show_id <> similar_show_id").distinct())
        scored = (found.join(people, "show_id").join(other, "similar_show_id")
                  .select("show_id", "similar_show_id", (shared / (F.col("size") + F.col("other_size") - shared)).alias("score")))
        best = stored(_best(scored if best is None else scored.union(best.select(*scored.columns)).distinct(), k), "best-so-far")
        last_ones = best.where(F.col("position") == k).select(
            "show_id", F.col("score").alias("to_beat"), F.col("similar_show_id").alias("last_found"))
        members = _grown(members, heads.where(F.size("head") > k), last_ones)


def _grown(members: DataFrame, open_heads: DataFrame, kth: DataFrame) -> DataFrame:
    """Groups with one person more, in whose lists a better partner may still hide from some title.

    A title is ``searching`` a list only if one may hide from itself, but the list needs all its titles.
    """
    at = F.col("next")["at"]
    skipped = at - F.size("group")
    most_shared = F.size("people") - skipped
    # A partner outside the head has at least as many people as those in it, or as many and a larger id.
    head_size = F.col("head_end.size")
    bound: Column = most_shared / (F.col("size") + F.greatest(head_size, most_shared) - most_shared)
    wins_ties = (most_shared > head_size) | (F.col("last_found") > F.col("head_end.show_id"))
    hides_better = F.col("to_beat").isNull() | (bound > F.col("to_beat") + 1e-12) | ((bound >= F.col("to_beat") - 1e-12) & wins_ties)
    positions = F.sequence(F.col("last") + 1, F.size("people") - 1)
    following = F.transform(positions, lambda i: F.struct(i.alias("at"), F.get("people", i).alias("person")))
    grown = stored(members.where(F.col("last") < F.size("people") - 1).join(open_heads.select("group", "head_end"), "group")
                   .join(kth, "show_id", "left").withColumn("next", F.explode(following))
                   .select("show_id", "size", "people", at.alias("last"), F.concat("group", F.array("next.person")).alias("group"),
                           (F.col("searching") & hides_better).alias("searching")), "grown-groups")
    return grown.join(grown.where("searching").select("group").distinct(), "group", "left_semi")
