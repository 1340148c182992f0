"""Exact similarity join of word n-grams: which documents have nearly the same set of n-grams.

Put the n-grams of two sets in one global order. If the sets are similar enough, then the first
few of one set must include some of the first few of the other. This holds for every order, so a
pair that fails under any order needs no comparison. Three orders are used: by hash value, by
hash value backwards, and from rare to frequent, where passages that many documents share come
last and so bring no pairs together.

The first order is cheap and removes documents without any partner, before n-grams are counted.
The third gathers the rest in clusters. Most members of a cluster are similar to its most typical
document, which takes one comparison each. Only those that aren't are compared with all others, in
blocks, once the pair has passed all three orders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.duplicates import connected, join_linked
from tidewell.llm.hotkeys import attach
from tidewell.llm.words import SPACED_WORD_BYTE, TextBlock, hash_words, mix, shingle_hashes, text_blocks
from tidewell.session import stored

SHINGLE = 3
PERCENT = 90
BLOCK_SETS = 1024
BLOCK_SHINGLES = 4 << 20
_COLUMNS = 4096


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in ascending order, and where each text's set begins."""
    row, shingle = shingle_hashes(hash_words(block, SPACED_WORD_BYTE), size)
    first = np.searchsorted(row, np.arange(block.rows + 1))
    for a, b in zip(first[:-1], first[1:]):
        shingle[a:b].sort()
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], np.concatenate([[0], np.cumsum(new)])[first]


def needed_prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set, in any global order, must include one of every similar set."""
    return size * (100 - percent) // 100 + 1


def _summary(text: Column, size: int, percent: int) -> Column:
    """Size and digest of each text's set, and the first shingles by hash.

    Twice the needed prefix is taken. Similar sets share at least half of it, while a document that
    only has a passage in common with others shares less.
    """
    kind = "struct<n: bigint, d1: bigint, d2: bigint, first: array<bigint>>"

    @F.arrow_udf(kind)
    def summary(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            shingle, begin = shingle_sets(block, size)
            n = np.diff(begin)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle ^ np.uint64(salt)))]) for salt in (0x5BD1E995, 0x1B873593)]
            digests = [(s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums]
            length = np.minimum(2 * needed_prefix(n, percent) - 1, n)
            ends = np.cumsum(length)
            at = np.arange(length.sum()) + np.repeat(begin[:-1] - ends + length, length)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), shingle[at].view(np.int64))
            parts.append(pa.StructArray.from_arrays([pa.array(n), *map(pa.array, digests), lists], ["n", "d1", "d2", "first"]))
        empty = pa.array([], pa.struct([("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("first", pa.list_(pa.int64()))]))
        return pa.concat_arrays(parts) if parts else empty

    return summary(text)


def _shingles(text: Column, size: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for block in text_blocks(texts):
            shingle, begin = shingle_sets(block, size)
            parts.append(pa.ListArray.from_arrays(begin.astype(np.int32), shingle.view(np.int64)))
        return pa.concat_arrays(parts)

    return shingles(text)


def _common(parts: list[np.ndarray]) -> np.ndarray:
    """Number of shared values of every two arrays of distinct values, as a product of 0-1 matrices."""
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    _, column, spread = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    several = spread[column] > 1
    row, (_, column) = row[several], np.unique(column[several], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(parts), len(parts)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(parts), _COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    return shared


def similar_sets(sets: list[np.ndarray], rare: list[np.ndarray], wanted: np.ndarray, percent: int) -> np.ndarray:
    """Which of the ``wanted`` pairs are similar, as a 0-1 matrix. ``rare`` holds each set's rarest shingles."""
    size = np.array([len(s) for s in sets])
    prefix = needed_prefix(size, percent)
    pairs = wanted & (np.minimum.outer(size, size) * 100 >= np.maximum.outer(size, size) * percent)
    for order in (rare, [s[:p] for s, p in zip(sets, prefix)], [s[-p:] for s, p in zip(sets, prefix)]):
        pairs &= _common(order) > 0
    left = np.flatnonzero(pairs.any(1))
    shared = _common([sets[i] for i in left]) if len(left) else np.zeros((0, 0))
    similar = np.zeros_like(pairs)
    similar[np.ix_(left, left)] = shared * 100 >= percent * (size[left][:, None] + size[left][None] - shared)
    return similar & pairs


def linked_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Set size and component of every document: ``key``, ``n_shingles`` and ``component_id``.

    A document's set are its distinct runs of ``size`` words; with fewer words, all of them are one
    run. Words end at white space and letters A to Z count in lower case. Two documents are linked
    if the sets' intersection has at least ``percent`` of a hundred of their union. The component is
    the smallest key that links lead to. A document without words (or with a null text) has an empty
    set and no link. Keys should be unique; rows with a null key get a null component.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = stored(rows.select("id", _summary(F.col("text"), size, percent).alias("s")).select("id", "s.*")
                    .withColumn("set", F.struct("n", "d1", "d2")).drop("d1", "d2"), "set-summaries")
    usable = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    firsts = stored(usable.groupBy("set").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")

    one_each = usable.join(firsts.select(F.col("first_id").alias("id"), "set"), ["id", "set"], "left_semi")
    hopeful = stored(_with_possible_partner(one_each, percent), "hopeful")
    texts = rows.join(hopeful, "id", "left_semi")
    sets = stored(texts.select("id", _shingles(F.col("text"), size).alias("shingles"))
                  .withColumn("n", F.size("shingles").cast("bigint")), "shingle-sets")
    ranked = stored(_rarest_first(sets, percent), "rarest-shingles")
    clusters = _clusters(ranked)
    compared = stored(_compared_with_hub(clusters, ranked, sets, percent), "compared")
    links = compared.where(F.col("similar") & (F.col("id") != F.col("hub"))).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    links = stored(links.unionByName(_links_of_the_rest(compared, ranked, sets, percent)), "links")
    components = join_linked(clusters.select("id", F.col("id").alias("root")), links)

    of_set = stored(firsts.join(components, F.col("first_id") == F.col("id"), "left").select(
        "set", "copies", F.coalesce("root", "first_id").alias("component_id")), "set-components")
    alone = signed.where(F.col("id").isNull() | (F.col("n") == 0)).select("id", "n", F.col("id").alias("component_id"))
    return (attach(usable.select("id", "n", "set"), of_set, "set", "copies").select("id", "n", "component_id").unionByName(alone)
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id"))


def _prefix_length(size: Column, percent: int) -> Column:
    return F.floor(size * (100 - percent) / 100) + 1


def _with_possible_partner(sets: DataFrame, percent: int) -> DataFrame:
    """Ids of sets whose first shingles by hash occur often enough among those of all other sets."""
    prefixes = sets.select("id", "n", F.explode("first").alias("shingle"))
    shared = stored(prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared-shingles")
    n = F.col("n")
    smallest_partner = n - _prefix_length(n, percent) + 1
    return (attach(prefixes, shared, "shingle", "holders").groupBy("id", "n").agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") >= _prefix_length(smallest_partner, percent)).select("id").distinct())


def _rarest_first(sets: DataFrame, percent: int) -> DataFrame:
    """``rare``: the shared shingles in each set's prefix when rare ones come first, and how ``typical`` the set is.

    Shingles of a single set come first of all, and can't be shared. A set whose whole prefix
    consists of them has no partner and is left out.
    """
    each = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    spread = stored(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
                    .withColumn("spread", F.col("holders")), "shingle-spread")
    in_order = F.array_sort(F.collect_list(F.struct("spread", "shingle")))
    length = (_prefix_length(F.col("n"), percent) - (F.col("n") - F.size("shared"))).cast("int")
    return (attach(each, spread, "shingle", "holders").groupBy("id", "n").agg(in_order.alias("shared"), F.sum("spread").alias("total"))
            .where(length > 0)
            .select("id", F.slice("shared", F.lit(1), length)["shingle"].alias("rare"), (F.col("total") / F.col("n")).alias("typical")))


def _clusters(ranked: DataFrame) -> DataFrame:
    """Sets connected through common rare shingles: ``id`` and ``root``; sets without any are left out."""
    buckets = ranked.select("id", F.explode("rare").alias("shingle"))
    smallest = stored(buckets.groupBy("shingle").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("holders")).where("holders > 1"), "buckets")
    together = stored(attach(buckets, smallest, "shingle", "holders").select("a", F.col("id").alias("b")).distinct(), "candidates")
    members = stored(together.select(F.col("b").alias("id")).distinct(), "candidate-ids")
    return join_linked(members.select("id", F.col("id").alias("root")), together.where("a < b"))


def _compared_with_hub(clusters: DataFrame, ranked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every member of a cluster with the cluster's most typical set, its ``hub``, and whether the two are ``similar``."""
    best = F.max(F.struct("typical", -F.col("id"), "id"))
    hubs = stored(clusters.join(ranked.select("id", "typical"), "id").groupBy("root").agg(
        best["id"].alias("hub"), F.count(F.lit(1)).alias("members")).withColumn("parts", F.ceil(F.col("members") / BLOCK_SETS)), "hubs")
    # A large cluster is dealt to several tasks, and each gets the hub's set.
    hub_sets = hubs.join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"), F.col("n").alias("hub_n")), "hub").select(
        "root", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "hub_shingles", "hub_n")
    dealt = attach(clusters, hubs, "root", "members").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return dealt.join(sets, "id").join(hub_sets, ["root", "part"]).select(
        "id", "root", "hub", "n", (shared * 100 >= percent * (F.col("n") + F.col("hub_n") - shared)).alias("similar"))


def _links_of_the_rest(compared: DataFrame, ranked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the sets that aren't similar to their hub, with each other and with all other members."""
    def blocks(which: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(which) / BLOCK_SETS), F.ceil(F.sum(F.when(which, F.col("n"))) / BLOCK_SHINGLES)).cast("int")

    alike = F.col("similar")
    unfinished = stored(compared.groupBy("root").agg(blocks(~alike).alias("rest"), blocks(alike).alias("others"), F.count(F.lit(1)).alias("members"))
                        .where("rest > 0 AND members > 2"), "unfinished-clusters")
    own = F.when(alike, F.col("rest") + F.pmod(F.xxhash64("id"), "others")).otherwise(F.pmod(F.xxhash64("id"), "rest")).cast("int")
    partners = F.when(alike, F.sequence(F.lit(0), F.col("rest") - 1)).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("rest") + F.col("others") - 1), own))
    dealt = (attach(compared, unfinished, "root", "members")
             .select("id", "root", "similar", own.alias("own"), F.explode(partners).alias("partner"))
             .select("id", "root", "similar", F.least("own", "partner").alias("i"), F.greatest("own", "partner").alias("j"))
             .join(sets.select("id", "shingles"), "id").join(ranked.select("id", "rare"), "id"))
    kind = sets.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        shingles, rare = ([x.values.to_numpy() for x in group[c].combine_chunks()] for c in ("shingles", "rare"))
        rest = ~group["similar"].to_numpy()
        label = connected(similar_sets(shingles, rare, rest[:, None] | rest[None], percent))
        tied = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": group["id"].take(pa.array(label[tied])), "b": group["id"].take(pa.array(tied))})

    return dealt.groupBy("root", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")
