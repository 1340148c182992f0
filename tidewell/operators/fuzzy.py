"""Clustering of names that differ only by spelling noise, without comparing names pairwise.

Two stages, both expressed as grouping:

1. Key collision. Each name gets a normal form: lower case, common accents folded, punctuation
   and runs of white space turned into single spaces, optional noise words (such as legal
   suffixes) dropped. Word order is kept, since reordered words usually name a different thing.
   Names with the same normal form differ only in case, accents, spacing, punctuation or suffixes.
2. Typo links. A typo is one character added, missing or replaced, or two neighbours swapped, and
   never changes a number. Every normal form is listed under all keys that such an edit leaves
   unchanged, so two forms share a key exactly if one typo separates them. Under each key a form
   links to the most frequent one it can be a typo of, found by a maximum, so no pair of names
   is ever formed. That one must be ``typo_ratio`` times as frequent, and more for short names,
   where one letter often makes another name. Each form keeps its most frequent anchor, and
   anchors always rank higher, so the links form a forest. Its roots are found by pointer jumping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.graph import forest_roots
from tidewell.session import stored

# Accented lower-case letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįłñńňòóôõöøōőŕřśšşťùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiilnnnoooooooorrssstuuuuuuuuyyzzz"
# Legal-form words that do not distinguish one company from another.
COMPANY_SUFFIXES = ("inc", "incorporated", "ltd", "limited", "llc", "llp", "plc", "corp", "corporation",
                    "co", "company", "gmbh", "ag", "sa", "sas", "bv", "nv", "srl", "spa", "pty", "oy", "ab",
                    "group", "holdings", "holding")
# Names under this length count as typos only of names this many times as frequent.
SHORT_NAME, SHORT_NAME_RATIO = 6, 10


def fingerprint(c: Column, noise_words: Sequence[str] = ()) -> Column:
    """Normal form of a name, word order kept; NULL for NULL, '' when nothing is left."""
    folded = F.translate(F.lower(c), ACCENTED, PLAIN)
    spaced = F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " ")
    tokens = F.filter(F.split(F.trim(spaced), " "), lambda t: t != "")
    if noise_words:
        noise = F.array(*[F.lit(w) for w in noise_words])
        kept = F.filter(tokens, lambda t: ~F.array_contains(noise, t))
        tokens = F.when(F.size(kept) > 0, kept).otherwise(tokens)
    return F.array_join(tokens, " ")


def typo_keys(name: Column) -> Column:
    """Keys that names one typo apart share: an array of ``key`` and ``whole``.

    Names share a key with a null ``whole`` if one replaced or swapped character separates them.
    Otherwise the key is the shorter name itself (``whole``), or a name without one character.
    """
    n = F.length(name)
    places = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def entry(mark: str, text: Column, whole: bool | None) -> Column:
        return F.struct(F.concat(F.lit(mark), text).alias("key"), F.lit(whole).cast("boolean").alias("whole"))

    def around(i: Column, middle: Column, width: int) -> Column:
        return F.concat(F.substring(name, F.lit(1), i - 1), middle, F.substring(name, i + width, n))

    def swapped(i: Column) -> Column:
        a, b = F.substring(name, i, F.lit(1)), F.substring(name, i + 1, F.lit(1))
        return around(i, F.concat(F.lit("\u0004"), F.least(a, b), F.greatest(a, b)), 2)

    return F.concat(
        F.array(entry("-", name, True)),
        F.transform(places, lambda i: entry("-", around(i, F.lit(""), 1), False)),
        F.transform(places, lambda i: entry("=", around(i, F.lit("\u0004"), 1), None)),
        F.transform(F.filter(places, lambda i: i < n), lambda i: entry("~", swapped(i), None)))


def typo_anchors(variants: DataFrame) -> DataFrame:
    """The highest number above its own that every name can be a typo of: ``(__n, __up)``.

    ``variants`` has a name's number ``__n`` under each ``__key``, with ``whole`` as in
    :func:`typo_keys`. Each key's names meet once in a window. A join would work out and move all
    keys twice. Or Spark would broadcast them, since the table of names they come from is short.
    """
    together = Window.partitionBy("__key")

    def highest(which: Column) -> Column:
        return F.max(F.when(which, F.col("__n"))).over(together)

    whole = F.col("whole")
    anchor = F.when(whole.isNull(), highest(whole.isNull())).when(whole, highest(~whole)).otherwise(highest(whole))
    return (variants.select("__n", anchor.alias("__a")).where(F.col("__n") < F.col("__a"))
            .groupBy("__n").agg(F.max("__a").alias("__up")))


def cluster_names(names: DataFrame, key_cols: Sequence[str], name_col: str, weight_col: str,
                  noise_words: Sequence[str] = (), typo_ratio: int = 3) -> DataFrame:
    """Cluster label for every distinct ``(key_cols, name)`` of ``names``.

    ``weight_col`` says how often each name occurs. ``key_cols`` (possibly empty) must match
    exactly for two names to cluster. Output: ``key_cols``, the name, ``name_key`` (its normal
    form) and ``cluster`` (the normal form of the cluster's most frequent form).
    """
    base = names.select(*key_cols, name_col, weight_col).where(F.col(name_col).isNotNull())
    keyed = base.withColumn("name_key", fingerprint(F.col(name_col), noise_words))
    scope = F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit("\u0002")) for k in key_cols],
                        F.lit(""))
    forms = keyed.where(F.col("name_key") != "").groupBy(*key_cols, "name_key").agg(F.sum(weight_col).alias("__w"))
    # The higher number is the more frequent form, so links and maxima need no text.
    forms = stored(forms.orderBy("__w", -F.length("name_key"), scope, "name_key")
                   .withColumn("__n", F.monotonically_increasing_id()), "name-forms")
    digits = F.regexp_replace("name_key", r"[^\p{N}]", "")
    needed = F.when(F.length("name_key") < SHORT_NAME, F.greatest(F.lit(typo_ratio), F.lit(SHORT_NAME_RATIO))).otherwise(typo_ratio)
    variants = (forms.select("__n", scope.alias("__scope"), digits.alias("__digits"), F.explode(typo_keys(F.col("name_key"))).alias("__t"))
                .select("__n", F.xxhash64("__scope", "__digits", "__t.key").alias("__key"), "__t.whole"))
    offers = typo_anchors(variants)
    # If the most frequent anchor is not frequent enough, no other is. Equal hashes of other names fall out here, too.
    above = forms.select(F.col("__n").alias("__up"), F.col("__w").alias("__up_w"), F.col("name_key").alias("__up_name"))
    # Files of names are small, but in memory they are not. Merge joins keep them off the driver, where a broadcast would build them.
    links = (offers.join(forms.select("__n", "name_key", (F.col("__w") * needed).alias("__least")).hint("merge"), "__n")
             .join(above.hint("merge"), "__up")
             .where((F.col("__least") <= F.col("__up_w")) & (F.levenshtein("name_key", "__up_name") <= 2)).select("__n", "__up"))
    roots = forest_roots(forms.select("__n").join(links.hint("merge"), "__n", "left"), "__n", "__up")
    root_keys = forms.select(F.col("__n").alias("root"), F.col("name_key").alias("cluster"))
    linked = forms.join(roots.hint("merge"), "__n").join(root_keys.hint("merge"), "root").select(*key_cols, "name_key", "cluster")
    out = keyed.join(linked.hint("merge"), [*key_cols, "name_key"], "left")
    return out.select(*key_cols, name_col, "name_key", F.coalesce("cluster", "name_key").alias("cluster"))
