"""Which catalogue entries are the same work, within one catalogue or across several.

Titles alone can't tell: they are spelt in different ways, and different works share one. So two
things must agree:

1. The title, in a form that ignores case, accents, punctuation, an article at either end, and how
   ``and`` and numbers are written. One typo is allowed, but never in a number, so sequels stay apart.
2. A director or actor, and the year of release within one year.

Entries that share all of this meet under a common key, and a work is a connected group of such
entries. No pairs are formed, however many entries a title has. An entry without people or
without a year joins the only work that agrees in everything it does tell. If there are several,
it stays apart with those that tell equally little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import fold
from tidewell.operators.fuzzy import cluster_names, fingerprint
from tidewell.operators.graph import connected_components
from tidewell.session import stored

ARTICLES = ("a", "an", "the")
ROMAN_NUMBERS = ("ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x")  # 2 to 10
LISTS = ("director", "cast", "country", "listed_in")


def work_title(title: Column) -> Column:
    """Form of a title that its usual spellings share; '' if it has no letter or digit."""
    plain = F.regexp_replace(F.replace(title, F.lit("&"), F.lit(" and ")), r"\p{M}+", "")
    articles = F.array(*[F.lit(a) for a in ARTICLES])
    numbers = F.array(*[F.lit(r) for r in ROMAN_NUMBERS])
    words = F.transform(F.split(fingerprint(plain), " "), lambda w: F.when(
        F.array_contains(numbers, w), (F.array_position(numbers, w) + 1).cast("string")).otherwise(w))

    def inner(words: Column) -> Column:
        first = F.when((F.size(words) > 1) & F.array_contains(articles, F.element_at(words, 1)), 2).otherwise(1)
        last = F.size(words) - F.when((F.size(words) > first) & F.array_contains(articles, F.element_at(words, -1)), 1).otherwise(0)
        return F.array_join(F.slice(words, first, last - first + 1), " ")

    # As the only element of an array, the words are worked out once, however often they are used.
    return F.get(F.transform(F.array(words), inner), F.lit(0))


def same_works(entries: DataFrame) -> DataFrame:
    """The work of every entry: ``(entry, work)``, where ``work`` is the smallest of its entries.

    ``entries`` holds a unique text ``entry``, and ``type``, ``title``, ``director``, ``cast`` and
    ``release_year``. An entry whose title says nothing is a work of its own.
    """
    people = F.filter(F.split(F.concat_ws(",", "director", "cast"), ","), lambda p: F.trim(p) != "")
    told = stored(entries.select(
        "entry", F.coalesce(fold("type"), F.lit("\u0000")).alias("kind"), work_title(F.col("title")).alias("form"),
        F.when(F.col("release_year").isNotNull(), F.col("release_year").cast("int")).alias("year"),
        F.array_distinct(F.transform(people, lambda p: fingerprint(p))).alias("people")), "told-entries").where("form <> ''")
    forms = told.groupBy("kind", "form").agg(F.count(F.lit(1)).alias("n"))
    spelt = cluster_names(forms, ["kind"], "form", "n", typo_ratio=1).select("kind", "form", F.col("cluster").alias("name"))
    named = stored(told.join(spelt, ["kind", "form"]), "named-entries")
    repeated = named.groupBy("kind", "name").count().where("count > 1").select("kind", "name")

    def key(year: Column, person: Column) -> Column:
        return F.concat_ws("\u0001", "kind", "name", F.coalesce(year.cast("string"), F.lit("")), F.coalesce(person, F.lit("")))

    # Years at most one apart have one of their two spans of two years in common.
    spans = F.when(F.col("year").isNotNull(), F.array(F.col("year"), F.col("year") + 1)).otherwise(F.array(F.lit(None).cast("int")))
    persons = F.when(F.size("people") > 0, F.col("people")).otherwise(F.array(F.lit(None).cast("string")))
    signs = (named.join(repeated, ["kind", "name"], "left_semi")
             .select("entry", "kind", "name", persons.alias("persons"), F.explode(spans).alias("span"))
             .select("entry", "kind", "name", "span", F.explode("persons").alias("person"))
             .select("*", key(F.col("span"), F.col("person")).alias("key"), F.col("entry").alias("label")))
    signs = stored(signs, "entry-signs")
    groups = stored(connected_components(signs, "entry", "key", "label").select("entry", F.col("component").alias("work")), "entry-groups")

    grouped = signs.join(groups, "entry")
    whole = F.col("span").isNotNull() & F.col("person").isNotNull()
    nothing = F.lit(None)
    less = F.array(key(F.col("span"), nothing), key(nothing, F.col("person")), key(nothing, nothing))
    offers = (grouped.where(whole).select("work", F.explode(less).alias("key"))
              .groupBy("key").agg(F.min("work").alias("one"), F.max("work").alias("other")))
    joined = (grouped.where(~whole).select("work", "key").distinct().join(offers, "key")
              .groupBy("work").agg(F.min("one").alias("one"), F.max("other").alias("other"))
              .where("one = other").select("work", F.col("one").alias("joins")))
    found = groups.join(joined, "work", "left").select("entry", F.coalesce("joins", "work").alias("work"))
    works = entries.select("entry").join(found, "entry", "left").select("entry", F.coalesce("work", "entry").alias("work"))
    smallest = works.groupBy("work").agg(F.min("entry").alias("first"))
    return works.join(smallest, "work").select("entry", F.col("first").alias("work"))


def catalogue_entries(catalogues: dict[str, DataFrame]) -> DataFrame:
    """Entries of all catalogues, each once, with its ``service`` and the work it belongs to."""
    together = None
    for rank, (service, titles) in enumerate(catalogues.items()):
        own = titles.dropDuplicates(["show_id"]).select(
            F.concat(F.lit(f"{service}:"), "show_id").alias("entry"), F.lit(service).alias("service"), F.lit(rank).alias("rank"),
            "show_id", "type", "title", *LISTS, F.col("release_year").cast("int").alias("release_year"), "rating", "duration", "description")
        together = own if together is None else together.unionByName(own)
    together = stored(together, "catalogue-entries")
    return together.join(same_works(together), "entry")


def merged_works(entries: DataFrame) -> DataFrame:
    """One row per work, with each column filled from its best entry, and the services that carry it.

    Lists come from the entry that names most, titles preferably from one not written in capitals.
    Otherwise the first catalogue that tells a value wins.
    """
    def best(column: str) -> Column:
        first = {"title": (F.upper("title") == F.col("title")).cast("int")}.get(column, F.lit(0))
        if column in LISTS:
            first = -F.size(F.split(column, ","))
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.struct(first, F.col("rank"), F.col(column)))).alias(column)

    columns = ("type", "title", *LISTS, "release_year", "rating", "duration", "description")
    return entries.groupBy("work").agg(
        *[best(c) for c in columns], F.array_join(F.sort_array(F.collect_set("service")), ",").alias("services"),
        F.count(F.lit(1)).alias("entries"))
