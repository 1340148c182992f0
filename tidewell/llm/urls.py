"""URL filter: explicit rules first, then two character language models.

One variable-order Markov model is counted on accepted URLs and one on rejected URLs. URLs of
which neither is known teach no model and are only judged. The chance
of a character after the three before it is smoothed with the chance after two and after one, as
far as the longer context is rare (Witten-Bell interpolation). A URL's score is the mean, over
its characters, of the log of the accepted model's chance divided by the rejected one's. URLs
below a calibrated threshold are blocked.

Everything is a DataFrame expression. URLs are scored by joining their four-character pieces to
a table with one row per distinct piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.session import stored

ORDER = 4
ALPHABET = 256  # characters that share the chance of what no context has seen
_START, _STOP = "\u0002", "\u0003"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path; both empty for a null URL or one without ``://``."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, null if none does.

    A rule such as ``example.org/news/`` fits its host and all subdomains of it, for paths that
    start with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _without_top_level(text: Column) -> Column:
    """Host and path without the last label of the host.

    Rules often vouch for a whole top-level domain. Its name would then tell which URLs were
    accepted, and speak against every other domain.
    """
    return F.regexp_replace(text, r"^([^/]*)\.[^./]*", "$1")


def _pieces(text: Column) -> Column:
    """Every character of a text (and its end) together with the three characters before it."""
    marked = F.concat(F.lit(_START * (ORDER - 1)), text, F.lit(_STOP))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(marked, i, F.lit(ORDER)))


def piece_scores(counts: DataFrame) -> DataFrame:
    """Log-ratio of both models' chances for every piece: ``(piece, gain)``.

    ``counts`` has one row per distinct piece, with how often ``accepted`` and ``rejected`` URLs
    hold it.
    """
    counts = counts.withColumn("next", F.substring("piece", ORDER, 1))
    chances = {side: F.lit(1.0 / ALPHABET) for side in ("accepted", "rejected")}
    for length in range(1, ORDER):
        context = Window.partitionBy(F.substring("piece", ORDER - length, length))
        gram = Window.partitionBy(F.substring("piece", ORDER - length, length + 1))
        for side in chances:
            counts = (counts.withColumn(f"{side}_seen", F.sum(side).over(gram))
                      .withColumn(f"{side}_total", F.sum(side).over(context))
                      .withColumn(f"{side}_kinds", F.size(F.collect_set(F.when(F.col(side) > 0, F.col("next"))).over(context)))
                      .withColumn(f"{side}_chance", F.when(F.col(f"{side}_total") > 0, (
                          F.col(f"{side}_seen") + F.col(f"{side}_kinds") * chances[side])
                          / (F.col(f"{side}_total") + F.col(f"{side}_kinds"))).otherwise(chances[side])))
            chances[side] = F.col(f"{side}_chance")
    return counts.select("piece", (F.log("accepted_chance") - F.log("rejected_chance")).alias("gain"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Score every distinct ``text`` of ``urls``: ``(text, rejected, score)``.

    ``urls`` holds ``text`` and ``rejected``, which says which of the two models a URL teaches; null
    for none. Both models are counted over all their rows. Higher scores look more like accepted URLs.
    """
    texts = urls.groupBy("text", "rejected").agg(F.count(F.lit(1)).alias("n"))
    pieces = texts.select("text", "rejected", "n", F.explode(_pieces(_without_top_level(F.col("text")))).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.sum(F.when(~F.col("rejected"), F.col("n")).otherwise(0)).alias("accepted"),
                                         F.sum(F.when(F.col("rejected"), F.col("n")).otherwise(0)).alias("rejected"))
    return (pieces.select("text", "rejected", "piece").join(piece_scores(counts), "piece")
            .groupBy("text", "rejected").agg(F.avg("gain").alias("score")))


def judge_urls(pages: DataFrame, rules: dict[str, str], unwanted: Sequence[str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Verdict on every page's URL: ``key``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps a rule to ``allow`` or ``block``. The longest rule that fits decides. All other
    URLs are judged by the models. Those whose host holds one of the ``unwanted`` terms teach the
    rejected model. Of the others, only those teach the accepted one whose whole host a rule allows:
    a host that nothing vouches for may be an unwanted one that no term covers.

    The threshold lies halfway between the highest hundredth of the rejected URLs' scores and 0,
    where both models fit equally well, or the lowest hundredth of the accepted ones' if that is
    below 0. If either model has nothing to learn from, hosts with an unwanted term are blocked.

    A URL without host and path has no score and is allowed. Repeated rows each get the same verdict.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("text", F.concat("host", "path"))
    unwanted_host = F.lit(False)
    for term in unwanted:
        unwanted_host = unwanted_host | F.col("host").contains(term)
    whole_hosts = [r for r in rules if not r.partition("/")[2]]
    vouched = matching_rule(F.col("host"), F.lit("/"), whole_hosts).isin([r for r in whole_hosts if rules[r] == "allow"])
    rejected = F.when(unwanted_host, True).when(vouched, False)
    scores = stored(score_urls(parts.where(F.col("text") != "").select("text", rejected.alias("rejected"))), "url-scores")
    low, high = scores.agg(F.percentile_approx(F.when(~F.col("rejected"), F.col("score")), 0.01, 10000),
                           F.percentile_approx(F.when(F.col("rejected"), F.col("score")), 0.99, 10000)).first()
    unlike = unwanted_host if low is None or high is None else F.col("score") < (min(low, 0.0) + high) / 2
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    decided = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules.items()), F.lit(None).cast("string"))
    learned = F.when(unlike, "block").otherwise("allow")
    return (parts.join(scores.select("text", "score"), "text", "left").withColumn("rule", rule)
            .select(key, "host", "path", "rule", "score", F.coalesce(decided, learned).alias("verdict")))
