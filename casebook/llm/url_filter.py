"""URL filter: a rule list, extended by token combinations that blocked URLs have in common."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

BLOCKED = "verdict=block"
#: A host label under so many different domains, or a path segment on so many hosts, doesn't name a site.
MANY_PLACES = 3
#: Marks top-level domains, language folders and numbers, which say nothing of a site by themselves.
GENERAL = "general "


class UrlRule(NamedTuple):
    """``pattern`` is a host and the start of a path, e.g. ``example.com/en/``; it covers all subdomains."""

    verdict: str
    pattern: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` (A-Z lower-cased) and the path; both empty without one or for a null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, with digits masked; those that any site may have are marked."""
    names = F.filter(F.split(host, r"\."), lambda x: x != "")
    labels = F.transform(
        names,
        lambda x, i: F.concat(F.when(i == F.size(names) - 1, GENERAL).otherwise(""), F.lit("host="), x),
    )
    segments = F.transform(
        F.filter(F.split(path, "/"), lambda x: x != ""),
        lambda x: F.concat(
            F.when(x.rlike("^([A-Za-z]{2}|[0-9]+([.]html?)?)$"), GENERAL).otherwise(""), F.lit("path="), F.regexp_replace(x, "[0-9]+", "#")
        ),
    )
    return F.array_sort(F.array_distinct(F.concat(labels, segments)))


def first_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The pattern of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, slash, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule.pattern)).otherwise(found)
    return found


def mine_blocked(tokens: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations whose URLs are blocked with at least ``min_confidence``.

    ``tokens`` has one array ``items`` per URL, with the item ``verdict=block``
    where a rule blocks it.  Combinations of general tokens alone don't count.  Returns ``tokens`` and ``key``, the combination's
    rarest token.  A combination is left out if it still qualifies without one
    of its tokens.
    """
    model = FPGrowth(itemsCol="items", minSupport=min(min_support, 1.0), minConfidence=min_confidence).fit(tokens)
    found = stored(
        model.associationRules.where(
            (F.col("consequent") == F.array(F.lit(BLOCKED)))
            & (F.col("support") >= min_support)
            & F.exists("antecedent", lambda x: ~x.startswith(GENERAL))
        ).select(
            F.array_sort("antecedent").alias("tokens")
        ),
        "url-rules",
    )
    shorter = found.select(
        "tokens", F.explode("tokens").alias("token"), F.size("tokens").alias("n")
    ).where("n > 1").select("tokens", F.array_remove("tokens", F.col("token")).alias("rest"))
    implied = shorter.join(found.select(F.col("tokens").alias("rest")), "rest").select("tokens").distinct()
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        found.join(implied, "tokens", "left_anti")
        .select("tokens", F.explode("tokens").alias("token"))
        .join(counts, "token")
        .groupBy("tokens")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )


def _site_tokens(parsed: DataFrame) -> DataFrame:
    """Tokens that can name a site: labels such as ``blog`` stand under many domains, a site's own one under few."""
    urls = parsed.select("host", "tokens").distinct()
    labels = F.split("host", r"\.")
    under = F.transform(
        labels,
        lambda x, i: F.struct(
            F.concat(F.lit("host="), x).alias("token"), F.array_join(F.slice(labels, i + 2, F.size(labels)), ".").alias("place")
        ),
    )
    segments = F.filter("tokens", lambda x: x.startswith("path="))
    on = F.transform(segments, lambda x: F.struct(x.alias("token"), F.col("host").alias("place")))
    places = urls.select(F.inline(F.concat(under, on))).groupBy("token").agg(F.count_distinct("place").alias("places"))
    return places.where(F.col("places") < MANY_PLACES).select("token")


def _no_news(mined: DataFrame, ruled: DataFrame, min_confidence: float) -> DataFrame:
    """Combinations that say no more than a host label that most of their URLs share with other sites.

    If URLs with that label are blocked as surely elsewhere, as all sites of a
    top-level domain may be, the combination has found nothing about its site.
    """
    counts = ruled.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    counts = stored(counts, "token-sets")
    sums = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    within = (
        counts.select("*", F.explode("tokens").alias("key"))
        .join(mined.withColumnRenamed("tokens", "wanted"), "key")
        .where(F.size(F.array_except("wanted", "tokens")) == 0)
    )
    own = within.groupBy("wanted").agg(F.sum("n").alias("size"))
    labels = F.filter("tokens", lambda x: x.contains("host="))
    shared = within.select("wanted", "n", "blocked", F.explode(labels).alias("token"))
    shared = shared.groupBy("wanted", "token").agg(*sums).join(own, "wanted").where(F.col("n") >= min_confidence * F.col("size"))
    every = counts.select("n", "blocked", F.explode("tokens").alias("token")).groupBy("token").agg(*sums)
    elsewhere = lambda name: F.col(f"e.{name}") - F.col(f"s.{name}")
    return (
        shared.alias("s")
        .join(every.alias("e"), "token")
        .where((elsewhere("n") > 0) & (elsewhere("blocked") >= min_confidence * elsewhere("n")))
        .select(F.col("wanted").alias("tokens"))
        .distinct()
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.001,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Judge every URL: by the longest rule that fits it, else by mined token combinations.

    The rules' verdicts are the labels: a combination of tokens is mined if at
    least ``min_support`` of all URLs, and two, have it and are blocked by a rule,
    and at least ``min_confidence`` of the URLs with a rule that have it are blocked.
    It has to name a site, not only tokens found in many places, and to say more
    of it than such a token does (``_no_news``).  A URL without a rule is blocked if it holds such a combination, else allowed.  Returns the id,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, one row
    per input row.  A null URL, or one without ``://``, has empty parts and is
    allowed.
    """
    host, path = host_and_path(F.col(url_col))
    located = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    verdicts = F.lit(None).cast("string")
    for rule in rules:
        verdicts = F.when(F.col("rule") == rule.pattern, rule.verdict).otherwise(verdicts)
    parsed = stored(
        located.select(
            "*",
            first_rule(rules, F.col("host"), F.col("path")).alias("rule"),
            url_tokens(F.col("host"), F.col("path")).alias("tokens"),
        ).withColumn("ruled", verdicts),
        "urls",
    )
    labelled = F.when(F.col("ruled") == "block", F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens"))
    urls, ruled = parsed.agg(F.count("*"), F.count("ruled")).first()
    support = max(min_support * urls, 2) / max(ruled, 1)
    examples = parsed.where("ruled IS NOT NULL").select(labelled.alias("items"))
    mined = stored(mine_blocked(examples, support, min_confidence), "url-index")
    named = mined.select("tokens", F.explode("tokens").alias("token")).join(_site_tokens(parsed), "token", "left_semi")
    no_news = _no_news(mined, parsed.where("ruled IS NOT NULL"), min_confidence)
    mined = stored(mined.join(named, "tokens", "left_semi").join(no_news, "tokens", "left_anti"), "url-index")
    blocked = stored(
        parsed.where("ruled IS NULL")
        .select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("key"))
        .join(mined.withColumnRenamed("tokens", "wanted"), "key")
        .where(F.size(F.array_except("wanted", "tokens")) == 0)
        .select("tokens")
        .distinct(),
        "blocked-urls",
    )
    return parsed.join(blocked.withColumn("mined", F.lit("block")), "tokens", "left").select(
        id_col, "host", "path", "rule", F.coalesce("ruled", "mined", F.lit("allow")).alias("verdict")
    )
