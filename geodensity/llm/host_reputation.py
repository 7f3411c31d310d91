"""Host reputation by empirical Bayes, and verdicts on page addresses.

Few pages have a judged outcome, and most hosts have a handful.  A host's share of
good pages is therefore shrunk towards that of its registered domain, which is
shrunk towards that of its suffix, and that towards the share of all pages.  Each
level's prior is a beta distribution around the level above.  Its weight, in pages,
is estimated from how much the groups of that level really differ: where they
hardly differ the prior is strong.  A host is blocked when even the upper bound of
its posterior share of good pages is too low, so hosts with little evidence stay.

Rules written by people come before reputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.sources.tables import read_table

LEVELS = ("suffix", "domain", "host")
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
WEIGHT_RANGE = (2.0, 1000.0)
LONG_SUFFIXES = tuple(f"{kind}.{land}" for land, kinds in {
    "uk": "co org ac gov me net ltd plc sch nhs", "au": "com net org edu gov id", "nz": "co net org ac govt school",
    "jp": "co ne or ac go ed gr", "kr": "co ne or ac go re", "in": "co net org ac gov firm gen", "za": "co net org ac gov web",
    "br": "com net org edu gov", "cn": "com net org edu gov ac", "tw": "com net org edu gov", "hk": "com net org edu gov",
    "sg": "com net org edu gov", "my": "com net org edu gov", "tr": "com net org edu gov", "mx": "com net org edu gob",
    "ar": "com net org edu gob", "co": "com net org edu gov", "ua": "com net org edu gov", "pl": "com net org edu gov",
    "il": "co net org ac gov", "id": "co net or ac go", "th": "co net or ac go"}.items() for kind in kinds.split())
"""Suffixes of two labels under which sites are registered."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z as a-z, and the path; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)\A.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)\A[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def _level_names(host: Column) -> dict[str, Column]:
    """The suffix, the suffix with the label before it, and all of a host's labels."""
    last = [F.substring_index(host, ".", -n) for n in (1, 2, 3)]
    long = last[1].isin(*LONG_SUFFIXES)
    return {"suffix": F.when(long, last[1]).otherwise(last[0]), "domain": F.when(long, last[2]).otherwise(last[1]), "host": host}


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that fits, as a struct ``size, rule, verdict``; null if none does.

    A rule fits its host and every subdomain of it, on paths that start with the rule's.
    """
    fits = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        fits.append(F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
            F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _prior_weight(groups: DataFrame, mean: Column) -> float:
    """How many pages a level's prior is worth, by the method of moments.

    The groups' shares differ by chance and by nature.  What chance does not explain
    is the spread of the beta prior around ``mean``.
    """
    chance = mean * (1 - mean)
    row = groups.agg(F.sum(F.pow(F.col("good") - F.col("n") * mean, 2) / F.col("n")).alias("spread"),
                     F.sum(chance).alias("chance"), F.sum(F.col("n") * chance).alias("all")).first()
    if row["spread"] is None:
        return WEIGHT_RANGE[0]
    excess = row["spread"] - row["chance"]
    weight = (row["all"] - row["chance"]) / excess - 1 if excess > 0 else WEIGHT_RANGE[1]
    return min(max(weight, WEIGHT_RANGE[0]), WEIGHT_RANGE[1])


def host_reputation(outcomes: DataFrame, hosts: DataFrame, deviations: float = 2.0) -> DataFrame:
    """``host, n, share, upper``: each host's posterior share of good pages and its upper bound.

    ``hosts`` has the distinct ``host`` names to rate.  One without a judged page has ``n`` 0
    and the share of its domain, else of its suffix; its bound is wider by how much the hosts
    of a domain, and the domains of a suffix, differ.  If no page of its suffix is judged, the
    share is null.  ``outcomes`` has one row per judged page: ``host`` and ``good`` (boolean).  Rows
    with a null in either are ignored.  The bound lies ``deviations`` posterior
    standard deviations above the mean.
    """
    counts = outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("double")).alias("good"))
    # every level's prior takes a pass over these counts, so the pages are read and joined only once
    counts = stored(counts.select("n", "good", *[c.alias(name) for name, c in _level_names(F.col("host")).items()]))
    total = counts.agg(F.sum("good"), F.sum("n")).first()
    share = (total[0] + 1) / (total[1] + 2) if total[1] else 0.5
    above, parent, shares, spread = None, None, {}, {}
    for level in LEVELS:
        keys = LEVELS[:LEVELS.index(level) + 1]
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.withColumn("mean", F.lit(share)) if above is None else groups.join(above, parent)
        groups = stored(groups)
        weight = _prior_weight(groups, F.col("mean"))
        groups = groups.withColumn("weight", F.col("n") + weight).withColumn(
            "share", (F.col("good") + weight * F.col("mean")) / F.col("weight"))
        shares[level], spread[level] = groups, 1 / (weight + 1)
        above, parent = groups.select(*keys, F.col("share").alias("mean")), list(keys)
    names = hosts.select(*[c.alias(name) for name, c in _level_names(F.col("host")).items()])
    for level in LEVELS:
        names = names.join(shares[level].select(
            level, F.col("n").alias(f"{level}_n"), F.col("share").alias(f"{level}_share"),
            (1 / (F.col("weight") + 1)).alias(f"{level}_spread")), level, "left")
    share = F.coalesce("host_share", "domain_share", "suffix_share")
    # an unjudged level adds its own spread to that of the share above it
    wide = F.coalesce("host_spread", F.col("domain_spread") + spread["host"],
                      F.col("suffix_spread") + spread["domain"] + spread["host"])
    return names.select("host", F.coalesce("host_n", F.lit(0)).alias("n"), share.alias("share"), F.when(
        share.isNotNull(), F.least(F.lit(1.0), share + deviations * F.sqrt(share * (1 - share) * wide))).alias("upper"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                least_good: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, share, upper`` of every page.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``good`` for
    the judged ones, at most one each.  The longest fitting rule decides.  Without one
    a page is blocked if its host's upper bound is below ``least_good``, else allowed;
    a host whose whole suffix has no judged page is allowed, as is a page without a host.  Other
    columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.where("host != ''").join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    hosts = parts.where("host != ''").select("host").distinct()
    known = parts.join(host_reputation(judged, hosts), "host", "left")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return known.withColumn("fit", rule).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", method).alias("verdict"), "share", "upper")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every stored page's address.

    A page's path ends in the id of the document taken from it, and the document's
    labels are the page's outcome: good means of good quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    number = F.regexp_extract(F.col("url"), r"://[^?#]*?/(\d{1,18})(?:\.[a-z]+)?/?(?:[?#]|$)", 1)
    outcomes = pages.withColumn("doc_id", number.try_cast("bigint")).join(labels, "doc_id").select(
        "page_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return judge_pages(pages, outcomes)
