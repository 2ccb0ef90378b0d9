"""URL filters: explicit rules first, then the reputation of the host.

Reputation is an empirical-Bayes estimate.  A host's good and bad pages are
shrunk towards the rate of its registered domain, that towards the rate of its
suffix, and that towards the rate of all pages.  How strongly is learned at each
level from how much more the rates differ than chance would have it.  A page is
blocked when even the upper bound of its host's posterior is low against the
rate of all pages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import stage

# Second-level labels under which domains are registered, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
MARKUP = r"(?is)<(script|style|nav|head|header|footer|aside)\b[^>]*>.*?</\1>|<!--.*?-->|<[^>]*>"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the beginning of a path, such as ``example.org/fr/``."""

    site: str
    verdict: str


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule (struct of site and verdict) for the host or a parent of it; null if none fits.

    One expression over all rules: meant for some hundred rules at most.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.site)):
        name, _, start = rule.site.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{start}")
        found.append(F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<site:string,verdict:string>")


def has_running_text(html: Column, least_words: int = 50) -> Column:
    """Whether so many words are left of a page without markup, scripts and navigation; null for null."""
    return F.regexp_count(F.regexp_replace(html, MARKUP, " "), F.lit(r"\S+")) >= least_words


def _shrunk(level: DataFrame, parents: DataFrame, key: str, parent: str) -> DataFrame:
    """Posterior pseudo-counts of each ``key`` under a beta prior around its parent's rate.

    Keys count about alike for the strength of the prior, so that one very large
    key does not hide how the others differ.
    """
    joined = level.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    spread = F.col("prior") * (1 - F.col("prior"))
    beyond = F.sum(F.pow(F.col("good") / F.col("pages") - F.col("prior"), 2) - spread / F.col("pages"))
    alike = joined.agg(F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(
        F.try_divide(beyond, F.sum((1 - 1 / F.col("pages")) * spread)), F.lit(0.001)))).alias("alike"))
    weight = 1 / F.col("alike") - 1
    return (joined.crossJoin(F.broadcast(alike))  # one row
            .withColumn("a", F.col("good") + weight * F.col("prior"))
            .withColumn("b", F.col("pages") - F.col("good") + weight * (1 - F.col("prior")))
            .withColumn("rate", F.col("a") / (F.col("a") + F.col("b"))).select(*level.columns, "a", "b", "rate"))


def reputations(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """host, the upper bound of its rate of good pages, and the rate of all pages, from rows of (host, good).

    Null outcomes do not count.  The bound lies ``deviations`` standard
    deviations above the posterior mean.
    """
    hosts = (outcomes.where("good is not null").groupBy("host")
             .agg(F.count("*").alias("pages"), F.sum(F.col("good").cast("long")).alias("good")))
    labels = F.split("host", r"\.")
    second = (F.size(labels) > 2) & F.element_at(labels, -2).isin(*SECOND_LEVEL) & (F.length(F.element_at(labels, -1)) == 2)
    ending = lambda n: F.substring_index("host", ".", -n)
    hosts = (hosts.withColumn("suffix", F.when(second, ending(2)).otherwise(ending(1)))
             .withColumn("domain", F.when(second, ending(3)).otherwise(ending(2))).withColumn("all", F.lit(1)))
    hosts = stage(hosts, "host-outcomes")  # all levels are added up from this
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
    domains = total(hosts, "domain", "suffix", "all")
    suffixes = total(domains, "suffix", "all")
    everything = total(suffixes, "all").withColumn("rate", (F.col("good") + 1) / (F.col("pages") + 2))
    suffixes = _shrunk(suffixes, everything, "suffix", "all")
    domains = _shrunk(domains, suffixes, "domain", "suffix")
    found = _shrunk(hosts.drop("suffix", "all"), domains, "host", "domain")
    size = F.col("a") + F.col("b")
    upper = F.least(F.lit(1.0), F.col("rate") + deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (size + 1)))
    return found.select("host", upper.alias("upper")).crossJoin(F.broadcast(everything.select(F.col("rate").alias("overall"))))  # one row


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, least_good: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's bound, for rows of page_id, url and good.

    A rule decides where one fits; else a host whose upper bound is under
    ``least_good`` times the rate of all pages is blocked.  Hosts without
    outcomes are allowed.  Every row is judged, also if its page_id is null or
    repeated; null urls have an empty host, and other columns are not read.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    judged = parsed.join(reputations(parsed.select("host", "good")), "host", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("upper") < least_good * F.col("overall"), "block").otherwise("allow")
    return (judged.withColumn("fits", rule)
            .select("page_id", "host", "path", F.col("fits.site").alias("rule"), F.coalesce("fits.verdict", own).alias("verdict"), "upper"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for every page; a page's outcome is good if it has running text."""
    pages = spark.read.parquet(f"{tables.rstrip('/')}/pages.parquet")
    return judge(pages.select("page_id", "url", has_running_text(F.col("html")).alias("good")))
