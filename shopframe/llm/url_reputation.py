"""URL filter: explicit rules first, then the host's reputation by empirical Bayes.

Everything here is column expressions, aggregations and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Words of pages that sell bets or medicines without a prescription.
SPAM_WORDS = ("bets", "betting", "casino", "jackpot", "pills", "poker", "roulette", "slots", "viagra")
#: A country's domain below which names are registered under a second label, as in ``co.uk``; else the last label.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)"


@dataclass(frozen=True)
class Rule:
    """``block`` or allow a host, all its subdomains, and the paths that start with ``path``."""

    block: bool
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Name of the longest rule that fits, else null."""
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(r.name))
             for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def public_suffix(host: Column) -> Column:
    """The part of a host below which anyone can register a name."""
    return F.regexp_extract(host, rf"(?:^|\.)({_SUFFIX})$", 1)


def registered_domain(host: Column) -> Column:
    """The public suffix with one more label, if there is one."""
    return F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX}|[^.]*)$", 1)


def is_spam(html: Column) -> Column:
    """The outcome of a page, 1 or 0: whether its text has one of the words of ``SPAM_WORDS``; null without html.

    Tags don't count, so a good page isn't blamed for the addresses that it links to."""
    return F.regexp_replace(html, "<[^>]*>", " ").rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b").cast("int")


def _prior(level: DataFrame, name: str) -> DataFrame:
    """Mean and strength of the beta prior that the groups' outcomes suggest, by the method of moments, per ``name``.

    The strength is how many outcomes the prior weighs: large if the groups' shares hardly differ by more than
    chance, and at least one.
    """
    share, mean = F.col("bad") / F.col("n"), F.col("all_bad") / F.col("all_n")
    totals = level.groupBy(name).agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"), F.count("*").alias("groups"),
                                     F.sum(F.col("bad") * share).alias("squares"))
    between = (F.col("squares") / F.col("all_n") - mean * mean - mean * (1 - mean) * F.col("groups") / F.col("all_n"))
    strength = F.when(between > 0, mean * (1 - mean) / between - 1).otherwise(1000.0)
    return totals.select(name, "all_bad", "all_n", F.least(F.greatest(strength, F.lit(1.0)), F.lit(1000.0)).alias("strength"))


def host_reputation(pages: DataFrame, host: str, bad: str) -> DataFrame:
    """Posterior share of bad pages of every host, from pages whose ``bad`` is 0 or 1; null pages are unlabelled.

    A host's outcomes are shrunk towards its registered domain, the domain's towards its public suffix and the
    suffix's towards all pages, each with the strength that the groups below it suggest. Returns ``host``, ``share`` and
    ``deviation``.
    """
    level = (pages.groupBy(F.col(host).alias("host")).agg(F.coalesce(F.sum(bad), F.lit(0)).alias("bad"), F.count(bad).alias("n"))
             .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", public_suffix(F.col("host"))))
    told = level.where("n > 0")
    domains = told.groupBy("suffix", "domain").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).withColumn("every", F.lit(1))
    top = _prior(suffixes, "every").withColumn("top", (F.col("all_bad") + 0.5) / (F.col("all_n") + 1)).select(
        F.col("top"), F.col("strength").alias("top_strength"))

    def shrunk(prior: str, strength: str) -> Column:
        own, n = F.coalesce(F.col("all_bad"), F.lit(0)), F.coalesce(F.col("all_n"), F.lit(0))
        return (own + F.col(prior) * F.col(strength)) / (n + F.col(strength))

    every = F.broadcast(top)  # one row
    of_suffix = (level.select("suffix").distinct().join(_prior(domains, "suffix"), "suffix", "left")
                 .join(every, F.lit(True), "left").select(
        "suffix", F.coalesce(shrunk("top", "top_strength"), F.lit(0.5)).alias("suffix_share"),
        F.coalesce("strength", F.lit(1.0)).alias("suffix_strength")))
    of_domain = (level.select("suffix", "domain").distinct().join(_prior(told, "domain"), "domain", "left")
                 .join(of_suffix, "suffix").select(
        "domain", shrunk("suffix_share", "suffix_strength").alias("domain_share"),
        F.coalesce("strength", F.lit(1.0)).alias("domain_strength")))
    weight = F.col("n") + F.col("domain_strength")
    share = (F.col("bad") + F.col("domain_share") * F.col("domain_strength")) / weight
    return level.join(of_domain, "domain").select(
        "host", share.alias("share"), F.sqrt(share * (1 - share) / (weight + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", bad: str | None = None,
               most_bad: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Allow or block every page by its URL.

    The longest rule that fits decides. Any other page is blocked if its host is bad beyond doubt: if the lower
    bound of the posterior share of bad pages (``deviations`` standard deviations below the mean) exceeds
    ``most_bad``. ``bad`` names a column of labelled outcomes (1 bad, 0 good, null unknown); without it, the pages
    that a rule blocks count as bad and all others as good. Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``bad_share``. A null or malformed URL has an empty host, which is judged like any other; repeated rows are
    judged each; other columns are ignored.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                         (F.col(bad) if bad else F.lit(None)).cast("int").alias("told"))
    parts = parts.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    blocked = F.col("rule").isin([r.name for r in rules if r.block])
    labelled = parts.withColumn("bad", F.col("told") if bad else F.coalesce(blocked, F.lit(False)).cast("int"))
    known = host_reputation(labelled, "host", "bad")
    doubtless = F.col("share") - deviations * F.col("deviation") > most_bad
    return labelled.join(known, "host").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.when(F.coalesce(blocked, doubtless), "block").otherwise("allow").alias("verdict"), F.col("share").alias("bad_share"))
