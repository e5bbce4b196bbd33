"""Filtering pages by rules on their addresses and by the reputation of their hosts.

A host's share of bad pages is estimated from the pages whose outcome is known. Hosts with few of them
say little by themselves, so each estimate is shrunk towards that of the registered domain, this one
towards that of its suffix, and this one towards the share in all pages: at each level, a beta-binomial
model whose mean is the level above and whose strength is fitted to how much the groups really differ. A
host is blocked when even the lower bound of its posterior share is too high, so an unknown host, or one
with a single bad page, is not. Rules, where one fits, decide before reputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hot_keys import join_facts
from tessera.llm.storage import read_corpus, stored

#: Hosts are blocked if more than this share of their pages is bad, with a certainty of 95%.
MOST_BAD = 0.5
CERTAINTY = 1.645
#: Suffixes of two labels below which anybody can register a domain; others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "co.in", "co.za", "com.mx", "com.tr")
#: Bounds of the correlation of outcomes within a group, and its value where no group has two outcomes.
LEAST_ALIKE, MOST_ALIKE, UNKNOWN_ALIKE = 1e-4, 0.99, 1 / 3


class Rule(NamedTuple):
    """``verdict`` (allow or block) for pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


HOUSE_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: Column) -> dict[str, Column]:
    """The lower-cased ``host`` and the ``path`` of an address; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return {"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": part(2)}


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits the columns ``host`` and ``path``, or nulls."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered, without a port; addresses in numbers stay whole."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":\d*$", "")
    labels = F.when(F.substring_index(name, ".", -2).isin(*LONG_SUFFIXES), 3).otherwise(2)
    return F.when(name.rlike(r"^[0-9.]+$|\]$"), name).when(labels == 3, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` (``known`` and ``bad`` pages, ``prior`` share) with the mean and spread of their posterior share.

    The strength of the prior follows from the groups themselves: the more their counts stray from what
    the prior predicts, beyond chance, the less it weighs.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    alike = groups.where("known > 1").agg(
        F.sum((F.col("bad") - F.col("known") * F.col("prior")) ** 2 - F.col("known") * chance)
        / F.sum(F.col("known") * (F.col("known") - 1) * chance)).first()[0]
    alike = UNKNOWN_ALIKE if alike is None else min(max(alike, LEAST_ALIKE), MOST_ALIKE)
    strength = 1 / alike - 1
    mean = (F.col("bad") + strength * F.col("prior")) / (F.col("known") + strength)
    return groups.withColumn("share", mean).withColumn("spread", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("known") + strength + 1)))


def host_reputations(hosts: DataFrame) -> DataFrame:
    """``hosts`` (``host``, ``pages``, ``known``, ``bad``) with ``share`` and ``spread`` of their bad pages.

    ``known`` counts the pages with a known outcome, ``bad`` the bad ones among them; both may be 0.
    """
    domain = registered_domain(F.col("host"))
    hosts = hosts.withColumn("domain", domain)
    domains = stored(hosts.groupBy("domain").agg(F.count("*").alias("members"), F.sum("known").alias("known"), F.sum("bad").alias("bad"))
                     .withColumn("suffix", F.when(F.col("domain").rlike("^[0-9.]+$"), "").otherwise(F.regexp_replace("domain", r"^[^.]*\.", ""))), "domains")
    suffixes = domains.groupBy("suffix").agg(F.count("*").alias("members"), F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    known, bad = domains.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    above = stored(suffixes.withColumn("prior", F.lit((bad + 1) / (known + 2))), "suffixes")
    for members, key, name in ((domains, "suffix", "domain-reputations"), (hosts, "domain", "host-reputations")):
        facts = shrunk(above).select(key, "members", F.col("share").alias("prior"))
        above = stored(join_facts(members, facts, key, "members"), name)
    return shrunk(above).drop("domain", "prior")


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), url_col: str = "url", most_bad: float = MOST_BAD) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block), replacing such columns.

    ``outcomes`` holds ``host``, ``known`` and ``bad``: how many pages of known outcome a host has and how
    many of them are bad; a host may occur in several rows. ``rule`` is that which decided, or null. A
    null address, or one without ``://``, has an empty host and path and is judged like the pages of any
    other host. Repeated pages are judged each.
    """
    split = pages.drop("host", "path", "rule", "verdict").withColumns(host_and_path(F.col(url_col)))
    counts = split.groupBy("host").agg(F.count("*").alias("pages")).withColumns({"known": F.lit(0).cast("long"), "bad": F.lit(0).cast("long")})
    known = outcomes.select("host", F.lit(0).cast("long").alias("pages"), "known", "bad")
    hosts = stored(counts.unionByName(known).groupBy("host").agg(*[F.sum(c).alias(c) for c in ("pages", "known", "bad")]), "hosts")
    blocked = host_reputations(hosts).where(F.col("share") - CERTAINTY * F.col("spread") > most_bad).select("host", "pages", F.lit(True).alias("_blocked"))
    ruled = join_facts(split.withColumn("_rule", fitting_rule(rules)), stored(blocked, "blocked-hosts"), "host", "pages")
    return ruled.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(
        "_rule.verdict", F.when(F.col("_blocked"), "block").otherwise("allow"))}).drop("_rule", "_blocked")


def outcomes_by_article(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of the hosts of ``pages`` whose address ends in the number of a labelled document.

    A page is bad if its document is toxic or of low quality. Pages are counted by host and document before
    they are joined, so copies of one address cost a single row.
    """
    number = F.regexp_extract("path", r"^/[a-z]+/([0-9]{1,18})(?:\.html|/)?$", 1)
    shown = pages.select(*[c.alias(k) for k, c in host_and_path(F.col("url")).items()]).withColumn("doc_id", number.try_cast("long"))
    shown = shown.where("doc_id is not null").groupBy("host", "doc_id").agg(F.count("*").alias("n"))
    bad = labels.groupBy("doc_id").agg(F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("long")).alias("bad")).where("bad is not null")
    return shown.join(bad, "doc_id").groupBy("host").agg(F.sum("n").alias("known"), F.sum(F.col("n") * F.col("bad")).alias("bad"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    outcomes = outcomes_by_article(pages, read_corpus(spark, folder, "labels"))
    return judge_pages(pages, outcomes, HOUSE_RULES).select("page_id", "host", "path", "rule", "verdict")
