"""Block and allow rules for web addresses, which also reach a page's other addresses.

A rule names a host and the beginning of a path. Blocked sites stay reachable
under other addresses: they redirect from fresh domains, or pages name a blocked
address as their canonical one. Addresses joined by such links form groups
(distributed connected components), and a group takes the decision of its
members: if a rule blocks one of them, addresses without a rule of their own are
blocked too, unless a rule explicitly allows a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import components, small_side
from shelfscope.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def stated_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: the canonical address or immediate redirect that a page's html states.

    Addresses without a host are taken as relative to the page's. Pages without an
    address or html, and those that state nothing, give no row.
    """
    def attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
        return F.translate(value, "\"'", "")

    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), F.lit(0))
    canonical = F.transform(F.filter(tags, lambda t: F.lower(F.trim(attribute(t, "rel"))) == "canonical"), lambda t: attribute(t, "href"))
    moved = F.transform(F.filter(tags, lambda t: F.lower(F.trim(attribute(t, "http-equiv"))) == "refresh"),
                        lambda t: F.regexp_extract(attribute(t, "content"), r"(?i)\A[\s0-9.]*[;,]\s*(?:url\s*=)?\s*(.*)", 1))
    stated = pages.select(F.col("url").alias("source"), F.explode(F.concat(moved, canonical)).alias("target"))
    target = F.replace(F.trim("target"), F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract("source", r"(?s)\A(.*?:)//[^/?#]*", 0)
    full = (F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract("source", r"(?s)\A(.*?:)//", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.regexp_extract(path(F.col("source")), r"(?s)\A(.*/)", 1), target)))
    return stated.where(F.col("source").contains("://") & (target != "")).select("source", full.alias("target"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(key, rule, allow)``: for every address in ``url`` that a rule fits, the longest one.

    ``key`` is the address' MD5. Of equally long rules the one with the longer host wins, then one that allows.
    """
    labels = F.split("host", r"\.")
    most = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(most, 1)))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    ends = urls.select("url").where(F.col("url").contains("://")).select("url", host(F.col("url")).alias("host")).select("url", F.explode(tails).alias("tail"))
    listed = small_side(rules.select(F.col("host").alias("tail"), F.col("path").alias("start"), "allow"))
    fits = ends.join(listed, "tail").where(path(F.col("url")).startswith(F.col("start")))
    rule = F.concat("tail", "start")
    best = F.max(F.struct(F.length(rule), F.length("tail"), "allow", rule.alias("rule"))).alias("best")
    return fits.groupBy(F.unhex(F.md5("url")).alias("key")).agg(best).select("key", "best.rule", "best.allow")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each ``url``.

    ``rules`` has ``host``, ``path`` (beginning with a slash) and the boolean
    ``allow``; a rule fits its host and all subdomains where the path begins alike, and the
    longest wins. ``links`` has the addresses ``source`` and ``target`` of redirects and
    canonical links, in either direction; rows with a NULL don't count. ``rule`` is the page's own
    rule, or NULL. Without one, a page is blocked if a linked address is and none is explicitly allowed.

    NULL urls and those without ``://`` have an empty host and path and are allowed. Every row stays, repeated ones too;
    columns of ``pages`` with one of the four new names are replaced. Addresses are matched
    by MD5, so long ones cost no more than short ones.
    """
    ends = links.where("source is not null and target is not null").select("source", "target")
    rules = materialize(rules.where("host is not null and path is not null and allow is not null").select("host", "path", "allow").distinct())
    key = lambda c: F.unhex(F.md5(c))
    groups = materialize(components(ends.select(key("source").alias("a"), key("target").alias("b"))))
    linked = ends.select(F.explode(F.array("source", "target")).alias("url"))
    decisions = (groups.join(fitting_rules(linked, rules), groups["node"] == F.col("key"))
                 .groupBy("root").agg(F.bool_or("allow").alias("allow")).where("not allow"))
    aliases = groups.join(decisions, "root").select(F.col("node").alias("_key"), F.lit(True).alias("_linked"))
    own = fitting_rules(pages, rules).select(F.col("key").alias("_key"), F.col("rule").alias("_rule"), F.col("allow").alias("_allow"))
    added = {"host": host(F.col("url")), "path": path(F.col("url")), "rule": F.col("_rule"),
             "verdict": F.when(F.coalesce("_allow", F.col("_linked").isNull()), "allow").otherwise("block")}
    met = pages.withColumn("_key", key("url")).join(own, "_key", "left").join(aliases, "_key", "left")
    return met.select(*(c for c in pages.columns if c not in added), *(value.alias(name) for name, value in added.items()))
