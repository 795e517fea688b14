"""Judge URLs by rules, and spread the decisions over aliases of the same page.

Redirects, canonical links and spelling variants join URLs into groups of aliases.  A URL that no rule
fits takes its group's decision; an explicit allow in the group outweighs any block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""


class Rule(NamedTuple):
    """A decision for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Host between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(base: Column, target: Column) -> Column:
    """The full URL of a link's target, which can be relative to the page at ``base``."""
    site = F.regexp_extract(base, r"^([^:/?#]+://[^/?#]*)", 1)
    path, tail = (F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", part) for part in (1, 2))
    folder = F.concat(F.regexp_extract(path_of(base), r"(?s)^(.*)/", 1), F.lit("/"))
    path = F.when(path == "", path_of(base)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    # Steps . and .. go; as the last step they name a folder.
    steps = F.aggregate(
        F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]+:", 0), target))
        .otherwise(F.concat(site, F.array_join(steps, "/"), tail))
    )


def page_key(url: Column) -> Column:
    """One spelling for variants of a page's URL: scheme, www. or m., fragment and page suffix go.

    The query stays, as it often names the page.
    """
    host, query = host_of(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    bare = F.regexp_replace(host, r"^(?:www|m)\.", "")
    page = F.regexp_replace(path_of(url), r"(?:/(?:index)?|\.html?|/index\.html?)$", "")
    return F.when(host != "", F.concat(bare, page, query))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct<verdict, rule>; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Aliases that pages declare: url and the target of its canonical link or refresh redirect."""
    tags = F.concat(F.regexp_extract_all("html", F.lit(_CANONICAL), 0), F.regexp_extract_all("html", F.lit(_REFRESH), 0))
    target = F.regexp_extract("tag", r"""(?i)(?:href=["']?|url=["']?)([^"'\s>]+)""", 1)
    return pages.select("url", F.explode(tags).alias("tag")).select("url", target.alias("target"))


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether its URL is allowed: page_id, host, path, rule, verdict.

    The longest fitting rule decides; of equally long ones, allow.  Other pages take the decision of their
    aliases: block if one of them is blocked and none is allowed by a rule, else allow.  ``links`` (url,
    target) adds redirects known from elsewhere to those that the pages' html declares; targets can be relative
    and need not be stored pages.  A null URL, or one without ://, has an empty host and path, fits no rule and
    is allowed.  Repeated pages are judged each.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), page_key(F.col("url")).alias("key"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))

    edges = page_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select("url", "target"))
    edges = edges.select("url", resolved(F.col("url"), F.col("target")).alias("target"))
    groups = connected_components(edges.select(page_key(F.col("url")).alias("a"), page_key(F.col("target")).alias("b")), scratch)
    groups = groups.withColumnRenamed("node", "key")

    # The rules also judge targets that are no stored pages.
    target_fit = fitting_rule(host_of(F.col("target")), path_of(F.col("target")), rules)
    targets = edges.select(page_key(F.col("target")).alias("key"), target_fit.alias("fit"))
    decided = judged.select("key", "fit").unionByName(targets).where("key IS NOT NULL").groupBy("key").agg(
        F.coalesce(F.bool_or(F.col("fit.verdict") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("fit.verdict") == "block"), F.lit(False)).alias("blocked"),
    )
    grouped = decided.where("allowed OR blocked").join(groups, "key", "left")
    by_group = grouped.groupBy(F.coalesce("component", "key").alias("component")).agg(
        (F.bool_or("blocked") & ~F.bool_or("allowed")).alias("block")
    )
    blocked = by_group.where("block").select("component")
    members = groups.join(blocked, "component", "left_semi").select("key")
    blocked_keys = members.unionByName(blocked.withColumnRenamed("component", "key")).distinct().withColumn("by_alias", F.lit(True))
    verdict = F.coalesce("fit.verdict", F.when(F.col("by_alias"), "block"), F.lit("allow"))
    return judged.join(blocked_keys, "key", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict")
    )
