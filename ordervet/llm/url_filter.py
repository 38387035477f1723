"""URL filters that follow redirects and canonical links.

A rule names a host, with all its subdomains, and the start of a path. Pages
that no rule covers share the decision of the addresses that redirect to them or
name them as canonical, directly or through others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordervet.llm.components import connected_components
from ordervet.llm.staging import splittable, staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return (F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit("")))


def _address(url: Column) -> Column:
    """A number for a URL's host and path; null without a host."""
    host, path = host_and_path(url)
    return F.when(host != "", F.xxhash64(host, path))


def _ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct host and path, if any."""
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    tried = addresses.select("host", "path", F.explode(suffixes).alias("rule_host"))
    fit = tried.join(rules, "rule_host").where(F.expr("startswith(path, rule_path)"))
    best = F.struct(F.length("rule"), "rule", "decision")
    return fit.groupBy("host", "path").agg(F.max(best).alias("best")).select(
        "host", "path", "best.rule", "best.decision")


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Decide which pages to keep.

    `pages` has `page_id` and `url`. `rules` has `rule_host`, `rule_path` (empty or
    with a leading slash) and `decision`, `block` or `allow`; the longest rule that
    fits a page decides. `links` has `url` and `target`, for each redirect and each
    canonical link. Pages without a rule take the decision of their connected
    component: `allow` if a rule allows any address in it, else `block` if one
    blocks any, else `allow`.

    Returns `page_id`, `host`, `path`, `rule` (null if none fits) and `verdict` for
    each row. A URL that is null or has no host is linked with nothing and allowed.
    """
    host, path = host_and_path(F.col("url"))
    seen = pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("id"))
    rules = rules.withColumn("rule", F.concat("rule_host", F.when(F.col("rule_path") == "", "/")
                                              .otherwise(F.col("rule_path"))))
    ends = links.select(_address(F.col("url")).alias("u"), _address(F.col("target")).alias("v"))
    groups = connected_components(ends)

    linked = links.select(F.explode(F.array("url", "target")).alias("url"))
    host, path = host_and_path(F.col("url"))
    known = seen.select("host", "path").unionByName(
        linked.select(host.alias("host"), path.alias("path"))).where("host != ''").distinct()
    ruled = staged(_ruled(known, rules).withColumn("id", F.xxhash64("host", "path")), "ruled")
    shared = (groups.join(ruled.select("id", "decision"), "id").groupBy("component_id")
              .agg(F.min("decision").alias("shared")))
    shared = staged(groups.join(shared.select(splittable("component_id").alias("component_id"), "shared"),
                                "component_id").select("id", "shared"), "shared")
    return (seen.join(ruled.select("id", "rule", "decision"), "id", "left")
            .join(shared, "id", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("decision", "shared", F.lit("allow")).alias("verdict")))
