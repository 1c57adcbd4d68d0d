"""URL filtering: host and path rules, carried over to redirect and canonical-link aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachplan.llm.tables import attach, connected_components, saved

ALLOW, BLOCK = "allow", "block"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Host and path of a URL; the page that a link or an immediate refresh in the HTML names.
HOST_AND_PATH = r"(?s)://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def address(url: Column) -> Column:
    """What makes two URLs the same page: host, path and query, without scheme and fragment."""
    rest = F.regexp_extract(url, r"(?s)://[^/?#]*([^#]*)", 1)
    return F.concat(host_of(url), F.coalesce(rest, F.lit("")))


def page_links(pages: DataFrame) -> DataFrame:
    """Aliases that the pages name themselves: (from_url, to_url) of canonical links and refreshes."""
    found = F.explode(
        F.array_union(
            F.regexp_extract_all("html", F.lit(CANONICAL), F.lit(1)),
            F.regexp_extract_all("html", F.lit(REFRESH), F.lit(1)),
        )
    )
    links = pages.select(F.col("url").alias("from_url"), found.alias("link"))
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), host_of(F.col("from_url")))
    folder = F.regexp_extract(path_of(F.col("from_url")), r"(?s)^(.*/)", 1)
    to_url = (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    return links.select("from_url", to_url.alias("to_url"))


def rule_of_sites(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each site: (site, rule, verdict) for rows (site, host, path).

    Every domain above a host is paired with the beginnings of its path, of
    the lengths that rules have, and looked up among the rules.
    """
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda n: n <= F.length("path"))
    tried = sites.select("site", "path", F.explode(domains).alias("domain")).select(
        "site", "path", "domain", F.explode(fitting).alias("n")
    )
    tried = tried.select("site", F.concat("domain", F.expr("substr(path, 1, n)")).alias("rule"))
    known = rules.groupBy(F.concat("host", "path").alias("rule")).agg(F.min("verdict").alias("verdict"))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")
    return tried.join(known, "rule").groupBy("site").agg(best).select("site", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page: page_id, url, host, path, rule, verdict.

    ``rules`` are rows (host, path, verdict); a rule fits its host and all
    subdomains where the path starts with the rule's, the longest rule wins,
    and of two equal ones the one that allows. Where no rule fits, a page is
    blocked if a chain of redirects (from_url, to_url) or of links in the
    pages connects it with a blocked address, and allowed otherwise; so an
    explicit rule of its own always comes first. A null url or one without
    ``://`` has an empty host and path.
    """
    url = F.col("url")
    pages = pages.select("page_id", "url", "html")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = saved(links.where("from_url is not null and to_url is not null"))
    named = links.select(F.col("from_url").alias("url")).union(links.select("to_url"))
    sites = pages.select("url").union(named).select(host_of(url).alias("host"), path_of(url).alias("path"))
    sites = sites.distinct().withColumn("site", F.concat("host", "path"))
    ruled = saved(rule_of_sites(sites, rules))

    edges = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b"))
    parts = connected_components(edges)
    blocked = ruled.where(F.col("verdict") == BLOCK).select("site")
    site = F.regexp_extract("node", r"(?s)^([^?]*)", 1)
    bad = parts.withColumn("site", site).join(blocked, "site").select("component").distinct()
    aliases = parts.join(bad, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias"))

    rows = pages.select(
        "page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address")
    )
    rows = attach(rows.withColumn("site", F.concat("host", "path")), ruled, "site", by="page_id")
    rows = attach(rows, aliases, "address", by="page_id")
    verdict = F.coalesce("verdict", F.when(F.col("alias"), BLOCK), F.lit(ALLOW))
    return rows.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"))
