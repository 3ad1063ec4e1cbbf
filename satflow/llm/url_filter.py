"""URL rules whose block decisions reach every alias of a page.

A site often serves one page under several addresses.  A list of rules names
only some of them, so a blocked page would come back under another address.
Here redirects, canonical links and spelling variants are edges between
addresses; each connected component is one page, and a block found on any of
its addresses holds for those that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.common import lower_ascii, written
from satflow.llm.components import connected_components
from satflow.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"

#: (verdict, host and path prefix)
SITE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty for null or where there is none."""
    return F.when(F.instr(url, "://") > 0,
                  F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_rest(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _first_fit(host: Column, path: Column, rules: Sequence[tuple[str, str]], part: int) -> Column:
    """Part 0 (verdict) or 1 (text) of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule[1].partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule[part])).otherwise(out)
    return out


def _absolute(page: Column, link: Column) -> Column:
    """``link`` as found on ``page``, made absolute."""
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*([^?#]*/)?", 0)
    return (F.when(link == "", None)
            .when(F.instr(link, "://") > 0, link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"^[^:]*:", 0), link))
            .when(link.startswith("/"), F.concat(origin, link))
            .otherwise(F.concat(folder, link)))


def declared_links(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each page to its canonical link and its refresh target."""
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        "html", r"(?i)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*?url\s*=\s*([^\"'\s>]+)", 1)
    links = pages.select(F.col("url").alias("a"), F.explode(F.array(canonical, refresh)).alias("link"))
    return links.select("a", _absolute(F.col("a"), F.col("link")).alias("b")).where("b IS NOT NULL")


def spelling_variants(urls: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each ``url`` to its plain spelling.

    Plain means https, no fragment, no tracking parameters and no slash at the
    end: the forms between which servers redirect without changing the page.
    """
    plain = F.regexp_replace("url", r"(?s)#.*$", "")
    plain = F.regexp_replace(plain, r"([?&])(?:utm_\w+|ref|gclid|fbclid)=[^&]*", "$1")
    plain = F.regexp_replace(plain, r"[?&]+$", "")
    plain = F.regexp_replace(plain, r"([?&])&+", "$1")
    plain = F.regexp_replace(plain, r"/+$", "")
    plain = F.regexp_replace(plain, r"^(?i)http://", "https://")
    return urls.select(F.col("url").alias("a"), plain.alias("b"))


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` between addresses of one page: declared links and spelling variants.

    Link targets have spelling variants like the pages themselves, so a link
    also reaches a page whose address is spelled in another way.
    """
    # Written, so that the pages are searched once.
    links = written(pages.sparkSession, declared_links(pages), "links")
    return links.union(spelling_variants(pages.select("url").union(links.select("b"))))


def judge_urls(spark: SparkSession, pages: DataFrame, edges: DataFrame,
               rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, reason``.

    ``pages`` needs ``page_id`` and ``url``, ``edges`` the columns ``a`` and
    ``b`` with addresses that show the same page.  ``rules`` is a hand-kept
    list of (verdict, prefix); it becomes one expression, so pages are judged
    where they are read.  A rule fits its host and all subdomains where the
    path starts with the rule's path; the longest one wins.

    An address that a rule names keeps the rule's verdict, so an explicit
    allow holds even among blocked aliases.  Other addresses are blocked if an
    alias is blocked and none is explicitly allowed, else allowed.  A null or
    malformed url has an empty host and path and is allowed.  Repeated rows
    are judged alike.
    """
    found = connected_components(spark, edges)
    named = found.withColumn(
        "verdict", _first_fit(url_host(F.col("node")), url_path(F.col("node")), rules, 0))
    blocked = (named.groupBy("component")
               .agg(F.max(F.when(F.col("verdict") == BLOCK, 1).otherwise(0)).alias("blocks"),
                    F.max(F.when(F.col("verdict") == ALLOW, 1).otherwise(0)).alias("allows"))
               .where("blocks = 1 AND allows = 0").select("component"))
    reached = (named.where("verdict IS NULL").join(blocked, "component")
               .select(F.col("node").alias("url"), F.lit(True).alias("alias_blocked")))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumns({
        "rule": _first_fit(F.col("host"), F.col("path"), rules, 1),
        "named": _first_fit(F.col("host"), F.col("path"), rules, 0)})
    return judged.join(reached, "url", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("named", F.when(F.col("alias_blocked"), BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias_blocked"), "alias")
        .otherwise("default").alias("reason"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page judged by the site rules and by its aliases."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return judge_urls(spark, pages, alias_edges(pages), SITE_RULES)
