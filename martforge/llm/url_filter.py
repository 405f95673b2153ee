"""Allow and block rules for URLs, carried over to their aliases.

A rule names a host and the start of a path. URLs that no rule fits are judged
by what they are equivalent to: redirects and canonical links connect URLs, and
a block anywhere in such a group holds for all of it, unless a rule allows one
of its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.graph import connected_components
from martforge.session import materialize

ALLOW, BLOCK = "allow", "block"


def url_host(url: str = "url") -> Column:
    """What stands between ``://`` and the path, in lower case (A to Z only)."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str = "url") -> Column:
    """From the first slash after the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): links that say two URLs are one page, from all canonical link
    tags and refresh redirects of a page. Addresses are taken as seen from the
    page; steps like ``../`` in them are kept as they are."""
    tags = F.regexp_extract_all("html", F.lit(r"""(?is)<(?:link\b[^>]*\brel\s*=\s*["']?canonical|meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh)\b[^>]*>"""), F.lit(0))
    found = pages.where(F.col("url").contains("://")).select("url", F.explode(tags).alias("tag"))
    address = F.regexp_replace(F.regexp_extract("tag", r"""(?i)(?:\bhref\s*=\s*["']?|\burl\s*=\s*["']?)([^"'\s>]+)""", 1), "&amp;", "&")

    def up_to(pattern: str) -> Column:
        return F.regexp_extract("url", pattern, 0)

    site = up_to(r"(?s)^.*?://[^/?#]*")
    folder = F.coalesce(F.nullif(up_to(r"(?s)^.*?://[^/?#]*/(?:[^?#]*/)?"), F.lit("")), F.concat(site, F.lit("/")))
    links = found.select("url", address.alias("address")).where("address <> '' AND address NOT LIKE '#%'").select(
        "url", F.when(F.col("address").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("address"))
        .when(F.col("address").startswith("//"), F.concat(up_to("^[^:]*:"), "address"))
        .when(F.col("address").startswith("/"), F.concat(site, "address"))
        .when(F.col("address").startswith("?"), F.concat(up_to(r"(?s)^[^?#]*"), "address"))
        .otherwise(F.concat(folder, "address")).alias("target"))
    return links.where("target <> url").distinct()


def fitting_rules(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """For each distinct url that a rule fits: url, rule and verdict of the
    longest one. A rule (host, path start, verdict) fits its host and all
    subdomains; rules are joined on the ends of hosts."""
    table = urls.sparkSession.createDataFrame([(h, p, h + p, v) for h, p, v in rules], "host string, path_start string, rule string, verdict string")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = (urls.select("url").distinct().select("url", url_host().alias("host"), url_path().alias("path"))
             .select("url", "path", F.explode(ends).alias("host")))
    return (hosts.join(table, "host").where(F.col("path").startswith(F.col("path_start"))).groupBy("url")
            .agg(F.max(F.struct(F.length("rule").alias("size"), F.length("host"), "rule", "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every page: page_id, host, path, rule and verdict (allow or block).

    ``pages`` needs page_id and url, ``links`` url and target; other columns are
    ignored. The longest rule that fits the url decides. Where none fits, the
    url's group over ``links`` does: allow if a rule allows any member or
    target, else block if a rule blocks one, else allow. A NULL url or one
    without ``://`` has an empty host and path and is allowed."""
    pages = pages.select("page_id", "url")
    links = materialize(links.select("url", "target"), "links")
    ends = links.select("url").union(links.select("target"))
    ruled = materialize(fitting_rules(pages.where("url is not null").select("url").union(ends), rules), "rules")
    groups = materialize(connected_components(links, "url", "target").withColumnRenamed("node", "url"), "groups")
    members = groups.union(groups.select("component", "component").distinct())
    verdicts = (members.join(ruled, "url").groupBy("component")
                .agg(F.when(F.bool_or(F.col("verdict") == ALLOW), ALLOW).otherwise(BLOCK).alias("group_verdict")))
    inherited = members.join(verdicts, "component").select("url", "group_verdict")
    return (pages.join(ruled, "url", "left").join(inherited, "url", "left")
            .select("page_id", url_host().alias("host"), url_path().alias("path"), "rule",
                    F.coalesce("verdict", "group_verdict", F.lit(ALLOW)).alias("verdict")))
