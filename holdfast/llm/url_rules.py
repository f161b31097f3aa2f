"""URL allow and block rules, carried over redirects and canonical links.

A rule names a host and a path. It fits that host and its subdomains, for urls
whose path starts with the rule's; the longest fitting rule decides. A url that
no rule fits takes the decision of its aliases: redirects and canonical links
tie addresses together, and within such a component an explicit allow comes
before a block. Where nothing decides, the url is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for NULL or where there is none."""
    return F.coalesce(F.try_element_at(F.split(url, "://", 2), F.lit(2)), F.lit(""))


def host_of(rest: Column) -> Column:
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(rest: Column) -> Column:
    return F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def address_of(rest: Column) -> Column:
    """What identifies a page: host, path (``/`` if empty) and query, without scheme and fragment."""
    behind = F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1)
    root = F.when((rest != "") & ~behind.startswith("/"), "/").otherwise("")
    return F.concat(host_of(rest), root, behind)


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps followed."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, 1 << 30), F.array(F.lit("")), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(kept, "/")).otherwise(path)


def resolved(target: Column, rest: Column) -> Column:
    """What follows the scheme of a link's ``target`` on the page ``rest``; empty for other than web addresses."""
    target = F.regexp_replace(target, "(?i)&(amp|#38|#x26);", "&")
    folder = F.regexp_replace(path_of(rest), r"[^/]*$", "")
    full = (F.when(target.startswith("//"), F.substring(target, 3, 1 << 30))
            .when(target.startswith("/"), F.concat(host_of(rest), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), after_scheme(target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
            .when(target.startswith("?"), F.concat(host_of(rest), path_of(rest), target))
            .when(target.startswith("#"), rest)
            .otherwise(F.concat(host_of(rest), F.when(folder == "", "/").otherwise(folder), target)))
    return F.concat(host_of(full), without_dots(path_of(full)), F.regexp_extract(full, r"^[^?#]*(.*)", 1))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a, b``: addresses tied by a canonical link or an immediate redirect in a page's html.

    Targets may be absolute or relative to the page.
    """
    rest, html = after_scheme(F.col(url_col)), F.col(html_col)
    targets = F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)))
    found = pages.select(rest.alias("rest"), targets.alias("target")).where("rest <> '' AND target <> ''")
    full = resolved(F.col("target"), F.col("rest"))
    return (found.select(address_of(F.col("rest")).alias("a"), address_of(full).alias("b"))
            .where("b <> '' AND a <> b"))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules for each distinct host of ``hosts`` (column ``host``) and its parents."""
    labels = F.split("host", r"\.")
    depth = rules.agg(F.max(F.size(labels))).first()[0] or 0
    last = F.least(F.size(labels), F.lit(depth))
    parents = F.transform(F.sequence(F.lit(1), last),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    spread = hosts.where("host <> ''").select("host").distinct().where(F.lit(depth > 0)) \
        .select("host", F.explode(parents).alias("parent"))
    known = rules.select(F.col("host").alias("parent"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("action") == "allow").alias("allow"),
        F.col("path").alias("path"), F.concat("host", "path").alias("rule")).alias("rule"))
    return spread.join(known, "parent").groupBy("host").agg(F.collect_list("rule").alias("rules"))


def with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (``host``, ``path``) with ``best``: the longest fitting rule, or NULL."""
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    return (urls.join(fitting_rules(urls, rules), "host", "left")
            .withColumn("best", F.array_max(fitting)).drop("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``);
    of equally long rules an allow wins. ``redirects`` may add urls ``a, b``
    tied by redirects that a crawler saw.

    A NULL url or one without ``://`` has an empty host and path, no rule and no
    aliases, and is allowed. Repeated rows are judged alike.
    """
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionAll(redirects.select(*[address_of(after_scheme(F.col(c))).alias(c) for c in "ab"])
                               .where("a <> '' AND b <> ''"))
    groups = connected_components(links)
    address = F.concat(F.lit("://"), F.col("node"))
    nodes = groups.select("node", "component", host_of(after_scheme(address)).alias("host"),
                          path_of(after_scheme(address)).alias("path"))
    decided = (with_rule(nodes, rules).groupBy("component").agg(F.max("best.allow").alias("aliases_allow"))
               .where("aliases_allow IS NOT NULL"))
    aliases = groups.join(decided, "component").select(F.col("node").alias("address"), "aliases_allow")
    rest = after_scheme(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host_of(rest).alias("host"), path_of(rest).alias("path"),
                        address_of(rest).alias("address"))
    judged = with_rule(urls, rules).join(aliases, "address", "left")
    allowed = F.coalesce("best.allow", "aliases_allow", F.lit(True))
    return judged.select("id", "host", "path", F.col("best.rule").alias("rule"),
                         F.when(allowed, "allow").otherwise("block").alias("verdict"))
