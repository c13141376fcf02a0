"""Allow and block rules for pages, carried over to a page's other addresses.

A blocked page often stays reachable under an address that redirects to it or
names it as canonical.  Such addresses form groups; a block of one member holds
for all, except for addresses that a rule allows explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components

# (allow or block, host with path): a rule holds for the host and its subdomains.
Rule = tuple[str, str]

_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _address(url: Column) -> Column:
    """What names a page in links: no scheme and no fragment."""
    query = F.regexp_extract(url, _PARTS, 3)
    return F.concat(F.lit("://"), host_of(url), path_of(url), query)


def rule_for(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct (size, allow, rule); null if none does.
    Of one rule text that is both allowed and blocked, allow holds."""
    host, path = F.concat(F.lit("."), host_of(url)), path_of(url)
    fits = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        fits.append(F.when(host.endswith("." + name) & path.startswith(slash + start), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(verdict == "allow").alias("allow"),
            F.lit(rule).alias("rule"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,allow:boolean,rule:string>")


def link_targets(url: str, html: str) -> list[str]:
    """Absolute targets of a page's canonical link and of its refresh."""
    found = []
    for tag in _TAG.findall(html):
        at = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(tag)}
        target = None
        if "canonical" in at.get("rel", "").lower().split():
            target = at.get("href")
        elif at.get("http-equiv", "").lower() == "refresh":
            target = at.get("content", "").partition("=")[2].strip("'\" ")
        if target:
            try:
                found.append(urljoin(url, target.strip()))
            except ValueError:  # an address that cannot be resolved leads nowhere
                pass
    return found


def judge_pages(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict) for every page.

    The longest rule that fits decides.  A page that no rule fits is blocked if a
    redirect or canonical link, over any number of steps, joins its address to one
    that a rule blocks, and allowed otherwise.  ``redirects`` may give (from, to)
    addresses beside the links in the pages.  Addresses without a host have no rule
    and no links.  One row for each input row."""
    def targets(urls: pa.Array, html: pa.Array) -> pa.Array:
        return pa.array([link_targets(u, h) for u, h in zip(urls.to_pylist(), html.to_pylist())],
                        pa.list_(pa.string()))

    targets.__annotations__ = {"urls": pa.Array, "html": pa.Array, "return": pa.Array}
    url = F.col(url_col)
    links = (pages.where(url.contains("://") & F.col(html_col).rlike("(?i)canonical|refresh"))
             .select(url.alias("source"), F.explode(
                 F.arrow_udf(targets, "array<string>")(url, F.col(html_col))).alias("target")))
    if redirects is not None:
        links = links.union(redirects)
    source, target = links.columns
    # An address without a host stands for no page in particular.
    links = links.where((host_of(F.col(source)) != "") & (host_of(F.col(target)) != ""))
    groups = components(links.select(_address(F.col(source)).alias("a"), _address(F.col(target)).alias("b")))
    groups = groups.union(groups.select("component", "component").distinct())
    blocked = groups.where(~rule_for(F.col("node"), rules)["allow"]).select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias"))
    judged = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          rule_for(url, rules).alias("found"), _address(url).alias("address"))
    return judged.join(aliases, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "found.rule",
        F.when(F.coalesce("found.allow", F.isnull("alias")), "allow").otherwise("block").alias("verdict"))
