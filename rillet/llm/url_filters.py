"""URL filters: allow and block rules, and block decisions carried over to a page's aliases.

A rule names a host and a path prefix; it fits the host and all of its
subdomains, and the longest fitting rule decides. Pages that redirect to each
other or name each other as canonical are one resource under several addresses.
If a rule blocks any address of such a group, the others are blocked as well,
except those that a rule allows explicitly.

Groups are connected components over the link edges, found with grouping and
joins only. Built-in functions do all of the parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import ascii_lower, cut
from rillet.llm.components import connected_components

_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
#: A character reference, or what stands between them.
_PIECE = r"&(?:#\d{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z]+);|[^&]+|&"
_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


@dataclass(frozen=True)
class Rule:
    """``verdict`` is allow or block; ``path`` starts with a slash."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _address(url: Column) -> Column:
    """One name for an address: host in lower case, without the fragment."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), rest))


def _decoded(text: Column) -> Column:
    """The text with numeric character references, and the five named ones of XML, as characters."""

    def plain(piece: Column) -> Column:
        decimal, hexadecimal = F.regexp_extract(piece, r"^&#(\d+);$", 1), F.regexp_extract(piece, "^&#[xX](.+);$", 1)
        code = F.when(decimal != "", decimal.cast("int")).when(hexadecimal != "", F.conv(hexadecimal, 16, 10).cast("int"))
        found = F.when(
            code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        )
        for name, character in _NAMED.items():
            found = found.when(piece == name, character)
        return found.otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, plain), "")).otherwise(text)


def stated_targets(html: Column) -> Column:
    """The targets of a page's canonical link and of its redirect (meta refresh), as far as it has them."""
    targets = F.array(F.regexp_extract(F.regexp_extract(html, _CANONICAL, 1), _HREF, 1), F.regexp_extract(html, _REFRESH, 1))
    return F.filter(targets, lambda target: target != "")


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)``: the canonical link and the redirect (meta refresh) that each page's html states.

    Targets without a host are taken relative to the page. Pages with a null url or html have no links.
    """
    stated = pages.select("url", F.explode(stated_targets(F.col("html"))).alias("target")).where("url IS NOT NULL")
    found = stated.select("url", _decoded(F.col("target")).alias("target"))
    scheme = F.regexp_extract("url", "^(?s:(.*?))://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(F.col("url")))
    folder = F.regexp_replace(path_of(F.col("url")), "[^/]*$", "")
    target = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, F.lit(":"), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), "target"))
    )
    return found.select("url", target.alias("target"))


def match_rules(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """The distinct ``(host, path)`` of ``addresses`` that a rule fits, with ``rule`` and ``verdict``.

    The longest rule wins; of the same rule given twice, allow does. Every
    suffix of a host is looked up by an equi-join, so long rule lists cost no
    more per address than short ones.
    """
    spark = addresses.sparkSession
    table = spark.createDataFrame(
        [(r.host, r.path, r.host + r.path, r.verdict) for r in rules], "suffix string, prefix string, rule string, verdict string"
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("allows"), "rule", "verdict"))
    return (
        addresses.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .join(table, "suffix").where(F.expr("startswith(path, prefix)"))
        .groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``links`` holds edges ``(url, target)``; their ends need not be pages, and
    rules judge them all the same. ``verdict`` is that of the longest fitting
    rule; without one, a page is blocked if any alias of it is, and allowed
    otherwise. A null url, or one without ``://``, has an empty host and path,
    fits no rule, has no aliases and is allowed. Rows may repeat.
    """
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _address(F.col("url")).alias("address")
    )
    edges = cut(
        links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    )
    groups = cut(connected_components(edges))
    ends = groups.select(
        "component", F.regexp_extract("node", "^[^/?#]*", 0).alias("host"), F.regexp_extract("node", "^[^/?#]*([^?]*)", 1).alias("path")
    )
    verdicts = match_rules(judged.select("host", "path").unionByName(ends.select("host", "path")), rules)
    blocked = ends.join(verdicts.where("verdict = 'block'"), ["host", "path"]).select("component").distinct()
    aliases = groups.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
    return (
        judged.join(verdicts, ["host", "path"], "left").join(aliases, "address", "left")
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("verdict", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
        )
    )
