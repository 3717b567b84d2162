"""Block and allow decisions for URLs, carried over to their aliases.

Rules name a host and the start of a path.  A page that no rule fits takes over
the decision of the pages it is equivalent to: redirects, canonical links and
addresses that differ only in scheme, tracking parameters or fragment connect
pages, and one blocked page blocks its whole component.  An explicit allow rule
on a page takes precedence over that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.joins import join_counted
from sitelens.functions.urls import resolve_url
from sitelens.llm.components import connected_components
from sitelens.session import materialize, run_dir

#: One tag that names another address of the same page, and the address in it.
_TAG = r"(?is)<(?:link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*|meta\b[^>]*\b(?:http-equiv\s*=\s*[\"']?refresh|property\s*=\s*[\"']?og:url)\b[^>]*)>"
_ADDRESS = (
    r"(?is)(?<![\w-])(?:href\s*=\s*[\"']?\s*|content\s*=\s*[\"']?\s*(?:[\d.]+\s*[;,]\s*|[\d.]+\s+(?=url))?(?:url\s*=\s*[\"']?\s*)?+(?![\d.]+[\s\"'>;,]))"
    r"([^\"'\s>]+)"
)
#: The address that a page's relative ones start from, if it names one.
_BASE = r"(?is)<base\b[^>]*?\shref\s*=\s*[\"']?\s*([^\"'\s>]+)"


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null URL or one without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without what doesn't change the page: scheme, tracking parameters,
    fragment and closing slash; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_|gclid=|fbclid=|ref=)")))
    return F.when(host(url) != "", F.concat(host(url), F.regexp_replace(path(url), "/$", ""), F.lit("?"), F.array_join(kept, "&")))


def _resolved(base: Column, target: Column) -> Column:
    return F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).otherwise(resolve_url(base, target))


def _tried(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``row``, ``host`` and ``path`` of every rule that would fit each URL.

    These are the ends of the host at a dot, down to as many labels as a rule has,
    each with the starts of the path that are as long as the path of some rule.
    """
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.char_length("path")).alias("lengths")).first()
    labels, lengths = F.split("host", r"\."), F.lit(sorted(shape["lengths"]) or [0])
    first = F.greatest(F.lit(1), F.size(labels) - F.lit(shape["labels"] or 1) + 1)
    ends = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.char_length("path")), lambda n: F.left(F.col("path"), n))
    return urls.select("row", F.explode(ends).alias("host"), starts.alias("starts")).select("row", "host", F.explode("starts").alias("path"))


def fitting_rules(urls: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """``row`` and, as struct ``fit`` of ``rule`` and ``verdict``, the longest of the
    ``rules`` (``verdict``, ``host``, ``path``) that fits its URL.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Of equally long ones, an allowing rule wins.  ``urls`` is a written
    table of ``row``, ``host`` and ``path``; rows that no rule fits are left out.
    Lists may be long: rules are found by equality, not tried one by one.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    tried = _tried(urls, rules)
    held = tried.groupBy("host", "path").agg(F.count("*").alias("held"))
    found = join_counted(tried, materialize(held.join(rules, ["host", "path"]), f"{folder}/rules"), ["host", "path"])
    rank = F.struct((-F.char_length(F.concat("host", "path"))).alias("size"), (F.col("verdict") != "allow").alias("strict"), "host", "path", "verdict")
    best = found.groupBy("row").agg(F.min(rank).alias("best"))
    return best.select("row", F.struct(F.concat("best.host", "best.path").alias("rule"), F.col("best.verdict").alias("verdict")).alias("fit"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame | list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Judge every page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``reason`` ('rule', 'alias' or 'default').

    ``rules`` are rows of ``verdict`` ('allow' or 'block'), ``host`` and ``path``.
    ``redirects`` may add edges (``url``, ``target``).  Canonical links and
    refreshes are read from ``html_col`` if there is one.  Relative targets start
    from the page's URL, in HTML from its base address.  Pages with a null URL
    or without a host have no aliases and are allowed; rows with null or repeated
    ids are judged like others.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "url-verdicts")
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    url = F.col(url_col)
    node = F.when(host(url) != "", F.xxhash64(address(url))).alias("node")
    numbered = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host(url).alias("host"), path(url).alias("path"), node)
    urls = materialize(numbered, f"{folder}/urls")
    own = materialize(urls.join(fitting_rules(urls, rules, folder), "row", "left").drop("row"), f"{folder}/fits")
    edges = []
    if html_col:
        tags = F.regexp_extract_all(F.col(html_col), F.lit(_TAG), F.lit(0))
        base = F.regexp_extract(F.col(html_col), _BASE, 1)
        found = pages.select(F.col(url_col).alias("url"), base.alias("base"), F.explode(tags).alias("tag"))
        named = found.select("url", "base", F.regexp_extract("tag", _ADDRESS, 1).alias("target")).filter("target != ''")
        edges.append(named.select("url", _resolved(_resolved(F.col("url"), F.col("base")), F.col("target")).alias("target")))
    if redirects is not None:
        edges.append(redirects.select("url", _resolved(F.col("url"), F.col("target")).alias("target")))
    blocked = own.filter("fit.verdict = 'block'").select("node").distinct()
    joined = own.withColumn("component", F.col("node"))
    if edges:
        links = edges[0] if len(edges) == 1 else edges[0].unionByName(edges[1])
        links = links.filter((host(F.col("url")) != "") & (host(F.col("target")) != ""))
        groups = connected_components(links.select(F.xxhash64(address(F.col("url"))).alias("a"), F.xxhash64(address(F.col("target"))).alias("b")))
        place = F.coalesce(F.col("component"), F.col("node")).alias("component")
        joined = own.join(groups, "node", "left").select(*own.columns, place)
        blocked = blocked.join(groups, "node", "left").select(place)
    else:
        blocked = blocked.withColumnRenamed("node", "component")
    aliases = blocked.select("component", F.lit(True).alias("aliased")).distinct()
    return joined.join(aliases, "component", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("aliased"), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("fit").isNotNull(), "rule").when(F.col("aliased"), "alias").otherwise("default").alias("reason"),
    )
