"""Link graph: link occurrences, canonical edges, scope and rejected links.

``page_links`` parses each page once.  Everything after it is Column
expressions: canonicalisation, the host check (a join with the small crawl
scope table, which Spark broadcasts once its size is known to be small) and
joins with the ignore rules.  All link rows of a page stay
in the partition of that page, so deduplicating edges per page needs no
further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.html import extract_links, extract_text, extract_text_in
from sitelens.functions.urls import authority, canonical_url, has_http_scheme
from sitelens.operators.pages import parsed_pages_with

LINK_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("pos", T.IntegerType()),
            T.StructField("tag", T.StringType()),
            T.StructField("attr", T.StringType()),
            T.StructField("raw", T.StringType()),
            T.StructField("abs_url", T.StringType()),
        ]
    )
)

TEXT_TYPE = T.StructType([T.StructField("title", T.StringType()), T.StructField("text", T.StringType())])


def _links_payload(url: str, html: str):
    return [
        {"pos": p, "tag": t, "attr": a, "raw": r, "abs_url": u} for p, t, a, r, u in extract_links(url, html)
    ]


def _text_payload(url: str, html: str):
    title, text = extract_text(html)
    return {"title": title, "text": text}


def page_link_lists(captures: DataFrame) -> DataFrame:
    """Parsed pages with their link occurrences as an array.

    ``site, url, capture_id, n_captures, payload`` with ``payload`` an array
    of ``pos, tag, attr, raw, abs_url``.
    """
    return parsed_pages_with(captures, _links_payload, LINK_TYPE)


def page_links(captures: DataFrame) -> DataFrame:
    """Every link occurrence of each parsed page, resolved against its URL."""
    return explode_links(page_link_lists(captures))


def explode_links(lists: DataFrame) -> DataFrame:
    return lists.select(
        "site",
        F.col("url").alias("page_url"),
        "capture_id",
        F.inline("payload"),
    ).select("site", "page_url", "capture_id", "pos", "tag", "attr", "raw", "abs_url")


def page_text(captures: DataFrame, selector: tuple[str, str | None] | None = None) -> DataFrame:
    """Title and plain text of each parsed page: the body's text, or with
    ``selector = (tag, class)`` the text of the first such element."""
    if selector is None:
        payload = _text_payload
    else:
        tag, cls = selector

        def payload(url: str, html: str):
            title, text = extract_text_in(html, tag, cls)
            return {"title": title, "text": text}

    return parsed_pages_with(captures, payload, TEXT_TYPE).select(
        "site", F.col("url").alias("page_url"), F.col("payload.title").alias("title"), F.col("payload.text").alias("text")
    )


def canonical_edges(links: DataFrame) -> DataFrame:
    """Deduplicated page-to-URL edges with canonical targets.

    ``pos`` is the first occurrence, ``variants`` the number of distinct
    resolved targets that share the canonical URL on the page, ``is_asset``
    whether any occurrence is a ``src`` or a ``link`` tag.
    """
    return (
        links.filter(F.col("abs_url").isNotNull())
        .withColumn("url", canonical_url("abs_url"))
        .groupBy("site", "page_url", "url")
        .agg(
            F.min("capture_id").alias("capture_id"),
            F.min("pos").alias("pos"),
            F.count_distinct("abs_url").alias("variants"),
            F.bool_or((F.col("attr") == "src") | (F.col("tag") == "link")).alias("is_asset"),
        )
        .select("site", "page_url", "url", "capture_id", "pos", "variants", "is_asset")
    )


def ignored_flag(edges: DataFrame, ignore_rules: DataFrame) -> DataFrame:
    """Add ``_ignored``: whether an ignore rule of the edge's site (or of every
    site) rejects ``url``.

    Exact rules compare whole URLs and are equi-joins.  Regex rules match from
    the start of the URL; each edge meets the patterns of its site as one array,
    and each pattern is tried alone, so groups and back-references keep their
    meaning whatever the number of rules.
    """
    rules = ignore_rules.filter(F.col("pattern").isNotNull()).select("site", "kind", "pattern").distinct()
    exact = rules.filter(F.col("kind") == "exact").withColumnRenamed("pattern", "url")
    regex = rules.filter(F.col("kind") == "regex")
    patterns = F.collect_set(F.concat(F.lit("^(?:"), "pattern", F.lit(")")))
    of_site = regex.filter(F.col("site").isNotNull()).groupBy("site").agg(patterns.alias("_patterns"))
    # One row, read as a scalar subquery.
    of_all = regex.filter(F.col("site").isNull()).agg(patterns.alias("_patterns")).scalar()

    def matched(tried: str) -> Column:
        return F.coalesce(F.exists(tried, lambda p: F.regexp_like("url", p)), F.lit(False))

    return (
        edges.join(exact.filter(F.col("site").isNotNull()).select("site", "url", F.lit(True).alias("_own")), ["site", "url"], "left")
        .join(exact.filter(F.col("site").isNull()).select("url", F.lit(True).alias("_any")), "url", "left")
        .join(of_site, "site", "left")
        .withColumn("_common", of_all)
        .withColumn("_ignored", F.col("_own").isNotNull() | F.col("_any").isNotNull() | matched("_patterns") | matched("_common"))
        .select(*edges.columns, "_ignored")
    )


def in_scope_flag(edges: DataFrame, crawl_hosts: DataFrame) -> DataFrame:
    """Add ``_in_scope``: the URL's authority is an allowed netloc of the site
    (exact text, scheme ignored)."""
    hosts = crawl_hosts.select(F.col("site").alias("_hsite"), F.col("netloc").alias("_netloc")).distinct()
    hosts = hosts.withColumn("_in_scope", F.lit(True))
    with_auth = edges.withColumn("_auth", authority("url"))
    joined = with_auth.join(
        hosts, (with_auth.site == hosts._hsite) & (with_auth._auth == hosts._netloc), "left"
    )
    return joined.drop("_hsite", "_netloc", "_auth").fillna({"_in_scope": False})


# An ignore rule given as code: a function of the target URL and site Columns
# returning a boolean Column (true rejects), for rules a pattern cannot state.
IgnorePredicate = Callable[[Column, Column], Column]


def classify_scope(
    edges: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame, predicate: IgnorePredicate | None = None
) -> DataFrame:
    """Edges with ``_keep``: in scope and matched by no ignore rule (nor by
    ``predicate``, when given)."""
    flagged = ignored_flag(in_scope_flag(edges, crawl_hosts), ignore_rules)
    if predicate is not None:
        hit = F.coalesce(predicate(F.col("url"), F.col("site")), F.lit(False))
        flagged = flagged.withColumn("_ignored", F.col("_ignored") | hit)
    return flagged.withColumn("_keep", F.col("_in_scope") & ~F.col("_ignored")).drop("_in_scope", "_ignored")


def scoped_edges(
    edges: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame, predicate: IgnorePredicate | None = None
) -> DataFrame:
    """Edges whose target lies on an allowed host and matches no ignore rule."""
    return classify_scope(edges, crawl_hosts, ignore_rules, predicate).filter("_keep").drop("_keep")


def rejected_edges(
    edges: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame, predicate: IgnorePredicate | None = None
) -> DataFrame:
    return classify_scope(edges, crawl_hosts, ignore_rules, predicate).filter(~F.col("_keep")).drop("_keep")


def last_referrer(edges: DataFrame) -> DataFrame:
    """Per (site, url), the page of the edge whose parsed capture is newest
    (greatest capture_id, then greatest page_url)."""
    return edges.groupBy("site", "url").agg(
        F.max_by("page_url", F.struct("capture_id", "page_url")).alias("referrer")
    )


def ignored_links(
    edges: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame, predicate: IgnorePredicate | None = None
) -> DataFrame:
    """Each rejected target once per site with its last referrer."""
    return last_referrer(rejected_edges(edges, crawl_hosts, ignore_rules, predicate))


def external_link_hosts(edges: DataFrame, crawl_hosts: DataFrame) -> DataFrame:
    """Off-site hosts each site links to: linking pages, distinct URLs and
    occurrences.  Ignore rules do not apply here."""
    flagged = in_scope_flag(edges.filter(has_http_scheme("url")), crawl_hosts)
    return (
        flagged.filter(~F.col("_in_scope"))
        .withColumn("host", F.lower(authority("url")))
        .groupBy("site", "host")
        .agg(
            F.count_distinct("page_url").alias("pages"),
            F.count_distinct("url").alias("urls"),
            F.sum("variants").alias("occurrences"),
        )
    )


def ignore_rule_effects(edges: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame) -> DataFrame:
    """What each ignore rule keeps out of the crawl.

    Per rule: ``urls`` it applies to, how many of these would be let in if this rule
    alone were dropped (they lie on an allowed host and no other rule applies), and
    the ``links`` to those.  Rules with the same text shield each other.

    All rules that apply to a URL are gathered in that URL's row, so nothing is
    grouped by URL again; equal rules are tried once.
    """
    same = ["site", "kind", "pattern"]
    rules = ignore_rules.groupBy(*same).agg(F.count("*").alias("copies"))
    entry = F.struct(F.col("site").alias("rule_site"), "kind", "pattern", "copies")
    exact, regex = rules.filter("kind = 'exact'"), rules.filter("kind = 'regex' and pattern is not null")
    targets = in_scope_flag(edges.groupBy("site", "url").agg(F.sum("variants").alias("links")), crawl_hosts)
    gathered = (
        targets.join(exact.filter("site is not null").select("site", F.col("pattern").alias("url"), entry.alias("_own")), ["site", "url"], "left")
        .join(exact.filter("site is null").select(F.col("pattern").alias("url"), entry.alias("_any")), "url", "left")
        .join(regex.filter("site is not null").groupBy("site").agg(F.collect_list(entry).alias("_patterns")), "site", "left")
        .withColumn("_common", regex.filter("site is null").agg(F.collect_list(entry).alias("_common")).scalar())
    )

    def matching(tried: str) -> Column:
        return F.coalesce(F.filter(tried, lambda r: F.regexp_like("url", F.concat(F.lit("^(?:"), r["pattern"], F.lit(")")))), F.array())

    hits = F.concat(F.array_compact(F.array("_own", "_any")), matching("_patterns"), matching("_common"))
    hit = gathered.withColumn("_hits", hits).withColumn(
        "_sole", F.col("_in_scope") & (F.aggregate("_hits", F.lit(0).cast("bigint"), lambda n, r: n + r["copies"]) == 1)
    )
    effects = hit.select("links", "_sole", F.inline("_hits")).groupBy("rule_site", "kind", "pattern").agg(
        F.count("*").alias("urls"), F.count_if("_sole").alias("let_in"), F.sum(F.when(F.col("_sole"), F.col("links"))).alias("links")
    )
    r, e = ignore_rules.alias("r"), effects.alias("e")
    on = F.col("r.site").eqNullSafe(F.col("e.rule_site")) & (F.col("r.kind") == F.col("e.kind")) & (F.col("r.pattern") == F.col("e.pattern"))
    return r.join(e, on, "left").select("rule_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("urls", "let_in", "links")])
