"""Catalogs: article, listing and module catalogs from index pages, their
enrichment, upsert, migration, refresh planning and audits.

Index pages are parsed once per job on executors; all "last wins" choices are
``max_by`` aggregations over an explicit order (capture id, then document
order), never ``first()`` or ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.ordering import number_rows
from sitelens.functions.page_items import article_items, listing_items, module_items
from sitelens.functions.urls import authority, last_segment, resolve_url, url_path
from sitelens.operators.pages import parsed_pages_with
from sitelens.sources.tables import CATALOG_TEXT_FIELDS

ARTICLE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("seq", T.IntegerType()),
            T.StructField("article_id", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("title", T.StringType()),
        ]
    )
)

LISTING_TYPE = T.StructType(
    [
        T.StructField(
            "letters",
            T.ArrayType(T.StructType([T.StructField("lpos", T.IntegerType()), T.StructField("href", T.StringType())])),
        ),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("ipos", T.IntegerType()),
                        T.StructField("href", T.StringType()),
                        T.StructField("title", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

MODULE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("seq", T.IntegerType()),
            T.StructField("category", T.StringType()),
            T.StructField("href", T.StringType()),
            T.StructField("title", T.StringType()),
        ]
    )
)

# Fixed values of every module record built from an index page.
MODULE_CONSTANTS = {"age_range": "adult", "is_hidden": "No", "version": "1.0", "type": "html"}

# Folders of archives already downloaded, and of expanded module trees.
ZIP_FOLDER = "zip-files/"
TREE_FOLDER = "tree/"
# A module folder holding fewer bytes than this is expanded again.
NEARLY_EMPTY_BYTES = 100 * 1024


def _blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"[^\s\p{Z}]")


# Article catalog -------------------------------------------------------------


def article_catalog(captures: DataFrame, marker: str = "article-") -> DataFrame:
    """Articles linked from list items of index pages; the last sighting wins
    (index capture id, then document order)."""
    pages = parsed_pages_with(captures, lambda url, html: article_items(html, marker), ARTICLE_TYPE)
    rows = pages.select("site", F.col("url").alias("index_url"), "capture_id", F.inline("payload"))
    return rows.groupBy("site", "article_id").agg(
        F.max_by(F.struct("url", "title", "index_url"), F.struct("capture_id", "seq")).alias("_w")
    ).select("site", "article_id", "_w.url", "_w.title", "_w.index_url")


def pending_captures(articles: DataFrame, saved_files: DataFrame, layout: str = "article") -> DataFrame:
    """Article pages still to download, with the path each will be saved at.

    Layouts: ``article`` (``raw/article-<id>.html``), ``host`` (host and path
    without one trailing ``/``, plus ``.html``) and ``dotted``
    (``raw/html/`` plus the path with ``/`` turned into ``.``).
    """
    resolved = articles.withColumn("url", resolve_url(F.col("index_url"), F.col("url")))
    path = F.coalesce(url_path("url"), F.lit(""))
    if layout == "article":
        target = F.concat(F.lit("raw/article-"), F.col("article_id"), F.lit(".html"))
    elif layout == "host":
        target = F.concat(authority("url"), F.regexp_replace(path, "/$", ""), F.lit(".html"))
    elif layout == "dotted":
        target = F.concat(F.lit("raw/html/"), F.translate(F.regexp_replace(path, "^/", ""), "/", "."), F.lit(".html"))
    else:
        raise ValueError(f"unknown layout {layout!r}")
    planned = resolved.select("site", "article_id", "url", target.alias("path"))
    return planned.join(saved_files.select("path"), "path", "left_anti").select("site", "article_id", "url", "path")


# Listing catalog -------------------------------------------------------------


def listing_catalog(captures: DataFrame) -> DataFrame:
    """Two-level index: alphabet pages name letter pages whose list items give
    URL and title.  The last item wins by index capture id, letter order and
    item order."""
    pages = parsed_pages_with(captures, lambda url, html: listing_items(html), LISTING_TYPE)
    letters = pages.select("site", F.col("url").alias("index_url"), F.col("capture_id").alias("index_cid"), F.inline("payload.letters"))
    letters = letters.select(
        "site", "index_cid", "lpos", resolve_url(F.col("index_url"), F.col("href")).alias("letter_url")
    )
    items = pages.select("site", F.col("url").alias("letter_url"), F.inline("payload.items"))
    items = items.select("site", "letter_url", "ipos", resolve_url(F.col("letter_url"), F.col("href")).alias("url"), "title")
    joined = letters.join(items, ["site", "letter_url"])
    return joined.groupBy("site", "url").agg(
        F.max_by("title", F.struct("index_cid", "lpos", "ipos")).alias("title")
    )


# Module catalog --------------------------------------------------------------


def module_dir(href: Column) -> Column:
    """Module directory of an archive link: its last segment before ``.zip``,
    without a ``tr_`` prefix, or with ``en-`` added when there is none."""
    base = F.substring_index(last_segment(href), ".zip", 1)
    return F.when(base.startswith("tr_"), base.substr(F.lit(4), F.lit(1 << 30))).otherwise(F.concat(F.lit("en-"), base))


def module_catalog(captures: DataFrame) -> DataFrame:
    """One record per (site, category-and-directory key) from topics index
    pages; the last wins by capture id, then document order.  The module id is
    the MD5 of the key, so reruns give the same ids."""
    pages = parsed_pages_with(captures, lambda url, html: module_items(html), MODULE_TYPE)
    rows = pages.select("site", "capture_id", F.inline("payload"))
    rows = rows.withColumn("moddir", module_dir(F.col("href")))
    rows = rows.withColumn("perma_ref", F.concat_ws("-", "moddir", "category"))
    best = rows.groupBy("site", "perma_ref").agg(
        F.max_by(F.struct("moddir", "category", "title", "href"), F.struct("capture_id", "seq")).alias("_w")
    )
    return best.select(
        "site",
        "perma_ref",
        F.md5("perma_ref").alias("module_id"),
        "_w.moddir",
        "_w.category",
        "_w.title",
        F.substring("_w.moddir", 1, 2).alias("lang"),
        F.col("_w.href").alias("zip_http_url"),
        *[F.lit(v).alias(k) for k, v in MODULE_CONSTANTS.items()],
    )


def _with_headers(modules: DataFrame, current: DataFrame) -> DataFrame:
    """Modules with the size, modification time and ETag of their archive's current
    HEAD answer, all '' unless that has status 200, which ``_ok`` tells."""
    heads = current.filter(F.col("method") == "HEAD").select(
        F.col("url").alias("zip_http_url"), "status", "content_length", "last_modified", "etag"
    )
    joined = modules.join(heads, "zip_http_url", "left").withColumn("_ok", F.coalesce(F.col("status") == 200, F.lit(False)))

    def field(c: Column) -> Column:
        return F.when(F.col("_ok"), F.coalesce(c, F.lit(""))).otherwise(F.lit(""))

    return joined.select(
        *modules.columns,
        field(F.col("content_length").cast("string")).alias("zip_size"),
        field(F.col("last_modified")).alias("zip_last_modified"),
        field(F.col("etag")).alias("zip_etag"),
        "_ok",
    )


def catalog_enrichment(modules: DataFrame, current: DataFrame) -> DataFrame:
    """ETag, size and modification time of each archive from its current HEAD
    answer; all three are '' unless that answer has status 200."""
    return _with_headers(modules, current).select("site", "perma_ref", "zip_http_url", "zip_size", "zip_last_modified", "zip_etag")


def archive_link() -> Column:
    """Where a catalog record's archive lies: ``zip_http_url``, else ``source_url``,
    else null; '' counts as null."""
    return F.coalesce(F.nullif("zip_http_url", F.lit("")), F.nullif("source_url", F.lit("")))


def modules_to_publish(modules: DataFrame, current: DataFrame, stored: DataFrame) -> DataFrame:
    """Scraped modules with their archive's current headers, compared with the
    ``stored`` catalog.

    A module's predecessor is the newest stored record with the same archive.
    ``state`` is 'unavailable' (the archive does not answer), 'new', 'changed' (other
    ETag or size than stored) or 'same'; new and changed ones require an update.
    """
    before = stored.withColumn("zip_http_url", archive_link()).filter(F.col("zip_http_url").isNotNull()).groupBy("zip_http_url").agg(
        F.max_by(F.struct("module_id", "zip_etag", "zip_size"), F.struct("recorded_at", "entry_id")).alias("_old")
    )
    rows = _with_headers(modules.select("site", "perma_ref", "moddir", "category", "title", "lang", "zip_http_url"), current)

    def differs(name: str) -> Column:
        return F.col(name) != F.coalesce(f"_old.{name}", F.lit(""))

    state = (
        F.when(~F.col("_ok"), "unavailable").when(F.col("_old").isNull(), "new").when(differs("zip_etag") | differs("zip_size"), "changed").otherwise("same")
    )
    found = rows.join(before, "zip_http_url", "left").withColumn("state", state)
    return found.select(
        *rows.drop("_ok").columns, F.col("_old.module_id").alias("previous_id"), "state",
        F.when(F.col("state").isin("new", "changed"), "True").otherwise("False").alias("requires_update"),
    )


# Stored catalog --------------------------------------------------------------

UPSERT_COLUMNS = [
    "module_id",
    "entry_id",
    "perma_ref",
    "moddir",
    "category",
    "title",
    "lang",
    "zip_http_url",
    "zip_size",
    "zip_etag",
    "source_url",
    "requires_update",
    "recorded_at",
]


def catalog_upsert(records: DataFrame) -> DataFrame:
    """Current catalog from all record versions: per module id the record with
    the greatest (recorded_at, entry_id), copied whole, and the number of
    versions.  Depends only on the set of records, so applying records again
    or in any order gives the same rows."""
    payload = F.struct(*[c for c in UPSERT_COLUMNS if c != "module_id"])
    return (
        records.filter(F.col("module_id").isNotNull())
        .groupBy("module_id")
        .agg(F.max_by(payload, F.struct("recorded_at", "entry_id")).alias("_w"), F.count(F.lit(1)).alias("versions"))
        .select("module_id", "_w.*", "versions")
    )


def merge_records(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The stored record log with new records added once (by entry id)."""
    if stored is None:
        return updates.dropDuplicates(["entry_id"])
    fresh = updates.join(stored.select("entry_id"), "entry_id", "left_anti").dropDuplicates(["entry_id"])
    return stored.unionByName(fresh)


def catalog_migration(current: DataFrame) -> DataFrame:
    """Move a non-empty archive URL into ``source_url`` and blank it; a second
    run changes nothing.  ``requires_update`` becomes boolean ('True' only)."""
    has_zip = F.col("zip_http_url").isNotNull() & (F.col("zip_http_url") != "")
    return current.select(
        "module_id",
        "perma_ref",
        F.when(has_zip, F.lit("")).otherwise(F.col("zip_http_url")).alias("zip_http_url"),
        F.when(has_zip, F.col("zip_http_url")).otherwise(F.col("source_url")).alias("source_url"),
        F.coalesce(F.col("requires_update") == "True", F.lit(False)).alias("requires_update"),
    )


def _folder_sizes(saved_files: DataFrame) -> DataFrame:
    """Bytes under every folder prefix of the saved files (``a/``, ``a/b/``...)."""
    parts = saved_files.select(F.split("path", "/").alias("_p"), "n_bytes").filter(F.size("_p") > 1)
    prefixes = parts.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("_p") - 1), lambda n: F.concat(F.array_join(F.slice("_p", 1, n), "/"), F.lit("/"))
            )
        ).alias("dir"),
        "n_bytes",
    )
    return prefixes.groupBy("dir").agg(F.sum("n_bytes").alias("dir_bytes"))


def archive_refresh_plan(current: DataFrame, saved_files: DataFrame) -> DataFrame:
    """Flagged modules with an archive: whether to download it (its file is
    missing) and whether to expand it (its folder holds under 100 KiB), in
    category order."""
    migrated = catalog_migration(current)
    flagged = migrated.filter(F.col("requires_update") & (F.col("source_url") != "")).select("module_id", "source_url")
    plan = flagged.join(current.select("module_id", "category", "moddir"), "module_id").withColumn(
        "dest_dir", F.concat(F.lit(TREE_FOLDER), F.col("category"), F.lit("/"), F.col("moddir"), F.lit("/"))
    )
    plan = plan.withColumn("_zip", F.concat(F.lit(ZIP_FOLDER), last_segment("source_url")))
    have = saved_files.select(F.col("path").alias("_zip"), F.lit(True).alias("_have")).distinct()
    plan = plan.join(have, "_zip", "left").join(_folder_sizes(saved_files).withColumnRenamed("dir", "dest_dir"), "dest_dir", "left")
    plan = plan.select(
        "module_id",
        "category",
        "moddir",
        "source_url",
        "dest_dir",
        F.col("_have").isNull().alias("download"),
        (F.coalesce(F.col("dir_bytes"), F.lit(0)) < NEARLY_EMPTY_BYTES).alias("expand"),
    )
    return number_rows(plan, [], ["category", "moddir", "module_id"], "ord")


def catalog_change_log(records: DataFrame) -> DataFrame:
    """Which fields changed from each record to its predecessor (same module,
    ordered by recorded_at then entry_id).  NULL equals NULL and differs from
    ''."""
    fields = sorted(CATALOG_TEXT_FIELDS)
    w = Window.partitionBy("module_id").orderBy("recorded_at", "entry_id")
    prev = records.filter(F.col("module_id").isNotNull()).select(
        "module_id",
        "entry_id",
        F.lag("entry_id").over(w).alias("prev_entry_id"),
        F.struct(*fields).alias("_cur"),
        F.lag(F.struct(*fields)).over(w).alias("_prev"),
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_cur.{f}").eqNullSafe(F.col(f"_prev.{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    return prev.filter(F.col("prev_entry_id").isNotNull()).select(
        "module_id", "entry_id", "prev_entry_id", changed.alias("changed")
    )


def stale_archives(current: DataFrame, responses_current: DataFrame) -> DataFrame:
    """Modules whose stored archive metadata no longer matches the current
    HEAD answer: 'missing', 'gone', 'changed' or 'current'."""
    mods = current.select("module_id", archive_link().alias("archive_url"), "zip_etag", "zip_size").filter(
        F.col("archive_url").isNotNull()
    )
    heads = responses_current.filter(F.col("method") == "HEAD").select(
        F.col("url").alias("archive_url"), F.lit(True).alias("_found"), "status", "etag", "content_length"
    )
    j = mods.join(heads, "archive_url", "left")
    changed = (F.coalesce(F.col("etag"), F.lit("")) != F.coalesce(F.col("zip_etag"), F.lit(""))) | (
        F.coalesce(F.col("content_length").cast("string"), F.lit("")) != F.coalesce(F.col("zip_size"), F.lit(""))
    )
    state = (
        F.when(F.col("_found").isNull(), "missing")
        .when(F.col("status").isNull() | (F.col("status") != 200), "gone")
        .when(changed, "changed")
        .otherwise("current")
    )
    return j.select("module_id", "archive_url", "zip_etag", F.col("etag").alias("current_etag"), state.alias("state"))


# Validation ------------------------------------------------------------------


def validate_catalog_records(records: DataFrame) -> DataFrame:
    """Every record with ``valid`` and the first failed check as ``reason``:
    'no_key', 'no_archive', 'bad_size' or 'no_lang'."""
    size = F.col("zip_size")
    reason = (
        F.when(_blank(F.col("perma_ref")), "no_key")
        .when(
            F.coalesce(F.col("zip_http_url"), F.lit("")).eqNullSafe("") & F.coalesce(F.col("source_url"), F.lit("")).eqNullSafe(""),
            "no_archive",
        )
        .when(size.isNotNull() & (size != "") & ~size.rlike(r"\A[0-9]+\z"), "bad_size")
        .when(F.col("lang").isNull() | (F.col("lang") == ""), "no_lang")
    )
    return records.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
