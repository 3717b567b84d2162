"""URL helpers as Spark Column expressions.

Everything except reference resolution runs inside the JVM and whole-stage
code generation.  URLs are split by plain text rules rather than
``parse_url``, which rejects spaces and bad percent escapes and drops ports.
Resolution of relative references needs RFC 3986 merging, so it is an
Arrow-batched pandas UDF over ``urllib.parse.urljoin``.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _rest() -> Column:
    """A substring length that reaches the end of any URL."""
    return F.lit(1 << 30)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_fragment(url: Column | str) -> Column:
    """Everything before the first ``#``."""
    return F.substring_index(_col(url), "#", 1)


def _after_scheme_sep(url: Column) -> Column:
    return url.substr(F.instr(url, "://") + 3, _rest())


def authority(url: Column | str) -> Column:
    """Exact text between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Port and case are kept; a URL without ``://`` gives NULL.
    """
    u = _col(url)
    return F.when(F.instr(u, "://") > 0, F.regexp_extract(_after_scheme_sep(u), r"^[^/?#]*", 0))


def url_path(url: Column | str) -> Column:
    """Path of a URL: after scheme and authority, before ``?`` or ``#``.

    A URL without ``://`` has no authority and gives NULL.
    """
    u = _col(url)
    return F.when(F.instr(u, "://") > 0, F.regexp_extract(_after_scheme_sep(u), r"^[^/?#]*([^?#]*)", 1))


def canonical_url(url: Column | str) -> Column:
    """Canonical link target.

    Cuts the fragment, then replaces non-overlapping ``//`` by ``/`` in the
    path only, in one left-to-right pass (so ``///`` becomes ``//``).  Host
    case, port, query, trailing slash and percent escapes stay as they are, and
    targets without ``scheme://authority`` (``mailto:``, ``javascript:``) keep
    their text.
    """
    nofrag = strip_fragment(url)
    head = F.regexp_extract(nofrag, r"^[^/?#]*://[^/?#]*", 0)
    rest = nofrag.substr(F.length(head) + 1, _rest())
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    query = rest.substr(F.length(path) + 1, _rest())
    return F.when(F.length(head) > 0, F.concat(head, F.replace(path, F.lit("//"), F.lit("/")), query)).otherwise(
        nofrag
    )


def path_segments(url: Column | str) -> Column:
    """Path segments after the leading ``/``: ``/a/`` gives ``['a', '']``.

    The query is dropped.  A URL with an empty path gives ``['']``.
    """
    path = F.coalesce(url_path(url), F.lit(""))
    return F.split(F.regexp_replace(path, r"^/", ""), "/", -1)


def first_section(url: Column | str) -> Column:
    """First path segment, ``''`` for the root or an empty path."""
    return F.element_at(path_segments(url), 1)


def has_http_scheme(url: Column | str) -> Column:
    return F.lower(_col(url)).startswith("http://") | F.lower(_col(url)).startswith("https://")


def last_segment(url: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(url), "/", -1)


def directory_of(url: Column | str) -> Column:
    """The URL with one trailing ``/`` removed, cut before its last ``/``."""
    trimmed = F.regexp_replace(_col(url), r"/$", "")
    return F.regexp_extract(trimmed, r"^(.*)/[^/]*$", 1)


def join_url(base: str, ref: str | None) -> str | None:
    """RFC 3986 reference resolution; NULL for references Python rejects."""
    if ref is None or base is None:
        return None
    try:
        return urljoin(base, ref)
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Resolve ``ref`` against ``base`` (vectorised over an Arrow batch)."""
    return pd.Series([join_url(b, r) for b, r in zip(base, ref)], dtype=object)


_UNITS = ["", "K", "M", "G", "T", "P"]


def size_label(n_bytes: Column | str) -> Column:
    """Readable size: 2, 1 or 0 decimals below 10, 100 or 1000, else the next
    unit of 1024.  Rounds half to even on the exact value (division by a power
    of two is exact in a double)."""
    b = _col(n_bytes).cast("double")
    label = None
    for k, unit in enumerate(_UNITS):
        v = b / float(1024**k)
        text = (
            F.when(v < 10, F.format_string("%.2f", F.bround(v, 2)))
            .when(v < 100, F.format_string("%.1f", F.bround(v, 1)))
            .otherwise(F.format_string("%.0f", F.bround(v, 0)))
        )
        text = F.concat(text, F.lit(unit))
        cond = (v < 1000) if k < len(_UNITS) - 1 else F.lit(True)
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return F.when(b.isNotNull(), label)
