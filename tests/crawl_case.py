"""A small invented crawl of one site that exercises every link-graph rule.

Site ``a.test`` has three parsed pages (``/``, ``/p1``, ``/p2``), a URL whose
only capture failed, a re-capture that is not parsed, off-site and wrong-port
links, ignore rules, redirect chains of 2, 4 and 5 hops, a redirect loop, a
203 answer with a type, a 200 answer without one and a URL never answered.
"""

from __future__ import annotations

from conftest import at

SITE = "a.test"
A = "http://a.test"

HOME = (
    '<html><head><title>Home</title></head><body>'
    '<a href="/p1">P1</a><a href="/p1#top">P1 again</a><a href="p2">P2</a>'
    '<a href="http://other.example/x">off</a><a href="mailto:me@a.test">mail</a>'
    '<a href="/skip/this">skip</a><a href="http://a.test//d//e">d</a>'
    '<a href="/r1">r</a><a href="/loop1">loop</a><a href="/c1">c</a><a href="/b4">b</a>'
    '<a href="/typed203">t</a><a href="/notype">n</a><a href="/missing">x</a>'
    '<a href="http://A.TEST/upper">u</a><img src="//cdn.a.test/i.png">'
    '<a href="http://a.test:8080/port">port</a><a href="http://a.test/exact-ignored">e</a>'
    "</body></html>"
)
P1 = '<p>one <a href="/">home</a><a href="/p2">p2</a><a href="/p2">p2 again</a><img src="http://cdn.a.test/i.png">'
P1_LATER = '<a href="/later">later</a>'
P2 = "<p>no links here"

CAPTURES = [
    (1, SITE, A + "/", at(0), 200, HOME),
    (2, SITE, A + "/p1", at(1), 200, P1),
    (3, SITE, A + "/p1", at(5), 200, P1_LATER),
    (4, SITE, A + "/fail", at(2), 500, None),
    (5, SITE, A + "/p2", at(3), None, None),
    (6, SITE, A + "/p2", at(4), 200, P2),
]

CRAWL_HOSTS = [
    (SITE, "a.test", at(0)),
    (SITE, "a.test", at(0)),
    (SITE, "cdn.a.test", at(0)),
    (SITE, "A.TEST", at(0)),
]

IGNORE_RULES = [
    (1, SITE, "regex", r"http://a\.test/skip", at(0)),
    (2, None, "exact", "http://a.test/exact-ignored", at(0)),
    (3, "other.site", "regex", ".*", at(0)),
]


def _head(url, status, ctype=None, length=None, location=None, minute=10, recorded=None):
    return {
        "url": url,
        "site": SITE,
        "method": "HEAD",
        "status": status,
        "content_type": ctype,
        "content_length": length,
        "location": location,
        "final_url": url,
        "fetched_at": at(minute),
        "recorded_at": at(recorded if recorded is not None else minute + 1),
    }


RESPONSES = [
    _head(A + "/", 200, "text/html", 100),
    _head(A + "/p1", 500, minute=5, recorded=50),
    _head(A + "/p1", 200, "text/html ; charset=ISO-8859-1", 200, recorded=20),
    _head(A + "/p1", 200, "text/html ; charset=ISO-8859-1", 200, recorded=20),
    _head(A + "/p2", 200, "text/html", None),
    _head(A + "/r1", 301, location="/r2"),
    _head(A + "/r2", 302, location=A + "/p2"),
    _head(A + "/loop1", 301, location="/loop2"),
    _head(A + "/loop2", 301, location="loop1"),
    *[_head(f"{A}/c{i}", 301, location=f"/c{i + 1}") for i in range(1, 6)],
    *[_head(f"{A}/b{i}", 302, location=f"/b{i - 1}") for i in range(1, 5)],
    _head(A + "/b0", 200, "image/png", 50),
    _head(A + "/typed203", 203, "text/plain", 7),
    _head(A + "/notype", 200, None, 9),
    _head("http://A.TEST/upper", 200, "text/html", 10),
    _head("http://cdn.a.test/i.png", 200, "image/png", 500),
    {**_head("http://cdn.a.test/i.png", 200, "text/html", 1), "method": "GET"},
    _head(A + "/d/e", 404, "text/html", 3),
]

HOME_URL = A + "/"
SCOPED_FROM_HOME = [
    A + "/p1", A + "/p2", A + "/d/e", A + "/r1", A + "/loop1", A + "/c1", A + "/b4", A + "/typed203",
    A + "/notype", A + "/missing", "http://A.TEST/upper", "http://cdn.a.test/i.png",
]
REJECTED_FROM_HOME = [
    "http://other.example/x", "mailto:me@a.test", A + "/skip/this", "http://a.test:8080/port", A + "/exact-ignored",
]

# (url, content_type, content_length, real_url, count)
INVENTORY = {
    (A + "/", "text/html", 100, A + "/", 1),
    (A + "/p1", "text/html", 200, A + "/p1", 2),
    (A + "/p2", "text/html", 0, A + "/p2", 2),
    (A + "/d/e", "broken-link", 0, A + "/d/e", 1),
    (A + "/r1", "text/html", 0, A + "/p2", 1),
    (A + "/loop1", "broken-link", 0, A + "/loop1", 1),
    (A + "/c1", "broken-link", 0, A + "/c5", 1),
    (A + "/b4", "image/png", 50, A + "/b0", 1),
    (A + "/typed203", "text/plain", 7, A + "/typed203", 1),
    (A + "/notype", "broken-link", 0, A + "/notype", 1),
    (A + "/missing", "broken-link", 0, A + "/missing", 1),
    ("http://A.TEST/upper", "text/html", 10, "http://A.TEST/upper", 1),
    ("http://cdn.a.test/i.png", "image/png", 500, "http://cdn.a.test/i.png", 2),
}

# (url, target, hops, exhausted, last_url, final_status) for the chains.
REDIRECTS = {
    (A + "/r1", A + "/p2", 2, False, A + "/p2", 200),
    (A + "/loop1", A + "/loop2", 5, True, A + "/loop1", 301),
    (A + "/c1", A + "/c6", 5, True, A + "/c5", 301),
    (A + "/b4", A + "/b0", 4, False, A + "/b0", 200),
    (A + "/missing", A + "/missing", 0, False, A + "/missing", None),
}
