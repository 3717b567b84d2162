"""Downloaded media and refreshed articles of an offline copy."""

from __future__ import annotations

import posixpath
import re

from conftest import at, rows_of
from sitelens.plans.runs import offline_article_copy

INVENTORY = "site string, url string, content_type string, real_url string"


def test_links_of_copied_articles_lead_to_planned_files(spark, table, tmp_path):
    links = "".join(f'<a href="{u}">m</a>' for u in ("/media/x.png", "/other/media/x.png", "/media/gone.png", "/media/clip", "http://off.example/media/y.png"))
    pages = [("/index", '<ul><li><a href="/article-1">one</a></li><li><a href="/article-2">two</a></li></ul>'), ("/article-1", f'<div class="card"><div>a</div></div><div class="card">{links}</div>'), ("/article-2", "<p>too short")]
    media = [("/media/x.png", 200, "image/png"), ("/other/media/x.png", 200, "image/png"), ("/media/gone.png", 404, None), ("/media/clip", 200, "video/mp4")]
    answer = {"site": "s", "method": "HEAD", "fetched_at": at(0), "recorded_at": at(0)}
    inputs = {
        "captures": [(i, "s", f"http://s{u}", at(i), 200, html) for i, (u, html) in enumerate(pages)],
        "responses": [answer | {"url": f"http://s{u}", "final_url": f"http://s{u}", "status": status, "content_type": kind} for u, status, kind in media],
        "crawl_hosts": [("s", "s", at(0))],
        "ignore_rules": [],
        "saved_files": [],
    }
    for name, rows in inputs.items():
        table(name, rows).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    out = tmp_path / "out"
    got = rows_of(offline_article_copy(spark, str(tmp_path / "in"), str(out)), "path", "written")
    assert got == {("s/raw/article-1.html", True), ("s/raw/article-2.html", False)}
    html = (out / "site/s/raw/article-1.html").read_text()
    local = {posixpath.normpath(f"s/raw/{href}") for href in re.findall(r'<a href="(\.[^"]*)"', html)}
    planned = {p for (p,) in rows_of(spark.read.parquet(str(out / "media_plan")).filter("state is null"), "path")}
    assert local == planned == {"media/x.png", "media/clip.mp4"}
    assert 'href="/other/media/x.png"' in html and 'href="http://off.example/media/y.png"' in html
