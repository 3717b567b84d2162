"""Reading WARC files."""

from __future__ import annotations

import gzip

from conftest import at, rows_of
from sitelens.sources.web_archive import read_web_archives


def record(kind, name, url, minute, content=b"", **more):
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Target-URI": url, "WARC-Date": at(minute).isoformat() + "Z"} | {k.replace("_", "-"): v for k, v in more.items()}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def answer(body, extra=""):
    return f"HTTP/1.1 200 OK\r\n{extra}\r\n".encode() + body


def test_pages_return_unchanged(spark, tmp_path):
    # Made-up pages, among them some that hold the text by which files are cut.
    html = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nWARC/1.\n"
    packed = gzip.compress(b"packed")
    chunks = b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
    files = {
        "s/1": [
            record("warcinfo", "i", "", 0, b"format: WARC/1.1"), record("request", "q", "http://s/", 0, b"GET /"),
            record("response", "1", "http://s/WARC/1.0", 1, answer(html.encode())), record("revisit", "2", "http://s/WARC/1.0", 2, WARC_Refers_To="<1>"),
            record("response", "3", "http://s/latin", 3, answer("é".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1\r\n")),
            record("response", "4", "http://s/empty", 4, answer(b"")), record("response", "5", "http://s/image", 5, answer(b"\x89PNG", "Content-Type: image/png\r\n")),
        ],
        "s/2": [
            record("revisit", "6", "http://s/latin", 6, **{"WARC_Refers_To_Target_URI": "http://s/latin", "WARC_Refers_To_Date": at(3).isoformat() + "Z"}),
            record("response", "7", "http://s/gz", 7, answer(packed, "Content-Encoding: gzip\r\n")), record("response", "8", "http://s/chunks", 8, answer(chunks, "Transfer-Encoding: chunked\r\n")),
            record("response", "9", "http://s/cut", 9, answer(b"cut short"))[:-12],
        ],
        "t+u/1": [record("revisit", "1b", "http://t/", 1, WARC_Refers_To="<1>")],
    }
    for name, records in files.items():
        path = tmp_path / "in" / f"{name}.warc.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(map(gzip.compress, records)))
    got = rows_of(read_web_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")), "site", "url", "fetched_at", "html")
    want = [("WARC/1.0", 1, html), ("WARC/1.0", 2, html), ("latin", 3, "é"), ("empty", 4, ""), ("image", 5, None), ("latin", 6, "é"), ("gz", 7, "packed"), ("chunks", 8, "abcde")]
    assert got == {("s", f"http://s/{u}", at(m), h) for u, m, h in want} | {("t+u", "http://t/", at(1), None)}
