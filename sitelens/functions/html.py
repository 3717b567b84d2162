"""Per-document HTML helpers used inside Arrow batches.

They run on executors within ``mapInPandas``; Spark partitions and shuffles the
pages, these functions only look at one page at a time.  The standard
library's ``html.parser`` tokenizes leniently: script and style contents are
raw text, comments are not elements, and entities are decoded in text and in
attribute values.  A small tree builder adds the HTML5 rules that matter here:
void elements, implied ends of ``p``, ``li`` and ``a``, and end tags that close
every element opened inside them.
"""

from __future__ import annotations

import re
from html import escape, unescape
from html.entities import html5
from html.parser import HTMLParser
from itertools import islice
from urllib.parse import urljoin

# Elements whose href is a link, then elements whose src is a link.
HREF_TAGS = ("a", "link")
SRC_TAGS = ("audio", "embed", "iframe", "img", "input", "script", "source", "track", "video")

# HTML5 void elements: they never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open p element.
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section "
        "summary table ul dd dt"
    ).split()
)

# Elements at which the search for an open li stops (the special elements of
# HTML5 other than address, div and p).
LI_SCOPE_STOP = frozenset(
    (
        "applet area article aside base basefont bgsound blockquote body br button caption center "
        "col colgroup dd details dir dl dt embed fieldset figcaption figure footer form frame "
        "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input li link listing "
        "main marquee menu meta nav noembed noframes noscript object ol param plaintext pre script "
        "section select source style summary table tbody td template textarea tfoot th thead title "
        "tr track ul wbr xmp"
    ).split()
)

# Elements at which an end tag stops looking for its start tag; parts of tables
# look further up.
SCOPE_STOP = frozenset("applet caption html marquee object table td template th".split())
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
TABLE_SCOPE_STOP = frozenset("html template".split())

# Elements that may appear in head before the body starts.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())


# Elements whose content HTML5 reads as text, not markup (besides script and
# style, which the standard library already treats so).
TEXT_CONTENT_TAGS = frozenset("iframe noembed noframes textarea title xmp".split())


def _first_attrs(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    """Attribute map keeping the first of repeated names; a bare attribute is ''."""
    out: dict[str, str] = {}
    for name, value in attrs:
        if name not in out:
            out[name] = "" if value is None else value
    return out


_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)?""")
_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)(?=(=?))")


def decode_attribute(value: str) -> str:
    """Decode references in an attribute value.

    A name without a semicolon stays as it is before ``=``, a letter or a digit,
    so that ``?a=1&region=2`` is not damaged.
    """

    def one(m: re.Match) -> str:
        name = m[1]
        if name.startswith("#") or name.endswith(";"):
            return unescape(m[0])
        return html5[name] if name in html5 and not m[2] else m[0]

    return _REFERENCE.sub(one, value)


class _PageParser(HTMLParser):
    """The standard parser, with marked sections as comments, attribute values
    decoded as browsers do, and text-only elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def attributes(self, attrs) -> dict[str, str]:
        text = self.get_starttag_text() or ""
        if "&" in text:
            name = re.match(r"<[^\s/>]*", text)
            raw = _ATTRIBUTE.findall(text, name.end())
            if len(raw) == len(attrs):
                attrs = [(n, v if v is None else decode_attribute(r[1:-1] if r[:1] in ("'", '"') else r)) for (n, v), (_, r) in zip(attrs, raw)]
        return _first_attrs(attrs)


class _LinkScanner(_PageParser):
    def __init__(self) -> None:
        super().__init__()
        self.hrefs: list[tuple[str, str]] = []
        self.srcs: list[tuple[str, str]] = []

    def _element(self, tag, attrs):
        if tag in HREF_TAGS or tag in SRC_TAGS:
            amap = self.attributes(attrs)
            if tag in HREF_TAGS and "href" in amap:
                self.hrefs.append((tag, amap["href"]))
            if tag in SRC_TAGS and "src" in amap:
                self.srcs.append((tag, amap["src"]))

    def handle_starttag(self, tag, attrs):
        self._element(tag, attrs)
        if tag in TEXT_CONTENT_TAGS:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)


def extract_links(page_url: str, html: str) -> list[tuple[int, str, str, str, str | None]]:
    """Link occurrences of one page: ``(pos, tag, attr, raw, abs_url)``.

    Every ``href`` of ``a`` and ``link`` comes first, in document order, then
    every ``src`` of the media and script elements.  ``abs_url`` is ``raw``
    resolved against the page URL, fragment kept; NULL if it cannot be parsed.
    """
    scanner = _LinkScanner()
    scanner.feed(html)
    scanner.close()
    out = []
    pos = 0
    for attr, found in (("href", scanner.hrefs), ("src", scanner.srcs)):
        for tag, raw in found:
            pos += 1
            try:
                resolved = urljoin(page_url, raw)
            except ValueError:
                resolved = None
            out.append((pos, tag, attr, raw, resolved))
    return out


class _TextScanner(_PageParser):
    """Title inside head and the text content of body."""

    def __init__(self) -> None:
        super().__init__()
        self.in_body = False
        self.head_done = False
        self.head_elem: str | None = None
        self.title: list[str] | None = None
        self.title_done = False
        self.body: list[str] = []
        self.decoded = False

    def _start_body(self) -> None:
        self.in_body = True
        self.head_done = True
        self.head_elem = None

    def handle_starttag(self, tag, attrs):
        if tag in TEXT_CONTENT_TAGS:
            self.set_cdata_mode(tag)
            self.decoded = tag in ("title", "textarea")
        if self.in_body:
            return
        if tag in ("html", "head"):
            return
        if tag == "body":
            self._start_body()
        elif tag in HEAD_TAGS and self.head_elem is None:
            if tag not in VOID_TAGS:
                self.head_elem = tag
                if tag == "title" and not self.title_done:
                    self.title = []
        elif self.head_elem is None:
            self._start_body()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if not self.in_body and self.head_elem == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in TEXT_CONTENT_TAGS:
            self.decoded = False
        if self.in_body:
            return
        if self.head_elem is not None and tag == self.head_elem:
            if tag == "title" and self.title is not None:
                self.title_done = True
            self.head_elem = None
        elif tag == "head":
            self.head_done = True

    def handle_data(self, data):
        if self.decoded:
            data = unescape(data)
        if self.in_body:
            self.body.append(data)
        elif self.head_elem is not None:
            if self.head_elem == "title" and not self.title_done and self.title is not None:
                self.title.append(data)
        elif data.strip():
            self._start_body()
            self.body.append(data)


def extract_text(html: str) -> tuple[str, str]:
    """``(title, text)`` of one page.

    The title is the stripped text of the first ``title`` in head, ``''`` if
    none.  The text is the body's text content (script and style text
    included), with CR removed, LF turned into a space and the ends stripped.
    """
    scanner = _TextScanner()
    scanner.feed(html)
    scanner.close()
    title = "".join(scanner.title).strip() if scanner.title is not None else ""
    text = "".join(scanner.body).replace("\r", "").replace("\n", " ").strip()
    return title, text


class _ReadableScanner(_TextScanner):
    """Title and body text without the contents of scripts and styles."""

    unread = False

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        self.unread = tag in ("script", "style")

    def handle_endtag(self, tag):
        super().handle_endtag(tag)
        self.unread = False

    def handle_data(self, data):
        if not self.unread:
            super().handle_data(data)


def extract_readable(html: str) -> tuple[str, str]:
    """Title and body text that a reader sees, with a line feed wherever a tag or
    comment stood, so that words on both sides stay apart."""
    scanner = _ReadableScanner()
    scanner.feed(html)
    scanner.close()
    return "\n".join(scanner.title or ()), "\n".join(scanner.body)


def extract_text_in(html: str, tag: str, cls: str | None = None) -> tuple[str, str]:
    """``(title, text)`` with the text of the first ``tag`` element (of class
    ``cls``) instead of the whole body, normalised as in ``extract_text``;
    ``''`` when the page has no such element."""
    title, _ = extract_text(html)
    node = parse_tree(html).find(tag, cls)
    text = "" if node is None else node.text().replace("\r", "").replace("\n", " ").strip()
    return title, text


class Node:
    """Element of the light document tree; children are Nodes or strings."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def iter(self):
        """This element and all descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str, cls: str | None = None, include_self: bool = False):
        for node in self.iter():
            if node is self and not include_self:
                continue
            if node.tag == tag and (cls is None or cls in node.classes()):
                yield node

    def find(self, tag: str, cls: str | None = None):
        return next(self.find_all(tag, cls), None)

    def text(self) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Comment):
                continue
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class Comment(str):
    """A comment kept in the tree so that serialising preserves it."""


class Declaration(Comment):
    """A document type declaration."""


class Raw(str):
    """Markup inserted into the tree as it is, serialised without escaping."""


class _TreeBuilder(_PageParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]

    def _open(self, tag: str) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
        return -1

    def _pop_to(self, index: int) -> None:
        del self.stack[index:]

    def _close_p(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                self._pop_to(i)
                return
            if tag in LI_SCOPE_STOP or tag in ("button",):
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._pop_to(i)
                    break
                if t in LI_SCOPE_STOP and t not in ("address", "div", "p"):
                    break
        if tag == "a":
            i = self._open("a")
            if i > 0:
                self._pop_to(i)
        if tag in CLOSES_P:
            self._close_p()
        parent = self.stack[-1]
        node = Node(tag, self.attributes(attrs), parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        if tag in ("body", "html"):
            stops = frozenset()
        elif tag in TABLE_PARTS:
            stops = TABLE_SCOPE_STOP
        elif tag == "li":
            stops = SCOPE_STOP | {"ol", "ul"}
        elif tag in LI_SCOPE_STOP or tag in ("address", "div", "p"):
            stops = SCOPE_STOP
        else:
            stops = LI_SCOPE_STOP | {"address", "div", "p"}
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return
            if self.stack[i].tag in stops:
                return

    def handle_decl(self, decl):
        self.stack[-1].children.append(Declaration(decl))

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))


class _ContentTreeBuilder(_TreeBuilder):
    """A tree in which the content of text-only elements is text, as in a browser."""

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag in TEXT_CONTENT_TAGS:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        super().handle_startendtag(tag, attrs)
        self.clear_cdata_mode()

    def handle_data(self, data):
        super().handle_data(unescape(data) if self.stack[-1].tag in ("title", "textarea") else data)


def parse_tree(html: str, text_only: bool = False) -> Node:
    """Parse a document into a light tree rooted at a ``#document`` node.

    With ``text_only``, markup inside elements such as ``textarea`` is text.
    """
    builder = _ContentTreeBuilder() if text_only else _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def serialize(node) -> str:
    """HTML text of a node or of a list of nodes, with text re-escaped."""
    out: list[str] = []
    stack = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, Declaration):
            out.append(f"<!{item}>")
        elif isinstance(item, Comment):
            out.append(f"<!--{item}-->")
        elif isinstance(item, Raw):
            out.append(str(item))
        elif isinstance(item, str):
            out.append(escape(item, quote=False))
        elif isinstance(item, list):
            stack.extend(reversed(item))
        elif item.tag == "#document":
            stack.extend(reversed(item.children))
        else:
            attrs = "".join(f' {k}="{escape(v, quote=True)}"' for k, v in item.attrs.items())
            out.append(f"<{item.tag}{attrs}>")
            if item.tag in VOID_TAGS:
                continue
            stack.append(Raw(f"</{item.tag}>"))
            if item.tag in ("script", "style"):
                out.extend(c for c in item.children if isinstance(c, str))
            else:
                stack.extend(reversed(item.children))
    return "".join(out)


def descendant_links(node: Node):
    """``a`` and ``link`` elements inside ``node`` that carry an href."""
    for el in node.iter():
        if el is not node and el.tag in HREF_TAGS and "href" in el.attrs:
            yield el


def block_links(page_url: str, html: str, tag: str, cls: str, blocks: int) -> list[str]:
    """Absolute targets of the links inside the first ``blocks`` elements ``tag`` of
    class ``cls``, each once, without those of ``link`` and ``script`` elements;
    none if the page has fewer such elements."""
    found = list(islice(parse_tree(html, text_only=True).find_all(tag, cls), blocks))
    if len(found) < blocks:
        return []
    targets = {}
    for el in (el for block in found for el in block.iter() if el is not block):
        if el.tag in ("link", "script"):
            continue
        for attr, tags in (("href", HREF_TAGS), ("src", SRC_TAGS)):
            if el.tag in tags and attr in el.attrs:
                try:
                    targets[urljoin(page_url, el.attrs[attr])] = None
                except ValueError:
                    continue
    return list(targets)


def body_content(root: Node) -> list:
    """The elements and texts that lie in the body, or the body element itself.

    A body may start without its tag, at the first text or element that can't
    stand in the head.
    """
    out: list = []
    stack = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, Comment):
            continue
        if isinstance(item, Node) and item.tag in ("#document", "html", "head"):
            stack.extend(reversed(item.children))
        elif out or (item.tag not in HEAD_TAGS if isinstance(item, Node) else item.strip()):
            out.append(item)
    return out


def marked_blocks(html: str) -> tuple[int, dict[str, tuple[int, int]]]:
    """Text characters in the body, and for each class and id in it the number of
    elements that have it and of text characters inside them.

    Keys are ``name.class`` and ``name#id``. White space, comments, scripts and styles
    don't count as text, and text inside nested elements of one key counts once.
    """
    seen = 0
    elements: dict[str, int] = {}
    chars: dict[str, int] = {}
    depth: dict[str, int] = {}
    stack: list = list(reversed(body_content(parse_tree(html, text_only=True))))
    while stack:
        item = stack.pop()
        if isinstance(item, Comment):
            continue
        if isinstance(item, str):
            seen += sum(map(len, item.split()))
        elif isinstance(item, tuple):
            for key in item:
                depth[key] -= 1
                if not depth[key]:
                    chars[key] += seen
        else:
            keys = tuple({f"{item.tag}.{c}" for c in item.classes()} | ({f"{item.tag}#{item.attrs['id']}"} if item.attrs.get("id") else set()))
            for key in keys:
                elements[key] = elements.get(key, 0) + 1
                if not depth.get(key):
                    chars[key] = chars.get(key, 0) - seen
                depth[key] = depth.get(key, 0) + 1
            stack.append(keys)
            if item.tag not in ("script", "style"):
                stack.extend(reversed(item.children))
    return seen, {key: (n, chars[key]) for key, n in elements.items()}
