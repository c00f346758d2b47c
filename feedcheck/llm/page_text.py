"""Main text of web pages by wrapper induction.

Pages of one host share a template. The trees of all its pages are laid over each other from the root
down, where elements with equal names correspond, and the texts at each path are counted. A text that
most pages with this path have belongs to the template; where texts vary is a slot.
The template's places go to all pages of the host, and a page's text is what its own slots hold,
less the parts that HTML itself marks as navigation, notes, forms or comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.url_rules import host_of
from feedcheck.sources.sinks import materialize

#: Pages that must agree on a text before it counts as the template's, and their share of those with its path.
MIN_AGREEING, AGREEING = 3, 0.75
#: Share of a host's text from which on its pages are taken for copies of each other.
COPIED = 0.9

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HIDDEN = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "canvas", "math"}
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "label"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: Blocks that end an open paragraph, as browsers do.
_ENDS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
           "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ENDS_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that name a part beside the article.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|menu|modal"
    r"|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget)(?:$|[\s_-])", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    """An element: its tag, its name in paths, its blocks of text and its children."""

    __slots__ = ("tag", "name", "beside", "children")

    def __init__(self, tag: str, name: str = "", beside: bool = False):
        self.tag, self.name, self.beside = tag, name, beside
        self.children: list[Node | str] = []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS_P and any(x.tag == "p" for x in self.open):
            self.handle_endtag("p")
        if self.open[-1].tag in _ENDS_SAME.get(tag, ()):
            self.open.pop()
        own = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        called = " ".join(own.get(k, "") for k in ("class", "id", "role"))
        # An article or main part stays, whatever it is called.
        beside = (tag in _HIDDEN or tag in _ASIDE or "hidden" in own
                  or tag not in ("html", "body", "main", "article", "p") and bool(_BESIDE.search(called)))
        node = Node(tag, f"{tag}.{own.get('class', '')}", beside)
        self.open[-1].children.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in _HIDDEN:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in ("article", "main", "section", "div", "nav", "footer", "aside", "td") and tag in _INLINE | {"p"}:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    """Tree of a page; any text gives one, however broken its markup."""
    tree = _Tree()
    # A tag that the page's end cuts off is no text.
    tree.feed(re.sub(r"<[A-Za-z/!][^<>]*\Z", "", html))
    tree.close()
    return tree.root


def blocks(root: Node) -> list[tuple[str, str]]:
    """Path and text of each block outside the parts beside the article, in page order."""
    out: list[tuple[str, str]] = []
    text: list[str] = []

    def close(path: str) -> None:
        joined = _SPACE.sub(" ", "".join(text)).strip()
        text.clear()
        if joined:
            out.append((path, joined))

    stack: list = [(root, "html", iter(root.children))]
    while stack:
        node, path, children = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if node.tag not in _INLINE:
                close(path)
        elif isinstance(child, str):
            text.append(child)
        elif child.beside:
            if child.tag not in _INLINE and child.tag not in _HIDDEN:
                close(path)
        else:
            if child.tag not in _INLINE:
                close(path)
            stack.append((child, path if child.tag in _INLINE else f"{path}/{child.name}", iter(child.children)))
    close("html")
    return out


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def places(html: str) -> list[tuple[int, int, int]]:
    """Different places of a page: hash of the path, hash of path and text, and the text's length.

    Each path is there once more with its own hash for both and no length, and the page itself as 0, 0 and all lengths.
    """
    found = {(_hash(path), _hash(path, text), len(text)) for path, text in blocks(parse(html))}
    return sorted(found | {(path, path, 0) for path, _, _ in found} | {(0, 0, sum(x for _, _, x in found))})


def _is_shared(n, pages):
    """Whether a text on ``n`` of the ``pages`` that have its path belongs to the template; numbers or columns."""
    return (n >= MIN_AGREEING) & (n >= AGREEING * pages)


def _tells_apart(shared, total):
    """Whether pages differ enough: those that share nearly all text are copies of one article, which show no template."""
    return shared < COPIED * total


def induce_template(pages: list[str]) -> list[int]:
    """The template of some pages at hand, as hashes of its places: what ``learn_templates`` finds for a host with these pages."""
    n, size = Counter(), Counter()
    for page in {tuple(places(x)) for x in pages}:
        for path, place, length in page:
            n[path, place] += 1
            size[path, place] += length
    shared = [x for x in n if x[0] != x[1] and _is_shared(n[x], n[x[0], x[0]])]
    return sorted(x[1] for x in shared) if _tells_apart(sum(size[x] for x in shared), size[0, 0]) else []


def learn_templates(pages: DataFrame, html: str, host: Column) -> DataFrame:
    """``host, template`` for every host with a template: hashes of its places, counted over all pages that differ."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [places(x.as_py()) for x in batch["html"]]
            rows = np.array([x for page in found for x in page], np.int64).reshape(-1, 3)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.record_batch({"host": batch["host"], "places": pa.ListArray.from_arrays(
                ends, pa.StructArray.from_arrays([pa.array(x) for x in rows.T], ["path", "place", "size"]))})

    # Pages with the same texts at the same paths count once.
    found = pages.select(host.alias("host"), F.col(html).alias("html")).where("html IS NOT NULL").mapInArrow(
        find, "host string, places array<struct<path: long, place: long, size: long>>").distinct()
    counts = materialize(found.select("host", F.inline("places")).groupBy("host", "path", "place")
                         .agg(F.count("*").alias("n"), F.sum("size").alias("size")).where(F.col("n") >= MIN_AGREEING))
    paths = counts.where("path = place AND path != 0").select("host", "path", F.col("n").alias("pages"))
    shared = counts.where("path != place").join(paths, ["host", "path"]).where(_is_shared(F.col("n"), F.col("pages")))
    total = counts.where("path = 0 AND place = 0").select("host", F.col("size").alias("total"))
    return (shared.groupBy("host").agg(F.collect_list("place").alias("template"), F.sum("size").alias("shared"))
            .join(total, "host").where(_tells_apart(F.col("shared"), F.col("total"))).select("host", "template"))


def main_text(html: str, template: set[int] = frozenset()) -> str:
    """Blocks of a page that its host's template doesn't have, two line breaks between them.

    On a page without any of the template, article and main elements tell what belongs to the text, if there are any.
    """
    found = blocks(parse(html))
    own = [x for x in found if _hash(*x) not in template] if template else found
    if len(own) == len(found):
        own = [x for x in found if "/article." in x[0] or "/main." in x[0]] or found
    return "\n\n".join(text for _, text in own)


def text_of(html: Column | str, template: Column | str) -> Column:
    """Main text of each page; empty for null and for pages without text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", frozenset(t.as_py() or ())) for x, t in zip(pages, templates)],
                        pa.string())

    return extract(html, template)


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with their main ``text``: blocks in page order, two line breaks between them.

    Character references are decoded and white space within a block becomes one space. A host with
    fewer than ``MIN_AGREEING`` different pages has no template; its pages go by their markup alone.
    Null html gives empty text. A column named ``text`` is replaced.
    """
    templates = materialize(learn_templates(pages, html, host_of(F.col(url))))
    return (pages.withColumn("_host", host_of(F.col(url)))
            .join(templates.select(F.col("host").alias("_host"), F.col("template").alias("_template")), "_host", "left")
            .withColumn("text", text_of(html, "_template")).drop("_host", "_template"))
