"""Main text of web pages through wrappers inferred per host.

The pages of one host share a template. Aligning their token streams one after another gives a
union-free regular expression of the host's markup: tags that every page has, groups that some leave
out, groups that repeat, and slots where the text differs. The wrapper shows which element holds the
host's articles; each page's text is then read from that element.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.tables import read_table
from civiq.operators.joins import materialize

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</?([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.S)
NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is no markup; it ends at their own closing tag.
RAW = {"script", "style", "textarea", "title", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others start a block of their own.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# Elements that never belong to an article's text.
ASIDE = {"head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "menu", "dialog",
         "button", "select", "textarea", "title", "iframe", "object", "svg", "canvas"}
# Words in class, id or role that mark menus, adverts, notices, reader comments and the like.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "sponsor", "promo", "banner", "nav",
               "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar",
               "aside", "complementary", "contentinfo", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal",
               "comment", "comments", "disqus", "share", "social", "related", "newsletter", "subscribe", "signup",
               "login", "search", "pagination", "widget"}
# Blocks that hold lines of text. One is left out only if a whole name marks it ("advert", not "search-engines").
TEXT_BLOCKS = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption"}
# With one of these in its name, a "header" is the headline part of an article and no page header.
OWN_PARTS = {"entry", "post", "article", "story"}
MAIN = {"article", "main"}
# Opening one of these closes an open one of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
# Characters of a text that wrappers keep, to tell texts that differ between pages.
KEPT_CHARS = 40
# Wrapper paths are broadcast while they stay below this size, else joined by host.
BROADCAST_BYTES = 16 << 20
SALTS = 32


def elements(source: str) -> Iterator[tuple[str, str, object]]:
    """Token stream of a page: ("open", tag, names), ("close", tag, None) and ("text", raw, None)."""
    at = 0
    while found := MARKUP.search(source, at):
        if found.start() > at:
            yield "text", source[at:found.start()], None
        at, tag = found.end(), (found[1] or "").lower()
        if not tag:
            continue
        if source.startswith("</", found.start()):
            yield "close", tag, None
            continue
        yield "open", tag, {n for m in NAMED.finditer(found[2]) for n in (m[2] or m[3] or m[4] or "").lower().split()}
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            yield "close", tag, None
    if at < len(source):
        yield "text", source[at:], None


def marked_aside(tag: str, names: set[str] | None) -> bool:
    """Whether names in class, id or role mark an element that is no part of an article."""
    for name in names or ():
        words = set(re.split(r"[^a-z0-9]+", name))
        if name in ASIDE_NAMES if tag in TEXT_BLOCKS else words & (ASIDE_NAMES - {"header"} if words & OWN_PARTS else ASIDE_NAMES):
            return True
    return False


def leaves(source: str) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """Text of a page outside menus, forms and the like: (path of block elements, block number, raw text)."""
    stack: list[tuple[str, bool]] = []
    path: tuple[str, ...] = ()
    hidden = block = 0
    for kind, value, names in elements(source):
        if kind == "text":
            if not hidden:
                yield path, block, value
            continue
        if value == "br":
            if not hidden:
                yield path, block, " "
            continue
        if value in INLINE and not marked_aside(value, names):
            if kind == "open" or all(t != value or not h for t, h in stack):
                continue
        block += value not in INLINE
        if kind == "open":
            if value in EMPTY:
                continue
            if value in SELF_CLOSING and stack and stack[-1][0] == value:
                hidden -= stack.pop()[1]
                path = path[:-1]
            aside = value in ASIDE or value not in ("html", "body", *MAIN) and marked_aside(value, names)
            stack.append((value, aside))
            hidden += aside
            path += ("main" if "main" in names and value == "div" else value,)
        elif any(t == value for t, _ in stack):
            while True:
                tag, aside = stack.pop()
                hidden -= aside
                path = path[:-1]
                if tag == value:
                    break


def page_wrapper(source: str) -> list:
    """A page as nested [tag, how often, text, characters, children]; text None marks a slot."""
    root = ["", "1", "", 0, []]
    for path, _, raw in leaves(source):
        text = " ".join(html.unescape(raw).split())
        if not text:
            continue
        node = root
        for tag in path:
            # Neighbours with the same tag are one repeated group.
            if not node[4] or node[4][-1][0] != tag:
                node[4].append([tag, "1", "", 0, []])
            node = node[4][-1]
        node[2] = text[:KEPT_CHARS] if node[3] == 0 else None
        node[3] += len(text)
    return root


def align(one: list, other: list) -> list:
    """The wrapper that covers both: mismatches become optional groups, and differing texts slots."""
    children = []
    tags = [c[0] for c in one[4]], [c[0] for c in other[4]]
    for what, a, b, c, d in SequenceMatcher(None, *tags, autojunk=False).get_opcodes():
        if what == "equal":
            children += [align(x, y) for x, y in zip(one[4][a:b], other[4][c:d])]
        else:
            children += [[x[0], {"1": "?", "+": "*"}.get(x[1], x[1]), *x[2:]] for x in one[4][a:b] + other[4][c:d]]
    folded: list = []
    for child in children:
        if folded and folded[-1][0] == child[0]:
            last = align(folded.pop(), child)
            child = [last[0], "*" if "?" in (last[1], child[1]) else "+", *last[2:]]
        folded.append(child)
    often = one[1] if one[1] == other[1] else "*" if {"?", "*"} & {one[1], other[1]} else "+"
    return [one[0], often, one[2] if one[2] == other[2] else None, one[3] + other[3], folded]


def is_template(node: list) -> bool:
    """Whether an element only holds short texts that several pages have alike."""
    own = not node[3] or node[2] is not None and len(node[2]) < min(node[3], KEPT_CHARS)
    return own and all(map(is_template, node[4]))


def article_path(wrapper: list) -> list[str]:
    """Path of the element that holds the articles, then "-tag" for each kind of template text right below it.

    The largest ``article`` or ``main`` is taken; without one, the lowest element that holds all text
    which differs between the host's pages.
    """
    def size(node: list) -> int:
        return node[3] + sum(map(size, node[4]))

    def named(node: list, path: list[str]) -> Iterator[tuple[int, int, list[str]]]:
        for child in node[4]:
            here = [*path, child[0]]
            if child[0] in MAIN:
                yield size(child), len(here), here
            yield from named(child, here)

    if found := max(named(wrapper, []), default=None, key=lambda x: (x[0], x[1], x[2])):
        return found[2]
    node, path = wrapper, []
    while True:
        varying = [c for c in node[4] if not is_template(c)]
        alone = len(varying) == 1 and sum(c[0] == varying[0][0] for c in node[4]) == 1
        if node[3] or not alone or varying[0][0] in (*TEXT_BLOCKS, "ul", "ol", "table"):
            kept = {c[0] for c in varying}
            return path + sorted({f"-{c[0]}" for c in node[4] if c[0] not in kept} if varying else ())
        node, path = varying[0], [*path, varying[0][0]]


def below(found: list[tuple], path: list[str]) -> list[tuple]:
    """The leaves that an article's path (see ``article_path``) selects."""
    tags = [t for t in path if not t.startswith("-")]
    left_out, depth = {t[1:] for t in path if t.startswith("-")}, len(tags)
    return [x for x in found if list(x[0][:depth]) == tags and not left_out.intersection(x[0][depth:depth + 1])]


def extract(source: str | None, path: list[str] | None) -> str:
    """Text of a page below ``path``, one line per block; a page without that element is judged by itself."""
    found = list(leaves(source or ""))
    inside = below(found, path) if path else []
    if not any(x[2].strip() for x in inside):
        inside = below(found, article_path(page_wrapper(source or "")))
    blocks: dict[int, list[str]] = {}
    for _, block, raw in inside:
        blocks.setdefault(block, []).append(raw)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _fold(wrappers: Iterator[tuple[str, str]]) -> dict[str, list]:
    """Align wrappers by host, in a fixed order."""
    merged: dict[str, list] = {}
    for host, text in sorted(wrappers):
        new = json.loads(text)
        merged[host] = align(merged[host], new) if host in merged else new
    return merged


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged: dict[str, list] = {}
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = page_wrapper(source or "")
            merged[host] = align(merged[host], page) if host in merged else page
        yield pa.RecordBatch.from_arrays(
            [pa.array(merged.keys(), pa.string()), pa.array([json.dumps(w) for w in merged.values()], pa.string())],
            ["host", "wrapper"])


def _merge(group: pa.Table) -> pa.Table:
    merged = _fold(zip(group["host"].to_pylist(), group["wrapper"].to_pylist()))
    return pa.table({"host": pa.array(merged.keys(), pa.string()),
                     "wrapper": pa.array([json.dumps(w) for w in merged.values()], pa.string())})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) over all pages, which need host and html.

    Each task aligns its own pages first. The partial wrappers of a host, whose size follows its
    template and not its pages, meet in two steps, so a host with most pages burdens no single task.
    """
    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(_infer, schema)
    salted = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS)))
    some = salted.groupBy("host", "salt").applyInArrow(_merge, schema)
    return some.groupBy("host").applyInArrow(_merge, schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [article_path(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.list_(pa.string()))], ["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(s, p) for s, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page, with its article's blocks as lines.

    Character references are decoded and white space within a block is one space. Null and empty pages,
    and pages without an article, get an empty text. Pages without a URL share the host "".
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    paths = materialize(infer_wrappers(pages).mapInArrow(_paths, "host string, path array<string>"), "wrappers")
    size = paths.agg(F.sum(F.length("host") + F.length(F.array_join("path", "/")) + 64)).first()[0] or 0
    known = pages.join(F.broadcast(paths) if size <= BROADCAST_BYTES else paths, "host", "left")
    id_type = pages.schema["page_id"].dataType.simpleString()
    return (known.select("page_id", "url", "html", "path").mapInArrow(_texts, f"page_id {id_type}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return page_texts(read_table(spark, folder, "pages"))
