"""Main text of web pages, with each site's template removed.

Every page becomes a tree of elements, and every element's subtree gets a
digest of its tags, attributes and text.  Spark counts, per host, the
different page contents in which each digest occurs, so copies of a page
count once; subtrees that recur on many pages of a host are its template and
are deleted, as are elements that never hold an article's text, such as
menus, forms and reader comments.  Texts and lists between a page's own
blocks stay, as articles share headings and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.batches import in_small_batches
from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

LEAST_PAGES = 3
PAGE = ["_page", "_page2"]
# Deeper elements are read as part of the one around them, as browsers do.
DEEPEST = 400
# Beside single blocks of text, these stay between an article's own blocks even if other pages have them too.
LISTS = {"ul", "ol", "dl", "table"}

TAG_START = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
# Elements whose content is raw text that is never shown.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
BLOCK_TEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption".split())
NEVER = set("head nav header footer aside form button select option dialog menu object canvas audio video".split())
# Words that name what isn't the article, where they make up a whole class or id ...
ASIDE = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promos promotion "
    "related replies reply search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
# ... alone or with these.
NEUTRAL = set("area bar bottom box block container form global left links list inner main outer page posts primary right secondary section site top wrap wrapper".split())
MAIN = re.compile(r"(?:^|\s)(?:main|article)(?:$|\s)", re.I)
# An open element ends where one of these begins.
CLOSED_BY = {
    "p": set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass(slots=True)
class Node:
    tag: str
    marks: str = ""
    hidden: bool = False
    aside: bool = False
    children: list = field(default_factory=list)  # nodes and strings, in page order


def _tag_end(page: str, at: int, last: dict[str, int]) -> int:
    """Where the tag that began before ``at`` ends: the next ``>`` outside of quotes.

    ``last`` holds the last place of each quote and of ``>``, so a page full
    of unclosed tags is read once.  A quote that never closes is ignored.
    """
    while True:
        end = page.find(">", at)
        quotes = [k for k in (page.find(q, at, end) for q in "\"'") if k >= 0]
        if not quotes:
            return end
        opened = min(quotes)
        quote = page[opened]
        closed = page.find(quote, opened + 1) if opened < last[quote] else -1
        if closed < 0 or closed > last[">"]:
            return end
        at = closed + 1


def _attributes(text: str) -> tuple[str, bool, bool]:
    """Class, id and role in a fixed order, whether the element is hidden, and whether they name it as an aside."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)}
    marks = " ".join(f"{name}={values[name]}" for name in ("class", "id", "role") if name in values)
    hidden = (
        values.get("hidden", "false").lower() != "false"
        or values.get("aria-hidden", "").lower() == "true"
        or bool(NOT_SHOWN.search(values.get("style", "")))
    )
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".lower().split()
    words = [set(re.split("[-_]+", n)) - {""} for n in names]
    return marks, hidden, any(w & ASIDE and w <= ASIDE | NEUTRAL for w in words)


def parse(page: str) -> Node:
    """A page's element tree; unclosed and crossed tags never lose text.

    A tag that the page's end cuts off is markup, not text.
    """
    root = Node("#root")
    open_nodes, at = [root], 0
    last = {c: page.rfind(c) for c in "\"'>"}
    while found := TAG_START.search(page, at):
        if found.start() > at:
            open_nodes[-1].children.append(page[at : found.start()])
        at = found.end()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        if at > last[">"]:
            return root
        end = _tag_end(page, at, last) if found[2] else page.find(">", at)
        attributes, at = page[at:end], end + 1
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    del open_nodes[depth:]
                    break
                # An inline end tag closes nothing beyond its own block.
                if tag in INLINE and open_nodes[depth].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            for depth in range(len(open_nodes) - 1, 0, -1):
                above = open_nodes[depth].tag
                if tag in CLOSED_BY.get(above, ()):
                    del open_nodes[depth:]
                    break
                if above not in INLINE:
                    break
        node = Node(tag, *_attributes(attributes)) if attributes.strip(" /") else Node(tag)
        # Ids of headings and paragraphs name their topic.
        if tag in BLOCK_TEXT and node.aside and "class=" not in node.marks or tag in ("html", "body"):
            node.aside = False
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/") and len(open_nodes) < DEEPEST:
            open_nodes.append(node)
    open_nodes[-1].children.append(page[at:])
    return root


def _never_text(node: Node) -> bool:
    return node.tag in RAW or node.tag in NEVER or node.hidden or node.aside


def _is_main(node: Node) -> bool:
    return node.tag in ("article", "main") or bool(MAIN.search(node.marks.replace("=", " ")))


def _digest(content: str) -> int:
    return int.from_bytes(blake2b(content.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def subtrees(node: Node, in_main: bool, found: list[tuple[Node, int]]) -> tuple[str, bool]:
    """Collect (element, digest) of all subtrees that a site's template may own.

    Gives the element's own content in short and whether it holds the
    article, which is never template.  Inside the article, single
    paragraphs aren't either.
    """
    holds = _is_main(node)
    parts = [f"<{node.tag} {node.marks}>"]
    for child in node.children:
        if isinstance(child, str):
            parts.append(" ".join(child.split()))
        else:
            part, below = subtrees(child, in_main or _is_main(node), found)
            parts.append(part)
            holds |= below
    content = "".join(parts)
    digest = _digest(content)
    if not holds and node.tag not in INLINE and node.tag[0] != "#" and not (in_main and node.tag in BLOCK_TEXT):
        found.append((node, digest))
    return content if len(content) < 100 else str(digest), holds


def _read(node: Node, in_main: bool) -> bool:
    return not _never_text(node) or in_main and node.tag == "header" and not (node.hidden or node.aside)


def _has_text(node: Node, in_main: bool) -> bool:
    return any(
        bool(c.strip()) if isinstance(c, str) else _read(c, in_main) and _has_text(c, in_main) for c in node.children
    )


def _holders(node: Node, in_main: bool) -> Iterator[Node]:
    """The elements below ``node`` that each hold all of its text."""
    while not any(isinstance(c, str) and c.strip() for c in node.children):
        below = [c for c in node.children if not isinstance(c, str) and _read(c, in_main) and _has_text(c, in_main)]
        if len(below) != 1:
            return
        node = below[0]
        yield node


def _within_article(root: Node, recurring: set[int]) -> set[int]:
    """The recurring texts and lists that lie between blocks of the page's own."""
    own, spans = [], []  # places of own text; place and element of recurring texts and lists
    place = 0

    def walk(node: Node) -> None:
        nonlocal place
        for child in node.children:
            place += 1
            if isinstance(child, str):
                if child.strip():
                    own.append(place)
            elif id(child) in recurring:
                if child.tag in BLOCK_TEXT or child.tag in LISTS:
                    spans.append((place, child))
            elif _read(child, True):
                walk(child)

    walk(root)
    kept = [node for at, node in spans if own and own[0] < at < own[-1]]
    for node in kept:  # with all that they hold
        kept += [c for c in node.children if not isinstance(c, str)]
    return {id(node) for node in kept}


def main_text(root: Node, template: set[int]) -> str:
    """The article's blocks, one a line, without the subtrees whose digest is in ``template``.

    A subtree that holds all of the text always stays.
    """
    dropped: set[int] = set()
    if template:
        found: list[tuple[Node, int]] = []
        subtrees(root, False, found)
        dropped = {id(node) for node, digest in found if digest in template}
        dropped -= _within_article(root, dropped)
    blocks: list[list[str]] = [[]]

    def articles(node: Node) -> Iterator[Node]:
        for child in node.children:
            if not isinstance(child, str) and id(child) not in dropped:
                if _is_main(child) and not child.hidden and not child.aside:
                    yield child
                elif not _never_text(child):
                    yield from articles(child)

    def read(node: Node, in_main: bool) -> None:
        for child in node.children:
            if isinstance(child, str):
                blocks[-1].append(child)
            elif id(child) in dropped or not _read(child, in_main):
                continue
            elif child.tag in ("br", "wbr"):
                blocks[-1].append(" " if child.tag == "br" else "")
            elif child.tag in INLINE:
                read(child, in_main)
            else:
                blocks.append([])
                read(child, in_main)
                blocks.append([])

    marked = list(articles(root))
    if dropped and len(marked) < 2:
        dropped -= {id(node) for node in _holders(marked[0] if marked else root, bool(marked))}
    for node in marked or [root]:
        blocks.append([])
        read(node, bool(marked))
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(filter(None, lines))


def _host(url: str) -> Column:
    return F.regexp_replace(F.lower(F.trim(F.coalesce(url, F.lit("")))), r"^[a-z][a-z0-9+.-]*://|[/?#:].*", "")


def _find_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, contents, digests = [], [], []
        for k, page in enumerate(batch.column("html")):
            root = parse(page.as_py() or "")
            found: list[tuple[Node, int]] = []
            subtrees(root, False, found)
            distinct = {digest for _, digest in found}
            rows += [k] * len(distinct)
            contents += [_digest(main_text(root, set()))] * len(distinct)
            digests += distinct
        columns = {name: batch.column(name).take(pa.array(rows, pa.int64())) for name in ("host", *PAGE)}
        yield pa.record_batch(columns | {"content": pa.array(contents, pa.int64()), "digest": pa.array(digests, pa.int64())})


def _keyed(pages: DataFrame) -> DataFrame:
    """``pages`` with their host and two hashes of host and page, which copies share."""
    host = _host("url")
    return pages.withColumns({"host": host, "_page": F.xxhash64(host, "html"), "_page2": F.xxhash64(F.lit(1), host, "html")})


def page_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(_page, _page2, template): digests of the subtrees of each page that recur on its host.

    A subtree recurs when at least ``least_pages`` pages of different text
    hold it, however many pages the host has.  A page gets only the digests
    that it holds itself.
    """
    held = spill(
        in_small_batches(_keyed(pages).select("host", *PAGE, "html")).mapInArrow(
            _find_subtrees, "host string, _page bigint, _page2 bigint, content bigint, digest bigint"
        ),
        "page-subtrees",
    )
    recurring = (
        held.select("host", "digest", "content")
        .distinct()
        .groupBy("host", "digest")
        .agg(F.count(F.lit(1)).alias("pages"))
        .filter(F.col("pages") >= least_pages)
        .select("host", "digest")
    )
    return held.join(recurring, ["host", "digest"]).groupBy(*PAGE).agg(F.collect_set("digest").alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(parse(page.as_py() or ""), set(template.as_py() or ()))
            for page, template in zip(batch.column("html"), batch.column("template"))
        ]
        yield pa.record_batch(
            {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of pages(page_id, url, html).

    Null and empty pages, and pages that are all template, give an empty
    text.  Pages without a URL count as one host.  Repeated rows each get
    their text, and count as one page of the host.  Other columns are ignored.
    """
    templates = spill(page_templates(pages), "page-templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        _keyed(pages.select("page_id", "url", "html"))
        .join(templates, PAGE, "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_extract, f"page_id {kind}, url string, text string")
    )


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
