"""Main text of web pages, by agreement among the pages of a host.

Every page is parsed once and its containers are scored by the running text they hold.  From the best
one the search goes up to the element that holds the whole article, which votes for its path, written as
tags and classes without numbers, so that pages of one template vote alike.  The votes of a host are counted in Spark, and each page is then read again along the
host's winning path.  A page that a scoring rule would misjudge on its own follows the others.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.tables import WorkTables, schema_of

#: Elements whose content is not markup, and elements without content.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that never belong to the article.
OUTSIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object"} | RAW
#: Words in a class, id or role that mark such parts.
OUTSIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer header login menu modal nav navbar navigation newsletter notice popup promo related reply replies share sidebar signup social sponsored subscribe widget".split())
#: Words before them that say where on the page such a part is.
PLACES = {"site", "page", "main", "global", "top", "bottom"}
#: Elements whose text can be an article, and elements that start a block of text.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td"}
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th figure figcaption address details summary hr br".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Characters of unlinked text from which a container without a heading counts as running text.
RUNNING_CHARS = 40
#: An opening tag of these ends an open element of the same kind, whose closing tag may be missing.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: A quote only opens a value directly after an equals sign; elsewhere it is a character like any other.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LETTERS = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Container:
    """An element that may hold the article: its path, and its blocks as (number, text) pairs."""

    path: str
    parent: Container | None
    tag: str = ""
    score: float = 0.0
    headed: bool = False
    texts: list[tuple[int, str]] = field(default_factory=list)


@dataclass
class _Open:
    tag: str
    container: Container
    outside: bool
    linked: bool


def _names_outside(attributes: str) -> bool:
    """Whether a class, id or role is, or starts with, a word for parts outside the article.

    ``comments-list`` and ``site-footer`` do; ``no-comments`` and ``has-sidebar`` don't.
    """
    for mark in _MARK.findall(attributes):
        for name in next(filter(None, mark), "").lower().split():
            words = _LETTERS.findall(name)
            if len(words) > 1 and words[0] in PLACES:
                del words[0]
            if words and words[0] in OUTSIDE_WORDS:
                return True
    return False


def parse(page: str) -> list[Container]:
    """Containers of a page in order of appearance, the page itself first.

    Text in parts outside the article is left out.  Unclosed and misnested elements are closed where
    their parent ends.
    """
    root = Container("", None)
    containers, stack = [root], [_Open("", root, False, False)]
    position, block = 0, 0

    def add(text: str) -> None:
        top = stack[-1]
        if top.outside or not text:
            return
        top.container.texts.append((block, text))
        if not top.linked and (length := len(text.strip())):
            top.container.score += length
            top.container.headed |= top.tag in HEADINGS

    while found := _TAG.search(page, position):
        add(page[position : found.start()])
        position = found.end()
        closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            block += 1
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in CONTAINERS and tag not in CONTAINERS:
                    break
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag in SELF_CLOSING or tag in BLOCKS:
            # A new block ends an open paragraph; a new item ends an open item of its list.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag and tag in SELF_CLOSING or stack[depth].tag == "p":
                    del stack[depth:]
                    break
                if stack[depth].tag in CONTAINERS | {"ul", "ol", "dl", "table"}:
                    break
        top = stack[-1]
        marks = [_LETTERS.findall(next(filter(None, m), "").lower()) for m in _MARK.findall(attributes)] if attributes else []
        container = top.container
        # Classes of the page and its article describe the layout; an article within an article can be a comment.
        named = tag not in ("html", "body", "main") and not (tag == "article" and all(x.tag != "article" for x in stack))
        outside = tag != "main" and (top.outside or tag in OUTSIDE or named and bool(marks) and _names_outside(attributes))
        if tag in CONTAINERS and not outside:
            names = "".join(f".{'-'.join(words)}" for words in marks if words)
            container = Container(f"{container.path}/{tag}{names}", container, tag)
            containers.append(container)
        stack.append(_Open(tag, container, outside, top.linked or tag == "a"))
    add(page[position:])
    return containers


def _upwards(container: Container) -> list[Container]:
    line = [container]
    while line[-1].parent is not None:
        line.append(line[-1].parent)
    return line


def best_path(containers: list[Container]) -> str:
    """Path of the element that holds the whole article.

    The search starts at the container with most running text, where what a container holds counts half
    for each step further up.  An ``article`` or ``main`` around it is taken whole.  From there it goes
    up as long as that adds running text: within ``main`` if there is one, else to other articles if it
    is in an article, else to anything on the page.
    """
    scores: Counter[int] = Counter()
    for c in containers:
        share, at = c.score, c
        while at is not None and share:
            scores[id(at)] += share
            share, at = share / 2, at.parent
    line = _upwards(max(containers, key=lambda c: scores[id(c)]))
    # The outermost of each kind: an article can hold others.
    article, main = (next((c for c in reversed(line) if c.tag == tag), None) for tag in ("article", "main"))
    whole = _upwards(article or main or line[0])
    for c in containers:
        if c.headed or c.score >= RUNNING_CHARS:
            around = _upwards(c)
            if main is not None and main not in around or main is None and article is not None and all(x.tag != "article" for x in around):
                continue
            held = {id(x) for x in around}
            whole = whole[next(i for i, x in enumerate(whole) if id(x) in held) :]
    return whole[0].path


def text_along(containers: list[Container], path: str) -> str:
    """Text of the container on ``path`` with most running text, one line per block, in page order.

    Elements without a class share their path, a menu with an article for instance.
    """
    held = {id(c): c.score for c in containers}
    for c in reversed(containers):
        if c.parent is not None:
            held[id(c.parent)] += held[id(c)]
    inside = {id(max((c for c in containers if c.path == path), key=lambda c: held[id(c)]))}
    blocks: dict[int, list[str]] = {}
    for c in containers:
        if id(c) in inside or id(c.parent) in inside:
            inside.add(id(c))
            for number, text in c.texts:
                blocks.setdefault(number, []).append(text)
    lines = (" ".join(html_lib.unescape("".join(blocks[n])).split()) for n in sorted(blocks))
    return "\n".join(line for line in lines if line)


def host_of(url_col: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page: id, url, ``text`` and ``path``, where in the page it was found.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left
    out where their element or the name of its class, id or role says what they are.  Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line feeds.  A page without a container on the host's winning path uses its own best
    one.  A null or empty page has an empty text.  Pages without a host vote together.  Rows stay as
    they are, repeated ones included.
    """
    work = WorkTables(pages.sparkSession, "html-text")
    own = pages.select(F.col(id_col), F.col(url_col), host_of(url_col).alias("host"), F.col(html_col).cast("string").alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                if page.is_valid and page.as_py():
                    votes[host, best_path(parse(page.as_py()))] += 1
            hosts, paths = ([k[i] for k in votes] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.int64())], names=["host", "path", "votes"])
            votes.clear()

    votes = own.select("host", "html").mapInArrow(vote, schema_of([], "host string, path string, votes long")).groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    winners = work.save(votes.withColumn("place", first).where("place = 1").select("host", F.col("path").alias("winner")), "winners")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths = [], []
            for page, winner in zip(batch.column(2), batch.column(3)):
                containers = parse(page.as_py() or "")
                path = winner.as_py()
                if path is None or not any(c.path == path for c in containers):
                    path = best_path(containers)
                texts.append(text_along(containers, path))
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(paths, pa.string())], names=[id_col, url_col, "text", "path"])

    schema = schema_of([pages.schema[id_col], pages.schema[url_col]], "text string, path string")
    return own.join(winners, "host", "left").select(id_col, url_col, "html", "winner").mapInArrow(extract, schema)
