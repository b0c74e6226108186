"""The main text of web pages, found where most pages of the same host have theirs.

A page's text blocks are weighed in the containers around them. The page votes for the
smallest container that holds most of its running text, by its path of tags and classes with
digits left out. Spark adds up the votes for each host. Then every page is read from the
container with the most votes that it has, so a page with little text or long comments is still
read where its host puts the article. Pages without a known host follow their own vote.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from listenlake.llm.stage import stage
from listenlake.llm.text import add_text_columns, texts_of
from listenlake.sources.tables import table_path

HELD_SHARE = 0.6  # of a page's running text that the container it votes for must hold
LEAST_VOTES = 0.05  # of a host's votes for a path to count, so a host has at most twenty
BROADCAST_BYTES = 64 << 20

# A comment, a tag with its name and attributes, or another declaration. Unclosed ones reach the end.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*(?:>|\Z))|[!?/][^>]*(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content is not text of the page.
_SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "select", "textarea", "button"}
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}  # only their own end tag ends them
_BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog"}
_VOTED = {"body", "main", "article", "section", "div", "td", "center"}
_CONTAINERS = {"html", "table", "header", "ul", "ol"} | _VOTED | _BOILERPLATE | _SKIPPED
_BLOCKS = _CONTAINERS | {"p", "li", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "dl", "dt", "dd", "tr", "th", "tbody", "thead",
                         "tfoot", "figcaption", "hr", "address", "details", "summary", "caption", "fieldset"}
# Words in class names and ids of what surrounds an article.
_NOISE = {"ad", "ads", "advert", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "sidebar",
          "comment", "comments", "disqus", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe",
          "share", "sharing", "social", "related", "recommended", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs",
          "footer", "pagination", "widget", "login", "disclaimer"}
_HEADER = {"header", "masthead", "topbar"}


@dataclass
class Container:
    """An element that can hold an article."""

    parent: int
    step: str = ""  # tag and classes, or the id, without digits
    mark: int = 0  # stands for all steps from the top; equal for equal paths
    skipped: bool = False  # it or one around it is no text of the page
    noise: bool = False  # it or one around it surrounds articles
    article: bool = False  # inside an article
    votes: bool = True
    text: int = 0  # running text in it alone, in characters


@dataclass
class Page:
    containers: list[Container] = field(default_factory=lambda: [Container(-1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)  # the container of each block, and its text


def _words(names: str) -> set[str]:
    """The words of class names and ids, but for names like ``with-sidebar`` that only tell of something else."""
    apart = re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split()
    return {w for name in apart if not re.match(r"(?:with|without|no|has|is)[-_]", name) for w in re.split(r"[^a-z]+", name)}


def _element(parent: Container, at: int, name: str, attributes: str) -> Container:
    of = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    words = _words(f"{of.get('class', '')} {of.get('id', '')} {of.get('role', '')}") if of else set()
    surrounds = name in _BOILERPLATE or bool(words & _NOISE) and name not in ("html", "body", "main")
    if name == "header" or words & _HEADER:
        # The header of an article has its title; that of a page has its name and menus.
        surrounds |= not parent.article and name not in ("html", "body", "main")
    hidden = of.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", of.get("style", "")))
    label = re.sub(r"[\d>]+", "", of.get("class") or of.get("id") or "").lower()
    step = ".".join([name, *sorted(label.split())])
    return Container(at, step, xxhash.xxh64_intdigest(step, parent.mark), parent.skipped or name in _SKIPPED or hidden,
                     parent.noise or surrounds, parent.article or name == "article", name in _VOTED and not parent.article)


def _mark(path: str) -> int:
    """The mark of the container that a path leads to."""
    mark = 0
    for step in path.split(">") if path else []:
        mark = xxhash.xxh64_intdigest(step, mark)
    return mark


def read_page(text: str) -> Page:
    """The containers and text blocks of a page. Unclosed and stray tags are read as browsers roughly do."""
    page = Page()
    open_tags: list[tuple[str, int]] = []  # open containers
    pieces: list[str] = []
    links = linked = at = begin = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            words = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if words:
                page.blocks.append((begin, words))
                page.containers[begin].text += max(0, len(words) - linked)
        linked = 0

    def keep(piece: str) -> None:
        nonlocal linked
        if piece and not page.containers[begin].skipped:
            pieces.append(piece)
            if links:
                linked += len(piece)

    while tag := _TAG.search(text, at):
        keep(text[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close_block()
            if open_tags and open_tags[-1][0] == "head" and name not in _SKIPPED:  # its end tag may be left out
                begin = page.containers[open_tags.pop()[1]].parent
        if name == "br":
            keep(" ")
        elif name == "a":
            links = 0 if tag[1] else 1
        elif name in _CONTAINERS and tag[1]:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if place is not None:
                begin = page.containers[open_tags[place][1]].parent
                del open_tags[place:]
                links = 0
        elif name in _CONTAINERS:
            page.containers.append(_element(page.containers[begin], begin, name, tag[3]))
            begin = len(page.containers) - 1
            open_tags.append((name, begin))
            if name in _RAW:
                end = re.compile(rf"</{name}\b", re.I).search(text, at)
                at = end.start() if end else len(text)
    keep(text[at:])
    close_block()
    return page


def own_path(page: Page) -> str | None:
    """The path of the smallest container with most of the page's running text; None without text.

    An article is not taken apart.
    """
    inside = [0 if c.noise or c.skipped else c.text for c in page.containers]
    for k in range(len(inside) - 1, 0, -1):
        inside[page.containers[k].parent] += inside[k]
    if not inside[0]:
        return None
    # A container comes after the one around it, so the last one that holds enough is the smallest.
    at = max(k for k, n in enumerate(inside) if n >= HELD_SHARE * inside[0] and page.containers[k].votes)
    steps = []
    while at > 0:
        steps.append(page.containers[at].step)
        at = page.containers[at].parent
    return ">".join(reversed(steps))


def article_text(page: Page, paths: list[str]) -> str:
    """The blocks inside all containers of the first path that the page has text in, without what surrounds articles.

    If it has text in none of ``paths``, its own vote counts.
    """
    for path in chain(paths, (own_path(page) for _ in range(1))):
        if path is None:
            break
        mark, chosen = _mark(path), [False] * len(page.containers)
        for k, c in enumerate(page.containers):
            chosen[k] = c.mark == mark or k > 0 and chosen[c.parent]
        blocks = [text for at, text in page.blocks if chosen[at] and not page.containers[at].noise]
        if blocks:
            return "\n".join(blocks)
    return ""


def _host() -> F.Column:
    return F.nullif(F.lower(F.regexp_extract(F.col("__url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): where the pages of each host have their text, most voted first. ``pages`` has ``host`` and ``html``."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter((host, own_path(read_page(text.decode()))) for host, text in zip(
                batch.column("host").to_pylist(), texts_of(batch.column("html"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([host for host, _ in votes], pa.string()), pa.array([path for _, path in votes], pa.string()),
                 pa.array(list(votes.values()), pa.int64())], ["host", "path", "votes"])

    votes = pages.where(F.col("host").isNotNull()).select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    votes = votes.where(F.col("path").isNotNull()).groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    enough = F.col("votes") >= LEAST_VOTES * F.sum("votes").over(Window.partitionBy("host"))
    return votes.withColumn("enough", enough).where("enough").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("votes"), "path")))["path"].alias("paths"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``.

    Blocks are in page order with line feeds between them; white space inside a block is one
    space, and character references are decoded. Menus, page headers, footers, sidebars,
    adverts, notices, forms and comments are left out. Null, empty and text-free pages give ''.
    An existing column ``name`` is replaced.
    """
    kept = [c for c in pages.columns if c.lower() != name.lower()]
    hosted = pages.withColumns({"__url": F.col(f"`{url_col}`"), "__html": F.col(f"`{html_col}`")})
    hosted = hosted.withColumn("__host", _host())
    paths = stage(host_paths(hosted.select(F.col("__host").alias("host"), F.col("__html").alias("html"))), "host-paths")
    paths = paths.select(F.col("host").alias("__host"), F.col("paths").alias("__paths"))
    size = paths.agg(F.sum(F.length(F.concat_ws("", "__paths")) + F.length("__host"))).first()[0] or 0
    # Beyond the bound both sides are shuffled, and Spark splits the pages of a large host.
    joined = hosted.join(F.broadcast(paths) if size <= BROADCAST_BYTES else paths.hint("merge"), "__host", "left")

    def extract(texts: list[bytes], batch: pa.RecordBatch) -> list:
        found = [article_text(read_page(text.decode()), paths or []) for text, paths in zip(texts, batch.column("__paths").to_pylist())]
        return [pa.array(found, pa.string())]

    return add_text_columns(joined, "__html", [StructField("__text", StringType(), False)], lambda: extract).select(
        *[F.col(f"`{c}`") for c in kept], F.col("__text").alias(name))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    found = extract_text(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
