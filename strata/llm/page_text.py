"""Main text of web pages, with the help of a style tree for each site.

Pages of one host are laid over each other: text at the same path of containers
belongs to one node of the site's tree. Where the text of a node hardly varies from page
to page (low entropy), what it repeats is boilerplate and is cut. Copies of a page count once, and
nothing inside an article is cut that way. Elements that
say what they are, such as menus, footers and comment sections, need no such evidence.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.url_rules import host
from strata.session import cut_lineage

#: A node is boilerplate if it is on this many pages of a host and its entropy, from 0 for
#: the same on all pages to 1 for different on each, stays below the limit. Of its texts, those
#: on two pages or more are cut, if that is at least the square root of the node's pages; this also bounds their number.
LEAST_PAGES, LEAST_ENTROPY = 8, 0.35
#: Cut texts, and the nodes they are at, travel to all tasks if there are at most so many (of 8 bytes each), and by a join otherwise.
MOST_BROADCAST = 100_000

_TAG = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
_QUOTED = re.compile(r"""[^>"']*""")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_SKIPPED = {"script", "style", "noscript", "template", "textarea", "title", "select", "button", "svg", "math", "iframe", "object", "audio", "video", "canvas"}
#: Of these, the ones that end with the page if nothing ends them, and those that can't hold one of their own kind.
_RAW, _FLAT = {"script", "style", "textarea"}, {"button", "select", "iframe", "object", "audio", "video", "canvas"}
_CONTAINERS = {"article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "blockquote", "figure", "details", "dialog", "fieldset", "menu"}
_BREAKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "br", "hr", "pre", "address", "figcaption", "summary", "body", "caption"}
_BOILERPLATE = {"nav", "footer", "aside", "form", "dialog", "menu", "fieldset"}
#: Words in classes, ids and roles that tell what a container is for.
_PURPOSES = set("""ad ads advert advertisement adverts banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs
sidebar footer masthead cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login share sharing social
related recommended recommendations comment comments respond reply replies disqus search pagination pager copyright legal disclaimer widget
complementary contentinfo navigation""".split())
#: Of these, the ones whose articles are comments or teasers; the others may be wrapped around the page's own article.
_OTHER_TEXTS = set("""ad ads advert advertisement adverts banner sponsor sponsored promo promotion nav navbar navigation menu sidebar footer related
recommended recommendations comment comments respond reply replies disqus widget complementary contentinfo""".split())
#: Parts of names that only say where a container is, as in "site-footer".
_PLACES = {"site", "page", "main"}
#: Containers nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512
_OPEN, _UNLESS_ARTICLE, _SHUT = range(3)


def _purposes(names: str) -> set[str]:
    """What whole names say a container is for: "cookie-notice" does, "has-sidebar" doesn't."""
    found = set()
    for name in names.split():
        parts = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - _PLACES - {""}
        if parts <= _PURPOSES:
            found |= parts
    return found


def _cut(name: str, attributes: str, in_article: bool) -> tuple[int, str]:
    """Whether a container is no part of an article, by its own account, or only if it holds none; and its style."""
    if name in _BOILERPLATE or name == "header" and not in_article:
        return _UNLESS_ARTICLE if name in ("form", "fieldset", "header") else _SHUT, name
    if not attributes:
        return _OPEN, name
    found = {k.lower(): v.strip("\"'") for k, v in _NAMES.findall(attributes)}
    style = found.get("style", "").replace(" ", "").lower()
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or "display:none" in style or "visibility:hidden" in style:
        return _SHUT, name
    purposes = _purposes(" ".join(found.get(k, "") for k in ("class", "id", "role")))
    return (_SHUT if purposes & _OTHER_TEXTS else _UNLESS_ARTICLE) if purposes else _OPEN, f"{name}.{found.get('class', '')}"


class Tags:
    """The tags of a page in order, each character being looked at a few times at most, however malformed the page is."""

    def __init__(self, page: str):
        self.page, self.quotes, self.endless = page, True, set()

    def _end(self, at: int) -> int:
        """Where the tag that goes on at ``at`` ends: at the first ``>`` outside quotes, unless a quote is never closed."""
        page, start = self.page, at
        while self.quotes:
            at = _QUOTED.match(page, at).end()
            if at == len(page):
                self.quotes = False
            elif page[at] == ">":
                return at
            elif (closing := page.find(page[at], at + 1)) < 0:
                self.quotes = False
            else:
                at = closing + 1
        return page.find(">", start)

    def next(self, at: int) -> tuple[int, int, str, bool, str] | None:
        """Start and end of the next tag, its name (empty for comments and the like), whether it is an end tag, and its attributes."""
        if not (tag := _TAG.search(self.page, at)):
            return None
        if tag[0] == "<!--":
            end = self.page.find("-->", tag.end())
            return tag.start(), end + 3 if end >= 0 else len(self.page), "", False, ""
        end = self._end(tag.end()) if tag[2] else self.page.find(">", tag.end())
        return (tag.start(), end + 1, (tag[2] or "").lower(), bool(tag[1]), self.page[tag.end(): end]) if end >= 0 else None

    def skip(self, name: str, at: int) -> int:
        """Where the element that begins before ``at`` is over. One that nothing ends holds nothing, except for scripts and the like."""
        if name not in self.endless:
            if over := re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>" if name in _FLAT else rf"<(/){name}(?=[\s/>])[^>]*>", re.I).search(self.page, at):
                return over.end() if over[1] else at
            self.endless.add(name)
        return len(self.page) if name in _RAW else at


def page_blocks(page: str) -> list[tuple[str, str, bool]]:
    """The blocks of text outside boilerplate, in page order: path of containers, text, and whether it is in an article.

    Containers that hold the page's article stay, whatever they are called. Where nothing else
    is left, so do those that mostly hold other texts, such as sidebars.
    """
    blocks, words, stack = [], [], []  # stack: name, path, places of the cut containers around, in an article
    top = ("", "", (), False)
    shut, holders, last_resort = set(), set(), set()

    def close():
        if words:
            if text := " ".join(html.unescape("".join(words)).split()):
                blocks.append((top[1], text, top[3], top[2]))
            words.clear()

    at, end, tags, deeper = 0, len(page), Tags(page), 0
    while at < end:
        tag = tags.next(at)
        if (piece := page[at: tag[0] if tag else end]):
            words.append(piece)
        if not tag:
            break
        _, at, name, closes, attributes = tag
        if not name:
            continue
        if name in _SKIPPED:
            if not closes and not attributes.endswith("/"):
                at = tags.skip(name, at)
            continue
        if name in _BREAKS:
            close()
        if name in _CONTAINERS:
            if deeper or not closes and len(stack) == DEEPEST:
                deeper += -1 if closes else 1
            elif not closes:
                cut, style = _cut(name, attributes, top[3])
                own = name == "main" or name == "article" and top[0] != "article" and all(s[0] != "article" for s in stack)
                if own:
                    (last_resort if shut.intersection(top[2]) else holders).update(top[2])
                stack.append(top)
                top = (name, f"{top[1]}>{style}", (*top[2], at) if cut and not own else top[2], top[3] or name in ("article", "main"))
                if cut == _SHUT and not own:
                    shut.add(at)
            elif name == top[0] or any(name == s[0] for s in stack):
                while top[0] != name:
                    top = stack.pop()
                top = stack.pop()
    close()
    left = [b[:3] for b in blocks if holders.issuperset(b[3])]
    return left or [b[:3] for b in blocks if (holders | last_resort).issuperset(b[3])]


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _contents(blocks: list[tuple[str, str, bool]]) -> dict[str, int]:
    """A hash of each path outside articles and all text at it."""
    branches: dict[str, list[str]] = {}
    for path, text, inside in blocks:
        if not inside:
            branches.setdefault(path, [path]).append(text)
    return {path: _key("\n".join(texts)) for path, texts in branches.items()}


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, nodes, contents, copies = [], [], [], []
        for name, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks = page_blocks(page or "")
            whole = _key("\n".join(text for _, text, _ in blocks))
            for path, content in _contents(blocks).items():
                hosts.append(name)
                nodes.append(_key(path))
                contents.append(content)
                copies.append(whole)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(nodes, pa.int64()), pa.array(contents, pa.int64()), pa.array(copies, pa.int64())],
                                          names=["host", "node", "content", "page"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, cut in zip(batch.column("html").to_pylist(), batch.column("cut").to_pylist()):
            blocks = page_blocks(page or "")
            if any(inside for _, _, inside in blocks):
                blocks = [b for b in blocks if b[2]]
            elif cut:
                cut, contents = set(cut), _contents(blocks)
                blocks = [b for b in blocks if contents[b[0]] not in cut]
            out.append("\n".join(text for _, text, _ in blocks))
        keep = [k for k, name in enumerate(batch.schema.names) if name not in ("html", "host", "cut")]
        yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in keep], pa.array(out, pa.string())], names=[*[batch.schema.names[k] for k in keep], "text"])


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Replace the HTML of each page by ``text``: its article, one line for each block.

    Where a page marks its article, only text inside counts, and else all that isn't
    boilerplate. Character references are decoded and white space within a block is one space.
    A null or empty page gives an empty text. Pages without a host form a site together.
    Every row is kept, repeated pages too. Columns called ``text``, ``host`` or ``cut`` are replaced or dropped.
    """
    pages = pages.drop("text", "host", "cut").withColumn("host", host(F.col(url_column))).withColumnRenamed(html_column, "html")
    found = pages.select("host", "html").mapInArrow(_nodes, "host string, node long, content long, page long").distinct()
    counts = cut_lineage(found.groupBy("host", "node", "content").agg(F.count("*").alias("n")))
    nodes = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
    entropy = 1 - F.col("same") / (F.col("pages") * F.log("pages"))
    nodes = cut_lineage(nodes.where(F.col("pages") >= LEAST_PAGES).where(entropy < LEAST_ENTROPY).select("host", "node", "pages"))
    nodes = F.broadcast(nodes) if nodes.count() <= MOST_BROADCAST else nodes
    repeated = counts.where("n > 1").join(nodes, ["host", "node"]).where("n * n >= pages")
    low = cut_lineage(repeated.groupBy("host").agg(F.collect_set("content").alias("cut")))
    many = low.agg(F.sum(F.size("cut"))).first()[0] or 0
    pages = pages.join(F.broadcast(low) if many <= MOST_BROADCAST else low, "host", "left")
    schema = pages.drop("html", "host", "cut").withColumn("text", F.lit("")).schema
    return pages.mapInArrow(_texts, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in code points."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
