"""Main text of web pages by consensus on where a host keeps it.

A page's containers are scored by the running text they hold. From the best one
the main text grows outwards for as long as a container adds only more of it,
such as a title or a lead. Each page votes for all containers that hold exactly
this text, under generalised paths (tags with their classes, numbers removed);
Spark adds the votes per host. Pages are then read again by the winning path, so
a page whose own text is short or unusual still follows its host's layout.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptly.session import BROADCAST_ROW_LIMIT, checkpoint
from adoptly.sources.tables import table_path

# Where markup begins: a comment, CDATA, a declaration, or a tag with its name.
_MARKUP = re.compile(r"<(?:(!--)|(!\[CDATA\[)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTE = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:(?=([\"']))|([^\s>]*)))?")
_UNQUOTED = re.compile(r"[^\s>]*")
_RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe")}
# An article's kind: its tag, or a class that says so.
_ARTICLE = re.compile(r"^main(?:\.|$)|article[^ ]*$")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
# Containers nested deeper than this count as part of the one around them, as browsers do.
MAX_DEPTH = 100
# Over how many tasks a host's pages are spread where its path cannot be broadcast.
SALTS = 32

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"article", "body", "center", "div", "dl", "main", "ol", "section", "table", "tbody", "td", "tr", "ul"}
# Elements that never hold main text, and words that name such elements.
BOILERPLATE_TAGS = {"aside", "button", "datalist", "dialog", "footer", "form", "head", "header", "menu", "nav", "object",
                    "select", "svg"}
BOILERPLATE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
                     "comments", "consent", "cookie", "cookies", "disclaimer", "disqus", "footer", "header", "masthead",
                     "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo",
                     "related", "replies", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                     "subscribe", "toolbar", "widget", "widgets"}
# Words that a boilerplate name may have besides; any other word, as in no-sidebar or entry-header, gives it another meaning.
_NEUTRAL_WORDS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "global", "icons", "inner",
                  "item", "items", "links", "list", "main", "post", "posts", "section", "signup", "site", "slot", "top", "unit",
                  "wrap", "wrapper"}
# A header named otherwise, such as post-header, belongs to the text below it.
_SITE_WORDS = {"bar", "global", "main", "site", "top"}
# Whatever their classes say, these hold the page or its main text.
_NEVER_BOILERPLATE = {"article", "body", "html", "main"}
# An article's own header holds its title.
_KEPT_IN_ARTICLE = {"header"}
_TITLES = {"h1"}


class Container:
    """A kind of container (its tag and classes) within the one around it. Containers of one kind in one place are the same."""
    __slots__ = ("around", "kind", "depth", "inner", "article", "in_article")

    def __init__(self, around: Container | None, kind: str):
        self.around, self.kind, self.inner = around, kind, {}
        self.depth: int = around.depth + 1 if around else 0
        self.article = _ARTICLE.search(kind) is not None
        self.in_article: bool = self.article or (around is not None and around.in_article)

    def within(self, kind: str) -> Container:
        if self.depth == MAX_DEPTH:
            return self
        return self.inner.get(kind) or self.inner.setdefault(kind, Container(self, kind))

    def chain(self) -> list[Container]:
        """This container and all around it, from the inside out."""
        found = [self]
        while found[-1].around is not None:
            found.append(found[-1].around)
        return found

    def path(self) -> str:
        return " ".join(c.kind for c in reversed(self.chain()))


@dataclass(frozen=True)
class Block:
    """A text block, the innermost container that holds it, its letters in links and whether it is a title."""
    container: Container
    text: str
    linked: int
    title: bool


@lru_cache(maxsize=10_000)
def _names_boilerplate(name: str) -> bool:
    """Whether a whole class name, id or role stands for boilerplate."""
    words = set(re.split(r"[\W\d_]+", name)) - {""}
    found = words & BOILERPLATE_WORDS
    return bool(found) and words - found <= (_SITE_WORDS if found == {"header"} else _NEUTRAL_WORDS)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and ("hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true"
                                 or _NOT_SHOWN.search(attributes.get("style", "")) is not None)


def _block(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


def read_attributes(page: str, at: int, last_quote: dict[str, int]) -> tuple[dict[str, str], int]:
    """Attributes of a tag by their names in lower case, the first of a name, and the place after the tag.

    A quote that is never closed (none follows at or before ``last_quote``) is a letter of its value.
    """
    found: dict[str, str] = {}
    while (attribute := _ATTRIBUTE.match(page, at)) is not None:
        name, quote, value = attribute.groups()
        at = attribute.end()
        if quote and last_quote[quote] > at:
            end = page.index(quote, at + 1)
            value, at = page[at + 1:end], end + 1
        elif quote:
            value = _UNQUOTED.match(page, at)[0]
            at += len(value)
        found.setdefault(name.lower(), value or "")
    end = page.find(">", at)
    return found, end + 1 if end >= 0 else len(page)


def read_blocks(page: str) -> list[Block]:
    """Text blocks of a page outside boilerplate, in one pass over it. Markup that is cut off at the end of the page holds no text."""
    blocks: list[Block] = []
    stack: list[tuple[str, Container, bool]] = [("", Container(None, "body"), False)]  # tag, container, boilerplate
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    last_quote = {quote: page.rfind(quote) for quote in "\"'"}
    linked = link_depth = at = 0
    title = False

    def flush() -> None:
        nonlocal linked
        if parts and not stack[-1][2] and (text := _block(parts)):
            blocks.append(Block(stack[-1][1], text, linked, title))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not stack[-1][2]:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) * (link_depth > 0)

    def after(mark: str, start: int) -> int:
        end = page.find(mark, start)
        return end + len(mark) if end >= 0 else len(page)

    while (found := _MARKUP.search(page, at)) is not None:
        if found.start() > at:
            add(page[at:found.start()])
        comment, data, declaration, slash, tag = found.groups()
        at = found.end()
        if comment:
            at = after("-->", at - 2)
        elif data:
            end = after("]]>", at)
            add(page[at:end].removesuffix("]]>"))
            at = end
        elif declaration:
            at = after(">", at)
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(slash)
        if page.startswith(">", at):
            attributes, at = {}, at + 1
        else:
            attributes, at = read_attributes(page, at, last_quote)
        if tag in _RAW_END and not closing:
            end = _RAW_END[tag].search(page, at)
            at = after(">", end.end()) if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            link_depth = max(0, link_depth + (-1 if closing else 1))
        if closing:
            if tag in INLINE:
                # Only inline elements that are boilerplate were kept open.
                if stack[-1][0] == tag:
                    flush()
                    stack.pop()
                    still_open[tag] -= 1
                continue
            flush()
            title = False
            while still_open[tag]:
                name = stack.pop()[0]
                still_open[name] -= 1
                if name == tag:
                    break
            continue
        if stack[-1][0] == "p" and tag not in INLINE:
            # The next block ends a paragraph that was left open.
            flush()
            stack.pop()
            still_open["p"] -= 1
        names = " ".join(attributes.get(a, "") for a in ("class", "id", "role")).lower().split() if attributes else []
        _, container, dropped = stack[-1]
        own = _KEPT_IN_ARTICLE if container.in_article else ()
        drop = tag not in _NEVER_BOILERPLATE and any(_names_boilerplate(n) for n in names if n not in own)
        drop = drop or (tag not in ("html", "body") and _is_hidden(attributes))
        if tag in INLINE and not drop:
            continue
        if tag not in INLINE:
            flush()
            title = tag in _TITLES
        if tag in VOID:
            continue
        drop = drop or (tag in BOILERPLATE_TAGS and tag not in own)
        if tag in CONTAINERS and tag != "body":
            container = container.within(".".join([tag, *sorted(filter(None, (re.sub(r"\d+", "", n) for n in names)))]))
        if tag in CONTAINERS or drop or tag in BOILERPLATE_TAGS:
            if tag in INLINE:
                flush()
            stack.append((tag, container, dropped or drop))
            still_open[tag] += 1
    if at < len(page):
        add(page[at:])
    flush()
    return blocks


def best_container(blocks: list[Block]) -> tuple[Container, float] | None:
    """The container with most running text, counted fully near the text and less the further up it lies."""
    own: dict[Container, float] = {}
    for b in blocks:
        own[b.container] = own.get(b.container, 0.0) + max(0, len(b.text) - 2 * b.linked)
    scores: dict[Container, float] = {}
    for inner, weight in own.items():
        for up, container in enumerate(inner.chain()):
            scores[container] = scores.get(container, 0.0) + weight * 0.9 ** up
    return max(scores.items(), key=lambda s: (s[1], s[0].depth, s[0].kind)) if scores else None


def main_containers(blocks: list[Block]) -> tuple[list[Container], float]:
    """All containers that hold exactly the page's main text, from the inside out, and the score of the best one.

    A container around the best one adds only main text if nothing new is mostly
    links and all of it is a title, stands in the container itself or, in an
    article, in any part of it.
    """
    if (best := best_container(blocks)) is None:
        return [], 0.0
    chain = best[0].chain()
    # For every container the first one of the chain that holds it.
    holds = {c: place for place, c in enumerate(chain)}
    new: list[list[Block]] = [[] for _ in chain]
    for b in blocks:
        container, passed = b.container, []
        while container not in holds:
            passed.append(container)
            container = container.around
        holds.update(dict.fromkeys(passed, holds[container]))
        new[holds[container]].append(b)
    held = [chain[0]]
    for outer, added in zip(chain[1:], new[1:]):
        if any(2 * b.linked > len(b.text) or not (b.title or b.container is outer or outer.article) for b in added):
            break
        if added:
            held = []
        held.append(outer)
    return held, best[1]


def text_within(blocks: list[Block], path: str | None) -> list[str]:
    """The text of all blocks in the container at ``path``; none if the page has no such container."""
    inside: dict[Container | None, bool] = {None: False}
    texts = []
    for b in blocks:
        container, passed = b.container, []
        while container not in inside:
            passed.append(container)
            if container.path() == path:
                inside[container] = True
                break
            container = container.around
        inside.update(dict.fromkeys(passed, inside[container]))
        if inside[b.container]:
            texts.append(b.text)
    return texts


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], float] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            held, score = main_containers(read_blocks(page.as_py() or ""))
            for container in held:
                # Each page has one vote for a container, a little more for more text.
                vote = host, container.path()
                votes[vote] = votes.get(vote, 0.0) + 1 + min(1.0, score / 10_000)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                                          pa.array(list(votes.values()), pa.float64())], names=["host", "path", "votes"])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, path in zip(batch.column("html"), batch.column("path").to_pylist()):
            blocks = read_blocks(page.as_py() or "")
            inside = text_within(blocks, path)
            if not inside and (own := main_containers(blocks)[0]):
                inside = text_within(blocks, own[0].path())
            texts.append("\n".join(inside))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])


def _with_path(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Add to each page its host's path. Pages are not shuffled unless there are too many hosts to broadcast; then a host is spread over salts."""
    if winners.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(winners), "host", "left")
    salted = winners.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"], "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text (blocks in page order, one per line) and
    n_chars. A null or empty page has an empty text; a page that lacks its
    host's winning container uses its own best one; pages without a host vote
    together; rows that repeat an id are extracted each; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    votes = (rows.select("host", "html").mapInArrow(_vote, "host string, path string, votes double")
             .groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    # Of containers with equal votes the innermost wins; its path is the longest.
    winners = checkpoint(votes.groupBy("host").agg(F.max(F.struct(F.round("votes", 6), F.length("path"), "path")).alias("best"))
                         .select("host", "best.path"))
    return (_with_path(rows, winners).select("page_id", "url", "html", "path")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
