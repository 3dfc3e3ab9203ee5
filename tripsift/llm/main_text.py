"""The main text of web pages, found by consensus among the pages of a host.

Pages of a host share templates, so the container that holds the article has the
same path of tags and classes on most of them.  Each page scores its containers
by the text in them and votes for the path of the best one.  Spark counts the votes
for every path of a host, and the pages that have it.  A page whose own layout
misleads (a short article beside long comments) follows its siblings: its text is
taken from the path that most pages with that path voted for.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsift.llm.storage import Workspace
from tripsift.llm.words import slices
from tripsift.operators.joins import broadcast_if_bounded

#: Elements without readable text; they go with everything in them.
_SILENT = "script|style|template|noscript|textarea|select|option|button|iframe|object|svg|canvas|audio|video|title"
#: A tag's attributes up to its end or, if the page is cut off, that of the page.  A value in quotes may hold ">".
#: Nothing is read twice, so a damaged tag takes no longer than a whole one.
_ATTRIBUTES = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({_SILENT})\b[^>]*>(?:.*?</\1\s*>|.*\Z)
    |<(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES}
    |<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_CONTAINERS = frozenset("html body main article section div aside nav header footer form table td ul ol dl figure blockquote center".split())
_BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr tr th tbody thead caption figcaption address summary details legend fieldset".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in a class, id or role, that mark what surrounds an article.
_OUTSIDE_TAGS = frozenset("nav footer aside head".split())
_OUTSIDE_WORDS = frozenset(
    """banner nav navbar navigation menu
    breadcrumb breadcrumbs footer sidebar widget widgets notice notices notification alert popup modal overlay newsletter subscribe subscription signup login search share
    sharing social related recommended recommendations complementary contentinfo toolbar pagination pager""".split()
)
#: An article may have sections of its own with these names; there, only lists of links are not its text.
_SECTION_WORDS = frozenset("alert notice notices related recommended recommendations".split())
#: The same for texts that can be longer than the article.
_LONG_OUTSIDE_WORDS = frozenset(
    """comment comments disqus respond replies cookie cookies consent gdpr ad ads advert adverts advertisement advertising
    sponsor sponsored promo promotion""".split()
)
#: Names of these tell how the page is laid out around the article, not what they are.
_NEVER_OUTSIDE = frozenset("html body main article".split())
#: Words that name the article's own container; a header within is the article's, not the page's.
_ARTICLE_WORDS = frozenset("article main post entry content story".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: A container's text counts so much less for the one around it.
_FADE = 0.8


@dataclass
class _Container:
    path: str
    parent: int
    tag: str
    outside: bool
    #: It, or one around it, is named as an article.
    article: bool
    named_article: bool
    #: Its name or tag says that it is outside, which the rest of the page may refute.
    named_outside: bool
    named_long: bool
    #: It lies in an article and has a name that a section of it may have.
    section: bool
    #: Only headings count in the header of an article.
    header: bool
    score: float = 0.0


@dataclass
class Page:
    """Containers of a page, each after the one around it, and its blocks of text in order."""

    containers: list[_Container] = field(default_factory=lambda: [_Container("", -1, "", False, False, False, False, False, False, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def places(self) -> dict[str, list[int]]:
        """For each path, the blocks in containers that have it."""
        found: dict[str, list[int]] = {}
        for place, (i, _) in enumerate(self.blocks):
            while i >= 0:
                found.setdefault(self.containers[i].path, []).append(place)
                i = self.containers[i].parent
        return found

    def article(self) -> tuple[str, bool]:
        """The path of the container with the article, and whether one named as an article was found.

        The container with the best score often lacks the title and the lead, so the
        article is the nearest ``article`` element around it, or else the outermost
        container with such a name.  One that holds another ``article`` element is
        the frame of several texts, not of this one.
        """
        articles = [int(x.tag == "article" and x.score > 0 and not x.outside) for x in self.containers]
        for i in range(len(articles) - 1, 0, -1):
            articles[self.containers[i].parent] += articles[i]
        best = i = max(range(len(articles)), key=lambda i: self.containers[i].score)
        named = False
        while i >= 0:
            container = self.containers[i]
            if container.named_article:
                if articles[i] - (container.tag == "article") > articles[best] * (i != best):
                    break
                best, named = i, True
                if container.tag == "article":
                    break
            i = container.parent
        return self.containers[best].path, named


def _named(tag: str, attributes: str) -> tuple[str, set[str]]:
    """A container's step in a path, without numbers, and the words that name it."""
    names, words = [], {tag}
    for match in _ATTRIBUTE.finditer(attributes):
        value = match[2] or match[3] or match[4] or ""
        words.update(word.lower() for word in _WORD.findall(value))
        if match[1].lower() == "class":
            names = sorted({re.sub(r"\d+", "#", name) for name in value.split()})
    return ".".join([tag, *names]), words


def _mark_outside(containers: list[_Container], sizes: list[int], links: list[int]) -> None:
    """Mark containers that their names put outside the article, with all in them.

    ``sizes`` has the text directly in each, without links, and ``links`` the rest.  A form or "sidebar" that holds most of
    the page's text is a frame around the article ("has-sidebar"), unless an
    ``article`` element stands beside it.  A section of the article with such a name
    ("related-work") stays, too, unless it is mostly links.  Reader comments can be longer than the
    article, so they are one only if they hold everything.
    """
    if not any(container.named_outside or container.named_long for container in containers):
        return

    inside = [False] * len(containers)
    for i, container in enumerate(containers[1:], 1):
        inside[i] = container.tag == "article" or inside[container.parent]

    def held(within: list[bool] | None = None, texts: list[int] = sizes) -> list[int]:
        sums = [0 if container.outside or (within and not within[i]) else texts[i] for i, container in enumerate(containers)]
        for i in range(len(containers) - 1, 0, -1):
            sums[containers[i].parent] += sums[i]
        return sums

    def mark(marked: list[bool]) -> None:
        for i, container in enumerate(containers[1:], 1):
            container.outside |= marked[i] or containers[container.parent].outside

    sums = held()
    mark([container.named_long and size < sums[0] for container, size in zip(containers, sums)])
    sums, articles, linked = held(), held(inside), held(texts=links)
    frames = [2 * sums[i] > sums[0] and (inside[i] or articles[i] == articles[0]) for i in range(len(containers))]
    sections = [container.section and sums[i] > linked[i] for i, container in enumerate(containers)]
    mark([x.named_outside and not frame and not section for x, frame, section in zip(containers, frames, sections)])


def parse_page(source: str) -> Page:
    """Containers and blocks of a page; tags may be unclosed or wrongly nested."""
    page = Page()
    containers, current = page.containers, 0
    parts: list[str] = []
    found: list[tuple[int, str, int]] = []
    links: dict[int, int] = {}
    linked = in_link = 0
    heading = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        link_text, linked = linked, 0
        container = containers[current]
        if text and not container.outside and (heading or not container.header):
            found.append((current, text, max(0, len(text) - link_text) if not heading else 0))
            links[current] = links.get(current, 0) + min(link_text, len(text))

    place = 0
    for token in _TOKEN.finditer(source):
        if token.start() > place:
            parts.append(source[place : token.start()])
            linked += (token.start() - place) * bool(in_link)
        place = token.end()
        if not token[3]:
            continue
        closing, tag = bool(token[2]), token[3].lower()
        if tag == "a":
            in_link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in _BREAKS:
            end_block()
            heading = tag in _HEADINGS and not closing
        elif tag in _CONTAINERS or tag == "head":
            end_block()
            heading, in_link = False, 0
            if not closing:
                step, words = _named(tag, token[4])
                around = containers[current]
                if around.tag == "head" and tag == "body":
                    current, around = 0, containers[0]
                header = tag == "header" or around.header
                outside = around.outside or tag in _OUTSIDE_TAGS or (tag == "header" and not around.article)
                # "single-post" on the body does not make the page's header the article's.
                article = tag not in ("html", "body") and not words.isdisjoint(_ARTICLE_WORDS)
                named = tag not in _NEVER_OUTSIDE
                by_name = named and (tag == "form" or not words.isdisjoint(_OUTSIDE_WORDS))
                by_long_name = named and not words.isdisjoint(_LONG_OUTSIDE_WORDS)
                section = around.article and tag != "form" and words & _OUTSIDE_WORDS <= _SECTION_WORDS
                path = f"{around.path}/{step}"
                about = _Container(path, current, tag, outside, article or around.article, article, by_name, by_long_name, section, header)
                containers.append(about)
                current = len(containers) - 1
            else:
                match = current
                while match > 0 and containers[match].tag != tag:
                    match = containers[match].parent
                if match > 0:
                    current = containers[match].parent
    parts.append(source[place:])
    end_block()
    sizes = [0] * len(containers)
    for i, _, size in found:
        sizes[i] += size + 1  # pages of mere links have a size, too
    _mark_outside(containers, sizes, [links.get(i, 0) for i in range(len(containers))])
    for i, text, size in found:
        if not containers[i].outside:
            page.blocks.append((i, text))
            containers[i].score += size
    for container in reversed(containers[1:]):
        containers[container.parent].score += container.score * _FADE
    return page


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page, the path it votes for, and all paths its text can be taken from."""
    choices = pa.list_(pa.struct([("path", pa.string()), ("blocks", pa.list_(pa.int32()))]))
    for batch in slices(batches, "html"):
        votes, blocks, paths = [], [], []
        for source in batch.column(2).to_pylist():
            page = parse_page(source)
            own, named = page.article()
            places = page.places()
            # A text that is named as the article stays whole.
            least = set(places.get(own, ())) if named else set()
            votes.append(own)
            blocks.append([text for _, text in page.blocks])
            paths.append([{"path": path, "blocks": held} for path, held in places.items() if least.issubset(held)])
        columns = [pa.array(votes, pa.string()), pa.array(blocks, pa.list_(pa.string())), pa.array(paths, choices)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["page", "row", "vote", "blocks", "choices"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` of each, in place of ``html``.

    Needs ``url`` and ``html``; other columns stay, except one named ``text``.
    Blocks (paragraphs, headings, list items) come in page order, one a line, with
    single spaces inside.  Menus, page headers and footers, sidebars, notices,
    adverts, forms, scripts and reader comments are left out.  A null or empty page
    has an empty text.  Pages without a host in their url follow their own layout.
    """
    space = Workspace(pages.sparkSession, "main-text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)).alias("host")
    others = [name for name in pages.columns if name not in ("html", "text")]
    source = F.coalesce("html", F.lit("")).alias("html")
    rows = pages.select(F.struct(F.monotonically_increasing_id().alias("id"), host).alias("page"), F.struct(*others).alias("row"), source)
    parsed = {"vote": "string", "blocks": "array<string>", "choices": "array<struct<path: string, blocks: array<int>>>"}
    schema = rows.drop("html").withColumns({name: F.lit(None).cast(kind) for name, kind in parsed.items()}).schema
    # Saved, so that votes and texts come from one reading and the same page numbers.
    read = space.save(rows.mapInArrow(_read, schema)).select("page.*", "row", "vote", "blocks", "choices")

    paths = read.where("host <> ''").select("id", "host", "vote", F.explode("choices.path").alias("path"))
    votes = paths.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("vote") == F.col("path")).alias("votes"))
    winners = space.save(votes.where("2 * votes > n").select("host", "path", "votes"))
    best = F.max(F.struct("votes", "path"))["path"].alias("best")
    chosen = paths.join(broadcast_if_bounded(winners), ["host", "path"]).groupBy("id", "vote").agg(best)
    # Few pages differ from their siblings, so the texts need no shuffle.
    chosen = space.save(chosen.where("best <> vote").select("id", "best"))
    path = F.coalesce("best", "vote")
    blocks = F.get(F.filter("choices", lambda choice: choice["path"] == path), 0)["blocks"]
    text = F.array_join(F.transform(blocks, lambda place: F.col("blocks")[place]), "\n")
    return read.join(broadcast_if_bounded(chosen), "id", "left").select("row.*", F.coalesce(text, F.lit("")).alias("text"))
