"""Main text of web pages, from the container that most pages of a host agree on.

A single page can mislead: a long sidebar may outweigh a short article. Pages of one host
share a layout, so every page scores its containers and votes for the best one's path, made
general by leaving out digits; the text is then taken again from the path with most votes.
"""

from __future__ import annotations

import heapq
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racefold.sources.tables import read

# A comment, a declaration or a tag with its attributes; quoted values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end the line of text before them.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
CONTAINER = frozenset("article body div main section td".split())
# Elements that close an open paragraph or item of the same kind.
CLOSES = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
# Parts of a page that are not its text, by element and by words of class, id or role.
ASIDE = frozenset("aside button dialog footer form head menu nav select svg template".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice
    notices pagination popup promo promoted related replies share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split())
# Share of a page's text that the container of its article holds at least.
NEARLY_ALL = 0.9
# Number of parts that the pages of a host are dealt to.
DEALS = 16
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """(text before, tag, attributes) along a page; an end tag starts with a slash."""
    at = 0
    while True:
        m = MARKUP.search(page, at)
        if not m:
            yield page[at:], "", ""
            return
        name = (m[2] or "").lower()
        yield page[at:m.start()], (m[1] or "") + name, m[3] or ""
        at = m.end()
        if name in RAW and not m[1]:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            yield "", "/" + name, ""
            at = end.end() if end else len(page)


@dataclass
class Outline:
    """Blocks of text of a page, each with the number of its container and its characters inside links.

    Containers are numbered from the page itself, 0, so that one comes after those around it. Those with the same
    names around them are one. A page of any depth keeps one name for each, not its whole path.
    """

    blocks: list[tuple[int, str, int]] = field(default_factory=list)
    around: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def inside(self, container: int, name: str) -> int:
        """Number of the container called ``name`` directly in another."""
        number = self.numbers.setdefault((container, name), len(self.names))
        if number == len(self.names):
            self.names.append(name)
            self.around.append(container)
        return number

    def path(self, container: int) -> str:
        steps = []
        while container:
            steps.append("/" + self.names[container])
            container = self.around[container]
        return "".join(reversed(steps))

    def at(self, path: str) -> int | None:
        """Number of the container with this path, if the page has it."""
        container: int | None = 0
        for name in path.split("/")[1:]:
            container = self.numbers.get((container, name))
            if container is None:
                return None
        return container

    def text(self, container: int) -> list[str]:
        """Blocks in a container, at any depth."""
        held = [n == container for n in range(len(self.names))]
        for n in range(container + 1, len(held)):
            held[n] = held[self.around[n]]
        return [text for n, text, _ in self.blocks if held[n]]


@dataclass(frozen=True)
class Open:
    """An element that is open: its container, whether its text is left out, and the last aside around it."""

    name: str
    container: int = 0
    skipped: bool = False
    aside: int = 0
    in_article: bool = False


def page_blocks(page: str) -> Outline:
    """Blocks of text outside menus, notices and the like.

    White space in a block is one space. Unclosed elements end with the one around them. An
    element named like a sidebar or the like counts as text if hardly any text is outside such ones.
    """
    outline = Outline()
    stack = [Open("")]
    opened: Counter[str] = Counter()
    # For each element named like a sidebar, the one around it; and the one around each block.
    asides = [0]
    aside_of: list[int] = []
    said: list[str] = []
    linked = 0

    def flush():
        nonlocal linked
        text = " ".join(html.unescape("".join(said)).split())
        if text:
            outline.blocks.append((stack[-1].container, text, linked))
            aside_of.append(stack[-1].aside)
        said.clear()
        linked = 0

    def close():
        opened[stack.pop().name] -= 1

    for before, tag, attributes in _pieces(page):
        if before and not stack[-1].skipped:
            said.append(before)
            if any(s.name == "a" for s in stack[-3:]):
                linked += len(before)
        if not tag:
            continue
        name = tag.lstrip("/")
        if name in BLOCK:
            flush()
        elif name == "br":
            said.append(" ")
        if tag[0] == "/":
            if opened[name] > 0:
                while stack[-1].name != name:
                    close()
                close()
            continue
        if name in VOID:
            continue
        if name in BLOCK:
            for closed in CLOSES.get(name, ("p",)):
                if stack[-1].name == closed:
                    close()
            while name == "p" and any(s.name == "p" for s in stack[-4:]):
                close()
        names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
        words = {w.lower() for w in WORDS.findall(names)}
        top = stack[-1]
        skipped = top.skipped or name in RAW or name in ASIDE or name == "header" and not top.in_article
        aside = top.aside
        if name not in ("html", "body", "article", "main") and words & ASIDE_WORDS:
            asides.append(aside)
            aside = len(asides) - 1
        container = top.container
        if name in CONTAINER:
            # Slashes part the names of a path.
            general = sorted(re.sub(r"[\d/]+", "", names).split())
            container = outline.inside(container, ".".join([name, *general]))
        stack.append(Open(name, container, skipped, aside, top.in_article or name in ("article", "main")))
        opened[name] += 1
    flush()
    kept = _kept_asides(outline.blocks, aside_of, asides)
    outline.blocks = [block for block, aside in zip(outline.blocks, aside_of) if aside in kept]
    return outline


def _kept_asides(blocks: list[tuple[int, str, int]], aside_of: list[int], asides: list[int]) -> set[int]:
    """Elements named like a sidebar that wrap nearly all text, and 0 for none: text directly in them stays."""
    own = [0] * len(asides)
    for (_, text, linked), aside in zip(blocks, aside_of):
        own[aside] += len(text) - 2 * linked
    held = own.copy()
    within: list[list[int]] = [[] for _ in asides]
    for n in range(len(asides) - 1, 0, -1):
        held[asides[n]] += held[n]
        within[asides[n]].append(n)
    # Look into the largest first, as long as it holds nearly all text beside what is kept.
    kept, plain = {0}, own[0]
    ahead = [(-held[n], n) for n in within[0]]
    heapq.heapify(ahead)
    while ahead and -ahead[0][0] * (1 - NEARLY_ALL) > max(0, plain):
        _, largest = heapq.heappop(ahead)
        kept.add(largest)
        plain += own[largest]
        for n in within[largest]:
            heapq.heappush(ahead, (-held[n], n))
    return kept


def best_container(page: Outline) -> str | None:
    """Path of the smallest container with nearly all text, links counting against it.

    Text directly beside it, such as a heading or a lead, belongs to it, and so do other
    sections: then the container around both is taken, but none outside an article.
    """
    if not page.blocks:
        return None
    own: dict[int, int] = {}
    for container, text, linked in page.blocks:
        own[container] = own.get(container, 0) + len(text) - 2 * linked
    scores = {n: max(0, score) for n, score in own.items()}
    depth = [0] * len(page.names)
    for n in range(1, len(depth)):
        depth[n] = depth[page.around[n]] + 1
    for n in range(len(depth) - 1, 0, -1):
        if n in scores:
            scores[page.around[n]] = scores.get(page.around[n], 0) + scores[n]
    best = max((n for n in scores if scores[n] >= NEARLY_ALL * scores[0]), key=lambda n: (depth[n], scores[n], -n))

    def is_article(n: int) -> bool:
        return re.match(r"(article|main)\b", page.names[n]) is not None

    around = best
    while around and not is_article(around):
        part, around = around, page.around[around]
        if own.get(around, 0) > 0 or re.match(r"section\b", page.names[part]) or is_article(around):
            best = around
    return page.path(best)


def main_text(page: str | None, agreed: str | None) -> str:
    """Blocks under the agreed container path, one per line; the page's own best where it has no such path."""
    outline = page_blocks(page or "")
    for path in (agreed, best_container(outline)):
        container = outline.at(path) if path is not None else None
        inside = outline.text(container) if container is not None else []
        if inside:
            return "\n".join(inside)
    return ""


def host_of(url: str = "url"):
    """Host of a URL in lower case without its port; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of each host vote for, ties to the lesser path."""
    @F.pandas_udf("string")
    def vote(page):
        return page.map(lambda p: best_container(page_blocks(p or "")))

    votes = (pages.select(host_of().alias("host"), vote("html").alias("path")).filter("path IS NOT NULL")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to pages with ``url`` and ``html``.

    A null or empty page has empty text. Pages without a host vote together. Repeated rows get
    equal texts. A column named ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(page, agreed):
        return page.combine(agreed, main_text)

    # The pages of a large host are dealt to several tasks, each with its own copy of the host's path.
    deal = F.pmod(F.xxhash64(*[c for c in pages.columns if c != "html"]), F.lit(DEALS))
    agreed = host_paths(pages).select(F.col("host").alias("_host"), F.col("path").alias("_path"),
                                      F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("_deal"))
    return (pages.join(agreed, (host_of() == F.col("_host")) & (deal == F.col("_deal")), "left")
            .withColumn("text", extract("html", "_path")).drop("_host", "_path", "_deal"))


def page_texts_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every stored web page and its length in characters."""
    pages = read(spark, base, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
