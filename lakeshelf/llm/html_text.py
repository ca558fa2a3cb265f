"""The main text of web pages.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments
that their markup names are left out.  The rest of every page is compared with
the host's other pages: long strings that most of them hold are template text.
Then the page's parts are weighed.  A page's only article is its text, unless more
of it stands in the main element around it.  Several articles are, unless more
stands elsewhere on the page; beside a longer text they are teasers, links or
comments.  Markup is taken at its word, so an article
or main element keeps strings that recur; elsewhere template text goes.

A string on at least half of a host's pages is on at least half of those in some
batch.  Each batch names its own common strings, and only these are counted over
all pages, so a host may have any number of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import limit_batches, stored
from lakeshelf.llm.substrings import _bytes_of
from lakeshelf.llm.suffixes import BLOCK, mixed, prefix_hashes, stretch_hashes, suffix_runs

#: Bytes from which a string that a host's pages share counts as template text.
TEMPLATE_BYTES = 40
#: Share of a host's different pages that hold a template string; two pages at least.
TEMPLATE_SHARE = 0.5

CONTAINERS = {"article", "main"}
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "svg", "iframe", "object", "dialog", "menu"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose end tag may be left out, by the start tags that end them, and how far up these reach.
_ROWS, _CELLS = {"tbody", "thead", "tfoot"}, {"td", "th"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"})),
    "tr": ({"tr", *_CELLS}, {"table"}),
    **dict.fromkeys(_ROWS, ({*_ROWS, "tr", *_CELLS}, {"table"})),
}
#: A paragraph ends where one of these begins, unless it holds the cell, table or button that this is in.
PARAGRAPH_ENDS = (BLOCKS | {"aside", "dialog", "footer", "form", "menu", "nav"}) - {
    "body", "caption", "html", "tbody", "td", "tfoot", "th", "thead", "tr"}
PARAGRAPH_SCOPE = {"button", "caption", "object", "table", "td", "template", "th"}
HEAD_ELEMENTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "form"}
#: Words in class and id attributes that name a part other than the text.
PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|alert|popup|modal|comments?|"
    r"replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|social|related|newsletter|subscribe)"
    r"(?:$|[\s_-])", re.IGNORECASE)
#: Those whose articles are not the text either.
ASIDES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus|sidebar|related)(?:$|[\s_-])", re.IGNORECASE)
#: Parts of a page; articles are numbered from 2.
PAGE, MAIN = 0, 1


class PageText(HTMLParser):
    """Collects blocks of text, each with the part of the page that it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, bool]] = []
        self.blocks: list[tuple[int, str]] = []
        self.words: list[str] = []
        self.articles = 0

    @property
    def state(self) -> tuple[bool, int]:
        return self.open[-1][1:3] if self.open else (False, PAGE)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.state[1], text))
        self.words = []

    def end_open(self, ended: set[str], within: set[str]) -> None:
        """Close the outermost open element named in ``ended``, looking no further than one named in ``within``."""
        found = len(self.open)
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in within:
                break
            if self.open[depth][0] in ended:
                found = depth
        del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        if tag not in HEAD_ELEMENTS:
            self.end_open({"head"}, {"template"})
        if tag in PARAGRAPH_ENDS:
            self.end_open({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        if tag in VOID:
            self.words.append(" " if tag == "br" else "")
            return
        if tag in CONTAINERS and self.state[1] == PAGE and not any(aside for *_, aside in self.open):
            self.open = []  # whatever was left open before the text begins ends here
        dropped, part = self.state
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id"))
        role = next((v for k, v in attrs if k == "role"), None)
        by_name = tag not in CONTAINERS and tag not in ("html", "body")
        dropped = (dropped or tag in DROPPED or tag == "header" and part == PAGE or role in ROLES
                   or by_name and bool(PARTS.search(named)))
        aside = tag == "aside" or role == "complementary" or by_name and bool(ASIDES.search(named))
        if tag == "article" and part <= MAIN:
            self.articles += 1
            part = MAIN + self.articles
        elif tag == "main" and part == PAGE:
            part = MAIN
        self.open.append((tag, dropped, part, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in DROPPED:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self.state[0]:
            self.words.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """A page's blocks of text in order, each with its part of the page."""
    page = PageText()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page.blocks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            pages = [page_blocks(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(["\n".join(t for _, t in p) for p in pages], pa.string()),
                 pa.array([[k for k, _ in p] for p in pages], pa.list_(pa.int32()))],
                [*part.schema.names[:-1], "text", "parts"])


def _windows(data: np.ndarray) -> np.ndarray:
    """The hash of the ``TEMPLATE_BYTES`` bytes from each place on."""
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - TEMPLATE_BYTES + 1, BLOCK):
        sums = prefix_hashes(data[at:at + BLOCK + TEMPLATE_BYTES - 1])
        start = np.arange(len(sums) - TEMPLATE_BYTES)
        found.append(stretch_hashes(sums, start, start + TEMPLATE_BYTES))
    return np.concatenate(found)


def _holders(strings: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different string, and how many pages hold it."""
    order = np.lexsort((page, strings))
    strings, page = strings[order], page[order]
    new = np.append(True, strings[1:] != strings[:-1])
    at = np.flatnonzero(new)
    return order[at], np.add.reduceat((new | np.append(True, page[1:] != page[:-1])).astype(np.int64), at)


def _count_strings(mode: str):
    """Pages of a batch that hold each string, by host.

    ``common`` gives the anchors (see ``suffixes``) that enough of the host's
    pages in the batch hold, ``anchors`` all, and ``windows`` the whole strings
    around the anchors in column ``strings``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _bytes_of(batch.column("data"))
            runs = list(suffix_runs(data, bounds, TEMPLATE_BYTES))
            if not runs:
                continue
            page, first, last, _, value, *_ = (np.concatenate(x) for x in zip(*runs, strict=True))
            scope = batch.column("scope").to_numpy()
            host = scope.view(np.uint64)
            if mode == "windows":
                lists = batch.column("strings")
                wanted = lists.flatten().to_numpy().view(np.uint64) ^ np.repeat(host, np.diff(lists.offsets.to_numpy()))
                some = np.isin(mixed(value ^ host[page]), mixed(wanted))
                page, first, n = page[some], first[some], (last - first + 1)[some]
                if not len(page):
                    continue
                place = np.repeat(bounds[page] + first - np.cumsum(n) + n, n) + np.arange(n.sum())
                page, value = np.repeat(page, n), _windows(data)[place]
            one, pages = _holders(mixed(value ^ host[page]), page)
            if mode == "common":
                _, which, size = np.unique(scope, return_inverse=True, return_counts=True)
                enough = pages >= TEMPLATE_SHARE * size[which][page[one]]
                one, pages = one[enough], pages[enough]
            yield pa.RecordBatch.from_pydict({"scope": scope[page[one]], "string": value[one].view(np.int64), "pages": pages})
    return count


def template_strings(texts: DataFrame) -> DataFrame:
    """Hashes of the strings that a host's pages share, for ``texts`` (row, scope, text).

    Returns columns scope and ``strings``, one row for each host that has any.
    Pages with equal texts count as one.
    """
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    groups = stored(texts.groupBy("scope", "digest").agg(F.min("row").alias("first"), F.count("*").alias("n")), "page-groups")
    hosts = stored(groups.groupBy("scope").agg(F.count("*").alias("n")).where("n > 1"), "page-hosts")
    # Copies are few, so texts need not be shuffled to leave them out.
    copied = stored(groups.where("n > 1").drop("n"), "copied-pages")
    copies = stored(texts.select("scope", "digest", "row").join(copied, ["scope", "digest"]).where("row <> first")
                    .select("row"), "page-copies")
    compared = texts.join(copies, "row", "left_anti").join(hosts, "scope", "left_semi").select(
        "scope", F.col("text").cast("binary").alias("data"))
    schema = "scope long, string long, pages long"

    def shared(counts: DataFrame, name: str) -> DataFrame:
        total = counts.groupBy("scope", "string").agg(F.sum("pages").alias("pages")).join(hosts, "scope")
        enough = total.where((F.col("pages") > 1) & (F.col("pages") >= F.col("n") * TEMPLATE_SHARE))
        return stored(enough.groupBy("scope").agg(F.collect_list("string").alias("strings")), name)

    common = stored(compared.mapInArrow(_count_strings("common"), schema).select("scope", "string").distinct(), "common-anchors")
    anchors = shared(compared.mapInArrow(_count_strings("anchors"), schema).join(
        common, ["scope", "string"], "left_semi"), "template-anchors")
    return shared(compared.join(anchors, "scope").mapInArrow(_count_strings("windows"), schema), "template-strings")


def own_words(block: bytes, template: np.ndarray) -> bytes:
    """The words of a block that don't lie within template text.

    A template string that ends in this block may take in its first words, as
    many texts begin alike.  So part of a block goes only if it is long itself.
    """
    if template.all():
        return b""
    gone = np.zeros(len(block), dtype=bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], template, [False]]).astype(np.int8)))
    for start, end in edges.reshape(-1, 2):
        gone[start:end] = end - start >= TEMPLATE_BYTES
    words, at = [], 0
    for word in block.split(b" "):
        if not gone[at:at + len(word)].all():
            words.append(word)
        at += len(word) + 1
    return b" ".join(words)


def chosen_text(text: bytes, parts: list[int], template: np.ndarray) -> str:
    """The blocks of the part that holds most; ``template`` marks the bytes of template text."""
    blocks, size, at = [], Counter(), 0
    for part, block in zip(parts, text.split(b"\n"), strict=False):
        if part == PAGE and template[at:at + len(block)].any():
            blocks.append((part, own_words(block, template[at:at + len(block)])))
        else:
            blocks.append((part, block))
        size[part] += len(blocks[-1][1])
        at += len(block) + 1
    articles = [n for part, n in size.items() if part > MAIN and n]
    article = max(articles, default=0)
    if article and article >= size[MAIN] and (len(articles) == 1 or article >= size[PAGE]):
        kept = [block for part, block in blocks if part > MAIN]
    elif size[MAIN] >= size[PAGE]:
        kept = [block for part, block in blocks if part == MAIN]
    else:
        kept = [block for part, block in blocks if part <= MAIN and block]
    return b"\n".join(kept).decode()


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _bytes_of(batch.column("data"))
        texts = []
        for i, (parts, strings) in enumerate(zip(batch.column("parts"), batch.column("strings"), strict=True)):
            text = data[bounds[i]:bounds[i + 1]]
            template = np.zeros(len(text), dtype=bool)
            if strings.is_valid:
                for at in np.flatnonzero(np.isin(_windows(text), strings.values.to_numpy().view(np.uint64))):
                    template[at:at + TEMPLATE_BYTES] = True
            texts.append(chosen_text(text.tobytes(), parts.as_py(), template))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url and ``text``, one row per input row.

    White space within a block becomes one space, and blocks are joined by a
    line feed in page order.  NULL or empty pages give an empty text.  Pages
    without a readable URL count as one host.
    """
    limit_batches(pages.sparkSession)
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.xxhash64(host).alias("scope"),
                        F.col(html_col).alias("html"))
    parsed = stored(rows.mapInArrow(_parse, f"id {id_type}, url {url_type}, scope long, text string, parts array<int>")
                    .withColumn("row", F.monotonically_increasing_id()), "page-text")
    template = template_strings(parsed.where("text <> ''").select("row", "scope", "text"))
    found = parsed.join(template, "scope", "left").select(
        "id", "url", F.col("text").cast("binary").alias("data"), "parts", "strings")
    return found.mapInArrow(_choose, f"id {id_type}, url {url_type}, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
