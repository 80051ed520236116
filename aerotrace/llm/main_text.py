"""Extract the main text of web pages.

Two kinds of evidence tell an article from what surrounds it:

*   What a page says of its parts: elements such as ``nav`` or ``form``, and
    classes, ids and roles such as ``sidebar`` or ``cookie-notice``, are never
    main text.  If a page marks an article or a main part, only that counts.  A name
    such as ``with-sidebar`` may also stand on a wrapper, and a form may hold a whole
    page.  So neither rules out a branch that holds the marked article or most of the
    page's text; the branches within are judged instead.
*   What a site's pages have in common: the pages of a host are merged into one
    style tree, whose nodes are the branches of a page by tag, class and place.  Two
    entropies over the pages of the host make a branch important: that of its
    presentation (the parts it has, in order) and that of its content (on how many
    pages its words occur).  Menus, adverts and footers keep their shape, even if
    their words change.  Unimportant branches are removed from each page.

A part of an article may also have one shape everywhere.  So presentation counts only for
branches beside the page's main branch, the smallest that holds most of its text, and
outside a marked article; all others are judged by content.  A branch that holds most of a
page's text is never removed, as a site may publish one article many times.

A host with few pages says little about its branches.  Their importance is therefore
averaged with that of the same branches on all hosts, which counts as much as
``PRIOR_PAGES`` pages.

Defined results: a null or empty html has an empty text.  Pages without a url
form one host.  Repeated rows get equal texts.  An empty table gives no rows.  Of
the input only ``page_id``, ``url`` and ``html`` are read.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.storage import read_table
from aerotrace.llm.words import text_slices
from aerotrace.staging import keep

LEAST_IMPORTANCE = 0.5
PRESENTATION_WEIGHT = 0.5
PRIOR_PAGES = 10
# Elements nested deeper belong to the branch around them.
DEEPEST_BRANCH = 64
BROADCAST_NODES = 100_000

# Elements that have no end tag, and those that flow within a line of text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
# A start tag on the left ends an open element on the right of the same list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table body article section div".split())
# Elements that are branches of the style tree.
BRANCHES = set("div section nav header footer aside form ul ol table article main".split())

WHOLE_PAGE = {"html", "body"}
NEVER_TEXT = set("head title script style template noscript iframe object svg canvas audio video map".split())
NEVER_MAIN = set("nav footer aside button select textarea dialog menu".split())
NOISE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "masthead footer sidebar aside widget complementary contentinfo "
    "cookie cookies consent gdpr notice popup modal overlay alert "
    "newsletter subscribe subscription signup login search share sharing social "
    "comment comments disqus reply replies respond related recommended recommendations".split())
# These name a page's frame outside the article, but an article's title within.
FRAME_WORDS = {"header"}
# A page may end within a tag or comment, which is then no text.
CUT_TAG = re.compile(r"<[A-Za-z/!?]")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def named_noise(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return {part.lower() for part in NAME_PARTS.findall(names)}


class Element(NamedTuple):
    """An element by its number's order, and what speaks against it as main text:
    ``never`` and ``named`` anywhere, ``header`` and ``framed`` outside an article."""

    around: int
    tag: str
    main: bool = False
    never: bool = False
    named: bool = False
    header: bool = False
    framed: bool = False


class PageReader(HTMLParser):
    """Splits a page into blocks of text: (text, branches it lies in, number of its
    element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Of each open element: tag, branches so far, number.
        self.open = [("", (), 0)]
        self.elements = [Element(0, "")]
        self.silent = 0
        self.parts: list[str] = []
        self.blocks: list[tuple] = []
        # Of each branch: the tags of its parts, and the branches around it.
        self.orders: dict[int, list[str]] = {}
        self.paths: dict[int, tuple] = {}

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, *self.open[-1][1:]))
        self.parts = []

    def close_to(self, depth: int):
        for tag, *_ in self.open[depth:]:
            self.silent -= tag in NEVER_TEXT
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br" or tag == "hr":
                self.parts.append(" ")
            return
        if tag in INLINE:
            return
        self.end_block()
        if tag == "p" or tag in ENDS:
            ended = ENDS.get(tag, {"p"})
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in ended:
                    self.close_to(depth)
                    break
                if self.open[depth][0] in SCOPES:
                    break
        attributes = dict(attrs)
        _, branches, around = self.open[-1]
        if branches:
            self.orders[branches[-1]].append(tag)
        names = named_noise(attributes) if attributes else set()
        self.elements.append(Element(around, tag) if tag in WHOLE_PAGE else Element(
            around, tag, main=tag == "main" or "main" in names and attributes.get("role") == "main",
            never=tag in NEVER_MAIN or "hidden" in attributes,
            named=tag == "form" or not names.isdisjoint(NOISE_WORDS),
            header=tag == "header", framed=not names.isdisjoint(FRAME_WORDS)))
        if tag in BRANCHES and len(branches) < DEEPEST_BRANCH:
            style = f"{branches[-1] if branches else 0}/{tag}.{re.sub('[0-9]+', '', attributes.get('class') or '')}"
            node = xxhash.xxh64_intdigest(style) >> 1
            branches = (*branches, node)
            self.orders.setdefault(node, [])
            self.paths[node] = branches
        self.silent += tag in NEVER_TEXT
        self.open.append((tag, branches, len(self.elements) - 1))

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)


def judge_elements(elements: list[Element], spared: set[int]) -> list[tuple[bool, bool, bool]]:
    """Per element: noise, in a marked article, in a marked main part.  Names and
    forms don't count against the elements in ``spared``."""
    judged = [(False, False, False)]
    for number, element in enumerate(elements[1:], 1):
        noise, article, main = judged[element.around]
        main = main or element.main
        free = number in spared
        noise = (noise or element.never or element.named and not free
                 or not (article or main) and (element.header or element.framed and not free))
        judged.append((noise, article or element.tag == "article" and not noise, main))
    return judged


def judge_blocks(elements: list[Element], blocks: list[tuple]) -> list[tuple[bool, bool, bool]]:
    """What ``judge_elements`` says of each block's element."""
    held = [0] * len(elements)
    for text, _, number in blocks:
        held[number] += len(text)
    for number in range(len(elements) - 1, 0, -1):
        held[elements[number].around] += held[number]
    spared = {number for number, size in enumerate(held) if 2 * size > held[0]}
    judged = judge_elements(elements, spared)
    marked = [number for number, element in enumerate(elements) if element.main or element.tag == "article"]
    article = max(marked, key=held.__getitem__, default=0)
    # Teasers are articles too, but shorter than the text they stand beside.
    if judged[article][0] and held[article] > sum(len(text) for text, _, number in blocks if not judged[number][0]):
        while article:
            spared.add(article)
            article = elements[article].around
        judged = judge_elements(elements, spared)
    return [judged[number] for _, _, number in blocks]


def describe_branches(reader: PageReader, judged: list[tuple[bool, bool, bool]]) -> list[dict]:
    """The style nodes of a page: a hash of the parts' order (``style``), the ``share`` of
    the page's text, whether it lies ``beside`` the main branch, and hashes of its
    ``words``, which are only needed of branches that hold less than half."""
    held = dict.fromkeys(reader.orders, 0)
    marked = set()
    for (text, branches, _), (_, article, main) in zip(reader.blocks, judged):
        for node in branches:
            held[node] += len(text)
        if article or main:
            marked.update(branches)
    total = sum(len(text) for text, _, _ in reader.blocks) or 1
    most = [node for node, size in held.items() if 2 * size > total]
    trunk = max(most, key=lambda node: len(reader.paths[node]), default=None)
    words = {node: set() for node in held if 2 * held[node] <= total}
    for text, branches, _ in reader.blocks:
        minor = [words[node] for node in branches if node in words]
        if minor:
            found = {xxhash.xxh64_intdigest(word) >> 1 for word in text.split()}
            for one in minor:
                one |= found
    return [{"node": node, "share": held[node] / total, "style": xxhash.xxh64_intdigest(" ".join(order)) >> 1,
             "beside": trunk is not None and trunk not in reader.paths[node] and node not in marked,
             "words": list(words.get(node, ()))}
            for node, order in reader.orders.items()]


def read_page(html: str | None) -> tuple[list[dict], list[dict]]:
    """A page's blocks and its style nodes, in page order.

    ``main`` of a block is what the page itself says.
    """
    reader = PageReader()
    reader.feed(html or "")
    if not CUT_TAG.match(reader.rawdata):
        reader.close()
    reader.end_block()
    judged = judge_blocks(reader.elements, reader.blocks)
    marked = next((mark for mark in (1, 2) if any(one[mark] and not one[0] for one in judged)), None)
    blocks = [{"text": text, "nodes": nodes, "main": not one[0] and (marked is None or one[marked])}
              for (text, nodes, _), one in zip(reader.blocks, judged)]
    return blocks, describe_branches(reader, judged)


BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("nodes", pa.list_(pa.int64())), ("main", pa.bool_())]))
NODES = pa.list_(pa.struct([("node", pa.int64()), ("share", pa.float64()), ("style", pa.int64()),
                            ("beside", pa.bool_()), ("words", pa.list_(pa.int64()))]))


def read_pages(pages: DataFrame) -> DataFrame:
    def read(batches):
        for batch in batches:
            for part in text_slices(batch, "html"):
                found = [read_page(html) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], part["host"], pa.array([blocks for blocks, _ in found], BLOCKS),
                     pa.array([nodes for _, nodes in found], NODES)], ["page_id", "url", "host", "blocks", "nodes"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(read, (
        f"page_id {kind}, url string, host string, blocks array<struct<text:string,nodes:array<long>,main:boolean>>, "
        "nodes array<struct<node:long,share:double,style:long,beside:boolean,words:array<long>>>"))


def branch_importance(pages: DataFrame) -> DataFrame:
    """``importance`` (0 to 1) of each ``node`` of each ``host``, leaving out those that hold
    most of a page's text."""
    styles = pages.select("host", F.explode("nodes").alias("of")).groupBy("host", "of.node", "of.style").agg(
        F.count("*").alias("pages"), F.sum("of.share").alias("share"), F.sum(F.col("of.beside").cast("int")).alias("beside"))
    total = F.sum("pages")
    # -sum(p log p) over styles held by k of m pages is log m - sum(k log k) / m.
    shapes = styles.groupBy("host", "node").agg(
        total.alias("pages"), (F.sum("beside") / total).alias("beside"), (F.sum("share") / total).alias("share"),
        (F.log(total) - F.sum(F.col("pages") * F.log("pages")) / total).alias("entropy")).where("share < 0.5")

    # A word on k of m pages says log k / log m less than one on a single page.
    words = pages.select("host", F.explode("nodes").alias("of")).select("host", "of.node", F.explode("of.words").alias("word"))
    alike = (words.groupBy("host", "node", "word").agg(F.count("*").alias("pages"))
             .groupBy("host", "node").agg(F.avg(F.log("pages")).alias("alike")))

    most = F.log("pages")
    presentation, content = F.col("entropy") / most, 1 - F.coalesce("alike", F.lit(0.0)) / most
    weight = PRESENTATION_WEIGHT * F.col("beside")
    own = F.when(F.col("pages") > 1, weight * presentation + (1 - weight) * content).otherwise(0.0)
    nodes = keep(shapes.join(alike, ["host", "node"], "left").select(
        "host", "node", (F.col("pages") - 1).alias("seen"), own.alias("own")), "branches")
    # One page alone shows no difference, so it counts for nothing.
    anywhere = nodes.groupBy("node").agg((F.sum(F.col("seen") * F.col("own")) / F.nullif(F.sum("seen"), F.lit(0))).alias("anywhere"))
    blended = (F.col("seen") * F.col("own") + PRIOR_PAGES * F.coalesce("anywhere", F.lit(1.0))) / (F.col("seen") + PRIOR_PAGES)
    return nodes.join(anywhere, "node").select("host", "node", blended.alias("importance"))


def unimportant_nodes(pages: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``host`` and ``removed``: the branches that its pages share."""
    return branch_importance(pages).where(F.col("importance") < least).groupBy("host").agg(
        F.collect_list("node").alias("removed"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page."""
    read = keep(read_pages(pages), "pages")
    removed = keep(unimportant_nodes(read), "nodes")
    count = removed.agg(F.sum(F.size("removed"))).first()[0] or 0
    side = F.broadcast(removed) if count <= BROADCAST_NODES else removed
    kept = F.filter("blocks", lambda block: block["main"] & ~F.coalesce(
        F.arrays_overlap(block["nodes"], F.col("removed")), F.lit(False)))
    return read.join(side, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(kept, lambda block: block["text"]), " ").alias("text"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, and its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
