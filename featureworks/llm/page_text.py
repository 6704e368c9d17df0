"""Main text of web pages, found with a style tree of each site.

The pages of a host share templates. Their documents are merged into one tree: elements with the
same tags and class names from the root down are one node. Every node has two distributions over
the host's pages: how its child elements follow each other (presentation) and what text it holds
(content). A branch in which both have low entropy throughout is the same on page after page,
whatever the article, and is removed from each of them.

A single page shows less, so what elements declare about themselves counts too: navigation,
adverts, forms, scripts, comments and the like never belong to the text, and where a page names its
article, only that does.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm.storage import table, written
from featureworks.llm.url_templates import host_and_path

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that start and end a block of text.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
#: Elements that hold none of the page's text.
SILENT = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe input map menu nav noembed noframes noscript "
    "object script search select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in class names and ids of parts that are not the article.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising adsense adsbygoogle banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo related respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words before those of ``NOISE`` that say that the part is something else.
NEGATION = frozenset("has no non not with without".split())
#: An article's own header holds its title; that of the page belongs to the site.
OWN_HEADER = frozenset("article content entry post section story".split())
#: Elements that a new one of the key's kind closes, up to the nearest list or table.
IMPLIED_END = {"p": ("p", "table td th button"), "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
               "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
IMPLIED_END = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in IMPLIED_END.items()}
#: Elements nested deeper count as part of their ancestor at this depth in the site's tree.
TREE_DEPTH = 40


def _names(attributes: dict[str, str | None]) -> list[str]:
    """Words of an element's class names and id, in lower case, also those joined as in ``sideBar``."""
    text = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower())


def _place_name(attributes: dict[str, str | None]) -> str:
    """Class names and id as far as pages share them: without the numbers that tell articles apart."""
    return f"{re.sub(r'[0-9]{3,}', '', attributes.get('class') or '')}#{re.sub('[0-9]+', '', attributes.get('id') or '')}"


def _is_noise(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element declares that it isn't part of an article."""
    if tag in SILENT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes:
        return True
    names = _names(attributes)
    found = {name for before, name in zip(["", *names], names) if (name in NOISE or before + name in NOISE) and before not in NEGATION
             and not (name == "header" and (in_article or before in OWN_HEADER))}
    return bool(found & {"comment", "comments"} if tag == "article" or tag in HEADINGS else found)


class _Element(NamedTuple):
    tag: str
    chain: tuple[int, ...]
    silent: bool
    declared: int
    block: bool


class PageReader(HTMLParser):
    """The text blocks of one page and the nodes of the site's tree that they belong to.

    ``blocks`` holds ``(node, declared, heading, text)`` outside declared noise; ``declared`` is 2 inside a main
    element, 1 inside an article and 0 elsewhere. ``chains`` has every node's ancestors and itself,
    ``children`` and ``texts`` what each node shows on this page.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", (0,), False, 0, True)]
        self.parts: list[str] = []
        self.blocks: list[tuple[int, int, bool, str]] = []
        self.chains: dict[int, tuple[int, ...]] = {0: (0,)}
        self.children: dict[int, list[str]] = defaultdict(list)
        self.texts: dict[int, list[str]] = defaultdict(list)
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            holder = next(e for e in reversed(self.open) if e.block)
            self.blocks.append((holder.chain[-1], holder.declared, holder.tag in HEADINGS, text))
            self.texts[holder.chain[-1]].append(text)

    def end_open(self, ends: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element among ``ends``, if it lies inside the innermost one of ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ends:
                if any(e.block for e in self.open[i:]):
                    self.end_block()
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self.end_block()
            self.end_open(*IMPLIED_END["p"])
        elif tag in ("td", "th", "br", "img"):
            self.parts.append(" ")
        if tag in IMPLIED_END:
            self.end_open(*IMPLIED_END[tag])
        if tag in VOID:
            return
        _, chain, silent, declared, _ = self.open[-1]
        if not silent:
            attributes = dict(attrs)
            if tag == "main" or attributes.get("role") == "main":
                declared = 2
            elif tag == "article" or attributes.get("itemprop") == "articleBody":
                declared = max(declared, 1)
            silent = _is_noise(tag, attributes, declared > 0)
            if block and not silent:
                label = f"{tag} {_place_name(attributes)}" if attributes else tag
                self.children[chain[-1]].append(label)
                if len(chain) < TREE_DEPTH:
                    node = xxhash.xxh64_intdigest(label, chain[-1]) >> 1
                    chain = self.chains.setdefault(node, (*chain, node))
        self.open.append(_Element(tag, chain, silent, declared, block))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if self.open[i].block:
                    self.end_block()
                del self.open[i:]
                return
            if self.open[i].block and tag not in BLOCKS:
                return  # an inline element that the end of a block has closed

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.parts.append(data)

    def article(self) -> list[dict]:
        """Blocks of the declared main part, else of the declared articles, else of the whole page."""
        most = max((declared for _, declared, _, _ in self.blocks), default=0)
        return [{"node": n, "heading": h, "text": t} for n, declared, h, t in self.blocks if declared == most]

    def nodes(self) -> list[dict]:
        """What the page adds to the site's tree; null where a node has no child elements or no text."""
        digest = lambda parts: xxhash.xxh64_intdigest("\n".join(parts).encode("utf-8", "replace")) >> 1 if parts else None
        return [{"chain": list(chain), "style": digest(self.children.get(node)), "content": digest(self.texts.get(node))}
                for node, chain in self.chains.items()]


PARSED = ("page_id long, url string, host string, blocks array<struct<node: long, heading: boolean, text: string>>, "
          "nodes array<struct<chain: array<long>, style: long, content: long>>")
_BLOCK = pa.struct([("node", pa.int64()), ("heading", pa.bool_()), ("text", pa.string())])
_NODE = pa.struct([("chain", pa.list_(pa.int64())), ("style", pa.int64()), ("content", pa.int64())])


def read_pages(pages: DataFrame, rows: int = 256) -> DataFrame:
    """Text blocks and tree nodes of every page, ``rows`` pages at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                pages = [PageReader(html or "") for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("page_id", "url", "host")), pa.array([p.article() for p in pages], pa.list_(_BLOCK)),
                     pa.array([p.nodes() for p in pages], pa.list_(_NODE))], ["page_id", "url", "host", "blocks", "nodes"])

    host = host_and_path(F.col("url"))[0].alias("host")
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host, "html").mapInArrow(read, PARSED)


def template_nodes(parsed: DataFrame, max_importance: float = 0.2, min_pages: int = 20, min_share: float = 0.001) -> DataFrame:
    """Nodes of each host's style tree that its pages repeat: ``host`` and ``repeated``, an array of nodes.

    An importance is the entropy of a node's child elements or of its text, whichever is greater,
    divided by that of as many different ones. A branch is repeated if no node in it reaches
    ``max_importance``. Pages with equal text count once, so copies of an article don't look like a template.
    Nodes on fewer than ``min_pages`` pages or ``min_share`` of the host's pages are left alone; the
    share also bounds the length of the arrays.
    """
    different = parsed.groupBy("host", F.xxhash64("blocks.text").alias("body")).agg(F.max("nodes").alias("nodes"))
    shown = different.select("host", F.inline("nodes")).select("host", "chain", F.inline(F.array(
        F.struct(F.lit("style").alias("kind"), F.col("style").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value"))))).where("value IS NOT NULL")
    pages, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = F.when(pages > 1, 1 - spread / (pages * F.log(pages))).otherwise(1.0)
    features = (shown.groupBy("host", "chain", "kind", "value").agg(F.count("*").alias("n"))
                .groupBy("host", "chain", "kind").agg(pages.alias("pages"), entropy.alias("importance")))
    branches = features.withColumn("node", F.explode("chain")).groupBy("host", "node").agg(
        F.max("importance").alias("importance"), F.max("pages").alias("pages"))
    every = branches.where("node = 0").select("host", F.col("pages").alias("all_pages"))
    repeated = branches.join(every, "host").where(
        (F.col("importance") < max_importance) & (F.col("pages") >= min_pages) & (F.col("pages") >= min_share * F.col("all_pages")))
    return repeated.groupBy("host").agg(F.collect_list("node").alias("repeated"))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are not read).

    Columns: ``page_id``, ``url``, ``text`` and ``n_chars``. Each block of text is one line, with its white
    space as single spaces. Headings stay even if all pages of a host share them. Null and empty
    pages and those without text give empty text. Repeated rows are each read, a null or unusable
    URL counts as a host of its own, and an empty table gives no rows.
    """
    parsed = written(read_pages(pages), "page-blocks")
    repeated = written(template_nodes(parsed), "page-templates")
    kept = F.filter("blocks", lambda b: b.heading | F.col("repeated").isNull() | ~F.array_contains("repeated", b.node))
    text = F.array_join(kept.getField("text"), "\n")
    return (parsed.select("page_id", "url", "host", "blocks").join(repeated, "host", "left")
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return main_text(table(spark, data_dir, "pages"))
