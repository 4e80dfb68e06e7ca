"""The main text of web pages, chosen by the ratios of their tag paths.

A page is read as blocks of text, each with its path of elements from the root.
Menus, footers, adverts, forms, reader comments and the like are known by their
elements, roles and class names, and go first. Of what is left, each path gets
the average length of its blocks and their punctuation, links not counted.
Both ratios are fused into one score and smoothed over the paths of the same
element, so that a heading shares in its paragraphs. Blocks stay if their path
reaches a share of the score of the element with the most text. An article
element, where there is one, holds the main text alone.

Defined cases: a null or empty page has an empty text, as has one without
content. Broken markup is read as browsers read it: open paragraphs end at the
next block. Character references are decoded. White space within a block is one
space. Very long pages are read whole. Repeated rows come out as often as they
are there. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Share of the leading element's score that a path needs.
LEAST_SHARE = 0.2
#: Characters that a punctuation mark counts for.
MARK_WEIGHT = 10

WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")
MARKS = re.compile(r"[.,;:!?…。、，！？]")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that belong to the line of text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
NO_TEXT = set(
    "head title script style noscript template nav footer aside form button select option textarea fieldset menu dialog iframe object canvas svg video audio".split()
)
ARTICLE = {"article", "main"}
# An open element that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
LISTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

# Words in class names, ids and roles of parts that are no main text.
ASIDE_NAMES = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer login menu modal nav navbar navigation newsletter overlay pager pagination popup promo promotion recommended related reply replies respond "
    "search share sharing signup skip social sponsor sponsored subscribe subscription toolbar".split()
)
# Words that mean so unless the same name also speaks of content, or the part lies in the article.
MOSTLY_ASIDE = {"alert", "disclaimer", "header", "legal", "masthead", "notice", "notices", "sidebar", "tags", "widget"}
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}


@dataclass
class Block:
    path: tuple[str, ...]
    in_article: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links

    @property
    def element(self) -> tuple[str, ...]:
        """The article around the block, or else the element right around it."""
        steps = [i for i, step in enumerate(self.path) if step.partition(".")[0] in ARTICLE]
        return self.path[: steps[0] + 1] if steps else self.path[:-1]

    @property
    def text(self) -> str:
        return WHITE_SPACE.sub(" ", "".join(self.pieces)).strip(" ")


class _Blocks(HTMLParser):
    """Cuts a page into its blocks of text, without the parts that are set aside."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []  # tag, path step, set aside, in article
        self.links = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def _aside(self, tag: str, attrs: dict[str, str], in_article: bool) -> bool:
        if tag in NO_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(r"display:\s*none", attrs.get("style", "")):
            return True
        if tag in ("html", "body"):
            return False
        names = {n.lower() for key in ("class", "id", "role") for n in NAME_PARTS.findall(attrs.get(key, ""))}
        mild = (tag == "header" or names & MOSTLY_ASIDE) and not names & CONTENT_NAMES and not (in_article and (tag == "header" or "header" in names))
        return bool(names & ASIDE_NAMES or mild)

    def _close(self, position: int) -> None:
        del self.open[position:]
        self.fresh = True

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
            return
        given = {k: v or "" for k, v in attrs}
        aside, in_article = self.open[-1][2:] if self.open else (False, False)
        if tag in INLINE:
            self.links += tag == "a"
            if not aside and self._aside(tag, given, in_article) and tag != "a":
                self.open.append((tag, tag, True, in_article))
            return
        self.fresh = True
        self.links = 0
        if tag in VOID:
            return
        for i in range(len(self.open) - 1, -1, -1):
            # A new block ends an open paragraph, a new item the item before it in the same list.
            before = self.open[i][0]
            if before == "p" or before in INLINE or tag in ENDED_BY.get(before, ()):
                self._close(i)
            elif before in LISTS.get(tag, ()) or tag not in LISTS:
                break
        aside, in_article = self.open[-1][2:] if self.open else (False, False)
        step = f"{tag}.{given['class']}" if given.get("class") else tag
        self.open.append((tag, step, aside or self._aside(tag, given, in_article), in_article or tag in ARTICLE))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(self.links - 1, 0)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                inline = tag in INLINE
                self._close(i)
                self.fresh = not inline
                return
            if tag in INLINE:
                return

    def handle_data(self, data):
        aside, in_article = self.open[-1][2:] if self.open else (False, False)
        if aside:
            return
        if self.fresh or not self.blocks:
            self.blocks.append(Block(tuple(step for _, step, _, _ in self.open), in_article))
            self.fresh = False
        self.blocks[-1].pieces.append(data)
        self.blocks[-1].linked += len(data) if self.links else 0


def chosen_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks whose paths hold main text, by the paths' ratios of text and marks to blocks."""
    blocks = [b for b in blocks if b.in_article] or blocks
    by_path: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    around: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for block in blocks:
        text = block.text
        own = max(len(text) - block.linked, 0)
        for i, value in enumerate((own, len(MARKS.findall(text)) if own else 0, 1)):
            by_path[block.path][i] += value
            around[block.element][i] += value

    def fused(sums: list[float]) -> float:
        length, marks, count = sums
        return (length + MARK_WEIGHT * marks) / count

    # The element with the most text sets the measure.
    least = LEAST_SHARE * fused(max(around.values(), default=[0.0, 0.0, 1.0]))
    return [b for b in blocks if (fused(by_path[b.path]) + fused(around[b.element])) / 2 >= least]


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, one a line."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    return "\n".join(b.text for b in chosen_blocks([b for b in reader.blocks if b.text]))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # Pages are long: a few at a time keep a task's memory small.
            for start in range(0, len(pdf), 256):
                part = pdf.iloc[start : start + 256]
                texts = [main_text(html) for html in part["html"]]
                yield pd.DataFrame({"page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(), "text": texts, "n_chars": [len(t) for t in texts]})

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extracted_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
