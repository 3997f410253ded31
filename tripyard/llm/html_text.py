"""The main text of web pages.

A page is cut into blocks at its block-level tags. A first pass decides the clear ones:
blocks inside menus, adverts, comments and the like are dropped; others are judged by
length, by the share of words inside links and by the share of stop words. A second pass
gives every short, unclear block the label of the nearest decided block.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select|math|object|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NESTED = frozenset("article aside div footer form header main nav section ul ol dl table td blockquote figure details dialog body".split())
OUTSIDE = frozenset("nav aside footer header dialog".split())
CONTENT = frozenset("body main article".split())
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus"
    " footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted"
    " related reply replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have in is it not of on or that the this to was were which with"
    " auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu"
    " au avec ce dans du elle en est et il la le les par pas pour que qui sur un une"
    " al como con del el es los las más no para por se su y".split()
)


@dataclass
class Block:
    words: list[str]
    linked: int
    place: str = ""
    keep: bool | None = None


@dataclass(eq=False)
class Element:
    """An element of a page: `holds` tells whether an article is in it, `later` whether one began before it."""

    tag: str = ""
    attributes: str = ""
    around: "Element | None" = None
    later: bool = False
    holds: bool = False
    n_words: int = 0
    place: str = ""

    def outward(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.around


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page in order; `place` tells whether one stands in the article, beside it, or in neither."""
    blocks: list[Block] = []
    elements = [Element()]
    inside: list[Element] = []
    open_tags = elements[:]
    text, linked, in_link, article, at = [], 0, False, False, 0

    def take(part: str) -> None:
        nonlocal linked
        if part:
            text.append(part)
            linked += len(part.split()) if in_link else 0

    def close() -> None:
        nonlocal linked
        if words := unescape("".join(text)).split():
            blocks.append(Block(words, linked))
            inside.append(open_tags[-1])
        text.clear()
        linked = 0

    for token in TOKEN.finditer(html):
        take(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"]
        if not tag or tag in INLINE:
            continue
        close()
        if tag not in NESTED:
            continue
        if not token["end"]:
            if tag in CONTENT:
                for element in open_tags:
                    element.holds = True
            open_tags.append(Element(tag, token["rest"], open_tags[-1], later=article))
            elements.append(open_tags[-1])
            article |= tag in ("article", "main")
        elif any(tag == element.tag for element in open_tags):
            while open_tags.pop().tag != tag:
                pass
    take(html[at:])
    close()
    for block, element in zip(blocks, inside, strict=True):
        for outer in element.outward():
            outer.n_words += len(block.words)
    for element in elements[1:]:
        element.place = _place(element, elements[0].n_words)
    for block, element in zip(blocks, inside, strict=True):
        block.place = element.place
    return blocks


def _place(element: Element, page_words: int) -> str:
    """Where an element stands, once that of the one around it is known.

    Names often tell of the layout, as `has-sidebar` does, and some pages are one form. So
    neither puts the body or an article beside the text, nor what holds an article or most of
    the page. A whole name such as `comments` still does so for what follows an article, as
    comments may be articles too.
    """
    tag, around = element.tag, element.around.place
    if around == "beside":
        return around
    if tag in CONTENT:
        return around if tag == "body" else "article"
    if tag in OUTSIDE and not (tag == "header" and around == "article"):
        return "beside"
    names = {name for found in NAMES.findall(element.attributes) for name in "".join(found).lower().split()}
    if names & ASIDE_NAMES and (element.later or not element.holds):
        return "beside"
    if tag == "form" or any(ASIDE_NAMES.intersection(re.split("[_-]+", name)) for name in names):
        return around if element.holds or 2 * element.n_words > page_words else "beside"
    return around


def main_text(html: str | None, long: int = 12, stop_share: float = 0.1, link_share: float = 0.5) -> str:
    """The text of a page's article, blocks joined by one space; empty for a page without any.

    A block is kept at once if it stands in an article element or has at least `long` words,
    `stop_share` of them stop words, and dropped at once beside the article or with
    `link_share` of its words in links. The others follow the nearest decided block, of two
    equally near ones the kept one; a page without decided blocks is kept whole.
    """
    blocks = blocks_of(html or "")
    for block in blocks:
        n = len(block.words)
        if block.place == "beside" or block.linked > link_share * n:
            block.keep = False
        elif block.place == "article":
            block.keep = True
        elif n >= long:
            block.keep = sum(word.lower().strip(".,;:!?") in STOP_WORDS for word in block.words) >= stop_share * n
    decided = [k for k, block in enumerate(blocks) if block.keep is not None]
    labels = [block.keep for block in blocks]
    right = 0
    for k, block in enumerate(blocks):
        while right < len(decided) and decided[right] < k:
            right += 1
        if block.keep is None:
            near = [(abs(d - k), not blocks[d].keep) for d in decided[max(right - 1, 0) : right + 1]]
            labels[k] = not min(near)[1] if near else True
    return " ".join(word for block, keep in zip(blocks, labels, strict=True) if keep for word in block.words)


def extract_text(html: Column) -> Column:
    """`main_text` of a column of whole pages; null gives an empty text."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extracted(html)
