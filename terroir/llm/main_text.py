"""The main text of web pages: rules for blocks, in two passes.

A page is cut into blocks at the tags that begin a new paragraph. The first
pass decides what is clear: menus, adverts and the like are marked as such in
most pages or consist of links, and long blocks with many frequent words are
running text. Frequent words are learned from the pages, so this holds for any
language. Short blocks, tables and code stay open; in the second pass the
decided blocks on both sides and the tags for the article vote on them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.llm.arrow import ROWS, with_column
from terroir.operators.materialize import materialize_table

#: Fewer characters make a block short; outside the article's tags, if a page has them, fewer than ``LONG``.
SHORT, LONG = 60, 200
MOST_LINKS = 0.5
#: Share of frequent words in running text.
LEAST_FREQUENT = 0.15
#: A frequent word comes again for at least this share of the words of the pages that have it,
LEAST_REPEATS = 1 / 250
#: and those pages hold at least this share of all words. So there are at most 500,000 such words, however many pages.
LEAST_SPREAD = 1 / 2000
#: Weight of the article's tags for an open block; each side of it has 1.
TAG_VOTES = 1.5
LONGEST_WORD = 24
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000

_NEW_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
#: Elements whose content is plain characters up to their end tag; the first two take the rest of the page without one.
_PLAIN = ("script", "style", "title", "textarea", "iframe")
#: Other elements that aren't part of the text.
_UNREAD = frozenset("noscript template svg math select button object canvas".split())
_ASIDE = frozenset("nav aside footer form header menu dialog".split())
_MAIN = frozenset(("article", "main"))
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr p li dt dd tr td th".split())
#: Words in a class, id or role that mark what isn't the article.
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|foot(?:er|ers)?|head(?:er|ers)|masthead|"
    r"side-?bar\w*|aside|widget\w*|related|recommend\w*|share|sharing|social|comments?|commentlist|replies|disqus\w*|discussion|cookies?|consent|gdpr|notice|"
    r"newsletter|subscri\w*|signup|login|popup|modal|overlay|pagination|pager|toolbar|search|copyright|legal|complementary|contentinfo|alert)(?=$|[\s_-])",
    re.I,
)
# No part gives back what it has matched, so any page is read in one go. A tag or comment that the page ends in is left out.
_MARK = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][A-Za-z0-9:-]*+)"
    r"(?P<rest>(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S,
)
_PLAIN_END = {tag: re.compile(rf"</{tag}\b", re.I) for tag in _PLAIN}
#: Scripts that put no spaces between words; each of their letters counts as one.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    text: str
    link_chars: int
    aside: bool
    main: bool
    label: bool | None = None


def _tags(html: str) -> list[tuple[str, str, bool, str]]:
    """The text before each tag, the tag's name, whether it closes, and its attributes; last comes the text at the end."""
    found, text, end = [], [], 0
    while mark := _MARK.search(html, end):
        text.append(html[end : mark.start()])
        end = mark.end()
        if mark["tag"]:
            tag, closes = mark["tag"].lower(), bool(mark["close"])
            found.append(("".join(text), tag, closes, mark["rest"]))
            text.clear()
            if tag in _PLAIN and not closes:
                last = _PLAIN_END[tag].search(html, end)
                end = last.start() if last else len(html) if tag in _PLAIN[:2] else end
    return [*found, ("".join([*text, html[end:]]), "", True, "")]


def _unread_ends(tags: list[tuple[str, str, bool, str]]) -> dict[int, int]:
    """The place of the end tag of each element that isn't read, by the place of its start."""
    ends, opened = {}, {tag: [] for tag in _UNREAD}
    for k, (_, tag, closes, _) in enumerate(tags):
        if tag in _UNREAD:
            if not closes:
                opened[tag].append(k)
            elif opened[tag]:
                ends[opened[tag].pop()] = k
    return ends


@dataclass
class _Open:
    """An open element, and whether it or one around it is set apart or the article."""

    tag: str
    aside: bool
    main: bool


def page_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, with the white space in them made single.

    End tags may be missing: an element that isn't read then ends at the next
    block, and ``/>`` ends a drawing or formula.
    """
    blocks: list[Block] = []
    opened, open_tags = [_Open("", False, False)], Counter()
    parts: list[str] = []
    linked, in_link, unread, last_unread = 0, False, False, -1

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, linked, opened[-1].aside, opened[-1].main))
        parts.clear()
        linked = 0

    tags = _tags(html)
    ends = _unread_ends(tags)
    for k, (text, tag, closes, rest) in enumerate(tags):
        if k <= last_unread:
            continue
        if not unread:
            parts.append(text)
            if in_link:
                linked += len(" ".join(unescape(text).split()))
        if tag in _UNREAD:
            if not closes and not (tag in ("svg", "math") and rest.endswith("/")):
                last_unread, unread = ends.get(k, k), k not in ends
            continue
        if tag in _NEW_BLOCK:
            finish()
            unread = False
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            in_link = not closes
        if tag in _EMPTY or tag not in _NEW_BLOCK and tag != "span":
            continue
        if closes:
            while open_tags[tag]:
                last = opened.pop().tag
                open_tags[last] -= 1
                if last == tag:
                    break
        elif not rest.endswith("/"):
            around = opened[-1]
            names = " ".join("".join(m.groups("")) for m in _NAMES.finditer(rest))
            aside = tag in _ASIDE and not (tag == "header" and around.main) or tag not in _MAIN and bool(_ASIDE_WORDS.search(names))
            opened.append(_Open(tag, around.aside or aside, around.main or tag in _MAIN))
            open_tags[tag] += 1
    finish()
    return blocks


def _set_apart(block: Block) -> bool:
    """Whether a block is marked as something else than the article, or consists of links."""
    return block.aside or block.link_chars > MOST_LINKS * len(block.text)


def _word_counts(blocks: list[Block]) -> Counter[str]:
    return Counter(w for b in blocks if not _set_apart(b) for w in _WORD.findall(b.text.lower()))


def frequent_words(pages: DataFrame, html_column: str = "html") -> frozenset[str]:
    """Words that come again and again in the pages that have them, as function words do in any language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {}

        def packed() -> pa.RecordBatch:
            columns = [list(found), [n for n, _ in found.values()], [n for _, n in found.values()]]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["word", "repeats", "around"])

        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, whole.num_rows, ROWS)):
            for html in batch.column(0):
                counts = _word_counts(page_blocks(html.as_py() or ""))
                size = sum(counts.values())
                # The empty word stands for all pages.
                for word, n in [("", 1), *counts.items()]:
                    if len(word) <= LONGEST_WORD and not word.isdigit():
                        sums = found.setdefault(word, [0, 0])
                        sums[0] += n - 1
                        sums[1] += size
                if len(found) > HELD_WORDS:
                    yield packed()
                    found.clear()
        yield packed()

    words = pages.select(html_column).mapInArrow(counted, "word string, repeats bigint, around bigint")
    sums = materialize_table(words.groupBy("word").agg(F.sum("repeats").alias("repeats"), F.sum("around").alias("around")), "page-words")
    total = sums.where("word = ''").first()
    if not total:
        return frozenset()
    often = (F.col("repeats") > 0) & (F.col("repeats") >= LEAST_REPEATS * F.col("around"))
    return frozenset(r["word"] for r in sums.where(often & (F.col("around") >= LEAST_SPREAD * total["around"])).select("word").collect())


def _decide(block: Block, has_main: bool, frequent: frozenset[str]) -> bool | None:
    """First pass: True for running text, False for what is set apart, None if only the surroundings can tell."""
    if _set_apart(block):
        return False
    if len(block.text) < (LONG if has_main and not block.main else SHORT):
        return None
    words = _WORD.findall(block.text.lower())
    return bool(words) and sum(w in frequent for w in words) >= LEAST_FREQUENT * len(words) or None


def _sides(blocks: list[Block]) -> list[tuple[int, bool] | None]:
    """Distance and label of the nearest decided block before each block.

    Within the article's tags only blocks of the article count, without the adverts and comments inside it.
    """
    found, last, last_main = [], None, None
    for k, block in enumerate(blocks):
        near = last_main if block.main else last
        found.append(near and (k - near[0], near[1]))
        if block.label is not None:
            last = k, block.label
            if block.main and not block.aside:
                last_main = last
    return found


def main_text(html: str | None, frequent: frozenset[str] | None = None) -> str:
    """Blocks of the article joined by an empty line; empty if there are none.

    ``frequent`` comes from :func:`frequent_words`; without it, the page's own repeated words count.
    """
    blocks = page_blocks(html or "")
    if frequent is None:
        counts = _word_counts(blocks)
        size = sum(counts.values())
        frequent = frozenset(w for w, n in counts.items() if n > 1 and n - 1 >= LEAST_REPEATS * size)
    has_main = any(b.main and not _set_apart(b) for b in blocks)
    for block in blocks:
        block.label = _decide(block, has_main, frequent)
    if not has_main and not any(b.label for b in blocks):
        # A page without running text may consist of a table or code.
        for block in blocks:
            block.label = True if block.label is None and len(block.text) >= SHORT else block.label
    kept = []
    for block, before, after in zip(blocks, _sides(blocks), reversed(_sides(blocks[::-1]))):
        label = block.label
        if label is None:
            sides = sorted((side for side in (before, after) if side), key=lambda side: (side[0], not side[1]))
            votes = sum(1 if good else -1 for _, good in sides) + has_main * (TAG_VOTES if block.main else -TAG_VOTES)
            # In a tie long blocks stay, and short ones go with the nearer side. Without any decided block, all there is counts as the text.
            label = votes > 0 if votes else len(block.text) >= SHORT or not sides or sides[0][1]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; a null or empty page has an empty text.

    Reads the pages twice, first for their frequent words. An existing column ``name`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(frequent_words(pages, html_column))

    def extractor() -> Callable[[str | None], str]:
        frequent = shared.value
        return lambda html: main_text(html, frequent)

    return with_column(pages, html_column, name, T.StringType(), extractor, pa.string())
