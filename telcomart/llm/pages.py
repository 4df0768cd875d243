"""Main text of web pages.

Markup tells much of what surrounds an article, but not all. So the pages of a
host are compared as well: the suffixes of their words are put in order, and
stretches that begin suffixes of a good part of the pages are boilerplate. On
pages that mark no article, they go where they stand outside the page's main run
of text. On pages that mark several, articles that consist of them are teasers
and go. Apart from that, a marked article is kept whole, with all that it
quotes. An article at several addresses counts as one page, so that its copies
do not make it boilerplate.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that pages must share in a row, pages that must share them, and the
#: part of the host's pages that these must be.
STRETCH = 8
PAGES = 3
SHARE = 0.3
#: The pages of a larger host are dealt out to groups of about this many pages
#: and characters of html, and compared within them.
GROUP_PAGES = 500
GROUP_CHARS = 8_000_000

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
_CHROME_TAGS = frozenset(
    """head nav header footer aside form script style noscript template button select textarea iframe object svg
    dialog menu""".split()
)
_CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words that tell what a class or id is for, and words that may follow them.
_TELLING = re.compile(
    r"ad|ads|adverts?|advertisement|advertising|adsense|sponsor(ed)?|promo(tion)?|banner|cookies?|consent|notices?"
    r"|gdpr|popup|modal|overlay|newsletter|subscribe|signup|paywall|menu|navbar|navigation|nav|breadcrumbs?|sidebar"
    r"|header|footer|masthead|toolbar|widget|share|sharing|social|related|recommended|comments?|disqus|respond"
)
_FOLLOWING = re.compile(r"box|area|bar|list|section|wrapper|container|block|banner|notice|slot|unit|form|links?|thread|\d+")
#: Layouts name what they have or lack, and articles have headers of their own.
_LAYOUT = frozenset("has have with no not non without hide hidden show".split())
_OWN_HEADER = frozenset("article entry post story content main section chapter".split())
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")


def names_chrome(name: str) -> bool:
    """Whether a class or id names something around the article: its last
    words are telling ones, as in ``user-comments`` or ``adBox``."""
    parts = [p.lower() for p in _NAME_PARTS.split(name) if p]
    while len(parts) > 1 and _FOLLOWING.fullmatch(parts[-1]) and not _TELLING.fullmatch(parts[-1]):
        parts.pop()
    if not parts or not _TELLING.fullmatch(parts[-1]) or _LAYOUT & set(parts[:-1]):
        return False
    return parts[-1] != "header" or not _OWN_HEADER & set(parts[:-1])


#: What a head may hold; anything else begins the body.
_HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_P_ENDS = frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul
    xmp""".split()
)
_SECTIONS = ("tbody", "thead", "tfoot")
_TABLE_PARTS = (*_SECTIONS, "tr", "td", "th", "colgroup", "caption")
_SCOPE = ("table", "template", "object", "html")
_CELL = ("td", "th", "caption", *_SCOPE)
_LIST = ("ul", "ol", "menu", "dir", "dl", "button", *_CELL)
#: By start tag: the open elements that it ends, and those beyond which it ends none.
_ENDS = {
    "li": (("li",), _LIST),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), _LIST)),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption", "colgroup"), _SCOPE)),
    "tr": (("tr", "td", "th", "caption", "colgroup"), _SCOPE),
    **dict.fromkeys((*_SECTIONS, "colgroup", "caption"), (_TABLE_PARTS, _SCOPE)),
    "option": (("option",), ("select", "datalist", "optgroup", *_CELL)),
    "optgroup": (("option", "optgroup"), ("select", *_CELL)),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby", *_CELL))),
    "body": (("head",), ()),
}


class _Blocks(HTMLParser):
    """Text blocks of a page, without those that the markup calls chrome."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, in chrome, number of the article
        self.articles = 0
        # Places of each tag in ``open``, and of all that are not inline ("").
        self.places: dict[str, list[int]] = defaultdict(list)
        self.block: list[str] = []
        self.blocks: list[tuple[int, str]] = []  # number of the article (0: in none), text

    def _end_block(self) -> None:
        text = " ".join("".join(self.block).split())
        if text:
            self.blocks.append((self.open[-1][2] if self.open else 0, text))
        self.block = []

    def _close(self, k: int) -> None:
        """Close the k-th open element and all in it."""
        if self.open[k][1] and not (k and self.open[k - 1][1]):
            self._end_block()
        for tag, _, _ in self.open[k:]:
            self.places[tag].pop()
            if tag not in _INLINE:
                self.places[""].pop()
        del self.open[k:]

    def _close_ended(self, ended: tuple[str, ...], scope: tuple[str, ...]) -> None:
        """Close the outermost of the elements ``ended`` that are open within ``scope``."""
        edge = max((self.places[tag][-1] for tag in scope if self.places[tag]), default=-1)
        found = []
        for tag in ended:
            places = self.places[tag]
            found += places[bisect_right(places, edge) :][:1]
        if found:
            self._close(min(found))

    def _imply_ends(self, tag: str) -> None:
        """Close the elements whose end tags may be left out before this start tag."""
        if self.open and self.open[-1][0] == "head" and tag not in _HEAD_TAGS:
            self._close(len(self.open) - 1)
        if tag in _P_ENDS:
            self._close_ended(("p",), ("button", *_CELL))
        if tag in _ENDS:
            self._close_ended(*_ENDS[tag])

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self._end_block()
        self._imply_ends(tag)
        if tag == "br":
            self.block.append(" ")
        if tag in _VOID:
            return
        named = dict(attrs)
        role = (named.get("role") or "").lower()
        names = f"{named.get('class') or ''} {named.get('id') or ''}".split()
        chrome = tag in _CHROME_TAGS or role in _CHROME_ROLES
        if tag not in ("html", "body", "main"):
            chrome = chrome or any(map(names_chrome, names))
        _, in_chrome, in_article = self.open[-1] if self.open else ("", False, 0)
        if not (in_article or in_chrome or chrome) and (tag in ("article", "main") or role == "main"):
            self.articles += 1
            in_article = self.articles
        if chrome and not in_chrome:
            self._end_block()
        self.places[tag].append(len(self.open))
        if tag not in _INLINE:
            self.places[""].append(len(self.open))
        self.open.append((tag, in_chrome or chrome, in_article))

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        if not self.places[tag]:
            return
        k = self.places[tag][-1]
        # An inline end tag does not close blocks.
        if tag not in _INLINE or not self.places[""] or self.places[""][-1] < k:
            self._close(k)

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not (self.open and self.open[-1][1]):
            self.block.append(data)


def numbered_blocks(html: str) -> list[tuple[int, str]]:
    """Blocks of the marked articles, each with its article's number, or of the
    whole page, with 0, if none is marked."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return [block for block in parser.blocks if block[0]] or parser.blocks


def page_blocks(html: str) -> list[str]:
    """Blocks of the marked articles, or of the whole page if none is marked."""
    return [text for _, text in numbered_blocks(html)]


def blocks_column(html: str = "html") -> Column:
    kind = pa.list_(pa.struct([("article", pa.int32()), ("text", pa.string())]))

    def blocks(column: pa.Array) -> pa.Array:
        return pa.array([numbered_blocks(x.as_py() or "") for x in column], kind)

    return F.arrow_udf(blocks, "array<struct<article int, text string>>")(html)


def _suffix_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Rank of the suffix at each place among all, in the order of their first
    ``depth`` words; suffixes that share these have one rank.

    Ranks by some words give those by up to twice as many: a suffix is followed
    by another one, whose rank is known."""
    ranks, known = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        following = np.concatenate([ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)])[: len(ranks)]
        keys = ranks * (len(ranks) + 1) + following
        order = np.argsort(keys)
        turns = np.diff(keys[order], prepend=keys[order[:1]]) != 0
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(turns)
        known += step
    return ranks


def _stories(texts: pa.Array, page: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each page the block that tells most about it, by its length and by how
    few pages hold it. Copies of an article have one story, also where the text
    around them differs."""
    block = texts.dictionary_encode().indices.to_numpy()
    held = np.unique(np.stack([block, page]), axis=1)[0]
    weight = sizes * np.log(1 + len(np.unique(page)) / np.bincount(held)[block])
    name = np.array([zlib.crc32(text.encode()) for text in texts.to_pylist()])
    order = np.lexsort((name, weight, page))
    last = np.flatnonzero(np.diff(page[order], append=-1))
    return np.repeat(name[order][last], np.diff(last, prepend=-1))


def _shared_words(texts: pa.Array, page: np.ndarray, stretch: int, pages: int, share: float) -> np.ndarray:
    """Whether each word of the blocks ``texts``, which are in order of ``page``,
    is in a stretch that enough of the pages share."""
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy()
    words = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    # A word of its own ends each page, so that no stretch goes on in the next.
    ends = np.cumsum(sizes)[np.flatnonzero(np.diff(page, append=-1))]
    ranks = _suffix_ranks(np.insert(words, ends, -1 - np.arange(len(ends))), stretch)
    inner = np.ones(len(ranks), bool)
    inner[ends + np.arange(len(ends))] = False

    stories = _stories(texts, page, sizes)
    story = np.zeros(len(ranks), np.int64)
    story[inner] = np.repeat(stories, sizes)
    often = inner & (np.bincount(ranks)[ranks] >= pages)
    holders = np.bincount(np.unique(np.stack([ranks[often], story[often]]), axis=1)[0], minlength=len(ranks))
    starts = often & (holders[ranks] >= max(pages, share * len(np.unique(stories))))
    covered = np.cumsum(starts)
    covered[stretch:] -= covered[:-stretch].copy()
    return covered[inner] > 0


def _main_run(weights: list[int]) -> range:
    """The blocks in a row whose weights have the largest sum, if any is above zero."""
    run, most, total, start = range(0), 0, 0, 0
    for k, weight in enumerate(weights):
        if total <= 0:
            total, start = 0, k
        total += weight
        if total > most:
            run, most = range(start, k + 1), total
    return run


def _without_shared(blocks: list[dict], shared: np.ndarray) -> str:
    """The text of a page without the words that are ``shared``, where they are
    not part of its article.

    A marked article stays whole if it has words of its own, or if none on the
    page has. Otherwise the article is the main run of blocks, which has the most
    words of its own over shared ones."""
    at, whole, own = 0, [], []
    for block in blocks:
        found = block["text"].split(" ")
        own.append([w for w, gone in zip(found, shared[at : at + len(found)]) if not gone])
        whole.append(found)
        at += len(found)
    if blocks[0]["article"]:
        telling = {b["article"] for b, o in zip(blocks, own) if o} or {b["article"] for b in blocks}
        return "\n".join(b["text"] for b in blocks if b["article"] in telling)
    run = _main_run([2 * len(o) - len(w) for o, w in zip(own, whole)])
    kept = (" ".join(w if k in run else o) for k, (o, w) in enumerate(zip(own, whole)))
    return "\n".join(filter(None, kept))


def _texts(blocks: pa.ListArray, compared: bool, stretch: int, pages: int, share: float) -> list[str]:
    """The main text of each page of a group, from its blocks."""
    counts = pc.list_value_length(blocks).to_numpy()
    texts, shared = blocks.flatten().field("text"), None
    if compared and np.count_nonzero(counts) >= pages:
        shared = _shared_words(texts, np.repeat(np.arange(len(counts)), counts), stretch, pages, share)
    found, at = [], 0
    sizes = np.concatenate([[0], np.cumsum(pc.add(pc.count_substring(texts, " "), 1).to_numpy())])
    for row, count in zip(blocks, counts):
        word, after = sizes[at], sizes[at + count]
        if shared is not None and shared[word:after].any():
            found.append(_without_shared(row.as_py(), shared[word:after]))
        else:
            found.append("\n".join(texts[at : at + count].to_pylist()))
        at += count
    return found


def main_text(pages_: DataFrame, stretch: int = STRETCH, pages: int = PAGES, share: float = SHARE) -> DataFrame:
    """page_id, url, text and n_chars of each page.

    White space in a block is one space, blocks are joined by line breaks. A
    null or empty page has an empty text. Every page is compared with others of
    its host; a page without a host is compared with no other.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    placed = pages_.select("page_id", "url", "html", host.alias("host"))
    size = F.greatest(F.count("*") / GROUP_PAGES, F.sum(F.length("html")) / GROUP_CHARS)
    # One row for each host of more than one group.
    large = placed.groupBy("host").agg(F.ceil(size).alias("groups")).where("groups > 1")
    group = F.coalesce(F.pmod(F.xxhash64("page_id", "url"), "groups"), F.lit(0)).alias("group")
    parsed = placed.join(F.broadcast(large), "host", "left").select(
        "host", group, "page_id", "url", blocks_column().alias("blocks")
    )

    def texts(key: tuple, rows: pa.Table) -> pa.Table:
        found = _texts(rows["blocks"].combine_chunks(), key[0].as_py() != "", stretch, pages, share)
        return rows.select(["page_id", "url"]).append_column("text", pa.array(found, pa.string()))

    layout = T.StructType([*pages_.select("page_id", "url").schema, T.StructField("text", T.StringType())])
    read = parsed.groupBy("host", "group").applyInArrow(texts, layout)
    return read.withColumn("n_chars", F.length("text").cast("long"))
