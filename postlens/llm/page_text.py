"""Main text of web pages, with the help of each site's style tree.

The pages of a host are merged into one tree of elements, keyed by their place (tags
and class names from the body down).  Each place gets two entropies over the host's
different pages: of its presentation (the tags inside it) and of its content.  A place
that shows the same on page after page has a low importance; the text that most of the
pages show there is removed, and whatever else a page shows there or below it stays.
Menus and adverts can differ from page to page; elements that their tag or class names
as such are removed as well, whatever their entropy.  Within running text only adverts
are.  Of the rest the articles count that hold at least half as much text as the longest;
where a page has twice as much text outside its articles, or none inside, that text counts.

Defined results: a null or empty page, or one without main text, gives an empty text.
A null or malformed address belongs to a host of its own, named empty.  Repeated pages
count once in the entropies.  An empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.workspace import materialize

MIN_PAGES = 10           # different pages a place must be on before it is judged
MIN_IMPORTANCE = 0.3     # of entropy relative to pages that all differ

# Elements whose text is never shown as text, read up to their end tag.  Of them only an
# svg can close itself.
_HIDDEN = "script|style|noscript|template|textarea|svg|iframe|title"
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<({_HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s "
                    "samp small span strong sub sup time tt u var wbr".split())
_NOISE_TAGS = frozenset("nav aside footer form button select dialog menu head".split())
_NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies disqus footer form header masthead menu nav navbar navigation "
    "newsletter notice popup promo promoted related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
# Words after the main word of a name, as in "ad-box" or "sidebar-left", and first words of
# names that tell what an element has, not what it is, as in "has-sidebar".
_TRAILING_WORDS = frozenset(
    "area bar block body bottom box column container content fixed group inner item items left "
    "list panel primary right row secondary section slot top unit widget wrap wrapper".split())
_STATE_WORDS = frozenset("has with without no is hide show".split())
_NEVER_NAMED_NOISE = frozenset("html body main article h1".split())
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement promo promoted sponsor sponsored".split())
# First words that make a header one of the text, as in "entry-header", not of the site.
_TEXT_WORDS = frozenset("article content entry page post story".split())
# A start tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class _Named:
    """An element that its names call noise, and the next such element around it."""

    around: _Named | None
    has_article: bool = False


@dataclass
class _Open:
    """An open element: its place in the site's tree and what it inherits."""

    tag: str
    place: int
    noise: bool = False              # by its tag or one around it
    article: int = 0                 # number of the outermost article around, from 1
    named: _Named | None = None
    code: bool = False
    linked: bool = False
    inline_noise: str = ""           # main word of an inline element's name


@dataclass
class Block:
    """Text of one block and the elements around it."""

    place: int
    noise: bool
    article: int
    named: _Named | None
    parts: list[tuple[str, str]] = field(default_factory=list)   # text, inline noise word
    linked: int = 0                  # characters within links

    def text(self) -> str:
        """The block's text; inline elements named noise count where other text is around."""
        if not any(text.strip() for text, noise in self.parts if not noise):
            return ""
        shown = (text for text, noise in self.parts if noise not in _ADVERT_WORDS)
        return " ".join(html.unescape("".join(shown)).split())


def page_blocks(page: str) -> tuple[list[Block], dict[int, list[str]]]:
    """The page's blocks in order, and the tags found inside each place."""
    stack = [_Open("", 0)]
    blocks = [Block(0, False, 0, None)]
    inside: dict[int, list[str]] = {}
    at = articles = 0

    def start_block() -> None:
        top = stack[-1]
        blocks.append(Block(top.place, top.noise, top.article, top.named))

    def add(text: str) -> None:
        blocks[-1].parts.append((text, stack[-1].inline_noise))
        blocks[-1].linked += len(text) * stack[-1].linked

    def close(k: int) -> None:
        block_ended = any(o.tag not in _INLINE for o in stack[k:])
        del stack[k:]
        if block_ended:
            start_block()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if token[2]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if k:
                close(k)
            elif tag not in _INLINE:
                start_block()
            continue
        inside.setdefault(stack[-1].place, []).append(tag)
        if tag == "br":
            add(" ")
        if tag in _EMPTY:
            continue
        if tag in _INLINE:
            top = stack[-1]
            code = top.code or tag == "code"
            word = "" if code else _noise_word(tag, token[4])
            stack.append(_Open(tag, top.place, top.noise, top.article, top.named, code,
                               top.linked or tag == "a", top.inline_noise or word))
            continue
        # A block ends an open paragraph, and a list item or cell the one before it.
        ended = _ENDS.get(tag, set())
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag == "p" or stack[k].tag in ended:
                del stack[k:]
                break
            if stack[k].tag not in _INLINE:
                break
        top = stack[-1]
        noisy = top.noise or tag in _NOISE_TAGS or (
            tag == "header" and not top.article and not _is_text_header(token[4]))
        named = _Named(top.named) if _noise_word(tag, token[4]) else top.named
        article = top.article
        if tag in ("article", "main") and not noisy:
            around = named
            while around and not around.has_article:
                around.has_article = True
                around = around.around
            if not article and not named:
                articles += 1
                article = articles
        names = ".".join(re.sub(r"\d+", "#", n) for n in _names(token[4])) if token[4] else ""
        stack.append(_Open(tag, _digest(f"{top.place}/{tag}.{names}"), noisy, article, named,
                           top.code or tag == "pre", top.linked))
        start_block()
    add(page[at:])
    # Names do not make noise of what holds the page's only article.
    elsewhere = any(b.article and not b.noise and not b.named and b.text() for b in blocks)
    for block in blocks:
        block.noise |= block.named is not None and (elsewhere or not block.named.has_article)
    return blocks, inside


def _names(attributes: str) -> list[str]:
    return sorted({n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "")
                   .split()}) if attributes else []


def _noise_word(tag: str, attributes: str) -> str:
    """The main word of a class, id or role, if it stands for noise."""
    if not attributes or tag in _NEVER_NAMED_NOISE:
        return ""
    return next((word for name in _names(attributes) if (word := _main_word(name)) in _NOISE_WORDS), "")


def _main_word(name: str) -> str:
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[0] in _STATE_WORDS:
        return ""
    while len(words) > 1 and words[-1] in _TRAILING_WORDS:
        words.pop()
    return "" if words[-1] == "header" and words[0] in _TEXT_WORDS else words[-1]


def _is_text_header(attributes: str) -> bool:
    """Whether names call a header that of a text, as "entry-header" does."""
    words = [[w.lower() for w in _WORDS.findall(name)] for name in _names(attributes)]
    return any(w and w[0] in _TEXT_WORDS for w in words)


def main_text(page: str | None, repeated: Iterable[tuple[int, int]] = ()) -> str:
    """Text of the article, one line per block, without noise and what the site repeats:
    places, each with the digest of the text that is removed there."""
    blocks, _ = page_blocks(page or "")
    shown = texts_by_place(blocks)
    removed = {place for place, value in repeated if place in shown
               and _digest("\n".join(shown[place])) == value}
    kept = [(b, text) for b in blocks if not b.noise and (text := b.text()) and b.place not in removed]
    sizes: Counter[int] = Counter()
    for block, text in kept:
        sizes[block.article] += max(len(text) - block.linked, 0)
    outside = sizes.pop(0, 0)
    longest = max(sizes.values(), default=0)
    main = {0} if not sizes or outside > 2 * longest else {
        article for article, size in sizes.items() if 2 * size >= longest}
    return "\n".join(text for block, text in kept if block.article in main)


def texts_by_place(blocks: list[Block]) -> dict[int, list[str]]:
    """What a page shows at each place, without noise."""
    texts: dict[int, list[str]] = {}
    for block in blocks:
        if not block.noise and block.place and (text := block.text()):
            texts.setdefault(block.place, []).append(text)
    return texts


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)),
                      F.lit(""))


def repeated_texts(pages: DataFrame) -> DataFrame:
    """Per host, the places of low importance and the digest of the text that more than half
    of their pages show there: ``host``, ``repeated``."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                blocks, inside = page_blocks(page or "")
                own = _digest(page or "")
                for place, parts in texts_by_place(blocks).items():
                    shown = _digest("\n".join(parts))
                    style = _digest(" ".join(inside.get(place, ())))
                    rows += [(host, place, "content", shown, own), (host, place, "style", style, own)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows)], ["host", "place", "kind", "value", "page"])

    seen = (pages.select(host_of(pages["url"]).alias("host"), pages["html"].cast("string"))
            .mapInArrow(features, "host string, place long, kind string, value long, page long"))
    counts = (seen.distinct().groupBy("host", "place", "kind", "value")
              .agg(F.count("*").alias("n")))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(
        F.greatest(total, F.lit(2)))
    importance = (counts.groupBy("host", "place", "kind")
                  .agg(total.alias("pages"), entropy.alias("entropy"),
                       F.max("n").alias("most"), F.max_by("value", "n").alias("value"))
                  .filter(F.col("pages") >= MIN_PAGES)
                  .groupBy("host", "place")
                  .agg(F.max("entropy").alias("importance"),
                       F.max(F.when((F.col("kind") == "content") & (F.col("most") * 2 > F.col("pages")),
                                    F.col("value"))).alias("value")))
    return (importance.filter((F.col("importance") < MIN_IMPORTANCE) & F.col("value").isNotNull())
            .groupBy("host").agg(F.collect_list(F.struct("place", "value")).alias("repeated")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars``."""
    noise = materialize(repeated_texts(pages), "repeated-texts")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, [(r["place"], r["value"]) for r in found or ()]) for page, found in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    found = (pages.select(pages["page_id"].cast("long"), pages["url"].cast("string"),
                          pages["html"].cast("string"), host_of(pages["url"]).alias("host"))
             .join(noise, "host", "left").select("page_id", "url", "html", "repeated")
             .mapInArrow(extract, "page_id long, url string, text string"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
