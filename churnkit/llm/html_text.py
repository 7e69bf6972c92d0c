"""Main text of web pages, by labelling every block in the context of its page.

A page is read as its sequence of text blocks.  A bidirectional LSTM sees, for
each block, hashed vectors of its tag path and of its words, and decides with
the whole sequence in view which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.bilstm import BiLSTM
from churnkit.llm.common import long_texts, table
from churnkit.llm.learning import sample_about

PATH_SLOTS, WORD_SLOTS = 128, 32
# Bounds of the training sample: pages read, and blocks learned from per page.
MAX_PAGES, MAX_BLOCKS = 400, 60
# Blocks labelled at once, unless a single page has more.
MAX_TOGETHER = 1 << 14

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object"}
# Opening one of these ends an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A run of text between block-level tags; ``path`` holds tags and the words of classes and ids.

    Each name stands once in the path outside the article's element and once from there on.
    """
    path: tuple[str, ...]
    text: str
    linked: float


def article_start(path: Sequence[str]) -> int:
    """Where in a path the outermost element for the article begins; the path's length if there is none."""
    return next((i for i, name in enumerate(path) if name in ("article", "main")), len(path))


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.in_link = self.hidden = self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = [name for _, names in self.open for name in names]
            start = article_start(names)
            path = (*dict.fromkeys(names[:start]), *dict.fromkeys(names[start:]))
            self.blocks.append(Block(path, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.in_link -= tag == "a"
            self.hidden -= tag in UNSEEN
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
            if tag in SIBLINGS and self.open and self.open[-1][0] in SIBLINGS[tag]:
                self.leave(len(self.open) - 1)
            while self.open and self.open[-1][0] == "p":
                self.leave(len(self.open) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        self.open.append((tag, (tag, *(f".{w}" for w in re.findall("[a-z]+", marks.lower())))))
        self.in_link += tag == "a"
        self.hidden += tag in UNSEEN

    def handle_endtag(self, tag):
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag not in INLINE:
            self.flush()
        if depth is not None:
            self.leave(depth)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.in_link > 0)


def blocks_of(html: str | None) -> list[Block]:
    """The text blocks of a page in order, scripts and styles left out."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def _slots(words, n: int) -> np.ndarray:
    out = np.zeros(n, np.float32)
    for word in words:
        h = crc32(word.encode("utf-8", "replace"))
        out[h % n] += 1 if h & 0x10000 else -1
    return out


def features(block: Block) -> np.ndarray:
    """Tag path, words, and the block's length, links and closing sign."""
    words = block.text.split()
    shown = _slots({w.lower() for w in words}, WORD_SLOTS) / max(1.0, np.sqrt(len(words)))
    shape = [np.log1p(len(block.text)) / 6, block.linked, block.text[-1] in ".!?:;,", 1.0]
    return np.concatenate([_slots(set(block.path), PATH_SLOTS), shown, np.array(shape, np.float32)])


# Where the text of an article and everything else usually stands, as tag paths with
# class words; used to set training pages in other layouts than their own.
ARTICLE_PLACES = ["article", "main", "main article", "div .content", "div .post .body", "div .entry .content", "div .article",
                  "section .article .body", "div .story", "div .text", "td .content", "div .main"]
OTHER_PLACES = ["nav", "nav ul li", "ul .menu li", "div .nav", "header", "div .header", "footer", "div .footer", "aside",
                "div .sidebar", "div .ad", "div .ads", "div .advert", "div .banner", "div .sponsored", "div .promo",
                "form", "form label", "form .newsletter", "div .cookie .notice", "div .notice", "div .consent",
                "div .alert", "div .popup", "div .comments", "section .comments div .comment", "ol .comment .list li",
                "div .related", "div .share", "div .social", "div .breadcrumb", "div .subscribe", "button", "head title"]
OTHER_TAGS = {"nav", "header", "footer", "aside", "form", "head", "button", ".ad"}
# Inside an article, the class words of other places tell as well, but it has headers and lists of its own.
HEADERS, HEADLINES = {"header", ".header"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
OTHER_INSIDE = (OTHER_TAGS | {w for place in OTHER_PLACES for w in place.split() if w[0] == "."}) - HEADERS - {".list"}


def is_article(block: Block) -> bool | None:
    """What a page's own markup says of a block, if it says anything.

    A form around the article says nothing, since some sites put whole pages
    into one.  Neither does an article's own header, except of headlines.
    """
    start = article_start(block.path)
    outside, inside = set(block.path[:start]), set(block.path[start:])
    if not inside:
        return False if OTHER_TAGS & outside else None
    if (OTHER_TAGS - {"form"}) & outside or OTHER_INSIDE & inside:
        return False
    return None if HEADERS & inside and not HEADLINES & inside else True


def by_length(blocks: list[Block]) -> list[tuple[Block, bool]]:
    """A guess for pages whose markup names no article: its text is in the longer blocks that are not links."""
    mean = sum(len(b.text) for b in blocks) / max(1, len(blocks))
    return [(b, len(b.text) >= mean and b.linked < 0.5) for b in blocks]


def relaid(known: list[tuple[Block, bool | None]], rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """A page's blocks in another common layout, with other elements before, within and after the article.

    Comments and notices borrow the wording of the article, so that place and
    context have to tell them apart.
    """
    article, rest = [b for b, k in known if k], [b for b, k in known if k is False]
    article = article[:MAX_BLOCKS]
    outer = ("html", "body", *(["div"] * int(rng.integers(0, 2))))
    own = (*outer, *ARTICLE_PLACES[rng.integers(len(ARTICLE_PLACES))].split())

    def others(inside: tuple[str, ...]) -> list[tuple[Block, bool]]:
        place, out = OTHER_PLACES[rng.integers(len(OTHER_PLACES))].split(), []
        pool = article if article and rng.random() < 0.5 else rest or article
        for _ in range(int(rng.integers(1, 5)) if pool else 0):
            text = pool[rng.integers(len(pool))].text
            if rng.random() < 0.6:
                text = " ".join(text.split()[:rng.integers(1, 12)])
            path = (*inside, *place, *(["p"] if rng.random() < 0.5 else []))
            linked = float(rng.random() < 0.5) * (place[0] in ("nav", "ul", "footer", "aside"))
            out.append((Block(tuple(dict.fromkeys(path)), text, linked), False))
        return out

    out = [pair for _ in range(rng.integers(1, 4)) for pair in others(outer)]
    for i, block in enumerate(article):
        tag = "h1" if i == 0 else "p" if rng.random() < 0.9 else rng.choice(["h2", "li", "blockquote", "pre", "td"])
        out.append((Block(tuple(dict.fromkeys((*own, str(tag)))), block.text, block.linked), True))
        if rng.random() < 0.08:
            out += others(own)
    return out + [pair for _ in range(rng.integers(1, 4)) for pair in others(own if rng.random() < 0.3 else outer)]


class BlockLabeller:
    """Says for every block of a page whether it belongs to the article."""

    def __init__(self, n_hidden: int = 16):
        self.net = BiLSTM(PATH_SLOTS + WORD_SLOTS + 4, n_hidden, 2, one_hot=False)

    @staticmethod
    def _batch(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), PATH_SLOTS + WORD_SLOTS + 4), np.float32)
        mask = np.zeros((steps, len(pages)), np.float32)
        for i, blocks in enumerate(pages):
            x[:len(blocks), i], mask[:len(blocks), i] = [features(b) for b in blocks], 1
        return x, mask

    def fit(self, pages: list[list[tuple[Block, bool]]], epochs: int = 12) -> float:
        pages = [p for p in pages if p]
        x, mask = self._batch([[b for b, _ in page] for page in pages])
        labels = np.zeros(mask.shape, np.int64)
        for i, page in enumerate(pages):
            labels[:len(page), i] = [k for _, k in page]
        return self.net.fit(x, mask, labels, crf=False, epochs=epochs, batch=32)

    def articles(self, pages: list[list[Block]]) -> list[list[Block]]:
        """The article's blocks of each page; pages of similar length are labelled together."""
        out: list[list[Block]] = [[] for _ in pages]
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: len(pages[i]))
        while order:
            size = max(1, min(64, MAX_TOGETHER // len(pages[order[-1]])))
            some, order = order[-size:], order[:-size]
            scores = self.net.scores(*self._batch([pages[i] for i in some]))
            for k, i in enumerate(some):
                out[i] = [b for b, s in zip(pages[i], scores[:, k]) if s[1] > s[0]]
        return out

    def article(self, blocks: list[Block]) -> list[Block]:
        return self.articles([blocks])[0]


def learn_layout(pages: DataFrame, html_col: str = "html", layouts: int = 3, seed: int = 0) -> BlockLabeller:
    """Train on a bounded sample of pages, each set in several layouts.

    Pages whose markup names the article also serve as they are; of others
    only the texts are used, since their own layout does not tell.
    """
    rows = sample_about(pages.select(F.col(html_col).alias("html")).where("html IS NOT NULL"), MAX_PAGES, "html")
    rng, examples = np.random.default_rng(seed), []
    for html in sorted(r.html for r in rows.select("html").toLocalIterator()):
        blocks = blocks_of(html)
        known = [(b, is_article(b)) for b in blocks]
        marked = [(b, k) for b, k in known[:2 * MAX_BLOCKS] if k is not None]
        if any(k for _, k in marked):
            examples.append(marked)
        elif not any(k for _, k in known):
            known = by_length(blocks)
        if any(k for _, k in known):
            examples += [relaid(known, rng) for _ in range(layouts)]
    labeller = BlockLabeller()
    if examples:
        labeller.fit(examples)
    return labeller


def main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> Column:
    """The article's blocks, joined by blank lines; a null or empty page gives an empty text."""
    shared = long_texts(pages).sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_ in batches:
            found = shared.value.articles([blocks_of(page) for page in pages_])
            yield pd.Series(["\n\n".join(b.text for b in blocks) for blocks in found], dtype=object)

    return F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its address and main text."""
    pages = table(spark, root, "pages")
    found = pages.select("page_id", "url", main_text(pages, learn_layout(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
