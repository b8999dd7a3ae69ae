"""Main text of web pages by a conditional random field over the blocks of the page.

A page is cut into leaf blocks: runs of text without a block-level tag inside.
A block is described by the tags and class names around it and by its own
text.  A linear-chain model labels the blocks of a page together as article or
furniture, so neighbours inform each other (Viterbi decoding).

The model is fitted to labelled pages.  Pages whose markup says what each
block is (an ``article`` or ``main`` element or a class of that name, with
``nav``, ``footer`` and the like around it) serve as such; in half of them these
signs are hidden from the features, so that the model also learns from text and
neighbours alone.  The weights start from, and are drawn towards, what holds for
most pages (``PRIOR``): a table without any labelled page is read by these.

Defined results: a null, empty or broken page gives what text can be read,
empty if there is none; an unclosed comment, script or style runs to the end.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.llm.texts import map_texts

#: Labelled pages that the model is fitted to, at most.
TRAINING_PAGES = 100

#: Elements whose content is never text of the page.
UNSEEN = "script|style|template|noscript|textarea|select|button|title|svg|iframe|object|canvas|audio|video"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
                   r"""<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Tags that stand inside a line of text, those of formulas included.
INLINE = frozenset("math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt "
                   "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics ".split()) | frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without a closing tag, or that need none; they open no region of the page.
LOOSE = frozenset("area base br col dd dt embed hr img input li link meta option p param source tbody td tfoot th thead "
                  "tr track wbr html body head".split())
ARTICLE_TAGS = frozenset("article main".split())
FURNITURE_TAGS = frozenset("nav aside footer dialog menu".split())
#: Parts of class, id and role names that mark a region as something else than the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disqus footer form gdpr login menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Of these, the ones that hold texts which may be ``article`` elements of their own, such as each comment.
OTHER_TEXTS = frozenset("ad ads advert advertisement comment comments disqus promo related replies reply sponsor sponsored widget".split())
ARTICLE_NAMES = frozenset("article content main post story".split())
#: These name a part of the page outside an article, but the article's own heading inside one.
HEADINGS = frozenset("header masthead".split())

FEATURES = ("bias", "article region", "furniture region", "no region", "heading", "list item", "mostly links", "some links",
            "under 5 words", "5 to 14 words", "15 to 39 words", "40 words or more", "sentence end", "copyright sign")
REGION_FEATURES = slice(1, 4)
#: Weight of each feature for the article before any page is seen: a named region decides, else long sentences without links.
PRIOR = (-0.5, 6, -6, 0, 0.5, -0.5, -3, 0, -0.5, 0.5, 1.5, 2.5, 1, -2)
FURNITURE, ARTICLE = 0, 1


def region_of(tag: str, attributes: str, inside: str) -> str:
    """What region an element opens: article, furniture, wrapper, or that of the elements around it.

    A wrapper is furniture by its class names only, or a form.  Such elements may
    stand around a whole page, so an ``article`` or ``main`` element in one opens an article.
    """
    names = {part for value in NAMES.findall(attributes) for part in re.findall("[a-z]+", value.lower())}
    if tag in FURNITURE_TAGS or names & OTHER_TEXTS and tag != "main":
        return "furniture"
    if inside == "furniture":
        return inside
    if tag in ARTICLE_TAGS:
        return "article"
    if tag == "form" or names & FURNITURE_NAMES or (tag in HEADINGS or names & HEADINGS) and inside != "article":
        return "wrapper"
    return "article" if names & ARTICLE_NAMES and inside != "wrapper" else inside


def leaf_blocks(page: str) -> Iterator[tuple[str, str, str, int]]:
    """Text, tag, region and characters inside links of each block with text, in page order."""
    regions: list[tuple[str, str]] = [("", "")]
    pieces: list[str] = []
    tag, region, linked, in_link, at = "", "", 0, False, 0

    def block() -> list[tuple[str, str, str, int]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        return [(text, tag, region, linked)] if text else []

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing = bool(token[2])
        if name == "a":
            in_link = not closing
        if name == "br":
            pieces.append(" ")
        inline = name in INLINE
        own = regions[-1][1] if closing or not token[4] and inline else region_of(name, token[4], regions[-1][1])
        if inline and own == regions[-1][1] and not any(open_ == name for open_, _ in regions[1:]):
            continue
        yield from block()
        linked, tag = 0, "" if closing else name
        if name in LOOSE:
            region = own
            continue
        if not closing:
            regions.append((name, own))
        else:
            for depth in range(len(regions) - 1, 0, -1):
                if regions[depth][0] == name:
                    del regions[depth:]
                    break
        region = regions[-1][1]
    pieces.append(page[at:])
    yield from block()


def describe(blocks: list[tuple[str, str, str, int]]) -> np.ndarray:
    """One row of ``FEATURES`` for each block."""
    rows = []
    for text, tag, region, linked in blocks:
        words = text.count(" ") + 1
        rows.append((1, region == "article", region in ("furniture", "wrapper"), not region, tag[:1] == "h" and tag[1:].isdigit(),
                     tag in ("li", "dt", "dd"), 2 * linked > len(text), 0 < 2 * linked <= len(text), words < 5, 5 <= words < 15,
                     15 <= words < 40, words >= 40, text[-1] in ".!?…\"'”»", "©" in text))
    return np.array(rows, dtype=float).reshape(-1, len(FEATURES))


class BlockLabeller:
    """Linear-chain conditional random field with two labels."""

    def __init__(self) -> None:
        self.prior = np.outer(PRIOR, (-0.5, 0.5))
        self.emission = self.prior.copy()
        self.transition = np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 100, rate: float = 0.5,
            decay: float = 1e-3) -> BlockLabeller:
        """Climb the likelihood of the labels of (features, labels) pages, with Adagrad steps over all of them."""
        pages = [page for page in pages if len(page[1])]
        steps = [np.full(self.emission.shape, 1e-6), np.full((2, 2), 1e-6)]
        for _ in range(rounds if pages else 0):
            slopes = [-decay * (self.emission - self.prior), -decay * self.transition]
            for features, labels in pages:
                single, pair = self.marginals(features @ self.emission)
                slopes[0] += features.T @ (np.eye(2)[labels] - single) / len(pages)
                slopes[1] -= pair / len(pages)
                np.add.at(slopes[1], (labels[:-1], labels[1:]), 1 / len(pages))
            for weights, slope, step in zip((self.emission, self.transition), slopes, steps):
                step += slope**2
                weights += rate * slope / np.sqrt(step)
        return self

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label of each block, and expected number of each pair of neighbours."""
        local, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(self.transition)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum()
        for i in range(1, len(local)):
            ahead[i] = ahead[i - 1] @ move * local[i]
            ahead[i] /= ahead[i].sum()
        for i in range(len(local) - 2, -1, -1):
            back[i] = move @ (local[i + 1] * back[i + 1])
            back[i] /= back[i].sum()
        single = ahead * back
        pairs = ahead[:-1, :, None] * move * (local[1:] * back[1:])[:, None, :]
        return single / single.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def decode(self, features: np.ndarray) -> list[int]:
        """The most likely sequence of labels (Viterbi)."""
        if not len(features):
            return []
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        (best0, best1), *others = (features @ self.emission).tolist()
        came = []
        for score0, score1 in others:
            came.append((best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1))
            best0, best1 = max(best0 + stay0, best1 + to0) + score0, max(best0 + to1, best1 + stay1) + score1
        labels = [int(best1 > best0)]
        for before in reversed(came):
            labels.append(int(before[labels[-1]]))
        return labels[::-1]


def labelled_by_markup(pages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of pages that name their regions; every second page hides them from the features."""
    labelled = []
    for number, page in enumerate(pages):
        blocks = list(leaf_blocks(page))
        features = describe(blocks)
        if number % 2:
            features[:, REGION_FEATURES] = (0, 0, 1)
        labelled.append((features, np.array([region == "article" for _, _, region, _ in blocks], dtype=int)))
    return labelled


def learn_labeller(pages: DataFrame, html_column: str = "html", limit: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit the model to up to ``limit`` pages whose markup names an article, chosen by a hash of their html."""
    named = "|".join(sorted(ARTICLE_NAMES))
    signs = rf"""(?i)<(article|main)\b|\b(class|id|role)\s*=\s*["']?[^"'<>]*\b({named})\b"""
    marked = pages.where(F.col(html_column).rlike(signs)).select(F.xxhash64(html_column).alias("hash"))
    chosen = [row.hash for row in marked.distinct().orderBy("hash").limit(limit).collect()]
    rows = pages.where(F.xxhash64(html_column).isin(chosen)).select(html_column).distinct().collect()
    labelled = labelled_by_markup(sorted(row[0] for row in rows))
    return BlockLabeller().fit([(features, labels) for features, labels in labelled if labels.any()])


def main_text(page: str, labeller: BlockLabeller) -> str:
    """The text of the article's blocks, one line each."""
    blocks = list(leaf_blocks(page))
    labels = labeller.decode(describe(blocks))
    return "\n".join(text for (text, *_), label in zip(blocks, labels, strict=True) if label == ARTICLE)


def extract_text(pages: DataFrame, labeller: BlockLabeller, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of the html."""
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(raw: list[bytes]) -> list[list]:
        texts = [main_text(page.decode("utf-8", "replace"), sent.value) for page in raw]
        return [texts, [len(text) for text in texts]]

    return map_texts(pages, html_column, "text string, n_chars long", extract)
