"""Main text of web pages: the best-scoring contiguous stretch of words and tags.

A page is read as a sequence of words and tags.  Words score 1 and tags score below 0.  Words of
menus, adverts and other kinds of text that pages with a marked article keep outside it score below
0 too, by how rarely they occur inside.  One linear scan finds the stretch with the largest sum.  An
article element around it is kept whole.  On pages without one the stretch grows by the blocks next
to it, up to the first that holds nothing but such words.  Boilerplate inside is left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts

#: Pages with an article element from which weights are learned, at most.
LABELLED_PAGES = 2000
#: Labelled pages that must hold a kind of text before its weight is learned.
LEAST_PAGES = 20

# Elements whose content is never shown as text.
UNSEEN = "script style noscript template svg annotation iframe object canvas audio video head title textarea select".split()
# Elements that hold something other than the article.
ASIDE = "nav footer aside form menu dialog button fieldset".split()
# Words that make a class, id or role boilerplate if it has no others than these and LAYOUT.
MARKS = set(
    "ad ads advert adverts advertisement banner promo promotion sponsor sponsored cookie cookies consent notice alert popup modal overlay "
    "newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary contentinfo footer "
    "comment comments disqus replies share sharing social related recommended widget toolbar pagination pager form dialog".split()
)
# Words for places and boxes, which say nothing about what is in them.
LAYOUT = set(
    "area bar block bottom box buttons col column container content fixed global group header icons inner item items left links list main "
    "outer page panel posts primary right row secondary section site slot sticky thread top unit wrap wrapper".split()
)
# Elements without an end tag.
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# Elements that flow inside a block of text, formulas included; all others end it.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br td th "
    "math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle msub msup msubsup munder mover munderover".split()
)
# Elements that stand for white space inside a block.
GAPS = ("br", "td", "th")
HEADINGS = "h1 h2 h3 h4 h5 h6".split()
# Elements too small to be a whole article.
PARTS = INLINE | set("p li ul ol dl dt dd blockquote pre figure figcaption table tbody thead tfoot tr caption hr header hgroup address".split()) | set(HEADINGS)

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(UNSEEN)})(?=[\s/>])[^>]*+>(?:.*?</\1\s*+>|.*+)|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


@dataclass(slots=True, eq=False)
class Element:
    name: str
    parent: Element | None
    aside: str | None = None  # what makes it boilerplate, if anything does
    kind: str = ""  # the class around its text, and whether that is a link outside a paragraph
    depth: int = 0
    article: bool = False


@dataclass
class Weights:
    """Scores of a tag, and of a word by the kind of text or boilerplate it belongs to.

    Words of a kind without a weight score 1, those of boilerplate ``other``.
    """

    tag: float = -1.0
    kinds: dict[str, float] = field(default_factory=lambda: {" a": -2.0})
    other: float = -2.0

    def word(self, element: Element) -> float:
        if element.aside:
            return min(self.kinds.get(element.aside, self.other), -1.0)
        return self.kinds.get(element.kind, self.kinds[" a"] if element.kind.endswith(" a") else 1.0)


def _marked(name: str) -> bool:
    """Whether a class, id or role names boilerplate as a whole, as ``ad-box`` does and ``share-price`` doesn't."""
    parts = set(re.findall(r"[^\W\d_]+", name))
    return bool(parts & MARKS) and parts <= MARKS | LAYOUT


def _opened(name: str, attributes: str, parent: Element) -> Element:
    """The element that a start tag opens, boilerplate if its parent is."""
    inside = parent.article or name in ("article", "main")
    if name in ("body", "html"):
        return Element(name, parent, parent.aside, parent.kind, parent.depth + 1, inside)
    names = [(of.lower(), n) for of, *found in _NAMES.findall(attributes) for n in "".join(found).lower().split()] if attributes else []
    aside = parent.aside or (name if name in ASIDE or name == "header" and not inside else None)
    if not aside:  # a heading's id only repeats its text
        aside = min((n for of, n in names if _marked(n) and not (of == "id" and name in HEADINGS)), default=None)
    if not aside and attributes and _HIDDEN.search(attributes):
        aside = "hidden"
    kind = next((f".{n}" for of, n in names if of == "class"), parent.kind)
    if name == "a" and parent.name not in ("p", *HEADINGS) and parent.name not in INLINE and not kind.endswith(" a"):
        kind += " a"
    return Element(name, parent, aside, kind, parent.depth + 1, inside)


def parse(page: str) -> list[tuple[Element, str, bool]]:
    """The page's runs of text in order: the element around each, the run, and whether a new block begins with it.

    A run may be empty; each stands after one tag.  Between runs of two elements there is always
    one of the smallest element around both.
    """
    here, runs, at, breaks, still_open = Element("", None), [], 0, True, Counter()
    for tag in _TAG.finditer(page):
        runs.append((here, page[at : tag.start()], breaks))
        at, breaks = tag.end(), False
        name = (tag[3] or "").lower()
        if not name:
            continue
        breaks = name not in INLINE
        if name in GAPS:
            runs.append((here, " ", False))
        if tag[2]:
            while still_open[name]:
                still_open[here.name] -= 1
                closed, here = here.name, here.parent
                if closed == name:
                    break
        else:
            if breaks and here.name == "p":
                still_open["p"] -= 1
                here = here.parent
                runs.append((here, "", True))
            element = _opened(name, tag[4], here)
            if name not in VOID and not tag[4].endswith("/"):
                here = element
                still_open[name] += 1
    return [*runs, (here, page[at:], breaks)]


def best_stretch(runs: list[tuple[Element, str, bool]], weights: Weights) -> tuple[int, int] | None:
    """The first and last run of the contiguous stretch of words and tags with the largest score; none without words."""
    best = score = 0.0
    first, found = 0, None
    for k, (element, run, _) in enumerate(runs):
        if score <= 0:
            score, first = 0.0, k
        else:
            score += weights.tag
        if words := len(run.split()):
            score += words * weights.word(element)
        if score > best:
            best, found = score, (first, k)
    return found


def region(runs: list[tuple[Element, str, bool]], weights: Weights) -> tuple[int, int]:
    """Where the runs of the main text begin and end."""
    stretch = best_stretch(runs, weights)
    if not stretch:
        return 0, 0
    first, last = stretch
    around = min((element for element, _, _ in runs[first : last + 1]), key=lambda e: e.depth)
    while around.parent and (around.name in PARTS or around.article and around.parent.article):
        around = around.parent

    def grown(at: int, step: int) -> int:
        """The last run in this direction that belongs to the text."""
        kept, good, bad = at, False, False
        while 0 <= at + step < len(runs) and runs[at + step][0].depth >= around.depth:
            starts = runs[at if step < 0 else at + step][2]
            if starts and not around.article:
                if bad and not good:
                    return kept
                kept, good, bad = at, False, False
            at += step
            element, run, _ = runs[at]
            if not element.aside and run.strip():
                good, bad = (True, bad) if weights.word(element) > 0 else (good, True)
        return kept if bad and not good and not around.article else at

    return grown(first, -1), grown(last, 1) + 1


def extract(page: str, weights: Weights) -> str:
    """The page's main text: its blocks in order, two line feeds between them; empty if there is none."""
    runs = parse(page)
    first, end = region(runs, weights)
    blocks: list[list[str]] = [[]]
    for element, run, breaks in runs[first:end]:
        if breaks:
            blocks.append([])
        if not element.aside:
            blocks[-1].append(run)
    joined = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks)
    return "\n\n".join(b for b in joined if b)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags inside and outside the article of pages that mark it, by kind of text and of boilerplate, and pages with each kind."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for page in batch.column("html").to_pylist():
            seen = set()
            for element, run, _ in parse(page):
                inside = element.article and not element.aside
                for kind in {"", element.kind, element.aside or ""}:
                    found = counts.setdefault(kind, [0] * 5)
                    found[0 if inside else 2] += len(run.split())
                    found[1 if inside else 3] += 1
                    found[4] += kind not in seen
                    seen.add(kind)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in range(5))], names=["kind", "words", "tags", "other_words", "other_tags", "pages"])


def learn_weights(pages: DataFrame, most: int = LABELLED_PAGES) -> Weights:
    """Weights from pages that mark their own article, from ``most`` different ones at most, chosen by hash.

    Only hashes are sorted, so no task gathers whole pages beyond those chosen.

    A tag costs the geometric mean of the words per tag inside and outside articles.  A word scores
    below 0 if its kind of text is rarer inside articles than outside, compared with all words.
    """
    marked = pages.select("html", F.xxhash64("html").alias("_hash")).where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    last = marked.select("_hash").distinct().orderBy("_hash").limit(most).agg(F.max("_hash")).first()[0]
    labelled = marked.where(F.col("_hash") <= F.lit(last).cast("long")).dropDuplicates(["_hash"]).select("html")
    columns = ["words", "tags", "other_words", "other_tags", "pages"]
    counts = labelled.mapInArrow(count_words, f"kind string, {', '.join(f'{c} long' for c in columns)}").groupBy("kind").agg(*(F.sum(c).alias(c) for c in columns))
    found = {kind: sums for kind, *sums in counts.where(f"kind = '' or pages >= {LEAST_PAGES}").collect()}
    words, tags, other_words, other_tags, _ = found.pop("", [0] * 5)
    weights = Weights()
    if words:
        weights.tag = -min(math.sqrt((words + 1) / (tags + 1) * (other_words + 1) / (other_tags + 1)), 3.0)
        for kind, (within, _, outside, _, _) in found.items():
            odds = math.log((within + 1) / (outside + 1) * (other_words + 1) / (words + 1))
            weights.kinds[kind] = 1.0 if odds >= 0 else odds
    return weights


def main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its code points ``n_chars`` for every row of ``pages``.

    A null or empty page, and one without words outside boilerplate, has an empty text.  Repeated
    rows and null keys each keep a row; other columns are not read.
    """
    weights = weights or learn_weights(pages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "html"):
            found = [extract(page or "", weights) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts.prepare(spark)
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))
