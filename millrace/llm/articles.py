"""Main text of web pages: the page region with the highest sum of word and tag scores.

A page is a sequence of words and tags. Words score positive and tags negative, by how
often pages whose author marked the article have them inside and outside of it. One
linear scan finds the contiguous region with the highest sum. The text of that region is
returned without the elements that are never part of an article, such as menus, forms
and reader comments.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.texts import annotate, utf8
from millrace.sources.tables import read_table

LABELLED_PAGES = 2000

# A comment or declaration, or a tag with its name and attributes. Quoted values may hold any character.
TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[a-z]+")

# Elements that start and end a block of text; all others stand within a line.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option
    p pre search section summary table tbody td tfoot th thead title tr ul""".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements, and names in their class, id or role, that are never part of an article.
ASIDE = frozenset("""aside button dialog footer form head iframe menu nav noscript object script select style
    svg template textarea title""".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disclaimer footer menu nav navbar navigation newsletter
    notice notices popup promo promoted related replies search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split())
# Site headers lie outside the article; a header within it holds its title.
HEADER_NAMES = frozenset("header masthead".split())
ARTICLE = frozenset(["article", "main"])
# These hold the whole content, whatever their names say; an article can still be a reader's comment.
WHOLE = frozenset(["html", "body", "main"])
COMMENT_NAMES = frozenset("comment comments related replies reply teaser".split())

# Times that a word and a tag count as seen inside and outside of articles before any page is read.
WORD_PRIOR, TAG_PRIOR = (20, 1), (1, 2)
TAG_COST = 0.01


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of any article."""
    if name in WHOLE:
        return False
    names = {word for value in NAMES.findall(attributes) for word in WORD.findall(value.lower())} if attributes else set()
    if name == "article":
        return not names.isdisjoint(COMMENT_NAMES)
    headers = set() if in_article else HEADER_NAMES
    return name in ASIDE or name in headers or not names.isdisjoint(ASIDE_NAMES | headers)


def pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """``kind, value, aside, in_article`` of each tag and each text between tags, in order.

    For a tag, ``value`` is the element's name; ``kind`` is ``/`` where it starts or ends a
    block and ``-`` within a line. For a text, ``kind`` is the block it stands in.
    """
    path: list[tuple[str, bool, bool]] = [("", False, False)]
    depth: Counter = Counter()

    def leave(name: str) -> None:
        """End the innermost element of this name and all that are open within it."""
        while depth[name]:
            closed = path.pop()[0]
            depth[closed] -= 1
            if closed == name:
                return

    at, block = 0, ""
    while True:
        tag = TAG.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if text:
            yield block, text, path[-1][1], path[-1][2]
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name, is_block = tag[2].lower(), tag[2].lower() in BLOCKS
        if is_block:
            block = name
        if tag[1]:
            yield "/" if is_block else "-", name, path[-1][1], path[-1][2] and name not in ARTICLE
            leave(name)
            continue
        if is_block:
            leave("p")
        if name == "body":
            leave("head")
        _, aside, inside = path[-1]
        yield "/" if is_block else "-", name, aside, inside
        if name in EMPTY or tag[3].endswith("/") and name not in BLOCKS:
            continue
        path.append((name, aside or _is_aside(name, tag[3], inside), inside or name in ARTICLE))
        depth[name] += 1
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            if end is None:
                return
            at = end.start()


def _feature(kind: str, value: str, aside: bool) -> tuple[str, int]:
    """What a piece is scored by, and how many times: a tag by name, words by their block.

    A text set aside counts once, so that a long advert does not cut an article in two.
    """
    if kind in ("/", "-"):
        return f"<{value}>" if value in BLOCKS or value in EMPTY else "<>", 1
    return ("aside", 1) if aside else (kind, len(value.split()))


def learn(pages: DataFrame, markup: str, most: int = LABELLED_PAGES) -> dict[str, float]:
    """Score of each kind of word and tag, from up to ``most`` pages that mark their article.

    Different pages are drawn by hash, so all parts of the table are drawn from alike.
    """
    marked = pages.select(F.col(markup).alias("page"), F.xxhash64(markup).alias("draw")).filter(
        F.col("page").rlike("(?i)<(article|main)[ >]"))
    last = marked.select("draw").distinct().orderBy("draw").limit(most).agg(F.max("draw")).first()[0]
    drawn = marked.filter(F.col("draw") <= F.lit(last)).dropDuplicates(["draw"]).select(utf8("page").alias("page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for page in batch.column(0):
                for kind, value, aside, inside in pieces(page.as_py().decode("utf-8", "replace")):
                    feature, times = _feature(kind, value, aside)
                    seen[feature][inside and not aside] += times
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.string()), pa.array([c[True] for c in seen.values()], pa.int64()),
             pa.array([c[False] for c in seen.values()], pa.int64())], ["feature", "inside", "outside"])

    counts = drawn.mapInArrow(run, "feature string, inside long, outside long").groupBy("feature").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    # Features are the element names above, so their table is bounded.
    return {row.feature: score(row.feature, row.inside, row.outside) for row in counts.collect()}


def score(feature: str, inside: int = 0, outside: int = 0) -> float:
    """Logarithm of the odds that a word or tag lies inside an article; below zero for tags."""
    prior = TAG_PRIOR if feature.startswith("<") else WORD_PRIOR
    odds = math.log((inside + prior[0]) / (outside + prior[1]))
    return min(odds, 0.0) - TAG_COST if feature.startswith("<") else odds


def main_text(page: str, scores: dict[str, float]) -> str:
    """The best region's blocks of text, one per line."""
    parts: list[str] = []
    total, start, best = 0.0, 0, (0.0, 0, 0)
    for kind, value, aside, _ in pieces(page):
        feature, times = _feature(kind, value, aside)
        if total <= 0:
            total, start = 0.0, len(parts)
        total += times * (scores[feature] if feature in scores else score(feature))
        if kind == "/":
            parts.append("\n")
        elif value == "br" and kind == "-":
            parts.append(" ")
        elif kind != "-" and not aside:
            parts.append(" ".join(value.split("\n")))
            if total > best[0]:
                best = (total, start, len(parts))
    region = "".join(parts[best[1]:best[2]]).split("\n")
    lines = (" ".join(html.unescape(text).split()) for text in region)
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, keep: list[str], markup: str, scores: dict[str, float] | None = None) -> DataFrame:
    """The columns in ``keep`` and ``text``, the main text of each page.

    ``scores`` default to those learned from the pages themselves. White space within a
    block is one space. A missing or empty page, and one without words, has an empty text.
    """
    weights = learn(pages, markup) if scores is None else scores
    return annotate(pages, keep, utf8(markup), {"text": "string"},
                    lambda: lambda page: (main_text(page.decode("utf-8", "replace"), weights),))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract(pages, ["page_id", "url"], "html").withColumn("n_chars", F.length("text").cast("long"))
