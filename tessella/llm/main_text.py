"""The main text of web pages, as the best-scoring stretch of words and tags.

A page is a sequence of words and tags. Tags score negative; words score by the
kind of element they stand in, with weights learnt from pages that mark
their article. One linear scan finds the contiguous stretch with the highest
sum, and its text without menus, forms, notices and the like is the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import table_path

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[!?][^>]*>""", re.I | re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_BLANK = " \t\n\x0b\x0c\r"
_SPACE = re.compile(f"[{_BLANK}]+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
#: Elements by which words are told apart; all others count as one kind.
_KINDS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
                   "h5 h6 html li main ol p pre section summary table tbody td th thead title tr ul".split())
_HEAD = frozenset("base head html link meta title".split())
_CONTENT = frozenset("article body html main".split())
#: Elements and names of classes, ids and roles that hold no article text.
_ASIDE = frozenset("aside button dialog footer form header menu nav select".split())
_ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies dialog disqus footer header menu modal nav navbar navigation newsletter notice popup promo
    promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that such names are joined with (``ad-slot``, ``comment-list``, ``site_footer``); others change the meaning (``has-sidebar``).
_ASIDE_PARTS = frozenset("""area bar block bottom box button buttons container form group icons inner item items left links list main
    outer overlay page panel right section site slot thread top unit wrap wrapper""".split())
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_TAG_SCORE, _ASIDE_SCORE, _MOST = -0.01, -0.5, 3.0


def _names_aside(word: str) -> bool:
    parts = set(re.split("[-_]+", word)) - {""}
    return word in _ASIDE_NAMES or bool(parts & _ASIDE_NAMES) and parts <= _ASIDE_NAMES | _ASIDE_PARTS


def _is_aside(name: str, rest: str) -> bool:
    return name not in _CONTENT and (
        name in _ASIDE or any(_names_aside(word) for value in _NAMED.findall(rest) for word in value.strip("\"'").lower().split())
        or "hidden" in rest.lower() and bool(_HIDDEN.search(_QUOTED.sub("", rest))))


class _Aside:
    """An open menu, notice or the like, and what it encloses."""

    def __init__(self):
        self.articles, self.encloses_page = 0, False


def segments(page: str) -> list[tuple[str, str, bool, bool]]:
    """Text pieces of a page: text, kind of element (with ``!`` in menus and the like), in an article, after a break.

    An element around the page's body or main part, or around all its articles, is no menu, whatever it is called.
    """
    out, stack, at, broken = [], [], 0, True
    asides: tuple[_Aside, ...] = ()
    articles = n_articles = 0
    for token in [*_TOKEN.finditer(page), None]:
        piece = page[at:token.start() if token else len(page)]
        if stack and stack[-1][0] == "head" and piece.strip(_BLANK):
            stack.pop()  # text ends a head that isn't closed
        if piece and not any(n == "head" for n, _ in stack[:3]):
            kind = next((n for n, _ in reversed(stack) if n not in _INLINE), "body")
            out.append((piece, kind if kind in _KINDS else "other", asides, articles > 0, broken))
            broken = False
        if not token:
            break
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            broken |= bool(token["raw"])
            continue
        broken |= name not in _INLINE
        if token["close"]:
            if name not in (n for n, _ in stack):
                continue
            while True:
                gone, aside = stack.pop()
                asides = asides[:len(asides) - aside]
                articles -= gone == "article"
                if gone == name:
                    break
            continue
        if name not in _HEAD and any(n == "head" for n, _ in stack[:3]):
            while stack.pop()[0] != "head":
                pass
        if name not in _VOID and not token["rest"].endswith("/"):
            if name == "p" and stack and next((n for n, _ in reversed(stack) if n not in _INLINE), "") == "p":
                while stack.pop()[0] != "p":
                    pass
            for around in asides:
                around.articles += name == "article"
                around.encloses_page |= name in ("html", "body", "main")
            n_articles += name == "article"
            aside = _is_aside(name, token["rest"])
            stack.append((name, aside))
            if aside:
                asides += (_Aside(),)
            articles += name == "article"
    left_out = lambda a: not a.encloses_page and not 0 < a.articles == n_articles
    return [(piece, kind + "!" * any(map(left_out, around)), inside, after) for piece, kind, around, inside, after in out]


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch; ``weights`` scores a word by the kind of its element (others: 1)."""
    pieces = segments(page or "")
    best, first, last, total, begin = 0.0, 0, 0, 0.0, 0
    for at, (text, kind, _, _) in enumerate(pieces):
        # What a menu or notice says is left out anyway: the stretch may bridge it, at the price of a few words.
        total += _TAG_SCORE + (_ASIDE_SCORE if kind.endswith("!") else weights.get(kind, 1.0) * len(text.split()))
        if total <= 0:
            total, begin = 0.0, at + 1
        elif total > best:
            best, first, last = total, begin, at + 1
    return _SPACE.sub(" ", "".join((" " if broken else "") + html.unescape(text)
                                   for text, kind, _, broken in pieces[first:last] if not kind.endswith("!"))).strip(_BLANK)


def _count(batches):
    counts: Counter = Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            pieces = segments(page or "")
            if any(inside for _, _, inside, _ in pieces):
                for text, kind, inside, _ in pieces:
                    counts[kind, inside] += len(text.split())
    yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in counts], pa.string()),
                                      "inside": pa.array([i for _, i in counts], pa.bool_()),
                                      "words": pa.array(counts.values(), pa.int64())})


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Word scores by kind of element: log-odds of standing in the article, over all ``pages`` (``html``) that mark one.

    There are at most twice as many kinds as block elements in HTML.
    """
    rows = (pages.select(F.col("html").cast("string").alias("html"))
            .mapInArrow(_count, "kind string, inside boolean, words long").groupBy("kind")
            .agg(F.sum(F.when(F.col("inside"), F.col("words")).otherwise(0)).alias("yes"),
                 F.sum(F.when(F.col("inside"), 0).otherwise(F.col("words"))).alias("no")).collect())
    return {r["kind"]: max(-_MOST, min(_MOST, math.log((r["yes"] + 2) / (r["no"] + 1)))) for r in rows}


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rows of ``pages`` as ``row``, with ``main_text``: never null, empty where a page has none.

    White space within and between blocks becomes one space; character
    references are decoded.
    """
    extract = F.arrow_udf(lambda column: pa.array([main_text(page, weights) for page in column.to_pylist()], pa.string()), "string")
    return pages.select(F.struct("*").alias("row")).withColumn("main_text", extract(F.col("row.html").cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with weights learnt from the same pages."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
