"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element becomes one line. Lines of menus,
banners, forms and the like count as empty, as their elements say what they are.
The text lengths of a few neighbouring lines are summed; where the sum first rises
over a threshold the article begins (surge), and where it last falls to nothing it
ends (dive). All text between the two points is kept. Where a surge lies inside an
article element, that element's first and last lines are the two points, so that its
short headings and last words stay.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from sessionflow.llm.columns import with_python_columns

#: Elements whose content is never markup.
RAW = "script style textarea title noscript template iframe object select".split()
#: Elements that hold no article text.
FURNITURE = set("nav footer header aside form menu dialog button fieldset head".split()) | set(RAW)
#: Classes, ids and roles that mark an element as furniture, also as the last word of a longer name.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
#: Those of them that are also given to parts of an article, such as its headings and the remarks in its code.
ARTICLE_NAMES = set("banner comment header masthead notice notices reply search".split())
#: Elements that start a line of their own.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW_END = {name: re.compile(rf"</{name}\b[^>]*>|\Z", re.I) for name in RAW}


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE:
        return not (name == "header" and in_article)
    if name in ARTICLE or name in ("body", "html"):
        return False
    names = FURNITURE_NAMES - ARTICLE_NAMES if in_article else FURNITURE_NAMES
    return bool(attributes) and any(
        re.split(r"[_-]+", own)[-1] in names for found in NAMES.findall(attributes) for own in "".join(found).lower().split()
    )


def text_lines(page: str, shown: frozenset[str] = frozenset({"main"})) -> list[tuple[str, int]]:
    """One line per block with its text (empty for furniture), and the number of its outermost article element or 0.

    An element that holds one of the elements ``shown`` is no furniture from there on.
    """
    lines: list[tuple[str, int]] = []
    held: list[str] = []
    open_elements: list[tuple[str, bool]] = []  # name, furniture
    hidden = articles = seen = at = 0

    def close_line() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        lines.append((text, seen if articles else 0))

    while True:
        token = TOKEN.search(page, at)
        if not hidden:
            held.append(page[at : token.start() if token else len(page)])
        if not token:
            close_line()
            return lines
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in BLOCKS or name in FURNITURE:
            close_line()
        elif name in ("br", "text"):  # a text of a drawing stands by itself
            held.append(" ")
        if token[1]:
            if any(name == x for x, _ in open_elements):
                while open_elements:
                    top, was_hidden = open_elements.pop()
                    hidden -= was_hidden
                    articles -= top in ARTICLE
                    if top == name:
                        break
        elif name in RAW_END:
            at = RAW_END[name].search(page, at).end()
        elif name not in VOID and not token[3].endswith("/") and (name in BLOCKS or name in FURNITURE or NAMES.search(token[3])):
            furniture = _is_furniture(name, token[3], articles > 0)
            if name == "p" and open_elements and open_elements[-1][0] == "p":  # a paragraph ends the one before
                hidden -= open_elements.pop()[1]
            if hidden and name in shown:
                open_elements = [(x, False) for x, _ in open_elements]
                hidden = 0
            open_elements.append((name, furniture))
            hidden += furniture
            seen += name in ARTICLE and not articles
            articles += name in ARTICLE


def _surges(texts: list[str], width: int, surge: int) -> list[int]:
    """Lines from which ``width`` lines hold ``surge`` characters or more."""
    sizes = [len(text) for text in texts]
    return [i for i in range(len(sizes)) if sum(sizes[i : i + width]) >= surge]


def main_text(page: str, width: int = 3, surge: int = 80) -> str:
    """Text between the surge and the dive point, one block per line.

    A surge is where ``width`` neighbouring lines hold ``surge`` characters. Article
    elements with a surge are kept whole, and nothing else then; without one, the text
    between the points found in the rest of the page. A page without any surge keeps its
    article elements, or all lines if it has none. Articles within furniture, such as
    comments, count only on a page that has no others.
    """
    lines = text_lines(page)
    if any(article for _, article in lines) and not any(article and text for text, article in lines):
        lines = text_lines(page, frozenset(ARTICLE))
    parts: dict[int, list[str]] = {}
    for text, article in lines:
        if text:
            parts.setdefault(article, []).append(text)
    rest = parts.pop(0, [])
    chosen = [texts for texts in parts.values() if _surges(texts, width, surge)]
    found = [] if chosen else _surges(rest, width, surge)
    if found:
        start, end = found[0], found[-1] + width
        while start < len(rest) - 1 and 4 * len(rest[start]) < surge:  # the window opens before the text does
            start += 1
        return "\n".join(rest[start : max(end, start + 1)])
    return "\n".join(text for texts in chosen or parts.values() or [rest] for text in texts)


def extract_text(df: DataFrame, page: str = "html", to: str = "text") -> DataFrame:
    """``df`` with the main text of each whole page in the column ``to``.

    Null and empty pages, and pages without text, give an empty string. A column
    that is already called ``to`` is replaced; all others stay.
    """

    def make():
        return lambda pages: [pa.array([main_text(p) if p else "" for p in pages.to_pylist()], pa.string())]

    return with_python_columns(df, [page], [StructField(to, StringType())], make)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
