"""Extracting the main text of web pages by removing each site's template.

Elements are hashed with what lies below them, Spark counts on how many pages
of a host each hash occurs, and those on many pages are deleted.  Menus keep
their structure while their words change, so navigation is hashed by structure
and everything else with its text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from logweave.llm.words import slices, stored, with_text_columns
from logweave.session import table_path

MIN_PAGES = 3
MIN_SHARE = 0.1

#: Elements without text for readers.
UNREAD = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "select", "button",
          "textarea", "title"}
#: Elements around the article, and whole names that mark such parts on other elements.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
AROUND_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|header|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|respond|disqus)(?!\S)", re.I)
#: Names of several words that mark such parts outside the article.
AROUND_PHRASES = re.compile(
    r"(?<!\S)(?:(?:cookie|consent|gdpr|newsletter)[-_]\S+|comments?[-_](?:list|section|area|thread|form|box|body|wrap\w*)|"
    r"(?:reader|user)[-_]comments?|(?:share|social)[-_](?:bar|links|buttons|icons)|ads?[-_](?:slot|unit|box|banner|wrap\w*|container)|"
    r"(?:site|page)[-_](?:header|footer|nav\w*|menu|notice))(?!\S)", re.I)
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that group others; text that is in one, but not in a link, makes it prose.
GROUPS = {"html", "body", "article", "main", "section", "div", "td", "center", *AROUND}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand on lines of their own.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
#: What an opening element closes if it is still open, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|"
    r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WHITE = re.compile(r"\s+")


class Element:
    """An element with its names, its texts and elements in order, and where it stands.

    ``main`` elements hold the article; these and all that they lie in are
    ``guarded``, and what lies in them is ``inside``.  ``around`` marks parts
    around the article, ``prose`` those with running text of their own, and
    ``says`` those with any text outside links.  ``group`` is the nearest
    element that groups others or is a link.
    """

    __slots__ = ("tag", "names", "parts", "parent", "main", "guarded", "inside", "around", "prose", "says", "group")

    def __init__(self, tag: str, names: list[tuple[str, str]] = (), parent: Element | None = None):
        self.tag, self.parent = tag, parent
        self.names = " ".join(name for _, name in names)
        self.parts: list[str | Element] = []
        # The ids of headings and sections are often made from their words.
        telling = " ".join(name for kind, name in names if kind != "id" or tag not in HEADINGS | {"section"})
        self.inside = parent is not None and (parent.inside or parent.main)
        self.around = tag in AROUND or AROUND_NAMES.search(telling) is not None or (
            not self.inside and tag not in ("html", "body") and AROUND_PHRASES.search(telling) is not None)
        told = tag not in AROUND and any(kind != "class" and name.lower() == "main" for kind, name in names)
        self.main = tag in ARTICLE or told or (not self.around and "main" in self.names.split() and tag != "body")
        # 2: all elements above are guarded, too.
        firmly = self.main and (tag == "main" or told)
        self.guarded = 2 if firmly else int(self.main or tag in ("html", "body"))
        self.prose = self.says = False
        self.group: Element = self if tag in GROUPS or tag == "a" or parent is None else parent.group
        above = parent
        # Articles among related links or comments are not what the page is about.
        while self.main and above is not None and above.guarded < self.guarded and (firmly or not above.around):
            above.guarded, above = self.guarded, above.parent

    def add_text(self, text: str) -> None:
        """Append a text, and mark the group that it is prose of."""
        self.parts.append(text)
        if not text.isspace() and self.group.tag != "a":
            self.group.prose = True
            at: Element | None = self
            while at is not None and not at.says:
                at.says, at = True, at.parent


def parse(page: str) -> Element:
    """The tree of a page; like browsers, it makes sense of missing and stray tags."""
    root = here = Element("html")
    opened = Counter(["html"])
    done = 0
    for found in MARKUP.finditer(page):
        if found.start() > done:
            here.add_text(page[done:found.start()])
        done = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            if opened[tag] > (tag == "html"):
                while here.tag != tag:
                    opened[here.tag] -= 1
                    here = here.parent
                opened[tag] -= 1
                here = here.parent
            continue
        closed, limits = CLOSES.get(tag, (({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else ((), ())))
        at = here
        while any(opened[t] for t in closed) and at.parent is not None and at.tag not in limits:
            if at.tag in closed:
                while here is not at.parent:
                    opened[here.tag] -= 1
                    here = here.parent
                break
            at = at.parent
        names = [(kind.lower(), a or b or c) for kind, a, b, c in NAMES.findall(found["rest"]) if a or b or c]
        new = Element(tag, names, here)
        here.parts.append(new)
        if tag not in VOID and not found["rest"].endswith("/"):
            opened[tag] += 1
            here = new
    if done < len(page):
        here.add_text(page[done:])
    return root


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def subtree_hashes(root: Element) -> dict[int, list[Element]]:
    """The elements of a page that may be template, by hashes of all that is in them.

    Navigation is hashed by structure: parts around the article, and named
    elements with nothing but links that are not in prose.  All others are
    hashed with their text, as a story has the same structure on every page.
    Neighbours of the same structure count once, so menus of any length agree.
    What holds the article or is part of it is never noted.
    """
    order, waiting = [], [(root, False)]
    while waiting:
        element, in_prose = waiting.pop()
        order.append((element, in_prose))
        inside = in_prose or (element.prose and not element.guarded)
        waiting += [(part, inside) for part in element.parts if isinstance(part, Element)
                    and part.tag not in VOID and part.tag not in UNREAD and not part.main]
    found: dict[int, list[Element]] = {}
    # For each element its structure, the same with its text, and whether all its text is in links.
    known: dict[Element, tuple[str, str, bool]] = {}
    for element, in_prose in reversed(order):
        shapes, texts = [f"<{element.tag} {element.names}>"], [f"<{element.tag} {element.names}>"]
        only_links = True
        for part in element.parts:
            if not isinstance(part, Element):
                texts.append(part)
                only_links &= part.isspace()
            elif part in known:
                shape, text, links = known.pop(part)
                only_links &= links
                texts.append(text)
                if shapes[-1] != shape:
                    shapes.append(shape)
        shape, text = (_digest("".join([*x, "</>"])) for x in (shapes, texts))
        only_links |= element.tag == "a"
        known[element] = shape.hex(), text.hex(), only_links
        if not element.guarded:
            menu = element.names and only_links and not in_prose and element.tag in BLOCKS - HEADINGS - {"p"}
            key = shape if element.around or menu else text
            found.setdefault(int.from_bytes(key, "little", signed=True), []).append(element)
    return found


def _in_a_story(element: Element, template: set[Element]) -> bool:
    """Whether a heading or paragraph stands beside text that is not template."""
    parent = element.parent
    return element.tag in HEADINGS | {"p"} and parent is not None and parent.tag not in ("html", "body") and any(
        part not in template and part.says and part.tag not in GROUPS if isinstance(part, Element) else not part.isspace()
        for part in parent.parts)


def main_text(root: Element, template: set[Element]) -> str:
    """The text outside ``template`` and other parts around the article, one block a line.

    Headings and paragraphs that recur within a story stay, as do the
    headings in the header of an article.
    """
    lines: list[list[str]] = [[]]
    waiting: list[tuple[Element | str | None, bool]] = [(root, False)]
    while waiting:
        part, only_headings = waiting.pop()
        if part is None:
            lines.append([])
        elif isinstance(part, str):
            if not only_headings:
                lines[-1].append(part)
        elif part.tag not in UNREAD and (part not in template or _in_a_story(part, template)):
            if part.around and not part.guarded:
                if part.tag != "header" or not part.inside:
                    continue
                only_headings = True
            if part.tag in HEADINGS:
                only_headings = False
            if part.tag in BLOCKS:
                lines.append([])
                waiting.append((None, False))
            elif part.tag == "br":
                lines[-1].append(" ")
            waiting += [(p, only_headings) for p in reversed(part.parts)]
    return "\n".join(filter(None, (WHITE.sub(" ", html.unescape("".join(x))).strip() for x in lines)))


def host(url: Column | str = "url") -> Column:
    """The host in an address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """For each host the hashes of subtrees that recur on its pages: ``host``, ``template``.

    A subtree recurs if at least ``min_pages`` pages and ``min_share`` of the
    host's pages have it, which bounds the number of hashes per host.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            hashes: list[int] = []
            owner: list[int] = []
            for i, page in enumerate(batch.column("html").to_pylist()):
                found = subtree_hashes(parse(page or ""))
                hashes += [0, *found]
                owner += [i] * (len(found) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("host").take(pa.array(owner, pa.int64())),
                                              pa.array(hashes, pa.int64())], names=["host", "hash"])

    counts = pages.select(host().alias("host"), "html").mapInArrow(run, "host string, hash long") \
        .groupBy("host", "hash").agg(F.count("*").alias("pages"))
    counts = stored(counts.where((F.col("hash") == 0) | (F.col("pages") >= min_pages)), "page-subtrees")
    totals = counts.where("hash = 0").select("host", F.col("pages").alias("all_pages"))
    return stored(counts.where("hash <> 0").join(totals, "host").where(F.col("pages") >= F.col("all_pages") * min_share)
                  .groupBy("host").agg(F.collect_list("hash").alias("template")), "page-templates")


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` of each page in place of its ``html``.

    Besides the host's template, parts go that are unfit for an article by
    their tag or name, such as forms, adverts and comments; this also serves
    hosts with few pages.  A null page gives an empty text.
    """

    def start():
        def extract(batch: pa.RecordBatch) -> list:
            out = []
            for page, template in zip(batch.column("html").to_pylist(), batch.column("_template").to_pylist()):
                root = parse(page or "")
                found = subtree_hashes(root) if template else {}
                out.append(main_text(root, {e for x in template or () for e in found.get(x, ())}))
            return [pa.array(out, pa.string())]

        return extract

    known = templates.select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    return with_text_columns(pages.withColumn("_host", host()).join(known, "_host", "left"), start,
                             [StructField("text", StringType())], drop=("html", "_host", "_template"), measured="html")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    texts = extract_text(pages.select("page_id", "url", "html"), site_templates(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
