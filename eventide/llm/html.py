"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of style nodes.  A node's importance comes
from how much it varies between the pages: the entropy of its layouts (presentation) and
of its texts (content).  Branches that look and read the same everywhere carry little and
are removed from each page, along with elements whose role is not to hold the article:
menus, headers, footers, sidebars, notices, adverts, forms and reader comments.

Copies of one article must not make it look like boilerplate, so a page counts once per
distinct longest text.  Texts that nearly all pages of a host share don't count for that.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace
from eventide.sources.tables import read_table

#: Branches and texts below this importance are removed.
IMPORTANCE = 0.1
#: Distinct pages that a host needs before its tree says anything.
MIN_PAGES = 8
#: Weight that a node's own layout gives up to its content, per child.
DAMPING = 0.9

_RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object", "select"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
#: An opening tag closes open elements of these names up to the nearest element that may hold it.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
             "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "form"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|navbar|navigation|nav|newsletter|notices?|popup|promo|promoted|related|replies|"
    r"respond|share|sharing|sidebar|site-header|social|sponsored|sponsor|subscribe|widget)(?:$|[\s_-])", re.I)
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_TAG_END = re.compile(r"""[>"']""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


class Block(NamedTuple):
    """A run of text with the hashed path of the element that holds it."""

    path: str
    text: str


class Page(NamedTuple):
    blocks: list[Block]
    layouts: dict[str, list[str]]  # child names of each element path, in order


class Token(NamedTuple):
    """A piece of markup from ``start`` to ``end``; comments and declarations have no tag."""

    start: int
    end: int
    closes: bool = False
    tag: str = ""
    attributes: str = ""


def _markup(source: str, at: int) -> Token | None:
    """The first markup from ``at`` on, or None if only text follows.

    A tag ends at the first ``>`` outside quotes; a quote that is never closed counts as a
    plain character, and a tag that never ends is text.  The page is only read forwards, so
    broken markup costs no more than sound markup.
    """
    found = _MARKUP.search(source, at)
    if not found:
        return None
    start, end = found.start(), found.end()
    if found[3] is None:
        end = source.find("-->" if found[1] else ">", end)
        return Token(start, len(source) if end < 0 else end + (3 if found[1] else 1))
    while mark := _TAG_END.search(source, end):
        end = mark.end()
        if mark[0] == ">":
            return Token(start, end, bool(found[2]), found[3].lower(), source[found.end():end - 1])
        end = max(end, source.find(mark[0], end) + 1)
    return None


def _aside(tag: str, attributes: str, inside: Counter[str]) -> bool:
    """Whether an element is not there to hold the article."""
    if tag in _ASIDE_TAGS or tag == "header" and not (inside["article"] or inside["main"]):
        return True
    if not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in _ASIDE_ROLES:
            return True
    return False


def _named_aside(tag: str, attributes: str) -> bool:
    """Whether an element's class or id says that it isn't there to hold the article."""
    return bool(attributes) and tag not in ("html", "body", "article", "main") and any(
        name.lower() in ("class", "id") and _ASIDE_NAMES.search("".join(values)) for name, *values in _ATTRIBUTE.findall(attributes))


def _left_out(up: list[int], named: list[bool], size: list[int]) -> list[bool]:
    """Which marked elements to leave out: those with a telling name, unless they hold the article.

    Marked are elements with such names and ``article`` and ``main``; ``up`` is the marked
    element around each (0, the page, comes first) and ``size`` its own text.  Layout wrappers
    have names like ``has-sidebar``, so an element stays if it holds the first or the longest
    article, or most of the page's text while no article stands elsewhere.
    """
    for i in range(len(up) - 1, 0, -1):
        size[up[i]] += size[i]
    articles = [i for i in range(1, len(up)) if not named[i]]
    holds = {0}
    for i in {articles[0], max(articles, key=size.__getitem__)} if articles else ():
        while i not in holds:
            holds.add(i)
            i = up[i]
    clear, above = [True], [0]  # outside all telling names; articles with text around it that are
    for i in range(1, len(up)):
        clear.append(clear[up[i]] and not named[i])
        above.append(above[up[i]] + (up[i] > 0 and clear[up[i]] and size[up[i]] > 0))
    elsewhere = sum(clear[i] and size[i] > 0 for i in articles)
    out = [False]
    for i in range(1, len(up)):
        out.append(out[up[i]] or named[i] and i not in holds and (above[i] < elsewhere or 2 * size[i] <= size[0]))
    return out


def parse(source: str | None) -> Page:
    """Text blocks and layouts of a page, without elements that don't hold the article.

    Forgives missing and misplaced end tags, as browsers do: an end tag without its
    element is skipped, and the end of the page closes everything.
    """
    source = source or ""
    runs: list[tuple[str, list[tuple[str, int]]]] = []  # path, texts with the marked element around them
    tags: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str, bool, int]] = []  # tag, path, whether it stands aside, marked element
    texts: list[tuple[str, int]] = []
    up, named, size = [0], [False], [0]
    inside: Counter[str] = Counter()  # open elements by tag
    at = 0

    def flush() -> None:
        if not texts:
            return
        runs.append((stack[-1][1] if stack else "", texts[:]))
        texts.clear()

    def say(upto: int) -> None:
        if upto > at and not (stack and stack[-1][2]):
            text, mark = html.unescape(source[at:upto]), stack[-1][3] if stack else 0
            texts.append((text, mark))
            size[mark] += len(text.strip())

    def close(names: set[str], within: set[str]) -> None:
        if not any(inside[name] for name in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                flush()
                inside.subtract(tag for tag, *_ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    while token := _markup(source, at):
        say(token.start)
        _, at, ends, tag, attributes = token
        if not tag or tag == "svg" and attributes.endswith("/"):
            continue
        if tag in _RAW and not ends:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag not in _INLINE:
            flush()
        if ends:
            while inside[tag]:
                last = stack.pop()[0]
                inside[last] -= 1
                if last == tag:
                    break
            continue
        if tag in _CLOSES:
            close(_CLOSES[tag], {"ul", "ol", "dl", "table", "select", "menu"})
        elif tag in _CLOSES_P:
            close({"p"}, {"article", "aside", "button", "div", "footer", "header", "main", "section", "td", "th", "li"})
        if tag in _EMPTY:
            continue
        parent, aside, mark = stack[-1][1:] if stack else ("", False, 0)
        aside = aside or _aside(tag, attributes, inside)
        path = parent if tag in _INLINE else f"{_hash(f'{parent}/{tag}'):x}"  # of one length at any depth
        if not aside and ((telling := _named_aside(tag, attributes)) or tag in ("article", "main")):
            up.append(mark)
            named.append(telling)
            size.append(0)
            mark = len(up) - 1
        if not aside and tag not in _INLINE:
            tags.append((parent, tag, mark))
        stack.append((tag, path, aside, mark))
        inside[tag] += 1
    say(len(source))
    flush()
    out = _left_out(up, named, size)
    joined = ((path, " ".join("".join(text for text, mark in run if not out[mark]).split())) for path, run in runs)
    layouts: dict[str, list[str]] = {}
    for parent, tag, mark in tags:
        if not out[mark]:
            layouts.setdefault(parent, []).append(tag)
    return Page([Block(path, text) for path, text in joined if text], layouts)


def page_features(pages: DataFrame) -> DataFrame:
    """``host, page, path, kind, feature, children, length`` for each layout and text of every page.

    ``page`` is the hash of all texts of the page.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, source in zip(batch["host"].to_pylist(), batch["html"]):
                page = parse(source.as_py())
                if not page.blocks:
                    continue
                key = _hash("\n".join(sorted({b.text for b in page.blocks})))
                rows |= {(host, key, b.path, "text", _hash(b.text), 0, len(b.text)) for b in page.blocks}
                rows |= {(host, key, path, "layout", _hash(" ".join(children)), len(children), 0)
                         for path, children in page.layouts.items()}
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["host", "page", "path", "kind", "feature", "children", "length"])

    return pages.select("host", "html").mapInArrow(
        run, "host string, page long, path string, kind string, feature long, children long, length long")


def by_article(features: DataFrame) -> DataFrame:
    """``features`` with ``page`` as the page's longest text that isn't the host's boilerplate.

    A page that only has boilerplate keeps its own hash.
    """
    texts = features.where(F.col("kind") == "text").select("host", "page", "feature", "length").distinct()
    pages = texts.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("m")).where(F.col("m") >= MIN_PAGES)
    shared = texts.groupBy("host", "feature").agg(F.count("*").alias("k")).join(pages, "host") \
        .where(1 - F.log("k") / F.log("m") < IMPORTANCE).select("host", "feature")
    longest = texts.join(shared, ["host", "feature"], "left_anti").groupBy("host", "page").agg(
        F.max(F.struct("length", "feature"))["feature"].alias("article"))
    return features.join(longest, ["host", "page"], "left").withColumn("page", F.coalesce("article", "page")) \
        .drop("article", "length")


def style_tree_noise(features: DataFrame) -> DataFrame:
    """Unimportant parts of each host's tree: ``host, path, feature``; a null feature is a whole branch.

    With ``m`` pages at a node and a feature on ``k`` of them, a text's importance is
    ``1 - log_m k``.  A layout's is the entropy of the node's layouts to base ``m``.
    A branch is only unimportant if each of its texts is, too: an article's paragraph may
    stand among many shared ones.
    """
    counted = features.distinct().groupBy("host", "path", "kind", "feature").agg(
        F.count("*").alias("k"), F.max("children").alias("children"))
    pages = features.select("host", "path", "page").distinct().groupBy("host", "path").agg(F.count("*").alias("m"))
    known = counted.join(pages.where(F.col("m") >= MIN_PAGES), ["host", "path"])
    share = F.col("k") / F.col("m")
    known = known.withColumn("one", F.when(F.col("kind") == "text", 1 - F.log("k") / F.log("m")))
    texts = known.where((F.col("kind") == "text") & (F.col("one") < IMPORTANCE)).select("host", "path", "feature")
    nodes = known.groupBy("host", "path").agg(
        F.sum(F.when(F.col("kind") == "layout", -share * F.log(share) / F.log("m"))).alias("layout"),
        F.avg(F.when(F.col("kind") == "layout", F.col("children"))).alias("children"),
        (F.sum(F.col("one") * F.col("k")) / F.sum(F.when(F.col("kind") == "text", F.col("k")))).alias("content"),
        F.max("one").alias("top"))
    kept = F.pow(F.lit(DAMPING), F.coalesce("children", F.lit(0.0)))
    importance = (1 - kept) * F.coalesce("layout", F.lit(0.0)) + kept * F.col("content")
    branches = nodes.where((importance < IMPORTANCE) & (F.col("top") < IMPORTANCE)).select("host", "path", F.lit(None).cast("long").alias("feature"))
    return texts.unionByName(branches)


def host(url: str = "url") -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of ``pages(page_id, url, html)`` as plain text.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character references are
    decoded, white space within a block becomes one space, and blocks are joined by line
    breaks in page order.  Null, empty and markup-only pages give an empty text.  Pages
    without a URL share a host of their own.  Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "html")
    hosted = pages.select("page_id", "url", "html", host().alias("host"))
    noise = work.store(style_tree_noise(work.store(by_article(work.store(page_features(hosted).distinct())))).groupBy(F.col("host").alias("of")).agg(
        F.collect_set(F.concat_ws("#", "path", "feature")).alias("noise")))  # bounded by the host's template

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, noise in zip(batch["html"], batch["noise"]):
                gone = set(noise.as_py() or ())
                kept = [b.text for b in parse(source.as_py()).blocks
                        if not gone or b.path not in gone and f"{b.path}#{_hash(b.text)}" not in gone]
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # The noise is small for common sites, which lets Spark broadcast it by its stored size.
    return hosted.join(noise, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "noise") \
        .mapInArrow(run, "page_id long, url string, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
