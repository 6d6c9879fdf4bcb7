"""The main text of web pages, found with the template that a host's pages share.

Every page is taken apart into containers (a section's path of tags, classes and ids) and the
blocks of text in them. Containers and texts are tokens; tokens that occur equally often on the
same pages of a host form an equivalence class. The class of the page itself, with the classes
nested in it, is the host's template. A text in the same class as its container belongs to the
template, like a notice on every page. What varies within a container fills one of the template's
slots. The main text is what fills the article's slots or, on hosts without an article, all slots
that aren't menus, adverts, comments or other side matter by their names.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import numbered, unpacked
from tidemark.sinks.scratch import stored

#: Pages of a host that must show a text in the same place before it counts as template.
SUPPORT = 3

# Elements whose text never shows, or isn't text.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "button", "textarea", "datalist", "canvas", "audio", "video", "math"}
SIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
MAIN = {"article", "main"}
# Elements that make up a container's path; their end tags are always written.
SECTIONS = SIDE | MAIN | {"header", "div", "section", "ul", "ol", "dl", "table", "body", "figure", "blockquote", "fieldset"}
# Elements that begin a new block of text, besides sections.
BLOCKS = SECTIONS | {"html", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "tr", "td", "th", "caption", "figcaption", "address", "details", "summary", "thead", "tbody", "tfoot", "legend", "center", "hgroup"}
# Words in a class, id or role that mark side matter.
SIDE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login sidebar sidebars aside widget widgets menu menus nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager toolbar footer masthead comment comments disqus replies respond share sharing social related "
    "recommended complementary contentinfo search".split()
)
_WORD = re.compile("[a-z]+")


class _Blocks(HTMLParser):
    """Collects a page's blocks of text as pairs of container path and text, side matter left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, str]] = []
        self.stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, side matter
        self.hidden: str | None = None
        self.depth = 0
        self.text: list[str] = []

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text and not self.stack[-1][2]:
                self.found.append((self.stack[-1][1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.depth += tag == self.hidden
            return
        if tag in HIDDEN:
            self.hidden, self.depth = tag, 1
        elif tag in BLOCKS:
            self._end_block()
            if tag in SECTIONS:
                _, path, side = self.stack[-1]
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
                words = set(_WORD.findall(names))
                inside = any(part.split(".")[0] in MAIN for part in path.split("/"))
                side = side or tag in SIDE or (tag == "header" and not inside) or (tag != "body" and bool(words & SIDE_WORDS))
                self.stack.append((tag, f"{path}/{tag}.{'.'.join(sorted(words))}", side))
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:  # in HTML the slash means nothing, but nobody ends such an element later
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = None
        elif tag in BLOCKS:
            self._end_block()
            if any(tag == opened for opened, *_ in self.stack[1:]):
                while self.stack.pop()[0] != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """A page's container paths and texts in order, without menus, adverts and other named side matter."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.found


def _is_main(path: str) -> bool:
    return any(part.split(".")[0] in MAIN for part in path.split("/"))


def _checksum(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for uid, host, html in zip(batch["uid"], batch["host"], batch["html"]):
            blocks = page_blocks(html)
            rows += [(uid, host, path, True, 0, 1) for path in {path for path, _ in blocks}]
            # An article's own text is never template, even where pages repeat each other.
            texts = Counter(b for b in blocks if not _is_main(b[0]))
            rows += [(uid, host, path, False, _checksum(path, text), n) for (path, text), n in texts.items()]
        yield pd.DataFrame(rows, columns=["uid", "host", "path", "container", "fixed", "n"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per `host` the template of its ``pages`` (`uid`, `host`, `html`): `slots` of the main text and `fixed` texts.

    Occurrence vectors are compared by a checksum over pages and counts, so no task holds a host's
    pages. A slot belongs to the template when at least half of the host's pages have it.
    """
    tokens = pages.mapInPandas(_tokens, "uid long, host string, path string, container boolean, fixed long, n long")
    vector = F.bit_xor(F.xxhash64("uid", "n")).alias("vector")
    classes = tokens.groupBy("host", "path", "container", "fixed").agg(F.count("*").alias("pages"), vector)
    classes = stored(classes.where(F.col("container") | (F.col("pages") >= SUPPORT)), "page-tokens")
    containers = classes.where("container")
    texts = classes.where("NOT container").join(containers.select("host", "path", "vector", "pages"), ["host", "path", "vector", "pages"], "left_semi")
    fixed = texts.groupBy("host").agg(F.collect_set("fixed").alias("fixed"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all"))
    main = F.col("path").rlike(rf"/({'|'.join(sorted(MAIN))})\.")
    slots = containers.join(sizes, "host").where(main & (2 * F.col("pages") >= F.col("all"))).groupBy("host").agg(F.collect_set("path").alias("slots"))
    return stored(slots.join(fixed, "host", "full_outer"), "page-templates")


def _filled(html: pd.Series, slots: pd.Series, fixed: pd.Series) -> pd.Series:
    texts = []
    for page, main, template in zip(html, slots, fixed):
        blocks = page_blocks(page)
        main = set(main) if main is not None else set()
        # A page unlike its host's others may have an article of its own.
        chosen = [b for b in blocks if b[0] in main or _is_main(b[0])]
        if not chosen:
            template = set(template) if template is not None else set()
            chosen = [b for b in blocks if not template or _checksum(*b) not in template]
        texts.append("\n".join(text for _, text in chosen))
    return pd.Series(texts, dtype=object)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every row and column of ``pages`` with the main `text` of its `html`.

    Blocks are joined by line ends; white space within one becomes a single space. A missing or
    empty page has an empty text. Pages without a host in their `url` share one template.
    """
    base = numbered(pages, "pages")
    templates = deduce_templates(base.select("uid", host_of(F.col("doc.url")).alias("host"), F.col("doc.html").alias("html")))
    text = F.pandas_udf(_filled, "string")
    found = base.withColumn("host", host_of(F.col("doc.url"))).join(templates, "host", "left")
    return unpacked(found, text=text(F.col("doc.html"), F.col("slots"), F.col("fixed")))
