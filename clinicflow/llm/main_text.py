"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block element leaves one line of text and each piece of page
furniture (menus, adverts, footers, forms, comments) leaves a run of empty lines. The text
lengths of a sliding window of lines are summed: the sum surges where the article begins, stays
up through its short lines, and dives where it ends. Everything between surge and dive is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3

TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
QUOTED = re.compile(r"""=\s*["']""")
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "object", "math"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that mark page furniture.
LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|"
    r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Furniture that also stands within an article's text and doesn't part it.
INLINE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|share|sharing|social|sponsor\w*)(?:$|[\s_-])", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
SPACE = re.compile(r"\s+")


class Markup:
    """Reads a page piece by piece, in time that grows with its length whatever is left unclosed.

    What was not found once is not looked for again.
    """

    def __init__(self, page: str) -> None:
        self.page, self.at, self.missing = page, 0, set()

    def find(self, text: str, start: int) -> int:
        """Where ``text`` stands next, or -1."""
        at = -1 if text in self.missing else self.page.find(text, start)
        if at < 0:
            self.missing.add(text)
        return at

    def tag_end(self, start: int) -> int:
        """The > that closes a tag; one inside a quoted value doesn't."""
        at, end = start, self.find(">", start)
        while end >= 0 and (quoted := QUOTED.search(self.page, at, end)):
            close = self.find(quoted[0][-1], quoted.end())
            if close < 0:
                break
            at = close + 1
            if at > end:
                end = self.find(">", at)
        return end

    def element_end(self, tag: str, start: int) -> int:
        """Where the end tag of a text-only element ends, or -1."""
        if tag in self.missing:
            return -1
        end = re.compile(rf"</{tag}\s*>", re.I).search(self.page, start)
        if not end:
            self.missing.add(tag)
        return end.end() if end else -1

    def pieces(self) -> Iterator[tuple[str, bool, str]]:
        """Tag name (empty for text), whether it opens, and its attributes or the text.

        ``at`` is where the next piece begins; whoever reads may move it on.
        """
        page = self.page
        while self.at < len(page):
            start, piece = self.at, ("", False, "")
            if page[start] != "<":
                end = self.find("<", start)
                piece = "", False, page[start:end if end >= 0 else None]
            elif page.startswith("<!--", start):
                end = self.find("-->", start)
                end += 3 if end >= 0 else 0
            elif tag := TAG.match(page, start):
                end = self.tag_end(tag.end())
                piece = (tag[2].lower(), not tag[1], page[tag.end():end]) if end >= 0 else ("", False, "<")
                end = end + 1 or start + 1
            elif page.startswith(("<!", "<?"), start) and self.find(">", start) >= 0:
                end = self.find(">", start) + 1
            else:
                end, piece = start + 1, ("", False, "<")
            self.at = end if end >= 0 else len(page)
            yield piece


def furniture(tag: str, attributes: str, in_article: bool) -> str | None:
    """"outer" for page furniture, "inline" for the kind that also stands within an article's text."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return "outer"
    if not attributes or tag in ("html", "body", "main"):
        return None
    for name, value in ATTRIBUTE.findall(attributes):  # whole attributes, so that none is found inside a value
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return "inline"
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return "inline"
        if name in ("class", "id", "role"):
            words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value)
            if LABELS.search(words):
                return "inline" if INLINE.search(words) else "outer"
    return None


def text_lines(page: str) -> list[str]:
    """One string per text block, with empty ones where page furniture outside an article was.

    Adverts and share bars leave one, which parts nothing; other furniture leaves ``WINDOW``.
    """
    lines: list[str] = []
    block: list[str] = []
    skipped, depth, articles = "", 0, 0

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(block))).strip()
        if text:
            lines.append(text)
        block.clear()

    markup = Markup(page)
    for tag, opens, content in markup.pieces():
        if not tag:
            if not skipped:
                block.append(content)
            continue
        if opens and tag in RAW:
            end = markup.element_end(tag, markup.at)
            if end >= 0 or tag in ("script", "style"):
                markup.at = end if end >= 0 else len(page)
            continue
        if opens and tag in ("article", "main") and skipped in ("nav", "header", "head", "menu"):
            skipped = ""  # its end tag is missing
        if skipped:
            if tag == skipped and tag not in VOID:
                depth += 1 if opens else -1
                if not depth:
                    skipped = ""
            continue
        if opens and tag not in VOID and (kind := furniture(tag, content, articles > 0)):
            close()
            if not articles and kind == "outer":
                lines += [""] * WINDOW
            elif not articles and lines and lines[-1]:
                lines.append("")
            skipped, depth = tag, 1
            continue
        if tag in ("article", "main"):
            articles = max(0, articles + (1 if opens else -1))
        if tag in BLOCKS:
            close()
        elif tag == "br":
            block.append(" ")
    close()
    return lines


def between_surge_and_dive(lines: list[str]) -> list[str]:
    """The lines of every stretch whose window sums rise over the threshold, out to where they reach zero."""
    lengths = np.array([len(line) for line in lines])
    if not lengths.any():
        return []
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=int), "same")
    peak = min(sums.max() / 4, 120)
    kept, start = [], None
    for i, total in enumerate([*sums.tolist(), 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            if sums[start:i].max() >= peak:
                kept += [line for line in lines[start:i] if line]
            start = None
    return kept


def main_text(page: str | None) -> str:
    return "\n\n".join(between_surge_and_dive(text_lines(page or "")))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """``pages`` with the article's text in ``text_col``: blocks in page order, parted by an empty line.

    White space inside a block becomes one space and character references are decoded. Null,
    empty and text-free pages give an empty string. Unclosed elements and cut-off pages are read
    as far as they go.
    """
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype=object), "string")
    return pages.withColumn(text_col, extract(html_col))
