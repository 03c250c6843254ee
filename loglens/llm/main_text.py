"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to one line for each block-level element, and the lines of menus, sidebars,
forms and the like are left out. A line counts with the length of its text outside links, or of
all its text in an element that the page itself marks as its article. Summed over a sliding
window of lines, these lengths surge where the main text begins and dive to nothing where it
ends; the lines between are kept, short and linked ones included. A linked heading right before
the text belongs to it. Where nothing surges, the stretch with most text is the main text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines summed for each point of the distribution.
WINDOW = 3
#: A surge needs this much text in the window.
SURGE_CHARS = 60

_UNSHOWN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)|<!\w[^>]*>|<\?[^>]*>"
    # A drawing can be closed in its own tag, and one left open ends at the next block.
    r"|<svg\b[^>]*(?:(?<=/)>|>.*?(?:</svg\s*>|(?=</?(?:p|div|h[1-6]|ul|ol|li|table|article|main|section|body)\b)|\Z))"
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^>]*+)>""")
_NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu button dialog head".split())
#: Words of a class, id or role that mark an element as no part of the article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of what an element holds. Inside an article, a name counts only if all its words are of these two lists.
_NEUTRAL_NAMES = frozenset("area bar block body box btn button buttons container content group inner item items link links list outer panel post posts row section site slot text top unit user wrap wrapper".split())


@dataclass
class Line:
    """One block's text; `weight` is the length that counts for the distribution."""

    text: str
    weight: int
    heading: bool


def main_text(page: Column) -> Column:
    """Main text of an HTML column: blocks joined by a newline; empty for a null or empty page and one without main text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([extract_main_text(p) if p else "" for p in pages], dtype="object")

    return extract(page)


def extract_main_text(page: str) -> str:
    """The main text of one page."""
    lines = page_lines(page)
    return "\n".join(line.text for line in _between_surge_and_dive(lines))


def _between_surge_and_dive(lines: list[Line]) -> list[Line]:
    """Lines of the stretches in which the windowed length is never zero and somewhere reaches `SURGE_CHARS`, or else of the fullest stretch."""
    sums = [sum(line.weight for line in lines[i : i + WINDOW]) for i in range(len(lines))]
    stretches: list[tuple[int, list[Line]]] = []
    start = 0
    for i in range(len(lines) + 1):
        if i == len(lines) or not sums[i]:
            if start < i:
                stretches.append((max(sums[start:i]), _from_first_to_last_text(lines[start:i])))
            start = i + 1
    least = min(SURGE_CHARS, max((peak for peak, _ in stretches), default=0))
    return [line for peak, stretch in stretches if peak >= least for line in stretch]


def _from_first_to_last_text(lines: list[Line]) -> list[Line]:
    """Lines from the first heading or text outside links to the last such text; none without such text."""
    last = max((i for i, line in enumerate(lines) if line.weight), default=-1)
    first = next((i for i, line in enumerate(lines) if line.weight or line.heading), 0)
    return lines[first : last + 1]


def page_lines(page: str) -> list[Line]:
    """The page's blocks in order but for boilerplate, with white space folded and character references decoded."""
    page = _UNSHOWN.sub(" ", page)
    lines: list[Line] = []
    pieces: list[str] = []
    linked = 0
    open_tags: list[tuple[str, bool, bool]] = []  # name, whether in boilerplate, whether in an article
    boilerplate = article = False

    def end_line() -> None:
        nonlocal linked
        if not boilerplate and (text := " ".join(html.unescape("".join(pieces)).split())):
            own = len(text) if article else max(0, len(text) - linked) if linked < 0.7 * len(text) else 0
            heading = bool(open_tags) and open_tags[-1][0] in _HEADINGS
            lines.append(Line(text, own, heading))
        pieces.clear()
        linked = 0

    at, links = 0, 0
    for tag in _TAG.finditer(page):
        pieces.append(page[at : tag.start()])
        linked += (tag.start() - at) * bool(links)
        at, name = tag.end(), tag[2].lower()
        if name == "a":
            links = 0 if tag[1] else 1
        elif name == "br":
            pieces.append(" ")
        if name not in _BLOCKS and name not in _BOILERPLATE_TAGS and not (name == "span" and _is_boilerplate(name, tag[3], article)):
            if not (tag[1] and any(name == n for n, _, _ in open_tags[-1:])):
                continue
        end_line()
        if tag[1]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                del open_tags[depth:]
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            outer = open_tags[-1] if open_tags else ("", False, False)
            open_tags.append((name, outer[1] or _is_boilerplate(name, tag[3], outer[2]), outer[2] or name in ("article", "main")))
        boilerplate, article = open_tags[-1][1:] if open_tags else (False, False)
    pieces.append(page[at:].partition("<")[0])
    end_line()
    return lines


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in _BOILERPLATE_TAGS or name == "header" and not in_article:
        return True
    if name in ("html", "body", "article", "main"):
        return False
    for m in _NAMED.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = {part.lower() for part in _NAME_PART.findall(name)}
            if not words.isdisjoint(_BOILERPLATE_NAMES) and (not in_article or words <= _BOILERPLATE_NAMES | _NEUTRAL_NAMES):
                return True
    return False
