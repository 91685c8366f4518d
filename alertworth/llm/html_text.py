"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Stripping the markup yields one line per text block, with blank lines at container boundaries and in place of
boilerplate. Line lengths summed over a sliding window rise sharply at the start of the article and drop to
zero at its end, and the lines in between are kept. Markup only affects line layout and weights: links, and
text outside the likely article element, are down-weighted.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from alertworth.llm.runtime import text_bytes, with_udf_columns

# Matches a comment, raw text element, tag or declaration. Unterminated ones extend to the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table th tr ul".split()
)
_ROOT_TAGS = frozenset(["", "html", "body"])
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_OUTSIDE_WEIGHT = 0.05
# Fraction of the page text an element must exceed to be treated as the article based only on its title or name.
_TITLED_SHARE, _UNTITLED_SHARE = 0.4, 0.25


class _Line(NamedTuple):
    text: str = ""
    weight: float = 0.0
    is_title: bool = False


@dataclass(eq=False)
class _Element:
    tag: str
    is_furniture: bool = False
    is_header: bool = False
    claims_article: bool = False
    has_title: bool = False
    has_main: bool = False
    chars: int = 0
    blocks: int = 0
    paragraphs: int = 0
    lines: range = range(0)

    @property
    def holds_prose(self) -> bool:
        return self.paragraphs > 1


# Parse events in document order: text, (element, True) for a start tag and (element, False) for an end tag.
_Events = list[str | tuple[_Element, bool]]


@dataclass(frozen=True)
class LineBlocks:
    """Line-block text extractor, with `window` lines per block. A segment qualifies as content if one of its
    blocks reaches `surge` characters, or the largest segment's peak if that is lower. Outside the article (or
    the title container, as a fallback), it must also have `min_share` of the largest segment's text.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.3

    def main_text(self, page: str) -> str:
        events = _strip_boilerplate(_parse_html(page))
        article = _find_article_element(events)
        lines = list(_iter_lines(events, article, self.window))
        weights = [line.weight for line in lines]
        blocks = [
            sum(weights[start : start + self.window]) for start in range(len(lines))
        ]
        runs = [
            list(run)
            for has_text, run in groupby(
                range(len(lines)), lambda start: blocks[start] > 0
            )
            if has_text
        ]
        if not runs:
            return ""
        segments = [
            run[
                next(offset for offset, line_no in enumerate(run) if weights[line_no]) :
            ]
            for run in runs
        ]
        totals = [sum(weights[line_no] for line_no in segment) for segment in segments]
        peaks = [max(blocks[line_no] for line_no in segment) for segment in segments]
        max_total = max(totals)
        threshold = min(self.surge, peaks[totals.index(max_total)])
        container = article or _find_title_container(
            events, lines, segments[totals.index(max_total)]
        )
        in_container = [segment[0] in container.lines for segment in segments]
        is_large = [total >= self.min_share * max_total for total in totals]
        candidates = [
            i
            for i, peak in enumerate(peaks)
            if peak >= threshold and (in_container[i] or is_large[i])
        ]
        first, last = candidates[0], candidates[-1]
        titled = [
            i
            for i, segment in enumerate(segments[: last + 1])
            if any(lines[j].is_title for j in segment)
        ]
        if titled and (titled[-1] == first - 1 or in_container[titled[-1]]):
            first = min(first, titled[-1])
        content_lines = (
            lines[line_no].text
            for segment in segments[first : last + 1]
            for line_no in segment
        )
        return " ".join(filter(None, content_lines))


def extract_main_text(
    pages: DataFrame, extractor: LineBlocks = LineBlocks()
) -> DataFrame:
    """Add the main `text` extracted from each full `html` page and its length, `n_chars`. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Malformed or truncated markup is parsed on a best-effort basis.

    Null and boilerplate-only pages produce empty text. All rows are preserved, including duplicates
    and rows with a null id. Other columns pass through unless an added column has the same name.
    Empty input returns an empty DataFrame.
    """

    def extract(page: bytes) -> tuple[str, int]:
        text = extractor.main_text(page.decode("utf-8-sig", errors="replace"))
        return text, len(text)

    return with_udf_columns(
        pages, extract, "text string, n_chars long", text_bytes("html")
    )


def _parse_html(page: str) -> _Events:
    """Parse HTML into balanced events, closing unclosed tags and computing statistics for each element."""
    events: _Events = []
    stack, open_tags, position = [], Counter(), 0

    def open_element(element: _Element) -> None:
        stack.append(element)
        open_tags[element.tag] += 1
        events.append((element, True))

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            element = stack.pop()
            open_tags[element.tag] -= 1
            events.append((element, False))
            for parent in stack[-1:]:
                parent.chars += element.chars
                parent.blocks += max(
                    element.blocks, element.tag in _BLOCK_TAGS and element.chars > 0
                )
                parent.paragraphs += element.tag == "p"
                parent.has_title |= element.has_title
                parent.has_main |= element.has_main
            if element.tag == tag:
                break

    def add_text(text: str) -> None:
        if text:
            events.append(text)
            stack[-1].chars += 0 if open_tags["a"] else len(text.strip())

    open_element(_Element(""))
    for match in _MARKUP.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        if not (tag := (match["tag"] or "").lower()):
            continue
        if match["closing"] and open_tags[tag]:
            close_element(tag)
            continue
        if tag in _BLOCK_TAGS and tag != "br" and not match["closing"]:
            close_element("p")
        if tag == "a" or tag == stack[-1].tag in ("li", "td", "dd", "dt"):
            close_element(tag)
        open_element(_classify_element(tag, match["attributes"]))
        if (
            tag in _VOID_TAGS
            or match["closing"]
            or match["attributes"].endswith("/")
            and tag != "a"
        ):
            close_element(tag)
    add_text(page[position:])
    close_element("")
    return events


def _classify_element(tag: str, attribute_text: str) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    # Ignore labels such as "has-sidebar" or "tag-social": they describe an element's contents or topic, not its role.
    tokens = ([part.lower() for part in _NAME_PART.findall(label)] for label in labels)
    names = {
        name
        for parts in tokens
        if not {"has", "with", "no", "tag", "category"} & {*parts[:1]}
        for name in parts
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_main = tag == "main" or attributes.get("role") == "main"
    is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    has_boilerplate_name = (
        tag not in ("html", "body")
        and not is_heading
        and not names.isdisjoint(_BOILERPLATE_NAMES)
    )
    return _Element(
        tag,
        is_furniture=is_hidden or has_boilerplate_name or tag in _BOILERPLATE_TAGS,
        is_header=tag == "header" or "header" in names,
        claims_article=is_main
        or tag == "article"
        or not {"article", "post", "story", "content"}.isdisjoint(labels),
        has_title=tag == "h1",
        has_main=is_main,
    )


def _strip_boilerplate(events: _Events) -> _Events:
    """Drop the contents of boilerplate elements, except article headers and wrappers around the article itself."""
    page_chars, article_depth = events[0][0].chars, 0
    filtered_events, skipped_element = [], None
    for event in events:
        element, is_start = (None, False) if isinstance(event, str) else event
        if skipped_element and element is not skipped_element:
            continue
        filtered_events.append(event)
        if skipped_element:
            skipped_element = None
        elif is_start and element.is_furniture:
            contains_article = (
                element.has_title
                and element.blocks > 2
                and 2 * element.chars > page_chars
            )
            if (
                element.has_main
                or contains_article
                or article_depth
                and element.is_header
                and element.has_title
            ):
                element.is_furniture = False
            else:
                skipped_element = element
        if element and element.claims_article:
            article_depth += 1 if is_start else -1
    return filtered_events


def _find_article_element(events: _Events) -> _Element | None:
    """Return the most likely article element, if any, based on its tag, its name or the title it contains."""
    chars, start_offsets, sizes = 0, {}, {}
    for event in events:
        if isinstance(event, str):
            chars += len(event.strip())
        elif event[0].claims_article or event[0].tag in ("div", "td"):
            element = event[0]
            sizes[element] = min(
                element.chars, chars - start_offsets.setdefault(element, chars)
            )
    titled = [
        element
        for element in sizes
        if element.has_title and element.blocks > 1 and sizes[element]
    ]
    candidates = (
        [element for element in titled if element.tag == "article"]
        or [
            element
            for element in titled[-1:]
            if element.holds_prose and sizes[element] > _TITLED_SHARE * chars
        ]
        or [element for element in titled if element.claims_article]
        or [
            element
            for element in sizes
            if element.claims_article and sizes[element] > _UNTITLED_SHARE * chars
        ]
    )
    return max(candidates, key=sizes.get, default=None)


def _find_title_container(
    events: _Events, lines: list[_Line], largest_segment: list[int]
) -> _Element:
    """Return the smallest container enclosing the largest segment and a title, falling back to the segment alone.

    A section containing no more than the segment is skipped, as it is only part of the text. Root elements
    enclose everything, so they count as containing a title only if no smaller container does.
    """
    closed_elements = (
        event[0] for event in events if not isinstance(event, str) and not event[1]
    )
    containers = [
        element
        for element in closed_elements
        if element.tag in _CONTAINER_TAGS or element.tag in _ROOT_TAGS
    ]
    title_prefix_sums = [0, *accumulate(line.is_title for line in lines)]
    text_prefix_sums = [0, *accumulate(line.weight > 0 for line in lines)]
    peak_line = max(largest_segment, key=lambda line_no: lines[line_no].weight)
    n_lines = sum(lines[line_no].weight > 0 for line_no in largest_segment)

    def count(prefix_sums: list[int], element: _Element) -> int:
        return prefix_sums[element.lines.stop] - prefix_sums[element.lines.start]

    def encloses_content(element: _Element) -> bool:
        return peak_line in element.lines and (
            element.tag != "section" or count(text_prefix_sums, element) > n_lines
        )

    titled = [element for element in containers if count(title_prefix_sums, element)]
    title_containers = [
        element
        for element in titled
        if element.tag not in _ROOT_TAGS or element is titled[0]
    ]
    return next(filter(encloses_content, title_containers + containers))


def _iter_lines(events: _Events, article: _Element | None, gap: int) -> Iterator[_Line]:
    """Yield weighted lines, with `gap` blank lines at boilerplate and large container boundaries outside the article.

    As a side effect, sets `lines` on the article and on each block element to the range it spans.
    """
    parts = []
    link_chars = 0
    open_tags = Counter()
    in_article = False
    pending_blanks = 0
    line_count = 0
    for event in events:
        if isinstance(event, str):
            parts.append(_decode_references(event))
            link_chars += len(parts[-1].strip()) if open_tags["a"] else 0
            continue
        element, is_start = event
        if element.tag in _BLOCK_TAGS or not element.tag or element is article:
            if text := " ".join("".join(parts).split()):
                non_link_chars = (
                    len(text) - link_chars if 2 * link_chars < len(text) else 0
                )
                weight = (
                    len(text)
                    if in_article
                    else non_link_chars * (_OUTSIDE_WEIGHT if article else 1)
                )
                yield from [_Line()] * pending_blanks
                yield _Line(text, weight, open_tags["h1"] > 0)
                pending_blanks, line_count = 0, line_count + pending_blanks + 1
            element.lines = range(
                line_count if is_start else element.lines.start, line_count
            )
            parts, link_chars = [], 0
            is_large = element.tag in _CONTAINER_TAGS and element.blocks > 1
            if (
                element is article
                or not in_article
                and (element.is_furniture or is_large)
            ):
                pending_blanks = gap
        open_tags[element.tag] += 1 if is_start else -1
        in_article = is_start if element is article else in_article


def _decode_references(text: str) -> str:
    """Decode HTML character references. Oversized numeric ones are replaced first, because they can
    exceed Python's integer parsing limit and are not valid code points anyway."""
    return html.unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
