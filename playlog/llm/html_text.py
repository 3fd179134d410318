"""Main text extraction from web pages using text-to-tag ratios.

An event-based parser splits a page into lines, one per text block, and counts the tags in each. The
text-to-tag ratios are smoothed with a Gaussian kernel and split into two clusters; the upper one is
content (Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", 2010). The content region
is the element with the most content in sibling lines, so an article's headings and short paragraphs
are included too. Text that the markup identifies as boilerplate is ignored, as are containers
structured like user comments or ads, which ratios alone cannot distinguish from prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from playlog.llm.frames import map_texts, sanitise_utf8
from playlog.llm.html_lines import (
    ARTICLE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    Page,
    parse_page,
)
from playlog.llm.words import lengths_to_offsets

# Score multiplier for the container holding the page title when selecting the content region.
_TITLE_WEIGHT = 3
_NAVIGATION_LINKS = 3
_SITE_NAME_WORDS = 3
# Maximum length of a label such as a name, date or tagline.
_LABEL_CHARS = 60
# Matches whole lines that label comments or ads, in English, German, French and Spanish.
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"""[\W\d]*(readers?'?\ )?
        (comments?|responses?|replies|kommentare?|commentaires?|comentarios?
        |advert|advertisement|sponsored|anzeige|werbung|publicité|publicidad)[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)


def _make_range_sum(values: np.ndarray) -> Callable[[Element], int]:
    """Return a function that sums the per-line ``values`` over an element's line range."""
    prefix_sums = lengths_to_offsets(values).tolist()
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _navigation_mask(lines: list[Line]) -> np.ndarray:
    """Flag runs of consecutive menu lines with enough links to count as navigation."""
    mask = []
    for is_menu, group in groupby(lines, Line.is_menu):
        link_counts = [line.links for line in group]
        mask += [is_menu and sum(link_counts) >= _NAVIGATION_LINKS] * len(link_counts)
    return np.array(mask, bool)


def _find_masthead(lines: list[Line], is_navigation: np.ndarray) -> slice:
    """Locate the site name and tagline by finding a short heading just above the top navigation."""
    end = int(is_navigation.argmax())
    lengths = [len(line.text) for line in lines]
    if sum(lengths[:end]) > sum(lengths[end:]):
        return slice(0)
    for start in reversed(range(max(end - 2, 0), end)):
        line = lines[start]
        if line.block.in_article or len(line.text) > _LABEL_CHARS:
            break
        if line.block.tag in HEADING_TAGS and line.text.count(" ") < _SITE_NAME_WORDS:
            return slice(start, end)
    return slice(0)


def _is_title(line: Line, tab_title: str) -> bool:
    """Return whether the line is an ``h1``, or a lower heading matching most of the tab title."""
    matches_tab_title = len(tab_title) < 2 * len(line.text) and line.text in tab_title
    is_headline = (
        line.block.tag in HEADING_TAGS and line.text.count(" ") >= _SITE_NAME_WORDS
    )
    return line.block.tag == "h1" or is_headline and matches_tab_title


def _fallback_title_mask(lines: list[Line], is_navigation: np.ndarray) -> np.ndarray:
    """Flag ``h2`` headings in containers without navigation, for pages that have no title."""
    count_nav_lines = _make_range_sum(is_navigation)
    return np.array(
        [
            line.block.tag == "h2" and not count_nav_lines(line.block.box)
            for line in lines
        ]
    )


def _text_sizes(page: Page, is_title: np.ndarray) -> np.ndarray:
    """Return each line's character count, or 0 if the markup identifies it as boilerplate."""
    lines, elements = page.lines, page.elements
    sizes = np.array([len(line.text) for line in lines])
    count_chars = _make_range_sum(sizes)
    count_titles = _make_range_sum(is_title)
    for element in elements[1:]:
        # An element containing the title and most of the text is a wrapper or an unclosed tag.
        is_wrapper = count_titles(element) and 2 * count_chars(element) > count_chars(
            elements[0]
        )
        element.furniture &= element.tag == "header" or not is_wrapper
        element.furniture |= element.parent.furniture
    sizes *= [not (line.block.furniture or line.is_menu()) for line in lines]
    articles = [
        elem for elem in elements if elem.tag in ARTICLE_TAGS and count_titles(elem)
    ]
    if articles := [elem for elem in articles if not elem.furniture]:
        sizes[: articles[0].first] = sizes[max(elem.end for elem in articles) :] = 0
    return sizes


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the ratios."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel)
    return means[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Flag values above the two-cluster threshold that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return np.ones(len(values), bool)
    n_below = np.arange(1, len(values))
    between_var = (sorted_values - sorted_values.mean()).cumsum()[:-1] ** 2 / (
        n_below * n_below[::-1]
    )
    return values > sorted_values[between_var.argmax()]


def _dense_line_mask(lines: list[Line], sizes: np.ndarray, sigma: float) -> np.ndarray:
    # Paragraph lengths span orders of magnitude, so ratios are compared on a log scale.
    ratios = np.log1p(sizes / np.maximum([line.tags for line in lines], 1))
    # Smoothing should raise the ratio of a short line between long ones, but never lower a long line's.
    return upper_cluster_mask(np.maximum(smooth(ratios, sigma), ratios))


def _is_comment_byline(line: Line) -> bool:
    """Return whether the line looks like the author or date of a user comment rather than prose."""
    is_bare_text = (
        line.block.tag in ("div", "li") and line.block.end - line.block.first > 1
    )
    has_author_link = line.block.tag in ("div", "p") and 0 < line.linked_chars < len(
        line.text
    )
    is_label = (
        line.styled and len(line.text) <= _LABEL_CHARS and line.text[-1] not in ".!?"
    )
    return is_label and (is_bare_text and not line.is_menu() or has_author_link)


def _is_comment_or_ad(box: Element, lines: list[Line], only_boilerplate: bool) -> bool:
    """Return whether a container has a comment or ad label, has a byline, or only heads such containers."""
    first_line = lines[box.first]
    prev_line = lines[box.first - 1]
    if first_line.block.box is box and _BOILERPLATE_LABEL_PATTERN.fullmatch(
        first_line.text
    ):
        # A section of the article itself may legitimately be titled "Responses".
        return not (
            first_line.block.tag in HEADING_TAGS and box.continues(prev_line.block.box)
        )
    has_heading = first_line.block.tag in HEADING_TAGS
    candidates = (
        [lines[min(box.first + 1, box.end - 1)]]
        if has_heading
        else [first_line, lines[box.end - 1]]
    )
    return (
        has_heading
        and only_boilerplate
        or any(
            line.block.box is box
            and _is_comment_byline(line)
            and (line.block.tag == "li" or not has_heading)
            for line in candidates
        )
    )


def _comment_or_ad_mask(
    page: Page, content_sizes: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Flag lines in comment or ad containers that follow the article's first paragraph."""
    lines = page.lines
    mask = np.zeros(len(page.lines), bool)
    is_prose = (content_sizes > _LABEL_CHARS) & [
        line.block.tag not in HEADING_TAGS for line in lines
    ]
    is_prose[: is_title.argmax()] = False
    if not is_title.any() or not is_prose.any():
        return mask
    prose_start = int(is_prose.argmax())
    count_titles = _make_range_sum(is_title)
    prose_boxes = {lines[index].block.box for index in np.flatnonzero(is_prose)}
    flagged_parents = set()
    # Traverse bottom-up, since a container's classification depends on its children's.
    for box in reversed(page.elements):
        if box.box is not box or not prose_start < box.first < box.end:
            continue
        is_article = count_titles(box) or box.continues(lines[prose_start].block.box)
        if not is_article and _is_comment_or_ad(
            box, lines, box in flagged_parents and box not in prose_boxes
        ):
            mask[box.first : box.end] = True
            flagged_parents.add(box.parent.box)
        elif box in prose_boxes:
            prose_boxes.add(box.parent.box)
    return mask


def _find_content_region(
    lines: list[Line], content_sizes: np.ndarray, is_title: np.ndarray
) -> Element:
    """Find the container with the most direct content and expand it to its article or title.

    An article's paragraphs share a container, while comments and teasers each have their own.
    """
    scores = Counter()
    count_titles = _make_range_sum(is_title)
    for line, size in zip(lines, content_sizes.tolist()):
        scores[line.block.box] += size
    for box in {lines[index].block.box for index in np.flatnonzero(is_title)}:
        scores[box] *= _TITLE_WEIGHT
    best = max(scores, key=scores.get)
    if any(other.continues(best) for other in scores):
        best = best.parent
    ancestors = list(_self_and_ancestors(best))[:-1]
    articles = [elem for elem in ancestors if elem.tag == "article"]
    return [
        *articles,
        *(elem for elem in ancestors if count_titles(elem) or elem.tag == "main"),
        best,
    ][0]


def _body_content_range(
    lines: list[Line], content_sizes: np.ndarray, body: Element
) -> range:
    """Where no element sets the article apart: the span of content and prose right in the body."""
    top_level = [
        index
        for index, line in enumerate(lines)
        if line.block is body
        or line.block.parent is body
        and (content_sizes[index] or line.block.tag in PROSE_TAGS)
    ]
    indices = (
        top_level
        if content_sizes[top_level].any()
        else [*top_level, *np.flatnonzero(content_sizes)]
    )
    return range(min(indices), max(indices) + 1)


def extract_article_text(html: str | None, sigma: float = 1.0) -> str:
    """Extract the article from a single page as newline-separated text blocks."""
    page = parse_page(html or "")
    if not (lines := page.lines):
        return ""
    is_navigation = _navigation_mask(lines)
    masthead = _find_masthead(lines, is_navigation)
    is_title = np.array([_is_title(line, page.tab_title) for line in lines])
    is_title[masthead] = False
    sizes = _text_sizes(page, is_title)
    sizes[masthead] = 0
    if not sizes.any():
        return ""
    if not sizes[is_title].any():
        is_title = _fallback_title_mask(lines, is_navigation)
    is_title &= sizes > 0

    is_dense = _dense_line_mask(lines, sizes, sigma)
    sizes[_comment_or_ad_mask(page, sizes * is_dense, is_title)] = 0
    content_sizes = sizes * is_dense
    region = _find_content_region(lines, content_sizes, is_title)
    span = (
        range(region.first, region.end)
        if region.parent
        else _body_content_range(lines, content_sizes, region)
    )
    return "\n".join(lines[index].text for index in span if sizes[index])


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Extract article text from ``page_id, url, html`` rows, returning ``page_id, url, text, n_chars``.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with a newline. ``sigma`` is the smoothing width, in lines.

    A null, empty or boilerplate-only page yields an empty string. Pages are never truncated, and
    malformed markup is tolerated. If all lines have the same ratio, all count as content. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input yields an empty
    result. No shuffle is required.
    """
    if sigma <= 0:
        raise ValueError("Sigma must be positive.")

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_article_text(html, sigma) for html in batch.to_pylist()],
                batch.type,
            )
        ]

    texts = map_texts(
        pages.select("page_id", "url", sanitise_utf8("html")),
        extract_batch,
        "text string",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
