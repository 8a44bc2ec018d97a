"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and lines are clustered as dense or sparse. Runs of
dense lines form content regions. The element with the highest-scoring regions is selected as the article. Its regions
are retained, along with the headings, paragraphs and table cells between and around them.

Markup resolves cases that ratios cannot, such as an article versus a long comment. An element is excluded if its tag
or a whole class, id or role name identifies it as boilerplate. A partial name match alone never excludes a dense
region.
"""

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from draftlens.llm.batches import runs
from draftlens.llm.html_lines import (
    CELL_TAGS,
    PAGE_SECTION_WORDS,
    PROSE_TAGS,
    Element,
    Line,
    parse,
)

_SIGMA_LINES = 1.0
_SMOOTHING_RADIUS = 3
# A region's score is multiplied by this factor if it is next to the page title, and again if it is inside an article
# or main element. It is divided by the same factor inside suspected boilerplate.
_PRIOR = 8
_MENU_LINK_DENSITY = 0.7
_MIN_MENU_LINKS = 3
_ROOT_TAGS = ("html", "body")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column by applying `extract_main_text` to `html`, replacing any existing `text` column.

    Ids are ignored, and empty input produces empty output. Very long pages are parsed in full, in a single pass.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py()) for html in html_batch), pa.string()
        )

    return pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))


def extract_main_text(html: str | None) -> str:
    """Return the article's text in document order, with character references decoded and whitespace collapsed.

    Blocks are joined with a single space. Null or boilerplate-only pages return an empty string. Malformed or
    truncated markup is parsed on a best-effort basis.
    """
    lines, blocks = parse(html or "")
    wrappers = _find_wrappers(blocks)
    usable_mask = _non_boilerplate_mask(lines, blocks, wrappers)
    prose_chars = (
        np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
        * usable_mask
    )
    if not prose_chars.any():
        return ""
    ratios = prose_chars / np.array([max(line.tags, 1) for line in lines])
    dense_mask = content_region_mask(ratios)
    article, line_range = _find_article(
        lines, blocks, prose_chars * dense_mask, usable_mask, wrappers
    )
    indices = [i for i in line_range if usable_mask[i]]
    content_lines = _select_content_lines(
        [lines[i] for i in indices], dense_mask[indices], article, blocks
    )
    return " ".join(line.text for line in _drop_menus(content_lines, article))


def content_region_mask(ratios: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the lines in content regions.

    Smoothing blurs region boundaries, so they are trimmed to lines that are also dense without smoothing.
    """
    # Use a log scale so that one very long paragraph cannot make all the others look sparse.
    log_ratios = np.log1p(ratios)
    dense_mask = upper_cluster(smooth(log_ratios) * (log_ratios > 0))
    unsmoothed_mask = upper_cluster(log_ratios)
    for start, end in runs(dense_mask):
        if len(dense_indices := start + np.flatnonzero(unsmoothed_mask[start:end])):
            dense_mask[start : dense_indices[0]] = dense_mask[
                dense_indices[-1] + 1 : end
            ] = False
    return dense_mask


def smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    kernel = np.exp(
        -0.5
        * (np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) / _SIGMA_LINES) ** 2
    )
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the upper cluster from k-means with k=2.

    The lower centroid is fixed at zero so that a content-only page is not split in two.
    """
    mask = values > 0
    while ((next_mask := mask & (values >= values[mask].mean() / 2)) != mask).any():
        mask = next_mask
    return mask


def _find_wrappers(blocks: list[Element]) -> set[Element]:
    """Return elements that wrap the article, such as a page-wide form. These are exempt from boilerplate rules."""
    with_title = _find_matches_and_ancestors(blocks, lambda block: block.tag == "h1")
    with_prose = _find_matches_and_ancestors(
        blocks, lambda block: block.tag == "p" or block.landmark
    )
    first_landmark = next((block for block in blocks if block.landmark), None)
    with_landmark = _find_matches_and_ancestors(
        blocks, lambda block: block is first_landmark
    )

    def is_wrapper(block: Element) -> bool:
        if with_title:
            return (
                block in with_title
                and block in with_prose
                and not block.marks & {"header", "masthead", "banner"}
            )
        return (
            block in with_landmark
            and block.tag in ("div", "form")
            and block.marks <= PAGE_SECTION_WORDS
        )

    return {
        *filter(is_wrapper, blocks),
        *_find_matches_and_ancestors(
            blocks,
            lambda block: block.tag == "main" or (with_title and is_wrapper(block)),
        ),
    }


def _non_boilerplate_mask(
    lines: list[Line], blocks: list[Element], wrappers: set[Element]
) -> np.ndarray:
    """Return a boolean mask of the lines outside boilerplate elements. Prose in an article's header is retained."""
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for block in blocks:
        if block.landmark or block.names_article or block.parent in in_article:
            in_article.add(block)
        is_flagged = bool(block.marks) and block not in wrappers
        is_article_header = block in in_article and block.marks == {"header"}
        if block.parent in boilerplate or (is_flagged and not is_article_header):
            boilerplate.add(block)
        elif is_flagged or block.parent in in_article_header:
            in_article_header.add(block)
    boilerplate.update(
        block for block in in_article_header if block.tag not in PROSE_TAGS
    )
    return np.array([line.block not in boilerplate for line in lines], bool)


def _find_article(
    lines: list[Line],
    blocks: list[Element],
    weights: np.ndarray,
    usable_mask: np.ndarray,
    wrappers: set[Element],
) -> tuple[Element, range]:
    """Return the article element, scored by dense-line `weights`, and its line range including any title just above."""
    containers = _find_closest_matches(
        blocks,
        lambda el: not el.parent
        or el.landmark
        or (el.tag not in PROSE_TAGS and el.lines > 1),
    )
    landmarks = _find_closest_matches(blocks, lambda block: block.landmark)
    suspects = _find_closest_matches(
        blocks,
        lambda block: block.suspect and not block.landmark and block not in wrappers,
    )
    scores, paragraph_parents = Counter(), set()
    for i in np.flatnonzero(weights):
        block = lines[i].block
        scores[containers[block]] += weights[i] / (_PRIOR if suspects[block] else 1)
        if block.tag == "p":
            paragraph_parents.add(block.parent)
    title_indices = [
        i for i, line in enumerate(lines) if line.block.tag == "h1" and usable_mask[i]
    ]
    near_title = set()
    for title_index in title_indices:
        # The article body may be in a separate element that starts with a paragraph just below the title.
        next_blocks = (
            line.block
            for line in lines[title_index + 1 : title_index + 1 + _SMOOTHING_RADIUS]
        )
        bodies = (
            block.parent
            for block in next_blocks
            if block.tag == "p" and block.first == block.parent.first
        )
        near_title.update((containers[lines[title_index].block], *bodies))
        scores[containers[lines[title_index].block]] += 1
    article = max(
        scores,
        key=lambda block: scores[block]
        * _PRIOR ** ((block in near_title) + (landmarks[block] is not None)),
    )

    kind_counts = Counter(block.kind for block in scores)
    while article.parent and article.tag != "article":
        is_repeated = kind_counts[article.kind] > 1 and (
            article.classes or article.tag != "div"
        )
        is_embedded = (
            article.parent in paragraph_parents and article.parent.tag not in _ROOT_TAGS
        )
        if not (
            is_repeated
            or is_embedded
            or (
                landmarks[article.parent] and landmarks[article.parent].tag == "article"
            )
        ):
            break
        article = article.parent

    start, end = (
        _find_dense_range(lines, weights)
        if article.tag in _ROOT_TAGS
        else (article.first, article.end)
    )
    return article, range(
        max(
            (i for i in title_indices if start - _SMOOTHING_RADIUS <= i <= start),
            default=start,
        ),
        end,
    )


def _find_dense_range(lines: list[Line], weights: np.ndarray) -> tuple[int, int]:
    """Return the range spanning the dense lines and adjacent prose, for pages with no article container."""
    dense_indices = np.flatnonzero(weights)
    prose_indices = [i for i in dense_indices if lines[i].block.tag in PROSE_TAGS]
    dense_indices = (
        prose_indices
        if 2 * weights[prose_indices].sum() > weights.sum()
        else dense_indices
    )
    start = dense_indices[0]
    end = dense_indices[-1] + 1
    while (
        start > 0
        and lines[start - 1].block.tag in PROSE_TAGS
        and not _is_link_heavy(lines[start - 1])
    ):
        start -= 1
    while (
        end < len(lines)
        and lines[end].block.tag in PROSE_TAGS
        and not _is_link_heavy(lines[end])
    ):
        end += 1
    return start, end


def _select_content_lines(
    lines: list[Line], dense_mask: np.ndarray, article: Element, blocks: list[Element]
) -> list[Line]:
    """Return the article's dense lines, plus sparse ones that are prose, cells or simple markup like a dense line's.

    Suspected boilerplate is retained only if it contains a dense line with the same tag as the body text, or a
    paragraph directly inside a section.
    """
    ancestors = _find_matches_and_ancestors(blocks, lambda block: block is article)
    suspects = _find_closest_matches(
        blocks, lambda block: block.suspect and block not in ancestors
    )
    dense_blocks = [
        line.block for line, is_dense in zip(lines, dense_mask, strict=True) if is_dense
    ]
    body_tags = {"p", *(block.tag for block in dense_blocks if not suspects[block])}
    section_paragraphs = (
        line.block
        for line in lines
        if line.block.tag == "p" and line.block.parent.tag == "section"
    )
    allowed_suspects = {
        None,
        *(
            suspects[block]
            for block in (*dense_blocks, *section_paragraphs)
            if block.tag in body_tags
        ),
    }
    dense_kinds = {block.kind for block in dense_blocks}

    def is_content(line: Line) -> bool:
        block = line.block
        return (
            block.tag in PROSE_TAGS
            or block.tag in CELL_TAGS
            or block is article
            or (block.kind in dense_kinds and line.tags <= 2)
        )

    candidates = (
        line
        for line, is_dense in zip(lines, dense_mask, strict=True)
        if is_dense or is_content(line)
    )
    return [line for line in candidates if suspects[line.block] in allowed_suspects]


def _drop_menus(lines: list[Line], article: Element) -> list[Line]:
    """Drop navigation bars and link lists.

    A list is retained if its count or fraction of link items is low, or if it has paragraphs on both sides.
    """
    items = defaultdict(list)
    paragraphs = defaultdict(list)
    for line in lines:
        if line.block.tag in ("li", "p"):
            (items if line.block.tag == "li" else paragraphs)[line.block.parent].append(
                line
            )

    def is_menu(list_element: Element) -> bool:
        siblings = (
            paragraphs[list_element.parent] if article.tag not in _ROOT_TAGS else []
        )
        between_paragraphs = (
            siblings
            and siblings[0].block.first < list_element.first < siblings[-1].block.first
        )
        n_link_items = sum(map(_is_link_heavy, items[list_element]))
        return (
            n_link_items
            >= max(_MIN_MENU_LINKS, _MENU_LINK_DENSITY * len(items[list_element]))
            and not between_paragraphs
        )

    content_lists = {
        list_element for list_element in items if not is_menu(list_element)
    }
    return [
        line
        for line in lines
        if line.block.parent in content_lists or not _is_link_heavy(line)
    ]


def _is_link_heavy(line: Line) -> bool:
    is_linked_prose = (
        line.links < _MIN_MENU_LINKS
        and line.block.tag != "li"
        and line.block.tag in PROSE_TAGS | CELL_TAGS
    )
    return (
        line.link_chars
        > _MENU_LINK_DENSITY * (len(line.text) - 3 * max(line.links - 1, 0))
        > 0
        and not is_linked_prose
    )


def _find_matches_and_ancestors(
    blocks: list[Element], predicate: Callable[[Element], object]
) -> set[Element]:
    """Return the elements that match `predicate`, along with all their ancestors."""
    matches = set()
    for block in reversed(blocks):
        if block in matches or predicate(block):
            matches.update((block, block.parent))
    return matches - {None}


def _find_closest_matches(
    blocks: list[Element], predicate: Callable[[Element], object]
) -> dict[Element | None, Element | None]:
    """Map each element to its closest ancestor (including itself) that matches `predicate`, or to None."""
    closest = {None: None}
    for block in blocks:
        closest[block] = block if predicate(block) else closest[block.parent]
    return closest
