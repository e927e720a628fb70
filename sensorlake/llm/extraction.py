"""Extract the main text of web pages by clustering smoothed text-to-tag ratios (Weninger, Hsu and Han, 2010).

Lines with a high text-to-tag ratio form the content regions. The article is the container that holds most of them,
plus any sibling containers that continue its text. Containers are extracted whole so that headings, lists and short
paragraphs are not dropped because of their low ratios.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.frames import map_texts
from sensorlake.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
    parse_page,
)

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer discussion foot footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader |user |leave a )?(comments?|repl(y|ies)|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.I,
)
_MAIN_TAGS = ("article", "main")
_LINK_DENSITY_THRESHOLD = 0.7
# Score multiplier, applied once inside <article> or <main> and once directly below the headline.
_PREFERENCE_WEIGHT = 4
# Comments follow an article, so prefer the first container that reaches this fraction of the top score.
_HEAD_START_RATIO = 0.4
# A tag and class combination with less than this fraction of the article's text is an insert, not body text.
_INSERT_RATIO = 0.2
# A first line with at least this link density is the start of a menu or the author line of a reply.
_SIGNATURE_LINK_DENSITY = 0.25


class Block(NamedTuple):
    element: Element
    text: str
    link_share: float
    ratio: float


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    output_column: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main text. Pages are independent, so there is no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``sigma`` is the Gaussian smoothing width, in lines. Pages are parsed in full regardless of length or malformed
    markup. Null and boilerplate-only pages produce an empty string.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html or "", sigma) for html in documents.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(output_column, map_texts(html_column, extract, "string"))


def html_to_main_text(html: str, sigma: float = 1.0) -> str:
    page = parse_page(html)
    blocks = _build_blocks(page)
    ratios = np.array([block.ratio for block in blocks])
    if not ratios.any():
        return ""
    smoothed = gaussian_smoothing(np.log1p(ratios), sigma)
    is_dense = (
        smoothed >= min(two_means_threshold(smoothed), smoothed[ratios.argmax()])
    ) & (ratios > 0)
    return "\n".join(
        block.text for block in _select_article_blocks(page, blocks, is_dense.tolist())
    )


def gaussian_smoothing(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the 2-means cluster boundary, with the lower centroid fixed at zero (the ratio of a markup-only line)."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _build_blocks(page: Page) -> list[Block]:
    """Build one block per line. Boilerplate text is dropped, and link text is excluded from the text-to-tag ratio."""
    boilerplate, blocks = _find_boilerplate(page), []
    for line in page.lines:
        pieces = [
            (text, is_link)
            for text, element, is_link in line.pieces
            if element not in boilerplate
        ]
        text = " ".join("".join(text for text, _ in pieces).split())
        link_chars = min(
            len(text),
            sum(len(" ".join(text.split())) for text, is_link in pieces if is_link),
        )
        blocks.append(
            Block(
                line.block,
                text,
                link_chars / max(len(text), 1),
                (len(text) - link_chars) / max(line.tags, 1),
            )
        )
    return blocks


def _find_boilerplate(page: Page) -> set[Element]:
    """Find elements in menus, ads, comments and other boilerplate, excluding article wrappers with similar names."""
    wrappers = set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in wrappers:
            wrappers.update((element, element.parent))
    semantic_content = _with_descendants(
        page, (element for element in page.elements if element.tag in _MAIN_TAGS)
    )
    article_elements = _with_descendants(
        page, (element for element in wrappers if element and element.tag == "article")
    )

    def is_boilerplate(element: Element) -> bool:
        words = {
            word.lower()
            for word in _LABEL_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", element.label)
            )
        }
        markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
        if element not in wrappers:
            # An <article> nested in the main article is a reader comment.
            return bool(markers) or (
                element.tag == "article" and element.parent in article_elements
            )
        if markers == {"header"}:
            return element not in semantic_content
        return (
            bool(markers)
            and element.tag not in _MAIN_TAGS
            and 2 * element.characters <= page.elements[0].characters
        )

    candidates = (
        element
        for element in page.elements
        if element.label or element.tag in (*_BOILERPLATE_TAGS, "article")
    )
    flagged = filter(
        is_boilerplate,
        (
            element
            for element in candidates
            if element.tag not in ("html", "body", *HEADING_TAGS)
        ),
    )
    return _with_descendants(
        page,
        [
            *flagged,
            *(
                element
                for element in _find_comment_sections(page)
                if element not in wrappers
            ),
        ],
    )


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield containers whose first line is a heading such as "3 comments"."""
    for index, line in enumerate(page.lines):
        section = line.block.parent
        opens_section = (
            line.block.tag in HEADING_TAGS
            and section.tag in ("div", "section")
            and section.first_line == index
        )
        if opens_section and _COMMENTS_HEADING_PATTERN.fullmatch(
            "".join(text for text, _, _ in line.pieces)
        ):
            yield section


def _select_article_blocks(
    page: Page, blocks: list[Block], is_dense: list[bool]
) -> list[Block]:
    """Select the dense blocks of the main containers, the surrounding body text and the preceding headline."""
    containers = _find_main_containers(page, blocks, is_dense)
    content_elements = _with_descendants(page, containers)
    has_article_tag = any(element.tag == "article" for element in containers)
    dense_indices = [
        index
        for index, block in enumerate(blocks)
        if is_dense[index] and block.element in content_elements
    ]
    chars_by_style = Counter()
    for index in dense_indices:
        chars_by_style[_style_key(blocks[index].element)] += len(blocks[index].text)
    min_chars = _INSERT_RATIO * chars_by_style.total()

    def is_article_block(index: int, block: Block) -> bool:
        element = block.element
        in_dense_span = dense_indices[0] <= index <= dense_indices[-1]
        if block.link_share > _LINK_DENSITY_THRESHOLD:
            return element.tag == "h1" or (
                in_dense_span and (element.tag == "p" or element.tag in HEADING_TAGS)
            )
        if (
            element.tag in TEXT_BLOCK_TAGS
            or chars_by_style[_style_key(element)] >= min_chars
        ):
            return True
        return (has_article_tag or in_dense_span) and (
            element in containers or not element.label
        )

    non_empty = [index for index, block in enumerate(blocks) if block.text]
    selected = [
        index
        for index in non_empty
        if blocks[index].element in content_elements
        and is_article_block(index, blocks[index])
    ]
    if selected and not any(blocks[index].element.tag == "h1" for index in selected):
        preceding = [index for index in non_empty if index < selected[0]][-2:]
        selected = [
            index for index in preceding if _is_headline(blocks[index], page)
        ] + selected
    return [blocks[index] for index in selected]


def _find_main_containers(
    page: Page, blocks: list[Block], is_dense: list[bool]
) -> set[Element]:
    """Find the main container, scored by its amount of dense text, and the siblings that continue the article."""
    containers = _find_enclosing_containers(page)
    dense_chars = Counter()
    for block in compress(blocks, is_dense):
        dense_chars[containers[block.element]] += len(block.text) * (
            1 - block.link_share
        )
    semantic_content = _with_descendants(
        page, (element for element in page.elements if element.tag in _MAIN_TAGS)
    )
    below_headline = {
        containers[current.element]
        for previous, current in pairwise(blocks)
        if _is_headline(previous, page)
    }
    scores = {
        element: chars
        * _PREFERENCE_WEIGHT
        ** ((element in semantic_content) + (element in below_headline))
        for element, chars in dense_chars.items()
    }
    max_score = max(scores.values())
    best = next(
        element
        for element, score in scores.items()
        if score >= max_score * (_HEAD_START_RATIO if element.lines > 1 else 1)
    )
    siblings = [
        element
        for element in dense_chars
        if element.parent is best.parent and _style_key(element) == _style_key(best)
    ]
    selected = {
        best,
        *_find_continuation_siblings(
            page, blocks, is_dense, best, best in below_headline
        ),
    }
    if best.tag == "section" or (best.style_class and best.tag != "article"):
        return selected.union(siblings)
    # Without a class to match on, accept a more distant sibling only if it is long and has no heading of its own.
    with_heading = {
        containers[block.element]
        for block in blocks
        if block.element.tag in HEADING_TAGS
    }
    following = siblings[siblings.index(best) + 1 :]
    return selected.union(
        takewhile(
            lambda sibling: sibling not in with_heading
            and 2 * dense_chars[sibling] >= dense_chars[best],
            following,
        )
    )


def _find_continuation_siblings(
    page: Page,
    blocks: list[Block],
    is_dense: list[bool],
    main: Element,
    has_headline: bool,
) -> list[Element]:
    """Find siblings of the main container or its wrapper that continue the article, as far back as the headline."""
    while main.tag in ("div", "section") and main.parent.lines == main.lines:
        main = main.parent
    # <article> and <main> delimit the content explicitly, and the siblings of a table cell are other columns.
    if main.parent is None or main.tag in (*_MAIN_TAGS, "td"):
        return []
    enclosing_sibling = {}
    blocks_by_sibling = defaultdict(list)
    for element in page.elements:
        enclosing_sibling[element] = (
            element
            if element.parent is main.parent
            else enclosing_sibling.get(element.parent)
        )
    for block in blocks:
        if block.text and enclosing_sibling[block.element]:
            blocks_by_sibling[enclosing_sibling[block.element]].append(block)
    dense_siblings = {
        enclosing_sibling[block.element] for block in compress(blocks, is_dense)
    }
    max_length = max(len(block.text) for block in blocks_by_sibling[main])

    def is_unrelated(sibling: Element) -> bool:
        lines = blocks_by_sibling[sibling]
        first_line = blocks_by_sibling[sibling][0]
        if 2 * sum(line.link_share > _LINK_DENSITY_THRESHOLD for line in lines) > len(
            lines
        ):
            return True
        if first_line.element.tag in HEADING_TAGS:
            return False
        if (
            first_line.element.tag != "p"
            and first_line.link_share >= _SIGNATURE_LINK_DENSITY
        ):
            return True
        # Replies without an author line can only be detected by a different style plus much longer paragraphs.
        return _style_key(sibling) != _style_key(main) and all(
            len(line.text) > 2 * max_length for line in lines
        )

    def is_body_text(sibling: Element) -> bool:
        # Smoothing can push a single paragraph next to a menu out of the dense cluster, so check its length too.
        lines = blocks_by_sibling[sibling]
        lengths = (
            len(line.text) * (1 - line.link_share)
            for line in lines
            if line.element.tag in TEXT_BLOCK_TAGS
        )
        return (sibling in dense_siblings and len(lines) > 1) or max(
            lengths, default=0
        ) >= _INSERT_RATIO * max_length

    def collect_continuation(siblings: Iterable[Element]) -> list[Element]:
        candidates = [*takewhile(lambda sibling: not is_unrelated(sibling), siblings)]
        while candidates and not is_body_text(candidates[-1]):
            candidates.pop()
        return [
            sibling
            for sibling in candidates
            if is_body_text(sibling) or sibling.tag in TEXT_BLOCK_TAGS
        ]

    ordered_siblings = [*blocks_by_sibling]
    main_index = ordered_siblings.index(main)
    headline_indices = [
        index
        for index, lines in enumerate(blocks_by_sibling.values())
        if any(_is_headline(line, page) for line in lines)
    ]
    start = (
        main_index
        if has_headline
        else max(
            (index for index in headline_indices if index <= main_index), default=0
        )
    )
    end = min(
        (index for index in headline_indices if index > main_index),
        default=len(ordered_siblings),
    )
    return collect_continuation(
        reversed(ordered_siblings[start:main_index])
    ) + collect_continuation(ordered_siblings[main_index + 1 : end])


def _find_enclosing_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its enclosing article, or else the nearest container that is not just a paragraph wrapper."""
    root, *descendants = page.elements
    block_wrappers = {
        element.parent.block for element in descendants if element.block is element
    }
    single_line_counts = Counter(
        (element.parent, _style_key(element))
        for element in block_wrappers
        if element.lines == 1
    )
    containers = {root: root}
    for element in descendants:
        parent_container = containers[element.parent]
        is_container = element.tag in _MAIN_TAGS
        if element.tag in CONTAINER_TAGS or element.tag == "td":
            is_standalone = (
                element in block_wrappers
                and single_line_counts[element.parent, _style_key(element)] == 1
            )
            is_container |= element.lines > 1 or is_standalone
        containers[element] = (
            element
            if is_container and parent_container.tag != "article"
            else parent_container
        )
    return containers


def _with_descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return the given elements and all of their descendants."""
    result = set(roots)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _is_headline(block: Block, page: Page) -> bool:
    if block.element.tag not in HEADING_TAGS or not block.text or block.link_share:
        return False
    return block.element.tag == "h1" or (
        3 * len(block.text) >= len(page.title) and block.text in page.title
    )


def _style_key(element: Element) -> tuple[str, str]:
    return element.tag, element.style_class
