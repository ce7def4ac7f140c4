"""Extract the main content of web pages using the line-block distribution algorithm (Chen, 2010).

Stripping the markup leaves a sequence of lines, many of them blank. The sliding-window sum of line lengths (the text
density) rises sharply where the article starts and drops to zero where it ends. Pages are often minified, so lines are
derived from block tags instead of newlines. Layout elements, boilerplate and link rows produce the blank lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from sidewatch.llm.markup import HEADING_TAGS, LAYOUT_TAGS, Element, Line, strip_markup
from sidewatch.llm.tasks import Columns, with_computed_columns

WINDOW = 3
SURGE_THRESHOLD = 80

_MAX_LINK_DENSITY = 0.8
# Multiplier applied to a block's length for each main-content signal it has.
_CONTENT_SIGNAL_WEIGHT = 4
# A boilerplate element around the only headline is treated as a page wrapper if it contains at least this many
# characters or half of the page's text.
_WRAPPER_CHARS = 200


@dataclass(frozen=True, slots=True)
class _ElementContext:
    """Context that text inherits from its enclosing elements. `box` is its container, the nearest layout element."""

    box: Element
    article: Element | None = None
    in_main: bool = False
    in_furniture: bool = False
    in_link: bool = False


class _TextLine(NamedTuple):
    """A non-blank line of text."""

    content: str
    place: _ElementContext
    is_headline: bool


class _TextBlock(NamedTuple):
    """The lines between two zero-density windows, and their peak text density."""

    lines: list[_TextLine]
    peak: int

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)

    @property
    def place(self) -> _ElementContext:
        return max(
            self.lines, key=lambda line: (not line.is_headline, len(line.content))
        ).place


def extract_text(
    pages_df: DataFrame, window: int = WINDOW, surge: int = SURGE_THRESHOLD
) -> DataFrame:
    """Add `text`, the main content of the full page in `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within an HTML block is collapsed to one space, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages yield an empty string. Pages are processed independently, and
    output columns overwrite existing columns of the same name.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [
            extract_main_text(html or "", window, surge)
            for html in html_batch.to_pylist()
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages_df, make_valid_utf8("html"), extract_batch, "text string, n_chars bigint"
    )


def extract_main_text(
    html: str, window: int = WINDOW, surge: int = SURGE_THRESHOLD
) -> str:
    """Extract the main text of one page, using a density threshold of `surge` characters per `window` lines.

    The highest-scoring block is always kept, even if the page is too sparse to reach the threshold. Blocks are scored
    by text length, boosted for a headline and an `article` or `main` element, and ties go to the first. Other blocks
    are kept only if they continue that block, e.g. after a row of links, and reach the threshold or have a headline.
    """
    blocks = list(_iter_text_blocks(_layout_lines(*strip_markup(html), window), window))
    if not blocks:
        return ""
    best_block = max(blocks, key=_score_block)
    is_continuation = _continuation_predicate(best_block)
    content_blocks = [
        block
        for block in blocks
        if block is best_block
        or (block.peak >= surge or block.has_headline)
        and is_continuation(block)
    ]
    return "\n".join(line.content for block in content_blocks for line in block.lines)


def _iter_text_blocks(
    lines: Sequence[_TextLine | None], window: int
) -> Iterator[_TextBlock]:
    prefix_sums = [0, *accumulate(len(line.content) if line else 0 for line in lines)]
    block_start, peak = 0, 0
    for position, (start_sum, end_sum) in enumerate(
        zip(prefix_sums, prefix_sums[window:])
    ):
        peak = max(peak, end_sum - start_sum)
        if end_sum == start_sum:
            if peak:
                yield _TextBlock(
                    [line for line in lines[block_start:position] if line], peak
                )
            block_start, peak = position, 0


def _score_block(stretch: _TextBlock) -> tuple[bool, int]:
    context = stretch.place
    signals = stretch.has_headline, context.article is not None, context.in_main
    return signals[0] and any(signals[1:]), sum(
        len(line.content) for line in stretch.lines
    ) * _CONTENT_SIGNAL_WEIGHT ** sum(signals)


def _continuation_predicate(best_block: _TextBlock) -> Callable[[_TextBlock], bool]:
    """Return a predicate matching blocks in the same `article` or container as `best_block`, or in a sibling section.

    A sibling section has the same parent, tag and classes as a section of `best_block`. If the main text is in a child
    of the headline's container, any other multi-line child of that container also qualifies.
    """
    container = best_block.place.box
    article = best_block.place.article
    headline_container = next(
        (line.place.box for line in best_block.lines if line.is_headline), None
    )
    if headline_container and (
        headline_container.tag == "header" or headline_container.n_lines == 1
    ):
        headline_container = headline_container.parent

    def is_under_headline(element: Element) -> bool:
        return (
            headline_container is not None
            and headline_container.parent is not None
            and element.parent is headline_container
        )

    def get_signature(element: Element) -> tuple:
        return element.parent, element.tag, element.classes

    containers = {line.place.box for line in best_block.lines}
    section_signatures = {
        get_signature(element)
        for element in containers
        if element.classes or element.tag == "section" or is_under_headline(element)
    }

    def is_continuation(stretch: _TextBlock) -> bool:
        context = stretch.place
        if article or context.article:
            return context.article is article
        is_section = (
            get_signature(context.box) in section_signatures
            or is_under_headline(container)
            and is_under_headline(context.box)
            and context.box.n_lines > 1
        )
        return is_section or any(line.place.box is container for line in stretch.lines)

    return is_continuation


def _layout_lines(
    elements: Sequence[Element], lines: Sequence[Line], window: int
) -> list[_TextLine | None]:
    """Return the page's lines, with None for blank lines and `window` trailing blanks to end the last block."""
    contexts = _resolve_contexts(elements)
    output_lines = []
    link_rows = 0
    boilerplate_rows = 0
    for line in lines:
        context = contexts[line.block]
        tag = line.block.tag
        fragments = [
            (text, contexts[element].in_link)
            for text, element in line.pieces
            if not contexts[element].in_furniture
        ]
        text_line = _TextLine(
            " ".join("".join(fragment for fragment, _ in fragments).split()),
            context,
            tag == "h1",
        )
        if not text_line.content:
            boilerplate_rows += 1
        elif _is_link_row(fragments) and not (
            context.article and (tag == "p" or tag in HEADING_TAGS)
        ):
            link_rows += 1
        else:
            n_blanks = (
                _count_blank_lines_between(
                    output_lines[-1], text_line, link_rows, boilerplate_rows, contexts
                )
                if output_lines
                else 0
            )
            output_lines += [*[None] * min(n_blanks, window), text_line]
            link_rows = boilerplate_rows = 0
    return output_lines + [None] * window


def _is_link_row(fragments: Sequence[tuple[str, bool]]) -> bool:
    link_chars = sum(
        len(fragment.strip()) for fragment, in_link in fragments if in_link
    )
    plain_chars = link_chars and sum(
        sum(map(str.isalnum, fragment))
        for fragment, in_link in fragments
        if not in_link
    )
    return link_chars > _MAX_LINK_DENSITY * (link_chars + plain_chars)


def _count_blank_lines_between(
    prev_line: _TextLine,
    next_line: _TextLine,
    link_rows: int,
    boilerplate_rows: int,
    contexts: Mapping[Element, _ElementContext],
) -> float:
    """Return the number of blank lines to insert between two text lines, or infinity to force a block boundary.

    Lines in the same `article` are never separated. Elsewhere, a headline starts a new block and attaches to the text
    after it, and an `article` boundary ends a block. Otherwise, leaving or entering a container adds two blank lines,
    or one if the container only wraps a paragraph.
    """
    prev_container = prev_line.place.box
    next_container = next_line.place.box
    if next_line.place.article and next_line.place.article is prev_line.place.article:
        return 0
    if next_line.is_headline:
        return math.inf
    if prev_container is next_container and prev_container.parent:
        return link_rows

    def crosses_boundary(container: Element, other: Element) -> bool:
        return container is not other and (
            other.parent is None or contexts[other.parent].box is not container
        )

    if prev_line.is_headline:
        return link_rows + boilerplate_rows * crosses_boundary(
            prev_container, next_container
        )
    if next_line.place.article is not prev_line.place.article:
        return math.inf
    boundary_blanks = [
        min(container.n_lines, 2)
        for container, other in (
            (prev_container, next_container),
            (next_container, prev_container),
        )
        if crosses_boundary(container, other)
    ]
    return link_rows + boilerplate_rows + sum(boundary_blanks)


def _resolve_contexts(elements: Sequence[Element]) -> dict[Element, _ElementContext]:
    """Map each element to its context.

    Some pages wrap their article in a form or a `sidebar-layout`. If that marks every content landmark as boilerplate,
    the contexts are recomputed with those wrappers treated as content.
    """
    root = elements[0]
    landmarks = [
        element
        for element in elements
        if element.tag in ("h1", "main")
        or element.tag == "article"
        and 2 * element.n_chars > root.n_chars
    ]
    contexts = _contexts_ignoring_wrappers(elements, set())
    if landmarks and all(contexts[element].in_furniture for element in landmarks):
        candidates = set(landmarks)
        for element in reversed(elements[1:]):
            if element in candidates:
                candidates.add(element.parent)
        min_chars = min(root.n_chars / 2, _WRAPPER_CHARS)
        wrappers = {
            candidate
            for candidate in candidates
            if candidate.n_chars >= min_chars
            and candidate.n_lines > 1
            and candidate.tag != "header"
        }
        contexts = _contexts_ignoring_wrappers(elements, wrappers)
    return contexts


def _contexts_ignoring_wrappers(
    elements: Sequence[Element], wrappers: set[Element]
) -> dict[Element, _ElementContext]:
    contexts = {elements[0]: _ElementContext(elements[0])}
    for element in elements[1:]:
        parent_context = contexts[element.parent]
        tag = element.tag
        is_boilerplate = element.is_furniture and element not in wrappers
        if parent_context.in_furniture or not (
            is_boilerplate or tag in LAYOUT_TAGS or tag == "a"
        ):
            contexts[element] = parent_context
        else:
            contexts[element] = _ElementContext(
                element if tag in LAYOUT_TAGS else parent_context.box,
                element if tag == "article" else parent_context.article,
                parent_context.in_main or tag == "main",
                is_boilerplate,
                parent_context.in_link or tag == "a" and element.n_lines < 3,
            )
    return contexts
