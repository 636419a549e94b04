"""Extract the main text of web pages with two-pass, rule-based boilerplate removal (based on Pomikálek, 2011).

The first pass classifies each block independently by its length, stop word density and link density.
The second pass classifies the undecided blocks using the labels of their nearest good or bad neighbours.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from spyhop.llm.arrays import iter_text_chunks
from spyhop.llm.html_blocks import Block, Element, parse_blocks
from spyhop.llm.runtime import map_text_batches
from spyhop.llm.stop_words import STOP_WORDS

# Tags that only structure or format text. They do not separate content from its siblings, so they are not containers.
_TEXT_STRUCTURE_TAGS = frozenset(
    "b blockquote dd dl dt em font h1 h2 h3 h4 h5 h6 i li ol p pre span strong ul".split()
)

# Minimum fraction of a page's prose that the main content must hold. Reader comments can be longer than the article.
_MAIN_CONTENT_RATIO = 0.25


class _Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    UNDECIDED = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_below: int = 70
    long_from: int = 200
    min_stop_word_density: float = 0.15
    sure_stop_word_density: float = 0.25
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a `text` column with each page's main content blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Pages are parsed in full, even if very long or malformed, and no shuffle is needed. Null or empty HTML and pages
    without main content produce an empty string. All rows are preserved, including duplicates, and an existing
    `text` column is overwritten.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield {
                    "text": pa.array(
                        [
                            extract_page_text(page, rules)
                            for page in batch[chunk].to_pylist()
                        ],
                        pa.string(),
                    )
                }

    return map_text_batches(pages, html_col, extract_batches, "text string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    article_blocks = _find_article_blocks(blocks, rules)
    blocks = article_blocks or blocks
    labels = [_classify_block(block, rules, bool(article_blocks)) for block in blocks]
    if not any(
        block.element.region and block.element.region.tag == "article"
        for block in article_blocks
    ):
        labels = _restrict_to_main_content(blocks, labels)
    keep_mask = _classify_by_context(blocks, labels, bool(article_blocks))
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks marked up as the article, or an empty list if there are none or they are only a teaser."""
    content_blocks = [block for block in blocks if not block.element.furniture]
    regions = {block.element.region for block in content_blocks} - {None}
    article_regions = {region for region in regions if region.tag == "article"}
    titled_regions = {
        block.element.region for block in content_blocks if block.element.tag == "h1"
    } & regions

    def non_link_length(subset: list[Block]) -> int:
        return sum(
            len(block.text)
            for block in subset
            if block.link_density <= rules.max_link_density
        )

    if titled_regions & article_regions:
        return [
            block for block in content_blocks if block.element.region in titled_regions
        ]
    for candidate_regions in (article_regions | titled_regions, regions):
        candidate_blocks = [
            block
            for block in content_blocks
            if block.element.region in candidate_regions or block.element.tag == "h1"
        ]
        if candidate_regions and 4 * non_link_length(
            candidate_blocks
        ) >= non_link_length(content_blocks):
            return candidate_blocks
    return []


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> _Label:
    if block.element.furniture or block.link_density > rules.max_link_density:
        return _Label.BAD
    if not in_article and "©" in block.text and len(block.text) < rules.long_from:
        return _Label.BAD
    if len(block.text) < rules.short_below or block.is_heading:
        return _Label.UNDECIDED
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= rules.sure_stop_word_density
        and len(block.text) >= rules.long_from
    ):
        return _Label.GOOD
    if stop_word_density >= rules.min_stop_word_density:
        return _Label.NEAR_GOOD
    # Too few stop words for prose, but an article can still contain code, tables or text in another language.
    return (
        _Label.UNDECIDED
        if in_article or block.element.tag in (*_TEXT_STRUCTURE_TAGS, "td")
        else _Label.BAD
    )


def _restrict_to_main_content(
    blocks: list[Block], labels: list[_Label]
) -> list[_Label]:
    """Use containers to separate main content from other prose, such as comments, when there is no article element.

    The main content is the first container with multiple prose blocks and at least `_MAIN_CONTENT_RATIO` of all
    prose, including its siblings of the same kind (see `Element.kin`). Prose is labelled good inside it and bad
    elsewhere.
    """
    prose_blocks = [
        block
        for block, label in zip(blocks, labels)
        if label in (_Label.GOOD, _Label.NEAR_GOOD)
    ]
    group_lengths, block_counts = Counter(), Counter()
    for block, container in zip(prose_blocks, _find_containers(prose_blocks)):
        group_lengths[container.kin] += len(block.text)
        block_counts[container] += 1
    min_length = _MAIN_CONTENT_RATIO * group_lengths.total()
    main_container = next(
        (
            element
            for element, count in block_counts.items()
            if count > 1 and group_lengths[element.kin] >= min_length
        ),
        None,
    )
    if main_container is None:
        no_good_blocks = _Label.GOOD not in labels
        return [
            _Label.GOOD if no_good_blocks and label is _Label.NEAR_GOOD else label
            for label in labels
        ]

    def relabel(label: _Label, ancestor: Element) -> _Label:
        if ancestor.kin == main_container.kin:
            return _Label.GOOD if label is _Label.NEAR_GOOD else label
        return label if label is _Label.UNDECIDED else _Label.BAD

    return list(
        map(
            relabel,
            labels,
            _find_closest_ancestors(
                blocks, lambda element: element.kin == main_container.kin
            ),
        )
    )


def _classify_by_context(
    blocks: list[Block], labels: list[_Label], in_article: bool
) -> list[bool]:
    """Return a mask of blocks to keep. An article boundary counts as a good neighbour, a page boundary as a bad one."""
    containers = _find_containers(blocks)

    def should_keep(idx: int, prev_idx: int | None, next_idx: int | None) -> bool:
        if prev_idx == idx:
            return labels[idx] is _Label.GOOD
        good_neighbours = [
            i
            for i in (prev_idx, next_idx)
            if (in_article if i is None else labels[i] is _Label.GOOD)
        ]
        if in_article:
            return (
                bool(good_neighbours)
                or labels[idx] is _Label.NEAR_GOOD
                or blocks[idx].element.tag == "h1"
            )
        is_content_heading = blocks[idx].is_heading and next_idx in good_neighbours
        # Between a good and a bad neighbour, other blocks are kept only if they share a container with the good one.
        return (
            len(good_neighbours) == 2
            or is_content_heading
            or any(containers[i] is containers[idx] for i in good_neighbours)
        )

    decided_idx = [
        idx if label in (_Label.GOOD, _Label.BAD) else None
        for idx, label in enumerate(labels)
    ]
    return list(
        map(
            should_keep,
            range(len(blocks)),
            _forward_fill(decided_idx),
            _forward_fill(reversed(decided_idx))[::-1],
        )
    )


def _forward_fill(values: Iterable[int | None]) -> list[int | None]:
    """Replace each None with the last preceding non-None value."""
    return list(
        accumulate(values, lambda last, value: last if value is None else value)
    )


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's closest enclosing element whose tag is not in `_TEXT_STRUCTURE_TAGS`."""
    return _find_closest_ancestors(
        blocks, lambda element: element.tag not in _TEXT_STRUCTURE_TAGS
    )


def _find_closest_ancestors(
    blocks: list[Block], predicate: Callable[[Element], bool]
) -> list[Element]:
    """Return each block's closest ancestor matching `predicate`, or the root. Each element is visited only once."""
    cache = {}
    for block in blocks:
        path = [block.element]
        while path[-1] not in cache and path[-1].parent and not predicate(path[-1]):
            path.append(path[-1].parent)
        cache.update(dict.fromkeys(path, cache.get(path[-1], path[-1])))
    return [cache[block.element] for block in blocks]
