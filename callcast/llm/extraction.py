"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are smoothed with a
Gaussian kernel, and k-means (k=2) sets a per-page threshold between dense and sparse lines. The article consists of
the region with the most dense text and the other dense regions in the same content element. Each region is expanded
to its element boundaries so that headings and short paragraphs are not lost.
Lines that the markup identifies as menus, adverts or comments are down-weighted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from callcast.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines
from callcast.llm.text import text_column

# Elements that divide a page into regions, and elements that contain prose.
REGION_TAGS = frozenset("article body center div form main section td".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

SMOOTHING_LINES = 1.0
# Weight multiplier for lines outside the page's semantic content element.
OUTSIDE_CONTENT_WEIGHT = 0.02
HEADLINE_BONUS = 4
LINK_DENSITY_THRESHOLD = 0.7


def gaussian_smooth(ratios: np.ndarray, sigma: float = SMOOTHING_LINES) -> np.ndarray:
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius : radius + len(ratios)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-cluster split of ``values``."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_sizes
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _iter_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _is_link_list(line: Line) -> bool:
    return (
        line.link_chars > LINK_DENSITY_THRESHOLD * len(line.text)
        and line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
    )


def _find_semantic_content(
    blocks: Sequence[Block], lines: Sequence[Line]
) -> Block | None:
    """Return the content element indicated by the markup, or None.

    Prefers the sole article with a headline, then the main element, then a wrapper containing a headline and most
    of the text. Clears the boilerplate flag on that element and its ancestors, regardless of their tags or classes.
    """
    cum_headlines = np.cumsum([0, *(line.is_headline for line in lines)])
    cum_chars = np.cumsum([0, *(len(line.text) - line.link_chars for line in lines)])
    headline_containers = [
        block
        for block in blocks
        if cum_headlines[block.stop] > cum_headlines[block.start]
    ]
    articles = [block for block in headline_containers if block.tag == "article"]
    wrappers = [
        block
        for block in reversed(headline_containers)
        if block.furniture and block.tag in REGION_TAGS
    ]
    candidates = [
        *(articles if len(articles) == 1 else []),
        *(
            block
            for block in blocks
            if block.tag == "main" and block.stop > block.start
        ),
        *(
            block
            for block in wrappers
            if cum_chars[block.stop] - cum_chars[block.start] > cum_chars[-1] / 2
        ),
        None,
    ]
    for block in _iter_ancestors(candidates[0]):
        block.furniture = False
    return candidates[0]


def _assign_regions(
    blocks: Sequence[Block], lines: Sequence[Line]
) -> list[Block | None]:
    """Return the region of each line, or None for boilerplate lines.

    An article is a single region, and nested articles are treated as comments. Headings in an article's header
    belong to the article. An element whose only line is its own text counts as a paragraph of the enclosing region.
    """
    root = blocks[0]
    region_by_block = {root: root}
    boilerplate_by_block = {root: None}
    for block in blocks[1:]:
        in_article = region_by_block[block.parent].tag == "article"
        region_by_block[block] = (
            block
            if block.tag in REGION_TAGS and not in_article
            else region_by_block[block.parent]
        )
        is_boilerplate = block.furniture or (in_article and block.tag == "article")
        boilerplate_by_block[block] = boilerplate_by_block[block.parent] or (
            block if is_boilerplate else None
        )

    def get_region(block: Block) -> Block | None:
        boilerplate = boilerplate_by_block[block]
        if boilerplate:
            is_header = boilerplate.tag == "header" or "header" in boilerplate.classes
            return (
                region_by_block[boilerplate]
                if is_header
                and block.tag in HEADING_TAGS
                and region_by_block[boilerplate].tag == "article"
                else None
            )
        is_paragraph = (
            block.parent and block.stop - block.start == 1 and block.tag != "article"
        )
        return region_by_block[block.parent if is_paragraph else block]

    return [get_region(line.block) for line in lines]


def _dense_line_weights(
    lines: Sequence[Line], regions: Sequence[Block | None], content: Block | None
) -> np.ndarray:
    """Return the text weight of each line in the high-ratio cluster, and 0 for all other lines."""
    weights = np.array(
        [
            (len(line.text) - line.link_chars) * bool(region)
            for line, region in zip(lines, regions)
        ],
        float,
    )
    if content:
        weights[: content.start] *= OUTSIDE_CONTENT_WEIGHT
        weights[content.stop :] *= OUTSIDE_CONTENT_WEIGHT
    ratios = np.log1p(weights / [max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios)
    return weights * (
        np.maximum(smoothed, ratios) >= min(cluster_threshold(smoothed), ratios.max())
    )


def _find_enclosing_content(region: Block, headline_blocks: Sequence[Block]) -> Block:
    """Return the enclosing main element, falling back to the nearest ancestor with a headline, then ``region``."""
    ancestors = [
        block
        for block in _iter_ancestors(region)
        if block.parent and block.tag not in ("html", "body")
    ]
    headline_parents = {block.parent for block in headline_blocks}
    main_blocks = [block for block in ancestors if block.tag == "main"]
    return (
        main_blocks
        or [block for block in ancestors if block in headline_parents]
        or [region]
    )[0]


def _is_comment_or_teaser(region: Block, lines: Sequence[Line]) -> bool:
    """Return whether a region is a comment or teaser: a separate article, or a single link line followed by text."""
    first_lines = lines[region.start : min(region.start + 2, region.stop)]
    return region.tag == "article" or [_is_link_list(line) for line in first_lines] == [
        True,
        False,
    ]


def _select_article_regions(
    lines: Sequence[Line], regions: Sequence[Block | None], dense_weights: np.ndarray
) -> set[Block]:
    """Select the region with the most dense text, its siblings with the same style, and nearby dense regions."""
    region_weights = Counter()
    for i in np.flatnonzero(dense_weights):
        region_weights[regions[i]] += dense_weights[i]
    headline_indices = [
        i for i, line in enumerate(lines) if line.is_headline and regions[i]
    ]
    headline_regions = {
        region for i in headline_indices for region in regions[i : i + 2]
    }
    best = max(
        region_weights,
        key=lambda region: region_weights[region]
        * (HEADLINE_BONUS if region in headline_regions else 1),
    )
    if best.tag == "article":
        return {best}
    content = _find_enclosing_content(best, [lines[i].block for i in headline_indices])
    dense_regions = {
        regions[i] for i in range(content.start, content.stop) if dense_weights[i]
    }
    selected = {best} | {
        region
        for region in dense_regions
        if region in headline_regions or not _is_comment_or_teaser(region, lines)
    }
    if best.classes or best.tag == "section":
        selected |= {
            region for region in regions if region and region.style == best.style
        }
    return selected


def extract_main_lines(html: str) -> list[str]:
    """Extract the main text of a page as a list of lines."""
    blocks, lines = parse_lines(html)
    content = _find_semantic_content(blocks, lines)
    regions = _assign_regions(blocks, lines)
    articles = {region for region in regions if region and region.tag == "article"}
    if len(articles) == 1:
        (content,) = articles
    if (
        not lines
        or not (dense_weights := _dense_line_weights(lines, regions, content)).any()
    ):
        return []

    selected_regions = _select_article_regions(lines, regions, dense_weights)
    candidate_indices = [
        i for i, line in enumerate(lines) if regions[i] and not _is_link_list(line)
    ]
    selected_indices = [i for i in candidate_indices if regions[i] in selected_regions]
    styles = {region.style for region in selected_regions} | {
        lines[i].block.style for i in selected_indices if dense_weights[i]
    }
    body_indices = [
        i
        for i in selected_indices
        if (block := lines[i].block).tag in PROSE_TAGS or block.style in styles
    ]
    if not body_indices:
        return []
    headline_indices = [
        i
        for i in candidate_indices
        if body_indices[0] - 3 <= i < body_indices[0] and lines[i].is_headline
    ]
    if any(lines[i].is_headline for i in body_indices):
        headline_indices = []
    return [
        lines[i].text
        for i in headline_indices[-1:]
        + [j for j in candidate_indices if body_indices[0] <= j <= body_indices[-1]]
    ]


def main_text(html: Column | str, separator: str = " ") -> Column:
    """Extract article text, excluding menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    ``separator`` in document order. Malformed markup of any length or depth is parsed on a best-effort basis.
    Returns an empty string for null pages and pages without an article. Does not shuffle.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [separator.join(extract_main_lines(page)) for page in pages.to_pylist()],
            pa.string(),
        )

    return text_column(extract_batch, html, "string")
