"""Extract the main text of web pages using line-block text density.

With markup removed, an article is a run of long, closely spaced lines, while boilerplate consists
of short, scattered lines. Summing line lengths over a sliding window gives a density curve that
rises sharply where the article starts and drops to zero where it ends. The text between is kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.markup import (
    TextLine,
    BoilerplateNameScope,
    ContentZone,
    extract_text_lines,
)
from storeline.llm.tasks import Batches, map_batches, rebatch_by_text_size


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for computing text density and selecting content segments.

    A block is ``window`` lines. The density threshold is ``surge`` characters per block, or the
    page's peak density if that is lower. Link text is not counted. Text marked up as main content
    is weighted by ``marked_weight``, and article text by that factor again.

    Segments are separated by zero density and must reach the threshold. Those with a headline are
    weighted by ``headline_weight``. The top-scoring segment is kept, along with any that share its
    container or reach at least ``rival_share`` of its score.
    """

    window: int = 3
    surge: int = 80
    marked_weight: int = 20
    headline_weight: int = 8
    rival_share: float = 0.4


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are separated by a blank line. Null, empty and boilerplate-only pages produce an empty string.
    Ids and URLs are passed through, even if null or duplicated. Other columns are ignored, and empty
    input produces empty output. No shuffle is required.
    """
    html_df = pages.select(
        F.struct("page_id", "url").alias("page"), F.col("html").alias("text")
    )
    text_df = map_batches(
        html_df, partial(_extract_text_batches, blocks), html_df.schema.toDDL()
    )
    return text_df.selectExpr("page.*", "text", "bigint(length(text)) AS n_chars")


def main_text(html: str | None, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of a single page from its high-density segments."""
    lines = _extract_lines(html or "", blocks)
    weights = np.array([_line_weight(line, blocks) for line in lines])
    if not weights.any():
        return ""
    gaps = [
        _count_blank_lines(prev_line, line, blocks)
        for prev_line, line in zip([lines[0], *lines], lines)
    ]
    positions = np.cumsum(gaps) + np.arange(len(lines))
    density = np.convolve(np.bincount(positions, weights), np.ones(blocks.window))
    block_segment_ids = np.cumsum(density == 0)
    segment_ids = block_segment_ids[positions]
    is_dense = np.isin(
        segment_ids, block_segment_ids[density >= min(blocks.surge, density.max())]
    )
    has_headline = np.isin(
        segment_ids, segment_ids[[line.is_headline for line in lines]]
    )
    scores = np.bincount(
        segment_ids,
        weights * is_dense * np.where(has_headline, blocks.headline_weight, 1),
    )
    containers = np.array([line.box for line in lines])
    main_container = containers[np.argmax(weights * (segment_ids == scores.argmax()))]
    has_high_score = scores[segment_ids] >= blocks.rival_share * scores.max()
    # Keep a line of links only if there is text shortly before and after it.
    is_within_text = (density[positions] > 0) & (
        density[positions + blocks.window - 1] > 0
    )
    keep_mask = (
        is_dense
        & is_within_text
        & (
            has_high_score
            | np.isin(segment_ids, segment_ids[containers == main_container])
        )
    )
    return "\n\n".join(
        line.text for line, keep in zip(lines, keep_mask, strict=True) if keep
    )


def _extract_lines(html: str, blocks: LineBlockConfig) -> list[TextLine]:
    """Extract text lines, relaxing the name-based boilerplate filter if it removes too much.

    A name like "sidebar-right" may describe the layout rather than boilerplate, so the filter is
    relaxed if it removes the page's only article with its headline, or all of the page's text.
    """
    lines = extract_text_lines(html)
    if any(
        line.zone is ContentZone.ARTICLE and _line_weight(line, blocks)
        for line in lines
    ):
        return lines
    for scope in (BoilerplateNameScope.IN_ARTICLES, BoilerplateNameScope.NOWHERE):
        fallback_lines = extract_text_lines(html, scope)
        article_lines = [
            line for line in fallback_lines if line.zone is ContentZone.ARTICLE
        ]
        if {line.is_headline for line in article_lines} == {True, False}:
            return fallback_lines
        if not any(_line_weight(line, blocks) for line in lines):
            lines = fallback_lines
    return lines


def _line_weight(line: TextLine, blocks: LineBlockConfig) -> int:
    non_link_chars = len(line.text) - line.linked
    return (
        0
        if 3 * non_link_chars < line.linked
        else non_link_chars * blocks.marked_weight**line.zone
    )


def _count_blank_lines(
    prev_line: TextLine, line: TextLine, blocks: LineBlockConfig
) -> int:
    """Return the effective number of blank lines between two consecutive text lines.

    Headlines attach to the following text, and a marked-up article has gaps only at its boundaries.
    """
    if prev_line.is_headline and not line.is_headline and prev_line.zone <= line.zone:
        return 0
    if (
        ContentZone.ARTICLE in (prev_line.zone, line.zone)
        or prev_line.zone != line.zone
    ):
        return 0 if prev_line.box == line.box else blocks.window
    return max(line.blank_before - line.zone, 0)


def _extract_text_batches(blocks: LineBlockConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        texts = [main_text(html, blocks) for html in batch["text"].to_pylist()]
        yield pa.record_batch({"page": batch["page"], "text": texts})
