"""Extract a web page's main text using tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

An article's blocks share a few tag paths, which contain long, punctuated text. Each path's totals
and per-block ratios of text and punctuation are smoothed over neighbouring blocks, which boosts
headings and lists between paragraphs, then combined into one score and compared with a threshold.
Markup only weights a path's features; the threshold always decides whether a block is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks
from lanewise.llm.texts import TextBatch, apply_text_udf

_PUNCTUATION = ".,;:!?。，、；：！？؟،।"
# Gaussian weights for blocks at distances of one, two and three.
_KERNEL = np.exp(-0.5 * (np.arange(1, 4) / 3.0) ** 2).tolist()
# Decay factors applied to a neighbour's features for each layout element left or entered between the two paths.
_LEAVING = 0.25
_ENTERING = 0.65
_WITHIN_ARTICLE = 0.85
# Weights for a path's own features outside the page's marked main section, and outside an article element
# that contains both the title and a body.
_OUTSIDE_MAIN, _OUTSIDE_ARTICLE = 0.2, 0.1
# Weight for a path in a link list, in marked boilerplate or in a thread of posts.
_SUSPECTED = 0.005
# A post's byline, such as a name or a date, is shorter than this.
_MAX_BYLINE_CHARS = 40
_POST_TAGS = {"article", "div", "li"}
_BYLINE_TAGS = {"article", "div", "footer", "header", "p"}
_SMOOTHING_PASSES = 6
_LINK_DENSITY_THRESHOLD = 0.75
_MAX_PATH_STEPS = 16


def _path_features(
    blocks: list[Block], path_index: dict[TagPath, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's features (character and punctuation counts, in total and per block) and link density."""
    totals = np.zeros((len(path_index), 4))
    per_block = [
        (
            1,
            len(text),
            len(text) * (1 - link_density),
            sum(map(text.count, _PUNCTUATION)) * (1 - link_density),
        )
        for _, text, link_density in blocks
    ]
    np.add.at(totals, [path_index[block.path] for block in blocks], per_block)
    n_blocks, all_chars, chars, punct = totals.T
    return (
        np.column_stack([chars, chars / n_blocks, 1 + punct, 1 + punct / n_blocks]),
        1 - chars / all_chars,
    )


def _path_similarity(source: TagPath, target: TagPath) -> float:
    """Return the fraction of a block's features that propagates to a neighbour, given the route between their paths."""
    similarity, is_title = 1.0, target.tag == "h1"
    source = source.parent or source
    target = target if target.is_layout else target.parent
    for _ in range(_MAX_PATH_STEPS):
        if source is target:
            # A title usually sits above the paragraphs' wrapper rather than inside it.
            return similarity**0.25 if is_title else similarity
        if source.depth >= target.depth:
            if source.is_layout or source.tag == "td":
                similarity *= _WITHIN_ARTICLE if source.parent.in_article else _LEAVING
            source = source.parent
        else:
            if target.is_layout:
                similarity *= _WITHIN_ARTICLE if target.parent.in_article else _ENTERING
            target = target.parent
    return 0.0


def _smooth_features(
    features: np.ndarray, blocks: list[Block], path_index: dict[TagPath, int]
) -> np.ndarray:
    """Raise each path's features to those of its neighbouring paths, weighted by block distance and path similarity."""
    pair_weights: dict[tuple[TagPath, TagPath], float] = {}
    for distance, weight in enumerate(_KERNEL, 1):
        for block, neighbour in zip(blocks, blocks[distance:]):
            if block.path is not neighbour.path:
                pair_weights.setdefault((block.path, neighbour.path), weight)
                pair_weights.setdefault((neighbour.path, block.path), weight)
    sources, targets = (
        [path_index[pair[side]] for pair in pair_weights] for side in (0, 1)
    )
    weights = np.array(
        [weight * _path_similarity(*pair) for pair, weight in pair_weights.items()]
    )[:, None]
    smoothed = features.copy()
    for _ in range(min(len(pair_weights), _SMOOTHING_PASSES)):
        np.maximum.at(smoothed, targets, weights * smoothed[sources])
    return smoothed


def _ancestors(path: TagPath) -> Iterator[TagPath]:
    for _ in range(_MAX_PATH_STEPS):
        yield path
        if not (path := path.parent):
            return


def _detect_thread_paths(
    paths: list[TagPath], chars_per_block: np.ndarray
) -> np.ndarray:
    """Return a mask of the paths inside posts: repeated wrappers after the page body, each with a byline and text."""
    with_byline = set()
    with_text = set()
    has_body = False
    for path, avg_chars in zip(paths, chars_per_block):
        wrappers = [
            ancestor
            for ancestor in _ancestors(path)
            if ancestor.n_elements > 1 and ancestor.tag in _POST_TAGS
        ]
        if avg_chars >= _MAX_BYLINE_CHARS and path.tag not in HEADING_TAGS:
            with_text.update(wrappers if has_body else ())
            has_body = has_body or not (wrappers or path.furniture)
        elif path.tag in _BYLINE_TAGS:
            with_byline.update(
                wrapper for wrapper in wrappers if wrapper.n_elements == path.n_elements
            )
    posts = with_byline & with_text
    return np.array(
        [bool(posts) and not posts.isdisjoint(_ancestors(path)) for path in paths]
    )


def _detect_boilerplate(
    paths: list[TagPath], features: np.ndarray, link_density: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of suspected boilerplate paths and a markup-based weight for each path's features.

    Boilerplate markup is ignored where it also wraps the article, such as a form or layout around the whole page.
    """
    boilerplate_level = np.array([path.furniture for path in paths])
    flags = [
        (path.in_main, path.in_article_tag, path.tag == "h1", path.tag in HEADING_TAGS)
        for path in paths
    ]
    in_main, in_article, is_title, is_heading = np.array(flags).T
    is_link_list = (link_density >= _LINK_DENSITY_THRESHOLD) & ~(is_title & in_main)
    weights = np.where(in_main | ~in_main.any(), 1.0, _OUTSIDE_MAIN)
    title_level = min(boilerplate_level[is_title & in_main], default=0)
    best = (
        features[:, 0]
        * weights
        * ~is_link_list
        * _SUSPECTED ** np.maximum(boilerplate_level - title_level, 0)
    ).argmax()
    is_wrapped = (
        in_main[best] or is_title[boilerplate_level == boilerplate_level[best]].any()
    )
    is_boilerplate = (
        is_link_list
        | (boilerplate_level > (boilerplate_level[best] if is_wrapped else 0))
        | _detect_thread_paths(paths, features[:, 1])
    )
    if all(
        (in_article & mask & ~is_boilerplate).any() for mask in (is_title, ~is_heading)
    ):
        weights[~in_article] *= _OUTSIDE_ARTICLE
    return is_boilerplate, np.where(is_boilerplate, _SUSPECTED * weights, weights)


def _extract_main_text(html: str, threshold: float) -> str:
    blocks = parse_blocks(html)
    if not blocks:
        return ""
    path_index = {
        path: index
        for index, path in enumerate(dict.fromkeys(block.path for block in blocks))
    }
    features, link_density = _path_features(blocks, path_index)
    is_boilerplate, weights = _detect_boilerplate(
        list(path_index), features, link_density
    )
    # Exclude suspected boilerplate from smoothing, and floor the page's top score at 1 (one character).
    content_blocks = [
        block for block in blocks if not is_boilerplate[path_index[block.path]]
    ]
    scores = (
        _smooth_features(features * weights[:, None], content_blocks, path_index).prod(
            axis=1
        )
        ** 0.25
    )
    is_selected = scores >= threshold * max(scores.max(), 1)
    return "\n".join(
        block.text for block in blocks if is_selected[path_index[block.path]]
    )


def with_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.35
) -> DataFrame:
    """Add or replace ``text``: the blocks whose path scores at least ``threshold`` times the page's best, one per line.

    Each page is processed in full and independently, without a shuffle, so duplicate rows get the same
    text and empty input stays empty. Null or empty HTML, or a page with only links and a little
    boilerplate, yields an empty string. Paths with equal scores are kept or dropped together.
    """

    def extract_batch(texts: TextBatch) -> pa.Array:
        return pa.array(
            [_extract_main_text(page, threshold) for page in texts.strings()],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, html, "string"))
